"""The standing reports on a small hand-built dataset whose answers were
worked out by hand (as_of 2024-02-02)."""

from __future__ import annotations

import datetime as dt

import pytest

from chatlens import schema as S
from chatlens.operators import reports
from tests.frames import Frames

AS_OF = "2024-02-02"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat("2024-" + s)


@pytest.fixture(scope="module")
def golden(spark):
    # Names, addresses and message texts are made up for the test.
    model = spark.createDataFrame([(1, "alpha", "p"), (2, "Beta", "p"), (3, "delta", "q"), (4, "Gamma", "q")], S.readable(S.MODEL))
    user = spark.createDataFrame(
        [(i, n, f"{n.lower()}@example.com", c, 1, ts("01-01 00:00:00")) for i, n, c in
         [(1, "Ann", "EE"), (2, "Bo", "ee"), (3, "Cy", "FI"), (4, "Di", "DE")]],
        S.USER,
    )
    conversation = spark.createDataFrame(
        [(i, u, None, m, ts("01-01 00:00:00")) for i, u, m in [(1, 1, 1), (2, 2, 1), (3, 3, 2), (4, 3, 3), (5, 1, 2)]],
        S.CONVERSATION,
    )
    rows = [
        (1, 1, "user", 1, 10, 0, 100, "01-19 00:00:00"),
        (2, 1, "user", 1, 10, 0, 200, "01-18 23:59:59"),
        (3, 1, "user", 4, 10, 0, 100, "02-01 10:00:00"),
        (4, 1, "assistant", None, 50, 51, 101, "02-01 10:00:00"),
        (5, 2, "user", None, 5, 0, 300, "01-30 12:00:00"),
        (6, 3, "user", 3, 20, 0, 400, "02-03 09:00:00"),
        (7, 4, "user", 3, 5, 0, 500, "01-02 23:59:59"),
        (8, 3, "user", 4, 5, 0, 101, "02-01 11:00:00"),
    ]
    message = spark.createDataFrame(
        [(i, c, r, a, f"text {i}", ti, to, lat, ts(at)) for i, c, r, a, ti, to, lat, at in rows], S.MESSAGE
    )
    return Frames(spark, {"model": model, "user": user, "conversation": conversation, "message": message})


def test_daily_active_users(golden):
    got = [(r.day.isoformat(), r.active_users) for r in reports.daily_active_users(golden, AS_OF).collect()]
    assert got == [("2024-02-03", 1), ("2024-02-01", 1), ("2024-01-30", 0), ("2024-01-19", 1)]


def test_model_usage_keeps_idle_models(golden):
    got = [(r.model, r.messages, r.avg_latency_ms, r.avg_tokens_total) for r in reports.model_usage(golden, AS_OF).collect()]
    assert got == [("alpha", 5, 160.0, 27.2), ("Beta", 2, 251.0, 12.5), ("delta", 0, None, None), ("Gamma", 0, None, None)]


def test_country_leaderboard_groups_case(golden):
    got = [tuple(r) for r in reports.country_leaderboard(golden, AS_OF, min_messages=2).collect()]
    assert got == [("EE", 2, 5)]


def test_power_users_credits_owner(golden):
    got = [(r.id, r.user_messages_30d, r.last_activity) for r in reports.power_users(golden, AS_OF, min_messages=1).collect()]
    assert got == [(1, 3, ts("02-01 10:00:00")), (3, 2, ts("02-03 09:00:00"))]


def test_slowest_conversations_rounds_half_up(golden):
    got = [(r.conversation_id, r.avg_latency_ms) for r in reports.slowest_conversations(golden, AS_OF).collect()]
    assert got == [(2, 300.0), (3, 251.0), (1, 101.0)]


def test_recent_messages_author_fallback(golden):
    got = [(r.message_id, r.author) for r in reports.recent_messages(golden, conv_id=1).collect()]
    assert got == [(4, "assistant"), (3, "Di"), (1, "Ann"), (2, "Ann")]
    assert [(r.message_id, r.author) for r in reports.recent_messages(golden, conv_id=2).collect()] == [(5, "assistant")]
    assert reports.recent_messages(golden, conv_id=999).count() == 0


def test_empty_message_table_lists_every_model(golden, spark):
    empty = Frames(spark, {**golden.__dict__, "message": spark.createDataFrame([], S.readable(S.MESSAGE))})
    got = [(r.model, r.messages) for r in reports.model_usage(empty, AS_OF).collect()]
    assert sorted(got) == [("Beta", 0), ("Gamma", 0), ("alpha", 0), ("delta", 0)]


def test_preview_counts_code_points(golden, spark):
    emoji = "\U0001F600" * 201
    one = spark.createDataFrame([(9, 7, "user", 1, emoji, 1, 0, 1, ts("02-01 00:00:00"))], S.readable(S.MESSAGE))
    bundle = Frames(spark, {**golden.__dict__, "message": one})
    preview = reports.recent_messages(bundle, conv_id=7).first().content_preview
    assert preview == "\U0001F600" * 200


def test_repeats_and_conflicts(golden, spark):
    # Message 1 repeated exactly counts once; message 3 in two versions is dropped.
    extra = golden.message.where("id = 1").unionByName(
        golden.message.where("id = 3").withColumn("latency_ms", golden.message["latency_ms"] + 1)
    )
    bundle = Frames(spark, {**golden.__dict__, "message": golden.message.unionByName(extra)})
    got = [(r.model, r.messages) for r in reports.model_usage(bundle, AS_OF).collect()]
    assert got[0] == ("alpha", 4)
