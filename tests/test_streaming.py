"""Streaming jobs end equal to their batch definitions, and restarts on the
same checkpoint add nothing."""

from __future__ import annotations

import os

import pytest

from chatlens.plans import ingest
from chatlens.streaming import jobs as S
from tests.conftest import data_dir, same_rows

STREAMS = [
    "stream_daily_active_users",
    "stream_hourly_model_usage",
    "stream_latency_alerts",
    "stream_running_token_totals",
    "stream_message_dedupe",
    "stream_conversation_sessions",
]


@pytest.mark.parametrize("name", STREAMS)
def test_stream_equals_batch(odd, spark, tmp_path, name):
    t, con = odd
    root = os.path.join(data_dir(), "odd")
    out = str(tmp_path / name)
    expected = con.execute(getattr(S, name.upper() + "_SQL")).fetchall()
    first = getattr(S, name)(spark, root, out)
    assert same_rows([tuple(r) for r in first.collect()], expected)
    restarted = getattr(S, name)(spark, root, out)
    assert same_rows([tuple(r) for r in restarted.collect()], expected)


def test_late_arrivals(odd):
    t, con = odd
    got = [tuple(r) for r in S.late_arrivals(t.message).collect()]
    assert same_rows(got, con.execute(S.STREAM_LATE_ARRIVALS_SQL).fetchall())


def test_stream_intake_matches_batch_load(odd, spark, tmp_path):
    t, con = odd
    root = os.path.join(data_dir(), "odd")
    rows = S.stream_intake_ingest(spark, root, t.message, str(tmp_path / "s")).collect()
    expected = con.execute(ingest.INGEST_MESSAGE_BATCHES_SQL).fetchall()
    assert same_rows([tuple(r)[1:] for r in rows], [tuple(r)[1:] for r in expected])
    top = t.message.agg({"id": "max"}).first()[0]
    ordered = sorted(rows, key=lambda r: r.id)
    assert len({r.id for r in rows}) == len(rows) and ordered[0].id > top
    again = S.stream_intake_ingest(spark, root, t.message, str(tmp_path / "s")).count()
    assert again == len(rows)
