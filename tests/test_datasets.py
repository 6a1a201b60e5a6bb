"""Published datasets as input of the jobs, their months, and job parameters."""

from __future__ import annotations

import datetime as dt

import pytest

from chatlens import jobs, schema as S
from chatlens.__main__ import job_names, parse_options
from chatlens.functions.canonical import window_start
from chatlens.operators import conversations, reports
from chatlens.plans.tables import write_month_layout
from chatlens.sources.telemetry import read_telemetry
from chatlens.sources.versions import mark_published, new_version
from tests.conftest import normalise, same_rows
from tests.frames import clean_bundle

REPORTS = ["daily_active_users", "model_usage", "country_leaderboard", "power_users", "slowest_conversations", "recent_messages"]


@pytest.fixture(scope="module")
def published(odd, spark, tmp_path_factory):
    """The odd sample as a published dataset with its messages stored by month."""
    t, _ = odd
    root = str(tmp_path_factory.mktemp("dataset"))
    version = new_version(root)
    for name in ["chat_locale", "chat_model", "chat_user", "chat_conversation"]:
        t.table(name).write.parquet(f"{version}/{name}.parquet")
    write_month_layout(t.message, f"{version}/chat_message.parquet", 6)
    mark_published(spark, version)
    return root


@pytest.mark.parametrize("name", REPORTS)
def test_reports_equal_over_months(odd, spark, published, name):
    expected = getattr(reports, name)(odd[0]).collect()
    assert normalise(getattr(jobs, name)(spark, published).collect()) == normalise(expected)


def test_windows_skip_months(spark, published):
    t = read_telemetry(spark, published)
    plan = reports.model_usage(t)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2025-12-01" in plan


def scans_of(df, column: str) -> list[str]:
    """The Parquet scans of a plan that read a column, with their filters."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        df.sparkSession.conf.unset("spark.sql.maxMetadataStringLength")
    return [scan for scan in plan.split("FileScan parquet")[1:] if f"{column}:" in scan.split("ReadSchema:")[1].split(">")[0]]


@pytest.mark.parametrize("name", REPORTS)
def test_text_is_read_only_where_it_counts(odd, spark, published, name):
    asked = "EqualTo(conversation_id,1)" if name == "recent_messages" else "GreaterThanOrEqual(created_at,2025-12-"
    scans = scans_of(getattr(reports, name)(odd[0]), "content")
    assert scans and all(asked in scan for scan in scans)
    # A published table has a digest for comparing texts.
    assert name == "recent_messages" or not scans_of(getattr(jobs, name)(spark, published), "content")


def test_window_drops_ids_with_versions_outside_it(spark):
    message = clean_bundle(spark).message
    row = list(message.where("id = 5").first())
    row[-1] = dt.datetime(2024, 6, 1)
    t = clean_bundle(spark).replace(message=message.unionByName(spark.createDataFrame([tuple(row)], S.MESSAGE)))
    found = t.canonical_message(since=window_start("2025-02-02", 1))
    assert sorted(r.id for r in found.collect()) == [1, 2]


def test_busy_conversation_is_split(spark):
    """All turns lie in one conversation on one day, with repeated times."""
    start = dt.datetime(2025, 5, 1)
    rows = [
        (i, 1, "user" if i % 7 == 0 else "assistant", None, "x", 1, 1, 1, start + dt.timedelta(seconds=(i // 2) ** 2 % 80_000))
        for i in range(1, 3001)
    ]
    t = clean_bundle(spark).replace(message=spark.createDataFrame(rows, S.MESSAGE))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = conversations._in_runs(t.message.select("conversation_id", "id", "created_at"))
        assert turns.select("run").distinct().count() > 1
        gaps, answers = conversations.conversation_gap_stats(t).collect(), conversations.assistant_response_gaps(t).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ordered = sorted((r[-1], r[0], r[2]) for r in rows)
    steps = sorted(int((b[0] - a[0]).total_seconds()) for a, b in zip(ordered, ordered[1:]))
    assert [tuple(r) for r in gaps] == [(1, len(steps), steps[-1], steps[(len(steps) + 1) // 2 - 1])]
    expected, prompt = [], None
    for at, i, role in ordered:
        if role == "user":
            prompt = (at, i)
        else:
            expected.append((i, 1, prompt and prompt[1], prompt and int((at - prompt[0]).total_seconds()), 1))
    assert same_rows([tuple(r) for r in answers], expected)


def test_job_parameters(odd, spark, published):
    t, _ = odd
    assert "power_users" in job_names() and "seed_chat_dataset" in job_names() and "over_tables" not in job_names()
    assert parse_options(["as_of=2025-12-01", "days=7", "min-messages=1", "fraction=0.5"]) == {
        "as_of": "2025-12-01", "days": 7, "min_messages": 1, "fraction": 0.5
    }
    assert parse_options(["as_of=today"]) == {"as_of": None}
    with pytest.raises(ValueError):
        parse_options(["days"])
    found = jobs.power_users(spark, published, as_of="2025-12-01", days=7, min_messages=1).collect()
    assert found == reports.power_users(t, "2025-12-01", 7, 1).collect()


def test_seeded_dataset_feeds_the_reports(spark, odd, tmp_path):
    target = str(tmp_path / "seeded")
    jobs.seed_chat_dataset(spark, odd[0].root, target=target, users=40, conversations=90, messages=900, as_of="2025-12-31")
    assert sum(r.messages for r in jobs.model_usage(spark, target, as_of="2025-12-31", days=366).collect()) == 900
