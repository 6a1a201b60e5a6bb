"""Ingest, id assignment, merges, layout, schema creation and snapshots."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from chatlens.plans import ingest, tables
from tests import frames as tests_frames
from tests.conftest import same_rows


def test_assign_ids_dense_and_ordered(odd):
    t, _ = odd
    rows = ingest.assign_message_ids(t).orderBy("batch_no", "line_no").collect()
    top = t.message.agg(F.max("id")).first()[0]
    assert [r.id for r in rows] == list(range(top + 1, top + 1 + len(rows)))


def test_ingest_rerun_and_restart(odd, spark, tmp_path):
    t, con = odd
    expected = con.execute(ingest.INGEST_MESSAGE_BATCHES_SQL).fetchall()
    log = ingest.MessageLog(spark, t.message, str(tmp_path / "log"))
    first = ingest.ingest_message_batches(t, log)
    assert same_rows([tuple(r) for r in first.collect()], expected)
    assert ingest.ingest_message_batches(t, log).count() == 0
    assert log.table().count() == t.message.count() + len(expected)
    assert log.quarantine().count() > 0

    # A run stopped after writing its rows but before its commit is invisible
    # and is redone by the next run.
    stopped = ingest.MessageLog(spark, t.message, str(tmp_path / "stopped"))
    run = log.loaded_batches().first().run
    log.committed_rows().drop("run", "attempt").write.parquet(str(tmp_path / "stopped" / "rows" / f"run={run}" / "attempt=stopped"))
    assert stopped.appended().count() == 0
    again = ingest.ingest_message_batches(t, stopped)
    assert same_rows([tuple(r) for r in again.collect()], expected)
    assert stopped.appended().count() == len(expected)


def test_merge_daily_usage_is_idempotent(odd, tmp_path):
    t, con = odd
    target = str(tmp_path / "daily")
    ingest.build_daily_usage(t, target)
    once = ingest.merge_daily_model_usage(t, target)
    expected = con.execute(ingest.MERGE_DAILY_MODEL_USAGE_SQL).fetchall()
    assert same_rows([tuple(r) for r in once.collect()], expected)
    twice = ingest.merge_daily_model_usage(t, target)
    assert same_rows([tuple(r) for r in twice.collect()], expected)


def test_merge_applies_each_batch_once(odd, spark, tmp_path):
    t, _ = odd
    # Split the delivered lines into two batches: merging them one after the
    # other must equal merging both at once.
    split = t.intake.withColumn("batch_no", F.col("batch_no") * 10 + (F.col("line_no") > 600).cast("long"))

    def bundle(intake):
        return tests_frames.Frames(spark, {"message": t.message, "conversation": t.conversation, "user": t.user, "intake": intake})

    stepwise, at_once = str(tmp_path / "stepwise"), str(tmp_path / "at_once")
    ingest.build_daily_usage(t, stepwise)
    ingest.build_daily_usage(t, at_once)
    ingest.merge_daily_model_usage(bundle(split.where(F.col("batch_no") % 10 == 0)), stepwise)
    two_steps = ingest.merge_daily_model_usage(bundle(split), stepwise)
    one_step = ingest.merge_daily_model_usage(bundle(split), at_once)
    assert same_rows([tuple(r) for r in two_steps.collect()], [tuple(r) for r in one_step.collect()])
    again = ingest.merge_daily_model_usage(bundle(split), stepwise)
    assert same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in one_step.collect()])


def test_layout_round_trip_and_pruning(odd, spark, tmp_path):
    t, _ = odd
    root = str(tmp_path / "layout")
    out = tables.optimize_message_layout(t.message, root, rows_per_task=3000)
    assert out.exceptAll(t.message).count() == 0 and t.message.exceptAll(out).count() == 0
    since = tables.read_message_layout(spark, root, since="2025-12-01")
    plan = since._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "month#" in plan and "2025-12-01" in plan
    assert since.count() == t.message.where("created_at >= TIMESTAMP_NTZ'2025-12-01 00:00:00'").count()


def test_layout_keeps_previous_version_until_published(odd, spark, tmp_path):
    t, _ = odd
    root = str(tmp_path / "layout")
    tables.optimize_message_layout(t.message.limit(10), root)
    current = tables.current_version(spark, root)
    unpublished = tables.new_version(root)
    t.message.write.parquet(unpublished)
    assert tables.current_version(spark, root) == current


def test_create_schema_twice(spark, tmp_path):
    first = tables.create_chat_schema(spark, "chatlens_schema_test", location=str(tmp_path / "db"))
    rows = first.collect()
    assert len(rows) == 26
    nullable = {(r.table_name, r.column_name) for r in rows if r.nullable}
    assert nullable == {("chat_user", "locale_id"), ("chat_conversation", "title"), ("chat_message", "author_user_id")}
    again = tables.create_chat_schema(spark, "chatlens_schema_test")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_snapshots_replace_only_their_date(odd, tmp_path):
    t, _ = odd
    root = str(tmp_path / "snap")
    first = {r.report: r.rows for r in tables.publish_report_snapshots(t, root, "2026-01-01").collect()}
    tables.publish_report_snapshots(t, root, "2025-12-15")
    again = {r.report: r.rows for r in tables.publish_report_snapshots(t, root, "2026-01-01").collect()}
    assert first == again
    dau = t.spark.read.parquet(f"{root}/daily_active_users")
    assert {str(r.as_of) for r in dau.select("as_of").distinct().collect()} == {"2026-01-01", "2025-12-15"}
    assert dau.where("as_of = DATE'2026-01-01'").count() == first["daily_active_users"]


@pytest.mark.parametrize("mode", ["overwrite", "append"])
def test_load_modes(odd, tmp_path, mode):
    t, _ = odd
    path = str(tmp_path / "m")
    tables.load_chat_messages(t.message, path)
    back = tables.load_chat_messages(t.message, path, mode=mode)
    factor = 2 if mode == "append" else 1
    assert back.count() == factor * t.message.count()
    assert back.where("role <> lower(trim(role))").count() == 0
