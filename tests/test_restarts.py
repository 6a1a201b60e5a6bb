"""Jobs over tables of several files, and jobs that were stopped and run again."""

from __future__ import annotations

import os
import shutil

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from chatlens.plans import ingest
from chatlens.sources.telemetry import Telemetry
from chatlens.sources.versions import current_version
from chatlens.streaming import jobs as streams


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def in_parts(spark, root, tmp_path_factory):
    """The same tables, messages and intake as folders of part files."""
    folder = tmp_path_factory.mktemp("parts")
    for name in ("chat_user", "chat_conversation"):
        shutil.copy(f"{root}/{name}.parquet", folder)
    for name in ("chat_message", "message_intake"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    streams.stream_daily_active_users, streams.stream_hourly_model_usage, streams.stream_running_token_totals,
    streams.stream_message_dedupe, streams.stream_conversation_sessions,
])
def test_streams_do_not_depend_on_files(spark, root, in_parts, tmp_path, job, monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)  # every file is a batch of its own
    one, many = (job(spark, folder, str(tmp_path / name)).collect() for folder, name in ((root, "one"), (in_parts, "many")))
    assert one and sorted(map(repr, one)) == sorted(map(repr, many))


def test_many_small_files_make_few_batches(spark, root, tmp_path):
    shutil.copy(f"{root}/chat_conversation.parquet", tmp_path)
    spark.read.parquet(f"{root}/chat_message.parquet").repartition(50).write.parquet(f"{tmp_path}/chat_message.parquet")
    found = streams.stream_hourly_model_usage(spark, str(tmp_path), str(tmp_path / "out")).collect()
    whole = streams.stream_hourly_model_usage(spark, root, str(tmp_path / "whole")).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, whole))
    assert len([n for n in os.listdir(tmp_path / "out" / "checkpoint" / "commits") if n.isdigit()]) == 1


def test_rows_that_differ_in_microseconds_are_distinct(spark):
    rows = spark.sql("select timestamp_ntz'2025-01-01 00:00:00.000001' t union all select timestamp_ntz'2025-01-01 00:00:00.000002'")
    assert rows.select(streams.row_digest(["t"])).distinct().count() == 2


def test_ingest_after_a_stopped_first_write(spark, root, tmp_path):
    t = Telemetry(spark, root)
    os.makedirs(tmp_path / "batches" / "_temporary")
    os.makedirs(tmp_path / "rows" / "_temporary")
    log = ingest.MessageLog(spark, t.message, str(tmp_path))
    first = ingest.ingest_message_batches(t, log).count()
    assert first > 0 and log.appended().count() == first
    assert ingest.ingest_message_batches(t, log).count() == 0


def test_merge_stopped_before_it_was_published_then_more_batches(spark, root, tmp_path):
    t = Telemetry(spark, root)
    lines = t.intake.withColumn("batch_no", F.col("line_no") % 4)  # made-up deliveries
    path = str(tmp_path / "intake")
    lines.dropDuplicates(["batch_no", "line_no"]).write.parquet(path)
    lines = spark.read.parquet(path)

    def merge(target, intake):
        some = Telemetry(spark, root)
        some.__dict__["intake"] = intake
        return sorted(map(tuple, ingest.merge_daily_model_usage(some, target).collect()))

    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    ingest.build_daily_usage(t, whole)
    ingest.build_daily_usage(t, stopped)
    merge(stopped, lines.where("batch_no < 3"))
    os.remove(f"{current_version(spark, stopped)}/_PUBLISHED")  # as if the run had ended before it
    assert merge(stopped, lines) == merge(whole, lines)
