"""The nightly run: new messages, daily usage and reports, published together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens import schema as S
from chatlens.functions.canonical import as_date
from chatlens.operators.reports import CANONICAL_CTES, DEFAULT_AS_OF, MODEL_USAGE_SQL, WINDOWED_REPORTS
from chatlens.plans.ingest import INGEST_MESSAGE_BATCHES_SQL, MessageLog, add_daily_usage, daily_model_usage, ingest_message_batches
from chatlens.sources.telemetry import Telemetry
from chatlens.sources.versions import current_version, publish_tables


def _message_log(t: Telemetry, target: str) -> MessageLog:
    return MessageLog(t.spark, t.message.select(*S.MESSAGE_COLUMNS), f"{target.rstrip('/')}/messages")


def refreshed(t: Telemetry, target: str) -> Telemetry:
    """The telemetry as the last finished night left it: ``t`` with the messages that its reports count."""
    version = current_version(t.spark, target)
    if version is None:
        return t
    log = _message_log(t, target)
    loaded = t.spark.read.parquet(f"{version}/loaded_batches.parquet").select("run", "attempt").distinct()
    rows = log.committed_rows().join(loaded, ["run", "attempt"], "left_semi")
    return t.with_tables(message=log.base.unionByName(rows.select(*S.MESSAGE_COLUMNS)))


def nightly_refresh(t: Telemetry, target: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load the waiting lines, add them to the daily usage and run the five windowed reports.

    The lines are appended to a message log under ``target``.  Then one new
    version of ``target`` is published, with the batches that it counts, the
    daily usage table and the snapshots of all reports.  Until then readers
    (:func:`refreshed`) see the night before, whole.  A run that was stopped is
    simply started again: it loads no line twice and ends with the same tables.

    Returns the published model usage report.
    """
    spark, day = t.spark, as_date(as_of)
    log = _message_log(t, target)
    ingest_message_batches(t, log)
    before = current_version(spark, target)
    fresh = log.committed_rows()
    if before is None:
        usage = daily_model_usage(t.canonical_message(), t.conversation)
    else:
        usage = spark.read.parquet(f"{before}/daily_model_usage.parquet")
        fresh = fresh.join(spark.read.parquet(f"{before}/loaded_batches.parquet"), ["run", "attempt"], "left_anti")
    tables = {
        "loaded_batches": log.loaded_batches(),
        "daily_model_usage": add_daily_usage(usage, daily_model_usage(fresh, t.conversation)).coalesce(1),
    }
    enlarged = t.with_tables(message=log.table()).materialized()
    for report in WINDOWED_REPORTS:
        rows = report(enlarged, day).withColumn("as_of", F.lit(day))
        if before is not None:
            rows = rows.unionByName(spark.read.parquet(f"{before}/{report.__name__}.parquet").where(F.col("as_of") != F.lit(day)))
        tables[report.__name__] = rows
    version = publish_tables(spark, target, tables)
    return spark.read.parquet(f"{version}/model_usage.parquet").where(F.col("as_of") == F.lit(day)).drop("as_of")


NIGHTLY_REFRESH_SQL = MODEL_USAGE_SQL.replace(CANONICAL_CTES, CANONICAL_CTES.replace(
    "DISTINCT * FROM chat_message", f"DISTINCT * FROM (FROM chat_message UNION ALL ({INGEST_MESSAGE_BATCHES_SQL}))"
))
