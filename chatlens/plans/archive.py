"""Moving conversations without recent activity out of the live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schema as S
from chatlens.functions.canonical import window_start
from chatlens.session import stored
from chatlens.sources.telemetry import Telemetry
from chatlens.sources.versions import path_exists, publish_tables, published_versions

#: The moved tables, each with the column of a row's conversation and that of its time.
MOVED = {
    "chat_conversation": ("id", "created_at"),
    "chat_message": ("conversation_id", "created_at"),
    "chat_request": ("conversation_id", "started_at"),
}


def archive_old_conversations(t: Telemetry, target: str, as_of="2026-01-01", days: int = 180) -> DataFrame:
    """Move conversations without activity in the last ``days`` into the archive of ``target``.

    Activity is the conversation's start, a message or a model call.  A
    conversation for which lines are still waiting stays.  The new version of
    the dataset holds the live tables and, as ``archived_<table>``, what this run
    moved; :func:`read_archive` reads the moves of all runs.  So nothing is moved
    twice or lost if a run is stopped, and no run copies the archive.

    Returns a row for each conversation moved, published as ``archived``.
    """
    tables = {name: t.raw(name) for name in S.STORED}
    activity = None
    for name, (key, time) in MOVED.items():
        latest = tables[name].groupBy(F.col(key).alias("conversation_id")).agg(F.max(time).alias("last"), F.count_distinct("id").alias(name))
        activity = latest if activity is None else activity.unionByName(latest, allowMissingColumns=True)
    activity = activity.groupBy("conversation_id").agg(F.max("last").alias("last_activity"), *(F.sum(name).alias(name) for name in MOVED))
    old = activity.where(F.col("chat_conversation").isNotNull() & (F.col("last_activity") < window_start(as_of, days)))
    old = old.join(tables["message_intake"].select("conversation_id").distinct(), "conversation_id", "left_anti")
    old = stored(old.select(
        "conversation_id",
        "last_activity",
        F.coalesce("chat_message", F.lit(0)).alias("messages"),
        F.coalesce("chat_request", F.lit(0)).alias("calls"),
    ), "archived")

    written = dict(tables)
    for name, (key, _) in MOVED.items():
        ids = old.select(F.col("conversation_id").alias(key))
        written[name] = tables[name].join(ids, key, "left_anti").select(*tables[name].columns)
        written[f"archived_{name}"] = tables[name].join(ids, key, "left_semi").select(*tables[name].columns)
    version = publish_tables(t.spark, target, {**written, "archived": old})
    return t.spark.read.parquet(f"{version}/archived.parquet")


ARCHIVE_OLD_CONVERSATIONS_SQL = """
WITH a AS (SELECT id AS conversation_id, created_at AS seen, NULL AS message, NULL AS call FROM chat_conversation
           UNION ALL SELECT conversation_id, created_at, id, NULL FROM chat_message
           UNION ALL SELECT conversation_id, started_at, NULL, id FROM chat_request)
SELECT conversation_id, max(seen) AS last_activity, count(DISTINCT message) AS messages, count(DISTINCT call) AS calls
FROM a WHERE conversation_id IN (SELECT id FROM chat_conversation)
         AND conversation_id NOT IN (SELECT conversation_id FROM message_intake WHERE conversation_id IS NOT NULL)
GROUP BY conversation_id HAVING max(seen) < TIMESTAMP '2025-07-05 00:00:00'
"""


def read_archive(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """All rows of a table that runs have moved to the archive of ``target``; None if there was no run."""
    parts = [f"{version}/archived_{name}.parquet" for version in published_versions(spark, target)]
    parts = [path for path in parts if path_exists(spark, path)]
    rows = None
    for path in parts:
        part = spark.read.parquet(path)
        rows = part if rows is None else rows.unionByName(part)
    return rows
