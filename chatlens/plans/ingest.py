"""Loading new message lines into the message table.

The message table is a base Parquet table plus a log-structured area of
appended runs under a root folder::

    <root>/rows/run=<run>/attempt=<a>/        accepted lines with their new ids
    <root>/quarantine/run=<run>/attempt=<a>/  rejected lines with their reasons
    <root>/batches/run=<run>/attempt=<a>/     batch numbers loaded (the commit)

A run's rows count only once the batch list of that very attempt is written,
so an attempt stopped at any point stays invisible and nothing is ever
deleted; the next attempt recomputes the same rows (the run is named after
its batch set and ids depend only on committed rows).  Batches already
committed are skipped, so loading the same intake twice appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schema as S
from chatlens.functions.canonical import canonical_conversations, norm_role
from chatlens.functions.ids import dense_ids
from chatlens.functions.validation import distinct_lines, with_reasons
from chatlens.session import stored
from chatlens.sources.telemetry import Telemetry
from chatlens.sources.versions import current_version, path_exists, publish_tables

LINE_COLUMNS = [f.name for f in S.INTAKE.fields]


@dataclass
class MessageLog:
    """A base message table and the runs appended to it under ``root``."""

    spark: SparkSession
    base: DataFrame
    root: str

    def _read(self, area: str, schema: str) -> DataFrame:
        path = f"{self.root}/{area}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def loaded_batches(self) -> DataFrame:
        return self._read("batches", "batch_no bigint, run string, attempt string")

    def _committed(self) -> DataFrame:
        return self.loaded_batches().select("run", "attempt").distinct()

    def committed_rows(self) -> DataFrame:
        """Appended rows of committed attempts, with their lineage columns."""
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.MESSAGE.fields)
        rows = self._read("rows", cols + ", batch_no bigint, line_no bigint, run string, attempt string")
        return rows.join(self._committed(), ["run", "attempt"], "left_semi")

    def appended(self) -> DataFrame:
        """Rows of committed runs, in the message schema."""
        return self.committed_rows().select(*S.MESSAGE_COLUMNS)

    def quarantine(self) -> DataFrame:
        rows = self._read("quarantine", "batch_no bigint, line_no bigint, reasons array<string>, run string, attempt string")
        return rows.join(self._committed(), ["run", "attempt"], "left_semi")

    def write_attempt(self, run: str, accepted: DataFrame, rejected: DataFrame, batches: DataFrame) -> DataFrame:
        """Write one attempt of ``run`` and commit it by writing its batch
        list last; returns the attempt's rows read back."""
        import uuid

        attempt = uuid.uuid4().hex
        rows_path = f"{self.root}/rows/run={run}/attempt={attempt}"
        accepted.write.parquet(rows_path)
        rejected.write.parquet(f"{self.root}/quarantine/run={run}/attempt={attempt}")
        batches.write.parquet(f"{self.root}/batches/run={run}/attempt={attempt}")
        return self.spark.read.parquet(rows_path).select(*S.MESSAGE_COLUMNS)

    def table(self) -> DataFrame:
        """The message table: base rows and every committed appended row."""
        return self.base.select(*S.MESSAGE_COLUMNS).unionByName(self.appended())


def assign_message_ids(t: Telemetry, intake: DataFrame | None = None, after: int | None = None) -> DataFrame:
    """One row per distinct intake line with a dense new id continuing after
    the largest existing message id (0 for an empty table), in (batch_no,
    line_no) order.  No validation happens here."""
    lines = distinct_lines(t.intake if intake is None else intake)
    if after is None:
        after = t.message.agg(F.max("id")).first()[0] or 0
    return dense_ids(lines, ["batch_no", "line_no"], int(after)).select("id", *LINE_COLUMNS)


ASSIGN_MESSAGE_IDS_SQL = """
WITH lines AS (SELECT DISTINCT ON (batch_no, line_no) * FROM message_intake)
SELECT (SELECT coalesce(max(id), 0) FROM chat_message) + row_number() OVER (ORDER BY batch_no, line_no) AS id, *
FROM lines
"""


def _run_name(batches: DataFrame) -> str | None:
    """A name derived from the set of batch numbers, identical on a rerun."""
    row = batches.agg(
        F.min("batch_no").alias("lo"),
        F.max("batch_no").alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("batch_no") % F.lit(1 << 40)).alias("h"),
    ).first()
    if row is None or row["n"] == 0:
        return None
    return f"b{row['lo']}-{row['hi']}-n{row['n']}-h{row['h']}"


def ingest_message_batches(t: Telemetry, log: MessageLog) -> DataFrame:
    """Load the intake's not-yet-loaded batches into ``log``.

    Re-sent lines count once; rejected lines go to the quarantine with every
    reason; accepted lines get ids continuing after the table's largest id, in
    (batch_no, line_no) order, with role normalised.  Returns the rows this
    run appended (empty when there was nothing new).
    """
    spark = log.spark
    loaded = log.loaded_batches().select("batch_no").distinct()
    lines = distinct_lines(t.intake).join(loaded, "batch_no", "left_anti")
    run = _run_name(lines.select("batch_no").distinct())
    if run is None:
        return spark.createDataFrame([], S.MESSAGE)
    after = log.base.select("id").unionByName(log.appended().select("id")).agg(F.max("id")).first()[0] or 0

    judged = with_reasons(lines, t.conversation, t.user).checkpoint(eager=True)
    accepted = judged.where(F.size("reasons") == 0).select(*LINE_COLUMNS).withColumn("role", norm_role())
    numbered = dense_ids(accepted, ["batch_no", "line_no"], int(after))
    return log.write_attempt(
        run,
        numbered.select(*S.MESSAGE_COLUMNS, "batch_no", "line_no"),
        judged.where(F.size("reasons") > 0).select("batch_no", "line_no", "reasons"),
        lines.select("batch_no").distinct(),
    )


INGEST_MESSAGE_BATCHES_SQL = """
WITH lines AS (SELECT DISTINCT ON (batch_no, line_no) * FROM message_intake),
ok AS (SELECT * FROM lines
       WHERE lower(trim(role)) IN ('user', 'assistant') AND content IS NOT NULL
         AND octet_length(encode(content)) <= 65535
         AND token_in BETWEEN 0 AND 4294967295 AND token_out BETWEEN 0 AND 4294967295
         AND latency_ms BETWEEN 0 AND 4294967295
         AND conversation_id IN (SELECT id FROM chat_conversation WHERE id IS NOT NULL)
         AND (author_user_id IS NULL OR author_user_id IN (SELECT id FROM chat_user WHERE id IS NOT NULL)))
SELECT (SELECT coalesce(max(id), 0) FROM chat_message) + row_number() OVER (ORDER BY batch_no, line_no) AS id,
       conversation_id, lower(trim(role)) AS role, author_user_id, content, token_in, token_out, latency_ms, created_at
FROM ok
"""


# Daily per-model usage, kept current by merging.
DAILY_USAGE_COLUMNS = ["day", "model_id", "messages", "tokens_in", "tokens_out", "latency_ms_sum"]


def daily_model_usage(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """(day, model_id) aggregates of messages whose conversation exists."""
    per = messages.groupBy("conversation_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("token_in").alias("ti"), F.sum("token_out").alias("to"), F.sum("latency_ms").alias("ls")
    )
    conv = canonical_conversations(conversations).select(F.col("id").alias("conversation_id"), "model_id")
    return per.join(conv, "conversation_id").groupBy("day", "model_id").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.sum("ti").cast("bigint").alias("tokens_in"),
        F.sum("to").cast("bigint").alias("tokens_out"),
        F.sum("ls").cast("bigint").alias("latency_ms_sum"),
    )


def add_daily_usage(usage: DataFrame, more: DataFrame) -> DataFrame:
    """Two daily usage tables as one.  They hold a row for each day and model, however many messages there are."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in DAILY_USAGE_COLUMNS[2:]]
    return usage.select(*DAILY_USAGE_COLUMNS).unionByName(more.select(*DAILY_USAGE_COLUMNS)).groupBy("day", "model_id").agg(*sums)


def build_daily_usage(t: Telemetry, target: str) -> None:
    """Publish the aggregate of the current message table as a version of ``target``."""
    publish_tables(t.spark, target, {
        "daily_model_usage": daily_model_usage(t.canonical_message(), t.conversation).coalesce(1),
        "merged_batches": t.spark.createDataFrame([], "batch_no bigint"),
    })


def merge_daily_model_usage(t: Telemetry, target: str) -> DataFrame:
    """Merge the intake's accepted lines of not-yet-merged batches into the
    daily usage table that :func:`build_daily_usage` started in ``target``.

    The small table and the list of its batches are published together as a
    new version, so a merge that is stopped at any point has not happened, and
    no batch is added twice.  Returns the table."""
    spark, version = t.spark, current_version(t.spark, target)
    usage = spark.read.parquet(f"{version}/daily_model_usage.parquet").select(*DAILY_USAGE_COLUMNS)
    merged = spark.read.parquet(f"{version}/merged_batches.parquet")
    lines = distinct_lines(t.intake).join(merged, "batch_no", "left_anti")
    fresh = stored(lines.select("batch_no").distinct(), "fresh_batches")
    if fresh.isEmpty():
        return usage
    accepted = with_reasons(lines.join(fresh, "batch_no", "left_semi"), t.conversation, t.user).where(F.size("reasons") == 0)
    version = publish_tables(spark, target, {
        "daily_model_usage": add_daily_usage(usage, daily_model_usage(accepted, t.conversation)).coalesce(1),
        "merged_batches": merged.unionByName(fresh),
    })
    return spark.read.parquet(f"{version}/daily_model_usage.parquet").select(*DAILY_USAGE_COLUMNS)


MERGE_DAILY_MODEL_USAGE_SQL = f"""
WITH msg_v AS (SELECT DISTINCT * FROM chat_message),
msg AS (SELECT * FROM msg_v WHERE id IN (SELECT id FROM msg_v GROUP BY id HAVING count(*) = 1)),
conv AS (SELECT DISTINCT * FROM chat_conversation),
new AS ({INGEST_MESSAGE_BATCHES_SQL}),
allm AS (SELECT conversation_id, token_in, token_out, latency_ms, created_at FROM msg
         UNION ALL SELECT conversation_id, token_in, token_out, latency_ms, created_at FROM new)
SELECT CAST(m.created_at AS DATE) AS day, c.model_id, count(*) AS messages, sum(m.token_in) AS tokens_in,
       sum(m.token_out) AS tokens_out, sum(m.latency_ms) AS latency_ms_sum
FROM allm m JOIN conv c ON c.id = m.conversation_id
GROUP BY 1, 2
"""
