"""Continuous versions of the message jobs.

Every job reads its source with ``readStream``, keeps its progress and state
in a checkpoint folder, and writes its result table from ``foreachBatch``
in a way that is idempotent per batch id, so a restart resumes where the last
committed batch ended without losing or repeating rows.

Exact re-deliveries are recognised by a SHA-256 digest of the whole row, so
the deduplication state holds 64 characters per distinct row rather than the
row (message text can be 64 KB).  Late rows are never dropped: the jobs keep
no watermark, and aggregates run in complete mode over keys the calendar
bounds (days, hours, five-minute windows) or the account count bounds.

``run_to_end`` drives a query with ``availableNow``: it processes everything
present and stops, which is how batch schedulers run streams.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schema as S
from chatlens.functions.canonical import canonical_conversations, norm_role, window_start
from chatlens.functions.grouping import bucketed_sessions
from chatlens.functions.validation import with_reasons
from chatlens.plans.ingest import LINE_COLUMNS, MessageLog, path_exists

BATCH_BYTES = 16 << 30  # of files that a batch reads
SESSION_BUCKETS = 64  # conversation buckets of the session result


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the whole row; equal rows (nulls equal) share a digest."""
    whole = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), whole), 256)


def read_stream(spark: SparkSession, folder: str, table: str, struct) -> DataFrame:
    """Stream the Parquet files of ``table``: one file under ``folder``, or a folder of part files.

    A batch takes as many files as fit into ``BATCH_BYTES``, and at least one.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = spark.readStream.schema(S.readable(struct)).option("maxBytesPerTrigger", BATCH_BYTES)
    if files.getFileStatus(path).isDirectory():
        return stream.parquet(path.toString())
    return stream.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def distinct_rows(stream: DataFrame) -> DataFrame:
    """Each distinct row once, however late its copies arrive."""
    return stream.withColumn("_digest", row_digest(stream.columns)).dropDuplicates(["_digest"]).drop("_digest")


def run_to_end(query_builder, checkpoint: str) -> None:
    """Start a stream that processes all available input, then wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that replaces the result table with the batch's
    complete result (idempotent when a batch is re-run)."""

    def sink(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)

    return sink


def _complete(spark: SparkSession, aggregated: DataFrame, out: str, post=None) -> DataFrame:
    """Run a complete-mode aggregate, replacing the result table each batch
    (optionally filtered by ``post``); returns the final result."""
    result = f"{out}/result"
    write = overwrite_each_batch(result)

    def sink(df: DataFrame, epoch_id: int) -> None:
        write(df if post is None else post(df), epoch_id)

    run_to_end(aggregated.writeStream.outputMode("complete").foreachBatch(sink), f"{out}/checkpoint")
    return spark.read.parquet(result)


def stream_daily_active_users(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Daily distinct authors of user-role messages, kept current as messages
    arrive; a late row counts in the day it is stamped with."""
    msgs = read_stream(spark, folder, "chat_message", S.MESSAGE).where(norm_role() == "user")
    pairs = msgs.select(F.to_date("created_at").alias("day"), "author_user_id").dropDuplicates(["day", "author_user_id"])
    daily = pairs.groupBy("day").agg(F.count("author_user_id").alias("active_users"))
    return _complete(spark, daily, out)


def _with_conversation(spark: SparkSession, folder: str, msgs: DataFrame, *cols: str) -> DataFrame:
    conv = canonical_conversations(spark.read.schema(S.readable(S.CONVERSATION)).parquet(f"{folder}/chat_conversation.parquet"))
    return msgs.join(conv.select(F.col("id").alias("conversation_id"), *cols), "conversation_id")


def stream_hourly_model_usage(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Per (hour, model): messages, token sums and mean latency, counting each
    distinct row once."""
    msgs = distinct_rows(read_stream(spark, folder, "chat_message", S.MESSAGE))
    joined = _with_conversation(spark, folder, msgs.drop("content"), "model_id")
    hourly = joined.groupBy(F.window("created_at", "1 hour").alias("hour"), "model_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("token_in").alias("tokens_in"),
        F.sum("token_out").alias("tokens_out"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )
    return _complete(spark, hourly.select(F.col("hour.start").alias("hour_start"), *hourly.columns[1:]), out)


def stream_latency_alerts(
    spark: SparkSession, folder: str, out: str, threshold_ms: float = 5000, min_messages: int = 5
) -> DataFrame:
    """Five-minute windows per model whose mean latency is above
    ``threshold_ms`` over at least ``min_messages`` messages."""
    msgs = distinct_rows(read_stream(spark, folder, "chat_message", S.MESSAGE))
    joined = _with_conversation(spark, folder, msgs.drop("content"), "model_id")
    windows = joined.groupBy(F.window("created_at", "5 minutes").alias("w"), "model_id").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("latency_ms").alias("avg_latency_ms")
    )

    def alerts(df: DataFrame) -> DataFrame:
        return df.where((F.col("messages") >= min_messages) & (F.col("avg_latency_ms") > threshold_ms)).select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"), "model_id", "messages", "avg_latency_ms"
        )

    return _complete(spark, windows, out, post=alerts)


def stream_running_token_totals(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Running totals per conversation owner, each distinct row once."""
    msgs = distinct_rows(read_stream(spark, folder, "chat_message", S.MESSAGE))
    joined = _with_conversation(spark, folder, msgs.drop("content"), "user_id")
    totals = joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("token_in").alias("tokens_in"),
        F.sum("token_out").alias("tokens_out"),
        F.max("created_at").alias("last_message_at"),
    )
    return _complete(spark, totals, out)


def stream_message_dedupe(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Append each distinct row of the message stream once to a Parquet table
    (the file sink commits each batch exactly once)."""
    rows = distinct_rows(read_stream(spark, folder, "chat_message", S.MESSAGE))
    run_to_end(rows.writeStream.format("parquet").option("path", f"{out}/rows").outputMode("append"), f"{out}/checkpoint")
    return spark.read.schema(S.readable(S.MESSAGE)).parquet(f"{out}/rows")


def stream_conversation_sessions(
    spark: SparkSession, folder: str, out: str, gap_minutes: int = 30, buckets: int = SESSION_BUCKETS
) -> DataFrame:
    """Activity sessions per conversation, kept equal to sessions over all
    rows seen so far.

    Each batch stores its new distinct (conversation, time) rows under its
    batch id, then recomputes the sessions of the conversation buckets it
    touched and replaces only those buckets of the result."""
    gap = gap_minutes * 60
    msgs = distinct_rows(read_stream(spark, folder, "chat_message", S.MESSAGE)).select(
        "conversation_id", "created_at", F.pmod(F.xxhash64("conversation_id"), F.lit(buckets)).alias("cbucket")
    )
    events_path, sessions_path = f"{out}/events", f"{out}/sessions"

    def sink(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("cbucket").parquet(f"{events_path}/batch={epoch_id}")
        touched = [r.cbucket for r in batch.select("cbucket").distinct().collect()]
        if not touched:
            return
        events = spark.read.parquet(events_path).where(F.col("cbucket").isin(touched))
        # Same instant twice is one event for session bounds, but counts twice.
        sessions = bucketed_sessions(events, "conversation_id", "created_at", gap).groupBy(
            "conversation_id", "session_start"
        ).agg(F.max("_last").alias("session_end"), F.sum("_n").cast("bigint").alias("messages"))
        sessions = sessions.withColumn("cbucket", F.pmod(F.xxhash64("conversation_id"), F.lit(buckets)))
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            sessions.write.mode("overwrite").partitionBy("cbucket").parquet(sessions_path)
        finally:
            spark.conf.unset("spark.sql.sources.partitionOverwriteMode")

    run_to_end(msgs.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return spark.read.parquet(sessions_path).select("conversation_id", "session_start", "session_end", "messages")


def _saved_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as it was when ``path`` was first written to the end."""
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_intake_ingest(spark: SparkSession, folder: str, message: DataFrame, out: str) -> DataFrame:
    """Ingest intake lines continuously into a message log over ``message``.

    Lines are deduplicated on (batch_no, line_no) in the stream state, so a
    re-sent line adds nothing whenever it arrives.  Each micro-batch is a log
    run named by its batch id, committed by the log; a batch re-run after a
    failure commits a new attempt only if the earlier one never committed.
    Ids are ``m + batch_no * 2**32 + line_no`` (m = the largest id when the
    stream first starts): unique, increasing with (batch_no, line_no), with
    gaps; a line number beyond 32 bits is an error.  Lines are validated
    against the conversation and user tables as they stood then; a restart
    reads what the first start saved."""
    log = MessageLog(spark, message, f"{out}/log")
    saved = lambda df, name: _saved_once(df, f"{out}/start/{name}")
    base = saved(message.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")), "largest_id").first()[0]
    conv = spark.read.schema(S.readable(S.CONVERSATION)).parquet(f"{folder}/chat_conversation.parquet").select("id").distinct()
    users = spark.read.schema(S.readable(S.USER)).parquet(f"{folder}/chat_user.parquet").select("id").distinct()
    conv, users = saved(conv, "conversations"), saved(users, "users")
    lines = read_stream(spark, folder, "message_intake", S.INTAKE).dropDuplicates(["batch_no", "line_no"])

    def sink(batch: DataFrame, epoch_id: int) -> None:
        run = f"epoch{epoch_id}"
        if log.loaded_batches().where(F.col("run") == run).limit(1).count():
            return
        judged = with_reasons(batch, conv, users).checkpoint(eager=True)
        accepted = judged.where(F.size("reasons") == 0).select(*LINE_COLUMNS).withColumn("role", norm_role())
        line = F.when(F.col("line_no") < 1 << 32, F.col("line_no")).otherwise(F.raise_error(F.lit("a batch has too many lines")).cast("bigint"))
        ids = F.lit(base) + F.col("batch_no") * F.lit(1 << 32) + line
        log.write_attempt(
            run,
            accepted.withColumn("id", ids.cast("bigint")).select(*S.MESSAGE_COLUMNS, "batch_no", "line_no"),
            judged.where(F.size("reasons") > 0).select("batch_no", "line_no", "reasons"),
            batch.select("batch_no").distinct(),
        )

    run_to_end(lines.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return log.appended()


ID_RANGE = 1 << 20


def late_arrivals(message: DataFrame, allowed_seconds: int = 3600, as_of="2026-01-01") -> DataFrame:
    """Rows stamped more than ``allowed_seconds`` before the newest time seen
    among rows with a smaller id (arrival order is id order).  Rows stamped on
    ``as_of`` or later are left out: their clock was wrong.

    The running maximum is computed per range of 2**20 consecutive ids and
    carried across ranges with a window over one row per range, so no task
    orders more than one id range.
    """
    rows = message.where(F.col("created_at") < window_start(as_of, 0)).select("id", "conversation_id", "created_at", row_digest(S.MESSAGE_COLUMNS).alias("_d")).distinct()
    rows = rows.withColumn("_range", F.floor(F.col("id") / ID_RANGE).cast("bigint"))
    from pyspark.sql import Window

    before_in_range = Window.partitionBy("_range").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    ranged = rows.withColumn("_local", F.max("created_at").over(before_in_range))
    ranges = rows.groupBy("_range").agg(F.max("created_at").alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("_range", F.max("_range_max").over(earlier).alias("_carry"))
    seen = ranged.join(carried, "_range").withColumn("max_seen_before", F.greatest("_local", "_carry"))
    late = seen.where(F.col("created_at") < F.timestamp_add("SECOND", F.lit(-allowed_seconds), F.col("max_seen_before")))
    return late.select(
        "id",
        "conversation_id",
        "created_at",
        "max_seen_before",
        F.timestamp_diff("SECOND", F.col("created_at"), F.col("max_seen_before")).alias("lateness_seconds"),
    )


STREAM_LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT * FROM chat_message WHERE created_at < DATE '2026-01-01'),
s AS (SELECT id, conversation_id, created_at,
             (SELECT max(created_at) FROM d d2 WHERE d2.id < d.id) AS max_seen_before FROM d)
SELECT id, conversation_id, created_at, max_seen_before, date_diff('second', created_at, max_seen_before) AS lateness_seconds
FROM s WHERE created_at < max_seen_before - INTERVAL 1 HOUR
"""

STREAM_DAILY_ACTIVE_USERS_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(DISTINCT author_user_id) AS active_users
FROM chat_message WHERE lower(trim(role)) = 'user' GROUP BY 1
"""

_DISTINCT_WITH_CONV = """
WITH d AS (SELECT DISTINCT * FROM chat_message),
c AS (SELECT DISTINCT * FROM chat_conversation),
j AS (SELECT d.*, c.model_id, c.user_id FROM d JOIN c ON c.id = d.conversation_id)
"""

STREAM_HOURLY_MODEL_USAGE_SQL = _DISTINCT_WITH_CONV + """
SELECT date_trunc('hour', created_at) AS hour_start, model_id, count(*) AS messages, sum(token_in) AS tokens_in,
       sum(token_out) AS tokens_out, avg(latency_ms) AS avg_latency_ms
FROM j GROUP BY 1, 2
"""

STREAM_LATENCY_ALERTS_SQL = _DISTINCT_WITH_CONV + """
SELECT time_bucket(INTERVAL 5 MINUTE, created_at) AS window_start, model_id, count(*) AS messages,
       avg(latency_ms) AS avg_latency_ms
FROM j GROUP BY 1, 2 HAVING count(*) >= 5 AND avg(latency_ms) > 5000
"""

STREAM_RUNNING_TOKEN_TOTALS_SQL = _DISTINCT_WITH_CONV + """
SELECT user_id, count(*) AS messages, sum(token_in) AS tokens_in, sum(token_out) AS tokens_out,
       max(created_at) AS last_message_at
FROM j GROUP BY 1
"""

STREAM_MESSAGE_DEDUPE_SQL = "SELECT DISTINCT * FROM chat_message"

STREAM_CONVERSATION_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM chat_message),
g AS (SELECT conversation_id, created_at,
             CASE WHEN lag(created_at) OVER w IS NULL OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS s
      FROM d WINDOW w AS (PARTITION BY conversation_id ORDER BY created_at)),
n AS (SELECT *, sum(s) OVER (PARTITION BY conversation_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT conversation_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS messages
FROM n GROUP BY conversation_id, sid
"""


STREAM_INTAKE_INGEST_SQL = """
WITH lines AS (SELECT DISTINCT ON (batch_no, line_no) * FROM message_intake),
ok AS (SELECT * FROM lines
       WHERE lower(trim(role)) IN ('user', 'assistant') AND content IS NOT NULL
         AND octet_length(encode(content)) <= 65535
         AND token_in BETWEEN 0 AND 4294967295 AND token_out BETWEEN 0 AND 4294967295
         AND latency_ms BETWEEN 0 AND 4294967295
         AND conversation_id IN (SELECT id FROM chat_conversation WHERE id IS NOT NULL)
         AND (author_user_id IS NULL OR author_user_id IN (SELECT id FROM chat_user WHERE id IS NOT NULL)))
SELECT (SELECT coalesce(max(id), 0) FROM chat_message) + batch_no * 4294967296 + line_no AS id,
       conversation_id, lower(trim(role)) AS role, author_user_id, content, token_in, token_out, latency_ms, created_at
FROM ok
"""
