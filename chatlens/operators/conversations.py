"""Conversation-level analytics.

Ordering problems inside a conversation (gaps between turns, the prompt an
answer responds to) are solved in runs: the turns are range-partitioned by
conversation and time, so that the busiest conversation, with about a tenth of
all rows, spreads over many runs.  Their edges are stitched with a window over
one row per (conversation, run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.canonical import norm_role, seconds_between
from chatlens.functions.grouping import nearest_rank, top_k_per_group
from chatlens.operators.reports import CANONICAL_CTES
from chatlens.session import stored
from chatlens.sources.telemetry import Telemetry


def conversation_summary(t: Telemetry) -> DataFrame:
    """One row per conversation: turns by role, time span, tokens, mean latency."""
    msgs = t.canonical_message().withColumn("role", norm_role())
    per_conv = msgs.groupBy(F.col("conversation_id").alias("id")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("role") == "user").alias("user_turns"),
        F.count_if(F.col("role") == "assistant").alias("assistant_turns"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.sum(F.col("token_in") + F.col("token_out")).alias("tokens"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )
    conv = t.canonical_conversation().select("id", "user_id", "model_id")
    return conv.join(per_conv, "id", "left").select(
        F.col("id").alias("conversation_id"),
        "user_id",
        "model_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("messages", "user_turns", "assistant_turns")],
        "first_at",
        "last_at",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        "avg_latency_ms",
    )


CONVERSATION_SUMMARY_SQL = f"""
WITH {CANONICAL_CTES},
p AS (SELECT conversation_id, count(*) AS messages,
             count(*) FILTER (WHERE lower(trim(role)) = 'user') AS user_turns,
             count(*) FILTER (WHERE lower(trim(role)) = 'assistant') AS assistant_turns,
             min(created_at) AS first_at, max(created_at) AS last_at,
             sum(token_in + token_out) AS tokens, avg(latency_ms) AS avg_latency_ms
      FROM msg GROUP BY 1)
SELECT c.id AS conversation_id, c.user_id, c.model_id, coalesce(p.messages, 0) AS messages,
       coalesce(p.user_turns, 0) AS user_turns, coalesce(p.assistant_turns, 0) AS assistant_turns,
       p.first_at, p.last_at, coalesce(p.tokens, 0) AS tokens, p.avg_latency_ms
FROM conv c LEFT JOIN p ON p.conversation_id = c.id
"""


def _lengths(t: Telemetry) -> DataFrame:
    """(conversation id, model_id, messages) for every distinct conversation,
    0 included."""
    counts = t.canonical_message().groupBy(F.col("conversation_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    conv = t.canonical_conversation().select("id", "model_id")
    return conv.join(counts, "id", "left").select("id", "model_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("messages"))


def conversation_length_histogram(t: Telemetry) -> DataFrame:
    """How many conversations have each message count (0 included)."""
    counts = t.canonical_message().groupBy(F.col("conversation_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    ids = t.conversation.select("id").where(F.col("id").isNotNull()).distinct()
    lengths = ids.join(counts, "id", "left").select(F.coalesce("n", F.lit(0)).cast("bigint").alias("messages"))
    return lengths.groupBy("messages").agg(F.count(F.lit(1)).alias("conversations"))


CONVERSATION_LENGTH_HISTOGRAM_SQL = f"""
WITH {CANONICAL_CTES},
ids AS (SELECT DISTINCT id FROM chat_conversation WHERE id IS NOT NULL),
n AS (SELECT i.id, count(m.id) AS messages FROM ids i LEFT JOIN msg m ON m.conversation_id = i.id GROUP BY i.id)
SELECT messages, count(*) AS conversations FROM n GROUP BY messages
"""


def _in_runs(turns: DataFrame) -> DataFrame:
    """The turns, written in runs of (conversation_id, created_at, id) order
    that the column ``run`` numbers.  A run is a partition of that order."""
    ranged = turns.repartitionByRange("conversation_id", "created_at", "id")
    return stored(ranged.withColumn("run", F.spark_partition_id()), "turns")


def _turn_gaps(msgs: DataFrame) -> DataFrame:
    """(conversation_id, gap seconds) between consecutive turns ordered by
    (created_at, id), computed within runs and stitched across them."""
    m = _in_runs(msgs.select("conversation_id", "id", "created_at"))
    w_run = Window.partitionBy("conversation_id", "run").orderBy("created_at", "id")
    inner = m.select(
        "conversation_id", seconds_between(F.col("created_at"), F.lag("created_at").over(w_run)).alias("gap")
    ).where(F.col("gap").isNotNull())
    runs = m.groupBy("conversation_id", "run").agg(F.min("created_at").alias("_first"), F.max("created_at").alias("_last"))
    w_conv = Window.partitionBy("conversation_id").orderBy("run")
    across = runs.select(
        "conversation_id", seconds_between(F.col("_first"), F.lag("_last").over(w_conv)).alias("gap")
    ).where(F.col("gap").isNotNull())
    return inner.unionByName(across)


def conversation_gap_stats(t: Telemetry) -> DataFrame:
    """Per conversation with two or more turns: number of gaps, the longest
    and the lower median, in whole seconds."""
    gaps = _turn_gaps(t.canonical_message())
    value_counts = gaps.groupBy("conversation_id", "gap").agg(F.count(F.lit(1)).alias("c"))
    stats = nearest_rank(value_counts, ["conversation_id"], "gap", "c", {"median_gap_seconds": 0.5})
    longest = value_counts.groupBy("conversation_id").agg(F.max("gap").alias("max_gap_seconds"))
    return stats.join(longest, "conversation_id").select(
        "conversation_id",
        F.col("n").cast("bigint").alias("gaps"),
        F.col("max_gap_seconds").cast("bigint"),
        F.col("median_gap_seconds").cast("bigint"),
    )


CONVERSATION_GAP_STATS_SQL = f"""
WITH {CANONICAL_CTES},
g AS (SELECT conversation_id,
             date_diff('second', lag(created_at) OVER (PARTITION BY conversation_id ORDER BY created_at, id), created_at) AS gap
      FROM msg),
r AS (SELECT conversation_id, gap, row_number() OVER (PARTITION BY conversation_id ORDER BY gap) AS pos,
             count(*) OVER (PARTITION BY conversation_id) AS n
      FROM g WHERE gap IS NOT NULL)
SELECT conversation_id, max(n) AS gaps, max(gap) AS max_gap_seconds,
       max(gap) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_gap_seconds
FROM r GROUP BY conversation_id
"""


def daily_new_conversations_by_model(t: Telemetry) -> DataFrame:
    """Conversations started per day and model name (null for unknown models),
    with their distinct owners."""
    conv = t.canonical_conversation()
    models = t.model.select(F.col("id").alias("model_id"), F.col("name").alias("model"))
    return (
        conv.join(models, "model_id", "left")
        .groupBy(F.to_date("created_at").alias("day"), "model")
        .agg(F.count(F.lit(1)).alias("conversations"), F.count_distinct("user_id").alias("owners"))
    )


DAILY_NEW_CONVERSATIONS_BY_MODEL_SQL = f"""
WITH {CANONICAL_CTES}
SELECT CAST(c.created_at AS DATE) AS day, m.name AS model, count(*) AS conversations, count(DISTINCT c.user_id) AS owners
FROM conv c LEFT JOIN chat_model m ON m.id = c.model_id GROUP BY 1, 2
"""


def messages_before_conversation(t: Telemetry) -> DataFrame:
    """Distinct message rows stamped before their conversation started.
    Conflicting versions of an id are all kept."""
    versions = t.message.select(
        "id", "conversation_id", "role", "author_user_id", "token_in", "token_out", "latency_ms", "created_at",
        F.sha2(F.col("content"), 256).alias("_sha"),
    ).distinct()
    conv = t.canonical_conversation().select(
        F.col("id").alias("conversation_id"), F.col("created_at").alias("conversation_created_at")
    )
    return (
        versions.join(conv, "conversation_id")
        .where(F.col("created_at") < F.col("conversation_created_at"))
        .select(
            "id",
            "conversation_id",
            "created_at",
            "conversation_created_at",
            seconds_between(F.col("conversation_created_at"), F.col("created_at")).alias("lead_seconds"),
        )
    )


MESSAGES_BEFORE_CONVERSATION_SQL = f"""
WITH {CANONICAL_CTES}
SELECT m.id, m.conversation_id, m.created_at, c.created_at AS conversation_created_at,
       date_diff('second', m.created_at, c.created_at) AS lead_seconds
FROM msg_v m JOIN conv c ON c.id = m.conversation_id
WHERE m.created_at < c.created_at
"""


def foreign_author_share(t: Telemetry) -> DataFrame:
    """Per conversation: user-role messages, those written by someone other
    than the owner, those without an author, and the foreign share."""
    per_author = (
        t.canonical_message()
        .where(norm_role() == "user")
        .groupBy("conversation_id", "author_user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    conv = t.canonical_conversation().select(F.col("id").alias("conversation_id"), "user_id")
    joined = per_author.join(conv, "conversation_id")
    foreign = F.col("author_user_id").isNotNull() & (F.col("author_user_id") != F.col("user_id"))
    return (
        joined.groupBy("conversation_id")
        .agg(
            F.sum("n").alias("user_messages"),
            F.sum(F.when(foreign, F.col("n")).otherwise(0)).alias("foreign_messages"),
            F.sum(F.when(F.col("author_user_id").isNull(), F.col("n")).otherwise(0)).alias("unknown_author"),
        )
        .select(
            "conversation_id",
            F.col("user_messages").cast("bigint"),
            F.col("foreign_messages").cast("bigint"),
            F.col("unknown_author").cast("bigint"),
            (F.col("foreign_messages") / F.col("user_messages")).alias("foreign_share"),
        )
    )


FOREIGN_AUTHOR_SHARE_SQL = f"""
WITH {CANONICAL_CTES}
SELECT c.id AS conversation_id, count(*) AS user_messages,
       count(*) FILTER (WHERE m.author_user_id IS NOT NULL AND m.author_user_id <> c.user_id) AS foreign_messages,
       count(*) FILTER (WHERE m.author_user_id IS NULL) AS unknown_author,
       count(*) FILTER (WHERE m.author_user_id IS NOT NULL AND m.author_user_id <> c.user_id) / count(*) AS foreign_share
FROM msg m JOIN conv c ON c.id = m.conversation_id
WHERE lower(trim(m.role)) = 'user'
GROUP BY c.id
"""


def assistant_response_gaps(t: Telemetry) -> DataFrame:
    """For each assistant turn: the latest earlier user turn of the same
    conversation (by time, then id) and the seconds between them.

    The lookup runs within runs of turns; an answer whose prompt lies in an
    earlier run takes the last user turn carried forward over the runs."""
    turns = t.canonical_message().select("id", "conversation_id", norm_role().alias("role"), "created_at", "latency_ms")
    m = _in_runs(turns.where(F.col("role").isin("user", "assistant")))
    user_key = F.when(F.col("role") == "user", F.struct("created_at", "id"))
    w_run = Window.partitionBy("conversation_id", "run").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, -1)
    in_run = m.withColumn("_p", F.last(user_key, ignorenulls=True).over(w_run)).where(F.col("role") == "assistant")
    runs = m.groupBy("conversation_id", "run").agg(F.max(user_key).alias("_u"))
    w_runs = Window.partitionBy("conversation_id").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    carried = runs.select("conversation_id", "run", F.last("_u", ignorenulls=True).over(w_runs).alias("_prev"))
    joined = in_run.join(carried, ["conversation_id", "run"], "left")
    prompt = F.coalesce(F.col("_p"), F.col("_prev"))
    return joined.select(
        "id",
        "conversation_id",
        prompt["id"].alias("prompt_id"),
        seconds_between(F.col("created_at"), prompt["created_at"]).alias("gap_seconds"),
        "latency_ms",
    )


ASSISTANT_RESPONSE_GAPS_SQL = f"""
WITH {CANONICAL_CTES},
m AS (SELECT id, conversation_id, lower(trim(role)) AS role, created_at, latency_ms FROM msg),
a AS (SELECT * FROM m WHERE role = 'assistant'),
u AS (SELECT * FROM m WHERE role = 'user'),
p AS (SELECT a.id, arg_max(u.id, (u.created_at, u.id)) AS prompt_id, max(u.created_at) AS prompt_at
      FROM a JOIN u ON u.conversation_id = a.conversation_id
       AND (u.created_at < a.created_at OR (u.created_at = a.created_at AND u.id < a.id))
      GROUP BY a.id)
SELECT a.id, a.conversation_id, p.prompt_id, date_diff('second', p.prompt_at, a.created_at) AS gap_seconds, a.latency_ms
FROM a LEFT JOIN p ON p.id = a.id
"""


def top_conversations_per_model(t: Telemetry, k: int = 5) -> DataFrame:
    """The k conversations with most tokens per model (ties: smaller id)."""
    tokens = t.canonical_message().groupBy("conversation_id").agg(
        F.sum(F.col("token_in") + F.col("token_out")).alias("tokens")
    )
    conv = t.canonical_conversation().select(F.col("id").alias("conversation_id"), "model_id")
    ranked = top_k_per_group(
        tokens.join(conv, "conversation_id"), ["model_id"], [F.desc("tokens"), F.asc("conversation_id")], k, "conversation_id"
    )
    return ranked.select("model_id", F.col("rank").cast("int"), "conversation_id", F.col("tokens").cast("bigint"))


TOP_CONVERSATIONS_PER_MODEL_SQL = f"""
WITH {CANONICAL_CTES},
tk AS (SELECT c.model_id, c.id AS conversation_id, sum(m.token_in + m.token_out) AS tokens
       FROM msg m JOIN conv c ON c.id = m.conversation_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY tokens DESC, conversation_id) AS rank FROM tk)
SELECT model_id, CAST(rank AS INTEGER) AS rank, conversation_id, tokens FROM r WHERE rank <= 5
"""
