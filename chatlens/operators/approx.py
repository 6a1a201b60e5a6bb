"""Estimates with bounded error for very large inputs, and sampling.

Distinct counts use HyperLogLog++ (relative standard deviation 1%); rank
statistics use Spark's mergeable quantile summaries with accuracy 10,000
(rank error at most 1/10,000).  Both keep a fixed-size state per group, so a
group holding a third of the rows costs the same memory as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.canonical import in_u32, norm_role, window_start
from chatlens.functions.grouping import uniform_draw
from chatlens.operators.reports import DEFAULT_AS_OF
from chatlens.operators.usage import with_model
from chatlens.sources.telemetry import Telemetry

RSD = 0.01
ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_daily_active_users(t: Telemetry, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Daily active users of the window, estimated with HyperLogLog++."""
    m = t.canonical_message(since=window_start(as_of, days)).where(norm_role() == "user")
    return m.groupBy(F.to_date("created_at").alias("day")).agg(
        F.approx_count_distinct("author_user_id", RSD).alias("active_users")
    )


def approx_latency_percentiles(t: Telemetry) -> DataFrame:
    """Median, 90th and 99th latency percentile per model, each an actual
    latency within 1/10,000 rank error."""
    lat = with_model(t, t.canonical_message().where(in_u32("latency_ms")).select("conversation_id", "latency_ms"))
    q = F.percentile_approx("latency_ms", QUANTILES, ACCURACY)
    return lat.groupBy("model_id").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "model_id", "messages", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])]
    )


def approx_distinct_authors_by_model(t: Telemetry) -> DataFrame:
    """Distinct authors of user-role messages per (month, model), estimated."""
    m = t.canonical_message().where((norm_role() == "user") & F.col("author_user_id").isNotNull())
    pairs = m.select("conversation_id", "author_user_id", F.trunc(F.to_date("created_at"), "month").alias("month")).distinct()
    joined = with_model(t, pairs)
    return joined.groupBy("month", "model_id").agg(
        F.approx_count_distinct("author_user_id", RSD).alias("authors")
    )


def approx_top_conversations(t: Telemetry, k: int = 20) -> DataFrame:
    """The k busiest conversations by message count.

    A partially aggregated count per conversation is one shuffle of one row
    per (task, conversation) and is exact, so it meets any error bound; the
    top k is then a distributed take-ordered.
    """
    counts = t.canonical_message().groupBy("conversation_id").agg(F.count(F.lit(1)).alias("messages"))
    return counts.orderBy(F.desc("messages"), F.asc("conversation_id")).limit(k)


APPROX_TOP_CONVERSATIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM chat_message),
m AS (SELECT * FROM v WHERE id IN (SELECT id FROM v GROUP BY id HAVING count(*) = 1))
SELECT conversation_id, count(*) AS messages FROM m GROUP BY 1 ORDER BY messages DESC, conversation_id LIMIT 20
"""


def sample_messages_by_model(t: Telemetry, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each message independently with probability ``fraction``, decided by a
    hash of (seed, id), so every stratum is sampled at the same rate and the
    sample is the same on any cluster."""
    m = t.canonical_message()
    picked = m.where(uniform_draw(seed, "id") < F.lit(fraction))
    return with_model(t, picked, "left").select("id", "model_id", "conversation_id", "role", "latency_ms", "created_at")


def approx_conversation_length_quantiles(t: Telemetry) -> DataFrame:
    """Quantiles of messages per conversation (0 included) for each model."""
    counts = t.canonical_message().groupBy(F.col("conversation_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    conv = t.canonical_conversation().select("id", "model_id")
    lengths = conv.join(counts, "id", "left").select("model_id", F.coalesce("n", F.lit(0)).alias("n"))
    q = F.percentile_approx("n", QUANTILES, ACCURACY)
    return lengths.groupBy("model_id").agg(F.count(F.lit(1)).alias("conversations"), q.alias("q")).select(
        "model_id", "conversations", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )
