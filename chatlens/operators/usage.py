"""Model, token and latency usage.

Additive measures are pre-aggregated per conversation (and the needed time
grain) before the conversation join, so the join sees one row per
conversation and period instead of every message.  Measures that need each
message's model (standard deviations, percentiles, text sizes) join messages
to conversations directly and rely on adaptive skew-join splitting for the
busiest conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens import schema as S
from chatlens.functions.canonical import (
    canonical_messages,
    in_u32,
    norm_role,
    stripped,
    window_start,
)
from chatlens.functions.grouping import nearest_rank, top_k_per_group
from chatlens.operators.reports import CANONICAL_CTES, DEFAULT_AS_OF
from chatlens.sources.telemetry import Telemetry


def _conv(t: Telemetry, *cols: str) -> DataFrame:
    return t.canonical_conversation().select(F.col("id").alias("conversation_id"), *cols)


def with_model(t: Telemetry, msgs: DataFrame, how: str = "inner") -> DataFrame:
    """Messages with their conversation's model_id."""
    return msgs.join(_conv(t, "model_id"), "conversation_id", how)


def _month(col: str = "created_at") -> Column:
    return F.trunc(F.to_date(col), "month")


def monthly_tokens_per_user(t: Telemetry) -> DataFrame:
    """Messages and token sums per (month, owner, model) for metering; token
    values outside 0..4294967295 are skipped."""
    msgs = t.canonical_message().where(in_u32("token_in") & in_u32("token_out"))
    per = msgs.groupBy("conversation_id", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("token_in").alias("ti"), F.sum("token_out").alias("to")
    )
    return (
        per.join(_conv(t, "user_id", "model_id"), "conversation_id")
        .groupBy("month", "user_id", "model_id")
        .agg(
            F.sum("n").cast("bigint").alias("messages"),
            F.sum("ti").cast("bigint").alias("tokens_in"),
            F.sum("to").cast("bigint").alias("tokens_out"),
        )
    )


MONTHLY_TOKENS_PER_USER_SQL = f"""
WITH {CANONICAL_CTES}
SELECT CAST(date_trunc('month', m.created_at) AS DATE) AS month, c.user_id, c.model_id, count(*) AS messages,
       sum(m.token_in) AS tokens_in, sum(m.token_out) AS tokens_out
FROM msg m JOIN conv c ON c.id = m.conversation_id
WHERE m.token_in BETWEEN 0 AND 4294967295 AND m.token_out BETWEEN 0 AND 4294967295
GROUP BY 1, 2, 3
"""


def _per_conv_day(t: Telemetry) -> DataFrame:
    return t.canonical_message().groupBy("conversation_id", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("token_in").alias("ti"), F.sum("token_out").alias("to")
    )


def daily_tokens_by_provider(t: Telemetry) -> DataFrame:
    """Messages and tokens in and out per (day, provider), values as stored."""
    models = t.model.select(F.col("id").alias("model_id"), "provider")
    return (
        _per_conv_day(t)
        .join(_conv(t, "model_id"), "conversation_id")
        .join(models, "model_id")
        .groupBy("day", "provider")
        .agg(
            F.sum("n").cast("bigint").alias("messages"),
            F.sum("ti").cast("bigint").alias("tokens_in"),
            F.sum("to").cast("bigint").alias("tokens_out"),
        )
    )


DAILY_TOKENS_BY_PROVIDER_SQL = f"""
WITH {CANONICAL_CTES}
SELECT CAST(m.created_at AS DATE) AS day, mo.provider, count(*) AS messages, sum(m.token_in) AS tokens_in,
       sum(m.token_out) AS tokens_out
FROM msg m JOIN conv c ON c.id = m.conversation_id JOIN chat_model mo ON mo.id = c.model_id
GROUP BY 1, 2
"""


def model_daily_share(t: Telemetry) -> DataFrame:
    """Each model's share of the day's messages (shares of a day sum to 1)."""
    per = (
        _per_conv_day(t)
        .join(_conv(t, "model_id"), "conversation_id")
        .groupBy("day", "model_id")
        .agg(F.sum("n").cast("bigint").alias("messages"))
    )
    # One row per (day, model): the day window holds at most the model count.
    day = Window.partitionBy("day")
    return per.withColumn("share", F.col("messages") / F.sum("messages").over(day))


MODEL_DAILY_SHARE_SQL = f"""
WITH {CANONICAL_CTES},
p AS (SELECT CAST(m.created_at AS DATE) AS day, c.model_id, count(*) AS messages
      FROM msg m JOIN conv c ON c.id = m.conversation_id GROUP BY 1, 2)
SELECT day, model_id, messages, messages / sum(messages) OVER (PARTITION BY day) AS share FROM p
"""


def token_ratio_by_model(t: Telemetry) -> DataFrame:
    """Completion tokens per prompt token on assistant turns, per model: the
    ratio of sums and the mean of per-message ratios."""
    msgs = t.canonical_message().where(
        (norm_role() == "assistant") & F.col("token_in").between(1, S.U32_MAX) & in_u32("token_out")
    )
    per = msgs.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("token_in").alias("si"),
        F.sum("token_out").alias("so"),
        F.sum(F.col("token_out") / F.col("token_in")).alias("sr"),
    )
    return (
        per.join(_conv(t, "model_id"), "conversation_id")
        .groupBy("model_id")
        .agg(F.sum("n").alias("n"), F.sum("si").alias("si"), F.sum("so").alias("so"), F.sum("sr").alias("sr"))
        .select(
            "model_id",
            F.col("n").cast("bigint").alias("messages"),
            F.col("si").cast("bigint").alias("sum_in"),
            F.col("so").cast("bigint").alias("sum_out"),
            (F.col("so") / F.col("si")).alias("ratio"),
            (F.col("sr") / F.col("n")).alias("mean_ratio"),
        )
    )


TOKEN_RATIO_BY_MODEL_SQL = f"""
WITH {CANONICAL_CTES}
SELECT c.model_id, count(*) AS messages, sum(m.token_in) AS sum_in, sum(m.token_out) AS sum_out,
       sum(m.token_out) / sum(m.token_in) AS ratio, avg(m.token_out / m.token_in) AS mean_ratio
FROM msg m JOIN conv c ON c.id = m.conversation_id
WHERE lower(trim(m.role)) = 'assistant' AND m.token_in BETWEEN 1 AND 4294967295 AND m.token_out BETWEEN 0 AND 4294967295
GROUP BY 1
"""


def token_rollup(t: Telemetry) -> DataFrame:
    """Messages and tokens by (provider, model, month) with subtotals per
    (provider, month), per provider and a grand total."""
    per = t.canonical_message().groupBy("conversation_id", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("token_in") + F.col("token_out")).alias("tk")
    )
    models = t.model.select(F.col("id").alias("model_id"), F.col("name").alias("model"), "provider")
    joined = per.join(_conv(t, "model_id"), "conversation_id").join(models, "model_id")
    rolled = joined.rollup("provider", "month", "model").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.sum("tk").cast("bigint").alias("tokens"),
        F.grouping_id("provider", "month", "model").alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "provider_model_month")
        .when(F.col("_g") == 1, "provider_month")
        .when(F.col("_g") == 3, "provider")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "provider", "model", "month", "messages", "tokens")


TOKEN_ROLLUP_SQL = f"""
WITH {CANONICAL_CTES},
j AS (SELECT mo.provider, mo.name AS model, CAST(date_trunc('month', m.created_at) AS DATE) AS month,
             m.token_in + m.token_out AS tk
      FROM msg m JOIN conv c ON c.id = m.conversation_id JOIN chat_model mo ON mo.id = c.model_id)
SELECT CASE grouping(provider, month, model) WHEN 0 THEN 'provider_model_month' WHEN 1 THEN 'provider_month'
            WHEN 3 THEN 'provider' ELSE 'total' END AS level,
       provider, model, month, count(*) AS messages, sum(tk) AS tokens
FROM j GROUP BY ROLLUP (provider, month, model)
"""


def country_model_matrix(t: Telemetry, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Recent messages per owner country, one column per model id 1..8 and a
    total over all models."""
    recent = t.canonical_message(since=window_start(as_of, days))
    per = recent.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("n"))
    users = t.canonical_user().select(F.col("id").alias("user_id"), F.upper(stripped("country")).alias("country"))
    joined = per.join(_conv(t, "user_id", "model_id"), "conversation_id").join(users, "user_id")
    cells = [F.sum(F.when(F.col("model_id") == i, F.col("n")).otherwise(0)).cast("bigint").alias(f"m{i}") for i in range(1, 9)]
    return joined.groupBy("country").agg(*cells, F.sum("n").cast("bigint").alias("total"))


COUNTRY_MODEL_MATRIX_SQL = f"""
WITH {CANONICAL_CTES}
SELECT upper(trim(u.country)) AS country,
  {", ".join(f"count(*) FILTER (WHERE c.model_id = {i}) AS m{i}" for i in range(1, 9))},
  count(*) AS total
FROM msg m JOIN conv c ON c.id = m.conversation_id JOIN usr u ON u.id = c.user_id
WHERE m.created_at >= TIMESTAMP '2025-12-02 00:00:00'
GROUP BY 1
"""


def top_owners_per_country(t: Telemetry, k: int = 3) -> DataFrame:
    """The k owners with most messages in their conversations, per country."""
    per = t.canonical_message().groupBy("conversation_id").agg(F.count(F.lit(1)).alias("n"))
    owners = per.join(_conv(t, "user_id"), "conversation_id").groupBy("user_id").agg(F.sum("n").alias("messages"))
    users = t.canonical_user().where(F.col("country").isNotNull()).select(
        F.col("id").alias("user_id"), F.upper(stripped("country")).alias("country")
    )
    ranked = top_k_per_group(
        owners.join(users, "user_id"), ["country"], [F.desc("messages"), F.asc("user_id")], k, "user_id"
    )
    return ranked.select("country", F.col("rank").cast("int"), "user_id", F.col("messages").cast("bigint"))


TOP_OWNERS_PER_COUNTRY_SQL = f"""
WITH {CANONICAL_CTES},
o AS (SELECT upper(trim(u.country)) AS country, u.id AS user_id, count(*) AS messages
      FROM msg m JOIN conv c ON c.id = m.conversation_id JOIN usr u ON u.id = c.user_id
      WHERE u.country IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY messages DESC, user_id) AS rank FROM o)
SELECT country, CAST(rank AS INTEGER) AS rank, user_id, messages FROM r WHERE rank <= 3
"""


def _latency_by_model(t: Telemetry) -> DataFrame:
    msgs = t.canonical_message().where(in_u32("latency_ms"))
    return with_model(t, msgs.select("id", "conversation_id", "latency_ms"))


def _latency_counts(t: Telemetry) -> DataFrame:
    """(model_id, latency_ms, c): how many messages of each model have each
    latency.  Counted per conversation first, so the join carries one row per
    (conversation, distinct latency)."""
    per_conv = (
        t.canonical_message()
        .where(in_u32("latency_ms"))
        .groupBy("conversation_id", "latency_ms")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return with_model(t, per_conv).groupBy("model_id", "latency_ms").agg(F.sum("c").alias("c"))


def latency_percentiles_by_model(t: Telemetry) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile and maximum of
    latency per model, from per-value counts."""
    counts = _latency_counts(t)
    q = nearest_rank(counts, ["model_id"], "latency_ms", "c", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99})
    top = counts.groupBy("model_id").agg(F.max("latency_ms").alias("max_ms"))
    return q.join(top, "model_id").select(
        "model_id", F.col("n").cast("bigint").alias("messages"), "p50_ms", "p90_ms", "p99_ms", "max_ms"
    )


LATENCY_PERCENTILES_BY_MODEL_SQL = f"""
WITH {CANONICAL_CTES},
l AS (SELECT c.model_id, m.latency_ms FROM msg m JOIN conv c ON c.id = m.conversation_id
      WHERE m.latency_ms BETWEEN 0 AND 4294967295),
r AS (SELECT model_id, latency_ms, row_number() OVER (PARTITION BY model_id ORDER BY latency_ms) AS pos,
             count(*) OVER (PARTITION BY model_id) AS n FROM l)
SELECT model_id, max(n) AS messages,
  max(latency_ms) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_ms,
  max(latency_ms) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_ms,
  max(latency_ms) FILTER (WHERE pos = CAST(ceil(0.99 * n) AS BIGINT)) AS p99_ms,
  max(latency_ms) AS max_ms
FROM r GROUP BY model_id
"""

# Latency histogram buckets: (label, inclusive lower bound); the first has none.
LATENCY_BUCKETS = [
    ("<0", None),
    ("0-499", 0),
    ("500-999", 500),
    ("1000-1999", 1000),
    ("2000-3999", 2000),
    ("4000-7999", 4000),
    ("8000-29999", 8000),
    ("30000+", 30000),
]


def _bucket_label(col: str) -> Column:
    expr = F.lit(LATENCY_BUCKETS[0][0])
    for label, lower in LATENCY_BUCKETS[1:]:
        expr = F.when(F.col(col) >= lower, F.lit(label)).otherwise(expr)
    return expr


def latency_buckets_by_model(t: Telemetry) -> DataFrame:
    """Latency histogram per model over fixed buckets, with each bucket's share."""
    msgs = t.canonical_message().where(F.col("latency_ms").isNotNull())
    per = msgs.groupBy("conversation_id", _bucket_label("latency_ms").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    cells = per.join(_conv(t, "model_id"), "conversation_id").groupBy("model_id", "bucket").agg(
        F.sum("n").cast("bigint").alias("messages")
    )
    model = Window.partitionBy("model_id")
    return cells.withColumn("share", F.col("messages") / F.sum("messages").over(model))


LATENCY_BUCKETS_BY_MODEL_SQL = f"""
WITH {CANONICAL_CTES},
b AS (SELECT c.model_id,
        CASE WHEN latency_ms >= 30000 THEN '30000+' WHEN latency_ms >= 8000 THEN '8000-29999'
             WHEN latency_ms >= 4000 THEN '4000-7999' WHEN latency_ms >= 2000 THEN '2000-3999'
             WHEN latency_ms >= 1000 THEN '1000-1999' WHEN latency_ms >= 500 THEN '500-999'
             WHEN latency_ms >= 0 THEN '0-499' ELSE '<0' END AS bucket
      FROM msg m JOIN conv c ON c.id = m.conversation_id),
g AS (SELECT model_id, bucket, count(*) AS messages FROM b GROUP BY 1, 2)
SELECT model_id, bucket, messages, messages / sum(messages) OVER (PARTITION BY model_id) AS share FROM g
"""


def latency_outliers(t: Telemetry) -> DataFrame:
    """Messages more than three population standard deviations above their
    model's mean latency.

    Each model's mean and deviation come from per-value counts (exact sums of
    integers).  Only messages above the lowest threshold of any model can be
    outliers, so that filter runs before the conversation join, which then
    sees the few candidates instead of every message."""
    counts = _latency_counts(t)
    value = F.col("latency_ms").cast("decimal(38,0)")
    sums = counts.groupBy("model_id").agg(
        F.sum("c").alias("n"), F.sum(value * F.col("c")).alias("s"), F.sum(value * value * F.col("c")).alias("ss")
    )
    # Population variance (n * ss - s^2) / n^2, with exact decimal sums.
    spread = F.col("n").cast("decimal(38,0)") * F.col("ss") - F.col("s") * F.col("s")
    stats = (
        sums.select(
            "model_id",
            (F.col("s").cast("double") / F.col("n")).alias("mean"),
            (F.sqrt(spread.cast("double")) / F.col("n")).alias("sd"),
        )
        .where(F.col("sd") > 0)
        .withColumn("threshold", F.col("mean") + 3 * F.col("sd"))
    )
    stats = stats.checkpoint(eager=True)
    lowest = stats.agg(F.min("threshold")).first()[0]
    if lowest is None:
        return t.spark.createDataFrame([], "id bigint, model_id int, latency_ms bigint, model_mean_ms double, z double")
    candidates = t.canonical_message().where(in_u32("latency_ms") & (F.col("latency_ms") > F.lit(lowest)))
    joined = with_model(t, candidates.select("id", "conversation_id", "latency_ms")).join(stats, "model_id")
    return joined.where(F.col("latency_ms") > F.col("threshold")).select(
        "id",
        "model_id",
        "latency_ms",
        F.col("mean").alias("model_mean_ms"),
        ((F.col("latency_ms") - F.col("mean")) / F.col("sd")).alias("z"),
    )


LATENCY_OUTLIERS_SQL = f"""
WITH {CANONICAL_CTES},
l AS (SELECT m.id, c.model_id, m.latency_ms FROM msg m JOIN conv c ON c.id = m.conversation_id
      WHERE m.latency_ms BETWEEN 0 AND 4294967295),
s AS (SELECT model_id, avg(latency_ms) AS mean, stddev_pop(latency_ms) AS sd FROM l GROUP BY 1)
SELECT l.id, l.model_id, l.latency_ms, s.mean AS model_mean_ms, (l.latency_ms - s.mean) / s.sd AS z
FROM l JOIN s USING (model_id)
WHERE s.sd > 0 AND l.latency_ms > s.mean + 3 * s.sd
"""


def content_length_by_role_model(t: Telemetry) -> DataFrame:
    """Text size per (normalised role, model): counts of missing and empty
    content, mean and maximum code points, mean UTF-8 bytes."""
    msgs = canonical_messages(
        t.message.withColumn("_chars", F.char_length("content")).withColumn("_bytes", F.octet_length("content"))
    )
    per_conv = msgs.groupBy("conversation_id", norm_role().alias("role")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_chars").isNull()).alias("nulls"),
        F.count_if(F.col("_chars") == 0).alias("empty"),
        F.count("_chars").alias("present"),
        F.sum("_chars").alias("chars"),
        F.max("_chars").alias("max_chars"),
        F.sum("_bytes").alias("bytes"),
    )
    joined = with_model(t, per_conv, "left")
    return joined.groupBy("role", "model_id").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.sum("nulls").cast("bigint").alias("null_content"),
        F.sum("empty").cast("bigint").alias("empty_content"),
        (F.sum("chars") / F.sum("present")).alias("avg_chars"),
        F.max("max_chars").cast("bigint").alias("max_chars"),
        (F.sum("bytes") / F.sum("present")).alias("avg_bytes"),
    )


CONTENT_LENGTH_BY_ROLE_MODEL_SQL = f"""
WITH {CANONICAL_CTES}
SELECT lower(trim(m.role)) AS role, c.model_id, count(*) AS messages,
       count(*) FILTER (WHERE m.content IS NULL) AS null_content,
       count(*) FILTER (WHERE length(m.content) = 0) AS empty_content,
       avg(length(m.content)) AS avg_chars, max(length(m.content)) AS max_chars,
       avg(octet_length(encode(m.content))) AS avg_bytes
FROM msg m LEFT JOIN conv c ON c.id = m.conversation_id
GROUP BY 1, 2
"""
