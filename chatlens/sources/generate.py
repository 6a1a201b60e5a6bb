"""Reproducible synthetic telemetry, generated on the executors.

Every value is a pure function of (seed, column tag, row id): the draw
``h = xxhash64(seed, tag, id)`` replaces a sequential random generator, so
the rows do not depend on the partition count, the cluster size or task
retries.  Ids come from ``spark.range``; no row passes through Python.

Words and sentences are drawn from all distinct ones of a text table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schema as S
from chatlens.functions.canonical import as_date
from chatlens.functions.ids import dense_ids
from chatlens.session import stored

# Locale lookup rows, ids 1..6 in this order: (code, native name).
LOCALES = [
    ("en-US", "English (US)"),
    ("et-EE", "Eesti"),
    ("fi-FI", "Suomi"),
    ("de-DE", "Deutsch"),
    ("fr-FR", "Français"),
    ("es-ES", "Español"),
]

# Language-model lookup rows, ids 1..5 in this order: (name, provider).
MODELS = [
    ("gpt-3.5-turbo", "OpenAI"),
    ("gpt-4o", "OpenAI"),
    ("gpt-4o-mini", "OpenAI"),
    ("claude-3.5-sonnet", "Anthropic"),
    ("llama-3.1-70b", "Meta"),
]

@dataclass(frozen=True)
class SeedConfig:
    """Volumes and randomness of a generated dataset."""

    users: int = 100_000
    conversations: int = 300_000
    messages: int = 2_000_000
    seed: int = 424242
    span_days: int = 365
    as_of: dt.date | str | None = dt.date(2026, 1, 1)
    rows_per_partition: int = 1_000_000


def draw(cfg: SeedConfig, tag: str, *cols: Column) -> Column:
    """A 64-bit hash draw for one column of one row."""
    return F.xxhash64(F.lit(cfg.seed), F.lit(tag), *cols)


def draw_int(cfg: SeedConfig, tag: str, lo: int, hi: int, *cols: Column) -> Column:
    """Uniform integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.pmod(draw(cfg, tag, *cols), F.lit(hi - lo + 1))).cast("bigint")


def draw_time(cfg: SeedConfig, tag: str, *cols: Column) -> Column:
    """Whole-second time within [as_of - span_days, as_of] (as_of at midnight)."""
    anchor = F.lit(f"{as_date(cfg.as_of).isoformat()} 00:00:00").cast("timestamp_ntz")
    back = F.pmod(draw(cfg, tag, *cols), F.lit(cfg.span_days * 86_400 + 1))
    return F.timestamp_add("SECOND", -back, anchor)


def _ids(spark: SparkSession, n: int, cfg: SeedConfig) -> DataFrame:
    parts = max(1, -(-n // cfg.rows_per_partition))
    return spark.range(1, n + 1, numPartitions=parts)


def _pool(items: DataFrame) -> DataFrame:
    """All distinct items, numbered from 0 in their order."""
    return stored(dense_ids(items.distinct(), ["item"], -1).select(F.col("id").alias("idx"), "item"), "pool")


def word_pool(documents: DataFrame) -> DataFrame:
    """Lower-case words of the documents, of which two fit into a name."""
    words = documents.select(F.explode(F.split(F.col("text"), r"[^\p{L}]+")).alias("item"))
    return _pool(words.select(F.lower("item").alias("item")).where(F.char_length("item").between(1, 59)))


def sentence_pool(conversations: DataFrame) -> DataFrame:
    """Sentences of the conversations, of which four fit into a message."""
    parts = conversations.select(F.explode(F.split(F.col("text"), r"(?<=[.!?])\s+")).alias("item"))
    return _pool(parts.select(F.trim("item").alias("item")).where(F.octet_length("item").between(1, 16_000)))


def _pick(df: DataFrame, pool: DataFrame, pool_n: int, cfg: SeedConfig, tag: str, out: str) -> DataFrame:
    """Add column ``out``: a pool item drawn for each row."""
    key = F.pmod(draw(cfg, tag, F.col("id")), F.lit(pool_n))
    picked = pool.select(F.col("idx").alias(f"_{out}_idx"), F.col("item").alias(out))
    return df.withColumn(f"_{out}_idx", key).join(picked, f"_{out}_idx").drop(f"_{out}_idx")


def _typed(spark: SparkSession, rows: list[tuple], struct) -> DataFrame:
    return spark.createDataFrame(rows, struct)


def generate_locales(spark: SparkSession) -> DataFrame:
    """The six locale rows, ids 1..6."""
    return _typed(spark, [(i, c, n) for i, (c, n) in enumerate(LOCALES, start=1)], S.LOCALE)


def generate_models(spark: SparkSession) -> DataFrame:
    """The five model rows, ids 1..5."""
    return _typed(spark, [(i, n, p) for i, (n, p) in enumerate(MODELS, start=1)], S.MODEL)


GENERATE_LOCALES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{c}', '{n}')" for i, (c, n) in enumerate(LOCALES, start=1)
) + ") AS t(id, code, name)"

GENERATE_MODELS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{n}', '{p}')" for i, (n, p) in enumerate(MODELS, start=1)
) + ") AS t(id, name, provider)"


def _pool_size(pool: DataFrame) -> int:
    n = pool.count()
    if n == 0:
        raise ValueError("the text source yielded no usable words or sentences")
    return n


def generate_users(spark: SparkSession, cfg: SeedConfig, documents: DataFrame) -> DataFrame:
    """``cfg.users`` accounts: names from document words, unique lower-case
    emails (the id makes them unique), a country, a locale 1..6 and a sign-up
    time within the span."""
    pool = word_pool(documents)
    n = _pool_size(pool)
    df = _ids(spark, cfg.users, cfg)
    df = _pick(df, pool, n, cfg, "first-name", "first")
    df = _pick(df, pool, n, cfg, "last-name", "last")
    codes = sorted(spark.sparkContext._jvm.java.util.Locale.getISOCountries())
    countries = F.array(*[F.lit(c) for c in codes])

    def ascii_part(c: str) -> Column:
        part = F.regexp_replace(F.lower(F.col(c)), "[^a-z]", "")
        return F.when(part == "", F.lit("user")).otherwise(part)

    return df.select(
        F.col("id").cast("bigint").alias("id"),
        F.concat(F.initcap("first"), F.lit(" "), F.initcap("last")).alias("full_name"),
        F.concat(ascii_part("first"), F.lit("."), ascii_part("last"), F.lit("."), F.col("id").cast("string"), F.lit("@example.com")).alias("email"),
        F.element_at(countries, draw_int(cfg, "country", 1, len(codes), F.col("id")).cast("int")).alias("country"),
        draw_int(cfg, "locale", 1, len(LOCALES), F.col("id")).cast("int").alias("locale_id"),
        draw_time(cfg, "user-created", F.col("id")).alias("created_at"),
    )


def generate_conversations(spark: SparkSession, cfg: SeedConfig, documents: DataFrame) -> DataFrame:
    """``cfg.conversations`` threads: uniform owner 1..users and model 1..5,
    a title of 3 to 7 document words, a start time within the span."""
    pool = word_pool(documents)
    n = _pool_size(pool)
    df = _ids(spark, cfg.conversations, cfg)
    for i in range(1, 8):
        df = _pick(df, pool, n, cfg, f"title-word-{i}", f"w{i}")
    words = F.slice(F.array(*[F.col(f"w{i}") for i in range(1, 8)]), 1, draw_int(cfg, "title-len", 3, 7, F.col("id")).cast("int"))
    title = F.array_join(words, " ")
    title = F.concat(F.upper(F.substring(title, 1, 1)), F.substring(title, 2, 160))
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        draw_int(cfg, "owner", 1, cfg.users, F.col("id")).alias("user_id"),
        F.left(title, F.lit(160)).alias("title"),
        draw_int(cfg, "model", 1, len(MODELS), F.col("id")).cast("int").alias("model_id"),
        draw_time(cfg, "conversation-created", F.col("id")).alias("created_at"),
    )


def generate_messages(spark: SparkSession, cfg: SeedConfig, conversations_text: DataFrame) -> DataFrame:
    """``cfg.messages`` turns: uniform conversation, a seeded 50/50 role, and
    role-dependent author, text, tokens; latency 100..8000 ms for both."""
    pool = sentence_pool(conversations_text)
    n = _pool_size(pool)
    df = _ids(spark, cfg.messages, cfg)
    for i in range(1, 5):
        df = _pick(df, pool, n, cfg, f"sentence-{i}", f"s{i}")
    is_user = F.pmod(draw(cfg, "role", F.col("id")), F.lit(2)) == 0
    count = F.when(is_user, draw_int(cfg, "user-sentences", 1, 3, F.col("id"))).otherwise(
        draw_int(cfg, "assistant-sentences", 1, 4, F.col("id"))
    ).cast("int")
    content = F.array_join(F.slice(F.array(*[F.col(f"s{i}") for i in range(1, 5)]), 1, count), " ")
    return df.select(
        F.col("id").cast("bigint").alias("id"),
        draw_int(cfg, "conversation", 1, cfg.conversations, F.col("id")).alias("conversation_id"),
        F.when(is_user, F.lit("user")).otherwise(F.lit("assistant")).alias("role"),
        F.when(is_user, draw_int(cfg, "author", 1, cfg.users, F.col("id"))).alias("author_user_id"),
        content.alias("content"),
        F.when(is_user, draw_int(cfg, "user-token-in", 5, 200, F.col("id")))
        .otherwise(draw_int(cfg, "assistant-token-in", 50, 400, F.col("id")))
        .alias("token_in"),
        F.when(is_user, F.lit(0).cast("bigint")).otherwise(draw_int(cfg, "token-out", 50, 800, F.col("id"))).alias("token_out"),
        draw_int(cfg, "latency", 100, 8000, F.col("id")).alias("latency_ms"),
        draw_time(cfg, "message-created", F.col("id")).alias("created_at"),
    )
