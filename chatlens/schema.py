"""Declared schemas of the telemetry tables and their constraints.

The stored Parquet files do not enforce any of these; the audits check them.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCALE = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("code", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
])

MODEL = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("provider", T.StringType(), False),
])

USER = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("full_name", T.StringType(), False),
    T.StructField("email", T.StringType(), False),
    T.StructField("country", T.StringType(), False),
    T.StructField("locale_id", T.IntegerType(), True),
    T.StructField("created_at", T.TimestampNTZType(), False),
])

CONVERSATION = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("title", T.StringType(), True),
    T.StructField("model_id", T.IntegerType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
])

MESSAGE = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("conversation_id", T.LongType(), False),
    T.StructField("role", T.StringType(), False),
    T.StructField("author_user_id", T.LongType(), True),
    T.StructField("content", T.StringType(), False),
    T.StructField("token_in", T.LongType(), False),
    T.StructField("token_out", T.LongType(), False),
    T.StructField("latency_ms", T.LongType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
])

# New message lines as delivered, before they receive an id.
INTAKE = T.StructType([
    T.StructField("batch_no", T.LongType(), False),
    T.StructField("line_no", T.LongType(), False),
    *[f for f in MESSAGE.fields if f.name != "id"],
])

# Table name -> declared schema, parents before children.
TABLES = {
    "chat_locale": LOCALE,
    "chat_model": MODEL,
    "chat_user": USER,
    "chat_conversation": CONVERSATION,
    "chat_message": MESSAGE,
}

# All tables of a dataset: the declared ones, the log of model calls and the lines that wait to be loaded.
STORED = [*TABLES, "chat_request", "message_intake"]

MESSAGE_COLUMNS = [f.name for f in MESSAGE.fields]

# Unsigned ranges of the source system.
U16_MAX = 65_535
U32_MAX = 4_294_967_295
CONTENT_MAX_BYTES = 65_535
ROLES = ("user", "assistant")

# Foreign-key edges: (child table, child column, parent table).  A null key passes.
FOREIGN_KEYS = [
    ("chat_user", "locale_id", "chat_locale"),
    ("chat_conversation", "user_id", "chat_user"),
    ("chat_conversation", "model_id", "chat_model"),
    ("chat_message", "conversation_id", "chat_conversation"),
    ("chat_message", "author_user_id", "chat_user"),
]

# Required non-key columns, per table.
REQUIRED = {
    "chat_locale": ["code", "name"],
    "chat_model": ["name", "provider"],
    "chat_user": ["full_name", "email", "country", "created_at"],
    "chat_conversation": ["user_id", "model_id", "created_at"],
    "chat_message": ["conversation_id", "role", "content", "token_in", "token_out", "latency_ms", "created_at"],
}

# Maximum length in characters of the bounded text columns.
MAX_CHARS = [
    ("chat_locale", "code", 10),
    ("chat_locale", "name", 64),
    ("chat_model", "name", 64),
    ("chat_model", "provider", 32),
    ("chat_user", "full_name", 120),
    ("chat_user", "email", 191),
    ("chat_user", "country", 2),
    ("chat_conversation", "title", 160),
]

# Integer columns and their allowed inclusive range (None = unbounded above).
RANGES = [
    ("chat_locale", "id", 0, U16_MAX),
    ("chat_model", "id", 0, U16_MAX),
    ("chat_user", "locale_id", 0, U16_MAX),
    ("chat_conversation", "model_id", 0, U16_MAX),
    ("chat_user", "id", 0, U32_MAX),
    ("chat_conversation", "user_id", 0, U32_MAX),
    ("chat_message", "author_user_id", 0, U32_MAX),
    ("chat_message", "token_in", 0, U32_MAX),
    ("chat_message", "token_out", 0, U32_MAX),
    ("chat_message", "latency_ms", 0, U32_MAX),
    ("chat_conversation", "id", 0, None),
    ("chat_message", "id", 0, None),
    ("chat_message", "conversation_id", 0, None),
]


def readable(struct: T.StructType) -> T.StructType:
    """The declared schema with every column nullable, for reading stored
    data, which may hold nulls the declaration forbids."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in struct.fields])
