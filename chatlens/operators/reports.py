"""The six standing reports of the telemetry schema.

Every report is a pure function from the table bundle to a DataFrame with no
action inside.  Windows start at midnight of ``as_of - days``, include that
instant and have no upper bound.

Plan shape, shared by the windowed reports: filter the fact table on the bare
``created_at`` column (pushed to the Parquet scan), aggregate to one row per
conversation *before* joining (so the busiest conversation collapses in the
map-side partial aggregate instead of skewing a join), then join the
per-conversation rows to conversations and users, whose shuffle partitioning
the aggregate output already shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.canonical import norm_role, window_start
from chatlens.sources.telemetry import Telemetry

DEFAULT_AS_OF = "2026-01-01"

# DuckDB statement of the shared reading of the raw tables: exact repeats once,
# ids with conflicting versions dropped (messages, users), repeats once
# (conversations).
CANONICAL_CTES = """
msg_v AS (SELECT DISTINCT * FROM chat_message),
msg AS (SELECT * FROM msg_v WHERE id IN (SELECT id FROM msg_v GROUP BY id HAVING count(*) = 1)),
usr_v AS (SELECT DISTINCT * FROM chat_user),
usr AS (SELECT * FROM usr_v WHERE id IN (SELECT id FROM usr_v GROUP BY id HAVING count(*) = 1)),
conv AS (SELECT DISTINCT * FROM chat_conversation)
"""


def daily_active_users(t: Telemetry, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Distinct authors of user-role messages per calendar day of the window.

    Days without user messages get no row; a day whose user messages all lack
    an author gets 0.
    """
    m = t.canonical_message(since=window_start(as_of, days))
    return (
        m.where(norm_role() == "user")
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count_distinct("author_user_id").alias("active_users"))
        .orderBy(F.desc("day"))
    )


DAILY_ACTIVE_USERS_SQL = f"""
WITH {CANONICAL_CTES}
SELECT CAST(created_at AS DATE) AS day, count(DISTINCT author_user_id) AS active_users
FROM msg
WHERE lower(trim(role)) = 'user' AND created_at >= TIMESTAMP '2025-12-18 00:00:00'
GROUP BY 1
ORDER BY day DESC
"""


def _per_conversation(messages: DataFrame) -> DataFrame:
    return messages.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("latency_ms").alias("latency_sum"),
        F.sum(F.col("token_in") + F.col("token_out")).alias("tokens_sum"),
        F.max("created_at").alias("last_at"),
    )


def model_usage(t: Telemetry, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Every model with its recent message count, mean latency (0 decimals) and
    mean total tokens (1 decimal); idle models show 0 and nulls."""
    recent = t.canonical_message(since=window_start(as_of, days))
    per_conv = _per_conversation(recent)
    conv = t.canonical_conversation().select(F.col("id").alias("conversation_id"), "model_id")
    per_model = (
        per_conv.join(conv, "conversation_id")
        .groupBy("model_id")
        .agg(F.sum("n").alias("n"), F.sum("latency_sum").alias("latency_sum"), F.sum("tokens_sum").alias("tokens_sum"))
    )
    out = t.model.join(per_model, t.model["id"] == per_model["model_id"], "left")
    messages = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("name").alias("model"),
        F.col("provider"),
        messages.alias("messages"),
        F.round(F.col("latency_sum") / F.col("n"), 0).alias("avg_latency_ms"),
        F.round(F.col("tokens_sum") / F.col("n"), 1).alias("avg_tokens_total"),
    ).orderBy(F.desc("messages"), F.lower(F.col("model")), F.col("model"))


MODEL_USAGE_SQL = f"""
WITH {CANONICAL_CTES},
recent AS (SELECT * FROM msg WHERE created_at >= TIMESTAMP '2025-12-02 00:00:00'),
per_model AS (
  SELECT c.model_id, count(*) AS n, avg(m.latency_ms) AS lat, avg(m.token_in + m.token_out) AS tok
  FROM recent m JOIN conv c ON c.id = m.conversation_id GROUP BY c.model_id)
SELECT mo.name AS model, mo.provider, coalesce(p.n, 0) AS messages,
       round(p.lat, 0) AS avg_latency_ms, round(p.tok, 1) AS avg_tokens_total
FROM chat_model mo LEFT JOIN per_model p ON p.model_id = mo.id
ORDER BY messages DESC, lower(model), model
"""


def _owner_counts(t: Telemetry, messages: DataFrame) -> DataFrame:
    """Per owner: counted messages and the latest of them, via one row per
    conversation so the hot conversations never meet the join unaggregated."""
    per_conv = messages.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("created_at").alias("last_at")
    )
    conv = t.canonical_conversation().select(F.col("id").alias("conversation_id"), "user_id")
    return (
        per_conv.join(conv, "conversation_id")
        .groupBy("user_id")
        .agg(F.sum("n").alias("n"), F.max("last_at").alias("last_at"))
    )


def country_leaderboard(
    t: Telemetry, as_of=DEFAULT_AS_OF, days: int = 30, min_messages: int = 1000, limit: int = 20
) -> DataFrame:
    """Owner countries by recent message volume, above a strict threshold."""
    recent = t.canonical_message(since=window_start(as_of, days))
    owners = _owner_counts(t, recent)
    users = t.canonical_user().where(F.col("country").isNotNull()).select(
        F.col("id").alias("user_id"), F.upper("country").alias("country")
    )
    return (
        owners.join(users, "user_id")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("messages"))
        .where(F.col("messages") > min_messages)
        .orderBy(F.desc("messages"), F.asc("country"))
        .limit(limit)
    )


COUNTRY_LEADERBOARD_SQL = f"""
WITH {CANONICAL_CTES}
SELECT upper(u.country) AS country, count(DISTINCT u.id) AS users, count(*) AS messages
FROM msg m JOIN conv c ON c.id = m.conversation_id JOIN usr u ON u.id = c.user_id
WHERE m.created_at >= TIMESTAMP '2025-12-02 00:00:00' AND u.country IS NOT NULL
GROUP BY 1
HAVING count(*) > 1000
ORDER BY messages DESC, country
LIMIT 20
"""


def power_users(
    t: Telemetry, as_of=DEFAULT_AS_OF, days: int = 30, min_messages: int = 100, limit: int = 50
) -> DataFrame:
    """Owners whose conversations received more than ``min_messages`` recent
    user-role messages (whoever wrote them), with the latest one's time."""
    recent = t.canonical_message(since=window_start(as_of, days)).where(norm_role() == "user")
    owners = _owner_counts(t, recent).where(F.col("n") > min_messages)
    users = t.canonical_user().select(F.col("id").alias("user_id"), "full_name", "email")
    return (
        owners.join(users, "user_id")
        .select(
            F.col("user_id").alias("id"),
            F.col("full_name").alias("user_name"),
            "email",
            F.col("n").cast("bigint").alias("user_messages_30d"),
            F.col("last_at").alias("last_activity"),
        )
        .orderBy(F.desc("user_messages_30d"), F.desc("last_activity"), F.asc("id"))
        .limit(limit)
    )


POWER_USERS_SQL = f"""
WITH {CANONICAL_CTES}
SELECT u.id, u.full_name AS user_name, u.email, count(*) AS user_messages_30d, max(m.created_at) AS last_activity
FROM msg m JOIN conv c ON c.id = m.conversation_id JOIN usr u ON u.id = c.user_id
WHERE m.created_at >= TIMESTAMP '2025-12-02 00:00:00' AND lower(trim(m.role)) = 'user'
GROUP BY u.id, u.full_name, u.email
HAVING count(*) > 100
ORDER BY user_messages_30d DESC, last_activity DESC, id
LIMIT 50
"""


def slowest_conversations(t: Telemetry, as_of=DEFAULT_AS_OF, days: int = 7, limit: int = 20) -> DataFrame:
    """Conversations with the highest rounded mean latency over the window,
    among those whose owner and model both exist."""
    recent = t.canonical_message(since=window_start(as_of, days))
    per_conv = _per_conversation(recent)
    conv = t.canonical_conversation().select(
        F.col("id").alias("conversation_id"), "user_id", "model_id"
    )
    users = t.canonical_user().select(F.col("id").alias("user_id"), F.col("full_name").alias("user_name"))
    models = t.model.select(F.col("id").alias("model_id"), F.col("name").alias("model"))
    return (
        per_conv.join(conv, "conversation_id")
        .join(users, "user_id")
        .join(models, "model_id")
        .select(
            "conversation_id",
            "user_name",
            "model",
            F.round(F.col("latency_sum") / F.col("n"), 0).alias("avg_latency_ms"),
            F.col("last_at").alias("last_msg_at"),
        )
        .orderBy(F.desc("avg_latency_ms"), F.asc("conversation_id"))
        .limit(limit)
    )


SLOWEST_CONVERSATIONS_SQL = f"""
WITH {CANONICAL_CTES}
SELECT c.id AS conversation_id, u.full_name AS user_name, mo.name AS model,
       round(avg(m.latency_ms), 0) AS avg_latency_ms, max(m.created_at) AS last_msg_at
FROM msg m JOIN conv c ON c.id = m.conversation_id
JOIN usr u ON u.id = c.user_id JOIN chat_model mo ON mo.id = c.model_id
WHERE m.created_at >= TIMESTAMP '2025-12-25 00:00:00'
GROUP BY c.id, u.full_name, mo.name
ORDER BY avg_latency_ms DESC, conversation_id
LIMIT 20
"""


def recent_messages(t: Telemetry, conv_id: int = 1, limit: int = 10, preview_chars: int = 200) -> DataFrame:
    """The newest messages of one conversation with author name and preview.

    ``author`` falls back to 'assistant' whenever no user resolves, whatever
    the role.  The top-k runs before the user join, so the join sees at most
    ``limit`` rows.
    """
    newest = (
        t.canonical_message(with_content=True, conversation=conv_id)
        .orderBy(F.desc("created_at"), F.desc("id"))
        .limit(limit)
    )
    users = t.canonical_user().select(F.col("id").alias("author_user_id"), "full_name")
    return (
        newest.join(users, "author_user_id", "left")
        .select(
            F.col("id").alias("message_id"),
            "role",
            F.coalesce(F.col("full_name"), F.lit("assistant")).alias("author"),
            F.left(F.col("content"), F.lit(preview_chars)).alias("content_preview"),
            "token_in",
            "token_out",
            "created_at",
        )
        .orderBy(F.desc("created_at"), F.desc("message_id"))
    )


RECENT_MESSAGES_SQL = f"""
WITH {CANONICAL_CTES},
newest AS (SELECT * FROM msg WHERE conversation_id = 1 ORDER BY created_at DESC, id DESC LIMIT 10)
SELECT m.id AS message_id, m.role, coalesce(u.full_name, 'assistant') AS author,
       left(m.content, 200) AS content_preview, m.token_in, m.token_out, m.created_at
FROM newest m LEFT JOIN usr u ON u.id = m.author_user_id
ORDER BY created_at DESC, message_id DESC
"""

#: The reports over the time before a date, in the order in which they are published.
WINDOWED_REPORTS = [daily_active_users, model_usage, country_leaderboard, power_users, slowest_conversations]
