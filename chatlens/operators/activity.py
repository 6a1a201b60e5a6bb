"""Account activity: summaries, active-user curves, cohorts and sessions.

Active-user measures first reduce messages to distinct (author, day) pairs.
That set is bounded by accounts times days, so later windows per author see
at most one row per active day, however busy the author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.canonical import norm_role
from chatlens.functions.grouping import bucketed_sessions, event_bucket
from chatlens.operators.reports import CANONICAL_CTES
from chatlens.sources.telemetry import Telemetry


def _user_turns(t: Telemetry) -> DataFrame:
    return t.canonical_message().where(norm_role() == "user")


def _author_days(t: Telemetry) -> DataFrame:
    """Distinct (author, day) of user-role messages with a known author."""
    return (
        _user_turns(t)
        .where(F.col("author_user_id").isNotNull())
        .select("author_user_id", F.to_date("created_at").alias("day"))
        .distinct()
    )


def user_activity_summary(t: Telemetry) -> DataFrame:
    """Per account: conversations owned, messages authored, messages in owned
    conversations, and first and last authored activity."""
    ids = t.user.select(F.col("id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    conv = t.canonical_conversation()
    owned_convs = conv.groupBy("user_id").agg(F.count(F.lit(1)).alias("conversations"))
    msgs = t.canonical_message()
    authored = msgs.where(F.col("author_user_id").isNotNull()).groupBy(F.col("author_user_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("authored"),
        F.min("created_at").alias("first_activity"),
        F.max("created_at").alias("last_activity"),
    )
    per_conv = msgs.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("n"))
    owned_msgs = (
        per_conv.join(conv.select(F.col("id").alias("conversation_id"), "user_id"), "conversation_id")
        .groupBy("user_id")
        .agg(F.sum("n").alias("owned_messages"))
    )
    out = ids.join(owned_convs, "user_id", "left").join(authored, "user_id", "left").join(owned_msgs, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("conversations", F.lit(0)).cast("bigint").alias("conversations"),
        F.coalesce("authored", F.lit(0)).cast("bigint").alias("authored"),
        F.coalesce("owned_messages", F.lit(0)).cast("bigint").alias("owned_messages"),
        "first_activity",
        "last_activity",
    )


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH {CANONICAL_CTES},
ids AS (SELECT DISTINCT id AS user_id FROM chat_user WHERE id IS NOT NULL)
SELECT i.user_id,
  (SELECT count(*) FROM conv c WHERE c.user_id = i.user_id) AS conversations,
  (SELECT count(*) FROM msg m WHERE m.author_user_id = i.user_id) AS authored,
  (SELECT count(*) FROM msg m JOIN conv c ON c.id = m.conversation_id WHERE c.user_id = i.user_id) AS owned_messages,
  (SELECT min(created_at) FROM msg m WHERE m.author_user_id = i.user_id) AS first_activity,
  (SELECT max(created_at) FROM msg m WHERE m.author_user_id = i.user_id) AS last_activity
FROM ids i
"""


def _coverage(pairs: DataFrame, width: int, name: str) -> DataFrame:
    """Per day, distinct authors active on that day or the ``width - 1`` days
    before.  Each (author, day) covers days [day, min(day + width, next
    active day)), intervals that never overlap for one author, so the count is
    a running sum of +1/-1 edges over the calendar."""
    w = Window.partitionBy("author_user_id").orderBy("day")
    nxt = F.lead("day").over(w)
    spans = pairs.select(
        "day",
        F.least(F.date_add("day", width), F.coalesce(nxt, F.date_add("day", width))).alias("until"),
    )
    edges = spans.select(F.col("day"), F.lit(1).alias("d")).unionByName(
        spans.select(F.col("until").alias("day"), F.lit(-1).alias("d"))
    )
    return edges.groupBy("day").agg(F.sum("d").alias(f"_{name}_delta"))


def rolling_active_users(t: Telemetry) -> DataFrame:
    """Per calendar day from the first to the last active day: distinct authors
    that day (dau), over 7 days (wau) and 30 days (mau), and dau / mau."""
    pairs = _author_days(t)
    dau = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    bounds = pairs.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # The calendar has one row per day of the traffic's span, so the running
    # sum below orders a few thousand rows at most.
    out = (
        calendar.join(dau, "day", "left")
        .join(_coverage(pairs, 7, "wau"), "day", "left")
        .join(_coverage(pairs, 30, "mau"), "day", "left")
    )
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.sum(F.coalesce("_wau_delta", F.lit(0))).over(run).cast("bigint").alias("wau"),
        F.sum(F.coalesce("_mau_delta", F.lit(0))).over(run).cast("bigint").alias("mau"),
    )
    return out.withColumn("stickiness", F.when(F.col("mau") > 0, F.col("dau") / F.col("mau")))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {CANONICAL_CTES},
pairs AS (SELECT DISTINCT author_user_id AS a, CAST(created_at AS DATE) AS day FROM msg
          WHERE lower(trim(role)) = 'user' AND author_user_id IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM pairs), (SELECT max(day) FROM pairs), INTERVAL 1 DAY)) AS DATE) AS day),
agg AS (
  SELECT c.day,
    count(DISTINCT p.a) FILTER (WHERE p.day = c.day) AS dau,
    count(DISTINCT p.a) FILTER (WHERE p.day > c.day - 7) AS wau,
    count(DISTINCT p.a) AS mau
  FROM cal c LEFT JOIN pairs p ON p.day <= c.day AND p.day > c.day - 30
  GROUP BY c.day)
SELECT day, dau, wau, mau, CASE WHEN mau > 0 THEN dau / mau END AS stickiness FROM agg
"""


def signup_retention_cohorts(t: Telemetry) -> DataFrame:
    """Weekly sign-up cohorts (weeks start Monday) and the share of each that
    authored a user message in each later week."""
    users = t.canonical_user().select(
        F.col("id").alias("author_user_id"), F.to_date(F.date_trunc("week", "created_at")).alias("cohort_week")
    )
    sizes = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_weeks = (
        _user_turns(t)
        .where(F.col("author_user_id").isNotNull())
        .select("author_user_id", F.to_date(F.date_trunc("week", "created_at")).alias("week"))
        .distinct()
    )
    offsets = (
        active_weeks.join(users, "author_user_id")
        .select("cohort_week", "author_user_id", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .where(F.col("week_offset") >= 0)
    )
    active = offsets.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_offset",
        F.col("cohort_size").cast("bigint"),
        F.col("active_users").cast("bigint"),
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


SIGNUP_RETENTION_COHORTS_SQL = f"""
WITH {CANONICAL_CTES},
u AS (SELECT id, CAST(date_trunc('week', created_at) AS DATE) AS cohort_week FROM usr),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY 1),
act AS (SELECT DISTINCT author_user_id AS id, CAST(date_trunc('week', created_at) AS DATE) AS week FROM msg
        WHERE lower(trim(role)) = 'user' AND author_user_id IS NOT NULL),
off AS (SELECT u.cohort_week, CAST((a.week - u.cohort_week) / 7 AS INTEGER) AS week_offset, a.id
        FROM act a JOIN u ON u.id = a.id)
SELECT o.cohort_week, o.week_offset, s.cohort_size, count(DISTINCT o.id) AS active_users,
       count(DISTINCT o.id) / s.cohort_size AS retention
FROM off o JOIN sizes s USING (cohort_week)
WHERE o.week_offset >= 0
GROUP BY o.cohort_week, o.week_offset, s.cohort_size
"""


def new_vs_returning_daily(t: Telemetry) -> DataFrame:
    """Per active day: distinct authors, those on their first day, the rest."""
    pairs = _author_days(t)
    first = Window.partitionBy("author_user_id")
    marked = pairs.withColumn("_new", F.col("day") == F.min("day").over(first))
    return marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if("_new").alias("new_users"),
    ).select("day", "active", "new_users", (F.col("active") - F.col("new_users")).alias("returning_users"))


NEW_VS_RETURNING_DAILY_SQL = f"""
WITH {CANONICAL_CTES},
pairs AS (SELECT DISTINCT author_user_id AS a, CAST(created_at AS DATE) AS day FROM msg
          WHERE lower(trim(role)) = 'user' AND author_user_id IS NOT NULL),
firsts AS (SELECT a, min(day) AS first_day FROM pairs GROUP BY a)
SELECT p.day, count(*) AS active, count(*) FILTER (WHERE p.day = f.first_day) AS new_users,
       count(*) FILTER (WHERE p.day <> f.first_day) AS returning_users
FROM pairs p JOIN firsts f USING (a) GROUP BY p.day
"""


def author_sessions(t: Telemetry, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each author's user-role messages, split by more than
    ``gap_minutes`` of inactivity."""
    gap = gap_minutes * 60
    msgs = _user_turns(t).where(F.col("author_user_id").isNotNull()).select("author_user_id", "conversation_id", "created_at")
    buckets = bucketed_sessions(msgs, "author_user_id", "created_at", gap)
    sessions = buckets.groupBy("author_user_id", "session_start").agg(
        F.max("_last").alias("session_end"), F.sum("_n").cast("bigint").alias("messages")
    )
    convs = (
        msgs.select("author_user_id", event_bucket("created_at", gap).alias("_bucket"), "conversation_id")
        .distinct()
        .join(buckets.select("author_user_id", "_bucket", "session_start"), ["author_user_id", "_bucket"])
        .select("author_user_id", "session_start", "conversation_id")
        .distinct()
        .groupBy("author_user_id", "session_start")
        .agg(F.count(F.lit(1)).alias("conversations"))
    )
    return sessions.join(convs, ["author_user_id", "session_start"]).select(
        "author_user_id", "session_start", "session_end", "messages", F.col("conversations").cast("bigint")
    )


AUTHOR_SESSIONS_SQL = f"""
WITH {CANONICAL_CTES},
e AS (SELECT author_user_id, conversation_id, created_at FROM msg
      WHERE lower(trim(role)) = 'user' AND author_user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER (PARTITION BY author_user_id ORDER BY created_at) IS NULL
                       OR created_at - lag(created_at) OVER (PARTITION BY author_user_id ORDER BY created_at) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS s FROM e),
n AS (SELECT *, sum(s) OVER (PARTITION BY author_user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT author_user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS messages,
       count(DISTINCT conversation_id) AS conversations
FROM n GROUP BY author_user_id, sid
"""


def locale_usage(t: Telemetry) -> DataFrame:
    """Accounts and their authored user messages per locale; every locale is
    listed, and accounts without a known locale share the null row."""
    users = t.canonical_user().select(F.col("id").alias("author_user_id"), "locale_id")
    authored = _user_turns(t).where(F.col("author_user_id").isNotNull()).groupBy("author_user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    locales = t.locale.select(F.col("id").alias("locale_id"), "code")
    per_code = (
        users.join(authored, "author_user_id", "left")
        .join(locales, "locale_id", "left")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("users"), F.sum(F.coalesce("n", F.lit(0))).alias("messages"))
    )
    codes = locales.select("code").unionByName(t.spark.range(1).select(F.lit(None).cast("string").alias("code")))
    return codes.join(per_code, codes["code"].eqNullSafe(per_code["code"]), "left").select(
        codes["code"],
        F.coalesce(per_code["users"], F.lit(0)).cast("bigint").alias("users"),
        F.coalesce(per_code["messages"], F.lit(0)).cast("bigint").alias("messages"),
    )


LOCALE_USAGE_SQL = f"""
WITH {CANONICAL_CTES},
a AS (SELECT author_user_id, count(*) AS n FROM msg WHERE lower(trim(role)) = 'user' AND author_user_id IS NOT NULL GROUP BY 1),
per AS (SELECT l.code, count(*) AS users, coalesce(sum(a.n), 0) AS messages
        FROM usr u LEFT JOIN a ON a.author_user_id = u.id LEFT JOIN chat_locale l ON l.id = u.locale_id GROUP BY l.code),
codes AS (SELECT code FROM chat_locale UNION ALL SELECT NULL)
SELECT c.code, coalesce(p.users, 0) AS users, coalesce(p.messages, 0) AS messages
FROM codes c LEFT JOIN per p ON p.code IS NOT DISTINCT FROM c.code
"""


def idle_accounts(t: Telemetry) -> DataFrame:
    """Accounts that own no conversation and authored no message, with the
    earliest-created version's name and sign-up time."""
    versions = t.user.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min(F.struct("created_at", "full_name")).alias("v")
    )
    owners = t.conversation.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    authors = t.message.select(F.col("author_user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return (
        versions.join(owners, "id", "left_anti")
        .join(authors, "id", "left_anti")
        .select("id", F.col("v.full_name").alias("full_name"), F.col("v.created_at").alias("created_at"))
    )


IDLE_ACCOUNTS_SQL = """
SELECT id, arg_min(full_name, (created_at, full_name)) AS full_name, min(created_at) AS created_at
FROM chat_user
WHERE id IS NOT NULL
  AND id NOT IN (SELECT user_id FROM chat_conversation WHERE user_id IS NOT NULL)
  AND id NOT IN (SELECT author_user_id FROM chat_message WHERE author_user_id IS NOT NULL)
GROUP BY id
"""


def hourly_heatmap(t: Telemetry) -> DataFrame:
    """All 168 (weekday 1=Monday..7, hour) cells: messages, distinct authors
    and mean latency, timestamps taken as written."""
    msgs = t.canonical_message().select(
        (F.weekday("created_at") + 1).alias("weekday"), F.hour("created_at").alias("hour"), "author_user_id", "latency_ms"
    )
    cells = msgs.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("author_user_id").alias("users"),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )
    grid = t.spark.range(168).select((F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour"))
    return grid.join(cells, ["weekday", "hour"], "left").select(
        "weekday",
        "hour",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        "avg_latency_ms",
    )


HOURLY_HEATMAP_SQL = f"""
WITH {CANONICAL_CTES},
grid AS (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) t(w), range(0, 24) s(h)),
c AS (SELECT isodow(created_at) AS weekday, hour(created_at) AS hour, count(*) AS messages,
             count(DISTINCT author_user_id) AS users, avg(latency_ms) AS avg_latency_ms FROM msg GROUP BY 1, 2)
SELECT g.weekday, g.hour, coalesce(c.messages, 0) AS messages, coalesce(c.users, 0) AS users, c.avg_latency_ms
FROM grid g LEFT JOIN c ON c.weekday = g.weekday AND c.hour = g.hour
"""
