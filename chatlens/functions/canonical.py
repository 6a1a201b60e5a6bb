"""Canonical rows: the shared reading of the raw, repeat-prone tables.

The raw tables repeat rows (re-deliveries) and sometimes carry conflicting
versions of one id.  Most jobs count each delivered row once and leave out
ids whose versions disagree.  These helpers state that rule once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens import schema as S

NARROW_MESSAGE_COLUMNS = [c for c in S.MESSAGE_COLUMNS if c != "content"]

#: Column of published message tables with the SHA-256 of the text.
CONTENT_DIGEST = "content_sha256"

#: Unicode white space.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def stripped(col: str | Column) -> Column:
    """Text without surrounding white space."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def norm_role(col: str | Column = "role") -> Column:
    """Role without surrounding white space, lower-cased."""
    return F.lower(stripped(col))


def unique_versions(df: DataFrame, key: str = "id") -> DataFrame:
    """Exact repeats once; then every key still held by two or more distinct
    rows is dropped entirely."""
    distinct = df.distinct()
    conflicting = distinct.groupBy(key).count().where(F.col("count") > 1).select(key)
    return distinct.join(conflicting, key, "left_anti")


def messages_between(message: DataFrame, since: Column | None = None, until: Column | None = None) -> DataFrame:
    """Messages stamped at or after ``since`` and before ``until``.  Of a table
    stored by month only the months in between are read."""
    if since is not None:
        message = message.where(F.col("created_at") >= since)
        if "month" in message.columns:
            message = message.where(F.col("month") >= F.trunc(since.cast("date"), "month"))
    if until is not None:
        message = message.where(F.col("created_at") < until)
        if "month" in message.columns:
            message = message.where(F.col("month") <= until.cast("date"))
    return message


def content_digest(message: DataFrame) -> Column:
    """A digest of the text: the stored one where the table has it, so that the text need not be read."""
    return F.col(CONTENT_DIGEST) if CONTENT_DIGEST in message.columns else F.sha2("content", 256)


def canonical_messages(
    message: DataFrame, with_content: bool = False, since: Column | None = None, conversation: int | None = None
) -> DataFrame:
    """chat_message with exact repeats once and conflicting ids dropped.

    Without ``with_content`` the result has every column but ``content``; the
    text still takes part in the comparison.  Extra columns of ``message`` that
    derive from its row are kept.

    Ids that occur more than once are found from the id and time alone (and the
    conversation, if one is asked for).  Those that differ in these conflict already.  Only the rows of the
    others are compared, through a digest of the text, and only they are
    shuffled for it; all other rows go straight from a scan that skips the text.

    With ``since`` the result holds only messages from then on, and with
    ``conversation`` only those of one conversation.  As all versions left to
    compare lie there too, no scan reads the text of other messages.
    """
    extra = [c for c in message.columns if c not in (*S.MESSAGE_COLUMNS, CONTENT_DIGEST)]
    columns = [*(S.MESSAGE_COLUMNS if with_content else NARROW_MESSAGE_COLUMNS), *extra]
    wanted = messages_between(message, since)
    place = ["created_at"] if conversation is None else ["created_at", "conversation_id"]
    repeated = message.groupBy("id").agg(
        F.count("*").alias("rows"),
        *(f(c).alias(f"{name}_{c}") for c in place for name, f in (("known", F.count), ("low", F.min), ("high", F.max))),
    ).where("rows > 1 or id is null")
    if since is not None:
        repeated = repeated.where(F.col("high_created_at") >= since)
    if conversation is not None:
        wanted = wanted.where(F.col("conversation_id") == conversation)
        repeated = repeated.where(F.lit(conversation).between(F.col("low_conversation_id"), F.col("high_conversation_id")))
    alike = " and ".join(f"low_{c} <=> high_{c} and known_{c} in (0, rows)" for c in place)
    repeated = repeated.select(F.col("id").alias("_id"), F.expr(alike).alias("_alike"))
    among = F.col("id").eqNullSafe(F.col("_id"))
    once = wanted.select(*columns).join(repeated, among, "left_anti")
    version = F.struct(*NARROW_MESSAGE_COLUMNS, content_digest(message).alias("content_sha"))
    again = wanted.join(repeated.where("_alike or _id is null"), among, "left_semi")
    again = again.select("id", version.alias("version"), F.struct(*columns).alias("row"))
    # Rows without an id are told apart by their version.
    again = again.groupBy("id", F.when(F.col("id").isNull(), F.col("version")).alias("own")).agg(
        F.min("version").alias("low"), F.max("version").alias("high"), F.first("row").alias("row")
    )
    return once.unionByName(again.where(F.col("low").eqNullSafe(F.col("high"))).select("row.*"))


def canonical_users(user: DataFrame) -> DataFrame:
    """chat_user with exact repeats once and conflicting ids dropped."""
    return unique_versions(user, "id")


def canonical_conversations(conversation: DataFrame) -> DataFrame:
    """chat_conversation with exact repeats once."""
    return conversation.distinct()


def as_date(value: str | dt.date | None) -> dt.date:
    """The date a value stands for; None is today."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_start(as_of: str | dt.date | None, days: int) -> Column:
    """Midnight of (as_of minus days) as a zone-free timestamp literal.

    Windows have no upper bound: rows stamped after ``as_of`` still count.
    The literal is constant-folded, so ``created_at >= window_start`` is a
    plain comparison Parquet can use for row-group skipping.
    """
    start = as_date(as_of) - dt.timedelta(days=days)
    return F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")


def in_u32(col: str) -> Column:
    """Value within the unsigned 32-bit range 0..4294967295 (null fails)."""
    return F.col(col).between(0, S.U32_MAX)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` for zone-free timestamps."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("SECOND", b, a)


def epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-free timestamp, with
    no session time zone involved."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
