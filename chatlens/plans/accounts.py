"""Changes to accounts that reach through the whole dataset: erasure and merging.

Both jobs publish a new version of all tables at once (see
:func:`chatlens.sources.versions.publish_tables`).  Which accounts and
conversations change is decided from narrow columns; message text is only copied.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens import schema as S
from chatlens.functions.canonical import stripped
from chatlens.functions.components import connected_components
from chatlens.functions.text import fold_text
from chatlens.session import stored
from chatlens.sources.telemetry import Telemetry
from chatlens.sources.versions import publish_tables


def _among(rows: DataFrame, column: str, ids: DataFrame, mark: str) -> DataFrame:
    """``rows`` with a column ``mark`` that tells whether ``column`` is one of ``ids(id)``."""
    known = ids.select(F.col("id").alias(column), F.lit(True).alias(mark))
    return rows.join(known, column, "left").withColumn(mark, F.coalesce(mark, F.lit(False)))


def _split_ids(marked: DataFrame, gone: Column) -> DataFrame:
    """``id, mixed`` of all ids with a row that goes; ``mixed`` where another row of the id would stay."""
    ids = marked.select("id", gone.alias("gone")).groupBy("id").agg(F.bool_or("gone").alias("any"), F.bool_and("gone").alias("all"))
    return ids.where("any").select("id", (~F.col("all")).alias("mixed"))


def erase_accounts(t: Telemetry, target: str, user_ids: Iterable[int] = (1, 2)) -> DataFrame:
    """Erase accounts with all they own and wrote, and publish the rest as a new version of ``target``.

    Erased are the accounts' rows, their conversations, the messages in these
    and those they wrote elsewhere, calls for an erased conversation or message,
    and waiting lines in an erased conversation or by an erased author.  If one
    stored version of an id goes, all do.  Every other row stays as stored.

    Returns the log, which is published with the tables: ``table_name`` and
    ``id`` of all that went, or ``batch_no`` and ``line_no`` of waiting lines.
    Run again on its own result, the job finds nothing to erase.
    """
    spark = t.spark
    tables = {name: t.raw(name) for name in S.STORED}
    accounts = spark.createDataFrame([(int(i),) for i in set(user_ids)], "id bigint")
    conversations = stored(tables["chat_conversation"].join(accounts.withColumnRenamed("id", "user_id"), "user_id").select("id").distinct(), "erased")

    def in_thread_or_by_author(rows: DataFrame) -> DataFrame:
        return _among(_among(rows, "conversation_id", conversations, "_thread"), "author_user_id", accounts, "_author")

    either = F.col("_thread") | F.col("_author")
    messages = stored(_split_ids(in_thread_or_by_author(tables["chat_message"].select("id", "conversation_id", "author_user_id")), either), "erased")
    calls = _among(_among(tables["chat_request"], "conversation_id", conversations, "_thread"), "message_id", messages, "_message")
    call_ids = stored(calls.where("_thread or _message").select("id").distinct(), "erased")
    lines = in_thread_or_by_author(tables["message_intake"])

    # Few ids have versions of which only some qualify, so no large set is compared with the messages' text.
    kept = in_thread_or_by_author(tables["chat_message"]).where(~either).join(messages.where("mixed"), "id", "left_anti")
    left = {
        "chat_user": tables["chat_user"].join(accounts, "id", "left_anti"),
        "chat_conversation": tables["chat_conversation"].join(conversations, "id", "left_anti"),
        "chat_message": kept,
        "chat_request": tables["chat_request"].join(call_ids, "id", "left_anti"),
        "message_intake": lines.where(~either),
    }
    ids = {
        "chat_user": tables["chat_user"].join(accounts, "id", "left_semi").select("id").distinct(),
        "chat_conversation": conversations,
        "chat_message": messages,
        "chat_request": call_ids,
    }
    log = lines.where(either).select(
        F.lit("message_intake").alias("table_name"), F.lit(None).cast("bigint").alias("id"), "batch_no", "line_no"
    ).distinct()
    for name, gone in ids.items():
        log = log.unionByName(gone.select(F.lit(name).alias("table_name"), "id"), allowMissingColumns=True)
    rewritten = {name: left.get(name, rows).select(*rows.columns) for name, rows in tables.items()}
    version = publish_tables(spark, target, {**rewritten, "erasure_log": log})
    return spark.read.parquet(f"{version}/erasure_log.parquet")


ERASE_ACCOUNTS_SQL = """
WITH c AS (SELECT DISTINCT id FROM chat_conversation WHERE user_id IN (1, 2)),
m AS (SELECT DISTINCT id FROM chat_message WHERE conversation_id IN (FROM c) OR author_user_id IN (1, 2))
SELECT DISTINCT 'chat_user' AS table_name, id, NULL AS batch_no, NULL AS line_no FROM chat_user WHERE id IN (1, 2)
UNION ALL SELECT 'chat_conversation', id, NULL, NULL FROM c
UNION ALL SELECT 'chat_message', id, NULL, NULL FROM m
UNION ALL SELECT DISTINCT 'chat_request', id, NULL, NULL FROM chat_request WHERE conversation_id IN (FROM c) OR message_id IN (FROM m)
UNION ALL SELECT DISTINCT 'message_intake', NULL, batch_no, line_no FROM message_intake
          WHERE conversation_id IN (FROM c) OR author_user_id IN (1, 2)
"""


def same_accounts(users: DataFrame) -> DataFrame:
    """``id, kept_id`` of account ids that share an email address, directly or through others, with a smaller id.

    Addresses are equal if they differ only in case and accents.  Blank ones count for nothing.
    """
    emails = users.where(stripped("email") != "").select("id", "email").distinct()
    emails = stored(emails.select("id", fold_text("email").alias("email")).distinct(), "emails")
    shared = emails.groupBy("email").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    links = emails.join(shared, "email").select(F.col("id").alias("a"), F.col("low").alias("b"))
    return connected_components(links).where("vertex <> component").select(F.col("vertex").alias("id"), F.col("component").alias("kept_id"))


def merge_duplicate_accounts(t: Telemetry, target: str) -> DataFrame:
    """Merge accounts that share an email address, and publish the result as a new version of ``target``.

    The smallest id of such a group stays and becomes the owner and author of
    all that the others owned and wrote; their own rows go.  Returns a row for
    each id merged away, published as ``merged_accounts``, with the number of
    its conversations and messages.  Run again on its own result, the job finds
    nothing to merge.
    """
    tables = {name: t.raw(name) for name in S.STORED}
    merged = stored(same_accounts(tables["chat_user"]), "merged_accounts")

    def handed_over(rows: DataFrame, column: str) -> DataFrame:
        new = merged.select(F.col("id").alias(column), F.col("kept_id").alias("_kept"))
        return rows.join(new, column, "left").withColumn(column, F.coalesce("_kept", column)).select(*rows.columns)

    def counted(rows: DataFrame, column: str, name: str) -> DataFrame:
        own = rows.select(F.col(column).alias("owner"), F.col("id").alias("row"))
        own = own.join(merged.select(F.col("id").alias("owner")), "owner")
        return own.groupBy(F.col("owner").alias("id")).agg(F.count_distinct("row").alias(name))

    report = merged.join(counted(tables["chat_conversation"], "user_id", "conversations"), "id", "left")
    report = report.join(counted(tables["chat_message"], "author_user_id", "messages"), "id", "left").fillna(0)
    rewritten = {
        **tables,
        "chat_user": tables["chat_user"].join(merged, "id", "left_anti"),
        "chat_conversation": handed_over(tables["chat_conversation"], "user_id"),
        "chat_message": handed_over(tables["chat_message"], "author_user_id"),
    }
    version = publish_tables(t.spark, target, {**rewritten, "merged_accounts": report})
    return t.spark.read.parquet(f"{version}/merged_accounts.parquet")
