"""Conversations as pages of turns, in order and with names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.grouping import event_bucket
from chatlens.operators.reports import CANONICAL_CTES
from chatlens.session import stored
from chatlens.sources.telemetry import Telemetry

PART = ["conversation_id", "part"]
TURN = ["message_id", "role", "author", "content", "created_at"]


def conversation_transcripts(t: Telemetry, page_size: int = 1000, longest: int = 100_000) -> DataFrame:
    """``conversation_id, page, title, turns``: the turns of every known conversation, by time and id.

    ``author`` is the name of a turn's author, or 'assistant' if no account has
    that id.  Every page but the last has ``page_size`` turns.

    A conversation of more than ``longest`` turns is dealt out by the hour.  How
    many turns lie before an hour follows from counts, so every turn's place is
    known without gathering the conversation.  Names and titles come to the
    turns through small rows of the same key.  So text is shuffled once; only
    pages that reach over an hour of a long conversation are put together in a
    second step.
    """
    known = t.canonical_message().select("id", "conversation_id", "author_user_id", "created_at")
    sizes = stored(known.groupBy("conversation_id").count(), "conversation_sizes")
    # There are never more long conversations than that, so their list can go to all tasks.
    least = max(longest, (sizes.agg(F.sum("count")).first()[0] or 0) // 100_000)
    long = F.broadcast(sizes.where(F.col("count") > least).select("conversation_id", F.lit(True).alias("long")))

    def in_parts(rows: DataFrame) -> DataFrame:
        return rows.join(long, "conversation_id", "left").withColumn("part", F.when(F.col("long"), event_bucket("created_at", 3600)).otherwise(0))

    earlier = Window.partitionBy("conversation_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = in_parts(known).groupBy(*PART, "long").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    titles = t.canonical_conversation().select(F.col("id").alias("conversation_id"), "title")
    names = t.canonical_user().select(F.col("id").alias("author_user_id"), F.col("full_name").alias("author"))
    authors = in_parts(known.join(names, "author_user_id")).select(*PART, "id", "author")

    text = F.struct(F.col("id").alias("message_id"), "role", "content", "created_at").alias("turn")
    turns = in_parts(t.canonical_message(with_content=True)).select(*PART, "id", text).unionByName(authors, allowMissingColumns=True)
    turns = turns.join(parts.join(titles, "conversation_id").select(*PART, "long", "before", "title"), PART)
    turns = turns.groupBy(*PART, "long", "before", "title", "id").agg(
        F.first("turn", ignorenulls=True).alias("turn"), F.coalesce(F.max("author"), F.lit("assistant")).alias("author")
    )
    order = Window.partitionBy(*PART).orderBy("turn.created_at", "id")
    turns = turns.withColumn("place", F.col("before") + F.row_number().over(order) - 1)
    turns = turns.withColumn("page", (F.floor(F.col("place") / page_size) + 1).cast("bigint"))
    columns = [F.col("author") if c == "author" else F.col(f"turn.{c}") for c in TURN]
    pages = turns.groupBy(*PART, "long", "title", "page").agg(F.sort_array(F.collect_list(F.struct("place", *columns))).alias("turns"))

    whole = F.col("long").isNull() | (F.size("turns") == page_size)
    joined = pages.where(~whole).groupBy("conversation_id", "title", "page").agg(F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"))
    pages = pages.where(whole).select("conversation_id", "title", "page", "turns").unionByName(joined)
    return pages.select("conversation_id", "page", "title", F.transform("turns", lambda turn: turn.dropFields("place")).alias("turns"))


CONVERSATION_TRANSCRIPTS_SQL = f"""
WITH {CANONICAL_CTES},
placed AS (SELECT m.*, coalesce(u.full_name, 'assistant') AS author, c.title,
                  row_number() OVER (PARTITION BY conversation_id ORDER BY m.created_at, m.id) - 1 AS place
           FROM msg m JOIN conv c ON c.id = m.conversation_id LEFT JOIN usr u ON u.id = m.author_user_id)
SELECT conversation_id, place // 1000 + 1 AS page, any_value(title) AS title,
       list({{'message_id': id, 'role': role, 'author': author, 'content': content, 'created_at': created_at}} ORDER BY place) AS turns
FROM placed GROUP BY ALL
"""
