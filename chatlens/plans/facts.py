"""The narrow table of messages that the windowed reports read instead of text, conversations and owners."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.canonical import messages_between, norm_role
from chatlens.operators.reports import CANONICAL_CTES
from chatlens.sources.telemetry import Telemetry
from chatlens.sources.versions import current_version, publish_tables

FACTS = [
    "id", "conversation_id", "role", "author_user_id", "owner_id", "owner_country", "model_id",
    "token_in", "token_out", "latency_ms", "created_at",
]


def build_message_facts(t: Telemetry, target: str) -> DataFrame:
    """Publish a row for each message id with one version: its numbers, with owner, country and model.

    The table is a version of ``target``, stored by month.  Owner and model are
    null where the conversation is missing, the country also where the owner is.
    Returns the table.
    """
    owners = t.canonical_user().select(F.col("id").alias("owner_id"), F.upper("country").alias("owner_country"))
    threads = t.canonical_conversation().select(F.col("id").alias("conversation_id"), F.col("user_id").alias("owner_id"), "model_id")
    messages = t.canonical_message().withColumn("role", norm_role()).drop("month")
    rows = messages.join(threads.join(owners, "owner_id", "left"), "conversation_id", "left").select(*FACTS)
    rows = rows.withColumn("month", F.trunc("created_at", "month")).repartitionByRange("month", "conversation_id", "id")
    version = publish_tables(t.spark, target, {"message_facts": rows})
    return t.spark.read.parquet(f"{version}/message_facts.parquet").select(*FACTS)


BUILD_MESSAGE_FACTS_SQL = f"""
WITH {CANONICAL_CTES}
SELECT m.id, m.conversation_id, lower(trim(m.role)) AS role, m.author_user_id, c.user_id AS owner_id,
       upper(u.country) AS owner_country, c.model_id, m.token_in, m.token_out, m.latency_ms, m.created_at
FROM msg m LEFT JOIN conv c ON c.id = m.conversation_id LEFT JOIN usr u ON u.id = c.user_id
"""


class MessageFacts(Telemetry):
    """Telemetry for the windowed reports, over the facts in ``target`` and the user and model tables."""

    def __init__(self, source: Telemetry, target: str):
        super().__init__(source.spark, source.root, source.published)
        self.target = target

    @cached_property
    def _facts(self) -> DataFrame:
        return self.spark.read.parquet(f"{current_version(self.spark, self.target)}/message_facts.parquet")

    def canonical_message(self, with_content: bool = False, since: Column | None = None, conversation: int | None = None) -> DataFrame:
        if with_content:
            raise ValueError("message facts have no text")
        rows = messages_between(self._facts, since)
        return rows if conversation is None else rows.where(F.col("conversation_id") == conversation)

    def canonical_conversation(self) -> DataFrame:
        """Conversations with messages: all that the reports count."""
        rows = self._facts.where("model_id is not null")
        return rows.select(F.col("conversation_id").alias("id"), F.col("owner_id").alias("user_id"), "model_id").distinct()
