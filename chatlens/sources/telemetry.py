"""The bundle of telemetry tables and how to read it.

Tables are read with their declared schemas (never inferred), so a report can
rely on types, and Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens import schema as S
from chatlens.functions.canonical import CONTENT_DIGEST, canonical_conversations, canonical_messages, canonical_users, messages_between
from chatlens.sources.versions import current_version


TABLE_ATTRIBUTES = {
    "chat_locale": "locale",
    "chat_model": "model",
    "chat_user": "user",
    "chat_conversation": "conversation",
    "chat_message": "message",
    "message_intake": "intake",
}


@dataclass
class Telemetry:
    """Lazy handles on the five telemetry tables and the intake feed.

    Each attribute is a DataFrame over ``{root}/{table}.parquet``; nothing is
    read until an action runs.
    """

    spark: SparkSession
    root: str
    published: bool = False

    def _read(self, name: str, struct) -> DataFrame:
        return self.spark.read.schema(S.readable(struct)).parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @cached_property
    def locale(self) -> DataFrame:
        return self._read("chat_locale", S.LOCALE)

    @cached_property
    def model(self) -> DataFrame:
        return self._read("chat_model", S.MODEL)

    @cached_property
    def user(self) -> DataFrame:
        return self._read("chat_user", S.USER)

    @cached_property
    def conversation(self) -> DataFrame:
        return self._read("chat_conversation", S.CONVERSATION)

    @cached_property
    def message(self) -> DataFrame:
        """Messages; a published table may also have a digest of the text."""
        if self.published and CONTENT_DIGEST in self.raw("chat_message").columns:
            return self._read("chat_message", T.StructType([*S.MESSAGE.fields, T.StructField(CONTENT_DIGEST, T.StringType())]))
        return self._read("chat_message", S.MESSAGE)

    @cached_property
    def intake(self) -> DataFrame:
        return self._read("message_intake", S.INTAKE)

    def table(self, name: str) -> DataFrame:
        """A table of the bundle by its stored name."""
        return getattr(self, TABLE_ATTRIBUTES[name])

    def canonical_message(
        self, with_content: bool = False, since: Column | None = None, conversation: int | None = None
    ) -> DataFrame:
        """Messages with exact repeats once and conflicting ids dropped, from
        ``since`` on or of one conversation
        (see :func:`chatlens.functions.canonical.canonical_messages`)."""
        return canonical_messages(self.message, with_content, since, conversation)

    def canonical_user(self) -> DataFrame:
        """Users with exact repeats once and conflicting ids dropped."""
        return canonical_users(self.user)

    def canonical_conversation(self) -> DataFrame:
        """Conversations with exact repeats once."""
        return canonical_conversations(self.conversation)

    def materialized(self) -> "Telemetry":
        """A bundle whose canonical tables are computed once and checkpointed
        to the session's checkpoint folder, for runs of several jobs over the
        same tables.  Message text is not kept; jobs that output it read it
        from the source table."""
        return Materialized(self)

    def with_tables(self, **tables: DataFrame) -> "Telemetry":
        """The same bundle with other DataFrames for some attributes, such as ``message``."""
        other = Telemetry(self.spark, self.root, self.published)
        other.__dict__.update({k: v for k, v in self.__dict__.items() if isinstance(v, DataFrame)} | tables)
        return other

    def raw(self, name: str) -> DataFrame:
        """Another table stored beside the telemetry tables (for example
        ``documents``, the text source of the generators)."""
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")


def read_telemetry(spark: SparkSession, root: str) -> Telemetry:
    """Open the telemetry tables stored as Parquet under ``root``: the newest
    published version if ``root`` holds versions of a dataset."""
    version = current_version(spark, root)
    return Telemetry(spark, version or root, published=version is not None)


class Materialized(Telemetry):
    """A Telemetry bundle with checkpointed canonical tables."""

    def __init__(self, source: Telemetry):
        super().__init__(source.spark, source.root)
        self._source = source

    @cached_property
    def _messages(self) -> DataFrame:
        return self._source.canonical_message().checkpoint(eager=True)

    @cached_property
    def _users(self) -> DataFrame:
        return self._source.canonical_user().checkpoint(eager=True)

    @cached_property
    def _conversations(self) -> DataFrame:
        return self._source.canonical_conversation().checkpoint(eager=True)

    def canonical_message(
        self, with_content: bool = False, since: Column | None = None, conversation: int | None = None
    ) -> DataFrame:
        if with_content:
            return self._source.canonical_message(True, since, conversation)
        messages = messages_between(self._messages, since)
        return messages if conversation is None else messages.where(F.col("conversation_id") == conversation)

    def canonical_user(self) -> DataFrame:
        return self._users

    def canonical_conversation(self) -> DataFrame:
        return self._conversations
