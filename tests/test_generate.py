"""Generator laws: counts, ranges, uniqueness and partition independence."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from chatlens.plans.seed import seed_chat_dataset
from chatlens.sources import generate as G
from tests.conftest import data_dir

CFG = G.SeedConfig(users=300, conversations=900, messages=6000, seed=11)


@pytest.fixture(scope="module")
def text(spark):
    root = os.path.join(data_dir(), "sf0.001")
    return spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/conversations.parquet")


def test_lookups(spark):
    assert [tuple(r) for r in G.generate_locales(spark).collect()][0] == (1, "en-US", "English (US)")
    models = G.generate_models(spark).collect()
    assert [r.id for r in models] == [1, 2, 3, 4, 5]
    assert sorted({r.provider for r in models}) == ["Anthropic", "Meta", "OpenAI"]


def test_conversations(spark, text):
    conv = G.generate_conversations(spark, CFG, text[0]).collect()
    assert sorted(c.id for c in conv) == list(range(1, CFG.conversations + 1))
    assert all(1 <= c.user_id <= CFG.users and 1 <= c.model_id <= 5 for c in conv)
    assert all(3 <= len(c.title.split()) <= 7 and len(c.title) <= 160 for c in conv)


def test_messages_and_partition_independence(spark, text):
    msgs = G.generate_messages(spark, CFG, text[1])
    rows = msgs.collect()
    assert sorted(m.id for m in rows) == list(range(1, CFG.messages + 1))
    for m in rows:
        assert 1 <= m.conversation_id <= CFG.conversations and 100 <= m.latency_ms <= 8000 and m.content
        if m.role == "user":
            assert 1 <= m.author_user_id <= CFG.users and 5 <= m.token_in <= 200 and m.token_out == 0
        else:
            assert m.role == "assistant" and m.author_user_id is None
            assert 50 <= m.token_in <= 400 and 50 <= m.token_out <= 800
    share = sum(m.role == "user" for m in rows) / len(rows)
    assert 0.45 < share < 0.55
    other = G.generate_messages(spark, G.SeedConfig(**{**CFG.__dict__, "rows_per_partition": 777}), text[1])
    assert other.rdd.getNumPartitions() > msgs.rdd.getNumPartitions()
    assert other.exceptAll(msgs).count() == 0 and msgs.exceptAll(other).count() == 0
    reseeded = G.generate_messages(spark, G.SeedConfig(**{**CFG.__dict__, "seed": 12}), text[1])
    assert reseeded.exceptAll(msgs).count() > 0


def test_seed_dataset_publishes_and_repeats(spark, text, tmp_path):
    small = G.SeedConfig(users=50, conversations=120, messages=700, seed=3)
    first = {r.table_name: r.rows for r in seed_chat_dataset(spark, small, str(tmp_path / "a"), *text).collect()}
    assert first == {"chat_locale": 6, "chat_model": 5, "chat_user": 50, "chat_conversation": 120, "chat_message": 700}
    seed_chat_dataset(spark, small, str(tmp_path / "b"), *text)
    from chatlens.plans.tables import current_version

    a, b = current_version(spark, str(tmp_path / "a")), current_version(spark, str(tmp_path / "b"))
    for name in ["chat_user", "chat_conversation", "chat_message"]:
        x = spark.read.parquet(f"{a}/{name}.parquet")
        y = spark.read.parquet(f"{b}/{name}.parquet")
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    msgs = spark.read.parquet(f"{a}/chat_message.parquet")
    conv = spark.read.parquet(f"{a}/chat_conversation.parquet")
    assert msgs.join(conv, msgs.conversation_id == conv.id, "left_anti").count() == 0
    assert "month" in msgs.columns
    assert msgs.where(F.col("month") != F.trunc(F.to_date("created_at"), "month")).count() == 0
