"""Generate and publish a complete synthetic telemetry dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.plans.tables import write_month_layout
from chatlens.sources import generate as G
from chatlens.sources.versions import mark_published, new_version


def seed_chat_dataset(
    spark: SparkSession, cfg: G.SeedConfig, target: str, documents: DataFrame, conversations_text: DataFrame
) -> DataFrame:
    """Generate the five tables and write them, parents first, into a new
    version folder under ``target``; the message table gets the month layout.
    The version is published only after all five writes committed, so a
    stopped run leaves the previous dataset current, and a rerun (same
    parameters) writes identical tables.  Returns (table_name, rows) read back.
    """
    version = new_version(target)
    parts = {
        "chat_locale": G.generate_locales(spark),
        "chat_model": G.generate_models(spark),
        "chat_user": G.generate_users(spark, cfg, documents),
        "chat_conversation": G.generate_conversations(spark, cfg, documents),
    }
    for name, df in parts.items():
        df.write.parquet(f"{version}/{name}.parquet")
    tasks = max(1, -(-cfg.messages // cfg.rows_per_partition))
    write_month_layout(G.generate_messages(spark, cfg, conversations_text), f"{version}/chat_message.parquet", tasks)
    mark_published(spark, version)
    counts = None
    for name in [*parts, "chat_message"]:
        one = spark.read.parquet(f"{version}/{name}.parquet").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


# Rows written at the default volumes.
SEED_CHAT_DATASET_SQL = """
SELECT 'chat_locale' AS table_name, 6 AS rows
UNION ALL SELECT 'chat_model', 5
UNION ALL SELECT 'chat_user', 100000
UNION ALL SELECT 'chat_conversation', 300000
UNION ALL SELECT 'chat_message', 2000000
"""
