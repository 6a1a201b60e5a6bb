"""Storage of a dataset for all its access paths, and how even each path is."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schema as S
from chatlens.functions.text import fold_text
from chatlens.sources.telemetry import Telemetry
from chatlens.sources.versions import current_version, mark_published, new_version

#: How each table is looked up.
ACCESS_PATHS = {
    "chat_user": [["created_at"], ["country"]],
    "chat_conversation": [["user_id", "created_at"], ["model_id"]],
    "chat_message": [["conversation_id", "created_at"], ["role"], ["author_user_id"]],
}
#: Tables whose rows of one conversation lie in one bucket: the key, the folders, and the order within a file.
BUCKETED = {
    "chat_conversation": ("id", "model_id", ["id"]),
    "chat_message": ("conversation_id", "month", ["conversation_id", "created_at"]),
}


def open_layout(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables that :func:`optimize_dataset_layout` published last in ``target``.

    They are registered in the session's catalog, as Parquet files alone do not
    tell Spark their buckets.
    """
    version = current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no published layout under {target}")
    buckets = spark.read.parquet(f"{version}/buckets.parquet").first()[0]
    tables = {"chat_user": spark.read.schema(S.readable(S.USER)).parquet(f"{version}/chat_user.parquet")}
    for name, (key, folder, order) in BUCKETED.items():
        table = f"{name}_{uuid.uuid4().hex}"
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in S.TABLES[name].fields]
        fields += ["month date"] if folder == "month" else []
        spark.sql(
            f"CREATE TABLE {table} ({', '.join(fields)}) USING parquet PARTITIONED BY ({folder}) "
            f"CLUSTERED BY ({key}) SORTED BY ({', '.join(order)}) INTO {buckets} BUCKETS LOCATION '{version}/{name}.parquet'"
        )
        spark.sql(f"MSCK REPAIR TABLE {table}")
        tables[name] = spark.table(table).select(*[f.name for f in S.TABLES[name].fields], *(["month"] if folder == "month" else []))
    return tables


def optimize_dataset_layout(t: Telemetry, target: str, buckets: int | None = None, rows_per_file: int = 2_000_000) -> DataFrame:
    """Rewrite users, conversations and messages for their access paths, as a new version of ``target``.

    Users are sorted by country, so that a country's users lie in few files.
    Conversations are stored by model and messages by month.  Both are dealt to
    the same ``buckets`` by conversation (by default as many as the session's
    shuffles have partitions), so that joining them moves neither.

    Returns a row for each access path: the stored rows, the distinct keys among
    those without a null, where text is compared without case and accents, and
    how many rows have the most frequent key.
    """
    spark, version = t.spark, new_version(target)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = max(1, -(-t.user.count() // rows_per_file))
    t.user.repartitionByRange(files, "country", "created_at").sortWithinPartitions("country", "created_at").write.parquet(f"{version}/chat_user.parquet")
    for name, (key, folder, order) in BUCKETED.items():
        rows = t.table(name).select(*[f.name for f in S.TABLES[name].fields])
        if folder == "month":
            rows = rows.withColumn("month", F.trunc("created_at", "month"))
        table = f"{name}_{uuid.uuid4().hex}"
        # Each bucket comes from one task, which writes a file for each folder.
        writer = rows.repartition(buckets, key).write.partitionBy(folder).bucketBy(buckets, key).sortBy(*order)
        writer.option("path", f"{version}/{name}.parquet").saveAsTable(table)
        spark.sql(f"DROP TABLE {table}")  # its files stay
    spark.range(buckets, buckets + 1).coalesce(1).write.parquet(f"{version}/buckets.parquet")
    mark_published(spark, version)
    return access_path_report(open_layout(spark, target))


def access_path_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, key_columns, rows, distinct_keys, largest_key_rows`` for every access path."""
    report = None
    for name, paths in ACCESS_PATHS.items():
        for columns in paths:
            counts = tables[name].groupBy(*columns).count()
            text = [f.name for f in S.TABLES[name].fields if f.name in columns and f.dataType.simpleString() == "string"]
            if text:  # folded once for each different value
                counts = counts.select(*(fold_text(c).alias(c) if c in text else c for c in columns), "count")
                counts = counts.groupBy(*columns).agg(F.sum("count").alias("count"))
            known = " and ".join(f"{c} is not null" for c in columns)
            row = counts.agg(
                F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
                F.count_if(F.expr(known)).alias("distinct_keys"),
                F.coalesce(F.max(F.expr(f"if({known}, count, null)")), F.lit(0)).alias("largest_key_rows"),
            ).select(F.lit(name).alias("table_name"), F.lit(",".join(columns)).alias("key_columns"), "*")
            report = row if report is None else report.unionByName(row)
    return report
