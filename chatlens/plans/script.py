"""A dataset as a script of insert statements for a relational database."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens import schema as S
from chatlens.functions.ids import dense_ids
from chatlens.plans.publish import publish_consistent_dataset
from chatlens.sources.telemetry import Telemetry, read_telemetry
from chatlens.sources.versions import mark_published, new_version

#: Characters of a text and how a statement shows them; the backslash comes first, as the others bring new ones.
ESCAPES = [("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0")]


CHUNKS = 20_000  # runs of statements whose first ids every task holds


def literal(column: str, kind: T.DataType) -> Column:
    """A value as it stands in an insert statement; times are cut to the second."""
    value = F.col(column)
    if isinstance(kind, T.StringType):
        for character, shown in ESCAPES:
            value = F.replace(value, F.lit(character), F.lit(shown))
    elif isinstance(kind, T.TimestampNTZType):
        value = F.left(value.cast("string"), F.lit(19))
    else:
        return F.coalesce(value.cast("string"), F.lit("NULL"))
    return F.coalesce(F.concat(F.lit("'"), value, F.lit("'")), F.lit("NULL"))


def insert_statements(rows: DataFrame, name: str, batch_size: int) -> DataFrame:
    """``table_name, statement_no, rows, statement``: the rows of a declared table by id, ``batch_size`` in a statement.

    Only ids are numbered.  The first ids of at most ``CHUNKS`` runs of whole
    statements then tell each row its run, so that its text is shuffled once.
    Partitions are in the order of the statements.  A run's number gives its
    partition: ranges found by sampling would write out every row twice.
    """
    fields = S.TABLES[name].fields
    run = batch_size * max(1, -(-rows.count() // (batch_size * CHUNKS)))
    placed = dense_ids(rows.select(F.col("id").cast("bigint").alias("id")), ["id"], -1, "place")
    starts = np.array(sorted(r.id for r in placed.where(F.col("place") % run == 0).select("id").collect()), np.int64)

    @F.pandas_udf("bigint")
    def chunk_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(), "right") - 1)

    values = F.concat(F.lit("("), F.concat_ws(",", *(literal(f.name, f.dataType) for f in fields)), F.lit(")"))
    chunks = max(1, len(starts))
    partitions = min(chunks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = rows.select("id", chunk_of(F.col("id").cast("bigint")).alias("chunk"), values.alias("values"))
    dealt = dealt.withColumn("part", F.floor(F.col("chunk") * partitions / chunks).cast("int")).repartitionById(partitions, "part")
    place = F.col("chunk") * run + F.row_number().over(Window.partitionBy("part", "chunk").orderBy("id")) - 1
    batches = dealt.withColumn("statement_no", F.floor(place / batch_size).cast("bigint") + 1).groupBy("part", "chunk", "statement_no").agg(
        F.count("*").alias("rows"), F.sort_array(F.collect_list(F.struct("id", "values"))).alias("parts")
    )
    start = f"INSERT INTO {name}({', '.join(f.name for f in fields)}) VALUES "
    statement = F.concat(F.lit(start), F.array_join(F.col("parts.values"), ","), F.lit(";"))
    statements = batches.select(F.lit(name).alias("table_name"), "statement_no", "rows", statement.alias("statement"))
    return statements.sortWithinPartitions("statement_no")


def export_sql_script(t: Telemetry, target: str, batch_size: int = 5000) -> DataFrame:
    """Write the consistent part of a dataset as insert statements, and return them.

    The rows are those of :func:`publish_consistent_dataset`, which publishes
    them under ``target/dataset``.  The new version of ``target`` holds a folder
    of text files for each table, a statement in each line.  The folders' names
    begin with a number: in their order parents come before children, so that no
    statement refers to a row that is still missing.
    """
    publish_consistent_dataset(t, f"{target}/dataset")
    consistent = read_telemetry(t.spark, f"{target}/dataset")
    spark, version = t.spark, new_version(target)
    for number, name in enumerate(S.TABLES, start=1):
        statements = insert_statements(consistent.table(name), name, batch_size).persist(StorageLevel.DISK_ONLY)
        statements.write.parquet(f"{version}/{name}.parquet")
        statements.select("statement").write.text(f"{version}/{number}_{name}")
        statements.unpersist()
    mark_published(spark, version)
    return spark.read.parquet(*(f"{version}/{name}.parquet" for name in S.TABLES))
