"""Dense surrogate keys without a single-task global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_ids(df: DataFrame, order_cols: list[str], start_after: int, id_col: str = "id") -> DataFrame:
    """Number the rows ``start_after + 1, start_after + 2, ...`` in the order
    of ``order_cols`` (which must be unique per row), with no gaps.

    Rows are range-partitioned and sorted on the order columns, then
    checkpointed so partition contents and order are fixed.  Each partition
    then needs only its offset: the count of rows in all earlier partitions,
    a running sum over one row per partition.
    """
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    fixed = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: this window is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (
        fixed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.lit(start_after) + F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_offset", "_mid")
    )
