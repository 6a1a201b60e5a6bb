"""Skew-safe building blocks for per-key ordering problems.

A key may hold a third of all rows (conversation 1 is a monitoring thread;
a handful of models carry everything).  A window partitioned by such a key
sends all of its rows to one task.  The helpers here reduce each key to a
bounded number of rows first — per time bucket, per distinct value, or per
salted sub-group — and only then order within the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.canonical import epoch_micros


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int, salt_col: str, salts: int = 64
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_cols`` (a total order).

    First rank within (group, salt) sub-groups, where ``salt`` is a hash of
    ``salt_col``; a row outside its sub-group's top k cannot be in the group's
    top k.  The second ranking sees at most ``k * salts`` rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
    w_local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    local = salted.withColumn("_r", F.row_number().over(w_local)).where(F.col("_r") <= k).drop("_r", "_salt")
    w_global = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return local.withColumn("rank", F.row_number().over(w_global)).where(F.col("rank") <= k)


def bucketed_sessions(
    events: DataFrame, key: str, ts: str, gap_seconds: int, extra_aggs: list[Column] | None = None
) -> DataFrame:
    """Sessions per ``key``: a new session starts when an event comes more than
    ``gap_seconds`` after the previous one (exactly the gap stays in).

    Events are first reduced to one row per (key, time bucket of width gap):
    inside a bucket every two events are at most the gap apart, so only the
    first event of a bucket can open a session, and it does exactly when the
    previous non-empty bucket ended more than the gap before it.  The window
    that decides this runs over buckets, whose count per key is bounded by
    the time span divided by the gap, never by the number of events.

    Returns (key, _bucket, session_start) for every non-empty bucket, plus
    per-bucket aggregates: _first, _last, _n and any ``extra_aggs``.
    """
    bucket = event_bucket(ts, gap_seconds)
    per_bucket = events.groupBy(key, bucket.alias("_bucket")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n"), *(extra_aggs or [])
    )
    w = Window.partitionBy(key).orderBy("_bucket")
    prev_last = F.lag("_last").over(w)
    opens = prev_last.isNull() | (F.timestamp_diff("MICROSECOND", prev_last, F.col("_first")) > gap_seconds * 1_000_000)
    marked = per_bucket.withColumn("_open", F.when(opens, F.col("_first")))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marked.withColumn("session_start", F.last("_open", ignorenulls=True).over(running)).drop("_open")


def event_bucket(ts: str, gap_seconds: int) -> Column:
    """The bucket number :func:`bucketed_sessions` gives an event."""
    return F.floor(epoch_micros(F.col(ts)) / F.lit(gap_seconds * 1_000_000)).cast("bigint")


def nearest_rank(value_counts: DataFrame, group_cols: list[str], value: str, count: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank quantiles per group from (group, value, count) rows.

    The p-quantile is the value at 1-based position ceil(p * n).  Working on
    distinct values with their counts bounds the per-group window by the
    number of distinct values, not rows.  Returns group columns, ``n`` and
    one column per quantile name.
    """
    w_all = Window.partitionBy(*group_cols)
    w_run = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = value_counts.select(
        *group_cols, value,
        F.sum(count).over(w_run).alias("_upto"),
        (F.sum(count).over(w_run) - F.col(count)).alias("_before"),
        F.sum(count).over(w_all).alias("n"),
    )
    picks = []
    for name, p in quantiles.items():
        target = F.ceil(F.lit(p) * F.col("n"))
        picks.append(F.min(F.when((F.col("_before") < target) & (F.col("_upto") >= target), F.col(value))).alias(name))
    return ranked.groupBy(*group_cols, "n").agg(*picks)


def uniform_draw(seed: int, *cols: str | Column) -> Column:
    """A reproducible uniform number in [0, 1) from a seed and row columns;
    independent of partitioning, unlike ``rand(seed)``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
