"""Table operations: schema creation, loading, layout, export and snapshots.

Rewrites never replace a table in place.  A job writes a new version folder
and marks it published only when every write has committed; readers resolve
the newest published version.  A failed or stopped job therefore leaves the
previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schema as S
from chatlens.functions.canonical import CONTENT_DIGEST, as_date, content_digest, messages_between, norm_role
from chatlens.operators.reports import WINDOWED_REPORTS
from chatlens.sources.versions import current_version, mark_published, new_version

# Ordinals of declared NOT NULL columns (column names could trip the catalog's
# redaction of values that look like credentials, such as "token_in").
NOT_NULL_PROPERTY = "chatlens.not_null_ordinals"


# ---------------------------------------------------------------- schema


def create_chat_schema(spark: SparkSession, database: str, replace: bool = False, location: str | None = None) -> DataFrame:
    """Create ``database`` if missing and the five telemetry tables with their
    declared schemas; existing tables are dropped (children first) only when
    ``replace`` is set.  Returns the declared columns as the catalog lists
    them: (table_name, column_name, ordinal, data_type, nullable)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    if replace:
        for name in reversed(list(S.TABLES)):
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    for name, struct in S.TABLES.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields)
        required = ",".join(str(i) for i, f in enumerate(struct.fields, start=1) if not f.nullable)
        # Parquet tables store every column as nullable; the declared intent
        # is kept as a table property so the catalog still describes it.
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet "
            f"TBLPROPERTIES ('{NOT_NULL_PROPERTY}' = '{required}')"
        )
    return describe_chat_schema(spark, database)


def _declared_schema_sql() -> str:
    rows = []
    for name, struct in S.TABLES.items():
        for i, f in enumerate(struct.fields, start=1):
            rows.append(f"('{name}', '{f.name}', {i}, '{f.dataType.simpleString()}', {str(f.nullable).lower()})")
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") AS t(table_name, column_name, ordinal, data_type, nullable)"


CREATE_CHAT_SCHEMA_SQL = _declared_schema_sql()


def describe_chat_schema(spark: SparkSession, database: str) -> DataFrame:
    """The catalog's column list of the five telemetry tables, with the
    declared nullability."""
    rows = []
    for name in S.TABLES:
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}
        required = set(filter(None, props.get(NOT_NULL_PROPERTY, "").split(",")))
        for i, col in enumerate(spark.catalog.listColumns(f"`{database}`.`{name}`"), start=1):
            rows.append((name, col.name, i, col.dataType, bool(col.nullable) and str(i) not in required))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string, nullable boolean")


# ---------------------------------------------------------------- loading


def conform_messages(df: DataFrame) -> DataFrame:
    """Rows in the declared message schema: declared column order and types,
    role trimmed and lower-cased, nothing dropped."""
    cols = []
    for f in S.MESSAGE.fields:
        c = norm_role(F.col(f.name)) if f.name == "role" else F.col(f.name)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_chat_messages(df: DataFrame, target: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` conformed to the message schema to ``target`` (Parquet),
    replacing or appending; returns the table read back."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    conform_messages(df).write.mode(mode).parquet(target)
    return df.sparkSession.read.schema(S.readable(S.MESSAGE)).parquet(target)


LOAD_CHAT_MESSAGES_SQL = """
SELECT id, conversation_id, lower(trim(role)) AS role, author_user_id, content, token_in, token_out, latency_ms, created_at
FROM chat_message
"""


# ---------------------------------------------------------------- layout


def optimize_message_layout(df: DataFrame, root: str, rows_per_task: int = 2_000_000) -> DataFrame:
    """Rewrite the message table under ``root`` partitioned by calendar month
    of created_at, each file sorted by (conversation_id, created_at).

    Rows are range-partitioned on (month, conversation_id, created_at), so a
    busy month is spread over many tasks while every task writes one sorted
    run.  The new version becomes current only after the write commits.
    Returns the published table (message columns).
    """
    spark = df.sparkSession
    version = new_version(root)
    write_month_layout(df, version, max(1, -(-df.count() // rows_per_task)))
    mark_published(spark, version)
    return read_message_layout(spark, root).select(*S.MESSAGE_COLUMNS)


def write_month_layout(df: DataFrame, path: str, tasks: int) -> None:
    """Write message rows to ``path`` partitioned by month of created_at and
    sorted by (conversation_id, created_at) within each file, with a digest of
    the text for readers that only compare it."""
    laid = df.withColumn(CONTENT_DIGEST, content_digest(df)).withColumn("month", F.trunc(F.to_date("created_at"), "month"))
    (
        laid.repartitionByRange(tasks, "month", "conversation_id", "created_at")
        .sortWithinPartitions("month", "conversation_id", "created_at")
        .write.partitionBy("month")
        .parquet(path)
    )


OPTIMIZE_MESSAGE_LAYOUT_SQL = "SELECT * FROM chat_message"


def read_message_layout(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    """The current month-partitioned message table; with bounds (dates) only
    rows from ``since`` on and before ``until``, reading only their months."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published message layout under {root}")
    midnight = lambda day: None if day is None else F.lit(f"{as_date(day).isoformat()} 00:00:00").cast("timestamp_ntz")
    return messages_between(spark.read.parquet(version), midnight(since), midnight(until))


# ---------------------------------------------------------------- export


def export_messages_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 5000, properties: dict | None = None) -> None:
    """Insert the message rows into ``table`` of a relational database
    through parameterised batched inserts of ``batch_size`` rows.

    Every task commits its own rows, so a failed export can leave a partial
    target; rerun into an emptied target to get the full result.
    """
    (
        conform_messages(df)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
        .mode("append")
        .save()
    )


def read_jdbc_messages(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read an exported message table back."""
    return spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {})).load()


# ---------------------------------------------------------------- snapshots


def publish_snapshot(df: DataFrame, root: str, report: str, as_of) -> int:
    """Write ``df`` as the ``as_of`` snapshot of ``report`` under ``root``
    (``<root>/<report>/as_of=<date>/``), replacing only that date, even when
    the new result is empty.  Returns the rows written."""
    spark = df.sparkSession
    day = as_date(as_of)
    path = f"{root.rstrip('/')}/{report}/as_of={day.isoformat()}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def publish_report_snapshots(t, root: str, as_of="2026-01-01") -> DataFrame:
    """Run the five windowed reports for ``as_of`` and publish each as a dated
    snapshot; returns (report, as_of, rows)."""
    day = as_date(as_of)
    # The five reports share the canonical tables: compute them once.
    t = t.materialized()
    written = [(report.__name__, day, publish_snapshot(report(t, day), root, report.__name__, day)) for report in WINDOWED_REPORTS]
    return t.spark.createDataFrame(written, "report string, as_of date, rows bigint")
