"""Prepare a corpus for training: from raw documents to packed sequences.

Every stage takes the documents that the one before it kept, and its result is
written before the next one reads it.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm import contamination, jobs, personal, quality, similarity
from chatlens.session import briefly_stored


def carried(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the rest of each row in one column, so that no name clashes with those that an operator adds."""
    others = (F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != "text")
    return docs.select("doc_id", "text", F.struct(*others).alias("row"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The carried rows with the columns of ``docs``."""
    return rows.select(*(F.col("text") if c == "text" else F.col(f"row.c{i}").alias(c) for i, c in enumerate(docs.columns)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects.

    The classifier learns from the ``labels`` table.  A null or empty text is
    scored like any other.
    """
    model = jobs.quality_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return restored(quality.score_quality(carried(docs), model, "score").where(F.col("score") >= jobs.LEAST_QUALITY), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share at least 0.8 of their word 5-grams, keep the one with the smallest id.

    One row stays of each group, also where rows repeat an id or have none; a
    row with an id goes before those without.  A document without words is in no
    group and stays.
    """
    rows = carried(docs).withColumn("copy_id", F.xxhash64("doc_id", "text"))  # the same only for copies of a row
    groups = similarity.join_similar(rows.select(F.col("copy_id").alias("doc_id"), "text"), width=5, percent=80)
    groups = groups.withColumnRenamed("doc_id", "copy_id").distinct().join(rows.select("copy_id", "doc_id").distinct(), "copy_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy_id", "n_shingles")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first.copy_id", "first.n_shingles")
    copy = F.row_number().over(Window.partitionBy("copy_id").orderBy("copy_id"))
    return restored(rows.join(first, "copy_id").withColumn("copy", copy).where("copy = 1 or n_shingles = 0"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which passages of a benchmark make up a twentieth or more."""
    found = contamination.find_contamination(carried(docs), jobs.read_table(spark, sf_dir, "benchmark"))
    return restored(found.where(~contamination.is_contaminated()), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders in place of addresses and numbers of persons; every document stays.

    A column ``n_chars`` is brought up to date.
    """
    found = personal.find_personal_data(carried(docs), jobs.personal_data_model(docs), "personal")
    masked = restored(personal.mask_personal_data(found, "personal"), docs)
    return masked.withColumns({c: F.length("text").cast(docs.schema[c].dataType) for c in docs.columns if c == "n_chars"})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into tokens and pack them into sequences."""
    return jobs.pack_corpus(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("contamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    with ExitStack() as steps:
        for name, stage in STAGES[:-1]:
            docs = steps.enter_context(briefly_stored(stage(spark, docs, sf_dir), name))
        return STAGES[-1][1](spark, docs, sf_dir)
