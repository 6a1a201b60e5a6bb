"""Corpus jobs over a folder of tables: each applies one operator to all documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import contamination, language, licenses, likelihood, packing, personal, quality, search, secrets, similarity, tokenfiles, whitening
from chatlens.llm.tagger import Tagger
from chatlens.llm.buffers import bounded_sample
from chatlens.session import scratch_root


LEAST_QUALITY = 0.3


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(parts: int) -> Column:
    """The part of the documents that a document belongs to, for holding some out."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def document_languages(spark: SparkSession, root: str, sample: int = 1500) -> DataFrame:
    """The language of every document, learned from ``sample`` documents of each language."""
    documents = read_table(spark, root, "documents")
    rows = bounded_sample(documents.where(fold(4) != 2), "doc_id", "lang", sample).select("lang", "text").collect()
    texts: dict[str, list[str]] = {}
    for name, text in rows:
        texts.setdefault(name, []).append(text)
    return language.identify_language(documents, language.train_filter(texts)).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def tokenizer_file() -> str:
    """The tokenizer in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 4096 tokens."""
    return packing.pack_documents(documents, tokenizer_file())


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_corpus(read_table(spark, root, "documents"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination.find_contamination(
        read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices and labels of every document."""
    found = licenses.scan_licenses(read_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.col("n_notices").alias("n_base"),
        "first_word",
        "last_word",
        F.concat_ws(",", "notice_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        F.col("restriction").alias("score"),
    )


def quality_model(documents: DataFrame, labels: DataFrame, sample: int = 6000) -> quality.AttentionModel:
    """Fit the quality classifier on about ``sample`` documents of each label, outside the held-out part.

    Its scores follow the shares that the labels have among all these documents.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("mark"))
    rows = documents.select("doc_id", "text").where(fold(5) != 0).join(marks, "doc_id")
    totals = {r[0]: r[1] for r in rows.groupBy("mark").count().collect()}
    rows = bounded_sample(rows, "doc_id", "mark", sample).select("text", "mark").collect()
    return quality.train_model([r[0] for r in rows], [r[1] for r in rows], totals)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, quality_model(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word 4-grams."""
    return similarity.join_similar(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and the parts of credentials around them in every document."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("clear", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.span_list("clear"), 256).alias("base_sha256"),
        secrets.span_list("secrets").alias("spans"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit best to the whole text of every fiftieth one."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return search.search(documents, documents.where("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id"))


def personal_data_model(documents: DataFrame, sample: int = 40) -> Tagger:
    """Fit the tagger on about ``sample`` documents for each kind of personal data that may be in them."""
    kinds = F.filter(F.array(*(F.when(F.col("text").rlike(p), F.lit(k)) for k, p in personal.MAY_HOLD.items())), lambda k: k.isNotNull())
    marked = documents.select("doc_id", "text", F.explode(kinds).alias("kind"))
    rows = bounded_sample(marked, "doc_id", "kind", sample).select("doc_id", "text").distinct().orderBy("doc_id", "text")
    return personal.train_on_patterns([r.text for r in rows.collect()])


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Email and network addresses, card and phone numbers in every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal.find_personal_data(documents, personal_data_model(documents))
    plain = F.filter("personal", lambda s: ~s["learned"])
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(F.filter("personal", lambda s: ~s["learned"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS),
        F.sha2(text(plain), 256).alias("base_sha256"),
        text(F.col("personal")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of word pairs."""
    scored = likelihood.score_texts(read_table(spark, root, "documents"), fold(10) != 0)
    return scored.select("doc_id", (fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's token ids stand in files of all of them, with a checksum of what was read there."""
    path = scratch_root(spark, "token_files")
    tokenfiles.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file(), end=2)
    found = tokenfiles.read_token_files(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading four whitened components of every usable embedding, a row each."""
    embeddings = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(embeddings)
    explained = F.lit((model.variances / model.trace).tolist()).cast("array<double>")
    rows = whitening.whiten(embeddings, model).where("whitened is not null")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.error).alias("identity_error"),
    )
