"""Exact top-k search: BM25 over sharded inverted indexes with block-max pruning.

Each shard of documents has an inverted index.  Its documents are numbered in blocks,
and for every frequent word the index knows the most that the word can add to a score in
each block.  Many queries are answered together: the lists of their rare words are summed
for each document, and only blocks that can still reach a query's k-th best score are
completed by a matrix product over the frequent words.  The few documents that reach that
score are then scored exactly.  A task carries the k-th best scores from shard to shard.
Shards use the statistics of the whole corpus, so merging their results is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.buffers import ALNUM, LOWER, slices, split_words, text_bytes, word_hashes
from chatlens.session import stored

K1, B = 1.2, 0.75
BLOCK = 64  # documents
SHARD_BYTES = 6_000_000  # of text in a shard; a task needs about ten times as much memory
SHARD_DOCUMENTS = 4096
FREQUENT = 20  # words in more than one of so many documents have a matrix,
FREQUENT_WORDS = 1024  # at most so many
CELLS = 1 << 19  # scores and list entries that are held at once
QUERY_WORDS = 4_000_000  # of the queries that are broadcast at once
PARTS = {"ids": np.int64, "lengths": np.int32, "words": np.uint64, "first": np.int64, "docs": np.int32, "counts": np.int32, "copy": np.int32}
INDEX = ", ".join(f"{name} binary" for name in PARTS)


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    size = high - low
    return np.repeat(high - np.cumsum(size), size) + np.arange(size.sum())


def _copy_numbers(texts: pa.Array, ids: np.ndarray) -> np.ndarray:
    """For every text, how many of the same have a smaller id."""
    same = texts.fill_null("").dictionary_encode().indices.to_numpy()
    order = np.lexsort((ids, same))
    numbers = np.zeros(len(ids), np.int32)
    numbers[order] = np.arange(len(ids)) - np.searchsorted(same[order], same[order])
    return numbers


def _index_row(ids: list[np.ndarray], texts: list[pa.Array]) -> list[bytes]:
    """An inverted index; empties the lists.  Documents are numbered by length, as the
    bounds of a block are closest when its documents are of like length."""
    own, text = np.concatenate(ids), pa.concat_arrays(texts)
    ids.clear(), texts.clear()
    order = np.argsort(np.diff(text_bytes(text)[1]), kind="stable")
    own, text = own[order], text.take(pa.array(order))
    copy = _copy_numbers(text, own)
    data, offsets = text_bytes(text)
    hashes, docs, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for low, high in slices(offsets):
        part, bounds = LOWER[data[offsets[low] : offsets[high]]], offsets[low : high + 1] - offsets[low]
        words = split_words(part, bounds, ALNUM)
        hashes.append(word_hashes(part, words.starts, words.ends))
        lengths.append(np.diff(words.first))
        docs.append(np.repeat(np.arange(low, high, dtype=np.int32), lengths[-1]))
    word, doc = np.concatenate(hashes), np.concatenate(docs)
    del text, data, hashes, docs
    order = np.argsort(word, kind="stable")  # documents stay in order
    word, doc = word[order], doc[order]
    del order
    fresh = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (doc[1:] != doc[:-1])])[: len(word)])
    counts = np.diff(np.append(fresh, len(word)))
    word, doc = word[fresh], doc[fresh]
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])[: len(word)])
    parts = (own, np.concatenate(lengths).astype(np.int32), word[first], np.append(first, len(word)).astype(np.int64), doc.astype(np.int32), counts.astype(np.int32), copy)
    return [x.tobytes() for x in parts]


def build_index(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """A row with an inverted index for about every ``shard_bytes`` of ``documents(doc_id, text)``, or fewer."""
    def run(batches):
        ids, texts, held = [], [], 0

        def flush():
            return pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in _index_row(ids, texts)], names=list(PARTS))

        for batch in batches:
            offsets = text_bytes(batch.column("text"))[1]
            low = 0
            while low < batch.num_rows:
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + shard_bytes - held, "right")) - 1)
                high = min(high, batch.num_rows, low + SHARD_DOCUMENTS - sum(map(len, ids)))
                ids.append(batch.column("doc_id").to_numpy()[low:high])
                texts.append(batch.column("text").slice(low, high - low).cast(pa.large_string()))
                held, low = held + int(offsets[high] - offsets[low]), high
                if held >= shard_bytes or low < batch.num_rows or sum(map(len, ids)) == SHARD_DOCUMENTS:
                    yield flush()
                    held = 0
        if ids:
            yield flush()

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, INDEX)


def _rows(batch: pa.RecordBatch) -> Iterator[dict[str, pa.Buffer]]:
    """One index after the other, without a copy of its parts."""
    for i in range(batch.num_rows):
        yield {name: batch.column(name)[i].as_buffer() for name in batch.schema.names}


@contextmanager
def _single_rows(spark: SparkSession) -> Iterator[None]:
    """Python tasks get one row at a time, as a batch of indexes would take much memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Queries(NamedTuple):
    """Distinct words of the queries with their weights; query i has the words ``at[first[i]:first[i + 1]]``.

    Word ``frequent[c]`` has the column c; the other words have -1.
    """

    ids: np.ndarray
    first: np.ndarray
    at: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    frequent: np.ndarray
    column: np.ndarray


def _gains(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return counts * (K1 + 1) / (counts + norms)


class Shard:
    """What the words of the queries add to the scores of a shard's documents.

    Frequent words have a matrix with a column for each document, and its maxima over
    blocks of documents.  The others have lists of the documents that hold them.  Of
    documents with the same text, only the first ``k`` can be among the ``k`` best.
    """

    def __init__(self, row: dict[str, pa.Buffer], queries: Queries, k: int, mean_length: float):
        ids, lengths, words, first, docs, counts, copy = (np.frombuffer(row[name], kind) for name, kind in PARTS.items())
        able = copy < k
        self.ids, self.norms = ids[able], K1 * (1 - B + B * lengths[able] / mean_length)
        self.blocks = -(-len(self.ids) // BLOCK)
        place = np.minimum(np.searchsorted(queries.words, words), len(queries.words) - 1)
        asked = queries.words[place] == words
        word = np.where(asked, place, -1).astype(np.int32).repeat(np.diff(first))
        kept = (word >= 0) & able[docs]
        word, counts, docs = word[kept], counts[kept], (np.cumsum(able, dtype=np.int32) - 1)[docs[kept]]
        gains = queries.weights[word] * _gains(counts, self.norms[docs])
        dense = queries.column[word] >= 0
        column, held = queries.column[word[dense]], docs[dense]
        width = len(queries.frequent)
        self.counts = np.zeros((len(self.ids), width), np.int32)
        self.counts[held, column] = counts[dense]
        self.matrix = np.zeros((self.blocks, width, BLOCK), np.float32)
        self.matrix[held // BLOCK, column, held % BLOCK] = gains[dense]
        self.most = np.ascontiguousarray(self.matrix.max(axis=2).T)
        self.docs, self.gains = docs[~dense], gains[~dense]
        self.size = np.bincount(word[~dense], minlength=len(queries.words))
        self.first = np.cumsum(self.size) - self.size

    def best(self, queries: Queries, low: int, high: int, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, document and score of pairs that include the ``k`` best documents of at
        least ``least`` for each of the queries from ``low`` to ``high``, by query."""
        words, size = queries.at[queries.first[low] : queries.first[high]], np.diff(queries.first[low : high + 1])
        row, slack = np.repeat(np.arange(high - low), size), (size + 8) * 2.0**-23  # of sums in single precision
        column, shape = queries.column[words], (high - low, self.blocks, BLOCK)
        asked = np.zeros((high - low, len(queries.frequent)), np.float32)
        asked[row[column >= 0], column[column >= 0]] = 1
        held = self.size[words]
        places = _ranges(self.first[words], self.first[words] + held)
        rare = np.bincount(np.repeat(row * (self.blocks * BLOCK), held) + self.docs[places], self.gains[places], minlength=np.prod(shape)).reshape(shape)
        total = rare.astype(np.float32)
        bound = total.max(axis=2) + asked @ self.most
        left = (bound > 0) & (bound >= (least * (1 - slack))[:, None])
        for block in np.flatnonzero(left.any(axis=0)).tolist():
            rows = slice(None) if left[:, block].all() else np.flatnonzero(left[:, block])
            total[rows, block] += asked[rows] @ self.matrix[block]
        # Documents of like length score alike, so these groups have one from every block.
        groups = np.partition(total.max(axis=1), -min(k, BLOCK), axis=1)[:, -k] if k <= BLOCK else 0
        least = np.maximum(np.maximum(least, groups * (1 - slack)) * (1 - slack), np.finfo(np.float32).tiny)
        query, block = np.nonzero(total.max(axis=2) >= least[:, None])
        hit, place = np.nonzero(total[query, block] >= least[query][:, None])
        query, block = query[hit], block[hit]
        docs, scores = block * BLOCK + place, rare[query, block, place]
        for start in range(0, len(docs), 1024):
            some = slice(start, start + 1024)
            gains = queries.weights[queries.frequent] * _gains(self.counts[docs[some]], self.norms[docs[some], None])
            scores[some] += (gains * asked[query[some]]).sum(axis=1)
        return query, docs, scores


def _search(index: DataFrame, queries: Queries, k: int, mean_length: float) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches):
        q = shared.value
        best, best_ids = np.zeros((len(q.ids), k)), np.zeros((len(q.ids), k), np.int64)  # so far, in falling order
        for batch in batches:
            for row in _rows(batch):
                shard = Shard(row, q, k, mean_length)
                work = np.concatenate([[0], np.cumsum(shard.size[q.at])])[q.first] + np.arange(len(q.first)) * shard.blocks * BLOCK
                for low, high in slices(work, CELLS):
                    query, docs, scores = shard.best(q, low, high, k, best[low:high, -1])
                    known = np.nonzero(best[low:high])
                    query = np.concatenate([known[0], query])
                    ids, scores = np.concatenate([best_ids[low:high][known], shard.ids[docs]]), np.concatenate([best[low:high][known], scores])
                    order = np.lexsort((ids, -scores, query))
                    query = query[order]
                    rank = np.arange(len(query)) - np.searchsorted(query, query)
                    top = rank < k
                    at, order = (low + query[top], rank[top]), order[top]
                    best[at], best_ids[at] = scores[order], ids[order]
        found = np.nonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (q.ids[found[0]], best_ids[found], best[found])], names=["query_id", "doc_id", "score"])

    # Every task returns k documents for each query, so their number does not follow that of the shards.
    index = index.coalesce(2 * index.sparkSession.sparkContext.defaultParallelism)
    return index.mapInArrow(run, "query_id bigint, doc_id bigint, score double")


def search(documents: DataFrame, queries: DataFrame, k: int = 10, query_words: int = QUERY_WORDS) -> DataFrame:
    """The ``k`` best documents for every query: ``query_id, rank, doc_id, score``.

    Takes ``documents(doc_id, text)`` and ``queries(query_id, text)``.  A query is
    the set of its lower-case words.  Equal scores rank by ``doc_id``.  A query
    without a word of the corpus has no result, and neither has a null text.
    Repeated documents are found each on their own; ``query_id`` is unique.
    Queries run in blocks of at most about ``query_words`` words.
    """
    spark = documents.sparkSession
    index = stored(build_index(documents), "index")

    def statistics(batches):
        for batch in batches:
            for row in _rows(batch):
                words, first = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["first"], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.diff(first))], names=["word", "held"])

    def sizes(batches):
        for batch in batches:
            lengths = [np.frombuffer(x.as_py(), np.int32) for x in batch.column("lengths")]
            yield pa.RecordBatch.from_arrays([pa.array([len(x) for x in lengths], pa.int64()), pa.array([int(x.sum()) for x in lengths], pa.int64())], names=["docs", "words"])

    count, total = index.select("lengths").mapInArrow(sizes, "docs bigint, words bigint").agg(F.sum("docs"), F.sum("words")).first()
    asked = build_index(queries.select(F.col("query_id").alias("doc_id"), "text"))

    def words_of(batches):
        for batch in batches:
            for row in _rows(batch):
                words, first = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["first"], np.int64)
                ids = np.frombuffer(row["ids"], np.int64)[np.frombuffer(row["docs"], np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.repeat(words, np.diff(first)).view(np.int64))], names=["query_id", "word"])

    asked = asked.mapInArrow(words_of, "query_id bigint, word bigint")
    wanted = stored(asked, "query_words")
    held = index.select("words", "first").mapInArrow(statistics, "word bigint, held bigint").join(wanted.select("word").distinct(), "word", "left_semi")
    held = held.groupBy("word").agg(F.sum("held").alias("held"))
    wanted = stored(wanted.join(held, "word"), "query_words")
    blocks = -(-wanted.count() // query_words)
    found = spark.createDataFrame([], "query_id bigint, doc_id bigint, score double")
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        ids, words, frequency = (rows.column(c).to_numpy() for c in ("query_id", "word", "held"))
        order = np.argsort(ids, kind="stable")
        distinct, at, back = np.unique(words.view(np.uint64), return_index=True, return_inverse=True)
        own, first = np.unique(ids[order], return_index=True)
        weights = np.log(1 + (count - frequency[at] + 0.5) / (frequency[at] + 0.5))
        frequent = np.argsort(weights, kind="stable")[:FREQUENT_WORDS]
        frequent = np.sort(frequent[frequency[at][frequent] * FREQUENT > count])
        column = np.full(len(distinct), -1, np.int32)
        column[frequent] = np.arange(len(frequent))
        part = Queries(own, np.append(first, len(ids)), back[order].astype(np.int32), distinct, weights, frequent, column)
        with _single_rows(spark):
            found = found.unionByName(stored(_search(index, part, k, max(1.0, total / max(1, count))), "found"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
