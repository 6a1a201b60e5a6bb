"""Search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chatlens.llm import search


def brute(rows, queries, k):
    words = lambda t: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())
    docs = [(d, Counter(words(t))) for d, t in rows]
    held = Counter(w for _, c in docs for w in c)
    mean = sum(c.total() for _, c in docs) / len(docs)
    result = []
    for q, text in queries:
        found = []
        for d, c in docs:
            score = sum(
                math.log(1 + (len(docs) - held[w] + 0.5) / (held[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean))
                for w in set(words(text)) if c[w]
            )
            if score:
                found.append((-round(score, 9), d))
        result += [(q, rank + 1, d, -s) for rank, (s, d) in enumerate(sorted(found)[:k])]
    return result


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    word = lambda: f"w{int(draw.paretovariate(0.7)) % 900}"
    rows = [(0, None), (1, ""), (2, "?!"), (3, "W1 w1")]
    rows += [(i, " ".join(word() for _ in range(draw.randrange(1, 80)))) for i in range(4, 700)]
    return rows + [(i, rows[10][1]) for i in range(700, 730)]  # equal scores


@pytest.mark.parametrize("query_words, shard_bytes", [(10**6, 10**7), (300, 9000)])
def test_equals_scoring_everything(spark, rows, monkeypatch, query_words, shard_bytes):
    build = search.build_index
    monkeypatch.setattr(search, "build_index", lambda d: build(d, shard_bytes))
    documents = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id bigint, text string, words int")
    queries = [r for r in rows if r[0] % 25 == 0 or r[0] < 4] + [(9999, "unheard of")]
    found = search.search(documents, spark.createDataFrame(queries, "query_id bigint, text string"), 10, query_words).collect()
    assert sorted((r.query_id, r.rank, r.doc_id, round(r.score, 6)) for r in found) == sorted((q, k, d, round(s, 6)) for q, k, d, s in brute(rows, queries, 10))


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    assert search.search(documents, documents.withColumnRenamed("doc_id", "query_id")).collect() == []


def test_a_shard_needs_little_memory():
    words = np.random.default_rng(2).integers(0, 400_000, search.SHARD_BYTES // 7).tolist()
    texts = pa.array([" ".join(map(str, words[i : i + 500])) for i in range(0, len(words), 500)])
    tracemalloc.start()
    search._index_row([np.arange(len(texts))], [texts.cast(pa.large_string())])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120_000_000


def test_a_shard_answers_many_queries_at_once():
    draw = np.random.default_rng(3)
    texts = [" ".join(f"w{int(w)}" for w in draw.zipf(1.3, 60) % 5000) for _ in range(400)]
    row = search._index_row([np.arange(400)], [pa.array(texts, pa.large_string())])
    ids, _, words, first, docs, _, _ = (np.frombuffer(x, kind) for x, kind in zip(row, search.PARTS.values()))
    order = np.argsort(docs, kind="stable")
    held = np.diff(first)
    at = np.repeat(np.arange(len(words)), held)[order].astype(np.int32)
    frequent = np.flatnonzero(held > 20)
    column = np.full(len(words), -1, np.int32)
    column[frequent] = np.arange(len(frequent))
    weights = np.log(1 + (400 - held + 0.5) / (held + 0.5))
    queries = search.Queries(ids, np.concatenate([[0], np.cumsum(np.bincount(docs))]), at, words, weights, frequent, column)
    shard = search.Shard(dict(zip(search.PARTS, map(pa.py_buffer, row))), queries, 10, 60.0)
    query, found, scores = shard.best(queries, 0, 400, 10, np.zeros(400))
    assert (np.bincount(query, minlength=400) >= 10).all() and len(query) < 400 * 40
    best = {q: shard.ids[d] for s, q, d in sorted(zip(scores, query, found))}
    assert all(best[q] == ids[q] for q in range(400))  # every text finds itself


def test_indexes_are_read_one_at_a_time(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], names=["n"]) for b in batches)
    with search._single_rows(spark):
        assert {r.n for r in spark.range(20).mapInArrow(sizes, "n bigint").collect()} == {1}
    assert spark.conf.get(name) == before
