"""The pair model: levels against plain arrays, base scores against sums, held-out likelihood."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.llm import likelihood, trie


def test_sequences_round_trip():
    draw = np.random.default_rng(1)
    for top in (1, 300, 1 << 20, (1 << 64) - 1):
        for count in (0, 1, 7, 5000):
            values = np.sort(draw.integers(0, top, count, np.uint64, endpoint=True))
            coded = trie.EliasFano.frombytes(trie.EliasFano.encode(values).tobytes())
            assert (coded.values() == values).all()
            wanted = draw.integers(0, top, 50, np.uint64, endpoint=True)
            at = coded.successor(wanted, np.zeros(50, np.int64), np.full(50, count))
            assert (at == np.searchsorted(values, wanted)).all()
    assert len(trie.EliasFano.encode(np.arange(10**5) * 1000).tobytes()) < 3 * 10**5


def test_trie_finds_exactly_its_pairs(tmp_path):
    draw = np.random.default_rng(2)
    pairs = np.unique((draw.integers(0, 50, 4000, np.uint64) << np.uint64(32)) | draw.integers(0, 300, 4000, np.uint64))
    counts = draw.integers(1, 10**6, len(pairs))
    trie.PairTrie.build(pairs[::2], counts[::2]).save(str(tmp_path))
    codes = trie.PairTrie.open(str(tmp_path)).lookup(pairs)
    assert (codes[1::2] == 0).all()
    assert np.abs(np.log10(trie.LEVELS[codes[::2]] / counts[::2])).max() <= trie.STEP / 2 + 1e-9


@pytest.fixture(scope="module")
def rows():
    draw, follows = random.Random(3), {}
    rows = [(0, None), (1, ""), (2, " \n"), (3, "Once ONCE once")]
    for i in range(4, 300):  # every word is mostly followed by one of three
        word, words = "w0", []
        for _ in range(draw.randrange(1, 120)):
            word = draw.choice(follows.setdefault(word, [f"W{draw.randrange(200)}" for _ in range(3)]))
            words.append(word)
        rows.append((i, " ".join(words)))
    return rows + [rows[5]]


def test_scores(spark, rows):
    documents = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id bigint, text string, part int")
    found = likelihood.score_texts(documents, F.col("doc_id") % 5 != 0, part_bytes=4000).collect()
    tokens = lambda t: [*re.findall(r"[^ \t-\r]+", (t or "").lower()), None]
    counts = Counter(w for d, t in rows if d % 5 for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(t))
    expected = sorted((d, len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(base(t), 6)) for d, t in rows)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    held_out = [r for r in found if r.doc_id % 5 == 0 and r.n_tokens > 20]
    assert all(r.score < 0 for r in found)
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert likelihood.score_texts(empty, F.lit(True)).collect() == []
