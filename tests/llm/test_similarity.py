"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from chatlens.llm import similarity


def brute(rows, width=4, percent=85):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    parent = {doc: doc for doc in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return sorted((doc, len(own), find(doc)) for doc, own in sets.items())


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(400)}"
    rows = [None, "", " \n ", "one", "One", "one two", "a b c d", "A B C\td"]
    for size in (8, 9, 10, 13, 16, 20, 26, 60, 150):
        base = [word() for _ in range(size)]
        rows += [" ".join(edited(draw, base, draw.randrange(4))) for _ in range(12)]
        rows += [" ".join(base[k:]) for k in range(3)] + [" ".join(base + [word()])]
    notice = [f"n{k}" for k in range(40)]  # a passage that many texts share
    rows += [" ".join([word() for _ in range(draw.randrange(5, 90))] + notice) for _ in range(60)]
    large = [word() for _ in range(147)]
    rows += [" ".join(edited(draw, large, draw.randrange(6))) for _ in range(80)] + [" ".join(large)] * 5
    draw.shuffle(rows)
    return [(3 * i, text) for i, text in enumerate(rows)]


def test_components_equal_all_pairs(spark, rows):
    documents = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id bigint, text string, n_shingles int")
    found = sorted(tuple(r) for r in similarity.join_similar(documents).collect())
    assert found == brute(rows)


def test_every_boundary_gives_the_same(spark, rows, monkeypatch):
    rows = [r for r in rows if len((r[1] or "").split()) < 40]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    for boundary in (0, 14):
        monkeypatch.setattr(similarity, "light_boundary", lambda *_: boundary)
        assert sorted(tuple(r) for r in similarity.join_similar(documents).collect()) == brute(rows)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert similarity.join_similar(empty).collect() == []
    twice = spark.createDataFrame([(1, "a b c d e")] * 2 + [(0, "x y")], "doc_id bigint, text string")
    assert sorted(tuple(r) for r in similarity.join_similar(twice).collect()) == [(0, 1, 0), (1, 2, 1), (1, 2, 1)]


def test_long_texts_at_the_threshold_link(spark):
    shared = " ".join(f"s{k}" for k in range(170_000))  # 170 of 200 thousand words are exactly 85 %
    rows = [(name, shared + " " + " ".join(f"{name}x{k}" for k in range(15_000))) for name in (1, 2)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(tuple(r) for r in similarity.join_similar(documents, width=1).collect()) == [(1, 185_000, 1), (2, 185_000, 1)]


def test_boundary_follows_the_lists():
    even = np.ones(1000, np.float32)
    skewed = even.copy()
    skewed[0] = 1e6
    assert similarity.light_boundary(even, 85) < similarity.light_boundary(skewed, 85)


def test_long_near_copies_with_summaries_of_two_widths(spark):
    draw = np.random.default_rng(4)
    words = [f"w{i}" for i in draw.integers(0, 5000, 2150)]
    other = [f"w{i}" for i in draw.integers(0, 5000, 2050)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:2030])), (3, " ".join(other)), (4, " ".join([*other[:1900], *words[:150]]))]
    found = similarity.join_similar(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (3, 3), (4, 3)]


def test_bit_table_stays_packed(spark):
    slots = [0, 7, 32767, 32768, similarity.KEYS - 1]
    tracemalloc.start()
    table = similarity._marks(spark.createDataFrame([(s,) for s in slots * 2], "slot bigint"), similarity.KEYS)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    near = np.array(sorted({n for s in slots for n in (s - 1, s, s + 1) if 0 <= n < similarity.KEYS}))
    assert near[similarity._marked(table, near)].tolist() == slots
    assert most < similarity.KEYS // 4
