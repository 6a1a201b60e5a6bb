"""Runs of words against a search of every stretch, and Lyndon words against their definition."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlens.llm import runs


def all_runs(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(least, times * period) and not any(
                all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period)
            ):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
@settings(max_examples=300, deadline=None)
def test_longest_lyndon_words(letters):
    lengths, numbers = runs.lyndon_words(np.array(letters))
    named = {}
    for i, (length, number) in enumerate(zip(lengths.tolist(), numbers.tolist())):
        smaller = next((j for j in range(i + 1, len(letters)) if letters[j:] < letters[i:]), len(letters))
        assert length == smaller - i
        assert named.setdefault(number, letters[i:smaller]) == letters[i:smaller]
    assert len({tuple(w) for w in named.values()}) == len(named)


@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(3, 5), st.integers(1, 9))
@settings(max_examples=300, deadline=None)
def test_runs_of_letters(letters, times, least):
    assert sorted(runs.runs_of(np.array(letters), least, times), key=lambda r: (r[0], r[2])) == all_runs(letters, least, times)


def texts() -> list[str | None]:
    draw = np.random.default_rng(5)
    made = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "ein Wort " * 9, "x\x0by " * 30, "long " * 70_000]
    for _ in range(120):
        words = draw.choice(["der", "the", "é", "\U0001f600", "a,"], draw.integers(1, 60)).tolist()
        at, phrase = int(draw.integers(0, len(words))), draw.integers(1, 9)
        made.append(" ".join(words[:at] + words[at : at + phrase] * int(draw.integers(1, 8)) + words[at:]))
    return made


@pytest.mark.parametrize("least, times", [(6, 4), (2, 3), (12, 3)])
def test_runs_of_texts(spark, least, times):
    rows = [(i % 100, t, "kept") for i, t in enumerate(texts())]
    documents = spark.createDataFrame(rows, "doc_id int, text string, runs string").withColumnRenamed("runs", "Starts")
    found = runs.find_runs(documents.repartition(3), least, times).collect()
    expected = []
    for doc, text, mark in rows:
        words = (text or "").encode().split()
        own = [(0, len(words), 1)] if len(words) == 70_000 else all_runs(words, least, times)
        again = {i for start, length, period in own for i in range(start + period, start + length)}
        expected.append((doc, text, mark, own, b" ".join(w for i, w in enumerate(words) if i not in again).decode()))
    key = lambda r: (r[0], r[1] or "", r[3])
    assert sorted(((r.doc_id, r.text, r.Starts, [tuple(x) for x in r.runs], r.collapsed) for r in found), key=key) == sorted(expected, key=key)


def test_clashing_columns_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "b " * 7, 1, 2)], "doc_id int, text string, runs int, collapsed int")
    assert [tuple(r) for r in runs.find_runs(documents).collect()] == [(None, "b " * 7, [(0, 7, 1)], "b")]
    assert runs.find_runs(documents.limit(0)).collect() == []
    with pytest.raises(ValueError):
        runs.find_runs(documents, times=2)
