"""Token files: compressed ids expand to what was written, whole and in parts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatlens.llm import grammar, tokenfiles

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "one fish two fish", "one fish two fish red fish blue fish", "# 2 #", "over and over " * 3000, "\U0001f600 é", "a<|endoftext|>b"]


@given(st.lists(st.lists(st.integers(0, 3), min_size=1, max_size=40), min_size=1, max_size=8), st.integers(2, 5), st.sampled_from([4, 70_000]))
@settings(max_examples=200, deadline=None)
def test_blocks_expand_to_their_ids(documents, least, base):
    ids, ends = np.concatenate(documents), np.cumsum([len(d) for d in documents])
    block = grammar.compress(ids, ends, base, least, gain=0.0)
    read = grammar.read_block(block.to_bytes())
    assert read.expand(read.symbols).tolist() == ids.tolist()
    for start in range(0, len(ids) + 1, 3):
        for stop in range(start, len(ids) + 1, 5):
            assert read.read(start, stop).tolist() == ids[start:stop].tolist()
    # A document's ids are whole symbols, and every rule knows its length.
    after = np.cumsum([len(read.expand(np.array([s]))) for s in read.symbols])
    assert set(ends.tolist()) <= set(after.tolist())
    assert [len(read.expand(np.array([base + i]))) for i in range(len(read.left))] == read.lengths.tolist()


def test_repeated_text_becomes_short():
    ids = np.tile(np.arange(500), 400)
    block = grammar.compress(ids, np.arange(500, len(ids) + 1, 500), 500)
    assert len(block.to_bytes()) < len(ids) / 10
    assert (block.expand(block.symbols) == ids).all()


@pytest.mark.parametrize("block", [tokenfiles.BLOCK, 5])
def test_documents_in_order(spark, tmp_path, block):
    rows = [(i * 7 % 23, t, "x") for i, t in enumerate(TEXTS * 2)] + [(None, "first of all", "x"), (3, "again", "x"), (3, "again", "x")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, ids string").repartition(5)
    path = str(tmp_path / "files")
    tokenfiles.write_token_files(documents, path, PATH, end=2, block=block)
    found = sorted(tokenfiles.read_token_files(spark, path).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(PATH)
    expected = [(d, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for d, t, _ in rows]
    own = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    order = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(own, key=order) == sorted(expected, key=order)
    assert [d for d, _ in own] == sorted((d for d, _ in expected), key=lambda d: (d is not None, d or 0))
    assert [r.start for r in found] == [0, *np.cumsum([len(ids) for _, ids in own])[:-1].tolist()]


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "none")
    tokenfiles.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), path, PATH, end=2)
    assert tokenfiles.read_token_files(spark, path).collect() == []
