"""Packing: ids equal the tokenizer's own, pieces fill sequences without gaps, bounds hold."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chatlens.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " \n\t", "It's, isn't it?  Don't!!", "École ...….…a.b'c", "a<|endoftext|>b", "x\x01y", "'s 'S 12,345.67 +1 (555)",
    "İstanbul ßÄ 中文。ok", "word " * 9000, "a b c", "́ ́x .̸", "''tis 've've",
]


def test_ids_equal_whole_text_encoding():
    plain = Tokenizer.from_file(PATH)
    own = packing.WordTokenizer(PATH, slots=8)  # so few that words evict each other
    for texts in (TEXTS, TEXTS[:5], [" ".join(t for t in TEXTS if t)], [t for t in TEXTS if t and "<|" not in t and "\x01" not in t]):
        for text, ids in zip(texts, own.encode(pa.array(texts, pa.string())), strict=True):
            assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_pieces_and_sequences(spark):
    rows = [(i, t, 7) for i, t in enumerate(TEXTS * 3)] + [(0, None, 7)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, length int")
    found = packing.pack_documents(documents, PATH).collect()
    plain = Tokenizer.from_file(PATH)
    expected = []
    for doc, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start : start + 4096], "<u4")
            expected.append((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)
    check_gapless(found, 4096)


def check_gapless(found, capacity):
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_exchange_between_groups(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 3000).tolist() + [100, 100, 1]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id bigint, length bigint")
    found = packing.pack_pieces(pieces, capacity=100, group=800).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(lengths)))
    bound = packing.lower_bound(np.array(lengths), 100)
    assert bound <= check_gapless(found, 100) <= 1.02 * bound + 1
    assert packing.pack_pieces(pieces.limit(0)).collect() == []


def test_bound_never_exceeds_the_best_packing():
    def best(sizes, capacity):
        least = len(sizes)
        for order in itertools.permutations(sizes):
            bins, room = 0, 0
            for s in order:
                if s > room:
                    bins, room = bins + 1, capacity
                room -= s
            least = min(least, bins)
        return least

    draw = np.random.default_rng(2)
    for _ in range(60):
        sizes = draw.integers(1, 11, 6)
        assert packing.lower_bound(sizes, 10) <= best(sizes.tolist(), 10)
    assert packing.lower_bound(np.array([6, 6, 6, 4]), 10) == 3
