"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents are tokenised word by word with a cache, since a tokenizer spends its
time on words it has seen before.  Groups of pieces are then packed on their own
by best-fit decreasing.  A lower bound from dual feasible functions tells how far
a group can be from the best possible; groups that have gaps hand over the pieces
of their open sequences, which are mixed and packed again.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatlens.llm.buffers import BYTES, INK, LOWER, slices, text_bytes, word_hashes
from chatlens.session import stored

CAPACITY = 4096
GROUP = 100_000  # pieces that one task packs
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_LETTER = ((BYTES >= 97) & (BYTES <= 122)).astype(bool)
_MARK = INK & (BYTES < 128) & ~_LETTER & (BYTES != ord("'")) & (BYTES > 32)
_BREAK = "\x01"


class WordTokenizer:
    """Token ids of whole texts, for tokenizers whose words never reach over white space
    or from a letter a-z to a punctuation mark, and which ignore case."""

    def __init__(self, path: str, slots: int = 1 << 21):
        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.encode(_BREAK, add_special_tokens=False).ids
        self.slots = slots
        self.reset()

    def reset(self) -> None:
        self.known = np.zeros(self.slots, np.uint64)
        self.first = np.zeros(self.slots, np.int64)
        self.count = np.zeros(self.slots, np.int64)
        self.pool, self.used = np.zeros(1 << 20, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32), 0

    def _add(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Put the words' ids into the pool; their places and numbers."""
        counts = np.zeros(len(words), np.int64)
        found = []
        for low in range(0, len(words), 1000):
            part = words[low : low + 1000]
            ids = np.array(self.tokenizer.encode(f" {_BREAK} ".join(part), add_special_tokens=False).ids, np.int64)
            ends = np.flatnonzero(ids == self.separator[0])
            counts[low : low + len(part)] = np.diff(np.concatenate([[-1], ends, [len(ids)]])) - 1
            found.append(np.delete(ids, ends))
        ids = np.concatenate(found)
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + len(ids)] = ids
        first = self.used + np.cumsum(counts) - counts
        self.used += len(ids)
        return first, counts

    def encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of texts and where each text's ids start."""
        lower = LOWER[data]
        ink = np.concatenate([[False], INK[lower], [False]])
        letter, mark = _LETTER[lower], _MARK[lower]
        cut = np.zeros(len(lower) + 1, bool)
        cut[1:-1] = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
        cut[offsets] = True
        starts = np.flatnonzero(ink[1:] & (cut | ~ink[:-1]))
        ends = np.flatnonzero(ink[:-1] & (cut | ~ink[1:]))
        hashes = word_hashes(lower, starts, ends)
        slot = (hashes >> np.uint64(20)).astype(np.int64) % self.slots
        first, count = self.first[slot], self.count[slot]
        new = np.flatnonzero(self.known[slot] != hashes)
        if len(new):
            _, at, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            text = lower.tobytes()
            pool_first, pool_count = self._add([text[starts[i] : ends[i]].decode() for i in new[at]])
            first[new], count[new] = pool_first[back], pool_count[back]
            self.known[slot[new]], self.first[slot[new]], self.count[slot[new]] = hashes[new], first[new], count[new]
        stops = np.cumsum(count)
        ids = self.pool[np.repeat(first - stops + count, count) + np.arange(stops[-1] if len(stops) else 0)]
        if self.used > 1 << 25:
            self.reset()
        return ids, np.concatenate([[0], stops])[np.searchsorted(starts, offsets)]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text; a null is an empty one."""
        data, offsets = text_bytes(column)
        for low, high in slices(offsets):
            part, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            raw = part.tobytes()
            if b"<|" in raw or _BREAK.encode() in raw:  # may hold a special token, which ignores word borders
                for row in range(high - low):
                    yield np.array(self.tokenizer.encode(raw[bounds[row] : bounds[row + 1]].decode(), add_special_tokens=False).ids, np.int64)
                continue
            ids, first = self.encode_slice(part, bounds)
            for row in range(high - low):
                yield ids[first[row] : first[row + 1]]


_OPEN: dict[str, WordTokenizer] = {}


def open_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, opened once in each Python worker, which serves many tasks."""
    if path not in _OPEN:
        _OPEN[path] = WordTokenizer(path)
    return _OPEN[path]


def cut_documents(documents: DataFrame, tokenizer: str, end: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``documents(doc_id, text)`` and cut those of more than ``capacity`` ids.

    A row for each piece: ``doc_id, piece, start, length, ids_crc32``.  Every
    document ends with the id ``end``, so that a null or empty text has one id.
    ``tokenizer`` is a file that all executors have.
    """

    def run(batches):
        words = open_tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text"))):
                ids = np.append(ids, end).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, PIECES)


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """No packing of these lengths has fewer sequences.

    The largest of the bounds from the dual feasible functions that round pieces
    longer than capacity - e up to a whole sequence and drop those shorter than e.
    """
    sizes = np.sort(np.asarray(lengths, np.int64))
    if not len(sizes):
        return 0
    total = np.concatenate([[0], np.cumsum(sizes)])
    edges = np.unique(np.append(sizes[sizes <= capacity // 2], 0))
    low = np.searchsorted(sizes, edges, "left")
    high = np.searchsorted(sizes, capacity - edges, "right")
    return int((len(sizes) - high - (total[low] - total[high]) // capacity).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece: the fullest sequence with room takes it."""
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    rooms: list[int] = []  # the amounts of room that some sequence has, ascending
    open_: dict[int, list[int]] = {}
    made = 0
    for i in np.argsort(-np.asarray(lengths), kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            bin_ = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
        else:
            room, bin_ = capacity, made
            made += 1
        where[i], offset[i] = bin_, capacity - room
        if room > length:
            if room - length not in open_:
                open_[room - length] = []
                insort(rooms, room - length)
            open_[room - length].append(bin_)
    return where, offset


def _packer(round_: int, capacity: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        where, offset = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(where, lengths).astype(np.int64)
        tight = len(fill) <= lower_bound(lengths, capacity)
        given = (np.arange(len(fill)) == fill.argmin() if tight else True) & (fill < capacity)
        number = (round_ << 24) + int(rows["_group"].iloc[0])
        return rows.assign(sequence_id=(number << 32) + where, offset=offset, given=given[where])

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, rows with a ``length`` from 1 to ``capacity``.

    In every round, pieces are dealt to groups of about ``group``.  A group whose
    number of sequences equals its lower bound gives up only its emptiest one;
    any other gives up all that have gaps.  What was given up is dealt anew, until
    one group holds the rest or a round no longer saves a sequence.  Equal rows
    are packed one by one.  Other columns stay; ``sequence_id`` and ``offset``
    are replaced.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rest = pieces.select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    schema += ", sequence_id bigint, `offset` bigint, given boolean, _group bigint"
    done: list[DataFrame] = []
    given, sequences = None, None
    for round_ in itertools.count():
        groups = max(1, -(-rest.count() // group))
        # A task that runs again deals its rows alike, whatever their order.
        deal = F.pmod(F.xxhash64(*columns, F.lit(round_)), F.lit(groups))
        packed = stored(rest.withColumn("_group", deal).groupBy("_group").applyInPandas(_packer(round_, capacity), schema), "packed")
        total, open_ = packed.agg(F.count_distinct("sequence_id"), F.count_distinct(F.when(F.col("given"), F.col("sequence_id")))).first()
        if given is not None and total >= sequences:
            done.append(given)  # mixing them saved nothing
            break
        if groups == 1 or not open_:
            done.append(packed)
            break
        done.append(packed.where("not given"))
        given, sequences = packed.where("given"), open_
        rest = given.select(*columns)
    return functools.reduce(DataFrame.unionByName, done).drop("given", "_group")


def pack_documents(documents: DataFrame, tokenizer: str, end: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``documents(doc_id, text)`` into as few sequences of ``capacity`` tokens as it can."""
    return pack_pieces(stored(cut_documents(documents, tokenizer, end, capacity), "pieces"), capacity)
