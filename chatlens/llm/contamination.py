"""Benchmark decontamination: find and remove passages of test items in training text.

The windows of the test items are a broadcast hash set.  A task hashes every
window of its documents' words, and the few that are in the set are compared
word for word before they count.  A large benchmark is split into several sets;
each task holds one of them, and what they find in a text is united.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.buffers import ALNUM, LOWER, slices, split_words, text_bytes, window_hashes, word_hashes

WINDOW = 13
BLOCK = 50_000_000  # bytes of a benchmark's words that a task holds at once, with an index of about eight bytes for each
ADDED = ("n_words", "n_hit", "item_ids", "hit_spans")
#: Hit ranges as words (``first`` up to ``stop``) and as characters (``start`` up to ``end``).
HITS = "item_ids: array<string>, hits: array<struct<first:int,stop:int,start:int,end:int>>"

_NOT_WORD = bytes(int(LOWER[b]) if ALNUM[LOWER[b]] else 32 for b in range(256))


def normal_words(text: bytes) -> list[bytes]:
    """Lower-case words without the punctuation and white space between them."""
    return text.translate(_NOT_WORD).split()


@dataclass(frozen=True)
class BenchmarkIndex:
    """Items' words as one text, and for each window width the windows sorted by hash."""

    items: list[str]
    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # hash, first word, item

    def matches(self, window: bytes, width: int, value: np.uint64) -> set[str]:
        """Items that contain exactly these words."""
        hashes, first, item = self.windows[width]
        low, high = np.searchsorted(hashes, value, "left"), np.searchsorted(hashes, value, "right")
        return {
            self.items[item[i]]
            for i in range(low, high)
            if self.text[self.starts[first[i]] : self.ends[first[i] + width - 1]] == window
        }


def index_items(items: list[tuple[str, bytes]], window: int = WINDOW) -> BenchmarkIndex:
    """Index items given as id and normal words joined by spaces."""
    text = b" ".join(words for _, words in items)
    data = np.frombuffer(text, np.uint8)
    offsets = np.cumsum([0, *(len(words) + 1 for _, words in items)])
    offsets[-1] = len(data)
    starts, ends = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
    at = 0
    for low, high in slices(offsets):
        part = data[offsets[low] : offsets[high]]
        words = split_words(part, offsets[low : high + 1] - offsets[low], ALNUM)
        hashes = word_hashes(part, words.starts, words.ends)
        starts.append((words.starts + offsets[low]).astype(np.int32))
        ends.append((words.ends + offsets[low]).astype(np.int32))
        for number in range(low, high):
            first, stop = words.first[number - low : number - low + 2]
            width = min(window, int(stop - first))
            seen = window_hashes(hashes[first:stop], width)
            places = np.arange(at + first, at + first + len(seen), dtype=np.int32)
            found.setdefault(width, []).append((seen, places, np.full(len(seen), number, np.int32)))
        at += len(hashes)
    windows = {}
    for width, parts in found.items():
        seen, first, item = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(seen, kind="stable")
        windows[width] = seen[order], first[order], item[order]
    return BenchmarkIndex([name for name, _ in items], text, np.concatenate(starts), np.concatenate(ends), windows)


def index_benchmark(benchmark: DataFrame, window: int = WINDOW, block: int = BLOCK) -> Iterator[BenchmarkIndex]:
    """Index ``benchmark(item_id, text)`` in blocks of at most ``block`` bytes of words; there is at least one.

    A longer item is a block of its own.  Items without an id, a text or a word
    have no windows.
    """
    benchmark = benchmark.where("item_id is not null and text is not null")
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text")
    items, size = [], 0
    for name, text in rows.collect() if total <= block else rows.toLocalIterator():
        words = b" ".join(normal_words(text.encode()))
        if not words:
            continue
        if items and size + len(words) > block:
            yield index_items(items, window)
            items, size = [], 0
        items.append((name, words))
        size += len(words)
    yield index_items(items, window)


class _Scanner:
    """Looks up the windows of documents in a benchmark's."""

    def __init__(self, index: BenchmarkIndex):
        self.index = index
        self.maybe = {width: self._bits(windows[0]) for width, windows in index.windows.items()}

    @staticmethod
    def _bits(hashes: np.ndarray) -> np.ndarray:
        bits = np.zeros(1 << 20, bool)
        bits[hashes >> np.uint64(44)] = True
        return bits

    def places(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start whose hash is in the set, and the hashes."""
        seen = window_hashes(hashes, width)
        at = np.flatnonzero(self.maybe[width][seen >> np.uint64(44)])
        known = self.index.windows[width][0]
        at = at[known[np.minimum(np.searchsorted(known, seen[at]), len(known) - 1)] == seen[at]]
        return at, seen[at]

    def scan(self, column: pa.Array):
        data, offsets = text_bytes(column)
        for low, high in slices(offsets):
            part, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            lower = LOWER[part]
            words = split_words(lower, bounds, ALNUM)
            hashes = word_hashes(lower, words.starts, words.ends)
            counts = np.diff(words.first)
            hits: dict[int, list[tuple[int, int, np.uint64]]] = {}
            for width in self.maybe:
                at, seen = self.places(hashes, width)
                rows = np.searchsorted(words.first, at, "right") - 1
                inside = at + width <= words.first[rows + 1]
                for row, start, value in zip(rows[inside].tolist(), at[inside].tolist(), seen[inside]):
                    hits.setdefault(row, []).append((start - int(words.first[row]), width, value))
            for row in range(high - low):
                if row not in hits:
                    yield int(counts[row]), [], []
                    continue
                own = normal_words(part[bounds[row] : bounds[row + 1]].tobytes())
                first = int(words.first[row])
                hit, items = np.zeros(len(own), bool), set()
                for start, width, value in hits[row]:
                    if found := self.index.matches(b" ".join(own[start : start + width]), width, value):
                        hit[start : start + width] = True
                        items.update(found)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
                text = part[bounds[row] : bounds[row + 1]]
                # Code points before each byte, to report spans of the text itself.
                points = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
                ranges = [
                    {
                        "first": int(a),
                        "stop": int(b),
                        "start": int(points[words.starts[first + a] - bounds[row]]),
                        "end": int(points[words.ends[first + b - 1] - bounds[row]]),
                    }
                    for a, b in zip(edges[::2], edges[1::2])
                ]
                yield len(own), sorted(items), ranges


def _scan(documents: DataFrame, index: Broadcast) -> DataFrame:
    """Add ``n_words, item_ids, hits`` as found with one index."""

    def run(batches):
        scanner = _Scanner(index.value)
        hit = pa.struct([(name, pa.int32()) for name in ("first", "stop", "start", "end")])
        kinds = [pa.int64(), pa.list_(pa.string()), pa.list_(hit)]
        for batch in batches:
            columns = list(zip(*scanner.scan(batch.column("text")))) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[*batch.schema.names, "n_words", "item_ids", "hits"],
            )

    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"struct<{fields}, n_words: bigint, {HITS}>")


def _unite(finds):
    """One find from those of several blocks; ranges that overlap or touch become one."""
    ranges: list[list[int]] = []
    for first, stop, start, end in sorted(tuple(hit) for find in finds for hit in find.hits):
        if ranges and first <= ranges[-1][1]:
            if stop > ranges[-1][1]:
                ranges[-1][1], ranges[-1][3] = stop, end
        else:
            ranges.append([first, stop, start, end])
    return sorted({item for find in finds for item in find.item_ids}), [tuple(r) for r in ranges]


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """Add ``n_words, n_hit, item_ids, hit_spans`` to ``documents``.

    A word is hit when it stands in an occurrence of ``window`` consecutive words
    of an item; an item of fewer words counts as one window.  ``hit_spans`` are
    character ranges.  A null text has no words; an empty benchmark hits nothing.
    Columns of ``documents`` with these names are replaced.  The texts are read
    once for every ``block`` bytes of the benchmark.
    """
    documents = documents.drop(*ADDED)
    columns = [F.col(f"`{name}`") for name in documents.columns]
    context = documents.sparkSession.sparkContext
    first, *others = [context.broadcast(index) for index in index_benchmark(benchmark, window, block)]
    find = F.struct("item_ids", "hits")
    found = _scan(documents, first).select(*columns, "n_words", find.alias("_find"))
    if others:
        # What a text holds depends on its words alone, so its digest leads back to every row with it.
        digest = F.sha2("text", 256)
        parts = [_scan(documents.select("text"), index).where("size(item_ids) > 0").select(digest.alias("_digest"), find.alias("_part")) for index in others]
        parts = reduce(DataFrame.union, parts).groupBy("_digest").agg(F.collect_set("_part").alias("_parts"))
        united = F.udf(_unite, f"struct<{HITS}>")
        finds = F.concat(F.array("_find"), F.coalesce("_parts", F.array().cast(parts.schema["_parts"].dataType)))
        found = found.join(parts, digest == F.col("_digest"), "left").withColumn("_find", united(finds))
    hits = F.col("_find.hits")
    return found.select(
        *columns,
        "n_words",
        F.aggregate(hits, F.lit(0).cast("long"), lambda n, hit: n + hit["stop"] - hit["first"]).alias("n_hit"),
        F.col("_find.item_ids").alias("item_ids"),
        F.transform(hits, lambda hit: F.struct(hit["start"].alias("start"), hit["end"].alias("end"))).alias("hit_spans"),
    )


def is_contaminated(least_percent: int = 5):
    """True where at least ``least_percent`` of a document's words are hit."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))

