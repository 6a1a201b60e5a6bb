"""Exact Jaccard join of documents on their word n-grams, in the size-aware way.

A document is the set of its distinct shingles.  Small sets are light: all their
subsets of the size that a similar partner must share are enumerated, and two sets
meet where they have a subset in common.  Large sets are heavy: an inverted list
of every rare shingle is scanned.  A cost estimate sets the boundary.

Copies share one set.  In each list every set first meets only the list's hub, so a
large group of near copies becomes connected with as many comparisons as it has
members.  After that, only sets of different components are still compared.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.components import connected_components
from chatlens.llm.buffers import INK, LOWER, mix, slices, split_words, text_bytes, window_hashes, word_hashes
from chatlens.session import briefly_stored, stored

WIDTH = 4
PERCENT = 85
CELLS = 1 << 21  # of the frequency sketch that all tasks hold; it orders shingles and never decides on a pair
BLOCK = 1 << 15
PARITY = 512  # least bits of the summary that rules out most pairs; large sets have from a half to one for each shingle
LARGEST_LIGHT = 24
SEEN = 1 << 23  # bits of the filter of documents whose sets are compared
KEYS = 1 << 27  # bits of the filter of keys that more than one set has; a fuller one lets more rows pass, none too few


def shingle_rows(column: pa.Array, width: int):
    """For each slice: the row and the hash of every shingle, and the number of rows."""
    data, offsets = text_bytes(column)
    for low, high in slices(offsets):
        part, bounds = LOWER[data[offsets[low] : offsets[high]]], offsets[low : high + 1] - offsets[low]
        words = split_words(part, bounds, INK)
        hashes = word_hashes(part, words.starts, words.ends)
        sizes = np.diff(words.first)
        row = np.repeat(np.arange(high - low), np.maximum(0, sizes - width + 1))
        starts = np.arange(len(row)) - np.repeat(np.concatenate([[0], np.cumsum(np.maximum(0, sizes - width + 1))])[:-1], np.maximum(0, sizes - width + 1))
        rows, values = [row], [window_hashes(hashes, width)[starts + words.first[row]]]
        for count in range(1, width):  # a short text is one shingle
            short = np.flatnonzero(sizes == count)
            rows.append(short)
            values.append(window_hashes(hashes, count)[words.first[short]] if len(short) else np.zeros(0, np.uint64))
        yield np.concatenate(rows), np.concatenate(values), high - low


def least_overlap(a: int, b: int, percent: int) -> int:
    """Shingles that sets of these sizes share at least when they link."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(size: int, percent: int) -> list[int]:
    """The overlaps that partners of all possible sizes require of a small set."""
    partners = range(-(-percent * size // 100), 100 * size // percent + 1)
    return sorted({least_overlap(size, b, percent) for b in partners if least_overlap(size, b, percent) <= min(size, b)})


def prefix_length(size, percent: int):
    """Among so many of its rarest shingles, a set has one in common with every set it links to."""
    return size + (-percent * size // 100) + 1


def light_boundary(cells: np.ndarray, percent: int) -> int:
    """The largest size at which enumerating subsets costs less than scanning lists."""
    met = float((cells.astype(np.float64) ** 2).sum() / max(1.0, cells.sum()) - cells.mean()) + 1
    cheap = [0]
    for size in range(1, LARGEST_LIGHT + 1):
        subsets = sum(comb(size, c) for c in subset_sizes(size, percent))
        if subsets <= prefix_length(size, percent) * met:
            cheap.append(size)
    return max(cheap)


def count_shingles(documents: DataFrame, width: int) -> np.ndarray:
    """About how often the shingles of each cell occur in all documents."""

    def run(batches):
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, values, _ in shingle_rows(batch.column("text"), width):
                cells += np.bincount((values >> np.uint64(43)).astype(np.int64), minlength=CELLS)
        parts = [cells[low : low + BLOCK].astype(np.int32).tobytes() for low in range(0, CELLS, BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=["block", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part, np.int32).astype(np.float32) for part in rows["counts"])
        return pd.DataFrame({"block": rows["block"].iloc[:1], "counts": [total.tobytes()]})

    kind = "block int, counts binary"
    cells = np.zeros(CELLS, np.float32)
    for block, counts in documents.select("text").mapInArrow(run, kind).groupBy("block").applyInPandas(add, kind).collect():
        cells[block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(counts, np.float32)
    return cells


def _ordered_sets(column: pa.Array, width: int, ranks: np.ndarray):
    """The distinct shingles of each text, rarest first, as numbers that sort that way."""
    for row, values, rows in shingle_rows(column, width):
        order = (ranks[(values >> np.uint64(43)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (mix(values) >> np.uint64(8))
        at = np.lexsort((order, row))
        row, order = row[at], order[at]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (order[1:] != order[:-1])
        row, order = row[fresh], order[fresh]
        yield order, np.searchsorted(row, np.arange(rows + 1)), row


def _subset_keys(members: np.ndarray, percent: int) -> list[int]:
    values = mix(members * np.uint64(3)).tolist()
    total, keys = sum(values), []
    for size in subset_sizes(len(values), percent):
        for left_out in combinations(values, len(values) - size):
            keys.append(((total - sum(left_out)) * 31 + size) & ((1 << 64) - 1))
    return keys


SETS = "doc_id bigint, set_id bigint, n_shingles bigint, parity array<bigint>, keys array<bigint>, places array<int>"


def summarise_sets(documents: DataFrame, width: int, percent: int, ranks: np.ndarray, boundary: int) -> DataFrame:
    """For each document its set's number, size, summary and the keys under which similar sets meet."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        for batch in batches:
            ids, sizes, parities, widths, keys, places, counts = [], [], [], [], [], [], []
            for order, first, row in _ordered_sets(batch.column("text"), width, shared.value):
                size = np.diff(first)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(order))])
                ids.append(np.where(size > 0, mix(sums[first[1:]] - sums[first[:-1]] + size.astype(np.uint64)), np.uint64(0)))
                sizes.append(size)
                width_of = np.maximum(PARITY, 1 << np.ceil(np.log2(np.maximum(size, 2) / 2)).astype(np.int64))
                after = np.cumsum(width_of)
                bits = np.bincount((after - width_of)[row] + (order.view(np.int64) & (width_of[row] - 1)), minlength=after[-1]) & 1
                parities.append(np.packbits(bits.astype(bool)).view(np.int64))
                widths.append(width_of // 64)
                place = np.arange(len(order)) - first[row]
                # A light set is in lists only if a heavy one can be its partner.
                listed = 100 * size >= percent * (boundary + 1)
                own = np.where(listed, prefix_length(size, percent), 0)
                chosen = np.flatnonzero(place < own[row])
                key, place, owner = order[chosen], place[chosen], row[chosen]
                more = [(_subset_keys(order[first[r] : first[r + 1]], percent), r) for r in np.flatnonzero((size > 0) & (size <= boundary))]
                if more:
                    key = np.concatenate([key, *(np.array(k, np.uint64) for k, _ in more)])
                    place = np.concatenate([place, np.zeros(len(key) - len(place), np.int64)])
                    owner = np.concatenate([owner, *(np.full(len(k), r) for k, r in more)])
                    at = np.argsort(owner, kind="stable")
                    key, place, owner = key[at], place[at], owner[at]
                keys.append(key)
                places.append(place)
                counts.append(np.bincount(owner, minlength=len(size)))
            if not ids:
                continue
            ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
            steps = np.concatenate([[0], np.cumsum(np.concatenate(widths))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.concatenate(ids).view(np.int64)),
                    pa.array(np.concatenate(sizes)),
                    pa.ListArray.from_arrays(pa.array(steps), pa.array(np.concatenate(parities))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys).view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(places).astype(np.int32))),
                ],
                names=["doc_id", "set_id", "n_shingles", "parity", "keys", "places"],
            )

    return documents.mapInArrow(run, SETS)


def _marks(values: DataFrame, bits: int) -> np.ndarray:
    """A bit table in which every number of the column ``slot`` below ``bits`` is marked, packed into bytes."""
    # Numbers are gathered before they become bits, as every task would send thousands of nearly empty parts.
    numbers = values.select(F.expr("slot + 1L").alias("number")).withColumn("part", F.expr("bitmap_bucket_number(number)")).repartition("part")
    parts = numbers.groupBy("part").agg(F.expr("bitmap_construct_agg(bitmap_bit_position(number))").alias("own"))
    table = np.zeros(-(-bits // 32768) * 4096, np.uint8)  # bitmaps are numbered from 1 and hold 32768 bits, the first one for number 1
    for part, own in parts.toLocalIterator():  # at most ``bits`` bits in all, however many values there are
        table[(part - 1) * 4096 : part * 4096] = np.frombuffer(own, np.uint8)
    return table


def _marked(table: np.ndarray, slot: np.ndarray) -> np.ndarray:
    return (table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _shared_lists(sets: DataFrame) -> DataFrame:
    """``key, place, set_id, n_shingles`` of the keys that more than one set has.

    A bit table of those keys drops most others before their rows are shuffled.
    """
    both = sets.select("set_id", F.explode("keys").alias("key")).groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
    with briefly_stored(both.where("low <> high").select("key"), "shared_keys") as keys:
        slot = F.expr(f"key & {KEYS - 1}")
        shared = sets.sparkSession.sparkContext.broadcast(_marks(keys.select(slot.alias("slot")), KEYS))

        def run(batches):
            for batch in batches:
                lists = batch.column("keys")
                key = lists.flatten().to_numpy()
                at = np.flatnonzero(_marked(shared.value, key & (KEYS - 1)))
                row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))[at]
                columns = [pa.array(key[at]), batch.column("places").flatten().take(pa.array(at))]
                columns += [batch.column(c).take(pa.array(row)) for c in ("set_id", "n_shingles")]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "place", "set_id", "n_shingles"])

        rows = sets.select("set_id", "n_shingles", "keys", "places").mapInArrow(run, "key bigint, place int, set_id bigint, n_shingles bigint")
        return stored(rows.join(keys, "key", "left_semi").distinct(), "lists")


def _members(documents: DataFrame, wanted: DataFrame, width: int, ranks: np.ndarray) -> DataFrame:
    """The shingles of the documents in ``wanted``, one row for each set."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SEEN))
    shared = documents.sparkSession.sparkContext.broadcast((_marks(wanted.select(slot.alias("slot")), SEEN), ranks))

    def run(batches):
        seen, order_ranks = shared.value
        for batch in batches:
            chosen = batch.filter(pa.array(_marked(seen, batch.column("slot").to_numpy())))
            docs, at = chosen.column("doc_id"), 0
            for order, first, _ in _ordered_sets(chosen.column("text"), width, order_ranks):
                rows = len(first) - 1
                members = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(order.view(np.int64)))
                yield pa.RecordBatch.from_arrays([docs.slice(at, rows), members], names=["doc_id", "members"])
                at += rows

    found = documents.withColumn("slot", slot).mapInArrow(run, "doc_id bigint, members array<bigint>")
    return found.join(wanted, "doc_id").select("set_id", "members")


def _similar(pairs: DataFrame, sets: DataFrame, documents: DataFrame, width: int, percent: int, ranks: np.ndarray) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets link."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("parity").alias(f"p_{name}"))
    pairs = pairs.join(side("a"), "a").join(side("b"), "b")
    # The sizes of a pair are so close that one summary has at most twice the bits of the other; folding it makes them equal.
    xor = lambda x, y: x.bitwiseXOR(y)
    folded = lambda p, q: F.when(F.size(p) > F.size(q), F.zip_with(F.slice(p, 1, F.size(q)), F.slice(p, F.size(q) + 1, F.size(q)), xor)).otherwise(F.col(p))
    bits = F.zip_with(folded("p_a", "p_b"), folded("p_b", "p_a"), xor)
    differ = F.aggregate(bits, F.lit(0), lambda total, x: total + F.bit_count(x))
    most = F.expr(f"n_a + n_b - 2 * ceil({percent} * (n_a + n_b) / {100 + percent}D)")
    pairs = stored(pairs.where(differ <= most).select("a", "b", "n_a", "n_b"), "pairs")
    ends = pairs.select(F.col("a").alias("set_id")).unionByName(pairs.select(F.col("b").alias("set_id"))).distinct()
    members = _members(documents, ends.join(sets, "set_id").select("set_id", "doc_id"), width, ranks)
    both = pairs.join(members.select(F.col("set_id").alias("b"), F.col("members").alias("of_b")), "b").join(
        members.select(F.col("set_id").alias("a"), F.col("members").alias("of_a")), "a"
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def join_similar(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents(doc_id, text)``.

    Two documents link when they share at least ``percent`` of their distinct
    shingles of ``width`` lower-case words; ``component_id`` is the smallest
    doc_id that links lead to.  A text of fewer words is one shingle.  A null text
    or one without words has none and links with nothing.  Rows that repeat a
    doc_id count as copies of one document if their texts are equal.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    cells = count_shingles(documents, width)
    typical = max(1.0, float(cells.mean()))
    ranks = np.clip(np.log2(np.maximum(1.0, cells / typical)) * 8, 0, 255).astype(np.uint8)
    with briefly_stored(summarise_sets(documents, width, percent, ranks, light_boundary(cells, percent)), "sets") as whole:
        found = stored(whole.select("doc_id", "set_id", "n_shingles", "parity"), "sets")
        lists = _shared_lists(whole)
    sets = found.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("parity").alias("parity")
    )

    # Sizes must allow a link, and so must what is left of both sets from the shared shingle on.
    fits = lambda a, n_a, b, n_b: (
        f"100 * least({n_a}, {n_b}) >= {percent} * greatest({n_a}, {n_b}) and "
        f"{100 + percent} * least({n_a} - {a}, {n_b} - {b}) >= {percent} * ({n_a} + {n_b})"
    )
    hubs = lists.groupBy("key").agg(F.min(F.struct("place", "set_id", "n_shingles")).alias("hub"))
    first = lists.join(hubs, "key").where("set_id <> hub.set_id and " + fits("place", "n_shingles", "hub.place", "hub.n_shingles"))
    pairs = first.select(F.col("hub.set_id").alias("a"), F.col("set_id").alias("b")).distinct()
    links = stored(_similar(pairs, sets, documents, width, percent, ranks), "links")

    groups = connected_components(links).withColumnRenamed("vertex", "set_id")
    known = lists.join(groups, "set_id", "left").select("key", "place", "set_id", "n_shingles", F.coalesce("component", "set_id").alias("component"))
    mixed = known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
    known = stored(known.join(mixed, "key"), "mixed")
    met = known.alias("x").join(known.alias("y"), "key").where(
        "x.component < y.component and " + fits("x.place", "x.n_shingles", "y.place", "y.n_shingles")
    )
    pairs = met.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    links = links.unionByName(stored(_similar(pairs, sets, documents, width, percent, ranks), "links"))

    groups = connected_components(links).withColumnRenamed("vertex", "set_id")
    named = sets.select("set_id", "doc_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("set_id", "component_id")
    return found.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
