"""Re-Pair compression of token ids: frequent pairs of neighbours become symbols of their own.

A block holds the ids of many documents.  Its rules name pairs of symbols; the
number of ids that every rule stands for is kept with it, so that any range of
ids can be read without the rest.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from chatlens.llm.buffers import BASE

_SLOT_BITS = 20


class Block(NamedTuple):
    """Compressed ids.  Symbols from ``base`` on are rules, in the order of their making.

    ``rounds`` has the number of rules before and after each round; a rule refers
    only to ids and to rules of earlier rounds.  ``lengths`` are those of the rules.
    """

    base: int
    rounds: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def to_bytes(self) -> bytes:
        """Little-endian 32-bit numbers, but symbols of 16 bits where that is enough.

        First the base, the width of a symbol in bytes, and how many rounds, rules
        and symbols there are; then all parts in the order of their names here.
        """
        width = 2 if self.base + len(self.left) <= 1 << 16 else 4
        head = [self.base, width, len(self.rounds), len(self.left), len(self.symbols)]
        parts = [np.asarray(part, "<u4").tobytes() for part in (head, self.rounds, self.left, self.right, self.lengths)]
        return b"".join([*parts, self.symbols.astype(f"<u{width}").tobytes()])

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that some symbols stand for."""
        for made in self.rounds[-2::-1].tolist():
            rule = symbols >= self.base + made
            number = symbols[rule] - self.base
            at = np.flatnonzero(rule) + np.arange(len(number))
            symbols = np.repeat(symbols, 1 + rule)
            symbols[at], symbols[at + 1] = self.left[number], self.right[number]
        return symbols

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from place ``start`` up to ``stop``, expanding only the symbols that hold them."""
        length = np.ones(len(self.symbols), np.int64)
        rule = self.symbols >= self.base
        length[rule] = self.lengths[self.symbols[rule] - self.base]
        after = np.cumsum(length)
        low, high = np.searchsorted(after, [start, stop - 1], "right") if start < stop else (0, -1)
        skipped = start - (after[low] - length[low]) if start < stop else 0
        return self.expand(self.symbols[low : high + 1])[skipped : skipped + stop - start]


def read_block(data: bytes) -> Block:
    """The block written by :meth:`Block.to_bytes`."""
    base, width, rounds, rules, symbols = np.frombuffer(data, "<u4", 5).tolist()
    parts = np.frombuffer(data, "<u4", rounds + 3 * rules, 20).astype(np.int32)
    last = np.frombuffer(data, f"<u{width}", symbols, 20 + 4 * len(parts)).astype(np.int32)
    return Block(base, *np.split(parts, np.cumsum([rounds, rules, rules])), last)


def _choose(weight: np.ndarray) -> np.ndarray:
    """Places of positive weight, no two of them neighbours, where the heavier of two neighbours goes first.

    Of equal neighbours every second one is taken.
    """
    at = np.arange(len(weight))
    change = np.concatenate([[True], weight[1:] != weight[:-1]])
    chosen = (weight > 0) & ((at - np.maximum.accumulate(np.where(change, at, 0))) % 2 == 0)
    chosen[1:] &= weight[1:] >= weight[:-1]
    chosen[:-1] &= weight[:-1] >= weight[1:]
    return chosen


def _weights(pairs: np.ndarray, known: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every pair its place in ``known`` and its count, or 0 if it is not there.

    Of known pairs with one hash only the most frequent is found.
    """
    hashed = lambda keys: (keys.astype(np.uint64) * np.uint64(BASE) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
    table = np.zeros(1 << _SLOT_BITS, np.int32)
    order = np.argsort(counts, kind="stable")
    table[hashed(known[order])] = order
    place = table[hashed(pairs)]
    return place, np.where(known[place] == pairs, counts[place], 0)


def compress(ids: np.ndarray, ends: np.ndarray, base: int, least: int = 16, gain: float = 0.02) -> Block:
    """Replace pairs that occur ``least`` times or more, round by round.

    ``ends`` are the places after each document; no pair reaches over them.  All
    ids are below ``base``.  A round replaces all frequent pairs at once, the
    more frequent one where two overlap.  The rounds end when no pair is frequent
    or one made the symbols fewer by less than the share ``gain``.
    """
    symbols = np.array(ids, np.int64)
    last = np.zeros(len(symbols), bool)
    last[np.asarray(ends, np.int64) - 1] = True
    left, right, lengths, rounds = [], [], [np.ones(base, np.int64)], [0]
    made, before = 0, np.inf
    while 1 < len(symbols) < (1 - gain) * before:
        before = len(symbols)
        pairs = symbols[:-1] * (base + made) + symbols[1:]
        pairs[last[:-1]] = -1
        ordered = np.sort(pairs)
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(first, len(ordered)))
        common = (counts >= least) & (ordered[first] >= 0)
        if not common.any():
            break
        known, counts = ordered[first[common]], counts[common]
        place, weight = _weights(pairs, known, counts)
        at = np.flatnonzero(_choose(weight))
        enough = np.bincount(place[at], minlength=len(known)) >= min(least, counts.max() // 2)
        at = at[enough[place[at]]]
        rule = np.cumsum(enough) - 1
        known = known[enough]
        left.append(known // (base + made))
        right.append(known % (base + made))
        symbols[at] = base + made + rule[place[at]]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        size = np.concatenate(lengths)
        lengths.append(size[left[-1]] + size[right[-1]])
        made += len(known)
        rounds.append(made)
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return Block(base, np.array(rounds), join(left), join(right), join(lengths[1:]), symbols)
