"""Word pairs and their counts in compact levels that can be mapped from a file."""

from __future__ import annotations

import os

import numpy as np

STEP = 0.04  # of the logarithm of a count, in tenth powers
LEVELS = np.concatenate([[0.0], 10 ** (STEP * np.arange(255))])


class EliasFano:
    """An ascending sequence of numbers: upper bits in unary, lower bits in whole bytes."""

    def __init__(self, count: int, width: int, lower: np.ndarray, upper: np.ndarray):
        self.count, self.width, self.lower, self.upper = count, width, lower, upper
        at = np.flatnonzero(np.unpackbits(upper)[: count + 8 * len(upper)])
        self.heads = (at - np.arange(count)).astype(np.int64)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.ascontiguousarray(values, "<u8")
        count = len(values)
        most = int(values[-1]) if count else 0
        width = max(0, min(7, -(-((most // max(1, count)).bit_length()) // 8)))
        heads = (values >> np.uint64(8 * width)).astype(np.int64)
        bits = np.zeros((int(heads[-1]) if count else 0) + count, bool)
        bits[heads + np.arange(count)] = True
        lower = values.view(np.uint8).reshape(-1, 8)[:, :width]
        return cls(count, width, np.ascontiguousarray(lower).ravel(), np.packbits(bits))

    def tobytes(self) -> bytes:
        return np.array([self.count, self.width], "<u8").tobytes() + self.lower.tobytes() + self.upper.tobytes()

    @classmethod
    def frombytes(cls, data) -> EliasFano:
        count, width = (int(x) for x in np.frombuffer(data, "<u8", 2))
        rest = np.frombuffer(data, np.uint8, offset=16)
        return cls(count, width, rest[: count * width], rest[count * width :])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        value = self.heads[at].astype(np.uint64)
        for k in reversed(range(self.width)):
            value = (value << np.uint64(8)) | self.lower[at * self.width + k]
        return value

    def values(self) -> np.ndarray:
        return self[np.arange(self.count)]

    def successor(self, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place from ``low`` on whose number is not below the wanted one, or ``high``."""
        low, high = low.copy(), high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            less = self[middle] < wanted[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        return low


class PairTrie:
    """Contexts, pointers to their successors, and each successor's quantised count.

    A successor is stored with the rank of its context in front, which makes the
    whole level ascend, and is searched only in the range of its context.
    """

    NAMES = ("contexts", "pointers", "successors")

    def __init__(self, contexts: EliasFano, pointers: EliasFano, successors: EliasFano, codes: np.ndarray):
        self.contexts, self.pointers, self.successors, self.codes = contexts, pointers, successors, codes

    @classmethod
    def build(cls, pairs: np.ndarray, counts: np.ndarray) -> PairTrie:
        """From distinct ascending pairs, the context in the upper 32 bits, and how often each occurs."""
        context = pairs >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])[: len(pairs)])
        rank = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(np.append(first, len(pairs))))
        codes = np.clip(np.rint(np.log10(np.maximum(counts, 1)) / STEP) + 1, 1, 255).astype(np.uint8)
        successors = (rank << np.uint64(32)) | (pairs & np.uint64(0xFFFFFFFF))
        return cls(EliasFano.encode(context[first]), EliasFano.encode(np.append(first, len(pairs))), EliasFano.encode(successors), codes)

    def save(self, folder: str) -> None:
        for name in self.NAMES:
            with open(os.path.join(folder, name), "wb") as file:
                file.write(getattr(self, name).tobytes())
        self.codes.tofile(os.path.join(folder, "codes"))

    @classmethod
    def open(cls, folder: str) -> PairTrie:
        mapped = lambda name: np.memmap(os.path.join(folder, name), np.uint8, "r") if os.path.getsize(os.path.join(folder, name)) else np.zeros(0, np.uint8)
        return cls(*(EliasFano.frombytes(mapped(name)) for name in cls.NAMES), mapped("codes"))

    def lookup(self, pairs: np.ndarray) -> np.ndarray:
        """The code of each pair's count, 0 for a pair that never occurs."""
        found = np.zeros(len(pairs), np.uint8)
        if not self.contexts.count:
            return found
        context = pairs >> np.uint64(32)
        rank = self.contexts.successor(context, np.zeros(len(pairs), np.int64), np.full(len(pairs), self.contexts.count))
        rank = np.minimum(rank, self.contexts.count - 1)
        known = np.flatnonzero(self.contexts[rank] == context)
        rank = rank[known]
        wanted = (rank.astype(np.uint64) << np.uint64(32)) | (pairs[known] & np.uint64(0xFFFFFFFF))
        end = self.pointers[rank + 1].astype(np.int64)
        at = self.successors.successor(wanted, self.pointers[rank].astype(np.int64), end)
        at = np.minimum(at, self.successors.count - 1)
        found[known] = np.where(self.successors[at] == wanted, self.codes[at], 0)
        return found
