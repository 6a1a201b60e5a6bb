"""Runs of words: stretches in which one phrase comes again and again without a break.

Every run has a Lyndon word as its period, in the usual order of the words or in
the opposite one.  The first phase of Baier's suffix sorting finds the longest
Lyndon word at every place, and puts places with the same one into one group.  A
place followed at once by its like is part of a run, which is then extended as far
as the words agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatlens.llm.buffers import INK, mix, slices, split_words, text_bytes, window_hashes, word_hashes

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_FILTERS = 4  # how often the places that may lie in a run are narrowed down


def lyndon_words(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The length of the longest Lyndon word at every place, and a number for each such word.

    Groups of places start with the same letter and are taken from the highest
    to the lowest.  A group's word is appended to that of the nearest place to
    the left which is still in a lower group, once for each place of the group
    that looks there; such places leave their group for a new one just above it.
    """
    own = np.unique(letters, return_inverse=True)[1].tolist()
    size = np.bincount(own).tolist()
    members: list[list[int]] = [[] for _ in size]
    for i, group in enumerate(own):
        members[group].append(i)
    length = [1] * len(size)
    lower, higher = list(range(-1, len(size) - 1)), list(range(1, len(size) + 1))
    higher[-1] = -1
    left = list(range(len(own) + 1))  # place i is at i + 1; where it points to itself, it is still to be taken
    group = len(size) - 1
    while group >= 0:
        places = members[group] if len(members[group]) == size[group] else [i for i in members[group] if own[i] == group]
        for i in places:
            left[i + 1] = i
        looked: dict[int, int] = {}
        for i in places:
            while left[i] != i:
                left[i] = i = left[left[i]]
            if i:
                looked[i - 1] = looked.get(i - 1, 0) + 1
        moved = defaultdict(list)
        for i, times in looked.items():
            moved[times, own[i]].append(i)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            places = moved[times, old]
            if len(places) == size[old]:  # the whole group moves
                length[old] += times * length[group]
                continue
            new, above = len(size), higher[old]
            for i in places:
                own[i] = new
            size[old] -= len(places)
            size.append(len(places))
            members.append(places)
            length.append(length[old] + times * length[group])
            lower.append(old)
            higher.append(above)
            higher[old] = new
            lower[above] = new
        group = lower[group]
    words = np.array(own, np.int64)
    return np.array(length, np.int64)[words], words


def runs_of(letters: np.ndarray, least: int, times: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs of at least ``least`` letters and ``times`` periods."""
    found = set()
    for order in (letters, -letters):
        period, word = lyndon_words(order)
        here = np.flatnonzero(np.arange(len(letters)) + period < len(letters))
        here = here[word[here] == word[here + period[here]]]
        for p in np.unique(period[here]).tolist():
            breaks = np.concatenate([[-1], np.flatnonzero(letters[p:] != letters[:-p]), [len(letters) - p]])
            after = np.unique(np.searchsorted(breaks, here[period[here] == p]))
            start, length = breaks[after - 1] + 1, breaks[after] - breaks[after - 1] - 1 + p
            enough = length >= max(least, times * p)
            found.update(zip(start[enough].tolist(), length[enough].tolist(), [p] * int(enough.sum())))
    return found


def _likely(hashes: np.ndarray, row: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Stretches of words outside of which no run can be.

    A run repeats each of its windows of ``width`` words within itself.
    """
    window = window_hashes(hashes, width)
    at = np.flatnonzero(row[: len(window)] == row[width - 1 :])
    owner = row[at]
    for _ in range(_FILTERS):
        key = mix(window[at] ^ mix(owner.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        at, owner = at[again], owner[again]
        if not len(at):
            return
        owner = np.cumsum(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(owner) != 0)]))
        if again.all():
            break
    edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
    for low, high in zip(at[edges[:-1]].tolist(), at[edges[1:] - 1].tolist()):
        yield low, high + width


def _runs_of_rows(data: np.ndarray, offsets: np.ndarray, least: int, times: int) -> list[list[tuple[int, int, int]]]:
    """The runs of every row of a slice of texts, ordered by start and period."""
    words = split_words(data, offsets, INK)
    hashes = word_hashes(data, words.starts, words.ends)
    found: list[set] = [set() for _ in range(len(offsets) - 1)]
    row = np.repeat(np.arange(len(found)), np.diff(words.first))
    width = min(max(least, times * q) - 2 * q + 1 for q in range(1, least + 2))
    if len(hashes) >= width:
        for low, high in _likely(hashes, row, width):
            shift = low - int(words.first[row[low]])
            letters = np.unique(hashes[low:high], return_inverse=True)[1]
            found[row[low]].update((start + shift, length, period) for start, length, period in runs_of(letters, least, times))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _collapse(text: bytes, runs: list[tuple[int, int, int]]) -> str:
    words = text.split()
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def find_runs(documents: DataFrame, least: int = 6, times: int = 4, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add the runs of every text of ``documents`` and the text with each run cut to its first period.

    Words end at white space.  ``runs`` lists the stretches of words with smallest
    period p that no neighbouring word extends, of at least ``least`` words and
    ``times`` periods (3 or more), by start and then period; words are numbered
    from 0.  ``collapsed`` has the words that no run repeats, with one space in
    between.  A null or empty text has no runs and an empty collapsed text.  Other
    columns stay; columns with the names of the two new ones are replaced.
    """
    if times < 3:
        raise ValueError("times must be 3 or more")
    documents = documents.drop(runs, collapsed)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            found, texts = [], []
            for low, high in slices(offsets):
                part, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                own = _runs_of_rows(part, bounds, least, times)
                raw = part.tobytes()
                texts += [_collapse(raw[bounds[i] : bounds[i + 1]], r) for i, r in enumerate(own)]
                found += [[dict(zip(("start", "length", "period"), r)) for r in rows] for rows in own]
            columns = [*batch.columns, pa.array(found, kind), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, runs, collapsed])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{fields}, `{runs}` {RUNS}, `{collapsed}` string")
