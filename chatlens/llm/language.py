"""Language identification with bit-sliced Bloom filters.

Every slot of the filter holds one bit per language, so a single lookup of an
n-gram returns all languages that contain it.  A text's count of n-grams for a
language, less the hits that the filter's fill rate explains, decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chatlens.llm.buffers import BYTES, slices, text_bytes

WIDTH = 4  # bytes of an n-gram
HASHES = 3
LETTERS = np.where(((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 128), BYTES, 32).astype(np.uint32)
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageFilter:
    """``slots`` has a bit for each language, in as many 64-bit words as they need; ``false_rate`` is each
    language's share of n-grams that hit it without belonging to it."""

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    def lookup(self, grams: np.ndarray) -> np.ndarray:
        """The set of languages containing each n-gram, as a row of bit masks."""
        found = self.slots[_slot(grams, 0, len(self.slots))]
        for k in range(1, HASHES):
            found &= self.slots[_slot(grams, k, len(self.slots))]
        return found


def _slot(grams: np.ndarray, k: int, size: int) -> np.ndarray:
    return (grams * MULTIPLIERS[k]) >> np.uint32(33 - size.bit_length())


def _bit(masks: np.ndarray, number: int) -> np.ndarray:
    return (masks[:, number // 64] >> np.uint64(number % 64)) & np.uint64(1)


def byte_grams(data: np.ndarray) -> np.ndarray:
    """Every ``WIDTH`` consecutive bytes as one number; all but letters count as a space."""
    letters = LETTERS[data]
    count = max(0, len(data) - WIDTH + 1)
    grams = np.zeros(count, np.uint32)
    for step in range(WIDTH):
        grams = (grams << np.uint32(8)) | letters[step : step + count]
    return grams


def train_filter(texts: dict[str, list[str]], bits: int = 18, least: int = 3, share: float = 0.1) -> LanguageFilter:
    """Fit a filter on some texts of each language.

    An n-gram belongs to a language that has it ``least`` times and at no less
    than ``share`` of the rate of the language that uses it most.
    """
    languages = sorted(texts)
    found = {}
    for name in languages:
        grams, counts = np.unique(byte_grams(np.frombuffer(" ".join(texts[name]).lower().encode(), np.uint8)), return_counts=True)
        found[name] = grams[counts >= least], counts[counts >= least] / max(1, counts.sum())
    every = np.unique(np.concatenate([g for g, _ in found.values()])) if found else np.zeros(0, np.uint32)
    top = np.zeros(len(every))
    for grams, rates in found.values():
        at = np.searchsorted(every, grams)
        top[at] = np.maximum(top[at], rates)
    slots = np.zeros((1 << bits, max(1, -(-len(languages) // 64))), np.uint64)
    for number, name in enumerate(languages):
        grams, rates = found[name]
        grams = grams[rates >= share * top[np.searchsorted(every, grams)]]
        for k in range(HASHES):
            slots[_slot(grams, k, len(slots)), number // 64] |= np.uint64(1 << number % 64)
    fill = np.array([float(_bit(slots, n).mean()) for n in range(len(languages))])
    return LanguageFilter(languages, slots, fill**HASHES)


def detect(column: pa.Array, model: LanguageFilter) -> tuple[list[str], np.ndarray]:
    """The language of each text and the share of its language evidence that speaks for it."""
    lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    data, offsets = text_bytes(pc.utf8_lower(column))
    evidence = np.zeros((len(column), max(1, len(model.languages))))
    for low, high in slices(offsets):
        bounds = offsets[low : high + 1] - offsets[low]
        masks = model.lookup(byte_grams(data[offsets[low] : offsets[high]]))
        last = np.maximum(bounds[:-1], bounds[1:] - WIDTH + 1)
        for number in range(len(model.languages)):
            sums = np.zeros(len(masks) + WIDTH, np.int64)
            np.cumsum(_bit(masks, number), out=sums[1 : len(masks) + 1])
            hits = np.where(last > bounds[:-1], sums[np.minimum(last, len(masks))] - sums[np.minimum(bounds[:-1], len(masks))], 0)
            rate = model.false_rate[number]
            evidence[low:high, number] = np.maximum(0, hits - rate * (last - bounds[:-1])) / max(1e-9, 1 - rate)
    best = evidence.argmax(axis=1)
    total = evidence.sum(axis=1)
    score = np.divide(evidence.max(axis=1), total, out=np.zeros(len(total)), where=total > 0)
    names = [model.languages[b] if ok and model.languages else "und" for b, ok in zip(best, lettered)]
    return names, np.where([n == "und" for n in names], 0.0, score)


def identify_language(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``documents(doc_id, text)``.

    A null text or one without letters is ``und`` with score 0.  A text too short
    for an n-gram gets the first language by name, with score 0; so does the first of
    equally likely ones, with its score.  Repeated rows each get
    a result, and other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            names, score = detect(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
