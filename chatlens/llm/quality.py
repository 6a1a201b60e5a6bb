"""Quality classifier by attention-based multiple-instance learning.

Only whole documents have labels, while what spoils a document often fills just
a part of it.  Every passage is encoded on its own, gated attention learns from
the document labels which passages matter, and the weighted sum is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatlens.llm.buffers import BYTES, INK, slices, split_words, text_bytes, word_hashes

PASSAGE = 64  # words
# Character classes whose pairs are counted: white space, lower case, upper case, digits, letters beyond
# ASCII, sentence marks, and the remaining symbols.
CLASSES = 7
_CLASS = np.full(256, 6, np.int64)
_CLASS[~INK] = 0
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 4
_CLASS[[ord(c) for c in ".,;:'?-"]] = 5
FEATURES = CLASSES * CLASSES + 3


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and for each text its number of passages (at least one)."""
    data, offsets = text_bytes(column)
    parts, counts = [np.zeros((0, FEATURES), np.float32)], []
    for low, high in slices(offsets):
        part, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        words = split_words(part, bounds, INK)
        sizes = np.diff(words.first)
        own = np.maximum(1, -(-sizes // PASSAGE))
        first = np.concatenate([[0], np.cumsum(own)])
        # Where each passage starts: its first word, or for a text without words the text's own start.
        row = np.repeat(np.arange(high - low), own)
        word = words.first[row] + PASSAGE * (np.arange(first[-1]) - first[row])
        padded = np.append(words.starts, len(part))
        start = np.where(word == words.first[row], bounds[row], padded[np.minimum(word, len(words.starts))])
        length = np.diff(np.append(start, len(part)))
        pairs = np.repeat(np.arange(first[-1]) * CLASSES**2, length)
        kinds = _CLASS[part]
        pairs[1:] += kinds[:-1] * CLASSES + kinds[1:] if len(part) else 0
        counted = np.bincount(pairs, minlength=int(first[-1]) * CLASSES**2).reshape(-1, CLASSES**2)
        shares = counted / np.maximum(1, length)[:, None]
        hashes = word_hashes(part, words.starts, words.ends)
        again = np.zeros(len(hashes) + 1)
        np.cumsum(np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)], out=again[1:])
        stop = np.minimum(word + PASSAGE, words.first[row + 1])
        held = np.maximum(1, stop - word)
        extra = np.stack([(again[stop] - again[word]) / held, np.log1p(length / held) / 4, np.log1p(stop - word) / 4], axis=1)
        parts.append(np.concatenate([np.sqrt(shares), extra], axis=1).astype(np.float32))
        counts.append(own)
    return np.concatenate(parts), np.concatenate(counts) if counts else np.zeros(0, np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class AttentionModel:
    """Parameters: the encoder (``w``, ``b``), attention (``v``, ``u``, ``a``) and the classifier (``c``, ``d``)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p = self.weights
        x = (features - self.mean) / self.scale
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
        row = np.repeat(np.arange(len(counts)), counts)
        h = np.tanh(x @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        e = (t * g) @ p["a"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[row])
        weight = e / np.add.reduceat(e, starts)[row]
        z = np.add.reduceat(h * weight[:, None], starts, axis=0)
        return {"x": x, "row": row, "starts": starts, "h": h, "t": t, "g": g, "weight": weight, "z": z, "score": _sigmoid(z @ p["c"] + p["d"])}

    def gradient(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        p, f = self.weights, self.forward(features, counts)
        out = (f["score"] - labels) / len(labels)
        dz = out[:, None] * p["c"]
        dh = f["weight"][:, None] * dz[f["row"]]
        pull = (f["h"] * dz[f["row"]]).sum(axis=1)
        de = f["weight"] * (pull - np.add.reduceat(f["weight"] * pull, f["starts"])[f["row"]])
        gated = de[:, None] * p["a"]
        dt, dg = gated * f["g"] * (1 - f["t"] ** 2), gated * f["t"] * f["g"] * (1 - f["g"])
        dh += dt @ p["v"].T + dg @ p["u"].T
        dx = dh * (1 - f["h"] ** 2)
        return {
            "w": f["x"].T @ dx, "b": dx.sum(axis=0), "v": f["h"].T @ dt, "u": f["h"].T @ dg,
            "a": (f["t"] * f["g"]).T @ de, "c": f["z"].T @ out, "d": out.sum(keepdims=True),
        }

    def score(self, column: pa.Array) -> np.ndarray:
        features, counts = passages(column)
        return self.forward(features, counts)["score"] if len(counts) else np.zeros(0)


def train_model(
    texts: list[str], labels: list[int], totals: dict[int, int] | None = None, width: int = 16, epochs: int = 12, batch: int = 64, seed: int = 1
) -> AttentionModel:
    """Fit with Adam.  With labels of one kind only, every text gets about that label.

    ``totals`` counts each label where the texts were drawn from.  If one label was
    drawn more densely than the other, the intercept makes up for it, so that a
    score is a probability there and not in the sample.
    """
    features, counts = passages(pa.array(texts, pa.string()))
    target = np.asarray(labels, np.float64)
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
    weights = {
        "w": draw(FEATURES, width), "b": np.zeros(width), "v": draw(width, width), "u": draw(width, width),
        "a": draw(width), "c": draw(width), "d": np.zeros(1),
    }
    if not len(counts):
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), weights)
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 0.02, weights)
    starts = np.concatenate([[0], np.cumsum(counts)])
    first, second, step = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}, 0
    for _ in range(epochs):
        order = random.permutation(len(counts))
        for low in range(0, len(order), batch):
            rows = order[low : low + batch]
            chosen = np.concatenate([np.arange(starts[r], starts[r + 1]) for r in rows])
            step += 1
            for k, g in model.gradient(features[chosen], counts[rows], target[rows]).items():
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.999 * second[k] + 0.001 * g * g
                weights[k] -= 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    drawn = {label: labels.count(label) for label in (0, 1)}
    if totals and all(drawn.values()):
        weights["d"] += np.log(totals[1] / drawn[1]) - np.log(totals[0] / drawn[0])
    return model


def score_quality(documents: DataFrame, model: AttentionModel, column: str = "score") -> DataFrame:
    """Add the probability of good quality to every row of ``documents``.

    A null or empty text is one empty passage.  A column of that name is replaced.
    """
    documents = documents.drop(column)

    def run(batches):
        for batch in batches:
            scores = model.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{fields}, `{column}` double")
