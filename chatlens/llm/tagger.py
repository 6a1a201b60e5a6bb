"""Character tagger: a bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters that are symbols of their own; the others count by their class.
SYMBOLS = ".@-+()_%,:=/\"'#&;!?*"
PAD, DIGIT, LOWER_CASE, UPPER_CASE, LETTER, SPACE, OTHER = range(7)
INPUTS = 7 + len(SYMBOLS)
_CODES = np.full(129, OTHER, np.int64)
_CODES[48:58], _CODES[97:123], _CODES[65:91], _CODES[128], _CODES[9:14], _CODES[32] = DIGIT, LOWER_CASE, UPPER_CASE, LETTER, SPACE, SPACE
_CODES[[ord(c) for c in SYMBOLS]] = np.arange(7, INPUTS)

LENGTH = 64  # characters of a window; each starts half a window after the one before
HALF = LENGTH // 2


def text_codes(text: str) -> np.ndarray:
    return _CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def windows(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a text that hold a digit or an ``@``, and their starts, which can be before the text."""
    padded = np.zeros((len(codes) // HALF + 3) * HALF, np.int64)
    padded[HALF : HALF + len(codes)] = codes
    marked = np.isin(padded, (DIGIT, _CODES[ord("@")])).reshape(-1, HALF).any(axis=1)
    chosen = np.flatnonzero(marked[:-1] | marked[1:])
    return padded[chosen[:, None] * HALF + np.arange(LENGTH)], (chosen - 1) * HALF


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _lstm(codes: np.ndarray, inputs: np.ndarray, hidden: np.ndarray, taped: bool = True) -> tuple[np.ndarray, list]:
    """States after each character, and what the gradient needs if ``taped``."""
    rows, width = codes.shape[0], hidden.shape[0]
    h, c, states, tape = np.zeros((rows, width)), np.zeros((rows, width)), [], []
    for t in range(codes.shape[1]):
        gates = inputs[codes[:, t]] + h @ hidden
        i, f, o = (_sigmoid(gates[:, k * width : (k + 1) * width]) for k in range(3))
        g = np.tanh(gates[:, 3 * width :])
        if taped:
            tape.append((i, f, o, g, c, h))
        c = f * c + i * g
        h = o * np.tanh(c)
        states.append(h)
    return np.stack(states, axis=1), tape


def _lstm_gradient(codes, hidden, tape, states_gradient) -> tuple[np.ndarray, np.ndarray]:
    width = hidden.shape[0]
    inputs_gradient, hidden_gradient = np.zeros((INPUTS, 4 * width)), np.zeros_like(hidden)
    dh, dc = np.zeros((codes.shape[0], width)), np.zeros((codes.shape[0], width))
    for t in reversed(range(codes.shape[1])):
        i, f, o, g, before, h = tape[t]
        bent = np.tanh(f * before + i * g)
        dh = dh + states_gradient[:, t]
        dc = dc + dh * o * (1 - bent**2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        inputs_gradient += np.eye(INPUTS)[codes[:, t]].T @ gates
        hidden_gradient += h.T @ gates
        dh, dc = gates @ hidden.T, dc * f
    return inputs_gradient, hidden_gradient


@dataclass
class Tagger:
    """Tags are 0 outside and for kind k 2k + 1 on its first character, 2k + 2 on the others."""

    kinds: list[str]
    weights: dict[str, np.ndarray]

    def _emissions(self, codes: np.ndarray, taped: bool = True):
        w = self.weights
        forth, tape = _lstm(codes, w["in"], w["h"], taped)
        back, back_tape = _lstm(codes[:, ::-1], w["in_back"], w["h_back"], taped)
        states = np.concatenate([forth, back[:, ::-1]], axis=2)
        return states @ w["out"] + w["bias"], states, tape, back_tape

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags of stretches of one length, given their characters' scores."""
        steps = self.weights["step"]
        best, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            options = best[:, :, None] + steps
            back.append(options.argmax(axis=1).astype(np.int8))
            best = options.max(axis=1) + scores[:, t]
        tags = [best.argmax(axis=1)]
        for choice in reversed(back):
            tags.append(choice[np.arange(len(scores)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of windows' tags."""
        w, rows, length = self.weights, np.arange(len(codes)), codes.shape[1]
        scores, states, tape, back_tape = self._emissions(codes)
        alpha, beta = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, length):
            alpha.append(_log_sum(alpha[-1][:, :, None] + w["step"], 1) + scores[:, t])
        for t in reversed(range(1, length)):
            beta.append(_log_sum(w["step"] + (scores[:, t] + beta[-1])[:, None, :], 2))
        alpha, beta = np.stack(alpha, axis=1), np.stack(beta[::-1], axis=1)
        total = _log_sum(alpha[:, -1], 1)[:, None, None]
        d_scores = np.exp(alpha + beta - total)
        pairs = alpha[:, :-1, :, None] + w["step"] + (scores + beta)[:, 1:, None, :] - total[..., None]
        d_step = np.exp(pairs).sum(axis=(0, 1))
        d_scores[rows[:, None], np.arange(length), tags] -= 1
        np.subtract.at(d_step, (tags[:, :-1], tags[:, 1:]), 1)
        d_scores, d_step = d_scores / len(codes), d_step / len(codes)
        d_states, width = d_scores @ w["out"].T, w["h"].shape[0]
        d_in, d_h = _lstm_gradient(codes, w["h"], tape, d_states[:, :, :width])
        d_in_back, d_h_back = _lstm_gradient(codes[:, ::-1], w["h_back"], back_tape, d_states[:, ::-1, width:])
        return {
            "in": d_in, "h": d_h, "in_back": d_in_back, "h_back": d_h_back, "step": d_step,
            "out": np.einsum("rth,rtk->hk", states, d_scores), "bias": d_scores.sum(axis=(0, 1)),
        }

    def _scores(self, codes: np.ndarray, blocks: np.ndarray, most: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Half windows by number, and their characters' scores: the mean over both windows that show them.

        A window counts more for its middle, where it shows both sides of a character.
        """
        numbers = np.unique(np.concatenate([blocks, blocks + 1]))
        total = np.zeros((len(numbers), HALF, len(self.weights["bias"])), np.float32)
        share = np.minimum(np.arange(1, LENGTH + 1), np.arange(LENGTH, 0, -1))[:, None] / (HALF + 1)
        for low in range(0, len(codes), most):
            scores = self._emissions(codes[low : low + most], taped=False)[0] * share
            first = np.searchsorted(numbers, blocks[low : low + most])
            total[first] += scores[:, :HALF]  # the windows' starts are all different
            total[first + 1] += scores[:, HALF:]
        return numbers, total

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Tagged spans of each text.

        Overlapping windows are reconciled before any tag is chosen: their scores
        are averaged, and each stretch of windows is decoded as a whole.
        """
        found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        parts, blocks, first = [np.zeros((0, LENGTH), np.int64)], [np.zeros(0, np.int64)], [0]
        for text in texts:
            codes, starts = windows(text_codes(text))
            parts.append(codes)
            blocks.append(starts // HALF + 1 + first[-1])
            first.append(first[-1] + len(text) // HALF + 4)
        codes = np.concatenate(parts)
        if not len(codes):
            return found
        numbers, scores = self._scores(codes, np.concatenate(blocks))
        edges = np.flatnonzero(np.diff(numbers, prepend=-2, append=numbers[-1] + 2) != 1)
        lengths = np.diff(edges)
        for length in np.unique(lengths).tolist():
            low = edges[:-1][lengths == length]
            stretch = scores[low[:, None] + np.arange(length)].reshape(len(low), length * HALF, -1)
            tags = self.decode(stretch)
            owner = np.searchsorted(first, numbers[low], "right") - 1
            shift = (numbers[low] - np.array(first)[owner] - 1) * HALF
            for row in np.flatnonzero(tags.any(axis=1)).tolist():
                found[owner[row]] += self._runs(tags[row], int(shift[row]))
        return [sorted(own, key=lambda s: s[1]) for own in found]

    def _runs(self, tags: np.ndarray, shift: int) -> list[tuple[str, int, int]]:
        spans: list[tuple[str, int, int]] = []
        for place in np.flatnonzero(tags).tolist():
            tag, at = int(tags[place]), place + shift
            kind = self.kinds[(tag - 1) // 2]
            if spans and spans[-1][2] == at and tag % 2 == 0 and spans[-1][0] == kind:
                spans[-1] = (kind, spans[-1][1], at + 1)
            else:
                spans.append((kind, at, at + 1))
        return spans


def train_tagger(
    texts: list[str], spans: list[list[tuple[str, int, int]]], width: int = 16, epochs: int = 12, batch: int = 64, seed: int = 1
) -> Tagger:
    """Fit with Adam on texts and their labelled spans ``(kind, start, end)``."""
    kinds = sorted({kind for own in spans for kind, _, _ in own})
    random, tags = np.random.default_rng(seed), 1 + 2 * len(kinds)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(width), shape)
    weights = {
        "in": draw(INPUTS, 4 * width), "h": draw(width, 4 * width), "in_back": draw(INPUTS, 4 * width), "h_back": draw(width, 4 * width),
        "out": draw(2 * width, tags), "bias": np.zeros(tags), "step": np.zeros((tags, tags)),
    }
    codes, marks = [np.zeros((0, LENGTH), np.int64)], [np.zeros((0, LENGTH), np.int64)]
    for text, own in zip(texts, spans):
        held, starts = windows(text_codes(text))
        tag = np.zeros(len(text) + 2 * LENGTH, np.int64)
        for kind, start, end in own:
            tag[LENGTH + start : LENGTH + end] = 2 * kinds.index(kind) + 2
            tag[LENGTH + start] -= 1
        codes.append(held)
        marks.append(tag[np.minimum(LENGTH + starts[:, None] + np.arange(LENGTH), len(tag) - 1)])
    codes, marks = np.concatenate(codes), np.concatenate(marks)
    model, step = Tagger(kinds, weights), 0
    first, second = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}
    for _ in range(epochs):
        order = random.permutation(len(codes))
        for low in range(0, len(order), batch):
            rows, step = order[low : low + batch], step + 1
            for k, g in model.gradient(codes[rows], marks[rows]).items():
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.99 * second[k] + 0.01 * g * g
                weights[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
    return model
