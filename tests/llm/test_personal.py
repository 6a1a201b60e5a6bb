"""Personal data: patterns against plain searches, the tagger's gradient and held-out finds.
All addresses and numbers are made up."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from chatlens.llm import personal, tagger

TEXTS = [
    "", "no data", "write to a.b@example.org, or x@y", "a@b.c_d@e.f.g@h.i @j.k --@-.-", "1.2.3.4.5 999.1.1.1 010.020.030.040 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-2000, +44 20 7946 0000.", "\U0001f600é +1 555 010 2000 x@y.zz", "7" * 20_000,
    "+" + "(" * 5000, "1" * 3000 + ".1.1.1",
]


def plain_spans(text):
    found = [("email", m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(len(x) < 99 and int(x) <= 255 for x in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else (2 * d) // 10 + (2 * d) % 10 for i, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            found.append(("card", m.start(), m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def test_patterns_equal_plain_searches():
    draw = random.Random(1)
    noise = ["".join(draw.choice("a1@.+- ()_2") for _ in range(60)) for _ in range(400)]
    for text in TEXTS + noise:
        assert personal.pattern_spans(text) == plain_spans(text), text[:80]


def test_gradient():
    random_ = np.random.default_rng(0)
    model = tagger.train_tagger(["ab 12"], [[("x", 3, 5)]], width=3, epochs=0)
    codes, tags = random_.integers(0, tagger.INPUTS, (2, 5)), random_.integers(0, 3, (2, 5))

    def loss():
        scores, step = model._emissions(codes)[0], model.weights["step"]
        total = scores[:, 0]
        for t in range(1, 5):
            total = tagger._log_sum(total[:, :, None] + step, 1) + scores[:, t]
        own = sum(scores[np.arange(2), t, tags[:, t]] for t in range(5)) + sum(step[tags[:, t], tags[:, t + 1]] for t in range(4))
        return (tagger._log_sum(total, 1) - own).mean()

    for name, gradient in model.gradient(codes, tags).items():
        weights = model.weights[name]
        for _ in range(4):
            at = tuple(random_.integers(0, n) for n in weights.shape)
            kept, weights[at] = weights[at], weights[at] + 1e-5
            above = loss()
            weights[at] = kept - 1e-5
            assert (above - loss()) / 2e-5 == pytest.approx(gradient[at], abs=1e-6)
            weights[at] = kept


@pytest.fixture(scope="module")
def model():
    draw = random.Random(2)
    words = lambda: " ".join(draw.choice(["the", "red", "Fox,", "runs", "to", "12", "7"]) for _ in range(draw.randrange(4, 30)))
    number = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    made = lambda: draw.choice([f"+1 ({number(3)}) {number(3)}-{number(4)}", f"{draw.choice('abc')}{number(2)}@mail.example", f"10.{number(2)}.3.4"])
    return personal.train_on_patterns([f"{words()} {made()} {words()}" for _ in range(500)])


def test_tagger_finds_what_patterns_miss(model):
    found = personal.find_spans(["the red Fox, runs to (555) 010-2000 the red"], model)[0]
    assert found == [("phone", 21, 35, True)]
    assert personal.find_spans(["the red Fox, runs to 12 7 the red", ""], model) == [[], []]


def test_tagger_on_held_out_forms():
    """Other words, names and numbers than those it learned from, written in ways that no pattern knows."""
    def made(draw, words):
        name = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randrange(3, 9)))
        digits = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
        card = "4" + digits(14)
        card += next(d for d in "0123456789" if personal.passes_luhn(card + d))
        spans = {
            "email": f"{name()}@{name()}.example", "ip": ".".join(str(draw.randrange(256)) for _ in range(4)),
            "card": f"{card[:4]} {card[4:8]} {card[8:12]} {card[12:]}", "phone": f"+{draw.randrange(1, 99)} {digits(3)} {digits(3)} {digits(4)}",
        }
        side = lambda: " ".join(draw.choice(words) for _ in range(draw.randrange(4, 20)))
        kind = draw.choice(personal.KINDS)
        return side(), kind, spans[kind], side()

    known = ["the", "red", "Fox,", "runs", "to", "12", "7", "in", "1999.", "page", "3.5"]
    draw = random.Random(4)
    model = personal.train_on_patterns([f"{a} {span} {b}" for a, _, span, b in (made(draw, known) for _ in range(400))])
    held_out = ["a", "blue", "Heron", "stood", "near", "48", "boats;", "since", "2004,", "room", "9.1"]
    right = wrong = missed = 0
    for a, kind, span, b in (made(draw, held_out) for _ in range(300)):
        other = draw.choice(personal.rewritten(kind, span))
        found = {s[:3] for s in personal.find_spans([f"{a} {other} {b}"], model)[0] if s[3]}
        expected = {(kind, len(a) + 1, len(a) + 1 + len(other))}
        right, wrong, missed = right + len(found & expected), wrong + len(found - expected), missed + len(expected - found)
    assert right / (right + missed) > 0.8 and right / (right + wrong) > 0.85, (right, wrong, missed)


def test_long_texts_are_decoded_as_a_whole(model):
    one = "the red Fox, runs to (555) 010-2000 the red " + "Fox, runs " * 9
    texts = ["", one * 40, one[:60], "x" * 31 + " 7"]
    found = personal.find_spans(texts, model)
    assert [s[:3] for s in found[1]] == [("phone", 21 + i * len(one), 35 + i * len(one)) for i in range(40)]
    assert found == [personal.find_spans([t], model)[0] for t in texts]


def test_spans_and_masks(spark, model):
    rows = [(i, t, "x") for i, t in enumerate([None, *TEXTS])] + [(3, TEXTS[2], "x")]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string, personal string"), model)
    for r in found.collect():
        assert [(s.kind, s.start, s.end) for s in r.personal if not s.learned] == plain_spans(r.text or "")
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(found).collect()}
    assert masked[0] is None and masked[3] == "write to <email>, or x@y"
    assert masked[8] == "\U0001f600é <phone> <email>"
    assert personal.find_personal_data(found.limit(0), model).collect() == []


def test_tagging_keeps_no_steps():
    """Numbers and addresses are made up for the test."""
    model = tagger.train_tagger(["call 555 0100 now"], [[("phone", 5, 13)]], epochs=1)
    tracemalloc.start()
    model.spans(["call 555 0100 or a@b.example " * 300])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000


def test_a_batch_needs_little_memory():
    """Texts and the number are made up for the test."""
    model = tagger.train_tagger(["call 555 0100 now"], [[("phone", 5, 13)]], epochs=1)
    texts = pa.array(["nothing to find here " * 100] * 5000 + ["call +1 555 010 0199"])
    tracemalloc.start()
    found = personal.spans_of_batch(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [s["kind"] for s in found[5000].as_py() if not s["learned"]] == ["phone"] and not found[0].as_py()
    assert peak < 10_000_000
