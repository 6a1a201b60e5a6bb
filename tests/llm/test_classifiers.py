"""Language, quality, license and contamination operators on small rows with odd ones.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatlens.llm import contamination, jobs, language, licenses, quality

SYLLABLES = {"xx": ["ka", "lo", "mi", "tu"], "yy": ["sche", "ung", "ber", "zu"], "zz": ["é", "oi", "eau", "ment"]}


def prose(draw, name, words):
    return " ".join("".join(draw.choice(SYLLABLES[name]) for _ in range(draw.randrange(1, 4))) for _ in range(words))


def test_language(spark):
    draw = random.Random(1)
    model = language.train_filter({name: [prose(draw, name, 80) for _ in range(30)] for name in SYLLABLES})
    rows = [(i, prose(draw, name, 30), name) for i, name in enumerate([*SYLLABLES] * 20)]
    odd = [(100, None, None), (101, "", "xx"), (102, "12 !?", "xx"), (103, "k", None), (0, rows[0][1], "xx")]
    found = language.identify_language(spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang_pred string"), model).collect()
    assert len(found) == len(rows + odd) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.lang_pred for r in found}
    assert [by_id[i] for i in range(60)] == [name for _, _, name in rows]
    assert [by_id[i] for i in (100, 101, 102)] == ["und"] * 3 and by_id[103] in SYLLABLES
    assert (model.lookup(language.byte_grams(np.frombuffer(b"kalo", np.uint8))) & np.uint64(1)).all()


def test_quality_gradient_and_held_out(spark):
    draw = random.Random(2)
    good = [prose(draw, "xx", draw.randrange(20, 300)) for _ in range(150)]
    bad = [t[: len(t) // 2] + " !!! ### 00 " * 20 + t[len(t) // 2 :] for t in good]  # only a part is spoiled
    model = quality.train_model(good[:100] + bad[:100], [1] * 100 + [0] * 100, width=4)
    scores = model.score(pa.array(good[100:] + bad[100:]))
    assert ((scores > 0.5) == ([True] * 50 + [False] * 50)).mean() > 0.9

    features, counts = quality.passages(pa.array([good[0], bad[1], ""]))
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        score = model.forward(features, counts)["score"]
        return -(labels * np.log(score) + (1 - labels) * np.log(1 - score)).mean()

    for name, gradient in model.gradient(features, counts, labels).items():
        weights, at = model.weights[name], tuple(n // 2 for n in model.weights[name].shape)
        kept, weights[at] = weights[at], weights[at] + 1e-5
        above = loss()
        weights[at] = kept - 1e-5
        assert (above - loss()) / 2e-5 == pytest.approx(gradient[at], abs=1e-5)
        weights[at] = kept

    rows = spark.createDataFrame([(1, None, 9), (2, "", 9), (2, "", 9), (3, "x" * 10**6, 9)], "doc_id bigint, text string, score int")
    found = quality.score_quality(rows, model).collect()
    assert len(found) == 4 and all(0 <= r.score <= 1 for r in found)
    assert quality.score_quality(rows.limit(0), model).collect() == []


def test_quality_follows_label_shares_at_every_sample_size(spark):
    draw = random.Random(3)
    # Every text looks alike, so a score is the share of good labels: 80 %.
    documents = spark.createDataFrame([(i, prose(draw, "xx", 40)) for i in range(1500)], "doc_id bigint, text string")
    labels = spark.range(1500).selectExpr("id AS doc_id", "int(id % 5 > 0) AS quality")
    for sample in (1500, 200):
        model = jobs.quality_model(documents, labels, sample)
        assert quality.score_quality(documents, model).agg(F.median("score")).first()[0] == pytest.approx(0.8, abs=0.1)


def test_license_expressions():
    assert licenses.evaluate("MIT") == ({"mit"}, 0.1)
    assert licenses.evaluate("MIT OR GPL-3.0-only AND CC-BY-NC-4.0") == ({"mit", "gpl-3", "cc-by-nc"}, 0.1)  # and binds first
    assert licenses.evaluate("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0")[1] == 0.9
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl-2"}, 0.3)
    assert licenses.evaluate("MIT and") is None and licenses.evaluate("(MIT") is None and licenses.evaluate("") is None


def test_license_scan(spark):
    rows = [(1, None), (2, "Under the MIT  License, under-the mit license"), (3, "SPDX-License-Identifier: Apache-2.0 OR MIT\nx"), (2, "")]
    found = {(r.doc_id, r.n_words): r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (found[2, 8].n_notices, found[2, 8].first_word, found[2, 8].last_word, found[2, 8].notice_labels) == (2, 0, 4, ["mit"])
    assert found[3, 9].labels == ["apache-2", "mit"] and found[3, 9].n_notices == 0
    assert found[1, 0].first_word is None and found[2, 0].labels == []


def test_contamination(spark):
    item = [f"w{i}" for i in range(20)]
    items = spark.createDataFrame([("a", " ".join(item)), ("b", "Short item!"), ("c", None), (None, "x"), ("d", "")], "item_id string, text string")
    texts = [None, "", "é " + ", ".join(item[3:18]).upper() + " end", " ".join(item[:12]), "a short ITEM", "a short ITEM", "short. " * 3]
    documents = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, n_hit int")
    found = {r.doc_id: r for r in contamination.find_contamination(documents, items).collect()}
    assert [found[i].n_hit for i in range(7)] == [0, 0, 15, 0, 2, 2, 0]
    assert found[2].item_ids == ["a"] and found[2].n_words == 17
    span = found[2].hit_spans[0]
    assert texts[2][span.start : span.end] == ", ".join(item[3:18]).upper()
    assert contamination.find_contamination(documents, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert contamination.find_contamination(documents.limit(0), items).collect() == []


def test_contamination_by_a_benchmark_of_several_blocks(spark):
    draw = random.Random(4)
    texts = [prose(draw, "yy", 40) for _ in range(8)]
    items = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(texts)] + [("i1", texts[0]), ("long", prose(draw, "zz", 400))], "item_id string, text string")
    split = [t.split() for t in texts]
    mixed = [
        None,
        " ".join(split[0][:20] + split[5][10:30] + ["é"] + split[7]),  # passages of several blocks side by side
        " ".join(split[3][:15]),
        prose(draw, "xx", 50),
    ]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(mixed)] + [(None, mixed[1]), (1, mixed[1])], "doc_id bigint, text string")
    assert len(list(contamination.index_benchmark(items, block=600))) > 3
    whole = contamination.find_contamination(documents, items).collect()
    assert sorted(map(repr, contamination.find_contamination(documents, items, block=600).collect())) == sorted(map(repr, whole))
    assert {r.n_hit for r in whole if r.text == mixed[1]} == {80} and len(whole) == 6


def test_a_hundred_languages():
    """More than one mask holds; every invented language has words of its own."""
    draw = random.Random(9)
    words = {f"l{n:03}": ["".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(8)) for _ in range(30)] for n in range(100)}
    model = language.train_filter({name: [" ".join(own * 4)] for name, own in words.items()}, bits=20)
    names, scores = language.detect(pa.array([" ".join(own[5:15]) for own in words.values()]), model)
    assert names == list(words) and scores.min() > 0.5
