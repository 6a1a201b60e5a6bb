"""Stages of corpus preparation on small rows.  All texts, addresses and labels are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int"
CLASHING = ", score string, personal int, n_words string, n_hit int, hit_spans int, n_shingles int, component_id int, copy_id int, row string, `a.b` int"
CLEAN = ("the {} river runs past a quiet town where people walk along the water in the evening and talk about the {} "
         "harvest while children look for flat stones near the old bridge that was built by {} families long ago")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Benchmark and labels; poor texts are shouted adverts, good ones are prose."""
    root = str(tmp_path_factory.mktemp("tables"))
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(i, int(i % 2 == 0), 0) for i in range(100, 400)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def documents():
    draw = random.Random(3)
    name = lambda: "".join(draw.choice("abcdefghij") for _ in range(7))
    good = lambda: CLEAN.format(name(), name(), name()) + " " + " ".join(name() for _ in range(30))
    poor = lambda: " ".join(f"BUY!!! {draw.randrange(99)} $$$ CLICK" for _ in range(25))
    rows = [(i, good() if i % 2 == 0 else poor()) for i in range(100, 400)]
    copied = rows[0][1]
    item = " ".join(f"question{i}" for i in range(20))
    rows += [(500, copied), (100, copied), (None, good()), (501, f"{good()} {item}"), (502, f"{good()} write to made.up@example.org today")]
    rows += [(503, None), (504, ""), (505, " ".join(good() for _ in range(400))), (506, "\U0001f600")]
    return [(i, t, "en", "web", len(t or "")) for i, t in rows]


@pytest.mark.parametrize("more", ["", CLASHING])
def test_each_stage_keeps_the_columns_and_does_its_part(spark, folder, more):
    rows = [(*r, *(["7", 7, "7", 7, 7, 7, 7, 7, "7", 7] if more else [])) for r in documents()]
    docs = spark.createDataFrame(rows, COLUMNS + more)
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in list(stages)[:-1]:
        out = stages[name](spark, docs, folder)
        assert out.columns == docs.columns
        kept[name] = {r.doc_id: r for r in out.collect()}
        assert not more or all(r.score == "7" and r["a.b"] == 7 and r.copy_id == 7 for r in kept[name].values())
    good, poor = set(range(100, 400, 2)), set(range(101, 400, 2))
    assert good <= set(kept["quality"]) and not poor & set(kept["quality"])
    assert set(kept["near_duplicates"]) >= good | {None, 501, 502, 503, 504, 505, 506} and 500 not in kept["near_duplicates"]
    assert set(kept["contamination"]) == {r[0] for r in rows} - {501}
    masked = kept["personal_data"]
    assert set(masked) == {r[0] for r in rows} and masked[502].text.endswith("write to <email> today")
    assert masked[502].n_chars == len(masked[502].text) and masked[503].text is None and masked[505].text == next(r[1] for r in rows if r[0] == 505)
    packed = stages["packing"](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r[0] for r in rows}


def test_empty_tables_pass_every_stage(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []


def test_all_stages_in_a_row(spark, folder):
    spark.createDataFrame(documents(), COLUMNS).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder).collect()
    found = {r.doc_id for r in packed}
    assert set(range(100, 400, 2)) <= found and not found & {500, 501, *range(101, 400, 2)}
    assert os.path.exists(f"{folder}/documents.parquet")


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark, tmp_path):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    rows = [
        (5, text("a"), "x"), (5, text("a"), "x"), (7, text("a") + " more", "x"), (None, text("a"), "x"),  # one group
        (5, text("b"), "y"),  # another text under the same id
        (None, text("c"), "z"), (None, text("c"), "z"), (None, text("d"), "z"),
        (8, "", "x"), (9, None, "x"), (None, None, "x"), (None, None, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    expected = [rows[i] for i in (0, 4, 5, 7, 8, 9, 10, 11)]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, expected))
