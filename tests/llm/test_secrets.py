"""Secret scan against Python's regular expressions.  All credentials are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from chatlens.llm import secrets

TEXTS = [
    None, "", "plain words", "token = short secret=token = abcdefgh", "ééé Password:'hunter22' x", "AKIA" + "A1" * 10 + " AKIAB",
    "a" * 30 + " deadbeef" * 3 + " " + "0123456789abcdef" * 2, "api_key=AKIA" + "B" * 16 + "; api-key=no APIKEY : \"abc.def=\"",
    "user = made.up\npassword = ab1", "user = made.up " + "x " * 300 + "\n \npassword = ab1", "see https://example.org/a for more",
    "https://example.org/a token=0123456789", "token==ab token=,token=abcdef", "\U0001f600 token=abcdefg" * 50, "passwd=" + "z" * 100_000,
    "user = made.up " + "x " * 300 + "password = ab1", "[one]\nuser = made.up\n[two]\npassword = ab1", "{user: made.up, password: ab1}, {user: made.up}",
]


def clear_spans(text):
    text, found = text or "", []
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found += [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


def test_clear_and_linked_finds(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, row string"))
    found = found.select("doc_id", secrets.span_list("clear").alias("clear"), F.col("secrets.kind").alias("kinds")).collect()
    assert sorted((r.doc_id, r.clear) for r in found) == sorted((i, clear_spans(t)) for i, t, _ in rows)
    kinds = {r.doc_id: r.kinds for r in found}
    assert kinds[8] == ["account", "assign"]  # each completes the other
    assert kinds[9] == kinds[10] == kinds[16] == []  # in different scopes; alone
    assert kinds[11] == ["endpoint", "assign"]
    assert kinds[15] == kinds[17] == ["account", "assign"]  # far apart in one scope; only the complete one


def test_plan_has_no_python(spark):
    found = secrets.find_secrets(spark.createDataFrame([], "doc_id bigint, text string"))
    assert found.collect() == []
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
