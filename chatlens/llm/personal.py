"""Personal data in texts: email addresses, network addresses, card and phone numbers.

Fixed patterns find the common ways of writing them.  A character tagger, trained on
labelled spans, adds those written in other ways.
"""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.buffers import slices, text_bytes
from chatlens.llm.tagger import Tagger, train_tagger

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: Texts without a match have no span of that kind; some with one have none either.
MAY_HOLD = {"email": "@[A-Za-z0-9-]+[.]", "ip": "[0-9][.][0-9]+[.][0-9]+[.][0-9]", "card": "([0-9][ -]?){13}", "phone": "[+][0-9][0-9 ().-]{8}"}


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by kind and start; no two of a kind overlap."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:  # from each @ back, as a search from the left would scan long words again and again
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", at + 1)
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            for m in _IP.finditer(text, run.start(), run.end()):
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                    found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def _plausible(kind: str, span: str) -> bool:
    digits = _NOT_DIGIT.sub("", span)
    return {
        "email": "@" in span[1:-1],
        "ip": len(re.findall("[0-9]+", span)) == 4 and all(int(x) <= 255 for x in re.findall("[0-9]{1,3}", span)),
        "card": 13 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": 7 <= len(digits) <= 15 and len(digits) < len(span),
    }[kind]


def find_spans(texts: list[str], model: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text, with whether the tagger alone found it."""
    result = []
    for text, tagged in zip(texts, model.spans(texts)):
        known = pattern_spans(text)
        taken = sorted((a, b) for _, a, b in known)
        spans, at = [(*s, False) for s in known], 0
        for kind, start, end in tagged:
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            free = all(b <= start or a >= end for a, b in taken[at : at + len(KINDS)])
            if free and _plausible(kind, text[start:end]):
                spans.append((kind, start, end, True))
        result.append(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))
    return result


def rewritten(kind: str, span: str) -> list[str]:
    """The span as people also write it, in forms that the patterns do not know."""
    if kind == "email":
        return [span.replace("@", " @ "), span.replace("@", "(@)")]
    if kind == "ip":
        return [span.replace(".", " . "), span.replace(".", "-")]
    digits = _NOT_DIGIT.sub("", span)
    if kind == "card":
        groups = [digits[i : i + 4] for i in range(0, len(digits), 4)]
        return [".".join(groups), " - ".join(groups)]
    code = re.match(r"\+[0-9]+[ -]", span)
    return [span[code.end() :]] if code else []


def train_on_patterns(texts: list[str]) -> Tagger:
    """A tagger for texts in which the patterns mark the spans.

    Every span is also shown :func:`rewritten`, between the words around it, so
    that the tagger learns to go by form and place.
    """
    shown, spans = [], []
    for text in texts:
        own = [s for s, _ in groupby(sorted(pattern_spans(text), key=lambda s: s[1:]))]
        own = [s for i, s in enumerate(own) if not i or s[1] >= own[i - 1][2]]
        shown.append(text)
        spans.append(own)
        for kind, start, end in own:
            left, right = text[max(0, start - 40) : start], text[end : end + 40]
            for other in rewritten(kind, text[start:end]):
                shown.append(left + other + right)
                spans.append([(kind, len(left), len(left) + len(other))])
    return train_tagger(shown, spans)


SPANS = "array<struct<kind:string,start:int,end:int,learned:boolean>>"


def spans_of_batch(texts: pa.Array, model: Tagger) -> pa.Array:
    """The spans of each text; few texts are unpacked at once."""
    data, offsets = text_bytes(texts)
    spans: list[list] = [[] for _ in range(len(texts))]
    for low, high in slices(offsets, 1 << 18):
        part = data[offsets[low] : offsets[high]]
        marked = np.flatnonzero(((part >= 48) & (part <= 57)) | (part == 64)) + offsets[low]
        rows = low + np.flatnonzero(np.diff(np.searchsorted(marked, offsets[low : high + 1])))  # without a digit or an @ there is none
        for row, found in zip(rows.tolist(), find_spans(texts.take(pa.array(rows)).to_pylist(), model)):
            spans[row] = [dict(zip(("kind", "start", "end", "learned"), s)) for s in found]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())]))
    return pa.array(spans, kind)


def find_personal_data(documents: DataFrame, model: Tagger, column: str = "personal") -> DataFrame:
    """Add the spans of personal data to every row of ``documents``.

    Positions count characters.  A null text has none.  A column of that name is replaced.
    """
    documents = documents.drop(column)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            spans = spans_of_batch(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], names=[*batch.schema.names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(run, f"{fields}, `{column}` {SPANS}")


def mask_personal_data(documents: DataFrame, column: str = "personal") -> DataFrame:
    """Put the kind in angle brackets in place of each span, and drop the spans.

    Of overlapping spans, the one that starts first is named and all are covered.
    """
    spans = F.array_sort(F.transform(column, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done, s):
        gap = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        new = F.struct(s["end"].alias("at"), F.concat(done["text"], gap, F.lit("<"), s["kind"], F.lit(">")).alias("text"))
        return F.when(s["start"] >= done["at"], new).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["text"].alias("text")))

    masked = F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return documents.withColumn("text", F.when(F.size(column) > 0, masked).otherwise(F.col("text"))).drop(column)
