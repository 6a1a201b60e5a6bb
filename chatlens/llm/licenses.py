"""License scans: notice phrases, identifier tags and license expressions in texts.

One Aho-Corasick automaton finds all notice phrases and tags in a single pass
over a text's words.  The expression behind an identifier tag is evaluated by a
shunting-yard parser: ``and`` binds both terms, ``or`` leaves the choice of the
freer one, ``with`` adds an exception that eases its license.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from chatlens.llm.contamination import normal_words

#: Phrases whose places are counted, with the label each stands for.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further phrases that give a label only.
PHRASES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: How much a license restricts reuse for training, from 0 (free) to 1 (not allowed).
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "mit": 0.1, "bsd-2-clause": 0.1, "bsd-3-clause": 0.1, "apache-2": 0.1,
    "cc-by": 0.2, "mpl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl-2": 0.6, "gpl-3": 0.6, "agpl": 0.7,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "all-rights-reserved": 1.0,
}
UNKNOWN = 0.8
EASED = 0.5  # what an exception leaves of its license's restriction

_TAG_LINE = re.compile(r"SPDX[^A-Za-z0-9]{1,3}License[^A-Za-z0-9]{1,3}Identifier\s*:?[ \t]*([^\r\n]*)", re.IGNORECASE)
_TERM = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


def license_label(identifier: str) -> str:
    """The label of an identifier such as ``Apache-2.0`` or ``GPL-3.0-only``."""
    name = re.sub(r"(\.0)?(-only|-or-later|\+)?$", "", identifier.lower())
    name = re.sub(r"^(mpl|lgpl|agpl|cc-by(?:-[a-z]+)*|cc0)-[0-9.]+$", r"\1", name)
    return name if name in RESTRICTION else identifier.lower()


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licenses an expression names and how restrictive it is; None if it is not one.

    The expression ends before the first word that cannot continue it, so that
    text behind it on the same line does no harm.
    """
    values: list[tuple[set[str], float]] = []
    pending: list[str] = []
    operand = True  # whether a license is due next

    def apply() -> None:
        kind, right, left = pending.pop(), values.pop(), values.pop()
        if kind == "with":
            values.append((left[0], left[1] * EASED))
        else:
            values.append((left[0] | right[0], (max if kind == "and" else min)(left[1], right[1])))

    for term in _TERM.findall(expression):
        word = term.lower()
        if operand and word == "(":
            pending.append(word)
        elif operand and word not in _BINDS and word != ")":
            label = license_label(term)
            values.append(({label}, RESTRICTION.get(label, UNKNOWN)))
            operand = False
        elif not operand and word in _BINDS:
            while pending and pending[-1] != "(" and _BINDS[pending[-1]] >= _BINDS[word]:
                apply()
            pending.append(word)
            operand = True
        elif not operand and word == ")" and "(" in pending:
            while pending[-1] != "(":
                apply()
            pending.pop()
        else:
            break
    if operand or "(" in pending:
        return None
    while pending:
        apply()
    return values[0]


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in (NOTICES | PHRASES | {TAG: ""}).items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton) -> dict:
    """Count notices and collect the licenses of one text."""
    words = normal_words(text.encode())
    line = " " + b" ".join(words).decode("latin-1") + " "
    places, labels, restriction, tagged, seen, at = [], set(), [], False, 0, 0
    for end, (phrase, label) in automaton.iter(line):
        if phrase in NOTICES:
            start = end - len(phrase)  # of the first word; count words only from the last place on
            if start < at:
                seen, at = 0, 0
            seen += line.count(" ", at, start) - (at == 0)
            at = start
            places.append((seen, label))
        if label:
            labels.add(label)
            restriction.append(RESTRICTION[label])
        tagged |= phrase == TAG
    for match in _TAG_LINE.finditer(text) if tagged else ():
        if found := evaluate(match[1]):
            labels |= found[0]
            restriction.append(found[1])
    starts = [p for p, _ in places]
    return {
        "n_words": len(words),
        "n_notices": len(places),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "notice_labels": sorted({label for _, label in places}),
        "labels": sorted(labels),
        "restriction": max(restriction, default=0.0),
    }


RESULT = pa.schema([
    ("n_words", pa.int64()), ("n_notices", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("notice_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("restriction", pa.float64()),
])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License notices and labels of each row of ``documents(doc_id, text)``.

    ``first_word`` and ``last_word`` are the least and greatest word at which a
    notice starts, null without one.  A null text is an empty one.  A text that
    names several licenses is as restricted as the strictest.  Repeated rows
    each get a result, and other columns are ignored.
    """

    def run(batches):
        automaton = build_automaton()
        for batch in batches:
            found = [scan_text(text or "", automaton) for text in batch.column("text").to_pylist()]
            result = pa.RecordBatch.from_pylist(found, schema=RESULT)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *result.columns], names=["doc_id", *RESULT.names])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run,
        f"doc_id {kind}, n_words bigint, n_notices bigint, first_word bigint, last_word bigint, "
        "notice_labels array<string>, labels array<string>, restriction double",
    )
