"""Secret scan that links the parts of a credential.

A password or key is seldom alone: an account name or access id and the address it
opens stand in the same block of a configuration.  Clear finds (assigned passwords and keys, access ids, long
hexadecimal strings) are always reported.  Weak ones (account names, addresses,
very short passwords) are reported only in one scope with a part that completes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Patterns by kind, in the order in which equal starts are listed.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "account": r"""(?i:username|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""",
    "endpoint": r"(?i:https?|ftp|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9._~:/@-]{4,}",
}
#: What each kind contributes to a credential.
PARTS = {"assign": "secret", "hex": "secret", "access": "identity", "account": "identity", "endpoint": "place"}
STRONG = ("access", "hex")
LEAST_VALUE = 6  # characters of an assigned value that is a find by itself
#: Where one scope ends and the next begins: blank lines, braces, and headings in square brackets.
BORDER = r"\n[\x20\t\r]*\n|[{}]|\n\[[^\]\n]+\]"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """The matches of a pattern: their number in order, the text skipped before each, and the match."""
    # A text is what lies between the matches, and the matches.
    both = F.arrays_zip(F.split(text, pattern, -1).alias("skipped"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    rows = F.transform(both, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("number"), F.length(x["skipped"]).alias("skipped"), x["found"].alias("found")))
    return F.filter(rows, lambda x: x["found"].isNotNull())


def find_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, secrets`` for every row of ``documents(doc_id, text)``.

    ``secrets`` lists finds as ``start, rank, kind, end, linked`` by their start in
    characters; ``linked`` tells whether a part of another sort is in the same scope,
    however far away.  A text without a ``BORDER`` is one scope.  A null text is an empty one, without finds.  Repeated rows each get a result,
    and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    finds = F.flatten(F.array(*(_matches(text, kind, pattern) for kind, pattern in PATTERNS.items())))
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), text.alias("text"), finds.alias("finds"))
    # Scopes matter only where there is more than one part.
    borders = F.when(F.size("finds") > 1, _matches(F.col("text"), "border", BORDER)).otherwise(F.slice("finds", 1, 0))
    rows = rows.select("doc_id", "row", F.explode_outer(F.concat("finds", borders)).alias("m")).select("doc_id", "row", "m.*").repartition("row")

    before = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("skipped") + F.length("found")).over(before)
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    part = F.element_at(F.create_map(*(F.lit(x) for pair in PARTS.items() for x in pair)), F.col("kind"))
    value = F.length(F.regexp_extract("found", PATTERNS["assign"], 1))
    clear = F.col("kind").isin(*STRONG) | ((F.col("kind") == "assign") & (value >= LEAST_VALUE))
    spans = rows.select("doc_id", "row", "kind", rank.alias("rank"), part.alias("part"), clear.alias("clear"), (end - F.length("found")).alias("start"), end.alias("end"))

    # A scope is the interval from one border to the next; its parts meet there, without pairs.
    so_far = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spans = spans.withColumn("scope", F.count_if(F.col("kind") == "border").over(so_far))
    sorts = F.collect_set("part").over(Window.partitionBy("row", "scope"))
    spans = spans.withColumn("linked", F.col("part").isNotNull() & (F.size(sorts) > 1))
    kept = F.when(F.col("clear") | F.col("linked"), F.struct("start", "rank", "kind", "end", "linked"))
    return spans.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(kept)).alias("secrets"), F.sort_array(F.collect_list(F.when(F.col("clear"), F.struct("start", "rank", "kind", "end")))).alias("clear")).drop("row")


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
