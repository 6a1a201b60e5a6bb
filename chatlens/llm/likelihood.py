"""Score texts with a language model of word pairs, counted over the whole corpus.

The model is too large for one machine, so documents never search it.  They are
dealt to parts; each part sends its distinct words and pairs to the shards that
count them, and a shard answers from its trie.  A frequent word costs a part one
entry however often it occurs.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.buffers import INK, LOWER, mix, slices, split_words, text_bytes, word_hashes
from chatlens.llm.trie import LEVELS, EliasFano, PairTrie
from chatlens.session import stored

PART_BYTES = 12_000_000  # of text in a part
PRIOR = 4.0  # occurrences of a context that weigh as much as the words' own frequencies
END = np.uint64(0x5851F42D4C957F2D)
_SPREAD = 0x9E3779B97F4A7C15
_GATHER = np.uint64(pow(_SPREAD, -1, 1 << 64))


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Every text's words and an end, hashed; and where each text starts."""
    data, offsets = text_bytes(texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0))
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in slices(offsets):
        part, bounds = LOWER[data[offsets[low] : offsets[high]]], offsets[low : high + 1] - offsets[low]
        words = split_words(part, bounds, INK)
        found.append(np.insert(word_hashes(part, words.starts, words.ends), words.first[1:], END))
        sizes.append(np.diff(words.first) + 1)
    return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it, spread so that a context's pairs go to many shards.

    A text's first word follows the end of another one.
    """
    before = np.concatenate([[END], tokens[:-1]])[: len(tokens)]
    return (((before >> np.uint64(32)) << np.uint64(32)) | (mix(tokens) >> np.uint64(32))) * np.uint64(_SPREAD)


def _distinct(values: np.ndarray, learned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own, back = np.unique(values, return_inverse=True)
    return own, np.bincount(back, learned, minlength=len(own)).astype(np.uint32)


def _ask(bits: int):
    def ask(table: pa.Table) -> pa.Table:
        tokens, first = _tokens(table.column("text"))
        learned = np.repeat(table.column("learned").to_numpy().astype(bool), np.diff(first))
        rows: dict[str, list] = {"part": [], "shard": [], "words": [], "word_counts": [], "pairs": [], "pair_counts": []}
        sent = []
        for values in (tokens, _pairs(tokens)):
            own, counts = _distinct(values, learned)
            edges = np.searchsorted(own >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64)) if bits else [0, len(own)]
            sent.append((own, counts, edges))
        for shard in range(1 << bits):
            if not any(edges[shard + 1] > edges[shard] for _, _, edges in sent):
                continue
            rows["part"].append(table.column("part")[0].as_py())
            rows["shard"].append(shard)
            for name, (own, counts, edges) in zip(("word", "pair"), sent):
                low, high = edges[shard], edges[shard + 1]
                rest = own[low:high] & np.uint64((1 << (64 - bits)) - 1)
                rows[f"{name}s"].append(EliasFano.encode(rest).tobytes())
                rows[f"{name}_counts"].append(counts[low:high].tobytes())
        return pa.table(rows, pa.schema([("part", pa.int64()), ("shard", pa.int64()), *((k, pa.binary()) for k in list(rows)[2:])]))

    return ask


def _answer(bits: int):
    """Count what all parts sent to a shard, and tell each part the counts of what it sent."""

    def merge(table: pa.Table, name: str, shard: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        top = np.uint64(shard << (64 - bits)) if bits else np.uint64(0)
        asked = [EliasFano.frombytes(x.as_py()).values() | top for x in table.column(f"{name}s")]
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table.column(f"{name}_counts")])
        own, back = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(back, counts, minlength=len(own)).astype(np.int64)
        return asked, own[total > 0], total[total > 0]

    def answer(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        asked, own, total = merge(table, "word", shard)
        words = []
        for values in asked:
            at = np.minimum(np.searchsorted(own, values), max(0, len(own) - 1))
            words.append((np.where(own[at] == values, total[at], 0) if len(own) else np.zeros(len(values), np.int64)).tobytes())
        known, seen = len(own), int(total.sum())
        asked, own, total = merge(table, "pair", shard)
        order = np.argsort(own * _GATHER)
        with tempfile.TemporaryDirectory() as folder:
            PairTrie.build((own * _GATHER)[order], total[order]).save(folder)
            del own, total, order
            trie = PairTrie.open(folder)
            codes = [trie.lookup(values * _GATHER).tobytes() for values in asked]
            del trie
        rows = len(words)
        return pa.table({
            "part": table.column("part"), "shard": table.column("shard"), "words": pa.array(words, pa.binary()), "codes": pa.array(codes, pa.binary()),
            "known": pa.array([known] + [0] * (rows - 1), pa.int64()), "seen": pa.array([seen] + [0] * (rows - 1), pa.int64()),
        })

    return answer


SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


def _score(seen: int, known: int):
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("shard")
        tokens, first = _tokens(table.column("text"))
        counts = np.frombuffer(b"".join(x.as_py() for x in answers.column("words")), np.int64)
        codes = np.frombuffer(b"".join(x.as_py() for x in answers.column("codes")), np.uint8)
        count = counts[np.unique(tokens, return_inverse=True)[1]]
        follows = LEVELS[codes[np.unique(_pairs(tokens), return_inverse=True)[1]]]
        ends = counts[np.searchsorted(np.unique(tokens), END)] if len(tokens) else 0
        context = np.concatenate([[ends], count[:-1]])[: len(count)]
        share = (count + 0.1) / (seen + 0.1 * (known + 1))
        likely = (follows + PRIOR * share) / (np.maximum(context, follows) + PRIOR)
        add = lambda x: np.add.reduceat(x, first[:-1]) if len(first) > 1 else np.zeros(0)
        return pa.table(
            [table.column("doc_id"), np.diff(first), add((count > 0).astype(np.int64)).astype(np.int64), add(np.log10(share)), add(np.log10(likely))],
            names=["doc_id", "n_tokens", "n_known", "base_score", "score"],
        )

    return score


def score_texts(documents: DataFrame, learned: Column, part_bytes: int = PART_BYTES) -> DataFrame:
    """Log10 probabilities of every row of ``documents(doc_id, text)``, learned from rows where ``learned`` is true.

    ``score`` is the pair model's, ``base_score`` that of the words alone;
    ``n_tokens`` counts the words and an end, ``n_known`` those that were learned,
    and ``train_tokens`` all that was learned.  A null text is an empty one, only
    an end.  Repeated rows each count and get a result.  Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    bits = (2 * parts - 1).bit_length()
    dealt = documents.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).repartition(parts, "part")
    asked = dealt.groupBy("part").applyInArrow(
        _ask(bits), "part bigint, shard bigint, words binary, word_counts binary, pairs binary, pair_counts binary"
    )
    answers = asked.groupBy("shard").applyInArrow(
        _answer(bits), "part bigint, shard bigint, words binary, codes binary, known bigint, seen bigint"
    )
    answers = stored(answers, "answers")
    known, seen = answers.agg(F.sum("known"), F.sum("seen")).first()
    scored = dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(_score(seen or 0, known or 0), SCORES)
    return scored.withColumn("train_tokens", F.lit(seen or 0).cast("bigint"))
