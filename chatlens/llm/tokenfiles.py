"""Files of token ids: a corpus encoded once, in the order of its documents, for training to read.

The files are Parquet, so that Spark writes and commits them on any store.  A row
is a block of whole documents: their ids, compressed by :mod:`chatlens.llm.grammar`,
with the numbers and places of the documents.  Blocks are numbered in the order of
the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.grammar import compress, read_block
from chatlens.llm.packing import open_tokenizer
from chatlens.session import briefly_stored

BLOCK = 1 << 21  # ids after which a block ends with the document
FEW_BLOCKS = 1_000_000  # up to so many, 16 bytes for each are sent to all tasks
_BLOCKS = pa.schema([("block", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary())])


def encode_documents(documents: DataFrame, tokenizer: str, end: int, kind: str = "<u4") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every document with ``end`` after them, as numbers of a numpy ``kind``."""

    def run(batches):
        words = open_tokenizer(tokenizer)
        for batch in batches:
            ids = [np.append(own, end).astype(kind).tobytes() for own in words.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end: int, block: int = BLOCK) -> None:
    """Encode ``documents(doc_id, text)`` and write their ids to ``path``, a new folder, by ascending ``doc_id``.

    Each document ends with the id ``end``, so that a null or empty text has one
    id.  Documents without ``doc_id`` come first; those that share one stand in the
    order of a hash of their ids.  ``tokenizer`` is a file that all executors have.
    """
    base = open_tokenizer(tokenizer).tokenizer.get_vocab_size()
    kind = "<u2" if base <= 1 << 16 else "<u4"

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        documents, parts, size = [], [], 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                documents.append(doc)
                parts.append(np.frombuffer(ids.as_buffer(), kind))
                size += len(parts[-1])
                if size >= block:
                    yield _block(number, documents, parts, base)
                    number, documents, parts, size = number + 1, [], [], 0
        if documents:
            yield _block(number, documents, parts, base)

    order = ["doc_id", F.xxhash64("ids")]
    schema = "block bigint, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, data binary"
    with briefly_stored(encode_documents(documents, tokenizer, end, kind), "token_ids") as encoded:
        blocks = encoded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema)
        blocks.write.option("compression", "zstd").parquet(path)


def _block(number: int, documents: list[int | None], parts: list[np.ndarray], base: int) -> pa.RecordBatch:
    ends = np.cumsum([len(ids) for ids in parts])
    data = compress(np.concatenate(parts), ends, base).to_bytes()
    return pa.RecordBatch.from_pylist([{"block": number, "n_tokens": int(ends[-1]), "doc_ids": documents, "ends": ends, "data": data}], _BLOCKS)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in ``path``; ``start`` is the number of ids in all documents before it."""

    def run(batches):
        for batch in batches:
            for number, docs, ends, data in zip(*(batch.column(c) for c in ("block", "doc_ids", "ends", "data"))):
                own = read_block(data.as_buffer())
                ids = own.expand(own.symbols).astype("<u4")
                ends = ends.values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                offsets = pa.py_buffer(np.append(starts, ends[-1:]).astype(np.int64) * 4)
                binary = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(ids)])
                numbers = pa.array(np.full(len(ends), number.as_py()))
                yield pa.RecordBatch.from_arrays([numbers, docs.values, pa.array(starts), binary.cast(pa.binary())], names=["block", "doc_id", "place", "ids"])

    blocks = spark.read.parquet(path)
    # One row for each block of millions of ids.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = blocks.select("block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    if blocks.count() <= FEW_BLOCKS:
        firsts = F.broadcast(firsts)
    documents = blocks.mapInArrow(run, "block bigint, doc_id bigint, place bigint, ids binary")
    return documents.join(firsts, "block").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "ids")
