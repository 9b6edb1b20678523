"""Token ids as fixed-width bits in blocks that can be read alone.

A file is a table with one row for each block of whole documents:

* ``shard, block``: the block's place; shards follow each other, and so do blocks in a shard
* ``first``: ids in the shard before this block
* ``width``: bits of an id
* ``doc_ids, lengths``: the block's documents and how many ids each has
* ``ids``: all their ids, ``width`` bits each, lowest bit first, padded to a byte

So one row is enough to unpack any document with a few numpy calls, and filters on ``shard`` and
``first`` reach the scan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.llm.encoding import encoder, id_bits, tokenizer_json
from kinora.llm.tables import documents, id_and_text
from kinora.session import work_path

#: Ids after which a block ends, once its last document is complete.
BLOCK_IDS = 1 << 16

BLOCKS = "shard int, block int, first long, width int, doc_ids array<long>, lengths array<int>, ids binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(bits[:, :width], bitorder="little").tobytes()


def unpack(data: bytes, width: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the ``first`` on, without unpacking those before."""
    start = first * width
    raw = np.frombuffer(data, dtype=np.uint8)[start // 8:-(-(start + count * width) // 8)]
    bits = np.unpackbits(raw, bitorder="little")[start % 8:][:count * width].reshape(count, width)
    wide = np.zeros((count, 32), dtype=np.uint8)
    wide[:, :width] = bits
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_blocks(definition: str, end_id: int, width: int):
    """For ``mapInArrow`` over ``(doc_id, text)`` rows in order: the blocks of one shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(definition).encode, np.array([end_id], dtype=np.uint32)
        shard = TaskContext.get().partitionId()
        block, first, size = 0, 0, 0
        doc_ids, lengths, parts = [], [], []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()),
                pa.array([width], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int32())), pa.array([pack(np.concatenate(parts), width)], pa.binary()),
            ], names=["shard", "block", "first", "width", "doc_ids", "lengths", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py())
                doc_ids.append(doc_id)
                lengths.append(len(ids) + 1)
                parts += [ids, end]
                size += lengths[-1]
                if size >= BLOCK_IDS:
                    yield row()
                    block, first, size = block + 1, first + size, 0
                    doc_ids, lengths, parts = [], [], []
        if doc_ids:
            yield row()

    return run


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every text and write the ids to ``path`` in ascending order of ``doc_id``.

    Each document ends with ``end_id``. Null and empty texts have just that. Rows without an id
    come first, and rows that share one follow each other.
    """
    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write_blocks(definition, end_id, id_bits(definition, end_id)), BLOCKS).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a file, with ``first`` counted over all shards."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each shard, that is for each task that wrote.
    shards = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(shards), "shard").withColumn("first", F.col("first") + F.col("before")).drop("before")


def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over blocks: where each document starts, its length and a checksum of its ids."""
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            ids = unpack(row["ids"], row["width"], 0, int(ends[-1])).tobytes()
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - lengths), pa.array(lengths),
                pa.array(sums, pa.int64()),
            ], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_document(blocks: DataFrame, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, one array for each row that had this id."""
    found = []
    for row in blocks.where(F.array_contains("doc_ids", doc_id)).orderBy("first").toLocalIterator():
        starts = np.cumsum([0, *row["lengths"]])
        found += [unpack(row["ids"], row["width"], int(starts[i]), row["lengths"][i])
                  for i, own in enumerate(row["doc_ids"]) if own == doc_id]
    return found


def token_file_summary(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``docs`` to a new token file in the shared work folder and describe what it holds."""
    path = work_path(docs.sparkSession, "token-file", fresh=True)
    write_tokens(docs, path, tokenizer_json(tokenizer), end_id)
    return read_blocks(docs.sparkSession, path).select("first", "width", "doc_ids", "lengths", "ids").mapInArrow(
        summarize_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document in a token file of the corpus."""
    return token_file_summary(documents(spark, data_dir))
