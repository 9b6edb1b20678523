"""Exact duplicates through an extendible-hash index.

Texts get a 64-bit key. The index's directory starts with one bucket for all keys; a bucket with
too many keys is split by the next bit, and the directory doubles when that bit is new to it. Each
task then owns whole buckets, that is ranges of keys: it chains the different texts that share a
key and tells them apart by their bytes. The index is kept in the shared work folder.

Copies within a batch are found before anything is moved, so a text that a third of all documents
share reaches its owner once for each batch and not once for each document. Only texts whose key
occurs more than once are moved at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.tables import documents, id_and_text, stored

#: Keys of one bucket, at most.
BUCKET_KEYS = 50_000
#: Bits by which the directory grows for each count of the keys.
BITS_PER_COUNT = 10
#: Stands for a missing id while ids are compared: such rows come last.
NO_ID = 2**63 - 1


def normalized(text: bytes) -> bytes:
    """``text`` with each run of space and 0x09-0x0D as one space."""
    words = text.split()
    out = b" ".join(words)
    if text[:1].isspace():
        out = b" " + out
    return out + b" " if words and text[-1:].isspace() else out


def _key(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) - 2**63


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (normalized(t.as_buffer().to_pybytes()) if t.is_valid else b"" for t in column)


def find_local_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over ``(doc_id, text)``: each row's key, digest, and first equal row of its batch."""
    for batch in batches:
        ids = batch.column(0).to_pylist()
        digests, keys, first = [], [], {}
        for doc_id, text in zip(ids, _texts(batch.column(1))):
            digests.append(hashlib.sha256(text).digest())
            keys.append(_key(text))
            first[digests[-1]] = min(doc_id, first.get(digests[-1], doc_id))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([first[d] for d in digests], pa.int64()), pa.array(keys, pa.int64()),
            pa.array(digests, pa.binary()),
        ], names=["doc_id", "entry_id", "key", "sha256"])


def directory(keys: DataFrame, most: int = BUCKET_KEYS) -> np.ndarray:
    """Smallest key of each bucket, in order, so that no bucket has over ``most`` different keys.

    ``keys`` has one row for each key. Every round counts the keys of the buckets that are still too
    full by their next bits; the result has a few numbers for each ``most`` keys.
    """
    bounds, full, depth = {-(2**63)}, None, 0
    while depth < 64:
        step = min(BITS_PER_COUNT, 64 - depth)
        prefix = F.shiftright("key", 64 - depth - step)
        rows = keys
        if full is not None:
            buckets = keys.sparkSession.createDataFrame([(b,) for b in full], "parent long")
            rows = keys.join(F.broadcast(buckets), F.shiftright("key", 64 - depth) == F.col("parent"), "left_semi")
        counts = {r[0]: r[1] for r in rows.groupBy(prefix.alias("prefix")).count().collect()}
        for bits in range(1, step + 1):
            # Split every bucket of the level above that is too full.
            sums: dict[int, int] = {}
            for value, count in counts.items():
                # Prefixes are signed as keys are; buckets are numbered from the lowest key on.
                parent = (value + (1 << (depth + step - 1))) >> (step - bits + 1)
                sums[parent] = sums.get(parent, 0) + count
            bounds.update(((2 * p + 1) << (64 - depth - bits)) - 2**63 for p, count in sums.items() if count > most)
        full = [value for value, count in counts.items() if count > most]
        depth += step
        if not full:
            break
    return np.array(sorted(bounds), dtype=np.int64)


def find_bucket(bounds: np.ndarray):
    """For ``mapInArrow`` over ``(key, entry_id, text)``: the bucket that owns each key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = np.searchsorted(bounds, batch.column(0).to_numpy(), side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), *batch.columns],
                                             names=["bucket", "key", "entry_id", "text"])

    return run


def chain_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over ``(key, entry_id, text)`` in that order: the first entry with the same bytes."""
    key, chain = None, {}
    for batch in batches:
        keys, entries, keep = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
        for own, entry, text in zip(keys, entries, _texts(batch.column(2))):
            if own != key:
                key, chain = own, {}
            # Rows that share an id but not their text come with each other's keys.
            keep.append(chain.setdefault(text, entry) if _key(text) == own else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(keep, pa.int64())], names=["key", "entry_id", "keep_id"])


def duplicate_groups(docs: DataFrame, most: int = BUCKET_KEYS) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when they are the same bytes after each run of space and 0x09-0x0D became one
    space; null counts as empty. ``keep_id`` is the smallest id among equal texts and ``kept`` marks
    its row. Rows without an id come last, so they stay only where no equal text has one. Rows that
    share both id and text are kept or dropped together.
    """
    docs = id_and_text(docs).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    rows = stored(docs.mapInArrow(find_local_copies, "doc_id long, entry_id long, key long, sha256 binary"), "copies")
    entries = rows.groupBy("key", "entry_id").agg(F.count("*").alias("n"))
    shared = entries.groupBy("key").agg(F.count("*").alias("entries")).where("entries > 1").select("key")
    shared = stored(shared, "shared-keys")
    bounds = directory(shared, most)
    moved = entries.join(shared, "key").select("key", "entry_id")
    texts = moved.join(docs, moved["entry_id"] == docs["doc_id"]).select("key", "entry_id", "text")
    index = stored(
        texts.mapInArrow(find_bucket(bounds), "bucket int, key long, entry_id long, text string")
        .repartition("bucket").sortWithinPartitions("key", "entry_id").select("key", "entry_id", "text")
        .mapInArrow(chain_buckets, "key long, entry_id long, keep_id long"), "hash-index")
    index = index.where("keep_id is not null").distinct()
    groups = entries.join(index, ["key", "entry_id"], "left").withColumn("keep_id", F.coalesce("keep_id", "entry_id"))
    sizes = groups.groupBy("key", "keep_id").agg(F.sum("n").alias("group_size"))
    groups = groups.select("key", "entry_id", "keep_id").join(sizes, ["key", "keep_id"])
    no_id = F.lit(NO_ID)
    return rows.join(groups, ["key", "entry_id"]).select(
        F.nullif("doc_id", no_id).alias("doc_id"), F.nullif("keep_id", no_id).alias("keep_id"), "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"), F.lower(F.hex("sha256")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which row of its group of equal texts stays."""
    return duplicate_groups(documents(spark, data_dir))
