"""Near-duplicates by SimHash fingerprints that differ in a few bits.

Cut into ``distance // 2 + 1`` segments, two fingerprints within ``distance`` bits have a
segment in which they differ by one bit at most. Each fingerprint is therefore filed under
every segment with every one of its bits left out in turn, and fingerprints that meet under
such a key are compared in full. That takes fewer and longer segments, and so smaller
buckets, than looking for a segment without any difference. A bucket too large for a task is
filed again by the bits outside its segment, in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.components import connected_components
from kinora.llm.tables import documents, id_and_text, null_safe, stored
from kinora.llm.textblocks import mix

SHINGLE = 4
DISTANCE = 4
SEED = 42
#: Fingerprints of one bucket that a task compares with each other.
MOST_IN_BUCKET = 20_000
#: Up to this size, buckets are compared pair by pair for a whole batch at once.
SMALL_BUCKET = 6


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of the text's word shingles; A-Z are read as a-z, and no words give zero."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([
        digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    ], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def add_fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                names=["doc_id", "fingerprint"])

    return run


def _segments(free: int, parts: int) -> list[list[int]]:
    bits = [b for b in range(64) if free >> b & 1]
    return [list(x) for x in np.array_split(bits, parts) if len(x)]


def file_by_variants(distance: int):
    """For ``mapInArrow``: each ``(bucket, used, fingerprint)`` row under its one-wildcard keys.

    ``used`` marks the bits that earlier keys have covered; only the others are cut into segments.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, used, prints = (batch.column(i).to_numpy().view(np.uint64) for i in range(3))
            for mask in np.unique(used).tolist():
                rows = used == mask
                for segment in _segments(~mask & (2**64 - 1), distance // 2 + 1):
                    whole = sum(1 << b for b in segment)
                    for bit in segment:
                        kept = prints[rows] & np.uint64(whole & ~(1 << bit))
                        key = mix(mix(kept + np.uint64(bit)) ^ bucket[rows])
                        yield pa.RecordBatch.from_arrays([
                            pa.array(key.view(np.int64)),
                            pa.array(np.full(len(key), mask | whole, dtype=np.uint64).view(np.int64)),
                            pa.array(prints[rows].view(np.int64)),
                        ], names=["bucket", "used", "fingerprint"])

    return run


def _spanning_links(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within ``distance`` in a bucket: fewer than it has members."""
    links, rest = [], prints
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                found = rest[near]
                links.append((np.full(len(found), one), found))
                waiting.extend(found)
                rest = rest[~near]
    return links


def link_buckets(distance: int, most: int):
    """For ``mapInArrow`` over rows sorted by bucket: links ``(a, b)``.

    Members of a bucket with over ``most`` fingerprints come back as they are, without ``b``.
    """

    def compare(bucket: np.ndarray, used: np.ndarray, prints: np.ndarray, crowded: np.ndarray) -> pa.RecordBatch:
        opens = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        sizes = np.diff(np.append(opens, len(bucket)))
        small = np.repeat(sizes <= SMALL_BUCKET, sizes) & ~crowded
        links = []
        for step in range(1, min(SMALL_BUCKET, len(bucket))):
            at = np.flatnonzero((bucket[step:] == bucket[:-step]) & small[step:])
            near = np.bitwise_count(prints[at] ^ prints[at + step]) <= distance
            links.append((prints[at[near]], prints[at[near] + step]))
        for i in np.flatnonzero((sizes > SMALL_BUCKET) & ~crowded[opens]).tolist():
            links.extend(_spanning_links(prints[opens[i]:opens[i] + sizes[i]], distance))
        a = np.concatenate([x for x, _ in links] + [prints[crowded]]).view(np.int64)
        b = np.concatenate([x for _, x in links] + [prints[:0]]).view(np.int64)
        whole, back = len(b), int(crowded.sum())
        return pa.RecordBatch.from_arrays([
            pa.array(a), pa.concat_arrays([pa.array(b), pa.nulls(back, pa.int64())]),
            *(pa.concat_arrays([pa.nulls(whole, pa.int64()), pa.array(x[crowded].view(np.int64))]) for x in (bucket, used)),
        ], names=["a", "b", "bucket", "used"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, overflowing = [np.zeros(0, dtype=np.uint64)] * 3, None
        for batch in batches:
            rows = [np.concatenate([x, batch.column(i).to_numpy().view(np.uint64)]) for i, x in enumerate(held)]
            if not len(rows[0]):
                continue
            # The last bucket may go on in the next batch; it is held back unless it is too large already.
            last = int(np.flatnonzero(np.append(True, rows[0][1:] != rows[0][:-1]))[-1])
            crowded = rows[0] == overflowing if overflowing is not None else np.zeros(len(rows[0]), dtype=bool)
            if len(rows[0]) - last > most or crowded[-1]:
                overflowing, crowded[last:], last = rows[0][-1], True, len(rows[0])
            if last:
                yield compare(*(x[:last] for x in rows), crowded[:last])
            held = [x[last:] for x in rows]
        if len(held[0]):
            yield compare(*held, np.zeros(len(held[0]), dtype=bool))

    return run


def near_links(prints: DataFrame, distance: int = DISTANCE, most: int = MOST_IN_BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect all different ``fingerprint`` values within ``distance`` bits."""
    waiting = prints.select(F.lit(0).cast("bigint").alias("bucket"), F.lit(0).cast("bigint").alias("used"), "fingerprint")
    links = None
    while True:
        found = stored(
            waiting.mapInArrow(file_by_variants(distance), "bucket long, used long, fingerprint long")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(link_buckets(distance, most), "a long, b long, bucket long, used long"), "near-links")
        more = found.where("b is not null").select("a", "b")
        links = more if links is None else links.union(more)
        waiting = found.where("b is null").select("bucket", "used", F.col("a").alias("fingerprint"))
        if waiting.isEmpty():
            return links


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
                    most: int = MOST_IN_BUCKET) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``distance`` bits or fewer, and
    ``component_id`` is the smallest ``doc_id`` that links lead to. Equal fingerprints are
    compared once. Null texts count as empty; empty texts have fingerprint zero and are linked
    like any other. Rows without an id join a component but never name it.
    """
    prints = stored(id_and_text(docs).mapInArrow(add_fingerprints(shingle), "doc_id long, fingerprint long"), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    near = connected_components(near_links(classes, distance, most))
    classes = classes.join(near, classes["fingerprint"] == near["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = classes.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` that name their component, with all their columns.

    Of rows with the same id and text one stays. Rows without an id stay where no similar text has one.
    """
    near = near_duplicates(docs, shingle, distance)
    kept = stored(near.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("named"),
    ).where("named").select("doc_id", "rows"), "kept-ids")
    # The ids grow with the corpus, so they are never broadcast. Only rows whose id repeats are moved by their text.
    once = kept.where("rows = 1").hint("merge")
    more = kept.where("rows > 1")
    return docs.join(once, null_safe(docs, once), "left_semi").unionByName(
        docs.join(more, null_safe(docs, more), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(documents(spark, data_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
