"""Removal of word sequences that occurred earlier in a corpus.

A window is ``length`` consecutive words. The first pass counts in count-min sketches how
often each window's anchor occurs (:mod:`kinora.llm.pieces`); an anchor occurs at least as
often as any window that it stands for, and a sketch only overestimates, so no repeated
window is missed. The second pass takes just the windows estimated to be repeated, groups
them exactly and keeps the earliest of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.pieces import cut_pieces
from kinora.llm.tables import documents, keyed_texts, stored
from kinora.llm.textblocks import RollingHash, covered, mix, text_blocks, word_spans

LENGTH = 20
#: Words of the grams among which a window's anchor is chosen.
ANCHOR = 8
#: Counters of one part of a sketch; parts are merged by different tasks.
PART = 1 << 20
#: Independent rows of a sketch; the estimate is the least of their counters.
ROWS = 2
#: Parts in a row at most: 32 MB of bits. Beyond that the estimates get coarser, and more
#: windows go to the exact grouping, but none is lost.
MOST_PARTS = 256

DOC = "doc struct<doc_id:bigint,text_hash:bigint>"
PIECES = f"anchor long, high long, low long, {DOC}, start int, loops boolean, windows binary"


def _word_pieces(length: int, anchor: int):
    words_hash, grams_hash = RollingHash(1), RollingHash(2)

    def cut(block):
        """The block's words as hashes, their hashed grams, and its pieces."""
        begin, end, bounds = word_spans(block)
        words = words_hash.slices(words_hash.prefix(block.data), begin, end)
        sums = grams_hash.prefix(words)
        return words, sums, bounds, cut_pieces(grams_hash.windows(sums, anchor), bounds, anchor, length)

    return cut, grams_hash


def _counters(anchors: np.ndarray, row: int, parts: int) -> np.ndarray:
    return (mix(anchors + np.uint64(row + 1)) % np.uint64(parts * PART)).astype(np.int64)


def sketch_partition(length: int, anchor: int, parts: int):
    """For ``mapInArrow``: one batch's sketch, as the counters it raises in each part."""
    cut, _ = _word_pieces(length, anchor)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pieces for block in text_blocks(batch.column(0)) if len((pieces := cut(block)[3]).anchor)]
            if not found:
                continue
            anchors = np.concatenate([np.concatenate([p.anchor, p.anchor[p.loops]]) for p in found])
            for row in range(ROWS):
                raised = np.sort(_counters(anchors, row, parts))
                part, at = np.unique(raised // PART, return_index=True)
                lists = np.split((raised % PART).astype(np.int32), at[1:])
                yield pa.RecordBatch.from_arrays([
                    pa.array((part + row * parts).astype(np.int32)),
                    pa.array([x.tobytes() for x in lists], pa.binary()),
                ], names=["part", "raised"])

    return run


def merge_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the sketches of one part; of the sums, only whether they exceed one is kept."""
    counts = np.zeros(PART, dtype=np.int64)
    for raised in rows["raised"]:
        counts += np.bincount(np.frombuffer(raised, dtype=np.int32), minlength=PART)
    return pd.DataFrame({"part": rows["part"][:1], "repeated": [np.packbits(counts > 1).tobytes()]})


def repeated_anchors(docs: DataFrame, length: int, anchor: int) -> tuple[np.ndarray, int]:
    """The merged sketch: a bit for each counter above one. Its size is bounded by ``MOST_PARTS``."""
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    # About one anchor in 40 bytes, and eight counters for each.
    parts = min(MOST_PARTS, size // 5 // PART + 1)
    merged = (
        docs.select("text").mapInArrow(sketch_partition(length, anchor, parts), "part int, raised binary")
        .groupBy("part").applyInPandas(merge_part, "part int, repeated binary")
    )
    bits = np.zeros((ROWS * parts, PART // 8), dtype=np.uint8)
    for part, repeated in merged.toLocalIterator():
        bits[part] = np.frombuffer(repeated, dtype=np.uint8)
    return bits.reshape(ROWS, -1), parts


def find_repeated(length: int, anchor: int, sketch, parts: int):
    """For ``mapInArrow``: pieces of ``(doc, text)`` rows whose anchor the sketch calls repeated."""
    cut, grams_hash = _word_pieces(length, anchor)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words, sums, bounds, found = cut(block)
                often = np.ones(len(found.anchor), dtype=bool)
                for row in range(ROWS):
                    counter = _counters(found.anchor, row, parts)
                    often &= (bits[row, counter >> 3] >> (7 - (counter & 7)).astype(np.uint8)) & 1 == 1
                keep = np.flatnonzero(often)
                if not len(keep):
                    continue
                first, last, doc = found.first[keep], found.last[keep], found.doc[keep]
                windows = grams_hash.windows(sums, length)
                digests = b"".join([
                    xxhash.xxh3_128_digest(words[a:b]) for a, b in zip(first.tolist(), (last + length - 1).tolist())
                ])
                keys = np.frombuffer(digests, dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.anchor[keep].view(np.int64)), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                    batch.column(0).take(pa.array(block.first_row + doc)),
                    pa.array((first - bounds[doc]).astype(np.int32)), pa.array(found.loops[keep]),
                    pa.array([windows[a:b].tobytes() for a, b in zip(first.tolist(), last.tolist())], pa.binary()),
                ], names=["anchor", "high", "low", "doc", "start", "loops", "windows"])

    return run


def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: one row for each window of ``(anchor, doc, start, windows)`` pieces."""
    for batch in batches:
        hashes = [np.frombuffer(x, dtype=np.int64) for x in batch.column(3).to_pylist()]
        if not hashes:
            continue
        counts = np.array([len(x) for x in hashes])
        row = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(row)), pa.array(np.concatenate(hashes)), batch.column(1).take(pa.array(row)),
            pa.array((batch.column(2).to_numpy()[row] + offset).astype(np.int32)),
        ], names=["anchor", "window", "doc", "first"])


def earlier_ranges(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``(doc, first, last)``: ranges of window starts whose words also start earlier."""
    sketch, parts = repeated_anchors(docs, length, anchor)
    shared = docs.sparkSession.sparkContext.broadcast(sketch)
    # Read from the texts for either use: storing the pieces would take more room than the texts do.
    pieces = docs.mapInArrow(find_repeated(length, anchor, shared, parts), PIECES)
    kinds = stored(pieces.groupBy("anchor", "high", "low").agg(
        F.count("*").alias("copies"), F.max("loops").alias("loops"), F.min(F.struct("doc", "start")).alias("at"),
        F.first("windows").alias("windows")), "word-piece-kinds")
    # All windows of a copy started earlier, in the first piece of its kind.
    copied = (
        pieces.select("high", "low", "doc", "start", (F.octet_length("windows") / 8).cast("int").alias("count"))
        .join(kinds.where("copies > 1").select("high", "low", "at"), ["high", "low"])
        .where(~F.struct("doc", "start").eqNullSafe(F.col("at")))
        .select("doc", F.col("start").alias("first"), (F.col("start") + F.col("count")).alias("last"))
    )
    # Different pieces with one anchor may share windows, and so may a piece with itself.
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("loops").alias("loops"))
    windows = (
        kinds.join(mixed.where("kinds > 1 or loops").select("anchor"), "anchor")
        .select("anchor", "at.doc", "at.start", "windows")
        .mapInArrow(list_windows, f"anchor long, window long, {DOC}, first int")
    )
    firsts = windows.groupBy("anchor", "window").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "first")).alias("at")).where("n > 1")
    later = (
        windows.join(firsts, ["anchor", "window"])
        .where(~F.struct("doc", "first").eqNullSafe(F.col("at")))
        .select("doc", "first", (F.col("first") + 1).alias("last"))
    )
    # Stored one by one, so that the shuffle files of one are gone before the next needs room.
    return stored(copied, "copied-ranges").unionByName(stored(later, "later-ranges"))


def cut_words(length: int):
    """For ``mapInArrow``: what is left of each ``(doc_id, text, ranges)`` row, joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                counts.append(len(words))
                if ranges.is_valid:
                    pairs = ranges.values
                    gone = covered(pairs.field(0).to_numpy(), pairs.field(1).to_numpy() + length - 1, len(words))
                    words = [words[i] for i in np.flatnonzero(~gone).tolist()]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()),
            ], names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeated_words(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Each document without the words under any window of ``length`` words that started earlier.

    Words are runs of characters other than space and 0x09-0x0D, compared unchanged. Earlier means
    in a document with a smaller ``doc_id`` (null first), or before in the same one. Returns
    ``doc_id, n_words, n_removed, kept``, one row per input row; null texts have no words, and
    documents under ``length`` words stay whole. Rows that share an id, or have none, are ordered by a
    hash of their texts; where these are equal too, all count as the same place and stay.
    """
    docs = keyed_texts(docs)
    ranges = earlier_ranges(docs, length, anchor)
    by_doc = ranges.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    marked = docs.join(by_doc, "doc", "left").select("doc.doc_id", "text", "ranges")
    return marked.mapInArrow(cut_words(length), "doc_id long, n_words long, n_removed long, kept string")


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat earlier ones, and a digest of what is left."""
    return remove_repeated_words(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
