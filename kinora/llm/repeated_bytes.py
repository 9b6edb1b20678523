"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes that also starts anywhere else is repeated, and each byte
under a repeated window goes. A suffix array over the whole corpus would show equal windows
side by side; here only the text that can hold repeats is sorted, in many small arrays:

1. A window's *anchor* is its smallest hash of ``anchor`` bytes. Equal windows have equal
   anchors, so consecutive windows with one anchor form a piece, and pieces are compared
   only within their anchor. Most anchors occur once: they are counted first, and their
   pieces never leave the texts.
2. Identical pieces count once. Where an anchor has several different pieces, a task sorts
   the suffixes of all of them (:mod:`kinora.llm.suffix_groups`); suffixes that agree in
   ``length`` bytes are neighbours and are compared byte by byte.
3. Texts are sorted in step, so one with very many pieces would hold up all others. A task
   brings the windows of such an anchor together by their hashes instead, and compares the
   same neighbours.
4. An anchor with more pieces than a task should hold, such as a phrase in a third of all
   documents, is cut again with longer anchors, at last with the whole window as its anchor.
   A piece is then one window, or a run of one byte, all of whose windows are equal. Spark
   counts such pieces by their first window, with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.hash_filter import contains, frequent_hashes
from kinora.llm.pieces import cut_pieces
from kinora.llm.suffix_groups import sort_suffixes
from kinora.llm.tables import documents, keyed_texts, stored
from kinora.llm.textblocks import RollingHash, covered, mix, text_blocks

LENGTH = 200
#: Bytes of an anchor, and of those by which pieces with too frequent anchors are cut again.
ANCHORS = (64, 140, LENGTH)
#: Different pieces of one anchor that are sorted together.
MOST_SORTED = 48
#: Different pieces of one anchor that a task holds.
MOST_PIECES = 20_000
#: Symbols that a task sorts at once.
SORT_SYMBOLS = 1 << 19

DOC = "doc struct<doc_id:bigint,text_hash:bigint>"
#: Texts that are cut before they leave a task.
ROWS = 500
PIECES = f"anchor long, high long, low long, {DOC}, start int, windows int, loops boolean, piece binary"


def count_anchors(length: int, anchor: int):
    """For ``mapInArrow``: how often each anchor occurs in a block of ``(doc, text, start)`` rows."""
    hashes = RollingHash(anchor)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = cut_pieces(hashes.windows(hashes.prefix(block.data), anchor), block.offsets, anchor, length)
                # Anchors are minima and thus small numbers; the filter wants evenly spread ones.
                anchors, counts = np.unique(
                    mix(np.concatenate([found.anchor, found.anchor[found.loops]])), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), pa.array(counts)], names=["hash", "n"])

    return run


def find_pieces(length: int, anchor: int, with_text: bool, repeated):
    """For ``mapInArrow``: the pieces of each ``(doc, text, start)`` row, by their hashes and places.

    ``start`` is where the text begins in its document, and ``repeated`` a filter of the anchors
    that occur twice; most others are left out.
    """
    hashes = RollingHash(anchor)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = cut_pieces(hashes.windows(hashes.prefix(block.data), anchor), block.offsets, anchor, length)
                found = found.take(np.flatnonzero(contains(repeated.value, mix(found.anchor))))
                text = block.data.tobytes()
                texts = [text[a:b] for a, b in zip(found.first.tolist(), (found.last + length - 1).tolist())]
                # All windows of a piece are equal if they are their own anchors, however many it has.
                named = [t[:length] for t in texts] if anchor == length else texts
                keys = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, named)), dtype=np.int64).reshape(-1, 2)
                row = block.first_row + found.doc
                start = found.first - block.offsets[found.doc] + batch.column(2).to_numpy()[row]
                yield pa.RecordBatch.from_arrays([
                    pa.array(found.anchor.view(np.int64)), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                    batch.column(0).take(pa.array(row)), pa.array(start.astype(np.int32)),
                    pa.array((found.last - found.first).astype(np.int32)), pa.array(found.loops),
                    pa.array(texts, pa.binary()) if with_text else pa.nulls(len(texts), pa.binary()),
                ], names=["anchor", "high", "low", "doc", "start", "windows", "loops", "piece"])

    return run


def _repeated_windows(texts: list[bytes], groups: np.ndarray, length: int, by_hash: bool) -> np.ndarray:
    """Which bytes of the joined texts start a window that starts elsewhere in the same group."""
    sizes = np.array([len(t) for t in texts]) + 1
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8)
    starts = covered(ends - sizes, ends - length, len(data))
    if by_hash:
        order = np.flatnonzero(starts)
        order = order[np.argsort(_WINDOWS.windows(_WINDOWS.prefix(data), length)[order], kind="stable")]
    else:
        # 0 ends a group, 1 ends a piece, and bytes follow from 2.
        symbols = data.astype(np.int64) + 2
        symbols[ends - 1] = 1
        group_ends = ends[np.append(groups[1:] != groups[:-1], True)]
        symbols[group_ends - 1] = 0
        order = sort_suffixes(symbols, np.concatenate([[0], group_ends]))
        order = order[starts[order]]
    above, below = order[:-1], order[1:]
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    equal = np.zeros(len(above), dtype=bool)
    for at in range(0, len(above), 1 << 16):
        part = slice(at, at + (1 << 16))
        equal[part] = (windows[above[part]] == windows[below[part]]).all(axis=1)
    repeated = np.zeros(len(data), dtype=bool)
    repeated[above[equal]] = True
    repeated[below[equal]] = True
    return repeated


_WINDOWS = RollingHash(8)


def compare_pieces(length: int, by_hash: bool):
    """For ``mapInArrow`` over rows sorted by anchor: the repeated windows of each piece, as ranges."""

    def ranges(batch: pa.Table) -> pa.RecordBatch:
        texts = batch.column("piece").to_pylist()
        anchors = batch.column("anchor").to_numpy()
        repeated = _repeated_windows(texts, anchors, length, by_hash)
        edges = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        row = np.searchsorted(begins, first, side="right") - 1
        start = batch.column("start").to_numpy()[row] - begins[row]
        return pa.RecordBatch.from_arrays([
            batch.column("doc").combine_chunks().take(pa.array(row)),
            pa.array((start + first).astype(np.int32)), pa.array((start + last).astype(np.int32)),
        ], names=["doc", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = None, 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            size += batch.column(batch.schema.get_field_index("piece")).nbytes
            if size < SORT_SYMBOLS:
                continue
            anchors = held.column("anchor").to_numpy()
            whole = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if anchors[0] != anchors[-1] else 0
            if whole:
                yield ranges(held.slice(0, whole).combine_chunks())
                held = held.slice(whole)
                size = held.column("piece").nbytes
        if held is not None and len(held):
            yield ranges(held.combine_chunks())

    return run


def repeated_ranges(docs: DataFrame, length: int = LENGTH, anchors: tuple[int, ...] = ANCHORS,
                    most_sorted: int = MOST_SORTED, most_pieces: int = MOST_PIECES) -> DataFrame:
    """``(doc, first, last)``: ranges of window starts whose ``length`` bytes also start elsewhere."""
    key = ["anchor", "high", "low"]
    texts, found = docs.select("doc", "text", F.lit(0).alias("start")), []
    for anchor in anchors:
        again = bool(found)
        twice = docs.sparkSession.sparkContext.broadcast(frequent_hashes(
            texts.mapInArrow(count_anchors(length, anchor), "hash long, n long"), 2))
        pieces = stored(texts.mapInArrow(find_pieces(length, anchor, again, twice), PIECES), "pieces")
        kinds = pieces.groupBy(*key).agg(
            F.count("*").alias("copies"), F.max("loops").alias("loops"),
            F.min(F.struct("doc", "start", "windows")).alias("at"), F.first("piece").alias("piece"))
        repeated = kinds.where("copies > 1 or loops" if anchor == length else "copies > 1")
        found.append(pieces.join(repeated.select(*key), key).select(
            "doc", F.col("start").alias("first"), (F.col("start") + F.col("windows")).alias("last")))
        if anchor == length:
            break
        mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("loops").alias("any_loops"))
        mixed = mixed.where("kinds > 1 or any_loops").select("anchor", "kinds")
        unsure = kinds.join(mixed, "anchor").select("anchor", "kinds", "at.*", "piece")
        if not again:
            whole = docs.select("doc", F.col("text").cast("binary").alias("text"))
            unsure = unsure.join(whole, "doc").select(
                "anchor", "kinds", "doc", "start",
                F.expr(f"substring(text, start + 1, windows + {length - 1})").alias("piece"))
        unsure = stored(unsure.select("anchor", "kinds", "doc", "start", "piece"), "unsure-pieces")
        few = F.col("kinds") <= most_sorted
        for some, by_hash in ((few, False), (~few & (F.col("kinds") <= most_pieces), True)):
            found.append(
                unsure.where(some).repartition("anchor").sortWithinPartitions("kinds", "anchor")
                .mapInArrow(compare_pieces(length, by_hash), f"{DOC}, first int, last int"))
        texts = unsure.where(F.col("kinds") > most_pieces).select("doc", "piece", "start")
        if texts.isEmpty():
            break
    return reduce(DataFrame.unionByName, found)


def cut_out(length: int):
    """For ``mapInArrow``: what is left of each ``(doc_id, text, ranges)`` row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            out = []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                text = text.as_buffer() if text.is_valid else b""
                size, kept, at, removed, spans = len(text), [], 0, 0, 0
                view = memoryview(text)
                if ranges.is_valid:
                    pairs = ranges.values
                    begin, end = pairs.field(0).to_numpy(), pairs.field(1).to_numpy() + length - 1
                    edges = np.diff(np.concatenate([[False], covered(begin, end, size), [False]]).astype(np.int8))
                    for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
                        kept.append(view[at:a])
                        at, removed, spans = b, removed + b - a, spans + 1
                kept.append(view[at:])
                out.append((size, removed, spans, b"".join(kept)))
            sizes, removed, spans, kept = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(spans, pa.int64()), pa.array(kept, pa.binary()),
            ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, anchors: tuple[int, ...] = ANCHORS,
                          most_sorted: int = MOST_SORTED, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Each document without the bytes under any window of ``length`` bytes that occurs twice.

    Takes ``doc_id`` and ``text`` (UTF-8; null counts as empty) and returns ``doc_id, n_bytes,
    n_removed, n_spans, kept``, one row per input row; ``kept`` is binary because a cut may
    split a character. All occurrences of a repeat go, the first included. Windows never cross
    documents; texts shorter than ``length`` stay whole. Rows that share an id, or have none,
    count as documents of their own.
    """
    docs = keyed_texts(docs)
    # Stored, so that the shuffle files of the search are gone before the texts need room.
    ranges = stored(repeated_ranges(docs, length, anchors, most_sorted, most_pieces), "repeated-ranges")
    by_doc = ranges.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    marked = docs.join(by_doc, "doc", "left").select(
        "doc.doc_id", F.col("text").cast("binary").alias("text"), "ranges")
    return marked.mapInArrow(cut_out(length),
                             "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere, and a digest of what is left."""
    return remove_repeated_bytes(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
