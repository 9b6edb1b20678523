"""Finding benchmark items inside documents.

An item is found where a document has at least ``share`` of its word shingles. The documents are far
longer than the items, so their own MinHash signatures would hardly ever show an item; the items'
are looked up in the documents instead. Items are partitioned by size. Those of a partition are
sketched by their smallest shingle hashes, as many as make it impossible that a document has enough
of an item's shingles but none of its sketch. Documents with a sketched shingle are then compared
with all shingles of the item.

Items with too few words for a shingle, such as questions in scripts without spaces, are looked up
by runs of letters instead.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.tables import documents, id_and_text, null_safe, stored
from kinora.llm.textblocks import LOWER, NO_LETTERS, RollingHash, text_blocks, word_spans

SHINGLE = 5
#: Bytes of the letter shingles of items with fewer words: about as much text as five words are.
LETTERS = 24
SHARE = 0.8
#: Shingles of the items that are broadcast at once; more items take more passes.
MOST_SHINGLES = 2_000_000
#: Slots of the table that tells most shingles of a document apart from all sketched ones.
SLOTS = 1 << 20

MATCHES = "doc_id long, item_id long, shared int, shingles int"

_log = logging.getLogger(__name__)


def shingler(shingle: int):
    """Hashes of a block's word shingles, and the words' bounds by document.

    Words are runs of letters and digits; A-Z are read as a-z.
    """
    words_hash, shingle_hash = RollingHash(3), RollingHash(4)

    def run(block) -> tuple[np.ndarray, np.ndarray]:
        begin, end, bounds = word_spans(block, NO_LETTERS)
        words = words_hash.slices(words_hash.prefix(LOWER[block.data]), begin, end)
        return shingle_hash.windows(shingle_hash.prefix(words), shingle), bounds

    return run


def letter_shingler(letters: int):
    """Hashes of a block's runs of ``letters`` bytes, and the bounds of the documents' letters.

    Letters and digits count, whatever separates them; A-Z are read as a-z.
    """
    letters_hash = RollingHash(5)

    def run(block) -> tuple[np.ndarray, np.ndarray]:
        kept = ~NO_LETTERS[block.data]
        bounds = np.concatenate([[0], np.cumsum(kept)])[block.offsets]
        return letters_hash.windows(letters_hash.prefix(LOWER[block.data[kept]]), letters), bounds

    return run


def list_shingles(shingle: int, letters: int):
    """For ``mapInArrow`` over ``(item_id, text)``: the sorted hashes of each text's different shingles.

    Those of letters stand in for those of words where a text has none.
    """
    by_words, by_letters = shingler(shingle), letter_shingler(letters)

    def own(found: tuple[np.ndarray, np.ndarray], width: int) -> list[bytes]:
        hashes, bounds = found
        return [np.unique(hashes[a:max(a, b - width + 1)]).tobytes() for a, b in zip(bounds, bounds[1:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                words, runs = own(by_words(block), shingle), own(by_letters(block), letters)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first_row, len(block)), pa.array([not w for w in words]),
                    pa.array([w or x for w, x in zip(words, runs)], pa.binary()),
                ], names=["item_id", "by_letters", "hashes"])

    return run


@dataclass
class Sketches:
    """Items with all their hashes, and the sketched hashes in order with their items."""

    ids: list[int | None]
    hashes: list[np.ndarray]
    probes: np.ndarray
    owners: np.ndarray
    slots: np.ndarray


def sketch_items(items: list[tuple[int | None, np.ndarray]], share: float) -> Sketches:
    probes, owners = [], []
    for number, (_, hashes) in enumerate(items):
        largest = (1 << (len(hashes) - 1).bit_length()) if len(hashes) > 1 else 1
        length = largest - math.ceil(share * largest - 1e-9) + 1
        probes.append(hashes[:length])
        owners.append(np.full(len(probes[-1]), number))
    probes, owners = np.concatenate(probes), np.concatenate(owners)
    order = np.argsort(probes, kind="stable")
    slots = np.zeros(SLOTS, dtype=bool)
    slots[probes % np.uint64(SLOTS)] = True
    return Sketches([i for i, _ in items], [h for _, h in items], probes[order], owners[order], slots)


def search_documents(shared, hashes_of, shingle: int, share: float):
    """For ``mapInArrow`` over ``(doc_id, text)``: the items that each document contains.

    ``hashes_of`` lists the shingles of a block, each ``shingle`` words or letters long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = shared.value
        for batch in batches:
            found = []
            for block in text_blocks(batch.column(1)):
                hashes, bounds = hashes_of(block)
                at = np.flatnonzero(sketches.slots[hashes % np.uint64(SLOTS)])
                low = np.searchsorted(sketches.probes, hashes[at])
                known = sketches.probes[np.minimum(low, len(sketches.probes) - 1)] == hashes[at]
                at = at[known]
                doc = np.searchsorted(bounds, at, side="right") - 1
                inside = at + shingle <= bounds[doc + 1]
                at, doc = at[inside], doc[inside]
                for one in np.unique(doc).tolist():
                    own = np.unique(hashes[bounds[one]:bounds[one + 1] - shingle + 1])
                    probes = np.unique(hashes[at[doc == one]])
                    first, last = (np.searchsorted(sketches.probes, probes, side=side) for side in ("left", "right"))
                    items = {int(i) for a, b in zip(first, last) for i in sketches.owners[a:b]}
                    for item in sorted(items):
                        wanted = sketches.hashes[item]
                        place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                        common = int((own[place] == wanted).sum())
                        if common >= share * len(wanted) - 1e-9:
                            found.append((block.first_row + one, sketches.ids[item], common, len(wanted)))
            rows, items, common, sizes = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                pa.array(common, pa.int32()), pa.array(sizes, pa.int32()),
            ], names=["doc_id", "item_id", "shared", "shingles"])

    return run


def find_items(docs: DataFrame, items: DataFrame, shingle: int = SHINGLE, share: float = SHARE,
               most_shingles: int = MOST_SHINGLES, letters: int = LETTERS) -> DataFrame:
    """``(doc_id, item_id, shared, shingles)``: items of which a document has enough different shingles.

    ``items`` has ``item_id`` and ``text``. Items with fewer than ``shingle`` words are searched by
    shingles of ``letters`` bytes of letters. Those too short for that too, nulls included, are found
    nowhere, and a warning says how many there are. Items with the same text are all found, and every
    row of ``docs`` is searched for itself. Items are broadcast in blocks of bounded size, each of
    which takes one pass over ``docs``.
    """
    docs = id_and_text(docs)
    spark = docs.sparkSession
    listed = id_and_text(items, "item_id").mapInArrow(
        list_shingles(shingle, letters), "item_id long, by_letters boolean, hashes binary")
    result, too_short = spark.createDataFrame([], MATCHES), 0
    # By whether they are searched by letters.
    blocks, sizes = {False: [], True: []}, {False: 0, True: 0}

    def search(by_letters: bool) -> DataFrame:
        hashes_of, width = (letter_shingler(letters), letters) if by_letters else (shingler(shingle), shingle)
        shared = spark.sparkContext.broadcast(sketch_items(blocks[by_letters], share))
        return result.unionByName(docs.mapInArrow(search_documents(shared, hashes_of, width, share), MATCHES))

    for item_id, by_letters, hashes in listed.toLocalIterator():
        if not hashes:
            too_short += 1
            continue
        blocks[by_letters].append((item_id, np.frombuffer(hashes, dtype=np.uint64)))
        sizes[by_letters] += len(blocks[by_letters][-1][1])
        if sizes[by_letters] >= most_shingles:
            result = search(by_letters)
            blocks[by_letters], sizes[by_letters] = [], 0
    if too_short:
        _log.warning("%d items are too short to be searched for", too_short)
    for by_letters, block in blocks.items():
        if block:
            result = search(by_letters)
    return result


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = SHINGLE, share: float = SHARE) -> DataFrame:
    """The rows of ``docs`` that contain none of the items, with all their columns.

    Rows that share an id go together; so do all rows without one.
    """
    found = stored(find_items(docs, items, shingle, share).select("doc_id").distinct(), "contaminated-ids")
    return docs.join(found, null_safe(docs, found), "left_anti")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the share of the item that it has."""
    return find_items(documents(spark, data_dir), benchmark(spark, data_dir)).withColumn(
        "containment", F.col("shared") / F.col("shingles"))
