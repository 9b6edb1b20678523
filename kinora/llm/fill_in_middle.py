"""Fill-in-the-middle examples: texts cut into prefix, middle and suffix, and put in another order.

Texts are cut between tokens only. Where tokens end is kept as a set of positions in containers for
65,536 characters each, in the manner of Roaring bitmaps: a short list, a bitmap or runs, whichever
is smallest. The sizes of the containers, summed up, lead from the number of a token to its
container, and a search inside that gives the cut. A text is read container by container, so a very
long one needs little more memory than its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.tables import documents, id_and_text

#: Marks before the prefix, the suffix and the middle of an example.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Positions that one container covers.
SPAN = 1 << 16


class _List:
    """Few positions, one by one."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.positions[rank])


class _Runs:
    """Positions that follow one another, by their first one and the number of positions before them."""

    def __init__(self, starts: np.ndarray, before: np.ndarray):
        self.starts, self.before = starts.astype(np.uint16), before.astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


class _Bitmap:
    """A bit for each position, and the number of bits set up to each word of 64."""

    def __init__(self, member: np.ndarray):
        bits = np.packbits(member, bitorder="little")
        self.words = np.concatenate([bits, np.zeros(-len(bits) % 8, dtype=np.uint8)]).view(np.uint64)
        self.counts = np.cumsum(np.bitwise_count(self.words), dtype=np.uint32)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.counts, rank, side="right"))
        rank -= int(self.counts[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank])


class Boundaries:
    """The places in a text where a token ends; a token is a run of A-Z and a-z, or any other character."""

    def __init__(self, text: str):
        self.containers, sizes = [], []
        for start in range(0, len(text), SPAN):
            # One more character tells whether the last letter ends its token.
            codes = np.frombuffer(text[start:start + SPAN + 1].encode("utf-32-le"), dtype=np.uint32)
            other = ((codes | 32) - 97) >= 26
            ends = other[:SPAN].copy()
            ends[:len(other) - 1] |= other[1:SPAN + 1]
            ends[-1] |= len(other) <= SPAN
            sizes.append(self._add(ends))
        self.cumulative = np.cumsum([0, *sizes])

    def _add(self, ends: np.ndarray) -> int:
        positions = np.flatnonzero(ends)
        first = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        # Bytes of the three kinds: two for each position, one for eight positions, four for each run.
        costs = (2 * len(positions), len(ends) // 8, 4 * len(first))
        if costs[2] <= min(costs):
            self.containers.append(_Runs(positions[first], first))
        elif costs[0] <= costs[1]:
            self.containers.append(_List(positions))
        else:
            self.containers.append(_Bitmap(ends))
        return len(positions)

    def __len__(self) -> int:
        """Tokens of the text."""
        return int(self.cumulative[-1])

    def offset(self, tokens: int) -> int:
        """Characters of the first ``tokens`` tokens."""
        if not tokens:
            return 0
        place = int(np.searchsorted(self.cumulative, tokens, side="left")) - 1
        return place * SPAN + self.containers[place].select(tokens - 1 - int(self.cumulative[place])) + 1


def _rearrange(seed: int, plain_percent: int, spm_percent: int):
    """For ``mapInArrow`` over ``(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: tuple[list, ...] = ([], [], [], [], [])
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
                ends = Boundaries(text)
                row = [len(ends), "plain", None, None, text]
                marked = PREFIX in text or SUFFIX in text or MIDDLE in text
                if text and not marked and draws[2] % 100 < 100 - plain_percent:
                    first, second = sorted(ends.offset(draw % (len(ends) + 1)) for draw in draws[:2])
                    prefix, middle, suffix = text[:first], text[first:second], text[second:]
                    row[2:4] = first, second - first
                    if draws[3] % 100 < spm_percent:
                        row[1], row[4] = "spm", "".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
                    else:
                        row[1], row[4] = "psm", "".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])
                for column, value in zip(columns, row):
                    column.append(value)
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, types)],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "example"])

    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, example)`` for every row of ``docs``.

    ``n`` counts the text's tokens. Both cuts, the form and the order are drawn from a hash of ``seed``
    and the id, so reruns agree, and rows that share an id are drawn alike, as are all rows without
    one. ``form`` is "psm" (prefix, suffix, middle), for ``spm_percent`` of the examples "spm" (suffix
    first), and "plain" for ``plain_percent`` of the texts, for empty and null ones and for those that
    hold a mark themselves. Plain texts stay as they are and have no cuts.
    """
    return id_and_text(docs).mapInArrow(
        _rearrange(seed, plain_percent, spm_percent),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, example string")


def original_text(example: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(example))


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut and ordered, with digests of the example and of the text rebuilt from it."""
    return fill_in_middle(documents(spark, data_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("example", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"))
