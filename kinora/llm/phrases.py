"""Phrases whose words stand together more often than chance would have it.

Every word opens a window of the words after it, up to the longest phrase that is asked for and
padded where a piece of text ends. Only these windows are counted: any phrase is the beginning of
the windows that start where it does, so a ROLLUP over the columns of the windows sums up the counts
of all shorter phrases, of single words and of whole languages.

Most windows are unique, and most of their words can't belong to a frequent phrase. So phrases are
counted by their hashes first: words and pairs, then the longer ones that consist of frequent pairs.
A window is also padded from the first word on that makes it rarer than a phrase must be. Phrases
that share a hash only look more frequent than they are, which leaves words in a window that could
have been padded, and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.hash_filter import contains, frequent_hashes
from kinora.llm.tables import documents, stored
from kinora.llm.textblocks import LOWER, SEPARATORS, TextBlock, mix, text_blocks, word_spans
from kinora.operators.common import top_k_per_key

#: Bytes that end a piece of text; phrases never cross them.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?\n\v\f\r"]] = True
#: Language of documents that name none.
NO_LANGUAGE = "und"
#: Bytes of text whose windows are counted together.
BLOCK_BYTES = 4 << 20
#: Different windows that a task adds up before they leave it.
MOST_WINDOWS = 1 << 19


class _Words:
    """The words of a block, numbered by their text, and how they follow one another."""

    def __init__(self, block: TextBlock, languages: np.ndarray):
        data = LOWER[block.data]
        begin, end, bounds = word_spans(TextBlock(block.first_row, data, block.offsets), SEPARATORS | PIECE_ENDS)
        # Words and the gaps between them are neighbours in the buffer: every other slice is a word.
        edges = np.stack([begin, end], axis=1).reshape(-1).astype(np.int64)
        slices = pa.Array.from_buffers(pa.large_binary(), max(len(edges) - 1, 0), [
            None, pa.py_buffer(edges), pa.py_buffer(data)])
        coded = slices.take(pa.array(np.arange(0, len(slices), 2))).dictionary_encode()
        self.texts, self.codes = coded.dictionary, coded.indices.to_numpy()
        self.languages = np.repeat(languages[block.first_row:block.first_row + len(block)], np.diff(bounds))
        breaks = np.concatenate([[0], np.cumsum(PIECE_ENDS[data])])
        #: Whether the next word follows in the same piece; false for the last word.
        self.joined = np.zeros(len(begin), dtype=bool)
        self.joined[:-1] = breaks[begin[1:]] == breaks[end[:-1]]
        self.joined[bounds[1:][bounds[1:] > 0] - 1] = False

    def windows(self, language_hashes: np.ndarray, longest: int, frequent: list) -> Iterator[tuple]:
        """For 1 to ``longest`` words from each word on: their hashes, and whether they may be a frequent phrase.

        ``frequent`` has a filter of hashes for each length that was counted already.
        """
        texts = np.array([xxhash.xxh3_64_intdigest(t) for t in self.texts.to_pylist()], dtype=np.uint64)[self.codes]
        words = hashes = mix(texts + language_hashes[self.languages])
        inside = np.ones(len(words), dtype=bool)
        for length in range(1, longest + 1):
            if length > 1:
                hashes = mix(hashes + np.uint64(3) * _ahead(words, length - 1))
                # All parts of a frequent phrase are frequent.
                inside = inside & self.joined & _ahead(inside, 1)
            if length <= len(frequent):
                inside = inside & contains(frequent[length - 1], hashes)
            yield hashes, inside


def _ahead(values: np.ndarray, places: int) -> np.ndarray:
    """The values so many places further on; zero at the end."""
    return np.append(values[places:], np.zeros(min(places, len(values)), dtype=values.dtype))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[_Words, pa.Array, np.ndarray]]:
    """Words of a ``(lang, text)`` batch by blocks, with the languages and their hashes."""
    coded = batch.column(0).dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(t, seed=1) for t in coded.dictionary.to_pylist()], dtype=np.uint64)
    for block in text_blocks(batch.column(1), BLOCK_BYTES):
        words = _Words(block, coded.indices.to_numpy())
        if len(words.codes):
            yield words, coded.dictionary, hashes


def count_hashes(shortest: int, longest: int, known):
    """For ``mapInArrow``: how often each hash of ``shortest`` to ``longest`` words occurs in a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, _, language_hashes in _blocks(batch):
                windows = list(words.windows(language_hashes, longest, known.value))[shortest - 1:]
                hashes, counts = np.unique(np.concatenate([h[inside] for h, inside in windows]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(counts)], names=["hash", "n"])

    return run


def count_windows(longest: int, frequent):
    """For ``mapInArrow``: the different windows of a block, padded with nulls, and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", *(f"w{k}" for k in range(1, longest + 1))]

        def merged(tables: list[pa.Table]) -> pa.Table:
            counts = pa.concat_tables(tables).group_by(names, use_threads=False).aggregate([("n", "sum")])
            return counts.rename_columns([*names, "n"])

        held: list[pa.Table] = []
        for batch in batches:
            for words, languages, language_hashes in _blocks(batch):
                leads = [np.where(inside, _ahead(words.codes, k), -1) for k, (_, inside) in enumerate(
                    words.windows(language_hashes, longest, frequent.value))]
                counted = pa.table([words.languages, *leads], names=names).group_by(names, use_threads=False).aggregate(
                    [([], "count_all")])
                codes = [counted[name].to_numpy() for name in names]
                texts = [languages.take(pa.array(codes[0]))]
                texts += [words.texts.take(pa.array(c, mask=c < 0)).cast(pa.string()) for c in codes[1:]]
                held.append(pa.table([*texts, counted["count_all"]], names=[*names, "n"]))
                if sum(map(len, held)) > MOST_WINDOWS:
                    held = [merged(held)]
                    if len(held[0]) > MOST_WINDOWS // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from merged(held).to_batches()

    return run


def phrase_counts(docs: DataFrame, longest: int = 5, min_count: int = 100) -> DataFrame:
    """``(lang, words, n)``: every phrase of 1 to ``longest`` words that occurs ``min_count`` times.

    Takes ``lang`` and ``text``. The row without words holds the number of words of the language,
    however few.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.col("text").cast("string").alias("text"))
    broadcast = docs.sparkSession.sparkContext.broadcast
    frequent = broadcast([])
    for shortest, last in ((1, min(2, longest)), (3, longest)):
        if shortest <= last:
            hashes = docs.mapInArrow(count_hashes(shortest, last, frequent), "hash long, n long")
            frequent = broadcast(frequent.value + [frequent_hashes(hashes, min_count)] * (last - shortest + 1))
    names = [f"w{k}" for k in range(1, longest + 1)]
    windows = docs.mapInArrow(
        count_windows(longest, frequent), f"lang string, {', '.join(f'{name} string' for name in names)}, n long")
    # Equal windows of all tasks become one row before ROLLUP multiplies the rows.
    windows = windows.groupBy("lang", *names).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("summed"))
    phrases = sums.select("lang", F.array_compact(F.array(*names)).alias("words"), "n", "summed")
    # Padding is no word: a phrase has as many words as columns that were not summed up.
    return phrases.where(
        (F.size("words") + F.bit_count("summed") == longest) & ((F.col("n") >= min_count) | (F.size("words") == 0))
    ).drop("summed")


def _phrase(first, size) -> F.Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, longest: int = 5, min_count: int = 100, absorb_percent: int = 100,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Takes ``lang`` (null counts as "und") and ``text`` (null has no words); other columns and the
    ids don't matter, and repeated rows count each time. A phrase has 2 to ``longest`` words, in
    lower case as far as A-Z go, without white space and ``.,;:!?``, which ends it if it is
    no space or tab. With ``a`` occurrences, cut into parts with ``l`` and ``r``, among ``n`` words,
    its score is 1000 a n / (l r), rounded down, for the cut where that is least, the first of equals.
    A phrase is left out if a longer one holds it and occurs at least ``absorb_percent`` as often.
    Returns ``lang, rank, phrase, a, l, r, n, score``; ties go to the more frequent phrase, then by text.
    """
    counts = stored(phrase_counts(docs, longest, min_count), "phrase-counts")
    totals = stored(counts.where(F.size("words") == 0).select("lang", F.col("n").alias("total")), "word-totals")
    size = F.size("words")
    parts = counts.where(size > 0).select("lang", F.array_join("words", " ").alias("part"), "n")
    whole = counts.where(size > 1).select(
        "lang", F.array_join("words", " ").alias("phrase"), "words", F.col("n").alias("a"))
    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    for name, part in (("l", _phrase(F.lit(1), F.col("cut"))), ("r", _phrase(F.col("cut") + 1, size))):
        cuts = cuts.withColumn("part", part).join(parts.withColumnRenamed("n", name), ["lang", "part"])
    occurs, total, l, r = (f"cast({x} as decimal(19,0))" for x in ("1000 * a", "total", "l", "r"))
    score = F.expr(f"({occurs} * {total}) div ({l} * {r})")
    scored = (
        cuts.join(totals, "lang").withColumn("score", score)
        .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    )
    # Of all longer phrases around one, those with one more word are the most frequent.
    inner = F.array(_phrase(F.lit(1), size - 1), _phrase(F.lit(2), size - 1))
    around = (
        whole.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < absorb_percent * F.col("a"), F.lit(True)))
    best = top_k_per_key(kept.select("lang", "phrase", "a", "n", "least.*"), "lang",
                         [F.desc("score"), F.desc("a"), F.col("phrase")], top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language among all documents."""
    return collocations(documents(spark, data_dir))
