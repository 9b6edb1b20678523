"""Text quality from document statistics, by a ridge classifier with a Gaussian kernel.

Random Fourier features turn the kernel into plain products, so the fit needs one matrix that is
summed over all partitions. The scores are then calibrated by isotonic regression, which makes them
probabilities without changing their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.labels import held_out, labels, training_labels
from kinora.llm.tables import documents, id_and_text, null_safe, stored
from kinora.llm.textblocks import RollingHash, mix, text_blocks, word_spans

#: Random features, and the width of the kernel in standard deviations of a statistic.
FEATURES = 192
WIDTH = 4.0
RIDGE = 1e-3
#: Steps into which scores are rounded for calibration.
STEPS = 2000
#: From this calibrated score on, a document counts as good.
GOOD = 0.5

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128)
_MARK = (_CODES > 32) & ~_LETTER & ~_DIGIT
STATISTICS = 13


def block_statistics(block) -> np.ndarray:
    """A row of ``STATISTICS`` numbers for each document of a block; all zero for an empty one."""
    data, offsets = block.data, block.offsets

    def per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    begin, end, bounds = word_spans(block)
    words = _WORDS.slices(_WORDS.prefix(data), begin, end)
    doc = np.repeat(np.arange(len(block)), np.diff(bounds))
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    keys = np.sort(mix(words + doc.astype(np.uint64)) >> np.uint64(20) | doc.astype(np.uint64) << np.uint64(44))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(44)).astype(np.int64), minlength=len(block))
    marks = _MARK[data]
    double = np.zeros(len(data), dtype=bool)
    double[1:] = marks[1:] & (data[1:] == data[:-1])
    size, count = np.diff(offsets), np.diff(bounds)
    letters = per_document(_LETTER[data], offsets)
    per_byte, per_word = np.maximum(size, 1), np.maximum(count, 1)
    return np.column_stack([
        np.log1p(size), np.log1p(count), np.minimum(size / per_word, 50),
        letters / per_byte, per_document(_UPPER[data], offsets) / np.maximum(letters, 1),
        per_document(_DIGIT[data], offsets) / per_byte, per_document(marks, offsets) / per_byte,
        per_document(double, offsets) / per_byte, per_document(data == 10, offsets) / per_word,
        distinct / per_word, per_document(again, bounds) / per_word,
        per_document(marks[end - 1], bounds) / per_word, per_document((end - begin == 1) & marks[begin], bounds) / per_word,
    ])


_WORDS = RollingHash(5)


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over ``(doc_id, text)``: the statistics of each text."""
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            rows = block_statistics(block)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first_row, len(block)),
                pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * STATISTICS, pa.array(rows.ravel())),
            ], names=["doc_id", "statistics"])


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.scale @ self.frequencies + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(waves))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -0.5, 1.5)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.chances)


def _rows(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def sum_products(model: QualityModel):
    """For ``mapInArrow`` over ``(statistics, label)``: a partition's part of the normal equations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.phases) + 1, len(model.phases) + 2))
        for batch in batches:
            if len(batch):
                z = model.features(_rows(batch, 0))
                total += z.T @ np.column_stack([z, batch.column(1).to_numpy()])
        row, column = np.indices(total.shape, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row.ravel()), pa.array(column.ravel()), pa.array(total.ravel())], names=["i", "j", "part"])

    return run


def isotonic(scores: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising chances for ascending scores; neighbours that would fall are pooled."""
    pools: list[list[float]] = []
    for s, g, n in zip(scores.tolist(), good.tolist(), count.tolist()):
        pools.append([s * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([p[0] / p[2] for p in pools]), np.array([(p[1] + 0.5) / (p[2] + 1) for p in pools])


def fit_quality(measured: DataFrame, seed: int = 11) -> QualityModel:
    """Learn from ``(statistics, label)`` rows; without any, every document scores one half."""
    rng = np.random.default_rng(seed)
    one = [F.col("statistics")[i] for i in range(STATISTICS)]
    sums = measured.agg(*[F.avg(c) for c in one], *[F.stddev_pop(c) for c in one]).first()
    known = sums[0] is not None
    values = np.array(sums if known else [0.0] * STATISTICS + [1.0] * STATISTICS, dtype=float)
    model = QualityModel(
        values[:STATISTICS], np.maximum(values[STATISTICS:], 1e-3), rng.normal(size=(STATISTICS, FEATURES)) / WIDTH,
        rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not known:
        return model
    products = measured.select("statistics", "label").mapInArrow(sum_products(model), "i int, j int, part double")
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    # As many numbers as the matrix has, whatever the number of documents and partitions.
    for i, j, part in products.groupBy("i", "j").agg(F.sum("part")).collect():
        total[i, j] = part
    rows = total[-1, -2]
    model.weights = np.linalg.solve(total[:, :-1] / rows + RIDGE * np.eye(FEATURES + 1), total[:, -1] / rows)
    steps = measured.select("statistics", "label").mapInArrow(score_steps(model), "step int, label int")
    counts = steps.groupBy("step").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("step").collect()
    step, good, count = np.array(counts, dtype=float).T
    model.steps, model.chances = isotonic(step / STEPS, good, count)
    return model


def score_steps(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                steps = np.rint(model.raw(_rows(batch, 0)) * STEPS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column(1)], names=["step", "label"])

    return run


def apply_model(model: QualityModel):
    """For ``mapInArrow`` over ``(doc_id, statistics)``: each document's calibrated score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_rows(batch, 1)) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: how likely its text is good, from 0 to 1.

    ``labelled`` has ``doc_id`` and ``quality`` (1 is good). The model learns from the labelled rows of
    ``docs`` that are not held out. Null texts count as empty, and empty ones have a score like any other.
    """
    measured = stored(id_and_text(docs).mapInArrow(measure, "doc_id long, statistics array<double>"), "statistics")
    model = fit_quality(measured.join(training_labels(labelled, "quality"), "doc_id"))
    return measured.mapInArrow(apply_model(model), "doc_id long, score double")


def drop_bad_documents(docs: DataFrame, labelled: DataFrame, good: float = GOOD) -> DataFrame:
    """The rows of ``docs`` that score ``good`` or better, with all their columns.

    Rows that share an id go together; so do all rows without one.
    """
    bad = stored(quality_scores(docs, labelled).where(F.col("score") < good).select("doc_id").distinct(), "rejected-ids")
    return docs.join(bad, null_safe(docs, bad), "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for the quality of every document."""
    scores = quality_scores(documents(spark, data_dir), labels(spark, data_dir))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
