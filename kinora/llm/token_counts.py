"""Exact token statistics for every context limit, from a histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.llm.encoding import encoder, tokenizer_json
from kinora.llm.tables import documents, id_and_text, stored

#: Lengths that are summed up within one group; groups are then summed up among each other.
GROUP = 1 << 12


def count_lengths(definition: str):
    """For ``mapInArrow`` over ``(doc_id, text)`` rows: how many texts of a batch have each length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            lengths = np.array([len(encode(text.as_py())) for text in batch.column(1)], dtype=np.int64)
            lengths, counts = np.unique(lengths, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), pa.array(counts)], names=["length", "documents"])

    return run


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``(length, documents)``: how many texts have each number of tokens; null texts have none."""
    counts = id_and_text(docs).mapInArrow(count_lengths(tokenizer_json(tokenizer)), "length long, documents long")
    return counts.groupBy("length").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a limit of each ``length`` in the histogram means for the corpus.

    ``documents`` and ``tokens`` are those of exactly this length, ``longer`` counts the documents
    that the limit cuts, ``longer_tokens`` all their tokens, ``kept_tokens`` what the whole corpus
    has left, and ``share_within`` is the share of documents that fit. A limit between two lengths
    cuts what the next lower one cuts.
    """
    rows = stored(histogram, "lengths").select(
        "length", "documents", (F.col("length") * F.col("documents")).alias("tokens"),
        F.floor(F.col("length") / GROUP).alias("group"))
    above = Window.partitionBy("group").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("group").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    # One row for each GROUP lengths up to the longest text.
    higher = Window.orderBy(F.desc("group")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    groups = groups.select(
        "group", F.coalesce(F.sum("d").over(higher), F.lit(0)).alias("d_above"),
        F.coalesce(F.sum("t").over(higher), F.lit(0)).alias("t_above"),
        F.sum("d").over(everything).alias("d_all"), F.sum("t").over(everything).alias("t_all"))
    longer = F.coalesce(F.sum("documents").over(above), F.lit(0))
    longer_tokens = F.coalesce(F.sum("tokens").over(above), F.lit(0))
    sums = rows.withColumn("longer", longer).withColumn("longer_tokens", longer_tokens).join(groups, "group")
    return sums.select(
        "length", "documents", "tokens", (F.col("longer") + F.col("d_above")).alias("longer"),
        (F.col("longer_tokens") + F.col("t_above")).alias("longer_tokens"), "d_all", "t_all",
    ).select(
        "length", "documents", "tokens", "longer", "longer_tokens",
        (F.col("t_all") - F.col("longer_tokens") + F.col("longer") * F.col("length")).alias("kept_tokens"),
        (1 - F.col("longer") / F.col("d_all")).alias("share_within"))


def length_quantile(limits: DataFrame, share: float) -> int | None:
    """The smallest length within which at least ``share`` of all documents lie; None without documents."""
    return limits.where(F.col("share_within") >= share - 1e-12).agg(F.min("length")).first()[0]


def kept_tokens(limits: DataFrame, limit: int) -> int:
    """Tokens of the corpus when every document is cut to ``limit`` tokens."""
    row = limits.where(F.col("length") > limit).agg(F.sum("documents"), F.sum("tokens")).first()
    total = limits.agg(F.sum("tokens")).first()[0] or 0
    return total - (row[1] or 0) + (row[0] or 0) * limit


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, shares and truncated totals of the corpus for every context limit that matters."""
    return context_limits(length_histogram(documents(spark, data_dir)))
