"""Labelled documents, and which of them a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(labelled: DataFrame, label: str) -> DataFrame:
    """One ``(doc_id, label)`` row for each document to learn from; of several labels the lowest counts."""
    known = labelled.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    return known.groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
