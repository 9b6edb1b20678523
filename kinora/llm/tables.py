"""Shared-folder tables and inputs of the corpus operators."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.session import work_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage: later steps, and repeats after a lost executor, read the files. The
    shuffle files behind ``df`` are then useless, and Spark removes them once the driver's garbage
    collector finds that nothing refers to them.
    """
    spark = df.sparkSession
    path = work_path(spark, name, fresh=True)
    df.write.parquet(path)
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns that an operator works on, so that other columns cannot clash."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``(doc, text)``, where ``doc`` holds the id and a hash of the text.

    Rows that share an id, or have none, are thus told apart, unless their texts are equal too.
    Fields of ``doc`` may be null and still be joined.
    """
    return id_and_text(docs).select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text")


def null_safe(left: DataFrame, right: DataFrame, column: str = "doc_id") -> Column:
    return left[column].eqNullSafe(right[column])
