"""Idempotent micro-batch sinks and readers of their final state.

Each micro-batch is written to its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a restart replaces its earlier attempt
instead of adding rows. Readers take the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(path: str, fmt: str = "parquet", **options) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").options(**options).format(fmt).save(f"{path}/batch_id={batch_id}")
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None,
                fmt: str = "parquet") -> DataFrame:
    """The row of each key from the latest batch that wrote it."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema + ", batch_id long")
    df = reader.load(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def read_last_batch(spark: SparkSession, path: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Rows of the newest batch (for complete-mode outputs)."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema + ", batch_id long")
    df = reader.load(path)
    last = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, "batch_id").drop("batch_id")


def run_until_caught_up(writer) -> None:
    """Start a stream that processes everything available, then stops."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
