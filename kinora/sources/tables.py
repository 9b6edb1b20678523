"""Reading the input tables of a data folder.

Each table lives at ``<data_dir>/<name>.parquet``. Readers return lazy
DataFrames so Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "movies", "accounts", "districts", "site_events", "interest_tags", "public_ratings",
    "shop_behavior", "shoppers", "post_feed", "alert_words", "payloads", "log_lines",
    "embeddings", "conversations", "pages",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 schema=None) -> DataFrame:
    """Read a table as a file stream with a declared schema.

    New files of the table (``<name>*.parquet``) arriving in the folder are
    picked up as new micro-batches. Without ``schema``, the schema of the
    files already present is declared.
    """
    pattern = f"{data_dir.rstrip('/')}/{name}*.parquet"
    schema = schema or spark.read.parquet(pattern).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)
