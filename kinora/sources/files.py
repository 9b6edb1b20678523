"""Writers for dated snapshots, replaced tables and exports.

Dated snapshots are partitioned by ``day`` and written with dynamic partition
overwrite, so rerunning a day replaces only that day's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_day_partitioned(df: DataFrame, path: str, day_col: str = "day", fmt: str = "parquet", **options) -> None:
    """Write ``df`` partitioned by ``day_col``; only the days present are replaced."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(day_col)
        .format(fmt)
        .save(path)
    )


def write_snapshot(df: DataFrame, path: str, day: str, with_csv_twin: bool = False) -> None:
    """A dated Parquet copy of ``df`` under ``path/parquet/day=<day>`` (plus a CSV twin).

    CSV cannot hold arrays, so array columns are written as comma-joined text in the twin.
    """
    # The day's own folder is overwritten, so that an empty rerun replaces the day too.
    df.write.mode("overwrite").parquet(f"{path}/parquet/day={day}")
    if with_csv_twin:
        flat = df.select(*[
            F.array_join(F.col(f.name), ",").alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
            for f in df.schema.fields
        ])
        flat.write.mode("overwrite").option("header", "true").csv(f"{path}/csv/day={day}")


def read_snapshot(spark: SparkSession, path: str, day: str) -> DataFrame:
    """One day of a snapshot written by :func:`write_snapshot` (partition-pruned read)."""
    return spark.read.parquet(f"{path}/parquet").where(F.col("day") == F.lit(day).cast("date")).drop("day")


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Overwrite a whole output table."""
    df.write.mode("overwrite").options(**options).format(fmt).save(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)


def write_key_values(df: DataFrame, path: str, key_col: str, field_col: str, value_col: str) -> None:
    """Key-value export: one ``(key, field, value)`` record per row as JSON lines.

    A store client can bulk-load these records with ``foreachPartition``; the
    file form keeps the export replayable.
    """
    df.select(F.col(key_col).alias("key"), F.col(field_col).cast("string").alias("field"),
              F.col(value_col).alias("value")).write.mode("overwrite").json(path)
