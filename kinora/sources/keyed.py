"""Stored tables that take updates: rows live in buckets by key, and a manifest names the valid files.

An update rewrites the buckets that it touches into new folders, for any number of tables, and then
writes a manifest that puts all of them into effect at once. A run that fails before that leaves the
tables as they were, and readers of an older version keep it. One job at a time may update a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "name string, bucket int, folder string, loaded long"


@dataclass(frozen=True)
class KeyedTable:
    """A table whose rows each hold what is known of a key; ``fold`` makes one row of several with a key."""

    schema: str
    keys: list[str]
    fold: Callable[[DataFrame], DataFrame]


@dataclass
class KeyedStore:
    """Keyed tables under one ``path`` that change together."""

    spark: SparkSession
    path: str
    tables: dict[str, KeyedTable]
    buckets: int = 64

    def _manifests(self) -> dict[int, str]:
        """Complete manifests by version; Spark marks them when their job has succeeded."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/manifests/*/_SUCCESS")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        folders = [f.getPath().getParent() for f in files or []]
        return {int(f.getName().split("-")[0]): f.toString() for f in folders}

    def version(self) -> int:
        """The newest complete version; 0 before the first update."""
        return max(self._manifests(), default=0)

    def _manifest(self, version: int) -> DataFrame:
        if not version:
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(self._manifests()[version])

    def loaded(self) -> int | None:
        """The mark that the last update left, such as the last event that it took in."""
        return self._manifest(self.version()).agg(F.max("loaded")).first()[0]

    def read(self, name: str, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """Rows of a table, now or in an older version, from all buckets or some."""
        rows = self._manifest(self.version() if version is None else version).where(
            (F.col("name") == name) & F.col("bucket").isNotNull())
        if buckets is not None:
            rows = rows.where(F.col("bucket").isin(buckets))
        # One folder for each bucket.
        folders = [f"{self.path}/{r.folder}/bucket={r.bucket}" for r in rows.collect()]
        schema = self.tables[name].schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def update(self, changes: dict[str, DataFrame], loaded: int | None) -> int:
        """Fold rows into tables, by name, and return the new version. ``loaded`` marks how far it got."""
        before = self.version()
        run = f"{before + 1}-{uuid.uuid4().hex}"
        manifest = self._manifest(before).where("bucket is not null").drop("loaded")
        for name, rows in changes.items():
            table = self.tables[name]
            bucket = F.pmod(F.xxhash64(*table.keys), F.lit(self.buckets)).cast("int").alias("bucket")
            touched = [r.bucket for r in rows.select(bucket).distinct().collect()]
            if not touched:
                continue
            merged = table.fold(self.read(name, before, touched).unionByName(rows))
            merged.select("*", bucket).repartition(self.buckets, "bucket").write.partitionBy("bucket").parquet(
                f"{self.path}/{name}/{run}")
            new = self.spark.createDataFrame(
                [(name, b, f"{name}/{run}") for b in touched], "name string, bucket int, folder string")
            manifest = manifest.where((F.col("name") != name) | ~F.col("bucket").isin(touched)).unionByName(new)
        # The mark has its own row, so that it is kept while there are no buckets.
        mark = self.spark.createDataFrame([(None, None, None, loaded)], MANIFEST)
        manifest.withColumn("loaded", F.lit(None).cast("long")).unionByName(mark).coalesce(1).write.parquet(
            f"{self.path}/manifests/{run}")
        return before + 1
