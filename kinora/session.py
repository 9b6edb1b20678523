"""Session helpers: building a local session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "kinora-work"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "kinora") -> SparkSession:
    """A session tuned for the jobs in this package.

    AQE stays on so that skewed join partitions are split at run time and small
    shuffle partitions are coalesced. ``checkpoint_dir`` is only applied when the
    cluster has not named one already.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_location(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_location(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to a folder inside the warehouse directory, which is shared
    storage on a cluster, when no checkpoint folder is configured.
    """
    loc = spark.conf.get("spark.checkpoint.dir", None)
    if not loc:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            loc = jdir.get()
    if loc:
        return loc
    if not required:
        return None
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_" + WORK_SUBDIR


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared work folder; ``fresh`` appends a unique run id."""
    base = checkpoint_location(spark).rstrip("/") + "/" + WORK_SUBDIR
    segs = [base, *parts]
    if fresh:
        segs.append(uuid.uuid4().hex)
    return "/".join(segs)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` knows the checkpoint folder, for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    loc = checkpoint_location(spark)
    sc.setCheckpointDir(loc)
    return loc
