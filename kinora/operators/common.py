"""Small DataFrame helpers shared across domains."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The aggregate is broadcast (it has exactly one row) and joined on a
    constant key, so ``df`` is never shuffled.
    """
    key = "__one"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(one_row.withColumn(key, F.lit(1))), key).drop(key)


def top_k_per_key(df: DataFrame, key: str | list[str], order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each key by ``order``.

    A ``row_number() <= k`` filter plans as WindowGroupLimit, so each map task
    keeps only its local top-k per key before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def block_grid(left: DataFrame, right: DataFrame, bl: int, br: int):
    """Both sides grouped into the cells of a grid of ``bl`` × ``br`` blocks, in which every row meets every other.

    Rows are dealt to blocks by ``_id``. The right side's columns end in ``_r``, so a self-pairing keeps both sides apart.
    A cell is few bytes and much work, so the number of tasks is set instead of left to the size of the data.
    """
    lg = left.withColumn("_bl", F.pmod(F.xxhash64("_id"), F.lit(bl))).withColumn(
        "_br", F.explode(F.expr(f"sequence(0L, {br - 1}L)")))
    rg = right.select([F.col(c).alias(c + "_r") for c in right.columns]).withColumn(
        "_br", F.pmod(F.xxhash64("_id_r"), F.lit(br))).withColumn(
        "_bl", F.explode(F.expr(f"sequence(0L, {bl - 1}L)")))
    return tuple(side.repartition(bl * br, "_bl", "_br").groupBy("_bl", "_br") for side in (lg, rg))


def global_index(df: DataFrame, order: list, index_col: str = "idx", partitions: int | None = None) -> DataFrame:
    """Number rows 0..N-1 in ``order`` without a single-partition window.

    Rows are range-partitioned and sorted by ``order``; each row's position is
    its partition's offset (a cumulative count over the few partition sizes)
    plus its position inside the partition. The sorted data is checkpointed
    to the shared checkpoint folder first so both passes see the same ranges.
    """
    from kinora.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [c if not isinstance(c, str) else F.col(c) for c in order]
    sorted_df = (
        df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    with_part = sorted_df.withColumn("__pid", F.shiftright("__mid", 33)).withColumn(
        "__local", F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = with_part.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, ["__off"])
    # One row per partition: a bounded broadcast.
    return (
        with_part.join(F.broadcast(offsets), "__pid")
        .withColumn(index_col, F.col("__off") + F.col("__local"))
        .drop("__pid", "__local", "__off", "__mid")
    )


def running_totals(df: DataFrame, order: list, value_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Adds ``_before_<c>``: the sum of ``c`` over all rows earlier in ``order``.

    No single-partition window: rows are range-partitioned and sorted, each
    partition sums its Arrow batches in order, and adds the totals of the
    partitions before it (a table with one row per partition). A key that
    holds many rows is spread over several range partitions. The sorted data
    is checkpointed so both passes see the same ranges.
    """
    from kinora.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    s = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).withColumn(
        "_pid", F.spark_partition_id()).checkpoint(eager=True)
    schema = StructType(list(s.schema.fields) + [StructField("_before_" + c, DoubleType()) for c in value_cols])

    def local(batches):
        run = {c: 0.0 for c in value_cols}
        for pdf in batches:
            for c in value_cols:
                vals = pdf[c].astype("float64").to_numpy()
                cum = np.cumsum(vals)
                pdf["_before_" + c] = run[c] + cum - vals
                run[c] += float(cum[-1]) if len(cum) else 0.0
            yield pdf

    loc = s.mapInPandas(local, schema)
    tot = s.groupBy("_pid").agg(*[F.sum(c).cast("double").alias("_t_" + c) for c in value_cols])
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select("_pid", *[F.coalesce(F.sum("_t_" + c).over(w), F.lit(0.0)).alias("_o_" + c) for c in value_cols])
    out = loc.join(F.broadcast(offs), "_pid")
    for c in value_cols:
        out = out.withColumn("_before_" + c, F.col("_before_" + c) + F.col("_o_" + c)).drop("_o_" + c)
    return out.drop("_pid")


def keyed_running_totals(df: DataFrame, keys: list[str], order: list, value_cols: list[str],
                         partitions: int | None = None) -> DataFrame:
    """Adds ``_before_<c>``: the sum of ``c`` over earlier rows of the same key, in ``order``.

    A segmented scan over range partitions: each partition scans its rows in
    order, restarting at every new key. A key that continues from earlier
    partitions receives a carry computed from a one-row-per-partition summary
    (first key, last key, total of the last key), so a key holding a large
    share of the data runs in many tasks and sums stay local to the key.
    """
    from kinora.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    key_cols = [F.col(k) for k in keys]
    s = (df.withColumn("_key", F.to_json(F.struct(*key_cols)))
         .repartitionByRange(n, *key_cols, *order_cols).sortWithinPartitions(*key_cols, *order_cols)
         .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))

    def summarize(batches):
        first = last = None
        last_total = {c: 0.0 for c in value_cols}
        pid = None
        for pdf in batches:
            if not len(pdf):
                continue
            pid = int(pdf["_pid"].iloc[0])
            ks = pdf["_key"].to_numpy()
            if first is None:
                first = ks[0]
            tail_key = ks[-1]
            same = ks == tail_key
            for c in value_cols:
                vals = pdf[c].astype("float64").to_numpy()
                if tail_key == last:
                    last_total[c] += float(vals[same].sum())
                else:
                    last_total[c] = float(vals[same].sum())
            last = tail_key
        if pid is not None:
            import pandas as pd

            yield pd.DataFrame({"_pid": [pid], "_first": [first], "_last": [last],
                                **{"_t_" + c: [last_total[c]] for c in value_cols}})

    summary_schema = "_pid int, _first string, _last string, " + ", ".join(f"_t_{c} double" for c in value_cols)
    rows = sorted(s.mapInPandas(summarize, summary_schema).collect(), key=lambda r: r["_pid"])
    carries: dict[int, dict[str, float]] = {}
    run_key, run = None, {c: 0.0 for c in value_cols}
    for r in rows:
        carry = {c: (run[c] if r["_first"] == run_key else 0.0) for c in value_cols}
        carries[r["_pid"]] = carry
        if r["_first"] == r["_last"]:
            run = {c: carry[c] + r["_t_" + c] for c in value_cols}
        else:
            run = {c: r["_t_" + c] for c in value_cols}
        run_key = r["_last"]
    bc = spark.sparkContext.broadcast(carries)
    schema = StructType(list(s.schema.fields) + [StructField("_before_" + c, DoubleType()) for c in value_cols])

    def scan(batches):
        prev_key, run_local = None, None
        for pdf in batches:
            if not len(pdf):
                yield pdf.assign(**{"_before_" + c: pd_float() for c in value_cols})
                continue
            pid = int(pdf["_pid"].iloc[0])
            if run_local is None:
                run_local = dict(bc.value.get(pid, {c: 0.0 for c in value_cols}))
                prev_key = pdf["_key"].iloc[0]
            ks = pdf["_key"].to_numpy()
            starts = np.empty(len(ks), dtype=bool)
            starts[0] = True
            starts[1:] = ks[1:] != ks[:-1]
            seg = np.cumsum(starts) - 1
            continues = ks[0] == prev_key
            for c in value_cols:
                vals = pdf[c].astype("float64").to_numpy()
                excl = np.cumsum(vals) - vals
                excl = excl - excl[np.flatnonzero(starts)][seg]
                if continues:
                    excl[seg == 0] += run_local[c]
                run_local[c] = float(excl[-1] + vals[-1])
                pdf["_before_" + c] = excl
            prev_key = ks[-1]
            yield pdf

    # Materialized once, so later uses of the result read it instead of rescanning.
    return s.mapInPandas(scan, schema).drop("_pid", "_key").checkpoint(eager=True)


def pd_float():
    import pandas as pd

    return pd.Series([], dtype="float64")


def rank_within_key(df: DataFrame, key, order: list, out_col: str = "_k") -> DataFrame:
    """0-based position of each row within its key (a column or list of columns) in ``order``.

    A hot key is spread over many tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    t = keyed_running_totals(df.withColumn("_one", F.lit(1.0)), keys, order, ["_one"])
    return t.withColumn(out_col, F.col("_before__one").cast("bigint")).drop("_one", "_before__one")


def broadcast_if_small(df: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """``df`` marked for broadcast only when its measured size is within ``limit_bytes``.

    The frame is checkpointed first and its size measured from the stored
    rows (their JSON length, which overstates the binary size); above the
    limit it is returned as is and joins shuffle. The default limit is the
    session's broadcast threshold.
    """
    from kinora.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if limit_bytes is None:
        limit_bytes = int(str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold")).rstrip("b"))
    m = df.checkpoint(eager=True)
    size = m.agg(F.sum(F.length(F.to_json(F.struct(*[F.col(c) for c in m.columns]))))).first()[0] or 0
    return F.broadcast(m) if 0 < size <= limit_bytes else m
