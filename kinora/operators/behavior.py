"""Shop behaviour log: cleaning, per-key action counts, implicit ratings and column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.operators.common import attach_scalars

ACTIONS = ("pv", "fav", "cart", "buy")
# Implicit-rating weight of each action count.
ACTION_WEIGHTS = {"pv": 0.2, "fav": 0.4, "cart": 0.6, "buy": 1.0}
# Reward of an action in sequence datasets.
ACTION_REWARDS = {"pv": 1.0, "cart": 2.0, "fav": 2.0, "buy": 3.0}


def clean_behavior(log: DataFrame) -> DataFrame:
    """Trim and lower-case ``btag``, keep the four actions and non-null ``ts``, one row per ``seq``."""
    return (
        log.withColumn("btag", F.lower(F.trim("btag")))
        .where(F.col("btag").isin(*ACTIONS) & F.col("ts").isNotNull())
        .dropDuplicates(["seq"])
    )


def action_counts(clean: DataFrame, keys: list[str]) -> DataFrame:
    """pv, fav, cart and buy counts per key (0 when none); partial aggregation before the shuffle."""
    return clean.groupBy(*keys).agg(*[F.count_if(F.col("btag") == a).alias(a) for a in ACTIONS])


def implicit_ratings(counts: DataFrame, keys: list[str], cap: int = 20, score_col: str = "score") -> DataFrame:
    """``0.2·pv + 0.4·fav + 0.6·cart + 1.0·buy`` with each count capped at ``cap`` and null as 0."""
    score = reduce(lambda a, b: a + b, [
        F.lit(w) * F.least(F.coalesce(F.col(a), F.lit(0)), F.lit(cap)) for a, w in ACTION_WEIGHTS.items()
    ])
    return counts.select(*keys, F.round(score, 9).alias(score_col))


def _as_text_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols])


def column_cardinalities(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Row count and distinct count per column, a null counting as one value.

    Distinct pairs of column and value are counted per column. Whole numbers stay numbers and columns are told by
    their place, because a task holds all different pairs of its rows.
    """
    cols = cols or df.columns
    whole = [c for c in cols if df.schema[c].dataType.typeName() in ("byte", "short", "integer", "long")]
    texts = [c for c in cols if c not in whole]

    def distinct(names: list[str], kind: str) -> DataFrame:
        pairs = df.select(F.posexplode(F.array(*[F.col(c).cast(kind) for c in names])).alias("at", "value")).distinct()
        return pairs.groupBy("at").agg(F.count(F.lit(1)).alias("distinct")).select(
            F.array(*[F.lit(c) for c in names])[F.col("at")].alias("column"), "distinct")

    counts = [distinct(names, kind) for names, kind in ((whole, "bigint"), (texts, "string")) if names]
    return attach_scalars(reduce(DataFrame.unionByName, counts), df.agg(F.count(F.lit(1)).alias("rows"))).select(
        "column", "rows", "distinct")


def value_frequencies(df: DataFrame, cols: list[str], source_prefix: str) -> DataFrame:
    """Frequency of each value per column; values as text, null kept as its own value."""
    long = _as_text_columns(df, cols).unpivot([], cols, "column", "value")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")).select(
        F.concat(F.lit(source_prefix + "."), F.col("column")).alias("source"), "value", "count"
    )


def null_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Null count and percentage per column plus total and complete-row counts, in one scan."""
    cols = cols or df.columns
    aggs = [F.count(F.lit(1)).alias("__rows"),
            F.count_if(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])).alias("__complete")]
    aggs += [F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    wide = df.agg(*aggs)
    return wide.unpivot(["__rows", "__complete"], cols, "column", "nulls").select(
        "column", "nulls",
        F.when(F.col("__rows") > 0, 100.0 * F.col("nulls") / F.col("__rows")).alias("pct"),
        F.col("__rows").alias("rows"), F.col("__complete").alias("complete"),
    )
