"""Jobs over the shop behaviour log and shopper attributes."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators import behavior as B
from kinora.operators import sequences as S
from kinora.sources import files
from kinora.sources.tables import read_table

SHOPPER_CLASS_COLUMNS = ["sex", "age_level", "pvalue_level", "shopping_level", "occupation", "new_user_class_level"]
COHORT_BANDS = {"A": (6, 50), "B": (51, 200)}
COHORT_QUOTAS = {"A": 60000, "B": 20000}

# DuckDB statements stating what some jobs return, over the tables as views.
CLEAN_BEHAVIOR_SQL = """
WITH norm AS (
  SELECT *, lower(trim(btag)) AS b FROM shop_behavior
  WHERE lower(trim(btag)) IN ('pv', 'fav', 'cart', 'buy') AND ts IS NOT NULL
)
SELECT DISTINCT ON (seq) seq, user_id, item_id, cate_id, brand_id, shop_id, b AS btag, ts FROM norm
"""
BEHAVIOR_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_BEHAVIOR_SQL})
SELECT user_id, brand_id,
       count(*) FILTER (WHERE btag = 'pv') AS pv, count(*) FILTER (WHERE btag = 'fav') AS fav,
       count(*) FILTER (WHERE btag = 'cart') AS cart, count(*) FILTER (WHERE btag = 'buy') AS buy
FROM clean WHERE brand_id IS NOT NULL GROUP BY user_id, brand_id
"""
IMPLICIT_RATINGS_SQL = f"""
WITH clean AS ({CLEAN_BEHAVIOR_SQL}),
c AS (
  SELECT user_id, cate_id,
         count(*) FILTER (WHERE btag = 'pv') AS pv, count(*) FILTER (WHERE btag = 'fav') AS fav,
         count(*) FILTER (WHERE btag = 'cart') AS cart, count(*) FILTER (WHERE btag = 'buy') AS buy
  FROM clean GROUP BY user_id, cate_id
)
SELECT user_id, cate_id,
       round(CAST(0.2 * least(pv, 20) + 0.4 * least(fav, 20) + 0.6 * least(cart, 20) + 1.0 * least(buy, 20) AS DOUBLE), 9)
       AS score
FROM c
"""
FIRST_INTERACTIONS_SQL = f"""
WITH clean AS ({CLEAN_BEHAVIOR_SQL})
SELECT user_id, item_id, btag, arg_min(ts, (ts, seq)) AS ts, arg_min(seq, (ts, seq)) AS seq
FROM clean GROUP BY user_id, item_id, btag
"""
TIME_SPLIT_SQL = f"""
WITH clean AS ({CLEAN_BEHAVIOR_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS position,
             count(*) OVER (PARTITION BY user_id) AS n FROM clean)
SELECT seq, user_id, item_id, btag, ts, CAST(position AS INTEGER) AS position,
       CASE WHEN position <= CASE WHEN n <= 3 THEN n ELSE round_even(0.8 * n, 0) END THEN 'train' ELSE 'test' END AS split
FROM o
"""
UNSEEN_FILTER_SQL = f"""
WITH s AS ({TIME_SPLIT_SQL})
SELECT seq, user_id, item_id, ts FROM s t WHERE split = 'test'
  AND user_id IN (SELECT user_id FROM s WHERE split = 'train')
  AND item_id IN (SELECT item_id FROM s WHERE split = 'train')
"""
ITEM_VOCABULARY_SQL = f"""
WITH s AS ({TIME_SPLIT_SQL}),
c AS (SELECT item_id, count(*) AS train_count FROM s WHERE split = 'train' GROUP BY item_id),
v AS (SELECT item_id, row_number() OVER (ORDER BY train_count DESC, item_id) - 1 AS code, train_count FROM c)
SELECT i.item_id, coalesce(v.code, (SELECT count(*) FROM c)) AS code, coalesce(v.train_count, 0) AS train_count
FROM (SELECT DISTINCT item_id FROM s) i LEFT JOIN v USING (item_id)
"""
HISTORY_SNAPSHOTS_SQL = f"""
WITH s AS ({TIME_SPLIT_SQL}),
t AS (SELECT user_id, item_id, position,
             row_number() OVER (PARTITION BY user_id ORDER BY position DESC) AS back FROM s WHERE split = 'train')
SELECT user_id, list_reverse(list_resize(list(item_id ORDER BY position DESC), 10, -1)) AS history
FROM t WHERE back <= 10 GROUP BY user_id
"""
USER_SEQUENCES_SQL = f"""
WITH clean AS ({CLEAN_BEHAVIOR_SQL})
SELECT user_id, list(item_id ORDER BY ts, seq) AS items, list(btag ORDER BY ts, seq) AS actions,
       CAST(count(*) AS INTEGER) AS n
FROM clean GROUP BY user_id
"""
COLUMN_CARDINALITIES_SQL = """
SELECT 'seq' AS "column", count(*) AS rows, count(DISTINCT seq) + max(CASE WHEN seq IS NULL THEN 1 ELSE 0 END) AS "distinct" FROM shop_behavior
UNION ALL SELECT 'user_id', count(*), count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) FROM shop_behavior
UNION ALL SELECT 'item_id', count(*), count(DISTINCT item_id) + max(CASE WHEN item_id IS NULL THEN 1 ELSE 0 END) FROM shop_behavior
UNION ALL SELECT 'cate_id', count(*), count(DISTINCT cate_id) + max(CASE WHEN cate_id IS NULL THEN 1 ELSE 0 END) FROM shop_behavior
UNION ALL SELECT 'brand_id', count(*), count(DISTINCT brand_id) + max(CASE WHEN brand_id IS NULL THEN 1 ELSE 0 END) FROM shop_behavior
UNION ALL SELECT 'shop_id', count(*), count(DISTINCT shop_id) + max(CASE WHEN shop_id IS NULL THEN 1 ELSE 0 END) FROM shop_behavior
UNION ALL SELECT 'btag', count(*), count(DISTINCT btag) + max(CASE WHEN btag IS NULL THEN 1 ELSE 0 END) FROM shop_behavior
UNION ALL SELECT 'ts', count(*), count(DISTINCT ts) + max(CASE WHEN ts IS NULL THEN 1 ELSE 0 END) FROM shop_behavior
"""
NULL_PROFILE_SQL = """
WITH t AS (SELECT * FROM shop_behavior), n AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE seq IS NOT NULL AND user_id IS NOT NULL AND item_id IS NOT NULL AND cate_id IS NOT NULL
                   AND brand_id IS NOT NULL AND shop_id IS NOT NULL AND btag IS NOT NULL AND ts IS NOT NULL)
  AS complete FROM t),
u AS (UNPIVOT (SELECT count(*) - count(seq) AS seq, count(*) - count(user_id) AS user_id,
  count(*) - count(item_id) AS item_id, count(*) - count(cate_id) AS cate_id, count(*) - count(brand_id) AS brand_id,
  count(*) - count(shop_id) AS shop_id, count(*) - count(btag) AS btag, count(*) - count(ts) AS ts FROM t)
  ON COLUMNS(*) INTO NAME "column" VALUE nulls)
SELECT "column", nulls, 100.0 * nulls / rows AS pct, rows, complete FROM u, n
"""


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.clean_behavior(read_table(spark, data_dir, "shop_behavior"))


def split_log(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    return S.time_split(clean_log(spark, data_dir), test_size)


def behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """pv/fav/cart/buy counts per (user, brand)."""
    clean = clean_log(spark, data_dir).where(F.col("brand_id").isNotNull())
    return B.action_counts(clean, ["user_id", "brand_id"])


def implicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One capped, weighted implicit rating per (user, category)."""
    counts = B.action_counts(clean_log(spark, data_dir), ["user_id", "cate_id"])
    return B.implicit_ratings(counts, ["user_id", "cate_id"])


def column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct values (null counted as a value) of every behaviour-log column."""
    return B.column_cardinalities(read_table(spark, data_dir, "shop_behavior"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and percentages per behaviour-log column and the complete-row count."""
    return B.null_profile(read_table(spark, data_dir, "shop_behavior"))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class frequencies of the raw behaviour type and the shopper class columns."""
    log = B.value_frequencies(read_table(spark, data_dir, "shop_behavior"), ["btag"], "shop_behavior")
    shop = B.value_frequencies(read_table(spark, data_dir, "shoppers"), SHOPPER_CLASS_COLUMNS, "shoppers")
    return log.unionByName(shop)


def behavior_sessions(spark: SparkSession, data_dir: str, gap: int = 3600) -> DataFrame:
    """Session numbers per user, opening a new session after more than ``gap`` seconds idle."""
    return S.sessionize(clean_log(spark, data_dir), gap).select("seq", "user_id", "ts", "session")


def first_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first row of each (user, item, action)."""
    return S.first_interactions(clean_log(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row with its position in the user's order and its train/test side."""
    return split_log(spark, data_dir).select("seq", "user_id", "item_id", "btag", "ts", "position", "split")


def write_time_split(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write train and test as separate outputs."""
    df = time_split(spark, data_dir)
    df.write.mode("overwrite").partitionBy("split").parquet(out_dir)


def unseen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows whose user and item both occur in training."""
    return S.unseen_filter(split_log(spark, data_dir))


def item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense item codes by falling train frequency, one shared code for test-only items."""
    return S.item_vocabulary(split_log(spark, data_dir))


def feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest item features and user attributes from train rows, plus a padding item."""
    return S.feature_tables(split_log(spark, data_dir), read_table(spark, data_dir, "shoppers"))


def user_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ordered items and actions."""
    return S.user_sequences(clean_log(spark, data_dir))


def history_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last ten train items per user, left-padded."""
    return S.history_snapshots(split_log(spark, data_dir))


def eval_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation transitions: ten warm-up train rows followed by the test rows."""
    return S.eval_transitions(split_log(spark, data_dir))


def rl_transition_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train transitions with rewards, done flags and discounted returns."""
    return S.train_transitions(split_log(spark, data_dir))


def write_rl_dataset(spark: SparkSession, data_dir: str, out_dir: str, buckets: int = 64) -> None:
    """Write the train/test split and the transitions, bucketed by user for training readers."""
    write_time_split(spark, data_dir, f"{out_dir}/split")
    tr = rl_transition_build(spark, data_dir).withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
    tr.write.mode("overwrite").partitionBy("bucket").parquet(f"{out_dir}/transitions")


def negative_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives and one unseen-item negative per positive."""
    return S.negative_samples(clean_log(spark, data_dir))


def negative_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train transitions plus negative copies of each eligible user's later half."""
    clean = clean_log(spark, data_dir)
    return S.negative_transitions(S.train_transitions(S.time_split(clean)), clean)


def cohort_sample(spark: SparkSession, data_dir: str, quota_a: int = COHORT_QUOTAS["A"],
                  quota_b: int = COHORT_QUOTAS["B"]) -> DataFrame:
    """All clean rows of exact per-band user samples."""
    clean = clean_log(spark, data_dir)
    counts = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("_cnt"))
    kept = S.activity_bands(counts, COHORT_BANDS, {"A": quota_a, "B": quota_b})
    return clean.join(kept, "user_id").select("seq", "user_id", "item_id", "btag", "ts", "band")


def sequence_training_set(spark: SparkSession, data_dir: str, quota_a: int = COHORT_QUOTAS["A"],
                          quota_b: int = COHORT_QUOTAS["B"]) -> DataFrame:
    """First interactions of sampled shoppers joined to their attributes."""
    shoppers = read_table(spark, data_dir, "shoppers")
    clean = clean_log(spark, data_dir).join(shoppers.select("user_id"), "user_id", "left_semi")
    firsts = S.first_interactions(clean, extra=("cate_id", "brand_id", "shop_id"))
    counts = firsts.groupBy("user_id").agg(F.count(F.lit(1)).alias("_cnt"))
    kept = S.activity_bands(counts, COHORT_BANDS, {"A": quota_a, "B": quota_b})
    age_band = (F.when(F.col("age") < 30, 1).when(F.col("age") < 40, 2).when(F.col("age") < 50, 3)
                .otherwise(4))
    return firsts.join(kept.select("user_id"), "user_id").join(shoppers, "user_id").select(
        "user_id", "item_id", "btag", "ts", "cate_id", "brand_id", "shop_id", "sex",
        age_band.alias("age_band"), "pur_power",
    )


def export_sequence_training_set(spark: SparkSession, data_dir: str, out_dir: str) -> float:
    """Write the prepared rows as headerless CSV and return the elapsed seconds."""
    start = time.monotonic()
    sequence_training_set(spark, data_dir).write.mode("overwrite").option("header", "false").csv(out_dir)
    return time.monotonic() - start


def popularity_next_item_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-item hits and discounted gain of a top-10 popularity list."""
    return S.popularity_next_item(split_log(spark, data_dir))


def state_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transition states expanded to the user's and the items' behaviour-model factors (length 110)."""
    from kinora.operators.factorization import state_vectors as expand
    from kinora.plans.ratings import RECALL_MODEL, behavior_model

    model = behavior_model(spark, data_dir)
    t = rl_transition_build(spark, data_dir).select("user_id", "step", "state")
    return expand(t, model.user_factors, model.item_factors, RECALL_MODEL[0])


def state_vectors_table(spark: SparkSession, data_dir: str, width: int = 32) -> DataFrame:
    """Transition states expanded to supplied user and item embeddings of ``width`` numbers."""
    from kinora.operators.factorization import state_vectors as expand

    def vectors(name: str, key: str) -> DataFrame:
        filled = F.transform("vec", lambda x: F.coalesce(x, F.lit(0.0).cast("float")))
        return read_table(spark, data_dir, name).where(F.size("vec") == width).select(
            F.col(key).alias("id"), filled.alias("features"))

    t = rl_transition_build(spark, data_dir).select("user_id", "step", "state")
    return expand(t, vectors("user_vectors", "user_id"), vectors("item_vectors", "item_id"), width)


def policy_training_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitions in dense item codes, with each user's returns scaled to a length of one."""
    split = split_log(spark, data_dir)
    return S.encode_transitions(split, S.item_vocabulary(split).checkpoint())


def write_policy_training(spark: SparkSession, data_dir: str, out_dir: str, buckets: int = 64) -> None:
    """The encoded transitions in files by bucket of users, and the item codes beside them."""
    item_vocabulary(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/items")
    rows = policy_training_export(spark, data_dir).withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{out_dir}/transitions")


def off_policy_weights(spark: SparkSession, data_dir: str, k: int = 10, clip: float = 2.0) -> DataFrame:
    """Importance-weighted top-k objective per user over the train transitions.

    The logged probabilities come from the log itself: the behaviour policy
    ``b`` is an item's share of all train rows, the target policy ``p`` its
    share of the user's own train rows; ``G`` is the transition's return.
    """
    from kinora.operators.policy import off_policy_objective, off_policy_terms

    split = split_log(spark, data_dir)
    train = split.where(F.col("split") == "train")
    total = train.agg(F.count(F.lit(1)).alias("_t"))
    from kinora.operators.common import attach_scalars

    b = attach_scalars(train.groupBy("item_id").agg(F.count(F.lit(1)).alias("_c")), total).select(
        "item_id", (F.col("_c") / F.col("_t")).alias("b"))
    per_user = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_u"))
    p = train.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("_c")).join(per_user, "user_id").select(
        "user_id", "item_id", (F.col("_c") / F.col("_u")).alias("p"))
    tr = S.train_transitions(split).select("user_id", "step", F.col("action").alias("item_id"), "ret")
    logged = tr.join(p, ["user_id", "item_id"]).join(b, "item_id")
    return off_policy_objective(off_policy_terms(logged, k, clip), ["user_id"])


def q_targets(spark: SparkSession, data_dir: str, k: int = 10, gamma: float = 0.99, lam: float = 0.75) -> DataFrame:
    """Twin-critic targets for the train transitions.

    Two behaviour models fitted with different seeds act as the critics; each
    user's candidate actions are the first model's top ``k`` items, scored by
    both.
    """
    from kinora.operators import factorization as MF
    from kinora.operators.policy import q_targets as targets
    from kinora.plans.ratings import RECALL_MODEL

    clean = clean_log(spark, data_dir)
    scores = B.implicit_ratings(B.action_counts(clean, ["user_id", "item_id"]), ["user_id", "item_id"])
    rank, iters, reg = RECALL_MODEL
    m1 = MF.fit_als(scores, rank, iters, reg, seed=1, item_col="item_id", rating_col="score")
    m2 = MF.fit_als(scores, rank, iters, reg, seed=2, item_col="item_id", rating_col="score")
    cand = MF.recommend_for_users(m1, k, item_out="movie_id").select("user_id", "movie_id", F.col("score").alias("q1"))
    q2 = MF.score_pairs_from_factors(cand.select("user_id", "movie_id"), m2.user_factors, m2.item_factors)
    cand = cand.join(q2.withColumnRenamed("score", "q2"), ["user_id", "movie_id"]).select(
        "user_id", F.col("movie_id").alias("action"), "q1", F.coalesce("q2", F.lit(0.0)).alias("q2"))
    tr = rl_transition_build(spark, data_dir).select("user_id", "step", "action", "reward", "done")
    return targets(tr, cand, gamma, lam)
