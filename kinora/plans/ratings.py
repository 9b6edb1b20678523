"""Rating jobs: merged rating sets, folds and holdouts, and factor-model recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators import activity as A
from kinora.operators import behavior as B
from kinora.operators import factorization as MF
from kinora.operators.common import attach_scalars, global_index
from kinora.operators.sequences import time_split
from kinora.session import work_path
from kinora.sources import files
from kinora.sources.tables import read_table

def input_order() -> list:
    """The dump's input order: ts, user_id, movie_id, rating, nulls first."""
    return [F.col(c).asc_nulls_first() for c in ("ts", "user_id", "movie_id", "rating")]


MERGED_RATINGS_SQL = """
WITH e AS (SELECT * EXCLUDE (action), lower(trim(action)) AS action FROM (SELECT DISTINCT ON (event_id) * FROM site_events)),
l AS (SELECT user_id, movie_id, CAST(arg_max(rating, (ts, event_id)) AS DOUBLE) AS rating FROM e
      WHERE action = 'rate' AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5
        AND movie_id IN (SELECT movie_id FROM movies) GROUP BY user_id, movie_id),
off AS (SELECT coalesce(max(user_id), 0) AS o FROM l)
SELECT user_id, movie_id, rating, 'local' AS source FROM l
UNION ALL
SELECT user_id + (SELECT o FROM off), movie_id, rating, 'external' FROM public_ratings WHERE rating IS NOT NULL
"""
RATING_KFOLD_SQL = """
SELECT user_id, movie_id, rating, ts,
       CAST(floor((row_number() OVER (ORDER BY ts NULLS FIRST, user_id NULLS FIRST, movie_id NULLS FIRST,
                                      rating NULLS FIRST) - 1) * 5 / count(*) OVER ()) + 1 AS INTEGER) AS fold
FROM public_ratings
"""

# (rank, iterations, regularization) of each model.
MERGED_MODEL = (10, 5, 0.01)
REPORT_MODEL = (12, 20, 0.01)
EVAL_MODEL = (10, 10, 0.1)
RECALL_MODEL = (10, 10, 0.1)


def local_ratings(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Site ratings: the last accepted rating per (user, film)."""
    return A.current_ratings(events, movies).select("user_id", "movie_id", F.col("rating").cast("double"))


def latest_external(ratings: DataFrame, larger_on_tie: bool = True) -> DataFrame:
    """Non-null public ratings, the row with the latest ts per (user, film); ties keep the larger rating."""
    r = ratings.where(F.col("rating").isNotNull())
    return r.groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "rating")).alias("_l")).select(
        "user_id", "movie_id", F.col("_l.rating").alias("rating"))


def shift_external(local: DataFrame, external: DataFrame) -> DataFrame:
    """External user ids shifted past the largest local id, so the two never collide."""
    offset = local.agg(F.coalesce(F.max("user_id"), F.lit(0)).alias("_off"))
    return attach_scalars(external, offset).withColumn("user_id", F.col("user_id") + F.col("_off")).drop("_off")


def merged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site ratings plus every non-null external rating with shifted user ids."""
    local = local_ratings(A.clean_events(read_table(spark, data_dir, "site_events"), ("rate",)), read_table(spark, data_dir, "movies"))
    ext = read_table(spark, data_dir, "public_ratings").where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating")
    return local.withColumn("source", F.lit("local")).unionByName(
        shift_external(local, ext).withColumn("source", F.lit("external")))


def rating_kfold(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five contiguous, disjoint folds of the external ratings in input order."""
    r = read_table(spark, data_dir, "public_ratings")
    idx = global_index(r, input_order(), "_i")
    n = r.agg(F.count(F.lit(1)).alias("_n"))
    return attach_scalars(idx, n).select(
        "user_id", "movie_id", "rating", "ts", (F.floor(F.col("_i") * k / F.col("_n")) + 1).cast("int").alias("fold"))


def holdout_range(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10,
                  max_test: int = 100000) -> DataFrame:
    """Each rater's rows at positions start..stop are test, up to ``max_test`` in input order."""
    from kinora.operators.common import rank_within_key

    r = global_index(read_table(spark, data_dir, "public_ratings"), input_order(), "_i")
    r = rank_within_key(r, "user_id", ["_i"], "_k").withColumn("_cand", (F.col("_k") + 1).between(start, stop))
    if max_test <= 0:
        return r.select("user_id", "movie_id", "rating", "ts", F.lit(False).alias("is_test"))
    cand = global_index(r.where("_cand").select("_i"), ["_i"], "_ci")
    return r.join(cand, "_i", "left").select(
        "user_id", "movie_id", "rating", "ts", F.coalesce(F.col("_ci") < max_test, F.lit(False)).alias("is_test"))


def merged_als_recommendations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` films for every local rater from a model over site and external ratings."""
    movies = read_table(spark, data_dir, "movies")
    local = local_ratings(A.clean_events(read_table(spark, data_dir, "site_events"), ("rate",)), movies)
    ext = shift_external(local, latest_external(read_table(spark, data_dir, "public_ratings")))
    rank, iters, reg = MERGED_MODEL
    model = MF.fit_als(local.unionByName(ext), rank, iters, reg)
    recs = MF.recommend_for_users(model, k, local.select("user_id").distinct())
    return recs.select(F.concat_ws("_", F.col("user_id").cast("string"), F.col("rank").cast("string")).alias("row_id"),
                       "user_id", "rank", "movie_id", "score")


def publish_merged_recommendations(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Overwrite the recommendation documents; a rerun replaces them rather than adding rows."""
    files.write_json_lines(merged_als_recommendations(spark, data_dir), out_dir)


def _report_model(spark: SparkSession, data_dir: str):
    rank, iters, reg = REPORT_MODEL
    return MF.fit_als(latest_external(read_table(spark, data_dir, "public_ratings")), rank, iters, reg)


def _with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    return df.join(movies.select("movie_id", "title"), "movie_id", "left").withColumn(
        "title", F.coalesce("title", F.lit("Unknown")))


def report_from_model(model, movies: DataFrame, k: int = 10) -> DataFrame:
    recs = _with_titles(MF.recommend_for_users(model, k), movies)
    return recs.select("user_id", "rank", "movie_id", "title", "score",
                       F.format_string("%d: %s (%.2f)", "rank", "title", "score").alias("line"))


def rating_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's ten best-predicted films with titles and report lines."""
    return report_from_model(_report_model(spark, data_dir), read_table(spark, data_dir, "movies"))


def save_rating_model(spark: SparkSession, data_dir: str, path: str) -> str:
    """Fit the report model and save it so later jobs score without refitting."""
    _report_model(spark, data_dir).save(path)
    return path


def movie_audience(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The users predicted to rate each film highest, with its title."""
    model = _report_model(spark, data_dir)
    return _with_titles(MF.recommend_for_items(model, k), read_table(spark, data_dir, "movies")).select(
        "movie_id", "rank", "user_id", "score", "title")


def score_missing_ratings(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Predicted scores for the (user, film) pairs whose external rating is missing."""
    model = MF.FactorModel.load(spark, model_path)
    pairs = read_table(spark, data_dir, "public_ratings").where(F.col("rating").isNull()).select(
        "user_id", "movie_id").distinct()
    return MF.score_pairs_from_factors(pairs, model.user_factors, model.item_factors)


def stored_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the report model once, then score missing ratings from the saved factors."""
    path = save_rating_model(spark, data_dir, work_path(spark, "rating_model", fresh=True))
    return score_missing_ratings(spark, data_dir, path)


def als_ranking_evaluation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Hits and NDCG@10 per rater for a model fitted without each rater's latest 20%."""
    r = latest_external(read_table(spark, data_dir, "public_ratings")).join(
        read_table(spark, data_dir, "public_ratings").where(F.col("rating").isNotNull())
        .groupBy("user_id", "movie_id").agg(F.max("ts").alias("ts")), ["user_id", "movie_id"])
    split = time_split(r.withColumn("seq", F.col("movie_id")))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    rank, iters, reg = EVAL_MODEL
    model = MF.fit_als(train, rank, iters, reg)
    recs = MF.recommend_for_users(model, k, test.select("user_id").distinct())
    scored = MF.ndcg_hits(recs, test)
    return test.select("user_id").distinct().join(scored, "user_id", "left").select(
        "user_id", F.coalesce("hits", F.lit(0)).alias("hits"), F.coalesce("ndcg", F.lit(0.0)).alias("ndcg"))


def behavior_model(spark: SparkSession, data_dir: str):
    clean = B.clean_behavior(read_table(spark, data_dir, "shop_behavior"))
    scores = B.implicit_ratings(B.action_counts(clean, ["user_id", "item_id"]), ["user_id", "item_id"])
    rank, iters, reg = RECALL_MODEL
    return MF.fit_als(scores, rank, iters, reg, item_col="item_id", rating_col="score")


def behavior_als_recall(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top three recalled items per shopper from a model over implicit behaviour ratings."""
    return MF.recommend_for_users(behavior_model(spark, data_dir), k, item_out="item_id")


def export_recall(spark: SparkSession, data_dir: str, out_dir: str, key: str = "als_recall") -> None:
    """One key-value field per user holding the recalled item ids as a JSON list."""
    recs = behavior_als_recall(spark, data_dir)
    packed = recs.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("rank", "item_id"))).alias("_r")).select(
        F.lit(key).alias("key"), "user_id", F.to_json(F.col("_r.item_id")).alias("value"))
    files.write_key_values(packed, out_dir, "key", "user_id", "value")


def chat_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer 'user id + count' chat requests with that user's top recommended films."""
    conv = read_table(spark, data_dir, "conversations").where(F.col("role") == "user").distinct()
    nums = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit("[0-9]+"), 0)
    req = conv.select("conv_id", "turn", nums.alias("_d")).select(
        "conv_id", "turn", (F.size("_d") == 2).alias("_ok2"),
        F.get("_d", 0).try_cast("bigint").alias("user_id"),
        # A count too long for a bigint asks for more films than any list has.
        F.coalesce(F.get("_d", 1).try_cast("bigint"), F.lit(2**62)).alias("_n"))
    model = _report_model(spark, data_dir)
    asked = req.where("_ok2 and user_id is not null").select("user_id").distinct()
    ranking = _with_titles(MF.recommend_for_users(model, 10, asked), read_table(spark, data_dir, "movies"))
    known = model.users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    req = req.join(known, "user_id", "left").withColumn(
        "status", F.when(~F.col("_ok2"), F.lit("malformed")).when(F.col("_known").isNull(), F.lit("unknown"))
        .otherwise(F.lit("ok")))
    ok = req.where(F.col("status") == "ok").join(ranking, "user_id").where(F.col("rank") <= F.col("_n")).select(
        "conv_id", "turn", "status", "rank", "movie_id", "title")
    bad = req.where(F.col("status") != "ok").select(
        "conv_id", "turn", "status", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("bigint").alias("movie_id"),
        F.lit(None).cast("string").alias("title"))
    return ok.unionByName(bad)


def training_log(spark: SparkSession, data_dir: str, folds: int = 3, batches: int = 8, k: int = 10) -> DataFrame:
    """A per-epoch, per-batch evaluation log of factor models over the external ratings.

    Epoch ``e`` fits on every contiguous fold but ``e`` and evaluates on fold
    ``e``: squared-error loss on the held-out ratings, and hits and NDCG@k of
    each user's held-out films; users are grouped into hashed batches.
    """
    r = rating_kfold(spark, data_dir, folds).where(F.col("rating").isNotNull())
    logs = []
    rank, iters, reg = EVAL_MODEL
    for e in range(1, folds + 1):
        train = r.where(F.col("fold") != e)
        test = r.where(F.col("fold") == e)
        model = MF.fit_als(train, rank, iters, reg)
        scores = MF.score_pairs_from_factors(
            test.select("user_id", "movie_id").distinct(), model.user_factors, model.item_factors)
        loss = test.join(scores, ["user_id", "movie_id"]).groupBy("user_id").agg(
            F.avg((F.col("score") - F.col("rating")) ** 2).alias("mse_loss"))
        recs = MF.recommend_for_users(model, k, test.select("user_id").distinct())
        ranking = MF.ndcg_hits(recs, test)
        per_user = test.select("user_id").distinct().join(loss, "user_id", "left").join(ranking, "user_id", "left")
        logs.append(per_user.select(F.lit(e).alias("epoch"), F.pmod(F.xxhash64("user_id"), F.lit(batches)).alias("batch"),
                                    F.coalesce("hits", F.lit(0)).alias("hits"), "mse_loss", "ndcg"))
    out = logs[0]
    for extra in logs[1:]:
        out = out.unionByName(extra)
    return out.groupBy("epoch", "batch").agg(F.sum("hits").alias("hits"), F.avg("mse_loss").alias("mse_loss"),
                                            F.avg("ndcg").alias("ndcg"))


def metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch: summed hits and averaged losses and NDCG of the training log, nulls skipped."""
    from kinora.operators.policy import summarize_metrics

    return summarize_metrics(training_log(spark, data_dir), ["epoch"])
