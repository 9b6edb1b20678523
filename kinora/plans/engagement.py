"""Jobs on how users react to films: activity pages, the effect of recommendations, and a back-test of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators import activity as A
from kinora.operators.common import keyed_running_totals
from kinora.plans.content import content_recommendation_refresh
from kinora.plans.site import ACCEPTED_COMMENTS_SQL, EVENTS_SQL
from kinora.sources.tables import read_table

KNOWN_FILM_TAGS = ("like_movie_id", "rating_movie_id", "comment_movie_id")

USER_ACTIVITY_FEEDS_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE user_id IS NOT NULL), c AS ({ACCEPTED_COMMENTS_SQL}),
likes AS (SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n,
                 row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) AS k
          FROM e WHERE action = 'like' AND movie_id IN (SELECT movie_id FROM movies)),
shown AS (
  SELECT 'like' AS feed, user_id, event_id, ts, movie_id, CAST(NULL AS VARCHAR) AS text FROM likes WHERE n % 2 = 1 AND k = 1
  UNION ALL SELECT 'comment', user_id, event_id, ts, movie_id, content FROM c
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.action = 'uncomment' AND e.comment_id = c.comment_id AND e.user_id = c.user_id)
  UNION ALL SELECT 'search', user_id, event_id, ts, NULL, search_key FROM e WHERE action = 'search'
  UNION ALL SELECT 'view', user_id, event_id, ts, movie_id, NULL FROM e WHERE action = 'browse' AND movie_id IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY user_id, feed ORDER BY ts DESC, event_id DESC) AS p FROM shown)
SELECT user_id, feed, CAST(p AS INTEGER) AS position, event_id, ts, movie_id, text FROM numbered
WHERE feed <> 'like' OR p <= 5
"""
RECOMMENDATION_EFFECT_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_SQL}) WHERE movie_id IS NOT NULL),
b AS (SELECT event_id, user_id, movie_id, ts, coalesce(from_rcmd, false) AS recommended FROM e WHERE action = 'browse'),
r AS (
  SELECT * FROM (SELECT 'like' AS kind, event_id, user_id, movie_id, ts,
                        row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts, event_id) AS k
                 FROM e WHERE action = 'like' AND user_id IS NOT NULL) WHERE k % 2 = 1
  UNION ALL SELECT 'rate', event_id, user_id, movie_id, ts, 1 FROM e WHERE action = 'rate' AND rating BETWEEN 1 AND 5
  UNION ALL SELECT 'comment', event_id, user_id, movie_id, ts, 1 FROM e
  WHERE action = 'comment' AND trim(title) <> '' AND trim(content) <> ''),
credited AS (
  SELECT r.kind, r.event_id, arg_max(b.event_id, (b.ts, b.event_id)) AS browse
  FROM r JOIN b ON b.user_id = r.user_id AND b.movie_id = r.movie_id AND (b.ts, b.event_id) < (r.ts, r.event_id)
  GROUP BY ALL),
per_browse AS (SELECT browse, count(*) FILTER (WHERE kind = 'like') AS likes, count(*) FILTER (WHERE kind = 'rate') AS ratings,
                      count(*) FILTER (WHERE kind = 'comment') AS comments FROM credited GROUP BY browse)
SELECT CAST(b.ts AS DATE) AS day, recommended, count(*) AS browses, CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(ratings), 0) AS BIGINT) AS ratings, CAST(coalesce(sum(comments), 0) AS BIGINT) AS comments
FROM b LEFT JOIN per_browse p ON p.browse = b.event_id GROUP BY ALL
"""


def user_activity_feeds(spark: SparkSession, data_dir: str, latest_likes: int = 5) -> DataFrame:
    """Each user's activity page: the last liked films and all own comments, searches and views, newest first."""
    events = A.clean_events(read_table(spark, data_dir, "site_events"),
                            ("like", "comment", "uncomment", "search", "browse")).where("user_id is not null")
    return A.activity_feeds(events, read_table(spark, data_dir, "movies"), latest_likes)


def recommendation_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browses per day, from recommendations and others, with the likes, ratings and comments that they led to.

    A reaction is credited to the user's last browse of the film before it. Browses are numbered
    within user and film by a keyed scan, so a reaction's browse is found by its number.
    """
    events = A.clean_events(read_table(spark, data_dir, "site_events"), ("browse", "like", "rate", "comment"))
    events = events.where("movie_id is not null").select(
        "event_id", "user_id", "movie_id", "ts", F.to_date("ts").alias("day"),
        F.coalesce("from_rcmd", F.lit(False)).alias("recommended"), (F.col("action") == "browse").cast("int").alias("browse"),
        (F.col("action") == "like").cast("int").alias("like"),
        ((F.col("action") == "rate") & F.col("rating").between(1, 5)).alias("rated"),
        ((F.col("action") == "comment") & (F.trim("title") != "") & (F.trim("content") != "")).alias("commented"))
    own = keyed_running_totals(events.where("user_id is not null"), ["user_id", "movie_id"], ["ts", "event_id"],
                               ["browse", "like"])
    key = ["user_id", "movie_id", "number"]
    led_to = own.where("browse = 0 and _before_browse > 0").withColumn("number", F.col("_before_browse")).groupBy(*key).agg(
        F.count_if((F.col("like") == 1) & (F.col("_before_like") % 2 == 0)).alias("likes"),
        F.count_if("rated").alias("ratings"), F.count_if("commented").alias("comments"))
    browses = own.where("browse = 1").withColumn("number", F.col("_before_browse") + 1).join(led_to, key, "left")
    columns = ["day", "recommended", "likes", "ratings", "comments"]
    anonymous = events.where("user_id is null and browse = 1")
    return browses.select(*columns).unionByName(anonymous.select("day", "recommended"), allowMissingColumns=True).groupBy(
        "day", "recommended").agg(F.count("*").alias("browses"),
                                  *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns[2:]])


def backtest(recommended: DataFrame, welcomed: DataFrame, known: DataFrame, users: DataFrame) -> DataFrame:
    """Precision and recall per user of ``recommended`` films against ``welcomed`` ones.

    All but ``users`` hold pairs ``(user_id, movie_id)``; the pairs in ``known`` count for neither side.
    """
    pair = ["user_id", "movie_id"]
    marked = recommended.select(*pair, F.lit(1).alias("r"), F.lit(0).alias("w")).unionByName(
        welcomed.select(*pair, F.lit(0).alias("r"), F.lit(1).alias("w")))
    marked = marked.groupBy(*pair).agg(F.max("r").alias("r"), F.max("w").alias("w")).join(known, pair, "left_anti")
    sums = marked.groupBy("user_id").agg(F.sum("r").alias("recommended"), F.sum("w").alias("welcomed"),
                                         F.sum(F.col("r") * F.col("w")).alias("hits"))
    counts = ["recommended", "welcomed", "hits"]
    return users.select("user_id").distinct().join(sums, "user_id", "left").select(
        "user_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts]).select(
        "*", F.try_divide("hits", "recommended").alias("precision"), F.try_divide("hits", "welcomed").alias("recall"))


def content_recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each active account's recommended films it liked or rated well in the activity that followed."""
    events = A.clean_events(read_table(spark, data_dir, "site_events"), ("like", "rate"))
    movies = read_table(spark, data_dir, "movies")
    welcomed = A.current_likes(events, movies).where("liked").select("user_id", "movie_id").unionByName(
        A.current_ratings(events, movies).where("rating >= 4").select("user_id", "movie_id"))
    tags = read_table(spark, data_dir, "interest_tags").where(F.col("tag_type").isin(*KNOWN_FILM_TAGS))
    movie_id = F.col("tag_name").try_cast("bigint")
    known = tags.where(movie_id.cast("string") == F.col("tag_name")).select("user_id", movie_id.alias("movie_id"))
    active = read_table(spark, data_dir, "accounts").where("user_status = 1")
    return backtest(content_recommendation_refresh(spark, data_dir), welcomed, known, active)
