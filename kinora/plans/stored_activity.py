"""Current ratings, likes and comments as stored tables that take in new site events.

A stored row holds just enough to go on from: for ratings and likes the number of events and the
last two, for comments the accepted one, and for deletions the first of each user. So a load reads
its own events and the buckets that they touch, not the whole log, and late events find their place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators import activity as A
from kinora.operators.common import top_k_per_key
from kinora.session import work_path
from kinora.sources.keyed import KeyedStore, KeyedTable
from kinora.sources.tables import read_table

PAIR = ["user_id", "movie_id"]
EVENT = "struct<ts:timestamp_ntz,event_id:bigint,rating:int>"
COMMENT = ("struct<ts:timestamp_ntz,event_id:bigint,user_id:bigint,movie_id:bigint,title:string,content:string,"
           "emotion:int>")


def _last_two(rows: DataFrame) -> DataFrame:
    """Add up the events of each pair, and keep the last two."""
    events = rows.select(*PAIR, F.explode(F.array("last", "before")).alias("event")).where("event is not null")
    latest = top_k_per_key(events, PAIR, [F.desc("event")], 2).groupBy(*PAIR).agg(
        F.max("event").alias("last"), F.max(F.when(F.col("rank") == 2, F.col("event"))).alias("before"))
    return rows.groupBy(*PAIR).agg(F.sum("n").alias("n")).join(latest, PAIR).select(*PAIR, "n", "last", "before")


def _first(*keys: str):
    return lambda rows: rows.groupBy(*keys).agg(F.min("first").alias("first"))


PAIR_STATE = KeyedTable(f"user_id long, movie_id long, n long, last {EVENT}, before {EVENT}", PAIR, _last_two)
TABLES = {
    "ratings": PAIR_STATE,
    "likes": PAIR_STATE,
    "comments": KeyedTable(f"comment_id long, first {COMMENT}", ["comment_id"], _first("comment_id")),
    "deletions": KeyedTable("comment_id long, user_id long, first struct<ts:timestamp_ntz,event_id:bigint>",
                            ["comment_id", "user_id"], _first("comment_id", "user_id")),
}


def activity_store(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, path, TABLES)


def load_events(store: KeyedStore, events: DataFrame, movies: DataFrame) -> int:
    """Take new events into the stored tables, all at once, and return the new version.

    Event ids rise in order of arrival. Those up to the last one of the load before are known and
    skipped, so that a repeated or overlapping load changes nothing twice.
    """
    known = store.loaded()
    if known is not None:
        events = events.where(F.col("event_id") > known)
    newest = events.agg(F.max("event_id")).first()[0]
    if newest is None:
        return store.version()
    events = A.clean_events(events, ("rate", "like", "comment", "uncomment"))
    films = movies.select("movie_id").distinct()

    def pairs(rows: DataFrame, rating: F.Column) -> DataFrame:
        event = F.struct("ts", "event_id", rating.cast("int").alias("rating"))
        return rows.select(*PAIR, F.lit(1).cast("long").alias("n"), event.alias("last"),
                           F.lit(None).cast(EVENT).alias("before"))

    comment = F.struct("ts", "event_id", "user_id", "movie_id", "title", "content", "emotion")
    deletions = events.where("action = 'uncomment' and comment_id is not null and user_id is not null")
    return store.update({
        "ratings": pairs(A.rating_rows(events, films).where("reason is null"), F.col("rating")),
        "likes": pairs(A.like_rows(events).join(films, "movie_id", "left_semi"), F.lit(None)),
        "comments": A.comment_rows(events).where("reason is null").select("comment_id", comment.alias("first")),
        "deletions": deletions.select("comment_id", "user_id", F.struct("ts", "event_id").alias("first")),
    }, newest)


def stored_ratings(store: KeyedStore, version: int | None = None) -> DataFrame:
    """Each user's current rating of a film, the one before it, and how often they rated it."""
    return store.read("ratings", version).select(
        *PAIR, "last.rating", F.col("before.rating").alias("previous_rating"), F.col("last.ts").alias("rated_at"),
        F.col("n").alias("n_ratings"))


def stored_likes(store: KeyedStore, version: int | None = None) -> DataFrame:
    """Whether a user likes a film, and since when, or when they last did; every like event toggles."""
    liked = F.col("n") % 2 == 1
    return store.read("likes", version).select(
        *PAIR, liked.alias("liked"), F.when(liked, F.col("last.ts")).otherwise(F.col("before.ts")).alias("liked_at"))


def stored_comments(store: KeyedStore, version: int | None = None) -> DataFrame:
    """Accepted comments, and when their authors deleted them."""
    comments = store.read("comments", version).select("comment_id", "first.*")
    deleted = store.read("deletions", version).select("comment_id", "user_id", F.col("first.ts").alias("deleted_at"))
    return comments.join(deleted, ["comment_id", "user_id"], "left").select(
        "comment_id", "user_id", "movie_id", "title", "content", "emotion", F.col("ts").alias("created_at"),
        F.col("deleted_at").isNull().alias("live"), "deleted_at")


def changes(store: KeyedStore, before: int, after: int) -> DataFrame:
    """Rows that differ between two versions, with their rating, or 1 and 0 for liked and live."""
    found = []
    for target, view, keys, record, value in (
            ("rating", stored_ratings, PAIR, "movie_id", "rating"), ("like", stored_likes, PAIR, "movie_id", "liked"),
            ("comment", stored_comments, ["comment_id"], "comment_id", "live")):
        old, new = (view(store, version) for version in (before, after))
        old = old.select(*keys, F.struct(*old.columns).alias("old"))
        new = new.select(*keys, F.struct(*new.columns).alias("new"))
        found.append(new.join(old, keys, "left").where(~F.col("new").eqNullSafe(F.col("old"))).select(
            F.lit(target).alias("target"), "new.user_id", F.col(f"new.{record}").alias("record_id"),
            F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
            F.col(f"old.{value}").cast("int").alias("old_value"), F.col(f"new.{value}").cast("int").alias("new_value")))
    return found[0].unionByName(found[1]).unionByName(found[2])


def activity_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the newest month of site events changes in the stored ratings, likes and comments.

    The month begins with the first event to arrive that is dated in it.
    """
    events, movies = read_table(spark, data_dir, "site_events"), read_table(spark, data_dir, "movies")
    month = events.agg(F.date_trunc("month", F.max("ts")).cast("timestamp_ntz")).first()[0]
    first = events.where(F.col("ts") >= F.lit(month).cast("timestamp_ntz")).agg(F.min("event_id")).first()[0]
    store = activity_store(spark, work_path(spark, "activity", fresh=True))
    before = load_events(store, events.where(F.col("event_id") < first), movies)
    return changes(store, before, load_events(store, events, movies))
