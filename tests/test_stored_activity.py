"""Stored ratings, likes and comments: loads in parts, repeated and aborted, against the whole log."""

import pytest
from pyspark.sql import functions as F

from kinora.plans import site
from kinora.plans import stored_activity as S
from tests.helpers import norm

VIEWS = [(S.stored_ratings, site.current_ratings), (S.stored_likes, site.current_likes),
         (S.stored_comments, site.current_comments)]


def tables(store, version=None):
    return [norm(view(store, version).collect()) for view, _ in VIEWS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overlapping_loads_equal_the_whole_log(spark, data_root, tmp_path, folder):
    data = f"{data_root}/{folder}"
    events, movies = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("site_events", "movies"))
    low, high = events.selectExpr("percentile(event_id, 0.4)", "percentile(event_id, 0.7)").first()
    store = S.activity_store(spark, str(tmp_path))
    S.load_events(store, events.where(F.col("event_id") <= high), movies)
    first = tables(store)
    S.load_events(store, events.where(F.col("event_id") > low), movies)
    whole = [norm(job(spark, data).select(view(store).columns).collect()) for view, job in VIEWS]
    assert tables(store) == whole != first
    assert tables(store, 1) == first
    assert S.load_events(store, events, movies) == 2


def test_an_aborted_load_changes_nothing(spark, data_root, tmp_path):
    events, movies = (spark.read.parquet(f"{data_root}/odd/{name}.parquet") for name in ("site_events", "movies"))
    store = S.activity_store(spark, str(tmp_path))
    middle = events.selectExpr("percentile(event_id, 0.5)").first()[0]
    S.load_events(store, events.where(F.col("event_id") <= middle), movies)
    before = tables(store)
    # Ratings are written when the titles of the comments fail.
    broken = F.when(F.col("comment_id").isNotNull(), F.raise_error("made up for the test")).otherwise(F.col("title"))
    with pytest.raises(Exception, match="made up"):
        S.load_events(store, events.withColumn("title", broken.cast("string")), movies)
    assert (store.version(), tables(store)) == (1, before)
    assert S.load_events(store, events, movies) == 2


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_of_the_newest_month(spark, data_root, tmp_path, folder):
    data = f"{data_root}/{folder}"
    events = spark.read.parquet(f"{data}/site_events.parquet")
    rows = events.select("event_id", "ts").collect()
    month = max(r.ts for r in rows).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    first = min(r.event_id for r in rows if r.ts >= month)
    events.where(F.col("event_id") < first).write.parquet(f"{tmp_path}/site_events.parquet")
    spark.read.parquet(f"{data}/movies.parquet").write.parquet(f"{tmp_path}/movies.parquet")
    expected = []
    for target, job, keys, record, value in (
            ("rating", site.current_ratings, ("user_id", "movie_id"), "movie_id", "rating"),
            ("like", site.current_likes, ("user_id", "movie_id"), "movie_id", "liked"),
            ("comment", site.current_comments, ("comment_id",), "comment_id", "live")):
        old, new = ({tuple(r[k] for k in keys): r for r in job(spark, d).collect()} for d in (str(tmp_path), data))
        expected += [
            (target, r.user_id, r[record], "update" if k in old else "insert",
             int(old[k][value]) if k in old else None, int(r[value])) for k, r in new.items() if r != old.get(k)]
    assert norm(S.activity_upsert_changes(spark, data).collect()) == norm(expected)
