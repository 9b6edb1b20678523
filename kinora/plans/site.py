"""Jobs over the film site: activity replay, interest tags, user similarity and served lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.functions.lists import comma_list, literal_list
from kinora.operators import activity as A
from kinora.operators import recommend as R
from kinora.operators import similarity as SIM
from kinora.operators import tags as T
from kinora.operators.common import top_k_per_key
from kinora.plans import content
from kinora.sources.tables import read_table


EVENTS_SQL = "SELECT * EXCLUDE (action), lower(trim(action)) AS action FROM (SELECT DISTINCT ON (event_id) * FROM site_events)"
CURRENT_RATINGS_SQL = f"""
WITH e AS ({EVENTS_SQL}),
r AS (SELECT user_id, movie_id, rating, ts, event_id FROM e
      WHERE action = 'rate' AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5
        AND movie_id IN (SELECT movie_id FROM movies)),
o AS (SELECT *, lag(rating) OVER (PARTITION BY user_id, movie_id ORDER BY ts, event_id) AS prev,
             row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, event_id DESC) AS rn,
             count(*) OVER (PARTITION BY user_id, movie_id) AS n FROM r)
SELECT user_id, movie_id, rating, prev AS previous_rating, ts AS rated_at, n AS n_ratings FROM o WHERE rn = 1
"""
CURRENT_LIKES_SQL = f"""
WITH e AS ({EVENTS_SQL}),
l AS (SELECT user_id, movie_id, ts, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts, event_id) AS k
      FROM e WHERE action = 'like' AND user_id IS NOT NULL AND movie_id IN (SELECT movie_id FROM movies))
SELECT user_id, movie_id, count(*) % 2 = 1 AS liked, arg_max(ts, k) FILTER (WHERE k % 2 = 1) AS liked_at
FROM l GROUP BY user_id, movie_id
"""
LIKED_MOVIES_SQL = f"""
WITH e AS ({EVENTS_SQL}),
l AS (SELECT user_id, movie_id, count(*) AS n, max(ts) AS last_ts FROM e
      WHERE action = 'like' AND user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY user_id, movie_id)
SELECT l.user_id, l.movie_id, l.last_ts AS liked_at, m.title FROM l JOIN movies m USING (movie_id) WHERE n % 2 = 1
"""
ACCEPTED_COMMENTS_SQL = f"""
SELECT DISTINCT ON (comment_id) * FROM ({EVENTS_SQL})
WHERE action = 'comment' AND comment_id IS NOT NULL AND user_id IS NOT NULL AND movie_id IS NOT NULL
  AND coalesce(trim(title), '') <> '' AND coalesce(trim(content), '') <> ''
ORDER BY comment_id, ts, event_id
"""
CURRENT_COMMENTS_SQL = f"""
WITH e AS ({EVENTS_SQL}), c AS ({ACCEPTED_COMMENTS_SQL}),
d AS (SELECT c.comment_id, min(u.ts) AS deleted_at FROM c JOIN e u ON u.action = 'uncomment'
        AND u.comment_id = c.comment_id AND u.user_id = c.user_id
      GROUP BY c.comment_id)
SELECT c.comment_id, c.user_id, c.movie_id, c.title, c.content, c.emotion, c.ts AS created_at,
       d.deleted_at IS NULL AS live, d.deleted_at
FROM c LEFT JOIN d USING (comment_id)
"""
FILM_COMMENT_THREADS_SQL = f"""
WITH e AS ({EVENTS_SQL}), c AS ({ACCEPTED_COMMENTS_SQL}),
live AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM e u WHERE u.action = 'uncomment'
           AND u.comment_id = c.comment_id AND u.user_id = c.user_id))
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY ts, comment_id) AS INTEGER) AS position,
       comment_id, user_id, ts, title, content FROM live
"""
TOP_INTERESTS_SQL = """
WITH g AS (SELECT user_id, tag_name, max(tag_weight) AS w FROM interest_tags WHERE tag_type = 'info_movie_type'
           GROUP BY ALL),
r AS (SELECT user_id, tag_name, row_number() OVER (PARTITION BY user_id ORDER BY w DESC, tag_name) AS p FROM g),
top AS (SELECT user_id, CAST(p AS INTEGER) AS position, tag_name AS genre, false AS is_default FROM r
        WHERE p <= 4 AND user_id IN (SELECT user_id FROM accounts)),
d AS (SELECT * FROM (VALUES (1, '动作'), (2, '科幻'), (3, '爱情'), (4, '喜剧')) t(position, genre))
SELECT * FROM top
UNION ALL
SELECT a.user_id, d.position, d.genre, true FROM accounts a, d
WHERE a.user_id NOT IN (SELECT user_id FROM top)
"""
RECENT_DISTINCT_VIEWS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM site_events),
v AS (
  SELECT CASE WHEN user_id IS NOT NULL THEN 'u:' || user_id WHEN cookie_uuid IS NOT NULL THEN 'c:' || cookie_uuid END
         AS viewer, movie_id, max(ts) AS last_ts
  FROM e WHERE lower(trim(action)) = 'browse' AND movie_id IS NOT NULL GROUP BY ALL
)
SELECT viewer, CAST(position AS INTEGER) AS position, movie_id, last_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY viewer ORDER BY last_ts DESC, movie_id) AS position
  FROM v WHERE viewer IS NOT NULL) WHERE position <= 5
"""


TAG_ACTIONS = ("browse", "like", "rate", "comment", "uncomment", "search", "register", "edit_profile")


def _events(spark: SparkSession, data_dir: str, *actions: str) -> DataFrame:
    return A.clean_events(read_table(spark, data_dir, "site_events"), actions or None)


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, film) with the rating it replaced."""
    return A.current_ratings(_events(spark, data_dir, "rate"), _movies(spark, data_dir))


def rejected_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that change nothing, with the reason."""
    rows = A.rating_rows(_events(spark, data_dir, "rate"), _movies(spark, data_dir))
    return rows.where(F.col("reason").isNotNull()).select("event_id", "user_id", "movie_id", "rating", "ts", "reason")


def current_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current like state per (user, film) and when it was last switched on."""
    return A.current_likes(_events(spark, data_dir, "like"), _movies(spark, data_dir))


def liked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films each user currently likes, with titles."""
    return A.liked_movies(_events(spark, data_dir, "like"), _movies(spark, data_dir))


def current_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted comments with their deletion state."""
    return A.current_comments(_events(spark, data_dir, "comment", "uncomment"))


def comment_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected comments and refused deletions, for the job report."""
    ev = _events(spark, data_dir, "comment", "uncomment")
    bad = A.comment_rows(ev).where(F.col("reason").isNotNull()).select("event_id", "comment_id", "user_id", "reason")
    return bad.unionByName(A.refused_deletions(ev, A.accepted_comments(ev)))


def film_comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's live comments, oldest first."""
    return A.comment_threads(_events(spark, data_dir, "comment", "uncomment"))


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins paired with the logouts that close them."""
    return A.login_sessions(_events(spark, data_dir, "login", "logout"))


def recent_distinct_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last five distinct films per signed-in user or visitor cookie."""
    return A.recent_distinct_views(_events(spark, data_dir, "browse"))


def item_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film detail with the viewer's rating, like state and live comments."""
    ev = _events(spark, data_dir, "browse", "rate", "like", "comment", "uncomment")
    return A.item_user_state(ev, _movies(spark, data_dir))


def activity_tag_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest-tag updates fanned out from each site action."""
    return T.activity_updates(_events(spark, data_dir, *TAG_ACTIONS), _movies(spark, data_dir)).drop("ts")


def profile_tag_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest-tag updates from registrations and profile edits."""
    ev = _events(spark, data_dir, "register", "edit_profile")
    return T.profile_updates(ev, read_table(spark, data_dir, "interest_tags")).drop("ts")


def deselected_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored preference tags each new selection dropped."""
    ev = _events(spark, data_dir, "register", "edit_profile")
    return T.deselected_tags(ev, read_table(spark, data_dir, "interest_tags"))


def folded_tags(events: DataFrame, movies: DataFrame, tags: DataFrame) -> DataFrame:
    ups = T.activity_updates(events, movies).unionByName(T.profile_updates(events, tags))
    return T.fold_weights(T.start_state(tags), ups)


def tag_weight_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tags with every activity and profile update applied in event order."""
    ev = _events(spark, data_dir, *TAG_ACTIONS)
    return folded_tags(ev, _movies(spark, data_dir), read_table(spark, data_dir, "interest_tags"))


def write_tag_weights(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Overwrite the tag table with the folded state; each tag is as new as its last update."""
    ev, tags = _events(spark, data_dir, *TAG_ACTIONS), read_table(spark, data_dir, "interest_tags")
    movies, keys = _movies(spark, data_dir), ["user_id", "tag_type", "tag_name"]
    updates = T.activity_updates(ev, movies).unionByName(T.profile_updates(ev, tags))
    touched = updates.select(*keys, F.col("ts").alias("create_time")).unionByName(tags.select(*keys, "create_time"))
    latest = touched.groupBy(*keys).agg(F.max("create_time").alias("create_time"))
    T.fold_weights(T.start_state(tags), updates).join(latest, keys).write.mode("overwrite").parquet(out_dir)


def tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per user from the interest tags."""
    return T.tag_profiles(read_table(spark, data_dir, "interest_tags"))


def top_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four heaviest genre interests per account, or defaults."""
    return T.top_interests(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "interest_tags"))


def profile_features(accounts: DataFrame) -> DataFrame:
    """Active accounts with list preferences and trimmed places (empty as null)."""
    def blank_null(c):
        return F.when(F.trim(c) != "", F.trim(c)).alias(c)

    return accounts.where(F.col("user_status") == 1).select(
        "user_id", "age", blank_null("gender"), blank_null("province"), blank_null("city"), blank_null("district"),
        comma_list("prefers").alias("prefers"), comma_list("hobbies").alias("hobbies"),
    )


def profile_snapshot_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active profiles with list-valued preferences."""
    return profile_features(read_table(spark, data_dir, "accounts"))


def write_profile_snapshot(spark: SparkSession, data_dir: str, out_dir: str, day: str) -> None:
    """Parquet snapshot and CSV twin under ``day``; a rerun replaces that day."""
    from kinora.sources.files import write_snapshot

    write_snapshot(profile_snapshot_extract(spark, data_dir), out_dir, day, with_csv_twin=True)


def profile_similarity_neighbors(spark: SparkSession, data_dir: str, min_sim: float = 0.5, k: int = 300) -> DataFrame:
    """Most similar other active accounts by preferences, hobbies, gender and place."""
    feats = profile_features(read_table(spark, data_dir, "accounts")).drop("age")
    return SIM.profile_neighbors(feats, min_sim, k)


def tag_neighbors(tags: DataFrame, min_sim: float = 0.5, k: int = 300) -> DataFrame:
    return SIM.tag_neighbors(T.tag_profiles(tags), min_sim, k)


def tag_similarity_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most similar other users by weighted tag profiles."""
    return tag_neighbors(read_table(spark, data_dir, "interest_tags"))


def recommend_by_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed films of each user's tag-similar users."""
    tags = read_table(spark, data_dir, "interest_tags")
    return R.recommend_by_users(tag_neighbors(tags), R.seed_items(tags))


def film_genres(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", F.explode(literal_list("genres")).alias("genre"))


def backoff_candidates(accounts: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    requests = T.interest_genre_lists(accounts, tags)
    return R.genre_backoff(requests, film_genres(movies), ["user_id"])


def genre_backoff_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate films from the back-off intersection of each account's top genres."""
    return backoff_candidates(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "interest_tags"),
                              _movies(spark, data_dir))


def related_movies(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five films sampled from the back-off intersection of each film's own genres."""
    movies = _movies(spark, data_dir)
    requests = movies.select(F.col("movie_id").alias("source_id"), literal_list("genres").alias("genres"))
    lists = R.backoff_lists(requests, ["source_id"])
    picked = R.sample_of_pools(lists, R.backoff_films(lists, film_genres(movies)), "g", ["source_id"], F.col("source_id"), n)
    return picked.select(F.col("source_id").alias("movie_id"), F.col("movie_id").alias("related_id"))


def served_recommendations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five films per active account: a sample of the stored list, else of the genre back-off."""
    accounts = read_table(spark, data_dir, "accounts")
    tags = read_table(spark, data_dir, "interest_tags")
    movies = _movies(spark, data_dir)
    stored = content.content_recommendations(accounts, tags, movies)
    sizes = stored.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    active = accounts.where(F.col("user_status") == 1).select("user_id")
    big = sizes.where(F.col("_n") >= n).select("user_id")
    from_stored = R.hash_sample(stored.join(big, "user_id", "left_semi"), ["user_id"], F.col("user_id"), n).select(
        "user_id", "movie_id", F.lit("stored").alias("source"))
    short = active.join(big, "user_id", "left_anti")
    lists = R.backoff_lists(T.interest_genre_lists(accounts.join(short, "user_id", "left_semi"), tags), ["user_id"])
    fallback = R.backoff_films(lists, film_genres(movies))
    from_backoff = R.sample_of_pools(lists, fallback, "g", ["user_id"], F.col("user_id"), n).select(
        "user_id", "movie_id", F.lit("backoff").alias("source"))
    return from_stored.unionByName(from_backoff)


def home_shelves(spark: SparkSession, data_dir: str, n_shelves: int = 4, n_films: int = 5,
                 pool_cap: int = 300) -> DataFrame:
    """Four preferred names per account, each with five sampled films that have it as tag or genre.

    A preference that is listed twice is twice as likely to be drawn; drawn twice, it is one shelf.
    """
    accounts = read_table(spark, data_dir, "accounts")
    movies = _movies(spark, data_dir)
    prefs = accounts.select("user_id", comma_list("prefers", trim=False, distinct=False).alias("p"))
    defaults = F.array(*[F.lit(g) for g in R.DEFAULT_GENRES])
    padded = F.when(F.size("p") < n_shelves, F.concat("p", F.slice(F.array_except(defaults, F.col("p")), 1,
                                                                        F.lit(n_shelves) - F.size("p"))))
    prefs = prefs.select("user_id", F.coalesce(padded, F.col("p")).alias("names"))
    names = prefs.select("user_id", F.explode("names").alias("shelf_tag"))
    shelves = R.hash_sample(names, ["user_id"], F.col("user_id"), n_shelves, id_col="shelf_tag").distinct()
    names = F.array_union(literal_list("tags"), literal_list("genres"))
    tag_films = movies.select("movie_id", F.explode(names).alias("shelf_tag"))
    pools = top_k_per_key(tag_films, "shelf_tag", [F.col("movie_id").asc()], pool_cap, "_r").select(
        "shelf_tag", "movie_id", F.lit(pool_cap).alias("size"))
    key = F.concat_ws("|", F.col("user_id").cast("string"), F.col("shelf_tag"))
    return R.sample_of_pools(shelves, pools, "shelf_tag", ["user_id", "shelf_tag"], key, n_films).select(
        "user_id", "shelf_tag", "movie_id")


def movies_with_all_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films carrying every genre each account asks for; identical requests are solved once."""
    accounts = read_table(spark, data_dir, "accounts")
    req = accounts.select("user_id", F.array_sort(comma_list("prefers")).alias("want")).where(F.size("want") > 0)
    lists = req.select("want").distinct()
    wanted = lists.select("want", F.explode("want").alias("genre"))
    hits = wanted.join(film_genres(_movies(spark, data_dir)), "genre").groupBy("want", "movie_id").agg(
        F.count(F.lit(1)).alias("_m"))
    full = hits.where(F.col("_m") == F.size("want")).select("want", "movie_id")
    return req.join(full, "want").select("user_id", "movie_id")
