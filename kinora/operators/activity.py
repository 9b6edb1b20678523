"""Site activity log replayed into current state: ratings, likes, comments, sessions, views.

The log is append-only; current state is a query over it. Events are
deduplicated on ``event_id`` and ordered by ``(ts, event_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinora.operators.common import keyed_running_totals, rank_within_key, top_k_per_key


def clean_events(events: DataFrame, actions: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``event_id`` with ``action`` trimmed and lower-cased.

    Rows sharing an ``event_id`` are copies, so keeping only ``actions``
    before de-duplicating is equivalent and keeps other events out of the
    de-duplication shuffle.
    """
    out = events.withColumn("action", F.lower(F.trim("action")))
    if actions:
        out = out.where(F.col("action").isin(*actions))
    return out.dropDuplicates(["event_id"])


def _order_key() -> F.Column:
    return F.struct("ts", "event_id")


def rating_rows(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Rate rows with user, film and rating set, each with a rejection ``reason`` (null when accepted)."""
    rates = events.where((F.col("action") == "rate") & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                         & F.col("rating").isNotNull())
    known = movies.select("movie_id", F.lit(True).alias("_known"))
    return rates.join(known, "movie_id", "left").withColumn(
        "reason",
        F.when(~F.col("rating").between(1, 5), F.lit("rating out of range"))
        .when(F.col("_known").isNull(), F.lit("unknown film")),
    ).drop("_known")


def current_ratings(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Last accepted rating per (user, film), the rating it replaced and the number of accepted rows.

    Two partial aggregations instead of a window: the last row per pair, then
    the last row among the others, so a hot pair is combined map-side.
    """
    acc = rating_rows(events, movies).where(F.col("reason").isNull())
    keys = ["user_id", "movie_id"]
    last = acc.groupBy(*keys).agg(
        F.max(F.struct("ts", "event_id", "rating")).alias("_l"), F.count(F.lit(1)).alias("n_ratings")
    )
    others = acc.join(last.select(*keys, F.col("_l.event_id").alias("_le")), keys).where(
        F.col("event_id") != F.col("_le")
    )
    prev = others.groupBy(*keys).agg(F.max(F.struct("ts", "event_id", "rating")).alias("_p"))
    return last.join(prev, keys, "left").select(
        *keys, F.col("_l.rating").alias("rating"), F.col("_p.rating").alias("previous_rating"),
        F.col("_l.ts").alias("rated_at"), "n_ratings",
    )


def like_rows(events: DataFrame) -> DataFrame:
    return events.where((F.col("action") == "like") & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())


def like_state(likes: DataFrame) -> DataFrame:
    """Per (user, film): toggle count, liked (odd count), time of the last switch-on and of the last row.

    Toggles are numbered with a keyed scan, so a pair with very many toggles
    is spread over many tasks; the rest is a partial aggregation.
    """
    numbered = rank_within_key(likes.select("user_id", "movie_id", "ts", "event_id"), ["user_id", "movie_id"],
                               ["ts", "event_id"], "_k").withColumn("_k", F.col("_k") + 1)
    return numbered.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_k") % 2 == 1, _order_key())).alias("_on"),
        F.max(_order_key()).alias("_last"),
    ).select(
        "user_id", "movie_id", (F.col("_n") % 2 == 1).alias("liked"),
        F.col("_on.ts").alias("liked_at"), F.col("_last.ts").alias("last_ts"),
    )


def current_likes(events: DataFrame, movies: DataFrame) -> DataFrame:
    likes = like_rows(events).join(movies.select("movie_id"), "movie_id", "left_semi")
    return like_state(likes).select("user_id", "movie_id", "liked", "liked_at")


def liked_movies(events: DataFrame, movies: DataFrame) -> DataFrame:
    state = like_state(like_rows(events)).where("liked")
    return state.join(movies.select("movie_id", "title"), "movie_id").select(
        "user_id", "movie_id", F.col("last_ts").alias("liked_at"), "title"
    )


def comment_rows(events: DataFrame) -> DataFrame:
    """Comment rows with a reason when rejected (missing ids or blank title/content)."""
    c = events.where(F.col("action") == "comment")
    return c.withColumn(
        "reason",
        F.when(F.col("comment_id").isNull() | F.col("user_id").isNull() | F.col("movie_id").isNull(),
               F.lit("missing id"))
        .when(F.coalesce(F.trim("title"), F.lit("")) == "", F.lit("blank title"))
        .when(F.coalesce(F.trim("content"), F.lit("")) == "", F.lit("blank content")),
    )


def accepted_comments(events: DataFrame) -> DataFrame:
    """The first accepted row per comment id."""
    acc = comment_rows(events).where(F.col("reason").isNull())
    first = acc.groupBy("comment_id").agg(
        F.min(F.struct("ts", "event_id", "user_id", "movie_id", "title", "content", "emotion")).alias("_c")
    )
    return first.select("comment_id", "_c.*")


def author_deletions(events: DataFrame, comments: DataFrame, after_comment: bool = True) -> DataFrame:
    """First uncomment per comment by its author (optionally only after the comment was made)."""
    un = events.where((F.col("action") == "uncomment") & F.col("comment_id").isNotNull()).select(
        "comment_id", F.col("user_id").alias("_u"), F.col("ts").alias("_ts"), F.col("event_id").alias("_eid")
    )
    j = un.join(comments.select("comment_id", "user_id", "ts", "event_id"), "comment_id")
    cond = F.col("_u") == F.col("user_id")
    if after_comment:
        cond = cond & (F.struct("_ts", "_eid") > F.struct("ts", "event_id"))
    return j.where(cond).groupBy("comment_id").agg(F.min(F.struct("_ts", "_eid")).alias("_d")).select(
        "comment_id", F.col("_d._ts").alias("deleted_at"), F.col("_d._eid").alias("deleted_event_id")
    )


def refused_deletions(events: DataFrame, comments: DataFrame) -> DataFrame:
    """Uncomment rows that change nothing: unknown comment, not the author, or a repeat."""
    un = events.where(F.col("action") == "uncomment")
    dels = author_deletions(events, comments, after_comment=False)
    j = un.join(comments.select("comment_id", F.col("user_id").alias("_author")), "comment_id", "left").join(
        dels.select("comment_id", "deleted_event_id"), "comment_id", "left")
    return j.where(F.col("deleted_event_id").isNull() | (F.col("deleted_event_id") != F.col("event_id"))).select(
        "event_id", "comment_id", "user_id",
        F.when(F.col("_author").isNull(), F.lit("unknown comment"))
        .when(~F.col("user_id").eqNullSafe(F.col("_author")), F.lit("not the author"))
        .otherwise(F.lit("already deleted")).alias("reason"),
    )


def current_comments(events: DataFrame) -> DataFrame:
    """Accepted comments with their author's first deletion, which may be dated before the comment."""
    comments = accepted_comments(events)
    dels = author_deletions(events, comments, after_comment=False)
    return comments.join(dels, "comment_id", "left").select(
        "comment_id", "user_id", "movie_id", "title", "content", "emotion",
        F.col("ts").alias("created_at"), F.col("deleted_at").isNull().alias("live"), "deleted_at",
    )


def live_comments(events: DataFrame) -> DataFrame:
    """Accepted comments with no author uncomment at any time."""
    comments = accepted_comments(events)
    dels = author_deletions(events, comments, after_comment=False)
    return comments.join(dels, "comment_id", "left_anti")


def comment_threads(events: DataFrame) -> DataFrame:
    """Live comments per film, numbered oldest first; a film with very many comments spans many tasks."""
    live = live_comments(events).select("movie_id", "comment_id", "user_id", "ts", "title", "content")
    ranked = rank_within_key(live, "movie_id", ["ts", "comment_id"], "_k")
    return ranked.select("movie_id", (F.col("_k") + 1).cast("int").alias("position"), "comment_id", "user_id", "ts",
                         "title", "content")


def login_sessions(events: DataFrame, block_rows: int = 10_000) -> DataFrame:
    """Each login with the logout that closes it (the latest open login of the same user and cookie), else open.

    Logins and logouts match like brackets. The number of logins open before a row is the running sum of logins less
    logouts, above its lowest value so far, as a logout with nothing open counts for nothing. A login and its logout
    lie at the same depth, where the two take turns. Sums, lowest values and turns are worked out in blocks, so a
    cookie with very many logins is spread over many tasks. Logins without a time stay open.
    """
    pair = ["user_id", "cookie_uuid"]
    login = F.col("action") == "login"
    in_order = [F.col("ts").asc_nulls_last(), F.col("event_id")]
    rows = events.where((login | ((F.col("action") == "logout") & F.col("ts").isNotNull()))
                        & F.col("user_id").isNotNull() & F.col("cookie_uuid").isNotNull()).select(
        "event_id", *pair, "action", "ts", "user_agent", "user_ip",
        F.when(login, 1.0).otherwise(-1.0).alias("step"), F.lit(1.0).alias("row"))
    rows = keyed_running_totals(rows, pair, in_order, ["step", "row"]).withColumn(
        "block", F.floor(F.col("_before_row") / block_rows))
    total = F.col("_before_step") + F.col("step")
    lows = rows.groupBy(*pair, "block").agg(F.min(total).alias("low")).select(*pair, "block", F.min("low").over(
        Window.partitionBy(*pair).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_low"))
    block_low = F.min(total).over(
        Window.partitionBy(*pair, "block").orderBy("_before_row").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("block_low", block_low).join(lows, [*pair, "block"])
    is_open = F.col("_before_step") - F.least(F.lit(0.0), "block_low", "earlier_low")
    rows = rows.withColumn("depth", is_open + login.cast("int")).where("depth > 0").select(
        "event_id", *pair, "action", "ts", "user_agent", "user_ip", "depth")
    turns = rank_within_key(rows, [*pair, "depth"], in_order, "turn")
    return turns.groupBy(*pair, "depth", F.floor(F.col("turn") / 2).alias("session")).agg(
        F.max(F.when(login, F.struct("event_id", "ts", "user_agent", "user_ip"))).alias("login"),
        F.max(F.when(~login, F.col("ts"))).alias("ended_at")).select(
        "login.event_id", *pair, F.col("login.ts").alias("started_at"), "ended_at", "login.user_agent", "login.user_ip")


def recent_distinct_views(events: DataFrame, k: int = 5) -> DataFrame:
    """Last ``k`` distinct films browsed per signed-in user ('u:<id>') or anonymous cookie ('c:<uuid>')."""
    viewer = F.when(F.col("user_id").isNotNull(), F.concat(F.lit("u:"), F.col("user_id").cast("string"))).when(
        F.col("cookie_uuid").isNotNull(), F.concat(F.lit("c:"), F.col("cookie_uuid")))
    views = events.where((F.col("action") == "browse") & F.col("movie_id").isNotNull()).select(
        viewer.alias("viewer"), "movie_id", "ts").where(F.col("viewer").isNotNull())
    last = views.groupBy("viewer", "movie_id").agg(F.max("ts").alias("last_ts"))
    ranked = top_k_per_key(last, "viewer", [F.col("last_ts").desc(), F.col("movie_id").asc()], k, "position")
    return ranked.select("viewer", F.col("position").cast("int").alias("position"), "movie_id", "last_ts")


def item_user_state(events: DataFrame, movies: DataFrame) -> DataFrame:
    """For each browsed (user, film): title, latest valid rating, like state and live comment ids."""
    keys = ["user_id", "movie_id"]
    pairs = events.where((F.col("action") == "browse") & F.col("user_id").isNotNull()
                         & F.col("movie_id").isNotNull()).select(*keys).distinct()
    pairs = pairs.join(movies.select("movie_id", "title"), "movie_id")
    rates = events.where((F.col("action") == "rate") & F.col("rating").between(1, 5)).groupBy(*keys).agg(
        F.max(F.struct("ts", "event_id", "rating")).alias("_r"))
    likes = like_rows(events).groupBy(*keys).agg((F.count(F.lit(1)) % 2 == 1).alias("liked"))
    comments = live_comments(events).groupBy(*keys).agg(
        F.array_sort(F.collect_list("comment_id")).alias("comment_ids"))
    return (
        pairs.join(rates, keys, "left").join(likes, keys, "left").join(comments, keys, "left")
        .select(*keys, "title", F.col("_r.rating").alias("rating"),
                F.coalesce("liked", F.lit(False)).alias("liked"),
                F.coalesce("comment_ids", F.array().cast("array<bigint>")).alias("comment_ids"))
    )


def activity_feeds(events: DataFrame, movies: DataFrame, latest_likes: int = 5) -> DataFrame:
    """Likes, comments, searches and views of each user as ``(user_id, feed, position, ...)``, newest first.

    Of the likes only the last ``latest_likes`` films are shown, each by its last like row. Positions
    come from a keyed scan, so a user with very many events is spread over many tasks.
    """
    newest = [F.col("ts").desc(), F.col("event_id").desc()]
    likes = like_rows(events).join(movies.select("movie_id").distinct(), "movie_id", "left_semi").groupBy(
        "user_id", "movie_id").agg(F.count("*").alias("n"), F.max(_order_key()).alias("last")).where("n % 2 = 1")
    likes = top_k_per_key(likes.select("user_id", "movie_id", "last.*"), "user_id", newest, latest_likes, "position")

    def feed(rows: DataFrame, name: str, movie_id: str | None, text: str | None) -> DataFrame:
        return rows.select(
            "user_id", F.lit(name).alias("feed"), "event_id", "ts",
            (F.col(movie_id) if movie_id else F.lit(None).cast("bigint")).alias("movie_id"),
            (F.col(text) if text else F.lit(None).cast("string")).alias("text"))

    rest = feed(live_comments(events), "comment", "movie_id", "content").unionByName(
        feed(events.where("action = 'search'"), "search", None, "search_key")).unionByName(
        feed(events.where("action = 'browse' and movie_id is not null"), "view", "movie_id", None))
    rest = rank_within_key(rest, ["user_id", "feed"], newest, "_k").withColumn("position", F.col("_k") + 1)
    columns = ["user_id", "feed", F.col("position").cast("int"), "event_id", "ts", "movie_id", "text"]
    likes = likes.withColumn("feed", F.lit("like")).withColumn("text", F.lit(None).cast("string"))
    return likes.select(*columns).unionByName(rest.select(*columns))
