import datetime as dt
import random

from pyspark.sql import functions as F

from kinora.operators import activity as A


def test_logout_closes_latest_open_login(spark):
    t = [dt.datetime(2024, 1, 1, 0, m) for m in range(6)]
    # Made-up session log: two logins, one logout, then a stray logout.
    rows = [(1, t[0], 5, "c", "login"), (2, t[1], 5, "c", "login"), (3, t[2], 5, "c", "logout"),
            (4, t[3], 5, "c", "logout"), (5, t[4], 5, "c", "logout"), (6, t[5], 5, "c", "login")]
    ev = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, cookie_uuid string, action string")
    ev = ev.selectExpr("*", "cast(null as string) as user_agent", "cast(null as string) as user_ip")
    got = {r.event_id: r.ended_at for r in A.login_sessions(ev).collect()}
    assert got == {1: t[3], 2: t[2], 6: None}


def test_current_ratings_tracks_previous(spark):
    t = [dt.datetime(2024, 1, 1, 0, m) for m in range(4)]
    rows = [(1, t[0], 1, "rate", 10, 3), (2, t[1], 1, "rate", 10, 9), (3, t[2], 1, "rate", 10, 5), (3, t[2], 1, "rate", 10, 5)]
    ev = A.clean_events(spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, action string, "
                                                    "movie_id long, rating int"))
    movies = spark.createDataFrame([(10,)], "movie_id long")
    r = A.current_ratings(ev, movies).first()
    assert (r.rating, r.previous_rating, r.n_ratings) == (5, 3, 2)


def test_login_sessions_equal_a_stack(spark):
    """One cookie with most rows, split into small blocks, and many cookies with few."""
    draw = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for event_id in range(3000):
        cookie = "busy" if draw.random() < 0.7 else f"c{draw.randrange(200)}"
        # Times repeat; the share of logins changes, so that depths rise, fall and run out.
        share = 0.3 + 0.4 * (event_id // 500 % 2)
        when = None if draw.random() < 0.01 else start + dt.timedelta(seconds=event_id // 3)
        rows.append((event_id, when, draw.randrange(1, 3), cookie, "login" if draw.random() < share else "logout"))
    ev = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, cookie_uuid string, action string")
    ev = ev.withColumn("user_agent", F.lit(None).cast("string")).withColumn("user_ip", F.lit("ip"))
    open_logins, want = {}, {}
    for event_id, ts, user, cookie, action in sorted(rows, key=lambda r: (r[1] is None, r[1] or start, r[0])):
        stack = open_logins.setdefault((user, cookie), [])
        if action == "login":
            want[event_id] = (user, cookie, ts, None)
            stack.append(event_id)
        elif stack and ts is not None:
            opened = stack.pop()
            want[opened] = (*want[opened][:3], ts)
    got = A.login_sessions(ev, block_rows=7).collect()
    assert len(got) == len(want)
    assert {r.event_id: (r.user_id, r.cookie_uuid, r.started_at, r.ended_at) for r in got} == want
