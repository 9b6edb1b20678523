"""Streams resumed from their checkpoint give the batch answer, with no double counting."""

import os
import tempfile

from pyspark.sql import functions as F

from kinora.plans import behavior
from kinora.streaming import jobs


def _landing(spark, data_dir, table, order_col):
    """A landing folder holding the first half of a table as its only file."""
    land = tempfile.mkdtemp(prefix="kinora-landing-")
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    cut = df.approxQuantile(order_col, [0.5], 0.0)[0]
    first, second = df.where(F.col(order_col) <= cut), df.where(F.col(order_col) > cut)
    first.coalesce(1).write.parquet(f"{land}/part1")
    second.coalesce(1).write.parquet(f"{land}/part2")
    return land


def _publish(land, table, part):
    src = os.path.join(land, part)
    f = [x for x in os.listdir(src) if x.endswith(".parquet")][0]
    os.link(os.path.join(src, f), os.path.join(land, f"{table}_{part}.parquet"))


def test_behavior_counts_resume_without_double_counting(spark, sf001):
    land = _landing(spark, sf001, "shop_behavior", "seq")
    work = tempfile.mkdtemp(prefix="kinora-stream-")
    out, ck = f"{work}/out", f"{work}/ck"
    _publish(land, "shop_behavior", "part1")
    jobs.start_behavior_counts(spark, land, out, ck)
    _publish(land, "shop_behavior", "part2")
    jobs.start_behavior_counts(spark, land, out, ck)
    # Replaying the same checkpoint with no new files changes nothing.
    jobs.start_behavior_counts(spark, land, out, ck)
    got = sorted(tuple(r) for r in jobs.behavior_counts_final(spark, out).collect())
    clean = behavior.clean_log(spark, sf001)
    from kinora.operators.behavior import action_counts

    exp = sorted(tuple(r) for r in action_counts(clean, ["user_id", "cate_id"]).collect())
    assert got == exp


def test_shopper_profile_resume(spark, sf001):
    land = _landing(spark, sf001, "shoppers", "user_id")
    work = tempfile.mkdtemp(prefix="kinora-stream-")
    out, ck = f"{work}/out", f"{work}/ck"
    _publish(land, "shoppers", "part1")
    jobs.start_shopper_profile(spark, land, out, ck)
    _publish(land, "shoppers", "part2")
    jobs.start_shopper_profile(spark, land, out, ck)
    prof = {(r.column, r.kind, r.value): r for r in jobs.shopper_profile_final(spark, out).collect()}
    shoppers = spark.read.parquet(f"{sf001}/shoppers.parquet")
    n = shoppers.count()
    assert prof[("user_id", "summary", None)].rows == n
    assert prof[("user_id", "summary", None)].distinct == shoppers.select("user_id").distinct().count()
    nulls = shoppers.where(F.col("pvalue_level").isNull()).count()
    assert prof[("pvalue_level", "summary", None)].nulls == nulls
    complete = shoppers.dropna().count()
    assert prof[("sex", "summary", None)].complete == complete


def test_click_windows_resume(spark, sf001):
    land = _landing(spark, sf001, "site_events", "event_id")
    work = tempfile.mkdtemp(prefix="kinora-stream-")
    out, ck = f"{work}/out", f"{work}/ck"
    _publish(land, "site_events", "part1")
    jobs.start_click_counts(spark, land, out, ck)
    _publish(land, "site_events", "part2")
    jobs.start_click_counts(spark, land, out, ck)
    got = jobs.click_counts_final(spark, out)
    ev = spark.read.parquet(f"{sf001}/site_events.parquet").dropDuplicates(["event_id"])
    clicks = ev.where((F.lower(F.trim("action")) == "browse") & F.col("from_rcmd"))
    n = clicks.count()
    # Each click lies in exactly five windows.
    assert got.agg(F.sum("clicks")).first()[0] == 5 * n
    assert got.where("clicks = 0").count() + got.where("clicks > 0").count() == got.count()
