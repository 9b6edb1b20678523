"""Inputs beyond the usual sizes: long fields, deep trees, long sessions, late clicks, reruns."""

import json

from pyspark.sql import functions as F
from kinora.operators.sequences import discounted_returns
from kinora.plans.accounts import region_paths
from kinora.plans.site import tag_weight_fold, write_tag_weights
from kinora.sources.files import read_snapshot, write_snapshot
from kinora.streaming.jobs import click_window_stream


def test_paths_of_a_deep_tree(spark, tmp_path):
    rows = [(i, i - 1 if i else None, f"r{i}") for i in range(70)]
    spark.createDataFrame(rows, "code long, parent long, name string").write.parquet(str(tmp_path / "districts.parquet"))
    deepest = region_paths(spark, str(tmp_path)).where("code = 69").first()
    assert deepest.depth == 70 and deepest.path == "-".join(r[2] for r in rows)


def test_returns_of_a_long_session(spark):
    steps = spark.range(20_000).select(
        F.lit(1).alias("user_id"), F.lit(0).alias("_seg"), F.lit(2).alias("_s0"), (F.col("id") + 2).alias("step"),
        (F.col("id") * 7 % 5).cast("double").alias("reward"))
    found = {r.step: r.ret for r in discounted_returns(steps, 0.99).collect()}
    expected = 0.0
    for i in reversed(range(20_000)):
        expected = i * 7 % 5 + 0.99 * expected
        assert abs(found[i + 2] - expected) < 1e-6


def test_late_clicks_count(spark):
    rows = [(1, "browse", True, "2024-01-10 00:00:30"), (2, "browse", True, "2024-01-01 00:00:30")]
    events = spark.createDataFrame(rows, "event_id long, action string, from_rcmd boolean, ts string")
    counts = click_window_stream(events.withColumn("ts", F.col("ts").cast("timestamp")))
    assert counts.agg(F.sum("clicks")).first()[0] == 10
    assert "EventTimeWatermark" not in counts._jdf.queryExecution().logical().toString()


def test_empty_rerun_replaces_the_day(spark, tmp_path):
    rows = spark.range(3)
    for df, count in ((rows, 3), (rows.limit(0), 0)):
        write_snapshot(df, str(tmp_path), "2024-01-01", with_csv_twin=True)
        write_snapshot(rows, str(tmp_path), "2024-01-02")
        assert read_snapshot(spark, str(tmp_path), "2024-01-01").count() == count
        assert read_snapshot(spark, str(tmp_path), "2024-01-02").count() == 3


def test_written_tags_can_be_folded_again(spark, sf001, tmp_path):
    write_tag_weights(spark, sf001, str(tmp_path / "tags"))
    written = spark.read.parquet(str(tmp_path / "tags"))
    assert written.count() == tag_weight_fold(spark, sf001).count() and "create_time" in written.columns
