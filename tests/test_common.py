from pyspark.sql import functions as F

from kinora.operators.common import global_index, keyed_running_totals, rank_within_key


def test_keyed_scan_with_hot_key_across_partitions(spark):
    # One key holds most rows so it spans several range partitions.
    rows = [(0, i, float(i % 7)) for i in range(3000)] + [(k, i, 1.0) for k in range(1, 40) for i in range(5)]
    df = spark.createDataFrame(rows, "k long, o long, v double")
    out = keyed_running_totals(df, ["k"], ["o"], ["v"], partitions=6).collect()
    exp = {}
    run = {}
    for k, o, v in sorted(rows):
        exp[(k, o)] = run.get(k, 0.0)
        run[k] = run.get(k, 0.0) + v
    assert {(r.k, r.o): r._before_v for r in out} == exp


def test_rank_within_key(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (2, 9), (1, 4)], "k long, o long")
    got = sorted((r.k, r.o, r._k) for r in rank_within_key(df, "k", ["o"]).collect())
    assert got == [(1, 3, 0), (1, 4, 1), (1, 5, 2), (2, 9, 0)]


def test_global_index_is_dense(spark):
    df = spark.range(0, 1000).withColumn("v", (F.col("id") * 7919) % 1000)
    idx = sorted((r.v, r.idx) for r in global_index(df, ["v"], "idx", partitions=5).collect())
    assert [i for _, i in idx] == list(range(1000))
