import pytest
from pyspark.sql import functions as F

from kinora.operators import sequences as S


def _log(spark, rows):
    return spark.createDataFrame(rows, "seq long, user_id long, item_id long, btag string, ts long")


def test_time_split_counts(spark):
    rows = []
    seq = 0
    for user, n in ((1, 3), (2, 4), (3, 10)):
        for i in range(n):
            seq += 1
            rows.append((seq, user, i, "pv", i * 10))
    split = S.time_split(_log(spark, rows))
    got = {r.user_id: r.c for r in split.where("split = 'train'").groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    assert got == {1: 3, 2: 3, 3: 8}
    five = S.time_split(_log(spark, [(i, 9, i, "pv", i) for i in range(5)]), test_size=0.5)
    assert five.where("split = 'train'").count() == 2


def test_sessions_strictly_greater_gap(spark):
    out = S.sessionize(_log(spark, [(1, 1, 1, "pv", 0), (2, 1, 2, "pv", 3600), (3, 1, 3, "pv", 7201)]))
    assert [r.session for r in out.orderBy("ts").collect()] == [0, 0, 1]


def test_transitions_and_returns(spark):
    rows = [(i, 1, i, b, i * 10) for i, b in zip(range(1, 7), ["pv", "cart", "buy", "pv", "pv", "pv"])]
    split = S.time_split(_log(spark, rows), test_size=0.0)
    t = S.train_transitions(split, width=2).orderBy("step").collect()
    assert [list(r.state) for r in t][:2] == [[-1, 1], [1, 2]]
    assert [r.done for r in t] == [0, 0, 0, 0, 1]
    # Rewards 2, 3, 1, 1, 1 discounted at 0.99 up to the final done row.
    assert t[-1].ret == pytest.approx(1.0)
    assert t[-2].ret == pytest.approx(1 + 0.99)


def test_discounted_return_example(spark):
    rows = [(1, 1, 1, "pv", 0), (2, 1, 2, "pv", 1), (3, 1, 3, "cart", 2), (4, 1, 4, "buy", 3)]
    t = S.train_transitions(S.time_split(_log(spark, rows), test_size=0.0), width=2).orderBy("step").collect()
    assert [round(r.ret, 4) for r in t] == [5.9203, 4.97, 3.0]


def test_session_break_sets_done(spark):
    rows = [(1, 1, 1, "pv", 0), (2, 1, 2, "pv", 10), (3, 1, 3, "pv", 5000), (4, 1, 4, "pv", 5010)]
    t = S.train_transitions(S.time_split(_log(spark, rows), test_size=0.0), width=2).orderBy("step").collect()
    assert [r.done for r in t] == [0, 1, 1]


def test_negatives_are_unseen(spark, sf001):
    from kinora.plans import behavior

    neg = behavior.negative_samples(spark, sf001)
    clean = behavior.clean_log(spark, sf001).select("user_id", "item_id").distinct()
    assert neg.where("label = 0").join(clean, ["user_id", "item_id"]).count() == 0
    assert neg.where("label = 0").count() == neg.where("label = 1").count()


def test_split_is_partition_independent(spark, sf001):
    from kinora.plans import behavior

    a = behavior.time_split(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = behavior.time_split(spark, sf001)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_negative_draws_equal_brute_force(spark, sf001):
    import hashlib

    from kinora.plans import behavior

    neg = {r.seq: r.item_id for r in behavior.negative_samples(spark, sf001).where("label = 0").collect()}
    clean = behavior.clean_log(spark, sf001).select("seq", "user_id", "item_id").collect()
    items = sorted({r.item_id for r in clean})
    seen = {}
    for r in clean:
        seen.setdefault(r.user_id, set()).add(r.item_id)
    exp = {}
    for r in clean:
        pool = [i for i in items if i not in seen[r.user_id]]
        if pool:
            h = int(hashlib.md5(f"42|{r.seq}|0".encode()).hexdigest()[:15], 16)
            exp[r.seq] = pool[h % len(pool)]
    assert neg == exp


def test_cohort_quotas_are_exact(spark, sf001):
    from kinora.plans import behavior

    out = behavior.cohort_sample(spark, sf001, quota_a=7, quota_b=3)
    users = {(r.band, r.user_id) for r in out.select("band", "user_id").distinct().collect()}
    assert sum(1 for b, _ in users if b == "A") == 7
    assert sum(1 for b, _ in users if b == "B") <= 3


def test_column_cardinalities_keep_numbers_as_numbers(spark):
    from kinora.operators.behavior import column_cardinalities

    rows = [(1, 5, "a", 0.5), (2, 5, "A", 0.5), (3, None, "a ", None), (3, None, None, 1.5)]
    df = spark.createDataFrame(rows, "k long, n int, t string, d double")
    assert {tuple(r) for r in column_cardinalities(df).collect()} == {("k", 4, 3), ("n", 4, 2), ("t", 4, 4), ("d", 4, 3)}
    plan = column_cardinalities(df, ["k", "n"])._jdf.queryExecution().optimizedPlan().toString()
    assert "as string" not in plan


def test_exported_states_tell_an_item_from_padding(spark):
    # A made-up log in which an item has the id that stands for padding in states.
    log = spark.createDataFrame([(i, 1, item, "pv", 100 + i) for i, item in enumerate([-1, 5, -1, 7])] + [
        (9, 1, 8, "buy", 200)], "seq long, user_id long, item_id long, btag string, ts long")
    split = S.time_split(log)
    codes = S.item_vocabulary(split)
    rows = S.encode_transitions(split, codes).orderBy("step").collect()
    assert [(r.step, list(r.state)[-4:], r.action) for r in rows] == [
        (2, [3, 3, 3, 0], 1), (3, [3, 3, 0, 1], 0), (4, [3, 0, 1, 0], 2)]
