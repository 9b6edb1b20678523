"""Sequence datasets for next-item models and offline reinforcement learning.

A user's clean behaviour rows are ordered by ``(ts, seq)``. Per-user order is
expressed with window functions partitioned by user; aggregations that only
need a minimum or a count use ``groupBy`` so hot users are combined map-side.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinora.functions.hashing import md5_int15, md5_rank_key
from kinora.operators.behavior import ACTION_REWARDS
from kinora.operators.common import global_index, keyed_running_totals, rank_within_key

PAD_ID = -1


def time_split(clean: DataFrame, test_size: float = 0.2, min_rows: int = 3) -> DataFrame:
    """Adds ``position`` (1-based in the user's order), ``n``, ``n_train`` and ``split``.

    A user's first ``round_half_even((1 - test_size)·n)`` rows train; users
    with at most ``min_rows`` rows only train. Positions come from a
    range-partitioned running count and ``n`` from a partial aggregation, so a
    user holding a large share of the log is spread over many tasks.
    """
    share = Decimal(str(1 - Decimal(str(test_size))))
    ranked = rank_within_key(clean, "user_id", ["ts", "seq"], "_k")
    counts = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    out = ranked.withColumn("position", (F.col("_k") + 1).cast("int")).drop("_k").join(counts, "user_id")
    n_train = F.when(F.col("n") <= min_rows, F.col("n")).otherwise(
        F.bround(F.col("n").cast("decimal(20,0)") * F.lit(share), 0).cast("bigint")
    )
    return out.withColumn("n_train", n_train).withColumn(
        "split", F.when(F.col("position") <= F.col("n_train"), F.lit("train")).otherwise(F.lit("test"))
    )


def sessionize(clean: DataFrame, gap: int = 3600) -> DataFrame:
    """``session`` numbers per user: a new session when the gap is strictly above ``gap`` seconds.

    Positions come from a range-partitioned rank, the previous row from a
    join on (user, position - 1), and the session number from a blocked
    running count, so no window partition holds a whole user.
    """
    pos = rank_within_key(clean, "user_id", ["ts", "seq"], "_pos").withColumn("_pos", F.col("_pos") + 1)
    prev = pos.select("user_id", (F.col("_pos") + 1).alias("_pos"), F.col("ts").alias("_prev_ts"))
    j = pos.join(prev, ["user_id", "_pos"], "left")
    j = j.withColumn("_open", F.coalesce((F.col("ts") - F.col("_prev_ts")) > gap, F.lit(False)).cast("int"))
    scanned = blocked_prefix_sum(j, ["user_id"], "_pos", "_open", "_before_open")
    return scanned.withColumn("session", (F.col("_before_open") + F.col("_open")).cast("int")).drop(
        "_open", "_before_open", "_prev_ts", "_pos")


def first_interactions(clean: DataFrame, keys=("user_id", "item_id", "btag"), extra: tuple = ()) -> DataFrame:
    """Earliest row per key by (ts, seq); a min over a struct aggregates partially map-side."""
    first = F.min(F.struct("ts", "seq", *extra)).alias("_f")
    return clean.groupBy(*keys).agg(first).select(*keys, "_f.*")


def reward_column(btag="btag") -> F.Column:
    m = F.create_map(*[x for k, v in ACTION_REWARDS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[F.col(btag)], F.lit(1.0))


def padded_history(items_col: str, width: int, pad=PAD_ID) -> F.Column:
    """Left-pad an item list to ``width`` with ``pad``."""
    items = F.col(items_col)
    return F.concat(F.array_repeat(F.lit(pad).cast("bigint"), F.greatest(F.lit(0), width - F.size(items))), items)


def user_sequences(clean: DataFrame) -> DataFrame:
    """Each user's items and actions in order, repeats kept."""
    seq = F.array_sort(F.collect_list(F.struct("ts", "seq", "item_id", "btag")))
    return clean.groupBy("user_id").agg(seq.alias("_s")).select(
        "user_id",
        F.col("_s.item_id").alias("items"),
        F.col("_s.btag").alias("actions"),
        F.size("_s").alias("n"),
    )


def history_snapshots(split: DataFrame, width: int = 10) -> DataFrame:
    """The last ``width`` train items of each user in order, left-padded with -1."""
    tail = split.where((F.col("split") == "train") & (F.col("position") > F.col("n_train") - width))
    hist = F.array_sort(F.collect_list(F.struct("position", "item_id")))
    return tail.groupBy("user_id").agg(hist.alias("_h")).select(
        "user_id", F.col("_h.item_id").alias("_items")
    ).select("user_id", padded_history("_items", width).alias("history"))


def previous_items(rows: DataFrame, pos_col: str, width: int, pad=PAD_ID, block: int = 4096) -> DataFrame:
    """Per (user, position): the ``width`` previous items, left-padded, and the previous row's ts.

    A sliding window partitioned by (user, position block) rather than by
    user: the last ``width`` rows of each block are copied into the next
    block as a halo, so every frame is complete while no window partition
    holds more than ``block + width`` rows, however many rows one user has.
    """
    base = rows.select("user_id", pos_col, "item_id", "ts").withColumn(
        "_blk", F.floor((F.col(pos_col) - 1) / block)).withColumn("_halo", F.lit(False))
    halo = base.where((F.col(pos_col) - 1) % block >= block - width).withColumn(
        "_blk", F.col("_blk") + 1).withColumn("_halo", F.lit(True))
    w = Window.partitionBy("user_id", "_blk").orderBy(pos_col)
    prev = F.collect_list("item_id").over(w.rowsBetween(-width, -1))
    state = F.concat(F.array_repeat(F.lit(pad).cast("bigint"), F.lit(width) - F.size(prev)), prev)
    return base.unionByName(halo).select(
        "user_id", pos_col, "_halo", state.alias("state"), F.lag("ts").over(w).alias("_prev_ts")
    ).where(~F.col("_halo")).drop("_halo")


def blocked_prefix_sum(df: DataFrame, keys: list[str], pos_col: str, value_col: str, out_col: str,
                       block: int = 4096) -> DataFrame:
    """Exclusive running sum of ``value_col`` within ``keys`` by a dense 1-based ``pos_col``.

    Two levels of windows: a running sum inside (keys, position block), plus
    the cumulative total of the key's earlier blocks (one row per block).
    No window partition holds more than ``block`` rows of one key.
    """
    b = df.withColumn("_blk", F.floor((F.col(pos_col) - 1) / block))
    local = F.coalesce(F.sum(value_col).over(
        Window.partitionBy(*keys, "_blk").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tot = b.groupBy(*keys, "_blk").agg(F.sum(value_col).alias("_bt"))
    off = tot.select(*keys, "_blk", F.coalesce(F.sum("_bt").over(
        Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return b.withColumn("_loc", local).join(off, [*keys, "_blk"]).withColumn(
        out_col, F.col("_loc") + F.col("_off")).drop("_blk", "_loc", "_off")


def _with_states(rows: DataFrame, pos_col: str, width: int) -> DataFrame:
    st = previous_items(rows, pos_col, width)
    pads = F.array_repeat(F.lit(PAD_ID).cast("bigint"), width)
    return rows.join(st, ["user_id", pos_col], "left").withColumn("state", F.coalesce("state", pads))


def eval_transitions(split: DataFrame, width: int = 10) -> DataFrame:
    """Warm-up (last ``width`` train rows) followed by the test rows, as transitions.

    Session breaks are ignored; ``done`` marks only the final row; warm-up rows
    carry ``is_warmup`` and their own action's reward.
    """
    users = split.where(F.col("n_train") < F.col("n"))
    rows = users.where(F.col("position") > F.col("n_train") - width)
    start = F.greatest(F.col("n_train") - width, F.lit(0))
    rows = rows.withColumn("step", (F.col("position") - start).cast("int"))
    t = _with_states(rows, "step", width)
    return t.select(
        "user_id", "step", "state",
        F.col("item_id").alias("action"),
        reward_column().alias("reward"),
        (F.col("position") == F.col("n")).cast("int").alias("done"),
        (F.col("split") == "train").alias("is_warmup"),
    ).where(F.col("step") >= 2)


def discounted_returns(steps: DataFrame, gamma: float, block: int = 256) -> DataFrame:
    """``steps`` with ``ret``: the discounted sum of rewards from each step to its segment's end.

    A segment is one ``(user_id, _seg)``, whose steps follow each other from ``_s0`` on.
    """
    keys, offset = ["user_id", "_seg"], F.col("step") - F.col("_s0")
    s = steps.withColumn("_b", F.floor(offset / block)).withColumn("_o", offset % block)
    disc = F.pow(F.lit(gamma), F.col("_o").cast("double"))
    backwards = Window.partitionBy(*keys, "_b").orderBy(F.col("_o").desc())
    s = s.withColumn("_own", F.sum(F.col("reward") * disc).over(backwards) / disc)
    # A block counts gamma^block times what the one before it does, so far ones vanish.
    whole = gamma ** block
    reach = Window.unboundedFollowing if whole > 0.99 else int(45 / -math.log(max(whole, 1e-19))) + 1
    later = Window.partitionBy(*keys).orderBy("_b").rowsBetween(1, reach)
    heads = s.where(F.col("_o") == 0).select(*keys, "_b", F.aggregate(
        F.reverse(F.collect_list("_own").over(later)), F.lit(0.0), lambda acc, x: x + acc * whole).alias("_next"))
    rest = F.pow(F.lit(gamma), (F.lit(block) - F.col("_o")).cast("double")) * F.col("_next")
    return s.join(heads, [*keys, "_b"]).withColumn("ret", F.col("_own") + rest).drop("_b", "_o", "_own", "_next")


def train_transitions(split: DataFrame, width: int = 10, gap: int = 3600, gamma: float = 0.99) -> DataFrame:
    """Next-item transitions over train rows with rewards, ``done`` flags and discounted returns.

    ``done`` is 1 on a user's last train row and on a row that opens a new
    session. ``ret`` is the discounted sum of rewards up to the segment's
    ``done`` row. Segments are cut into blocks of steps: sums run backwards
    inside a block, and what follows the block is carried back into it, so
    long segments keep their precision and are split over many tasks. The
    item states are joined on at the end.
    """
    train = split.where(F.col("split") == "train").withColumn("step", F.col("position").cast("int")).select(
        "user_id", "step", "item_id", "btag", "ts", "n_train")
    prev = train.select("user_id", (F.col("step") + 1).alias("step"), F.col("ts").alias("_prev_ts"))
    t = train.join(prev, ["user_id", "step"], "left").where(F.col("step") >= 2)
    opens = F.coalesce((F.col("ts") - F.col("_prev_ts")) > gap, F.lit(False))
    t = t.select("user_id", "step", ((F.col("step") == F.col("n_train")) | opens).cast("int").alias("done"),
                 reward_column().alias("reward"))
    seg = blocked_prefix_sum(t, ["user_id"], "step", "done", "_seg")
    seg_start = seg.groupBy("user_id", "_seg").agg(F.min("step").alias("_s0"))
    seg = seg.join(seg_start, ["user_id", "_seg"])
    ret = discounted_returns(seg, gamma).select("user_id", "step", "done", "reward", "ret")
    states = previous_items(train, "step", width).drop("_prev_ts")
    items = train.select("user_id", "step", F.col("item_id").alias("action"))
    return ret.join(items, ["user_id", "step"]).join(states, ["user_id", "step"]).select(
        "user_id", "step", "state", "action", "reward", "done", "ret")


def item_index(clean: DataFrame) -> DataFrame:
    """Dense 0-based index of the distinct item ids in ascending order."""
    return global_index(clean.select("item_id").distinct(), ["item_id"], "item_idx")


def draw_unseen(draws: DataFrame, clean: DataFrame, key_col: str, j: int = 0, seed: int = 42,
                out_col: str = "neg_item") -> DataFrame:
    """For each draw (``user_id`` and a unique text ``key_col``) an item the user never has.

    Returns ``(user_id, key_col, out_col)``. The pool is the clean log's
    distinct items the user lacks, ascending; the pick is
    ``pool[h mod |pool|]`` with ``h`` from md5 of ``'<seed>|key|j'``. The pool
    is never built. With the user's seen item indexes ``s_0 < s_1 < ...``,
    ``u_k = s_k - k`` counts unseen items before ``s_k``, and the ``r``-th
    unseen item has index ``r + #{k : u_k <= r}``. Both counts are keyed
    running totals over range partitions, so a user with many rows is spread
    over many tasks and the cost is a sort, not rows × items.
    """
    from kinora.operators.common import attach_scalars

    idx = item_index(clean)
    total = idx.agg(F.count(F.lit(1)).alias("_m"))
    seen = clean.select("user_id", "item_id").distinct().join(idx, "item_id").select("user_id", "item_idx")
    seen = rank_within_key(seen, "user_id", ["item_idx"], "_k").withColumn("_u", F.col("item_idx") - F.col("_k"))
    n_seen = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("_ns"))
    d = attach_scalars(draws.select("user_id", F.col(key_col).cast("string").alias("_draw")).join(
        n_seen, "user_id", "left"), total)
    d = d.withColumn("_pool", F.col("_m") - F.coalesce("_ns", F.lit(0))).where(F.col("_pool") > 0)
    h = md5_int15(F.concat_ws("|", F.lit(str(seed)), F.col("_draw"), F.lit(str(j))))
    d = d.select("user_id", "_draw", F.pmod(h, F.col("_pool")).alias("_r"))
    marks = seen.select("user_id", F.col("_u").alias("_val"), F.lit(0).alias("_t"), F.lit(1.0).alias("_s"),
                        F.lit(None).cast("string").alias("_draw"))
    probes = d.select("user_id", F.col("_r").alias("_val"), F.lit(1).alias("_t"), F.lit(0.0).alias("_s"), "_draw")
    merged = keyed_running_totals(marks.unionByName(probes), ["user_id"], ["_val", "_t"], ["_s"])
    picked = merged.where(F.col("_t") == 1).select(
        "user_id", "_draw", (F.col("_val") + F.col("_before__s")).cast("bigint").alias("_x"))
    return picked.join(idx.select(F.col("item_idx").alias("_x"), F.col("item_id").alias(out_col)), "_x").select(
        "user_id", F.col("_draw").alias(key_col), out_col)


def negative_samples(clean: DataFrame, seed: int = 42) -> DataFrame:
    """Positives (label 1) and one unseen-item negative per positive (label 0), keyed by ``seq``."""
    pos = clean.select("seq", "user_id", "item_id")
    draws = pos.select("user_id", F.col("seq").cast("string").alias("_k"))
    neg = draw_unseen(draws, clean, "_k", seed=seed).select(
        F.col("_k").cast("bigint").alias("seq"), "user_id", F.col("neg_item").alias("item_id"), F.lit(0).alias("label")
    )
    return pos.withColumn("label", F.lit(1)).unionByName(neg)


def negative_transitions(transitions: DataFrame, clean: DataFrame, min_transitions: int = 3,
                         seed: int = 42) -> DataFrame:
    """Originals plus negative copies of the last ``floor(n/2)`` transitions of users with more than 3."""
    per_user = transitions.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.max("step").alias("_last"))
    t = transitions.join(per_user, "user_id")
    late = t.where((F.col("_n") > min_transitions) & (F.col("step") > F.col("_last") - F.floor(F.col("_n") / 2)))
    late = late.withColumn("_k", F.concat_ws(":", F.col("user_id").cast("string"), F.col("step").cast("string")))
    drawn = draw_unseen(late.select("user_id", "_k"), clean, "_k", seed=seed)
    neg = late.join(drawn, ["user_id", "_k"]).select(
        "user_id", "step", F.lit(True).alias("is_negative"), "state",
        F.col("neg_item").alias("action"), F.lit(0.0).alias("reward"), "done",
    )
    orig = transitions.select(
        "user_id", "step", F.lit(False).alias("is_negative"), "state", "action", "reward", "done"
    )
    return orig.unionByName(neg)


def item_vocabulary(split: DataFrame) -> DataFrame:
    """Dense codes by falling train frequency (ties by id); items only in test share code V."""
    train_counts = split.where(F.col("split") == "train").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("train_count")
    )
    coded = global_index(train_counts, [F.col("train_count").desc(), F.col("item_id").asc()], "code")
    vsize = train_counts.agg(F.count(F.lit(1)).alias("_v"))
    from kinora.operators.common import attach_scalars

    items = attach_scalars(split.select("item_id").distinct(), vsize)
    return items.join(coded, "item_id", "left").select(
        "item_id", F.coalesce("code", "_v").alias("code"), F.coalesce("train_count", F.lit(0)).alias("train_count")
    )


def encode_transitions(split: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Train transitions with items as vocabulary codes and each user's ``ret`` divided by the length of all of them.

    The log is encoded before its states are built, so a code is fetched once for each row and not for every state that
    holds it. Padding gets the vocabulary's size as its code.
    """
    from kinora.operators.common import attach_scalars

    train = split.where(F.col("split") == "train").join(vocabulary.select("item_id", "code"), "item_id")
    transitions = train_transitions(train.withColumn("item_id", F.col("code").cast("bigint")))
    length = transitions.groupBy("user_id").agg(F.sqrt(F.sum(F.col("ret") ** 2)).alias("length"))
    size = vocabulary.where("train_count > 0").agg(F.count("*").alias("size"))
    state = F.transform("state", lambda code: F.when(code == PAD_ID, F.col("size")).otherwise(code))
    return attach_scalars(transitions.join(length, "user_id"), size).select(
        "user_id", "step", state.alias("state"), "action", "reward", "done",
        (F.col("ret") / (F.col("length") + 1e-7)).alias("ret"))


def feature_tables(split: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Latest item features (category, brand, shop) and user attributes from train rows, plus a padding item."""
    train = split.where(F.col("split") == "train")
    last = F.max_by(F.struct("cate_id", "brand_id", "shop_id"), F.struct("ts", "seq")).alias("_l")
    items = train.groupBy("item_id").agg(last).select(
        F.lit("item").alias("kind"), F.col("item_id").alias("id"),
        F.col("_l.cate_id").alias("f1"), F.col("_l.brand_id").alias("f2"), F.col("_l.shop_id").alias("f3"),
    )
    pad = items.sparkSession.createDataFrame([("item", PAD_ID, 0, 0, 0)], "kind string, id bigint, f1 bigint, f2 bigint, f3 bigint")
    users = train.select("user_id").distinct().join(shoppers, "user_id", "left").select(
        F.lit("user").alias("kind"), F.col("user_id").alias("id"),
        F.col("sex").cast("bigint").alias("f1"), F.col("age").cast("bigint").alias("f2"),
        F.col("pur_power").cast("bigint").alias("f3"),
    )
    return items.unionByName(pad).unionByName(users)


def unseen_filter(split: DataFrame) -> DataFrame:
    """Test rows whose user has train rows and whose item occurs in some train row."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    return (
        test.join(train.select("user_id").distinct(), "user_id", "left_semi")
        .join(train.select("item_id").distinct(), "item_id", "left_semi")
        .select("seq", "user_id", "item_id", "ts")
    )


def activity_bands(counts: DataFrame, bands: dict[str, tuple[int, int]], quotas: dict[str, int],
                   seed: int = 42) -> DataFrame:
    """Users picked per band by smallest md5 of ``'<seed>|user_id'`` (exact quotas, whole band if smaller).

    There are only a few bands, so the in-band rank is a range-partitioned
    running count rather than a window per band.
    """
    band = None
    for name, (lo, hi) in bands.items():
        cond = F.col("_cnt").between(lo, hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    b = counts.withColumn("band", band).where(F.col("band").isNotNull()).withColumn(
        "_h", md5_rank_key("user_id", seed=seed))
    quota = F.create_map(*[x for k, v in quotas.items() for x in (F.lit(k), F.lit(v))])
    ranked = rank_within_key(b, "band", ["_h", "user_id"], "_r")
    return ranked.where(F.col("_r") < quota[F.col("band")]).select("user_id", "band")


def popularity_next_item(split: DataFrame, k: int = 10) -> DataFrame:
    """Hits and mean ``1/log2(p+1)`` of each user's first test item against the top-``k`` train items."""
    top = (
        split.where(F.col("split") == "train").groupBy("item_id").agg(F.count(F.lit(1)).alias("c"))
        .orderBy(F.col("c").desc(), F.col("item_id").asc()).limit(k)
    )
    ranked = top.select("item_id", F.row_number().over(Window.orderBy(F.col("c").desc(), F.col("item_id"))).alias("p"))
    targets = split.where(F.col("position") == F.col("n_train") + 1).select("user_id", "item_id")
    scored = targets.join(F.broadcast(ranked), "item_id", "left")
    gain = F.when(F.col("p").isNotNull(), 1.0 / F.log2(F.col("p") + 1)).otherwise(0.0)
    return scored.agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("p").isNotNull()).alias("hits"),
        F.avg(gain).alias("gain"),
    )
