"""Sequence jobs against straightforward pandas versions over a whole small table."""

import numpy as np
import pytest

from kinora.plans import behavior

REWARD = {"pv": 1.0, "cart": 2.0, "fav": 2.0, "buy": 3.0}


@pytest.fixture(scope="module")
def clean_pdf(spark, sf001):
    pdf = behavior.clean_log(spark, sf001).toPandas().sort_values(["user_id", "ts", "seq"], kind="mergesort")
    pdf["position"] = pdf.groupby("user_id").cumcount() + 1
    n = pdf.groupby("user_id")["seq"].transform("size")
    pdf["n"] = n
    pdf["n_train"] = np.where(n <= 3, n, np.round(n * 0.8).astype(int))
    return pdf


def test_time_split(spark, sf001, clean_pdf):
    got = {r.seq: (r.position, r.split) for r in behavior.time_split(spark, sf001).collect()}
    exp = {s: (p, "train" if p <= t else "test") for s, p, t in zip(clean_pdf.seq, clean_pdf.position, clean_pdf.n_train)}
    assert got == exp


def test_sessions(spark, sf001, clean_pdf):
    exp = {}
    for _, g in clean_pdf.groupby("user_id"):
        sess, prev = 0, None
        for seq, ts in zip(g.seq, g.ts):
            if prev is not None and ts - prev > 3600:
                sess += 1
            exp[seq] = sess
            prev = ts
    got = {r.seq: r.session for r in behavior.behavior_sessions(spark, sf001).collect()}
    assert got == exp


def test_train_transitions(spark, sf001, clean_pdf):
    exp = {}
    for u, g in clean_pdf[clean_pdf.position <= clean_pdf.n_train].groupby("user_id"):
        items, ts, tags = list(g.item_id), list(g.ts), list(g.btag)
        rows = []
        for i in range(1, len(items)):
            state = ([-1] * 10 + items[:i])[-10:]
            done = int(i == len(items) - 1 or ts[i] - ts[i - 1] > 3600)
            rows.append([i + 1, state, items[i], REWARD[tags[i]], done])
        ret = 0.0
        for r in reversed(rows):
            ret = r[3] if r[4] else r[3] + 0.99 * ret
            r.append(ret)
        for r in rows:
            exp[(u, r[0])] = (r[1], r[2], r[3], r[4], r[5])
    got = {(r.user_id, r.step): (list(r.state), r.action, r.reward, r.done, r.ret)
           for r in behavior.rl_transition_build(spark, sf001).collect()}
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert got[k][:4] == v[:4]
        assert got[k][4] == pytest.approx(v[4], rel=1e-9)


def test_eval_transitions(spark, sf001, clean_pdf):
    exp = {}
    for u, g in clean_pdf.groupby("user_id"):
        nt, n = int(g.n_train.iloc[0]), int(g.n.iloc[0])
        if nt == n:
            continue
        seq = g[g.position > nt - 10]
        items, pos, tags = list(seq.item_id), list(seq.position), list(seq.btag)
        for i in range(1, len(items)):
            exp[(u, i + 1)] = (([-1] * 10 + items[:i])[-10:], items[i], REWARD[tags[i]], int(pos[i] == n), pos[i] <= nt)
    got = {(r.user_id, r.step): (list(r.state), r.action, r.reward, r.done, r.is_warmup)
           for r in behavior.eval_transitions(spark, sf001).collect()}
    assert got == exp
