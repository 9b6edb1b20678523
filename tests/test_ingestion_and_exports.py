"""Ingested logs against their sources, and exports, alerts and back-tests against plain Python."""

import csv
import json
import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from kinora.plans import behavior, logs
from kinora.sources.tables import read_table
from kinora.streaming.jobs import ingest_site_topic, topic_heat_ranking


def test_csv_values_survive(spark, tmp_path):
    # Rows made up for the test, with what CSV readers like to change.
    tags = [None, "", " pv ", 'a"b', "a,b", "a\\", '\\"', "a\nb", "a\r\nb", "NULL"]
    source = tmp_path / "in"
    source.mkdir()
    with open(source / "part.csv", "w", newline="") as f:
        f.write("seq,user_id,item_id,cate_id,brand_id,shop_id,btag,ts\n")
        for i, tag in enumerate(tags):
            quoted = "" if tag is None else '"' + tag.replace('"', '""') + '"'
            f.write(f"{i},1,2,3,,5,{quoted},{i * 86400}\n" * 2)
        f.write("x,1,2,3,4,5,pv,0\n99,1,2,3,4,5,pv,\n98,1,2,3,4,5,pv,999999999999999\n")
    for _ in range(2):
        rows = {r.seq: r for r in logs.ingest_behavior_csv(spark, str(source), str(tmp_path / "out")).collect()}
        assert [rows[i].btag for i in range(len(tags))] == tags and len(rows) == len(tags) + 2
        assert rows[1].day == date(1970, 1, 2) and rows[1].brand_id is None
        assert rows[99].day is None and rows[98].day is None
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 1


def test_topic_messages_become_events_once(spark, tmp_path):
    # Messages made up for the test.
    good = {"event_id": 2**60 + 1, "ts": "2024-01-01T00:00:00.000001", "action": " Like ", "title": "a\n\U0001f600", "content": "",
            "profile": {}}
    values = [json.dumps(good), json.dumps(good), "[1]", "{", json.dumps({"event_id": 1, "action": "like"})]
    spark.createDataFrame([(v,) for v in values], "value string").write.parquet(str(tmp_path / "topic"))
    log = ingest_site_topic(spark, spark.readStream.schema("value string").parquet(str(tmp_path / "topic")))
    (row,) = log.collect()
    assert (row.event_id, row.action, row.title, row.content) == (2**60 + 1, " Like ", "a\n\U0001f600", "")
    assert row.ts.microsecond == 1 and row.profile is not None and row.profile.age is None and row.search_key is None


def test_policy_export(spark, sf001):
    items = {r.item_id: r for r in behavior.item_vocabulary(spark, sf001).collect()}
    size = sum(r.train_count > 0 for r in items.values())
    plain = {(r.user_id, r.step): r for r in behavior.rl_transition_build(spark, sf001).collect()}
    squares = defaultdict(float)
    for r in plain.values():
        squares[r.user_id] += r.ret**2
    rows = behavior.policy_training_export(spark, sf001).collect()
    assert len(rows) == len(plain) > 0
    for r in rows:
        own = plain[r.user_id, r.step]
        assert list(r.state) == [size if i == -1 else items[i].code for i in own.state]
        assert r.action == items[own.action].code < size
        assert r.ret == pytest.approx(own.ret / (math.sqrt(squares[r.user_id]) + 1e-7))


def test_state_vectors_from_supplied_embeddings(spark, sf001):
    def vectors(name, key):
        return {r[key]: [x or 0.0 for x in r.vec] for r in read_table(spark, sf001, name).collect()
                if r.vec is not None and len(r.vec) == 32}

    users, items = vectors("user_vectors", "user_id"), vectors("item_vectors", "item_id")
    states = {(r.user_id, r.step): r.state for r in behavior.rl_transition_build(spark, sf001).collect()}
    rows = behavior.state_vectors_table(spark, sf001).collect()
    assert len(rows) == len(states)
    for r in rows:
        expected = list(users.get(r.user_id, [0.0] * 32))
        for item in states[r.user_id, r.step]:
            expected += items.get(item, [0.0] * 32)
        assert list(r.vec) == expected


def test_topic_ranking(spark, sf001):
    best = {}
    for r in read_table(spark, sf001, "post_feed").collect():
        (fields,) = csv.reader([r.value], strict=False) if "\n" not in r.value else [next(csv.reader(r.value.splitlines(True)))]
        counts = [fields[i].strip() if len(fields) > 12 else "" for i in (9, 10, 11)]
        post = fields[0].strip()
        if len(fields) < 13 or not post.isdecimal() or not fields[12].strip() or not all(c.isdecimal() for c in counts):
            continue
        likes, comments, reposts = map(int, counts)
        key = r.arrived.replace(minute=0, second=0, microsecond=0), int(post)
        best[key] = max(best.get(key, (-1,)), (r.msg_offset, fields[12].strip(), 10 * likes + 11 * comments + 13 * reposts))
    heat, posts = Counter(), Counter()
    for (hour, _), (_, topic, value) in best.items():
        heat[hour, topic] += value
        posts[hour, topic] += 1
    expected = []
    for hour in {h for h, _ in heat}:
        ranked = sorted((-v, t) for (h, t), v in heat.items() if h == hour)[:10]
        expected += [(hour, i + 1, t, posts[hour, t], round(-v / 5000, 6)) for i, (v, t) in enumerate(ranked)]
    assert sorted(tuple(r) for r in topic_heat_ranking(spark, sf001).collect()) == sorted(expected)
