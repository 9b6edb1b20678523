"""Exact and near-duplicates and benchmark items against comparisons of all texts."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from kinora.llm.decontamination import drop_contaminated, find_items
from kinora.llm.exact_dedup import directory, duplicate_groups
from kinora.llm.simhash import drop_near_duplicates, near_duplicates, near_links

from .conftest import rows_of


def test_exact_groups(corpus):
    groups = {}
    for doc_id, text in ((r[0], r[1]) for r in rows_of(corpus)):
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    found = {r[0]: r[1:] for r in rows_of(duplicate_groups(corpus, most=1))}
    assert found == {
        i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids}


def test_rows_without_id_stay_only_alone(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(((r[0], r[1], r[2], r[3]) for r in rows_of(duplicate_groups(docs))), key=str) == [
        (4, 4, 2, True), (None, 4, 2, False), (None, None, 1, True)]


def test_directory_splits_full_buckets(spark):
    keys = [(k * 2**40 - 2**63,) for k in range(500)] + [(2**62 + k,) for k in range(100)]
    bounds = directory(spark.createDataFrame(keys, "key long"), most=20)
    buckets = np.searchsorted(bounds, [k[0] for k in keys], side="right")
    assert np.bincount(buckets).max() <= 20


def simhash(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    name = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and name[b] < name[a]:
                    name[a], changed = name[b], True
    return name


def test_near_duplicates(corpus):
    prints = {r[0]: simhash(r[1]) for r in rows_of(corpus)}
    name = components(set(prints.values()), 4)
    first = {}
    for doc_id in sorted(prints):
        first.setdefault(name[prints[doc_id]], doc_id)
    found = {r[0]: (r[1] % 2**64, r[2]) for r in rows_of(near_duplicates(corpus))}
    assert found == {i: (p, first[name[p]]) for i, p in prints.items()}
    kept = drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns
    assert sorted(r[0] for r in rows_of(kept)) == sorted(set(first.values()))


def test_repeated_ids_keep_each_text_once(spark):
    rows = [(1, "alder birch"), (1, "alder birch"), (1, "cedar elm fir"), (2, "alder birch"), (3, "oak pine ivy")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(rows_of(kept)) == [(1, "alder birch"), (1, "cedar elm fir"), (3, "oak pine ivy")]


@pytest.mark.parametrize("most", [3, 20_000])
def test_links_connect_whatever_the_bucket_size(spark, most):
    rng = np.random.default_rng(2)
    centre = int(rng.integers(2**62))
    prints = {centre ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5))) for _ in range(60)}
    links = rows_of(near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), most=most))
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    name = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    assert name == components(prints, 4)


def test_benchmark_items(spark, corpus):
    texts = {r[0]: r[1] or "" for r in rows_of(corpus)}
    shingles = lambda t: {tuple(w[k:k + 5]) for w in [re.findall(r"[^\W_]+", t.lower())] for k in range(len(w) - 4)}
    long = max(texts.values(), key=len).split()
    items = {1: " ".join(long[50:90]), 2: " ".join(long[10:30]) + " unseen", 3: "too few words", 4: None,
             5: " ".join(long[100:110] + ["other"] * 9), 6: " ".join(long[50:90]).upper()}
    own = {i: shingles(t or "") for i, t in items.items()}
    expected = {(d, i) for d, t in texts.items() for i, s in own.items()
                if s and len(s & shingles(t)) >= 0.8 * len(s)}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for most in (10, 2_000_000):
        assert {r[:2] for r in rows_of(find_items(corpus, table, most_shingles=most))} == expected
    kept = {r[0] for r in rows_of(drop_contaminated(corpus, table))}
    assert expected and kept == texts.keys() - {d for d, _ in expected}


def test_items_with_few_words(spark, caplog):
    # Questions made up for the test.
    question = "水在标准大气压下的沸点是多少摄氏度"
    items = [(1, question), (2, "Electroencephalographically speaking, incomprehensible"), (3, "yes"), (4, None)]
    docs = [(1, f"前言。{question}？答案是一百度。"), (2, "水在高山上的沸点比较低"), (3, "yes, " * 20),
            (4, "so ELECTROENCEPHALOGRAPHICALLY speaking incomprehensible it was"), (5, None)]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert {r[:2] for r in rows_of(found)} == {(1, 1), (4, 2)}
    assert "2 items are too short" in caplog.text


def test_no_documents(empty):
    assert rows_of(duplicate_groups(empty)) == rows_of(near_duplicates(empty)) == []
    assert rows_of(drop_contaminated(empty, empty.selectExpr("doc_id as item_id", "text"))) == []
