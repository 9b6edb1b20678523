"""Phrases against counts of plain word lists."""

import random
import re
from collections import Counter, defaultdict

import pytest

from kinora.llm.phrases import collocations, frequent_collocations

from .conftest import rows_of


def expected(docs, longest, min_count, absorb_percent, top):
    totals, counts = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, min(longest, len(words) - i) + 1):
                    counts[lang][tuple(words[i:i + k])] += 1
    rows = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        absorbed = {p[i:j] for p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * often[p] >= absorb_percent * found[p[i:j]]}
        scored = []
        for p, a in often.items():
            cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in absorbed:
                row = " ".join(p), a, found[p[:k]], found[p[k:]], totals[lang], score
                scored.append(((-score, -a, row[0].encode()), row))
        rows += [(lang, rank, *row) for rank, (_, row) in enumerate(sorted(scored)[:top], 1)]
    return rows


@pytest.fixture(scope="module")
def talk():
    """Made-up sentences with common phrases, repeats, other scripts and stray separators."""
    rng = random.Random(3)
    parts = ["the old Harbour", "of the", "aa aa aa aa aa aa", "é É ß", "in\tspite  of", "new York", "a", "b", "c",
             "日本 語", "x.y", " ", "no-one's"]
    text = lambda: "".join(rng.choice(parts) + rng.choice([" ", " ", " ", "  ", ".", ", ", "\n", "\r\n", "\t"])
                           for _ in range(rng.randrange(60)))
    docs = [(rng.choice(["en", "en", "fr", None, ""]), text()) for _ in range(300)]
    return docs + [
        ("en", None), (None, ""), ("de", " . , "), ("en", "Of The " * 3000), ("und", "of the"), ("it", "solo")]


@pytest.mark.parametrize("longest, min_count, absorb, top", [
    (5, 100, 100, 2000), (5, 3, 100, 40), (5, 1, 80, 10_000), (2, 5, 100, 2000), (3, 10, 50, 7)])
def test_collocations(spark, talk, longest, min_count, absorb, top):
    rows = [(text, lang, 1, "clash") for lang, text in talk]
    docs = spark.createDataFrame(rows, "text string, lang string, n int, w1 string")
    found = rows_of(collocations(docs.repartition(5), longest, min_count, absorb, top))
    assert len(found) > 4
    assert sorted(found) == sorted(expected(talk, longest, min_count, absorb, top))


def test_scores_beyond_64_bits(spark):
    # 1000 a n takes 4e17 here, and l r 9e10; larger products need the same exact arithmetic.
    docs = spark.createDataFrame([(None, "aa " * 300_000)] * 2, "lang string, text string")
    assert rows_of(collocations(docs, longest=2)) == expected([(None, "aa " * 300_000)] * 2, 2, 100, 100, 9)


def test_no_phrases(spark):
    docs = spark.createDataFrame([(None, None), ("en", ""), ("en", "one two")], "lang string, text string")
    assert rows_of(collocations(docs)) == rows_of(collocations(docs.limit(0))) == []


def test_stored_documents(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("lang", "text").collect()]
    assert sorted(rows_of(frequent_collocations(spark, sf001))) == sorted(expected(docs, 5, 100, 100, 2000))
