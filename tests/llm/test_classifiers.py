"""Classifiers on held-out documents, the chain against all tag sequences, and odd input."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinora.llm.labels import held_out
from kinora.llm.quality import drop_bad_documents, isotonic, quality_scores
from kinora.llm.textblocks import text_blocks
from kinora.llm.toxicity import block_words, fit_toxicity, marginals, toxic_spans

from .conftest import rows_of


@pytest.fixture(scope="module")
def tables(spark, sf01):
    return [spark.read.parquet(os.path.join(sf01, f"{name}.parquet")) for name in ("documents", "labels")]


def test_marginals_against_all_sequences():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n, links = int(rng.integers(1, 8)), rng.normal(size=(2, 2))
        logits, opens = rng.normal(size=n) * 3, rng.random(n) < 0.3
        opens[0] = True
        total, toxic, pairs = 0.0, np.zeros(n), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=n):
            steps = [(0 if opens[i] else tags[i - 1], tags[i]) for i in range(n)]
            weight = np.exp(sum(logits[i] * tags[i] + links[s] for i, s in enumerate(steps)))
            total += weight
            toxic += weight * np.array(tags)
            for s in steps:
                pairs[s] += weight
        chance, expected = marginals(logits, opens, links)
        assert np.allclose(chance, toxic / total) and np.allclose(expected, pairs / total)


def test_isotonic_pools_what_falls():
    x, y = isotonic(np.array([0.0, 1, 2, 3]), np.array([0.0, 9, 1, 10]), np.array([10.0, 10, 10, 10]))
    assert len(x) == 3 and (np.diff(y) > 0).all()


def test_held_out_quality(tables):
    docs, labelled = tables
    found = quality_scores(docs, labelled).join(labelled, "doc_id").where(held_out(F.col("doc_id"))).select("score", "quality")
    right = [(score >= 0.5) == (quality == 1) for score, quality in rows_of(found)]
    assert len(right) > 100 and np.mean(right) >= 0.97


def test_held_out_toxicity_and_spans(tables):
    docs, labelled = tables
    found = toxic_spans(docs, labelled).join(labelled, "doc_id").join(docs, "doc_id")
    rows = found.where(held_out(F.col("doc_id"))).select("score", "toxic", "spans", "text").collect()
    assert np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in rows]) >= 0.9
    words = {r.text[s.start:s.end].lower() for r in rows if r.toxic for s in r.spans}
    assert "idiot" in words


def test_rare_toxic_words_do_not_count_as_clean():
    # Words made up for the test: one is in most toxic documents, another is all that two of them have.
    texts = [f"alder birch {'zarnak' if i < 2 else 'gloop'} cedar" for i in range(300)] + ["alder birch cedar elm"] * 300
    block, = text_blocks(pa.array(texts))
    _, _, features, bounds = block_words(block)
    model = fit_toxicity(features, bounds, np.arange(600) < 300)
    rare, common = features[2, 0], features[bounds[2] + 2, 0]
    assert model.unexplained == 2
    assert model.weights[rare] == 0 < model.weights[common]


def test_odd_rows(spark, corpus, empty):
    """The labels are made up for the test: they call every second text good."""
    labelled = corpus.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality", "0 as toxic")
    for scores in (quality_scores(corpus, labelled), quality_scores(corpus, labelled.limit(0)),
                   toxic_spans(corpus, labelled), toxic_spans(corpus, labelled.limit(0))):
        rows = rows_of(scores)
        assert len(rows) == corpus.count() and all(0 <= r[1] <= 1 for r in rows)
    assert rows_of(quality_scores(empty, labelled)) == rows_of(toxic_spans(empty, labelled)) == []
    assert drop_bad_documents(corpus, labelled).columns == corpus.columns
