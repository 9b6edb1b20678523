"""Removal of repeats against plain Python over all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from kinora.llm.repeated_bytes import remove_repeated_bytes
from kinora.llm.repeated_words import remove_repeated_words
from kinora.llm.suffix_groups import sort_suffixes

from .conftest import rows_of


def test_suffixes_are_sorted_text_by_text():
    rng = random.Random(1)
    for _ in range(100):
        texts = [bytes(rng.choices(range(1, rng.randrange(2, 5)), k=rng.randrange(40))) + b"\0" for _ in range(4)]
        begins = np.cumsum([0] + [len(t) for t in texts])
        order = sort_suffixes(np.frombuffer(b"".join(texts), dtype=np.uint8), begins)
        for text, a, b in zip(texts, begins, begins[1:]):
            assert (order[a:b] - a).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("most", [(48, 20_000), (2, 20_000), (1, 2)])
def test_repeated_bytes(corpus, most):
    docs = {r[0]: (r[1] or "").encode() for r in rows_of(corpus)}
    count = Counter(t[k:k + 200] for t in docs.values() for k in range(len(t) - 199))
    found = {r[0]: r for r in rows_of(remove_repeated_bytes(corpus, most_sorted=most[0], most_pieces=most[1]))}
    assert found.keys() == docs.keys()
    for doc_id, text in docs.items():
        gone = [False] * len(text)
        for k in range(len(text) - 199):
            if count[text[k:k + 200]] > 1:
                gone[k:k + 200] = [True] * 200
        spans = sum(g and not before for g, before in zip(gone, [False] + gone))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert found[doc_id][1:] == (len(text), sum(gone), spans, kept)


@pytest.mark.parametrize("runs", [(250, 300, 400), (250,), (200, 300), (200,)])
def test_runs_of_one_byte(spark, runs):
    texts = [f"<{i}" + "-" * n + f"{i}>" for i, n in enumerate(runs)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r[0]: r[4] for r in rows_of(remove_repeated_bytes(docs, most_sorted=1, most_pieces=1))}
    assert kept == {i: (t if runs == (200,) else t.replace("-", "")).encode() for i, t in enumerate(texts)}


def test_repeated_words(corpus):
    found, seen = {r[0]: r for r in rows_of(remove_repeated_words(corpus))}, set()
    for doc_id, text in sorted((r[0], r[1] or "") for r in rows_of(corpus)):
        words = text.encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        assert found[doc_id] == (doc_id, len(words), sum(gone), kept)


def test_rows_that_share_an_id_or_have_none(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, "short")], "doc_id long, text string")
    removed = Counter((r[0], r[2]) for r in rows_of(remove_repeated_bytes(docs)))
    assert removed == {(1, len(text)): 2, (None, len(text)): 1, (2, 0): 1}
    words = Counter((r[0], r[2]) for r in rows_of(remove_repeated_words(docs)))
    assert words == {(1, 80): 2, (None, 0): 1, (2, 0): 1}


def test_different_texts_that_share_an_id_or_have_none(spark):
    shared = " ".join(f"w{i}" for i in range(60))
    texts = [(1, f"a {shared}"), (1, "short"), (1, ""), (1, None), (2, shared),
             (None, f"{shared} b c"), (None, "x " * 12)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    left = sorted((r[0], r[4].decode()) for r in rows_of(remove_repeated_bytes(docs)) if r[0])
    assert left == [(1, ""), (1, ""), (1, "a "), (1, "short"), (2, "")]
    assert sorted(r[4] for r in rows_of(remove_repeated_bytes(docs)) if r[0] is None) == [b" b c", b"x " * 12]
    # The row without an id comes first and stays whole.
    left = sorted((r[0] or 0, r[3]) for r in rows_of(remove_repeated_words(docs)))
    assert left == [(0, f"{shared} b c"), (0, ("x " * 12).strip()), (1, ""), (1, ""), (1, "a"), (1, "short"), (2, "")]


def test_no_documents(empty):
    assert rows_of(remove_repeated_bytes(empty)) == rows_of(remove_repeated_words(empty)) == []
