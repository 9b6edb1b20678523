"""Fill-in-the-middle examples against cuts of a plain token list."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from kinora.llm.fill_in_middle import SPAN, Boundaries, fill_in_middle, fill_in_middle_examples, original_text

from .conftest import rows_of

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


@pytest.mark.parametrize("text", [
    "", "a", " ", "ab c", "é1\n\U0001f600z", "x" * (SPAN + 5), "-" * (2 * SPAN), "a" * (SPAN - 1) + "b c" * 9,
    "ab " * SPAN, "a" * SPAN, "a" * SPAN + " ", "a" * (SPAN - 1) + " b", ("word " * 9 + "." * 99) * 3000,
], ids=range(13))
def test_offsets_of_all_tokens(text):
    ends, found = [0], Boundaries(text)
    for token in TOKEN.findall(text):
        ends.append(ends[-1] + len(token))
    assert len(found) == len(ends) - 1
    places = range(len(ends)) if len(ends) < 3000 else [*random.Random(1).sample(range(len(ends)), 2000), len(ends) - 1]
    assert [found.offset(n) for n in places] == [ends[n] for n in places]


def expected(doc_id, text):
    draws = [int(x, 16) for x in re.findall("." * 8, hashlib.sha256(f"1:{doc_id}".encode()).hexdigest())[:4]]
    tokens = TOKEN.findall(text)
    a, b = sorted(d % (len(tokens) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    form, example = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if draws[3] % 100 < 20 else (
        "psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(tokens), form, len(prefix), len(middle), example


def test_examples(spark, corpus):
    more = [(1000 + i, t) for i, t in enumerate(["<<S", "a<P>b", "<M", "P><S<P", "S>M>", "<<" * 50, "a $1 \\1 b"] * 5)]
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    texts = dict(rows_of(docs))
    found = fill_in_middle(docs).withColumn("original", original_text(F.col("example"), F.col("form")))
    rows = rows_of(found)
    assert len(rows) == len(texts) and {r[2] for r in rows} == {"plain", "psm", "spm"}
    for doc_id, *row, original in rows:
        assert tuple(row) == expected(doc_id, texts[doc_id] or "")
        assert original == (texts[doc_id] or "")


def test_shared_and_missing_ids(spark, empty):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "d e")], "doc_id long, text string")
    rows = rows_of(fill_in_middle(docs))
    assert len(rows) == 3 and len(set(rows)) == 2
    assert rows_of(fill_in_middle(empty)) == []


def test_stored_documents(spark, data_root):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    for doc_id, *row, output, restored in rows_of(fill_in_middle_examples(spark, f"{data_root}/odd")):
        *cuts, example = expected(doc_id, texts[doc_id])
        assert (row, output, restored) == (cuts, digest(example), digest(texts[doc_id]))
