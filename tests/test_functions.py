import ast
import csv
import io

import pytest
from pyspark.sql import functions as F
from kinora.functions.lists import comma_list, literal_list, ranked_similarity, set_cosine


def _py_list(text):
    try:
        v = ast.literal_eval(text) if text else []
    except (ValueError, SyntaxError):
        return []
    if not isinstance(v, list):
        return []
    out = []
    for x in v:
        if x is not None and str(x) not in out:
            out.append(str(x))
    return out


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_literal_list_matches_python_literals(spark, data_root, sub):
    cols = ["genres", "countries", "languages", "tags", "pubdates"]
    df = spark.read.parquet(f"{data_root}/{sub}/movies.parquet")
    rows = df.select(*cols, *[literal_list(c).alias("p_" + c) for c in cols]).collect()
    for r in rows:
        for c in cols:
            assert list(r["p_" + c]) == _py_list(r[c]), (c, r[c])


def test_literal_list_odd_rows(spark):
    # Made-up list texts covering quotes, None, repeats and unreadable text.
    texts = ["['a', None, \"b's\", 'a']", "", None, "[]", "['x',", "{'a': 1}", "['a, None, b']", "['a',]", "['a'] junk",
             "['a'] ['b']", r"['it\'s', 'caf\xe9', None]", "['" + "long, None, " * 20_000 + "']"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [list(r[0]) for r in df.select(literal_list("s")).collect()]
    assert got == [["a", "b's"], [], [], [], [], [], ["a, None, b"], ["a"], [], [], ["it's", "caf\u00e9"], ["long, None, " * 20_000]]


def test_comma_list(spark):
    df = spark.createDataFrame([("a, b,,a ,",), (None,)], "s string")
    assert [list(r[0]) for r in df.select(comma_list("s")).collect()] == [["a", "b"], []]


def test_set_cosine_examples(spark):
    df = spark.createDataFrame([(["a", "b"], ["a"]), ([], []), (["a"], [])], "a array<string>, b array<string>")
    got = [round(r[0], 6) for r in df.select(set_cosine("a", "b")).collect()]
    assert got == [0.707107, 1.0, 0.0]


def test_ranked_similarity_example(spark):
    df = spark.createDataFrame([([("a", 5), ("b", 3)], [("a", 4), ("c", 1)])],
                               "x array<struct<name:string,weight:int>>, y array<struct<name:string,weight:int>>")
    assert df.select(ranked_similarity("x", "y")).first()[0] == pytest.approx(0.5)
