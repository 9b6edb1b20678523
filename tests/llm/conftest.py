import pytest

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper katsura larch maple nutmeg oak pine".split()


@pytest.fixture(scope="session")
def corpus(spark):
    """Documents made up for the tests: copies, shared passages, odd white space, nulls and extra columns."""
    import random

    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + rng.choice(["", "s", "y", ",", "."]) for _ in range(n))
    passage, long = prose(60), prose(3000)
    texts = [None, "", " \t\n ", "one", "a  b", " a b", "a b ", "x" * 1000, "ab" * 400, "é ü ñ " * 90]
    texts += [prose(rng.randrange(1, 200)) for _ in range(40)]
    texts += [prose(20) + " " + passage + " " + prose(rng.randrange(30)) for _ in range(12)]
    texts += [texts[15]] * 7 + [texts[16].replace(" ", "\n ", 3), long, long + " end", "Oak " + texts[17], passage]
    rows = [(i * 3 % 211, t, "ab"[i % 2] if i % 5 else None, i, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start int, component string")


@pytest.fixture(scope="session")
def empty(corpus):
    return corpus.limit(0)


def rows_of(df):
    return [tuple(r) for r in df.collect()]
