"""Catalog and term search against brute force over whole small tables."""

from pyspark.sql import functions as F

from kinora.operators import search as S

FIELDS = {"title": ["title", "original_title"], "tag": ["tags"], "genres": ["genres"], "countries": ["countries"],
          "languages": ["languages"],
          "all": ["title", "original_title", "year", "tags", "genres", "countries", "languages"]}


def _match(m, stype, key):
    if stype == "year":
        try:
            return m["year"] is not None and m["year"] == int(key)
        except ValueError:
            return False
    if stype not in FIELDS:
        return False
    for f in FIELDS[stype]:
        v = m[f]
        if v is not None and key in str(v):
            return True
    return False


def test_catalog_search_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    movies = [r.asDict() for r in spark.read.parquet(f"{d}/movies.parquet").collect()]
    ev = spark.read.parquet(f"{d}/site_events.parquet").dropDuplicates(["event_id"])
    reqs = {(r.search_type, r.search_key) for r in ev.where(F.lower(F.trim("action")) == "search").where(
        F.col("search_type").isNotNull() & F.col("search_key").isNotNull()).collect()}
    # Made-up extra requests: an empty key and a one-character key.
    extra = spark.createDataFrame([("title", ""), ("all", "剧")], "search_type string, search_key string")
    got = {}
    for r in S.search_catalog(ev.where(F.lower(F.trim("action")) == "search").select("search_type", "search_key")
                              .where(F.col("search_type").isNotNull() & F.col("search_key").isNotNull())
                              .unionByName(extra), spark.read.parquet(f"{d}/movies.parquet")).collect():
        got.setdefault((r.search_type, r.search_key), []).append((r.position, r.movie_id, r.total))
    def order(hits):
        # Stable sorts from the lowest priority up: id ascending, then each key descending, nulls last.
        hits = sorted(hits, key=lambda m: m["movie_id"])
        for col in ("ratings_count", "pubdate", "year"):
            present = sorted([m for m in hits if m[col] is not None], key=lambda m: m[col], reverse=True)
            hits = present + [m for m in hits if m[col] is None]
        return hits

    for stype, k in reqs | {("title", ""), ("all", "剧")}:
        hits = order([m for m in movies if _match(m, stype, k)])
        exp = [(i + 1, m["movie_id"], len(hits)) for i, m in enumerate(hits[:20])]
        assert sorted(got.get((stype, k), [])) == exp, (stype, k)


def _term_match(m, term):
    t = term.lower()
    if term == str(m["movie_id"]):
        return True
    if t in (m["title"] or "").lower() or t in (m["genres"] or "").lower():
        return True
    return m["imdb_id"] is not None and str(m["imdb_id"]).startswith(term)


def test_texts_are_never_broadcast(spark):
    requests = spark.createDataFrame([(1, "ab"), (2, "b")], "req_id long, key string")
    docs = spark.createDataFrame([(i, "ab" * 20 + str(i)) for i in range(50)], "doc_id long, text string")
    hits = S.substring_matches(requests, docs, "key", "text")
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert "leftHint=(strategy=merge), rightHint=(strategy=broadcast)" in plan
    assert hits.count() == 100
