"""Catalog search for every logged request at once.

Substring matching is a theta join. Instead of pairing every request with
every film, films are indexed by the character bigrams (and single
characters) of their searchable text; a request only meets films holding
its rarest gram, then the exact ``contains`` test runs on those candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.operators.common import broadcast_if_small, top_k_per_key

SEARCH_FIELDS = {
    "title": ["title", "original_title"],
    "tag": ["tags"],
    "genres": ["genres"],
    "countries": ["countries"],
    "languages": ["languages"],
    "all": ["title", "original_title", "year_text", "tags", "genres", "countries", "languages"],
}


def _grams(text: F.Column, n: int) -> F.Column:
    """Distinct character n-grams of ``text`` (empty for shorter text)."""
    length = F.length(text)
    idx = F.sequence(F.lit(1), F.greatest(length - n + 1, F.lit(1)))
    grams = F.transform(idx, lambda i: F.substring(text, i, n))
    return F.array_distinct(F.filter(grams, lambda g: F.length(g) == n))


def substring_matches(requests: DataFrame, docs: DataFrame, key_col: str, text_col: str,
                      field_col: str | None = None) -> DataFrame:
    """Pairs (request, doc) where ``docs[text_col]`` contains ``requests[key_col]``.

    ``requests`` needs ``req_id`` and ``key_col``; ``docs`` needs ``doc_id`` and
    ``text_col``. With ``field_col`` in both, a request only meets docs of its
    own field, so one index serves several searched columns. Keys of one
    character use the unigram index, longer keys the bigram index, choosing
    each key's rarest gram. The requests go to the texts: a posting carries its whole text, so the index is
    many times larger in memory than its compressed size tells.
    """
    fk = [field_col] if field_col else []
    # An empty key is a substring of every text: pair it with every doc that has text.
    # Empty keys number at most one per request kind and field, a bounded broadcast.
    empty = requests.where(F.col(key_col) == "").select("req_id", *fk)
    every = docs.where(F.col(text_col).isNotNull()).select("doc_id", *fk).withColumn("_one", F.lit(1)).join(
        F.broadcast(empty.withColumn("_one", F.lit(1))), ["_one", *fk]).select("req_id", "doc_id")
    d = docs.where(F.col(text_col).isNotNull()).select("doc_id", *fk, F.col(text_col).alias("_t"))
    postings = d.select("doc_id", *fk, "_t", F.explode(F.concat(_grams(F.col("_t"), 1), _grams(F.col("_t"), 2)))
                        .alias("gram"))
    df = postings.groupBy(*fk, "gram").agg(F.count(F.lit(1)).alias("_df"))
    r = requests.select("req_id", *fk, F.col(key_col).alias("_k")).where(F.length("_k") > 0)
    n = F.when(F.length("_k") == 1, F.lit(1)).otherwise(F.lit(2))
    req_grams = r.select("req_id", *fk, "_k", F.explode(F.when(n == 1, _grams(F.col("_k"), 1)).otherwise(
        _grams(F.col("_k"), 2))).alias("gram"))
    rarest = req_grams.join(df, [*fk, "gram"]).groupBy("req_id", *fk, "_k").agg(
        F.min_by("gram", F.struct("_df", "gram")).alias("gram"))
    # The merge hint counts where the requests are too many for a broadcast.
    cand = postings.hint("merge").join(broadcast_if_small(rarest), [*fk, "gram"])
    return cand.where(F.col("_t").contains(F.col("_k"))).select("req_id", "doc_id").unionByName(every)


def search_catalog(requests: DataFrame, movies: DataFrame, page_size: int = 20) -> DataFrame:
    """First page of matches per (search_type, search_key) with the full match count.

    Order: year, pubdate text, ratings_count, all descending with nulls last,
    then movie_id ascending.
    """
    m = movies.withColumn("year_text", F.col("year").cast("string"))
    req = requests.select("search_type", "search_key").distinct().withColumn(
        "req_id", F.xxhash64("search_type", "search_key"))
    # One index over every searched column: docs and requests carry the column name.
    searched = sorted({f for fields in SEARCH_FIELDS.values() for f in fields})
    docs = m.select(F.col("movie_id").alias("doc_id"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("_txt")) for f in searched])))
    kind_fields = F.create_map(*[x for k, fs in SEARCH_FIELDS.items()
                                 for x in (F.lit(k), F.array(*[F.lit(f) for f in fs]))])
    rq = req.select("req_id", "search_key", F.explode(kind_fields[F.col("search_type")]).alias("field"))
    text_hits = substring_matches(rq, docs, "search_key", "_txt", "field")
    yr = req.where(F.col("search_type") == "year").withColumn("_y", F.col("search_key").try_cast("int")).join(
        m.select(F.col("movie_id").alias("doc_id"), F.col("year").alias("_y")), "_y").select("req_id", "doc_id")
    allhits = text_hits.unionByName(yr).distinct()
    # Hits can be many times the films, however small they are when compressed.
    films = m.select(F.col("movie_id").alias("doc_id"), "year", "pubdate", "ratings_count").hint("shuffle_hash")
    scored = allhits.join(films, "doc_id")
    totals = scored.groupBy("req_id").agg(F.count(F.lit(1)).alias("total"))
    order = [F.col("year").desc_nulls_last(), F.col("pubdate").desc_nulls_last(),
             F.col("ratings_count").desc_nulls_last(), F.col("doc_id").asc()]
    top = top_k_per_key(scored, "req_id", order, page_size, "position")
    return top.join(totals, "req_id").join(req, "req_id").select(
        "search_type", "search_key", F.col("position").cast("int").alias("position"),
        F.col("doc_id").alias("movie_id"), "total")


def term_search(queries: DataFrame, movies: DataFrame) -> DataFrame:
    """Films matching every whitespace-separated term of each query, ignoring case.

    A film matches a term by exact id text, by case-insensitive substring of
    title or genres text, or by prefix of its external id text.
    """
    q = queries.select("query").distinct().withColumn("req_id", F.xxhash64("query"))
    terms = q.select("req_id", F.posexplode(F.split(F.col("query"), r"\s+")).alias("ti", "term")).where(
        F.length("term") > 0)
    n_terms = terms.groupBy("req_id").agg(F.count(F.lit(1)).alias("_nt"))
    t = terms.withColumn("_lt", F.lower("term"))
    m = movies.select(F.col("movie_id").alias("doc_id"), F.lower(F.coalesce("title", F.lit(""))).alias("_title"),
                      F.lower(F.coalesce("genres", F.lit(""))).alias("_genres"),
                      F.col("imdb_id").cast("string").alias("_imdb"), F.col("movie_id").cast("string").alias("_id"))
    treq = t.select(F.struct("req_id", "ti").alias("_r"), "_lt").withColumn("req_id", F.xxhash64("_r"))
    by_title = substring_matches(treq, m.select("doc_id", "_title"), "_lt", "_title")
    by_genre = substring_matches(treq, m.select("doc_id", "_genres"), "_lt", "_genres")
    tkeys = treq.select("req_id", "_r", "_lt")
    by_id = tkeys.join(m.select("doc_id", F.col("_id").alias("_lt")), "_lt").select("req_id", "doc_id")
    # Prefix of the external id: index ids by each of their prefixes (ids are short digit strings).
    prefixes = m.where(F.col("_imdb").isNotNull()).select(
        "doc_id", F.explode(F.transform(F.sequence(F.lit(1), F.length("_imdb")),
                                        lambda i: F.substring("_imdb", 1, i))).alias("_lt"))
    by_imdb = tkeys.join(prefixes, "_lt").select("req_id", "doc_id")
    term_hits = by_title.unionByName(by_genre).unionByName(by_id).unionByName(by_imdb).distinct()
    term_hits = term_hits.join(tkeys.select("req_id", "_r"), "req_id").select(
        F.col("_r.req_id").alias("qid"), F.col("_r.ti").alias("ti"), "doc_id").distinct()
    per_doc = term_hits.groupBy("qid", "doc_id").agg(F.count(F.lit(1)).alias("_m"))
    full = per_doc.join(n_terms.withColumnRenamed("req_id", "qid"), "qid").where(F.col("_m") == F.col("_nt"))
    return full.join(q.withColumnRenamed("req_id", "qid"), "qid").select("query", F.col("doc_id").alias("movie_id"))
