"""Mixing sources to target weights by repeating their documents.

A source with ``target / size`` words wanted for each that it has gets every document the whole
part of that rate times, and once more with a probability of the fraction. The draw is a hash
of the document's id, so reruns and retried tasks agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinora.llm.tables import documents, stored

#: Weights of the sources in order of their names; the pattern repeats.
WEIGHTS = (5, 2, 1)
#: A source is repeated this often at most.
MOST_REPEATS = 3
#: Sources whose rates are broadcast, at most; with more, the rates are joined by shuffle.
MOST_BROADCAST = 50_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space and 0x09-0x0D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from one ``(source, source_size)`` row for each source.

    The sizes' sum is shared out by weight. Whoever would get over ``most`` times its size gets just
    that, and the others share the excess. The shares of the others are then in proportion to their
    weights, and all with ``most * size / weight`` below that common factor are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    room = sizes.withColumn("weight", weight).withColumn("room", F.col("source_size") * float(most))
    by_need = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    below = by_need.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The factor if all sources before this one are full and the rest share what is left.
    factor = ((F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("room").over(below), F.lit(0.0)))
              / F.sum("weight").over(from_here))
    need = F.col("room") / F.col("weight")
    ranked = room.withColumn("factor", factor)
    # The first source that is not full tells the factor; what later ones would say is void.
    common = F.min(F.when(need > F.col("factor"), F.struct(need, "source", "factor"))).over(Window.partitionBy())
    return ranked.withColumn("common", common["factor"]).select(
        "source", "source_size", F.least("room", F.coalesce(F.col("common") * F.col("weight"), "room")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS,
                seed: int = 17) -> DataFrame:
    """``(document, size, source_size, target, copies)``: how often the mix takes each row of ``docs``.

    ``document`` is the whole row as a struct, so its columns may have any names. Takes ``doc_id``,
    ``source`` (null is a source of its own, last in order) and ``text`` (null has size zero). Rows
    that share an id are drawn alike, and so are all rows without an id.
    """
    sized = docs.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(sizes, weights, most)
    if sizes.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST:
        targets = F.broadcast(targets)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    copies = F.least(F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint"), F.lit(most))
    return sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "document", "size", "source_size", "target", copies.alias("copies"))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Each document of :func:`mix_sources` as often as the mix takes it, with its own columns."""
    taken = mixed.where("copies > 0").select("document", F.explode(F.expr("sequence(1, int(copies))")))
    return taken.select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
