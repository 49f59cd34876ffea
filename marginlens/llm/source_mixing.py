"""Mixing sources to target weights with thresholds on a hash of each document.

Every source gets a share of the words by its weight, but never more than `most`
times what it has; the rest is shared again among the others.  A source's whole
multiples take all its documents; for what is left, documents count whose hash
lies below the source's threshold.  Thresholds come from histograms of words by
hash bucket: the bucket in which the budget runs out is split again, until it
holds one document.  Nothing is sorted, and reruns choose the same documents.

Null sources are one source.  Null texts have no words.  Rows that repeat a
document share its hash and so its fate.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.session import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
#: Words of the mix as a multiple of all words, and the most that one source may be repeated.
TOTAL, MOST = 1.5, 2.0
WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS, LEVEL_BITS = 60, 12
#: Tables with one row per source are broadcast up to so many rows; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def _per_source(table: DataFrame, sources: int) -> DataFrame:
    """`table`, with a row for each of so many sources, as the smaller side of a join."""
    return F.broadcast(table) if sources <= BROADCAST_SOURCES else table


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """Adds target to a table with one row per source (source, source_size).

    Weights go to the sources in the order of their names, null last, and repeat.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy("fills_at", "place")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    ranked = (
        sizes.withColumn("place", place).withColumn("weight", weight)
        .withColumn("fills_at", most * F.col("source_size") / F.col("weight"))
    )
    # Words per weight if all sources that fill up earlier are full; the first source that this doesn't fill sets it.
    left = total * F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    leveled = ranked.withColumn("level", level)
    enough = F.when(F.col("level") <= F.col("fills_at") * (1 + 1e-12), F.col("level"))
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return leveled.withColumn("level", F.first(enough, ignorenulls=True).over(whole)).select(
        "source", "source_size",
        F.least(most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target"),
    )


def hash_thresholds(tickets: DataFrame, budgets: DataFrame) -> DataFrame:
    """source and cut: a source's documents with a ticket below cut have about `budget` words.

    `tickets`: source, ticket (`HASH_BITS` bits), size; `budgets`: source, budget, which is
    less than the source's words.  A source without words has no row in the result.
    """
    same_source = F.col("t.source").eqNullSafe(F.col("s.source"))
    state, used, sources = budgets.select("source", "budget"), 0, budgets.count()
    reached = F.struct("bucket", "words", "documents", F.expr("budget - upto + words").alias("budget"))
    while True:
        inside = tickets.alias("t")
        if used:  # only the bucket in which the budget ran out
            top = F.shiftrightunsigned("t.ticket", HASH_BITS - used)
            inside = inside.join(_per_source(state, sources).alias("s"), same_source & (top == F.col("s.bucket"))).select("t.*")
        used += LEVEL_BITS
        histogram = inside.groupBy("source", F.shiftrightunsigned("ticket", HASH_BITS - used).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count_if(F.col("size") > 0).alias("documents")
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        state = (
            histogram.withColumn("upto", upto).alias("t").join(state.alias("s"), same_source)
            .select("t.*", "s.budget").filter("upto > budget")
            .groupBy("source").agg(F.min_by(reached, "bucket").alias("b")).select("source", "b.*").checkpoint()
        )
        if used == HASH_BITS or (state.agg(F.max("documents")).first()[0] or 0) <= 1:
            break
    # The document on the boundary counts if that comes closer to the budget.
    edge = F.col("bucket") + (2 * F.col("budget") >= F.col("words")).cast("long")
    return state.select("source", F.shiftleft(edge, HASH_BITS - used).alias("cut"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, total: float = TOTAL, most: float = MOST) -> DataFrame:
    """`docs` (with text, source and doc_id) plus size, source_size, target and copies.

    size: words of the text; target: words that the mix wants from the source;
    copies: how often the mix takes the document.  Columns of these names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("size", "source_size", "target", "copies")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    ticket = F.shiftrightunsigned(F.xxhash64("doc_id", "text", "source"), 64 - HASH_BITS)
    sized = docs.withColumns({"size": size, "_ticket": ticket})
    tickets = sized.select("source", F.col("_ticket").alias("ticket"), "size").checkpoint()
    sources = tickets.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, total, most).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).checkpoint()
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    cuts = hash_thresholds(tickets, budgets)
    # A source that is taken whole has no part left, not even documents without words.
    partly = F.col("target") > F.col("whole") * F.col("source_size")
    plan = targets.alias("a").join(cuts.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")), "left").select(
        F.col("a.source").alias("_source"), "source_size", "target", F.col("whole").alias("_whole"),
        F.when(partly & F.col("cut").isNotNull(), F.col("cut")).otherwise(0).alias("_cut"),
    )
    return sized.join(_per_source(plan, targets.count()), F.col("source").eqNullSafe(F.col("_source"))).select(
        *[F.col(f"`{c}`") for c in docs.columns], "size", "source_size", "target",
        (F.col("_whole") + (F.col("_ticket") < F.col("_cut")).cast("int")).cast("int").alias("copies"),
    )


def source_mixing(spark, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
