"""Mixing sources to target weights by weighted fair queueing.

Every source gets a target share of the token budget. Documents are shuffled, and
each gets a virtual finish time: the words of its source up to and including it,
divided by the source's target. In this order all sources are served at the rates
of their targets, so cutting the order at the budget gives every source its target.
A source with a target above its size is repeated, whole passes after each other,
up to ``most`` times.

The words before a document are counted in two steps: a total for each source and
range of the shuffled order, summed up over the ranges, then a running sum within
one range. No task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
RANGE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Targets for a table (source, source_size) with one row per source.

    The weights go round the sources in code-point order, null last. The sum of all
    sizes is shared by weight; a target stops at ``most`` times its source's size,
    and what is over is shared again by weight until no target is above that.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # Sources reach their limits in the order of limit / weight. After the first k of
    # them, the rest share what is left at one rate; the final rate is the first one
    # that the next source's limit allows.
    ranked = ranked.withColumn("limit", F.col("source_size") * float(most)).withColumn("bend", F.col("limit") / F.col("weight"))
    by_bend = Window.orderBy("bend", F.col("source").asc_nulls_last())
    before = by_bend.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy())
    rate = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(
        by_bend.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    rated = ranked.withColumn("rate", F.when(rate <= F.col("bend"), rate))
    first = F.first("rate", ignorenulls=True).over(by_bend.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rated.select(
        "source",
        "source_size",
        F.least("limit", first * F.col("weight")).alias("target"),
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs doc_id, text and source; other columns are ignored. Returns
    doc_id, source, size (words), source_size, target (its source's), finish (virtual
    finish time of the first pass; null for documents without words) and taken. The
    document at a source's cut gives its first words only, so the taken words of a
    source are its target, rounded down. A null text has no words; a null source
    is a source of its own. The order depends on doc_id and seed alone, so reruns
    agree; rows that repeat a doc_id share one place and are taken alike.
    """
    place = F.xxhash64("doc_id", F.lit(seed))
    sized = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        place.alias("_place"),
        F.shiftrightunsigned(place, 64 - RANGE_BITS).alias("_range"),
    )
    sized = sized.repartition("source", "_range")  # read by both the totals and the running sums
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_in_range"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_in_range").alias("source_size")), weights, most)
    up_to = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "_range", F.coalesce(F.sum("_in_range").over(up_to), F.lit(0)).alias("_before_range"))
    within = Window.partitionBy("source", "_range").orderBy("_place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    queued = sized.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0)))
    ranges, targets = ranges.withColumnRenamed("source", "_s").withColumnRenamed("_range", "_r"), targets.withColumnRenamed("source", "_t")
    joined = queued.join(ranges, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r"))).join(
        targets, F.col("source").eqNullSafe(F.col("_t"))
    )
    before = F.col("_before_range") + F.col("_within")
    cut = F.floor("target")
    taken = sum(
        (F.greatest(F.lit(0), F.least(F.col("size"), cut - before - F.col("source_size") * turn)) for turn in range(most)),
        start=F.lit(0),
    )
    return joined.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.when(F.col("size") > 0, (before + F.col("size")) / F.col("target")).alias("finish"),
        taken.cast("long").alias("taken"),
    )
