"""Per-engine timelines that stay balanced when one engine is huge.

An engine's history is ordered by ``cycle``. The obvious window,
``Window.partitionBy("unit_id").orderBy("cycle")``, sorts each engine in one
task, so an engine holding a third of the table would hold up the whole job.
These operators never place more than a bounded slice of one engine in a task:

* Cycles are cut into *blocks* of ``BLOCK`` cycle numbers. Because (unit_id,
  cycle) is unique in current rows, a block holds at most ``BLOCK`` rows.
* A small table with one row per (engine, block) carries the block's row count
  and largest cycle. Windows over that table give each block its row offset
  within the engine and the engine's lifetime, and it joins back on
  (unit_id, block), a key with no hot values.
* With dense positions 1..n per engine, neighbour windows (lag, centred means)
  run per *group* of ``GROUP`` consecutive positions. Rows near a group's edge
  are copied into the neighbouring group as halo rows, so every frame is
  complete and exact whatever the gaps in cycle numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlife.layout import CYCLE, UNIT

BLOCK = 4096
GROUP = 4096


def _block(cycle: str, block: int) -> Column:
    # Not nullable, so that no IS NOT NULL filter is inferred into one input
    # and both uses of the rows keep the same plan (and share one exchange).
    return F.coalesce(F.floor(F.col(cycle) / F.lit(block)).cast("bigint"), F.lit(-1).cast("bigint"))


def unit_blocks(
    rows: DataFrame, unit: str = UNIT, cycle: str = CYCLE, block: int = BLOCK
) -> DataFrame:
    """One row per (engine, cycle block): ``_blk, _offset, _n_unit, lifetime``.

    ``_offset`` counts the engine's rows in earlier blocks, ``lifetime`` is the
    engine's largest cycle and ``_n_unit`` its number of rows.
    """
    counts = (
        rows.select(unit, cycle)
        .withColumn("_blk", _block(cycle, block))
        .groupBy(unit, "_blk")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(cycle).alias("_blk_max"))
    )
    per_unit = Window.partitionBy(unit)
    earlier = per_unit.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        unit,
        "_blk",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("bigint").alias("_offset"),
        F.sum("_n").over(per_unit).cast("bigint").alias("_n_unit"),
        F.max("_blk_max").over(per_unit).cast("bigint").alias("lifetime"),
    )


def with_lifetime(
    rows: DataFrame,
    unit: str = UNIT,
    cycle: str = CYCLE,
    name: str = "lifetime",
    block: int = BLOCK,
    unit_extra: DataFrame | None = None,
    extra_how: str = "inner",
    rows_name: str | None = None,
) -> DataFrame:
    """Add the engine's largest cycle to every row, without a per-engine sort.

    ``unit_extra`` (one row per engine, keyed by ``unit``) is attached to the
    block table first and so reaches the rows through the same balanced join;
    with ``extra_how="left"`` engines without one stay. ``rows_name`` also adds
    the engine's number of rows under that name.
    Filters on cycle must come after this step, or they change the lifetime.
    """
    counted = [F.col("_n_unit").alias(rows_name)] if rows_name else []
    blocks = unit_blocks(rows, unit, cycle, block).select(unit, "_blk", F.col("lifetime").alias(name), *counted)
    if unit_extra is not None:
        blocks = blocks.join(unit_extra, on=unit, how=extra_how)
    keyed = rows.withColumn("_blk", _block(cycle, block))
    return keyed.join(blocks, on=[unit, "_blk"], how="inner").drop("_blk")


def with_position(
    rows: DataFrame, unit: str = UNIT, cycle: str = CYCLE, block: int = BLOCK
) -> DataFrame:
    """Add ``_pos``, the row's 1-based place in its engine by cycle, and ``lifetime``.

    The row number is taken within a (unit, block) partition, the same key the
    join is partitioned on, so no extra shuffle is needed for it.
    """
    blocks = unit_blocks(rows, unit, cycle, block)
    keyed = rows.withColumn("_blk", _block(cycle, block))
    joined = keyed.join(blocks, on=[unit, "_blk"], how="inner")
    in_block = Window.partitionBy(unit, "_blk").orderBy(cycle)
    return joined.withColumn(
        "_pos", (F.col("_offset") + F.row_number().over(in_block)).cast("bigint")
    ).drop("_blk", "_offset")


def _group_of(pos: Column, group: int) -> Column:
    return F.floor((pos - F.lit(1)) / F.lit(group)).cast("bigint")


def with_neighbour_groups(
    positioned: DataFrame, before: int, after: int, group: int = GROUP
) -> DataFrame:
    """Copy each row into every position group whose frames need it.

    A frame of ``before`` rows before and ``after`` rows after position q needs
    rows q - before .. q + after; so row p is needed by q in
    [p - after, p + before]. ``_grp`` is the group of the copy and ``_core``
    marks the copy in the row's own group, the one to keep after the window.
    """
    if group <= before + after:
        raise ValueError("group must be larger than the frame")
    pos = F.col("_pos")
    first = _group_of(F.greatest(pos - F.lit(after), F.lit(1)), group)
    last = _group_of(pos + F.lit(before), group)
    return positioned.withColumn("_grp", F.explode(F.sequence(first, last))).withColumn(
        "_core", F.col("_grp") == _group_of(pos, group)
    )


def neighbour_window(unit: str = UNIT) -> Window:
    """Window over one position group of one engine, in cycle order."""
    return Window.partitionBy(unit, "_grp").orderBy("_pos")


def with_previous(
    rows: DataFrame,
    columns: Sequence[str],
    unit: str = UNIT,
    cycle: str = CYCLE,
    suffix: str = "_prev",
    group: int = GROUP,
) -> DataFrame:
    """Add each column's value on the engine's previous row by cycle.

    NULL on an engine's first row. Gaps in cycle numbers are not scaled: the
    previous row is the next lower cycle present.
    """
    positioned = with_neighbour_groups(with_position(rows, unit, cycle), before=1, after=0, group=group)
    w = neighbour_window(unit)
    out = positioned.select(
        "*", *[F.lag(c, 1).over(w).alias(f"{c}{suffix}") for c in columns]
    )
    return out.where(F.col("_core")).drop("_grp", "_core", "_pos", "_n_unit")


def with_centred_mean(
    rows: DataFrame,
    value: str,
    width: int = 10,
    unit: str = UNIT,
    cycle: str = CYCLE,
    name: str = "rolling_mean",
    group: int = GROUP,
) -> DataFrame:
    """Centred moving average over ``width`` rows of each engine.

    The frame holds ``width // 2`` rows before and ``(width - 1) // 2`` after.
    The mean is NULL unless all ``width`` rows exist and are non-null, so an
    engine's first and last rows stay NULL.
    """
    before, after = width // 2, (width - 1) // 2
    positioned = with_neighbour_groups(with_position(rows, unit, cycle), before, after, group)
    frame = neighbour_window(unit).rowsBetween(-before, after)
    out = positioned.withColumn(
        name,
        F.when(F.count(value).over(frame) == width, F.avg(value).over(frame)),
    )
    return out.where(F.col("_core")).drop("_grp", "_core", "_pos", "_n_unit")
