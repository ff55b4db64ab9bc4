"""Cycle-to-cycle changes, short-term noise and centred smoothing per engine.

Neighbour windows run on the balanced position groups of ``timeline``, so a
long engine is cut into bounded slices instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.functions.columns import rank_key, ranked
from runlife.layout import CYCLE, FLEET, POSITION, SENSORS, UNIT
from runlife.operators.timeline import with_centred_mean, with_previous


def cycle_diffs(rows: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """``fleet, unit_id, cycle, <feature>_diff``: reading minus the previous row's.

    NULL on an engine's first row and when either reading is NULL.
    """
    prev = with_previous(rows.select(FLEET, UNIT, CYCLE, *features), features)
    return prev.select(
        FLEET,
        UNIT,
        CYCLE,
        *[(F.col(c) - F.col(f"{c}_prev")).alias(f"{c}_diff") for c in features],
    )


def sensor_noise(diffs: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """``fleet, feature, n_diffs, noise_std, rank``: spread of changes pooled per fleet.

    One wide aggregate per fleet (partial sums combine before the shuffle), then
    the small result is unpivoted; quietest first, NULLs last, ties by number.
    """
    aggs = []
    for c in features:
        d = f"{c}_diff"
        aggs += [
            F.count(d).cast("bigint").alias(f"n__{c}"),
            F.stddev_samp(d).alias(f"s__{c}"),
        ]
    wide = diffs.groupBy(FLEET).agg(*aggs)
    long = wide.select(
        FLEET,
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(f"n__{c}").alias("n_diffs"),
                        F.col(f"s__{c}").alias("noise_std"),
                    )
                    for c in features
                ]
            )
        ),
    )
    pos = F.create_map(*[x for c in features for x in (F.lit(c), F.lit(POSITION.get(c, 0)))])
    return ranked(long, [FLEET], [rank_key("noise_std").asc_nulls_last(), pos[F.col("feature")].asc()])


def rolling_mean(rows: DataFrame, feature: str = "sensor_15", width: int = 10) -> DataFrame:
    """``fleet, unit_id, cycle, value, rolling_mean`` for every engine.

    Centred frame of ``width // 2`` rows before and ``(width - 1) // 2`` after;
    NULL unless all rows of the frame exist and are non-null.
    """
    base = rows.select(FLEET, UNIT, CYCLE, F.col(feature).alias("value"))
    out = with_centred_mean(base, "value", width)
    return out.select(FLEET, UNIT, CYCLE, "value", "rolling_mean")
