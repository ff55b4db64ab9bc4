"""Per-engine sensor statistics.

One wide aggregate keyed by unit_id computes every sensor at once (an engine that
changed fleets counts for the fleet of its last cycle);
partial aggregation folds a long engine's rows before the shuffle, so even a
hot engine sends one buffer per task. The small result is then unpivoted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.layout import CYCLE, FLEET, SENSORS, UNIT


_LAST_FLEET = "max_by(fleet, cycle) AS fleet"


def _long(wide: DataFrame, features: Sequence[str], stats: Sequence[str]) -> DataFrame:
    return wide.select(
        FLEET,
        UNIT,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), *[F.col(f"{s}__{c}").alias(s) for s in stats])
                    for c in features
                ]
            )
        ),
    )


def unit_sensor_means(rows: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """``fleet, unit_id, feature, mean`` of each engine's non-null readings."""
    wide = rows.groupBy(UNIT).agg(F.expr(_LAST_FLEET), *[F.avg(c).alias(f"mean__{c}") for c in features])
    return _long(wide, features, ["mean"])


def unit_sensor_stats(rows: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """``fleet, unit_id, feature, mean, std`` (sample deviation, NULL below two values)."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"mean__{c}"), F.stddev_samp(c).alias(f"std__{c}")]
    wide = rows.groupBy(UNIT).agg(F.expr(_LAST_FLEET), *aggs)
    return _long(wide, features, ["mean", "std"])


def initial_condition(
    rows: DataFrame, features: Sequence[str] = SENSORS, n: int = 10
) -> DataFrame:
    """``fleet, unit_id, feature, mean`` over rows with ``cycle <= n`` (a value test)."""
    early = F.col(CYCLE) <= F.lit(n)
    means = [F.avg(F.when(early, F.col(c))).alias(f"mean__{c}") for c in features]
    wide = rows.groupBy(UNIT).agg(F.expr(_LAST_FLEET), F.min(CYCLE).alias("_first"), *means).where(F.col("_first") <= F.lit(n))
    return _long(wide, features, ["mean"])
