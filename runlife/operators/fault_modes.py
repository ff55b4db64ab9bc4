"""Fault modes: groups of failed engines whose sensors drifted the same way.

Where a fleet fails in two opposite ways, pooled readings cancel out and hide the wear. Each engine
is described by how far every sensor moved from early to late life; engines with alike movements
form a mode.

Starting centres come from a bounded sample of each fleet's engines, tried from many seeds. From
there all engines take part: each joins its nearest centre and centres move to their engines' mean,
as Spark jobs over one row per engine, until no engine changes its group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlife.functions.columns import feature_position, rank_key, ranked, to_long
from runlife.layout import CYCLE, FLEET, SENSORS, UNIT
from runlife.operators.engines import WHOLE, each_engine
from runlife.operators.lifecycle import unit_lifetimes
from runlife.operators.ranks import medians
from runlife.operators.stages import EARLY, LATE


def unit_wear(staged: DataFrame, features: Sequence[str] = SENSORS, whole: int = WHOLE, lifetimes: DataFrame | None = None) -> DataFrame:
    """``fleet, unit_id`` and how far each sensor's median moved from early to late life, 0 where either has no reading.

    Engines that last more than ``whole`` cycles are spread over many tasks. ``lifetimes`` are the rows'
    ``unit_lifetimes``, if they are stored.
    """
    ends = staged.where(F.col("life_stage").isin(EARLY, LATE)).select(UNIT, CYCLE, "lifetime", "life_stage", *features)
    moved = _whole_wear(ends.where(F.col("lifetime") <= whole), features).unionByName(_sliced_wear(ends.where(F.col("lifetime") > whole), features))
    engines = unit_lifetimes(staged) if lifetimes is None else lifetimes
    return engines.select(FLEET, UNIT).join(moved, UNIT, "left").na.fill(0.0, list(features)).select(FLEET, UNIT, *features)


def _medians(values: np.ndarray) -> np.ndarray:
    """The median of each column's readings, NaN without any."""
    ordered, n = np.sort(values, axis=0), (~np.isnan(values)).sum(axis=0)  # NaN comes last
    at = lambda places: np.take_along_axis(ordered, np.maximum(places, 0)[None], axis=0)[0]
    return np.where(n > 0, (at((n - 1) // 2) + at(np.minimum(n // 2, len(values) - 1))) / 2, np.nan)


def _whole_wear(ends: DataFrame, features: Sequence[str]) -> DataFrame:
    def found(engine: pa.Table) -> list[tuple]:
        late = engine["late"].to_numpy()
        if late.all() or not late.any():
            return []
        values = np.column_stack([engine[c].to_numpy() for c in features])
        moved = _medians(values[late]) - _medians(values[~late])
        return [(engine[UNIT][0].as_py(), *[None if np.isnan(m) else m for m in moved.tolist()])]

    rows = ends.select(UNIT, CYCLE, (F.col("life_stage") == LATE).alias("late"), *features)
    return each_engine(rows, found, ", ".join([f"{UNIT} bigint", *[f"{c} double" for c in features]]))


def _sliced_wear(ends: DataFrame, features: Sequence[str]) -> DataFrame:
    found = medians(to_long(ends, [UNIT, "life_stage"], features), [UNIT, "life_stage", "feature"])
    at = lambda c, stage: F.max(F.when((F.col("feature") == c) & (F.col("life_stage") == stage), F.col("median")))
    return found.groupBy(UNIT).agg(*[(at(c, LATE) - at(c, EARLY)).alias(c) for c in features])


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float]:
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1).sum()


def best_centres(points: np.ndarray, k: int, starts: int) -> np.ndarray:
    """At most ``k`` centres with the smallest sum of squared distances found from ``starts`` seedings."""
    rng = np.random.default_rng(0)
    best, best_cost = points[:1], np.inf
    for _ in range(starts if k > 1 else 1):
        centres = points[rng.integers(len(points), size=1)]
        while len(centres) < k:
            # Far points are likelier seeds.
            distance = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            if not distance.any():
                break
            centres = np.vstack([centres, points[rng.choice(len(points), p=distance / distance.sum())]])
        group, cost, before = *_nearest(points, centres), np.inf
        while cost < before:
            centres = np.stack([points[group == i].mean(axis=0) if (group == i).any() else c for i, c in enumerate(centres)])
            before, (group, cost) = cost, _nearest(points, centres)
        if cost < best_cost:
            best, best_cost = centres, cost
    return best


def _assign(points: DataFrame, centres: DataFrame, name: str) -> DataFrame:
    """Add the number of the nearest of the fleet's centres."""
    per_fleet = centres.groupBy(FLEET).agg(F.collect_list(F.struct("seed", "centre")).alias("_centres"))

    def distance(centre):
        return F.aggregate(F.zip_with("wear", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, d: total + d)

    nearest = F.array_min(F.transform("_centres", lambda c: F.struct(distance(c["centre"]).alias("d"), c["seed"].alias("seed"))))
    # One row per fleet.
    return points.join(F.broadcast(per_fleet), FLEET).withColumn(name, nearest["seed"]).drop("_centres")


def fault_modes(
    wear: DataFrame, fleets: DataFrame, features: Sequence[str] = SENSORS, sample: int = 1000, starts: int = 64, max_iter: int = 200
) -> DataFrame:
    """``fleet, unit_id, mode`` and the wear: each fleet's engines in at most ``n_fault_modes`` groups.

    Modes are numbered from 1 by their smallest ``unit_id``. ``sample`` bounds the engines of a fleet that
    starting centres are fitted on; every engine takes part in the grouping. Raises if groups still
    change after ``max_iter`` rounds.
    """
    points = wear.select(FLEET, UNIT, F.array(*features).alias("wear")).checkpoint()
    by_chance = Window.partitionBy(FLEET).orderBy(F.xxhash64(UNIT), UNIT)
    sampled = points.withColumn("_n", F.row_number().over(by_chance)).where(F.col("_n") <= sample)

    def start(engines: pa.Table) -> pa.Table:
        engines = engines.sort_by(UNIT)
        found = best_centres(np.array(engines["wear"].to_pylist()), engines["k"][0].as_py(), starts)
        return pa.table({
            FLEET: pa.array([engines[FLEET][0].as_py()] * len(found)),
            "seed": pa.array(range(len(found)), pa.int32()),
            "centre": pa.array(found.tolist(), pa.list_(pa.float64())),
        })

    modes = F.greatest(F.coalesce("n_fault_modes", F.lit(1)), F.lit(1)).cast("int")
    sized = sampled.join(fleets.select(FLEET, "n_fault_modes"), FLEET, "left").select(FLEET, UNIT, "wear", modes.alias("k"))
    centres = sized.groupBy(FLEET).applyInArrow(start, "fleet string, seed int, centre array<double>").checkpoint()
    for _ in range(max_iter):
        grouped = _assign(points, centres, "seed")
        means = F.array(*[F.avg(F.col("wear")[i]) for i in range(len(features))])
        # A centre that no engine chose is dropped.
        centres = grouped.groupBy(FLEET, "seed").agg(means.alias("centre")).checkpoint()
        if _assign(grouped, centres, "next").where("next <> seed").isEmpty():
            break
    else:
        raise RuntimeError(f"fault modes still change after {max_iter} rounds")
    # One row per fleet and mode.
    first = grouped.groupBy(FLEET, "seed").agg(F.min(UNIT).alias("_first"))
    numbers = first.select(FLEET, "seed", F.row_number().over(Window.partitionBy(FLEET).orderBy("_first")).alias("mode"))
    return grouped.join(F.broadcast(numbers), [FLEET, "seed"]).select(
        FLEET, UNIT, "mode", *[F.col("wear")[i].alias(c) for i, c in enumerate(features)]
    )


def mode_summary(modes: DataFrame, lifetimes: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """``fleet, mode, feature, n_engines, median_lifetime, shift, fleet_shift, rank``: what each fault mode does.

    ``shift`` is the median wear of the mode's engines, ``fleet_shift`` that of all the fleet's engines.
    """
    group = [FLEET, "mode"]
    long = to_long(modes, group, features)
    lives = modes.select(*group, UNIT).join(lifetimes.select(UNIT, F.col("lifetime").cast("double").alias("value")), UNIT)
    summary = (
        medians(long, [*group, "feature"], name="shift")
        .join(medians(long, [FLEET, "feature"], name="fleet_shift"), [FLEET, "feature"])
        .join(modes.groupBy(*group).agg(F.count(F.lit(1)).alias("n_engines")), group)
        .join(medians(lives, group, name="median_lifetime"), group)
        .select(*group, "feature", "n_engines", "median_lifetime", "shift", "fleet_shift")
    )
    return ranked(summary, group, [rank_key(F.abs("shift")).desc(), feature_position(F.col("feature"))])
