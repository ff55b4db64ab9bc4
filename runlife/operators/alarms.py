"""Wear alarms: the first cycle at which a sensor shows an engine to be worn, and how early they come.

An alarm looks only at readings up to its own cycle, so it can be raised for a running engine. A
median of the last readings is compared with fences around the early life of failed engines; one
glitch moves it no more than any other high or low value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.functions.columns import feature_position, ranked, safe_ratio
from runlife.layout import CYCLE, FLEET, SENSORS, SPLIT, STAGES, TEST, TRAIN, UNIT
from runlife.operators.engines import WHOLE, by_length, each_engine, series
from runlife.operators.lifecycle import with_life_stage
from runlife.operators.outliers import iqr_fences, sensor_quartiles
from runlife.operators.stages import EARLY


def last_rows(readings: DataFrame) -> DataFrame:
    """``unit_id, fleet, split, last_cycle``: each engine's last cycle, and where it was then."""
    return readings.groupBy(UNIT).agg(F.max_by(FLEET, CYCLE).alias(FLEET), F.max_by(SPLIT, CYCLE).alias(SPLIT), F.max(CYCLE).alias("last_cycle"))


def healthy_rows(readings: DataFrame, lifetimes: DataFrame | None = None) -> DataFrame:
    """The early life of engines run to failure, whose stored ``lifetimes`` save a shuffle of the readings."""
    staged = with_life_stage(readings.where(F.col(SPLIT) == TRAIN), lifetimes)
    return staged.where(F.col("life_stage") == EARLY).select(*readings.columns)


def healthy_fences(healthy: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """Interquartile-range fences of every sensor over ``healthy_rows``, which are read twice."""
    return iqr_fences(sensor_quartiles(healthy, features))


def wear_alarms(
    readings: DataFrame, fences: DataFrame, features: Sequence[str] = SENSORS, width: int = 10, margin: float = 0.001, whole: int = WHOLE
) -> DataFrame:
    """``fleet, split, unit_id, feature, alarm_cycle, direction, rul`` for each engine and sensor with an alarm.

    The alarm is the first cycle where the median of the last ``width`` non-null readings lies more than
    ``margin`` above ('up') or below ('down') the fences of the engine's last fleet. ``rul`` is what was
    left of a failed engine's life, null for a running one. Engines of more than ``whole`` rows are spread
    over many tasks. ``readings`` are read several times, so they should be stored.
    """
    # One row per fleet and sensor.
    limits = fences.select(FLEET, "feature", "lower", "upper").collect()
    bounds = {(fleet, feature): (lower - margin, upper + margin) for fleet, feature, lower, upper in limits if lower is not None and upper is not None}
    short, long = by_length(readings.select(FLEET, SPLIT, UNIT, CYCLE, *features), whole)
    return _whole_alarms(short, bounds, features, width).unionByName(_sliced_alarms(long, bounds, features, width, whole))


ALARMS = f"{FLEET} string, {SPLIT} string, {UNIT} bigint, feature string, alarm_cycle bigint, direction string, rul bigint"


def _first_outside(values: np.ndarray, low: float, high: float, width: int, judged: np.ndarray | bool = True) -> tuple[int, str] | None:
    """The place of the first value at which the median of the last ``width`` lies outside, and on which side.

    ``judged`` may tell for each run of ``width`` values whether it counts.
    """
    # A median lies outside only if readings do.
    if len(values) < width or not ((values < low) | (values > high)).any():
        return None
    latest = np.sort(np.lib.stride_tricks.sliding_window_view(values, width), axis=1)
    median = (latest[:, (width - 1) // 2] + latest[:, width // 2]) / 2
    outside = np.flatnonzero(((median < low) | (median > high)) & judged)
    return (int(outside[0]) + width - 1, "up" if median[outside[0]] > high else "down") if len(outside) else None


def _whole_alarms(readings: DataFrame, bounds: dict[tuple, tuple], features: Sequence[str], width: int) -> DataFrame:
    def found(engine: pa.Table) -> list[tuple]:
        cycles, alarms = engine[CYCLE].to_numpy(), []
        fleet, split, unit = (engine[c][-1].as_py() for c in (FLEET, SPLIT, UNIT))
        for name, places, values in series(engine, features):
            alarm = _first_outside(values, *bounds.get((fleet, name), (-np.inf, np.inf)), width)
            if alarm:
                at = int(cycles[places[alarm[0]]])
                alarms.append((fleet, split, unit, name, at, alarm[1], int(cycles[-1]) - at if split == TRAIN else None))
        return alarms

    return each_engine(readings, found, ALARMS)


def _sliced_alarms(readings: DataFrame, bounds: dict[tuple, tuple], features: Sequence[str], width: int, whole: int) -> DataFrame:
    """Engines are cut into slices of ``whole`` cycles, each judged by itself.

    Runs of readings that cross a cut lie within the first and last ``width - 1`` readings of their slices,
    so only these are brought together again.
    """
    # At most one row for every ``whole`` readings.
    last = F.broadcast(last_rows(readings))
    sliced = readings.select(UNIT, CYCLE, F.floor(F.col(CYCLE) / whole).alias("slice"), *features).join(last, UNIT)
    kept = [FLEET, SPLIT, UNIT, "last_cycle", "slice"]

    def within(part: pa.Table) -> list[tuple]:
        cycles, rows = part[CYCLE].to_numpy(), []
        engine = tuple(part[c][0].as_py() for c in kept)
        for name, places, values in series(part, features):
            alarm = _first_outside(values, *bounds.get((engine[0], name), (-np.inf, np.inf)), width)
            if alarm:
                rows.append((*engine, name, int(cycles[places[alarm[0]]]), None, alarm[1]))
            n = len(values)
            ends = [*range(min(width - 1, n)), *range(max(width - 1, n - width + 1), n)]
            rows += [(*engine, name, int(cycles[places[i]]), float(values[i]), None) for i in ends]
        return rows

    def across(ends: pa.Table) -> list[tuple]:
        fleet, split, unit, last_cycle, name = (ends[c][0].as_py() for c in (*kept[:4], "feature"))
        inside = ends.filter(pc.is_valid(ends["direction"]))
        alarms = list(zip(inside[CYCLE].to_pylist(), inside["direction"].to_pylist()))
        ends = ends.filter(pc.is_valid(ends["value"]))
        at, cycles = ends["slice"].to_numpy(), ends[CYCLE].to_numpy()
        if len(at) >= width:
            crossing = at[width - 1 :] != at[: len(at) - width + 1]
            alarm = _first_outside(ends["value"].to_numpy(), *bounds.get((fleet, name), (-np.inf, np.inf)), width, crossing)
            alarms += [(int(cycles[alarm[0]]), alarm[1])] if alarm else []
        return [(fleet, split, unit, name, *min(alarms), last_cycle - min(alarms)[0] if split == TRAIN else None)] if alarms else []

    parts = f"{FLEET} string, {SPLIT} string, {UNIT} bigint, last_cycle bigint, slice bigint, feature string, {CYCLE} bigint, value double, direction string"
    return each_engine(each_engine(sliced, within, parts, [UNIT, "slice"]), across, ALARMS, [UNIT, "feature"])


def early_warnings(alarms: DataFrame, engines: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """How many failed engines each sensor would have warned of in late life, and how many cycles ahead.

    ``engines`` are the ``last_rows`` of all engines. Returns ``fleet, feature, n_failed, n_warned, n_late,
    median_rul, n_running, rank``, zeros kept; earlier alarms than late life count as premature.
    """
    late = safe_ratio(F.col("alarm_cycle"), F.col("alarm_cycle") + F.col("rul")) > STAGES[1][2]
    found = alarms.groupBy(FLEET, "feature").agg(
        F.count_if(F.col(SPLIT) == TRAIN).alias("n_warned"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
        # One alarm for each engine; the median keeps a count for each different number of cycles.
        F.median(F.when(late, F.col("rul"))).alias("median_rul"),
        F.count_if(F.col(SPLIT) == TEST).alias("n_running"),
    )
    fleets = engines.groupBy(FLEET).agg(F.count_if(F.col(SPLIT) == TRAIN).alias("n_failed"))
    every = fleets.withColumn("feature", F.explode(F.array(*map(F.lit, features)))).join(found, [FLEET, "feature"], "left")
    counts = every.na.fill(0, ["n_warned", "n_late", "n_running"]).select(
        FLEET, "feature", "n_failed", "n_warned", "n_late", "median_rul", "n_running"
    )
    return ranked(counts, [FLEET], [F.col("n_late").desc(), feature_position(F.col("feature"))])
