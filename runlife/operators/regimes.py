"""Operating regimes: k-means clusters of the three settings, per fleet.

All fleets are clustered together, as Spark jobs over the distinct setting
triples and their counts (settings are quantised, so these are far fewer
than the readings):

1. Seeds by farthest-point traversal: the smallest triple, then repeatedly
   the triple farthest from the seeds so far, until the fleet has k seeds.
2. Lloyd iterations: assign each triple to its nearest centre, move each
   centre to the count-weighted mean of its triples, until no centre moves.

Centres have one row per fleet and cluster (k is at most the fleet's
``n_conditions``), a size bounded by the fleet dimension, so they are
broadcast to the points and checkpointed between iterations to keep the plan
short. k is the fleet's ``n_conditions``, or the number of distinct triples
when that is smaller.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlife.functions.batches import by_key
from runlife.layout import CYCLE, FLEET, SENSORS, SETTINGS, SPLIT, TRAIN, UNIT
from runlife.session import ship

S1, S2, S3 = SETTINGS


def _dist2(prefix: str = "c_") -> Column:
    return sum((F.col(s) - F.col(prefix + s)) ** 2 for s in SETTINGS)


def setting_points(rows: DataFrame) -> DataFrame:
    """``fleet, setting_1..3, n``: distinct complete setting triples and their counts."""
    complete = rows.where(F.col(S1).isNotNull() & F.col(S2).isNotNull() & F.col(S3).isNotNull())
    return complete.groupBy(FLEET, *SETTINGS).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def cluster_counts(points: DataFrame, fleets: DataFrame) -> DataFrame:
    """``fleet, k``: regimes to find per fleet."""
    distinct = points.groupBy(FLEET).agg(F.count(F.lit(1)).alias("_d"))
    return distinct.join(fleets.select(FLEET, "n_conditions"), FLEET, "inner").select(
        FLEET, F.least(F.col("n_conditions").cast("bigint"), F.col("_d")).alias("k")
    )


def _seeds(points: DataFrame, k: DataFrame) -> DataFrame:
    first = points.groupBy(FLEET).agg(F.min(F.struct(*SETTINGS)).alias("_p")).select(
        FLEET, *[F.col(f"_p.{s}").alias(s) for s in SETTINGS]
    )
    seeds = first.withColumn("seed", F.lit(1)).checkpoint()
    max_k = k.agg(F.max("k")).first()[0] or 0
    for i in range(2, int(max_k) + 1):
        wanted = k.where(F.col("k") >= i).select(FLEET)
        centres = F.broadcast(seeds.select(FLEET, *[F.col(s).alias("c_" + s) for s in SETTINGS]))
        near = points.join(wanted, FLEET, "left_semi").join(centres, FLEET).groupBy(FLEET, *SETTINGS).agg(
            F.min(_dist2()).alias("_d")
        )
        far = near.groupBy(FLEET).agg(F.max(F.struct("_d", *SETTINGS)).alias("_p")).select(
            FLEET, *[F.col(f"_p.{s}").alias(s) for s in SETTINGS]
        )
        seeds = seeds.unionByName(far.withColumn("seed", F.lit(i))).checkpoint()
    return seeds


def assign(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``seed``, the nearest centre (ties: lowest seed), to each point or row.

    Each fleet's centres travel as one small array (broadcast), and the nearest
    is found by folding over it inside the row's own task: no shuffle.
    """
    centre = F.struct("seed", *[F.col(s).alias("c_" + s) for s in SETTINGS])
    per_fleet = centres.groupBy(FLEET).agg(F.array_sort(F.collect_list(centre)).alias("_cs"))
    joined = points.join(F.broadcast(per_fleet), FLEET)

    def closer(best: Column, c: Column) -> Column:
        d = sum((F.col(s) - c["c_" + s]) ** 2 for s in SETTINGS)
        return F.when(d < best["d"], F.struct(d.alias("d"), c["seed"].alias("seed"))).otherwise(best)

    start = F.struct(F.lit(float("inf")).alias("d"), F.lit(0).alias("seed"))
    return joined.withColumn("seed", F.aggregate("_cs", start, closer)["seed"]).drop("_cs")


def kmeans_centres(points: DataFrame, k: DataFrame, max_iter: int = 200) -> DataFrame:
    """``fleet, seed, setting_1..3``: a fixed point of Lloyd's iterations.

    They end when no point changes its centre. Means are not compared, since their last
    digits depend on the order of summing. Raises if ``max_iter`` iterations do not suffice.
    """
    centres = _seeds(points, k)
    for _ in range(max_iter):
        assigned = assign(points, centres)
        moved = assigned.groupBy(FLEET, "seed").agg(
            *[(F.sum(F.col(s) * F.col("n")) / F.sum("n")).alias(s) for s in SETTINGS]
        )
        # A centre keeps its place when no point chose it.
        new = centres.alias("o").join(moved.alias("m"), [FLEET, "seed"], "left").select(
            FLEET, "seed", *[F.coalesce(F.col(f"m.{s}"), F.col(f"o.{s}")).alias(s) for s in SETTINGS]
        ).checkpoint()
        changed = assign(assigned.withColumnRenamed("seed", "before"), new).where("seed <> before")
        centres = new
        if changed.isEmpty():
            return centres
    raise RuntimeError(f"operating regimes still change after {max_iter} iterations")


def operating_regimes(rows: DataFrame, fleets: DataFrame, max_iter: int = 200) -> tuple[DataFrame, DataFrame]:
    """(clusters, assignment) for the readings of every fleet.

    clusters: ``fleet, cluster, setting_1..3, n_rows``, clusters numbered 1..k
    by the centre's setting_1 then setting_2. assignment: the input rows with
    complete settings plus ``cluster``.
    """
    points = setting_points(rows).checkpoint()
    centres = kmeans_centres(points, cluster_counts(points, fleets), max_iter)
    order = F.row_number().over(Window.partitionBy(FLEET).orderBy(S1, S2, S3, "seed"))
    numbered = centres.withColumn("cluster", order.cast("int"))
    sizes = assign(points, centres).groupBy(FLEET, "seed").agg(F.sum("n").cast("bigint").alias("n_rows"))
    clusters = numbered.join(sizes, [FLEET, "seed"], "left").select(
        FLEET, "cluster", *SETTINGS, F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
    complete = rows.where(F.col(S1).isNotNull() & F.col(S2).isNotNull() & F.col(S3).isNotNull())
    assignment = assign(complete, centres).join(
        F.broadcast(numbered.select(FLEET, "seed", "cluster")), [FLEET, "seed"]
    ).drop("seed")
    return clusters, assignment


def _matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """The columns side by side, NaN where a value is missing."""
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns])


def _by_regime(batch: pa.RecordBatch, centres: dict[str, np.ndarray]) -> Iterator[tuple[str, int, np.ndarray]]:
    """Each fleet and regime (ties: the first) among rows that begin with their fleet, and the places of its rows.

    Rows without a complete setting, or of a fleet without regimes, are in none.
    """
    points = _matrix(batch, SETTINGS)
    complete = ~np.isnan(points).any(axis=1)
    for (fleet,), own in by_key(batch, 1):
        places = np.flatnonzero(own & complete)
        if fleet in centres and len(places):
            nearest = ((points[places, None] - centres[fleet][:, 1:]) ** 2).sum(axis=2).argmin(axis=1)
            for i in np.unique(nearest):
                yield fleet, int(centres[fleet][i, 0]), places[nearest == i]


def _scales(rows: DataFrame, centres: dict[str, np.ndarray], sensors: Sequence[str]) -> DataFrame:
    """``fleet, regime, at, mean, deviation, varies`` for the sensor at each place of the list, if it has readings there.

    Each task sums up its own readings around their mean, so a few numbers for each regime and sensor are shuffled.
    """
    names = [FLEET, "regime", "at", "n", "centre", "spread", "low", "high"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, sensors)
            for fleet, regime, places in _by_regime(batch, centres):
                values = x[places]
                held = ~np.isnan(values)
                n = held.sum(axis=0)
                centre = np.where(held, values, 0).sum(axis=0) / np.maximum(n, 1)
                spread = (np.where(held, values - centre, 0) ** 2).sum(axis=0)
                low, high = np.where(held, values, np.inf).min(axis=0), np.where(held, values, -np.inf).max(axis=0)
                group = [pa.array([fleet] * len(n)), pa.array([regime] * len(n), pa.int32()), pa.array(range(len(n)), pa.int32())]
                yield pa.RecordBatch.from_arrays([*group, *[pa.array(c, pa.float64()) for c in (n, centre, spread, low, high)]], names=names)

    schema = f"{FLEET} string, regime int, at int, " + ", ".join(f"{c} double" for c in names[3:])
    parts = rows.select(FLEET, *SETTINGS, *sensors).mapInArrow(summed, schema).where("n > 0")
    group = [FLEET, "regime", "at"]
    whole = Window.partitionBy(*group)
    mean = F.sum(F.col("n") * F.col("centre")).over(whole) / F.sum("n").over(whole)
    spread = F.sum(F.col("spread") + F.col("n") * (F.col("centre") - F.col("mean")) ** 2)
    return parts.withColumn("mean", mean).groupBy(*group).agg(
        F.max("mean").alias("mean"), F.sqrt(spread / F.sum("n")).alias("deviation"), (F.min("low") < F.max("high")).alias("varies")
    )


def normalised_sensors(rows: DataFrame, clusters: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """``fleet, split, unit_id, cycle, regime`` and every sensor standardised within its regime, a row for each row.

    ``regime`` is the nearest of the fleet's ``clusters``, null where a setting is null. Mean and population
    deviation come from the train rows of the fleet and regime, so rows to be predicted never shape the
    scale. A sensor that is constant there gives 0. A reading is null where it was null, has no regime, or
    its regime has no train reading. ``rows`` are read twice, so they should be stored.
    """
    ship(rows.sparkSession)
    # One row per fleet and regime, and as many scales for each as there are sensors.
    found: dict[str, list] = {}
    for fleet, *centre in clusters.select(FLEET, "cluster", *SETTINGS).orderBy("cluster").collect():
        found.setdefault(fleet, []).append(centre)
    centres = {fleet: np.array(rows, dtype=float) for fleet, rows in found.items()}
    scales: dict[tuple[str, int], np.ndarray] = {}
    for fleet, regime, at, *scale in _scales(rows.where(F.col(SPLIT) == TRAIN), centres, sensors).collect():
        scales.setdefault((fleet, regime), np.full((len(sensors), 3), np.nan))[at] = scale

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, regimes = _matrix(batch, sensors), np.zeros(batch.num_rows, dtype=np.int32)
            z = np.full(x.shape, np.nan)
            for fleet, regime, places in _by_regime(batch, centres):
                regimes[places] = regime
                if (fleet, regime) in scales:
                    mean, deviation, varies = scales[fleet, regime].T
                    # Without a deviation, or without a scale, there is no value.
                    z[places] = np.where(varies == 0, x[places] * 0, (x[places] - mean) / np.where(deviation > 0, deviation, np.nan))
            columns = [pa.array(regimes, mask=regimes == 0), *[pa.array(c, mask=np.isnan(c)) for c in z.T]]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *columns], names=[*kept, "regime", *sensors])

    kept = [FLEET, SPLIT, UNIT, CYCLE]
    schema = f"{FLEET} string, {SPLIT} string, {UNIT} bigint, {CYCLE} bigint, regime int, " + ", ".join(f"{c} double" for c in sensors)
    return rows.select(*kept, *SETTINGS, *sensors).mapInArrow(scaled, schema)
