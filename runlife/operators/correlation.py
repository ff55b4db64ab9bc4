"""Pairwise Pearson correlation per group, with pairwise-complete rows.

Each task sums the co-moments of all column pairs of its rows as small matrices, around its own
means, so only a few numbers per group and pair cross the shuffle. There they are moved to the
group's means and added up, which keeps them accurate for columns far from zero. An exact
min < max test finds constant sides.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlife.functions.batches import by_key
from runlife.functions.columns import feature_position, pearson, rank_key, ranked
from runlife.layout import FLEET, SENSORS, SETTINGS
from runlife.session import ship

Pair = tuple[str, str]


def _moments(x: np.ndarray, present: np.ndarray) -> np.ndarray:
    """``n, mean, spread, shared, low, high`` of column i over the rows that also hold column j, as matrices [i, j]."""
    weight = present.astype(float)
    centre = np.where(present, x, 0).sum(axis=0) / np.maximum(weight.sum(axis=0), 1)
    z = np.where(present, x - centre, 0)
    n, total = weight.T @ weight, z.T @ weight
    offset = total / np.maximum(n, 1)
    full = present.all(axis=1)
    low = np.tile(x[full].min(axis=0, initial=np.inf)[:, None], len(n))
    high = np.tile(x[full].max(axis=0, initial=-np.inf)[:, None], len(n))
    some, held = x[~full], present[~full]
    for j in range(len(n) if len(some) else 0):
        both = held & held[:, j : j + 1]
        low[:, j] = np.minimum(low[:, j], np.where(both, some, np.inf).min(axis=0))
        high[:, j] = np.maximum(high[:, j], np.where(both, some, -np.inf).max(axis=0))
    return np.stack([n, centre[:, None] + offset, (z**2).T @ weight - total * offset, z.T @ z - total * offset.T, low, high])


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows together."""
    n = a[0] + b[0]
    step, share = b[1] - a[1], b[0] / np.maximum(n, 1)
    between = a[0] * share
    return np.stack([
        n, np.where(a[0] > 0, a[1] + step * share, b[1]), a[2] + b[2] + step**2 * between, a[3] + b[3] + step * step.T * between,
        np.minimum(a[4], b[4]), np.maximum(a[5], b[5]),
    ])


def pair_correlations(
    df: DataFrame, pairs: Sequence[Pair], group: Sequence[str] = (FLEET,)
) -> DataFrame:
    """``*group, feature_a, feature_b, r`` for each listed pair.

    r uses the rows where both values are non-null; it is NULL with fewer than
    two such rows or when a side has a single distinct value. A pair of a
    column with itself is 1 when the column varies.
    """
    ship(df.sparkSession)
    columns, group = sorted({c for pair in pairs for c in pair}), list(group)
    first, second = (np.array([columns.index(pair[side]) for pair in pairs]) for side in (0, 1))
    names = ["n", "x", "y", "sxx", "syy", "sxy", "x_low", "x_high", "y_low", "y_high"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, np.ndarray] = {}
        kinds: list[pa.DataType] = []
        for batch in batches:
            kinds = [batch.schema.field(i).type for i in range(len(group))]
            values = [batch.column(len(group) + i) for i in range(len(columns))]
            x = np.column_stack([v.to_numpy(zero_copy_only=False) for v in values])
            present = np.column_stack([v.is_valid().to_numpy(zero_copy_only=False) for v in values])
            for key, own in by_key(batch, len(group)):
                new = _moments(x[own], present[own])
                found[key] = _merged(found[key], new) if key in found else new
        for key, (n, mean, spread, shared, low, high) in found.items():
            ab, ba = (first, second), (second, first)
            sums = [n[ab], mean[ab], mean[ba], spread[ab], spread[ba], shared[ab], low[ab], high[ab], low[ba], high[ba]]
            fixed = [pa.array([k] * len(pairs), kind) for k, kind in zip(key, kinds)]
            yield pa.RecordBatch.from_arrays([*fixed, pa.array(range(len(pairs)), pa.int32()), *map(pa.array, sums)], names=[*group, "_pair", *names])

    rows = df.select(*group, *[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)])
    fields = [f"{c} {rows.schema[c].dataType.simpleString()}" for c in group]
    parts = rows.mapInArrow(summed, ", ".join([*fields, "_pair int", *[f"{c} double" for c in names]]))
    # A row for each task, group and pair.
    whole = Window.partitionBy(*group, "_pair")
    mean = lambda c: F.coalesce(F.try_divide(F.sum(F.col("n") * F.col(c)).over(whole), F.sum("n").over(whole)), F.lit(0.0))
    moved = parts.withColumns({"dx": F.col("x") - mean("x"), "dy": F.col("y") - mean("y")})
    total = lambda c, a, b: F.sum(F.col(c) + F.col("n") * F.col(a) * F.col(b))
    moments = moved.groupBy(*group, "_pair").agg(
        total("sxy", "dx", "dy").alias("sxy"), total("sxx", "dx", "dx").alias("sxx"), total("syy", "dy", "dy").alias("syy"),
        ((F.min("x_low") < F.max("x_high")) & (F.min("y_low") < F.max("y_high"))).alias("varies"),
    )
    # Sums of a constant column can leave float noise instead of an exact zero, so min < max decides.
    names_a, names_b = (F.array(*[F.lit(pair[side]) for pair in pairs])[F.col("_pair")] for side in (0, 1))
    r = F.when(F.col("varies"), F.when(names_a == names_b, F.lit(1.0)).otherwise(pearson(F.col("sxy"), F.col("sxx"), F.col("syy"))))
    return moments.select(*group, names_a.alias("feature_a"), names_b.alias("feature_b"), r.alias("r"))


def upper_pairs(features: Sequence[str]) -> list[Pair]:
    """Pairs (a, b) with a listed before b, the diagonal excluded."""
    return [(a, b) for i, a in enumerate(features) for b in features[i + 1 :]]


def corr_matrix(
    df: DataFrame, features: Sequence[str], group: Sequence[str] = (FLEET,)
) -> DataFrame:
    """Full matrix in long form: every ordered pair and the diagonal.

    Only the upper triangle and the diagonal are computed; the lower triangle
    is their mirror, so the matrix is exactly symmetric.
    """
    pairs = upper_pairs(features) + [(f, f) for f in features]
    half = pair_correlations(df, pairs, group)
    a, b, r = F.col("feature_a"), F.col("feature_b"), F.col("r")
    both_orders = F.when(
        a == b, F.array(F.struct(a.alias("feature_a"), b.alias("feature_b"), r.alias("r")))
    ).otherwise(
        F.array(
            F.struct(a.alias("feature_a"), b.alias("feature_b"), r.alias("r")),
            F.struct(b.alias("feature_a"), a.alias("feature_b"), r.alias("r")),
        )
    )
    return half.select(*group, F.inline(both_orders))


def corr_with(
    df: DataFrame,
    target: str,
    features: Sequence[str],
    group: Sequence[str] = (FLEET,),
) -> DataFrame:
    """``*group, feature, r, rank``: each feature against ``target``, ranked ascending.

    r is rounded to 6 decimals for ranking, NULLs rank last and ties follow the
    feature's layout position.
    """
    corr = pair_correlations(df, [(target, f) for f in features], group).select(
        *group, F.col("feature_b").alias("feature"), "r"
    )
    return _ranked_features(corr, features, group)


def _ranked_features(corr: DataFrame, features: Sequence[str], group: Sequence[str] = (FLEET,)) -> DataFrame:
    order_of = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    return ranked(
        corr,
        list(group),
        [rank_key("r").asc_nulls_last(), order_of[F.col("feature")].asc()],
    )


def matrix_row(matrix: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """The result of ``corr_with``, taken from a matrix that holds the target and the features."""
    row = matrix.where((F.col("feature_a") == target) & F.col("feature_b").isin(list(features)))
    return _ranked_features(row.select(FLEET, F.col("feature_b").alias("feature"), "r"), features)


def matrix_block(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """The matrix of some of a matrix's features."""
    return matrix.where(F.col("feature_a").isin(list(features)) & F.col("feature_b").isin(list(features)))


def corr_with_cycle(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return corr_with(df, "cycle", features)


def corr_with_rul(rul_rows: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    return corr_with(rul_rows, "rul", features)


def sensor_corr_matrix(df: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    return corr_matrix(df, sensors)


def corr_pairs(df: DataFrame, features: Sequence[str] = SENSORS) -> DataFrame:
    """Distinct pairs (a before b in layout order) with non-null r, strongest first.

    Rank by r rounded to 6 decimals, descending; ties by a's then b's position.
    """
    return ranked_pairs(pair_correlations(df, upper_pairs(features)))


def ranked_pairs(correlations: DataFrame) -> DataFrame:
    """The result of ``corr_pairs`` from the correlations of a matrix or of single pairs."""
    upper = feature_position(F.col("feature_a")) < feature_position(F.col("feature_b"))
    return ranked(
        correlations.where(F.col("r").isNotNull() & upper),
        [FLEET],
        [
            rank_key("r").desc(),
            feature_position(F.col("feature_a")).asc(),
            feature_position(F.col("feature_b")).asc(),
        ],
    )


def strong_pairs(pairs: DataFrame, threshold: float = 0.9, absolute: bool = False) -> DataFrame:
    """Pairs with r (or |r|) above ``threshold``, strictly, re-ranked in the same order."""
    r = F.abs(F.col("r")) if absolute else F.col("r")
    kept = pairs.where(r > F.lit(threshold))
    return ranked(kept.withColumnRenamed("rank", "_old"), [FLEET], [F.col("_old").asc()]).drop("_old")


def high_positive_pairs(pairs: DataFrame, threshold: float = 0.9) -> DataFrame:
    return strong_pairs(pairs, threshold, absolute=False)


def high_abs_pairs(pairs: DataFrame, threshold: float = 0.9) -> DataFrame:
    return strong_pairs(pairs, threshold, absolute=True)


def setting_sensor_corr(
    df: DataFrame, settings: Sequence[str] = SETTINGS, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """The settings-by-sensors block only: ``fleet, setting, sensor, r``."""
    pairs = [(s, x) for s in settings for x in sensors]
    return pair_correlations(df, pairs).select(
        FLEET, F.col("feature_a").alias("setting"), F.col("feature_b").alias("sensor"), "r"
    )
