"""Work on one engine at a time, for results that need an engine's readings in order or ranked.

Nearly all engines are short enough for one task to hold one of them whole: its readings are then
shuffled once, as they are. Engines beyond ``WHOLE`` rows are handed to the caller apart, who spreads
each of them over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.layout import CYCLE, UNIT
from runlife.session import ship

# Rows of an engine that one task holds: some 25 MB with all sensors.
WHOLE = 1 << 17


def by_length(rows: DataFrame, whole: int = WHOLE) -> tuple[DataFrame, DataFrame]:
    """The rows of engines with at most ``whole`` rows, and those of longer engines."""
    counts = rows.where(F.col(UNIT).isNotNull()).groupBy(UNIT).agg(F.count(F.lit(1)).alias("n"))
    # At most one row for every ``whole`` readings.
    long = F.broadcast(counts.where(F.col("n") > whole).select(UNIT))
    return rows.where(F.col(UNIT).isNotNull()).join(long, UNIT, "left_anti"), rows.join(long, UNIT, "left_semi")


def series(engine: pa.Table, features: Sequence[str]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Each sensor's name, and the places and values of its non-null readings."""
    for name in features:
        column = engine[name].combine_chunks()
        places = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
        yield name, places, column.drop_null().to_numpy(zero_copy_only=False)


def each_engine(rows: DataFrame, found: Callable[[pa.Table], list[tuple]], schema: str, by: Sequence[str] = (UNIT,)) -> DataFrame:
    """The rows that ``found`` returns for each engine, or part of one, whose readings it gets in order of cycle."""
    ship(rows.sparkSession)
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]

    def run(engine: pa.Table) -> pa.Table:
        columns = list(zip(*found(engine.sort_by(CYCLE)))) or [()] * len(names)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return rows.groupBy(*by).applyInArrow(run, schema)
