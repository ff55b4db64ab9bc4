"""Arrow columns of vectors as matrices, and sorted rows as bounded groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, is not all zero and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def lengths(rows: DataFrame, vector: str) -> list[int]:
    """The lengths of a column's vectors, in order; only vectors of equal length can be compared."""
    return sorted(row.n for row in rows.select(F.size(vector).alias("n")).distinct().collect())


def by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, those with equal lengths of the column ``vector`` together."""
    length = pc.list_value_length(batch["vector"])
    for own in length.unique():
        yield batch.filter(pc.equal(length, own))


def groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups of consecutive rows with equal keys, many at a time: a table and the groups' bounds.

    The rows must come sorted by the key. At most one batch and one group are held.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        starts = _starts(table, key)
        if len(starts) > 1:
            cut = int(starts[-1])
            yield table.slice(0, cut).combine_chunks(), starts
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.append(_starts(table, key), len(table))


def vector_groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Groups as from ``groups``, where all that come together have one length of the column ``vector``, as each group must."""
    for table, bounds in groups(batches, key):
        length = pc.list_value_length(table["vector"]).to_numpy()[bounds[:-1]]
        cuts = np.flatnonzero(np.diff(length, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            yield table.slice(bounds[a], bounds[b] - bounds[a]), bounds[a : b + 1] - bounds[a]


def _starts(table: pa.Table, key: list[str]) -> np.ndarray:
    new = np.zeros(len(table), dtype=bool)
    new[0] = True
    for name in key:
        values = table[name].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
