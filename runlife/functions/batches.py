"""Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def by_key(batch: pa.RecordBatch, width: int) -> Iterator[tuple[tuple, np.ndarray]]:
    """Each different value of the first ``width`` columns, and which rows hold it."""
    keys = list(zip(*[batch.column(i).to_pylist() for i in range(width)]))
    numbers = {key: i for i, key in enumerate(dict.fromkeys(keys))}
    of_row = np.array([numbers[key] for key in keys])
    for key, i in numbers.items():
        yield key, of_row == i
