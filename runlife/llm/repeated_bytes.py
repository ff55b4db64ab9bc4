"""Removing repeated byte strings with suffix sorting by bucket-pointer refinement.

Every 100-byte string that stood earlier in the corpus is removed. The pieces of text
that may share such strings meet by anchor (see ``repeats``). Their suffixes are
sorted to a depth of 100 bytes: suffixes are first put into buckets by their first
eight bytes; each bucket is then refined by the buckets of the suffixes that start
further on, and refined buckets serve the next, twice as deep refinement. Suffixes
alone in their bucket are done.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.llm.repeats import Units, removed, repeated_spans
from runlife.llm.texts import flat, ranges, slices
from runlife.llm.workers import ship

LENGTH = 100
GRAM = 24  # shorter anchors meet by chance in unlike texts, longer ones make more pieces
FIRST = 8


def buckets(symbols: np.ndarray, depth: int, reached: int = 1) -> np.ndarray:
    """Bucket number of each suffix, in sorted order, by its first ``depth`` symbols.

    ``symbols`` are bucket numbers for the first ``reached`` symbols. Suffixes near the
    end are as if followed by symbols smaller than all others.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    edge = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if n else np.zeros(0, bool)
    bucket = np.empty(n, dtype=np.int64)
    bucket[order] = np.maximum.accumulate(np.where(edge, np.arange(n), 0))  # a bucket's number is its first place
    while reached < depth:
        step = min(reached, depth - reached)
        alone = edge & np.append(edge[1:], True)
        open_places = np.flatnonzero(~alone)
        if not len(open_places):
            break
        suffix = order[open_places]
        further = np.where(suffix + step < n, bucket[np.minimum(suffix + step, n - 1)], -1)
        again = np.lexsort((further, bucket[suffix]))
        suffix, further = suffix[again], further[again]
        own = bucket[suffix]
        split = np.concatenate([[True], (own[1:] != own[:-1]) | (further[1:] != further[:-1])])
        order[open_places] = suffix
        edge[open_places] = split
        bucket[suffix] = np.maximum.accumulate(np.where(split, open_places, 0))
        reached += step
    return bucket


def _earlier(texts: pa.Array, ids: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that stand earlier in another piece: piece, first and end window."""
    data, offsets = flat(texts)
    packed = np.zeros(len(data), dtype=np.uint64)
    padded = np.concatenate([data, np.zeros(FIRST, np.uint8)]).astype(np.uint64)
    for i in range(FIRST):
        packed = packed << np.uint64(8) | padded[i : i + len(data)]
    windows = np.diff(offsets) - LENGTH + 1
    at = ranges(offsets[:-1], windows)
    piece = np.repeat(np.arange(len(windows)), windows)
    bucket = buckets(packed, LENGTH, FIRST)[at]
    order = np.lexsort((starts[piece] + at - offsets[piece], ids[piece], bucket))
    later = np.zeros(len(at), dtype=bool)
    later[order[1:]] = bucket[order[1:]] == bucket[order[:-1]]
    edge = np.diff(np.concatenate([[0], later.astype(np.int8), [0]]))
    new_piece = np.concatenate([[False], piece[1:] != piece[:-1]])
    begins = np.flatnonzero((edge[:-1] == 1) | (later & new_piece))
    ends = np.flatnonzero((edge[1:] == -1) | (later & np.append(new_piece[1:], True))) + 1
    which = piece[begins]
    return which, at[begins] - offsets[which], at[ends - 1] + 1 - offsets[which]


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            units = Units(batch["text"], words=False)
            gone = removed(units, batch["spans"])
            texts, counts = [], []
            for a, b in zip(units.first[:-1].tolist(), units.first[1:].tolist(), strict=True):
                part = gone[a:b]
                texts.append(units.data[a:b][~part].tobytes())
                counts.append((b - a, int(part.sum()), int((part[1:] & ~part[:-1]).sum() + part[:1].sum())))
            columns = [pa.array([row[i] for row in counts], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns, pa.array(texts, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each text without the bytes of strings that stood earlier in the corpus.

    A byte goes when a 100-byte string that covers it also starts earlier: in a
    document with a smaller doc_id, or further ahead in the same one. Strings are
    judged on the input. Returns doc_id, n_bytes, n_removed, n_spans (removed runs)
    and kept (the remaining bytes; a cut may fall inside a character). A null text
    counts as empty; shorter texts stay whole; other columns are ignored.
    """
    ship(docs.sparkSession)
    spans = repeated_spans(docs, False, LENGTH, GRAM, True, _earlier)
    return docs.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(_kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def summary(cleaned: DataFrame) -> DataFrame:
    """The result of ``without_repeated_bytes`` with a SHA-256 in place of the kept bytes."""
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
