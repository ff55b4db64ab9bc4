"""Near-duplicate vectors by cross-polytope hashing.

A random rotation, three rounds of sign flips and a fast Hadamard transform, turns a
vector so that its largest coordinate is a hash of its direction: one of the 2d
corners of a cross-polytope. Two such hashes make a bucket. In every table a vector
is put into the bucket of its likeliest corners and into those of the next likely
ones (probes). Vectors that meet in a bucket are compared exactly.

Equal vectors are collapsed first and counted with their number. A bucket with many
members is cut into tiles, and each pair of tiles is a piece of work of its own. A
pair that meets in several buckets counts in the first of them only, so links can be
counted where they are found, without listing the pairs: for each member of a tile,
only its count and the smallest member that it is joined with are passed on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlife.llm.components import components
from runlife.llm.texts import mix
from runlife.llm.vectors import by_length, matrix, usable, vector_groups
from runlife.llm.workers import ship

# Vectors with a cosine of 0.93 share a bucket with probability 1 - 1e-5.
TABLES = 8
PROBES = 2
TILE = 256


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width must be a power of two."""
    n, width, half = *x.shape, 1
    while half < width:
        x = x.reshape(n, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(n, width) / np.sqrt(width)


def corners(x: np.ndarray, seed: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` likeliest corners of each row after a rotation, and how far each falls behind the first."""
    width = 1 << (x.shape[1] - 1).bit_length()
    turned = np.zeros((len(x), width))
    turned[:, : x.shape[1]] = x
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, width))
    for flip in signs:
        turned = hadamard(turned * flip)
    size = np.abs(turned)
    best = np.argsort(-size, axis=1, kind="stable")[:, :most]
    ahead = np.take_along_axis(size, best, axis=1)
    return 2 * best + (np.take_along_axis(turned, best, axis=1) < 0), ahead[:, :1] - ahead


def buckets(x: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """Bucket numbers, one row per vector: for each table the likeliest buckets; -1 where a vector has fewer."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    most = min(probes + 1, x.shape[1])
    out = np.empty((len(x), tables, probes + 1), dtype=np.int64)
    for table in range(tables):
        a, behind_a = corners(x, 2 * table, most)
        b, behind_b = corners(x, 2 * table + 1, most)
        both = (a[:, :, None] << 24 | b[:, None, :]).reshape(len(x), -1)
        behind = (behind_a[:, :, None] ** 2 + behind_b[:, None, :] ** 2).reshape(len(x), -1)
        order = np.argsort(behind, axis=1, kind="stable")[:, : probes + 1]
        found = np.take_along_axis(both, order, axis=1)
        out[:, table] = -1
        out[:, table, : found.shape[1]] = found | table << 48
    return out.reshape(len(x), -1)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in by_length(whole)):
        for start in range(0, len(batch), 2048):
            part = batch.slice(start, 2048)
            found = buckets(matrix(part["vector"]))
            offsets = pa.array(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], [*part.schema.names, "buckets"])


def _first_shared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Smallest bucket that the vectors of each pair share."""
    both = (x[:, :, None] == y[:, None, :]).any(axis=2) & (x >= 0)
    return np.where(both, x, np.iinfo(np.int64).max).min(axis=1)


def _joined(i: np.ndarray, j: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of the pairs, its id and the smallest id that the pairs join it with."""
    members, place = np.unique(np.concatenate([i, j]), return_inverse=True)
    a, b = place[: len(i)], place[len(i) :]
    label = ids[members]
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == label).all():
            return ids[members], label
        label = new


def _compare(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in vector_groups(batches, ["label", "bucket", "tile_a", "tile_b"]):
            ids, copies, tile = (table[name].to_numpy() for name in ("id", "copies", "tile"))
            bucket, tile_a, tile_b = (table[name].to_numpy() for name in ("bucket", "tile_a", "tile_b"))
            x = matrix(table["vector"])
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if b - a < 2:
                    continue
                # The tolerance keeps pairs on the edge for the exact comparison.
                if tile_a[a] == tile_b[a]:
                    i, j = np.nonzero(np.triu(x[a:b] @ x[a:b].T >= least - 1e-9, 1))
                    i, j = a + i, a + j
                else:
                    left, right = a + np.flatnonzero(tile[a:b] == tile_a[a]), a + np.flatnonzero(tile[a:b] == tile_b[a])
                    i, j = np.nonzero(x[left] @ x[right].T >= least - 1e-9)
                    i, j = left[i], right[j]
                if len(i):
                    every, place = np.unique(np.concatenate([i, j]), return_inverse=True)
                    own = buckets(x[every])
                    for start in range(0, len(i), 1 << 14):
                        part = slice(start, start + (1 << 14))
                        p, q = i[part], j[part]
                        own_p, own_q = own[place[: len(i)][part]], own[place[len(i) :][part]]
                        exact = (np.einsum("ij,ij->i", x[p], x[q]) >= least) & (_first_shared(own_p, own_q) == bucket[a])
                        found.append((p[exact], q[exact]))
            if found:
                i, j = (np.concatenate([pair[side] for pair in found]) for side in (0, 1))
                who, inverse = np.unique(ids[np.concatenate([i, j])], return_inverse=True)
                links = np.bincount(inverse, weights=copies[np.concatenate([j, i])], minlength=len(who)).astype(np.int64)
                member, other = _joined(i, j, ids)
                order = np.argsort(member, kind="stable")
                member, other = member[order], other[order]
                first = np.searchsorted(member, who)
                yield pa.RecordBatch.from_arrays([pa.array(who), pa.array(links), pa.array(other[first])], ["id", "links", "other"])
                more = np.setdiff1d(np.arange(len(member)), first)
                yield pa.RecordBatch.from_arrays([pa.array(member[more]), pa.array(np.zeros(len(more), np.int64)), pa.array(other[more])], ["id", "links", "other"])

    return compare


def near_duplicate_vectors(rows: DataFrame, least: float = 0.93) -> DataFrame:
    """Links and groups of vectors with equal labels and lengths and a cosine of at least ``least``.

    ``rows`` needs vec_id, embedding and label. Returns for each row vec_id, n_links
    (other vectors linked directly), component_id (smallest vec_id reachable over
    links) and kept (whether that is the vector itself). Vectors that are null, zero
    or hold null or non-finite components, and those without a label, have no links.
    """
    ship(rows.sparkSession)
    rows = rows.select("vec_id", F.col("embedding").alias("vector"), "label")
    rows = rows.withColumn("ok", usable(F.col("vector")) & F.col("label").isNotNull())
    # Adding zero gives 0.0 and -0.0, which are equal numbers, the same bits.
    compared = rows.where("ok").withColumn("vector", F.transform("vector", lambda x: x + F.lit(0).cast("float")))
    classes = compared.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    placed = classes.select("id", "copies", "label", "vector").withColumn("label", F.xxhash64("label", F.size("vector"))).mapInArrow(
        _place, "id long, copies long, label long, vector array<float>, buckets array<long>"
    )
    spread = placed.withColumn("bucket", F.explode("buckets")).where("bucket >= 0").drop("buckets").checkpoint()
    sizes = spread.groupBy("label", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    tiled = spread.join(sizes.select("label", "bucket", tiles.alias("tiles")), ["label", "bucket"])
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    tiled = tiled.withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiled = tiled.withColumn("tile_a", F.least("tile", "other_tile")).withColumn("tile_b", F.greatest("tile", "other_tile")).drop("tiles", "other_tile")
    key = ["label", "bucket", "tile_a", "tile_b"]
    found = tiled.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compare(least), "id long, links long, other long").checkpoint()
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    summary = (
        classes.join(counts, "id", "left")
        .join(joined, "id", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    members = compared.join(summary, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    others = rows.where("NOT ok").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.unionByName(others).withColumn("kept", F.col("component_id") == F.col("vec_id"))
