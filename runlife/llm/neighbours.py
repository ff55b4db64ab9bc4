"""Approximate nearest neighbours with a tree of k-means clusters.

The tree is fitted on a bounded sample: its vectors are split into a few clusters,
these again, down to small leaves. Every vector of the table is then stored under its
leaf. A search walks the tree best bin first: a priority queue holds the branches
not taken with their distances from the query, and the nearest one is opened next.
How many leaves a search visits is calibrated: visits are widened until queries from
the sample find the wanted share of their true neighbours. Vectors of different lengths
cannot be compared, so each length has a tree of its own.

Queries meet stored vectors leaf by leaf in Spark tasks. Large leaves are cut into
blocks, each searched on its own, and only a block's nearest rows are passed on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlife.llm.vectors import by_length, lengths, matrix, usable, vector_groups
from runlife.llm.workers import ship

SAMPLE = 8192  # vectors that the tree is fitted on, at most
BRANCHES = 8
LEAF = 64
RECALL = 0.97  # on the sample; leaves room for what the sample does not show
BLOCK = 2048


class Tree:
    """Hierarchical k-means tree: centres of all nodes, and for each its children or leaf number."""

    def __init__(self, sample: np.ndarray, seed: int = 3):
        self.centres: list[np.ndarray] = []  # of each inner node's children
        self.children: list[list[int]] = []  # inner node number, or -1 - leaf
        self.leaves = 0
        self.root = self._grow(sample, np.random.default_rng(seed))

    def _grow(self, x: np.ndarray, rng: np.random.Generator) -> int:
        distinct = np.unique(x, axis=0) if len(x) > LEAF else x
        if len(x) <= LEAF or len(distinct) < BRANCHES:
            self.leaves += 1
            return -self.leaves
        centres = distinct[rng.choice(len(distinct), BRANCHES, replace=False)]
        for _ in range(12):
            near = distances(x, centres).argmin(axis=1)
            centres = np.stack([x[near == i].mean(axis=0) if (near == i).any() else centres[i] for i in range(BRANCHES)])
        near = distances(x, centres).argmin(axis=1)
        number = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        self.children[number] = [self._grow(x[near == i], rng) for i in range(BRANCHES)]
        return number

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """Leaf of each row, always down the nearest branch."""
        node = np.full(len(x), self.root)
        while len(going := np.flatnonzero(node >= 0)):
            for inner in np.unique(node[going]).tolist():
                rows = going[node[going] == inner]
                node[rows] = np.array(self.children[inner])[distances(x[rows], self.centres[inner]).argmin(axis=1)]
        return -1 - node

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:
                far = distances(query[None], self.centres[node])[0]
                order = np.argsort(far, kind="stable").tolist()
                for other in order[1:]:
                    heapq.heappush(queue, (float(far[other]), self.children[node][other]))
                node = self.children[node][order[0]]
            yield -1 - node


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of x from all rows of y, up to rounding."""
    return np.maximum(0, (x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1))


def calibrate(tree: Tree, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
    """Leaves to visit so that sample queries find ``recall`` of their k nearest sample vectors."""
    if len(sample) <= 1:
        return 1
    leaf = tree.leaf_of(sample)
    rows = np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int)
    needed = []
    for row in np.unique(rows).tolist():
        far = distances(sample[row][None], sample)[0]
        far[row] = np.inf
        turn = np.empty(tree.leaves, dtype=int)
        turn[list(tree.visit(sample[row]))] = np.arange(1, tree.leaves + 1)
        needed += turn[leaf[np.argsort(far, kind="stable")[: min(k, len(sample) - 1)]]].tolist()
    return int(np.quantile(needed, recall, method="higher"))


def _store(trees: dict[int, tuple[Tree, int, int]]):
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_length(whole)):
            x = matrix(batch["vector"])
            tree, first, _ = trees[x.shape[1]]
            yield batch.append_column("leaf", pa.array((first + tree.leaf_of(x)).astype(np.int32)))

    return store


def _search(trees: dict[int, tuple[Tree, int, int]], held: np.ndarray, k: int):
    """Leaves of each query: so many as calibrated, and more until they hold k + 1 vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_length(whole)):
            row, leaf, x = [], [], matrix(batch["vector"])
            tree, first, visits = trees[x.shape[1]]
            for i, query in enumerate(x):
                seen = 0
                for turn, found in enumerate(tree.visit(query)):
                    if turn >= visits and seen > k:
                        break
                    row.append(i)
                    leaf.append(first + found)
                    seen += held[first + found]
            taken = batch.take(pa.array(row, pa.int64()))
            yield taken.append_column("leaf", pa.array(leaf, pa.int32()))

    return search


def _nearest_in_block(k: int):
    def nearest_in_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in vector_groups(batches, ["leaf", "block"]):
            ids, asks, x = table["id"].to_numpy(), table["query"].to_numpy(zero_copy_only=False), matrix(table["vector"])
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                stored, queries = a + np.flatnonzero(~asks[a:b]), a + np.flatnonzero(asks[a:b])
                for query in queries.tolist() if len(stored) else ():
                    score = np.sqrt(((x[stored] - x[query]) ** 2).sum(axis=1))
                    order = np.lexsort((ids[stored], score))[: k + 1]
                    order = order[ids[stored[order]] != ids[query]][:k]
                    found.append((np.full(len(order), ids[query]), ids[stored[order]], score[order]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([part[i] for part in found])) for i in range(3)], ["query_id", "vec_id", "score"])

    return nearest_in_block


def nearest(rows: DataFrame, queries: DataFrame, k: int, recall: float = RECALL, sample: int = SAMPLE) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), vec_id, score.

    Both tables need vec_id and embedding; a query never finds its own vec_id. The
    score is the Euclidean distance in double precision; ties go to the smaller vec_id.
    A query is compared with the vectors of its own length; with no more than k others
    all of them are returned. Vectors that are null, zero, or hold null or non-finite
    components take no part. ``sample`` bounds the vectors that the tree of each length
    is fitted on; all are stored and searched.
    """
    spark = rows.sparkSession
    ship(spark)
    rows, queries = (table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")) for table in (rows, queries))
    rows = rows.where(usable(F.col("vector")))
    trees, leaves = {}, 0  # by length: tree, number of its first leaf, leaves to visit
    for length in lengths(rows, "vector") or [0]:
        fitted = matrix(rows.where(F.size("vector") == length).orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()["vector"])
        tree = Tree(fitted)
        trees[length] = tree, leaves, calibrate(tree, fitted, k, recall)
        leaves += tree.leaves
    queries = queries.where(usable(F.col("vector")) & F.size("vector").isin(list(trees)))
    schema = "id long, vector array<float>, leaf int"
    stored = rows.mapInArrow(_store(trees), schema).checkpoint()
    held = np.zeros(leaves, dtype=np.int64)
    sizes = stored.groupBy("leaf").count()  # one row per leaf, bounded by the trees
    for leaf, count in sizes.collect():
        held[leaf] = count
    blocks = F.element_at(F.lit(np.maximum(1, -(-held // BLOCK)).astype(int).tolist()), F.col("leaf") + 1)
    stored = stored.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn("query", F.lit(False))
    asked = queries.mapInArrow(_search(trees, held, k), schema)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))).withColumn("query", F.lit(True))
    found = stored.unionByName(asked).repartition("leaf", "block").sortWithinPartitions("leaf", "block")
    found = found.mapInArrow(_nearest_in_block(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
