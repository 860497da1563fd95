"""Approximate nearest neighbours with a tree of k-means clusters.

The tree is fitted to a bounded sample; every vector of the table is then assigned to a leaf.  A query
walks the tree with a priority queue, always opening the nearest branch not yet opened, so that leaves
come out nearest first.  How many leaves are visited is measured, not guessed: some queries are
answered exactly over the whole table, and visits are widened until the wanted recall is reached.
The sample also tells each query a score that its neighbours must reach, so that a leaf returns only
vectors that can still be among them.

Inner products are turned into distances by one more coordinate that gives all vectors equal length.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.tables import stored

SAMPLE_VECTORS = 20_000  # the tree is fitted to at most so many vectors
BRANCHES = 8
LEAF_SAMPLE = 64  # a cluster with no more sampled vectors than this is a leaf
CALIBRATION_QUERIES = 200
BLOCK = 4096  # vectors or queries of a leaf that are compared at a time
QUERIES = 256  # queries that are compared with the sample at a time

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
FOUND_SQL = "query_id long, vec_id long, score double"


@dataclass
class ClusterTree:
    """Centres of all clusters, the children of each, and leaf numbers from 0 (-1: not a leaf)."""

    radius: float
    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, vectors: np.ndarray, seed: int = 7) -> ClusterTree:
        tree = cls(float(np.sqrt((vectors ** 2).sum(axis=1)).max()))
        tree._grow(tree.lift(vectors), np.random.default_rng(seed))
        return tree

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.radius ** 2 - (vectors ** 2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def _grow(self, points: np.ndarray, random: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(points.mean(axis=0))
        self.children.append([])
        self.leaf.append(-1)
        group = _k_means(points, BRANCHES, random) if len(points) > LEAF_SAMPLE else np.zeros(len(points), int)
        if group.max(initial=0) == 0:  # few points, or all alike
            self.leaf[node] = self.leaves
            self.leaves += 1
        else:
            self.children[node] = [self._grow(points[group == g], random) for g in np.unique(group)]
        return node

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest child at every level."""
        points, leaves = self.lift(vectors), np.zeros(len(vectors), np.int64)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, members = todo.pop()
            if self.leaf[node] >= 0:
                leaves[members] = self.leaf[node]
                continue
            centres = np.array([self.centres[c] for c in self.children[node]])
            nearest = _distances(points[members], centres).argmin(axis=1)
            todo += [(c, members[nearest == i]) for i, c in enumerate(self.children[node]) if (nearest == i).any()]
        return leaves

    def nearest_leaves(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the nearest branch being opened first."""
        point = np.append(query * (self.radius / np.sqrt((query ** 2).sum())), 0.0)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
            else:
                gaps = _distances(point[None], np.array([self.centres[c] for c in self.children[node]]))[0]
                for gap, child in zip(gaps.tolist(), self.children[node], strict=True):
                    heapq.heappush(queue, (gap, child))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)


def _k_means(points: np.ndarray, k: int, random: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[random.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        group = _distances(points, centres).argmin(axis=1)
        centres = np.array([points[group == g].mean(axis=0) if (group == g).any() else centres[g] for g in range(k)])
    return _distances(points, centres).argmin(axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def least_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """A score for each query that ``k`` of the vectors reach, its own left out; -inf if there are fewer."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids] = -np.inf
    if len(ids) < k:
        return np.full(len(queries), -np.inf)
    return np.partition(scores, len(ids) - k)[:, len(ids) - k] - 1e-9 * (1 + np.abs(queries).sum(axis=1) * np.abs(vectors).max())


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
         least: np.ndarray | None = None) -> list[tuple]:
    """The ``k`` largest inner products of each query, ties to the smaller id, without its own id.

    With ``least``, scores below the query's value there are left out.

    A matrix product finds who can be among them; their scores are then summed row by row, so that
    equal vectors get equal scores wherever they lie.
    """
    rows = []
    rough = queries @ vectors.T
    slack = 1e-9 * (1 + np.abs(rough).max(initial=0))
    if least is not None:
        some = (rough >= least[:, None]).any(axis=1)
        rough[rough < least[:, None]] = -np.inf
        query_ids, queries, rough = query_ids[some], queries[some], rough[some]
    for name, query, scores in zip(query_ids.tolist(), queries, rough, strict=True):
        scores[ids == name] = -np.inf
        limit = np.partition(scores, len(scores) - k)[len(scores) - k] - slack if len(scores) > k else -np.inf
        close = np.flatnonzero((scores >= limit) & (scores > -np.inf))
        exact = (vectors[close] * query).sum(axis=1)
        order = np.lexsort((ids[close], -exact))[:k]
        rows += [(name, i, s) for i, s in zip(ids[close][order].tolist(), exact[order].tolist(), strict=True)]
    return rows


def _found(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(FOUND)]


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that can be compared: not NULL, not all
    zero, no NULL or non-finite component, and as long as most others."""
    vectors = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    vectors = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("embedding") == (length["n"] if length else 0))


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(table: DataFrame, query_condition: str, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``table`` has ``vec_id`` and ``embedding``; the rows that satisfy ``query_condition`` are the
    queries, all rows are candidates, except those with the query's own ``vec_id``.  ``score`` is the
    inner product in double precision; equal scores are ranked by ``vec_id``.  See ``usable_vectors``
    for the rows left out.  Other columns are ignored; no usable vectors give no rows.
    """
    spark = table.sparkSession
    vectors = stored(usable_vectors(table), "vectors")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = ClusterTree.fit(_matrix(sample["embedding"]))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = pa.array(tree.assign(_matrix(batch.column("embedding"))))
                yield pa.record_batch([*batch.columns, leaf], names=["vec_id", "embedding", "leaf"])

    indexed = stored(vectors.mapInArrow(assign, "vec_id long, embedding array<double>, leaf long"), "indexed-vectors")
    counts = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}
    visits = _calibrate(tree, indexed, sample.slice(0, CALIBRATION_QUERIES), k, recall)
    known_ids, first = np.unique(sample["vec_id"].to_numpy(), return_index=True)
    known = _matrix(sample["embedding"])[first]

    def search_sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, asked = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding")) if batch.num_rows else []
            for i in range(0, len(asked), QUERIES):
                yield pa.record_batch(_found(best(names[i:i + QUERIES], asked[i:i + QUERIES], known_ids, known, k)), schema=FOUND)

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, leaves, names, asked = [], [], batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
            least = np.concatenate([least_scores(names[i:i + QUERIES], asked[i:i + QUERIES], known_ids, known, k)
                                    for i in range(0, len(asked), QUERIES)])
            for row, query in enumerate(asked):
                seen = 0
                for turn, leaf in enumerate(tree.nearest_leaves(query)):
                    if turn >= visits and seen > k:
                        break
                    seen += counts.get(leaf, 0)
                    if leaf in counts:
                        rows.append(row)
                        leaves.append(leaf)
            chosen = batch.take(pa.array(rows, pa.int64()))
            yield pa.record_batch([chosen.column("vec_id"), chosen.column("embedding"), pa.array(least[rows], pa.float64()),
                                   pa.array(leaves, pa.int64())], names=["query_id", "query", "least", "leaf"])

    queries = stored(vectors.where(query_condition).mapInArrow(visit, "query_id long, query array<double>, least double, leaf long"), "leaf-visits")
    # A leaf is compared in blocks of bounded size, however many vectors or queries meet in it.
    blocks = indexed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("parts")).join(
        queries.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).alias("query_parts")), "leaf")
    dealt = indexed.join(blocks, "leaf").withColumns({
        "part": F.pmod(F.xxhash64("vec_id"), "parts"), "query_part": F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1))})
    asked = queries.join(blocks, "leaf").withColumns({
        "query_part": F.pmod(F.xxhash64("query_id"), "query_parts"), "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))})

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = best(left["query_id"].to_numpy(), _matrix(left["query"]), right["vec_id"].to_numpy(), _matrix(right["embedding"]), k,
                    left["least"].to_numpy()) if left.num_rows and right.num_rows else []
        return pa.table(_found(rows), schema=FOUND)

    block = ["leaf", "part", "query_part"]
    found = (asked.select(*block, "query_id", "query", "least").groupBy(*block)
             .cogroup(dealt.select(*block, "vec_id", "embedding").groupBy(*block)).applyInArrow(compare, FOUND_SQL))
    found = found.unionByName(vectors.where(query_condition).mapInArrow(search_sample, FOUND_SQL))
    return _top(found.distinct(), k).select("query_id", "rank", "vec_id", "score")


def _calibrate(tree: ClusterTree, indexed: DataFrame, sample: pa.Table, k: int, recall: float) -> int:
    """How many leaves to visit so that the sampled queries find ``recall`` of their true neighbours."""
    ids, queries = sample["vec_id"].to_numpy(), _matrix(sample["embedding"])

    def exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                names = batch.column("vec_id").to_numpy()
                yield pa.record_batch(_found(best(ids, queries, names, _matrix(batch.column("embedding")), k)), schema=FOUND)

    true = _top(indexed.mapInArrow(exact, FOUND_SQL), k)
    leaf_of = indexed.select("vec_id", "leaf").distinct()
    wanted: dict[int, list[int]] = {}
    for row in true.join(leaf_of, "vec_id").select("query_id", "leaf").collect():  # at most queries x k rows
        wanted.setdefault(row["query_id"], []).append(row["leaf"])
    turns = []
    for name, query in zip(ids.tolist(), queries, strict=True):
        turn = {leaf: i for i, leaf in enumerate(tree.nearest_leaves(query))}
        turns += [turn[leaf] for leaf in wanted.get(name, [])]
    return 1 + int(np.quantile(turns, recall, method="higher")) if turns else 1
