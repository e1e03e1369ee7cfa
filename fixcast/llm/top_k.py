"""Exact search for the vectors with the largest inner product, by pairs of cover trees.

Vectors are compared as integers, ``floor(scale * x)``. Queries and vectors are dealt into
blocks of bounded size, and every block of queries meets every block of vectors. Both
blocks are indexed by a cover tree: a node's points lie within its radius of its centre, and
its children's radii are at most half of its own. The search goes down both trees together. For
two nodes, the centres' product and both radii bound all products between their points, and
the pair is dropped when the bound is below the worst kth score of its queries.
Each query starts from its kth score on a bounded sample, so pruning works from the first pair on.

Defined results: ties go to the smaller id. Vectors that are null, empty or hold null or
non-finite components take no part, nor do rows without an id. Exact repeats count once. Only
vectors of equal length are compared. A query never finds rows with its own id.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixcast.llm.text import stored

QUERY_BLOCK, VECTOR_BLOCK = 1024, 4096
#: Vectors on which each query's first bound is measured.
SAMPLE = 1024
LEAF = 32
FOUND = "query_id long, version long, vec_id long, score long"


@dataclass
class Node:
    rows: np.ndarray
    centre: int
    radius: float
    children: list[int] = field(default_factory=list)


def cover_tree(x: np.ndarray) -> list[Node]:
    """The nodes of a tree over the rows of ``x``, the root first."""
    small = x.astype(np.float32)  # good enough to choose children; radii are exact
    square = (small**2).sum(axis=1)
    apart = np.sqrt(np.maximum(square[:, None] + square - 2 * small @ small.T, 0))
    np.fill_diagonal(apart, 0)
    nodes: list[Node] = []

    def add(rows: np.ndarray, centre: int) -> int:
        node = Node(rows, centre, float(np.linalg.norm(x[rows] - x[centre], axis=1).max()))
        nodes.append(node)
        number, left, pick = len(nodes) - 1, rows, centre
        while len(rows) > LEAF and node.radius > 0 and len(left):
            near = apart[pick, left] <= node.radius / 2
            node.children.append(add(left[near], pick))
            # the next centre is the point farthest from the last one
            away, left = apart[pick, left][~near], left[~near]
            pick = int(left[away.argmax()]) if len(left) else pick
        return number

    add(np.arange(len(x)), 0)
    return nodes


def _exact(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Inner products without rounding: as floats while these hold every integer that may occur."""
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(y).max(initial=0)) * x.shape[1]
    return (x @ y.T).astype(np.int64) if largest < 2**53 else x.astype(np.int64) @ y.astype(np.int64).T


class DualSearch:
    """The ``k`` best rows of ``y`` for each row of ``x``."""

    def __init__(self, x: np.ndarray, x_ids: np.ndarray, y: np.ndarray, y_ids: np.ndarray, k: int, floor: np.ndarray):
        self.x, self.x_ids, self.y, self.y_ids, self.k = x, x_ids, y, y_ids, k
        self.worst = floor.astype(float)  # each query's kth score so far
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in x]
        self.queries, self.nodes = cover_tree(x), cover_tree(y)
        self.centres = y[[n.centre for n in self.nodes]]
        self.radii, self.norms = np.array([n.radius for n in self.nodes]), np.linalg.norm(self.centres, axis=1)
        self._visit(self.queries[0], np.zeros(1, int))

    def _visit(self, queries: Node, nodes: np.ndarray) -> None:
        """Score ``queries`` against all ``nodes`` that can still matter, best bounds first."""
        centre = self.x[queries.centre]
        size = np.linalg.norm(centre)
        while len(nodes):
            radii, norms = self.radii[nodes], self.norms[nodes]
            bound = self.centres[nodes] @ centre + queries.radius * norms + size * radii + queries.radius * radii
            bound += 1e-9 * (size + queries.radius) * (norms + radii) + 1e-6  # rounding
            order = np.argsort(-bound)
            order = nodes[order[bound[order] >= self.worst[queries.rows].min()]]
            if queries.children and len(order):
                for child in queries.children:
                    self._visit(self.queries[child], order)
                return
            taken, size_taken = [], 0
            inner = []
            for n in order.tolist():
                node = self.nodes[n]
                if node.children:
                    inner += node.children
                    continue
                taken.append(node.rows)
                size_taken += len(node.rows)
                if size_taken >= 8 * LEAF:
                    self._score(queries.rows, np.concatenate(taken))
                    taken, size_taken = [], 0
            if taken:
                self._score(queries.rows, np.concatenate(taken))
            nodes = np.array(inner, int)

    def _score(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = _exact(self.x[queries], self.y[rows])
        for q, own in zip(queries.tolist(), scores, strict=True):
            good = (own >= self.worst[q]) & (self.y_ids[rows] != self.x_ids[q])
            if good.any():
                score = np.concatenate([self.best[q][0], own[good]])
                ids = np.concatenate([self.best[q][1], self.y_ids[rows][good]])
                top = np.lexsort((ids, -score))[: self.k]
                self.best[q] = score[top], ids[top]
                if len(top) == self.k:
                    self.worst[q] = max(self.worst[q], score[top[-1]])


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if one is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = (F.size(vector) > 0) & F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * scale)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=float)


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows where ``is_query`` holds, against all rows.

    ``is_query`` may use the column ``vec_id``.
    """
    v = whole_numbers(F.col(f"`{vector_col}`"), scale)
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), v.alias("v")).dropna().distinct()
    rows = stored(rows.select("vec_id", "v", F.size("v").alias("dim"), F.xxhash64("v").alias("version")))
    queries = rows.where(is_query)
    n_queries, n_rows = queries.count(), rows.count()
    query_blocks, blocks = n_queries // QUERY_BLOCK + 1, n_rows // VECTOR_BLOCK + 1
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit("sample")), "version").limit(SAMPLE).toPandas()
    known = {d: (_matrix(g["v"]), g["vec_id"].to_numpy()) for d, g in sample.groupby("dim")}

    @F.pandas_udf("double")
    def first_bound(ids: pd.Series, dims: pd.Series, v: pd.Series) -> pd.Series:
        out = []
        for i, d, x in zip(ids, dims, v, strict=True):
            y, y_ids = known.get(d, (np.empty((0, d)), np.empty(0)))
            scores = _exact(np.array([x], dtype=float), y[y_ids != i])[0]
            out.append(float(np.partition(scores, -k)[-k]) if len(scores) >= k else float("-inf"))
        return pd.Series(out)

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({c.split()[0]: pd.Series(dtype="int64") for c in FOUND.split(", ")})
        found = DualSearch(
            _matrix(left["v"]), left["vec_id"].to_numpy(), _matrix(right["v"]), right["vec_id"].to_numpy(), k, left["floor"].to_numpy()
        ).best
        n = [len(s) for s, _ in found]
        return pd.DataFrame({
            "query_id": np.repeat(left["vec_id"].to_numpy(), n), "version": np.repeat(left["version"].to_numpy(), n),
            "vec_id": np.concatenate([i for _, i in found]), "score": np.concatenate([s for s, _ in found]),
        })

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(n)).cast("long").alias(own)
        return df.select("*", block, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other))

    keys = ["dim", "query_block", "block"]
    left = dealt(queries.withColumn("floor", first_bound("vec_id", "dim", "v")), "query_block", query_blocks, "block", blocks)
    right = dealt(rows, "block", blocks, "query_block", query_blocks)
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(meet, FOUND)
    best = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
