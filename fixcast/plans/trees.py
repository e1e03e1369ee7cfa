"""Decision-tree ensembles grown from feature histograms inside Spark tasks.

Trees grow level by level: one pass over a task's rows fills the histograms of all open
nodes, and each node takes the split with the largest gain. Nothing but finished trees
leaves a task.

- The forest's trees are dealt out in groups of about ``group_rows`` training rows each. Every row
  has a home group, and further groups draw it by chance, so all rows are used as long as a group
  per tree can hold them: up to ``trees * group_rows``. Beyond that the groups are samples. Each
  tree bootstraps its group's rows. With fewer rows, every group has all of them.
- Boosting is sequential, so the rows are dealt out to groups too. Each group grows all stages on
  its own rows, and a row's log-odds are the mean over the groups. More rows give more groups, up
  to ``most_groups``, and then larger ones. The rows of a large group take turns: each stage is grown
  on about ``PART_ROWS`` of them (stochastic gradient boosting, Friedman, 2002). So every row is
  used, while the time to grow the trees and to score a row hardly depends on the number of rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from copy import copy

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixcast.schemas import FEATURES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A tree's nodes: where ``x[feature] <= threshold``, go to ``child``, else to the node
#: after it; leaves have no child (0) and hold a value.
NODE = np.dtype([("feature", "i1"), ("threshold", "f4"), ("child", "i4"), ("value", "f4")])
#: Rows of a boosting group at most, about, as one task holds them.
TASK_ROWS = 1_000_000
#: Rows that a boosting stage is grown on, about.
PART_ROWS = 20_000
#: Stages that a part of a boosting group's rows grows before the next part's turn, at most.
TURN = 5


class Bins:
    """Rows with every feature cut into at most ``most`` bins."""

    def __init__(self, x: np.ndarray, most: int):
        self.edges, codes = [], []
        for column in x.T:
            values = np.unique(column)
            if len(values) > most:
                values = np.unique(np.quantile(column, np.linspace(0, 1, most + 1)[1:], method="lower"))
            self.edges.append(values[:-1])
            codes.append(np.searchsorted(values[:-1], column, side="left").astype(np.int16))
        self.codes = np.stack(codes, axis=1)
        self.count = most

    def part(self, rows: slice) -> Bins:
        """Some of the rows, in the same bins."""
        out = copy(self)
        out.codes = self.codes[rows]
        return out


def grow(bins: Bins, rows: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int, tried: int, rng, ridge: float = 0.0) -> np.ndarray:
    """One tree whose leaves hold ``sum(slope) / sum(weight)`` of their ``rows``.

    Splits maximise the gain in ``sum(slope) ** 2 / sum(weight)``, which for labels and unit weights
    is the decrease of the Gini impurity. ``tried`` features are candidates at each node.
    """
    width = bins.codes.shape[1]
    codes = bins.codes[rows] + np.arange(width) * bins.count
    slope, weight = slope[rows], weight[rows]
    node = np.zeros(len(rows), np.int64)
    levels, size = [], 1
    for level in range(depth + 1):
        total, mass = np.bincount(node, slope, size), np.bincount(node, weight, size)
        tree = np.zeros(size, NODE)
        tree["value"] = total / np.maximum(mass + ridge, 1e-12)
        levels.append(tree)
        if level == depth:
            break
        at = (node[:, None] * (width * bins.count) + codes).ravel()
        shape = (size, width, bins.count)
        left_s = np.bincount(at, np.repeat(slope, width), size * width * bins.count).reshape(shape).cumsum(axis=2)
        left_w = np.bincount(at, np.repeat(weight, width), size * width * bins.count).reshape(shape).cumsum(axis=2)
        right_s, right_w = total[:, None, None] - left_s, mass[:, None, None] - left_w
        filled = (left_w > 1e-9) & (right_w > 1e-9)
        gain = left_s**2 / np.where(filled, left_w + ridge, 1) + right_s**2 / np.where(filled, right_w + ridge, 1)
        if tried < width:
            draw = rng.random((size, width)) + ~filled.any(axis=2)  # features without a cut come last
            filled &= (draw.argsort(axis=1).argsort(axis=1) < tried)[:, :, None]
        gain = np.where(filled, gain, -np.inf).reshape(size, -1)
        best = gain.argmax(axis=1)
        split = gain[np.arange(size), best] > total**2 / np.maximum(mass + ridge, 1e-12) + 1e-9
        if not split.any():
            break
        feature, cut = np.divmod(best, bins.count)
        tree["feature"][split] = feature[split]
        tree["threshold"][split] = [bins.edges[f][c] for f, c in zip(feature[split], cut[split], strict=True)]
        child = np.cumsum(split) * 2 - 2
        tree["child"][split] = child[split] + 1  # within the next level, moved below
        stays = split[node]
        codes, slope, weight, node = codes[stays], slope[stays], weight[stays], node[stays]
        own = codes[np.arange(len(node)), feature[node]] - feature[node] * bins.count
        node = child[node] + (own > cut[node])
        size = 2 * int(split.sum())
    start = 0
    for tree in levels:
        start += len(tree)
        tree["child"][tree["child"] > 0] += start - 1
    return np.concatenate(levels)


def values(tree: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row of ``x`` ends in."""
    inner = tree["child"] > 0
    feature = tree["feature"].astype(np.intp)
    threshold = np.where(inner, tree["threshold"], np.float32(np.inf))  # rows stay in their leaf
    child = np.where(inner, tree["child"], np.arange(len(tree)))
    cells, first = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
    node = np.zeros(len(x), np.intp)
    while True:
        following = child[node] + (cells[first + feature[node]] > threshold[node])
        if (following == node).all():
            return tree["value"][node]
        node = following


class LeafMasks:
    """Trees of at most 64 leaves, laid out to find a row's leaf without walking down.

    A tree's leaves are the bits of a word, from left to right. Each split that a row passes on the
    right rules out the leaves on its left, and the lowest bit left over is the row's leaf. Rows
    with the same place among a feature's thresholds pass the same splits, so each tree has
    one word per feature and place (Lucchese et al., QuickScorer, 2015).
    """

    #: Features share a lookup table while it has at most this many words.
    TABLE = 1024

    def __init__(self, trees: list[np.ndarray], width: int):
        sizes = np.array([len(t) for t in trees])
        roots = np.cumsum(sizes) - sizes
        nodes, owner = np.concatenate(trees), np.repeat(np.arange(len(trees)), sizes)
        child = np.where(nodes["child"] > 0, nodes["child"] + roots[owner], 0)
        levels, at = [], roots
        while len(at := at[child[at] > 0]):
            levels.append(at)
            at = np.concatenate([child[at], child[at] + 1])
        leaves, first = np.ones(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        for at in reversed(levels):
            leaves[at] = leaves[child[at]] + leaves[child[at] + 1]
        for at in levels:
            first[child[at]], first[child[at] + 1] = first[at], first[at] + leaves[child[at]]
        self.fits = leaves[roots].max() <= 64
        if not self.fits:
            return
        self.values = np.zeros((len(trees), 64))
        ends = child == 0
        self.values[owner[ends], first[ends]] = nodes["value"][ends]
        self.edges = [np.unique(nodes["threshold"][~ends & (nodes["feature"] == f)]) for f in range(width)]
        self.words = []
        for f, edges in enumerate(self.edges):
            at = np.flatnonzero(~ends & (nodes["feature"] == f))
            ruled_out = ((np.uint64(1) << leaves[child[at]].astype(np.uint64)) - np.uint64(1)) << first[at].astype(np.uint64)
            words = np.full((len(trees), len(edges) + 1), ~np.uint64(0))
            np.bitwise_and.at(words, (owner[at], np.searchsorted(edges, nodes["threshold"][at]) + 1), ~ruled_out)
            self.words.append(np.bitwise_and.accumulate(words, axis=1))
        self.tables: list[list[int]] = []
        room = 0
        for f in sorted((f for f in range(width) if len(self.edges[f])), key=lambda f: len(self.edges[f])):
            places = len(self.edges[f]) + 1
            if room < places:
                self.tables.append([])
                room = self.TABLE
            self.tables[-1].append(f)
            room //= places

    def add_to(self, total: np.ndarray, x: np.ndarray) -> None:
        """Add the value of each row's leaf in every tree to ``total``."""
        keys = []
        for table in self.tables:
            key = np.zeros(len(x), np.intp)
            for f in table:
                place = np.searchsorted(self.edges[f], x[:, f])
                place[np.isnan(x[:, f])] = 0  # not above any threshold
                key = key * (len(self.edges[f]) + 1) + place
            keys.append(key)
        left, more, found = np.empty(len(x), np.uint64), np.empty(len(x), np.uint64), np.empty(len(x))
        for tree, value in enumerate(self.values):
            left.fill(~np.uint64(0))
            for table, key in zip(self.tables, keys, strict=True):
                words = self.words[table[0]][tree]
                for f in table[1:]:
                    words = (words[:, None] & self.words[f][tree]).ravel()
                np.take(words, key, out=more, mode="clip")
                left &= more
            np.subtract(left, np.uint64(1), out=more)
            more &= np.invert(left, out=left)  # the bits below the lowest one
            total += value.take(np.bitwise_count(more).astype(np.intp), out=found, mode="clip")


def summed(trees: list[np.ndarray], x: np.ndarray, at_once: int = 500, rows: int = 8192) -> np.ndarray:
    """The sum of all trees' values for each row of ``x``."""
    total = np.zeros(len(x))
    for start in range(0, len(trees), at_once):
        some = trees[start : start + at_once]
        masks = LeafMasks(some, x.shape[1])
        for row in range(0, len(x), rows):
            part, block = total[row : row + rows], x[row : row + rows]
            if masks.fits:
                masks.add_to(part, block)
            else:
                for tree in some:
                    part += values(tree, block)
    return total


def boost(x: np.ndarray, y: np.ndarray, settings: dict, parts: int = 1) -> Iterator[np.ndarray]:
    """Trees whose summed values are the log-odds of label 1. The first is the base rate alone.

    The rows are cut into ``parts`` of even size, which take turns at growing a few stages each. A
    part first catches up on the trees that the others have grown since its last turn.
    """
    bins, stages = Bins(x, settings["max_bins"]), settings["stages"]
    rate = np.clip(y.mean(), 1e-6, 1 - 1e-6)
    base = np.zeros(1, NODE)
    base["value"] = np.log(rate / (1 - rate))
    yield base.copy()
    grown, seen = [base], [0] * parts
    odds = np.zeros(len(y))
    rng = np.random.default_rng(settings["seed"])
    turn = stages if parts == 1 else max(1, min(TURN, stages // parts))
    for start in range(0, stages, turn):
        part = start // turn % parts
        mine = slice(part, None, parts)
        own, own_x, own_y, own_odds = bins.part(mine), x[mine], y[mine], odds[mine]
        own_odds += summed(grown[seen[part] :], own_x)
        rows = np.arange(len(own_y))
        for _ in range(start, min(start + turn, stages)):
            p = 1 / (1 + np.exp(-own_odds))
            tree = grow(own, rows, own_y - p, p * (1 - p), settings["max_depth"], x.shape[1], rng, ridge=1.0)
            tree["value"] *= settings["learning_rate"]
            own_odds += values(tree, own_x)
            grown.append(tree)
            yield tree.copy()
        seen[part] = len(grown)


def _rows(train: DataFrame) -> DataFrame:
    return train.select("bug_id", F.col("label").cast("double").alias("label"), *[F.col(f).cast("float").alias(f) for f in FEATURES])


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_values(["bug_id", *FEATURES])
    return rows[list(FEATURES)].to_numpy(np.float32), rows["label"].to_numpy(float)


def fit_forest(train: DataFrame, settings: dict) -> DataFrame:
    """``tree int, nodes binary`` of every tree."""
    n = max(1, train.count())
    groups = min(settings["trees"], max(settings["groups"], -(-n // settings["group_rows"])))
    # a row is drawn by the groups of its home group's set only, so more groups don't mean more draws per row
    sets = -(-groups // settings["groups"])
    share = min(1.0, settings["group_rows"] * sets / n)

    def grown(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["tree_group"].iloc[0])
        x, y = _arrays(rows)
        bins, out = Bins(x, settings["max_bins"]), []
        for tree in range(group, settings["trees"], groups):
            rng = np.random.default_rng([settings["seed"], tree])
            picked = rng.integers(0, len(y), len(y))
            nodes = grow(bins, picked, y, np.ones(len(y)), settings["max_depth"], settings["features_per_split"], rng)
            out.append((tree, nodes.tobytes()))
        return pd.DataFrame(out, columns=["tree", "nodes"])

    home = F.pmod(F.xxhash64("bug_id"), F.lit(groups)).cast("int")
    dealt = _rows(train).withColumn("tree_group", F.explode(F.sequence(home % sets, F.lit(groups - 1), F.lit(sets))))
    draw = F.pmod(F.xxhash64("bug_id", "tree_group", F.lit(settings["seed"])), F.lit(1 << 30)) / F.lit(1 << 30)
    home = home == F.col("tree_group")
    return dealt.where((draw < share) | home & F.lit(n <= groups * settings["group_rows"])).groupBy("tree_group").applyInPandas(grown, "tree int, nodes binary")


def fit_boosting(train: DataFrame, settings: dict) -> DataFrame:
    """``tree int, nodes binary`` of every stage of every group."""
    n = max(1, train.count())
    groups = max(min(settings["most_groups"], -(-n // settings["group_rows"])), -(-n // TASK_ROWS))

    def grown(rows: pd.DataFrame) -> pd.DataFrame:
        first, out = int(rows["tree_group"].iloc[0]) * (settings["stages"] + 1), []
        parts = min(max(1, len(rows) // PART_ROWS), max(1, settings["stages"]))
        for i, tree in enumerate(boost(*_arrays(rows), settings, parts)):
            tree["value"] /= groups  # the sum over all groups' trees is the mean of their log-odds
            out.append((first + i, tree.tobytes()))
        return pd.DataFrame(out, columns=["tree", "nodes"])

    dealt = _rows(train).withColumn("tree_group", F.pmod(F.xxhash64("bug_id"), F.lit(groups)))
    return dealt.groupBy("tree_group").applyInPandas(grown, "tree int, nodes binary")


def score_function(packed, boosted: bool):
    """The ``mapInPandas`` function that adds ``score``, the mean of the trees' values or, for
    ``boosted`` trees, the probability of their summed log-odds."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trees = [np.frombuffer(nodes, NODE) for nodes in packed.value]
        for rows in batches:
            total = summed(trees, rows[list(FEATURES)].to_numpy(np.float32))
            score = 1 / (1 + np.exp(-total)) if boosted else total / max(1, len(trees))
            yield rows[["bug_id", "split", "label"]].assign(score=score)

    return run
