r"""Groups of spellings: words that differ by one letter, and the common form that each stands for.

Two words are near if one inserted, deleted or replaced character turns one into the other. As
vectors of letter counts, near words lie at most 2 apart (L1), or 1 if their lengths differ.
So for each pair of lengths, k-d trees over these vectors find the candidates:

- The upper levels of the trees, fitted on a bounded sample of the words, deal the words of each
  length into boxes, which Spark groups. A word is also sent to the other boxes in its reach.
- Within a box, a k-d tree is searched for all its visitors at once: a branch sees only visitors
  whose distance to the branch's bounding box is within reach.
- Candidates of the same letters are then compared in order, character by character.

Every pair is found once, and leaves its task as a count and the best form for either word.
The sample sets only how evenly the work is dealt, never which words are found.

Defined results: null texts have no words. Words with exactly the same letter counts can't be
told apart by a tree and share a box.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixcast.llm.joins import lookup
from fixcast.llm.text import ascii_lower, stored

#: Letters A to Z and the Latin-1 characters from À to ÿ.
RUN = r"[A-Za-zÀ-ÿ]+"
#: Words in a box, about; words sampled to place the boxes, at most; points in a leaf.
BOX, SAMPLE, LEAF = 10_000, 50_000, 24
FOUND = "word string, n_near long, form_n long, form string"


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: each word of all texts with A-Z in lower case, and how often it occurs."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(RUN), 0)).alias("run")).groupBy("run").count()
    words = found.groupBy(lowered(F.col("run")).alias("word")).agg(F.sum("count").alias("n"))
    return words.where((F.char_length("word") >= min_chars) & (F.col("n") >= min_count))


def lowered(word: Column) -> Column:
    """A-Z in lower case; the usual function does it for words without other letters, and faster."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(ascii_lower(word))


# -- letters as numbers ------------------------------------------------------------------------
def _codes(words: list[str], length: int) -> np.ndarray:
    """One row of character codes per word, all of ``length`` characters."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs: 26 columns for a to z, 64 for À to ÿ."""
    letters = np.where(codes < 128, codes - 97, codes - 192 + 26).astype(np.int64)
    rows = np.arange(len(codes))[:, None] * 90
    return np.bincount((rows + letters).ravel(), minlength=len(codes) * 90).reshape(-1, 90).astype(np.int32)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of ``a`` and ``b`` differ by one edit; ``b`` is as long as ``a`` or one longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    same_from_start = np.cumprod(a == b[:, :-1], 1).sum(1)
    same_from_end = np.cumprod((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return same_from_start + same_from_end >= a.shape[1]


# -- trees -------------------------------------------------------------------------------------
def _halves(points: np.ndarray) -> tuple[int, int] | None:
    """The letter that splits ``points`` most evenly and the largest count of the lower half."""
    median = np.median(points, axis=0).astype(np.int64)
    low, lower = (points <= median).mean(0), (points < median).mean(0)
    below = np.where(np.abs(low - 0.5) <= np.abs(lower - 0.5), median, median - 1)
    share = np.where(below == median, low, lower)
    letter = int(np.argmin(np.abs(share - 0.5)))
    return (letter, int(below[letter])) if 0 < share[letter] < 1 else None


def near_pairs(points: np.ndarray, visitors: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of points and visitors at most ``reach`` apart, by a k-d tree over ``points``."""
    used = points.any(0) | visitors.any(0)
    small = np.int16 if max(points.max(initial=0), visitors.max(initial=0)) < 1 << 14 else np.int32
    points, visitors = points[:, used].astype(small), visitors[:, used].astype(small)
    stack = [(np.arange(len(points)), np.arange(len(visitors)))]
    while stack:
        inside, asking = stack.pop()
        box = points[inside]
        lowest, highest = box.min(0), box.max(0)
        at = visitors[asking]
        asking = asking[(np.maximum(lowest - at, 0) + np.maximum(at - highest, 0)).sum(1) <= reach]
        if not len(asking):
            continue
        split = _halves(box) if len(inside) > LEAF else None
        if split:
            left = box[:, split[0]] <= split[1]
            stack += [(inside[left], asking), (inside[~left], asking)]
            continue
        for some in np.array_split(asking, len(asking) * len(inside) // 50_000 + 1):
            v, p = np.nonzero(np.abs(visitors[some][:, None] - box[None]).sum(2) <= reach)
            yield inside[p], some[v]


@dataclass(frozen=True)
class Boxes:
    """The upper levels of the k-d tree of one length: splits by node, children of i at 2i and 2i + 1."""

    splits: dict[int, tuple[int, int]]

    @classmethod
    def fit(cls, points: np.ndarray, most: float) -> Boxes:
        splits, stack = {}, [(1, points)]
        while stack:
            node, part = stack.pop()
            split = _halves(part) if len(part) > most else None
            if split:
                splits[node] = split
                left = part[:, split[0]] <= split[1]
                stack += [(2 * node, part[left]), (2 * node + 1, part[~left])]
        return cls(splits)

    def reached(self, at: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each box with the rows of ``at`` that lie in it or at most ``reach`` from it."""
        # what a row lacks to each letter's range in the node, as its distance so far
        stack = [(1, np.arange(len(at)), np.zeros_like(at))]
        while stack:
            node, rows, gaps = stack.pop()
            if node not in self.splits:
                yield node, rows
                continue
            letter, below = self.splits[node]
            for child, gap in ((2 * node, at[rows, letter] - below), (2 * node + 1, below + 1 - at[rows, letter])):
                further = gaps.copy()
                further[:, letter] = np.maximum(further[:, letter], gap)
                near = further.sum(1) <= reach
                if near.any():
                    stack.append((child, rows[near], further[near]))


def _fit_boxes(words: DataFrame) -> dict[int, Boxes]:
    total = words.count()
    share = min(1.0, SAMPLE / max(1, total))
    # the words with the smallest hashes are a sample that any run draws again
    sample = [r[0] for r in words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE).collect()]
    by_length: dict[int, list[str]] = {}
    for w in sample:
        by_length.setdefault(len(w), []).append(w)
    return {n: Boxes.fit(letter_counts(_codes(ws, n)), BOX * share) for n, ws in by_length.items() if len(ws) > BOX * share}


def _visits(boxes: dict[int, Boxes]):
    """Deals words out: to the box they live in, and as visitors to boxes in their reach."""
    whole = Boxes({})

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.astype({"word": object})
            lengths = batch["word"].str.len().to_numpy()
            for length in np.unique(lengths):
                rows = batch[lengths == length].reset_index(drop=True)
                at = letter_counts(_codes(rows["word"].tolist(), int(length)))
                own, longer = boxes.get(length, whole), boxes.get(length + 1, whole)
                home = np.zeros(len(rows), np.int64)
                for box, inside in own.reached(at, 0):
                    home[inside] = box
                yield rows.assign(length=length, box=home, lives=True)
                for box, near in own.reached(at, 2):
                    # of two boxes with near words, only the one with the larger number is visited
                    near = near[home[near] < box]
                    yield rows.iloc[near].assign(length=length, box=box, lives=False)
                for box, near in longer.reached(at, 1):
                    yield rows.iloc[near].assign(length=length + 1, box=box, lives=False)

    return deal


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Near pairs between a box's words, and between them and its visitors."""
    at_home = rows[rows["lives"]]
    columns = ["word", "n_near", "form_n", "form"]
    if not len(at_home):
        return pd.DataFrame(columns=columns, dtype=object)
    length = int(rows["length"].iloc[0])
    codes = _codes(at_home["word"].tolist(), length)
    points = letter_counts(codes)
    lengths = rows["word"].str.len()
    groups = [(at_home, length, 2), (rows[~rows["lives"] & (lengths == length)], length, 2), (rows[lengths == length - 1], length - 1, 1)]
    sides = []
    for visiting, size, reach in groups:
        theirs = _codes(visiting["word"].tolist(), size) if len(visiting) else codes[:0]
        pairs = []
        for p, v in near_pairs(points, letter_counts(theirs), reach):
            if visiting is at_home:
                p, v = p[p < v], v[p < v]
            near = _one_edit(theirs[v], codes[p])
            pairs.append((p[near], v[near]))
        if pairs:
            here, there = (t.iloc[np.concatenate(i)] for t, i in zip((at_home, visiting), zip(*pairs, strict=True), strict=True))
            for a, b in ((here, there), (there, here)):
                sides.append(pd.DataFrame({"word": a["word"].array, "form": b["word"].array, "form_n": b["n"].array}, dtype=object))
    if not sides:
        return pd.DataFrame(columns=columns, dtype=object)
    pairs = pd.concat(sides).sort_values(["form_n", "form"], ascending=[False, True], kind="stable")
    best = pairs.groupby("word", sort=False).agg(n_near=("form", "size"), form_n=("form_n", "first"), form=("form", "first"))
    return best.reset_index()[columns].astype({"form_n": "int64"})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` for each of ``words (word, n)`` that has near ones: their
    number, and the most frequent of them, or the first of these by code points."""
    dealt = words.mapInPandas(_visits(_fit_boxes(words)), "word string, n long, length long, box long, lives boolean")
    found = dealt.groupBy("length", "box").applyInPandas(_search, FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form", "form_n"))
    sums = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return sums.select("word", "n_near", "best.form_n", "best.form")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links of ``forms (word, form)`` lead; they have no circles.

    Each round doubles the length of the links, so there are few rounds."""
    links = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(lookup(links, on, ["root"], "word").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = longer.drop("moved")
        if not longer.where("moved").take(1):
            return links


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for all ``words (word, n)``.

    A word's form is its most frequent near word, if that occurs at least ``times`` as often;
    its root is the last word on the way from form to form, or the word itself."""
    words = stored(words.select("word", F.col("n").cast("long").alias("n")))
    joined = stored(words.join(near_words(words), "word", "left"))
    stands = F.col("form_n") >= times * F.col("n")
    linked = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(stands, F.col("form")).alias("form"), F.when(stands, F.col("form_n")).alias("form_n")
    )
    roots = _roots(linked.where("form is not null"))
    return linked.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
