"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch keeps the ``k`` smallest distinct 48-bit hashes of all five-word shingles. Sketches
of parts merge into the sketch of the whole, and from two of them follow estimates of
resemblance, containment and the number of distinct shingles. A text with up to ``k``
shingles is described exactly. As text, a sketch is the base64 of its sorted hashes.

Defined results: a text of fewer than five words is one shingle; null, empty and blank
texts have the empty sketch, and two empty sketches are alike. Case of A-Z and white space do not count.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K, SHINGLE, BITS = 256, 5, 48
#: Text compared in one task, about.
RANGE_BYTES = 64 << 20
ODD = np.uint64(0x9E3779B97F4A7C15)


def sketch(text: str | None, k: int = K) -> np.ndarray:
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(1, len(h) - SHINGLE + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(min(SHINGLE, len(h))):  # the order of the words counts
        mixed = (mixed ^ h[i : i + n]) * ODD
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed >> np.uint64(64 - BITS))[:k]


def merge(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """The sketch of both texts' shingles together."""
    return np.union1d(a, b)[:k]


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of all distinct shingles that both texts have."""
    both = merge(a, b, k)
    if not len(both):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), both, assume_unique=True)) / len(both)


def distinct(a: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below ``k``."""
    return float(len(a)) if len(a) < k else (k - 1) * 2.0**BITS / float(a[k - 1] + np.uint64(1))


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too."""
    return min(1.0, resemblance(a, b, k) * distinct(merge(a, b, k), k) / distinct(a, k)) if len(a) else 1.0


def to_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, fingerprint`` of every row."""

    @F.pandas_udf("string")
    def printed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: to_text(sketch(t)))

    return docs.select(F.col(f"`{id_col}`").alias("doc"), printed(F.col(f"`{text_col}`")).alias("fingerprint"))


def merge_fingerprints(rows: DataFrame, key: str, fingerprint_col: str = "fingerprint") -> DataFrame:
    """``key, texts, fingerprint``: the fingerprint of all texts of each key together.

    Fingerprints are merged in two steps, each over about the square root of the largest
    group, so a key may hold most rows. Null is a key like any other.
    """

    @F.pandas_udf("string")
    def merged(lists: pd.Series) -> pd.Series:
        return lists.map(lambda texts: to_text(reduce(merge, map(from_text, texts), np.empty(0, np.uint64))))

    name, key_col = F.col(f"`{fingerprint_col}`").alias("fingerprint"), F.col(f"`{key}`")
    largest = rows.groupBy(key_col).count().agg(F.max("count")).first()[0] or 1
    share = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(math.isqrt(largest) + 1))
    parts = rows.select(key_col, name, share.alias("_share")).groupBy(key_col, "_share").agg(F.count("*").alias("texts"), F.collect_list("fingerprint").alias("all"))
    whole = parts.select(key_col, "texts", merged("all").alias("part")).groupBy(key_col).agg(F.sum("texts").alias("texts"), F.collect_list("part").alias("all"))
    return whole.select(key_col, "texts", merged("all").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """What two fingerprints tell: ``resemblance``, ``containment`` of the first in the second, and ``distinct``
    shingles of the first. Null if one is null."""

    @F.pandas_udf("resemblance double, containment double, distinct double")
    def compared(left: pd.Series, right: pd.Series) -> pd.DataFrame:
        pairs = [(from_text(x), from_text(y)) if x is not None and y is not None else None for x, y in zip(left, right, strict=True)]
        found = [(resemblance(*p), containment(*p), distinct(p[0])) if p else (None,) * 3 for p in pairs]
        return pd.DataFrame(found, columns=["resemblance", "containment", "distinct"], dtype="float64")

    return compared(a, b)


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """``doc, text, part, last``, dealt so that each row meets the one with the next larger id.

    Ranges of ids begin at ids that exist. A range's first row is also sent to the range
    before (``last`` is true there), and the very first closes the last range. So one
    shuffle is enough, and no task sees more than its range.
    """
    cuts = docs.agg(F.min("doc"), F.percentile_approx("doc", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()
    starts = np.unique([cuts[0], *cuts[1]]) if cuts[0] is not None else np.zeros(1, np.int64)

    @F.pandas_udf("array<int>")
    def ranges(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(starts, ids.to_numpy(), side="right") - 1
        first = starts[own] == ids.to_numpy()
        # a copy for the range before has a negative number: -1 - range
        return pd.Series([[p, -1 - (p - 1) % len(starts)] if f else [p] for p, f in zip(own.tolist(), first.tolist(), strict=True)])

    dealt = docs.withColumn("at", F.explode(ranges("doc")))
    last = F.col("at") < 0
    return (
        dealt.select("doc", "text", F.when(last, -1 - F.col("at")).otherwise(F.col("at")).alias("part"), last.alias("last"))
        .repartition(parts, "part").sortWithinPartitions("part", "last", "doc", F.xxhash64("text"))
    )


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with its edited text and with the next row, one pending row at a time."""
    def compared(row, text, own, following, next_sketch):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        changed = sketch(edited)
        return (
            row, len(text), hashlib.sha256(edited.encode()).hexdigest(), to_text(own), to_text(changed),
            resemblance(own, changed), resemblance(own, next_sketch),
        )

    pending = None
    for rows in batches:
        out = []
        for doc, text, part, last in zip(rows["doc"], rows["text"], rows["part"], rows["last"], strict=True):
            text = text or ""
            if pending and pending[3] != part:
                pending = None
            if last and not pending:
                continue
            own = sketch(text)
            if pending:
                out.append(compared(*pending[:3], text, own))
            pending = None if last else (doc, text, own, part)
        yield pd.DataFrame(out, columns=COMPARED).astype({"doc": "int64"})


COMPARED = ["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How alike each text is to an edited copy and to the next document's text.

    The edit replaces the last quarter of the characters by the first as many (or all) of
    the document with the next larger id; the largest is followed by the smallest.
    Rows without an id are left out.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc"), F.col(f"`{text_col}`").alias("text")).where("doc is not null")
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    kinds = ["long", "long", "string", "string", "string", "double", "double"]
    return with_next(rows, parts).mapInPandas(_edited, ", ".join(map(" ".join, zip(COMPARED, kinds, strict=True))))
