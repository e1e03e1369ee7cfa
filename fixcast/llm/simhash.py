"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

A fingerprint bit is 1 where over half of the text's word shingles have it set in
their XXH64. Equal fingerprints are merged first. Two fingerprints within
``max_bits`` differing bits agree on at least two of ``max_bits + 2`` bit ranges, so every pair of ranges makes
one candidate table, and only fingerprints equal on both ranges are compared.

The comparison is bit-sliced. A table's sorted fingerprints are stored as 64 bit planes,
so that XOR of a plane with itself shifted by d compares all rows with their d-th
neighbour at once. Carry-save counters add up the differing bits of 64 pairs per machine
word, and words whose pairs all exceed the radius are abandoned. Rows already joined are
not compared again, and each bucket returns the edges of a spanning forest, never all its pairs.
Buckets of more than ``BUCKET`` fingerprints are cut into parts, and every two parts meet.

Defined results: null and empty texts have fingerprint zero and are linked like any
other; documents without an id are left out; rows that repeat an id count as versions of one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixcast.llm.components import connected_components
from fixcast.llm.text import stored

BUCKET = 4096
#: Planes compared between two looks at which words can be abandoned.
PLANES = 8


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of ``text`` over ``shingle``-word shingles, as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()  # bytes: ASCII white space and letters only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    stops = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    starts = np.concatenate([[0], ends[: n - 1] + 1])
    hashed = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)), np.uint64, n
    )
    return int(np.packbits(_bit_counts(hashed) * 2 > n).view(">i8")[0])


def _bit_counts(hashed: np.ndarray) -> np.ndarray:
    """How many of ``hashed`` have each bit set, highest bit first."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashed), 1 << 16):
        part = hashed[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return counts


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc, version, fp`` for every row with an id; the version is the text's hash."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    ids, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    return docs.where(ids.isNotNull()).select(ids.alias("doc"), F.xxhash64(text).alias("version"), simhash(text).alias("fp"))


def _shifted(planes: np.ndarray, words: np.ndarray, by: int) -> np.ndarray:
    """The given words of ``planes`` as they are ``by`` rows further on."""
    skip, bits = divmod(by, 64)
    low = planes[:, words + skip]
    return low if not bits else (low >> np.uint64(bits)) | (planes[:, words + skip + 1] << np.uint64(64 - bits))


def _within(planes: np.ndarray, live: np.ndarray, by: int, radius: int) -> np.ndarray:
    """The bits of ``live`` whose row and its ``by``-th neighbour differ in at most ``radius`` bits."""
    found, words = np.zeros_like(live), np.flatnonzero(live)
    open_pairs = live[words]
    counter = np.zeros((radius.bit_length(), len(words)), np.uint64)
    over = ~open_pairs
    for first in range(0, 64, PLANES):
        part = planes[first : first + PLANES]
        for carry in part[:, words] ^ _shifted(part, words, by):
            for digit in range(len(counter)):
                counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            over |= carry
        # a radius just below a power of two is exceeded exactly when the counter overflows
        stays = over != np.uint64(0xFFFFFFFFFFFFFFFF)
        words, over, counter = words[stays], over[stays], counter[:, stays]
        if not len(words):
            return found
    found[words] = ~over & live[words]
    return found


def link_bucket_rows(run: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join all fingerprints of equal ``run`` (sorted) linked within ``radius``."""
    if radius + 1 & radius:
        raise ValueError("the radius must be one less than a power of two")
    n = len(fp)
    pad = -n % 64
    bits = np.unpackbits(fp.astype("<i8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.packbits(np.pad(bits, ((0, pad), (0, 0))).T.copy(), axis=1, bitorder="little").view(np.uint64)
    longest = int(np.diff(np.flatnonzero(np.r_[True, run[1:] != run[:-1], True])).max())
    planes = np.pad(planes, ((0, 0), (0, longest // 64 + 2)))
    root = np.arange(n)
    for by in range(1, longest):
        apart = (run[:-by] == run[by:]) & (root[:-by] != root[by:])
        if not apart.any():
            continue
        live = np.packbits(np.pad(apart, (0, n + pad - len(apart))), bitorder="little").view(np.uint64)
        near = np.unpackbits(_within(planes, live, by, radius).view(np.uint8), bitorder="little")
        for i in np.flatnonzero(near).tolist():
            a, b = i, i + by
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        if near.any():
            while (root[root] != root).any():
                root = root[root]
    joined = np.flatnonzero(root != np.arange(n))
    return fp[joined], fp[root[joined]]


def _linker(radius: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            bucket = rows["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(rows) else 0
            rest = rows.iloc[whole:]
            yield from _edges(rows.iloc[:whole], radius)
        if rest is not None:
            yield from _edges(rest, radius)

    return link


def _edges(rows: pd.DataFrame, radius: int) -> Iterator[pd.DataFrame]:
    """Buckets of similar length go together, so that short ones don't wait for long ones."""
    if not len(rows):
        return
    bucket, fp = rows["bucket"].to_numpy(), rows["fp"].to_numpy()
    _, at, size = np.unique(bucket, return_inverse=True, return_counts=True)
    scale = np.ceil(np.log2(size))[at]
    for s in np.unique(scale[scale > 0]):
        a, b = link_bucket_rows(bucket[scale == s], fp[scale == s], radius)
        yield pd.DataFrame({"a": a, "b": b})


def candidate_rows(prints: DataFrame, radius: int) -> DataFrame:
    """``bucket, fp``: each fingerprint once per pair of bit ranges, and large buckets cut up."""
    edges = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    ranges = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(ranges, 2))]
    fp = F.col("fp")
    keys = F.array(*[F.xxhash64(F.lit(i), fp.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    rows = prints.select("fp", F.explode(keys).alias("bucket"))
    large = rows.groupBy("bucket").count().where(F.col("count") > BUCKET)
    parts = F.ceil(F.col("count") * 2 / BUCKET).cast("int")
    rows = rows.join(large.select("bucket", parts.alias("parts")), "bucket", "left")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("own"))
    cut = (
        rows.where("parts is not null").withColumn("own", own).withColumn("other", F.explode(others))
        .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fp")
    )
    return rows.where("parts is null").select("bucket", "fp").unionByName(cut)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``doc, version, fp, component, group`` per row: the smallest id reachable over links of
    ``max_bits`` or fewer, and a fingerprint that names the group, as one id can be the smallest of several."""
    rows = stored(fingerprints(docs, id_col, text_col, shingle))
    prints = stored(rows.groupBy("fp").agg(F.min("doc").alias("least"), F.count("*").alias("n")))
    near = candidate_rows(prints, max_bits).repartition("bucket").sortWithinPartitions("bucket")
    roots = stored(connected_components(near.mapInPandas(_linker(max_bits), "a long, b long")))
    roots = roots.unionByName(roots.select(F.col("component").alias("node"), "component").distinct())
    named = prints.join(roots, prints["fp"] == roots["node"], "left").select("fp", "least", "n", "component")
    groups = named.where("component is not null").groupBy("component").agg(F.min("least").alias("first"))
    # a fingerprint that one row alone has needs no lookup: its component is the row itself
    shared = (
        named.where("n > 1 or component is not null").join(groups, "component", "left")
        .select("fp", F.coalesce("first", "least").alias("first"), F.coalesce("component", "fp").alias("root"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).cast("int"))
    return salted.join(shared, ["fp", "salt"], "left").select(
        "doc", "version", "fp", F.coalesce("first", "doc").alias("component"), F.coalesce("root", "fp").alias("group")
    )


#: Rows of one fingerprint are spread over so many join keys.
SALTS = 16


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """One row of each group of near duplicates: of the rows with the smallest id, the text with the smallest hash.

    Rows without an id stay.
    """
    found = near_duplicates(docs, id_col, text_col, **limits)
    texts = stored(found.groupBy("doc", "version").agg(F.min("component").alias("component"), F.min("group").alias("group"), F.count("*").alias("n")))
    heads = texts.where("doc = component")
    several = heads.groupBy("group").agg(F.min("version").alias("first"), F.max("version").alias("last")).where("first != last")
    others = heads.join(several, "group").where("version != first")
    gone = texts.where("doc != component").select("doc", "version").unionByName(others.select("doc", "version"))
    repeated = stored(heads.where("n > 1").select("doc", "version").join(others.select("doc", "version"), ["doc", "version"], "left_anti"))

    def same(table: DataFrame):
        return (docs[id_col] == table["_doc"]) & (F.xxhash64(docs[text_col]) == table["_version"])

    if repeated.isEmpty():
        gone = gone.toDF("_doc", "_version").hint("shuffle_hash")
        return docs.join(gone, same(gone), "left_anti")
    gone, repeated = gone.unionByName(repeated).toDF("_doc", "_version").hint("shuffle_hash"), repeated.toDF("_doc", "_version")
    return docs.join(gone, same(gone), "left_anti").unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, text_col]))
