"""Mix documents to target shares of tokens by source, language and topic.

Token counts are summed by stratum, and iterative proportional fitting rakes these sums until
every source, language and topic holds its target share of the kept tokens. A
stratum's kept share of its tokens is the probability with which each of its documents stays.

Every source, language and topic is a stratum of its own. Small tables of sums are raked in
memory, and those of more than ``DENSE`` cells as a Spark table, with the same result.
Topics are clusters of word profiles, fitted by k-means on all texts.

Defined results: null is a value like any other. A document's draw depends on its id and
text alone, so repeated rows stay or go together. Texts without words count one token,
the one that ends every text.
Targets for values that no document has are left out, and the others scaled to a sum of one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixcast.llm.joins import lookup
from fixcast.llm.packing import WordTokenizer, default_tokenizer
from fixcast.llm.text import stored

STRATA = ("source", "lang", "topic")
TOPICS = 8
PROFILE = 512
DENSE = 1 << 20
#: Topics are found once no centre, of length one, moves further than this.
SETTLED = 1e-3
#: Words whose number of tokens a Python worker remembers, about 150 bytes each, and texts measured together.
REMEMBERED, TOGETHER = 300_000, 2000
#: One word hash of a stored profile and how often it is used, damped.
ENTRY = np.dtype([("at", "<u2"), ("used", "<f2")])


class _Words:
    """Measures texts by their distinct words, each looked up once for many texts.

    The first ``REMEMBERED`` words met, which hold the frequent ones, stay known; others are encoded
    again when they come back. So memory is bounded however many words a corpus has.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = WordTokenizer(tokenizer)
        self.known: dict[str, int] = {}  # tokens * PROFILE + place

    def _met(self, words: list[str]) -> np.ndarray:
        """``tokens * PROFILE + place`` of each of the distinct ``words``."""
        found = list(map(self.known.get, words))
        new = [i for i, value in enumerate(found) if value is None]
        tokens = self.tokenizer.lengths([words[i] for i in new])
        for i, n in zip(new, tokens, strict=True):
            found[i] = n * PROFILE + zlib.crc32(words[i].encode()) % PROFILE
        for i in new[: REMEMBERED - len(self.known)]:
            self.known[words[i]] = found[i]
        return np.array(found, np.int64)

    def measure(self, texts: pa.Array) -> Iterator[tuple[int, bytes]]:
        """Tokens of each text with the one that ends it, and its profile: how often it uses words, damped."""
        for start in range(0, len(texts), TOGETHER):
            words = self.tokenizer.split(texts.slice(start, TOGETHER))
            per_text, coded = np.diff(words.offsets.to_numpy()), words.flatten().dictionary_encode()
            met = self._met(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            row = np.repeat(np.arange(len(per_text)), per_text)
            tokens = np.bincount(row, met // PROFILE, len(per_text)).astype(np.int64) + 1
            used = np.bincount(row * PROFILE + met % PROFILE, minlength=len(per_text) * PROFILE)
            cells = np.flatnonzero(used)
            entries = np.empty(len(cells), ENTRY)
            entries["at"], entries["used"] = cells % PROFILE, np.sqrt(used[cells])
            ends = np.searchsorted(cells, np.arange(len(per_text) + 1) * PROFILE)
            for n, first, last in zip(tokens.tolist(), ends, ends[1:], strict=False):
                yield n, entries[first:last].tobytes()


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> _Words:
    return _Words(tokenizer)


def _vectors(profiles: pd.Series, weights: np.ndarray) -> np.ndarray:
    """Stored profiles as rows of length one, with weighted words."""
    entries = np.frombuffer(b"".join(profiles), ENTRY)
    x = np.zeros((len(profiles), PROFILE), np.float32)
    x[np.repeat(np.arange(len(profiles)), [len(p) // ENTRY.itemsize for p in profiles]), entries["at"]] = entries["used"]
    x *= weights.astype(np.float32)
    return x / (np.linalg.norm(x, axis=1, keepdims=True) + 1e-9)


def _summed(rows: DataFrame, part, size: int) -> np.ndarray:
    """The sum of ``part(profiles)``, an array of ``size`` numbers, over all rows."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            total += part(batch["profile"])
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})

    total = np.zeros(size)
    for r in rows.select("profile").mapInPandas(sums, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).collect():
        total[r["at"]] = r["n"]
    return total


def _next_centre(rows: DataFrame, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """A text drawn with a chance that grows with its distance from all ``centres``; copies count once."""

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _vectors(batch["profile"], weights)
            far = 1 - (x @ centres.T).max(axis=1, initial=0)
            scrambled = batch["version"].to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 * (2 * len(centres) + 1) % 2**64)
            wait = -np.log((scrambled.astype(float) + 1) / 2.0**64.001) / np.maximum(far, 1e-9)
            wait[(far < 1e-4) | ~x.any(axis=1)] = np.inf
            if len(batch) and np.isfinite(wait.min()):
                yield batch.iloc[[wait.argmin()]].assign(wait=wait.min())

    first = rows.select("version", "profile").mapInPandas(draw, "version long, profile binary, wait double").orderBy("wait", "version").limit(1)
    return _vectors(pd.Series([bytes(r["profile"]) for r in first.collect()], dtype=object), weights)


def fit_topics(rows: DataFrame, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Word weights and topic centres of all ``rows (version, profile)``."""
    counts = _summed(rows, lambda p: np.r_[(_vectors(p, np.ones(PROFILE)) > 0).sum(axis=0), len(p)], PROFILE + 1)
    weights = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.1
    centres = np.zeros((0, PROFILE))
    while len(centres) < TOPICS and len(found := _next_centre(rows, weights, centres)):
        centres = np.vstack([centres, found])
    if not len(centres):
        return weights, np.zeros((1, PROFILE))
    for _ in range(rounds):
        before = centres

        def members(profiles: pd.Series, centres: np.ndarray = before) -> np.ndarray:
            x = _vectors(profiles, weights)
            return (np.eye(len(centres), dtype=np.float32)[(x @ centres.T).argmax(axis=1)].T @ x).ravel()

        sums = _summed(rows, members, centres.size).reshape(centres.shape)
        sums = np.where(sums.any(axis=1, keepdims=True), sums, centres)
        centres = np.round(sums / (np.linalg.norm(sums, axis=1, keepdims=True) + 1e-9), 6)
        if np.linalg.norm(centres - before, axis=1).max() < SETTLED:
            break
    return weights, centres


def rake(tokens: np.ndarray, targets: list[np.ndarray], keep: float, rounds: int = 100) -> np.ndarray:
    """Scale the table ``tokens`` to each axis's target shares; no cell keeps more than it has."""
    kept, total = tokens * keep, tokens.sum() * keep
    for _ in range(rounds):
        before = kept
        for axis, share in enumerate(targets):
            others = tuple(a for a in range(tokens.ndim) if a != axis)
            now = kept.sum(axis=others)
            factor = np.divide(share * total, now, out=np.ones_like(now), where=now > 0)
            shape = [-1 if a == axis else 1 for a in range(tokens.ndim)]
            kept = np.minimum(kept * factor.reshape(shape), tokens)
        if np.abs(kept - before).max() <= 1e-9 * max(total, 1):
            break
    return kept


def target_shares(cells: DataFrame, name: str, given: dict, power: float) -> DataFrame:
    """``value, share`` for every value of ``name``: its target, or its part of what the targets leave.

    Those parts are in proportion to ``tokens ** power``: below 1, small groups gain on large ones.
    """
    kind = cells.schema[name].dataType.simpleString()
    wanted = cells.sparkSession.createDataFrame(list(given.items()), f"value {kind}, given double").select(F.struct("value").alias("value"), "given")
    sums = cells.groupBy(F.struct(F.col(name).alias("value")).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("free"))
    sums = stored(sums.join(wanted, "value", "left"))
    total = sums.agg(F.sum("given").alias("given"), F.sum(F.when(F.col("given").isNull(), F.col("free"))).alias("free")).first()
    taken, free = total["given"] or 0.0, total["free"] or 0.0
    rest = max(0.0, 1 - taken) if free else 0.0
    share = F.coalesce("given", F.col("free") * (rest / max(free, 1e-9))) / max(taken + rest, 1e-9)
    return sums.select("value", share.alias("share"))


def rake_table(cells: DataFrame, shares: dict[str, DataFrame], keep: float, rounds: int = 100) -> DataFrame:
    """``cells`` with ``kept``, as ``rake`` finds it, for tables of any size."""
    total = (cells.agg(F.sum("tokens")).first()[0] or 0) * keep
    cells = cells.withColumn("kept", F.col("tokens") * keep)
    for _ in range(rounds):
        cells = cells.withColumn("before", F.col("kept"))
        for name, share in shares.items():
            cells = cells.withColumn("value", F.struct(F.col(name).alias("value")))
            now = cells.groupBy("value").agg(F.sum("kept").alias("now")).join(share, "value")
            factor = now.select("value", F.when(F.col("now") > 0, F.col("share") * total / F.col("now")).otherwise(1.0).alias("factor"))
            cells = stored(cells.join(factor, "value").withColumn("kept", F.least(F.col("kept") * F.col("factor"), "tokens")).drop("value", "factor"))
        if (cells.agg(F.max(F.abs(F.col("kept") - F.col("before")))).first()[0] or 0) <= 1e-9 * max(total, 1):
            break
    return cells.drop("before")


def mixing_plan(
    docs: DataFrame,
    targets: dict[str, dict[str | None, float]] | None = None,
    keep: float = 0.8,
    power: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
) -> DataFrame:
    """One row per document: its strata, tokens, probability to stay, and whether it does.

    ``targets`` gives shares by value for ``source``, ``lang`` or ``topic``. Values without
    a target divide the rest by their present shares, flattened by ``power``. ``keep`` is the
    share of all tokens to keep. ``tokenizer`` is a file as for ``packing.pack``.
    """
    tokenizer = tokenizer or default_tokenizer()

    @F.arrow_udf("tokens long, profile binary")
    def measured(texts: pa.Array) -> pa.Array:
        tokens, profiles = zip(*_words(tokenizer).measure(texts), strict=True) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(profiles, pa.binary())], ["tokens", "profile"])

    text = F.col(f"`{text_col}`")
    draw = F.pmod(F.xxhash64(F.lit("mix"), F.col(f"`{id_col}`"), text), F.lit(1 << 40)) / F.lit(1 << 40)
    rows = stored(
        docs.select(F.col(f"`{id_col}`").alias("doc"), "source", "lang", draw.alias("draw"), F.xxhash64(text).alias("version"), measured(text).alias("m"))
        .select("doc", "version", "draw", "source", "lang", "m.tokens", "m.profile")
    )
    weights, centres = fit_topics(rows)

    @F.pandas_udf("string")
    def topic(profiles: pd.Series) -> pd.Series:
        return pd.Series([f"topic{k}" for k in (_vectors(profiles, weights) @ centres.T).argmax(axis=1)], dtype=object)

    rows = rows.select("doc", "version", "draw", "source", "lang", topic("profile").alias("topic"), "tokens")
    cells = stored(rows.groupBy(*STRATA).agg(F.sum("tokens").cast("double").alias("tokens")))
    shares = {name: target_shares(cells, name, (targets or {}).get(name, {}), power) for name in STRATA}
    chances = _raked(cells, shares, keep).select(F.struct(*STRATA).alias("stratum"), (F.col("kept") / F.col("tokens")).alias("probability"))
    found = lookup(rows.withColumn("stratum", F.struct(*STRATA)), chances, ["stratum"], "doc")
    return found.withColumn("kept", F.col("draw") < F.col("probability")).drop("stratum", "draw")


def _raked(cells: DataFrame, shares: dict[str, DataFrame], keep: float) -> DataFrame:
    if np.prod([float(share.count()) for share in shares.values()]) > DENSE:
        return rake_table(cells, shares, keep)
    wanted = [{r["value"][0]: r["share"] for r in share.collect()} for share in shares.values()]
    places = [{value: i for i, value in enumerate(share)} for share in wanted]
    tokens, found = np.zeros([len(share) for share in wanted]), cells.select(*STRATA, "tokens").collect()
    at = [tuple(place[value] for place, value in zip(places, r, strict=False)) for r in found]
    for place, r in zip(at, found, strict=True):
        tokens[place] = r["tokens"]
    kept = rake(tokens, [np.array(list(share.values())) for share in wanted], keep) if found else tokens
    schema = cells.select(*STRATA, "tokens", F.col("tokens").alias("kept")).schema
    return cells.sparkSession.createDataFrame([(*r, float(kept[place])) for place, r in zip(at, found, strict=True)], schema)


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **plan) -> DataFrame:
    """The documents of ``docs`` that the mixing plan keeps, each as it was."""
    kept = mixing_plan(docs, id_col=id_col, text_col=text_col, **plan).where("kept")
    kept = kept.select(F.struct("doc", "version").alias("_kept")).distinct().hint("shuffle_hash")
    row = F.struct(F.col(f"`{id_col}`").alias("doc"), F.xxhash64(F.col(f"`{text_col}`")).alias("version"))
    return docs.join(kept, row == kept["_kept"], "left_semi")
