"""Runs: stretches of a text in which the same words return at a fixed distance.

A run of period q repeats q words at least ``REPEATS`` times and has ``LEAST`` words or more. It
is found by seeds that are extended along their diagonal:

- For periods up to k, a run holds two copies of a k-gram that lie q words apart: k is the least
  overlap of a run with itself. k starts at 16 and doubles, and each k covers the periods above k / 2.
- As a k-gram is at least as long as the period, its next occurrence in the document is exactly one
  period away. So neighbouring occurrences are enough, and a text of one repeated word has no more
  pairs than words.
- A seed is extended both ways while words one lag apart agree. The furthest word covered so far is
  kept for each lag, and seeds within it are passed over.

Documents are independent, so nothing is shuffled. Defined results: null and blank texts have
no words and no runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LEAST, REPEATS = 24, 3
#: Words of a run of any period that recur one period later, at least.
SEED = min(max(LEAST, REPEATS * q) - q for q in range(1, LEAST))
#: Texts are searched together until they have so many bytes.
TOGETHER = 1 << 21
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two arrays have in common."""
    done, size, n = 0, 64, min(len(a), len(b))
    while done < n:
        stop = min(n, done + size)
        differs = np.flatnonzero(a[done:stop] != b[done:stop])
        if differs.size:
            return done + int(differs[0])
        done, size = stop, size * 4
    return n


def _mixed(h: np.ndarray) -> np.ndarray:
    """64-bit numbers with all bits stirred, as in SplitMix64; zero does not stay zero."""
    h = h + np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(27))


def _seeds(grams: np.ndarray, places: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
    """Places whose k-gram occurs next ``lag`` words later, as ``(place, lag)`` in order of place.

    Of neighbouring places with one lag only the first is given.
    """
    order = places[np.argsort(grams[places], kind="stable")]
    lag = order[1:] - order[:-1]
    near = (grams[order[1:]] == grams[order[:-1]]) & (lag <= k) & (lag > (k // 2 if k > SEED else 0))
    place, lag = order[:-1][near], lag[near]
    by_place = np.argsort(place)
    place, lag = place[by_place], lag[by_place]
    first = np.ones(len(place), bool)
    first[1:] = (place[1:] != place[:-1] + 1) | (lag[1:] != lag[:-1])
    return zip(place[first].tolist(), lag[first].tolist(), strict=True)


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in documents laid end to end.

    ``words`` holds a number for each word and one of its own after each document; ``sizes`` are
    the documents' lengths with that separator.
    """
    longest_here = np.repeat(sizes - 1, sizes)
    # 64-bit hashes of all k-grams; every seed's words are compared when it is extended
    grams, k, runs = _mixed(words.astype(np.uint64)), 1, []
    while len(grams) > k and (k < SEED or REPEATS * (k + 1) <= sizes.max(initial=0) - 1):
        grams = _mixed(grams[:-k]) + grams[k:]
        k *= 2
        if k < SEED:
            continue
        places = np.flatnonzero(longest_here[: len(grams)] >= (max(LEAST, REPEATS * (k // 2 + 1)) if k > SEED else LEAST))
        covered: dict[int, int] = {}
        for place, lag in _seeds(grams, places, k):
            if place < covered.get(lag, 0):
                continue
            end = place + lag + _agree(words[place:], words[place + lag :])
            start = place - _agree(words[:place][::-1], words[: place + lag][::-1])
            covered[lag] = end - lag
            if end - start >= max(LEAST, REPEATS * lag):
                runs.append((start, end - start, lag))
    return sorted(runs)


def _collapsed(texts: list[str | None]) -> list[tuple[list[dict], str]]:
    """The runs of each text, and the text without their repeats."""
    split = [WORD.findall(t or "") for t in texts]
    sizes = np.array([len(words) + 1 for words in split])
    ends = np.cumsum(sizes)
    numbers, known = pd.factorize(np.array([w for words in split for w in (*words, None)], dtype=object))
    numbers[ends - 1] = len(known) + np.arange(len(split))
    found: list[list[tuple]] = [[] for _ in split]
    for start, length, period in find_runs(numbers, sizes):
        doc = int(np.searchsorted(ends, start, side="right"))
        found[doc].append((start - int(ends[doc] - sizes[doc]), length, period))
    out = []
    for words, runs in zip(split, found, strict=True):
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        text = " ".join(words if not runs else [words[i] for i in np.flatnonzero(kept)])
        out.append(([{"start": s, "length": n, "period": q} for s, n, q in runs], text))
    return out


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs") -> DataFrame:
    """``docs`` with the runs of each text, and the text without what they repeat.

    ``runs_col`` lists ``start, length, period`` in order of start and period, and replaces a
    column of that name. The text becomes its words, joined by spaces, without those that a run
    repeats after its first period. All other columns pass as they are.
    """
    others = [c for c in docs.columns if c not in (text_col, runs_col)]
    rows = docs.select(*[F.col(f"`{c}`") for c in others], F.col(f"`{text_col}`").cast("string").alias(text_col))

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, size = 0, 0
            lengths = pc.fill_null(pc.binary_length(batch.column(len(others))), 0).to_pylist()
            for at, length in enumerate(lengths, 1):
                size += length
                if size >= TOGETHER or at == len(lengths):
                    part = batch.slice(start, at - start)
                    runs, texts = zip(*_collapsed(part.column(len(others)).to_pylist()), strict=True)
                    columns = [*part.columns[: len(others)], pa.array(texts, pa.string()), pa.array(runs, RUNS)]
                    yield pa.RecordBatch.from_arrays(columns, names=[*others, text_col, runs_col])
                    start, size = at, 0

    fields = [*rows.schema.fields, T.StructField(runs_col, from_arrow_type(RUNS))]
    return rows.mapInArrow(collapsed, T.StructType(fields))
