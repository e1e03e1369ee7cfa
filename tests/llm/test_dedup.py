"""Line dedup and SimHash near-dedup against brute force on built rows."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fixcast.llm import components, line_dedup, simhash

SHARED = "A line that many documents share"
SCHEMA = "doc_id long, text string, source string, _row int, _drop int"  # the last two clash with the operator's own names


def _docs(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "s", 1, 2) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def _expected_lines(rows, least=3):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    drop = lambda doc, k: len(k) >= 20 and len(holders[k]) >= least and max(holders[k]) != doc
    return {doc: "\n".join(x for x in (text or "").split("\n") if not drop(doc, key(x))) for doc, text in rows}


def test_shared_lines_stay_in_the_newest_document_only(spark):
    texts = [
        f"{SHARED}\nown text of zero\n{SHARED}", f"  {SHARED.upper()} \t\nshort", SHARED, None, "", "short\nshort",
        "\n\n", f"É{SHARED}", f"é{SHARED}", "\n".join([f"line {i} of a long document" for i in range(200)] + [SHARED]),
    ]
    got = {r.doc_id: r.text or "" for r in line_dedup.dedup_lines(_docs(spark, texts)).collect()}
    assert got == _expected_lines(list(enumerate(texts)))


def test_a_line_that_most_documents_hold_is_counted_apart(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HEAVY_SAMPLE", 1.0)
    monkeypatch.setattr(line_dedup, "HEAVY_LEAST", 3)
    texts = [f"{SHARED}\nthe text that only document {i} has" for i in range(40)]
    lines = line_dedup.line_keys(_docs(spark, texts), "doc_id", "text", 20)
    assert line_dedup._heavy_keys(lines).count() == 1
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(_docs(spark, texts)).collect()}
    assert got == _expected_lines(list(enumerate(texts)))


def test_repeated_rows_count_once_and_rows_without_an_id_stay_whole(spark):
    docs = _docs(spark, [SHARED, SHARED, SHARED, SHARED], [1, 1, 2, None])
    assert [r.text for r in line_dedup.dedup_lines(docs).collect()] == [SHARED] * 4
    assert line_dedup.dedup_lines(docs.limit(0)).columns == docs.columns


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b", "Déjà VU, encore\ta fois", "x y z " * 3000])
def test_fingerprint_is_the_majority_of_the_shingle_hashes(text):
    assert simhash.fingerprint(text) % 2**64 == _plain_fingerprint(text)


def test_bit_planes_find_the_same_groups_as_pairwise_distances():
    rng = np.random.default_rng(8)
    run = np.sort(rng.integers(0, 9, 700))
    centres = rng.integers(-(2**63), 2**63 - 1, 9)
    flips = np.array([sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False)) for _ in run])
    fp = centres[run] ^ flips
    a, b = simhash.link_bucket_rows(run, fp, 3)
    assert (np.bitwise_count((a ^ b).view(np.uint64)) <= 12).all()
    assert _groups(zip(a.tolist(), b.tolist(), strict=True), fp) == _groups(_near_pairs(run, fp), fp)


def _near_pairs(run, fp):
    for i in range(len(fp)):
        near = (np.bitwise_count((fp ^ fp[i]).view(np.uint64)) <= 3) & (run == run[i])
        yield from ((int(fp[i]), int(fp[j])) for j in np.flatnonzero(near))


def _groups(pairs, nodes):
    root = {int(n): int(n) for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in root}


def test_near_duplicates_keep_their_first_document(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(400)]
    base = " ".join(rng.choice(words, 900))
    texts = [base, base.upper(), base + " tail", " ".join(rng.choice(words, 900)), None, "", " ", "other words here"]
    found = {r.doc: (r.fp % 2**64, r.component) for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    assert {d: fp for d, (fp, _) in found.items()} == {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    near = lambda a, b: (found[a][0] ^ found[b][0]).bit_count() <= 3
    expected = _groups([(a, b) for a in found for b in found if near(a, b)], found)
    assert {d: c for d, (_, c) in found.items()} == expected
    kept = simhash.drop_near_duplicates(_docs(spark, [*texts, base], [*range(len(texts)), None]))
    assert {r.doc_id for r in kept.collect()} == set(expected.values()) | {None}
    assert simhash.near_duplicates(_docs(spark, texts).limit(0)).count() == 0


def test_near_duplicates_are_told_apart_by_id_and_text(spark):
    rng = np.random.default_rng(3)
    a, b, c, d = (" ".join(rng.choice([f"w{i}" for i in range(400)], 300)) for _ in range(4))
    rows = [(1, a), (5, a.upper()), (5, b), (7, c), (7, c), (7, c.upper()), (7, d), (8, d)]
    kept = simhash.drop_near_duplicates(_docs(spark, [t for _, t in rows], [i for i, _ in rows])).collect()
    assert sorted((r.doc_id, r.text.lower()) for r in kept) == sorted([(1, a), (5, b), (7, c), (7, d)])


def test_large_buckets_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 8)
    prints = spark.range(64).select(F.expr("shiftleft(1L, cast(id AS INT))").alias("fp"))  # all two bits apart
    rows = simhash.candidate_rows(prints, 3)
    assert rows.groupBy("bucket").count().agg(F.max("count")).first()[0] < 64
    edges = rows.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(simhash._linker(3), "a long, b long")
    assert components.connected_components(edges).count() == 63


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3), (20, 7)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(20, 60)}
