"""Toxicity, mixing, fingerprints and packing on built rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fixcast.llm import mixing, packing, sketches, toxicity

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne") for b in ("ra", "su", "to") for c in ("vin", "zel", "po")]


def _text(rng, n, extra=()):
    words = [*rng.choice(WORDS, n), *extra]
    rng.shuffle(words)
    return " ".join(words)


def test_toxicity_learns_unknown_insults_from_labels(spark):
    # made-up insults: any word that begins with "grumz" marks a toxic text
    rng = np.random.default_rng(5)
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [_text(rng, 60, [f"grumz{w}" for w in rng.choice(WORDS, 3)] if bad else ()) for bad in toxic]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, ""])], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(toxic[:300])] + [(1, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", model.score(F.col("text"))).collect()}
    assert all((scores[i] >= 0.5) == toxic[i] for i in range(300, 400))
    assert scores[400] == scores[401] < 0.5


def test_without_labels_only_plain_insults_count(spark):
    docs = spark.createDataFrame([(1, "you are a stupid idiot"), (2, "a quiet day")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    bad, good = (r[0] for r in docs.orderBy("doc_id").select(model.score(F.col("text"))).collect())
    assert bad > 0.5 > good


def test_only_near_copies_are_merged_before_terms_are_mined(spark):
    rng = np.random.default_rng(8)
    base = _text(rng, 200)
    # a passage that holds the least hash of all texts, so that they are compared
    passage = min((_text(rng, 12) for _ in range(300)), key=lambda t: sketches.sketch(t, 1)[0])
    texts = [f"{passage} {t}" for t in (base, f"{base} more", _text(rng, 60), _text(rng, 40), _text(rng, 50))]
    kept = toxicity.one_of_each(spark.createDataFrame([(t, 1) for t in [*texts, None, None]], "text string, toxic int")).collect()
    assert sorted(r["text"] for r in kept) == sorted([*texts[1:], ""])


def test_documents_are_weighed_by_their_tokens(spark):
    texts = ["Ein sehr langes Wort: Donaudampfschifffahrt, nicht wahr?", "plain words, and more", None, " ", "ÀÉ <|x|> 日本語のテキスト"]
    docs = spark.createDataFrame([(i, t, "s", "l") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    tokenizer = packing.WordTokenizer(packing.default_tokenizer()).tokenizer
    got = {r["doc"]: r["tokens"] for r in mixing.mixing_plan(docs).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}


def test_raking_meets_reachable_targets_and_never_keeps_more_than_there_is():
    tokens = np.array([[600.0, 200.0], [100.0, 100.0]])
    targets = [np.array([0.6, 0.4]), np.array([0.5, 0.5])]
    kept = mixing.rake(tokens, targets, keep=0.4)
    np.testing.assert_allclose(kept.sum(axis=1) / kept.sum(), targets[0], atol=1e-6)
    np.testing.assert_allclose(kept.sum(axis=0) / kept.sum(), targets[1], atol=1e-6)
    assert (kept <= tokens + 1e-9).all()


def test_mixing_lowers_a_source_that_holds_most_tokens(spark):
    rng = np.random.default_rng(2)
    rows = [(i, _text(rng, 30), "big" if i % 10 else None, "en", i) for i in range(2000)] + [(0, None, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, tokens int")
    plan = mixing.mixing_plan(docs, {"source": {"big": 0.5}}, keep=0.15).toPandas()
    shares = plan.assign(kept_tokens=plan["tokens"] * plan["probability"]).groupby("source", dropna=False)["kept_tokens"].sum()
    assert len(plan) == 2001 and shares["big"] / shares.sum() == pytest.approx(0.5, abs=0.02)
    assert mixing.mix(docs, keep=1.0, power=1.0).count() == 2001
    assert mixing.mix(docs.limit(0)).columns == docs.columns


@pytest.mark.parametrize("dense", [mixing.DENSE, 0])
def test_every_source_has_its_own_stratum_and_target(spark, monkeypatch, dense):
    monkeypatch.setattr(mixing, "DENSE", dense)
    docs = spark.range(1200).selectExpr("id AS doc_id", "'one text' AS text", "concat('s', id % 400) AS source", "'en' AS lang")
    plan = mixing.mixing_plan(docs, {"source": {"s7": 0.001, "s399": 0.004, "absent": 0.0}}, keep=0.5).toPandas()
    chance = plan.groupby("source")["probability"].agg(["min", "max"])
    assert (chance["max"] - chance["min"]).max() < 1e-9
    rest = 0.5 * 400 * 0.995 / 398
    assert chance["min"].drop(["s7", "s399"]).to_numpy() == pytest.approx(rest, rel=1e-6)
    assert chance["min"]["s7"] == pytest.approx(0.2, rel=1e-6) and chance["min"]["s399"] == pytest.approx(0.8, rel=1e-6)


def test_copies_of_one_text_leave_room_for_other_topics(spark):
    rng = np.random.default_rng(9)
    texts = ["the same text again"] * 3000 + [" ".join(rng.choice(WORDS[k * 9 : k * 9 + 9], 30)) for k in range(4) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "s", "en") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    topics = mixing.mixing_plan(docs).toPandas().set_index("doc")["topic"].sort_index()
    groups = [set(topics.loc[:2999]), *(set(topics.loc[3000 + 10 * k : 3009 + 10 * k]) for k in range(4))]
    assert len(groups[0]) == 1 and sum(map(len, groups)) == len(set.union(*groups)) >= 5


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_overlap_and_merge():
    rng = np.random.default_rng(3)
    a = _text(rng, 4000)
    b = a[: len(a) // 2] + " " + _text(rng, 2000)
    x, y, sa, sb = sketches.sketch(a), sketches.sketch(b), _shingles(a), _shingles(b)
    assert sketches.resemblance(x, y) == pytest.approx(len(sa & sb) / len(sa | sb), abs=0.1)
    assert sketches.containment(x, y) == pytest.approx(len(sa & sb) / len(sa), abs=0.15)
    assert sketches.distinct(x) == pytest.approx(len(sa), rel=0.2)
    assert (sketches.from_text(sketches.to_text(x)) == x).all()
    assert sketches.resemblance(sketches.sketch(None), sketches.sketch(" ")) == 1.0
    assert sketches.resemblance(sketches.sketch("a b"), sketches.sketch("b a")) == 0.0


def test_every_document_meets_the_next_one(spark):
    texts = {5: "abcdefgh", 9: "XYZ", 2: None, 70: "", 71: "one two three four five six"}
    docs = spark.createDataFrame([*texts.items(), (None, "no id")], "doc_id long, text string")
    got = {r.doc: (r.n_chars, r.edited_sha256) for r in sketches.compare_with_edits(docs).collect()}
    import hashlib

    ids = sorted(texts)
    for i, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        own, other = texts[i] or "", texts[after] or ""
        cut = len(own) // 4
        edited = own[: len(own) - cut] + other[:cut]
        assert got[i] == (len(own), hashlib.sha256(edited.encode()).hexdigest())
    assert len(got) == len(ids) and sketches.compare_with_edits(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("direct", [True, False])
def test_word_by_word_tokens_equal_whole_text_tokens(tokenizer, direct):
    tokenizer.known.clear()
    tokenizer.direct = tokenizer.direct and direct
    odd = ["", "Don't STOP, now. ok.,", "a\x1cb \x85 c　d", "é É ß SS İ", "漢字 12a <|endoftext|> <|ENDOFTEXT|>", "x,\ny.\tz", "…, a …,"]
    for text, ids in zip(odd, tokenizer.encode([t.encode() for t in odd]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_fills_sequences_without_overlap():
    rng = np.random.default_rng(4)
    counts = {int(n): int(c) for n, c in zip(rng.choice(np.arange(1, 101), 40, replace=False), rng.integers(1, 50, 40), strict=True)}
    plan = packing.best_fit(counts, 100)
    used = {}
    for length, total in counts.items():
        runs = plan[plan["length"] == length]
        for rank in range(total):
            run = runs[runs["first"] <= rank].iloc[-1]
            n = rank - run["first"]
            used.setdefault(run["sequence"] + n // run["each"], []).append((run["offset"] + n % run["each"] * length, length))
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 100
    # no two pieces longer than half a sequence can share one
    least = max(sum(n * c for n, c in counts.items()) / 100, sum(c for n, c in counts.items() if n > 50))
    assert len(used) <= 1.05 * least + 1


def test_packing_returns_every_token_once(spark):
    rng = np.random.default_rng(6)
    texts = [_text(rng, n) for n in (3, 3, 40, 400)] + [None, "", "ka"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "ka", 1)], "doc_id long, text string, rank int")
    rows = packing.pack(docs, capacity=64, keep_ids=True).toPandas()
    assert all(zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length for r in rows.itertuples())
    assert (rows.groupby("sequence_id")["length"].sum() <= 64).all()
    assert not rows.duplicated(["sequence_id", "offset"]).any() and rows["doc_id"].isna().sum() == 1
    assert rows[rows["doc_id"].isin([4, 5])]["length"].tolist() == [1, 1]
    assert packing.pack(docs.limit(0)).count() == 0


def test_merged_fingerprints_tell_of_all_texts_of_a_key(spark):
    rng = np.random.default_rng(6)
    texts = [_text(rng, 40) for _ in range(60)]
    rows = [(i, t, None if i % 3 else "a") for i, t in enumerate(texts)] + [(99, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    printed = sketches.fingerprints(docs).join(docs.select(F.col("doc_id").alias("doc"), "kind"), "doc")
    groups = {r["kind"]: r for r in sketches.merge_fingerprints(printed, "kind").collect()}
    shingles = lambda kind: {tuple(w[i : i + 5]) for _, t, k in rows if k == kind for w in [(t or "").split()] for i in range(len(w) - 4)}
    for kind, r in groups.items():
        exact = len(shingles(kind))
        assert r["texts"] == sum(k == kind for *_, k in rows)
        assert sketches.distinct(sketches.from_text(r["fingerprint"])) == pytest.approx(exact, rel=0.25)
    whole = groups["a"]["fingerprint"]
    told = printed.where("kind = 'a'").select(sketches.likeness(F.col("fingerprint"), F.lit(whole)).alias("x")).select("x.*").collect()
    part = 36 / len(shingles("a"))
    assert all(abs(r["resemblance"] - part) < 0.06 and r["containment"] > 0.3 and r["distinct"] == 36 for r in told)
    assert sketches.merge_fingerprints(printed.limit(0), "kind").count() == 0


def test_likeness_follows_the_share_of_common_shingles():
    rng = np.random.default_rng(9)
    words = rng.integers(0, 10**9, 4000).astype(str).tolist()
    for edited in (0, 400, 2000, 4000):
        other = words[: 4000 - edited] + rng.integers(0, 10**9, edited).astype(str).tolist()
        a, b = ({tuple(w[i : i + 5]) for i in range(3996)} for w in (words, other))
        found = sketches.resemblance(*(sketches.sketch(" ".join(w)) for w in (words, other)))
        assert found == pytest.approx(len(a & b) / len(a | b), abs=0.1)


def test_columns_of_texts_hold_the_words_and_tokens_of_single_texts():
    path = packing.default_tokenizer()
    texts = [None, "", " \n", "  A. b.\n", "<|endoftext|> Hi. there", "É. é. x.\x0bq,\x0c", "a\x1cb c\x85d e", "It's, don't. 42", "Été " * 3]
    one = packing.WordTokenizer(path)
    wanted = [len(ids) // 4 + 1 for ids in one.encode([(t or "").encode() for t in texts])]
    for _ in range(2):  # the second time from memory
        assert [tokens for tokens, _ in mixing._words(path).measure(pa.array(texts))] == wanted


def test_new_words_of_many_texts_are_encoded_together(monkeypatch):
    tokenizer = packing.WordTokenizer(packing.default_tokenizer())
    texts = [f"made-up text no. {i}, written for this test." for i in range(50)]
    wanted = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    calls, learn = [], tokenizer.learn
    monkeypatch.setattr(tokenizer, "learn", lambda new: (calls.append(new), learn(new)))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode([t.encode() for t in texts])]
    assert found == wanted
    assert len(calls) == 1


def test_terms_are_counted_in_texts_and_not_only_in_words(spark):
    # made up for the test: "grumbler" and "grumbles" share a beginning in three texts, "zonked" is in two
    bad = ["grumbler grumbles one alpha zonked", "grumbler two beta zonked", "grumbles three gamma"]
    rows = [(t, 1) for t in bad] + [(f"plain{i} words{i} here{i}", 0) for i in range(20)]
    terms = toxicity.mine_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert "grum" in terms and "grumble" in terms and not {"zonked", "zonk", "grumbler"} & set(terms)
