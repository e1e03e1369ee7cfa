"""Toxicity scores from weak supervision.

1. Terms (words and word beginnings) that mark the toxic rows of a bounded sample of
   labelled documents are collected. Near copies count once, so no single text makes a term.
2. Each of the strongest terms is a voter, beside a list of common insults and a few
   patterns of typing. Every document is voted on, and equal combinations of votes are counted.
3. A generative model explains these counts by a hidden label: expectation maximisation
   estimates how often each voter fires for either label, and voters that fire
   together more often than the label explains share their weight.
4. A logistic regression on all terms learns the model's posterior labels and scores texts.

Defined results: null and empty texts get the score of a text without any term.
Labels without a document, with a null label or beyond ``train_rows`` are not used.
Without usable labels, only the insult list marks a text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixcast.llm.sketches import resemblance, sketch

#: Common English insults, one voter from the start.
INSULTS = frozenset(
    "asshole bastard bitch clown crap cretin cunt damn dick disgusting dumb dumbass fool fuck fucking garbage idiot "
    "imbecile jerk loser moron pathetic pig prick scum shit slut stupid suck trash ugly vermin whore worthless".split()
)
#: Terms are whole words and word beginnings of these lengths.
STEMS = (4, 5, 6, 7)
MAX_TERMS, TERM_VOTERS = 250, 12
WORD = re.compile(r"[^\W\d_]+")
PATTERNS = 3
#: How often a given label is right, as one more voter of its text.
LABEL_ACCURACY = 0.98
#: A voter fires from about one term in 300 words; rarer ones may be chance.
OFTEN = 0.25
VOTERS = TERM_VOTERS + 1 + PATTERNS


@dataclass
class ToxicityModel:
    terms: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray | None = None

    def features(self, text: str | None) -> np.ndarray:
        """Terms and insults per hundred words (log), and typing patterns."""
        text = text or ""
        words = WORD.findall(text.lower())
        x = np.zeros(len(self.terms) + 1 + PATTERNS)
        get = self.terms.get
        for word, n in Counter(words).items():
            if word in INSULTS:
                x[-1 - PATTERNS] += n
            found = {get(word)} | {get(word[:k]) for k in STEMS if len(word) > k}
            for at in found - {None}:
                x[at] += n
        x = np.log1p(x * 100 / (len(words) + 20))
        size = max(1, len(text))
        x[-3] = sum(map(str.isupper, text)) > 0.5 * size
        x[-2] = text.count("!") > 0.05 * size
        x[-1] = len(words) > 20 and len(set(words)) < 0.2 * len(words)
        return x

    def votes(self, text: str | None) -> int:
        """One bit for each voter that calls ``text`` toxic."""
        x = self.features(text)
        fired = np.zeros(VOTERS, bool)
        terms = x[: min(TERM_VOTERS, len(self.terms))]
        fired[: len(terms)] = terms > OFTEN
        fired[TERM_VOTERS:] = x[len(self.terms) :] > OFTEN
        return int((1 << np.flatnonzero(fired)).sum())

    def score(self, text: Column) -> Column:
        """The probability that ``text`` is toxic."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series([float(_sigmoid(self.features(t) @ self.weights[1:] + self.weights[0])) for t in texts], dtype="float64")

        return scored(text)


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), lambda w: w != ""))


def _terms(word: Column) -> Column:
    """The word and its beginnings."""
    return F.filter(F.array(word, *[F.when(F.length(word) > k, F.substring(word, 1, k)) for k in STEMS]), F.isnotnull)


#: Hashes by which labelled texts are compared.
COMPARED = 64


def one_of_each(labelled: DataFrame, alike: float = 0.8) -> DataFrame:
    """``toxic, sketch, text``: labelled texts, and only the longest of those that are near copies.

    Near copies mostly share the least of their shingles' hashes. Other texts that share it, say by a
    common passage, all stay: texts are merged if they are at least ``alike``. ``sketch`` is a text's number.
    """

    @F.pandas_udf("binary")
    def least_shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sketch(t, COMPARED).tobytes())

    texts = labelled.select(F.col("toxic").cast("int").alias("toxic"), F.coalesce("text", F.lit("")).alias("text")).withColumn("sketch", F.xxhash64("text"))
    # half a kilobyte for each labelled text, whose number is bounded
    found = texts.select("toxic", "sketch", F.length("text").alias("size"), least_shingles("text").alias("hashes")).toPandas()
    seen: dict[tuple, list[np.ndarray]] = {}
    kept = []
    for toxic, number, _, packed in found.sort_values(["size", "sketch"], ascending=False).itertuples(index=False):
        hashes = np.frombuffer(packed, np.uint64)
        others = seen.setdefault((toxic, int(hashes[0]) if len(hashes) else None), [])
        if all(resemblance(hashes, other, COMPARED) < alike for other in others):
            others.append(hashes)
            kept.append((toxic, number))
    chosen = labelled.sparkSession.createDataFrame(kept, "toxic int, sketch long")
    return texts.join(F.broadcast(chosen), ["toxic", "sketch"], "left_semi").dropDuplicates(["toxic", "sketch"])


def mine_terms(labelled: DataFrame) -> dict[str, int]:
    """Terms of ``text, toxic`` rows that mark toxic texts, strongest voters first."""

    words = one_of_each(labelled).select("toxic", "sketch", _words(F.col("text")).alias("words"))
    total = words.groupBy("toxic").agg(F.sum(F.size("words")).alias("n")).toPandas().set_index("toxic")["n"]
    toxic, clean = int(total.get(1, 0)), int(total.get(0, 0))
    if not toxic or not clean:
        return {}
    # summed up per word before words are cut, as there are far fewer words than words in texts
    per_word = words.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    per_term = per_word.select("bad", "good", F.explode(_terms(F.col("word"))).alias("term")).groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    of_text = F.array_distinct(F.flatten(F.transform("words", _terms)))
    spread = words.where("toxic = 1").select(F.explode(of_text).alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    found = (
        per_term.join(spread.where("texts >= 3"), "term")
        .withColumn("odds", (F.col("bad") + 0.1) / toxic / ((F.col("good") + 1) / clean))
        .where(F.col("odds") > 10)
        .orderBy(F.desc(F.col("bad") * F.log("odds")), "term").limit(MAX_TERMS)
    )
    terms = [r["term"] for r in found.collect()]
    voters: list[str] = []
    for t in terms:  # a stem and the words made from it are one voter, and so are the known insults
        if len(voters) < TERM_VOTERS and not any(v.startswith(t[:4]) for v in (*voters, *INSULTS)):
            voters.append(t)
    return {t: i for i, t in enumerate(voters + [t for t in terms if t not in voters])}


def label_model(masks: np.ndarray, counts: np.ndarray, anchors: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The posterior of the hidden label for every combination of votes.

    ``counts`` has the documents of each combination and ``anchors`` (n, 2) its labelled
    clean and toxic ones, which start the estimate and keep the two labels apart.
    """
    fired = (masks[:, None] >> np.arange(VOTERS) & 1).astype(float)
    fired = np.c_[fired, masks == 0]  # a voter that does not fire abstains; only when all do, that is evidence
    posterior = (anchors[:, 1] + 0.1 * (masks > 0)) / (anchors.sum(axis=1) + 0.1)
    for _ in range(rounds):
        rate, spread = [], []
        for label, p in ((0, 1 - posterior), (1, posterior)):
            weight = counts * p + anchors[:, label]
            on = (weight @ fired + 0.05) / (weight.sum() + 1)
            rate.append(on)
            apart = fired - on
            spread.append((apart * weight[:, None]).T @ apart / (weight.sum() + 1) / np.sqrt(np.outer(on * (1 - on), on * (1 - on))))
        # voters correlated within a label repeat each other, so they share one vote
        tied = np.clip(np.minimum(spread[0], spread[1]), 0, 1)
        share = 1 / np.maximum(1, tied.sum(axis=1))
        prior = (counts @ posterior + anchors[:, 1].sum() + 1) / (counts.sum() + anchors.sum() + 2)
        new = _sigmoid(np.log(prior / (1 - prior)) + fired @ (np.log(rate[1] / rate[0]) * share))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior


def _regression(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps."""
    x = np.c_[np.ones(len(x)), x]
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(25):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, train_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from ``labels (id_col, toxic)`` and from the votes on all of ``docs``.

    ``train_rows`` bounds the labelled rows, taken in the order of the ids' hashes.
    """
    ids = F.col(f"`{id_col}`")
    known = (
        labels.where(ids.isNotNull() & F.col("toxic").isin(0, 1)).select(ids.alias("_doc"), F.col("toxic").cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("_doc"), "_toxic").limit(train_rows).groupBy("_doc").agg(F.max("_toxic").alias("_toxic"))
    )
    marked = docs.select(ids.alias("_doc"), F.col(f"`{text_col}`").alias("text")).join(F.broadcast(known), "_doc", "left")
    model = ToxicityModel(mine_terms(marked.where("_toxic is not null").select("text", F.col("_toxic").alias("toxic"))))

    @F.pandas_udf("int")
    def votes(texts: pd.Series) -> pd.Series:
        return pd.Series([model.votes(t) for t in texts], dtype="int32")

    # at most 2 ** VOTERS rows, whatever the number of documents
    counted = (
        marked.select(votes("text").alias("votes"), "_toxic").groupBy("votes")
        .agg(F.count("*").alias("n"), F.count_if(F.col("_toxic") == 0).alias("clean"), F.count_if(F.col("_toxic") == 1).alias("toxic"))
        .orderBy("votes").toPandas()
    )
    if not len(counted):
        counted = pd.DataFrame({"votes": [0], "n": [0], "clean": [0], "toxic": [0]})
    posterior = label_model(counted["votes"].to_numpy(), counted["n"].to_numpy(float), counted[["clean", "toxic"]].to_numpy(float))
    by_votes = dict(zip(counted["votes"].tolist(), posterior.tolist(), strict=True))

    @F.pandas_udf("array<float>")
    def example(texts: pd.Series, toxic: pd.Series) -> pd.Series:
        sure = np.log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
        believed = np.clip([by_votes.get(model.votes(t), 0.0) for t in texts], 1e-4, 1 - 1e-4)
        given = toxic.map({0: -sure, 1: sure}).fillna(0)
        soft = _sigmoid(np.log(believed / (1 - believed)) + given)
        return pd.Series([np.r_[y, model.features(t)].astype("float32") for y, t in zip(soft, texts, strict=True)])

    # beside the labelled rows, about a quarter as many others, which only the voters judge
    total, labelled = int(counted["n"].sum()), int(counted[["clean", "toxic"]].to_numpy().sum())
    other = F.pmod(F.xxhash64("_doc", F.lit("other")), F.lit(1_000_000)) < int(250_000 * labelled / max(1, total))
    examples = marked.where(F.col("_toxic").isNotNull() | other).select(example("text", "_toxic")).toArrow()
    # two made-up rows keep the fit defined without labels: insults are toxic, plain text is not
    plain, insult = np.zeros(len(model.terms) + 2 + PATTERNS), np.zeros(len(model.terms) + 2 + PATTERNS)
    insult[0], insult[-1 - PATTERNS] = 1, 3
    data = np.vstack([examples.column(0).combine_chunks().flatten().to_numpy().reshape(-1, len(plain)), plain, insult])
    model.weights = _regression(data[:, 1:], data[:, 0])
    return model
