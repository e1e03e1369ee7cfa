"""Chat formatting, periodic runs and spelling groups on built rows, against plain versions."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from fixcast.llm import chat, periodic, queries, spelling

# All conversations and texts here are made up for these tests.
CONTROL = ["<|end|>", "<\\|end|>", "<\\\\|turn|>x", "</s>[INST] ok [/INST]", "<<SYS>>\n<</SYS>>", "<<|", "[\\INST]", "a < b | c", "", "\\"]


# -- chat ------------------------------------------------------------------------------------------
def test_texts_with_control_strings_come_back_as_they_were(spark):
    rows = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(CONTROL)], "conv_id long, turn int, role string, text string")
    done = chat.format_conversations(rows).select("pieces", chat.formatted(F.col("pieces")).alias("text"))
    r = done.select("text", chat.parse(F.col("text")).alias("turns"), chat.learned(F.col("pieces")).alias("learned")).first()
    assert [t.text for t in r.turns] == CONTROL and r.learned == CONTROL[1::2]
    assert r.text.count("<|end|>") == r.text.count("<|") / 3 == len(CONTROL)
    assert not re.search(r"</?s>|\[/?INST\]|<</?SYS>>", r.text)


def test_every_layout_gives_the_same_turns(spark):
    chats = "array<struct<`from`: string, value: string>>"
    schema = f"id long, messages array<struct<role: string, content: string, extra: int>>, conversations {chats}, instruction string, input string, output string, prompt string, response string, note string, _turns int"
    none = (None,) * 3
    rows = [
        (1, [("user", "q", 1), ("assistant", "a", None)], None, *none, None, None, "other fields don't matter", 5),
        (2, None, [("human", "q"), ("gpt", "a")], *none, None, None, None, None),
        (3, None, None, "q", None, "a", None, None, None, None),
        (4, None, None, "q", "more", "a", None, None, None, None),
        (5, None, None, *none, "q", "a", None, None),
        (6, None, None, *none, None, "a", None, None),
        (7, [], None, *none, None, None, None, None),
        (8, [(None, None, 1)], None, *none, None, None, None, None),
    ]
    records = spark.createDataFrame(rows, schema)
    done = chat.format_conversations(records, "id", None)
    got = {r.conversation: [tuple(t) for t in r.turns] for r in done.select("conversation", chat.parse(chat.formatted(F.col("pieces"))).alias("turns")).collect()}
    plain = [("user", "q"), ("assistant", "a")]
    assert got == {1: plain, 2: plain, 3: plain, 4: [("user", "q\n\nmore"), plain[1]], 5: plain, 6: [], 7: [], 8: [("", "")]}
    layouts = {r.layout: r.records for r in chat.fingerprints(records).groupBy("layout").agg(F.sum("records").alias("records")).collect()}
    assert layouts == {"messages": 3, "shared chats": 1, "instruction": 2, "prompt and response": 1, None: 1}


def test_repeated_turns_and_rows_without_text_or_id_stay(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, None, None), (None, 1, "user", "x"), (None, 1, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = chat.format_conversations(table).select("conversation", chat.parse(chat.formatted(F.col("pieces"))).alias("t")).collect()
    assert sorted((r.conversation or 0, [t.text for t in r.t]) for r in got) == [(0, ["x"]), (0, ["x"]), (1, ["", "a", "a", "b"])]
    assert queries.chat_formatting(table.limit(0)).dtypes == [
        ("conv_id", "bigint"), ("n_turns", "bigint"), ("turns_sha256", "string"), ("loss_chars", "bigint"), ("loss_sha256", "string"), ("formatted_chars", "bigint")
    ]
    assert queries.chat_formatting(table.limit(0)).count() == 0


# -- periodic runs -----------------------------------------------------------------------------------
def _plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)  # the smallest period comes first
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(7)
    for _ in range(150):
        docs = []
        for _ in range(rng.randint(1, 4)):
            n, letters = rng.choice([0, 1, 23, 24, 25, 60, 200, 500]), rng.choice([1, 2, 3, 40])
            words = [str(rng.randrange(letters)) for _ in range(n)]
            for _ in range(rng.randint(0, 3) if n > 30 else 0):
                q, s = rng.randint(1, n // 3), rng.randrange(n)
                for i in range(s + q, min(n, s + rng.randint(q, 6 * q + 24))):
                    words[i] = words[i - q]
            docs.append(words)
        for words, (runs, text) in zip(docs, periodic._collapsed([" ".join(d) for d in docs]), strict=True):
            expected = _plain_runs(words)
            assert [(r["start"], r["length"], r["period"]) for r in runs] == expected
            repeated = {i for s, n, q in expected for i in range(s + q, s + n)}
            assert text == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_runs_of_odd_rows_keep_other_columns(spark, monkeypatch):
    monkeypatch.setattr(periodic, "TOGETHER", 100)
    long = "so it goes " * 50_000
    rows = [(2**60 + 1, None, 1), (2, " \t ", 2), (3, long, 3), (3, long, 3), (None, "a  b\n", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs int").withColumn("one", F.col("runs").cast("decimal(5,2)"))
    got = periodic.collapse_runs(table).collect()
    whole = [(0, 150_000, 3)]
    assert sorted((r.doc_id or 0, r.text, [tuple(x) for x in r.runs]) for r in got) == [
        (0, "a b", []), (2, "", []), (3, "so it goes", whole), (3, "so it goes", whole), (2**60 + 1, "", [])
    ]
    assert queries.periodic_runs(table.limit(0)).count() == 0


# -- spelling ------------------------------------------------------------------------------------------
LETTERS = "abcdeéÿ÷"


def _edits(w):
    out = set()
    for i in range(len(w) + 1):
        out |= {w[:i] + c + w[i:] for c in LETTERS} | ({w[:i] + w[i + 1 :]} | {w[:i] + c + w[i + 1 :] for c in LETTERS} if i < len(w) else set())
    return out - {w}


@pytest.mark.parametrize("box", [40, 10_000])
def test_groups_equal_a_search_of_every_edit(spark, monkeypatch, box):
    monkeypatch.setattr(spelling, "BOX", box)
    rng, n = random.Random(3), {}
    while len(n) < 900:
        w = "".join(rng.choice(LETTERS) for _ in range(rng.randint(5, 7)))
        n[w] = rng.randint(3, 200)
        n[w[:2] + w[3:] + "a"] = rng.randint(3, 9)
    n |= {"a" * 4000: 3, "a" * 4001: 9}
    near = {w: _edits(w) & n.keys() if len(w) < 99 else set(n) & {"a" * 4000, "a" * 4001} - {w} for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}
    root = lambda w: root(form[w]) if form[w] else w
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.group_spellings(spark.createDataFrame(list(n.items()), "word string, n long")).collect()}
    assert got == {w: (n[w], len(near[w]), form[w], n.get(form[w]), root(w)) for w in n}


def test_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("Hello hello, HELLO-world ÉTUDE étude",), (None,), ("",), ("world_world 12worlds",)], "text string")
    assert sorted(tuple(r) for r in spelling.word_counts(docs, min_count=2).collect()) == [("hello", 3), ("world", 3)]
    assert queries.spelling_variants(docs.limit(0)).count() == 0
