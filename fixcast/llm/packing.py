"""Pack tokenized documents into as few fixed-length sequences as possible.

Best fit is planned over the histogram of piece lengths, not over documents: at most
``capacity`` counts reach the Spark driver, however large the corpus. The plan is a list of runs,
each giving a range of ranks within one length its slots. Pieces are then ranked within
their length and take the slot of their rank.

Only documents longer than a sequence are cut. Defined results: null and empty texts hold
just the closing id. Repeated rows and rows without an id are packed like any other.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixcast.llm.text import stored

#: Words whose token ids a Python worker remembers, about 200 bytes each.
REMEMBERED = 1_000_000
#: Bytes of text whose new words are encoded together.
TOGETHER = 1 << 16
#: Rows ranked together in one task at a time, on average.
RANKED = 50_000


#: Words that such tokenizers leave whole before merging: lower-case Latin letters.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
#: A comma or full stop that ends a word, as a token of its own.
WORD_END = re.compile(rb"[.,](?<=[a-z].)(?=[ \t-\r])")
#: The same for columns of texts, after any plain letter.
COLUMN_WORD_END = r"([a-zß-öø-ÿ])([.,])([ \t-\r])"
PROBES = ["The naïve reader,  paused.", "Où est-il, là. où?", "Straße an a I’m it's 42."]


def _byte_letters() -> dict[int, str]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for
    themselves, the others in order from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + others.index(b)) for b in others}


class WordTokenizer:
    """Token ids of texts, for tokenizers whose tokens never span white space.

    Each distinct word is encoded once and remembered as little-endian 32-bit ids. Where the
    tokenizer lowers case and merges bytes of whole words, as the probes tell, plain words
    go straight to its merges.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge, self.letters = self.tokenizer.model.tokenize, _byte_letters()
        self.known: dict[bytes, bytes] = {}
        self.direct = True
        wanted = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in PROBES]
        found = [np.frombuffer(ids, "<u4").tolist() for ids in self.encode([t.encode() for t in PROBES])]
        if found != wanted:
            self.direct = False
            self.known.clear()

    def words(self, text: bytes) -> list[bytes]:
        """The parts of ``text`` that are encoded one by one."""
        if self.direct and b"<|" not in text:  # special tokens keep their case
            text = WORD_END.sub(rb" \g<0>", text.lower())
        return text.split()

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        held, size = [], 0
        for text in texts:
            held.append(self.words(text))
            size += len(text)
            if size >= TOGETHER:
                yield from self._ids(held)
                held, size = [], 0
        yield from self._ids(held)

    def _ids(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        met = set().union(*texts)
        new = met.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = met
        self.learn(new)
        for words in texts:
            yield b"".join(map(self.known.__getitem__, words))

    def learn(self, new: set[bytes]) -> None:
        rest = []
        for word in new:
            if self.direct and PLAIN.fullmatch(word.decode()):
                tokens = self.merge(word.decode() if word.isascii() else word.decode("latin-1").translate(self.letters))
                self.known[word] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            else:
                rest.append(word)
        if rest:
            found = self.tokenizer.encode([w.decode() for w in rest], is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(np.array(found.word_ids), np.arange(len(rest)), side="right") * 4
            ids = np.array(found.ids, "<u4").tobytes()
            self.known.update((w, ids[a:b]) for w, a, b in zip(rest, [0, *ends[:-1]], ends, strict=True))

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Like ``words``, for a column of texts; null texts have no words."""
        texts = pc.fill_null(texts, "")
        if self.direct:
            spaced = pc.replace_substring_regex(pc.ascii_lower(texts), COLUMN_WORD_END, r"\1 \2\3")
            texts = pc.if_else(pc.match_substring(texts, "<|"), texts, spaced)
        return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))

    def lengths(self, words: list[str]) -> list[int]:
        """The number of tokens of each word, without remembering any."""
        found, rest = [0] * len(words), []
        for i, word in enumerate(words):
            if self.direct and PLAIN.fullmatch(word):
                plain = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                found[i] = len(self.merge(plain))
            elif word:
                rest.append(i)
        if rest:
            ids = self.tokenizer.encode([words[i] for i in rest], is_pretokenized=True, add_special_tokens=False).word_ids
            for i, n in zip(rest, np.bincount(np.array(ids, np.int64), minlength=len(rest)).tolist(), strict=True):
                found[i] = n
        return found


def default_tokenizer() -> str:
    """The word BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """The worker's own tokenizer, with the words it has met."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str, text_col: str, keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) of each document's pieces.

    ``ids`` are the piece's token ids as little-endian 32-bit integers.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = 4 * capacity
        for rows in batches:
            out = []
            texts = [(t or "").encode() for t in rows["text"]]
            for doc, ids in zip(rows["doc_id"], _tokenizer(tokenizer).encode(texts), strict=True):
                ids += b"\0\0\0\0"
                for n, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    out.append((doc, n, at // 4, len(part) // 4, zlib.crc32(part), *([part] if keep_ids else [])))
            frame = pd.DataFrame(out, columns=columns)
            yield frame.astype({"doc_id": rows["doc_id"].dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    columns = [c.split()[0] for c in schema.split(", ")]
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInPandas(cut, schema)


def best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Slots for ``counts`` pieces of each length, longest first, each where least room is left.

    One row per run: pieces of ``length`` from rank ``first`` on fill sequences from
    ``sequence`` on, ``each`` to a sequence, starting at ``offset``.
    """
    runs, opened = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: (first sequence, how many)
    sizes: list[int] = []

    def put(free: int, first: int, n: int) -> None:
        if n and free:
            if not room.get(free):
                insort(sizes, free)
                room[free] = []
            room[free].append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, n = room[free].pop()
                if not room[free]:
                    sizes.pop(at)
            else:
                free, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = free // length
            placed = min(left, n * each)
            full, rest = divmod(placed, each)
            runs.append((length, rank, first, each, capacity - free))
            put(free - each * length, first, full)
            put(free - rest * length, first + full, int(rest > 0))
            put(free, first + full + (rest > 0), n - full - (rest > 0))
            left, rank = left - placed, rank + placed
    return pd.DataFrame(runs, columns=["length", "first", "sequence", "each", "offset"], dtype="int64").sort_values(["length", "first"])


def ranked(pieces: DataFrame, total: int) -> DataFrame:
    """``pieces`` with a ``rank`` from 0 within their length.

    A length may hold most pieces, so ranks are counted within shares of each length and
    moved up by the sizes of the shares before.
    """
    by = ["doc_id", "piece", "ids_crc32"]
    shares = pieces.withColumn("share", F.pmod(F.xxhash64(*by), F.lit(total // RANKED + 1)).cast("int"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    base = shares.groupBy("length", "share").count().select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    nth = F.row_number().over(Window.partitionBy("length", "share").orderBy(*by))
    return shares.withColumn("nth", nth).join(base, ["length", "share"]).withColumn("rank", F.col("base") + F.col("nth") - 1).drop("share", "nth", "base")


def pack(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Every piece of ``docs`` with its ``sequence_id`` and ``offset`` there.

    ``tokenizer`` is a tokenizers JSON file, by default the word BPE in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or default_tokenizer()
    pieces = stored(token_pieces(docs, tokenizer, capacity, id_col, text_col, keep_ids))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = best_fit(counts, capacity)
    starts = (plan["length"] * (1 << 40) + plan["first"]).to_numpy()
    first, sequence, each, offset = (plan[c].to_numpy() for c in ("first", "sequence", "each", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, (length * (1 << 40) + rank).to_numpy(), side="right") - 1
        n = rank.to_numpy() - first[run]
        return pd.DataFrame({"sequence_id": sequence[run] + n // each[run], "offset": offset[run] + n % each[run] * length.to_numpy()})

    return ranked(pieces, sum(counts.values())).withColumn("slot", slot("length", "rank")).select(*pieces.columns, "slot.sequence_id", "slot.offset")
