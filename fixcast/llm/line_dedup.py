"""Drop lines that many documents share, keeping one copy of each.

A line's key is the line stripped of ASCII white space, with A-Z in lower case. Keys
of at least ``min_chars`` characters found in at least ``min_docs`` documents lose all
their lines except those in the document with the largest id.

Only 128-bit key hashes travel, never text. They are dealt out by ranges of the hash
and sorted by document and position, so each key streams past once and the first
document of a key is the one that keeps it. The result is one compressed bitmap per
document that loses lines. A key that makes up a large share of all lines would fill
one range, so such keys (at most ``1 / HEAVY_SHARE`` of them can exist) are counted
with partial aggregates instead.

Defined results: a null text is one empty line. Rows that repeat a document id count as
one document, and each is treated by its own text. Documents without an id keep
every line and do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixcast.llm.text import ASCII_SPACE, ascii_lower, free_name, stored

#: A key with at least this share of the sampled lines is counted apart.
HEAVY_SHARE = 0.001
#: Share of the lines in which heavy keys are looked for, and the least count there.
HEAVY_SAMPLE, HEAVY_LEAST = 0.02, 50

KEY = ["h1", "h2"]
ROW = ["doc", "version"]


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per line that is long enough: ``doc, version, pos, h1, h2``."""
    text = F.col(f"`{text_col}`")
    key = ascii_lower(F.btrim(F.col("line"), F.lit(ASCII_SPACE)))
    return (
        docs.where(F.col(f"`{id_col}`").isNotNull())
        .select(F.col(f"`{id_col}`").alias("doc"), F.xxhash64(text).alias("version"), F.posexplode(_lines(text)).alias("pos", "line"))
        .select(*ROW, "pos", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(*ROW, "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"))
    )


def _heavy_keys(lines: DataFrame) -> DataFrame:
    """The few keys that hold a large share of all lines."""
    sample = lines.sample(HEAVY_SAMPLE, seed=1)
    least = max(HEAVY_LEAST, HEAVY_SHARE * sample.count())
    return stored(sample.groupBy(*KEY).count().where(F.col("count") >= least).select(*KEY))


def dropped_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """The rows of ``lines`` to drop, as ``doc, version, pos``."""
    heavy = F.broadcast(_heavy_keys(lines))
    common = lines.join(heavy, KEY, "left_semi")
    owners = (
        common.select(*KEY, "doc").distinct().groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc").alias("owner"))
    ).where(F.col("docs") >= min_docs)
    common = common.join(F.broadcast(owners), KEY).where(F.col("doc") != F.col("owner"))

    newest_first = Window.partitionBy(*KEY).orderBy(F.desc("doc"))
    whole_key = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = (
        lines.join(heavy, KEY, "left_anti")
        .repartitionByRange(*KEY)
        .sortWithinPartitions(*KEY, F.desc("doc"), "pos")
        .withColumn("nth", F.dense_rank().over(newest_first))
        .withColumn("docs", F.last("nth").over(whole_key))
        .where((F.col("nth") > 1) & (F.col("docs") >= min_docs))
    )
    return rest.select(*ROW, "pos").unionByName(common.select(*ROW, "pos"))


def drop_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Per document that loses lines: ``doc, version, n_dropped, dropped``.

    ``dropped`` maps ``position div 64`` to 64 bits, one for each line to drop; groups of
    64 lines that all stay are left out. ``version`` is the text's hash.
    """
    lines = stored(line_keys(docs, id_col, text_col, min_chars))
    word, bit = F.expr("pos div 64").cast("int"), F.expr("shiftleft(1L, cast(pos % 64 as int))")
    return (
        dropped_lines(lines, min_docs)
        .groupBy(*ROW, word.alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy(*ROW)
        .agg(
            F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"),
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``bitmaps`` drop, plus a struct ``_lines`` with
    the counts ``n_lines`` and ``n_dropped``.

    The bitmaps are the small side and are hashed in memory; the texts stream past.
    """
    row_name, drop_name = free_name(docs, "_row"), free_name(docs, "_drop")
    last = F.array_max(F.map_keys("dropped"))
    words = F.transform(F.sequence(F.lit(0), last), lambda w: F.coalesce(F.element_at("dropped", w), F.lit(0).cast("long")))
    flat = bitmaps.select(F.struct("doc", "version").alias(row_name), F.struct("n_dropped", words.alias("words")).alias(drop_name))
    text = F.col(f"`{text_col}`")
    row = F.struct(F.col(f"`{id_col}`").alias("doc"), F.xxhash64(text).alias("version"))

    def stays(_, pos):
        bits = F.coalesce(F.get(F.col(drop_name)["words"], F.shiftright(pos, 6)), F.lit(0).cast("long"))
        return F.getbit(bits, pos.bitwiseAND(F.lit(63))) == 0

    rest = F.array_join(F.filter(_lines(text), stays), "\n")
    counts = F.struct(
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.coalesce(F.col(drop_name)["n_dropped"], F.lit(0).cast("long")).alias("n_dropped"),
    )
    joined = docs.withColumn(row_name, row).join(flat.hint("shuffle_hash"), row_name, "left")
    kept = [F.when(F.col(drop_name).isNull(), text).otherwise(rest).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*kept, counts.alias("_lines"))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """``docs`` with the repeated lines gone from the text; all columns and rows stay."""
    return apply_bitmaps(docs, drop_bitmaps(docs, id_col, text_col, **limits), id_col, text_col).drop("_lines")
