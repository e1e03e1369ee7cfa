"""Ready-made jobs over the tables of one folder, each ``query(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fixcast.llm import line_dedup as lines
from fixcast.llm import chat, extraction, mixing, packing, periodic, simhash, sketches, spelling, top_k, warc
from fixcast.llm import toxicity as toxic
from fixcast.llm import url_filter as urls
from fixcast.session import shared_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when lines shared by three or more documents go."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    done = lines.apply_bitmaps(docs, lines.drop_bitmaps(docs))
    return done.select("doc_id", "_lines.n_lines", "_lines.n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def may_train(doc_id: Column) -> Column:
    """False for the fifth of the documents that is held out of all training."""
    return F.crc32(doc_id.cast("string")) % 5 != 0


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that never saw the held-out labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxic.fit(docs, _table(spark, data_dir, "labels").where(may_train(F.col("doc_id"))))
    scored = docs.select("doc_id", (~may_train(F.col("doc_id"))).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents").select("doc_id", "text"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance to stay in the mixture, and whether it stays."""
    plan = mixing.mixing_plan(_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang"))
    return plan.select(F.col("doc").alias("doc_id"), "source", "lang", "topic", "tokens", "probability", "kept")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's sketch, and how well it recognises an edited copy."""
    return sketches.compare_with_edits(_table(spark, data_dir, "documents")).withColumnRenamed("doc", "doc_id")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", extraction.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return urls.judge(_table(spark, data_dir, "pages").select("page_id", "url")).withColumnRenamed("page", "page_id")


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to deduplicated archives, and what these hold."""
    return warc.archive_and_read(_table(spark, data_dir, "pages"), shared_root(spark)).drop("url")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    return top_k.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def chat_formatting(conversations: DataFrame) -> DataFrame:
    """What a model would read and learn of each formatted conversation, as sizes and digests."""
    done = chat.format_conversations(conversations).select("conversation", chat.formatted(F.col("pieces")).alias("text"), chat.learned(F.col("pieces")).alias("learned"))
    read = done.select("conversation", chat.parse(F.col("text")).alias("turns"), F.char_length("text").alias("size"), F.array_join("learned", "").alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.col("size").cast("long").alias("formatted_chars"),
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's runs: how many, the one repeated most often, and digests of all of them and of the text without them."""
    found = periodic.collapse_runs(docs.select("doc_id", "text"))
    strength = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    start, length, period = -F.col("best.start"), F.col("best.length"), -F.col("best.period")
    return found.withColumn("best", F.array_max(strength)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the documents with the more common spelling that it stands for."""
    return spelling.group_spellings(spelling.word_counts(docs)).select("word", "form", "root", "n", "n_near", "form_n")
