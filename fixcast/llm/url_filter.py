"""Allow or block web addresses by host rules and by what is known of similar paths.

Rules decide first: a rule fits its host, all subdomains, and the paths that start with its
path; the longest rule wins. Addresses with a rule are the labelled examples for the rest.
Per host, the tree of paths is generalised from its leaves up. Digits become ``#``. Sibling
segments with alike subtrees become ``*`` if their labelled shares do not differ significantly.
Blocked examples alone say nothing of other segments: without allowed ones beside them,
segments with blocked examples keep their names.
Templates of one branch are compared in the same way. Where their shares do not differ, the
branch's share holds for all of them, with or without examples of their own. A template
is rejected when its smoothed share of blocked examples is at least ``REJECT``. Paths may be
of any depth; the tree is only looked at where some path parts from another.

Defined results: a null address or one without ``://`` has an empty host and path. Such
addresses, and templates without labelled examples in their branch, are allowed. Rows are never merged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixcast.llm.text import ascii_lower, stored

#: Made-up examples with the overall share of blocked ones, added to each template's own.
SMOOTHING = 4.0
REJECT = 0.7


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def _pools(items: DataFrame, keys: list[str]) -> DataFrame:
    """Examples of all ``items (…, n, blocked)`` with the same ``keys``, and whether they speak for every item.

    They do if both verdicts occur and the items' shares of blocked examples differ no more than
    by chance: their chi-square lies within two standard deviations of its mean.
    """
    sums = items.groupBy(*keys).agg(
        F.count("*").alias("size"), F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"), F.count_if(F.col("n") > 0).alias("known"),
        F.sum(F.when(F.col("n") > 0, F.col("blocked") * F.col("blocked") / F.col("n")).otherwise(0.0)).alias("squares"),
    )
    share, free = F.col("all_blocked") / F.col("all_n"), F.col("known") - 1
    spread = F.col("squares") - F.col("all_blocked") * share
    alike = spread <= share * (1 - share) * (free + 2 * F.sqrt(2 * free)) + 1e-9
    mixed = (F.col("all_blocked") > 0) & (F.col("all_blocked") < F.col("all_n"))
    return sums.select(*keys, "size", "all_n", "all_blocked", F.when(mixed, alike).otherwise(False).alias("shared"))


def path_shape(path: Column) -> Column:
    """The path with ``#`` for digits and without slashes around it."""
    return F.regexp_replace(F.regexp_replace(path, r"^/|/$", ""), r"\d+", "#")


def path_templates(urls: DataFrame, verdict_col: str | None = None) -> DataFrame:
    """``host, shape, template, n, blocked``: each path shape once, with its labelled examples."""
    verdict = F.col(verdict_col) if verdict_col else F.lit(None).cast("string")
    shapes = urls.groupBy("host", path_shape(F.col("path")).alias("shape")).agg(
        F.count(verdict).alias("n"), F.count_if(verdict == "block").alias("blocked")
    )
    rows = stored(shapes.withColumn("rest", F.split("shape", "/")).withColumn("template", F.lit("")))
    upto = None
    for level in _forks(rows):
        rows = rows.withColumn("template", F.concat(_names(level + 1, upto), "template"))
        upto = level
        # the hash of the segments above stands for them
        placed = rows.withColumn("above", F.xxhash64(F.slice("rest", 1, level))).withColumn("segment", F.get("rest", F.lit(level)))
        # the chance that two subtrees have the same smallest hash is the share of paths they have in common
        segments = placed.where("segment is not null").groupBy("host", "above", "segment").agg(
            F.min(F.xxhash64("template")).alias("below"), F.sum("n").alias("n"), F.sum("blocked").alias("blocked")
        )
        pools = _pools(segments, ["host", "above", "below"]).where("size > 1")
        merged = segments.join(pools, ["host", "above", "below"]).where("shared or blocked = 0")
        merged = merged.select("host", "above", "segment", F.lit("*").alias("star"))
        grown = F.concat(F.lit("/"), F.coalesce("star", "segment"), "template")
        rows = stored(
            placed.join(merged, ["host", "above", "segment"], "left")
            .select("host", "shape", "n", "blocked", "rest", F.when(F.col("segment").isNull(), F.col("template")).otherwise(grown).alias("template"))
        )
    return rows.withColumn("template", F.concat(_names(0, upto), "template")).drop("rest")


def _forks(rows: DataFrame) -> list[int]:
    """The levels, deepest first, at which a host has paths that part from one another."""
    steps = rows.select("host", "rest", F.posexplode("rest").alias("level", "segment"))
    steps = steps.groupBy("host", "level", F.expr("xxhash64(slice(rest, 1, level))")).agg(F.min("segment").alias("a"), F.max("segment").alias("b"))
    return sorted((r[0] for r in steps.where("a <> b").select("level").distinct().collect()), reverse=True)


def _names(level: int, upto: int | None) -> Column:
    """The segments from ``level`` to before ``upto``, or to the end, as they are."""
    part = F.slice("rest", level + 1, F.greatest(F.size("rest") - level, F.lit(0)) if upto is None else F.lit(upto - level))
    return F.when(F.size(part) > 0, F.concat(F.lit("/"), F.array_join(part, "/"))).otherwise("")


def templates(urls: DataFrame) -> DataFrame:
    """``urls (host, path, …)`` with ``template``, the generalised path."""
    found = path_templates(urls).select("host", "shape", "template")
    return urls.withColumn("shape", path_shape(F.col("path"))).join(found, ["host", "shape"], "left").drop("shape")


def with_purity(shapes: DataFrame) -> DataFrame:
    """``host, template, purity``: the smoothed share of blocked examples that holds for each template."""
    found = shapes.groupBy("host", "template").agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked"))
    found = stored(found.withColumn("branch", F.regexp_replace("template", "/[^/]*$", "")))
    total = found.agg(F.sum("n").alias("n"), F.sum("blocked").alias("blocked")).first()
    prior = (total["blocked"] or 0) / max(1, total["n"] or 0)
    pools = _pools(found, ["host", "branch"]).where("shared")
    n, blocked = F.coalesce("all_n", "n"), F.coalesce("all_blocked", "blocked")
    purity = F.when(n > 0, (blocked + SMOOTHING * prior) / (n + SMOOTHING))
    return found.join(pools, ["host", "branch"], "left").select("host", "template", purity.alias("purity"))


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page, host, path, rule, template, verdict`` for every row of ``pages``."""
    host, path = split_url(F.col(f"`{url_col}`"))
    urls = pages.select(F.col(f"`{id_col}`").alias("page"), host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        rule = F.when(r.fits(), r.host + r.path).otherwise(rule)
        verdict = F.when(r.fits(), r.verdict).otherwise(verdict)
    rows = urls.withColumn("rule", rule).withColumn("verdict", verdict).withColumn("shape", path_shape(F.col("path")))
    shapes = path_templates(rows, "verdict")
    known = shapes.select("host", "shape", "template").join(with_purity(shapes), ["host", "template"], "left")
    judged = rows.join(known, ["host", "shape"], "left")
    verdict = F.coalesce("verdict", F.when(F.col("purity") >= REJECT, "block").otherwise("allow"))
    return judged.select("page", "host", "path", "rule", "template", verdict.alias("verdict"))
