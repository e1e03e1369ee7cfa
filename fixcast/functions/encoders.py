"""Column expressions that turn bug attributes into numbers.

All are built-in Spark expressions (a literal map lookup, one regular expression),
so they run inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operating-system families and their codes. A text's family is the key that occurs
# leftmost in it (case-sensitive substring); at the same position the key listed
# first wins; text with no key gets 0.
OS_FAMILIES = {"Windows": 1, "Mac": 2, "Linux": 3, "Unix": 4, "Solaris": 5, "All": 6}

# The training label: an outcome of exactly FIXED is 1, anything else 0.
OUTCOME_LABELS = {"FIXED": 1}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(mapping: Mapping[str, int]) -> Column:
    pairs = []
    for key, code in mapping.items():
        pairs += [F.lit(key), F.lit(code)]
    return F.create_map(*pairs)


def encode_default(c: Column | str, mapping: Mapping[str, int], default: int = 0) -> Column:
    """Exact lookup of ``c`` in ``mapping``; a miss or a null gives ``default``."""
    return F.coalesce(F.try_element_at(_literal_map(mapping), _as_col(c)), F.lit(default))


def _java_quote(text: str) -> str:
    """Escape every character of ``text`` that is special in a Java regex."""
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def encode_fuzzy(c: Column | str, mapping: Mapping[str, int], default: int = 0) -> Column:
    """Code of the key occurring leftmost in ``c`` (substring, case-sensitive).

    One alternation regex finds the leftmost match; at one position the regex engine
    tries the alternatives in order, so the key listed first wins. No match, an
    empty text or a null gives ``default``.
    """
    pattern = "(" + "|".join(_java_quote(k) for k in mapping) + ")"
    found = F.regexp_extract(_as_col(c), pattern, 1)
    return F.coalesce(F.try_element_at(_literal_map(mapping), found), F.lit(default))


def label(outcome: Column | str = "outcome") -> Column:
    """1 when the outcome is exactly FIXED, else 0."""
    return encode_default(outcome, OUTCOME_LABELS, 0).cast("int")


def os_code(os: Column | str = "os") -> Column:
    """Operating-system family code, 0 to 6."""
    return encode_fuzzy(os, OS_FAMILIES, 0).cast("int")


def open_time(closing: Column | str = "closing", opening: Column | str = "opening") -> Column:
    """Seconds a bug stayed open; negative when resolved before it was filed."""
    return (_as_col(closing) - _as_col(opening)).cast("bigint")


def self_resolved(reporter: Column | str = "reporter_id", assignee: Column | str = "assignee_id") -> Column:
    """1 when the bug was resolved by its own reporter, else 0."""
    return F.when(_as_col(reporter) == _as_col(assignee), 1).otherwise(0).cast("int")
