r"""One training format for conversations that come in many layouts.

Records with prompts, instructions or lists of messages may lie side by side in one table.
The nested fields that a record fills are hashed to a fingerprint, and the fingerprint picks the
``Layout`` that says where its turns are. Adding a layout means adding a line to ``LAYOUTS``.

A formatted conversation is a list of pieces, whose texts follow one another::

    <|turn|>user<|text|>Hello<|end|><|turn|>assistant<|text|>Hi<|end|>

Each piece says whether a model is to learn it: the texts of assistants are, markers are not.
Control strings within texts, of this format and of other common ones, get a backslash after
their first character, and one more if they have some. So a text never closes its own turn,
and ``parse`` gives back every text as it was.

Defined results: null texts and roles are empty. A conversation's turns follow its records in
their order, and repeated places go by role and text. Records without an id are conversations of
their own. Records that fit no layout have no turns, and ``fingerprints`` lists them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Where a backslash goes in: after the first character of a control string.
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class One:
    """A turn from fields of the record; several fields are joined by an empty line."""

    role: str  # a role, or ``$`` and the field that names it
    text: tuple[str, ...]


@dataclass(frozen=True)
class Each:
    """A turn from every element of a list."""

    items: str
    role: str
    text: str
    names: dict[str, str] = field(default_factory=dict)  # roles under other names


@dataclass(frozen=True)
class Layout:
    turns: tuple[One | Each, ...]
    optional: frozenset[str] = frozenset()

    def fields(self) -> frozenset[str]:
        """Paths of all fields that the layout reads."""
        found: set[str] = set()
        for t in self.turns:
            if isinstance(t, Each):
                found |= {t.items, f"{t.items}[].{t.role}", f"{t.items}[].{t.text}"}
            else:
                found |= {*t.text, *([t.role[1:]] if t.role.startswith("$") else [])}
        return frozenset(found)

    def fillings(self) -> list[frozenset[str]]:
        """Every set of fields that a record of this layout may fill."""
        lists = {t.items for t in self.turns if isinstance(t, Each)}
        free = sorted(self.optional | {f for f in self.fields() if "[]" in f and f.split("[]")[0] in lists})
        left_out = chain.from_iterable(combinations(free, n) for n in range(len(free) + 1))
        return [self.fields() - set(fields) for fields in left_out]


#: The first layout that a record fits counts.
LAYOUTS: dict[str, Layout] = {
    "messages": Layout((Each("messages", "role", "content"),)),
    "shared chats": Layout((Each("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),)),
    "instruction": Layout(
        (One("system", ("system",)), One("user", ("instruction", "input")), One("assistant", ("output",))), frozenset({"system", "input"})
    ),
    "prompt and completion": Layout((One("user", ("prompt",)), One("assistant", ("completion",)))),
    "prompt and response": Layout((One("user", ("prompt",)), One("assistant", ("response",)))),
    "turn per record": Layout((One("$role", ("text",)),), frozenset({"role", "text"})),
}


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


# -- from any layout to turns -----------------------------------------------------------------
def _paths(schema: T.StructType) -> dict[str, Column]:
    """Each field path of a table, down to the elements of lists, and whether a record fills it."""
    found = {}
    for f in schema.fields:
        column = F.col(f"`{f.name}`")
        found[f.name] = column.isNotNull()
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            for part in f.dataType.elementType.names:
                found[f"{f.name}[].{part}"] = F.coalesce(F.exists(column, _has(part)), F.lit(False))
    return found


def _has(part: str) -> Callable[[Column], Column]:
    return lambda x: x[part].isNotNull()


def _fingerprint(filled: list[Column]) -> Column:
    return F.xxhash64(F.concat_ws(",", *filled))


def fingerprint(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> Column:
    """Hash of the paths that a record fills, among those that any layout reads."""
    known = set().union(*(layout.fields() for layout in layouts.values()))
    paths = {p: filled for p, filled in _paths(records.schema).items() if p in known}
    return _fingerprint([F.when(paths[p], p) for p in sorted(paths)] or [F.lit("")])


def _turns(part: One | Each) -> Column:
    """The turns that one part of a layout finds in a record: an array of role and text."""
    if isinstance(part, Each):
        def one(x: Column) -> Column:
            role = reduce(lambda c, n: F.when(x[part.role] == n[0], n[1]).otherwise(c), part.names.items(), x[part.role])
            return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(x[part.text], F.lit("")).alias("text"))

        return F.transform(F.col(f"`{part.items}`"), one)
    role = F.coalesce(F.col(f"`{part.role[1:]}`"), F.lit("")) if part.role.startswith("$") else F.lit(part.role)
    texts = [F.col(f"`{c}`") for c in part.text]
    turn = F.array(F.struct(role.alias("role"), F.concat_ws("\n\n", *texts).alias("text")))
    # a turn with a fixed role is there only if one of its fields is filled
    return turn if part.role.startswith("$") else F.when(F.coalesce(*texts).isNotNull(), turn).otherwise(F.slice(turn, 1, 0))


def with_turns(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """``records`` with ``_fingerprint``, ``_layout`` and ``_turns``, the canonical turns; the last two are
    null if no layout fits. Columns of these names are replaced."""
    records = records.drop("_fingerprint", "_layout", "_turns")
    columns = _paths(records.schema)
    # a field that the table lacks counts as one that no record fills
    missing = {p for layout in layouts.values() for p in layout.fields()} - columns.keys()
    spare = [F.lit(None).cast("string").alias(p) for p in sorted(missing) if "[]" not in p]
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for name, known in reversed(layouts.items()):
        if any(isinstance(t, Each) and not {t.items, f"{t.items}[].{t.role}", f"{t.items}[].{t.text}"} <= columns.keys() for t in known.turns):
            continue
        fits = F.col("_fingerprint").isin([_fingerprint([F.lit(p) for p in sorted(fields)] or [F.lit("")]) for fields in known.fillings()])
        layout = F.when(fits, name).otherwise(layout)
        turns = F.when(fits, reduce(F.concat, [_turns(t) for t in known.turns])).otherwise(turns)
    tagged = records.select("*", *spare, fingerprint(records, layouts).alias("_fingerprint"))
    return tagged.select(*[F.col(f"`{c}`") for c in records.columns], "_fingerprint", layout.alias("_layout"), turns.alias("_turns"))


def fingerprints(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """``fingerprint, layout, records``: what a table holds; ``layout`` is null for records that fit none."""
    found = with_turns(records, layouts)
    return found.groupBy(F.col("_fingerprint").alias("fingerprint"), F.col("_layout").alias("layout")).agg(F.count("*").alias("records"))


# -- from turns to text and back ------------------------------------------------------------------
def format_conversations(
    records: DataFrame, id_col: str = "conv_id", order_col: str | None = "turn", layouts: dict[str, Layout] = LAYOUTS
) -> DataFrame:
    """``conversation, pieces``: one row per id, with an array of ``text`` and ``learned``.

    Texts are escaped before the shuffle, and each crosses it once.
    """
    order = F.col(f"`{order_col}`") if order_col else F.lit(0)
    alone = F.when(F.col(f"`{id_col}`").isNull(), F.monotonically_increasing_id())
    escaped = F.transform("_turns", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text")))
    rows = with_turns(records, layouts).select(
        F.col(f"`{id_col}`").alias("conversation"), alone.alias("alone"), F.struct(order.alias("place"), escaped.alias("turns")).alias("record")
    )

    def pieces(t: Column) -> Column:
        marker = lambda *parts: F.struct(F.concat(*parts).alias("text"), F.lit(False).alias("learned"))
        text = F.struct(t["text"].alias("text"), (t["role"] == LEARNED_ROLE).alias("learned"))
        return F.array(marker(F.lit(TURN), t["role"], F.lit(TEXT)), text, marker(F.lit(END)))

    whole = rows.groupBy("conversation", "alone").agg(F.sort_array(F.collect_list("record")).alias("records"))
    turns = F.flatten(F.transform("records", lambda r: F.coalesce(r["turns"], F.array().cast("array<struct<role: string, text: string>>"))))
    return whole.select("conversation", F.flatten(F.transform(turns, pieces)).alias("pieces"))


def formatted(pieces: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def learned(pieces: Column) -> Column:
    """The texts under the loss mask, in order and as they were."""
    return F.transform(F.filter(pieces, lambda p: p["learned"]), lambda p: unescape(p["text"]))


def parse(text: Column) -> Column:
    """The turns of a formatted conversation, read from its text alone: an array of role and text."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, TEXT, 1)
        start, marks = F.char_length(role) + len(TEXT) + 1, len(TEXT) + len(END)
        body = F.substr(part, start, F.char_length(part) - F.char_length(role) - marks)
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    parts = F.split(text, r"<\|turn\|>", -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)
