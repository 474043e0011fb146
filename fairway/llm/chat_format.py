"""Conversations of any known layout as one training format.

A record's layout is told by its fingerprint, a hash of its nested field paths.
Each known fingerprint selects a mapping, which says where the turns, their
roles and their texts stand.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_SEGMENT = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


@dataclass(frozen=True)
class Layout:
    """Field paths of a record and where its turns are.

    ``turns`` lists (role, path of the text).  A role that starts with ``$`` is a
    path too.  With ``each``, both are read in every element of that array.
    """

    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...]
    each: str | None = None


LAYOUTS = {
    "turn": Layout(("role", "text"), (("$.role", "$.text"),)),
    "message": Layout(("content", "role"), (("$.role", "$.content"),)),
    "prompt_response": Layout(("prompt", "response"), (("user", "$.prompt"), ("assistant", "$.response"))),
    "prompt_completion": Layout(("completion", "prompt"), (("user", "$.prompt"), ("assistant", "$.completion"))),
    "instruction": Layout(("instruction", "output"), (("user", "$.instruction"), ("assistant", "$.output"))),
    "instruction_input": Layout(("input", "instruction", "output"), (("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
    "messages": Layout(("messages[].content", "messages[].role"), (("$.role", "$.content"),), "$.messages"),
    "from_value": Layout(("conversations[].from", "conversations[].value"), (("$.from", "$.value"),), "$.conversations"),
}
#: Names that sources give to the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _shape(paths: tuple[str, ...]) -> str:
    """A layout's nested fields as Spark writes the schema of a variant, without types."""
    inside = paths[0].split("[].")[0] if "[]." in paths[0] else None
    fields = ", ".join(sorted(p.split("[].")[-1] for p in paths))
    return f"OBJECT<{inside}: ARRAY<OBJECT<{fields}>>>" if inside else f"OBJECT<{fields}>"


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant; types and nulls don't matter."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9, ]*\))?", ""))


def canonical_turns(records: DataFrame) -> DataFrame:
    """``conv_id, turn, part, layout, role, text`` for the turns of every record.

    ``records`` has ``conv_id``, ``turn`` (the record's place in the conversation)
    and ``record``, a variant.  ``part`` counts the turns inside a record.  Null roles
    and texts become empty.  A record of an unknown layout keeps one row with a
    null ``layout`` and its JSON as text, so that nothing is lost unseen.
    """
    field = lambda v, path: F.variant_get(v, path, "string") if path.startswith("$") else F.lit(path)
    of = lambda v, layout: F.array(*(F.struct(field(v, role).alias("role"), field(v, text).alias("text")) for role, text in layout.turns))
    found = F.lit(None)
    for name, layout in LAYOUTS.items():
        if layout.each:
            turns = F.flatten(F.transform(F.variant_get("record", layout.each, "array<variant>"), lambda v: of(v, layout)))
        else:
            turns = of(F.col("record"), layout)
        found = F.when(F.col("print") == F.xxhash64(F.lit(_shape(layout.paths))), F.struct(F.lit(name).alias("layout"), turns.alias("turns"))).otherwise(found)
    unknown = F.struct(F.lit(None).cast("string").alias("layout"), F.array(F.struct(F.lit("").alias("role"), F.to_json("record").alias("text"))).alias("turns"))
    mapped = records.withColumn("print", fingerprint(F.col("record"))).select("conv_id", "turn", F.coalesce(found, unknown).alias("m"))
    rows = mapped.select("conv_id", "turn", "m.layout", F.posexplode("m.turns").alias("part", "t"))
    names = F.create_map(*(F.lit(x) for pair in ROLE_NAMES.items() for x in pair))
    role = F.coalesce(F.try_element_at(names, F.coalesce("t.role", F.lit(""))), "t.role", F.lit(""))
    return rows.select("conv_id", "turn", "part", "layout", role.alias("role"), F.coalesce("t.text", F.lit("")).alias("text"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted, loss_from, loss_chars``: each turn's part of the training text.

    A conversation's training text is its parts joined in the order of ``turn,
    part``.  Inside texts a control mark is escaped by a backslash after its
    ``<`` (one more, where there are some), which :func:`read_back` undoes; line
    breaks in roles become spaces.  The loss covers the texts of assistants: ``loss_chars`` characters from ``loss_from``.
    """
    escape = lambda text: F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")
    role = F.regexp_replace(escape(F.col("role")), "\n", " ")
    text = escape(F.col("text"))
    return turns.withColumns({
        "formatted": F.concat(F.lit(OPEN), role, F.lit("\n"), text, F.lit(CLOSE + "\n")),
        "loss_from": F.length(role) + len(OPEN) + 1,
        "loss_chars": F.when(F.col("role") == "assistant", F.length(text)).otherwise(0),
    })


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_back(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = _SEGMENT.fullmatch(formatted).groups()
    return unescape(role), unescape(text)
