"""Chat records of any known layout as one training text per conversation.

Data sets write chats in different ways: a row per turn, arrays of messages,
instruction and output columns.  The field paths of a table's schema, nested
ones included, are hashed; the hash selects a declarative mapping to
canonical turns (role, text).  Other columns do not disturb the match.

Template: ``<|im_start|>role<|im_sep|>text<|im_end|>`` per turn.  A control
string inside a role or text gets a backslash after its first character (one
more if it already has some), which the reader takes off again, so no text
can open or close a turn and every text comes back unchanged.

Defined cases: a null role or text is empty.  Turns with the same number are
ordered by role, then text; null numbers come first.  An array that is null
gives a conversation without turns.  An unknown layout is refused.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LOSS_ROLE = "assistant"
# What follows the first character of <|...|>, <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>>.
CONTROL_TAIL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


@dataclass(frozen=True)
class Layout:
    """Field paths that mark a layout, and its turns as an SQL array of (role, text)."""

    paths: tuple[str, ...]
    turns: str
    by_turn: bool = False  # one row per turn: the rows of a conversation belong together


LAYOUTS = (
    Layout(("messages[].role", "messages[].content"), "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(
        ("conversations[].from", "conversations[].value"),
        "transform(conversations, m -> named_struct('role', "
        "CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, 'text', m.value))",
    ),
    Layout(("turn", "role", "text"), "array_sort(collect_list(struct(turn, role, text)))", by_turn=True),
    Layout(
        ("instruction", "input", "output"),
        "array(named_struct('role', 'user', 'text', concat_ws('\\n', instruction, nullif(input, ''))), named_struct('role', 'assistant', 'text', output))",
    ),
    Layout(("instruction", "output"), "array(named_struct('role', 'user', 'text', instruction), named_struct('role', 'assistant', 'text', output))"),
    Layout(("prompt", "completion"), "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', completion))"),
    Layout(("prompt", "response"), "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', response))"),
)


def field_paths(kind: DataType, prefix: str = "") -> set[str]:
    """Paths of all leaf fields; an array adds ``[]`` to its name."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    if isinstance(kind, StructType):
        dot = prefix and prefix + "."
        return set().union(*(field_paths(f.dataType, dot + f.name) for f in kind.fields))
    return {prefix}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(set(layout.paths)): layout for layout in LAYOUTS}


def layout_of(schema: StructType) -> Layout:
    """The first known layout whose fields ``schema`` has."""
    found = field_paths(schema)
    for layout in LAYOUTS:
        mapping = MAPPINGS.get(fingerprint(found & set(layout.paths)))
        if mapping is layout:
            return mapping
    raise ValueError(f"no chat layout matches the fields {sorted(found)}")


def canonical_turns(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``conv_id`` and ``turns``, an array of (role, text), for every conversation."""
    layout = layout_of(records.schema)
    turns = F.expr(layout.turns).alias("turns")
    name = F.col(id_col).alias("conv_id")
    rows = records.groupBy(name).agg(turns) if layout.by_turn else records.select(name, turns)
    return rows.select("conv_id", F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
    )).alias("turns"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2")


def format_chats(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``conv_id``, ``formatted`` text and ``loss_mask`` for every conversation.

    The mask has an entry per turn: ``start`` and ``length`` (code points,
    within the turn's part of the text) of what a model is trained on, the
    texts of the assistant.
    """
    turns = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escaped(t["role"]), F.lit(SEPARATOR)).alias("head"),
        escaped(t["text"]).alias("body"),
        (t["role"] == LOSS_ROLE).alias("trained"),
    ))
    parts = canonical_turns(records, id_col).select("conv_id", turns.alias("parts"))
    return parts.select(
        "conv_id",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("formatted"),
        F.transform("parts", lambda p: F.struct(
            F.length(p["head"]).alias("start"),
            F.when(p["trained"], F.length(p["body"])).otherwise(0).alias("length"),
        )).alias("loss_mask"),
    )


def read_chats(formatted: DataFrame) -> DataFrame:
    """``turns`` and ``loss_text`` read back from the output of ``format_chats``, which stays beside them."""
    pieces = F.split("formatted", F.lit(r"<\|im_end\|>"))
    turns = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    cut = F.transform("pieces", lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, F.lit(len(START) + 1), F.length(p)), SEPARATOR, 1)).alias("role"),
        unescaped(F.substring_index(p, SEPARATOR, -1)).alias("text"),
    ))
    masked = F.zip_with("pieces", "loss_mask", lambda p, m: unescaped(F.substring(p, m["start"] + 1, m["length"])))
    return formatted.withColumn("pieces", turns).select(
        "conv_id", "formatted", "loss_mask", cut.alias("turns"), F.array_join(masked, "").alias("loss_text")
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Sizes and hashes of what the formatted conversations hold, read back from them.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line end, text,
    line end per turn), ``loss_chars``, ``loss_sha256``, ``formatted_chars``.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(format_chats(records)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
