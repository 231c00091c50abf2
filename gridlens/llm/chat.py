"""Chat formatting: conversations of any known layout as one marked-up training text.

Tables of conversations come in several layouts: message lists, prompt and
answer, instruction with input and output, one row per turn; merged tables mix
them. The nested paths of the fields that a row fills, hashed, select the
row's declarative mapping to canonical turns of role and text. Turns are then written with start and end marks, control
strings inside texts are escaped so that reading back gives the exact turns,
and a loss mask tells which parts are the assistant's own words.

Everything is built-in column functions. Defined results: a null text is an
empty one and a null role an empty role; turns are ordered by number, those
without one first, and ties by role and text; repeated rows are repeated turns;
turn rows without a conversation id are one conversation; extra columns are
ignored; a row that fills a layout in part gets the one it fills most of; a
table without the fields of any layout raises ValueError.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.columns import fresh_name, sha256_of

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
_TURNS = "array<struct<role:string,text:string>>"


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaf fields, lists written as ``[]``."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    if isinstance(schema, T.StructType):
        return [p for f in schema for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _turn(role: Column | str, text: str) -> Column:
    role = F.lit(role) if isinstance(role, str) else role
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def _from_list(column: str, role: str, text: str) -> Column:
    names = {"human": "user", "gpt": ASSISTANT, "bot": ASSISTANT}
    known = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    return F.transform(
        F.coalesce(F.col(column), F.array()),
        lambda m: F.struct(
            F.coalesce(F.try_element_at(known, F.coalesce(m[role], F.lit(""))), m[role], F.lit("")).alias("role"),
            F.coalesce(m[text], F.lit("")).alias("text"),
        ),
    )


def _instruction() -> Column:
    has_input = F.length(F.coalesce(F.col("input"), F.lit(""))) > 0
    asked = F.concat(F.coalesce(F.col("instruction"), F.lit("")), F.when(has_input, F.concat(F.lit("\n\n"), F.col("input"))).otherwise(""))
    return F.array(F.struct(F.lit("user").alias("role"), asked.alias("text")), _turn(ASSISTANT, "output"))


#: For each layout: its field paths, and the turns in terms of its columns.
LAYOUTS: tuple[tuple[tuple[str, ...], Callable[[], Column]], ...] = (
    (("messages[].role", "messages[].content"), lambda: _from_list("messages", "role", "content")),
    (("conversations[].from", "conversations[].value"), lambda: _from_list("conversations", "from", "value")),
    (("prompt", "completion"), lambda: F.array(_turn("user", "prompt"), _turn(ASSISTANT, "completion"))),
    (("prompt", "response"), lambda: F.array(_turn("user", "prompt"), _turn(ASSISTANT, "response"))),
    (("question", "answer"), lambda: F.array(_turn("user", "question"), _turn(ASSISTANT, "answer"))),
    (("instruction", "input", "output"), _instruction),
    (("instruction", "output"), lambda: F.array(_turn("user", "instruction"), _turn(ASSISTANT, "output"))),
)
TURN_ROWS = ("turn", "role", "text")


def _column_of(path: str) -> str:
    return path.split("[", 1)[0].split(".", 1)[0]


def _layout_number(layouts: list[tuple[str, ...]]) -> Column:
    """For each row, which of ``layouts`` the fingerprint of its filled fields stands for."""
    paths = sorted(set(chain.from_iterable(layouts)))
    columns = sorted({_column_of(p) for p in paths})

    def best(filled: set[str]) -> int:
        # Most fields filled, then fewest left empty, then the first.
        return max(range(len(layouts)), key=lambda k: (len(filled.intersection(layouts[k])), -len(layouts[k]), -k))

    known = {}
    for some in chain.from_iterable(combinations(columns, n) for n in range(len(columns) + 1)):
        filled = [p for p in paths if _column_of(p) in some]
        known[fingerprint(filled)] = best(set(filled))
    listed = F.array_join(F.array_compact(F.array(*(F.when(F.col(_column_of(p)).isNotNull(), F.lit(p)) for p in paths))), "\n")
    row_fingerprint = F.substring(sha256_of(listed), 1, 16)
    return F.element_at(F.create_map(*(F.lit(x) for pair in known.items() for x in pair)), row_fingerprint)


def canonical_turns(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(conv_id, turns) for a table whose rows have any of :data:`LAYOUTS` or are single turns."""
    present = set(field_paths(conversations.schema))
    layouts = [(paths, turns) for paths, turns in (*LAYOUTS, (TURN_ROWS, None)) if present.issuperset(paths)]
    if not layouts:
        raise ValueError(f"No layout of conversations has the fields {sorted(present)}")
    layout = fresh_name(conversations, "layout_")
    rows = conversations.withColumn(layout, _layout_number([paths for paths, _ in layouts]))
    ident, parts = F.col(id_col).alias("conv_id"), []
    whole = [F.when(F.col(layout) == k, turns().cast(_TURNS)) for k, (_, turns) in enumerate(layouts) if turns]
    if whole:
        parts.append(rows.select(ident, F.coalesce(*whole).alias("turns")).where("turns is not null"))
    if layouts[-1][0] is TURN_ROWS:
        turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        single = rows.where(F.col(layout) == len(layouts) - 1).select(ident, turn.alias("row"))
        grouped = single.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
        parts.append(grouped.select("conv_id", F.transform("rows", lambda r: F.struct(r["role"], r["text"])).cast(_TURNS).alias("turns")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def escape(text: Column) -> Column:
    """``text`` with each ``<|`` as ``<||``, so that no control string is left in it."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    """An escaped role that stays on its line: a line feed is ``<|n``, which escaped text never has."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n"))


def format_conversations(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its parts (text, in_loss) and ``formatted``, the parts joined.

    The loss covers what the assistant says, without marks.
    """

    def parts(t: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("in_loss")),
            F.struct(escape(t["text"]).alias("text"), (t["role"] == ASSISTANT).alias("in_loss")),
            F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("in_loss")),
        )

    marked = canonical_turns(conversations, id_col).select("conv_id", F.flatten(F.transform("turns", parts)).alias("parts"))
    return marked.withColumn("formatted", F.array_join(F.transform("parts", lambda p: p["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda p: F.length(p) > 0)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(END) - 1)
        return F.struct(unescape(F.replace(role, F.lit("<|n"), F.lit("\n"))).alias("role"), unescape(body).alias("text"))

    return F.transform(pieces, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the text under the loss as read back from the formatted text."""
    formatted = format_conversations(conversations)
    learnt = F.array_join(F.transform(F.filter("parts", lambda p: p["in_loss"]), lambda p: unescape(p["text"])), "")
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        sha256_of(listed).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        sha256_of(F.col("learnt")).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
