"""Format conversations for training and find each turn in what a template wrote.

A template is a black box: a function of turns and, optionally, the role of a turn to
open. ``locate_turns`` renders one more turn at a time and compares each output with
the one before. What was added is the turn's span; opening the turn tells where its
text begins, and the turn without text how much follows it. A template whose output for
more turns does not begin with the output for fewer rewrites history: spans found
earlier would be wrong, so the conversation gets none and the turn is reported.

Rendering every prefix takes time with the square of a conversation's turns, which are
few; conversations are independent of each other.

The template here writes ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. Inside texts ``<|`` gets a backslash, one more if it has some
already, so control strings in a text stay text and reading back restores them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_BREAK_IN_ROLE = "<|n|>"          # no escaped text contains it

Turn = tuple[str, str]
Template = Callable[[list[Turn], str | None], str]

_SPAN = pa.struct([("role", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                   ("text_start", pa.int64()), ("text_end", pa.int64())])
_FORMATTED = ("formatted STRING, rewritten_at INT, "
              "spans ARRAY<STRUCT<role: STRING, start: BIGINT, end: BIGINT, text_start: BIGINT, text_end: BIGINT>>")


@lru_cache(maxsize=4096)
def _escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def _opening(role: str) -> str:
    return f"{START}{_escaped(role)}\n" if "\n" not in role else \
        f"{START}{_escaped(role).replace(chr(10), _BREAK_IN_ROLE)}\n"


def marked_turns(turns: list[Turn], open_role: str | None = None) -> str:
    """The template that marks each turn's start and end."""
    return "".join([f"{_opening(role)}{_escaped(text)}{END}\n" for role, text in turns]
                   + ([_opening(open_role)] if open_role is not None else []))


def locate_turns(template: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int, int, int]], int | None]:
    """The whole output, each turn's span and text span in it, and the turn at which history was rewritten."""
    before, spans = template([], None), []
    for number, (role, text) in enumerate(turns):
        output = template(turns[:number + 1], None)
        opened = template(turns[:number], role)
        if not (output.startswith(before) and opened.startswith(before) and output.startswith(opened)):
            return template(turns, None), [], number
        after = len(template(turns[:number] + [(role, "")], None)) - len(opened)
        spans.append((len(before), len(output), len(opened), len(output) - after))
        before = output
    return before, spans, None


def format_conversations(turns: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, the ``formatted`` text, the ``spans`` of its turns in
    characters and ``rewritten_at``, null for a template that only appends. Rows that
    share a turn number follow by role and text, repeated rows included; a null number
    comes first. Null roles and texts are empty.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def render(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts, places, spans = [], [], []
                for rows in part.column(1).to_pylist():
                    listed = [(r["role"], r["text"]) for r in rows]
                    text, found, rewritten = locate_turns(template, listed)
                    texts.append(text)
                    places.append(rewritten)
                    spans.append([dict(zip(("role", "start", "end", "text_start", "text_end"), (role, *span)))
                                  for (role, _), span in zip(listed, found)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), pa.array(places, pa.int32()), pa.array(spans, pa.list_(_SPAN))],
                    names=["conv_id", "formatted", "rewritten_at", "spans"])

    return grouped.mapInArrow(render, f"conv_id {id_type}, {_FORMATTED}")


def unescaped(text: Column) -> Column:
    """A text as it was before the template escaped it."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def turns_read_back(formatted: str = "formatted") -> Column:
    """Role and text of every turn, parsed from the formatted text."""
    def parse(piece):
        body = F.substring_index(piece, f"{END}\n", 1)
        role = F.replace(F.substring_index(body, "\n", 1), F.lit(_BREAK_IN_ROLE), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"), unescaped(F.substr(body, F.instr(body, "\n") + 1)).alias("text"))
    return F.transform(F.slice(F.split(formatted, re.escape(START)), 2, 1 << 30), parse)


def loss_text(role: str = "assistant") -> Column:
    """All text under the loss mask: the texts of one role, in order, with nothing between."""
    spans = F.filter("spans", lambda s: s["role"] == role)
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(
        F.col("formatted"), (s["text_start"] + 1).cast("int"), (s["text_end"] - s["text_start"]).cast("int")))), "")


def training_digest(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and report, read back from the output, what it says and what is trained on."""
    rows = format_conversations(turns).withColumn("parsed", turns_read_back()).withColumn("loss", loss_text())
    said = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("parsed").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
