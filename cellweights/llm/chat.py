"""Format conversations for training with a compiled template, and read them back.

Turns are sorted by conversation and streamed through the template, so a conversation may be
longer than a task's memory.  Control strings inside texts and roles are escaped in a way
that reading back undoes, hence no text can end a turn or start another one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweights.llm.templates import Template

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
TURNS = (
    "{% for message in messages %}<s>"
    "{% if message.role == 'user' %}[INST]{{ message.text | escape }}[/INST]"
    "{% elif message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}[ROLE]{{ message.role | escape }}[/ROLE]{{ message.text | escape }}{% endif %}"
    "</s>{% endfor %}"
)
TURN = re.compile(r"<s>(?:\[INST\](?P<user>.*)\[/INST\]|\[ROLE\](?P<role>.*)\[/ROLE\](?P<other>.*)|(?P<assistant>.*))</s>", re.S)
_INSIDE = "|".join(re.escape(c[1:]) for c in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_INSIDE})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_INSIDE})")


def escape(text: str) -> str:
    """``text`` with a backslash more after the first character of every control string."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1\2", text)


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """The formatted text of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, part, text, generated``: the pieces of the text in order, ``generated`` where
    a model should learn to write.  Turns stand by ``turn`` (NULL first), equal ones by role and
    text; repeated rows are repeated turns.  NULL roles and texts are empty; a NULL ``conv_id`` is
    one conversation.  The pieces of a conversation lie in order in one partition.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )

    def pieces(rows: Iterable[dict]) -> Iterator[tuple]:
        compiled = Template(template, {"escape": escape})
        for conv_id, messages in groupby(rows, key=lambda row: row["conv_id"]):
            same = groupby(compiled.render(messages=messages), key=lambda piece: piece[1])
            for part, (generated, run) in enumerate(same):
                yield conv_id, part, "".join(text for text, _ in run), generated

    schema = "conv_id long, part long, text string, generated boolean"
    return _stream(rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"), pieces, schema)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What :func:`format_conversations` with the template ``TURNS`` wrote, as digests.

    Returns per conversation ``n_turns``, ``turns_sha256`` over role, newline, text and newline of
    every turn, ``loss_chars`` and ``loss_sha256`` over all generated text, and ``formatted_chars``.
    Takes the pieces as they lie, in order within their partition.
    """
    return _stream(
        formatted,
        lambda rows: (_read(conv_id, parts) for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"])),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _read(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns, loss, open_text = hashlib.sha256(), hashlib.sha256(), ""
    n_turns = loss_chars = chars = 0
    for part in parts:
        chars += len(part["text"])
        if part["generated"]:
            text = unescape(part["text"])
            loss_chars += len(text)
            loss.update(text.encode())
        *closed, rest = part["text"].split("</s>")
        for text in closed:
            found = TURN.fullmatch(f"{open_text}{text}</s>")
            open_text = ""
            role = "user" if found["user"] is not None else "assistant" if found["role"] is None else unescape(found["role"])
            said = next(x for x in (found["user"], found["other"], found["assistant"]) if x is not None)
            turns.update(f"{role}\n{unescape(said)}\n".encode())
            n_turns += 1
        open_text += rest
    return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def _stream(df: DataFrame, function: Callable[[Iterable[dict]], Iterable[tuple]], schema: str, rows: int = 2000) -> DataFrame:
    """``function`` over the rows of each partition as one stream, in Arrow batches."""
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [column.split() for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])

        ready: list[tuple] = []
        for row in function(row for b in batches for at in range(0, b.num_rows, rows) for row in b.slice(at, rows).to_pylist()):
            ready.append(row)
            if len(ready) == rows:
                yield batch(ready)
                ready = []
        if ready:
            yield batch(ready)

    return df.mapInArrow(run, schema)
