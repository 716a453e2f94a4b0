"""Conversations written in a chat format, with the text a model learns marked."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.template import compile_template

#: Strings with a meaning in the chat format.  None may hold a backslash.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = ("{% for message in messages %}<s>{{ message.role|escape }}[INST]"
            "{% if message.role == 'assistant' %}{% generation %}{{ message.text|escape }}{% endgeneration %}"
            "{% else %}{{ message.text|escape }}{% endif %}[/INST]</s>{% endfor %}")
TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.S)
PART_CHARS = 1 << 20

FORMATTED = "conv_id long, part int, text string, learned array<struct<start: long, end: long>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escaping(controls: Iterable[str] = CONTROLS) -> tuple[Callable[[str], str], Callable[[str], str]]:
    """Functions that hide control strings in a text and bring them back.

    A backslash goes in after the control string's first character.  Where a
    text already has backslashes there, it gets one more, so every text can be
    told from every other and comes back exactly.
    """
    places = [(re.escape(c[0]), re.escape(c[1:])) for c in controls]
    plain = re.compile("|".join(rf"(?<={a})\\*(?={b})" for a, b in places))
    hidden = re.compile("|".join(rf"(?<={a})\\+(?={b})" for a, b in places))
    return (lambda text: plain.sub(lambda m: m[0] + "\\", text),
            lambda text: hidden.sub(lambda m: m[0][1:], text))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, most: int) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) >= most:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, template: str = TEMPLATE,
                         controls: Iterable[str] = CONTROLS, part_chars: int = PART_CHARS) -> DataFrame:
    """Render each conversation of ``turns (conv_id, turn, role, text)``.

    Returns ``conv_id``, ``part``, the formatted ``text`` and ``learned``, the
    code-point ranges of that text that a model learns.  Turns are ordered by
    ``turn``, null first; rows that tie are ordered by role and text, and
    repeated rows stay.  A null role or text counts as empty.  Conversations are
    streamed turn by turn through their task, never gathered; one of over
    ``part_chars`` characters comes in several parts, in order.
    """
    controls = tuple(controls)
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
                        ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escaping(controls)[0]})

        def parts() -> Iterator[dict]:
            for conv_id, rows in groupby(_rows(batches), lambda row: row["conv_id"]):
                part, pieces, learned, length = 0, [], [], 0
                for text, is_learned in render({**row, "role": row["role"] or "", "text": row["text"] or ""}
                                               for row in rows):
                    if length >= part_chars:
                        yield {"conv_id": conv_id, "part": part, "text": "".join(pieces), "learned": learned}
                        part, pieces, learned, length = part + 1, [], [], 0
                    if is_learned and text:
                        learned.append({"start": length, "end": length + len(text)})
                    pieces.append(text)
                    length += len(text)
                yield {"conv_id": conv_id, "part": part, "text": "".join(pieces), "learned": learned}
        yield from _batches(parts(), schema, 64)

    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(render_all, FORMATTED))


def conversation_digests(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """Format conversations and check them by what can be read back.

    For each conversation: the number of turns found in the formatted text and
    a digest of their roles and texts; the length and digest of all text marked
    as learned, with control strings restored; and the formatted length.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                        ("formatted_chars", pa.int64())])

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = escaping()[1]

        def digests() -> Iterator[dict]:
            # Parts leave the formatting step whole and in order, in this same task.
            for conv_id, parts in groupby(_rows(batches), lambda row: row["conv_id"]):
                turns_hash, loss_hash = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = formatted = 0
                rest = ""
                for part in parts:
                    formatted += len(part["text"])
                    for span in part["learned"]:
                        learned = restore(part["text"][span["start"]:span["end"]])
                        loss_chars += len(learned)
                        loss_hash.update(learned.encode())
                    text, at = rest + part["text"], 0
                    for found in TURN.finditer(text):
                        turns_hash.update(f"{restore(found[1])}\n{restore(found[2])}\n".encode())
                        n_turns, at = n_turns + 1, found.end()
                    rest = text[at:]
                if rest:
                    raise ValueError(f"conversation {conv_id} cannot be read back from {rest[:80]!r}")
                yield {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns_hash.hexdigest(),
                       "loss_chars": loss_chars, "loss_sha256": loss_hash.hexdigest(),
                       "formatted_chars": formatted}
        yield from _batches(digests(), schema, 4096)

    return format_conversations(turns, part_chars=part_chars).mapInArrow(read_back, DIGESTS)
