"""Chat examples for fine-tuning: one example per assistant reply.

Each reply becomes an example of its own, with every preceding turn as context and only
the reply trainable. A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``. Control
strings inside a text are escaped by a backslash between ``<`` and ``|``, which can be
undone: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
EXAMPLES = "conv_id long, example long, text string, loss_start long, loss_end long"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")
# Characters of formatted text that a task hands over in one batch.
BATCH_CHARS = 8_000_000


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    """A role also ends its line, so line breaks in it are written as ``\\n``."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted example."""
    turns = formatted.split(START)[1:]
    pairs = (t[: -len(END) - 1].split("\n", 1) for t in turns)
    return [(_unescape_role(role), unescape(text)) for role, text in pairs]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text", "")) + 200
        if chars > BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples (``conv_id``, ``example``, ``text``, ``loss_start``, ``loss_end``) from turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored.
    Turns run by ``turn``, repeated numbers by role and text. Null roles and texts are
    empty. Only the characters from ``loss_start`` to ``loss_end`` are trainable. Turns
    after the last reply, or of a conversation without one, form a last example in which
    nothing is trainable, so that the examples hold the whole conversation.

    The turns of a conversation stream through one task, which holds only the context.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def examples(rows: Iterator[dict]) -> Iterator[dict]:
        conv, context, length, n, open_turns = None, [], 0, 0, False

        def example(start: int, end: int) -> dict:
            return {"conv_id": conv, "example": n, "text": "".join(context), "loss_start": start, "loss_end": end}

        for row in rows:
            if context and row["conv_id"] != conv:
                if open_turns:
                    yield example(length, length)
                context, length, n = [], 0, 0
            conv = row["conv_id"]
            head = f"{START}{_escape_role(row['role'] or '')}\n"
            body = escape(row["text"] or "")
            context.append(f"{head}{body}{END}\n")
            start, length = length + len(head), length + len(context[-1])
            open_turns = row["role"] != "assistant"
            if not open_turns:
                yield example(start, start + len(body))
                n += 1
                context = ["".join(context)]
        if context and open_turns:
            yield example(length, length)

    ordered = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(lambda batches: _batched(examples(_rows(batches)), schema), EXAMPLES)


def example_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold when read back: turns, trainable text and length.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_sha256`` all trainable text in order; ``formatted_chars`` counts all examples.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digests(rows: Iterator[dict]) -> Iterator[dict]:
        last, loss, loss_chars, chars = None, hashlib.sha256(), 0, 0

        def digest() -> dict:
            turns = parse_turns(last["text"])  # the last example holds every turn
            said = hashlib.sha256()
            for role, text in turns:
                said.update(f"{role}\n{text}\n".encode())
            return {"conv_id": last["conv_id"], "n_turns": len(turns), "turns_sha256": said.hexdigest(),
                    "loss_chars": loss_chars, "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        for row in rows:
            if last and row["conv_id"] != last["conv_id"]:
                yield digest()
                loss, loss_chars, chars = hashlib.sha256(), 0, 0
            trainable = unescape(row["text"][row["loss_start"]:row["loss_end"]])
            loss.update(trainable.encode())
            loss_chars += len(trainable)
            chars += len(row["text"])
            last = row
        if last:
            yield digest()

    ordered = examples.repartition("conv_id").sortWithinPartitions("conv_id", "example")
    return ordered.mapInArrow(lambda batches: _batched(digests(_rows(batches)), schema), DIGESTS)
