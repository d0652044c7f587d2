"""Chat examples with one trainable reply each.

Every assistant turn becomes an example of its own: all turns before it are context, and only
its text is under the loss mask. What follows a conversation's last reply is kept in a closing
example without a trainable part, so that the output holds every turn.

Turns are written as ``<|turn|>role<|says|>text<|end|>``. Strings in a role or text that could
pass for a control string, of this template or of other common ones, get a backslash after their
first character; reading takes it out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.frames import rows_in_batches

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

TRAINABLE_ROLE = "assistant"

# What follows the first character of a control string: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST].
_CONTROL = r"(?=\||/?s>|</?SYS>>|/?INST\])"
_ESCAPE = re.compile(r"([<\[]\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[]\\*)\\" + _CONTROL)
_READ = re.compile(re.escape(TURN) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END), re.DOTALL)

EXAMPLES = "conv_id long, example int, formatted string, loss_start long, loss_end long"
_EXAMPLES = pa.schema([("conv_id", pa.int64()), ("example", pa.int32()), ("formatted", pa.string()),
                       ("loss_start", pa.int64()), ("loss_end", pa.int64())])


def escape(text: str) -> str:
    """Make control strings in a text harmless; ``unescape`` gives the text back."""
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def format_turn(role: str | None, text: str | None) -> str:
    return f"{TURN}{escape(role or '')}{SAYS}{escape(text or '')}{END}"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted example holds."""
    return [(unescape(role), unescape(text)) for role, text in _READ.findall(formatted)]


def _expand(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Examples from turns sorted by conversation; holds one conversation's text at a time."""
    current: object = turns
    context, number, pending = "", 0, False
    for conv, role, text in turns:
        if conv is None or conv != current:
            if pending:
                yield current, number, context, None, None
            current, context, number, pending = conv, "", 0, False
        context += format_turn(role, text)
        pending = role != TRAINABLE_ROLE
        if not pending:
            end = len(context) - len(END)
            yield conv, number, context, end - len(escape(text or "")), end
            number += 1
    if pending:
        yield current, number, context, None, None


def _turns(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(n).to_pylist() for n in names))


def chat_examples(conversations: DataFrame) -> DataFrame:
    """One row per example: ``conv_id, example, formatted, loss_start, loss_end``.

    ``formatted[loss_start:loss_end]`` is the only trainable part; both are null in the closing
    example of a conversation that doesn't end with a reply. Turns go by number, missing numbers
    first, then by role and text; repeated turns stay. Missing texts and roles count as empty,
    and each row without a ``conv_id`` is a conversation of its own, as nothing tells what it belongs
    to. Contexts repeat earlier turns, so the output grows with the square of a conversation's turns,
    written as a stream.
    """
    order = ["turn", "role", "text"]
    rows = conversations.select(F.col("conv_id").cast("long"), *order)
    rows = rows.repartition(F.coalesce("conv_id", F.xxhash64(*order))).sortWithinPartitions("conv_id", *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_in_batches(_expand(_turns(batches, "conv_id", "role", "text")), _EXAMPLES, lambda r: len(r[2]))
    return rows.mapInArrow(run, EXAMPLES)
