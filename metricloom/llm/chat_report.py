"""What formatted chat examples hold, read back from their text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.chat import parse_turns, unescape
from metricloom.llm.frames import rows_in_batches

_REPORT = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                     ("n_examples", pa.int64())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    current, last, loss, chars, loss_chars, examples = None, None, hashlib.sha256(), 0, 0, 0

    def row() -> tuple:
        turns = parse_turns(last)
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        return current, len(turns), digest, loss_chars, loss.hexdigest(), chars, examples
    for batch in batches:
        for conv, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if last is not None and (conv is None or conv != current):
                yield row()
                loss, chars, loss_chars, examples = hashlib.sha256(), 0, 0, 0
            current, last = conv, text
            chars += len(text)
            examples += 1
            if start is not None:
                reply = unescape(text[start:end])
                loss.update(reply.encode())
                loss_chars += len(reply)
    if last is not None:
        yield row()


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation: its turns and trainable texts as digests, from its formatted examples."""
    rows = (examples.repartition(F.coalesce("conv_id", F.xxhash64("formatted")))
            .sortWithinPartitions("conv_id", "example"))
    return rows.mapInArrow(lambda b: rows_in_batches(_read(b), _REPORT, lambda r: 200),
                           "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                           "formatted_chars long, n_examples long")
