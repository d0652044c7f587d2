"""Small helpers that the operations on documents share."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.session import checkpoint

LAST = 2**63 - 1

OUTPUT_BYTES = 8_000_000
PART_BYTES = 4_000_000


def id_order(name: str = "doc_id") -> Column:
    """An integer id to sort and join by; a missing id comes after all others."""
    return F.coalesce(F.col(name).cast("long"), F.lit(LAST))


def text_key(name: str = "text") -> Column:
    """Tells apart rows that repeat an id with another text."""
    return F.xxhash64(F.coalesce(F.col(name), F.lit("")))


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Mark a table to be sent to every task if it has at most so many rows; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint a result and let go of the shuffle files behind it.

    Spark deletes shuffle files once the driver's garbage collector finds that nothing refers to
    them. By itself that may take half an hour, while a job of several phases fills the disks.
    """
    spark, done = df.sparkSession, checkpoint(df)
    del df  # it refers to the shuffles
    for _ in range(2):  # the first pass frees the plans, the second what only they referred to
        gc.collect()
        spark.sparkContext._jvm.System.gc()
    return done


def spare_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on a task's batches, then let Arrow return the memory behind them, which a worker would keep for its next task."""
    yield from batches
    pa.default_memory_pool().release_unused()


def map_batches(df: DataFrame, each: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
                part_bytes: int | None = None) -> DataFrame:
    """Apply a function of one Arrow batch to all batches, or to parts of them of about ``part_bytes``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spare_memory(batches):
            rows = max(1, batch.num_rows)
            step = rows if part_bytes is None else max(1, rows * part_bytes // max(part_bytes, batch.nbytes))
            for at in range(0, rows, step):
                out = each(batch.slice(at, step))
                if out is not None:
                    yield out
            del batch, out
    return df.mapInArrow(run, schema)


def rows_in_batches(rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Gather rows into batches of a bounded number of bytes."""
    held: list[tuple] = []
    total = 0
    for row in rows:
        held.append(row)
        total += size(row) + 64
        if total > OUTPUT_BYTES:
            yield _batch(held, schema)
            held, total = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)
