"""Memory of fixed size for 64-bit keys: a bit table of keys that every task can hold, and running sums by key.

A key that was added to the table is always found. Another key may share its bit, so what passes is counted exactly later.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 24

HELD_KEYS = 1_000_000

_A_ROW = 32_768  # bits in a row of Spark's bitmap functions


def mark_table(keys: DataFrame) -> np.ndarray:
    """The table with a bit for each ``key``: 2 MB, gathered from at most 512 rows."""
    at = F.col("key").bitwiseAND(MARKS - 1) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(at).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    table = np.zeros(MARKS // 8, np.uint8)
    for n, bits in rows.collect():
        table[(n - 1) * _A_ROW // 8:][:_A_ROW // 8] = np.frombuffer(bits, np.uint8)
    return table


def is_marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(MARKS - 1)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def sum_by_key(parts: Iterable[tuple[np.ndarray, ...]], summed: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Add up what the parts of one task say of a key, so that fewer rows leave the task.

    A part is its keys, values that belong to the key, and last ``summed`` counts. When more than
    ``HELD_KEYS`` keys have gathered, what is held goes out and the sums start anew.
    """
    held: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, ...]:
        keys, *values = [np.concatenate(c) for c in zip(*held)]
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
        known, counts = values[:len(values) - summed], values[len(values) - summed:]
        return keys[order[first]], *[v[order[first]] for v in known], *[np.add.reduceat(c[order], first) for c in counts]
    for part in parts:
        if len(part[0]):
            held.append(part)
        if sum(len(h[0]) for h in held) > HELD_KEYS:
            held = [merged()]
            if len(held[0][0]) > HELD_KEYS // 2:
                yield held.pop()
    if held:
        yield merged()
