"""Packing of documents into training sequences of a fixed number of tokens.

Only the number of documents of each length matters for a good packing, and there are no more
lengths than tokens in a sequence. So the plan is made from that small histogram: documents of
over a third of a sequence are matched, longest first, with the longest partner that fits (no
three of them fit together), and shorter ones fill the smallest gap that holds them. The plan
says which documents of a length, by rank, go to which sequences; each row then looks up its own
place. No document passes through the driver, and no task sees more than its own rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.llm.frames import rows_in_batches, spare_memory
from metricloom.llm.tokens import END_ID, encoder, read_vocabulary
from metricloom.llm.words import text_slices
from metricloom.session import checkpoint
from metricloom.sources.tables import read_table

CAPACITY = 1024

_RANK_BITS = 48

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("task", pa.int32()), ("turn", pa.int64()), ("ids", pa.binary())])


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for all pieces, from the number of pieces of each length.

    Rows ``length, rank, n, sequence, offset``: the pieces of a length with ranks from ``rank`` on,
    ``n`` of them, lie at ``offset`` in the sequences from ``sequence`` on, one in each.
    """
    left = {size: n for size, n in counts.items() if n}
    rank = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {g: [] for g in range(capacity + 1)}
    plan: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def place(size: int, n: int, sequence: int, gap: int) -> int:
        plan.append((size, rank[size], n, sequence, capacity - gap))
        rank[size] += n
        left[size] -= n
        return gap - size

    sizes = sorted(left, reverse=True)
    large = [s for s in sizes if 3 * s > capacity]
    for size in large:
        while left[size]:
            mate = next((m for m in large if m <= capacity - size and left[m] > (m == size)), None)
            n = left[size] if mate is None else left[size] // 2 if mate == size else min(left[size], left[mate])
            gap = place(size, n, opened, capacity)
            if mate is not None:
                gap = place(mate, n, opened, gap)
            gaps[gap].append((opened, n))
            opened += n
    for size in sizes[len(large):]:
        while left[size]:
            gap = next((g for g in range(size, capacity + 1) if gaps[g]), None)
            if gap is None:
                n = max(1, left[size] // (capacity // size))
                gaps[capacity].append((opened, n))
                opened, gap = opened + n, capacity
            sequence, room = gaps[gap].pop()
            n = min(room, left[size])
            if n < room:
                gaps[gap].append((sequence + n, room - n))
            gaps[place(size, n, sequence, gap)].append((sequence, n))
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece: all are full but the first."""
    first = total % capacity or capacity
    return [(0, min(first, total)), *((s, capacity) for s in range(first, total, capacity))]


def document_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None,
                    keep_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity`` ids; every document ends with the end id.

    ``turn`` counts the pieces of a length within a ``task``. A missing text is an empty one.
    """
    definition = read_vocabulary(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(definition).encode, TaskContext.get().partitionId(), Counter()
        end = np.uint32(END_ID).tobytes()

        def rows() -> Iterator[tuple]:
            for part in (p for b in spare_memory(batches) for p in text_slices(b)):
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = memoryview(encode(text or "") + end)
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        own = ids[4 * start:4 * (start + length)]
                        yield doc, piece, start, length, zlib.crc32(own), task, seen[length], bytes(own) if keep_ids else None
                        seen[length] += 1
        return rows_in_batches(rows(), _PIECES, lambda r: len(r[7] or b""))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, turn long, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces; each sequence is filled from 0 without gaps."""
    pieces = checkpoint(pieces)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = checkpoint(pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
                       .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    plan = plan_sequences({r.length: r.n for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    starts = (plan[:, 0] << _RANK_BITS) + plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in spare_memory(batches):
            key = (batch.column("length").to_numpy() << _RANK_BITS) + batch.column("rank").to_numpy()
            at = np.searchsorted(starts, key, side="right") - 1
            sequence = plan[at, 3] + key - starts[at]
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(plan[at, 4])], names=[
                "doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"])
    ranked = pieces.join(tasks.drop("n"), ["length", "task"]).withColumn("rank", F.col("before") + F.col("turn"))
    return ranked.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, "
                                  "sequence_id long, offset long")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Where each piece of each document lies: one row per piece, with a checksum of its ids.

    With ``keep_ids`` the ids come too, as little-endian unsigned 32-bit integers.
    """
    placed = pack_pieces(document_pieces(docs, capacity, vocabulary, keep_ids), capacity)
    return placed if keep_ids else placed.drop("ids")


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """The sequences themselves: ``sequence_id, ids``, the ids as little-endian unsigned 32-bit integers."""
    placed = pack_pieces(document_pieces(docs, capacity, vocabulary, keep_ids=True), capacity)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packing of all documents into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
