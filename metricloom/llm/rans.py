"""Token files: entropy-coded ids of whole documents in id order, decodable in parallel.

A file is a Parquet table of segments. A segment holds some whole documents: their ids coded by
a range asymmetric numeral system with one static frequency table, which all its blocks share.
A block is coded by itself in interleaved lanes; for each the segment keeps where its words
begin, the lanes' states there, and a checksum of its ids. So any block can be decoded alone,
and numpy codes the lanes of all blocks of a segment at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.llm.frames import id_order, rows_in_batches, text_key
from metricloom.llm.tokens import END_ID, encoder, read_vocabulary
from metricloom.session import output_root
from metricloom.sources.files import write_run
from metricloom.sources.tables import read_table

LANES = 32
STEPS = 512
SEGMENT_TOKENS = 2_000_000

_SCALE = 18
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(_SCALE)

_SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("n_tokens", pa.int64()), ("steps", pa.int32()), ("symbols", pa.binary()), ("frequencies", pa.binary()),
    ("checkpoints", pa.binary()), ("states", pa.binary()), ("checksums", pa.binary()), ("words", pa.binary())])

SEGMENTS = ("part int, segment int, doc_ids array<long>, lengths array<long>, n_tokens long, steps int, symbols binary, "
            "frequencies binary, checkpoints binary, states binary, checksums binary, words binary")


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Shares of each symbol in 2**18, at least 1 each, from how often it occurs."""
    room = (1 << _SCALE) - len(counts)
    shares = 1 + counts * room // counts.sum()
    shares[np.argmax(counts)] += (1 << _SCALE) - shares.sum()
    return shares.astype(np.uint64)


def encode_tokens(ids: np.ndarray) -> dict[str, object]:
    """Code at least one id (unsigned 32-bit) into a segment's fields."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    number = np.zeros(len(counts), np.int64)
    number[symbols] = np.arange(len(symbols))
    coded, counts = number[ids], counts[symbols]
    shares = frequency_table(counts)
    below = np.cumsum(shares) - shares
    steps = min(STEPS, -(-len(ids) // LANES))
    blocks = -(-len(ids) // (steps * LANES))
    grid = np.full(blocks * steps * LANES, np.argmax(counts))
    grid[:len(ids)] = coded
    grid = np.ascontiguousarray(grid.reshape(blocks, steps, LANES).transpose(1, 0, 2)).reshape(steps, -1)
    state = np.full(blocks * LANES, _LOW)
    words, written = np.zeros(grid.shape, np.uint32), np.zeros(grid.shape, bool)
    for t in range(steps - 1, -1, -1):
        f = shares[grid[t]]
        full = state >= (f << np.uint64(31 - _SCALE + 32))
        words[t], written[t] = state.astype(np.uint32), full
        state = np.where(full, state >> _WORD, state)
        whole = state // f
        state = (whole << _BITS) + (state - whole * f) + below[grid[t]]
    by_block = words.reshape(steps, blocks, LANES).transpose(1, 0, 2), written.reshape(steps, blocks, LANES).transpose(1, 0, 2)
    raw, size = ids.astype("<u4"), steps * LANES
    return {
        "n_tokens": len(ids), "steps": steps, "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": shares.astype("<u4").tobytes(),
        "checkpoints": np.concatenate([[0], np.cumsum(by_block[1].sum(axis=(1, 2)))]).astype("<u8").tobytes(),
        "states": state.astype("<u8").tobytes(),
        "checksums": np.array([zlib.crc32(raw[b * size:(b + 1) * size]) for b in range(blocks)], "<u4").tobytes(),
        "words": by_block[0][by_block[1]].astype("<u4").tobytes()}


def decode_tokens(segment: dict[str, object], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (not included) of a segment; all blocks by default."""
    field = lambda name, kind: np.frombuffer(segment[name], kind)
    shares = field("frequencies", "<u4").astype(np.uint64)
    below = np.cumsum(shares) - shares
    found = np.repeat(np.arange(len(shares), dtype=np.int32), shares.astype(np.int64))
    steps, checksums = segment["steps"], field("checksums", "<u4")[first:last]
    blocks = len(checksums)
    state = field("states", "<u8").reshape(-1, LANES)[first:last]
    at = field("checkpoints", "<u8").astype(np.int64)[first:first + blocks].copy()
    words = np.concatenate([field("words", "<u4"), np.zeros(LANES, np.uint32)]).astype(np.uint64)
    out = np.empty((steps, blocks, LANES), np.int32)
    for t in range(steps):
        slot = state & np.uint64((1 << _SCALE) - 1)
        symbol = found[slot]
        out[t] = symbol
        state = shares[symbol] * (state >> _BITS) + slot - below[symbol]
        low = state < _LOW
        turn = np.cumsum(low, axis=1)
        state = np.where(low, (state << _WORD) | words[np.minimum(at[:, None] + turn - 1, len(words) - 1)], state)
        at += turn[:, -1]
    size = steps * LANES
    ids = field("symbols", "<u4")[out.transpose(1, 0, 2).reshape(-1)][:segment["n_tokens"] - first * size]
    for b, checksum in enumerate(checksums):
        if zlib.crc32(ids[b * size:(b + 1) * size]) != checksum:
            raise ValueError(f"block {first + b} of a token segment is damaged")
    return ids


def token_segments(docs: DataFrame, vocabulary: str | None = None, segment_tokens: int = SEGMENT_TOKENS) -> DataFrame:
    """Segments of all documents in ascending id order, missing ids last; a missing text is empty.

    A segment ends with the document that brings it to ``segment_tokens`` ids.
    """
    definition = read_vocabulary(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, end = encoder(definition).encode, TaskContext.get().partitionId(), np.uint32(END_ID).tobytes()

        def rows() -> Iterator[tuple]:
            number, docs_held, ids_held, held = 0, [], [], 0

            def close() -> tuple:
                fields = encode_tokens(np.frombuffer(b"".join(ids_held), "<u4"))
                return part, number, docs_held, [len(i) // 4 for i in ids_held], *fields.values()
            for batch in batches:
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    ids = encode(text or "") + end
                    docs_held.append(doc)
                    ids_held.append(ids)
                    held += len(ids) // 4
                    if held >= segment_tokens:
                        yield close()
                        number, docs_held, ids_held, held = number + 1, [], [], 0
            if held:
                yield close()
        return rows_in_batches(rows(), _SEGMENT, lambda r: len(r[-1]))
    ordered = docs.select(F.col("doc_id").cast("long"), "text", id_order().alias("doc"), text_key().alias("twin"))
    return ordered.repartitionByRange("doc", "twin").sortWithinPartitions("doc", "twin").mapInArrow(run, SEGMENTS)


def write_token_file(docs: DataFrame, root: str, name: str = "tokens", vocabulary: str | None = None) -> str:
    """Write the documents' ids as a new token file and return its folder."""
    return write_run(token_segments(docs, vocabulary), root, name)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: ``doc_id, start, ids``; ``start`` counts the ids of all documents before it."""
    segments = spark.read.parquet(path)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = segments.select("part", "segment", "n_tokens")
    parts = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start")))
    starts = sizes.join(parts, "part").select("part", "segment", (F.col("part_start") + F.coalesce(
        F.sum("n_tokens").over(before.partitionBy("part").orderBy("segment")), F.lit(0))).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for i in range(batch.num_rows):
                    segment = batch.slice(i, 1).to_pylist()[0]
                    raw, at = decode_tokens(segment).tobytes(), 0
                    for doc, length in zip(segment["doc_ids"], segment["lengths"]):
                        yield doc, segment["first"] + at, raw[4 * at:4 * (at + length)]
                        at += length
        return rows_in_batches(rows(), pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())]),
                               lambda r: len(r[2]))
    return segments.join(F.broadcast(starts), ["part", "segment"]).mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all documents as a token file and report, from the file, each one's place and checksum."""
    path = write_token_file(read_table(spark, data_dir, "documents"), output_root(spark, out_dir))
    return read_token_file(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
