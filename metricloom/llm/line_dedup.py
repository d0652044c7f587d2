"""Removal of lines that other documents repeat.

Line keys are sorted over the whole corpus by key, document and position, so that a stream
over each range meets the first document of a line before all others. What leaves that
stream is line numbers, not text: they become one compressed bitmap of kept lines per document.

A line that a large part of all documents share fills several ranges. Each range reports the
first document of its outermost keys, and these few rows settle the lines at range borders.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.frames import PART_BYTES, id_order, map_batches, text_key
from metricloom.session import checkpoint
from metricloom.sources.tables import read_table

MIN_KEY_CHARS = 10

_KEYS = pa.schema([("key1", pa.int64()), ("key2", pa.int64()), ("doc", pa.int64()), ("twin", pa.int64()),
                   ("line", pa.int32())])


def line_key(line: bytes) -> bytes:
    """The line without ASCII white space at its ends, A-Z in lower case."""
    return line.strip(b" \t\n\v\f\r").lower()



def _line_keys(batch: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    digests, rows, numbers = [], [], []
    for row, text in enumerate(batch.column("text").cast(pa.large_binary()).to_pylist()):
        for number, line in enumerate((text or b"").split(b"\n")):
            key = line_key(line)
            if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars):
                digests.append(hashlib.blake2b(key, digest_size=16).digest())
                rows.append(row)
                numbers.append(number)
    keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    at = pa.array(rows, pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[:, 0]), pa.array(keys[:, 1]), batch.column("doc").take(at), batch.column("twin").take(at),
         pa.array(numbers, pa.int32())], schema=_KEYS)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines after their key's first document, from rows sorted by key, document and position.

    Rows of the range's first key keep their key, as that key may begin in an earlier range.
    Rows with line -1 name the first document of the range's first and last key.
    """
    opening = current = None
    owner = 0
    edges: dict[tuple[int, int], int] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        k1, k2, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        new = np.ones(len(k1), bool)
        new[1:] = (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])
        new[0] = current != (k1[0], k2[0])
        begins = np.flatnonzero(new)
        owners = np.concatenate([[owner], doc[begins]])[np.cumsum(new)]
        if opening is None:
            opening = (k1[0], k2[0])
            edges[opening] = int(doc[0])
        current, owner = (k1[-1], k2[-1]), int(owners[-1])
        open_rows = (k1 == opening[0]) & (k2 == opening[1])
        out = np.flatnonzero(open_rows | (doc != owners))
        hide = pa.array(~open_rows[out])
        picked = batch.take(pa.array(out))
        yield pa.RecordBatch.from_arrays(
            [pa.array(k1[out], mask=hide.to_numpy(zero_copy_only=False)),
             pa.array(k2[out], mask=hide.to_numpy(zero_copy_only=False)),
             picked.column(2), picked.column(3), picked.column(4)], schema=_KEYS)
    if current is not None:
        edges[current] = min(owner, edges.get(current, owner))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in edges], pa.int64()), pa.array([k[1] for k in edges], pa.int64()),
             pa.array(list(edges.values()), pa.int64()), pa.array([0] * len(edges), pa.int64()),
             pa.array([-1] * len(edges), pa.int32())], schema=_KEYS)


def pack_bitmap(dropped: np.ndarray) -> bytes:
    """Compressed bits, 1 for each kept line, in whole bytes; lines after the last bit are kept."""
    keep = np.ones(int(dropped.max()) // 8 * 8 + 8, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def kept_lines(text: str | None, bitmap: bytes | None) -> tuple[list[str], int]:
    """The lines that a bitmap keeps, and how many the text has."""
    lines = (text or "").split("\n")
    if bitmap is None:
        return lines, len(lines)
    keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).astype(bool)[:len(lines)]
    return [x for x, k in zip(lines, keep) if k] + lines[len(keep):], len(lines)


def line_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``doc, twin, bitmap`` for each document that loses lines.

    A line goes if its key has at least ``min_chars`` characters and a document with a smaller
    id has it too. The first document keeps all its copies. ``doc`` is the id (a missing id
    counts as the largest) and ``twin`` tells apart rows that repeat an id with another text;
    rows with the same id never take lines from each other.
    """
    source = docs.select(id_order().alias("doc"), text_key().alias("twin"), "text")
    keys = map_batches(source, lambda b: _line_keys(b, min_chars), "key1 long, key2 long, doc long, twin long, line int", PART_BYTES)
    order = ["key1", "key2", "doc", "twin", "line"]
    found = checkpoint(keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_repeats, keys.schema))
    first = (found.filter("line = -1").groupBy("key1", "key2").agg(F.min("doc").alias("first")))
    opened = (found.filter("line >= 0 AND key1 IS NOT NULL").join(F.broadcast(first), ["key1", "key2"])
              .filter("doc <> first").select("doc", "twin", "line"))
    dropped = (found.filter("line >= 0 AND key1 IS NULL").select("doc", "twin", "line").unionByName(opened)
               .groupBy("doc", "twin").agg(F.collect_list("line").alias("lines")))

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        maps = [pack_bitmap(np.asarray(x)) for x in batch.column("lines").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("twin"), pa.array(maps, pa.binary())],
                                          names=["doc", "twin", "bitmap"])
    return map_batches(dropped, pack, "doc long, twin long, bitmap binary")


def _with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``row`` (all columns), ``text`` and ``bitmap`` (null where nothing goes)."""
    left = docs.select(F.struct("*").alias("row"), "text", id_order().alias("doc"), text_key().alias("twin"))
    return left.join(bitmaps, ["doc", "twin"], "left")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """The documents without lines that an earlier document has; ``n_chars`` follows the text.

    A missing text stays missing. A document whose lines all go keeps its row with an empty text.
    """
    joined = _with_bitmaps(docs, line_bitmaps(docs, min_chars))

    def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t if t is None or b is None else "\n".join(kept_lines(t, b)[0])
                 for t, b in zip(batch.column("row").field("text").to_pylist(), batch.column("bitmap").to_pylist())]
        return pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "clean"])
    row = joined.schema["row"].dataType.simpleString()
    out = map_batches(joined.select("row", "bitmap"), apply, f"row {row}, clean string", PART_BYTES)
    new = {"text": F.col("clean"), "n_chars": F.coalesce(F.length("clean"), F.lit(0)).cast("long")}
    return out.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many of them earlier documents hold, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    joined = _with_bitmaps(docs, line_bitmaps(docs)).select(F.col("row.doc_id").alias("doc_id"), "text", "bitmap")

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        total, dropped, digests = [], [], []
        for text, bitmap in zip(batch.column("text").to_pylist(), batch.column("bitmap").to_pylist()):
            lines, n = kept_lines(text, bitmap)
            total.append(n)
            dropped.append(n - len(lines))
            digests.append(hashlib.sha256("\n".join(lines).encode()).hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(digests)],
            names=["doc_id", "n_lines", "n_dropped", "kept_sha256"])
    return map_batches(joined, digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string", PART_BYTES)


# The same report in plain SQL. Lines are compared by their keys in full.
LINE_DEDUP_REPORT_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(l, 1) AS line, unnest(l) AS content
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(content, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
marked AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS gone FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
