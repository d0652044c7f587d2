"""MinHash fingerprints of whole texts, and near duplicates found through them.

A fingerprint holds, for each of 120 universal hash functions, the smallest value over the text's
shingles of five words. The share of equal places of two fingerprints estimates how much the
shingle sets overlap. Texts that agree in a whole band of five places are candidates; bands meet in
Spark, and the true overlap of the shingle sets then decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.operators.components import connected_components
from metricloom.llm.frames import map_batches
from metricloom.llm.jaccard_join import links_in_groups
from metricloom.llm.words import SLICE_BYTES, shingle_hashes, split_words
from metricloom.session import checkpoint

SHINGLE_WORDS = 5
PLACES = 120
BAND_PLACES = 5
ROWS_AT_ONCE = 250
SIMILAR_PERCENT = 80

_rng = np.random.default_rng(5)
_FACTOR = _rng.integers(0, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFT = _rng.integers(0, 2**63, PLACES, dtype=np.uint64)


def signatures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of 16-bit places per text, and its number of shingles.

    A text with fewer than five words has its whole sequence as one shingle. Texts without words
    all have the largest value in each place.
    """
    words = split_words(texts)
    shingles, first = shingle_hashes(words.hashes(), words.first, SHINGLE_WORDS)
    n = np.diff(first)
    out = np.full((len(texts), PLACES), 0xFFFF, np.uint16)
    full = np.flatnonzero(n)
    if len(full):
        for k in range(PLACES):
            hashed = ((shingles * _FACTOR[k] + _SHIFT[k]) >> np.uint64(32)).astype(np.uint32)
            out[full, k] = np.minimum.reduceat(hashed, first[:-1][full]) & 0xFFFF
    return out, n


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(texts):
        base = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        yield texts.slice(begin, stop - begin)
        begin = stop


def add_fingerprints(frame: DataFrame, columns: dict[str, str], keep: list[str], likeness: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``keep`` columns plus a fingerprint, in hexadecimal digits, of each text column.

    ``columns`` maps text columns to names for their fingerprints; null gives none. ``likeness`` names
    further columns with the share of equal places, 0 to 1, of two text columns' fingerprints. A missing
    text counts as empty, and equal texts of neighbouring rows are worked on once.
    """
    likeness = likeness or {}
    texts = list(dict.fromkeys([*columns, *(c for pair in likeness.values() for c in pair)]))
    names = [*keep, *columns.values(), *likeness]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield each(batch.slice(begin, ROWS_AT_ONCE))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        every = pa.chunked_array([pc.fill_null(batch.column(c).cast(pa.large_string()), "") for c in texts])
        coded = every.combine_chunks().dictionary_encode()
        places = np.concatenate([signatures(part)[0] for part in _slices(coded.dictionary)] or [np.zeros((0, PLACES), np.uint16)])
        at = dict(zip(texts, coded.indices.to_numpy().reshape(len(texts), -1)))
        digits = [places[i].astype(">u2").tobytes().hex() for i in range(len(places))]
        made = [pa.array([digits[i] for i in at[c]], pa.string()) for c in columns]
        alike = [pa.array((places[at[a]] == places[at[b]]).mean(axis=1), pa.float64()) for a, b in likeness.values()]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *made, *alike], names=names)
    kept = [f"{c} {frame.schema[c].dataType.simpleString()}" for c in keep]
    schema = ", ".join([*kept, *(f"{n} string" for n in columns.values()), *(f"{n} double" for n in likeness)])
    return frame.mapInArrow(run, schema)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id``: the smallest id that links of at least 80 percent lead to, itself included.

    Documents that share a band meet in the group of the band's smallest document, where every two
    of them are compared by their shingles. Equal fingerprints stand for each other. Rows without
    an id are left out, and texts without words are alone.
    """
    def bands(batch: pa.RecordBatch) -> pa.RecordBatch:
        made = [signatures(part) for part in _slices(pc.fill_null(batch.column("text").cast(pa.large_string()), ""))]
        places = [row.tobytes() for block, _ in made for row in block]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([n for _, n in made]), pa.int64()), pa.array(places, pa.binary())],
                                          names=["doc_id", "n", "places"])
    source = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    prints = checkpoint(map_batches(source, bands, "doc_id long, n long, places binary"))
    same = prints.filter("n > 0").groupBy("places", "n").agg(F.min("doc_id").alias("node"))
    width = 2 * BAND_PLACES
    cut = F.array(*[F.xxhash64(F.lit(b), F.substring("places", b * width + 1, width)) for b in range(PLACES // BAND_PLACES)])
    banded = same.select(F.col("node").alias("doc_id"), "n", F.explode(cut).alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("group"), F.count("*").alias("size")).filter("size > 1").drop("size")
    members = banded.join(shared, "band").select("group", "doc_id", "n").distinct()
    parts = connected_components(links_in_groups(docs, members, SHINGLE_WORDS, SIMILAR_PERCENT))
    whole = prints.join(same, ["places", "n"], "left").join(parts, "node", "left")
    return whole.select("doc_id", F.coalesce("component", "node", "doc_id").alias("class_id"))
