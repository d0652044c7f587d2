"""Phrases whose words stand together more often than their parts suggest, per language.

Runs of up to four words are counted by weighted acyclic automata. Each shard of the texts sorts its
runs; one after another adds only the states beyond those it shares with the run before it, and
carries its count as weight. The automata are cut into ranges of prefixes that hold about equally
many runs, so even a very common phrase start is spread over tasks. For each range the
automata of all shards are united and weights of equal runs added; the weight of a prefix is the
sum below it. The ranges are counted in several passes over the texts, so that only a part of all automata
is on disk at a time. Words that are too rare for any phrase end a run before the automata are built.

A phrase is then composed with the counts of its parts by joins on their labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.llm.frames import map_batches, settle
from metricloom.llm.marks import is_marked, mark_table
from metricloom.llm.words import mix, split_words, text_slices, value_keys
from metricloom.sources.tables import read_table

LENGTH = 4
MIN_COUNT = 30
TOP_PHRASES = 2000
UNDETERMINED = "und"

SLICE_BYTES = 1_000_000
SHARD_RUNS = 500_000
RANGES = 64
RANGE_WORDS = 4_000_000
PASSES = 4
SAMPLED_WORDS = 2_000_000

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN_WORDS = _ENDS_PIECE.copy()
_BETWEEN_WORDS[[0x20, 0x09]] = True

_LABELS = [f"w{i}" for i in range(LENGTH)]


class _Slice:
    """Words of some texts: a label of language and word for each, and where pieces of text end."""

    def __init__(self, part: pa.RecordBatch):
        self.words = split_words(part.column("text"), lower=True, between=_BETWEEN_WORDS)
        doc = np.repeat(np.arange(part.num_rows), self.words.counts)
        self.lang = value_keys(part.column("lang"))[doc]
        self.labels = np.maximum(mix(self.words.hashes() + self.lang * np.uint64(3)), np.uint64(1))
        piece = np.cumsum(_ENDS_PIECE[self.words.data])[self.words.start]
        self.goes_on = np.zeros(len(doc), bool)
        self.goes_on[:-1] = (doc[1:] == doc[:-1]) & (piece[1:] == piece[:-1])

    def runs(self, marks: np.ndarray, least: int = 0, most: int = 0xFFFF) -> tuple[np.ndarray, np.ndarray]:
        """The labels of the run that starts at each marked word, 0 after its end, and its language.

        Only words whose labels begin with 16 bits from ``least`` to ``most`` start a run.
        """
        known = is_marked(marks, self.labels)
        begins = self.labels >> np.uint64(48)
        here = np.flatnonzero(known & (begins >= least) & (begins <= most))
        out = np.zeros((len(here), LENGTH), np.uint64)
        out[:, 0] = self.labels[here]
        goes_on, labels = np.append(self.goes_on, np.zeros(LENGTH, bool)), np.append(self.labels, np.zeros(LENGTH, np.uint64))
        known = np.append(known, np.zeros(LENGTH, bool))
        more = np.ones(len(here), bool)
        for d in range(1, LENGTH):
            more &= goes_on[here + d - 1] & known[here + d]
            out[more, d] = labels[here + d][more]
        return out, self.lang[here]


def _places(labels: np.ndarray) -> np.ndarray:
    """Where runs lie in the order of prefixes: 16 bits of each label."""
    out = np.zeros(len(labels), np.uint64)
    for d in range(LENGTH):
        out = (out << np.uint64(16)) | (labels[:, d] >> np.uint64(48))
    return out


def _sorted_sums(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of four 32-bit numbers in order, and the summed counts of each."""
    high, low = (ids[:, 0] << np.uint64(32)) | ids[:, 1], (ids[:, 2] << np.uint64(32)) | ids[:, 3]
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.ones(len(order), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    first = np.flatnonzero(new)
    return ids[order[first]], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _pack(values: np.ndarray, kind: str) -> bytes:
    raw = values.astype(kind).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd"), kind)


def _automaton(ids: np.ndarray, counts: np.ndarray, labels: np.ndarray, langs: np.ndarray) -> tuple:
    """Sorted distinct runs as an automaton: per run, how many states it shares with the one before, new arcs and its weight."""
    used, number = np.unique(ids, return_inverse=True)
    ids = number.reshape(ids.shape)
    new = np.ones(ids.shape, bool)
    new[1:] = np.logical_or.accumulate(ids[1:] != ids[:-1], axis=1)
    return (_pack(labels[used], "<u8"), _pack(langs[used], "<u8"), _pack(LENGTH - new.sum(axis=1), "u1"), _pack(ids[new], "<u4"), _pack(counts, "<u4"))


def _read_automaton(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    shared, arcs = _unpack(row["shared"], "u1"), _unpack(row["arcs"], "<u4")
    new = np.arange(LENGTH) >= shared[:, None]
    at = np.where(new, np.cumsum(new).reshape(new.shape) - 1, 0)
    return arcs[np.maximum.accumulate(at, axis=0)], _unpack(row["counts"], "<u4").astype(np.int64), _unpack(row["labels"], "<u8"), _unpack(row["langs"], "<u8")


def _word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each word: ``lang, label, n``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for part in text_slices(batch, limit=SLICE_BYTES):
            words = _Slice(part)
            labels, first, n = np.unique(words.labels, return_index=True, return_counts=True)
            found.append((words.lang[first].view(np.int64), labels.view(np.int64), n))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["lang", "label", "n"])
    return map_batches(docs, run, "lang long, label long, n long").groupBy("lang", "label").agg(F.sum("n").alias("n"))


def _borders(docs: DataFrame, marks: np.ndarray, words: int, ranges: int) -> np.ndarray:
    """Prefixes that part the runs into about equal ranges, judged by a sample of documents."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        places = [_places(_Slice(part).runs(marks)[0])[::8] for part in text_slices(batch, limit=SLICE_BYTES)]
        # Halved, so that they stay in order as signed numbers.
        return pa.RecordBatch.from_arrays([pa.array((np.concatenate(places) >> np.uint64(1)).view(np.int64))], ["place"])
    share = min(1.0, SAMPLED_WORDS / max(words, 1))
    sample = docs.filter(F.xxhash64("text") / F.lit(2.0**64) + 0.5 <= share)
    cuts = map_batches(sample, run, "place long").agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0]
    return np.unique(np.array(cuts or [], np.uint64)) << np.uint64(1)


def _shard_automata(docs: DataFrame, marks: np.ndarray, borders: np.ndarray, first: int, last: int) -> DataFrame:
    """One automaton for each shard of texts and range of prefixes from ``first`` to before ``last``."""
    least = int(borders[first - 1]) >> 48 if first else 0
    most = int(borders[last - 1]) >> 48 if last <= len(borders) else 0xFFFF

    def build(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        runs, langs, of = (np.concatenate(c) for c in zip(*held))
        labels, at = np.unique(runs, return_index=True)
        langs, rows = langs[at // LENGTH], []
        order = np.argsort(of, kind="stable")
        cuts = np.flatnonzero(np.diff(of[order], prepend=-1))
        for piece in np.split(order, cuts[1:]):
            ids, counts = _sorted_sums(np.searchsorted(labels, runs[piece]).astype(np.uint64), np.ones(len(piece), np.int64))
            rows.append((int(of[piece[0]]), *_automaton(ids, counts, labels, langs)))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in text_slices(batch, limit=SLICE_BYTES):
                runs, langs = _Slice(part).runs(marks, least, most)
                of = np.searchsorted(borders, _places(runs), side="right")
                mine = (of >= first) & (of < last)
                if mine.any():
                    held.append((runs[mine], langs[mine], of[mine]))
                    size += len(held[-1][0])
                if size >= SHARD_RUNS:
                    yield build(held)
                    held, size = [], 0
        if held:
            yield build(held)
    names = ["range", "labels", "langs", "shared", "arcs", "counts"]
    return docs.mapInArrow(run, "`range` long, labels binary, langs binary, shared binary, arcs binary, counts binary")


def _united(automata: DataFrame, borders: np.ndarray, min_count: int) -> DataFrame:
    """Runs of all lengths that may be frequent, with their counts in each range, from its united automata.

    A prefix that a border cuts has only a part of its count in a range; such parts are all kept.
    """
    def run(rows: pa.Table) -> pa.Table:
        ids, counts, labels, langs = zip(*[_read_automaton(r) for r in rows.to_pylist()])
        known, first = np.unique(np.concatenate(labels), return_index=True)
        lang_of = np.concatenate(langs)[first]
        runs = np.concatenate([np.searchsorted(known, own)[i] for own, i in zip(labels, ids)]).astype(np.uint64)
        runs, counts = _sorted_sums(runs, np.concatenate(counts))
        new = np.ones(runs.shape, bool)
        new[1:] = np.logical_or.accumulate(runs[1:] != runs[:-1], axis=1)
        spelled = known[runs]
        places, found = _places(spelled), []
        for d in range(LENGTH):
            first = np.flatnonzero(new[:, d])
            n = np.add.reduceat(counts, first)
            rest = np.uint64((1 << 16 * (LENGTH - 1 - d)) - 1)
            low = places[first] & ~rest
            cut = np.searchsorted(borders, low, side="right") != np.searchsorted(borders, low | rest, side="right")
            keep = ((n >= min_count) | cut) & (spelled[first, d] > 0)
            phrase = spelled[first[keep]].copy()
            phrase[:, d + 1:] = 0
            found.append((lang_of[runs[first[keep], 0].astype(np.int64)].view(np.int64), *phrase.T.astype(np.int64), n[keep]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], ["lang", *_LABELS, "n"])
    return automata.groupBy("range").applyInArrow(run, f"lang long, {', '.join(f'{c} long' for c in _LABELS)}, n long")


def _run_counts(docs: DataFrame, marks: np.ndarray, borders: np.ndarray, min_count: int) -> DataFrame:
    """Frequent runs of all lengths: ``lang, *labels, n``. The automata of a pass are gone before the next one begins."""
    cuts = [(len(borders) + 1) * i // PASSES for i in range(PASSES + 1)]
    passes = [settle(_united(_shard_automata(docs, marks, borders, first, last), borders, min_count)) for first, last in pairwise(cuts) if first < last]
    rows = reduce(DataFrame.unionByName, passes)
    return settle(rows.groupBy("lang", *_LABELS).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _parts(first: int, last: int) -> list[Column]:
    """The labels of a phrase from one word to before another, as those of a phrase."""
    return [F.col(_LABELS[i]) if i < last else F.lit(0).cast("long") for i in range(first, last)] + [F.lit(0).cast("long")] * (LENGTH - last + first)


def _exploded(phrases: DataFrame, length: Column, cases: list[tuple[int, Column]], *keep: str) -> DataFrame:
    """One row per case that needs at most as many words as the phrase has."""
    fitting = F.filter(F.array(*[F.struct(F.lit(n).alias("of"), c.alias("case")) for n, c in cases]), lambda c: c["of"] == length)
    return phrases.select(*keep, F.explode(fitting).alias("_c")).select(*keep, "_c.case.*")


def _labelled(values: list[Column], prefix: str = "") -> list[Column]:
    return [v.alias(prefix + name) for v, name in zip(values, _LABELS)]


def _scored(counts: DataFrame) -> DataFrame:
    """Candidates with the cut that scores lowest: ``lang, *labels, a, l, r, score``, without those that a longer one covers."""
    length = sum(F.when(F.col(c) != 0, 1).otherwise(0) for c in _LABELS)
    phrases = counts.filter(F.col(_LABELS[1]) != 0).withColumnRenamed("n", "a").withColumn("words", length)
    cuts = [(n, F.struct(F.lit(k).alias("cut"), *_labelled(_parts(0, k), "l_"), *_labelled(_parts(k, n), "r_")))
            for n in range(2, LENGTH + 1) for k in range(1, n)]
    cut = _exploded(phrases, F.col("words"), cuts, *_LABELS, "lang", "a")
    for side in ("l_", "r_"):
        part = counts.select(*[F.col(c).alias(side + c) for c in _LABELS], F.col("n").alias(side[0]))
        cut = cut.join(part, [side + c for c in _LABELS])
    score = F.expr("CAST(CAST(2000000 * CAST(a AS DECIMAL(20)) AS DECIMAL(38)) DIV (CAST(l AS DECIMAL(20)) + r) AS LONG)")
    best = (cut.withColumn("score", score).groupBy("lang", *_LABELS, "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_b"))
            .select("lang", *_LABELS, "a", "_b.l", "_b.r", "_b.score"))
    inner = [(n, F.struct(*_labelled(_parts(i, i + m)))) for n in range(3, LENGTH + 1) for m in range(2, n) for i in range(n - m + 1)]
    around = _exploded(phrases.filter("words > 2"), F.col("words"), inner, "a").groupBy(*_LABELS).agg(F.max("a").alias("longer"))
    best = best.join(around, _LABELS, "left")
    covered = F.coalesce(F.col("longer").cast("decimal(20)") * 100 >= F.col("a").cast("decimal(20)") * 80, F.lit(False))
    return best.filter(~covered).drop("longer")


def _spellings(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The words behind labels: ``label, word``."""
    marks = mark_table(labels.select(F.col("label").alias("key")))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found = []
        for part in text_slices(batch, limit=SLICE_BYTES):
            words = _Slice(part)
            at = np.flatnonzero(is_marked(marks, words.labels))
            labels, first = np.unique(words.labels[at], return_index=True)
            text = words.words.data.tobytes()
            spans = zip(words.words.start[at[first]].tolist(), words.words.end[at[first]].tolist())
            found.append(pa.record_batch([pa.array(labels.view(np.int64)), pa.array([text[a:b] for a, b in spans], pa.binary()).cast(pa.string())],
                                         ["label", "word"]))
        return pa.Table.from_batches(found).combine_chunks().to_batches()[0] if sum(map(len, found)) else None
    return map_batches(docs, run, "label long, word string").distinct().join(labels, "label", "left_semi")


def phrase_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts, with A-Z in lower case, fall into pieces at ``.,;:!?`` and line ends, pieces into words at
    blanks and tabs. A phrase has 2 to 4 words of a piece and occurs ``a >= min_count`` times in its
    language, overlaps included. Cut after any word into parts that occur ``l`` and ``r`` times, it scores
    2,000,000 a / (l + r), rounded down, at the cut that scores lowest (of equals, the first). A phrase
    is left out if a longer one that holds it occurs at least 80 % as often. ``n`` counts the words of the
    language. Ties of score go by falling ``a``, then by phrase.

    A null language is ``und``, a null text empty. Repeated rows count each time; other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = settle(_word_counts(docs).groupBy("lang", (F.col("n") >= min_count).alias("enough"), F.when(F.col("n") >= min_count, F.col("label")).alias("key"))
                   .agg(F.sum("n").alias("n")))
    marks = mark_table(words.filter("enough").select("key"))
    total = words.agg(F.sum("n")).first()[0] or 0
    ranges = max(RANGES, total // RANGE_WORDS)
    borders = _borders(docs, marks, total, ranges)
    counts = _run_counts(docs, marks, borders, min_count)
    ranked = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc())
    # Ties at the end stay until their words are known.
    best = settle(_scored(counts).withColumn("turn", F.rank().over(ranked)).filter(F.col("turn") <= top))
    labels = best.select(F.explode(F.array(*_LABELS)).alias("label")).filter("label != 0").distinct()
    spelled = settle(_spellings(docs, labels))
    for c in _LABELS:
        best = best.join(spelled.select(F.col("label").alias(c), F.col("word").alias(f"{c}_word")), c, "left")
    best = best.withColumn("phrase", F.concat_ws(" ", *[f"{c}_word" for c in _LABELS]))
    names = map_batches(docs.select("lang").distinct(), lambda b: pa.RecordBatch.from_arrays(
        [b.column("lang"), pa.array(value_keys(b.column("lang")).view(np.int64))], ["name", "lang"]), "name string, lang long")
    sizes = names.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase"))
    return (best.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).join(sizes, "lang")
            .select(F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score"))


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of the documents table."""
    return phrase_collocations(read_table(spark, data_dir, "documents", ["text", "lang"]))
