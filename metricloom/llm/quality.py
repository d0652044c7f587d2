"""Quality rules for documents: fixed limits on plain counts, then a learned verdict.

The learned part is a logistic regression over hashed words and hashed runs of four characters, fitted
on labelled documents and calibrated on some that the fit hasn't seen. Its inputs are shares of a
text's words and runs, so a whole text's score is a mean of weights looked up in two tables.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.frames import PART_BYTES, map_batches
from metricloom.llm.samples import labelled_texts
from metricloom.llm.words import Words, mix, shingle_hashes, split_words, text_slices
from metricloom.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_FROM = 0.2
SAMPLE_PER_LABEL = 1500

BUCKETS = 4096
RUN_CHARS = 4

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _text_of(at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.searchsorted(starts, at, side="right") - 1


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur more than once in their text, and which of these come after the first."""
    key = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, often = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, later


def text_counts(words: Words) -> dict[str, np.ndarray]:
    """The plain counts per text that the fixed rules use."""
    data, starts, n = words.data, words.text_start, len(words.counts)
    letters = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
    text = np.repeat(np.arange(n), words.counts)
    chars = np.bincount(text, letters[words.end] - letters[words.start], n).astype(np.int64)

    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate([starts[:-1], breaks + 1]))
    begin = begin[begin < len(data)]
    stop = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begin)], starts[1:][_text_of(begin, starts[:-1])])
    filled = np.searchsorted(words.start, stop) > np.searchsorted(words.start, begin)
    begin, stop = begin[filled], stop[filled]
    line_text = _text_of(begin, starts[:-1])
    _, later = _repeats(line_text, words.span_hashes(begin, stop))

    runs, first = shingle_hashes(words.hashes(), words.first, 3)
    run_text = np.repeat(np.arange(n), np.diff(first))
    often, _ = _repeats(run_text, runs)
    at = (np.arange(len(runs)) - first[run_text] + words.first[run_text])[often]
    covered = np.zeros(len(words.start) + 3, bool)
    for k in range(3):
        covered[at + k] = True
    return {"n_words": words.counts, "word_chars": chars, "n_symbols": words.per_text(_SYMBOL[data]),
            "n_dup_lines": np.bincount(line_text[later], minlength=n),
            "n_repeat_words": np.bincount(text[covered[:len(text)]], minlength=n)}


def _hashed(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bucket for each word and for each run of four characters, and where each text's runs begin.

    A run starts at every character; those at the end of a text are shorter.
    """
    def bucket(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(40)) % np.uint64(BUCKETS)).astype(np.int32)
    chars = np.flatnonzero((words.data & 0xC0) != 0x80)
    first = np.searchsorted(chars, words.text_start)
    after = np.append(chars, np.full(RUN_CHARS, len(words.data)))[RUN_CHARS:]
    runs = words.span_hashes(chars, np.minimum(after, np.repeat(words.text_start[1:], np.diff(first))))
    return bucket(words.hashes()), bucket(runs), first


@dataclass
class QualityModel:
    """``weights`` of word and run buckets; ``slope`` and ``shift`` turn their sum into a probability."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, words: Words) -> np.ndarray:
        word, run, first = _hashed(words)
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        by_word = np.bincount(text, self.weights[word], len(words.counts)) / np.maximum(words.counts, 1)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[BUCKETS + run], dtype=np.float64)])
        by_run = np.diff(sums[first]) / np.maximum(np.diff(first), 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * (by_word + by_run) + self.shift, -30, 30)))


def _shares(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for i in range(batch.num_rows):
        word, run, _ = _hashed(split_words(batch.column("text").slice(i, 1)))
        shares = np.concatenate([np.bincount(word, minlength=BUCKETS) / max(1, len(word)), np.bincount(run, minlength=BUCKETS) / max(1, len(run))])
        rows.append(zlib.compress(shares.astype(np.float32).tobytes(), 1))  # mostly zeros
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label").cast(pa.int32()), pa.array(rows, pa.binary())],
                                      names=["doc_id", "label", "shares"])


def _descend(x: np.ndarray, y: np.ndarray, used: np.ndarray, steps: int, rate: float, decay: float) -> tuple[np.ndarray, float]:
    """Logistic regression on the ``used`` rows by gradient steps with momentum; both labels weigh the same."""
    w, b, vw, vb = np.zeros(x.shape[1], x.dtype), 0.0, 0.0, 0.0
    weigh = used * np.where(y == 1, 0.5 / max(1, (y[used] == 1).sum()), 0.5 / max(1, (y[used] == 0).sum()))
    for _ in range(steps):
        off = weigh * (1 / (1 + np.exp(-np.clip(x @ w + b, -30, 30))) - y)
        vw, vb = 0.9 * vw + off.astype(x.dtype) @ x + decay * w, 0.9 * vb + off.sum()
        w, b = w - rate * vw, b - rate * vb
    return w, b


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on up to ``per_label`` documents of either ``quality`` label; a fifth of them calibrates.

    Without documents of both labels every document gets probability 1.
    """
    sample = labelled_texts(docs, labels, "quality", per_label)
    rows = sorted(map_batches(sample, _shares, "doc_id long, label int, shares binary").collect())
    y = np.array([r.label for r in rows])
    if len(set(y)) < 2:
        return QualityModel(np.zeros(2 * BUCKETS), 1.0, 30.0)
    x = np.empty((len(rows), 2 * BUCKETS), np.float32)
    for i in range(len(rows)):
        x[i] = np.frombuffer(zlib.decompress(rows[i].shares), np.float32)
        rows[i] = None
    spread = np.array([x[:, i].std() for i in range(x.shape[1])], np.float32) + np.float32(1e-3)
    x /= spread
    check = np.arange(len(y)) % 5 == 0
    if min((y[check] == 1).sum(), (y[check] == 0).sum(), (y[~check] == 1).sum(), (y[~check] == 0).sum()) < 5:
        check[:] = True
    fitted = ~check if not check.all() else check
    w, _ = _descend(x, y, fitted, 300, 0.05, 1e-3)
    seen = (x @ w)[check]
    middle, scale = seen.mean(), seen.std() + 1e-9
    slope, shift = _descend(((seen - middle) / scale)[:, None], y[check], np.ones(len(seen), bool), 500, 0.5, 1e-3)
    return QualityModel((w / spread).astype(np.float64), float(slope[0] / scale), float(shift - slope[0] * middle / scale))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``row`` (all columns of the document), the plain counts, ``base_failed``, ``probability`` and ``kept``.

    A text with under 50 words, or with over half of its words in repeated three-word runs, fails
    the fixed rules; a missing text has no words. Others are kept from probability 0.2 on, as a
    good text lost costs more than a poor one kept.
    """
    source = docs.select(F.struct("*").alias("row"))
    names = ["row", *COUNTS, "base_failed", "probability", "kept"]

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts: list[list[np.ndarray]] = []
        texts = pa.RecordBatch.from_arrays([batch.column("row").field("text")], names=["text"])
        for part in text_slices(texts):
            words = split_words(part.column("text"))
            counts = text_counts(words)
            failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])
            likely = model.probability(words)
            parts.append([*(counts[c].astype(np.int64) for c in COUNTS), failed, likely, ~failed & (likely >= KEEP_FROM)])
        columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
        return pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=names)
    row = source.schema["row"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return map_batches(source, lambda b: score(b) if b.num_rows else None,
                       f"row {row}, {counts}, base_failed boolean, probability double, kept boolean", PART_BYTES)


def keep_good_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    return score_quality(docs, model).filter("kept").select("row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with the model fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs.select("doc_id", "text"), model).select("row.doc_id", *COUNTS, "base_failed", "kept", "probability")
