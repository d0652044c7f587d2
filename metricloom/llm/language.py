"""Language of a text from its words, and from shorter and shorter letter runs for unknown words.

A known word counts with the logarithm of its share in each language. An unknown word takes the
mean over its runs of four letters that were seen in training, else of three, two or one. The
tables come from all documents whose language is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.llm.frames import map_batches, settle, spare_memory
from metricloom.llm.samples import held_out
from metricloom.llm.words import Words, mix, split_words, text_slices
from metricloom.sources.tables import read_table

UNKNOWN = "und"
ENTRIES_PER_LANGUAGE = 50_000
RUN_LENGTHS = (4, 3, 2, 1)

_HELD_KEYS = 1_500_000
_SLOTS = 20
_CERTAIN_WORDS = 20

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def bare_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and end of each word without up to three punctuation marks at either end."""
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):
        end -= _PUNCTUATION[words.data[end - 1]] & (end > start)
        start += _PUNCTUATION[words.data[np.minimum(start, len(words.data) - 1)]] & (start < end)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    full = end > start
    return text[full], start[full], end[full]


def letter_runs(words: Words, start: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``length`` characters of each word, with a mark at both ends, and each run's word."""
    before, chars = words.characters()
    first, last = before[start], before[end]
    size = last - first + 2
    begins = np.concatenate([[0], np.cumsum(size)])
    word = np.repeat(np.arange(len(size)), size)
    at = np.arange(begins[-1]) - begins[word]
    inner = (at > 0) & (at < size[word] - 1)
    marked = np.ones(len(at) + length, np.uint64)
    marked[:len(at)][inner] = chars[(first[word] + at - 1)[inner]]
    runs = np.full(len(at), length, np.uint64)
    for k in range(length):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + marked[k:k + len(at)]
    fits = (at + length <= size[word]) if length > 1 else inner
    return mix(runs[fits]), word[fits]


@dataclass
class LanguageModel:
    """Log shares per language of known hashes. ``keys`` are sorted; ``slots`` says where those with given upper bits begin."""

    languages: list[str]
    keys: np.ndarray
    logs: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], keys: np.ndarray, logs: np.ndarray) -> LanguageModel:
        order = np.argsort(keys)
        keys = np.append(keys[order], np.uint64(2**64 - 1))  # a search ends there at the latest
        logs = np.concatenate([logs[order], np.zeros((1, logs.shape[1]))]).astype(np.float32)
        slots = np.searchsorted(keys, np.arange(1 << _SLOTS, dtype=np.uint64) << np.uint64(64 - _SLOTS)).astype(np.int32)
        return cls(languages, keys, logs, slots)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's row, and whether it is known."""
        row = self.slots[(hashes >> np.uint64(64 - _SLOTS)).astype(np.int64)]
        left = np.flatnonzero(self.keys[row] < hashes)
        while len(left):
            row[left] += 1
            left = left[self.keys[row[left]] < hashes[left]]
        return row, self.keys[row] == hashes

    def predict(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its probability."""
        text, start, end = bare_words(words)
        hashes = words.span_hashes(start, end)
        row, known = self.find(hashes)
        total = np.zeros((len(words.counts), len(self.languages)))
        self._add(total, text[known], row[known])
        new, first, times = np.unique(hashes[~known], return_index=True, return_inverse=True)
        start, end, left = start[~known][first], end[~known][first], np.arange(len(new))
        logs = np.zeros((len(new), len(self.languages)), np.float32)
        for length in RUN_LENGTHS:
            runs, word = letter_runs(words, start[left], end[left], length)
            row, seen = self.find(runs)
            hits = np.bincount(word[seen], minlength=len(left))
            for i in range(len(self.languages)):
                logs[left, i] = np.bincount(word[seen], self.logs[row[seen], i], len(left)) / np.maximum(hits, 1)
            left = left[hits == 0]
        for i in range(len(self.languages)):
            total[:, i] += np.bincount(text[~known], logs[times, i], len(total))
        n = np.bincount(text, minlength=len(total))[:, None]
        mean = total / np.maximum(n, 1) * np.minimum(n, _CERTAIN_WORDS)
        share = np.exp(mean - mean.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        return best, share[np.arange(len(best)), best]

    def _add(self, total: np.ndarray, text: np.ndarray, row: np.ndarray) -> None:
        for i in range(len(self.languages)):
            total[:, i] += np.bincount(text, self.logs[row, i], len(total))


def _add_up(kinds: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of kind and key with the sum of its counts."""
    _, at, place = np.unique(keys + kinds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True, return_inverse=True)
    return kinds[at], keys[at], np.bincount(place, counts, len(at)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and of letter runs (their length), summed over as many texts as memory allows."""
    languages: list[str] = []
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def summed() -> pa.RecordBatch:
        kinds, keys, counts = _add_up(*(np.concatenate(c) for c in zip(*held)))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(languages, pa.string()).take(pa.array(kinds // 8)), pa.array((kinds % 8).astype(np.int32)),
                                           pa.array(keys.view(np.int64)), pa.array(counts)], names=["lang", "kind", "key", "n"])
    for part in (p for b in spare_memory(batches) for p in text_slices(b)):
        words = split_words(part.column("text"), lower=True)
        text, start, end = bare_words(words)
        names = part.column("lang").to_pylist()
        languages += sorted(set(names) - set(languages))
        spoken = 8 * np.array([languages.index(x) for x in names])[text]
        hashes = words.span_hashes(start, end)
        # Runs are taken from each distinct word once and count as often as the word.
        _, at, n = np.unique(hashes + spoken.astype(np.uint64), return_index=True, return_counts=True)
        held.append((spoken[at], hashes[at], n))
        for length in RUN_LENGTHS:
            runs, word = letter_runs(words, start[at], end[at], length)
            held.append(_add_up(spoken[at][word] + length, runs, n[word]))
        if sum(len(h[0]) for h in held) > _HELD_KEYS:
            yield summed()
    if held:
        yield summed()


def fit_language(docs: DataFrame, entries_per_language: int = ENTRIES_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all documents whose language is known.

    Of the words and runs that occur at least twice, each language's ``entries_per_language`` most frequent ones are kept.
    """
    counts = settle(docs.filter("lang IS NOT NULL").select("text", "lang").mapInArrow(_count, "lang string, kind int, key long, n long")
                    .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")))
    sizes = {(r.lang, r.kind): r.n for r in counts.groupBy("lang", "kind").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in sizes})
    # How many entries have each count tells from which count on a language's entries need to be ranked.
    more = Window.partitionBy("lang").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    least = (counts.groupBy("lang", "n").agg(F.count("*").alias("entries")).withColumn("more", F.coalesce(F.sum("entries").over(more), F.lit(0)))
             .filter(F.col("more") < entries_per_language).groupBy("lang").agg(F.min("n").alias("least")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "kind", "key"))
    top = (counts.join(F.broadcast(least), "lang").filter("n >= least").withColumn("place", place)
           .filter(F.col("place") <= entries_per_language).select("kind", "key").distinct())
    entries = (counts.join(top, ["kind", "key"]).groupBy("kind", "key")
               .agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")).filter("total >= 2"))
    rows = entries.select("kind", "key", *[F.coalesce(F.col("by")[lang], F.lit(0)).alias(f"n{i}") for i, lang in enumerate(languages)]).toArrow()
    kind = rows.column("kind").to_numpy()
    keys = rows.column("key").to_numpy().view(np.uint64)
    if not len(keys):
        return LanguageModel.build(languages or [UNKNOWN], np.zeros(1, np.uint64), np.zeros((1, max(1, len(languages)))))
    logs = np.stack([np.log((rows.column(f"n{i}").to_numpy() + 0.1) / (np.array([sizes.get((lang, k), 0) for k in range(5)])[kind] + 1000))
                     for i, lang in enumerate(languages)], axis=1)
    return LanguageModel.build(languages, keys, logs)


def _has_letter(texts: pa.Array, words: Words) -> np.ndarray:
    found = words.per_text(_LETTER[words.data]) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py() or "")
    return found


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each document; ``und`` with score 0 where a text has no letter or is missing."""
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: list[str] = []
        scores: list[float] = []
        for part in text_slices(batch):
            words = split_words(part.column("text"), lower=True)
            best, share = model.predict(words)
            lettered = _has_letter(part.column("text"), words)
            found.extend(names[np.where(lettered, best, len(names) - 1)])
            scores.extend(np.where(lettered, share, 0.0))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                                          names=["doc_id", "lang_pred", "score"])
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), predict, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language(docs.filter(~held_out()))
    return detect_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
