"""Toxicity of whole texts by a small convolutional classifier over hashed words.

Words are embedded by their hash; filters one, two and three words wide run over the text, and
the strongest answer of each filter decides. The network learns from all labelled texts: they are dealt
into shards, each shard improves the same network, and the means of what they found are the next
one. Words of fewer than three texts share the zero vector, so that names and typing errors can't
be learned by heart.

The score is calibrated by language, as detected from the text: 0.7 is the point that separates
toxic from other labelled texts of that language. Nothing but the text goes into a score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.frames import PART_BYTES, map_batches, settle
from metricloom.llm.language import LanguageModel, bare_words, fit_language
from metricloom.llm.marks import is_marked, mark_table
from metricloom.llm.samples import held_out, known_labels
from metricloom.llm.words import Words, split_words, text_slices
from metricloom.sources.tables import read_table

THRESHOLD = 0.7
MIN_TEXTS = 3
VOCABULARY = 50_000
SHARD_TEXTS = 4000

WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 8
ROUNDS = 3
EPOCHS = 10
HIDDEN_WORDS = 0.3

_FEW = 10
_STEPS = 256


@dataclass
class ToxicityModel:
    """Known word hashes, their vectors (row 0: all other words), filters and the output layer."""

    keys: np.ndarray
    vectors: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    languages: LanguageModel | None = None
    cuts: np.ndarray | None = None

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at + 1, 0)

    def pooled(self, rows: np.ndarray, first: np.ndarray, places: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter in each text, at least 0, and where it begins (-1: nowhere).

        ``first[i]:first[i + 1]`` are the words of text i. A filter never spans two texts.
        Only training needs the ``places`` where the answers begin.
        """
        n = np.diff(first)
        text = np.repeat(np.arange(len(n)), n)
        best, where = np.zeros((len(n), len(WIDTHS) * FILTERS), np.float32), np.full((len(n), len(WIDTHS) * FILTERS), -1)
        for w, width in enumerate(WIDTHS):
            begin = np.flatnonzero(np.arange(len(rows)) + width <= first[1:][text])
            # A filter has no bias, so windows without any known word answer 0 and can be left out.
            begin = begin[np.logical_or.reduce([rows[begin + k] > 0 for k in range(width)])]
            if not len(begin):
                continue
            answer = sum((self.vectors @ self.filters[width][k])[rows[begin + k]] for k in range(width))
            own = text[begin]
            starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            top = np.maximum.reduceat(answer, starts, axis=0)
            texts, columns = own[starts], slice(w * FILTERS, (w + 1) * FILTERS)
            best[texts, columns] = np.maximum(top, 0)
            if not places:
                continue
            run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(own))))
            hit, filt = np.nonzero((answer == top[run]) & (answer > 0))
            where[own[hit], w * FILTERS + filt] = begin[hit]
        return best, where

    def logits(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.pooled(rows, first, places=False)[0] @ self.output[:-1] + self.output[-1]

    def score(self, words: Words) -> np.ndarray:
        """The calibrated score of each text."""
        hashes, first = _bare(words)
        value = self.logits(self.rows(hashes), first)
        if self.languages is not None:
            value = value - self.cuts[self.languages.predict(words)[0]]
        return _sigmoid(value + np.log(THRESHOLD / (1 - THRESHOLD)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _bare(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without punctuation, and where each text's begin."""
    text, start, end = bare_words(words)
    return words.span_hashes(start, end), np.searchsorted(text, np.arange(len(words.counts) + 1))


def _lean(toxic_seen: np.ndarray, seen: np.ndarray, toxic: int, n: int) -> np.ndarray:
    """How far a word's share of toxic texts is from what chance gives, in units of two deviations."""
    toxic, clean = max(1, toxic), max(1, n - toxic)
    share = seen / n
    apart = toxic_seen / toxic - (seen - toxic_seen) / clean
    return np.clip(apart / np.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-6) / 2, -5, 5)


def new_model(keys: np.ndarray, lean: np.ndarray, seed: int = 0) -> ToxicityModel:
    """An untrained network. One number of each word's vector starts from how often toxic texts hold the word."""
    rng = np.random.default_rng(seed)
    order = np.argsort(keys)
    keys, lean = (keys[order], lean[order]) if len(keys) else (np.zeros(1, np.uint64), np.zeros(1))
    model = ToxicityModel(keys, rng.normal(0, 0.1, (len(keys) + 1, SIZE)).astype(np.float32),
                          {w: rng.normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS},
                          np.append(rng.normal(0, 0.3, len(WIDTHS) * FILTERS), 0.0).astype(np.float32))
    model.vectors[1:, 0] = lean
    model.vectors[0] = 0
    model.filters[1][0, :, 0] = np.eye(SIZE)[0]
    model.output[0] = 1
    return model


def improve(model: ToxicityModel, rows: list[np.ndarray], labels: np.ndarray, toxic_share: float, epochs: int, seed: int) -> None:
    """Train on texts, given as rows of the model's vectors, by Adam steps over small batches.

    Some words are hidden in each step, so that no text hangs on one word.
    """
    rng = np.random.default_rng(seed)
    weigh = 0.5 / np.where(labels == 1, toxic_share, 1 - toxic_share)
    parameters = [model.vectors, *model.filters.values(), model.output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            step += 1
            words = np.concatenate([rows[i] for i in batch])
            words = np.where(rng.random(len(words)) < HIDDEN_WORDS, 0, words)
            first = np.concatenate([[0], np.cumsum([len(rows[i]) for i in batch])])
            best, where = model.pooled(words, first)
            off = (weigh[batch] * (_sigmoid(best @ model.output[:-1] + model.output[-1]) - labels[batch]) / len(batch)).astype(np.float32)
            slopes = [np.zeros_like(p) for p in parameters]
            slopes[-1][:-1], slopes[-1][-1] = off @ best, off.sum()
            for w, width in enumerate(WIDTHS):
                text, filt = np.nonzero(where[:, w * FILTERS:(w + 1) * FILTERS] >= 0)
                back = off[text] * model.output[w * FILTERS + filt]
                for k in range(width):
                    word = words[where[text, w * FILTERS + filt] + k]
                    np.add.at(slopes[0], word, back[:, None] * model.filters[width][k][:, filt].T)
                    np.add.at(slopes[1 + w][k].T, filt, back[:, None] * model.vectors[word])
            slopes[0][0] = 0
            for p, g, (m, v) in zip(parameters, slopes, moments):
                g += 1e-4 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def separating_point(values: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The middle of the gap that tells the labels apart with the fewest errors, each label weighing the same.

    ``toxic`` and ``clean`` are the numbers of texts with each value.
    """
    order = np.argsort(values)
    values, toxic, clean = values[order], toxic[order], clean[order]
    missed = np.append(0, np.cumsum(toxic)) / max(1, toxic.sum())
    wrong = np.append(0, np.cumsum(clean[::-1]))[::-1] / max(1, clean.sum())
    edges = np.concatenate([[values[0] - 2], values, [values[-1] + 2]])
    errors = missed + wrong
    widest = np.where(errors <= errors.min() + 1e-12, edges[1:] - edges[:-1], -1).argmax()
    return float((edges[widest] + edges[widest + 1]) / 2)


def _likely_labelled(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """``doc_id, text`` of all documents whose id is marked: the labelled ones and a few others, which a join drops later.

    Without this, the join with the labels would shuffle the texts of all documents.
    """
    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = is_marked(marks, batch.column("key").to_numpy().view(np.uint64))
        return batch.select(["doc_id", "text"]).filter(pa.array(found))
    return map_batches(docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key")), keep, "doc_id long, text string")


def _texts_with(batch: pa.RecordBatch) -> pa.RecordBatch:
    """For each word, how many texts of a batch hold it, and how many toxic ones."""
    hashes, first = _bare(split_words(batch.column("text"), lower=True))
    distinct = [np.unique(hashes[a:b]) for a, b in pairwise(first)]
    keys, word, seen = np.unique(np.concatenate(distinct or [np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    toxic = np.bincount(word, np.repeat(batch.column("label").to_numpy() == 1, [len(d) for d in distinct]), len(keys))
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(seen), pa.array(toxic.astype(np.int64))], names=["key", "n", "toxic"])


def _vocabulary(texts: DataFrame, toxic: int, n: int) -> ToxicityModel:
    """An untrained network for the words that most texts hold."""
    seen = settle(map_batches(texts, _texts_with, "key long, n long, toxic long", PART_BYTES).groupBy("key")
                      .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).filter(F.col("n") >= MIN_TEXTS))
    # The least number of texts grows by an eighth at a time until few enough words are left.
    step = F.floor(F.log("n") * 8)
    left, least = VOCABULARY, 0
    for r in seen.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        left -= r["count"]
        if left < 0:
            least = r["step"] + 1
            break
    words = seen.filter(step >= least).toArrow()
    count = words.column("n").to_numpy()
    return new_model(words.column("key").to_numpy().view(np.uint64), _lean(words.column("toxic").to_numpy(), count, toxic, n))


def _as_rows(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, words``: each text as rows of the model's vectors, two bytes a word."""
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, first = _bare(split_words(batch.column("text"), lower=True))
        found = model.rows(hashes).astype(np.uint16)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([found[a:b].tobytes() for a, b in pairwise(first)], pa.binary())],
                                          names=["doc_id", "words"])
    return map_batches(texts, rows, "doc_id long, words binary", PART_BYTES)


def _shard_trainer(model: ToxicityModel, toxic_share: float, epochs: int, seed: int) -> Callable[[pa.Table], pa.Table]:
    """A function that trains a copy of the network on a shard and returns its numbers in rows of ``SIZE``.

    Rows from 0 on are the vectors of the shard's own words; filters and output layer follow at -1, -2 and so on.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("words", "ascending")])
        rows = [np.frombuffer(w, np.uint16) for w in table.column("words").to_pylist()]
        own = np.unique(np.concatenate([[0], *rows]).astype(np.int64))
        part = ToxicityModel(model.keys, model.vectors[own], {w: f.copy() for w, f in model.filters.items()}, model.output.copy())
        improve(part, [np.searchsorted(own, r) for r in rows], table.column("label").to_numpy(), toxic_share, epochs, seed)
        shared = np.concatenate([*(f.ravel() for f in part.filters.values()), part.output])
        shared = np.append(shared, np.zeros(-len(shared) % SIZE)).reshape(-1, SIZE)
        values = np.concatenate([part.vectors, shared]).astype(np.float64)
        at = np.concatenate([own, -1 - np.arange(len(shared))]).astype(np.int64)
        return pa.table({"at": at, **{f"v{i}": values[:, i] for i in range(SIZE)}})
    return run


def _trained(model: ToxicityModel, texts: DataFrame, toxic: int, n: int) -> ToxicityModel:
    """Train on all texts, in shards of about ``SHARD_TEXTS``; after each round the shards' means are the new network."""
    shards = -(-n // SHARD_TEXTS)
    dealt = texts.select("doc_id", "label", "words", F.pmod(F.xxhash64("doc_id", "words"), F.lit(shards)).alias("shard"))
    columns = [f"v{i}" for i in range(SIZE)]
    for turn in range(ROUNDS):
        train = _shard_trainer(model, toxic / n, max(1, EPOCHS // shards), turn)
        found = settle(dealt.groupBy("shard").applyInArrow(train, ", ".join(["at long", *(f"{c} double" for c in columns)]))
                       .groupBy("at").agg(*[F.avg(c).alias(c) for c in columns])).toArrow().sort_by("at")
        at = found.column("at").to_numpy()
        values = np.stack([found.column(c).to_numpy() for c in columns], axis=1).astype(np.float32)
        vectors = model.vectors.copy()
        vectors[at[at >= 0]] = values[at >= 0]
        shared, filters, begin = values[at < 0][::-1].ravel(), {}, 0
        for w, f in model.filters.items():
            filters[w] = shared[begin:begin + f.size].reshape(f.shape)
            begin += f.size
        model = ToxicityModel(model.keys, vectors, filters, shared[begin:begin + len(model.output)])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on all documents with a ``toxic`` label; a fifth of them calibrates.

    A language with fewer than ten calibrating texts of either label takes the common separating
    point. Without documents of both labels every score is near 0.
    """
    languages = fit_language(docs)
    known = known_labels(labels, "toxic").select("doc_id", F.col("label").cast("int").alias("label"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    sizes = {(r.check, r.label): r["count"] for r in texts.join(known, "doc_id").groupBy(calibrates.alias("check"), "label").count().collect()}
    if len({label for _, label in sizes}) < 2:
        model = new_model(np.zeros(0, np.uint64), np.zeros(0))
        model.output[:] = 0
        model.output[-1] = -10
        return model
    fitted = check = texts
    if sizes.get((True, 1), 0) >= 5 * _FEW:
        fitted, check = texts.filter(~calibrates), texts.filter(calibrates)
        sizes = {k: n for k, n in sizes.items() if not k[0]}
    n, toxic = sum(sizes.values()), sum(c for (_, label), c in sizes.items() if label == 1)
    marks = mark_table(known.select(F.xxhash64(F.col("doc_id").cast("long")).alias("key")))
    fitted, check = _likely_labelled(fitted, marks), _likely_labelled(check, marks)
    model = _vocabulary(fitted.join(known, "doc_id").select("text", "label"), toxic, n)
    model = _trained(model, settle(_as_rows(fitted, model).join(known, "doc_id")), toxic, n)

    def value(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"), lower=True)
        hashes, first = _bare(words)
        found = model.logits(model.rows(hashes), first)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages.predict(words)[0].astype(np.int32)),
                                           pa.array(np.round(np.clip(found, -30, 30) * _STEPS).astype(np.int64))], names=["doc_id", "spoken", "value"])
    # Texts are counted by language and value in small steps, so that what is collected doesn't grow with them.
    found = (map_batches(check, value, "doc_id long, spoken int, value long", PART_BYTES).join(known, "doc_id").groupBy("spoken", "value")
             .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") != 1).alias("clean")).toArrow())
    spoken, values, bad, good = (found.column(c).to_numpy() for c in ("spoken", "value", "toxic", "clean"))
    model.languages = languages
    model.cuts = np.full(len(languages.languages), separating_point(values / _STEPS, bad, good))
    for i in range(len(model.cuts)):
        own = spoken == i
        if min(bad[own].sum(), good[own].sum()) >= _FEW:
            model.cuts[i] = separating_point(values[own] / _STEPS, bad[own], good[own])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for each document; a missing or empty text is scored as one without words."""
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = np.concatenate([model.score(split_words(p.column("text"), lower=True)) for p in text_slices(batch)] or [np.zeros(0)])
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores.astype(np.float64)), pa.array((scores >= THRESHOLD).astype(np.int32))],
                                          names=["doc_id", "score", "predicted"])
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double, predicted int")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels of two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs.filter(~held_out()), read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
