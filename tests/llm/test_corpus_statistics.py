"""Contaminated documents, source divergence and collocations against plain Python over small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.llm import collocations, decontamination, divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Names that the operations use themselves; the documents may have them too.
SCHEMA = "doc_id long, text string, lang string, source string, doc int, twin int, term int, n int, label int, `range` int, item int, at int"


def made_up_rows() -> list[tuple]:
    """Random sentences with nulls, empty and very long texts, repeated rows, hot phrases and accents."""
    rng = random.Random(7)
    words = ["the", "of", "Éa", "éa", "naïve", "x1", "Word", "word", "long" * 30, "b-c", "don't", *[f"w{i}" for i in range(40)]]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\t", "-"]) for _ in range(n))
    rows = [(i, text(rng.randrange(60)) + " new york city hall " * (i % 3), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "é", None]))
            for i in range(300)]
    rows += [(400, None, "en", "a"), (401, "", "en", "only empty"), (402, " .\n", "xx", None), (403, text(20_000), "en", "b"), (None, text(40), "en", "a")]
    return rows + [rows[5], rows[5], (7, "another text of this id", "en", "a")]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, *[0] * 8) for r in rows], SCHEMA).repartition(5).cache()


def test_passages_of_items(spark, docs, rows):
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    long_text = next(t for i, t, *_ in rows if i == 403)
    cut = " ".join(find(long_text)[5000:5030])
    items = [(1, cut), (2, cut[:200] + " and then"), (3, "New York, city hall"), (4, None), (5, "..."), (6, "nowhere to be found"), (None, "york"), (7, cut)]
    found, near = decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = defaultdict(set)
    for r in found.join(docs.select(decontamination.id_order().alias("doc"), decontamination.text_key().alias("twin"), "text").distinct(),
                        ["doc", "twin"]).collect():
        got[r.text].add((r["item"], r["at"]))
    windows = defaultdict(set)
    for item, text in items:
        w = find(text)
        for i in range(len(w) - min(10, len(w)) + 1) if w else []:
            windows[tuple(w[i:i + 10])].add(str(item) if item is not None else "")
    for text in {t for _, t, *_ in rows}:
        w, shift = find(text), int(bool(re.match(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", text or "")))
        want = {(item, i + k + shift) for n in {len(x) for x in windows} for i in range(len(w) - n + 1)
                for item in windows.get(tuple(w[i:i + n]), ()) for k in range(n)}
        assert got[text] == want
    assert {(r.doc, r["item"]) for r in found.collect()} <= {(r.doc, r["item"]) for r in near.collect()}
    assert find("Ä-1") == ["Ä", "1"]
    counts = docs.select("text", decontamination.word_count(decontamination.F.col("text")).alias("words")).collect()
    assert all(r.words == len(find(r.text)) for r in counts)


def test_inexact_passages_are_near(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    docs = spark.createDataFrame([(1, item.replace("epsilon", "epsilon and")), (2, " ".join(reversed(item.split()))), (3, item)], "doc_id long, text string")
    found, near = decontamination.find_items(docs, spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert {r.doc for r in found.collect()} == {3}
    assert {r.doc for r in near.collect()} == {1, 3}


def test_divergence_of_sources(docs, rows):
    least, top = 12, 7
    held, uses = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
        held[lang or ""].update(terms.keys())
        uses[lang or "", source or ""].update(terms)
    want = {}
    for lang, counts in held.items():
        kept = [t for t, n in counts.items() if n >= least]
        sources = [s for a, s in uses if a == lang]

        def shares(n):
            return [1 + 10**9 * (n[t] + 5) // (sum(n[t] for t in kept) + 5 * len(kept)) for t in kept]
        share, whole = {s: shares(uses[lang, s]) for s in sources}, shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(a - b) for a, b in zip(share[s], share[o])), o.encode()) for o in sources if o != s]
            terms = [(q - p, t.encode()) for p, q, t in zip(share[s], whole, kept) if p > q and uses[lang, s][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                for i, (value, item) in enumerate(found):
                    want[lang, s, part, item.decode()] = (-value, i + 1)
    got = {tuple(r[:4]): tuple(r[4:]) for r in divergence.source_divergence(docs, least, top).collect()}
    assert got == want and any(k[2] == "term" for k in got)


def test_collocations(docs, rows):
    least, top = 15, 5
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            lang = "und" if lang is None else lang
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    want = set()
    for lang, f in counts.items():
        phrases = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        covered = {g[i:i + m] for g, a in phrases.items() for m in range(2, len(g)) for i in range(len(g) - m + 1) if 100 * a >= 80 * f[g[i:i + m]]}
        scored = []
        for g, a in phrases.items():
            score, k = min((2_000_000 * a // (f[g[:k]] + f[g[k:]]), k) for k in range(1, len(g)))
            scored.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        scored = sorted(s for s in scored if tuple(s[2].decode().split(" ")) not in covered)
        want |= {(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in enumerate(scored[:top])}
    got = {tuple(r) for r in collocations.phrase_collocations(docs, least, top).collect()}
    assert got == want and len(got) > 2 * top


def test_phrase_counts_do_not_depend_on_ranges(docs, monkeypatch):
    count = lambda: {tuple(r) for r in collocations.phrase_collocations(docs, 15, 50).collect()}
    few = count()
    monkeypatch.setattr(collocations, "RANGES", 2)
    monkeypatch.setattr(collocations, "SLICE_BYTES", 2000)
    assert count() == few


def test_phrase_counts_do_not_depend_on_passes(docs, monkeypatch):
    count = lambda: {tuple(r) for r in collocations.phrase_collocations(docs, 15, 50).collect()}
    several = count()
    monkeypatch.setattr(collocations, "PASSES", 1)
    monkeypatch.setattr(collocations, "SHARD_RUNS", 300)
    assert count() == several


def test_a_pass_builds_only_its_own_automata(docs):
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    marks, borders = np.full(1 << 21, 255, np.uint8), np.array([1 << 62, 2 << 62, 3 << 62], np.uint64)
    made = [{r.range for r in collocations._shard_automata(texts, marks, borders, i, i + 2).select("range").collect()} for i in (0, 2)]
    assert made == [{0, 1}, {2, 3}]


def test_empty_tables(spark, docs):
    none, items = docs.filter("doc_id < 0"), spark.createDataFrame([(1, "new york city hall")], "item_id long, text string")
    assert divergence.source_divergence(none).count() == 0
    assert collocations.phrase_collocations(none).count() == 0
    for d, i in ((none, items), (docs, items.filter("item_id > 1")), (none, items.filter("item_id > 1"))):
        assert [f.count() for f in decontamination.find_items(d, i)] == [0, 0]
