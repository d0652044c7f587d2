"""Operations on documents: brute force, exact round trips, held-out accuracy and odd rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from metricloom.llm import (chat, chat_report, fingerprints, jaccard_join, language, line_dedup, mixing, packing, quality, rans,
                            tokens, toxicity)
from metricloom.llm.frames import map_batches, settle
from metricloom.llm.marks import mark_table
from metricloom.llm.samples import held_out
from metricloom.llm.words import split_words
from metricloom.sources.tables import read_table
from tests.oracle import assert_same

WORD = r"[^\x20\x09-\x0D]+"

# Column names that the operations use themselves; the documents may have them too.
DOCS = ("doc_id long, text string, lang string, source string, n_chars long, `row` int, doc int, twin int, `group` int, n int, "
        "bitmap int, copies int, block int, node int, label int, score int")


def documents(spark, texts: list[tuple]):
    """Made-up documents from (doc_id, text) pairs."""
    return spark.createDataFrame([(i, t, "en", "web" if (i or 0) % 2 else None, len(t or ""), *[0] * 11) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    long_text = " ".join(f"word{i % 977}" for i in range(30_000))
    near = " ".join(f"term{i}" for i in range(200))
    rows = [(1, near), (2, near + " more"), (3, near), (3, near), (3, "another text of this id"), (None, near), (4, None), (5, ""), (6, " \n\t "),
            (7, long_text), (8, "é ü <|turn|> </s> 日本"), (9, "a shared line of text\nown nine"), (10, "A shared line of TEXT \nown ten")]
    return documents(spark, rows).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [(1, "x")]).filter("doc_id > 1")


def operations(spark):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (None, 1, 1), (4, None, None)], "doc_id long, quality int, toxic int")
    return {
        "lines": line_dedup.drop_repeated_lines,
        "copies": mixing.mix_copies,
        "mix": mixing.mix_documents,
        "packing": packing.pack_documents,
        "sequences": packing.packed_sequences,
        "segments": rans.token_segments,
        "language": lambda d: language.detect_language(d, language.fit_language(d)),
        "quality": lambda d: quality.score_quality(d, quality.fit_quality(d, labels)),
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.fit_toxicity(d, labels)),
        "join": jaccard_join.similar_components,
        "keep one": lambda d: jaccard_join.keep_one_of_each(d, 3, 90),
        "near": fingerprints.near_duplicates,
        "prints": lambda d: fingerprints.add_fingerprints(d, {"text": "print"}, ["doc_id"]),
    }


PER_ROW = ("lines", "copies", "language", "quality", "toxicity", "join", "prints")


@pytest.mark.parametrize("name", ["lines", "copies", "mix", "packing", "sequences", "segments", "language", "quality", "toxicity", "join",
                                  "keep one", "near", "prints"])
def test_odd_and_empty_tables(spark, odd, empty, name):
    run = operations(spark)[name]
    found = run(odd).count()
    assert found == odd.count() if name in PER_ROW else found > 0
    assert run(empty).count() == 0


def test_large_batches_are_cut(spark):
    docs = documents(spark, [(i, "x" * 1000) for i in range(400)]).select("doc_id", "text").coalesce(1)
    sizes = map_batches(docs, lambda b: pa.RecordBatch.from_pydict({"n": [b.num_rows]}), "n long", part_bytes=50_000).collect()
    assert sum(r.n for r in sizes) == 400 and max(r.n for r in sizes) <= 50


def test_line_dedup_matches_sql(spark, sf001):
    assert_same(line_dedup.line_dedup_report(spark, sf001), sf001, line_dedup.LINE_DEDUP_REPORT_SQL)


def test_line_keeps_first_document(odd):
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(odd).collect() if r.doc_id in (9, 10)}
    assert kept == {9: "a shared line of text\nown nine", 10: "own ten"}


def test_line_shared_by_many_ranges(spark):
    docs = documents(spark, [(i, f"a line that all documents share\nline number {i}") for i in range(3000)])
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs.repartition(16)).collect()}
    assert kept.pop(0).startswith("a line that") and all(t == f"line number {i}" for i, t in kept.items())


def test_mix_meets_targets_and_repeats(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = mixing.mix_copies(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_copies(docs.repartition(7)).collect()))
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    for source in {(r.source_size, r.target) for r in rows}:
        own = [r for r in rows if (r.source_size, r.target) == source]
        assert abs(sum(r.copies * r.size for r in own) - source[1]) <= 2 * max(r.size for r in own)


def test_mix_takes_in_all_equal_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 4)
    docs = documents(spark, [(None, None)] * 4500 + [(2, "a few words")] * 50)
    assert Counter(r.doc_id for r in mixing.mix_copies(docs).collect()) == {None: 4500, 2: 50}


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 490)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 30, "b": 1970 * 2 / 8, "c": 1970 / 8, None: 1970 * 5 / 8})


@pytest.mark.parametrize("text", ["<|turn|>", "<\\|x", "</s>[INST] ok [/INST]", "<<SYS>> <</SYS>>", "<", "a\nb<|end|>", "", "\\<|"])
def test_chat_escape_round_trip(text):
    assert chat.unescape(chat.escape(text)) == text
    assert chat.parse_turns(chat.format_turn(text, text) * 2) == [(text, text)] * 2


def test_chat_examples(spark):
    # Made-up turns.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yo"), (1, 2, "user", None), (1, 3, "assistant", "<|end|>"), (1, 4, "user", "bye"), (None, 0, None, "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(chat.chat_examples(frame).filter("conv_id = 1").collect(), key=lambda r: r.example)
    assert [len(chat.parse_turns(r.formatted)) for r in found] == [2, 4, 5]
    assert [r.formatted[r.loss_start:r.loss_end] if r.loss_end else None for r in found] == ["yo", chat.escape("<|end|>"), None]
    back = {r.conv_id: r for r in chat_report.read_back(chat.chat_examples(frame)).collect()}
    assert (back[1].n_turns, back[1].loss_chars, back[None].n_turns, back[None].loss_chars) == (5, 9, 1, 0)


def test_encoder_equals_tokenizer(spark, sf001):
    encoder = tokens.TextEncoder(tokens.read_vocabulary())
    texts = [r.text for r in read_table(spark, sf001, "documents").limit(200).collect()]
    for text in ["", " ", " a", "a  b   c\n\n d", "\n", "it's  ok\t\tb", "<|endoftext|> x", "a \n b", "é ü   日本", "a!, b., c", *texts]:
        want = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        assert encoder.encode(text) == want.tobytes()


def test_packing_is_gapless_and_tight(spark, sf001):
    pieces = packing.packing_report(spark, sf001).toPandas().sort_values(["sequence_id", "offset"])
    used = pieces.groupby("sequence_id").length
    assert (used.cumsum() - pieces.length == pieces.offset).all() and used.sum().max() <= 1024
    assert used.ngroups <= 1.01 * pieces.length.sum() / 1024 + 1
    assert packing.cut(2500, 1024) == [(0, 452), (452, 1024), (1476, 1024)] and packing.cut(1024, 1024) == [(0, 1024)]


@pytest.mark.parametrize("n", [1, 31, 32, 16_385, 50_000])
def test_token_segment_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_257).astype(np.uint32)
    segment = rans.encode_tokens(ids)
    assert (rans.decode_tokens(segment) == ids).all()
    if n > 40_000:
        assert (rans.decode_tokens(segment, 1, 2) == ids[16_384:32_768]).all()
        with pytest.raises(ValueError):
            rans.decode_tokens(segment | {"words": bytes(len(segment["words"]))})


def test_token_file_round_trip(spark, odd, out_dir):
    read = rans.read_token_file(spark, rans.write_token_file(odd, out_dir)).collect()
    encoder = tokens.TextEncoder(tokens.read_vocabulary())
    want = Counter((r.doc_id, zlib.crc32(encoder.encode(r.text or "") + b"\2\0\0\0")) for r in odd.collect())
    assert Counter((r.doc_id, zlib.crc32(r.ids)) for r in read) == want
    read.sort(key=lambda r: r.start)
    assert [r.start for r in read] == np.cumsum([0] + [len(r.ids) // 4 for r in read])[:-1].tolist()
    assert [r.doc_id for r in read][-1] is None


def test_language_on_held_out_documents(spark, sf001):
    found = language.language_report(spark, sf001).join(read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id").filter("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98 and found.score.between(0, 1).all()


def test_toxicity_on_held_out_documents(spark, sf001):
    found = toxicity.toxicity_report(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id").filter("held_out").toPandas()
    assert (found.predicted[found.toxic == 0] == 0).mean() > 0.97 and (found.predicted[found.toxic == 1] == 1).mean() > 0.6


def test_toxicity_learns_from_all_labelled_texts(spark):
    # Made-up texts: each of 1000 words stands in twelve of them, so a part of the texts would miss words.
    docs = spark.range(12_000).selectExpr("id AS doc_id", "concat('word', id % 1000, if(id % 2 = 0, ' foul', ' fair')) AS text", "'en' AS lang")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 2 = 0) AS toxic"))
    assert len(model.keys) == 1002
    assert (model.score(split_words(pa.array(["foul", "fair"]))) >= toxicity.THRESHOLD).tolist() == [True, False]


def test_toxicity_keeps_little_of_the_texts_on_disk(spark, monkeypatch):
    # Made-up texts of ten words.
    docs = spark.range(2000).selectExpr("id AS doc_id", "concat(repeat('plain ', 9), if(id % 2 = 0, 'foul', 'fair')) AS text", "'en' AS lang")
    kept = []

    def watched(df):
        done = settle(df)
        kept.append(sum(done.selectExpr(f"sum(length({name}))").first()[0] for name, kind in done.dtypes if kind in ("string", "binary")))
        return done
    monkeypatch.setattr(toxicity, "settle", watched)
    toxicity.fit_toxicity(docs, docs.filter("doc_id < 1000").selectExpr("doc_id", "int(doc_id % 2 = 0) AS toxic"))
    assert 0 < sum(kept) <= 1000 * 10 * 2


def test_only_likely_labelled_texts_meet_the_labels(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'text' AS text")
    marks = mark_table(docs.filter("doc_id % 50 = 0").selectExpr("xxhash64(doc_id) AS key"))
    found = {r.doc_id for r in toxicity._likely_labelled(docs, marks).collect()}
    assert found >= set(range(0, 5000, 50)) and len(found) < 110


def _counts(text: str | None) -> tuple[int, ...]:
    found = re.findall(WORD, text or "")
    runs = Counter(zip(found, found[1:], found[2:]))
    covered = {i + k for i, run in enumerate(zip(found, found[1:], found[2:])) if runs[run] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdict(spark, sf001, odd):
    docs = read_table(spark, sf001, "documents")
    labels = read_table(spark, sf001, "labels")
    model = quality.fit_quality(docs, labels)
    for frame in (docs, odd):
        for r in quality.score_quality(frame, model).select("row.text", *quality.COUNTS).collect():
            assert tuple(r)[1:] == _counts(r.text)
    found = quality.quality_report(spark, sf001).join(labels, "doc_id").filter("NOT base_failed").toPandas()
    assert (found.kept == (found.quality == 1)).mean() > 0.97


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = quality.fit_quality(docs, labels.filter(~held_out()))
    found = quality.score_quality(docs, model).select("row.doc_id", "base_failed", "kept").join(labels, "doc_id")
    found = found.filter(held_out()).filter("NOT base_failed").toPandas()
    assert len(found) > 50 and (found.kept == (found.quality == 1)).mean() > 0.95


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    model = quality.QualityModel(np.random.default_rng(3).normal(size=2 * quality.BUCKETS))
    texts = ["plain words", "", "日本語の文章です", "é", None, "last words"]
    together = model.probability(split_words(pa.array(texts, pa.string())))
    assert together.tolist() == pytest.approx([model.probability(split_words(pa.array([t], pa.string())))[0] for t in texts])


def test_each_language_keeps_its_entries(spark):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"common{w}" for w in rng.integers(0, 400, 300)), "aa") for i in range(40)] + [(50, "zebu quokka numbat " * 3, "zz")]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), entries_per_language=60)
    best, _ = model.predict(split_words(pa.array(["numbat quokka", "common7 common8"])))
    assert [model.languages[i] for i in best] == ["zz", "aa"]
    row, known = model.find(model.keys[:-1])
    assert known.all() and row.tolist() == list(range(len(model.keys) - 1))


def _components(texts: list[str], percent: int) -> list[int]:
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := re.findall(WORD, t.lower())) else set() for t in texts]
    home = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and home[i] != home[j]:
                low, high = sorted((home[i], home[j]))
                home = [low if h == high else h for h in home]
    return home


@pytest.mark.parametrize("block_tokens", [jaccard_join.BLOCK_TOKENS, 2000])
@pytest.mark.parametrize("percent", [90, 80])
def test_join_equals_brute_force(spark, block_tokens, percent):
    rng = np.random.default_rng(1)
    texts = []
    for _ in range(250):
        text = [f"w{i}" for i in range(60)]
        for k in rng.integers(0, 60, rng.integers(0, 5)):
            text[k] = f"x{rng.integers(1e6)}"
        texts.append(" ".join(text))
    found = jaccard_join.similar_components(documents(spark, list(enumerate(texts))), percent=percent, block_tokens=block_tokens)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == _components(texts, percent)


def test_words_that_all_texts_share_make_no_groups(spark, monkeypatch):
    sizes, search = [], jaccard_join.links_in_groups

    def counted(docs, members, *rest):
        sizes.append(members.count())
        return search(docs, members, *rest)
    monkeypatch.setattr(jaccard_join, "links_in_groups", counted)
    shared = [f"s{i}" for i in range(60)]
    texts = [" ".join(shared + [f"own{d}of{i}" for i in range(60)]) for d in range(200)]
    found = jaccard_join.similar_components(documents(spark, list(enumerate(texts))))
    assert found.filter("component_id = doc_id").count() == 200 and sizes == [0]


def test_join_follows_all_texts_of_an_id(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(50)) for w in "abc")
    rows = [(1, first), (2, first), (2, second), (2, None), (3, second + " more"), (4, third), (None, third + " more"), (None, "alone")]
    found = {(r.doc_id, r.component_id) for r in jaccard_join.similar_components(documents(spark, rows)).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4), (None, 4), (None, None)}


def test_one_row_of_each_text_stays(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(50)) for w in "abc")
    rows = [(1, first), (2, first), (2, second), (None, first), (None, third), (None, third), (None, third + " more"), (None, None), (None, None)]
    kept = Counter((r.doc_id, (r.text or "")[:2]) for r in jaccard_join.keep_one_of_each(documents(spark, rows), 3, 90).collect())
    assert kept == {(1, "a0"): 1, (2, "b0"): 1, (None, "c0"): 1, (None, ""): 2}


def test_fingerprints_follow_overlap(spark):
    base = [f"t{i}" for i in range(1000)]
    frame = spark.createDataFrame([(" ".join(base), " ".join(base[:500] + [f"u{i}" for i in range(500)]))], "a string, b string")
    row = fingerprints.add_fingerprints(frame, {"a": "x", "b": "y"}, [], {"near": ("a", "b"), "same": ("a", "a")}).first()
    assert row.same == 1 and abs(row.near - 496 / 1496) < 0.15 and row.x != row.y


def test_near_duplicates_find_copies(odd):
    found = {r.doc_id: r.class_id for r in fingerprints.near_duplicates(odd.filter("doc_id <> 3")).collect()}
    assert found[2] == 1 and found[7] == 7 and found[5] == 5


def test_repeated_rows_are_mixed_to_their_target(spark):
    docs = documents(spark, [(1, "six words are in this text")] * 300 + [(2, "two words")] * 40)
    wanted = mixing.mix_copies(docs).selectExpr("doc_id", "copies").groupBy("doc_id").sum("copies").collect()
    got = {r.doc_id: r["count"] for r in mixing.mix_documents(docs).groupBy("doc_id").count().collect()}
    assert got == {r.doc_id: r["sum(copies)"] for r in wanted if r["sum(copies)"]}


def test_turns_without_a_conversation_share_no_context(spark):
    # Made-up turns.
    rows = [(None, i, "assistant" if i % 2 else "user", f"text {i % 3}") for i in range(6)] + [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.chat_examples(frame).collect()
    assert sorted(len(chat.parse_turns(r.formatted)) for r in found if r.conv_id is None) == [1] * 6
    assert sorted(r.n_turns for r in chat_report.read_back(chat.chat_examples(frame)).collect()) == [1] * 6 + [2]
    assert chat.chat_examples(frame.limit(0)).count() == 0
