"""How far the sources of a language differ in their words.

The words that enough documents of a language hold are found by refining byte prefixes. A pass over
the texts counts the documents of each prefix; those of prefixes that too few documents hold are
not looked at again, and the others are extended, until only whole terms remain. What survives a
pass is remembered as marks in a bit table of fixed size, so tasks receive the same few megabytes
for any corpus. A mark set by another prefix lets a term through to the exact count at the end.

All shares are whole numbers, in units of one in a billion, and exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.llm.frames import settle
from metricloom.llm.marks import is_marked, mark_table, sum_by_key
from metricloom.llm.words import Words, mix, split_words, text_slices, value_keys
from metricloom.sources.tables import read_table

MIN_DOCUMENTS = 30
TOP_TERMS = 50
PRIOR = 5
SCALE = 1_000_000_000

FIRST_PREFIX = 6
GROWTH = 3
SLICE_BYTES = 1_000_000
OUTPUT_ROWS = 100_000
BLOCK_ROWS = 200_000

_BETWEEN_TERMS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
_ANY_WIDTH = 1 << 40


def _prefixes(words: Words, at: np.ndarray | slice, lang: np.ndarray, width: int = _ANY_WIDTH) -> np.ndarray:
    """A hash of language and prefix of some terms; that of a whole term also tells that it ends."""
    start, end = words.start[at], words.end[at]
    cut = np.minimum(end, start + width)
    return mix(words.span_hashes(start, cut) + lang * np.uint64(3) + (cut == end))


def _runs(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key: one row that has it, how many rows do, and in how many documents (given in order)."""
    order = np.argsort(keys, kind="stable")
    keys, docs = keys[order], docs[order]
    new_key = np.diff(keys, prepend=~keys[:1]) != 0
    first = np.flatnonzero(new_key)
    new_doc = new_key | (np.diff(docs, prepend=docs[:1]) != 0)
    return order[first], np.diff(first, append=len(keys)), np.add.reduceat(new_doc, first, dtype=np.int64) if len(first) else first


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
    """Parts of all batches with their terms and the document of each term."""
    for batch in batches:
        for part in text_slices(batch, limit=SLICE_BYTES):
            words = split_words(part.column("text"), lower=True, between=_BETWEEN_TERMS)
            yield part, words, np.repeat(np.arange(part.num_rows), words.counts)


def _extend(docs: DataFrame, before: int, marks: np.ndarray | None, width: int) -> DataFrame:
    """Documents of each prefix of ``width`` bytes: ``key, longer, n``; ``longer`` if the term goes on.

    Only terms longer than ``before`` bytes count whose prefix of that length is marked.
    """
    def count(part: pa.RecordBatch, words: Words, doc: np.ndarray) -> tuple[np.ndarray, ...]:
        lang = value_keys(part.column("lang"))
        if marks is not None:
            live = np.flatnonzero(words.end - words.start > before)
            live = live[is_marked(marks, _prefixes(words, live, lang[doc[live]], before))]
        else:
            live = np.arange(len(doc))
        keys = _prefixes(words, live, lang[doc[live]], width)
        row, _, n = _runs(keys, doc[live])
        return keys[row], (words.end - words.start)[live[row]] > width, n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, longer, n in sum_by_key((count(*s) for s in _slices(batches)), 1):
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(longer), pa.array(n)], ["key", "longer", "n"])
    return docs.mapInArrow(run, "key long, longer boolean, n long").groupBy("key", "longer").agg(F.sum("n").alias("n"))


def _count_terms(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """Documents and occurrences of the marked terms: ``lang, source, term, docs, n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], int] = {}
        terms: dict[int, bytes] = {}

        def count(part: pa.RecordBatch, words: Words, doc: np.ndarray) -> tuple[np.ndarray, ...]:
            keys = _prefixes(words, slice(None), value_keys(part.column("lang"))[doc])
            live = np.flatnonzero(is_marked(marks, keys))
            pairs = zip(part.column("lang").to_pylist(), part.column("source").to_pylist())
            group = np.array([groups.setdefault(p, len(groups)) for p in pairs], np.uint64)[doc[live]]
            row, n, docs_with = _runs(mix(keys[live] + group), doc[live])
            found, first = np.unique(keys[live[row]], return_index=True)
            text, at = words.data, live[row[first]]
            for key, start, end in zip(found.tolist(), words.start[at].tolist(), words.end[at].tolist()):
                if key not in terms:
                    terms[key] = text[start:end].tobytes()
            return mix(keys[live[row]] + group[row]), keys[live[row]], group[row], docs_with, n
        for _, keys, group, docs_with, n in sum_by_key((count(*s) for s in _slices(batches)), 2):
            found, at = np.unique(keys, return_inverse=True)
            names = pa.array([terms[k] for k in found.tolist()], pa.binary()).cast(pa.string())
            langs, sources = [pa.array(c, pa.string()) for c in zip(*groups)]
            of = pa.array(group.astype(np.int64))
            rows = [of, pa.array(at), pa.array(docs_with), pa.array(n)]
            for begin in range(0, len(of), OUTPUT_ROWS):
                group, term, *counts = [c.slice(begin, OUTPUT_ROWS) for c in rows]
                yield pa.record_batch([langs.take(group), sources.take(group), names.take(term), *counts], ["lang", "source", "term", "docs", "n"])
    rows = docs.mapInArrow(run, "lang string, source string, term string, docs long, n long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def _filled(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])


def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """How often each source uses the terms that enough documents of its language hold: ``lang, source, term, n``.

    A term is a run of letters and characters beyond ASCII, with A-Z in lower case. Null texts have no
    terms; a null language or source is the empty one. Each row is a document, repeated ones too.
    """
    docs = _filled(docs, "lang", "source", "text")
    before, marks, width, whole = 0, None, FIRST_PREFIX, []
    while True:
        kept = settle(_extend(docs, before, marks, width).filter(F.col("n") >= min_documents))
        whole.append(kept.filter("NOT longer").select("key"))
        longer = kept.filter("longer").select("key")
        if longer.isEmpty():
            break
        before, marks, width = width, mark_table(longer), width * GROWTH
    counts = settle(_count_terms(docs, mark_table(reduce(DataFrame.unionAll, whole))))
    enough = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_documents)
    return counts.join(enough.select("lang", "term"), ["lang", "term"]).select("lang", "source", "term", "n")


def _distances(rows: pa.Table) -> pa.Table:
    """Sums of absolute differences between all sources of a language, over one block of terms.

    Rows without a term give each source's share of a term that it never uses.
    """
    lang, term = rows.column("lang")[0], rows.column("term")
    absent = pc.is_null(term)
    sources = rows.filter(absent).column("source").combine_chunks()
    unused = rows.filter(absent).column("p").to_numpy()
    used = rows.filter(pc.invert(absent))
    number = used.column("term").combine_chunks().dictionary_encode()
    of_term, of_source = number.indices.to_numpy(), pc.index_in(used.column("source"), sources).to_numpy()
    p, sums = used.column("p").to_numpy(), np.zeros((len(sources), len(sources)), np.int64)
    order = np.argsort(of_term, kind="stable")
    of_term, of_source, p = of_term[order], of_source[order], p[order]
    step = max(1, 4_000_000 // len(sources))
    for begin in range(0, len(number.dictionary), step):
        here = slice(*np.searchsorted(of_term, [begin, begin + step]))
        shares = np.tile(unused, (min(step, len(number.dictionary) - begin), 1))
        shares[of_term[here] - begin, of_source[here]] = p[here]
        for s in range(len(sources)):
            sums[s] += np.abs(shares - shares[:, s:s + 1]).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(sources), dtype=bool))
    return pa.table({"lang": pa.array([lang.as_py()] * len(one), pa.string()), "source": sources.take(pa.array(one)),
                     "item": sources.take(pa.array(other)), "value": sums[one, other]})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source's use of its language's frequent terms lies from that of other sources and of the whole.

    A term used n times by a source with N uses of V frequent terms has the share (n + 5) / (N + 5 V),
    in billionths, rounded down, plus one. Part ``pair`` gives each other source of the language
    with the summed differences over all frequent terms; part ``term`` the ``top`` terms that the source
    uses more than its language does. Ranks go by falling value, then by item. A source without terms
    is ranked too; an empty table gives no rows. Further columns are ignored.
    """
    terms = settle(frequent_terms(docs, min_documents))
    groups = settle(_filled(docs, "lang", "source").distinct())
    whole = terms.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    kept = whole.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = (groups.join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
             .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "kept", "lang_total")]))
    # Decimals, as the products may pass 64 bits.
    share = "CAST(1 + CAST({scale} * CAST({n} + {prior} AS DECIMAL(20)) AS DECIMAL(38)) DIV ({total} + {prior} * kept) AS LONG)"
    share_of = lambda n, total: F.expr(share.format(scale=SCALE, prior=PRIOR, n=n, total=total))

    used = terms.join(sizes, ["lang", "source"]).withColumn("p", share_of("n", "total"))
    blocks = F.lit(1 + terms.count() // BLOCK_ROWS)
    unused = sizes.select("lang", "source", F.lit(None).cast("string").alias("term"),
                          F.when(F.col("kept") > 0, share_of("0", "total")).otherwise(0).alias("p"),
                          F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    placed = used.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), blocks).alias("block"))
    pairs = (unused.withColumn("block", F.col("block").cast("long")).unionByName(placed).groupBy("lang", "block")
             .applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    wholes = whole.join(kept, "lang").select("lang", "term", share_of("n", "lang_total").alias("q"))
    above = (used.join(wholes, ["lang", "term"]).filter("p > q")
             .select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(*columns)
            .unionAll(above.withColumn("part", F.lit("term")).withColumn("rank", rank).filter(F.col("rank") <= top).select(*columns)))


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources of the documents table."""
    return source_divergence(read_table(spark, data_dir, "documents", ["text", "lang", "source"]))
