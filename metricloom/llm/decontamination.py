"""Test passages inside training documents, found through a positional inverted index.

The index holds the places of test terms in the training documents. Each run of ``WINDOW`` words
of a test item is looked up by its rarest terms: their lists of places, moved by the terms' offsets
in the item, must meet at one start. What meets is compared word by word, which gives exact phrases;
lists that only nearly meet give proximity matches.

Words are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.llm.frames import broadcast_up_to, id_order, settle, text_key
from metricloom.sources.tables import read_table

WINDOW = 10
RARE_TERMS = 3
SLACK = 3

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Terms, lookups and documents that may be sent to every task: at most about 20 MB.
MAX_BROADCAST_ROWS = 300_000

_DOC = ["doc", "twin"]


def _raw_words(text: Column) -> Column:
    """The words as written; an empty string may come first or last."""
    return F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS)


def _lower(word: Column) -> Column:
    ascii_only = F.octet_length(word) == F.char_length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, _CAPITALS, _CAPITALS.lower()))


def word_count(text: Column) -> Column:
    words = _raw_words(text)
    return (F.size(words) - F.when(words[0] == "", 1).otherwise(0)
            - F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)).cast("long")


def _places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per word: ``*keys, at, term``."""
    words = rows.select(*keys, F.posexplode(_raw_words(F.col("text"))).alias("at", "_word")).filter(F.col("_word") != "")
    return words.select(*keys, "at", _lower(F.col("_word")).alias("term"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(id_order().alias("doc"), text_key().alias("twin"), "text")


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index of all documents for the given distinct terms: ``doc, twin, at, term``, one row per place."""
    return _places(_keyed(docs), _DOC).join(broadcast_up_to(terms, MAX_BROADCAST_ROWS), "term")


def test_windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """Every word of every window of the items: ``item, begin, at, term, length``.

    An item with fewer words than ``width`` is one window. Items that share an id are looked up each by itself.
    """
    words = _places(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), text_key().alias("item_twin"), "text")
                    .distinct(), ["item", "item_twin"])
    whole = Window.partitionBy("item", "item_twin")
    words = words.withColumns({"first": F.min("at").over(whole), "n": F.count("*").over(whole)})
    words = words.withColumn("at", F.col("at") - F.col("first")).withColumn("length", F.least(F.col("n"), F.lit(width)))
    begins = F.sequence(F.greatest(F.col("at") - F.col("length") + 1, F.lit(0)), F.least(F.col("at"), F.col("n") - F.col("length")))
    return words.select("item", "item_twin", F.explode(begins).alias("begin"), "at", "term", "length")


def rarest_terms(windows: DataFrame, counts: DataFrame, rare: int = RARE_TERMS) -> DataFrame:
    """The places in the items by which their windows are looked up: ``item, item_twin, place, term, need``.

    These are the ``rare`` words of each window that the documents hold least often. ``need`` of them
    lie in any window of the item.
    """
    turn = F.row_number().over(Window.partitionBy("item", "item_twin", "begin").orderBy(F.coalesce("n", F.lit(0)), "at"))
    return (windows.join(counts, "term", "left").withColumn("turn", turn).filter(F.col("turn") <= rare)
            .select("item", "item_twin", F.col("at").alias("place"), "term", F.least("length", F.lit(rare)).alias("need")).distinct())


def find_items(docs: DataFrame, items: DataFrame, width: int = WINDOW, rare: int = RARE_TERMS, slack: int = SLACK) -> tuple[DataFrame, DataFrame]:
    """Exact phrases and proximity matches of test items in documents.

    Phrases are ``doc, twin, item, at``: a word of the document, by its place, inside an occurrence of
    a window of ``width`` item words. Near items are ``doc, twin, item``: at least ``rare`` of the item's
    rare words (all, if it has fewer) occur in its order and at its distances, give or take ``slack`` words.

    Texts that are null, empty or without words match nothing. Documents are told apart by id and text,
    so repeated rows share their matches. Other columns are not read.
    """
    windows = settle(test_windows(items, width))
    terms = windows.select("term").distinct()
    counts = index_terms(docs, terms).groupBy("term").agg(F.count("*").alias("n"))
    lookups = settle(rarest_terms(windows, counts, rare))
    places = index_terms(docs, lookups.select("term").distinct())
    met = settle(places.join(broadcast_up_to(lookups, MAX_BROADCAST_ROWS), "term")
                 .select(*_DOC, "item", "item_twin", "need", "place", (F.col("at") - F.col("place")).alias("start")))
    # Repeated rows of a document only raise the count, and what it lets through is compared word by word.
    starts = met.groupBy(*_DOC, "item", "item_twin", "start", "need").agg(F.count("*").alias("n")).filter("n >= need")
    starts = settle(starts.select(*_DOC, "item", "item_twin", "start"))

    held = broadcast_up_to(starts.select(*_DOC).distinct(), MAX_BROADCAST_ROWS)
    found = _places(_keyed(docs).join(held, _DOC, "left_semi"), _DOC).distinct()
    wanted = (starts.join(windows.select("item", "item_twin", F.col("at").alias("place"), "term", "length").distinct(), ["item", "item_twin"])
              .withColumn("at", F.col("start") + F.col("place")))
    same = wanted.join(found, [*_DOC, "at", "term"])
    alignment = Window.partitionBy(*_DOC, "item", "item_twin", "start")
    runs = same.withColumn("run", F.col("at") - F.row_number().over(alignment.orderBy("at")))
    in_run = Window.partitionBy(*_DOC, "item", "item_twin", "start", "run")
    phrases = runs.withColumn("n", F.count("*").over(in_run)).filter("n >= length").select(*_DOC, "item", "at").distinct()

    around = Window.partitionBy(*_DOC, "item", "item_twin").orderBy("start").rangeBetween(-slack, 0)
    near = (met.withColumn("places", F.size(F.collect_set("place").over(around))).filter("places >= need")
            .select(*_DOC, "item").distinct())
    return phrases, near


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie inside a passage of a benchmark item, and which items it holds.

    ``n_near_items`` counts the items whose rare words stand close together in the document, exact or not.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    phrases, near = find_items(docs, read_table(spark, data_dir, "benchmark"))
    hits = phrases.groupBy(*_DOC).agg(F.count_distinct("at").alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items"))
    close = near.groupBy(*_DOC).agg(F.count("*").alias("n_near_items"))
    # The texts stay where they are: only ids, counts and keys of the documents meet the matches.
    out = docs.select("doc_id", word_count(F.col("text")).alias("n_words"), id_order().alias("doc"), text_key().alias("twin"))
    out = out.join(hits.join(close, _DOC, "full"), _DOC, "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return out.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                      F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size(items) > 0).alias("contaminated"),
                      F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"))
