"""Labelled documents for the small models that are trained here: all of them, or bounded, repeatable samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(name: str = "doc_id") -> Column:
    """True for the third of all documents that no model learns from, by a checksum of the id."""
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % 3 == 1


def smallest_hashes(ids: DataFrame, by: str, limit: int) -> DataFrame:
    """The ``limit`` rows of distinct ``doc_id, by`` with the smallest hash of the id, for each value of ``by``.

    ``by`` has few values. From how many rows a value has follows below which hash its smallest
    ones must lie, at twice the rows needed, so only about that many reach the task that ranks them.
    """
    sizes = ids.groupBy(F.col(by).alias("_of")).agg(F.count("*").alias("_n"))
    share = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    low = ids.join(F.broadcast(sizes), F.col(by) == F.col("_of")).filter(share * F.col("_n") <= 2 * limit + 100)
    turn = F.row_number().over(Window.partitionBy(by).orderBy(F.xxhash64("doc_id"), "doc_id"))
    return low.select("doc_id", by, turn.alias("_turn")).filter(F.col("_turn") <= limit).drop("_turn")


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label``, passing over rows without an id or label; of repeated labels the largest counts."""
    return (labels.select("doc_id", F.col(label).alias("label")).filter("doc_id IS NOT NULL AND label IS NOT NULL")
            .groupBy("doc_id").agg(F.max("label").alias("label")))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id, text, label`` of up to ``per_label`` documents for each value of a label.

    The documents with the smallest hash of their id are taken, so the sample is the same in each run.
    """
    known = known_labels(labels, label)
    return docs.select("doc_id", "text").join(F.broadcast(smallest_hashes(known, "label", per_label)), "doc_id")
