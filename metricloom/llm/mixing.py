"""Mixing of sources to target weights by whole copies of documents.

Each document of a source is wanted the same number of times, target words / source words,
which is seldom a whole number. Pivotal rounding settles the fractions: two documents meet,
one passes as much of its fraction to the other as fits, and one of them is then settled at
none or one more copy. What the other still holds meets the next document. Documents meet
others of about their size, so the words taken stay as near to the target as the copies do.

The meetings run in small blocks. The one unsettled document of each block goes on to the next
level, where it meets those of neighbouring blocks, until one is left per source. No step sees
more than a block, however large a source is. All of it is DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.llm.frames import id_order, text_key
from metricloom.session import checkpoint
from metricloom.sources.tables import read_table

WEIGHTS = (5, 2, 1)

MAX_COPIES = 3

BLOCK = 128

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str = "text") -> Column:
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words wanted of each source, from one row ``source, source_size`` per source.

    Sources in code-point order, null last, get the weights in turn and share all words. No
    source gives more than ``max_copies`` times its size; the others share what it can't give.
    If sources are sorted by size per weight, those at their limit come first, and the share per
    weight is the largest of the shares that follow from taking so many sources as limited.
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[F.pmod(F.row_number().over(name) - 1, F.lit(len(weights)))]
    table = sizes.withColumn("weight", turn.cast("double")).withColumn("limit", F.lit(float(max_copies)) * F.col("source_size"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    given, used = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("limit", "weight"))
    table = table.withColumn("share", (F.sum("source_size").over(whole) - given) / (F.sum("weight").over(whole) - used))
    return table.select("source", "source_size", F.least("limit", F.max("share").over(whole) * F.col("weight")).alias("target"))


def _chance(*keys: Column) -> Column:
    """A number from 0 up to 1 that depends on the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(2**40)) / F.lit(float(2**40))


def _meet(state: Column, new: Column) -> Column:
    """One meeting: the held document and a new one; one is settled, the other is held."""
    held = state["held"]
    a, b = held["part"], new["part"]
    chance = _chance(held["draw"], new["draw"])
    full = a + b > 1
    stays = F.when(a == 0, F.lit(False)).when(full, chance * (2 - a - b) >= 1 - b).otherwise(chance * (a + b) < a)
    rest = F.when(full, a + b - 1).otherwise(a + b)
    more = F.when(full, F.lit(1)).otherwise(F.lit(0))
    next_held = F.when(stays, held.withField("part", rest)).otherwise(new.withField("part", rest))
    settled = F.when(stays, new).otherwise(held)
    return F.struct(next_held.alias("held"), F.concat(state["settled"], F.array(settled.withField("more", more))).alias("settled"))


def _settle(units: DataFrame) -> DataFrame:
    """Let the units of each block meet one after another; ``held`` is the one left over."""
    every = F.array_sort(F.collect_list("unit"))
    start = F.struct(F.col("units")[0].alias("held"), F.slice(F.col("units"), 1, 0).alias("settled"))
    blocks = units.groupBy("source", "block").agg(every.alias("units"))
    state = F.aggregate(F.slice("units", F.lit(2), F.size("units")), start, _meet)
    return blocks.select("source", "block", state.alias("state")).select("source", "block", "state.held", "state.settled")


def mix_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
               seed: int = 0) -> DataFrame:
    """How many copies of each document a mix takes: ``doc_id, twin, size, source_size, target, copies``.

    One row per document, also for those with no copy. ``size`` is its number of words (missing
    text: none), ``target`` the words wanted of its source. The copies depend on ids, sizes and
    ``seed`` alone, so a rerun agrees. A source without words gives nothing.
    """
    rows = docs.select(F.col("doc_id"), text_key().alias("twin"), "source", count_words().alias("size"))
    # Equal rows are numbered, so that each draws for itself and no block gets them all.
    same = rows.groupBy("doc_id", "twin", "source", "size").agg(F.count("*").alias("rows"))
    rows = checkpoint(same.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("rows"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    kind = F.floor(F.log2(F.col("size") + 1) * 4).cast("int")
    rows = rows.withColumn("kind", kind)
    per_source = Window.partitionBy("source").orderBy("kind").rowsBetween(Window.unboundedPreceding, -1)
    kinds = (rows.groupBy("source", "kind").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
             .withColumn("base", F.coalesce(F.sum("blocks").over(per_source), F.lit(0))))
    kinds = checkpoint(kinds)
    t, k = targets.withColumnRenamed("source", "of"), kinds.withColumnRenamed("source", "in").withColumnRenamed("kind", "sort")
    rows = (rows.join(t, F.col("source").eqNullSafe(F.col("of")))
            .join(k, F.col("source").eqNullSafe(F.col("in")) & (F.col("kind") == F.col("sort"))))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.xxhash64(F.lit(seed), id_order(), "twin", "size", F.nullif("number", F.lit(1)))
    part = F.greatest(F.lit(0.0), wanted - F.floor(wanted + 1e-9))
    unit = F.struct("size", draw.alias("draw"), part.alias("part"), "doc_id", "twin", "source_size", "target",
                    F.floor(wanted + 1e-9).cast("int").alias("whole"), F.lit(0).alias("more"))
    units = rows.select("source", (F.col("base") + F.pmod(draw, F.col("blocks"))).alias("block"), unit.alias("unit"))
    most = kinds.groupBy("source").agg(F.sum("blocks").alias("n")).agg(F.max("n")).first()[0] or 1
    settled = None
    for _ in range(1 + max(0, math.ceil(math.log(most, BLOCK)))):
        level = checkpoint(_settle(units))
        done = level.select(F.explode("settled").alias("unit"))
        settled = done if settled is None else settled.unionByName(done)
        units = level.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("held").alias("unit"))
    last = F.col("unit").withField("more", (_chance(F.col("unit.draw")) < F.col("unit.part")).cast("int"))
    settled = settled.unionByName(units.select(last.alias("unit")))
    return settled.select("unit.doc_id", "unit.twin", "unit.size", "unit.source_size", "unit.target",
                          (F.col("unit.whole") + F.col("unit.more")).cast("long").alias("copies"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                  seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it.

    Rows that repeat both id and text are numbered, and each takes the copies of one of them.
    """
    doc = id_order().alias("doc")
    taken = mix_copies(docs, weights, max_copies, seed).filter("copies > 0").groupBy(doc, "twin", "copies").agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("doc", "twin").orderBy(F.col("copies").desc()).rowsBetween(Window.unboundedPreceding, 0))
    # A few entries, however many rows are equal: the copies that rows up to a number take.
    taken = taken.withColumn("up_to", up_to).groupBy("doc", "twin").agg(F.sort_array(F.collect_list(F.struct("up_to", "copies"))).alias("taken"))
    rows = docs.select(F.struct("*").alias("row"), doc, text_key().alias("twin")).join(taken, ["doc", "twin"])
    rows = rows.withColumn("number", F.row_number().over(Window.partitionBy("doc", "twin").orderBy(F.lit(0))))
    copies = F.get(F.filter("taken", lambda t: t["up_to"] >= F.col("number")), F.lit(0))["copies"]
    mixed = rows.select("row", F.explode(F.array_repeat(F.lit(0), F.coalesce(copies, F.lit(0)).cast("int"))))
    return mixed.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's size and target."""
    copies = mix_copies(read_table(spark, data_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", F.col("target").cast("double"),
                         (F.col("copies") * F.col("size")).alias("taken"))
