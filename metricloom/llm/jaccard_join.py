"""Exact similarity join of documents by their word shingles.

Two documents link when their shingle sets overlap by a given percentage of their union. The
search has two parts, and neither loses a link:

1. *Groups.* In any common order, the first tokens of two similar sets must agree in part: of
   somewhat more than the tokens that may differ, a known number is shared. Tokens go by their hashes, those that
   very many documents hold last, so that these don't fill the groups. Documents without that many tokens
   in common with any other are out. Each token sends its documents to the group of its smallest
   document, so any two similar documents meet in some group.
2. *Search in a group* by T-occurrence: a document overlapping the query in T tokens is on T of the
   query's inverted lists. The shortest lists are merged with a heap, which finds every candidate,
   and the others, T - 1 in number, are only probed for those candidates by binary search.

Components are what is wanted, so a candidate already connected to the query isn't probed, and a
group reports a spanning tree, not all pairs. Equal sets stand for each other from the start. A
large group is searched in blocks; documents that its first document doesn't reach then visit
the other blocks.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.operators.components import connected_components
from metricloom.llm.frames import id_order, map_batches, settle, text_key
from metricloom.llm.marks import is_marked, mark_table
from metricloom.llm.words import shingle_hashes, split_words, text_slices
from metricloom.session import checkpoint
from metricloom.sources.tables import read_table

SHINGLE_WORDS = 3
PERCENT = 90
MAX_SPARE_PERCENT = 10

BLOCK_TOKENS = 2_000_000

COMMON_TOKENS = 50_000
COMMON_IN_SLICE = 3

_SETS = pa.schema([("doc_id", pa.int64()), ("twin", pa.int64()), ("n", pa.int64()), ("key1", pa.int64()), ("key2", pa.int64()), ("first", pa.list_(pa.int64()))])

_FOUND = pa.schema([("group", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z in lower case."""
    words = split_words(texts, lower=True)
    hashes, first = shingle_hashes(words.hashes(), words.first, width)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]


def least_overlap(n: int, percent: int) -> int:
    """Tokens that a set of n shares with any similar set."""
    return -(-percent * n // 100)


def spare_tokens(n: int, percent: int) -> int:
    """Of how many shared tokens the groups make sure."""
    return 1 + min(100 - percent, MAX_SPARE_PERCENT) * n // 100


def common_tokens(texts: DataFrame, width: int) -> np.ndarray:
    """Tokens that most documents hold, sorted: of those that several texts of a slice share, the most frequent.

    They only settle the order of tokens; the links found are the same for any order.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(np.concatenate(shingle_sets(part.column("text"), width)), return_counts=True) for part in text_slices(batch)]
        tokens, n = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        often = n >= COMMON_IN_SLICE
        return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(n[often])], names=["token", "n"])
    rows = map_batches(texts, run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    most = rows.orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).select("token").toArrow()
    return np.sort(most.column("token").to_numpy().view(np.uint64))


def _common_last(tokens: np.ndarray, common: np.ndarray) -> np.ndarray:
    last = np.isin(tokens, common, assume_unique=True)
    return np.concatenate([tokens[~last], tokens[last]])


def _describe(batch: pa.RecordBatch, width: int, percent: int, common: np.ndarray) -> pa.RecordBatch:
    """Size, digest and first tokens of each set. A set too small to link with a different one gets no tokens."""
    rows = []
    for part in text_slices(batch):
        for tokens in shingle_sets(part.column("text"), width):
            n = len(tokens)
            links = n * (100 - percent) >= percent
            first = _common_last(tokens, common)[:n - least_overlap(n, percent) + spare_tokens(n, percent)] if links else tokens[:0]
            rows.append((n, *np.frombuffer(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest(), np.int64).tolist(), first.view(np.int64)))
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("twin"), *(pa.array(c, f.type) for c, f in zip(columns, list(_SETS)[2:]))], schema=_SETS)


class _Links:
    """Union-find over positions."""

    def __init__(self, n: int):
        self.up, self.parts = list(range(n)), n

    def find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        self.up[max(self.find(i), self.find(j))] = min(self.find(i), self.find(j))
        self.parts -= 1


def search_block(sets: list[np.ndarray], asks: list[bool], holds: list[bool], percent: int) -> list[tuple[int, int]]:
    """Links, by position, that connect every two similar sets of which one asks and the other is held."""
    held = [i for i, h in enumerate(holds) if h]
    if not held:
        return []
    tokens = np.concatenate([sets[i] for i in held])
    owner = np.repeat(held, [len(sets[i]) for i in held])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    links, found = _Links(len(sets)), []
    for query, mine in enumerate(sets):
        if not asks[query] or links.parts == 1:
            continue
        least = least_overlap(len(mine), percent)
        begin, end = np.searchsorted(tokens, mine, "left"), np.searchsorted(tokens, mine, "right")
        by_length = np.argsort(end - begin, kind="stable")
        short, long = by_length[:len(mine) - least + 1], np.sort(mine[by_length[len(mine) - least + 1:]])
        merged = heapq.merge(*(owner[begin[k]:end[k]].tolist() for k in short if end[k] > begin[k]))
        for other, hits in groupby(merged):
            theirs = sets[other]
            if other == query or (asks[other] and holds[query] and other > query) or links.find(other) == links.find(query):
                continue
            needed = -(-percent * (len(mine) + len(theirs)) // (100 + percent))
            if min(len(mine), len(theirs)) < needed:
                continue
            at = np.minimum(np.searchsorted(theirs, long), len(theirs) - 1)
            if sum(1 for _ in hits) + np.count_nonzero(theirs[at] == long) >= needed:
                links.join(query, other)
                found.append((query, other))
    return found


def _search_groups(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """``group, a, b``: links found in each block of each group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("group", "block", "doc_id", "asks", "holds", "packed")
        stream = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names)))
        for (group, _), members in groupby(stream, key=lambda r: r[:2]):
            docs, asks, holds, sets = [], [], [], []
            for _, _, doc, ask, hold, packed in members:
                docs.append(doc)
                asks.append(ask)
                holds.append(hold)
                sets.append(_unpack(packed))
            links = search_block(sets, asks, holds, percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([group] * len(links)), pa.array([docs[a] for a, _ in links]),
                                                  pa.array([docs[b] for _, b in links])], schema=_FOUND)
    return rows.repartition("group", "block").sortWithinPartitions("group", "block", "doc_id").mapInArrow(run, "group long, a long, b long")


def _pack(tokens: np.ndarray) -> bytes:
    """The upper five bytes of each token, in order; enough to tell the tokens of two documents apart."""
    return np.ascontiguousarray(tokens.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 5, 8), np.uint8)
    wide[:, 3:] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return wide.reshape(-1).view(">u8").astype(np.uint64)


def _with_sets(rows: DataFrame, docs: DataFrame, width: int, places: DataFrame | None) -> DataFrame:
    """Add the packed set of each row's document.

    Only sets are shuffled, not texts, and of documents that aren't wanted hardly any.
    """
    if places is None:
        names, texts = ["doc_id"], docs.select(F.col("doc_id").cast("long"), "text")
    else:
        names, texts = ["doc", "twin"], docs.select(id_order().alias("doc"), text_key().alias("twin"), "text")
        rows = rows.join(places, "doc_id")
    marks = mark_table(rows.select(F.xxhash64(*names).alias("key")))

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(is_marked(marks, batch.column("key").to_numpy().view(np.uint64))))
        packed = [_pack(tokens) for part in text_slices(batch) for tokens in shingle_sets(part.column("text"), width)]
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(packed, pa.binary())], names=[*names, "packed"])
    sets = map_batches(texts.withColumn("key", F.xxhash64(*names)), pack, f"{', '.join(f'{c} long' for c in names)}, packed binary")
    if places is not None:  # rows that repeat both id and text
        sets = sets.dropDuplicates(names)
    return rows.join(sets, names)


def links_in_groups(docs: DataFrame, members: DataFrame, width: int, percent: int, block_tokens: int = BLOCK_TOKENS,
                    places: DataFrame | None = None) -> DataFrame:
    """Links ``a, b`` that connect all similar documents that share a group.

    ``members`` holds ``group, doc_id, n`` with n the size of the document's set. Blocks of a group
    hold about ``block_tokens`` tokens each. With ``places`` (``doc_id, doc, twin``) the members are
    numbers of rows, whose texts are found by id and text key.
    """
    groups = (members.groupBy("group").agg(F.count("*").alias("size"), F.sum("n").alias("tokens"), F.min("doc_id").alias("anchor"))
              .filter("size > 1").withColumn("blocks", F.ceil(F.col("tokens") / block_tokens)).drop("tokens", "size"))
    members = settle(members.join(groups, "group").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))))
    yes, no = F.lit(True), F.lit(False)

    def everywhere(but_own: Column) -> Column:
        return F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: (b != F.col("block")) | ~but_own))
    own_block = members.select("group", "block", "doc_id", yes.alias("asks"), yes.alias("holds"))
    anchors = members.filter("blocks > 1 AND doc_id = anchor").select("group", everywhere(yes).alias("block"), "doc_id", yes.alias("asks"), yes.alias("holds"))
    found = settle(_search_groups(_with_sets(own_block.unionByName(anchors), docs, width, places), width, percent))
    split = members.filter("blocks > 1")
    if split.isEmpty():
        return found.select("a", "b")
    near = split.select("group", "anchor").distinct().join(found, "group")
    reached = _reached(near)
    apart = split.filter("doc_id <> anchor").join(reached, ["group", "doc_id"], "left_anti")
    visits = apart.select("group", everywhere(yes).alias("block"), "doc_id", yes.alias("asks"), no.alias("holds"))
    hosts = split.join(apart.select("group").distinct(), "group", "left_semi").select("group", "block", "doc_id", no.alias("asks"), yes.alias("holds"))
    more = _search_groups(_with_sets(visits.unionByName(hosts), docs, width, places), width, percent)
    return found.select("a", "b").unionByName(more.select("a", "b"))


def _reached(near: DataFrame) -> DataFrame:
    """``group, doc_id`` of the documents that links of their own group connect to its first document."""
    node = lambda c: F.xxhash64("group", c)
    parts = connected_components(near.select(node("a").alias("a"), node("b").alias("b")))
    ends = near.select("group", "anchor", F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    ends = ends.join(parts, node("doc_id") == F.col("node"))
    home = ends.filter("doc_id = anchor").select("group", F.col("component").alias("home"))
    return ends.join(home, "group").filter("component = home").select("group", "doc_id")


def shared_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``group, doc_id, n``: groups in which any two similar documents meet.

    Similar documents share at least ``spare`` of their first tokens, and each token leads to one
    group. So either may stay away from the groups that fewest of its tokens lead to, as long as
    these are less than half of ``spare``; one shared token is then left.
    """
    tokens = sets.filter("doc_id IS NOT NULL").select("doc_id", F.explode("first").alias("token"))
    holders = Window.partitionBy("token")
    lists = tokens.select("doc_id", F.min("doc_id").over(holders).alias("group"), F.count("*").over(holders).alias("length")).filter("length > 1")
    shared = settle(lists.groupBy("doc_id", "group").agg(F.count("*").alias("hits")))
    sizes = sets.filter("size(first) > 0").groupBy("doc_id").agg(F.min("n").alias("least"), F.max("n").alias("n"))
    sizes = sizes.withColumn("spare", 1 + F.floor(F.ceil(F.col("least") * percent / 100) * min(100 - percent, MAX_SPARE_PERCENT) / 100)).drop("least")
    by_doc = Window.partitionBy("doc_id")
    ranked = (shared.join(sizes, "doc_id").withColumn("all_hits", F.sum("hits").over(by_doc))
              .withColumn("fewest", F.sum("hits").over(by_doc.orderBy("hits", F.desc("group")).rowsBetween(Window.unboundedPreceding, 0))))
    return ranked.filter("all_hits >= spare AND 2 * fewest > spare - 1").select("group", "doc_id", "n")


def _linked_rows(docs: DataFrame, width: int, percent: int, block_tokens: int = BLOCK_TOKENS, link_ids: bool = False) -> DataFrame:
    """``doc_id, twin, n, best`` of every row; ``best`` is the first row, by id and text key, that links lead to.

    Each distinct set is one node, numbered by one of its rows, whether that has an id or not. A row
    without words is a node by itself. Missing ids come last. With ``link_ids`` the rows of an id are linked.
    """
    source = docs.select(F.col("doc_id").cast("long"), text_key().alias("twin"), "text")
    common = common_tokens(source.select("text"), width)
    sets = map_batches(source, lambda b: _describe(b, width, percent, common), "doc_id long, twin long, n long, key1 long, key2 long, first array<long>")
    sets = sets.withColumn("row", F.monotonically_increasing_id())
    sets = checkpoint(sets.withColumn("key1", F.when(F.col("n") == 0, F.col("row")).otherwise(F.col("key1"))))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "twin")
    same = sets.groupBy("key1", "key2").agg(F.min("row").alias("node"), F.min(place).alias("least"))
    rows = checkpoint(sets.select("row", "doc_id", "twin", "n", "key1", "key2").join(same, ["key1", "key2"]).drop("key1", "key2"))
    copies = rows.filter("row > node").select(F.col("row").alias("doc_id"))
    members = shared_groups(sets.select(F.col("row").alias("doc_id"), "n", "first"), percent).join(copies, "doc_id", "left_anti")
    places = rows.filter("row = node").select(F.col("row").alias("doc_id"), id_order().alias("doc"), "twin")
    links = links_in_groups(docs, members, width, percent, block_tokens, places)
    if link_ids:
        named = rows.filter("doc_id IS NOT NULL").select("doc_id", F.col("node").alias("b"))
        repeated = named.groupBy("doc_id").agg(F.min("b").alias("a"), F.max("b").alias("last")).filter("a < last").drop("last")
        links = links.unionByName(named.join(repeated, "doc_id").select("a", "b"))
    parts = connected_components(links)
    nodes = parts.join(rows.filter("row = node").select("node", "least"), "node")
    best = nodes.groupBy("component").agg(F.min("least").alias("best"))
    whole = rows.join(parts.join(best, "component").select("node", "best"), "node", "left")
    return whole.select("doc_id", "twin", "n", F.coalesce("best", "least").alias("best"))


def similar_components(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id that links lead to, itself included.

    A document with fewer than ``width`` words has one shingle, its whole text; one without words, or a
    missing text, has none and links with nothing. Rows that repeat an id are one node. Rows without an id
    link like all others; where links lead to no id, the component is null.
    """
    rows = _linked_rows(docs, width, percent, block_tokens, link_ids=True)
    return rows.select("doc_id", F.col("n").alias("n_shingles"), F.col("best.doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row of each component: that of the smallest id, or any if none has an id.

    Texts that share an id, or have none, are compared like all others. Rows without words all stay.
    """
    later = (_linked_rows(docs, width, percent).filter("n > 0 AND (NOT doc_id <=> best.doc_id OR twin <> best.twin)")
             .select(id_order().alias("doc"), "twin").distinct())
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.filter(has_words).select(F.struct("*").alias("row"), id_order().alias("doc"), text_key().alias("twin"))
    kept = rows.dropDuplicates(["doc", "twin"]).join(later, ["doc", "twin"], "left_anti")
    return kept.select(*[F.col("row")[c].alias(c) for c in docs.columns]).unionByName(docs.filter(~has_words))


def jaccard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by at least 90 percent."""
    return similar_components(read_table(spark, data_dir, "documents"))
