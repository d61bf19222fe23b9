"""Shingle sets of documents, and exact checks of which sets overlap enough.

Shared by the operators that look for similar documents: each finds candidates in
its own way, and these functions confirm them on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.hashing import SPACE, TextBlock, mix
from marketlens.llm.rows import Scratch, id_type, map_columns, text_blocks
from marketlens.operators.graph import connected_components

BROADCAST_IDS = 2_000_000


def shingle_sets(texts: Sequence[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer
    words is one shingle; a text without words, or NULL, has none.
    """
    block = TextBlock(texts, lower=True)
    starts, ends, counts = block.words(SPACE)
    hashes = block.hashes(starts, ends)
    n = max(0, len(hashes) - words + 1)
    grams = np.zeros(n, np.uint64)
    for k in range(words):
        grams = mix(grams + hashes[k:k + n] + np.uint64(k + 1))
    out, at = [], 0
    for count in counts:
        if count >= words:
            found = np.unique(grams[at:at + count - words + 1])
        elif count:
            whole = np.zeros(1, np.uint64)
            for h in hashes[at:at + count]:
                whole = mix(whole + h + np.uint64(99))
            found = whole
        else:
            found = np.zeros(0, np.uint64)
        out.append(found.view(np.int64))
        at += count
    return out


def set_mark(shingles: np.ndarray) -> int | None:
    """A hash that equal sets share; an empty set has none."""
    return int(mix(shingles.view(np.uint64)).sum().view(np.int64)) if len(shingles) else None


def set_parity(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls into each of one to two slots per shingle, one bit a slot."""
    slots = 1 << max(6, len(shingles).bit_length())
    return np.packbits(np.bincount(shingles & (slots - 1), minlength=slots) & 1, bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """How many shingles at least are in only one of two sets with these parities: each changes one slot."""
    (short, x), (size, y) = sorted((len(p), int.from_bytes(p, "little")) for p in (a, b))
    while size > short:
        size //= 2
        y = (y >> 8 * size) ^ (y & ((1 << 8 * size) - 1))
    return (x ^ y).bit_count()


def plausible(pairs: DataFrame, parities: DataFrame, similarity: float) -> DataFrame:
    """The candidates ``u, v, likeness`` that the ``doc_id, size, parity`` of their documents don't rule out."""
    ratio = (1 + similarity) / (1 - similarity)

    def run(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for batch in batches:
            kept = [pair for *pair, sizes, a, b in zip(*batch) if sizes >= ratio * least_difference(a, b) - 1e-6]
            if kept:
                yield list(zip(*kept))

    u, v = (parities.select(F.col("doc_id").alias(side), F.col("size").alias(f"size_{side}"),
                            F.col("parity").alias(f"parity_{side}")) for side in "uv")
    both = pairs.join(u, "u").join(v, "v").select(
        "u", "v", "likeness", (F.col("size_u") + F.col("size_v")).alias("sizes"), "parity_u", "parity_v")
    return map_columns(both, f"u {id_type(pairs, 'u')}, v {id_type(pairs, 'v')}, likeness bigint", run)


def first_of_equal(rows: DataFrame) -> DataFrame:
    """The smallest ``doc_id`` of each set among ``rows`` of ``doc_id, size, same``, as ``first``."""
    return rows.where("size > 0 AND doc_id IS NOT NULL").groupBy("same", "size").agg(F.min("doc_id").alias("first"))


def sets_of(docs: DataFrame, chosen: DataFrame, words: int) -> DataFrame:
    """Full shingle sets of the documents ``chosen`` (``doc_id, same``), computed again from their texts.

    Where an id has several texts, it is the one whose set has the mark ``same``.
    """
    def run(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for batch in batches:
            for keys, texts, marks in text_blocks(batch, text=1):
                found = [(k, s) for k, s, m in zip(keys, shingle_sets(texts, words), marks) if set_mark(s) == m]
                if found:
                    yield list(zip(*found))

    few = chosen.count() <= BROADCAST_IDS
    kept = docs.select("doc_id", "text").join(F.broadcast(chosen) if few else chosen, "doc_id")
    return map_columns(kept.select("doc_id", "text", "same"), f"doc_id {id_type(docs)}, shingles array<bigint>",
                       run).dropDuplicates(["doc_id"])


def linked(size: str, other: str, apart: str, ratio: float) -> str:
    """Sets of two sizes link when few enough shingles are in only one of them."""
    return f"{size} + {other} >= {ratio!r} * ({apart}) - 1e-6"


def _hubs(placed: DataFrame) -> DataFrame:
    """For each ``pivot`` that has documents of other groups the ``hub`` to search them by, and their difference ``moved``.

    Crowds overlap, and a document would be searched once in each.  So a pivot hands its
    documents to that of the largest crowd which it is in itself, unless they are much
    closer to it than to that one.
    """
    crowds = (placed.groupBy("pivot", "centre", "pivot_size")
              .agg(F.count(F.lit(1)).alias("members"), F.avg("n").alias("mean"), F.max(F.col("own") != F.col("centre")).alias("open"))
              .where("open").drop("open"))
    larger = crowds.select(F.col("pivot").alias("hub"), F.col("members").alias("company"))
    within = (placed.select(F.col("pivot").alias("hub"), F.col("doc_id").alias("pivot"), "linked", F.col("n").alias("far"))
              .join(crowds.select("pivot", "members", "mean"), "pivot").join(larger, "hub")
              .where("(company > members OR company = members AND hub > pivot) AND (linked OR far <= 1.25 * mean)"))
    chosen = (within.join(within.select(F.col("pivot").alias("hub")).distinct(), "hub", "left_anti")
              .groupBy("pivot").agg(F.max_by("hub", F.struct("company", "hub")).alias("hub")))
    moved = chosen.join(placed.select(F.col("pivot").alias("hub"), F.col("doc_id").alias("pivot"), F.col("apart").alias("moved")),
                        ["hub", "pivot"])
    hubs = crowds.select("pivot").join(moved, "pivot", "left").withColumn("hub", F.coalesce("hub", "pivot"))
    return hubs.join(crowds.select(F.col("pivot").alias("hub"), "pivot_size", "centre"), "hub")


def _moved(placed: DataFrame, hubs: DataFrame) -> DataFrame:
    """The rows of ``placed`` whose pivot is among the ``hubs``, once per hub and with the difference from it."""
    apart, moved = F.col("apart"), F.col("moved")
    differ = F.concat(F.array_except(apart, moved), F.array_except(moved, apart))
    return (placed.select("pivot", "doc_id", "size", "own", "apart").join(hubs, "pivot").dropDuplicates(["hub", "doc_id"])
            .select(F.col("hub").alias("pivot"), "doc_id", "size", "pivot_size", "own", "centre",
                    F.when(moved.isNull(), apart).otherwise(differ).alias("apart"))
            .withColumn("n", F.size("apart")))


def pivot_links(listed: DataFrame, sets: DataFrame, links: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """``links`` and those among documents that share a token with many others.

    ``listed`` has one row per ``token`` and ``doc_id``.  The pivot that stands for a
    token is its document with the greatest ``common``, which in a group of near
    copies should be one with few edits of its own.  All others are compared with it.
    Only documents that this leaves in another group than their pivot are compared
    with further ones.
    """
    ratio = (1 + similarity) / (1 - similarity)
    pivots = listed.groupBy("token").agg(
        F.max_by("doc_id", F.struct("common", F.hash("doc_id"), "doc_id")).alias("pivot"))
    member = listed.join(pivots, "token").select("pivot", "doc_id", "size").distinct()
    own, centre = F.col("shingles"), F.col("centre")
    apart = scratch.store(
        member.join(sets, "doc_id")
        .join(sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("centre")), "pivot")
        .select("pivot", "doc_id", "size", F.size("centre").alias("pivot_size"),
                F.concat(F.array_except(own, centre), F.array_except(centre, own)).alias("apart"))
        .withColumn("n", F.size("apart"))
        .withColumn("linked", F.expr(linked("size", "pivot_size", "n", ratio))), "pivot-differences")
    star = apart.where("linked AND doc_id <> pivot").select(F.col("doc_id").alias("u"), F.col("pivot").alias("v"))
    links = scratch.store(links.unionByName(star), "pivot-links")
    groups = scratch.store(grouped(links), "pivot-groups")
    placed = (apart.join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("own")), "doc_id", "left")
              .join(groups.select(F.col("node").alias("pivot"), F.col("component").alias("centre")), "pivot", "left")
              .withColumn("own", F.coalesce("own", "doc_id")).withColumn("centre", F.coalesce("centre", "pivot")))
    hubs = scratch.store(_hubs(placed), "pivot-hubs")
    placed = scratch.store(_moved(placed, hubs).withColumn("linked", F.expr(linked("size", "pivot_size", "n", ratio))),
                           "unsettled-differences")
    late = placed.where("linked AND own <> centre").select(F.col("doc_id").alias("u"), F.col("pivot").alias("v"))
    links = links.unionByName(late)
    placed = placed.withColumn("settled", F.expr("linked OR own = centre")).drop("linked", "centre")
    placed = placed.join(placed.where("NOT settled").select("pivot").distinct(), "pivot", "left_semi")
    # two documents, one of them not linked to the pivot, must share more than half of the smaller claim below
    parts = placed.withColumn("part", F.explode("apart")).drop("apart")
    often = parts.groupBy("pivot", "part").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    place = Window.partitionBy("pivot", "doc_id").orderBy("often", "part")
    ranked = (parts.join(often, ["pivot", "part"])
              .withColumn("alone", F.col("n") - F.count(F.lit(1)).over(Window.partitionBy("pivot", "doc_id")))
              .withColumn("place", F.row_number().over(place) + F.col("alone")))
    short = ranked.where(f"place <= n - floor((n - greatest(0, size - pivot_size) / {ratio!r}) / 2 + 1e-9)")
    long = ranked.where(f"NOT settled AND place <= floor(size * {(1 - similarity) / similarity!r} + 1e-6) + 1")
    u, v = (side.select("pivot", "part", *[F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "size", "own", "n", "place")])
            for side, name in ((long, "u"), (short, "v")))
    # a pair is met at its rarest common part at the latest, and no more parts than follow there can be common
    common = f"(n_u + n_v - (size_u + size_v) / {ratio!r}) / 2 - 1e-6"
    pairs = (u.join(v, ["pivot", "part"])
             .where(f"own_u <> own_v AND least(size_u, size_v) >= {similarity!r} * greatest(size_u, size_v) - 1e-6")
             .where(f"1 + least(n_u - place_u, n_v - place_v) >= {common}")
             .select("pivot", F.col("doc_id_u").alias("u"), F.col("doc_id_v").alias("v")).distinct())
    left = placed.select("pivot", F.col("doc_id").alias("u"), F.col("apart").alias("a"), F.col("size").alias("size_u"))
    right = placed.select("pivot", F.col("doc_id").alias("v"), F.col("apart").alias("b"), F.col("size").alias("size_v"))
    both = F.size(F.array_intersect("a", "b"))
    more = (pairs.join(left, ["pivot", "u"]).join(right, ["pivot", "v"])
            .withColumn("d", F.size("a") + F.size("b") - 2 * both)
            .where(linked("size_u", "size_v", "d", ratio)).select("u", "v"))
    return links.unionByName(more)


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` of documents ``u, v`` whose full sets overlap enough."""
    left = sets.select(F.col("doc_id").alias("u"), F.col("shingles").alias("a"))
    right = sets.select(F.col("doc_id").alias("v"), F.col("shingles").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return (pairs.select("u", "v").join(left, "u").join(right, "v")
            .select("u", "v", F.size("a").alias("m"), F.size("b").alias("n"),
                    (F.size("a") + F.size("b") - 2 * both).alias("d"))
            .where(linked("m", "n", "d", (1 + similarity) / (1 - similarity))).select("u", "v"))


def confirmed_links(pairs: DataFrame, sets: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Links among the candidate ``pairs`` (``u, v, likeness``) that join the same groups as all links do.

    Comparing two documents moves a whole set.  So each document is first compared with
    its likeliest partner, and other pairs only where that leaves them in different groups.
    """
    likeliest = pairs.groupBy("v").agg(F.max_by("u", F.struct("likeness", "u")).alias("u"))
    first = scratch.store(_confirmed(likeliest, sets, similarity), "likeliest-links")
    groups = scratch.store(grouped(first), "likeliest-groups")
    sides = [groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}")) for side in "uv"]
    rest = (pairs.join(likeliest, ["u", "v"], "left_anti").join(sides[0], "u", "left").join(sides[1], "v", "left")
            .where("group_u IS NULL OR group_v IS NULL OR group_u <> group_v"))
    return first.unionByName(_confirmed(rest, sets, similarity))


def grouped(links: DataFrame) -> DataFrame:
    """``node, component`` of all documents with ``links``."""
    ends = links.select(F.explode(F.array("u", "v")).alias("node"))
    return connected_components(ends, links)


def component_ids(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of all ``rows``, of which equal sets stand for one another."""
    found = (rows.join(first_of_equal(rows), ["same", "size"], "left")
             .join(grouped(links).withColumnRenamed("node", "first"), "first", "left"))
    return found.select("doc_id", F.col("size").alias("n_shingles"),
                        F.coalesce("component", "first", "doc_id").alias("component_id"))
