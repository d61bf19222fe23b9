"""Similarity join of documents on the Jaccard similarity of their word shingles.

Documents link when their shingle sets overlap enough; the result names each
document's linked group.  The join never compares all documents:

* Shingles are ordered from rare to frequent by a small table of counts over all
  documents; any order gives the same links, a good one less work.  Two linked sets
  must share a shingle within a short *prefix* of that order, and ``m`` shingles
  within a prefix longer by ``m - 1``.  Each document picks the ``m`` with the least
  estimated work, so a document of common phrases must share more before it becomes
  a candidate.
* Where many documents share a prefix shingle, pairing them would be quadratic.
  They are compared with one of them instead, the *pivot*.  What a document has
  in common with the pivot no longer matters, only the difference does, and two
  documents that aren't both linked to the pivot can link only if they share rare
  parts of their differences.  Thousands of near copies so cost linear work.

Candidates whose sets differ too much are mostly ruled out by a few bits of each
document, which give the least possible difference.  Only the full sets of the rest
are moved and compared.

All steps are exact: no link between different sets is lost.  Documents with
equal sets are joined as one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.rows import PackedArray, Scratch, id_type, map_columns, pick, text_blocks
from marketlens.llm.set_links import (
    component_ids, confirmed_links, first_of_equal, pivot_links, plausible, set_mark, set_parity, sets_of, shingle_sets,
)
from marketlens.session import materialize

COUNTERS = 1 << 23
PIECES = 64
MOST = 0xFFFF
MOST_MATCHES = 6
CANDIDATE_COST = 20.0  # work of checking a candidate, in units of reading a list entry
SHORT_LIST = 8  # lists up to this length are paired, longer ones go through a pivot


def count_table(docs: DataFrame, words: int) -> np.ndarray:
    """In how many documents the shingles of each hash slot occur (``MOST`` at most)."""

    def count(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        table = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for _, texts in text_blocks(batch, text=1):
                np.add.at(table, np.concatenate(shingle_sets(texts, words)) & (COUNTERS - 1), 1)
        yield [range(PIECES), [zlib.compress(np.minimum(p, MOST).astype(np.uint16).tobytes(), 1)
                               for p in np.split(table, PIECES)]]

    def add(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        total: dict[int, np.ndarray] = {}
        for pieces, counts in batches:
            for piece, packed in zip(pieces, counts):
                part = np.frombuffer(zlib.decompress(packed), np.uint16)
                total[piece] = total.get(piece, 0) + part.astype(np.uint32)
        yield [list(total), [np.minimum(t, MOST).astype(np.uint16).tobytes() for t in total.values()]]

    schema = "piece int, counts binary"
    parts = map_columns(map_columns(docs, schema, count).repartition(PIECES, "piece"), schema, add)
    found = {r["piece"]: np.frombuffer(r["counts"], np.uint16) for r in parts.collect()}
    return np.concatenate([found.get(k, np.zeros(COUNTERS // PIECES, np.uint16)) for k in range(PIECES)])


def _prefix(tokens: np.ndarray, often: np.ndarray, noise: float, least: float) -> tuple[np.ndarray, int, int, float]:
    """Prefix shingles, the length for one match, the matches asked for, and how common the prefix is."""
    order = np.lexsort((tokens, often))
    base = len(tokens) - ceil(least * len(tokens) - 1e-9) + 1
    most = min(MOST_MATCHES, len(tokens) - base + 1)
    cost = np.cumsum(np.maximum(often[order[:base + most - 1]] - noise, 0.0))[base - 1:]
    matches = np.arange(1, most + 1)
    best = int(np.argmin(cost * (1 + CANDIDATE_COST / matches) + matches)) + 1
    kept = order[:base + best - 1]
    return tokens[kept], base, best, float(np.log1p(often[order[:base]]).mean())


def _prefixes(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    table = docs.sparkSession.sparkContext.broadcast(PackedArray(count_table(docs, words)))

    def run(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        counts = table.value.values
        noise = 2.0 * counts.mean()
        for batch in batches:
            for keys, texts in text_blocks(batch, text=1):
                sets = shingle_sets(texts, words)
                found = [_prefix(s, counts[s & (COUNTERS - 1)].astype(float), noise, similarity)
                         if len(s) else (s, 0, 0, 0.0) for s in sets]
                yield [keys, [len(s) for s in sets], [set_mark(s) for s in sets], [set_parity(s) for s in sets], *zip(*found)]

    return map_columns(docs, f"doc_id {id_type(docs)}, size bigint, same bigint, parity binary, "
                             "prefix array<bigint>, base int, matches int, common double", run)


def link_documents(docs: DataFrame, words: int = 5, similarity: float = 0.8, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  NULL texts and texts without words have no shingles and link with
    nothing.  Where rows repeat an id with different texts, one of the texts
    stands for the id in comparisons.
    """
    source, scratch = pick(docs, doc_id=doc_id, text=text), Scratch()
    prefixes = scratch.store(_prefixes(source, words, similarity), "shingle-prefixes")
    rows = materialize(prefixes.select("doc_id", "size", "same"), "shingle-sizes")
    chosen = scratch.store(first_of_equal(rows).groupBy(F.col("first").alias("doc_id")).agg(F.min("same").alias("same")),
                           "distinct-sets")
    single = prefixes.join(chosen, ["doc_id", "same"]).dropDuplicates(["doc_id", "same"])
    details = single.select("doc_id", "size", "base", "matches", "common")
    entries = single.select("doc_id", F.posexplode("prefix").alias("at", "token"))
    lists = entries.groupBy("token").agg(F.count(F.lit(1)).alias("listed")).where("listed > 1")
    shared = scratch.store(entries.join(lists, "token").join(details, "doc_id")
                         .withColumn("level", F.greatest(F.lit(1), F.col("at") - F.col("base") + 2)), "shared-shingles")
    a, b = (shared.where(F.col("listed") <= SHORT_LIST).select(
        "token", *[F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "size", "matches", "level")]) for side in "uv")
    pairs = (a.join(b, "token")
             .where(f"doc_id_u < doc_id_v AND least(size_u, size_v) >= {similarity!r} * greatest(size_u, size_v) - 1e-6")
             .where("greatest(level_u, level_v) <= least(matches_u, matches_v)")
             .groupBy(F.col("doc_id_u").alias("u"), F.col("doc_id_v").alias("v"))
             .agg(F.count(F.lit(1)).alias("likeness"), F.min(F.least("matches_u", "matches_v")).alias("asked"))
             .where("likeness >= asked"))
    pairs = scratch.store(plausible(pairs, single.select("doc_id", "size", "parity"), similarity), "shingle-candidates")
    crowded = shared.where(F.col("listed") > SHORT_LIST)
    ids = (pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).union(crowded.select("doc_id"))).distinct()
    sets = scratch.store(sets_of(source, chosen.join(ids, "doc_id", "left_semi"), words),
                         "shingle-sets")
    links = pivot_links(crowded, sets, confirmed_links(pairs, sets, similarity, scratch), similarity, scratch)
    links = materialize(links, "shingle-links")
    scratch.discard()
    return component_ids(rows, links)
