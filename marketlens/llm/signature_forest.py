"""Near copies of documents, found as neighbours in sorted signatures.

A document's *signature* holds the smallest of its shingle hashes under many hash
functions, so two signatures agree in about the share of places that the Jaccard
similarity of the shingle sets is.  A forest sorts all signatures several times,
each time by other places first.  Documents that share a long prefix in some order
are candidates; how long depends on the region:

* Where few documents share the first ``LEAST_DEPTH`` places, they are all candidates.
* A crowded region is split by further places until its parts are small, so common
  phrases don't bring unrelated documents together however large the corpus is.
* A region that hardly splits consists of near copies of one text.  Pairing them would
  be quadratic, so they are compared with one of them, and with each other only as far
  as that leaves a link open.

Candidates are confirmed on the full sets.  Two sets with the similarity of 0.8 miss
each other in all orders once in about two million cases; in crowded regions, which
ask for longer prefixes, more often.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import mix
from marketlens.llm.rows import Scratch, id_type, map_columns, pick, text_blocks, text_partitions
from marketlens.llm.set_links import (
    component_ids, confirmed_links, first_of_equal, pivot_links, set_mark, sets_of, shingle_sets,
)
from marketlens.session import materialize

PLACES = 128
ORDERS = 32
PREFIX = 40  # places that an order sorts by
LEAST_DEPTH = 4
FEW = 16  # regions up to this size are paired
TOGETHER = 0.75  # share of a region's documents that agree in the next place when they are near copies
ALIKE = 0.55  # share of places in which candidates agree at least; 0.8 similar sets do by a margin of 4 deviations
CHUNK = 200_000

FUNCTIONS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def _orders() -> np.ndarray:
    """For each order the places that it sorts by; the first ones belong to that order alone."""
    own = np.arange(PLACES).reshape(ORDERS, LEAST_DEPTH)
    shuffle = np.random.default_rng(0)
    return np.array([[*first, *shuffle.permutation(np.setdiff1d(own, first))][:PREFIX] for first in own])


def signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """One row of ``PLACES`` bytes per set; that of an empty set is zero."""
    out = np.zeros((len(sets), PLACES), np.uint8)
    filled = np.flatnonzero([len(s) for s in sets])
    if len(filled):
        values = np.concatenate([sets[k] for k in filled]).view(np.uint64)
        begin = np.cumsum([0, *(len(sets[k]) for k in filled[:-1])])
        for place, factor in enumerate(FUNCTIONS):
            out[filled, place] = mix(np.minimum.reduceat(values * factor, begin)) & np.uint64(255)
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def regions(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates among sorted ``paths``, whose first byte numbers the order.

    Returns pairs of rows as two columns, the rows in crowds of near copies, and
    a key for the region of each of these.
    """
    n, width = paths.shape
    differ = paths[1:] != paths[:-1]
    shared = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), width)])
    pairs, crowds, keys = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    left = np.ones(n, bool)
    for depth in range(LEAST_DEPTH + 1, width + 1):
        begin = np.flatnonzero(shared < depth)
        size = np.diff(begin, append=n)
        region, sizes = np.repeat(np.arange(len(begin)), size), np.repeat(size, size)
        few = left & (sizes <= FEW)
        for k in range(1, FEW):
            near = np.flatnonzero(few[:-k] & (region[k:] == region[:-k]))
            if not len(near):
                break
            pairs.append(np.stack([near, near + k], axis=1))
        left &= ~few
        if not left.any():
            break
        parts = np.flatnonzero(shared < depth + 1)
        part = np.diff(parts, append=n)
        most = np.maximum.reduceat(np.repeat(part, part), begin)
        crowd = np.flatnonzero(left & np.repeat((most >= TOGETHER * size) | (depth == width), size))
        key = np.zeros(len(crowd), np.uint64)
        for column in paths[crowd, :depth].T:
            key = mix(key + column + np.uint64(1))
        crowds.append(crowd)
        keys.append(key.view(np.int64))
        left[crowd] = False
    found = np.concatenate(pairs)
    alike = (paths[found[:, 0], 1:] == paths[found[:, 1], 1:]).mean(axis=1)
    return found[alike >= ALIKE], np.concatenate(crowds), np.concatenate(keys)


def _sorted_paths(marked: DataFrame) -> DataFrame:
    """Every signature once per order, in sorted partitions.  Equal ones may be parted, so no run of them grows a task."""
    orders = _orders()

    def spread(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, PLACES)
                for number, places in enumerate(orders):
                    paths = np.column_stack([np.full(len(rows), number, np.uint8), rows[:, places]])
                    yield pa.RecordBatch.from_arrays([_binary(paths), batch.column(0)], ["path", "doc_id"])

    paths = marked.select("doc_id", "signature").mapInArrow(spread, f"path binary, doc_id {id_type(marked)}")
    return paths.repartitionByRange(text_partitions(marked), "path", "doc_id").sortWithinPartitions("path")


def _neighbours(paths: DataFrame) -> DataFrame:
    """Candidate pairs ``u, v`` with their ``likeness``, and members ``u`` of crowded regions with their ``region``."""
    def search(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in (*source, None):
            if batch is not None:
                held.append(batch)
                rows += batch.num_rows
            if rows and (batch is None or rows >= CHUNK):
                chunk = pa.Table.from_batches(held).combine_chunks()
                ids = chunk["doc_id"].combine_chunks()
                values = np.frombuffer(b"".join(chunk["path"].to_pylist()), np.uint8).reshape(rows, -1)
                pairs, crowd, keys = regions(values)
                alike = (values[pairs[:, 0], 1:] == values[pairs[:, 1], 1:]).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.concatenate([pairs[:, 0], crowd]))),
                     pa.concat_arrays([ids.take(pa.array(pairs[:, 1])), pa.nulls(len(crowd), ids.type)]),
                     pa.array(np.concatenate([alike, np.zeros(len(crowd), np.int64)]), pa.int32()),
                     pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(keys)])],
                    ["u", "v", "likeness", "region"])
                held, rows = [], 0

    kind = id_type(paths)
    return paths.mapInArrow(search, f"u {kind}, v {kind}, likeness int, region bigint")


def link_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents link when their sets of ``words``-word shingles have at least this Jaccard
    ``similarity``.  ``component_id`` is the smallest id that links lead to, and ``kept``
    marks the document that has it.  Letters A-Z are lower-cased, and words end at
    ASCII white space.  NULL texts and texts without words have no shingles and link
    with nothing; a row without an id has no group and is kept.  Where rows repeat
    an id with different texts, one of the texts stands for the id in comparisons.
    """
    source, scratch = pick(docs, doc_id=doc_id, text=text), Scratch()

    def sign(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for batch in batches:
            for keys, texts in text_blocks(batch, text=1):
                sets = shingle_sets(texts, words)
                yield [keys, [len(s) for s in sets], [set_mark(s) for s in sets], [r.tobytes() for r in signatures(sets)]]

    signed = scratch.store(map_columns(source, f"doc_id {id_type(source)}, size bigint, same bigint, signature binary",
                                       sign), "signatures")
    rows = materialize(signed.drop("signature"), "shingle-sizes")
    equal = first_of_equal(rows).withColumnRenamed("first", "doc_id")
    single = scratch.store(signed.join(equal, ["doc_id", "same", "size"], "left_semi").dropDuplicates(["doc_id"]),
                           "distinct-signatures")
    found = scratch.store(_neighbours(_sorted_paths(single)), "signature-neighbours")
    pairs = (found.where("region IS NULL").groupBy(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
             .agg(F.max("likeness").alias("likeness")))
    pairs = scratch.store(pairs, "signature-candidates")
    crowded = found.where("region IS NOT NULL").select("region", F.col("u").alias("doc_id"))
    members = crowded.groupBy("region").agg(F.count(F.lit(1)).alias("members"))
    # the document that most others resemble has the most company over all orders
    company = crowded.join(members, "region").groupBy("doc_id").agg(F.sum("members").cast("double").alias("common"))
    listed = crowded.withColumnRenamed("region", "token").join(company, "doc_id").join(single.select("doc_id", "size"), "doc_id")
    ids = pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).union(crowded.select("doc_id")).distinct()
    sets = scratch.store(sets_of(source, single.select("doc_id", "same").join(ids, "doc_id", "left_semi"), words),
                         "shingle-sets")
    links = pivot_links(listed, sets, confirmed_links(pairs, sets, similarity, scratch), similarity, scratch)
    links = materialize(links, "near-copy-links")
    scratch.discard()
    return component_ids(rows, links).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
