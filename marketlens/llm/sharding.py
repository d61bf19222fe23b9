"""Shard placement by a weighted hash tree.

Shards hang in a tree of regions, racks and shards.  A row descends the tree;
on each level every child draws ``-ln(u) / weight`` from a hash ``u`` of the
row's key and the child's name, and the smallest draw wins, so a child receives
rows in proportion to its weight.  A draw depends on nothing but the key and
that child: changing the weight of a subtree moves rows only into or out of it.
A new shard is hung in a region of its own, hence it takes rows from the others
and no row moves between old shards.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.rows import pick

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 3
ROWS_PER_SLOT_GROUP = 50_000


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``weight`` is its share of the rows."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, grown_by: int = 0) -> list[Shard]:
    """``shards`` equal shards, four to a rack and three racks to a region,
    followed by ``grown_by`` later ones in regions of their own."""
    racks = [i // SHARDS_PER_RACK for i in range(shards)]
    tree = [Shard(rack // RACKS_PER_REGION, rack, i) for i, rack in enumerate(racks)]
    region, rack = tree[-1].region, tree[-1].rack
    return tree + [Shard(region + k, rack + k, shards + k - 1) for k in range(1, grown_by + 1)]


def _winner(key: Column, level: str, children: dict[int, float]) -> Column:
    """The child with the smallest weighted draw."""
    if len(children) == 1:
        return F.lit(next(iter(children)))
    draws = []
    for child, weight in sorted(children.items()):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{level}{child}"), key), 11)
        unit = (bits.cast("double") + 0.5) * F.lit(2.0 ** -53)
        draws.append(F.struct((-F.log(unit) / F.lit(weight)).alias("draw"), F.lit(child).alias("child")))
    return F.least(*draws)["child"]


def _descend(key: Column, level: str, parent: Column, shards: Sequence[Shard],
             of: str) -> Column:
    """Within the row's ``parent``, pick among its children of ``level``."""
    above: dict[int, dict[int, float]] = {}
    for s in shards:
        children = above.setdefault(getattr(s, of), {})
        name = getattr(s, level)
        children[name] = children.get(name, 0.0) + s.weight
    chosen = F.lit(None).cast("int")
    for node, children in sorted(above.items()):
        chosen = F.when(parent == node, _winner(key, level, children)).otherwise(chosen)
    return chosen


def place(df: DataFrame, key: str, tree: Sequence[Shard], prefix: str = "") -> DataFrame:
    """Add ``region, rack, shard`` (each after ``prefix``) to every row.

    Equal keys share a shard, and rows with a NULL key count as one key.
    Shards of weight 0 or less take no rows.
    """
    shards = [s for s in tree if s.weight > 0]
    if not shards:
        raise ValueError("the tree has no shard with a positive weight")
    regions: dict[int, float] = {}
    for s in shards:
        regions[s.region] = regions.get(s.region, 0.0) + s.weight
    k = F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))
    out = df.withColumn(f"{prefix}region", _winner(k, "region", regions))
    out = out.withColumn(f"{prefix}rack",
                         _descend(k, "rack", F.col(f"{prefix}region"), shards, "region"))
    return out.withColumn(f"{prefix}shard",
                          _descend(k, "shard", F.col(f"{prefix}rack"), shards, "rack"))


def number_slots(df: DataFrame, order: Sequence[str], rows: int) -> DataFrame:
    """Number the rows of every ``shard`` from 0 without a gap, as ``slot``.

    Each shard's rows are dealt into groups of about ``ROWS_PER_SLOT_GROUP`` by
    a hash of ``order``; a window numbers a group, and a table with one row per
    group adds what lies before it.  No task sorts a whole shard.
    """
    groups = max(16, math.ceil(rows / ROWS_PER_SLOT_GROUP / 24))
    dealt = df.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int"))
    sizes = dealt.groupBy("shard", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_group").orderBy(*order)
    return (dealt.withColumn("_row", F.row_number().over(within))
            .join(starts, ["shard", "_group"])
            .withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("bigint"))
            .drop("_group", "_row", "_start"))


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Place documents by their id into ``shards`` equal shards.

    Returns ``doc_id, size`` (UTF-8 bytes of the text plus 8), ``text_crc32,
    region, rack, shard, slot`` and ``grown_shard``, the row's place with one
    shard more.  A NULL text has no bytes; repeated rows take a slot each; an
    empty table gives an empty result.
    """
    body = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = pick(docs, doc_id=doc_id, text=text).select(
        "doc_id", (F.octet_length(body) + 8).cast("bigint").alias("size"),
        F.crc32(body).alias("text_crc32"))
    placed = place(rows, "doc_id", even_tree(shards))
    grown = place(placed, "doc_id", even_tree(shards, grown_by=1), prefix="grown_")
    return number_slots(grown.drop("grown_region", "grown_rack"),
                        ["doc_id", "text_crc32", "size"], docs.count())
