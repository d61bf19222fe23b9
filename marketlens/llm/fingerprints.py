"""Document fingerprints from closed syncmers.

A substring of ``K`` bytes is a closed syncmer when the smallest hash among its
inner substrings of ``S`` bytes belongs to the first or the last of them.  That
depends on the substring alone and not on its surroundings, so an edit changes
only the anchors that it touches.  An anchor that occurs again in a text counts
again: its hash also takes in how often it occurred before.  A fingerprint keeps
the ``ANCHORS`` anchors with the smallest hashes, each with its position, as
fixed-width hexadecimal.

Two fingerprints are compared by the anchors that both should hold: those up to
the smaller of their largest hashes.  Anchors match when the hashes are equal
and follow one another in the same order in both texts, however far words put in
or left out have moved them; the likeness is twice the matches over the anchors
of both, 0 to 1.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import TextBlock, mix, sliding_min
from marketlens.llm.rows import id_type, map_columns, pick, text_blocks, text_partitions

K, S = 10, 5
ANCHORS = 64
HASH_DIGITS, PLACE_DIGITS = 8, 8


def _occurrences(names: np.ndarray, document: np.ndarray) -> np.ndarray:
    """How often each name occurred before in its document."""
    order = np.lexsort((names, document))
    same = (np.diff(names[order], prepend=0) == 0) & (np.diff(document[order], prepend=-1) == 0)
    at = np.arange(len(names))
    out = np.empty(len(names), np.int64)
    out[order] = at - np.maximum.accumulate(np.where(same, 0, at))
    return out


def fingerprints(texts: Sequence[str | None]) -> list[str]:
    """The fingerprint of each text.  A text shorter than ``K`` bytes has itself as
    its only anchor; an empty or NULL text has none."""
    block = TextBlock(texts)
    inner = block.grams(S)
    least = sliding_min(inner, K - S + 1)
    places = np.flatnonzero((inner[:len(least)] == least) | (inner[K - S:][:len(least)] == least))
    document = np.searchsorted(block.ends, places)
    whole = places + K <= block.ends[document]
    short = np.flatnonzero((block.sizes > 0) & (block.sizes < K))
    document = np.concatenate([document[whole], short])
    places = np.concatenate([places[whole], block.starts[short]])
    order = np.argsort(document, kind="stable")
    document, places = document[order], places[order]
    names = block.hashes(places, np.minimum(places + K, block.ends[document]))
    names = mix(names + _occurrences(names, document).astype(np.uint64)) >> np.uint64(32)
    cuts = np.searchsorted(document, np.arange(len(texts) + 1))
    out = []
    for start, a, b in zip(block.starts, cuts, cuts[1:]):
        at, name = places[a:b] - start, names[a:b]
        if len(name) > 4 * ANCHORS:
            few = np.sort(np.argpartition(name, 2 * ANCHORS)[:2 * ANCHORS])
            at, name = at[few], name[few]
        name, first = np.unique(name, return_index=True)
        out.append("".join(f"{h:0{HASH_DIGITS}x}{p:0{PLACE_DIGITS}x}"
                           for h, p in zip(name[:ANCHORS].tolist(), at[first[:ANCHORS]].tolist())))
    return out


def _anchors(fingerprint: str) -> dict[int, int]:
    step = HASH_DIGITS + PLACE_DIGITS
    return {int(fingerprint[i:i + HASH_DIGITS], 16): int(fingerprint[i + HASH_DIGITS:i + step], 16)
            for i in range(0, len(fingerprint), step)}


def _longest_rise(places: Iterable[int]) -> int:
    """Length of the longest increasing subsequence."""
    ends: list[int] = []  # the smallest end of a subsequence of each length
    for place in places:
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


def likeness(a: str, b: str) -> float:
    """How much of two texts is alike, from their fingerprints; 1 for two empty texts."""
    if a == b:
        return 1.0
    left, right = _anchors(a), _anchors(b)
    if not left or not right:
        return 0.0
    reach = min(max(f) if len(f) == ANCHORS else 1 << 32 for f in (left, right))
    left, right = ({h: p for h, p in f.items() if h <= reach} for f in (left, right))
    alike = _longest_rise(right[h] for h in sorted(left.keys() & right.keys(), key=left.get))
    return 2 * alike / (len(left) + len(right))


def with_next(docs: DataFrame) -> DataFrame:
    """Range-partition ``doc_id, text`` by falling id, with the row that follows each range.

    Returns ``part, follows, doc_id, text`` sorted within partitions.  The first
    row of each range is copied to the range before it with ``follows`` set (the
    very first row to the last range), so a task finds every row's successor
    among its own rows.  Rows without an id come last.
    """
    parts = text_partitions(docs)
    cuts = docs.select(F.col("doc_id").cast("double").alias("doc_id")).approxQuantile(
        "doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)
    splits = [-float("inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    keyed = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)))
    keyed = (Bucketizer(splits=splits, inputCol="_id", outputCol="_bucket").transform(keyed)
             .select((-F.col("_bucket")).cast("int").alias("part"), F.lit(False).alias("follows"),
                     "doc_id", "text"))
    heads = [(r["part"], r["head"]) for r in
             keyed.groupBy("part").agg(F.max("doc_id").alias("head")).orderBy("part").collect()]
    if heads:
        moves = docs.sparkSession.createDataFrame(
            [(head, heads[k - 1][0]) for k, (_, head) in enumerate(heads)], f"head {id_type(docs)}, part int")
        copies = (docs.join(F.broadcast(moves), F.col("doc_id").eqNullSafe(F.col("head"))).groupBy("part", "head")
                  .agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))
                  .select("part", F.lit(True).alias("follows"), F.col("head").alias("doc_id"), "text"))
        keyed = keyed.unionByName(copies)
    return keyed.repartition(parts, "part").sortWithinPartitions(
        "part", "follows", F.desc_nulls_last("doc_id"), "text")


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and an edited copy of it.

    The copy's last third of characters (rounded down) is replaced by as many
    from the start of the next document, by falling id; after the last document
    comes the first.  Ids are whole numbers.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.  A NULL text is empty; rows
    that share an id follow one another by text, rows without an id come after
    all others; a single document is followed
    by itself.
    """
    def run(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        before = None
        for batch in batches:
            for part, follows, keys, texts in text_blocks(batch, text=3):
                prints = fingerprints(texts)
                rows = [before] if before else []
                rows += zip(part, follows, keys, [t or "" for t in texts], prints)
                before = rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
                edited = [a[3][:len(a[3]) - len(a[3]) // 3] + b[3][:len(a[3]) // 3] for a, b in pairs]
                changed = fingerprints(edited) if edited else []
                yield [[a[2] for a, _ in pairs], [len(a[3]) for a, _ in pairs],
                       [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                       [a[4] for a, _ in pairs], changed,
                       [likeness(a[4], c) for (a, _), c in zip(pairs, changed)],
                       [likeness(a[4], b[4]) for a, b in pairs]]

    source = pick(docs, doc_id=doc_id, text=text)
    schema = (f"doc_id {id_type(source)}, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    return map_columns(with_next(source), schema, run)
