"""Removal of long byte strings that an earlier document already has.

Every byte that lies in a string of ``LENGTH`` bytes which also starts in a
document with a smaller id is removed.  Comparing all suffixes of a corpus with
one another would move every text many times, so equal strings are first brought
together:

1. Each string of ``LENGTH`` bytes is filed under the smallest hash among its inner
   substrings of ``GRAM`` bytes.  Equal strings have equal keys, and neighbours
   mostly share one, so a text falls into short *segments*, one per key.
2. The documents' keys are compared in short form, and a bit table marks those that occur
   twice.  Segments with other keys stay where they are.
3. Of the other segments, first only the hashes are compared.  Most keys have the same
   segment wherever they occur, which then belongs to the first document with it.
4. Where a key has different segments, each distinct one is sent once, by key.  A task
   cuts them into shards and sorts all suffixes of a shard by Larsson-Sadakane
   refinement.  Common prefixes in text order, as Kasai et al. found, then show which
   strings are equal.  A key that spreads over several shards is settled by binary
   search of one shard's strings in another's.
5. Every occurrence of a segment looks up the smallest document of its strings.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.hashing import TextBlock, mix, sliding_min
from marketlens.llm.rows import ARROW_TYPES, PackedPieces, id_type, map_columns, text_blocks, text_partitions
from marketlens.session import materialize

LENGTH, GRAM = 50, 20
BITS = 29  # log2 of the bit table's size
PIECES = 512
KEY_BITS = 41  # bits by which keys are compared to fill the table; 32 within a piece
KEYS_HELD = 2_000_000
NAMES_KEPT = 1 << 20
MIXED_BITS = 27  # the same for the table of keys with different segments
SHARD_BYTES = 4 << 20


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``data`` in order.

    Suffixes are sorted by their first 8 bytes; each round then sorts the groups
    that are still equal by the rank of what follows, doubling the depth.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    head = np.zeros(n, np.uint64)
    for k in range(8):
        head = (head << np.uint64(8)) | padded[k:n + k]
    order = np.argsort(head)
    new = np.concatenate([[True], np.diff(head[order]) != 0]) if n else np.zeros(0, bool)
    rank = np.zeros(n + 1, np.int64)
    open_ = np.arange(n)
    depth = 8
    members = order
    while True:
        first = np.flatnonzero(new)
        sizes = np.diff(first, append=len(open_))
        rank[members] = np.repeat(open_[first], sizes)
        tied = np.repeat(sizes > 1, sizes)
        open_, members = open_[tied], members[tied]
        if not len(open_):
            return order
        # of two suffixes that end within this depth, the shorter one comes first
        after = np.where(members + depth < n, rank[np.minimum(members + depth, n)] + depth, n - 1 - members)
        both = rank[members] * (n + depth) + after
        turn = np.argsort(both)
        members, both = members[turn], both[turn]
        order[open_] = members
        new = np.concatenate([[True], np.diff(both) != 0])
        depth *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix in ``order`` shares with the one before.

    In text order a value is at least the previous one less 1.  It is exactly that
    where both neighbours move on together, so only the other places are compared,
    8 bytes at a time and then byte by byte, and a running maximum fills in the rest.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1] + 1]) | (before <= 0)
                        | (data[np.maximum(np.arange(n) - 1, 0)] != data[np.maximum(before - 1, 0)]))
    at = at[before[at] >= 0]
    shared = np.zeros(n, np.int64)
    eights = np.ascontiguousarray(np.ndarray(max(0, n - 7), np.uint64, np.ascontiguousarray(data), strides=1))
    live, other = at, before[at]
    size = 0
    while len(live):
        same = np.flatnonzero(np.maximum(live, other) + size < len(eights))
        same = same[eights[live[same] + size] == eights[other[same] + size]]
        live, other = live[same], other[same]
        size += 8
        shared[live] = size
    live, other = at + shared[at], before[at] + shared[at]
    while len(at):
        same = np.flatnonzero(np.maximum(live, other) < n)
        same = same[data[live[same]] == data[other[same]]]
        at, live, other = at[same], live[same] + 1, other[same] + 1
        shared[at] += 1
    reach = np.maximum.accumulate(np.where(shared > 0, shared, 0) + np.arange(n)) - np.arange(n)
    reach[before < 0] = 0
    return reach[order]


def owners(segments: Sequence[bytes], first: np.ndarray) -> list[np.ndarray]:
    """For each string of ``LENGTH`` bytes in each segment, the smallest ``first`` of the segments that hold it."""
    data = np.frombuffer(b"\0".join([*segments, b""]), np.uint8)
    sizes = np.array([len(s) for s in segments])
    starts = np.cumsum(sizes + 1) - sizes - 1
    owner = np.full(len(data), np.iinfo(np.int64).max)
    strings = sizes - LENGTH + 1
    at = np.repeat(starts - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
    owner[at] = np.repeat(first, strings)
    order = suffix_array(data)
    groups = np.flatnonzero(common_prefixes(data, order) < LENGTH)
    owner[order] = np.repeat(np.minimum.reduceat(owner[order], groups), np.diff(groups, append=len(data)))
    return [owner[s:s + k] for s, k in zip(starts, strings)]


def _strings(segments: Sequence[bytes]) -> np.ndarray:
    return np.array([s[i:i + LENGTH] for s in segments for i in range(len(s) - LENGTH + 1)], f"S{LENGTH}")


def settle(keys: np.ndarray, segments: Sequence[bytes], first: np.ndarray,
           shard_bytes: int = SHARD_BYTES) -> list[np.ndarray]:
    """``owners`` for any number of segments sorted by key, shard by shard."""
    ends = np.cumsum([len(s) for s in segments]) // shard_bytes
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(segments)]
    found = [o for a, b in zip(cuts, cuts[1:]) for o in owners(segments[a:b], first[a:b])]
    for k, begin in enumerate(cuts[1:-1], 1):
        key = keys[begin]
        if keys[begin - 1] != key:
            continue
        # the key began in an earlier shard: bring its strings here and there to the same owner
        end = min(int(np.searchsorted(keys, key, "right")), cuts[k + 1])
        here = range(begin, end)
        mine = _strings([segments[i] for i in here])
        turn = np.argsort(mine, kind="stable")
        mine, best = mine[turn], np.concatenate([found[i] for i in here])[turn]
        for j in range(k):
            there = range(max(cuts[j], int(np.searchsorted(keys, key))), cuts[j + 1])
            if not len(there):
                continue
            other = _strings([segments[i] for i in there])
            theirs = np.concatenate([found[i] for i in there])
            low, high = np.searchsorted(mine, other, "left"), np.searchsorted(mine, other, "right")
            for i in np.flatnonzero(high > low):
                theirs[i] = best[low[i]:high[i]] = min(theirs[i], best[low[i]])
            parts = np.cumsum([len(found[i]) for i in there])[:-1]
            for i, part in zip(there, np.split(theirs, parts)):
                found[i] = part
        back = np.empty_like(best)
        back[turn] = best
        for i, part in zip(here, np.split(back, np.cumsum([len(found[i]) for i in here])[:-1])):
            found[i] = part
    return found


class Segments:
    """The segments of several texts: key, text number, first byte and number of strings."""

    def __init__(self, texts: Sequence[str | None]):
        self.block = block = TextBlock(texts)
        least = sliding_min(block.grams(GRAM), LENGTH - GRAM + 1)
        text = np.repeat(np.arange(len(texts)), np.maximum(block.sizes - LENGTH + 1, 0))
        shift = np.maximum(block.sizes - LENGTH + 1, 0)
        at = np.arange(len(text)) + np.repeat(block.starts - np.cumsum(shift) + shift, shift)
        key = least[at]
        begin = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (key[1:] != key[:-1])])) if len(at) else at
        self.strings = np.diff(begin, append=len(at))
        # the smallest hashes are all small numbers; mixed, they fill the bit tables evenly
        self.key, self.text, self.start = mix(key[begin]), text[begin], at[begin]

    def slots(self) -> np.ndarray:
        """Each key's place in the bit table."""
        return (self.key >> np.uint64(64 - BITS)).astype(np.int64)

    def keep(self, bits: np.ndarray) -> None:
        """Drop the segments whose keys ``bits`` rules out."""
        slot = self.slots()
        self.take(np.flatnonzero((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1))

    def take(self, chosen: np.ndarray) -> None:
        self.strings, self.key, self.text, self.start = (
            a[chosen] for a in (self.strings, self.key, self.text, self.start))

    def names(self) -> np.ndarray:
        return self.block.hashes(self.start, self.start + self.strings + LENGTH - 1).view(np.int64)

    def bodies(self, left_out: np.ndarray) -> pa.Array:
        """Bytes of the segments; those ``left_out`` are empty."""
        sizes = np.where(left_out, 0, self.strings + LENGTH - 1)
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.start - ends + sizes, sizes)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(self.block.bytes[at])])


def repeated_keys(docs: DataFrame) -> PackedPieces:
    """A bit for every slot of keys that two documents of ``docs`` share.

    Keys are compared by ``KEY_BITS`` bits before they are marked, so the marks grow
    with what is repeated and a large corpus doesn't fill the table.
    """
    low, rest = BITS - PIECES.bit_length() + 1, KEY_BITS - PIECES.bit_length() + 1

    def packed(found: list[np.ndarray]) -> Sequence:
        keys = np.sort(np.concatenate(found))
        keys = keys[np.concatenate([[True, True], keys[2:] != keys[:-2]])[:len(keys)]]  # twice says enough
        parts = np.split((keys & ((1 << rest) - 1)).astype(np.uint32), np.searchsorted(keys, np.arange(1, PIECES) << rest))
        filled = [k for k, p in enumerate(parts) if len(p)]
        # bytes of the same weight are alike, so they are stored together
        return [filled, [zlib.compress(np.diff(parts[k], prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
                         for k in filled]]

    def send(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        held, size = [], 0
        for batch in batches:
            for _, _, texts in text_blocks(batch, text=2):
                s = Segments(texts)
                key = (s.key >> np.uint64(64 - KEY_BITS)).astype(np.int64)
                turn = np.lexsort((s.text, key))
                key, text = key[turn], s.text[turn]
                held.append(key[(np.diff(key, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)])
                size += len(held[-1])
                if size >= KEYS_HELD:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    def mark(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        rows = (row for batch in batches for row in zip(*batch))
        for piece, lists in itertools.groupby(rows, lambda row: row[0]):
            keys = np.sort(np.concatenate([
                np.cumsum(np.frombuffer(zlib.decompress(body), np.uint8).reshape(4, -1).T.copy().view(np.uint32), dtype=np.uint32)
                for _, body in lists]))
            seen = np.zeros(1 << low, bool)
            seen[keys[1:][keys[1:] == keys[:-1]] >> np.uint32(rest - low)] = True
            yield [[piece], [zlib.compress(np.packbits(seen, bitorder="little").tobytes(), 1)]]

    schema = "piece int, body binary"
    sent = map_columns(docs, schema, send).repartition(min(PIECES, text_partitions(docs)), "piece")
    parts = map_columns(sent.sortWithinPartitions("piece"), schema, mark).collect()
    return PackedPieces({r["piece"]: bytes(r["body"]) for r in parts}, PIECES, 1 << (low - 3))


def marked_keys(keys: DataFrame) -> PackedPieces:
    """A bit for the leading ``MIXED_BITS`` bits of every key in ``keys``."""
    low = MIXED_BITS - PIECES.bit_length() + 1

    def slots(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for (column,) in batches:
            at = np.unique(np.array(column, np.int64).view(np.uint64) >> np.uint64(64 - MIXED_BITS)).astype(np.int64)
            parts = np.split((at & ((1 << low) - 1)).astype(np.uint32), np.searchsorted(at, np.arange(1, PIECES) << low))
            filled = [k for k, p in enumerate(parts) if len(p)]
            yield [filled, [parts[k].tobytes() for k in filled]]

    def add(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        found: dict[int, np.ndarray] = {}
        for pieces, packed in batches:
            for piece, body in zip(pieces, packed):
                found.setdefault(piece, np.zeros(1 << low, bool))[np.frombuffer(body, np.uint32)] = True
        yield [list(found), [zlib.compress(np.packbits(s, bitorder="little").tobytes(), 1) for s in found.values()]]

    schema = "piece int, body binary"
    sent = map_columns(keys, schema, slots).repartition(min(PIECES, text_partitions(keys)), "piece")
    parts = map_columns(sent, schema, add).collect()
    return PackedPieces({r["piece"]: bytes(r["body"]) for r in parts}, PIECES, 1 << (low - 3))


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep_text: bool = True,
                   others: Sequence[str] = ()) -> DataFrame:
    """Remove repeated strings from every whole text.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, with
    ``keep_text``, ``kept`` (characters cut in half are dropped from it).  The
    columns named in ``others`` stay with their row, in a struct ``others``.  Strings
    are judged on the input.  A NULL text is empty.  Rows with the same id don't
    claim strings from each other; a row with a NULL id claims and loses nothing.
    """
    carried = [F.struct(*[F.col(f"`{c}`") for c in others]).alias("others")] if others else []
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.hash(f"`{text}`").alias("mark"),
                         F.col(f"`{text}`").alias("text"), *carried)
    known = source.select("doc_id", "mark", "text").where("doc_id IS NOT NULL AND octet_length(text) >= " + str(LENGTH))
    bits = docs.sparkSession.sparkContext.broadcast(repeated_keys(known))

    def segments(batches: Iterator[list[list]]) -> Iterator[tuple[Segments, np.ndarray, np.ndarray]]:
        for batch in batches:
            for keys, marks, texts in text_blocks(batch, text=2):
                s = Segments(texts)
                s.keep(bits.value.values)
                yield s, np.array(keys, np.int64)[s.text], np.array(marks, np.int64)[s.text]

    def distinct(s: Segments, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Reduces ``s`` to its distinct segments; their names, first and last documents."""
        names = s.names()
        turn = np.lexsort((ids, names, s.key))
        if not len(turn):
            return names, ids, ids
        begin = np.flatnonzero(np.concatenate([[True], np.diff(s.key[turn]).astype(bool) | np.diff(names[turn]).astype(bool)]))
        s.take(turn[begin])
        return names[turn[begin]], ids[turn[begin]], ids[turn[np.append(begin[1:], len(turn)) - 1]]

    def name(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for s, ids, _ in segments(batches):
            names, first, last = distinct(s, ids)
            yield [s.key.view(np.int64), names, first, last - first]

    def place(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for s, ids, marks in segments(batches):
            yield [s.names(), ids, marks, s.start - s.block.starts[s.text], s.strings + LENGTH - 1]

    def send(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        # the last name sent for each value of its low bits; at first none that belongs there
        sent = np.arange(NAMES_KEPT) ^ 1
        for s, ids, _ in segments(batches):
            slot = (s.key >> np.uint64(64 - MIXED_BITS)).astype(np.int64)
            kept = np.flatnonzero((mixed.value.values[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
            s.take(kept)
            names, first, last = distinct(s, ids[kept])
            place = names & (NAMES_KEPT - 1)
            again = sent[place] == names  # a task sends the bytes again only for names it forgot
            sent[place] = names
            yield [s.key.view(np.int64), names, first, last, s.bodies(again)]

    def claim(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        columns = [[], [], [], [], []]
        for batch in batches:
            for whole, part in zip(columns, batch):
                whole += part
        keys, names, first, last = (np.array(c, np.int64) for c in columns[:4])
        if not len(keys):
            return
        # the same segment may come from several blocks of texts; rows with its bytes sort first
        turn = np.lexsort(([not body for body in columns[4]], names, keys))
        same = np.flatnonzero(np.concatenate([[True], (np.diff(keys[turn]) != 0) | (np.diff(names[turn]) != 0)]))
        first, last = np.minimum.reduceat(first[turn], same), np.maximum.reduceat(last[turn], same)
        turn = turn[same]
        keys, names = keys[turn], names[turn]
        begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(begin, append=len(keys))
        kept = np.repeat(np.minimum.reduceat(first, begin) < np.maximum.reduceat(last, begin), sizes)
        keys, names, first, last, turn = (a[kept] for a in (keys, names, first, last, turn))
        if not len(keys):
            return
        found = settle(keys, [columns[4][i] for i in turn], first)
        strings = np.array([len(f) for f in found])
        starts, segment, owner = np.cumsum(strings) - strings, np.repeat(np.arange(len(found)), strings), np.concatenate(found)
        begin = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(segment) != 0)]))
        end, segment, owner = np.append(begin[1:], len(owner)), segment[begin], owner[begin]
        late = owner < last[segment]
        begin, end, segment, owner = (a[late] for a in (begin, end, segment, owner))
        yield [names[segment], begin - starts[segment], end - starts[segment] + LENGTH - 1, owner]

    keys = materialize(
        map_columns(known, "key bigint, name bigint, first bigint, further bigint", name).groupBy("key")
        .agg(F.min("name").alias("name"), F.max("name").alias("other"), F.min("first").alias("owner"), F.max(F.col("first") + F.col("further")).alias("last"))
        .where("owner < last"), "segment-keys")
    mixed = docs.sparkSession.sparkContext.broadcast(marked_keys(keys.where("name <> other").select("key")))
    bodies = map_columns(known, "key bigint, name bigint, first bigint, last bigint, body binary", send)
    claims = (map_columns(bodies.repartition(2 * text_partitions(docs), "key"),
                          "name bigint, begin bigint, end bigint, owner bigint", claim)
              .unionByName(keys.where("name = other").select("name", F.lit(0).alias("begin"), F.lit(None).alias("end"), "owner")))
    places = map_columns(known, "name bigint, doc_id bigint, mark int, start int, size int", place)
    spans = (places.join(claims, "name").where("doc_id > owner")
             .groupBy("doc_id", "mark").agg(F.collect_list(F.struct(
                 (F.col("start") + F.col("begin")).alias("a"), (F.col("start") + F.coalesce("end", "size")).alias("b"))).alias("s"))
             .select("doc_id", "mark", F.col("s.a").alias("begins"), F.col("s.b").alias("ends")))

    schema = StructType.fromDDL("doc_id " + id_type(source) + ", n_bytes bigint, n_removed bigint, n_spans bigint, "
                                "kept_sha256 string" + ", kept string" * keep_text)
    types = [ARROW_TYPES[f.dataType.simpleString()] for f in schema]
    if others:
        schema.add(source.schema["others"])
    names = schema.names

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, body, a, b in zip(*(batch.column(k).to_pylist() for k in range(4))):
                raw = np.frombuffer((body or "").encode(), np.uint8)
                edge = np.zeros(len(raw) + 1, np.int64)
                np.add.at(edge, a or [], 1)
                np.add.at(edge, b or [], -1)
                gone = np.cumsum(edge[:-1]) > 0
                left = raw[~gone].tobytes()
                row = (key, len(raw), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()),
                       hashlib.sha256(left).hexdigest())
                rows.append((*row, left.decode("utf-8", "ignore")) if keep_text else row)
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*columns, *batch.columns[4:]], names)

    return (source.join(spans, ["doc_id", "mark"], "left")
            .select("doc_id", "text", "begins", "ends", *["others"] * bool(others)).mapInArrow(strip, schema))
