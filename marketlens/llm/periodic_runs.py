"""Stretches of a text that repeat the same words over and over.

A *run* is a stretch of words with a smallest period ``q`` (words ``q`` apart are
the same) that holds the period at least twice and can't be made longer.  Menus,
loops of a language model and pasted lines show up as runs of any period, from one
word to half of the document.

Trying every period would cost quadratic time, so candidates come from *internal
pattern matching*.  The first part of a run holds a block of 2**k words that begins
at a multiple of its length, and the same block comes again one period later.

1. Refining groups of equal blocks from one length to the next gives the suffix array,
   in which the occurrences of a block are neighbours.
2. A wavelet tree over that array answers where a block occurs next after a given
   word.  Only the window is searched in which a period of the block's size can end.
3. Occurrences that follow each other closely form a progression: both stretches
   repeat with its step.  How far the two reach gives the few periods that can hold
   over both, so a progression is never walked through.
4. Each candidate is extended as far as it holds, by hashes of word sequences.

The work grows with the number of words times its logarithm, whatever they say.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from marketlens.llm.hashing import BASE, SPACE, TextBlock, mix
from marketlens.llm.rows import id_type, map_columns, pick, text_blocks

LEAST_WORDS = 12
SHORTEST = 5  # words in the shortest blocks, which find all periods below 19
SPACING = 2  # the shortest blocks begin at every second word


class WordSequence:
    """Words of several texts in one row, each text closed by a mark of its own.

    Words of different texts never count as equal.
    """

    def __init__(self, texts: Sequence[str | None]):
        block = TextBlock(texts)
        starts, ends, self.counts = block.words(SPACE)
        text = np.repeat(np.arange(len(texts)), self.counts)
        self.first = np.cumsum(self.counts + 1) - self.counts - 1
        self.size = len(starts) + len(texts)
        words = mix(np.arange(self.size, dtype=np.uint64) + np.uint64(BASE))
        words[np.arange(len(starts)) + text] = mix(block.hashes(starts, ends) + np.uint64(BASE) * text.astype(np.uint64))
        up, self._down = (np.full(self.size + 1, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
        up[0] = self._down[0] = 1
        np.multiply.accumulate(up, out=up)
        np.multiply.accumulate(self._down, out=self._down)
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(words * up[:-1])])
        self._most = 1 << int(max(self.counts, default=0)).bit_length()

    def hashes(self, at: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each place on."""
        return (self._sums[at + length] - self._sums[at]) * self._down[at]

    def shared(self, a: np.ndarray, b: np.ndarray, way: int = 1) -> np.ndarray:
        """For how many words the places ``a`` and ``b`` go on alike; with ``way`` -1, the words before them."""
        found = np.zeros(len(a), np.int64)
        step = self._most
        while step:
            x, y = (p + way * found - (step if way < 0 else 0) for p in (a, b))
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) + step <= self.size)
            same = np.zeros(len(a), bool)
            same[inside] = self.hashes(x[inside], step) == self.hashes(y[inside], step)
            found[same] += step
            step //= 2
        return found


class WaveletTree:
    """Finds the next larger value within any slice of an array, for many slices at once."""

    def __init__(self, values: np.ndarray):
        self.bits = range(int(values.max(initial=1)).bit_length() - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            one = (values >> bit) & 1 > 0
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])

    def _down(self, level: int, one: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        zeros = self.zeros[level]
        return tuple(np.where(one, zeros[-1] + p - zeros[p], zeros[p]) for p in (low, high))

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray, none: int) -> np.ndarray:
        """The smallest value of at least ``least`` in ``values[low:high]``, or ``none``."""
        a, b, smaller = low, high, np.zeros(len(low), np.int64)
        for level, bit in enumerate(self.bits):
            one = (least >> bit) & 1 > 0
            smaller += np.where(one, self.zeros[level][b] - self.zeros[level][a], 0)
            a, b = self._down(level, one, a, b)
        missing = (smaller >= high - low) | (least >> len(self.bits) > 0)
        a, b, left, value = low, high, np.where(missing, 0, smaller), np.zeros(len(low), np.int64)
        for level, bit in enumerate(self.bits):
            count = self.zeros[level][b] - self.zeros[level][a]
            one = left >= count
            left = np.where(one, left - count, left)
            value |= one.astype(np.int64) << bit
            a, b = self._down(level, one, a, b)
        return np.where(missing, none, value)


def _blocks(words: WordSequence) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of all places whose first words come again in their text, and the blocks to look up.

    A block is a row ``place, length, begin, end``: its occurrences are ``array[begin:end]``.
    """
    grams = words.hashes(np.arange(max(0, words.size - SHORTEST + 1)), SHORTEST)
    order = np.argsort(grams)
    new = np.diff(grams[order], prepend=~grams[order[:1]]) != 0
    begin = np.flatnonzero(new)
    again = np.repeat(np.diff(begin, append=len(order)) > 1, np.diff(begin, append=len(order)))
    order, new = order[again], new[again]
    order = np.sort(np.cumsum(new) * words.size + order) % words.size  # by place within each group
    # places that are left out differ from all others within their first words
    rank = np.arange(words.size + 1) + words.size
    members, slots, length, found = order.copy(), np.arange(len(order)), SHORTEST, []
    while len(members):
        first = np.flatnonzero(new)
        sizes = np.diff(first, append=len(members))
        begin = np.repeat(slots[first], sizes)
        rank[members] = begin
        tied = np.repeat(sizes > 1, sizes)
        members, slots, begin, end = members[tied], slots[tied], begin[tied], (begin + np.repeat(sizes, sizes))[tied]
        if length == SHORTEST:  # the next occurrence is the neighbour; most are too far away for a short period
            close = np.diff(members, append=0)
            chosen = (members % SPACING == 0) & (close > 0) & (close <= 4 * SHORTEST - 2) & (np.diff(begin, append=-1) == 0)
        else:
            chosen = members % length == 0
        found.append(np.stack([members, np.full(len(members), length), begin, end])[:, chosen])
        after = rank[np.minimum(members + length, words.size)]
        both = begin * (2 * words.size + 1) + after
        turn = np.argsort(both)
        members, both = members[turn], both[turn]
        order[slots] = members
        new = np.diff(both, prepend=-1) != 0
        length *= 2
    return order, np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)


def _candidates(words: WordSequence) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that may belong to a run; every run has one of its places here."""
    array, (at, length, begin, end) = _blocks(words)
    tree, none = WaveletTree(array), 4 * words.size
    short = length == SHORTEST
    least, last = at + np.where(short, 1, 2 * length - 1), at + 4 * length - 2
    places, periods = [], []

    def add(place: np.ndarray, period: np.ndarray) -> None:
        places.append(place[period > 0])
        periods.append(period[period > 0])

    following = tree.successor(begin, end, least, none)
    while True:
        live = following <= last
        at, length, begin, end, last, here = (x[live] for x in (at, length, begin, end, last, following))
        if not len(at):
            return np.concatenate(places or [at]), np.concatenate(periods or [at])
        add(at, here - at)
        following = tree.successor(begin, end, here + 1, none)
        row = np.flatnonzero(following - here <= length // 2)
        if not len(row):
            continue
        # the block repeats with a step of its own; see how far that holds around both occurrences
        a, b, step = at[row], here[row], (following - here)[row]
        a_from, a_to, b_from, b_to = (edge for p in (a, b) for edge in (
            p - words.shared(p, p + step, -1), p + step + words.shared(p, p + step)))
        apart = a_from != b_from
        add(a[apart], (b_from - a_from)[apart])
        add(a[apart], (b_to - a_to)[apart])
        most = np.minimum.reduce([a_to - a_from, b_to - b_from, (b_to - a_from) // 2, last[row] - a])
        more = np.where(apart & (a_to >= b_from), np.maximum((most - (b - a)) // step, 0), 0)
        times = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
        add(np.repeat(a, more), np.repeat(b - a, more) + times * np.repeat(step, more))
        following[row] = tree.successor(begin[row], end[row], b_to - length[row] + 1, none)


def find_runs(texts: Sequence[str | None], least_words: int = LEAST_WORDS) -> list[np.ndarray]:
    """Start, length and period of every run of each text, by start and then period."""
    words = WordSequence(texts)
    place, period = _candidates(words)
    place, period = np.unique(np.stack([place, period]), axis=1)
    start = place - words.shared(place, place + period, -1)
    end = place + period + words.shared(place, place + period)
    long = end - start >= np.maximum(least_words, 2 * period)
    start, end, period = start[long], end[long], period[long]
    turn = np.lexsort((period, end, start))  # a stretch has one smallest period
    start, end, period = start[turn], end[turn], period[turn]
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[new], end[new], period[new]
    turn = np.lexsort((period, start))
    runs = np.stack([start, end - start, period], axis=1)[turn]
    text = np.searchsorted(words.first, runs[:, 0], "right") - 1
    runs[:, 0] -= words.first[text]
    return np.split(runs, np.searchsorted(text, np.arange(1, len(texts))))


def _collapsed(text: str | None, runs: np.ndarray) -> str:
    """The words of a text without those that a run repeats, joined by single spaces."""
    words = (text or "").encode().split()
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id, starts, lengths, periods, collapsed`` of every document.

    The three arrays describe the runs of at least ``least_words`` words (12 or more), by
    start and then period, with words counted from 0.  ``collapsed`` is the text with
    each run cut down to its first period.  Words end at ASCII white space and are
    compared as written.  A NULL text is empty and has no runs; rows that repeat an
    id are treated on their own.
    """
    if least_words < LEAST_WORDS:
        raise ValueError(f"runs of fewer than {LEAST_WORDS} words are not searched for")

    def run(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for batch in batches:
            for keys, texts in text_blocks(batch, text=1):
                found = find_runs(texts, least_words)
                yield [keys, *([r[:, k] for r in found] for k in range(3)),
                       [_collapsed(t, r) for t, r in zip(texts, found)]]

    source = pick(docs, doc_id=doc_id, text=text)
    return map_columns(source, f"doc_id {id_type(source)}, starts array<bigint>, lengths array<bigint>, "
                               "periods array<bigint>, collapsed string", run)
