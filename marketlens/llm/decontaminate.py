"""Search of a corpus for passages of benchmark items, paraphrases included.

Documents are read as overlapping passages of ``PASSAGE`` words.  A randomised
singular value decomposition of the passages' TF-IDF matrix, restricted to the
words of the items, gives every word a short vector: Spark multiplies the matrix
with a random one and back, partition by partition, and only the small product
reaches the driver program.  A passage is the sum of its words' vectors; those
with a high cosine to an item are candidates.  An item longer than a passage is
also searched by its overlapping parts, since a passage has only a small share of
its words.  A candidate counts when the longest common subsequence of the words
around it and the whole item's is long enough and, if items have answers, the
answer is there too.

Terms are scaled to equal length before the decomposition.  Without that the few
words common to all texts fill it, and every passage of a language looks alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import NOT_LETTER, TextBlock
from marketlens.llm.rows import id_type, map_columns, pick, text_blocks

PASSAGE, STRIDE = 48, 16
RANK = 64
COSINE = 0.65
COMMON = 0.6  # share of an item's words that a passage must repeat in order
ITEMS_AT_ONCE = 5_000
SLOTS = 1 << 20


def _words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, A-Z lower-cased, and the number of words of each."""
    block = TextBlock(texts, lower=True)
    starts, ends, counts = block.words(NOT_LETTER)
    return block.hashes(starts, ends), counts


class Vocabulary:
    """The words of a set of items, numbered."""

    def __init__(self, words: np.ndarray):
        self.words = np.unique(words)
        self._slot = np.full(SLOTS, -1, np.int32)
        self._slot[(self.words % np.uint64(SLOTS)).astype(np.int64)] = np.arange(len(self.words))
        # a word whose slot another one took has no number; both spellings stay in the final comparison
        self.size = len(self.words)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, or -1."""
        found = self._slot[(hashes % np.uint64(SLOTS)).astype(np.int64)]
        return np.where((found >= 0) & (self.words[found] == hashes), found, -1)


@dataclass
class Passages:
    """Passages of several texts: ``word`` holds the known words, and passage ``i`` the
    entries ``low[i]`` to ``high[i]`` of it.  A word repeated within a passage's length counts once."""

    hashes: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    word: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str | None], vocabulary: Vocabulary) -> Passages:
        hashes, counts = _words(texts)
        ends = np.cumsum(counts)
        passages = np.maximum(-(-(counts - PASSAGE) // STRIDE) + 1, 1) * (counts > 0)
        text = np.repeat(np.arange(len(texts)), passages)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
        begin = (ends - counts)[text] + nth * STRIDE
        number = vocabulary.numbers(hashes)
        place = np.flatnonzero(number >= 0)
        word = number[place]
        turn = np.argsort(word, kind="stable")
        near = (np.diff(word[turn]) == 0) & (np.diff(place[turn]) < PASSAGE)
        fresh = np.ones(len(place), bool)
        fresh[turn[1:][near]] = False
        return cls(hashes, text, begin, np.minimum(begin + PASSAGE, ends[text]), word[fresh], place[fresh])

    def vectors(self, of_word: np.ndarray) -> np.ndarray:
        """Sum of its words' vectors for every passage."""
        total = np.concatenate([np.zeros((1, of_word.shape[1])), np.cumsum(of_word[self.word], 0, dtype=np.float64)])
        return total[np.searchsorted(self.place, self.end)] - total[np.searchsorted(self.place, self.begin)]

    def back(self, vectors: np.ndarray, size: int) -> np.ndarray:
        """For every word, the sum of the vectors of the passages that hold it."""
        total = np.concatenate([np.zeros((1, vectors.shape[1])), np.cumsum(vectors, 0)])
        each = total[np.searchsorted(self.begin, self.place, "right")] - total[np.searchsorted(self.end, self.place, "right")]
        return np.stack([np.bincount(self.word, column, size) for column in each.T], 1)


def _total(docs: DataFrame, columns: int, size: int, part) -> np.ndarray:
    """Sum over all documents of the ``(size, columns)`` arrays that ``part`` makes of blocks of texts."""
    def run(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        total = np.zeros((size, columns))
        for batch in batches:
            for (texts,) in text_blocks(batch, text=0):
                total += part(texts)
        yield [range(len(cuts)), [total[a:a + 1024].tobytes() for a in cuts]]

    def add(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        total: dict[int, np.ndarray] = {}
        for pieces, bodies in batches:
            for piece, body in zip(pieces, bodies):
                total[piece] = total.get(piece, 0) + np.frombuffer(body)
        yield [list(total), [t.tobytes() for t in total.values()]]

    cuts = range(0, size, 1024)
    schema = "piece int, body binary"
    sums = map_columns(map_columns(docs, schema, run).repartition(len(cuts), "piece"), schema, add).collect()
    found = [np.frombuffer(r["body"]).reshape(-1, columns) for r in sorted(sums, key=lambda r: r["piece"])]
    return np.concatenate(found) if found else np.zeros((size, columns))


def word_vectors(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """A vector of ``RANK`` numbers for every word, its length the word's weight."""
    size = vocabulary.size

    def count(block: Sequence[str | None]) -> np.ndarray:
        hashes, counts = _words(block)
        number = vocabulary.numbers(hashes)
        text = np.repeat(np.arange(len(block)), counts)
        held = np.unique(text[number >= 0] * size + number[number >= 0]) % size
        return np.stack([np.bincount(held, minlength=size), np.full(size, len(block))], 1)

    often, total = _total(texts, 2, size, count).T
    weight = np.log((total + 1) / (often + 1) + 1e-3).clip(0.01) ** 1.5
    even = 1 / np.sqrt(np.maximum(often, 1))
    start = np.random.default_rng(0).standard_normal((size, RANK)) * even[:, None]

    def multiply(block: Sequence[str | None]) -> np.ndarray:
        passages = Passages.of(block, vocabulary)
        return passages.back(passages.vectors(start), size)

    product = _total(texts, RANK, size, multiply) * even[:, None]
    # words that no document has keep their random direction
    product += 1e-9 * start
    base, _ = np.linalg.qr(product) if size >= RANK else (product, None)
    return base / np.maximum(np.linalg.norm(base, axis=1, keepdims=True), 1e-12) * weight[:, None]


def common_subsequence(masks: dict[int, int], length: int, words: Sequence[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has a bit for each place of a word in the item."""
    full = state = (1 << length) - 1
    for word in words:
        same = state & masks.get(word, 0)
        state = ((state + same) | (state - same)) & full
    return length - state.bit_count()


def _parts(words: Sequence[int]) -> list[Sequence[int]]:
    """What an item is searched by: all its words, and if they are more than a passage, each part of that length."""
    last = len(words) - PASSAGE
    return [words, *(words[k:k + PASSAGE] for k in [*range(0, last, STRIDE), last] if last > 0)]


def _search(docs: DataFrame, items: list[tuple], cosine: float, common: float) -> DataFrame:
    names = [i for i, _, _ in items]
    hashes, counts = _words([t for _, t, _ in items])
    vocabulary = Vocabulary(hashes)
    vectors = word_vectors(docs.select("text"), vocabulary)
    item_words = [w.tolist() for w in np.split(hashes, np.cumsum(counts)[:-1])]
    answers = [set(_words([a])[0].tolist()) for _, _, a in items]
    masks: list[dict[int, int]] = []
    parts = [(k, part) for k, words in enumerate(item_words) for part in _parts(words)]
    item_of = [k for k, _ in parts]
    query = np.zeros((len(parts), vectors.shape[1]))
    for k, words in enumerate(item_words):
        masks.append({})
        for place, word in enumerate(words):
            masks[k][word] = masks[k].get(word, 0) | 1 << place
    for q, (_, part) in enumerate(parts):
        known = vocabulary.numbers(np.unique(np.array(part, np.uint64)))
        query[q] = vectors[known[known >= 0]].sum(0)
    query /= np.maximum(np.linalg.norm(query, axis=1, keepdims=True), 1e-12)
    shared = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, vectors, query, item_of, masks, item_words, answers, names))

    def run(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        vocabulary, vectors, query, item_of, masks, item_words, answers, names = shared.value
        at_once = max(1, min(4096, 4096 * ITEMS_AT_ONCE // len(query)))
        for batch in batches:
            for keys, texts in text_blocks(batch, text=1, limit=1 << 20):
                passages = Passages.of(texts, vocabulary)
                found: dict[tuple[int, int], tuple[float, float]] = {}
                v = passages.vectors(vectors)
                v /= np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)
                for cut in range(0, len(v), at_once):
                    near = v[cut:cut + at_once] @ query.T
                    closest: dict[tuple[int, int], float] = {}
                    for p, q in zip(*np.nonzero(near >= cosine)):
                        pair = cut + p, item_of[q]
                        closest[pair] = max(closest.get(pair, 0.0), float(near[p, q]))
                    for (at, k), like in closest.items():
                        size = len(item_words[k])
                        text = passages.text[at]
                        low = np.searchsorted(passages.text, text)
                        first, last = passages.begin[low], passages.end[np.searchsorted(passages.text, text, "right") - 1]
                        words = passages.hashes[max(first, passages.begin[at] - size):min(last, passages.end[at] + size)].tolist()
                        share = common_subsequence(masks[k], size, words) / size
                        if share >= common and answers[k] <= set(words):
                            found[text, k] = max(found.get((text, k), (0.0, 0.0)), (share, like))
                if found:
                    yield list(zip(*[(keys[t], names[k], *best) for (t, k), best in found.items()]))

    return map_columns(docs, f"doc_id {id_type(docs)}, item_id bigint, common double, cosine double", run)


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
               item_text: str = "text", answer: str | None = None, cosine: float = COSINE,
               common: float = COMMON) -> DataFrame:
    """Documents that hold a passage of an item.

    Returns one row per pair found: ``doc_id, item_id, common`` (share of the item's
    words that the passage repeats in order) and ``cosine``.  Items are the stated
    queries and are taken ``ITEMS_AT_ONCE`` at a time, each block against all
    documents.  Empty and NULL texts match nothing; a repeated document is
    reported as often.
    """
    source = pick(docs, doc_id=doc_id, text=text)
    asked = pick(items, item_id=item_id, text=item_text, answer=answer or item_text).where("text IS NOT NULL")
    asked = asked.withColumn("answer", F.col("answer") if answer else F.lit(""))
    blocks = max(1, ceil(asked.count() / ITEMS_AT_ONCE))
    found = []
    for k in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        block = [(r["item_id"], r["text"], r["answer"]) for r in block if len(_words([r["text"]])[0])]
        if block:
            found.append(_search(source, block, cosine, common))
    out = source.sparkSession.createDataFrame(
        [], f"doc_id {id_type(source)}, item_id bigint, common double, cosine double")
    for part in found:
        out = part if part is found[0] else out.unionByName(part)
    return out
