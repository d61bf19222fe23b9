"""Text quality by a generalised additive model with pairwise interactions.

The score of a text is a sum of table look-ups: one table per feature and one
per chosen pair of features, over binned values.  Training goes round the
features, fitting a small tree to the current errors of one feature at a time
and adding it to that feature's table, so no feature can explain away another.
The pairs whose joint errors fall most are then boosted the same way.  Scoring
is a few vectorised additions per text, and every table can be read on its own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.rows import id_type, map_columns, pick

FEATURES = ("characters", "words", "word_length", "distinct_words", "repeated_neighbours", "capitals", "digits",
            "signs", "bars_and_marks", "lines", "repeated_lines", "commonest_word", "sentence_ends", "other_bytes")
MAX_LABELLED = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, PAIR_ROUNDS, RATE = 150, 40, 0.1
SIGNS = np.array([chr(b).isprintable() and not chr(b).isalnum() and chr(b) != " " for b in range(128)] + [False] * 128)


def features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all 0 for an empty or NULL one."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = np.frombuffer(text.encode(), np.uint8)
    seen = np.bincount(raw, minlength=256)
    n, size = len(words), len(raw)
    often = Counter(words)
    lines = [line for line in text.split("\n") if line]
    return [
        np.log1p(size), np.log1p(n), size / n, len(often) / n ** 0.8, sum(map(eq, words, words[1:])) / n,
        seen[65:91].sum() / size, seen[48:58].sum() / size, seen[SIGNS].sum() / size,
        (seen[ord("|")] + seen[ord("!")] + seen[ord("*")] + seen[ord("#")]) / size,
        len(lines) / n, 1 - len(set(lines)) / max(1, len(lines)),
        max(often.values()) / n, text.count(". ") / n, seen[128:].sum() / size]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        b = self.bins(x)
        total = np.full(len(x), self.start)
        for j, values in enumerate(self.tables):
            total += values[b[:, j]]
        coarse = b * PAIR_BINS // BINS
        for i, j, values in self.pairs:
            total += values[coarse[:, i], coarse[:, j]]
        return 1 / (1 + np.exp(-total))


def _cells(b: np.ndarray, size: int, error: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.bincount(b, error, size), np.bincount(b, weight, size)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values over the bins of one feature: the best cut, then each side's best cut."""
    value = np.full(len(g), g.sum() / (h.sum() + 1.0))
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gains)) + 1
        if gains[cut - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            value = np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return value


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree that cuts both features of a pair once."""
    cg, ch = (np.pad(np.cumsum(np.cumsum(a, 0), 1), ((1, 0), (1, 0))) for a in (g, h))
    best, value = -1.0, np.zeros_like(g)
    for r in range(1, len(g)):
        for c in range(1, len(g)):
            leaves = [(a[r, c], a[r, -1] - a[r, c], a[-1, c] - a[r, c], a[-1, -1] - a[r, -1] - a[-1, c] + a[r, c])
                      for a in (cg, ch)]
            gain = sum(_gain(x, y) for x, y in zip(*leaves))
            if gain > best:
                v = [x / (y + 1.0) for x, y in zip(*leaves)]
                best, value = gain, np.empty_like(g)
                value[:r, :c], value[:r, c:], value[r:, :c], value[r:, c:] = v
    return best, value


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit on rows of features and 0/1 labels.  Without labels the score is 0.5
    everywhere; with one class it is that class's smoothed share."""
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(x[:, j], np.arange(1, BINS) / BINS)) if len(x) else np.zeros(0)
             for j in range(len(FEATURES))]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(BINS) for _ in edges])
    if len(np.unique(y)) < 2:
        return model
    b = model.bins(x)
    total = np.full(len(x), model.start)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for j, values in enumerate(model.tables):
            step = RATE * _tree(*_cells(b[:, j], BINS, *errors()))
            values += step
            total += step[b[:, j]]
    coarse = b * PAIR_BINS // BINS
    cell = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(len(edges)), 2)}
    error, weight = errors()
    square = (PAIR_BINS, PAIR_BINS)

    def pair_tree(pair: tuple[int, int], error: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        return _quadrants(*(a.reshape(square) for a in _cells(cell[pair], PAIR_BINS ** 2, error, weight)))

    ranked = sorted(cell, key=lambda pair: -pair_tree(pair, error, weight)[0])
    model.pairs = [(i, j, np.zeros(square)) for i, j in ranked[:PAIRS]]
    for _ in range(PAIR_ROUNDS):
        for i, j, values in model.pairs:
            step = RATE * pair_tree((i, j), *errors())[1]
            values += step
            total += step.ravel()[cell[i, j]]
    return model


def _measured(labelled: DataFrame) -> DataFrame:
    """``FEATURES`` and ``label`` of rows with ``text, label``."""
    def run(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for texts, labels in batches:
            if texts:
                yield [*zip(*map(features, texts)), labels]

    return map_columns(labelled, ", ".join(f"{f} double" for f in FEATURES) + ", label int", run)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> AdditiveModel:
    """Fit the model on ``labels`` (``doc_id, label``) of ``docs`` (``doc_id, text``).

    At most ``max_labelled`` labelled rows are used, chosen by a hash of their
    id; rows without a label and labels without a document are left out.
    """
    chosen = (labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = _measured(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", F.col("label").cast("int").alias("label"))).orderBy(*FEATURES, "label").toPandas()
    return fit(rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float))


def score_documents(docs: DataFrame, model: AdditiveModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` of every row: the probability that its whole text is good.

    Empty and NULL texts get the score of a text without words; equal texts get
    equal scores.  Nothing is shuffled.
    """
    def run(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for keys, texts in batches:
            if keys:
                yield [keys, model.score(np.array([features(t) for t in texts], float))]

    source = pick(docs, doc_id=doc_id, text=text)
    return map_columns(source, f"doc_id {id_type(source)}, score double", run)


def score_column(model: AdditiveModel, text: Column) -> Column:
    """The score of :func:`score_documents` as a column, to filter rows where they are."""
    def run(texts: pa.Array) -> pa.Array:
        found = np.array([features(t.as_py()) for t in texts], float).reshape(-1, len(FEATURES))
        return pa.array(model.score(found))

    return F.arrow_udf(run, "double")(text)
