"""Toxic spans by a linear-chain conditional random field.

Labels mark whole documents, so tokens are labelled first: a word, or the
beginning of a word, that turns up in toxic documents far more often than chance
allows is a cue, and its tokens in toxic documents count as toxic.  From these
the field learns a weight for every word and word beginning.  Then it learns from
the documents' own labels, which say that a toxic one has at least one toxic token
and a clean one has none: that finds insults too rare to be cues, and how strongly
toxic tokens attract each other.  Forward-backward marginals give each token's
probability; a document's score is the probability that any token is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.hashing import NOT_LETTER, TextBlock
from marketlens.llm.rows import id_type, map_columns, pick, text_blocks

MAX_LABELLED = 2_500
STEMS = (4, 5, 6)  # bytes of the word beginnings that are features
SLOTS = 1 << 20
CHANCE = 0.3  # expected number of false cues
CUE_STEPS, LABEL_STEPS, RATE = 15, 15, 1.0
ENTER_RATE = 0.1  # three numbers for all texts move more slowly than words' weights
PENALTY = 0.1  # pulls weights to 0
SPAN = 0.5  # marginal from which a token belongs to a toxic span


class Tokens:
    """Words of several texts with their features, as slots of the weight table."""

    def __init__(self, texts: Sequence[str | None]):
        self.block = TextBlock(texts, lower=True)
        self.starts, self.ends, self.counts = self.block.words(NOT_LETTER)
        sizes = self.ends - self.starts
        whole = self.block.hashes(self.starts, self.ends)
        stems = [np.where(sizes > k, self.block.hashes(self.starts, np.minimum(self.starts + k, self.ends))
                          + np.uint64(k), whole) for k in STEMS]
        self.slots = np.stack([whole, *stems], 1) % np.uint64(SLOTS)
        self.slots = self.slots.astype(np.int64)
        self.document = np.repeat(np.arange(len(texts)), self.counts)
        self.first = np.diff(self.document, prepend=-1) > 0


def _states(m: np.ndarray) -> np.ndarray:
    """State vectors ``v[t] = v[t-1] @ m[t]`` of a long chain, each scaled to sum 1.

    ``m`` has shape ``(n, 2, 2)`` and the chain starts in state (1, 1).  It is cut
    into lanes that advance together: a first pass finds what each lane does to
    any start, a short loop links the lanes, a second pass fills in the states.
    """
    n = len(m)
    width = int(np.ceil(np.sqrt(n)))
    lanes = -(-n // width)
    steps = np.concatenate([m, np.broadcast_to(np.eye(2), (lanes * width - n, 2, 2))])
    steps = np.ascontiguousarray(steps.reshape(lanes, width, 2, 2).transpose(1, 2, 3, 0))
    whole = np.repeat(np.eye(2)[:, :, None], lanes, 2)
    for s in steps:
        whole = whole[:, :1] * s[0] + whole[:, 1:] * s[1]
        whole /= whole.sum((0, 1))
    starts = np.ones((2, lanes))
    for k in range(1, lanes):
        v = starts[:, k - 1] @ whole[:, :, k - 1]
        starts[:, k] = v / v.sum()
    out = np.empty((width, 2, lanes))
    v = starts
    for t, s in enumerate(steps):
        v = v[0] * s[0] + v[1] * s[1]
        v /= v.sum(0)
        out[t] = v
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


@dataclass
class SpanField:
    """Weights of the field: one per feature slot, and the chance of a toxic token
    at a text's start, after a clean token and after a toxic one."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(SLOTS, np.float32))
    enter: np.ndarray = field(default_factory=lambda: np.array([0.01, 0.01, 0.3]))

    def _passes(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights of each step between states, and the forward and backward vectors."""
        odds = np.exp(np.clip(self.weights[tokens.slots].sum(1), -30, 30))
        toxic = np.where(tokens.first[:, None], self.enter[0], self.enter[1:])
        m = np.stack([1 - toxic, toxic * odds[:, None]], 2)
        m /= m.sum((1, 2), keepdims=True)
        back = np.ones((len(m), 2))
        if len(m) > 1:
            back[:-1] = _states(m[:0:-1].transpose(0, 2, 1))[::-1]
        return m, _states(m), back

    def marginals(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each token is toxic, given its whole text, and that each
        text has no toxic token."""
        if not len(tokens.starts):
            return np.zeros(0), np.ones(len(tokens.counts))
        m, forward, back = self._passes(tokens)
        return _toxic(forward, back), _clean(m, back, tokens)

    def learn_steps(self, tokens: Tokens, toxic: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Move ``enter`` towards the documents' labels.  Returns how far each token's
        probability is from what the labels make of it."""
        m, forward, back = self._passes(tokens)
        p, clean = _toxic(forward, back), _clean(m, back, tokens)
        some = np.maximum(1 - clean, 1e-9)
        # a toxic text's paths with a toxic token gain what the path without one loses
        gain = np.where(toxic > 0, clean / some, -1.0)[tokens.document]
        pairs = m  # reused in place: these are the largest arrays of the training
        pairs[1:] *= forward[:-1, :, None]
        pairs *= back[:, None, :]
        pairs /= pairs.sum((1, 2), keepdims=True)
        missing = np.where(toxic > 0, -clean / some, 1.0)[tokens.document]
        pairs *= gain[:, None, None]
        pairs[:, 0, 0] += np.where(tokens.first, 0, missing)
        begin = pairs[tokens.first].sum(0)
        after = [begin.sum(0), *(pairs.sum(0) - begin)]
        after[0][0] += missing[tokens.first].sum()
        slope = np.array([a[1] * (1 - e) - a[0] * e for a, e in zip(after, self.enter)])
        size += slope ** 2
        odds = np.log(self.enter / (1 - self.enter)) + ENTER_RATE * slope / np.sqrt(size + 1e-6)
        self.enter = 1 / (1 + np.exp(-np.clip(odds, -12, 4)))
        return gain * p


def _toxic(forward: np.ndarray, back: np.ndarray) -> np.ndarray:
    both = forward * back
    return both[:, 1] / both.sum(1)


def _clean(m: np.ndarray, back: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Probability of each text's path without a toxic token."""
    stay, leave = m[:, 0, 0] * back[:, 0], m[:, 0, 1] * back[:, 1]
    return np.exp(-np.bincount(tokens.document, np.log1p(leave / stay), len(tokens.counts)))


def _cues(tokens: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Slots that mark toxic documents beyond chance.

    A slot's evidence is the number of documents that hold it or of different
    words that it follows, whichever is less: neither a passage copied into many
    toxic documents nor a word repeated throughout one is a cue.  Documents with
    the same smallest word hash, as copies have, count once.
    """
    width = tokens.slots.shape[1]
    slots, marked = tokens.slots.ravel(), np.repeat(toxic[tokens.document] > 0, width)
    before = np.where(tokens.first, 0, np.roll(tokens.slots[:, 0], 1))
    least = np.full(len(toxic), SLOTS)
    np.minimum.at(least, tokens.document, tokens.slots[:, 0] * 40503 % SLOTS)
    by_context, by_document = (np.repeat(k, width) * SLOTS + slots for k in (before, least[tokens.document]))

    def count(keys: np.ndarray) -> np.ndarray:
        return np.bincount(np.unique(keys) % SLOTS, minlength=SLOTS)

    good = count(by_document[~marked])
    bad = np.minimum(count(by_context[marked]), count(by_document[marked]))
    n, base = np.maximum(bad + good, 1), (bad.sum() + 0.5) / (bad.sum() + good.sum() + 1)
    p = np.clip(bad / n, 1e-9, 1 - 1e-9)
    surprise = n * (p * np.log(p / base) + (1 - p) * np.log((1 - p) / (1 - base)))
    return (p > max(0.8, base)) & (surprise > np.log((bad + good > 0).sum() / CHANCE))


def fit(texts: Sequence[str | None], toxic: np.ndarray) -> SpanField:
    """Fit the field on whole texts and their 0/1 labels.  Without a cue, or with
    one class only, every text scores near 0."""
    model = SpanField()
    if len(np.unique(toxic)) < 2:
        return model
    tokens = Tokens(texts)
    label = (_cues(tokens, toxic)[tokens.slots].any(1) & (toxic[tokens.document] > 0)).astype(float)
    after = np.where(tokens.first, 0, 1 + np.roll(label, 1).astype(int))
    model.enter = (np.bincount(after, label, 3) + 0.01) / (np.bincount(after, minlength=3) + 1.0)
    size, enter_size = np.zeros(SLOTS), np.zeros(3)
    for step in range(CUE_STEPS + LABEL_STEPS):
        error = (label - model.marginals(tokens)[0] if step < CUE_STEPS
                 else model.learn_steps(tokens, toxic, enter_size))
        slope = -PENALTY * model.weights.astype(float)
        for column in tokens.slots.T:
            slope += np.bincount(column, error, SLOTS)
        size += slope ** 2
        model.weights += (RATE * slope / np.sqrt(size + 1e-6)).astype(np.float32) * (np.abs(slope) > 1e-3)
    return model


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> SpanField:
    """Fit on ``labels`` (``doc_id, label``) of ``docs`` (``doc_id, text``).

    At most ``max_labelled`` labelled rows are used, chosen by a hash of their
    id; rows without a label and labels without a document are left out.
    """
    chosen = (labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
            .orderBy("doc_id").toPandas())
    return fit(list(rows["text"]), rows["label"].to_numpy(float))


def tag_documents(docs: DataFrame, model: SpanField, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score, starts, ends`` of every row.

    ``score`` is the probability that the whole text has a toxic token; ``starts``
    and ``ends`` are character offsets of its toxic spans (neighbouring tokens
    join).  Texts without words and NULL texts score 0 and have no span.  The
    weights are broadcast; their size is fixed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        for batch in batches:
            for keys, texts in text_blocks(batch, text=1):
                tokens = Tokens(texts)
                p, clean = shared.value.marginals(tokens)
                starts: list[list[int]] = [[] for _ in keys]
                ends: list[list[int]] = [[] for _ in keys]
                joined = -1
                for t in np.flatnonzero(p >= SPAN):
                    k = tokens.document[t]
                    begin = tokens.block.starts[k]
                    a, b = (len(tokens.block.bytes[begin:x].tobytes().decode())
                            for x in (tokens.starts[t], tokens.ends[t]))
                    if t == joined + 1 and not tokens.first[t] and ends[k]:
                        ends[k][-1] = b
                    else:
                        starts[k].append(a)
                        ends[k].append(b)
                    joined = t
                yield [keys, 1 - clean, starts, ends]

    source = pick(docs, doc_id=doc_id, text=text)
    schema = f"doc_id {id_type(source)}, score double, starts array<int>, ends array<int>"
    return map_columns(source, schema, run)
