"""Exact byte-pair encoding by longest matches and backtracking.

Byte-pair merging has one result for a word, and a token sequence is that
result exactly when every pair of neighbours is *compatible*: merging could not
have joined the two across their border.  The encoder therefore takes the
longest vocabulary match at each position from an Aho-Corasick automaton, checks
each border in a memoised table, and steps back to a shorter match where a
border fails.  That costs time linear in the word's length, with no merge loop.

Texts are cut at white space, and each task keeps the encoding of the words it
has met, so a repeated word is looked up rather than encoded.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from marketlens.llm.rows import id_type, map_columns, pick, text_blocks

END = "\ue000"  # stands for the vocabulary's end-of-word mark inside the automaton
WORDS_KEPT = 1_000_000
# white space as the Unicode standard lists it
SPACES = re.compile("[" + "".join(map(chr, [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
    0x3000])) + "]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the rest for U+0100 onwards."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters, spare = [], 0x100
    for b in range(256):
        letters.append(chr(b if b in plain else spare))
        spare += b not in plain
    return letters


class WordPairEncoder:
    """Encodes and decodes with a ``tokenizers`` JSON file whose model is BPE
    with an end-of-word suffix, a byte-level split and no decoder."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._pieces = regex.compile(splitter).findall
        self._letters = dict(enumerate(byte_letters()))
        self.ids = {self._inner(t): i for t, i in model["vocab"].items()}
        self.names = {i: t for t, i in self.ids.items()}
        # when and from which parts each token is merged; single letters exist from the start
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.made_at = dict.fromkeys(self.names, -1)
        for when, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b = self.ids[left], self.ids[self._inner(right)]
            token = self.ids[left + self._inner(right)]
            self.parts[token], self.merged[a, b], self.made_at[token] = (a, b), when, when
        usable = [t for t in self.ids if len(t.replace(END, "")) == 1 or self.ids[t] in self.parts]
        self.automaton = ahocorasick.Automaton()
        for t in usable:
            self.automaton.add_word(t, (len(t), self.ids[t]))
        self.automaton.make_automaton()
        known = set(usable)
        self.shorter = {self.ids[t]: next((self.ids[t[:k]] for k in range(len(t) - 1, 0, -1)
                                           if t[:k] in known), None) for t in usable}
        self.sizes = {i: len(t) for i, t in self.names.items()}
        self._fits: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._known_pieces: dict[str, list[int]] = {}
        # decoding: every token's bytes in one block, and where each begins
        texts = {**{i: t.replace(END, self.suffix) for i, t in self.names.items()},
                 **{i: t for t, i in self.special.items()}}
        blobs = [texts.get(i, "").encode() + b" " for i in range(max(texts) + 1)]
        self.block = np.frombuffer(b"".join(blobs), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(b) for b in blobs])])

    def _inner(self, token: str) -> str:
        return token[:-len(self.suffix)] + END if token.endswith(self.suffix) else token

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves a border between these two neighbours.

        Walks back in time: at each moment the border separates one part of
        ``left`` and one part of ``right``.  If those two could merge before
        either is used inside its own token, the border would have vanished.
        """
        key = (left, right)
        known = self._fits.get(key)
        if known is not None:
            return known
        never = len(self.merged)
        left_used = right_used = never
        fits = True
        while True:
            when = self.merged.get((left, right))
            # on a tie the merge further left comes first
            if when is not None and when < left_used and when <= right_used:
                fits = False
                break
            if self.made_at[left] < 0 and self.made_at[right] < 0:
                break
            if self.made_at[right] >= self.made_at[left]:
                right_used, right = self.made_at[right], self.parts[right][0]
            else:
                left_used, left = self.made_at[left], self.parts[left][1]
        self._fits[key] = fits
        return fits

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece of text that the vocabulary's split keeps together."""
        word = piece.encode().decode("latin-1").translate(self._letters) + END
        out: list[int] = []
        at = 0
        for end, (_, token) in self.automaton.iter_long(word):
            if out and not self.compatible(out[-1], token):
                return self._backtrack(word, out, at, token)
            out.append(token)
            at = end + 1
        return out if at == len(word) else self._backtrack(word, out[:-1], at - self.sizes[out[-1]], out[-1])

    def _backtrack(self, word: str, out: list[int], at: int, token: int) -> list[int]:
        """Go on from ``out``, which covers ``word`` up to ``at``, where ``token`` doesn't fit."""
        sizes, shorter, last = self.sizes, self.shorter, len(word) - 1
        dead = {last}  # the end mark is no token by itself
        while at <= last:
            end = at + sizes[token]
            if end not in dead and (not out or self.compatible(out[-1], token)):
                out.append(token)
                at = end
                if at < last:
                    token = next(self.automaton.iter_long(word, at))[1][1]
            elif shorter[token] is not None:
                token = shorter[token]
            else:  # nothing fits here: try a shorter token before this place
                dead.add(at)
                token = out.pop()
                at -= sizes[token]
        return out

    def _word(self, word: str) -> bytes:
        if len(self._words) >= WORDS_KEPT:
            self._words.clear()
        if len(self._known_pieces) >= WORDS_KEPT:
            self._known_pieces.clear()
        ids: list[int] = []
        for piece in self._pieces(word):
            known = self._known_pieces.get(piece)
            if known is None:
                known = self._known_pieces[piece] = self.encode_piece(piece)
            ids += known
        packed = self._words[word] = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; strings of special tokens become those tokens."""
        parts = self._cut.split(text) if self._cut and "<" in text else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            part = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            get = self._words.get
            out += [get(w) or self._word(w) for w in SPACES.sub(" ", part).lower().split(" ") if w]
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids: their tokens joined by one space."""
        if not len(ids):
            return b""
        starts = self.offsets[ids]
        sizes = self.offsets[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self.block[at].tobytes()[:-1]


class Vocabulary:
    """A tokenizer file to broadcast.  Its encoder lives as long as the broadcast does, so
    Python workers that go on to other jobs don't keep it."""

    def __init__(self, spec: str):
        self.spec = spec

    @functools.cached_property
    def encoder(self) -> WordPairEncoder:
        return WordPairEncoder(json.loads(self.spec))


def encode_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``vocabulary`` is the path of the ``tokenizers`` JSON file, read by the
    session's driver program.  Returns ``doc_id, n_tokens, ids_sha256,
    decoded_sha256`` and, with ``keep_ids``, ``ids`` and ``decoded``.  A NULL
    text counts as empty and gives no ids.  Rows are handled one by one where
    they lie: nothing is shuffled.
    """
    with open(vocabulary, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(Vocabulary(f.read()))

    def run(batches: Iterator[list[list]]) -> Iterator[Sequence]:
        encoder = sent.value.encoder
        for batch in batches:
            for keys, bodies in text_blocks(batch, text=1):
                ids = [encoder.encode(body or "") for body in bodies]
                decoded = [encoder.decode(i) for i in ids]
                out = [keys, [len(i) for i in ids], [hashlib.sha256(i).hexdigest() for i in ids],
                       [hashlib.sha256(d).hexdigest() for d in decoded]]
                yield [*out, [i.astype(np.int32) for i in ids], [d.decode() for d in decoded]] if keep_ids else out

    source = pick(docs, doc_id=doc_id, text=text)
    schema = f"doc_id {id_type(source)}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return map_columns(source, schema + ", ids array<int>, decoded string" * keep_ids, run)
