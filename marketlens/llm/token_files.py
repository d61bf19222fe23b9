"""Token-id files that can be read one document at a time.

A file is a row of independent zstandard frames, one per document in ascending
document id, then a frame that holds the document ids, then a seek table in
zstandard's public seekable format: for every frame its compressed size, its
size and the low 32 bits of the XXH64 of its content.  Plain zstandard tools
can unpack a file; :func:`read_tokens` fetches and unpacks only the frames of
the documents asked for and checks each against the table.

Ids are little-endian unsigned integers, 16 bits wide where the vocabulary
allows it and 32 bits otherwise.  The width and the writer's row order are
recorded in the manifest, a small table with one row per file.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.bpe import byte_letters
from marketlens.llm.rows import pick, text_partitions
from marketlens.session import materialize, shared_dir

SKIPPABLE, SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
WORDS_KEPT = 1_000_000
# the split of byte-level vocabularies: contractions, words, numbers, signs, white space
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_ID = -(1 << 63)  # stands for a missing document id in files and manifests
MANIFEST = "file string, first_id bigint, documents bigint, tokens bigint, width int"


class CachedTokenizer:
    """A byte-level BPE of the ``tokenizers`` library that encodes each word once.

    A text splits at single spaces into words that the library would encode
    alike on their own.  Texts with two spaces in a row or with special tokens
    go to the library whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        self._model = self._whole.model
        self._special = [t.content for t in self._whole.get_added_tokens_decoder().values()]
        self.width = 2 if self._whole.get_vocab_size() <= 1 << 16 else 4
        self._kind = f"<u{self.width}"
        self._letters = dict(enumerate(byte_letters()))
        self._pieces = regex.compile(SPLIT).findall
        self._ids: dict[str, list[int]] = {}
        self._words: dict[str, bytes] = {}

    def _piece(self, piece: str) -> list[int]:
        word = piece.encode().decode("latin-1").translate(self._letters)
        ids = self._ids[piece] = [t.id for t in self._model.tokenize(word)]
        return ids

    def _word(self, word: str) -> bytes:
        for kept in (self._words, self._ids):
            if len(kept) >= WORDS_KEPT:
                kept.clear()
        ids: list[int] = []
        for piece in self._pieces(word):
            ids += self._ids.get(piece) or self._piece(piece)
        packed = self._words[word] = np.array(ids, self._kind).tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, ``width`` bytes each."""
        if "  " in text or text[-1:] == " " or any(s in text for s in self._special):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, self._kind).tobytes()
        if not text:
            return b""
        first, *rest = text.split(" ")
        get = self._words.get
        out = [get(w) or self._word(w) for w in map(" ".__add__, rest)]
        return b"".join([self._word(first) if first else b"", *out])


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str, stamp: float) -> CachedTokenizer:
    return CachedTokenizer(path)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI such as ``file:///...``, ``hdfs://...`` or ``s3://...``."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Encode every whole text and write token files to the shared ``folder``.

    ``tokenizer`` is the path of a byte-level BPE file on every machine.  Each
    document ends with ``end_id``; a NULL text is that id alone.  Rows are
    range-partitioned by document id, a whole number, one file per partition;
    rows without an id come first, and rows that share one are ordered by text.  Returns the
    manifest, itself stored: a retried task writes a file under a new name, and
    the manifest names only the file of the attempt that counted.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _tokenizer(tokenizer, os.path.getmtime(tokenizer))
        end = end_id.to_bytes(encoder.width, "little")
        name = f"{folder}/tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.zst"
        store, path = _open(name)
        out, table, ids, tokens = None, [], [], 0
        pack = zstandard.ZstdCompressor(level=3, write_content_size=True).compress

        def frame(body: bytes) -> None:
            packed = pack(body)
            out.write(packed)
            table.append((len(packed), len(body), xxhash.xxh64_intdigest(body) & 0xFFFFFFFF))

        for batch in batches:
            if out is None and len(batch):
                store.create_dir(os.path.dirname(path), recursive=True)
                out = store.open_output_stream(path, compression=None)
            for key, body in zip(batch["doc_id"], batch["text"]):
                packed = encoder.encode(body or "") + end
                frame(packed)
                ids.append(key)
                tokens += len(packed) // encoder.width
        if out is not None:
            frame(np.array(ids, "<i8").tobytes())
            seek = np.array(table, ENTRY).tobytes() + struct.pack("<IBI", len(table), 0x80, SEEK_MAGIC)
            out.write(struct.pack("<II", SKIPPABLE, len(seek)) + seek)
            out.close()
            yield pd.DataFrame([(name, ids[0], len(ids), tokens, encoder.width)],
                               columns=["file", "first_id", "documents", "tokens", "width"])

    rows = pick(docs, doc_id=doc_id, text=text).withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID)))
    ordered = (rows.repartitionByRange(text_partitions(rows), "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return materialize(ordered.mapInPandas(run, MANIFEST), "token-manifest")


class TokenFile:
    """Random access to one token file."""

    def __init__(self, path: str, width: int):
        store, inner = _open(path)
        self._file = store.open_input_file(inner)
        self._kind = f"<u{width}"
        size = self._file.size()
        frames, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != SEEK_MAGIC:
            raise ValueError(f"{path}: no seek table")
        self._table = np.frombuffer(self._file.read_at(frames * ENTRY.itemsize,
                                                       size - 9 - frames * ENTRY.itemsize), ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._table["packed"], dtype=np.int64)])
        self._unpack = zstandard.ZstdDecompressor().decompress
        self.ids = np.frombuffer(self._frame(frames - 1), "<i8")

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def _frame(self, k: int) -> bytes:
        body = self._unpack(self._file.read_at(int(self._table["packed"][k]), int(self._starts[k])))
        if xxhash.xxh64_intdigest(body) & 0xFFFFFFFF != self._table["check"][k]:
            raise ValueError(f"frame {k} is damaged")
        return body

    def tokens(self, k: int) -> np.ndarray:
        """The ids of the ``k``-th document."""
        return np.frombuffer(self._frame(k), self._kind)

    def counts(self) -> np.ndarray:
        """The number of ids of every document, from the seek table alone."""
        return self._table["size"][:-1].astype(np.int64) // np.dtype(self._kind).itemsize


def read_tokens(manifest: DataFrame, doc_ids: Iterable[int] | None = None,
                keep_ids: bool = True) -> DataFrame:
    """Read documents back, all or only ``doc_ids``.

    Returns ``doc_id, start`` (ids of all documents before it), ``n_tokens,
    ids_crc32`` (of the ids as little-endian unsigned 32-bit integers) and,
    with ``keep_ids``, ``ids``.  A document id written several times comes back
    as often, and documents without an id only with all others.  One task reads one file.
    """
    wanted = None if doc_ids is None else np.array(sorted(set(doc_ids)), np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in batch.itertuples():
                with TokenFile(at.file, at.width) as file:
                    counts = file.counts()
                    starts = at.start + np.cumsum(counts) - counts
                    keep = np.arange(len(counts)) if wanted is None else np.flatnonzero(np.isin(file.ids, wanted))
                    for some in np.array_split(keep, max(1, len(keep) // 2000)):
                        rows = []
                        for k in some:
                            ids = file.tokens(k).astype("<u4")
                            row = (file.ids[k], starts[k], len(ids), zlib.crc32(ids))
                            rows.append((*row, ids.astype(np.int32)) if keep_ids else row)
                        yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * keep_ids
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    found = files.repartition(max(1, manifest.count()), "file").mapInPandas(run, schema)
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def token_folder(spark: SparkSession) -> str:
    """A new shared folder for token files."""
    return shared_dir(spark, "tokens")
