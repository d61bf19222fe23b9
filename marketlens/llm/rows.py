"""Input conventions shared by the text operators."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """Keep only the named columns, under the operator's own names.

    ``pick(df, doc_id="id", text="body")`` yields ``doc_id, text``; any other
    column of ``df`` is dropped here, so its name can never clash with one the
    operator adds.
    """
    return df.select([F.col(f"`{source}`").alias(name) for name, source in columns.items()])


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def text_partitions(df: DataFrame, minimum: int = 1) -> int:
    """Shuffle partitions for moving whole texts: the session's setting."""
    return max(minimum, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
    "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}


def id_type(df: DataFrame, column: str = "doc_id") -> str:
    """SQL type of an id column, to repeat in an output schema."""
    return df.schema[column].dataType.simpleString()


def _parts(batch: pa.RecordBatch, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of equally many rows, of about ``limit`` bytes, to be turned into Python values."""
    rows = max(1, batch.num_rows * limit // max(limit, batch.nbytes))
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def map_columns(df: DataFrame, schema: str,
                run: Callable[[Iterator[list[list]]], Iterator[Sequence]]) -> DataFrame:
    """``mapInArrow`` on plain Python columns.

    ``run`` gets an iterator of parts of batches, each a list with the values of every
    column of ``df`` (NULL is None), and yields the columns of ``schema``
    (``"name type, name type"``) for as many rows as it likes.
    """
    fields = [field.split() for field in schema.split(", ")]
    names, types = [n for n, _ in fields], [ARROW_TYPES[t] for _, t in fields]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in run([c.to_pylist() for c in part.columns] for batch in source for part in _parts(batch)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return df.mapInArrow(batches, schema)


def text_blocks(columns: Sequence[list], text: int, limit: int = 500_000) -> Iterator[list[list]]:
    """Cut a batch into runs of rows with about ``limit`` characters of text, so
    that arrays over a run's bytes stay small.  A longer text is a run of its own."""
    begin = size = 0
    for at, body in enumerate(columns[text]):
        n = len(body or "")
        if size and size + n > limit:
            yield [c[begin:at] for c in columns]
            begin, size = at, 0
        size += n
    if begin < len(columns[text]):
        yield [c[begin:] for c in columns]


class PackedArray:
    """An array to broadcast that is compressed on disk and on the way to the tasks."""

    def __init__(self, values: np.ndarray):
        self.values = values

    def __reduce__(self) -> tuple:
        return _unpack, (zlib.compress(self.values.tobytes(), 1), self.values.dtype.str)


def _unpack(packed: bytes, kind: str) -> PackedArray:
    return PackedArray(np.frombuffer(zlib.decompress(packed), kind))


class PackedPieces:
    """Equally long compressed pieces of a byte array to broadcast.

    Tasks get them as one :class:`PackedArray`, with zeros for missing pieces; whoever
    sends them never holds the whole array.
    """

    def __init__(self, pieces: dict[int, bytes], count: int, size: int):
        self.pieces, self.count, self.size = pieces, count, size

    def __reduce__(self) -> tuple:
        return _join, (self.pieces, self.count, self.size)


def _join(pieces: dict[int, bytes], count: int, size: int) -> PackedArray:
    whole = np.zeros((count, size), np.uint8)
    for at, packed in pieces.items():
        whole[at] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return PackedArray(whole.ravel())


class Scratch:
    """Intermediate tables of one job, stored in the shared checkpoint folder and
    removed by :meth:`discard` once nothing reads them any more."""

    def __init__(self) -> None:
        self._made: list[tuple[SparkSession, str]] = []

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Write ``df`` and read it back, which cuts its lineage."""
        path = shared_dir(df.sparkSession, purpose)
        df.write.parquet(path)
        self._made.append((df.sparkSession, path))
        return df.sparkSession.read.parquet(path)

    def discard(self) -> None:
        """Delete the folders that this object wrote."""
        for spark, path in self._made:
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        self._made.clear()
