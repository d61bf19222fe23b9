"""Typed loading of the raw marketplace extracts.

A table is located as ``{base}/{name}.{format}`` (a file or a folder of part
files) on any Hadoop file system URI.  Columns are bound by name and cast to
the declared types of :mod:`marketlens.schemas`; the projection is lazy, so a
job that needs two columns makes the Parquet scan read only those two.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import RAW_TABLES


class MissingColumnError(ValueError):
    """Raised when an input lacks a declared column."""


def bind_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` by name, cast to their types."""
    present = {c.lower(): c for c in df.columns}
    missing = [c for c, _ in RAW_TABLES[name] if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing columns {missing}")
    return df.select([F.col(f"`{present[c.lower()]}`").cast(t).alias(c)
                      for c, t in RAW_TABLES[name]])


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read one raw table with declared types."""
    path = f"{base.rstrip('/')}/{name}.{fmt}"
    df = spark.read.format(fmt).options(**(options or {})).load(path)
    return bind_columns(df, name)


class Tables:
    """Lazily loaded raw tables under one base folder.

    ``tables.market_orders`` (or ``tables["market_orders"]``) reads the table
    on first use; each access returns the same DataFrame so a job that uses a
    table twice plans one relation.
    """

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet",
                 options: dict | None = None):
        self.spark = spark
        self.base = base
        self.fmt = fmt
        self.options = options or {}
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name, self.fmt, self.options)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self[name]


def load_tables(spark: SparkSession, base: str, names: Iterable[str] | None = None,
                fmt: str = "parquet") -> Tables:
    """Open the raw tables under ``base``; with ``names`` they are resolved eagerly,
    so a missing file or column fails before any job work starts."""
    tables = Tables(spark, base, fmt)
    for name in names or ():
        tables[name]
    return tables


def dataset_summary(spark: SparkSession, base: str, names: Iterable[str] | None = None,
                    fmt: str = "parquet") -> DataFrame:
    """Load every raw table under ``base`` with declared types and report
    ``table_name, columns, rows`` (row counts computed by Spark)."""
    names = list(names or RAW_TABLES)
    tables = load_tables(spark, base, names, fmt)
    parts = [tables[n].select(F.lit(n).alias("table_name"),
                              F.lit(len(tables[n].columns)).alias("columns"))
             for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "columns").agg(F.count(F.lit(1)).alias("rows"))
