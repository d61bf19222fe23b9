"""Loading raw extracts from header CSV files into typed columnar tables.

Columns are bound by their header name (any order, extra columns ignored)
and parsed to the declared types with ``try_cast``, so a bad value never
aborts the load: records with a value that does not parse, or with a
malformed CSV structure, are rejected with a reason and written to a
quarantine folder; the others are stored as a Parquet table that
:func:`marketlens.sources.tables.read_table` finds.
Quoted fields may hold the delimiter and quotes, and in free-text tables line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import RAW_TABLES
from marketlens.sources.tables import MissingColumnError

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
CORRUPT = "_corrupt_record"
# Only free texts hold line breaks.  A file with them is read by one task; others are split.
MULTI_LINE_TABLES = {"order_reviews"}


def read_csv_as_text(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """A header CSV file with every column as text, plus ``_corrupt_record``."""
    opts = {**CSV_OPTIONS, **(options or {})}
    header = spark.read.options(**opts).csv(path).columns
    schema = ", ".join(f"`{c}` string" for c in header) + f", `{CORRUPT}` string"
    return (spark.read.options(**opts).option("columnNameOfCorruptRecord", CORRUPT)
            .schema(schema).csv(path))


def parse_declared(raw: DataFrame, table: str) -> DataFrame:
    """Typed columns of ``table`` bound by name, plus ``_reject`` (NULL for a
    good record, else the reasons)."""
    present = {c.lower(): c for c in raw.columns}
    missing = [c for c, _ in RAW_TABLES[table] if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing columns {missing}")
    typed, reasons = [], [F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed record"))]
    for name, kind in RAW_TABLES[table]:
        src = F.col(f"`{present[name.lower()]}`")
        value = src if kind == "string" else F.expr(f"try_cast(`{present[name.lower()]}` AS {kind})")
        typed.append(value.alias(name))
        if kind != "string":
            reasons.append(F.when(src.isNotNull() & value.isNull(),
                                  F.lit(f"{name}: not a {kind}")))
    reject = F.concat_ws("; ", *reasons)
    return raw.select(*typed, F.when(reject != "", reject).alias("_reject"),
                      F.col(CORRUPT))


def ingest_csv_table(spark: SparkSession, path: str, table: str, out_root: str,
                     quarantine_root: str, options: dict | None = None) -> DataFrame:
    """Load one CSV file into table ``table`` under ``out_root``; rejected
    records go to ``quarantine_root``.  Returns ``table_name, rows_read,
    rows_loaded, rows_rejected``."""
    options = {"multiLine": str(table in MULTI_LINE_TABLES).lower(), **(options or {})}
    parsed = parse_declared(read_csv_as_text(spark, path, options), table).cache()
    try:
        (parsed.where(F.col("_reject").isNull()).drop("_reject", CORRUPT)
         .write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{table}.parquet"))
        (parsed.where(F.col("_reject").isNotNull())
         .select(F.col("_reject").alias("reason"), CORRUPT, *[c for c, _ in RAW_TABLES[table]])
         .write.mode("overwrite").parquet(f"{quarantine_root.rstrip('/')}/{table}"))
        counts = parsed.agg(F.count(F.lit(1)).alias("rows_read"),
                            F.count(F.when(F.col("_reject").isNull(), 1)).alias("rows_loaded"),
                            F.count("_reject").alias("rows_rejected")).first()
    finally:
        parsed.unpersist()
    return spark.createDataFrame(
        [(table, counts.rows_read, counts.rows_loaded, counts.rows_rejected)],
        "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


INGESTED_TABLES = ("market_orders", "order_lines", "catalog_products", "order_payments",
                   "buyers", "order_reviews")


def ingest_csv_folder(spark: SparkSession, source: str, out_root: str, quarantine_root: str,
                      tables=INGESTED_TABLES, options: dict | None = None) -> DataFrame:
    """Load ``{source}/{table}.csv`` for every table; one count row per table."""
    parts = [ingest_csv_table(spark, f"{source.rstrip('/')}/{t}.csv", t, out_root,
                              quarantine_root, options) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV file with column types inferred from the data (an extra
    pass over the file).  Prefer :func:`ingest_csv_table` for jobs: inference
    turns zip prefixes such as 01234 into numbers."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)
