"""Result tables in the session's catalog, and overwriting through other sinks.

A table is replaced in two steps: Spark writes the new contents to a folder of their
own, then the catalog entry is pointed at it.  Readers see the old contents until then,
and a run that fails or is stopped leaves them in place.  Earlier folders stay for
queries that still read them; operations can delete those no table points at.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATABASE = "marketlens"


def full_name(database: str | None, name: str) -> str:
    return f"`{database or DATABASE}`.`{name}`"


def write_contents(df: DataFrame, name: str, database: str | None = None, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to a new folder of table ``name`` without changing the table."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database or DATABASE}`")
    home = spark.catalog.getDatabase(database or DATABASE).locationUri
    path = f"{home.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return path


def point_table(spark: SparkSession, name: str, path: str, database: str | None = None) -> None:
    """Make the contents at ``path`` those of table ``name``."""
    table = full_name(database, name)
    if spark.catalog.tableExists(table):
        if spark.table(table).schema.simpleString() == spark.read.parquet(path).schema.simpleString():
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")  # other columns need a new entry; the files stay
    spark.catalog.createTable(table, path=path, source="parquet")


def replace_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Replace the contents of table ``name`` by ``df`` and return the stored table."""
    point_table(df.sparkSession, name, write_contents(df, name, database), database)
    return stored_table(df.sparkSession, name, database)


def stored_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """The current contents of a table; fails when it was never written."""
    return spark.table(full_name(database, name))


def write_overwrite(df: DataFrame, fmt: str, options: dict | None = None,
                    table: str | None = None, path: str | None = None) -> None:
    """Replace a table through any Spark data source.

    For JDBC or a warehouse connector pass ``table`` (sent as ``dbtable``) and
    the connection options, taken at run time; for file formats pass ``path``.
    Errors from the sink propagate to the caller.
    """
    writer = df.write.format(fmt).options(**(options or {})).mode("overwrite")
    if table is not None:
        writer = writer.option("dbtable", table)
    if path is not None:
        writer.save(path)
    else:
        writer.save()


LOAD = "loaded_upto"


def _create_partitioned(df: DataFrame, table: str, column: str, path: str) -> None:
    if not df.sparkSession.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != column)
        df.sparkSession.sql(f"CREATE TABLE {table} ({columns}, `{column}` string) USING parquet "
                            f"PARTITIONED BY (`{column}`) LOCATION '{path.rsplit('/', 1)[0]}'")


def replace_partitions(df: DataFrame, name: str, column: str, values: Sequence[str], database: str | None = None) -> None:
    """Replace the partitions ``values`` of a table by the rows of ``df`` and leave all others alone.

    All rows are written before the first partition changes.  A partition without rows goes.
    """
    spark, table = df.sparkSession, full_name(database, name)
    kept = df.where(F.col(column).isin(list(values)))
    path = write_contents(kept, name, database, [column])
    _create_partitioned(df, table, column, path)
    filled = {r[0] for r in kept.select(column).distinct().collect()}
    for value in values:
        part = f"PARTITION (`{column}` = '{value}')"
        if value in filled:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {part} LOCATION '{path}/{column}={value}'")
            spark.sql(f"ALTER TABLE {table} {part} SET LOCATION '{path}/{column}={value}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {part}")
    spark.catalog.refreshTable(table)


def add_load(df: DataFrame, name: str, load: str, database: str | None = None) -> None:
    """Add rows to table ``name`` as the partition ``load`` of an incremental table.

    Rows and load mark appear together once the contents are written, and a load
    that the table has already is not added again.
    """
    spark, table = df.sparkSession, full_name(database, name)
    path = write_contents(df, name, database)
    _create_partitioned(df, table, LOAD, path)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({LOAD} = '{load}') LOCATION '{path}'")


def last_load(spark: SparkSession, name: str, database: str | None = None) -> str | None:
    """The greatest load mark of an incremental table, read from the catalog."""
    table = full_name(database, name)
    if not spark.catalog.tableExists(table):
        return None
    marks = [r["partition"].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return max(marks, default=None)
