"""Replacing catalog tables, incremental loads and overwriting through a connector."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from marketlens.session import shared_dir
from marketlens.sources.warehouse import (
    add_load, last_load, replace_table, stored_table, write_overwrite,
)

FAILING = "if(id = 7, raise_error('boom'), id) AS id"


def test_a_table_is_replaced_as_a_whole_or_not_at_all(spark):
    old = replace_table(spark.range(3), "t", "test_replace")
    assert replace_table(spark.range(5), "t", "test_replace").count() == 5
    with pytest.raises(Exception, match="boom"):
        replace_table(spark.range(100).selectExpr(FAILING), "t", "test_replace")
    assert stored_table(spark, "t", "test_replace").count() == 5
    assert old.schema == stored_table(spark, "t", "test_replace").schema
    # a job may read the table that it replaces, and give it other columns
    both = stored_table(spark, "t", "test_replace").withColumn("twice", F.col("id") * 2)
    assert replace_table(both, "t", "test_replace").agg(F.sum("twice")).first()[0] == 20


def test_a_load_is_added_once_and_with_its_mark(spark):
    assert last_load(spark, "loads", "test_loads") is None
    add_load(spark.range(3), "loads", "2023-01-01 00.00", "test_loads")
    add_load(spark.range(3), "loads", "2023-01-01 00.00", "test_loads")
    with pytest.raises(Exception, match="boom"):
        add_load(spark.range(9).selectExpr(FAILING), "loads", "2023-01-02 00.00", "test_loads")
    assert last_load(spark, "loads", "test_loads") == "2023-01-01 00.00"
    add_load(spark.range(4), "loads", "2023-01-02 00.00", "test_loads")
    assert stored_table(spark, "loads", "test_loads").count() == 7
    assert last_load(spark, "loads", "test_loads") == "2023-01-02 00.00"


class FolderWriter(DataSourceWriter):
    """A small warehouse: tables are text files in the folder that the connection names."""

    def __init__(self, options, overwrite):
        self.target = os.path.join(options["url"], options["dbtable"])
        self.overwrite, self.password = overwrite, options["password"]

    def write(self, rows):
        import uuid
        if self.password != "made up for the test":
            raise PermissionError("login refused")
        part = f"{self.target}.{uuid.uuid4().hex}"
        with open(part, "w") as out:
            out.writelines(f"{row.id}\n" for row in rows)
        message = WriterCommitMessage()
        message.part = part
        return message

    def commit(self, messages):
        with open(self.target, "w" if self.overwrite else "a") as out:
            for message in messages:
                if message is not None:
                    out.write(open(message.part).read())


class FolderWarehouse(DataSource):
    @classmethod
    def name(cls):
        return "folder_warehouse"

    def writer(self, schema, overwrite):
        return FolderWriter(self.options, overwrite)


def test_overwrite_through_a_connector(spark):
    import sys  # the classes of this test are not installed on the workers

    from pyspark import cloudpickle as bundled
    bundled.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FolderWarehouse)
    folder = shared_dir(spark, "test-connector")
    os.makedirs(folder)
    options = {"url": folder, "password": "made up for the test"}

    def stored():
        with open(os.path.join(folder, "SALES")) as table:
            return sorted(map(int, table))

    write_overwrite(spark.range(4), "folder_warehouse", options, table="SALES")
    assert stored() == [0, 1, 2, 3]
    write_overwrite(spark.range(2), "folder_warehouse", options, table="SALES")
    assert stored() == [0, 1]
    with pytest.raises(Exception, match="login refused"):
        write_overwrite(spark.range(9), "folder_warehouse", {**options, "password": "wrong"}, table="SALES")
    with pytest.raises(Exception, match="boom"):
        write_overwrite(spark.range(9).selectExpr(FAILING), "folder_warehouse", options, table="SALES")
    assert stored() == [0, 1]


def test_overwrite_of_files(spark):
    path = shared_dir(spark, "test-overwrite")
    write_overwrite(spark.range(4), "parquet", path=path)
    write_overwrite(spark.range(2), "parquet", path=path)
    assert spark.read.parquet(path).count() == 2
