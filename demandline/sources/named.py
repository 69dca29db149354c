"""Catalog tables as sources and results of jobs.

A result keeps its snapshots in the work folder, and its name points at the newest one. A catalog
that lives only as long as its session can therefore be filled again from what is stored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from demandline import schemas
from demandline.sources.sinks import SnapshotTable, table_root
from demandline.sources.tables import Extract, SchemaMismatch, check_schema


class NamedExtract(Extract):
    """The extract tables of a database, read by name."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)
        self.database = database

    def table(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        declared = schemas.TABLES[name]
        needed = list(columns) if columns is not None else declared.fieldNames()
        stored = self.spark.table(f"{self.database}.{name}")
        check_schema(stored.schema, declared, needed)
        return stored.select(*needed)


def name_extract(spark: SparkSession, database: str, folder: str) -> None:
    """Give the Parquet tables of an extract folder names in ``database``; names that exist stay."""
    x = Extract(spark, folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in schemas.TABLES:
        if not spark.catalog.tableExists(f"{database}.{table}"):
            spark.catalog.createTable(f"{database}.{table}", x.path(table), "parquet")


def _point(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make ``name`` show the rows at ``path``."""
    known = spark.catalog.tableExists(name)
    if known and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        if known:
            spark.sql(f"DROP TABLE {name}")  # only the name; the rows are not the catalog's own
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        spark.catalog.createTable(name, path, "parquet")
    return spark.table(name)


def replace_named(df: DataFrame, name: str) -> DataFrame:
    """Make the table ``database.table`` hold exactly ``df``.

    Its rows are written first and its name moves to them at the end, so readers see the old rows or
    the new ones. Raises :class:`ValueError` for a table of that name whose rows are not stored
    here, such as a source.
    """
    spark = df.sparkSession
    stored = SnapshotTable(spark, table_root(spark, name.replace(".", "/")))
    if spark.catalog.tableExists(name) and not stored.exists():
        raise ValueError(f"{name} is not a result table of these jobs")
    return _point(spark, name, stored.write(df))


def open_named(spark: SparkSession, name: str) -> DataFrame:
    """The table ``database.table``, also in a later session whose catalog does not know it."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    path = SnapshotTable(spark, table_root(spark, name.replace(".", "/"))).latest()
    if path is None:
        raise SchemaMismatch(f"no table {name}")
    return _point(spark, name, path)
