"""Schema-checked reads of the planning extract.

Parquet files carry their own schema. Reading them with a declared schema alone
would silently turn a missing or renamed column into NULLs, so each read checks
the stored type of every needed column against the declared one and fails on a
difference; after that check the stored columns are exactly the declared ones.
A table of several files is also searched for files that lack a needed column
(:func:`check_files`). The table's files are listed once per read (on a large table the listing, not
the footer, is the cost), and selecting the needed columns up front lets
Catalyst prune the scan to them.
"""

from __future__ import annotations

from collections.abc import Iterable

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from demandline import schemas


class SchemaMismatch(ValueError):
    """A source table lacks a needed column or stores it with another type."""


def check_schema(stored: StructType, declared: StructType, columns: Iterable[str]) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    declared_types = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name in columns:
        if name not in stored_types:
            problems.append(f"missing column {name!r}")
        elif stored_types[name] != declared_types[name]:
            problems.append(
                f"column {name!r} is {stored_types[name].simpleString()}, "
                f"expected {declared_types[name].simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


#: For each type, a value that no extract holds. It stands in for a column that a file lacks.
ABSENT = {
    "string": "'\U0010FFFF absent'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "date": "DATE'0001-02-03'",
    "timestamp": "TIMESTAMP'0001-02-03 04:05:06'",
    "decimal(18,3)": "CAST('-999999999999999.999' AS DECIMAL(18,3))",
}


def check_files(stored: DataFrame, path: str, schema: StructType, columns: Iterable[str]) -> None:
    """Raise :class:`SchemaMismatch` if a file of the table at ``path`` lacks one of ``columns``.

    ``stored`` is the opened table. Spark takes a table's schema from one of its files and reads a
    column that another file lacks as NULL. Here such a column gets a default that no row
    holds, and the rows with that default are looked for. The filter is pushed to the scan, where the
    statistics of complete files rule them out, so only footers are read. Timestamps may be
    stored without statistics and are looked for apart, so they never hinder the skipping.
    """
    if len(stored.inputFiles()) < 2:
        return
    fields = [schema[c] for c in columns]
    searches = []
    for group in ([f for f in fields if f.dataType != TimestampType()], [f for f in fields if f.dataType == TimestampType()]):
        if group:
            default = {f.name: ABSENT[f.dataType.simpleString()] for f in group}
            declared = StructType([StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": default[f.name]}) for f in group])
            absent = reduce(or_, [F.col(c) == F.expr(value) for c, value in default.items()])
            searches.append(stored.sparkSession.read.schema(declared).parquet(path).where(absent).select("_metadata.file_path"))
    found = reduce(DataFrame.unionByName, searches).first()
    if found:
        raise SchemaMismatch(f"{found[0]} lacks one of the columns {[f.name for f in fields]}")


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read a Parquet table with a declared schema, keeping ``columns``.

    Raises :class:`SchemaMismatch` when a needed column is missing or stored
    with another type.
    """
    return checked_columns(spark.read.parquet(path), path, schema, columns)


def checked_columns(
    stored: DataFrame, path: str, schema: StructType, columns: Iterable[str] | None = None
) -> DataFrame:
    """``columns`` of the table opened from ``path``, after checking them against ``schema`` in every file."""
    needed = list(columns) if columns is not None else [f.name for f in schema.fields]
    unknown = [c for c in needed if c not in schema.fieldNames()]
    if unknown:
        raise SchemaMismatch(f"columns not in the declared schema: {unknown}")
    check_schema(stored.schema, schema, needed)
    check_files(stored, path, schema, needed)
    return stored.select(*needed)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(
    spark: SparkSession, folder: str, name: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read extract table ``name`` from ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name), schemas.TABLES[name], columns)


class Extract:
    """The tables of one planning extract folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def table(self, name: str, columns: Iterable[str] | None = None) -> DataFrame:
        """Table ``name`` with its declared types; its files are listed once per extract."""
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(self.path(name))
        return checked_columns(self._opened[name], self.path(name), schemas.TABLES[name], columns)

    @property
    def resb(self) -> DataFrame:
        return self.table("resb", schemas.RESB_FORECAST_COLUMNS)

    @property
    def vbak(self) -> DataFrame:
        return self.table("vbak")

    @property
    def vbap(self) -> DataFrame:
        return self.table("vbap")

    @property
    def vbup(self) -> DataFrame:
        return self.table("vbup")

    @property
    def vbep(self) -> DataFrame:
        return self.table("vbep")

    @property
    def lips(self) -> DataFrame:
        return self.table("lips")

    @property
    def likp(self) -> DataFrame:
        return self.table("likp")

    @property
    def lob_days(self) -> DataFrame:
        return self.table("lob_days")

    def sales_tables(self) -> "SalesTables":
        from demandline.operators.sales import SalesTables

        return SalesTables(self.vbak, self.vbap, self.vbup, self.vbep, self.lips, self.likp)

    def input_paths(self, *names: str) -> list[str]:
        return [self.path(n) for n in names]
