"""Reads of tables stored as several files: every file must hold the needed columns."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from demandline.sources.tables import Extract


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="demandline-tables-test-")


def test_a_file_with_another_type_fails(spark, sf001, folder):
    table = Extract(spark, sf001).lob_days
    path = f"{folder}/lob_days.parquet"
    table.coalesce(1).write.parquet(path)
    table.withColumn("z_date", F.col("z_date").cast("string")).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(Exception, match="z_date|convert"):
        Extract(spark, folder).lob_days.collect()


def test_null_columns_are_not_missing_columns(spark, sf001, folder):
    table = Extract(spark, sf001).lob_days.limit(5)
    path = f"{folder}/lob_days.parquet"
    for rows in (table, table.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema])):
        rows.coalesce(1).write.mode("append").parquet(path)
    assert Extract(spark, folder).lob_days.count() == 10
