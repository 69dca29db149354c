"""Joins of tables that are small as files but large in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sorted_side(df: DataFrame) -> DataFrame:
    """``df`` as a side of a sort-merge join, never copied whole to every executor.

    Spark judges a table by the size of its files. Document numbers and status codes are stored in one or two
    bytes a row and take over a hundred in the hash table of a broadcast join, which can't spill.
    """
    return df.hint("merge")
