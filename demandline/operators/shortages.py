"""Shortage reports over the rolled line of balance.

All reports start from :func:`demandline.operators.balance.balance_days`: one
row per known material, location and day on or after the planning date, with
the rolled opening and closing balance. A NULL balance is unknown, never a
shortage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandline.functions.quantities import qty
from demandline.operators.balance import KEY, balance_days


def shortage_days(lob: DataFrame, as_of: date) -> DataFrame:
    """Every key and day projected to close below zero stock."""
    return balance_days(lob, as_of).where(F.col("z_end") < 0)


def first_shortage(lob: DataFrame, as_of: date) -> DataFrame:
    """The first shortage day per key, its closing balance, and the number of shortage days."""
    short = shortage_days(lob, as_of)
    return short.groupBy(*KEY).agg(
        F.min("z_date").alias("first_date"),
        F.min_by("z_end", "z_date").alias("first_end"),
        F.count(F.lit(1)).alias("shortage_days"),
    )


def shortage_windows(lob: DataFrame, as_of: date) -> DataFrame:
    """Maximal runs of consecutive shortage days per key, with their depth.

    Consecutive days minus their rank within the key are constant along a run
    (the gaps-and-islands rule), so runs are found by one window over the
    shortage days and one aggregation, with no self join.
    """
    short = shortage_days(lob, as_of)
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy("z_date"))
    islands = short.withColumn("run", F.date_sub(F.col("z_date"), rank))
    return (
        islands.groupBy(*KEY, "run")
        .agg(
            F.min("z_date").alias("start_date"),
            F.max("z_date").alias("end_date"),
            F.min("z_end").alias("lowest"),
        )
        .select(
            *KEY, "start_date", "end_date",
            (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
            qty("lowest").alias("lowest"),
        )
    )


def balance_summary(lob: DataFrame, as_of: date) -> DataFrame:
    """Per key: horizon, known days, lowest balance and its first date, closing balance at the end."""
    days = balance_days(lob, as_of)
    lowest_first = F.struct(F.col("z_end"), F.col("z_date"))
    return (
        days.groupBy(*KEY)
        .agg(
            F.min("z_date").alias("first_date"),
            F.max("z_date").alias("last_date"),
            F.count(F.lit(1)).alias("days"),
            F.count("z_end").alias("known_days"),
            F.min(F.when(F.col("z_end").isNotNull(), lowest_first)).alias("low"),
            F.max_by("z_end", "z_date").alias("last_end"),
        )
        .select(
            *KEY, "first_date", "last_date", "days", "known_days",
            qty("low.z_end").alias("lowest"),
            F.col("low.z_date").alias("lowest_date"),
            qty("last_end").alias("last_end"),
        )
    )


def balance_by_location_day(lob: DataFrame, as_of: date) -> DataFrame:
    """Per plant and day: materials, how many have a known balance, how many are short, total stock."""
    days = balance_days(lob, as_of)
    return days.groupBy("location", "z_date").agg(
        F.count(F.lit(1)).alias("materials"),
        F.count("z_end").alias("known"),
        F.count(F.when(F.col("z_end") < 0, F.lit(1))).alias("short"),
        qty(F.sum("z_end")).alias("total_end"),
    )


def projection_coverage(lob: DataFrame, as_of: date) -> DataFrame:
    """Per plant: material series in the projection, how many stay known to their
    last day, and that share.

    A series is a material and location with days on or after the planning
    date. Its balance is known to the end when every one of its days has a
    known closing balance (an unknown day makes all later ones unknown).
    """
    summary = balance_summary(lob, as_of)
    covered = F.count(F.when(F.col("known_days") == F.col("days"), F.lit(1)))
    return (
        summary.groupBy("location")
        .agg(F.count(F.lit(1)).alias("series"), covered.alias("covered"))
        .withColumn("share", (F.col("covered") / F.col("series")).cast("double"))
    )
