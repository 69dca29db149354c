"""Line-of-balance jobs over a planning extract folder.

Each function takes a Spark session and the folder holding ``lob_days.parquet``
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandline.operators import balance, quality, shortages
from demandline.params import EXTRACT_RUN, PlanningRun
from demandline.sources import sinks
from demandline.sources.tables import Extract, read_table
from demandline.schemas import LOB_DAYS


def roll_forward(
    spark: SparkSession, source: str, target: str, run: PlanningRun = EXTRACT_RUN
) -> DataFrame:
    """Recompute the projection table at ``source`` and write it as a new
    snapshot under ``target`` in one write.

    The target may not overlap the source. The write fails, leaving no
    snapshot, if a previous day holds conflicting closing balances. Returns the
    written table.
    """
    lob = read_table(spark, source, LOB_DAYS)
    return sinks.replace_table(balance.line_of_balance(lob, run.as_of), target, [source])


def line_of_balance(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """The rolled projection table, written to a new snapshot in the work folder."""
    x = Extract(spark, folder)
    return roll_forward(spark, x.path("lob_days"), sinks.table_root(spark, "line_of_balance"), run)


def _lob(spark: SparkSession, folder: str) -> DataFrame:
    return Extract(spark, folder).lob_days


def running_balance(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return balance.running_balance(_lob(spark, folder), run.as_of).select(
        "material", "location", "z_date", "net", "z_start", "z_end"
    )


def scan_balance_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _lob(spark, folder)


def anchor_balance(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return balance.anchor_balance(_lob(spark, folder), run.as_of)


def closing_balance(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return balance.closing_balance(_lob(spark, folder), run.as_of)


def opening_balance(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return balance.opening_balance(_lob(spark, folder), run.as_of)


def stored_balance_conflicts(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Validation: days whose previous day stores conflicting closing balances."""
    return balance.stored_balance_conflicts(_lob(spark, folder), run.as_of)


def prior_day_closing(spark: SparkSession, folder: str) -> DataFrame:
    return balance.prior_day_closing(_lob(spark, folder))


def balance_conflicts(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return balance.balance_conflicts(_lob(spark, folder), run.as_of)


def projection_dates(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return (
        _lob(spark, folder).where(F.col("z_date") > F.lit(run.as_of))
        .select("z_date").distinct().orderBy("z_date")
    )


def daily_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return balance.daily_net_flow(_lob(spark, folder))


def shortage_days(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return shortages.shortage_days(_lob(spark, folder), run.as_of)


def first_shortage(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return shortages.first_shortage(_lob(spark, folder), run.as_of)


def shortage_windows(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return shortages.shortage_windows(_lob(spark, folder), run.as_of)


def balance_summary(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return shortages.balance_summary(_lob(spark, folder), run.as_of)


def balance_projection_coverage(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Per plant, the share of material series whose balance stays known to the end."""
    return shortages.projection_coverage(_lob(spark, folder), run.as_of)


def balance_by_location_day(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return shortages.balance_by_location_day(_lob(spark, folder), run.as_of)


def balance_gaps(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return balance.balance_gaps(_lob(spark, folder), run.as_of)


def balance_null_flows(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return balance.balance_null_flows(_lob(spark, folder), run.as_of)


def duplicate_balance_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_balance_rows(_lob(spark, folder))
