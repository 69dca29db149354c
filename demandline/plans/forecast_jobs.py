"""Forecast jobs over a planning extract folder.

Each function takes a Spark session and the folder holding the extract tables
(``resb.parquet``, ``vbak.parquet`` ...) and returns a DataFrame. Jobs that
maintain a stored table write it under the session's shared work folder and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandline.functions import calendar as cal
from demandline.operators import forecast, production, quality, sales
from demandline.params import EXTRACT_RUN, PlanningRun
from demandline.schemas import FORECAST_KEY, QTY, month_column, month_label
from demandline.sources import parts, sinks
from demandline.sources.tables import Extract

FORECAST_INPUTS = ("resb", "vbak", "vbap", "vbup", "vbep", "lips", "likp")


def compute_forecast(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN, combine: str = "overwrite") -> DataFrame:
    x = Extract(spark, folder)
    return forecast.demand_forecast(x.resb, x.sales_tables(), run.as_of, run.run_ts, run.months, combine)


def refresh_forecast(
    spark: SparkSession, folder: str, target: str, run: PlanningRun = EXTRACT_RUN, combine: str = "overwrite"
) -> DataFrame:
    """Full refresh of the forecast table at ``target`` in one write.

    Refuses a target that overlaps an input table. Returns the new contents.
    """
    x = Extract(spark, folder)
    df = compute_forecast(spark, folder, run, combine)
    return sinks.replace_table(df, target, x.input_paths(*FORECAST_INPUTS))


def demand_forecast(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Monthly open-demand forecast (sales replace production), refreshed in the work folder."""
    return refresh_forecast(spark, folder, sinks.table_root(spark, "demand_forecast"), run)


def demand_forecast_summed(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """The forecast with production added to open sales before the clamp."""
    return refresh_forecast(spark, folder, sinks.table_root(spark, "demand_forecast_summed"), run, combine="sum")


def demand_forecast_short_horizon(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """The forecast for a six-month horizon: seven buckets, shorter seed window."""
    return compute_forecast(spark, folder, run.with_months(6))


def forecast_merge_refresh(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Merge the recomputed forecast into the stored one, writing only the parts in which a key changed."""
    table = parts.PartedTable(spark, f"{sinks.work_dir(spark)}/tables/demand_forecast_parts/{run.months}", FORECAST_KEY)
    return merge_forecast(table, compute_forecast(spark, folder, run), run, Extract(spark, folder).input_paths(*FORECAST_INPUTS))


def merge_forecast(table: parts.PartedTable, new: DataFrame, run: PlanningRun, inputs=()) -> DataFrame:
    """Make ``table`` hold the forecast ``new`` and return its contents.

    Keys that are no longer seeded go, new ones come, and changed cells are updated. The load
    time is one for the whole table, so it is set when the table is read and changes no part.
    """
    table.refresh(new.drop("TIMESTAMP"), inputs)
    return table.read().withColumn("TIMESTAMP", forecast.timestamp_literal(run.run_ts))


def forecast_long(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """The forecast as one row per key and bucket with the month's first day."""
    return forecast.forecast_long(compute_forecast(spark, folder, run), run.as_of, run.months)


def forecast_by_location_month(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Forecast open demand per plant and bucket, with the number of keys behind it."""
    totals = forecast.month_totals(compute_forecast(spark, folder, run), ["location"], run.as_of, run.months)
    return totals.drop("month_start")


def forecast_by_demand_type_month(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Forecast open demand per demand type and month, with the keys behind it.

    Puts demand types (make-to-order against make-to-stock, for example) side
    by side month by month.
    """
    return forecast.month_totals(compute_forecast(spark, folder, run), ["demand_type"], run.as_of, run.months)


def forecast_by_material_month(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Forecast open demand per material and bucket across plants and demand types."""
    totals = forecast.month_totals(compute_forecast(spark, folder, run), ["material"], run.as_of, run.months)
    return totals.drop("month_start", "keys")


def top_open_demand_materials(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN, top: int = 10) -> DataFrame:
    """Per plant, the materials with the most forecast open demand over the horizon."""
    horizon = sum((F.coalesce(month_column(n), F.lit(0)) for n in range(run.months + 1)), F.lit(0))
    totals = (
        compute_forecast(spark, folder, run).withColumnsRenamed(dict(zip(FORECAST_KEY, forecast.LONG_KEY)))
        .groupBy("location", "material").agg(F.sum(horizon).alias("total"))
        .where(F.col("total") > 0)
    )
    order = Window.partitionBy("location").orderBy(F.col("total").desc(), F.col("material").asc_nulls_last())
    return totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "location", "rank", "material", F.col("total").cast(QTY).alias("total")
    )


def sales_only_keys(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Open sales demand whose key no production requirement seeds."""
    x = Extract(spark, folder)
    keys = production.forecast_keys(x.resb, run.as_of, run.months)
    return quality.sales_only_keys(keys, x.sales_tables(), run.as_of, run.months)


def demand_components(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Production and open sales per seed key and month under both combining rules."""
    x = Extract(spark, folder)
    return forecast.demand_components(x.resb, x.sales_tables(), run.as_of, run.months)


def forecast_month_calendar(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """The forecast's buckets: label, date range and the open requirement lines in each."""
    x = Extract(spark, folder)
    rows = [
        (n, month_label(n), cal.bucket_first_day(run.as_of, n), cal.bucket_last_day(run.as_of, n))
        for n in range(run.months + 1)
    ]
    buckets = spark.createDataFrame(rows, "bucket int, label string, first_day date, last_day date")
    lines = (
        production.requirement_month_buckets(x.resb, run.as_of, run.months)
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("lines"))
    )
    return buckets.join(lines, "bucket", "left").select(
        "bucket", "label", "first_day", "last_day", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")
    )


def forecast_keys(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return production.forecast_keys(Extract(spark, folder).resb, run.as_of, run.months)


def forecast_skeleton(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    keys = production.forecast_keys(Extract(spark, folder).resb, run.as_of, run.months)
    return forecast.forecast_skeleton(keys, run.run_ts, run.months)


def scan_requirements(spark: SparkSession, folder: str) -> DataFrame:
    return Extract(spark, folder).resb


def open_requirements(spark: SparkSession, folder: str) -> DataFrame:
    return production.open_requirements(Extract(spark, folder).resb)


def requirement_month_buckets(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return production.requirement_month_buckets(Extract(spark, folder).resb, run.as_of, run.months)


def production_backlog(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return production.production_backlog(Extract(spark, folder).resb, run.as_of)


def production_monthly(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return production.production_monthly(Extract(spark, folder).resb, run.as_of, run.months)


def production_forecast_wide(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return production.production_forecast_wide(Extract(spark, folder).resb, run.as_of, run.months)


def requirement_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected requirement lines with their reason, written to a quarantine table."""
    x = Extract(spark, folder)
    rejected = production.requirement_exclusions(x.resb)
    return sinks.replace_table(
        rejected, sinks.table_root(spark, "quarantine/requirement_exclusions"), x.input_paths("resb")
    )


def overdue_requirements(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return production.overdue_requirements(Extract(spark, folder).resb, run.as_of)


def duplicate_requirement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_requirement_lines(Extract(spark, folder).table("resb"))


def open_schedule_lines(spark: SparkSession, folder: str) -> DataFrame:
    x = Extract(spark, folder)
    return sales.open_schedule_lines(x.vbak, x.vbap, x.vbup, x.vbep)


def schedule_line_month_buckets(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    x = Extract(spark, folder)
    return sales.schedule_line_month_buckets(x.vbak, x.vbap, x.vbup, x.vbep, run.as_of, run.months)


def delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    x = Extract(spark, folder)
    return sales.delivery_lines(x.lips, x.likp)


def delivered_quantity(spark: SparkSession, folder: str) -> DataFrame:
    x = Extract(spark, folder)
    return sales.delivered_quantity(x.lips, x.likp)


def attach_delivered(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    x = Extract(spark, folder)
    lines = sales.schedule_line_month_buckets(x.vbak, x.vbap, x.vbup, x.vbep, run.as_of, run.months)
    return sales.attach_delivered(lines, sales.delivered_quantity(x.lips, x.likp)).select(
        "vbeln", "posnr", "etenr", "werks", "matnr", "bedae", "bucket", "wmeng", "delivered"
    )


def distinct_schedule_quantities(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    x = Extract(spark, folder)
    lines = sales.schedule_line_month_buckets(x.vbak, x.vbap, x.vbup, x.vbep, run.as_of, run.months, keep_multiplicity=False)
    return sales.distinct_schedule_quantities(lines)


def net_open_quantity(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    x = Extract(spark, folder)
    lines = sales.schedule_line_month_buckets(x.vbak, x.vbap, x.vbup, x.vbep, run.as_of, run.months, keep_multiplicity=False)
    return sales.net_open_quantity(sales.distinct_schedule_quantities(lines), sales.delivered_quantity(x.lips, x.likp))


def sales_backlog(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return sales.sales_backlog(Extract(spark, folder).sales_tables(), run.as_of)


def sales_monthly(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return sales.sales_monthly(Extract(spark, folder).sales_tables(), run.as_of, run.months)


def combine_demand(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    x = Extract(spark, folder)
    return forecast.combine_demand(x.resb, x.sales_tables(), run.as_of, run.months)


def clamp_negative_sales(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    x = Extract(spark, folder)
    return forecast.clamp_negative_sales(sales.open_sales(x.sales_tables(), run.as_of, run.months))


def overdue_schedule_lines(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    x = Extract(spark, folder)
    return sales.overdue_schedule_lines(x.vbak, x.vbap, x.vbup, x.vbep, run.as_of)


def orphan_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lines without a header, written to a quarantine table."""
    x = Extract(spark, folder)
    orphans = quality.orphan_delivery_lines(x.lips, x.likp)
    return sinks.replace_table(
        orphans, sinks.table_root(spark, "quarantine/orphan_delivery_lines"), x.input_paths("lips", "likp")
    )


def orphan_sales_items(spark: SparkSession, folder: str) -> DataFrame:
    x = Extract(spark, folder)
    return quality.orphan_sales_items(x.vbak, x.vbap, x.vbup)


def over_delivered_items(spark: SparkSession, folder: str) -> DataFrame:
    x = Extract(spark, folder)
    return quality.over_delivered_items(x.vbap, x.lips, x.likp)


def shared_delivered_totals(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return quality.shared_delivered_totals(Extract(spark, folder).sales_tables(), run.as_of, run.months)


def multi_bucket_netted_items(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    return quality.multi_bucket_netted_items(Extract(spark, folder).sales_tables(), run.as_of, run.months)


def late_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_delivery_lines(Extract(spark, folder).lips)


def duplicate_delivery_headers(spark: SparkSession, folder: str) -> DataFrame:
    x = Extract(spark, folder)
    return quality.duplicate_delivery_headers(x.likp, x.lips)


def untidy_codes(spark: SparkSession, folder: str) -> DataFrame:
    x = Extract(spark, folder)
    return quality.untidy_codes({name: x.table(name) for name in quality.CODE_COLUMNS})


def approx_distinct_materials_by_location(spark: SparkSession, folder: str) -> DataFrame:
    from demandline.operators import approx

    return approx.approx_distinct_materials_by_location(Extract(spark, folder).table("resb", ["werks", "matnr"]))


def approx_open_requirement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from demandline.operators import approx

    return approx.approx_open_requirement_quantiles(Extract(spark, folder).resb)
