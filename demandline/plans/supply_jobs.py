"""Supply jobs over a planning extract folder: what can be delivered when, and what to order or move."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandline.functions import calendar as cal
from demandline.operators import receipts, supply
from demandline.params import EXTRACT_RUN, PlanningRun
from demandline.sources.tables import Extract


def open_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The order backlog by schedule line, after deliveries."""
    return supply.open_order_lines(Extract(spark, folder).sales_tables())


def requirement_supply_dates(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """The missing-parts list: when each open requirement can be supplied."""
    x = Extract(spark, folder)
    return supply.requirement_supply_dates(x.resb, x.lob_days, run.as_of)


def order_completion_dates(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """When each open customer order can be delivered in full."""
    x = Extract(spark, folder)
    return supply.order_completion_dates(x.sales_tables(), x.resb, x.lob_days, run.as_of)


def demand_driven_balance(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Stock rolled forward against open requirements and orders."""
    x = Extract(spark, folder)
    return supply.demand_driven_balance(x.sales_tables(), x.resb, x.lob_days, run.as_of)


def delivery_performance(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """How reliably each customer was served, month by month."""
    return supply.delivery_performance(Extract(spark, folder).sales_tables(), run.as_of)


def order_intake_forecast(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Expected orders per material for the forecast's months, and for the last six months as a test."""
    x = Extract(spark, folder)
    this_month = cal.month_start(run.as_of)
    last, tested = (cal.month_end(cal.add_months(this_month, -n)) for n in (1, 7))
    expected = supply.order_intake_forecast(x.vbak, x.vbap, last, this_month, run.months + 1)
    test = supply.order_intake_forecast(x.vbak, x.vbap, tested, cal.add_months(this_month, -6), 6, known_to=last)
    return expected.unionByName(test)


def replenishment_proposals(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """What to order, and for which day."""
    return receipts.replenishment_proposals(Extract(spark, folder).lob_days, run.as_of)


def available_to_promise(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """How much can be promised to new orders on each day."""
    return receipts.available_to_promise(Extract(spark, folder).lob_days, run.as_of)


def receipt_rescheduling(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Planned receipts to move or cancel."""
    return receipts.receipt_rescheduling(Extract(spark, folder).lob_days, run.as_of)


def late_receipt_scenarios(spark: SparkSession, folder: str, run: PlanningRun = EXTRACT_RUN) -> DataFrame:
    """Shortages if all receipts come one, two or four weeks late."""
    return receipts.late_receipt_scenarios(Extract(spark, folder).lob_days, run.as_of)
