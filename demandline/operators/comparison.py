"""Reports on stored results: what moved between two forecasts, and the state of each plant."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandline.functions import calendar as cal
from demandline.functions.quantities import qty, zero_qty
from demandline.operators.forecast import LONG_KEY
from demandline.schemas import FORECAST_KEY, month_column


def forecast_changes(old: DataFrame, old_date: date, new: DataFrame, new_date: date, months: int = 18) -> DataFrame:
    """Cells that differ between two wide forecasts, over the calendar months that both cover.

    A current month also holds what is overdue. So for the first common month the cells of each forecast
    up to that month are added up. A key that one forecast lacks counts as 0 there. The
    forecasts, which hold a key once, meet as wide rows in a join where null key parts match; only then do
    months become rows. So a task sorts one row a key, and never holds a key's months apart.
    """
    first = cal.month_start(max(old_date, new_date))
    last = cal.bucket_month_start(min(old_date, new_date), months)
    common = [m for n in range(months + 1) if (m := cal.bucket_month_start(first, n)) <= last] or [first]

    def side(wide: DataFrame, as_of: date, name: str) -> DataFrame:
        def cell(month: date) -> Column:
            buckets = [n for n in range(months + 1) if (m := cal.bucket_month_start(as_of, n)) <= last and max(m, first) == month]
            return qty(sum((F.coalesce(month_column(n), zero_qty()) for n in buckets), zero_qty()))

        return wide.select(
            *[F.col(a).alias(f"{name}_{b}") for a, b in zip(FORECAST_KEY, LONG_KEY)],
            F.array(*[cell(m) for m in common]).alias(name),
        )

    same_key = reduce(and_, [F.col(f"previous_{k}").eqNullSafe(F.col(f"current_{k}")) for k in LONG_KEY])
    nothing = F.array(*[zero_qty() for _ in common])
    status = F.when(F.col("current").isNull(), "removed").when(F.col("previous").isNull(), "added").otherwise("kept")
    cells = F.arrays_zip(
        F.array(*[F.lit(m) for m in common]).alias("month_start"),
        F.coalesce("previous", nothing).alias("previous"),
        F.coalesce("current", nothing).alias("current"),
    )
    return (
        side(old, old_date, "previous").join(side(new, new_date, "current"), same_key, "full")
        .select(
            *[F.coalesce(f"previous_{k}", f"current_{k}").alias(k) for k in LONG_KEY],
            status.alias("key_status"), F.inline(cells).alias("month_start", "previous", "current"),
        )
        .where(F.col("previous") != F.col("current"))
        .select(*LONG_KEY, "month_start", "previous", "current", qty(F.col("current") - F.col("previous")).alias("change"), "key_status")
    )


def plant_status(forecast: DataFrame, balance: DataFrame, as_of: date, months: int = 18) -> DataFrame:
    """Per plant: forecast keys, demand due now and later, materials in the projection, and how many run short."""
    later = sum((F.col(month_column(n)) for n in range(1, months + 1)), zero_qty())
    demand = forecast.groupBy(F.col(FORECAST_KEY[0]).alias("location")).agg(
        F.count(F.lit(1)).alias("forecast_keys"),
        F.sum(month_column(0)).alias("due_now"),
        F.sum(later).alias("due_later"),
        F.lit(0).alias("materials"),
        F.lit(0).alias("short_materials"),
    )
    # Materials are grouped first, so a plant's rows meet only after they are reduced.
    materials = balance.where(F.col("z_date") >= F.lit(as_of)).groupBy("location", "material").agg(
        F.coalesce(F.max(F.col("z_end") < 0), F.lit(False)).alias("short")
    )
    stock = materials.groupBy("location").agg(
        F.lit(0).alias("forecast_keys"), zero_qty().alias("due_now"), zero_qty().alias("due_later"),
        F.count("material").alias("materials"),
        F.count_if(F.col("short") & F.col("material").isNotNull()).alias("short_materials"),
    )
    return demand.unionByName(stock).groupBy("location").agg(
        F.sum("forecast_keys").alias("forecast_keys"),
        qty(F.sum("due_now")).alias("due_now"),
        qty(F.sum("due_later")).alias("due_later"),
        F.sum("materials").alias("materials"),
        F.sum("short_materials").alias("short_materials"),
    )
