"""What to order, promise and move, from the rolled line of balance.

All reports look at each material and plant once per calendar day (:func:`lowest_days`), so their
windows hold a few hundred rows however many copies the projection has.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demandline.functions.quantities import qty, zero_qty
from demandline.operators.balance import DAY_KEY, KEY, running_balance


def _by_day() -> WindowSpec:
    return Window.partitionBy(*KEY).orderBy("z_date")


def lowest_days(lob: DataFrame, as_of: date, tie: Column | None = None) -> DataFrame:
    """The rolled balance of each known material, plant and day: of differing rows the one with the lowest known ``z_end``.

    Among those, the one with the smallest ``tie`` counts. ``forecasted`` and ``in_transit`` are that row's. Reading a
    balance fails where the roll-forward fails. Days without a known balance are left out.
    """
    tie = F.lit(0) if tie is None else tie
    row = F.struct("z_end", tie.alias("tie"), "forecasted", "in_transit")
    rows = running_balance(lob, as_of).where(F.col("material").isNotNull() & F.col("location").isNotNull() & F.col("z_end").isNotNull())
    return rows.groupBy(*DAY_KEY).agg(F.min(row).alias("row")).select(*DAY_KEY, "row.z_end", "row.forecasted", "row.in_transit")


def replenishment_proposals(lob: DataFrame, as_of: date) -> DataFrame:
    """The smallest extra receipts, each as late as possible, that keep every known balance from falling below zero."""
    total = F.greatest(F.max(-F.col("z_end")).over(_by_day()), zero_qty())
    days = lowest_days(lob, as_of).withColumn("total", qty(total))
    return (
        days.withColumn("quantity", qty(F.col("total") - F.coalesce(F.lag("total").over(_by_day()), zero_qty())))
        .where(F.col("quantity") > 0).select(*DAY_KEY, "quantity", "total")
    )


def available_to_promise(lob: DataFrame, as_of: date) -> DataFrame:
    """How much can be taken out on each day without making that or a later balance negative."""
    backwards = Window.partitionBy(*KEY).orderBy(F.col("z_date").desc())
    lowest = F.greatest(F.min("z_end").over(backwards), zero_qty())
    return lowest_days(lob, as_of).select(*DAY_KEY, "z_end", qty(lowest).alias("available"))


def receipt_rescheduling(lob: DataFrame, as_of: date) -> DataFrame:
    """Planned receipts that are needed earlier or later than planned, or not at all.

    Without any planned receipt, stock falls to new lows on certain days. A receipt is needed on the first day whose
    low is deeper than all earlier receipts together. Sorted by depth, that is the nearest deeper low, which
    one window finds.
    """
    planned = F.greatest("forecasted", zero_qty())
    days = lowest_days(lob, as_of, F.col("forecasted")).withColumn("planned", planned)
    days = days.withColumn("so_far", F.sum("planned").over(_by_day())).withColumn("bare", F.col("z_end") - F.col("so_far"))
    days = days.withColumn("low", F.min("bare").over(_by_day().rowsBetween(Window.unboundedPreceding, -1)))
    deeper = days.where(F.col("low").isNull() | (F.col("bare") < F.col("low"))).select(
        *KEY, F.col("bare").alias("depth"), F.lit(1).alias("is_low"), F.col("z_date").alias("low_on"),
        F.lit(None).cast("date").alias("z_date"), F.lit(None).cast("decimal(18,3)").alias("quantity"),
    )
    receipts = days.where(F.col("planned") > 0).select(
        *KEY, (F.col("planned") - F.col("so_far")).alias("depth"), F.lit(0).alias("is_low"), F.lit(None).cast("date").alias("low_on"),
        "z_date", qty("forecasted").alias("quantity"),
    )
    by_depth = Window.partitionBy(*KEY).orderBy("depth", "is_low").rowsBetween(Window.unboundedPreceding, 0)
    needed = deeper.unionByName(receipts).withColumn("needed_on", F.last("low_on", ignorenulls=True).over(by_depth))
    action = F.when(F.col("needed_on").isNull(), "cancel").when(F.col("needed_on") < F.col("z_date"), "earlier").otherwise("later")
    return needed.where((F.col("is_low") == 0) & ~F.col("needed_on").eqNullSafe(F.col("z_date"))).select(
        *DAY_KEY, "quantity", "needed_on", action.alias("action")
    )


def late_receipt_scenarios(lob: DataFrame, as_of: date, delays: tuple[int, ...] = (7, 14, 28)) -> DataFrame:
    """Materials that run short if all receipts from the planning date on come ``delays`` days late."""
    receipts = F.col("in_transit") + F.col("forecasted")
    days = lowest_days(lob, as_of, -receipts).withColumn("day", F.datediff("z_date", F.lit(as_of)))
    recent = lambda n: F.sum(receipts).over(Window.partitionBy(*KEY).orderBy("day").rangeBetween(1 - n, 0))
    days = days.withColumns({f"after_{n}": F.col("z_end") - recent(n) for n in delays})
    cases = F.array(*[F.struct(F.lit(n).alias("delay_days"), F.col(f"after_{n}").alias("late_end")) for n in delays])
    rows = days.select(*DAY_KEY, "z_end", F.explode(cases).alias("case")).select(*DAY_KEY, "z_end", "case.*")
    short = F.col("late_end") < 0
    return (
        rows.groupBy("delay_days", *KEY)
        .agg(
            F.min(F.when(short, F.col("z_date"))).alias("first_date"),
            F.count_if(short).alias("shortage_days"),
            qty(F.min("late_end")).alias("lowest"),
            F.min(F.when(F.col("z_end") < 0, F.col("z_date"))).alias("planned_first_date"),
        )
        .where(F.col("shortage_days") > 0)
    )
