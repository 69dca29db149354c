"""When stock and planned receipts can serve what is ordered and required.

Demand of a material and plant is served in order of its due date. Running totals are formed per
day first and continued within a day, so a hot material is spread over its days. Supply is
one short list of totals per material and plant, which every line of demand is compared with.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandline.functions.joins import sorted_side
from demandline.functions.quantities import qty, zero_qty
from demandline.operators import balance, production, sales
from demandline.operators.sales import ITEM, SalesTables
from demandline.schemas import QTY

STOCK_KEY = ["werks", "matnr"]
#: Demand without a due date comes after all other.
LAST_DAY = date(9999, 12, 31)


def _at_least_zero(c: Column | str) -> Column:
    return F.greatest(F.coalesce(F.col(c) if isinstance(c, str) else c, zero_qty()), zero_qty())


def item_deliveries(lips: DataFrame, likp: DataFrame) -> DataFrame:
    """Delivery lines whose delivery has a header, each line and header once: order item, quantity and goods issue date."""
    headers = likp.select("vbeln", "wadat_ist").distinct()
    lines = lips.select("vbeln", "posnr", "vgbel", "vgpos", "lfimg").distinct()
    return lines.join(sorted_side(headers), "vbeln").select(
        F.col("vgbel").alias("vbeln"), F.col("vgpos").alias("posnr"), F.coalesce("lfimg", zero_qty()).alias("lfimg"), "wadat_ist"
    )


def open_order_lines(t: SalesTables) -> DataFrame:
    """Schedule lines of open items that deliveries do not cover yet.

    An item's deliveries are used up by its lines in order of availability date, those without a
    date last. What is delivered beyond an item's lines reduces no other item.
    """
    lines = sales.open_schedule_lines(t.vbak, t.vbap, t.vbup, t.vbep, keep_multiplicity=False)
    delivered = item_deliveries(t.lips, t.likp).groupBy(*ITEM).agg(F.sum("lfimg").alias("delivered"))
    order = Window.partitionBy(*ITEM).orderBy(F.col("mbdat").asc_nulls_last(), "etenr")
    scheduled = F.sum(_at_least_zero("wmeng")).over(order)
    left = scheduled - _at_least_zero("delivered")
    return (
        lines.join(delivered, ITEM, "left")
        .withColumn("open_qty", qty(F.least(_at_least_zero("wmeng"), left)))
        .where(F.col("open_qty") > 0)
        .select(*ITEM, "etenr", *STOCK_KEY, "bedae", "mbdat", "wmeng", "open_qty")
    )


def unissued_requirements(resb: DataFrame) -> DataFrame:
    """Open requirement lines with a quantity still to issue, each line once."""
    return (
        production.open_requirements(resb).where(F.col("bdmng") > F.col("enmng")).distinct()
        .select("rsnum", "rspos", *STOCK_KEY, "bdter", qty(F.col("bdmng") - F.col("enmng")).alias("open_qty"))
    )


def supply_steps(lob: DataFrame, as_of: date) -> DataFrame:
    """Per plant and material, the days from the planning date on that bring supply to a new high.

    Supply is the stock on the planning date plus all receipts since. ``steps`` lists (day, total) in order;
    a series has one entry per calendar day at most.
    """
    rows = lob.where(F.col("z_date") >= F.lit(as_of)).distinct()
    value = lambda c: F.coalesce(F.col(c), zero_qty())
    stock = F.when(F.col("z_date") == F.lit(as_of), value("start_actual")).otherwise(zero_qty())
    daily = rows.groupBy(F.col("location").alias("werks"), F.col("material").alias("matnr"), "z_date").agg(
        F.sum(stock + value("in_transit") + value("forecasted")).alias("received")
    )
    order = Window.partitionBy(*STOCK_KEY).orderBy("z_date")
    totals = daily.withColumn("total", F.sum("received").over(order))
    before = F.max("total").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        totals.withColumn("before", before).where(F.col("before").isNull() | (F.col("total") > F.col("before")))
        .groupBy(*STOCK_KEY).agg(F.sort_array(F.collect_list(F.struct(F.col("z_date").alias("day"), "total"))).alias("steps"))
    )


def first_supplied(need: str) -> Column:
    """The first day of ``steps`` whose total reaches ``need``."""
    return F.get(F.filter("steps", lambda s: s["total"] >= F.col(need)), F.lit(0))["day"]


def _needed_before(demand: DataFrame, due: str) -> DataFrame:
    """Per plant, material and due date: what is needed on all earlier days, and with that day's."""
    days = demand.groupBy(*STOCK_KEY, due).agg(F.sum("open_qty").alias("of_day"))
    with_day = F.sum("of_day").over(Window.partitionBy(*STOCK_KEY).orderBy(due))
    return days.select(*STOCK_KEY, due, (with_day - F.col("of_day")).alias("earlier"), with_day.alias("with_day"))


def suppliable_requirements(resb: DataFrame) -> DataFrame:
    """Requirements that name a plant, a material and a due date, and so can be set against stock."""
    return unissued_requirements(resb).where(F.col("werks").isNotNull() & (F.col("matnr") != "") & F.col("bdter").isNotNull())


def requirement_supply_dates(resb: DataFrame, lob: DataFrame, as_of: date) -> DataFrame:
    """The day on which each open requirement can be supplied, and how late that is.

    Requirements of a plant and material are served by due date, then by number.
    """
    lines = suppliable_requirements(resb)
    of_day = Window.partitionBy(*STOCK_KEY, "bdter").orderBy("rsnum", "rspos")
    return (
        lines.join(_needed_before(lines, "bdter"), [*STOCK_KEY, "bdter"])
        .withColumn("need", F.col("earlier") + F.sum("open_qty").over(of_day))
        .join(supply_steps(lob, as_of), STOCK_KEY, "left")
        .withColumn("supply_date", first_supplied("need"))
        .select(
            "rsnum", "rspos", *STOCK_KEY, "bdter", "open_qty", "supply_date",
            F.when(F.col("supply_date").isNotNull(), F.greatest(F.datediff("supply_date", "bdter"), F.lit(0))).alias("days_late"),
        )
    )


def order_completion_dates(t: SalesTables, resb: DataFrame, lob: DataFrame, as_of: date) -> DataFrame:
    """When each open order can be delivered in full, after all demand that is due no later than its lines."""
    due = F.coalesce("mbdat", F.lit(LAST_DAY)).alias("due")
    lines = open_order_lines(t).select("vbeln", *STOCK_KEY, "mbdat", due, "open_qty")
    demand = lines.select(*STOCK_KEY, "due", "open_qty").unionByName(
        suppliable_requirements(resb).select(*STOCK_KEY, F.col("bdter").alias("due"), "open_qty")
    )
    known = demand.where(F.col("werks").isNotNull() & F.col("matnr").isNotNull())
    supplied = _needed_before(known, "due").join(supply_steps(lob, as_of), STOCK_KEY).select(
        *STOCK_KEY, "due", first_supplied("with_day").alias("supply_date")
    )
    late = F.col("supply_date").isNull() | (F.col("supply_date") > F.col("mbdat"))
    orders = lines.join(supplied, [*STOCK_KEY, "due"], "left").groupBy("vbeln").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("mbdat").alias("due_date"),
        F.count_if(late).alias("late_lines"),
        F.when(F.count("supply_date") == F.count(F.lit(1)), F.max("supply_date")).alias("complete_date"),
    )
    return orders.join(t.vbak.select("vbeln", "kunnr"), "vbeln").select("vbeln", "kunnr", "lines", "due_date", "late_lines", "complete_date")


def demand_driven_balance(t: SalesTables, resb: DataFrame, lob: DataFrame, as_of: date) -> DataFrame:
    """The line of balance with planned issues taken from open requirements and open order lines.

    Demand from before the planning date counts on that date; demand without a date counts nowhere.
    """
    def issues(demand: DataFrame, day: str, name: str) -> DataFrame:
        dated = demand.where(F.col(day).isNotNull()).select(
            F.col("matnr").alias("material"), F.col("werks").alias("location"), F.greatest(day, F.lit(as_of)).alias("z_date"), "open_qty"
        )
        return dated.groupBy(*balance.DAY_KEY).agg(qty(F.sum("open_qty")).alias(name))

    rows = lob.where(F.col("z_date") >= F.lit(as_of)).drop("requirement_a", "requirement_b")
    rows = rows.join(issues(unissued_requirements(resb), "bdter", "requirement_a"), balance.DAY_KEY, "left")
    rows = rows.join(issues(open_order_lines(t), "mbdat", "requirement_b"), balance.DAY_KEY, "left")
    rows = rows.withColumns({c: F.coalesce(c, zero_qty()) for c in ("requirement_a", "requirement_b")})
    return balance.running_balance(rows, as_of).select(*balance.DAY_KEY, "requirement_a", "requirement_b", "z_start", "z_end")


def delivery_performance(t: SalesTables, as_of: date) -> DataFrame:
    """Per customer and month: schedule lines delivered in full by their date, later, or not yet.

    A line is served once the item's goods issues reach all that its lines up to this date ask for.
    """
    lines = t.vbep.where((F.col("wmeng") > 0) & (F.col("edatu") < F.lit(as_of))).select(*ITEM, "etenr", "edatu", "wmeng").distinct()
    due = F.sum("wmeng").over(Window.partitionBy(*ITEM).orderBy("edatu"))
    issued = item_deliveries(t.lips, t.likp).where(F.col("wadat_ist") <= F.lit(as_of)).groupBy(*ITEM, "wadat_ist").agg(F.sum("lfimg").alias("of_day"))
    total = F.sum("of_day").over(Window.partitionBy(*ITEM).orderBy("wadat_ist"))
    steps = issued.select(*ITEM, F.struct(F.col("wadat_ist").alias("day"), total.alias("total")).alias("step")).groupBy(*ITEM).agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    up_to = F.filter("steps", lambda s: s["day"] <= F.col("edatu"))
    in_time = F.coalesce(F.try_element_at(up_to, F.lit(-1))["total"] >= F.col("due"), F.lit(False))
    later = F.coalesce(F.exists("steps", lambda s: (s["day"] > F.col("edatu")) & (s["total"] >= F.col("due"))), F.lit(False))
    judged = lines.withColumn("due", due).join(steps, ITEM, "left").select("vbeln", "edatu", in_time.alias("in_time"), later.alias("later"))
    return (
        judged.join(t.vbak.select("vbeln", "kunnr"), "vbeln", "left")
        .groupBy("kunnr", F.trunc("edatu", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("in_time").alias("on_time"),
            F.count_if(~F.col("in_time") & F.col("later")).alias("late"),
            F.count_if(~F.col("in_time") & ~F.col("later")).alias("missing"),
        )
    )


def order_intake_forecast(vbak: DataFrame, vbap: DataFrame, trained_to: date, first_month: date, months: int, known_to: date | None = None) -> DataFrame:
    """Expected order quantity per material for ``months`` months from ``first_month`` on.

    A material is expected to sell what it sold on average in the twelve months up to ``trained_to``, the
    last day of a month; later orders change nothing. With ``known_to`` the months' actual intake is given too.
    """
    orders = vbap.where(F.col("matnr").isNotNull() & F.col("kwmeng").isNotNull()).select("vbeln", F.col("matnr").alias("material"), "kwmeng")
    dated = orders.join(vbak.select("vbeln", "erdat"), "vbeln")
    start = F.add_months(F.lit(trained_to.replace(day=1)), -11)
    learned = dated.where(F.col("erdat") <= F.lit(trained_to)).groupBy("material").agg(
        F.greatest(F.coalesce(F.sum(F.when(F.col("erdat") >= start, F.col("kwmeng"))), zero_qty()) / 12, F.lit(0)).cast("double").alias("quantity")
    )
    month = F.explode(F.sequence(F.lit(first_month), F.add_months(F.lit(first_month), months - 1), F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    rows = learned.select("material", month, F.lit(trained_to).alias("trained_to"), "quantity")
    if known_to is None:
        return rows.withColumn("actual", F.lit(None).cast(QTY))
    actual = dated.where(F.col("erdat").between(F.lit(first_month), F.lit(known_to))).groupBy("material", F.trunc("erdat", "month").alias("month_start")).agg(
        qty(F.sum("kwmeng")).alias("actual")
    )
    return rows.join(actual, ["material", "month_start"], "left").select(*rows.columns, F.coalesce("actual", zero_qty()).alias("actual"))
