"""Open sales demand: schedule lines of open items, deliveries and netting.

The forecast nets sales in a particular way, reproduced here on purpose:

* schedule lines of one item with equal quantity in one bucket count once;
* an item's delivered quantity is its all-time total, with no date filter, so it
  is subtracted in every bucket where the item has lines;
* within one key and bucket, lines are netted per delivered *amount*: items that
  share a delivered total have it subtracted once between them.

Everything is a join or an aggregation. Aggregations are decomposable (sum,
count, min, max), so Spark combines map-side before each shuffle and a hot
material or plant is reduced before it is moved.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandline.functions import calendar as cal
from demandline.functions.joins import sorted_side
from demandline.functions.quantities import qty, zero_qty
from demandline.operators.updates import update_from_lookup

ITEM = ["vbeln", "posnr"]
SALES_KEY = ["werks", "matnr", "bedae"]
KEY_ALIASES = dict(zip(SALES_KEY, ["location", "material", "demand_type"]))
OPEN_STATUS = ["A", "B"]


@dataclass(frozen=True)
class SalesTables:
    vbak: DataFrame
    vbap: DataFrame
    vbup: DataFrame
    vbep: DataFrame
    lips: DataFrame
    likp: DataFrame


def open_items(vbak: DataFrame, vbap: DataFrame, vbup: DataFrame, keep_multiplicity: bool = True) -> DataFrame:
    """Order items with a header and an open status (exactly 'A' or 'B').

    With ``keep_multiplicity`` every matching header and status row counts, as an
    inner join does; otherwise the header and status only filter (semi joins)
    and copies of an item collapse to one row, which is enough wherever the
    result is deduplicated later and keeps copies from multiplying joins.
    """
    how = "inner" if keep_multiplicity else "left_semi"
    status = vbup.where(F.col("gbsta").isin(*OPEN_STATUS)).select(*ITEM)
    headers = vbak.select("vbeln")
    items = (
        vbap.select(*ITEM, *SALES_KEY)
        .join(sorted_side(status), ITEM, how)
        .join(sorted_side(headers), "vbeln", how)
    )
    return items if keep_multiplicity else items.distinct()


def open_schedule_lines(
    vbak: DataFrame, vbap: DataFrame, vbup: DataFrame, vbep: DataFrame, keep_multiplicity: bool = True
) -> DataFrame:
    """Schedule lines of open items, carrying the item's demand key; no date filter.

    Without ``keep_multiplicity`` copies of a schedule line also collapse to one
    row before the join.
    """
    items = open_items(vbak, vbap, vbup, keep_multiplicity)
    lines = vbep.select(*ITEM, "etenr", "mbdat", "wmeng")
    if not keep_multiplicity:
        lines = lines.distinct()
    return lines.join(sorted_side(items), ITEM, "inner").select(
        *ITEM, "etenr", *SALES_KEY, "mbdat", "wmeng"
    )


def schedule_line_month_buckets(
    vbak: DataFrame, vbap: DataFrame, vbup: DataFrame, vbep: DataFrame,
    as_of: date, months: int = 18, keep_multiplicity: bool = True,
) -> DataFrame:
    """Open schedule lines that fall in a forecast bucket by availability date."""
    vbep = vbep.where(cal.in_horizon("mbdat", as_of, months))
    return (
        open_schedule_lines(vbak, vbap, vbup, vbep, keep_multiplicity)
        .withColumn("bucket", cal.month_bucket("mbdat", as_of, months))
    )


def delivery_lines(lips: DataFrame, likp: DataFrame) -> DataFrame:
    """Delivery lines paired with each header row of their delivery."""
    return lips.select("vbeln", "posnr", "vgbel", "vgpos", "lfimg").join(
        sorted_side(likp.select("vbeln")), "vbeln", "inner"
    )


def delivered_quantity(lips: DataFrame, likp: DataFrame) -> DataFrame:
    """All-time delivered quantity per order item (NULL if every quantity is NULL).

    Each line counts once per header row of its delivery. Rather than joining
    every header copy to every line, headers are first counted per delivery and
    each line's quantity is multiplied by that count: the same sum without
    multiplying rows, however often a header repeats.
    """
    header_copies = likp.groupBy("vbeln").agg(F.count(F.lit(1)).alias("copies"))
    # Lines are summed per delivery and item first: copies of a line collapse
    # map-side, so a delivery holding a large share of the lines reaches the
    # join as one row per item.
    per_delivery = (
        lips.where(F.col("vgbel").isNotNull() & F.col("vgpos").isNotNull())
        .groupBy("vbeln", "vgbel", "vgpos")
        .agg(F.sum("lfimg").alias("lfimg"))
    )
    return (
        per_delivery.join(sorted_side(header_copies), "vbeln", "inner")
        .groupBy("vgbel", "vgpos")
        .agg(qty(F.sum(F.col("lfimg") * F.col("copies"))).alias("delivered"))
        .select(F.col("vgbel").alias("vbeln"), F.col("vgpos").alias("posnr"), "delivered")
    )


def attach_delivered(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Give each line its item's delivered total, 0 when there is none."""
    return update_from_lookup(lines, delivered, ITEM, "delivered", default=zero_qty(), unique=True)


def distinct_schedule_quantities(bucketed_lines: DataFrame) -> DataFrame:
    """Distinct (key, bucket, item, quantity): equal lines of one item count once."""
    return bucketed_lines.select(
        *[F.col(k).alias(v) for k, v in KEY_ALIASES.items()], "bucket", *ITEM, "wmeng"
    ).distinct()


def net_open_quantity(distinct_quantities: DataFrame, delivered: DataFrame) -> DataFrame:
    """First netting stage: per key, bucket and delivered amount, scheduled minus delivered."""
    return (
        attach_delivered(distinct_quantities, delivered)
        .groupBy("location", "material", "demand_type", "bucket", "delivered")
        .agg(qty(F.sum("wmeng") - F.col("delivered")).alias("open"))
    )


def sales_quantities(net_open: DataFrame) -> DataFrame:
    """Second netting stage: total open quantity per key and bucket, unclamped.

    NULL group values are skipped; a key and bucket whose groups are all NULL is 0.
    """
    return (
        net_open.groupBy("location", "material", "demand_type", "bucket")
        .agg(F.coalesce(qty(F.sum("open")), zero_qty()).alias("quantity"))
    )


def netted_groups(
    t: SalesTables, as_of: date, months: int = 18, matchable_only: bool = False
) -> DataFrame:
    """First netting stage over the extract: open quantity per key, bucket and delivered amount.

    Only distinct (key, bucket, item, quantity) lines count, so both sides are
    reduced before they meet: schedule lines to distinct (item, bucket,
    quantity) and open items to distinct (item, key). Copies of a line or of
    an item collapse map-side, before any shuffle, and the join of the two
    yields each distinct line exactly once without a ``distinct`` after it.
    The delivered total is a property of the item and is attached by item.
    With ``matchable_only`` keys with a NULL part, which can never match a
    forecast key, are dropped at the scan.
    """
    vbap = t.vbap
    if matchable_only:
        vbap = vbap.where(F.col("werks").isNotNull() & F.col("matnr").isNotNull() & F.col("bedae").isNotNull())
    lines = (
        t.vbep.where(cal.in_horizon("mbdat", as_of, months))
        .select(*ITEM, cal.month_bucket("mbdat", as_of, months).alias("bucket"), "wmeng")
        .distinct()
    )
    items = open_items(t.vbak, vbap, t.vbup, keep_multiplicity=False)
    delivered = delivered_quantity(t.lips, t.likp)
    distinct_lines = attach_delivered(lines.join(sorted_side(items), ITEM, "inner"), delivered).select(
        *[F.col(k).alias(v) for k, v in KEY_ALIASES.items()], "bucket", *ITEM, "wmeng", "delivered"
    )
    return (
        distinct_lines.groupBy("location", "material", "demand_type", "bucket", "delivered")
        .agg(qty(F.sum("wmeng") - F.col("delivered")).alias("open"))
    )


def open_sales(
    t: SalesTables, as_of: date, months: int = 18, matchable_only: bool = False
) -> DataFrame:
    """Netted open sales quantity per sales key and bucket (0..months), unclamped."""
    return sales_quantities(netted_groups(t, as_of, months, matchable_only))


def sales_backlog(t: SalesTables, as_of: date) -> DataFrame:
    """Open sales overdue or due by the end of the planning month, per sales key."""
    return open_sales(t, as_of, months=0).drop("bucket")


def sales_monthly(t: SalesTables, as_of: date, months: int = 18) -> DataFrame:
    """Open sales per sales key for each future calendar month 1..months."""
    future = replace(t, vbep=t.vbep.where(F.col("mbdat") > F.lit(cal.month_end(as_of))))
    return open_sales(future, as_of, months).where(F.col("bucket") >= 1)


def overdue_schedule_lines(
    vbak: DataFrame, vbap: DataFrame, vbup: DataFrame, vbep: DataFrame, as_of: date
) -> DataFrame:
    """Open schedule lines whose availability date has passed; deliveries not netted."""
    vbep = vbep.where(F.col("mbdat") < F.lit(as_of))
    return open_schedule_lines(vbak, vbap, vbup, vbep).withColumn(
        "days_overdue", F.datediff(F.lit(as_of), F.col("mbdat"))
    )
