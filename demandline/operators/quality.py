"""Validation and quarantine reports over the planning extract.

These explain why the forecast and the line of balance see what they see:
repeated rows, rows whose partner is missing, codes that only look alike, lines
that arrive late, and the places where the forecast's netting rules bite.
Each report is one or two aggregations with map-side combining, so a hot key
or a mass of copies is reduced before it is shuffled.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandline.functions import calendar as cal
from demandline.functions.joins import sorted_side
from demandline.functions.quantities import qty, zero_qty
from demandline.operators import sales


def duplicate_groups(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys that occur in two or more rows: ``copies`` and whether all copies are
    identical in every column (NULLs grouped as equal values).

    Keys are counted first, so whole rows are compared, and moved, only for repeated keys.
    """
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    repeated = repeated.select(*[F.col(k).alias(f"_{k}") for k in key])
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key])
    per_variant = df.join(repeated, same_key, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_variant.groupBy(*key)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
        .where(F.col("copies") >= 2)
        .select(*key, F.col("copies").cast("long"), (F.col("_variants") == 1).alias("identical"))
    )


def duplicate_requirement_lines(resb: DataFrame) -> DataFrame:
    return duplicate_groups(resb, ["rsnum", "rspos"])


def duplicate_balance_rows(lob: DataFrame) -> DataFrame:
    return duplicate_groups(lob, ["material", "location", "z_date"])


def duplicate_delivery_headers(likp: DataFrame, lips: DataFrame) -> DataFrame:
    """Repeated delivery headers, and how many delivery lines each repetition multiplies."""
    dups = duplicate_groups(likp, ["vbeln"])
    lines = lips.groupBy("vbeln").agg(F.count(F.lit(1)).alias("lines"))
    return dups.join(lines, "vbeln", "left").select(
        "vbeln", "copies", "identical", F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")
    )


def orphan_delivery_lines(lips: DataFrame, likp: DataFrame) -> DataFrame:
    """Delivery lines whose delivery has no header (they never reduce open sales)."""
    return lips.select("vbeln", "posnr", "vgbel", "vgpos", "lfimg").join(
        sorted_side(likp.select("vbeln")), "vbeln", "left_anti"
    )


def orphan_sales_items(vbak: DataFrame, vbap: DataFrame, vbup: DataFrame) -> DataFrame:
    """Order items without an order header or without a status row."""
    headers = vbak.select("vbeln").distinct().withColumn("_h", F.lit(True))
    status = vbup.select("vbeln", "posnr").distinct().withColumn("_s", F.lit(True))
    items = vbap.select("vbeln", "posnr").distinct()
    return (
        items.join(sorted_side(headers), "vbeln", "left")
        .join(sorted_side(status), ["vbeln", "posnr"], "left")
        .select(
            "vbeln", "posnr",
            F.col("_h").isNull().alias("missing_header"),
            F.col("_s").isNull().alias("missing_status"),
        )
        .where(F.col("missing_header") | F.col("missing_status"))
    )


def over_delivered_items(vbap: DataFrame, lips: DataFrame, likp: DataFrame) -> DataFrame:
    """Order items whose all-time delivered quantity exceeds the ordered quantity."""
    delivered = sales.delivered_quantity(lips, likp)
    return (
        vbap.where(F.col("kwmeng").isNotNull())
        .select("vbeln", "posnr", "matnr", "kwmeng")
        .join(delivered, ["vbeln", "posnr"], "inner")
        .where(F.col("delivered") > F.col("kwmeng"))
        .withColumn("excess", qty(F.col("delivered") - F.col("kwmeng")))
    )


def _netting_rows(t: sales.SalesTables, as_of: date, months: int) -> DataFrame:
    lines = sales.schedule_line_month_buckets(t.vbak, t.vbap, t.vbup, t.vbep, as_of, months, keep_multiplicity=False)
    delivered = sales.delivered_quantity(t.lips, t.likp)
    return sales.attach_delivered(sales.distinct_schedule_quantities(lines), delivered)


def shared_delivered_totals(t: sales.SalesTables, as_of: date, months: int = 18) -> DataFrame:
    """Key-bucket groups where several items share one non-zero delivered total."""
    return (
        _netting_rows(t, as_of, months)
        .where(F.col("delivered") != 0)
        .groupBy("location", "material", "demand_type", "bucket", "delivered")
        .agg(F.count_distinct("vbeln", "posnr").alias("items"))
        .where(F.col("items") >= 2)
    )


def multi_bucket_netted_items(t: sales.SalesTables, as_of: date, months: int = 18) -> DataFrame:
    """Items whose delivered total is subtracted in two or more month buckets."""
    lines = sales.schedule_line_month_buckets(t.vbak, t.vbap, t.vbup, t.vbep, as_of, months, keep_multiplicity=False)
    delivered = sales.delivered_quantity(t.lips, t.likp)
    per_item = lines.groupBy("vbeln", "posnr").agg(F.count_distinct("bucket").alias("buckets"))
    return (
        per_item.where(F.col("buckets") >= 2)
        .join(delivered.where(F.col("delivered") > 0), ["vbeln", "posnr"], "inner")
        .select("vbeln", "posnr", "delivered", "buckets")
    )


def sales_only_keys(
    resb_keys: DataFrame, t: sales.SalesTables, as_of: date, months: int = 18
) -> DataFrame:
    """Sales keys with open schedule lines in the horizon that no production line seeds.

    ``resb_keys`` are the forecast's seed keys (location, material, demand_type);
    the comparison is null-safe, so a sales key with a NULL part is dropped only
    by a seed key with the same NULL part. ``open_lines`` counts every copy of a
    line, item, status and header, as a join of the tables would; the copies are
    counted before the tables are joined, and the same rows give the quantity.
    """
    key = list(sales.KEY_ALIASES.values())

    def counted(df: DataFrame, cols: list[str], name: str) -> DataFrame:
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))

    lines = t.vbep.where(cal.in_horizon("mbdat", as_of, months)).withColumn("bucket", cal.month_bucket("mbdat", as_of, months))
    items = (
        counted(t.vbap, sales.ITEM + sales.SALES_KEY, "items")
        .join(counted(t.vbup.where(F.col("gbsta").isin(*sales.OPEN_STATUS)), sales.ITEM, "statuses"), sales.ITEM)
        .join(counted(t.vbak, ["vbeln"], "headers"), "vbeln")
    )
    rows = counted(lines, [*sales.ITEM, "bucket", "wmeng"], "lines").join(items, sales.ITEM)
    copies = F.col("lines") * F.col("items") * F.col("statuses") * F.col("headers")
    found = (
        sales.attach_delivered(rows, sales.delivered_quantity(t.lips, t.likp))
        .withColumnsRenamed(sales.KEY_ALIASES)
        .groupBy(*key, "bucket", "delivered")
        .agg(qty(F.sum("wmeng") - F.col("delivered")).alias("open"), F.sum(copies).alias("open_lines"))
        .groupBy(*key)
        .agg(F.sum("open_lines").alias("open_lines"), F.coalesce(qty(F.sum("open")), zero_qty()).alias("open_quantity"))
    )
    seeded = reduce(and_, [found[k].eqNullSafe(resb_keys[k]) for k in key])
    return found.join(resb_keys, seeded, "left_anti")


def late_delivery_lines(lips: DataFrame) -> DataFrame:
    """Delivery lines that reached the extract two or more UTC calendar days after creation."""
    ingest_day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))
    days_late = F.datediff(ingest_day, F.col("erdat"))
    return lips.select(
        "vbeln", "posnr", "vgbel", "vgpos", "lfimg", "erdat", "ingested_at", days_late.alias("days_late")
    ).where(F.col("days_late") >= 2)


#: Code columns checked for untidy values, per table.
CODE_COLUMNS = {
    "resb": ["werks", "matnr", "bdart", "lgort", "xloek", "kzear"],
    "vbap": ["werks", "matnr", "bedae"],
    "vbup": ["gbsta"],
    "lips": ["vgbel", "matnr", "werks"],
}


def tidy(c: Column) -> Column:
    """A code with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def untidy_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Code values that differ from their tidy form, with how many rows hold them.

    Each table is scanned once: its checked columns are turned into (column,
    value) pairs, so one aggregation counts every column's values.
    """
    parts = []
    for name, cols in CODE_COLUMNS.items():
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
        ])).alias("p")
        parts.append(
            tables[name].select(F.lit(name).alias("table_name"), pairs)
            .select("table_name", "p.column_name", "p.value")
        )
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    return (
        values.where(F.col("value").isNotNull() & (F.col("value") != "") & (F.col("value") != tidy(F.col("value"))))
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select("table_name", "column_name", "value", tidy(F.col("value")).alias("tidy"), "occurrences")
    )
