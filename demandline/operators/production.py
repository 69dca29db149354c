"""Production requirements: open lines, seed keys and production quantities.

A requirement line is open when it is not withdrawn in full, not in quality
stock, tied to a production or planned order, and neither deleted nor closed.
Comparisons are exact (no trimming, case matters) and follow SQL three-valued
logic, so a NULL in a tested column drops the line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandline.functions import calendar as cal
from demandline.functions.quantities import qty, zero_qty
from demandline.schemas import FORECAST_KEY, month_column

#: Requirement key columns and their forecast names.
RESB_KEY = ["werks", "matnr", "bdart"]
KEY_ALIASES = dict(zip(RESB_KEY, ["location", "material", "demand_type"]))


def open_line_condition() -> Column:
    """Predicate of an open requirement line (NULL counts as not open)."""
    c = F.col
    return (
        (c("enmng") != c("bdmng"))
        & (F.substring(c("lgort"), 1, 1) != F.lit("Q"))
        & ((c("aufnr") != F.lit("")) | (c("plnum") != F.lit("")))
        & (c("xloek") != F.lit("X"))
        & (c("kzear") != F.lit("X"))
    )


def open_requirements(resb: DataFrame) -> DataFrame:
    """Open requirement lines, repeats kept, with their identifying and key columns."""
    return resb.where(open_line_condition()).select(
        "rsnum", "rspos", "werks", "matnr", "bdart", "bdter", "bdmng", "enmng"
    )


def exclusion_reason() -> Column:
    """First open-line rule a requirement line fails, NULL when it is open."""
    c = F.col
    nulls = (
        c("bdmng").isNull() | c("enmng").isNull() | c("lgort").isNull()
        | c("xloek").isNull() | c("kzear").isNull()
    )
    has_order = (F.coalesce(c("aufnr"), F.lit("")) != "") | (F.coalesce(c("plnum"), F.lit("")) != "")
    return (
        F.when(nulls, "null_field")
        .when(c("enmng") == c("bdmng"), "fully_withdrawn")
        .when(F.substring(c("lgort"), 1, 1) == "Q", "quality_stock")
        .when(~has_order, "no_order_reference")
        .when(c("xloek") == "X", "deleted")
        .when(c("kzear") == "X", "final_issue")
    )


def requirement_exclusions(resb: DataFrame) -> DataFrame:
    """Quarantine rows: every requirement line that is not open, with the first failed rule."""
    return (
        resb.select("rsnum", "rspos", exclusion_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def requirement_month_buckets(resb: DataFrame, as_of: date, months: int = 18) -> DataFrame:
    """Open requirement lines that fall in a forecast bucket, with their open quantity."""
    return (
        open_requirements(resb)
        .where(cal.in_horizon("bdter", as_of, months))
        .select(
            "rsnum", "rspos", "werks", "matnr", "bdart", "bdter",
            cal.month_bucket("bdter", as_of, months).alias("bucket"),
            qty(F.col("bdmng") - F.col("enmng")).alias("open_qty"),
        )
    )


def seed_condition(as_of: date, months: int = 18) -> Column:
    """Extra rules for an open line to seed a forecast key: a real material, a
    non-zero requirement and a due date inside the seed window."""
    lo, hi = cal.seed_window(as_of, months)
    m = F.col("matnr")
    return (
        m.isNotNull() & (m != "") & (F.col("bdmng") != 0)
        & (F.col("bdter") >= F.lit(lo)) & (F.col("bdter") <= F.lit(hi))
    )


def forecast_keys(resb: DataFrame, as_of: date, months: int = 18) -> DataFrame:
    """Distinct (location, material, demand type) seeded by open requirement lines.

    NULL location or demand type stay values of the key; ``distinct`` groups
    NULLs together, exactly as ``SELECT DISTINCT`` does.
    """
    return (
        resb.where(open_line_condition() & seed_condition(as_of, months))
        .select(*[F.col(k).alias(v) for k, v in KEY_ALIASES.items()])
        .distinct()
    )


def production_quantities(resb: DataFrame, as_of: date, months: int = 18) -> DataFrame:
    """Open requirement quantity per key and bucket (0..months), unclamped.

    One aggregate serves the backlog (bucket 0) and the monthly quantities;
    repeated rows count each time they occur.
    """
    return (
        requirement_month_buckets(resb, as_of, months)
        .groupBy("werks", "matnr", "bdart", "bucket")
        .agg(qty(F.sum("open_qty")).alias("quantity"))
        .select(*[F.col(k).alias(v) for k, v in KEY_ALIASES.items()], "bucket", "quantity")
    )


def production_backlog(resb: DataFrame, as_of: date) -> DataFrame:
    """Open quantity overdue or due by the end of the planning month, per key."""
    return (
        open_requirements(resb)
        .where(F.col("bdter") <= F.lit(cal.month_end(as_of)))
        .groupBy("werks", "matnr", "bdart")
        .agg(qty(F.sum(F.col("bdmng") - F.col("enmng"))).alias("quantity"))
        .select(*[F.col(k).alias(v) for k, v in KEY_ALIASES.items()], "quantity")
    )


def production_monthly(resb: DataFrame, as_of: date, months: int = 18) -> DataFrame:
    """Open quantity per key for each future calendar month 1..months."""
    future = resb.where(F.col("bdter") > F.lit(cal.month_end(as_of)))
    return production_quantities(future, as_of, months).where(F.col("bucket") >= 1)


def seeded_production(resb: DataFrame, as_of: date, months: int = 18) -> DataFrame:
    """Seed keys with their production quantity in every bucket, in one pass.

    A single aggregation over the open lines that have a bucket yields both
    whether the key is seeded and its 19 conditional sums. Every seed line has
    a bucket, because the seed window ends inside the last bucket. Cells are 0
    when the key has no line in the bucket or a NULL key part (a NULL part never
    matches a key with plain equality). Columns: forecast key, ``p0`` ..
    ``p{months}``.
    """
    lines = (
        resb.where(open_line_condition() & cal.in_horizon("bdter", as_of, months))
        .select(
            *RESB_KEY,
            cal.month_bucket("bdter", as_of, months).alias("bucket"),
            (F.col("bdmng") - F.col("enmng")).alias("open_qty"),
            seed_condition(as_of, months).alias("seed"),
        )
    )
    null_part = F.col("werks").isNull() | F.col("bdart").isNull()
    cells = [
        F.when(null_part, zero_qty())
        .otherwise(F.coalesce(qty(F.sum(F.when(F.col("bucket") == n, F.col("open_qty")))), zero_qty()))
        .alias(f"p{n}")
        for n in range(months + 1)
    ]
    return (
        lines.groupBy(*RESB_KEY)
        .agg(F.max("seed").alias("seeded"), *cells)
        .where(F.col("seeded"))
        .select(
            *[F.col(k).alias(v) for k, v in zip(RESB_KEY, FORECAST_KEY)],
            *[f"p{n}" for n in range(months + 1)],
        )
    )


def production_forecast_wide(resb: DataFrame, as_of: date, months: int = 18) -> DataFrame:
    """Production quantities pivoted to one column per bucket for every seed key."""
    seeded = seeded_production(resb, as_of, months)
    return seeded.select(
        *FORECAST_KEY, *[F.col(f"p{n}").alias(month_column(n)) for n in range(months + 1)]
    )


def overdue_requirements(resb: DataFrame, as_of: date) -> DataFrame:
    """Open lines past due on the planning date that still have quantity to issue."""
    open_qty = F.col("bdmng") - F.col("enmng")
    return (
        open_requirements(resb)
        .where((F.col("bdter") < F.lit(as_of)) & (open_qty > 0))
        .select(
            "rsnum", "rspos", "werks", "matnr", "bdart", "bdter",
            qty(open_qty).alias("open_qty"),
            F.datediff(F.lit(as_of), F.col("bdter")).alias("days_overdue"),
        )
    )
