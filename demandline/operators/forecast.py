"""Assembly of the monthly demand forecast.

The forecast is defined month by month: one row per seed key, then for each
month a production figure, a sales figure that replaces it, and a clamp at
zero. No month reads another, so all months are computed in one grouped pass:
long ``(key, bucket, quantity)`` rows are pivoted once, with an explicit value
list so that the pivot needs no extra job and keeps empty months, and joined
to the seed keys.

``combine="overwrite"`` is the standard rule, where open sales replace the
production figures and production only decides which keys exist.
``combine="sum"`` adds production to sales before the clamp.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandline.functions import calendar as cal
from demandline.functions.quantities import clamp_negative, qty, zero_qty
from demandline.operators import production, sales
from demandline.schemas import FORECAST_KEY, QTY, month_column

COMBINE_MODES = ("overwrite", "sum")
LONG_KEY = ["location", "material", "demand_type"]


def timestamp_literal(ts: datetime) -> Column:
    """An exact TIMESTAMP literal, independent of the session time zone. ``ts`` must name its own zone."""
    if ts.utcoffset() is None:
        raise ValueError("the load time needs a time zone")
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (ts - epoch) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def forecast_skeleton(keys: DataFrame, run_ts: datetime, months: int = 18) -> DataFrame:
    """Empty forecast rows: every month cell unset, stamped with the load time."""
    return keys.select(
        *[F.col(a).alias(b) for a, b in zip(LONG_KEY, FORECAST_KEY)],
        *[F.lit(None).cast(QTY).alias(month_column(n)) for n in range(months + 1)],
        timestamp_literal(run_ts).alias("TIMESTAMP"),
    )


def pivot_months(long: DataFrame, months: int = 18, value: str = "quantity", agg=F.first) -> DataFrame:
    """One column per bucket from long (key, bucket, value) rows, combined with ``agg``.

    Buckets without a row are NULL. The pivot is written as one conditional
    aggregate per month in a single aggregation by key, so it costs one
    shuffle of partially aggregated rows (``DataFrame.pivot`` would group by
    key and bucket first and shuffle twice).
    """
    def cell(n: int):
        picked = F.when(F.col("bucket") == n, F.col(value))
        return (agg(picked, ignorenulls=True) if agg is F.first else agg(picked)).alias(month_column(n))

    return long.groupBy(*LONG_KEY).agg(*[cell(n) for n in range(months + 1)]).select(
        *[F.col(a).alias(b) for a, b in zip(LONG_KEY, FORECAST_KEY)],
        *[month_column(n) for n in range(months + 1)],
    )


def unpivot_months(wide: DataFrame, months: int = 18) -> DataFrame:
    """Long rows (key, bucket, quantity) from a wide forecast table."""
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(n).alias("bucket"), F.col(month_column(n)).alias("quantity"))
            for n in range(months + 1)
        ])
    ).alias("cell")
    return wide.select(
        *[F.col(a).alias(b) for a, b in zip(FORECAST_KEY, LONG_KEY)], stacked
    ).select(*LONG_KEY, "cell.bucket", "cell.quantity")


def sales_wide(t: sales.SalesTables, as_of: date, months: int = 18) -> DataFrame:
    """Open sales of matchable keys, one column per bucket (NULL when the bucket has none).

    The netted groups are summed per bucket inside the pivot, so the second
    netting stage and the pivot are a single aggregation by key.
    """
    groups = sales.netted_groups(t, as_of, months, matchable_only=True)
    return pivot_months(groups, months, value="open", agg=F.sum)


def demand_forecast(
    resb: DataFrame,
    t: sales.SalesTables,
    as_of: date,
    run_ts: datetime,
    months: int = 18,
    combine: str = "overwrite",
) -> DataFrame:
    """The wide forecast: one row per seed key, a cell per month, the load time.

    Each cell is ``max(s, 0)`` (``overwrite``) or ``max(p + s, 0)`` (``sum``),
    where ``s`` is the key's netted open sales and ``p`` its production in the
    month, both 0 when nothing matches. Keys are matched with plain equality,
    so a key with a NULL part gets no sales.
    """
    if combine not in COMBINE_MODES:
        raise ValueError(f"combine must be one of {COMBINE_MODES}, got {combine!r}")
    if combine == "overwrite":
        seeds = production.forecast_keys(resb, as_of, months).select(
            *[F.col(a).alias(b) for a, b in zip(LONG_KEY, FORECAST_KEY)]
        )
    else:
        seeds = production.seeded_production(resb, as_of, months)
    return fill_months(seeds, t, as_of, run_ts, months, combine)


def fill_months(
    seeds: DataFrame, t: sales.SalesTables, as_of: date, run_ts: datetime, months: int = 18, combine: str = "overwrite"
) -> DataFrame:
    """The wide forecast of the keys in ``seeds``, which with ``combine="sum"`` also holds their production as ``p0`` ..."""
    sw = sales_wide(t, as_of, months).select(
        *FORECAST_KEY, *[F.col(month_column(n)).alias(f"s{n}") for n in range(months + 1)]
    )
    joined = seeds.join(sw, FORECAST_KEY, "left")

    def cell(n: int) -> Column:
        s = F.coalesce(F.col(f"s{n}"), zero_qty())
        v = s if combine == "overwrite" else F.col(f"p{n}") + s
        return qty(clamp_negative(v)).alias(month_column(n))

    return joined.select(
        *FORECAST_KEY,
        *[cell(n) for n in range(months + 1)],
        timestamp_literal(run_ts).alias("TIMESTAMP"),
    )


def combine_demand(
    resb: DataFrame, t: sales.SalesTables, as_of: date, months: int = 18, combine: str = "overwrite"
) -> DataFrame:
    """Every seed key with all buckets 0..months; sales (or production plus sales)
    as the unclamped cell value, 0 when nothing matches."""
    if combine == "overwrite":
        keys = production.forecast_keys(resb, as_of, months)
        prod = None
    else:
        seeded = production.seeded_production(resb, as_of, months)
        keys = seeded.select(*[F.col(b).alias(a) for a, b in zip(LONG_KEY, FORECAST_KEY)])
        prod = unpivot_months(
            seeded.select(*FORECAST_KEY, *[F.col(f"p{n}").alias(month_column(n)) for n in range(months + 1)]),
            months,
        ).withColumnRenamed("quantity", "production")
    grid = keys.select(*LONG_KEY, F.explode(F.sequence(F.lit(0), F.lit(months))).alias("bucket"))
    s = sales.open_sales(t, as_of, months, matchable_only=True).withColumnRenamed("quantity", "sales")
    out = grid.join(s, LONG_KEY + ["bucket"], "left")
    value = F.coalesce(F.col("sales"), zero_qty())
    if prod is not None:
        out = out.join(prod, LONG_KEY + ["bucket"], "left")
        value = F.coalesce(F.col("production"), zero_qty()) + value
    return out.select(*LONG_KEY, "bucket", qty(value).alias("quantity"))


def demand_components(resb: DataFrame, t: sales.SalesTables, as_of: date, months: int = 18) -> DataFrame:
    """Production and sales side by side per seed key and bucket, with both combining rules."""
    seeded = production.seeded_production(resb, as_of, months)
    prod = unpivot_months(
        seeded.select(*FORECAST_KEY, *[F.col(f"p{n}").alias(month_column(n)) for n in range(months + 1)]),
        months,
    ).withColumnRenamed("quantity", "production")
    s = sales.open_sales(t, as_of, months, matchable_only=True).withColumnRenamed("quantity", "sales")
    out = prod.join(s, LONG_KEY + ["bucket"], "left")
    sv = F.coalesce(F.col("sales"), zero_qty())
    return out.select(
        *LONG_KEY, "bucket",
        qty("production").alias("production"),
        qty(sv).alias("sales"),
        qty(clamp_negative(sv)).alias("overwrite"),
        qty(clamp_negative(F.col("production") + sv)).alias("summed"),
    )


def forecast_long(forecast: DataFrame, as_of: date, months: int = 18) -> DataFrame:
    """The wide forecast as one row per key and bucket with the month's first day."""
    starts = F.array(*[F.lit(cal.bucket_month_start(as_of, n)) for n in range(months + 1)])
    return (
        unpivot_months(forecast, months)
        .select(
            *LONG_KEY,
            F.col("bucket").cast("int").alias("bucket"),
            F.element_at(starts, F.col("bucket") + 1).alias("month_start"),
            qty("quantity").alias("quantity"),
        )
    )


def month_totals(forecast: DataFrame, by: list[str], as_of: date, months: int = 18) -> DataFrame:
    """Quantity per group and bucket, with the month's first day and the number of keys in the group.

    The wide rows are summed before months become rows, so the shuffle carries one row a group.
    """
    columns = [month_column(n) for n in range(months + 1)]
    summed = (
        forecast.withColumnsRenamed(dict(zip(FORECAST_KEY, LONG_KEY)))
        .groupBy(*by).agg(F.count(F.lit(1)).alias("keys"), *[F.sum(c).alias(c) for c in columns])
    )
    cells = F.array(*[
        F.struct(
            F.lit(n).alias("bucket"),
            F.lit(cal.bucket_month_start(as_of, n)).alias("month_start"),
            qty(c).alias("quantity"),
        )
        for n, c in enumerate(columns)
    ])
    return summed.select(*by, F.explode(cells).alias("cell"), "keys").select(*by, "cell.*", "keys")


def clamp_negative_sales(open_sales_long: DataFrame) -> DataFrame:
    """Negative open sales cells become 0, cell by cell; nothing carries over."""
    return open_sales_long.select(
        *LONG_KEY, "bucket", qty(clamp_negative("quantity")).alias("quantity")
    )
