"""Properties: the balance against a day-by-day roll, forecast invariants,
calendar edges, empty inputs and plan shape."""

from __future__ import annotations

import inspect
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandline import schemas
from demandline.functions import calendar as cal
from demandline.operators import balance, forecast
from demandline.params import EXTRACT_RUN
from demandline.plans import balance_jobs, forecast_jobs
from demandline.sources.tables import Extract

AS_OF = date(2024, 3, 10)


# --- the balance equals the day-by-day roll ----------------------------------

def day_by_day(rows, as_of):
    """Plain-Python roll-forward, one date at a time; None when a lookup is ambiguous."""
    def net(r):
        parts = [r[4], r[5], r[6], r[7]]
        return None if None in parts else parts[0] + parts[1] - parts[2] - parts[3]

    out = [r for r in rows if r[2] is None or r[2] < as_of]
    closing: dict[tuple, list] = {}
    for d in sorted({r[2] for r in rows if r[2] is not None and r[2] >= as_of}):
        for r in [r for r in rows if r[2] == d]:
            m, loc = r[0], r[1]
            n = net(r)
            if d == as_of:
                z_start = r[8]
                z_end = None if r[3] is None or n is None else r[3] + n
            else:
                if m is None or loc is None:
                    z_start = None
                else:
                    before = set(closing.get((m, loc, d - timedelta(days=1)), []))
                    if len(before) > 1:
                        return None
                    z_start = next(iter(before)) if before else None
                z_end = None if z_start is None or n is None else z_start + n
            closing.setdefault((m, loc, d), []).append(z_end)
            out.append(r[:8] + (z_start, z_end))
    return out


amount = st.one_of(st.integers(-20, 20).map(Decimal), st.none())
lob_row = st.tuples(
    st.sampled_from(["A", "B", None]),
    st.sampled_from(["P1", "P2"]),
    st.one_of(st.integers(-2, 4).map(lambda k: AS_OF + timedelta(days=k)), st.none()),
    amount, amount, amount, amount, amount,
    st.just(Decimal(999)), st.just(Decimal(999)),
)


@settings(max_examples=30, deadline=None)
@given(rows=st.lists(lob_row, max_size=12))
def test_line_of_balance_equals_day_by_day_roll(spark, rows):
    df = spark.createDataFrame(rows, schemas.LOB_DAYS)
    out = balance.line_of_balance(df, AS_OF)
    want = day_by_day(rows, AS_OF)
    if want is None:
        with pytest.raises(Exception, match="conflicting closing balances"):
            out.collect()
        return
    assert Counter(tuple(r) for r in out.collect()) == Counter(want)


def test_line_of_balance_keeps_rows_and_is_idempotent(spark, sf001):
    lob = Extract(spark, sf001).lob_days
    once = balance.line_of_balance(lob, EXTRACT_RUN.as_of)
    twice = balance.line_of_balance(once, EXTRACT_RUN.as_of)
    assert once.count() == lob.count()
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


# --- forecast invariants ------------------------------------------------------

@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_forecast_cells_are_never_null_or_negative(spark, data_root, folder_name):
    df = forecast_jobs.compute_forecast(spark, str(data_root / folder_name))
    cells = [schemas.month_column(n) for n in range(EXTRACT_RUN.months + 1)]
    bad = df.where(F.greatest(*[F.col(c).isNull() | (F.col(c) < 0) for c in cells]))
    assert bad.count() == 0
    assert df.count() > 0


def test_forecast_ignores_row_order_and_partitioning(spark, sf001):
    x = Extract(spark, sf001)
    run = EXTRACT_RUN

    def shuffled(df, seed):
        return df.repartition(5).orderBy(F.rand(seed))

    t = x.sales_tables()
    mixed = type(t)(*[shuffled(getattr(t, f), i) for i, f in enumerate(("vbak", "vbap", "vbup", "vbep", "lips", "likp"))])
    a = forecast.demand_forecast(x.resb, t, run.as_of, run.run_ts)
    b = forecast.demand_forecast(shuffled(x.resb, 9), mixed, run.as_of, run.run_ts)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


# --- calendar edges -----------------------------------------------------------

def expected_bucket(d: date, as_of: date, months: int):
    if d <= cal.month_end(as_of):
        return 0
    offset = (d.year - as_of.year) * 12 + d.month - as_of.month
    return offset if offset <= months else None


@pytest.mark.parametrize("as_of", [date(2024, 1, 31), date(2024, 2, 29), date(2023, 12, 31), date(2025, 6, 15)])
def test_month_buckets_at_month_and_year_ends(spark, as_of):
    days = [as_of + timedelta(days=k) for k in range(-400, 620, 3)] + [cal.horizon_end(as_of, 18), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: r["b"] for r in df.select("d", cal.month_bucket("d", as_of).alias("b")).collect()}
    for d in days:
        want = None if d is None else expected_bucket(d, as_of, 18)
        assert got[d] == want, d


@pytest.mark.parametrize("as_of", [date(2024, 1, 31), date(2024, 2, 29), date(2023, 12, 31)])
def test_seed_window_shifts_months_as_spark_does(spark, as_of):
    lo, hi = cal.seed_window(as_of, 18)
    row = spark.range(1).select(
        F.add_months(F.lit(as_of), -12).alias("lo"), F.add_months(F.lit(as_of), 18).alias("hi")
    ).first()
    assert (lo, hi) == (row["lo"], row["hi"])


# --- empty inputs -------------------------------------------------------------

def test_empty_extract_gives_empty_results(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
    resb = empty["resb"].select(*schemas.RESB_FORECAST_COLUMNS)
    t = forecast.sales.SalesTables(*[empty[n] for n in ("vbak", "vbap", "vbup", "vbep", "lips", "likp")])
    assert forecast.demand_forecast(resb, t, EXTRACT_RUN.as_of, EXTRACT_RUN.run_ts).count() == 0
    assert balance.line_of_balance(empty["lob_days"], EXTRACT_RUN.as_of).count() == 0


# --- plan shape ---------------------------------------------------------------

def folder_jobs():
    """Every job of the two plan modules that takes (spark, folder)."""
    out = {}
    for module in (forecast_jobs, balance_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if fn.__module__ == module.__name__ and [p.name for p in required] == ["spark", "folder"]:
                out[name] = fn
    return out


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


def test_job_plans_have_no_python_udf_cartesian_product_or_single_partition(spark, sf001):
    jobs = folder_jobs()
    assert len(jobs) > 50
    plans = dict(jobs)
    plans["demand_forecast_plan"] = forecast_jobs.compute_forecast
    plans["line_of_balance_plan"] = lambda s, f: balance.line_of_balance(Extract(s, f).lob_days, EXTRACT_RUN.as_of)
    for name, fn in plans.items():
        if name == "projection_dates":
            continue  # a global sort by date, range-partitioned
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        for word in FORBIDDEN:
            assert word not in plan, f"{name}: {word}"


def test_top_materials_are_limited_before_the_shuffle(spark, sf001):
    plan = forecast_jobs.top_open_demand_materials(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_forecast_scans_are_filtered_and_pruned(spark, sf001):
    plan = forecast_jobs.compute_forecast(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    resb_scans = [line for line in plan.splitlines() if "resb.parquet" in line]
    assert resb_scans
    for scan in resb_scans:
        assert "PushedFilters: [" in scan and "bdter" in scan.split("PushedFilters: [")[1]
        read = scan.split("ReadSchema: struct<")[1]
        assert "rsnum" not in read and "rspos" not in read  # not used by the forecast
    vbep_scans = [line for line in plan.splitlines() if "vbep.parquet" in line]
    assert vbep_scans and all("LessThanOrEqual(mbdat" in s for s in vbep_scans)
