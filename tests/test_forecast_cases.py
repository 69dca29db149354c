"""Hand-worked forecast case: every netting rule and filter on a few rows.

Planning date 2024-01-15: bucket 0 ends 2024-01-31, bucket 18 is July 2025 and
the seed window runs from 2023-01-15 to 2025-07-15. All rows are at plant P1
with demand type T1 unless stated.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from demandline import schemas
from demandline.operators import forecast, production, sales
from demandline.schemas import month_column

AS_OF = date(2024, 1, 15)
RUN_TS = datetime(2024, 1, 15, 6, 0, tzinfo=timezone.utc)
D = date.fromisoformat


def resb_row(matnr, due, required, withdrawn, **over):
    row = dict(
        rsnum=1, rspos=1, werks="P1", matnr=matnr, bdart="T1", bdter=D(due),
        bdmng=Decimal(required), enmng=Decimal(withdrawn), meins="ST", lgort="0001",
        aufnr="O1", plnum="", xloek="", kzear="", changed_at=RUN_TS,
    )
    row.update(over)
    return row


RESB_ROWS = [
    resb_row("A", "2024-01-10", 10, 4),               # seeds A; bucket 0 +6
    resb_row("A", "2022-06-01", 5, 0),                # before the seed window, still bucket 0
    resb_row("A", "2024-01-31", 0, 2),                # month end inclusive; zero requirement nets -2
    resb_row("A", "2024-02-01", 3, 8),                # over-withdrawn: bucket 1 is -5
    resb_row("A", "2025-07-31", 7, 0),                # after the seed window, still bucket 18
    resb_row("A", "2025-08-01", 9, 0),                # past the horizon
    resb_row("A", "2024-03-05", 4, 0, aufnr="", plnum="L1"),  # planned order only: kept
    resb_row("A", "2024-03-05", 100, 0, lgort="Q001"),
    resb_row("A", "2024-03-05", 100, 0, lgort=None),
    resb_row("A", "2024-03-05", 100, 0, xloek="X"),
    resb_row("A", "2024-03-05", 100, 0, xloek=None),
    resb_row("A", "2024-03-05", 100, 0, kzear="X"),
    resb_row("A", "2024-03-05", 100, 0, aufnr=""),    # no order reference
    resb_row("B", "2025-07-15", 2, 0),                # upper seed bound
    resb_row("C", "2025-07-16", 2, 0),                # one day late: no seed
    resb_row("D", "2023-01-15", 1, 0),                # lower seed bound
    resb_row("E", "2023-01-14", 1, 0),                # one day early: no seed
    resb_row("", "2024-01-10", 1, 0),                 # blank material: no seed
    resb_row("F", "2024-01-10", 5, 5),                # fully withdrawn
    resb_row("G", "2024-01-10", 0, 3),                # zero requirement: no seed
]

# (order, has header, material, status, schedule lines, delivery lines)
ORDERS = [
    ("S1", True, "A", "A", [("2024-01-05", 10), ("2024-01-20", 10)], [("D1", 1), ("D2", 2)]),
    ("S2", True, "A", "B", [("2023-12-01", 20), ("2024-02-10", 2)], [("D3", 3)]),
    ("S3", True, "A", "C", [("2024-01-10", 50)], []),
    ("S4", True, "A", "A", [("2024-03-01", 8)], [("D9", 5)]),
    ("S5", True, "H", "A", [("2024-01-10", 6)], []),
    ("S6", False, "A", "A", [("2024-01-10", 40)], []),
]
HEADERS_OF_DELIVERIES = ["D1", "D2", "D3"]


@pytest.fixture(scope="module")
def tables(spark):
    vbak, vbap, vbup, vbep, lips = [], [], [], [], []
    for order, has_header, matnr, status, lines, deliveries in ORDERS:
        if has_header:
            vbak.append((order, D("2023-12-01"), "OR", "1000", "C1"))
        vbap.append((order, 10, "P1", matnr, "T1", Decimal(0), "ST", "TAN", "item"))
        vbup.append((order, 10, status))
        for k, (due, q) in enumerate(lines):
            vbep.append((order, 10, k + 1, D(due), D(due), Decimal(q), Decimal(q), RUN_TS))
        for k, (dlv, q) in enumerate(deliveries):
            lips.append((dlv, 900010 + k, order, 10, matnr, "P1", Decimal(q), D("2024-01-01"), RUN_TS))
    likp = [(d, "LF", D("2024-01-01"), None) for d in HEADERS_OF_DELIVERIES]
    t = sales.SalesTables(
        spark.createDataFrame(vbak, schemas.VBAK), spark.createDataFrame(vbap, schemas.VBAP),
        spark.createDataFrame(vbup, schemas.VBUP), spark.createDataFrame(vbep, schemas.VBEP),
        spark.createDataFrame(lips, schemas.LIPS), spark.createDataFrame(likp, schemas.LIKP),
    )
    resb = spark.createDataFrame(RESB_ROWS, schemas.RESB)
    return resb, t


def cells(df, key_col="MATERIAL"):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[d[key_col]] = {n: float(d[month_column(n)]) for n in range(19) if d[month_column(n)] != 0}
    return out


def long_cells(df):
    out = {}
    for r in df.collect():
        if r["quantity"] != 0:
            out.setdefault(r["material"], {})[r["bucket"]] = float(r["quantity"])
    return out


def test_seed_keys(tables):
    resb, _ = tables
    keys = production.forecast_keys(resb, AS_OF).collect()
    assert sorted(r["material"] for r in keys) == ["A", "B", "D"]


def test_production_quantities(tables):
    resb, _ = tables
    wide = production.production_forecast_wide(resb, AS_OF)
    assert cells(wide) == {"A": {0: 9, 1: -5, 2: 4, 18: 7}, "B": {18: 2}, "D": {0: 1}}


def test_sales_netting_counts_equal_lines_once_and_shared_totals_once(tables):
    _, t = tables
    got = long_cells(sales.open_sales(t, AS_OF))
    # (10 + 20) - 3 = 27 in bucket 0, not (20 - 3) + (20 - 3) = 34
    assert got == {"A": {0: 27, 1: -1, 2: 8}, "H": {0: 6}}


def test_overwrite_forecast_keeps_only_clamped_sales(tables):
    resb, t = tables
    df = forecast.demand_forecast(resb, t, AS_OF, RUN_TS)
    assert cells(df) == {"A": {0: 27, 2: 8}, "B": {}, "D": {}}
    assert {r["TIMESTAMP"] for r in df.collect()} == {datetime(2024, 1, 15, 6, 0)}
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in schemas.forecast_schema()]


def test_summed_forecast_adds_production_before_clamp(tables):
    resb, t = tables
    df = forecast.demand_forecast(resb, t, AS_OF, RUN_TS, combine="sum")
    assert cells(df) == {"A": {0: 36, 2: 12, 18: 7}, "B": {18: 2}, "D": {0: 1}}


def test_null_location_key_is_seeded_with_zero_cells(spark, tables):
    resb, t = tables
    extra = spark.createDataFrame([resb_row("N", "2024-01-10", 5, 0, werks=None)], schemas.RESB)
    for combine in ("overwrite", "sum"):
        df = forecast.demand_forecast(resb.unionByName(extra), t, AS_OF, RUN_TS, combine=combine)
        rows = [r for r in df.collect() if r["MATERIAL"] == "N"]
        assert len(rows) == 1 and rows[0]["LOCATION"] is None
        assert all(rows[0][month_column(n)] == 0 for n in range(19))


def test_combine_demand_gives_every_key_all_buckets(tables):
    resb, t = tables
    rows = forecast.combine_demand(resb, t, AS_OF).collect()
    assert len(rows) == 3 * 19
    a = {r["bucket"]: float(r["quantity"]) for r in rows if r["material"] == "A"}
    assert a[0] == 27 and a[1] == -1 and a[2] == 8 and a[18] == 0


def test_short_horizon_matches_the_first_cells(tables):
    resb, t = tables
    full = cells(forecast.demand_forecast(resb, t, AS_OF, RUN_TS))
    short = forecast.demand_forecast(resb, t, AS_OF, RUN_TS, months=6)
    assert len(short.columns) == 3 + 7 + 1
    for r in short.collect():
        for n in range(7):
            assert float(r[month_column(n)]) == full[r["MATERIAL"]].get(n, 0)


def test_bad_combine_mode(tables):
    resb, t = tables
    with pytest.raises(ValueError):
        forecast.demand_forecast(resb, t, AS_OF, RUN_TS, combine="max")


def test_exclusion_reasons_partition_the_rows(tables):
    resb, _ = tables
    reasons = [r["reason"] for r in production.requirement_exclusions(resb).collect()]
    assert sorted(reasons) == sorted([
        "quality_stock", "null_field", "deleted", "null_field", "final_issue",
        "no_order_reference", "fully_withdrawn",
    ])
    assert len(reasons) + production.open_requirements(resb).count() == len(RESB_ROWS)


def test_load_time_keeps_its_instant_in_any_zone(spark):
    local = datetime(2024, 1, 15, 8, 0, tzinfo=timezone(timedelta(hours=2)))
    stored = spark.range(1).select(F.unix_micros(forecast.timestamp_literal(local))).first()[0]
    assert stored == int(local.timestamp()) * 1_000_000
    with pytest.raises(ValueError):
        forecast.timestamp_literal(datetime(2024, 1, 15))


def test_future_months_read_only_future_lines(spark):
    resb = spark.createDataFrame([], schemas.RESB)
    folder = tempfile.mkdtemp() + "/resb.parquet"
    resb.write.parquet(folder)
    width = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    plan = production.production_monthly(spark.read.parquet(folder), AS_OF)._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", width)
    assert "GreaterThan(bdter,2024-01-31)" in plan
