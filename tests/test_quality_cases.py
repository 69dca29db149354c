"""Validation reports on small cases worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from demandline import schemas
from demandline.operators import balance, forecast, production, quality, sales, shortages

AS_OF = date(2025, 6, 15)


def frame(spark, table: str, *rows: dict):
    """Rows of an extract table; columns that a row does not name are NULL."""
    schema = schemas.TABLES[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def item(order: str, plant: str | None, material: str | None, kind: str | None = "01") -> dict:
    return dict(vbeln=order, posnr=10, werks=plant, matnr=material, bedae=kind)


def line(order: str, number: int, day: date, amount: int | None) -> dict:
    return dict(vbeln=order, posnr=10, etenr=number, mbdat=day, wmeng=None if amount is None else Decimal(amount))


def test_sales_only_keys(spark):
    june, july = date(2025, 6, 20), date(2025, 7, 5)
    orders = ["A", "B", "C", "D", "E"]
    tables = sales.SalesTables(
        vbak=frame(spark, "vbak", *[dict(vbeln=o) for o in orders + ["B"]]),
        vbap=frame(spark, "vbap", item("A", "P1", "M1"), item("B", "P1", "M2"), item("C", None, "M3"),
                   item("D", None, "M4"), item("E", "P1", "M5")),
        vbup=frame(spark, "vbup", *[dict(vbeln=o, posnr=10, gbsta="C" if o == "E" else "A") for o in orders]),
        vbep=frame(spark, "vbep", line("A", 1, june, 9), line("B", 1, june, 5), line("B", 2, june, 5), line("B", 3, july, 7),
                   line("C", 1, june, None), line("D", 1, june, 4), line("E", 1, june, 8)),
        lips=frame(spark, "lips", dict(vbeln="L", posnr=1, vgbel="B", vgpos=10, lfimg=Decimal(2))),
        likp=frame(spark, "likp", dict(vbeln="L")),
    )
    seeds = spark.createDataFrame([("P1", "M1", "01"), (None, "M4", "01")], "location string, material string, demand_type string")
    got = {tuple(r) for r in quality.sales_only_keys(seeds, tables, AS_OF).collect()}
    # B: its header is stored twice, so three lines count as six. Equal June lines count once: (5 - 2) + (7 - 2).
    # C: the only quantity is unknown. A and D are seeded, D with the same NULL part. E is closed.
    assert got == {("P1", "M2", "01", 6, Decimal(8)), (None, "M3", "01", 1, Decimal(0))}


def test_duplicate_groups_compare_whole_rows(spark):
    rows = [("a", 1, None), ("a", 1, None), ("b", 1, None), ("b", None, 1), (None, 2, 2), (None, 2, 2), (None, 2, 2), ("c", 1, 1)]
    got = quality.duplicate_groups(spark.createDataFrame(rows, "k string, x int, y int"), ["k"])
    assert {tuple(r) for r in got.collect()} == {("a", 2, True), ("b", 2, False), (None, 3, True)}


def delivery(number: str, order: str | None, amount: int | None, **more) -> dict:
    return dict(vbeln=number, posnr=900010, vgbel=order, vgpos=10, lfimg=None if amount is None else Decimal(amount), **more)


def orders_with_deliveries(spark) -> sales.SalesTables:
    """A and B have 4 delivered each and lines in June and July, C has 9 of 5 delivered, D nothing; E has no header, F no status."""
    june, july = date(2025, 6, 20), date(2025, 7, 5)
    items = [dict(item(o, "P", "M"), kwmeng=Decimal(5)) for o in "ABCDEF"]
    lines = [line(o, n, day, amount) for o in "AB" for n, day, amount in ((1, june, 7), (2, july, 8))]
    lines += [line("C", 1, date(2025, 6, 1), 5), line("D", 1, july, 5), line("D", 2, july, 5)]
    lips = [delivery("1", "A", 4), delivery("2", "B", 3), delivery("3", "B", 1), delivery("4", "C", 9), delivery("5", "D", 6)]
    return sales.SalesTables(
        frame(spark, "vbak", *[dict(vbeln=o) for o in "ABCDF"]),
        frame(spark, "vbap", *items),
        frame(spark, "vbup", *[dict(vbeln=o, posnr=10, gbsta="A") for o in "ABCDE"]),
        frame(spark, "vbep", *lines),
        frame(spark, "lips", *lips),
        frame(spark, "likp", *[dict(vbeln=n) for n in "1234"]),  # delivery 5 has no header
    )


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_delivery_and_order_reports(spark):
    t = orders_with_deliveries(spark)
    assert rows(quality.orphan_delivery_lines(t.lips, t.likp)) == [("5", 900010, "D", 10, Decimal(6))]
    assert rows(quality.orphan_sales_items(t.vbak, t.vbap, t.vbup)) == [("E", 10, True, False), ("F", 10, False, True)]
    assert rows(quality.over_delivered_items(t.vbap, t.lips, t.likp)) == [("C", 10, "M", Decimal(5), Decimal(9), Decimal(4))]
    assert rows(quality.shared_delivered_totals(t, AS_OF)) == [("P", "M", "01", b, Decimal(4), 2) for b in (0, 1)]
    assert rows(quality.multi_bucket_netted_items(t, AS_OF)) == [(o, 10, Decimal(4), 2) for o in "AB"]
    overdue = sales.overdue_schedule_lines(t.vbak, t.vbap, t.vbup, t.vbep, AS_OF)
    assert rows(overdue.select("vbeln", "etenr", "days_overdue")) == [("C", 1, 14)]


def test_duplicate_headers_and_late_lines(spark):
    lips = frame(
        spark, "lips",
        delivery("1", "A", 4, erdat=date(2025, 6, 1), ingested_at=datetime(2025, 6, 2, 23, 59)),
        delivery("2", "A", 5, erdat=date(2025, 6, 1), ingested_at=datetime(2025, 6, 3, 0, 0)),
    )
    assert [(r["vbeln"], r["days_late"]) for r in quality.late_delivery_lines(lips).collect()] == [("2", 2)]
    likp = frame(spark, "likp", dict(vbeln="1"), dict(vbeln="2"), dict(vbeln="2"))
    assert [r["vbeln"] for r in quality.duplicate_delivery_headers(likp, lips).collect()] == ["2"]


def requirement(number: int, due: date, asked: int, issued: int, material: str = "M") -> dict:
    return dict(rsnum=number, rspos=1, werks="P", matnr=material, bdart="01", bdter=due, bdmng=Decimal(asked), enmng=Decimal(issued),
                lgort="L1", aufnr="1", plnum="", xloek="", kzear="")


def test_requirement_reports(spark):
    t = orders_with_deliveries(spark)
    resb = frame(spark, "resb", requirement(1, date(2025, 6, 10), 5, 2), requirement(2, date(2025, 6, 10), 2, 5), requirement(3, date(2025, 7, 1), 9, 0))
    assert rows(production.overdue_requirements(resb, AS_OF).select("rsnum", "open_qty", "days_overdue")) == [(1, Decimal(3), 5)]
    # June: 3 too little and 3 too much are issued. A and B share one delivered total of 4, C is 4 over: 14 - 4 - 4.
    # July: A and B ask for 16 less 4, and the two equal lines of D count once, with nothing delivered.
    parts = forecast.demand_components(resb, t, AS_OF, months=1).select("bucket", "production", "sales", "overwrite", "summed")
    assert rows(parts) == [(0, *map(Decimal, (0, 6, 6, 6))), (1, *map(Decimal, (9, 17, 17, 26)))]


def test_balance_reports(spark):
    day = lambda n: date(2025, 6, 15 + n)
    stock = lambda material, n, start, flow: dict(
        material=material, location="P", z_date=day(n), start_actual=None if start is None else Decimal(start), in_transit=None if flow is None else Decimal(flow),
        forecasted=Decimal(0), requirement_a=Decimal(0), requirement_b=Decimal(0))
    lob = frame(spark, "lob_days", stock("M", 0, 5, 1), stock("M", 1, 0, -9), stock("N", 0, 2, 0), stock("N", 1, 0, None), stock("O", 0, None, 1))
    assert rows(balance.balance_null_flows(lob, AS_OF)) == [("N", "P", day(1), "in_transit"), ("O", "P", day(0), "start_actual")]
    assert rows(shortages.balance_by_location_day(lob, AS_OF)) == [("P", day(0), 3, 2, 0, Decimal(8)), ("P", day(1), 2, 1, 1, Decimal(-3))]
    assert rows(shortages.projection_coverage(lob, AS_OF)) == [("P", 3, 1, 1 / 3)]
