"""Jobs that go on from stored results: repeated runs, later sessions and comparison with the run before."""

from __future__ import annotations

import tempfile
from datetime import date
from decimal import Decimal

import pytest

from demandline.operators import comparison
from demandline.schemas import FORECAST_KEY, month_column
from demandline.sources import named
from demandline.sources.tables import SchemaMismatch


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="demandline-daily-test-")


def test_named_results_outlive_the_catalog_and_are_replaced_whole(spark):
    name = f"results_{tempfile.mkdtemp()[-8:].replace('_', 'x')}.stock"
    with pytest.raises(SchemaMismatch):
        named.open_named(spark, name)
    named.replace_named(spark.range(5), name)
    named.replace_named(spark.range(3), name)
    assert spark.table(name).count() == 3
    spark.sql(f"DROP TABLE {name}")  # what a new session with an empty catalog finds
    assert named.open_named(spark, name).count() == 3
    assert named.replace_named(spark.range(2).selectExpr("id AS other"), name).columns == ["other"]


def test_a_source_is_never_replaced(spark, scratch):
    spark.range(4).write.parquet(f"{scratch}/source")
    spark.catalog.createTable("default.planning_source_of_test", f"{scratch}/source", "parquet")
    try:
        with pytest.raises(ValueError):
            named.replace_named(spark.range(1), "default.planning_source_of_test")
        assert spark.table("default.planning_source_of_test").count() == 4
    finally:
        spark.sql("DROP TABLE default.planning_source_of_test")


def test_changes_are_found_before_months_become_rows(spark):
    columns = [*FORECAST_KEY, *[month_column(n) for n in range(3)]]
    forecast_of = lambda *rows: spark.createDataFrame(
        [(*key, *map(Decimal, cells)) for key, cells in rows], ", ".join(f"`{c}` {'string' if c in FORECAST_KEY else 'decimal(18,3)'}" for c in columns)
    )
    old = forecast_of((("P", "A", None), (1, 2, 3)), (("P", "B", "T"), (0, 0, 4)), (("P", "C", "T"), (5, 0, 0)))
    new = forecast_of((("P", "A", None), (3, 7, 9)), (("P", "C", "T"), (4, 0, 8)), (("P", "D", "T"), (0, 6, 1)))
    got = comparison.forecast_changes(old, date(2025, 5, 15), new, date(2025, 6, 15), 2)
    june, july = date(2025, 6, 1), date(2025, 7, 1)
    assert {(r.material, r.demand_type, r.month_start, int(r.previous), int(r.current), int(r.change), r.key_status) for r in got.collect()} == {
        ("A", None, july, 3, 7, 4, "kept"),
        ("B", "T", july, 4, 0, -4, "removed"),
        ("C", "T", june, 5, 4, -1, "kept"),
        ("D", "T", july, 0, 6, 6, "added"),
    }
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.index("Generate") < plan.index("Join")
