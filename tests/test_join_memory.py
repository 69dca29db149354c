"""Joins with order items, status rows and headers, whose files say little of their size in memory."""

from __future__ import annotations

from datetime import date

import pytest

from demandline import schemas
from demandline.operators import quality, sales, supply

AS_OF = date(2024, 1, 15)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, found = tmp_path_factory.mktemp("extract"), {}
    for name in ("vbak", "vbap", "vbup", "vbep", "lips", "likp"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{folder}/{name}")
        found[name] = spark.read.parquet(f"{folder}/{name}")
    return sales.SalesTables(**found)


@pytest.mark.parametrize("job", [
    lambda t: sales.open_schedule_lines(t.vbak, t.vbap, t.vbup, t.vbep),
    lambda t: sales.schedule_line_month_buckets(t.vbak, t.vbap, t.vbup, t.vbep, AS_OF),
    lambda t: sales.overdue_schedule_lines(t.vbak, t.vbap, t.vbup, t.vbep, AS_OF),
    lambda t: sales.open_schedule_lines(t.vbak, t.vbap, t.vbup, t.vbep, keep_multiplicity=False),
    lambda t: sales.delivery_lines(t.lips, t.likp),
    lambda t: sales.delivered_quantity(t.lips, t.likp),
    lambda t: quality.orphan_delivery_lines(t.lips, t.likp),
    lambda t: quality.orphan_sales_items(t.vbak, t.vbap, t.vbup),
    lambda t: supply.item_deliveries(t.lips, t.likp),
], ids=["open lines", "month buckets", "overdue lines", "distinct lines", "deliveries", "delivered", "orphan deliveries", "orphan items", "item deliveries"])
def test_no_table_is_copied_whole_to_every_executor(tables, job):
    plan = job(tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
