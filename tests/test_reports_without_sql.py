"""Reports that no SQL statement states: checked against plain Python or a round trip."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from demandline.operators import approx, production, quality
from demandline.plans import forecast_jobs
from demandline.sources.tables import Extract

# White space as Java's Unicode-aware ``\s`` sees it (the White_Space property).
WHITE_SPACE = "".join(map(chr, [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
]))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_quantiles_are_within_the_rank_error(spark, data_root, folder_name):
    x = Extract(spark, str(data_root / folder_name))
    got = {r["location"]: r for r in approx.approx_open_requirement_quantiles(x.resb).collect()}
    lines = production.open_requirements(x.resb).where("bdter IS NOT NULL").select("werks", "bdmng", "enmng").collect()
    values: dict = {}
    for w, b, e in lines:
        values.setdefault(w, []).append(None if b is None or e is None else float(b - e))
    assert set(got) == set(values)
    for loc, vs in values.items():
        vs = sorted(v for v in vs if v is not None)
        n = len(vs)
        slack = n / approx.QUANTILE_ACCURACY
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vs[max(0, math.floor(p * n - slack) - 1)]
            hi = vs[min(n - 1, math.ceil(p * n + slack))]
            assert lo <= got[loc][col] <= hi, (loc, col)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_untidy_codes_equal_a_plain_count(spark, data_root, folder_name):
    x = Extract(spark, str(data_root / folder_name))
    tables = {name: x.table(name) for name in quality.CODE_COLUMNS}
    want: Counter = Counter()
    tidy_of = {}
    for name, cols in quality.CODE_COLUMNS.items():
        for row in tables[name].select(*cols).collect():
            for c in cols:
                v = row[c]
                if v is None or v == "":
                    continue
                t = v.strip(WHITE_SPACE).upper()
                if t != v:
                    want[(name, c, v)] += 1
                    tidy_of[(name, c, v)] = t
    got = {(r["table_name"], r["column_name"], r["value"]): r for r in quality.untidy_codes(tables).collect()}
    assert {k: r["occurrences"] for k, r in got.items()} == dict(want)
    assert {k: r["tidy"] for k, r in got.items()} == tidy_of


def test_merge_refresh_round_trip(spark, sf001):
    want = Counter(map(tuple, forecast_jobs.compute_forecast(spark, sf001).collect()))
    first = Counter(map(tuple, forecast_jobs.forecast_merge_refresh(spark, sf001).collect()))
    again = Counter(map(tuple, forecast_jobs.forecast_merge_refresh(spark, sf001).collect()))
    assert first == want
    assert again == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_materials_within_five_percent(spark, data_root, folder_name):
    x = Extract(spark, str(data_root / folder_name))
    got = {r["location"]: r["materials"] for r in approx.approx_distinct_materials_by_location(x.resb).collect()}
    exact: dict = {}
    for w, m in x.resb.select("werks", "matnr").collect():
        exact.setdefault(w, set())
        if m is not None:
            exact[w].add(m)
    assert set(got) == set(exact)
    for loc, materials in exact.items():
        assert abs(got[loc] - len(materials)) <= 0.05 * len(materials), loc
