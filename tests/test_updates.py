"""Row updates: conditional assignment and keyed lookups, checked against plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandline.operators.updates import update_from_lookup, update_where

ROWS = "k1 string, k2 int, v int"
LOOKUP = "k1 string, k2 int, w int"


def test_update_where_keeps_rows_with_false_or_null_condition(spark):
    df = spark.createDataFrame([("a", 1, 5), ("b", 2, None), ("c", None, 7)], ROWS)
    out = update_where(df, F.col("k2") > 1, {"v": F.lit(0), "note": F.lit("set")})
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("a", 1, 5, None), ("b", 2, 0, "set"), ("c", None, 7, None)], key=str
    )


def test_update_where_assignments_read_the_old_row(spark):
    df = spark.createDataFrame([("a", 1, 5)], ROWS)
    out = update_where(df, F.lit(True), {"v": F.col("k2"), "k2": F.col("v")})
    assert [tuple(r) for r in out.collect()] == [("a", 5, 1)]


def brute_lookup(rows, lookup, default, where):
    """Plain-Python statement of update_from_lookup; None marks an ambiguous lookup."""
    out = []
    for k1, k2, v in rows:
        if not where(k1, k2, v):
            out.append((k1, k2, v))
            continue
        values = {w for (l1, l2, w) in lookup if k1 is not None and k2 is not None and (l1, l2) == (k1, k2)}
        if len(values) > 1:
            return None
        got = next(iter(values)) if values else None
        out.append((k1, k2, default if got is None else got))
    return out


# Few key values, so that matches, repeated lookups and NULL keys all occur.
row_st = st.tuples(
    st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None]), st.one_of(st.none(), st.integers(-5, 5))
)
rows_st = st.lists(row_st, max_size=8)
lookup_st = st.lists(row_st, max_size=6)


@settings(max_examples=25, deadline=None)
@given(rows=rows_st, lookup=lookup_st, default=st.one_of(st.none(), st.just(0)), limit=st.booleans())
def test_update_from_lookup_matches_brute_force(spark, rows, lookup, default, limit):
    df = spark.createDataFrame(rows, ROWS)
    lk = spark.createDataFrame(lookup, LOOKUP)
    where = (F.col("k1") != "b") if limit else None
    out = update_from_lookup(
        df, lk, ["k1", "k2"], "v", value="w",
        default=None if default is None else F.lit(default), where=where,
    )
    want = brute_lookup(rows, lookup, default, (lambda k1, k2, v: k1 is not None and k1 != "b") if limit else (lambda *a: True))
    if want is None:
        # A conflicting lookup only fails where a row actually reads it.
        try:
            got = [tuple(r) for r in out.collect()]
        except Exception as e:
            assert "more than one value" in str(e)
            return
        pytest.fail(f"expected an ambiguous lookup to fail, got {got}")
    assert Counter(tuple(r) for r in out.collect()) == Counter(want)


def test_lookup_with_repeated_equal_values_is_not_ambiguous(spark):
    df = spark.createDataFrame([("a", 1, None)], ROWS)
    lk = spark.createDataFrame([("a", 1, 4), ("a", 1, 4)], LOOKUP)
    out = update_from_lookup(df, lk, ["k1", "k2"], "v", value="w")
    assert [tuple(r) for r in out.collect()] == [("a", 1, 4)]


def test_lookup_with_null_and_value_is_ambiguous(spark):
    df = spark.createDataFrame([("a", 1, None)], ROWS)
    lk = spark.createDataFrame([("a", 1, 4), ("a", 1, None)], LOOKUP)
    out = update_from_lookup(df, lk, ["k1", "k2"], "v", value="w", message="two answers")
    with pytest.raises(Exception, match="two answers"):
        out.collect()


def test_lookup_adds_a_new_column(spark):
    df = spark.createDataFrame([("a", 1, 0), ("b", 2, 0)], ROWS)
    lk = spark.createDataFrame([("a", 1, 9)], LOOKUP)
    out = update_from_lookup(df, lk, ["k1", "k2"], "w", default=F.lit(-1), unique=True)
    assert out.columns == ["k1", "k2", "v", "w"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, 0, 9), ("b", 2, 0, -1)]
