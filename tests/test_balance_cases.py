"""Hand-worked line-of-balance case.

Planning date 2024-01-15, plant P1. Every row starts with stored opening and
closing balance 999, so 999 in a result means the row was left untouched.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from demandline import schemas
from demandline.operators import balance, shortages

AS_OF = date(2024, 1, 15)
N = None

# material, day, start_actual, in_transit, forecasted, requirement_a, requirement_b, expected z_start, expected z_end
CASES = [
    ("A", "2024-01-14", 50, 1, 1, 1, 1, 999, 999),    # history
    ("A", "2024-01-15", 100, 10, 5, 20, 5, 999, 90),  # anchor day
    ("A", "2024-01-16", 777, 0, 0, 100, 0, 90, -10),  # later actuals ignored; negative kept
    ("A", "2024-01-17", N, 30, 0, 5, 5, -10, 10),     # NULL actual is harmless after the anchor
    ("B", "2024-01-15", 10, 0, 0, 1, 0, 999, 9),
    ("B", "2024-01-17", 0, 5, 0, 0, 0, N, N),         # missing day
    ("B", "2024-01-18", 0, 5, 0, 0, 0, N, N),         # never recovers
    ("C", "2024-01-15", 10, 0, 0, 0, 0, 999, 10),
    ("C", "2024-01-16", 0, N, 0, 0, 0, 10, N),        # NULL flow
    ("C", "2024-01-17", 0, 1, 0, 0, 0, N, N),         # propagates
    ("D", "2024-01-14", 5, 0, 0, 0, 0, 999, 999),
    ("D", "2024-01-16", 5, 1, 0, 0, 0, N, N),         # no anchor row
    ("E", "2024-01-15", 5, 1, 0, 0, 0, 999, 6),       # copies of a day that agree
    ("E", "2024-01-15", 4, 2, 0, 0, 0, 999, 6),
    ("E", "2024-01-16", 0, 0, 0, 2, 0, 6, 4),         # carried once, not twice
    ("F", "2024-01-15", 10, 0, 0, 0, 0, 999, 10),
    ("F", "2024-01-16", 0, 1, 0, 0, 0, 10, 11),       # copies that disagree, no next day: legal
    ("F", "2024-01-16", 0, 2, 0, 0, 0, 10, 12),
    (N, "2024-01-15", 5, 0, 0, 0, 0, 999, 5),         # anchor needs no key match
    (N, "2024-01-16", 0, 1, 0, 0, 0, N, N),           # NULL key never matches
    ("A", N, 1, 1, 1, 1, 1, 999, 999),                # NULL date is never selected
]


def q(v):
    return None if v is None else Decimal(v)


def lob_frame(spark, cases):
    rows = [
        (m, "P1", None if d is None else date.fromisoformat(d), q(sa), q(it), q(fc), q(ra), q(rb), q(999), q(999))
        for m, d, sa, it, fc, ra, rb, _, _ in cases
    ]
    return spark.createDataFrame(rows, schemas.LOB_DAYS)


def key(r):
    return (r["material"], r["z_date"], r["start_actual"], r["in_transit"])


def expected(cases):
    return [
        ((m, None if d is None else date.fromisoformat(d), q(sa), q(it)), (q(zs), q(ze)))
        for m, d, sa, it, _, _, _, zs, ze in cases
    ]


def test_line_of_balance_hand_case(spark):
    out = balance.line_of_balance(lob_frame(spark, CASES), AS_OF).collect()
    got = sorted(((key(r), (r["z_start"], r["z_end"])) for r in out), key=repr)
    assert got == sorted(expected(CASES), key=repr)


def test_rerun_on_own_output_is_stable(spark):
    once = balance.line_of_balance(lob_frame(spark, CASES), AS_OF)
    twice = balance.line_of_balance(once, AS_OF)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_conflicting_copies_fail(spark):
    bad = CASES + [("F", "2024-01-17", 0, 0, 0, 0, 0, N, N)]
    df = balance.line_of_balance(lob_frame(spark, bad), AS_OF)
    with pytest.raises(Exception, match="conflicting closing balances"):
        df.collect()
    conflicts = balance.balance_conflicts(lob_frame(spark, bad), AS_OF).collect()
    assert [(r["material"], r["z_date"], r["values"]) for r in conflicts] == [("F", date(2024, 1, 17), 2)]


def test_no_conflicts_in_hand_case(spark):
    assert balance.balance_conflicts(lob_frame(spark, CASES), AS_OF).count() == 0


def test_shortage_reports(spark):
    lob = lob_frame(spark, CASES)
    days = [(r["material"], r["z_date"]) for r in shortages.shortage_days(lob, AS_OF).collect()]
    assert days == [("A", date(2024, 1, 16))]
    first = shortages.first_shortage(lob, AS_OF).collect()
    assert [(r["material"], r["first_date"], float(r["first_end"]), r["shortage_days"]) for r in first] == [
        ("A", date(2024, 1, 16), -10.0, 1)
    ]
    windows = shortages.shortage_windows(lob, AS_OF).collect()
    assert [(r["start_date"], r["end_date"], r["days"], float(r["lowest"])) for r in windows] == [
        (date(2024, 1, 16), date(2024, 1, 16), 1, -10.0)
    ]


def test_balance_summary(spark):
    rows = {r["material"]: r for r in shortages.balance_summary(lob_frame(spark, CASES), AS_OF).collect()}
    a = rows["A"]
    assert (a["days"], a["known_days"], float(a["lowest"]), a["lowest_date"], float(a["last_end"])) == (
        3, 3, -10.0, date(2024, 1, 16), 10.0
    )
    b = rows["B"]
    assert (b["days"], b["known_days"], b["last_end"]) == (3, 1, None)


def test_gaps(spark):
    gaps = {(r["material"], r["z_date"]): (r["previous_date"], r["missing_days"])
            for r in balance.balance_gaps(lob_frame(spark, CASES), AS_OF).collect()}
    assert gaps == {
        ("B", date(2024, 1, 17)): (date(2024, 1, 15), 1),
        ("D", date(2024, 1, 16)): (date(2024, 1, 14), 1),
    }


def test_opening_balance_fails_on_conflicting_stored_balances(spark):
    rows = [
        ("X", "P1", date(2024, 1, 15), q(0), q(0), q(0), q(0), q(0), q(0), q(1)),
        ("X", "P1", date(2024, 1, 15), q(0), q(0), q(0), q(0), q(0), q(0), None),
        ("X", "P1", date(2024, 1, 16), q(0), q(0), q(0), q(0), q(0), q(0), q(0)),
    ]
    df = balance.opening_balance(spark.createDataFrame(rows, schemas.LOB_DAYS), AS_OF)
    with pytest.raises(Exception, match="conflicting closing balances"):
        df.collect()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_opening_balance_fails_exactly_where_stored_conflicts_are_listed(spark, data_root, folder_name):
    from demandline.sources.tables import Extract

    lob = Extract(spark, str(data_root / folder_name)).lob_days
    as_of = date(2025, 6, 15)
    listed = balance.stored_balance_conflicts(lob, as_of).count()
    if listed:
        with pytest.raises(Exception, match="conflicting closing balances"):
            balance.opening_balance(lob, as_of).collect()
    else:
        balance.opening_balance(lob, as_of).collect()


def test_every_conflict_of_a_key_is_listed(spark):
    """After a first conflict the roll-forward goes on with a known balance; a day of unknown ones ends it."""
    day = lambda n: date(2024, 1, 15) + timedelta(days=n)
    flows = [(0, 1), (0, 2), (1, 1), (2, 5), (2, None), (3, 1), (4, None), (5, 1), (5, 2), (6, 1)]
    rows = [("M", "P", day(n), Decimal(9), Decimal(f) if f else None, Decimal(0), Decimal(0), Decimal(0), None, None) for n, f in flows]
    lob = spark.createDataFrame(rows, schemas.LOB_DAYS)
    got = balance.balance_conflicts(lob, day(0)).orderBy("z_date").collect()
    assert [(r["z_date"], r["values"]) for r in got] == [(day(1), 2), (day(3), 2)]
