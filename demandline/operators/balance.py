"""Line of balance: roll projected stock forward day by day.

The roll-forward is defined day by day. On the planning date the
closing balance is actual stock plus the day's net flow; on each later day the
opening balance is looked up from the previous calendar day's closing balance of
the same material and location, and the closing balance adds the day's flow.
Nothing is coalesced, so a missing day or a NULL input makes every later balance
of the key NULL, and a previous day with two different closing balances makes
the lookup fail.

Here the loop is one window over a compact daily table:

1. Each future row contributes a step ``v``: ``start_actual + net`` on the
   planning date and ``net`` afterwards.
2. Rows are first aggregated per key and day (count, min and max of ``v``).
   The aggregation is decomposable, so a flood of copies of one key and day is
   combined map-side before the shuffle, and the window then holds at most one
   row per calendar day of each key.
3. Over all earlier days of the key, ``opening = sum(step)`` when the number of
   known steps equals the number of days since the planning date; otherwise it
   is NULL. That single count catches a missing anchor, a gap and a NULL flow.
4. The daily result is joined back to the rows, which keep their own ``net``.

Rows with a NULL material or location never match a lookup, so they are handled
with a projection and never enter the window (where they would all hash to one
partition).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandline.functions.quantities import net_flow, qty
from demandline.operators.updates import update_from_lookup
from demandline.schemas import LOB_COLUMNS

KEY = ["material", "location"]
DAY_KEY = KEY + ["z_date"]
CONFLICT_MESSAGE = "line of balance: the previous day holds conflicting closing balances"


def _key_known() -> Column:
    return F.col("material").isNotNull() & F.col("location").isNotNull()


def _day(as_of: date) -> Column:
    return F.datediff(F.col("z_date"), F.lit(as_of))


def daily_net_flow(lob: DataFrame) -> DataFrame:
    """Net planned movement of every dated projection row."""
    return lob.where(F.col("z_date").isNotNull()).select(*DAY_KEY, qty(net_flow()).alias("net"))


def anchor_balance(lob: DataFrame, as_of: date) -> DataFrame:
    """Rows on the planning date with closing balance = actual stock + net flow."""
    return lob.where(F.col("z_date") == F.lit(as_of)).withColumn(
        "z_end", qty(F.col("start_actual") + net_flow())
    ).select(*LOB_COLUMNS)


def closing_balance(lob: DataFrame, as_of: date) -> DataFrame:
    """Rows after the planning date with closing balance = stored opening + net flow."""
    return lob.where(F.col("z_date") > F.lit(as_of)).withColumn(
        "z_end", qty(F.col("z_start") + net_flow())
    ).select(*LOB_COLUMNS)


def prior_day_closing(lob: DataFrame) -> DataFrame:
    """Distinct stored closing balances moved forward one day (the next-day lookup)."""
    return (
        lob.where(F.col("z_date").isNotNull())
        .select(F.date_add("z_date", 1).alias("z_date"), "material", "location", "z_end")
        .distinct()
    )


def _multi_valued(lo: Column, hi: Column, known: Column, rows: Column) -> Column:
    """True when a group holds two or more distinct values, NULL counting as one."""
    return (lo != hi) | ((known > 0) & (known < rows))


def opening_balance(lob: DataFrame, as_of: date) -> DataFrame:
    """Opening balance of each row after the planning date from the stored
    closing balance of its key on the previous day; fails where that day holds
    two different stored closing balances."""
    prior = lob.where(_key_known() & (F.col("z_date") >= F.lit(as_of))).select(
        *KEY, F.date_add("z_date", 1).alias("z_date"), "z_end"
    )
    rows = lob.where(F.col("z_date") > F.lit(as_of)).select(*DAY_KEY)
    return update_from_lookup(
        rows, prior, DAY_KEY, "z_start", value="z_end", message=CONFLICT_MESSAGE
    ).select(*DAY_KEY, qty("z_start").alias("z_start"))


def stored_balance_conflicts(lob: DataFrame, as_of: date) -> DataFrame:
    """Days after the planning date whose previous day stores two or more
    different closing balances of the key (NULL counting as one value).

    These are the rows :func:`opening_balance` refuses; listing them lets the
    stored table be corrected instead of the lookup failing. Columns: key,
    ``z_date`` and ``stored_values`` (how many different values).
    """
    prior = (
        lob.where(_key_known() & (F.col("z_date") >= F.lit(as_of)))
        .groupBy("material", "location", F.date_add("z_date", 1).alias("z_date"))
        .agg((F.count_distinct("z_end") + F.max(F.col("z_end").isNull().cast("int"))).alias("stored_values"))
        .where(F.col("stored_values") >= 2)
    )
    days = lob.where(_key_known() & (F.col("z_date") > F.lit(as_of))).select(*DAY_KEY)
    return prior.join(days, DAY_KEY, "left_semi").select(
        *DAY_KEY, F.col("stored_values").cast("long").alias("stored_values")
    )


def _future_rows(lob: DataFrame, as_of: date) -> DataFrame:
    """Rows on or after the planning date with their day index, net flow and step."""
    day = _day(as_of)
    net = net_flow()
    return lob.where(F.col("z_date") >= F.lit(as_of)).select(
        *LOB_COLUMNS,
        day.alias("day"),
        net.alias("net"),
        F.when(day == 0, F.col("start_actual") + net).otherwise(net).alias("v"),
    )


def rolled_days(lob: DataFrame, as_of: date) -> DataFrame:
    """One row per known key and future day with the rolled opening balance.

    Columns: key, ``z_date``, ``day``, ``rows``, ``lo``/``hi``/``known`` of the
    step, ``stored_start`` (min stored opening, used on the planning date),
    ``opening`` (NULL on the planning date), ``conflict`` (the previous day holds
    two or more distinct closing balances) and ``values`` (how many).
    """
    daily = (
        _future_rows(lob, as_of)
        .where(_key_known())
        .groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("v").alias("known"),
            F.min("v").alias("lo"),
            F.max("v").alias("hi"),
            F.min("z_start").alias("stored_start"),
        )
        .withColumn("day", _day(as_of))
    )
    multi = _multi_valued(F.col("lo"), F.col("hi"), F.col("known"), F.col("rows"))
    once = F.when((F.col("known") == F.col("rows")) & ~multi, F.col("lo"))
    by_day = Window.partitionBy(*KEY).orderBy("day")
    before = by_day.rangeBetween(Window.unboundedPreceding, -1)
    previous = by_day.rangeBetween(-1, -1)
    with_opening = daily.withColumn("once", once).withColumn(
        "opening",
        F.when(
            (F.col("day") > 0) & (F.count("once").over(before) == F.col("day")),
            F.sum("once").over(before),
        ),
    )
    # The previous day's closing balances are distinct from one another only if
    # its steps differ and its opening is known (or it is the planning date).
    prev_multi = F.when(multi & ((F.col("day") == 0) | F.col("opening").isNotNull()), F.lit(1)).otherwise(F.lit(0))
    return with_opening.withColumn("prev_multi", prev_multi).withColumn(
        "conflict", F.coalesce(F.max("prev_multi").over(previous) == 1, F.lit(False))
    )


def _guard(value: Column, conflict: Column) -> Column:
    return F.when(conflict, F.raise_error(F.lit(CONFLICT_MESSAGE))).otherwise(value)


def running_balance(lob: DataFrame, as_of: date, fail_on_conflict: bool = True) -> DataFrame:
    """Opening and closing balance of every row on or after the planning date.

    Columns: the ten projection columns (z_start and z_end recomputed), ``net``.
    Repeated rows are kept. With ``fail_on_conflict`` reading a balance of a row
    whose previous day holds conflicting closing balances raises an error.
    """
    rows = _future_rows(lob, as_of)
    known = rows.where(_key_known())
    unknown = rows.where(~_key_known())
    days = rolled_days(lob, as_of).select(*DAY_KEY, "opening", "conflict")
    joined = known.join(days, DAY_KEY, "inner")
    day0 = F.col("day") == 0
    z_start = F.when(day0, F.col("z_start")).otherwise(F.col("opening"))
    z_end = F.when(day0, F.col("v")).otherwise(F.col("opening") + F.col("net"))
    if fail_on_conflict:
        z_start, z_end = _guard(z_start, F.col("conflict")), _guard(z_end, F.col("conflict"))
    out_cols = [c for c in LOB_COLUMNS if c not in ("z_start", "z_end")]
    balanced = joined.select(
        *out_cols, qty(z_start).alias("z_start"), qty(z_end).alias("z_end"), qty("net").alias("net")
    )
    unmatched = unknown.select(
        *out_cols,
        qty(F.when(day0, F.col("z_start"))).alias("z_start"),
        qty(F.when(day0, F.col("v"))).alias("z_end"),
        qty("net").alias("net"),
    )
    return balanced.unionByName(unmatched)


def line_of_balance(lob: DataFrame, as_of: date) -> DataFrame:
    """The whole projection table with balances rolled forward from the planning date.

    Rows before the planning date or without a date keep their stored values.
    Fails (when the result is read) if a previous day holds conflicting
    closing balances for a key that has a row on the next day.
    """
    rolled = running_balance(lob, as_of).select(*LOB_COLUMNS)
    past = lob.where(~(F.col("z_date") >= F.lit(as_of)) | F.col("z_date").isNull()).select(*LOB_COLUMNS)
    return rolled.unionByName(past)


def balance_conflicts(lob: DataFrame, as_of: date) -> DataFrame:
    """Days after the planning date whose previous day holds two or more distinct
    closing balances of the key; empty when the roll-forward is well defined.

    After a conflict the roll-forward goes on with one of the known balances, so every
    conflict of a key is listed. Rows of one day share their opening balance and so have as many distinct
    closing balances as distinct steps, which the daily aggregation counts in the same scan.
    """
    daily = (
        _future_rows(lob, as_of).where(_key_known())
        .groupBy(*DAY_KEY)
        .agg((F.count_distinct("v") + F.max(F.col("v").isNull().cast("int"))).alias("steps"), F.min("v").alias("step"))
        .withColumn("day", _day(as_of))
    )
    by_day = Window.partitionBy(*KEY).orderBy("day")
    known = (F.col("day") == 0) | (F.count("step").over(by_day.rangeBetween(Window.unboundedPreceding, -1)) == F.col("day"))
    closings = daily.withColumn("closings", F.when(known, F.col("steps")).otherwise(1))
    return (
        closings.withColumn("values", F.max("closings").over(by_day.rangeBetween(-1, -1)))
        .where(F.col("values") >= 2).select(*DAY_KEY, F.col("values").cast("long").alias("values"))
    )


def balance_days(lob: DataFrame, as_of: date) -> DataFrame:
    """Rolled balance once per known key and day on or after the planning date.

    Rows of one key and day agree once the roll-forward succeeds, so each day
    is one row: ``z_start`` and ``z_end``. Reading a balance of a conflicting
    day fails, as the line of balance does.
    """
    days = rolled_days(lob, as_of)
    day0 = F.col("day") == 0
    agree = F.col("known") == F.col("rows")
    z_start = F.when(day0, F.col("stored_start")).otherwise(F.col("opening"))
    z_end = F.when(agree, F.when(day0, F.col("lo")).otherwise(F.col("opening") + F.col("lo")))
    return days.select(
        *DAY_KEY,
        qty(_guard(z_start, F.col("conflict"))).alias("z_start"),
        qty(_guard(z_end, F.col("conflict"))).alias("z_end"),
    )


def balance_gaps(lob: DataFrame, as_of: date) -> DataFrame:
    """Days after the planning date whose previous calendar day is missing for the key.

    Days are deduplicated per key first, so the window sees each calendar day
    once; ``previous_date`` is the key's latest earlier day, at any date.
    """
    days = (
        lob.where(_key_known() & F.col("z_date").isNotNull())
        .select(*DAY_KEY).distinct()
    )
    prev = F.lag("z_date").over(Window.partitionBy(*KEY).orderBy("z_date"))
    return (
        days.withColumn("previous_date", prev)
        .where(
            (F.col("z_date") > F.lit(as_of))
            & (F.col("previous_date").isNull() | (F.datediff("z_date", "previous_date") > 1))
        )
        .select(
            *DAY_KEY, "previous_date",
            (F.datediff("z_date", "previous_date") - 1).cast("int").alias("missing_days"),
        )
    )


#: Inputs whose NULL makes a balance unknown, in report order.
FLOW_COLUMNS = ["in_transit", "forecasted", "requirement_a", "requirement_b"]


def balance_null_flows(lob: DataFrame, as_of: date) -> DataFrame:
    """Rows on or after the planning date whose NULL inputs make balances unknown."""
    on_anchor = F.col("z_date") == F.lit(as_of)
    flags = [F.when(on_anchor & F.col("start_actual").isNull(), F.lit("start_actual"))]
    flags += [F.when(F.col(c).isNull(), F.lit(c)) for c in FLOW_COLUMNS]
    return (
        lob.where(F.col("z_date") >= F.lit(as_of))
        .select(*DAY_KEY, F.concat_ws(",", *flags).alias("null_fields"))
        .where(F.col("null_fields") != "")
    )
