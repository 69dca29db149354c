"""Row updates expressed as projections and joins.

Planning tables are usually maintained with ``UPDATE ... SET ... WHERE`` and
``UPDATE ... SET col = (SELECT ... lookup ...)``. Parquet tables are immutable,
so here an update is a new DataFrame that keeps every row and changes the
assigned columns only where the condition holds; the caller writes the result
once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMBIGUOUS_LOOKUP = "lookup returns more than one value for a row"


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on the rows where ``cond`` is true; keep the rest.

    A NULL condition keeps the row, as a SQL ``WHERE`` does. Assigned values
    are computed from the row before the update, so assignments do not see one
    another. A new column name adds a column that is NULL on other rows.
    """
    def kept(name: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None)

    return df.withColumns({
        name: F.when(cond, value).otherwise(kept(name)) for name, value in assignments.items()
    })


def update_from_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: list[str],
    column: str,
    value: str | None = None,
    default: Column | None = None,
    where: Column | None = None,
    unique: bool = False,
    message: str = AMBIGUOUS_LOOKUP,
) -> DataFrame:
    """Set ``column`` from the ``value`` column of the ``lookup`` row with equal ``on`` keys.

    Keys match with plain equality, so a NULL key part never matches. Without
    a match the column becomes ``default`` (NULL if none is given). ``where``
    limits the update to some rows; the others keep their value.

    Several lookup rows with one value for a key count as one. Several
    different values (NULL counting as a value) make reading the updated
    column fail with ``message``, since the lookup has no single answer. The
    lookup is reduced to one row per key by a decomposable aggregation before
    the join, so a hot key is combined map-side and never multiplies the
    updated rows. With ``unique=True`` the caller guarantees one lookup row
    per key and the reduction is skipped.
    """
    value = value or column
    if unique:
        answers = lookup.select(*on, F.col(value).alias("_value"))
        looked = F.col("_value")
    else:
        answers = lookup.groupBy(*on).agg(
            F.min(value).alias("_value"),
            F.max(value).alias("_hi"),
            F.count(value).alias("_known"),
            F.count(F.lit(1)).alias("_rows"),
        )
        ambiguous = (F.col("_value") != F.col("_hi")) | (
            (F.col("_known") > 0) & (F.col("_known") < F.col("_rows"))
        )
        looked = F.when(ambiguous, F.raise_error(F.lit(message))).otherwise(F.col("_value"))
    new = looked if default is None else F.coalesce(looked, default)
    joined = df.join(answers, on, "left")
    cond = F.lit(True) if where is None else where
    return update_where(joined, cond, {column: new}).select(
        *df.columns, *([] if column in df.columns else [column])
    )
