"""Quantity expressions shared by the forecast and the line of balance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandline.schemas import QTY


def qty(c: Column | str) -> Column:
    """Cast to the stored quantity type; an overflow raises under ANSI mode."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(QTY)


def zero_qty() -> Column:
    return F.lit(0).cast(QTY)


def net_flow() -> Column:
    """Planned stock movement of a projection day: receipts in transit and
    forecast receipts minus both requirements. NULL if any input is NULL."""
    return (
        F.col("in_transit") + F.col("forecasted") - F.col("requirement_a") - F.col("requirement_b")
    )


def clamp_negative(c: Column | str) -> Column:
    """Negative quantities become 0; NULL stays NULL (``greatest`` would not)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < 0, zero_qty()).otherwise(c)
