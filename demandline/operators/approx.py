"""Approximate monitoring figures, computed with mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna quantile
summary (``percentile_approx``) are built per partition and merged, so their
memory per group is fixed however many rows a plant holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandline.operators.production import open_requirements

#: Relative standard deviation asked of HyperLogLog++; five standard
#: deviations fit in the 5 % error budget.
DISTINCT_RSD = 0.01

#: Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_materials_by_location(resb: DataFrame) -> DataFrame:
    """Approximate distinct non-NULL materials with requirement lines per plant."""
    return resb.groupBy(F.col("werks").alias("location")).agg(
        F.approx_count_distinct("matnr", DISTINCT_RSD).cast("double").alias("materials")
    )


def approx_open_requirement_quantiles(resb: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of open quantity per plant."""
    x = (F.col("bdmng") - F.col("enmng")).cast("double")
    q = F.percentile_approx(x, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        open_requirements(resb)
        .where(F.col("bdter").isNotNull())
        .groupBy(F.col("werks").alias("location"))
        .agg(q.alias("q"))
        .select("location", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )
