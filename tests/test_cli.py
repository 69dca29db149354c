"""The command-line runner: job listing, one run, and the guard on the output folder."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest

from demandline import cli
from demandline.plans import forecast_jobs
from demandline.sources import sinks


def test_run_writes_the_job_result_as_a_snapshot(spark, sf001):
    out = tempfile.mkdtemp(prefix="demandline-cli-test-")
    path = cli.run(spark, "forecast_keys", sf001, f"{out}/keys", cli.planning_run(date(2025, 6, 15)))
    assert path.startswith(f"{out}/keys/snapshot=")
    assert spark.read.parquet(path).count() == forecast_jobs.forecast_keys(spark, sf001).count()


def test_run_refuses_an_output_inside_the_extract(spark, sf001):
    extract = tempfile.mkdtemp(prefix="demandline-cli-extract-")
    spark.read.parquet(f"{sf001}/resb.parquet").write.parquet(f"{extract}/resb.parquet")
    with pytest.raises(sinks.TargetIsInput):
        cli.run(spark, "forecast_keys", extract, f"{extract}/out")


def test_unknown_job(spark, sf001):
    with pytest.raises(KeyError):
        cli.run(spark, "no_such_job", sf001, tempfile.mkdtemp())


def test_a_run_plans_for_the_given_date(spark, sf001):
    plan = cli.planning_run(date(2025, 3, 1), 6)
    path = cli.run(spark, "forecast_month_calendar", sf001, tempfile.mkdtemp() + "/calendar", plan)
    rows = spark.read.parquet(path).collect()
    assert len(rows) == 7 and any(date(2025, 9, 1) in tuple(r) for r in rows)
