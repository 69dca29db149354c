"""Run one job over an extract folder from the command line.

    python -m demandline <job> <extract> <output>
    spark-submit --py-files demandline.zip demandline/cli.py <job> <extract> <output>
    python -m demandline --list

The job runs on the active Spark session (as configured by ``spark-submit`` or
the environment) and its result is written as a new Parquet snapshot under
``<output>`` (``<output>/snapshot=<time>-<id>``). An output folder that overlaps
the extract is refused, so a job can never overwrite its own input.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from demandline.params import PlanningRun
from demandline.plans import balance_jobs, daily_jobs, forecast_jobs, supply_jobs
from demandline.sources import sinks
from demandline.streaming import jobs as streaming_jobs

JOB_MODULES = (forecast_jobs, balance_jobs, daily_jobs, supply_jobs, streaming_jobs)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job defined in the plan and streaming modules that needs only (spark, folder)."""
    out = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            required = [
                p.name for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty
            ]
            if required == ["spark", "folder"]:
                out[name] = fn
    return out


def planning_run(as_of: date | None = None, months: int = 18) -> PlanningRun:
    """A run for ``as_of``, today in UTC unless given, loaded now."""
    now = datetime.now(timezone.utc)
    return PlanningRun(as_of or now.date(), now, months)


def run(spark: SparkSession, job: str, folder: str, output: str, plan: PlanningRun | None = None) -> str:
    """Run ``job`` over ``folder`` and write its result as a new snapshot under ``output``.

    Jobs that depend on a planning date take it from ``plan``, or plan for today.
    """
    jobs = available_jobs()
    if job not in jobs:
        raise KeyError(f"unknown job {job!r}; use --list")
    table = sinks.SnapshotTable(spark, output)
    takes_run = "run" in inspect.signature(jobs[job]).parameters
    result = jobs[job](spark, folder, run=plan or planning_run()) if takes_run else jobs[job](spark, folder)
    return table.write(result, inputs=[folder])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="demandline", description=__doc__.split("\n\n")[0])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("extract", nargs="?", help="folder holding resb.parquet, vbak.parquet ...")
    parser.add_argument("output", nargs="?", help="folder for the result snapshots")
    parser.add_argument("--as-of", type=date.fromisoformat, help="planning date, as 2025-06-15; today unless given")
    parser.add_argument("--months", type=int, default=18, help="forecast horizon after the current month")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(available_jobs().items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if not (args.job and args.extract and args.output):
        parser.error("job, extract and output are required")
    spark = SparkSession.builder.appName(f"demandline-{args.job}").getOrCreate()
    print(run(spark, args.job, args.extract, args.output, planning_run(args.as_of, args.months)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
