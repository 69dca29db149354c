"""Table writes: snapshots, full refresh, merges and the guard against overwriting inputs."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace
from datetime import datetime, timezone

import pytest

from demandline.params import EXTRACT_RUN
from demandline.plans.forecast_jobs import merge_forecast
from demandline.schemas import FORECAST_KEY
from demandline.sources import parts, sinks

COLS = "LOCATION string, MATERIAL string, DEMAND_TYPE string, Current_Month int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="demandline-sink-test-")


def test_merge_leaves_the_files_of_other_parts(spark, scratch):
    table = parts.PartedTable(spark, f"{scratch}/forecast", FORECAST_KEY)
    old = [(f"P{i % 3}" if i else None, f"M{i}", "01", i) for i in range(200)]
    run = EXTRACT_RUN
    first = merge_forecast(table, spark.createDataFrame(old, COLS), run)
    assert rows(first.drop("TIMESTAMP")) == sorted(old, key=str)
    before = set(first.inputFiles())
    # One cell changes, with another load time.
    later = replace(run, run_ts=datetime(2025, 6, 16, 6, tzinfo=timezone.utc))
    new = [*old[:7], (*old[7][:3], 700), *old[8:]]
    second = merge_forecast(table, spark.createDataFrame(new, COLS), later)
    assert rows(second.drop("TIMESTAMP")) == sorted(new, key=str)
    assert {r[0] for r in second.select("TIMESTAMP").distinct().collect()} == {datetime(2025, 6, 16, 6)}
    assert len(before - set(second.inputFiles())) == 1 and len(before) > 10
    assert table.refresh(spark.createDataFrame(new, COLS)) == []


def test_merge_adds_new_keys_and_drops_unseeded_ones(spark, scratch):
    table = parts.PartedTable(spark, f"{scratch}/forecast", FORECAST_KEY)
    old = [("P1", "M1", "01", 5), ("P1", "M2", "01", 3), ("P1", "M3", "01", 1), (None, "M4", "01", 0)]
    new = [("P1", "M1", "01", 5), ("P1", "M2", "01", None), ("P2", "M9", "01", 2), (None, "M4", "01", 0)]
    for content in (old, new, [], new):
        table.refresh(spark.createDataFrame(content, COLS))
        assert rows(table.read()) == sorted(content, key=str)


def test_an_interrupted_merge_leaves_the_old_table(spark, scratch, monkeypatch):
    table = parts.PartedTable(spark, f"{scratch}/forecast", FORECAST_KEY)
    table.refresh(spark.createDataFrame([("P1", "M1", "01", 5)], COLS))

    def crash(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(table.lists, "write", crash)
        with pytest.raises(KeyboardInterrupt):
            table.refresh(spark.createDataFrame([("P1", "M1", "01", 6), ("P2", "M1", "01", 1)], COLS))
    assert rows(table.read()) == [("P1", "M1", "01", 5)]


def test_replace_table_refuses_a_target_inside_an_input(spark, scratch):
    source = f"{scratch}/extract"
    spark.createDataFrame([("P1", "M1", "01", 5)], COLS).write.parquet(source)
    with pytest.raises(sinks.TargetIsInput):
        sinks.replace_table(spark.read.parquet(source), f"{source}/result", [source])
    with pytest.raises(sinks.TargetIsInput):
        sinks.replace_table(spark.read.parquet(source), scratch, [source])
    # The input is still complete.
    assert spark.read.parquet(source).count() == 1


def test_half_written_snapshot_is_not_read(spark, scratch):
    table = sinks.SnapshotTable(spark, f"{scratch}/forecast")
    table.write(spark.createDataFrame([("P1", "M1", "01", 5)], COLS))
    good = table.latest()
    # A made-up snapshot folder without its commit marker, as after a crash.
    broken = f"{scratch}/forecast/snapshot={'9' * 20}-deadbeef"
    os.makedirs(broken)
    assert table.latest() == good


def test_every_session_with_one_setting_shares_its_tables(spark):
    """Spark gives each session a folder of its own below the configured one."""
    context, before = spark.sparkContext, spark.sparkContext.getCheckpointDir()
    shared = tempfile.mkdtemp(prefix="demandline-shared-")
    roots = set()
    for _ in range(2):
        context.setCheckpointDir(shared)
        roots.add(sinks.table_root(spark, "demand_forecast"))
    context.setCheckpointDir(before)
    assert len(roots) == 1
