"""Writing job results: full refresh, new-location writes and quarantine.

Plain Parquet folders have no transactions, so a result table here is a folder
of immutable *snapshots*. Each write creates a new snapshot folder in one Spark
write; the writer's job commit creates ``_SUCCESS`` last, and readers take the
newest snapshot that has it. An interrupted write therefore leaves the previous
table in place, never a mix, and nothing is ever overwritten in place or
deleted: old snapshots stay until an operator prunes them.

A job must never write into one of its own inputs: Spark reads lazily, so
overwriting an input would destroy the data the write is still reading.
"""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PATTERN = re.compile(r"^snapshot=(\d{20})-[0-9a-f]{8}$")


class TargetIsInput(ValueError):
    """The target of a write is, contains or lies inside one of the job's inputs."""


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path, so that aliases of one folder compare equal."""
    fs, hpath = _hadoop_fs(spark, path)
    return str(fs.makeQualified(hpath)).rstrip("/")


def refuse_inputs(spark: SparkSession, target: str, inputs: Iterable[str]) -> None:
    """Raise :class:`TargetIsInput` if ``target`` overlaps any input path."""
    t = qualified(spark, target) + "/"
    for src in inputs:
        s = qualified(spark, src) + "/"
        if t.startswith(s) or s.startswith(t):
            raise TargetIsInput(f"refusing to write {target!r}: it overlaps input {src!r}")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job tables and checkpoints.

    It is the folder that ``spark.checkpoint.dir`` names, or the one set on the
    context, so every session with the same setting finds the same tables and
    stream progress. (Spark itself adds a new folder below it for each
    session, which is not used here.) Only a local session may fall back to a fresh private
    temporary folder; on a cluster, executors cannot see a machine-local folder,
    so an unset checkpoint folder is an error there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job tables and checkpoints")
    folder = tempfile.mkdtemp(prefix="demandline-")
    sc.setCheckpointDir(folder)
    return folder


class SnapshotTable:
    """A table stored as immutable snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> list[str]:
        fs, hroot = _hadoop_fs(self.spark, self.root)
        if not fs.exists(hroot):
            return []
        names = []
        for st in fs.listStatus(hroot):
            name = st.getPath().getName()
            if SNAPSHOT_PATTERN.match(name) and fs.exists(st.getPath().suffix("/_SUCCESS")):
                names.append(name)
        return sorted(names)

    def latest(self) -> str | None:
        names = self._committed()
        return f"{self.root}/{names[-1]}" if names else None

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self) -> DataFrame:
        path = self.latest()
        if path is None:
            raise FileNotFoundError(f"no committed snapshot under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame, inputs: Iterable[str] = ()) -> str:
        """Write ``df`` as a new snapshot in one write and return its path."""
        refuse_inputs(self.spark, self.root, inputs)
        stamp = f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/snapshot={stamp}"
        df.write.mode("errorifexists").parquet(path)
        return path


def replace_table(df: DataFrame, target: str, inputs: Iterable[str] = ()) -> DataFrame:
    """Full refresh: the table at ``target`` becomes exactly ``df``, in one write.

    Refuses a target that overlaps an input. Returns the new table contents.
    """
    table = SnapshotTable(df.sparkSession, target)
    path = table.write(df, inputs)
    return df.sparkSession.read.parquet(path)


def table_root(spark: SparkSession, name: str) -> str:
    return os.path.join(work_dir(spark), "tables", name)
