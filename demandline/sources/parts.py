"""A result table in hashed parts, of which a refresh writes only those that changed.

Rows belong to a part by a hash of their key. A small list names the folder of each part
and a digest of its rows. A refresh compares digests, writes the parts that differ into
a new folder, and then commits a new list; until then readers see the old one. So the files
of unchanged parts stay as they are, and an interrupted refresh leaves the old table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandline.sources.sinks import SnapshotTable, refuse_inputs, work_dir

PART_ROWS = 200_000
"""A new table gets a part for about so many rows, and at least :data:`MIN_PARTS`."""
MIN_PARTS = 16

_LIST = "part int, parts int, rows bigint, digest bigint, folder string"


class PartedTable:
    """A table under ``root`` whose rows are told apart by the columns ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.lists = SnapshotTable(spark, f"{self.root}/lists")

    def _listed(self) -> dict[int, tuple]:
        """Number of parts, rows, digest and folder of each part: a row for each of the table's parts."""
        if not self.lists.exists():
            return {}
        return {r["part"]: (r["parts"], r["rows"], r["digest"], r["folder"]) for r in self.lists.read().collect()}

    def read(self) -> DataFrame:
        listed = self._listed()
        if not listed:
            raise FileNotFoundError(f"no committed table under {self.root}")
        return self.spark.read.parquet(*[folder for *_, folder in listed.values()])

    def exists(self) -> bool:
        return self.lists.exists()

    def refresh(self, rows: DataFrame, inputs: list[str] = ()) -> list[int]:
        """Make the table hold exactly ``rows`` and return the parts that were written or removed.

        ``rows`` is computed once and kept in the checkpoint folder, as it is read for the digests and
        again for the parts that differ. A table without rows keeps one empty part, for its columns.
        """
        refuse_inputs(self.spark, self.root, inputs)
        work_dir(self.spark)
        rows = rows.checkpoint()
        old = self._listed()
        parts = next(iter(old.values()))[0] if old else max(MIN_PARTS, -(-rows.count() // PART_ROWS))
        part = F.pmod(F.xxhash64(*self.key), F.lit(parts)).cast("int")
        found = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*rows.columns)).alias("digest"))
        new = {r["part"]: (parts, r["rows"], r["digest"]) for r in found.collect()} or {0: (parts, 0, 0)}
        changed = [p for p in new if old.get(p, ())[:3] != new[p]]
        gone = [p for p in old if p not in new]
        if not changed and not gone:
            return []
        folder = f"{self.root}/rows-{uuid.uuid4().hex}"
        if changed:
            chosen = rows.withColumn("_part", part).where(F.col("_part").isin(changed))
            if new[changed[0]][1]:
                chosen.repartition("_part").write.partitionBy("_part").parquet(folder)
            else:
                chosen.drop("_part").write.parquet(f"{folder}/_part=0")
        entries = [(p, *new[p], f"{folder}/_part={p}" if p in changed else old[p][3]) for p in new]
        self.lists.write(self.spark.createDataFrame(entries, _LIST).coalesce(1))
        return sorted(changed + gone)
