"""Small tables that a ``foreachBatch`` job carries from one micro-batch to the next: waiting rows, open windows and clocks.

Micro-batch ``b`` reads the newest version older than ``b`` and writes version ``b``, so a batch that runs again reads the
same rows and overwrites the same version.  Totals are not kept here but in Spark's keyed state
(:mod:`vitrine.streaming.keyed`).  The tables lie in the job's checkpoint folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = _fs(spark, path)
    return fs.exists(found)


class VersionedState:
    """A folder of named tables, one sub-folder ``v=<batch id>`` per committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        root, fs = _fs(self.spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v=") and fs.exists(
                self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_COMMITTED")
            ):
                out.append(int(name[2:]))
        return sorted(out)

    def _exists(self, name: str) -> bool:
        return self.exists(f"{self.root}/{name}")

    def close(self) -> None:
        """Mark the job as ended: its last version must not be continued."""
        path, fs = _fs(self.spark, f"{self.root}/_CLOSED")
        fs.create(path, True).close()

    def is_closed(self) -> bool:
        return self._exists("_CLOSED")

    def latest_before(self, batch_id: int) -> int | None:
        """The newest committed version older than a batch: as a rule that of the batch before it."""
        if self._exists(f"v={batch_id - 1}/_COMMITTED"):
            return batch_id - 1
        older = [v for v in self.versions() if v < batch_id]
        return older[-1] if older else None

    def path(self, version: int, name: str) -> str:
        return f"{self.root}/v={version}/{name}"

    def read(self, version: int | None, name: str, schema) -> DataFrame:
        """Table ``name`` of a version, or an empty table of ``schema`` when there is none."""
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(version, name))

    def write(self, version: int, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(version, name))

    def exists(self, path: str) -> bool:
        return path_exists(self.spark, path)

    def write_once(self, df: DataFrame, path: str) -> None:
        """Write a table that appears under `path` only when it is complete."""
        draft, fs = _fs(self.spark, f"{self.root}/drafts/{uuid.uuid4().hex}")
        df.write.parquet(draft.toString())
        target, _ = _fs(self.spark, path)
        fs.mkdirs(target.getParent())
        if not fs.rename(draft, target):
            raise RuntimeError(f"could not move a complete table to {path}")

    def write_json(self, version: int, name: str, value: dict) -> None:
        """A small record (clocks, counters) as one JSON file, written without a Spark job."""
        path, fs = _fs(self.spark, f"{self.path(version, name)}.json")
        out = fs.create(path, True)
        out.write(bytearray(json.dumps(value).encode("utf-8")))
        out.close()

    def read_json(self, version: int | None, name: str) -> dict | None:
        if version is None:
            return None
        path, fs = _fs(self.spark, f"{self.path(version, name)}.json")
        stream = fs.open(path)
        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        return json.loads("".join(lines))

    def first_deliveries(self, batch: DataFrame, batch_id: int, keys: list[str]) -> DataFrame:
        """The rows of a micro-batch whose upstream partition no earlier micro-batch has taken.

        An upstream job that repeats a micro-batch rewrites its partitions
        (``keys`` and the upstream ``batch_id``) as new files, and the file
        source delivers them again.  The partitions taken so far are a table
        of this state, as long as the list of partitions itself.
        """
        upstream = [*keys, "batch_id"]
        taken = self.read(self.latest_before(batch_id), "taken", batch.select(*upstream).schema)
        fresh = batch.join(taken, upstream, "left_anti").select(*batch.columns)
        self.write(batch_id, "taken", taken.unionByName(fresh.select(*upstream).distinct()))
        self.commit(batch_id)
        return fresh

    def commit(self, version: int) -> None:
        """Mark a version complete; only committed versions are ever read."""
        marker, fs = _fs(self.spark, f"{self.root}/v={version}/_COMMITTED")
        fs.create(marker, True).close()
