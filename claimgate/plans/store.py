"""Where a job keeps its tables: a folder of Parquet tables with versioned state.

Parquet has no transactional MERGE, so a new curated state or mart is written
to a fresh folder and recorded in a small ``versions`` log; readers follow the
latest recorded version. Evidence tables are append-only. Nothing is ever
deleted: a reset or a new state is a new version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS_SCHEMA = "table_name string, path string, written_at timestamp_ntz, token string"


class Store:
    """A folder of tables: append-only evidence plus versioned replaceable tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def has(self, name: str) -> bool:
        return self._exists(self.path(name))

    def append(self, name: str, rows: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = rows.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def load_path(self, name: str) -> str:
        """Where a table of loads is kept: below its own name, or where a reset started it anew."""
        return self.current_path(name) or self.path(name)

    def append_load(self, name: str, rows: DataFrame, stored_run: str, partition_by: list[str]) -> None:
        """Append one run's rows; read with ``loads``, they replace the same files' earlier rows."""
        rows = rows.withColumn("stored_run", F.lit(stored_run))
        rows.write.mode("append").partitionBy(*partition_by).parquet(self.load_path(name))

    def loads(self, name: str) -> DataFrame | None:
        """Each file's rows as its latest run stored them; None when nothing is stored."""
        path = self.load_path(name)
        if not self._exists(path):
            return None
        rows = self.spark.read.parquet(path)
        latest = rows.groupBy("src_filename").agg(F.max("stored_run").alias("stored_run"))
        return rows.join(latest, ["src_filename", "stored_run"], "left_semi").drop("stored_run")

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        if self.has(name):
            return self.spark.read.parquet(self.path(name))
        if schema is None:
            raise FileNotFoundError(self.path(name))
        return self.spark.createDataFrame([], schema)

    # ---------------------------------------------------------- versioned tables

    def write_version(self, name: str, rows: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a new version of a replaceable table and record it as current."""
        token = f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
        path = self.path(f"{name}/v-{token}")
        writer = rows.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._record(name, path, token)
        return path

    def start_anew(self, name: str) -> None:
        """Leave a table of loads empty: later loads go to a new place."""
        token = f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
        self._record(name, self.path(f"{name}-anew/v-{token}"), token)

    def _record(self, name: str, path: str, token: str) -> None:
        entry = self.spark.createDataFrame(
            [(name, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), token)], VERSIONS_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.path("versions"))

    def current_path(self, name: str) -> str | None:
        if not self.has("versions"):
            return None
        rows = (
            self.spark.read.parquet(self.path("versions"))
            .filter(F.col("table_name") == name)
            .orderBy(F.desc("written_at"), F.desc("token"))
            .limit(1)
            .collect()
        )
        return rows[0]["path"] if rows else None

    def current(self, name: str, fallback: DataFrame | None = None) -> DataFrame:
        """The latest recorded version of a table, else ``fallback``."""
        path = self.current_path(name)
        if path is not None:
            return self.spark.read.parquet(path)
        if fallback is None:
            raise FileNotFoundError(f"no version of {name} under {self.root}")
        return fallback
