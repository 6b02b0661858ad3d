"""An exactly-once folder sink for ``foreachBatch``.

Each micro-batch writes its outputs to new attempt folders and then appends a
commit record (batch id, attempt). Readers keep, per batch id, only the first
committed attempt, so a micro-batch replayed after a restart adds nothing and
a half-written attempt is never read. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch_id bigint, attempt string"


class CommittedSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}/attempt={attempt}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def committed(self) -> DataFrame:
        """First committed attempt per batch id."""
        path = f"{self.root}/_commits"
        if not self._exists(path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        commits = self.spark.read.parquet(path)
        return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, batch_id: int) -> bool:
        return self.committed().filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write_batch(self, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        """Write all outputs of one micro-batch, then commit them together."""
        if self.is_committed(batch_id):
            return
        attempt = uuid.uuid4().hex
        for name, frame in outputs.items():
            frame.write.mode("errorifexists").parquet(self._path(name, batch_id, attempt))
        record = self.spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def read(self, name: str, schema: str) -> DataFrame:
        """All committed rows of one output (batch_id and attempt columns dropped)."""
        path = f"{self.root}/{name}"
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.option("basePath", path).schema(
            f"{schema}, batch_id bigint, attempt string"
        ).parquet(path)
        keep = self.committed()
        return rows.join(keep, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
