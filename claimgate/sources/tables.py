"""Access to the claims tables stored as Parquet under one folder.

A folder holds one ``<name>.parquet`` per table: the RAW snapshot and event
rows with lineage, the landing listing, the control register, the evidence
tables (run audit, control results, exceptions, promotion log), the curated
claim state and the daily mart.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = [
    "claim_snapshot_rows",
    "claim_event_rows",
    "landed_files",
    "control_register",
    "run_audit",
    "control_results",
    "claim_exceptions",
    "promotion_log",
    "claim_state",
    "claims_mart",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass
class ClaimTables:
    """Lazily read tables of one folder; each property is a fresh scan plan."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def snapshot_rows(self) -> DataFrame:
        return self.table("claim_snapshot_rows")

    @property
    def event_rows(self) -> DataFrame:
        return self.table("claim_event_rows")

    @property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def register(self) -> DataFrame:
        return self.table("control_register")

    @property
    def run_audit(self) -> DataFrame:
        return self.table("run_audit")

    @property
    def control_results(self) -> DataFrame:
        return self.table("control_results")

    @property
    def claim_exceptions(self) -> DataFrame:
        return self.table("claim_exceptions")

    @property
    def promotion_log(self) -> DataFrame:
        return self.table("promotion_log")

    @property
    def claim_state(self) -> DataFrame:
        return self.table("claim_state")

    @property
    def claims_mart(self) -> DataFrame:
        return self.table("claims_mart")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Written intermediate tables and job outputs without an explicit target go
    below it, so that they survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/claimgate/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path
