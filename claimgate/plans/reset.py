"""Reset of the RAW, curated and mart layers, keeping every evidence table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.plans.store import Store
from claimgate.sources.tables import ClaimTables

DATA_LAYERS = ["claim_snapshot_rows", "claim_event_rows", "claim_state", "claims_mart"]
#: Tables of loads that the nightly job keeps in its store.
LOAD_TABLES = ["raw_snapshot", "raw_events"]
EVIDENCE_TABLES = ["run_audit", "control_results", "claim_exceptions", "promotion_log"]


def reset_layers(tables: ClaimTables, store: Store) -> DataFrame:
    """Record an empty version (same schema) of each data layer; leave evidence untouched.

    The RAW loads that the nightly job stored start anew, too.

    Returns the row count of every table after the reset: 0 for the data
    layers, counted from the new versions, and the unchanged count of each
    evidence table.
    """
    spark = tables.spark
    for name in LOAD_TABLES:
        store.start_anew(name)
    parts = []
    for name in DATA_LAYERS:
        path = store.write_version(name, tables.table(name).limit(0))
        parts.append(spark.read.parquet(path).agg(F.count("*").alias("rows_after")).select(F.lit(name).alias("table_name"), "rows_after"))
    for name in EVIDENCE_TABLES:
        parts.append(tables.table(name).agg(F.count("*").alias("rows_after")).select(F.lit(name).alias("table_name"), "rows_after"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
