"""Taking a wrongly promoted batch date back out of the curated claims."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators import promote as P
from claimgate.operators.controls import run_feed
from claimgate.operators.history import promoted_batches
from claimgate.plans.nightly import BATCH_KEY, replay_state, utc_now
from claimgate.plans.store import Store
from claimgate.sources import landing
from claimgate.sources.tables import ClaimTables


def withdraw_batch(tables: ClaimTables, store: Store, day: dt.date, refresh_ts: dt.datetime) -> str:
    """Write the claim state, mart and promotion history without the batches of one date.

    ``tables`` holds the state from before the promoted batches. The new state is
    what their merges give when those of ``day`` are left out, so a claim gets back
    the values of its latest other batch, or its own from before. The mart loses the
    date's row unless claims of that date remain. Every withdrawn run gets one
    WITHDRAWN record, which later withdrawals take into account. Returns the path
    of the new state.
    """
    log = tables.promotion_log
    if store.has("promotion_log"):
        log = log.unionByName(store.read("promotion_log"))
    promoted = promoted_batches(log, tables.run_audit).join(landing.batches(tables.landed_files), BATCH_KEY, "left_semi")
    kept = promoted.filter(F.col("batch_date") != F.lit(day)).withColumn("status", F.lit("PASSED"))
    path = store.write_version("claim_state", replay_state(tables, kept))

    mart = store.current("claims_mart", tables.claims_mart).filter(~F.col("batch_date").eqNullSafe(F.lit(day)))
    store.write_version("claims_mart", P.mart_upsert(mart, P.daily_mart(tables.spark.read.parquet(path), refresh_ts)))

    known = log.filter(F.col("status") == D.WITHDRAWN_STATUS).select("run_id")
    runs = tables.run_audit.filter((F.col("batch_date") == F.lit(day)) & run_feed().isNotNull()).select("run_id")
    withdrawn = log.filter(F.col("status") == D.PROMOTED_STATUS).join(runs, "run_id", "left_semi").join(known, "run_id", "left_anti")
    records = withdrawn.select(
        "run_id", "dataset_name", F.lit(utc_now()).cast("timestamp_ntz").alias("promoted_ts"), F.lit(D.WITHDRAWN_STATUS).alias("status")
    )
    # Stored before it is appended, as it is read from the same table.
    store.append("promotion_log", records.checkpoint(eager=True))
    return path
