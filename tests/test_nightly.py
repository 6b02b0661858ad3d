"""The nightly gated batch: blocked batches change nothing, passed ones promote and refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators import promote as P
from claimgate.plans import nightly as N
from claimgate.plans.store import Store
from claimgate.sources import landing, raw
from claimgate.sources.tables import ClaimTables

DAY = dt.date(2026, 3, 2)
T = dt.datetime(2026, 4, 1, 7, 0)


def test_blocked_batches_leave_state_and_record_evidence(spark, data_dir, tmp_folder):
    t = ClaimTables(spark, f"{data_dir}/sf0.001")
    # A made-up register: the duplicate-key control plus a blocking check that always fails.
    always = "SELECT COUNT(*) AS total_count, COUNT(*) + 1 AS fail_count FROM snapshot WHERE batch_date = :batch_date AND feed = :feed"
    t._cache["control_register"] = spark.createDataFrame(
        [
            ("C8_DUPLICATE_CLAIM_ID", None, "sql", True, True, "BLOCK", None, None, [], 0, None),
            ("ALWAYS_FAILS", None, "sql", True, True, "BLOCK", None, None, [], 0, always),
            ("C7_PROMOTION_GATE", None, "gate", True, True, "BLOCK", None, None, [], None, None),
        ],
        t.register.schema,
    )
    store = Store(spark, tmp_folder)
    run = N.run_nightly(t, store, DAY, refresh_ts=T)
    batches = run.batches.collect()
    assert batches and all(b["status"] == "FAILED" and b["promoted_claims"] == 0 for b in batches)
    assert run.blocked
    assert store.current_path("claim_state") is None
    audit = run.audit.collect()
    assert {(a["status"], a["record_count"], a["dataset_name"]) for a in audit} == {("FAILED", 0, D.NIGHTLY_DATASET)}
    assert all(a["start_ts"] <= a["end_ts"] for a in audit)
    transitions = store.read("run_audit").groupBy("status").count().collect()
    assert {r["status"] for r in transitions} == {"STARTED", "FAILED"}
    assert run.results.count() == len(batches) * 3
    assert {b["blocking_failures"] for b in batches} >= {2}
    assert run.promotions.count() == 0


def test_passed_batches_promote_and_refresh_mart(spark, data_dir, tmp_folder):
    t = ClaimTables(spark, f"{data_dir}/sf0.001")
    # A register with only the warning control: every batch passes.
    t._cache["control_register"] = spark.createDataFrame(
        [("C5_EVENT_DOMAIN", None, "sql", True, False, "WARN", None, None, [], 0, None)],
        t.register.schema,
    )
    store = Store(spark, tmp_folder)
    run = N.run_nightly(t, store, DAY, refresh_ts=T)
    batches = {b["feed"]: b for b in run.batches.collect()}
    assert batches and all(b["status"] == "PASSED" for b in batches.values())
    keys = landing.batches(t.landed_files).filter(F.col("batch_date") == F.lit(DAY))
    latest = P.latest_per_key_ordered(raw.snapshot_projection(t.snapshot_rows), keys)
    expect_state = P.snapshot_upsert(t.claim_state, P.merge_source(latest))
    state = store.current("claim_state")
    cols = D.STATE_COLUMNS
    def ms(df):
        return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())

    assert ms(state) == ms(expect_state)
    per_feed = {r["feed"]: r["count"] for r in latest.groupBy("feed").count().collect()}
    assert {f: b["promoted_claims"] for f, b in batches.items()} == per_feed
    mart = {r["batch_date"]: r for r in store.current("claims_mart").collect()}
    assert mart[DAY]["refresh_ts"] == T
    assert run.promotions.count() == len(batches)
    audit = {a["status"] for a in run.audit.collect()}
    assert audit == {"PASSED"}
