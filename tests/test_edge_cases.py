"""Edge cases of the controls, gates and promotion on small hand-built frames."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators import controls as C
from claimgate.operators import promote as P
from claimgate.operators import register as R
from claimgate.plans.suite import fused_snapshot_stats, snapshot_key_stats
from claimgate.sources import landing, raw
from tests.factories import LOAD, event_frame, event_row, landed_frame, snapshot_frame, snapshot_row

DAY = dt.date(2026, 3, 2)


def _keys(spark, *dates):
    return spark.createDataFrame([("f1", d) for d in dates], "feed string, batch_date date")


def _by_date(df):
    return {r["batch_date"]: r.asDict() for r in df.collect()}


def test_empty_batch_fails_c2_c4_but_passes_c8(spark):
    rows = snapshot_frame(spark, [snapshot_row()])
    proj = raw.snapshot_projection(rows)
    stats, dups = fused_snapshot_stats(snapshot_key_stats(proj))
    keys = _keys(spark, DAY, dt.date(2026, 3, 3))
    c2 = _by_date(C.control_non_negative(keys, stats))
    c8 = _by_date(C.control_duplicate_key(keys, stats, dups))
    empty = dt.date(2026, 3, 3)
    assert (c2[empty]["status"], c2[empty]["fail_count"], c2[empty]["total_count"]) == ("FAIL", 0, 0)
    assert c2[DAY]["status"] == "PASS"
    assert (c8[empty]["status"], c8[empty]["variance"], c8[empty]["duplicate_keys"]) == ("PASS", 0.0, None)


def test_negative_rows_count_once_and_null_amounts_never(spark):
    rows = snapshot_frame(spark, [
        snapshot_row(claim_id="A", claim_amount_incurred="-500.00", reserve_amount="-500.00", src_file_row_number=2),
        snapshot_row(claim_id="B", paid_amount_to_date="N/A", src_file_row_number=3),
        snapshot_row(claim_id="C", reserve_amount="", src_file_row_number=4),
        snapshot_row(claim_id="D", paid_amount_to_date="0.00", src_file_row_number=5),
    ])
    stats, _ = fused_snapshot_stats(snapshot_key_stats(raw.snapshot_projection(rows)))
    r = _by_date(C.control_non_negative(_keys(spark, DAY), stats))[DAY]
    assert (r["total_count"], r["fail_count"], r["status"]) == (4, 1, "FAIL")


def test_pii_domain_is_exact_and_ignores_missing(spark):
    rows = snapshot_frame(spark, [
        snapshot_row(pii_class=v, src_file_row_number=i) for i, v in enumerate(["LOW", "low", " LOW ", "SECRET", "", "NULL", None, "HIGH"])
    ])
    stats, _ = fused_snapshot_stats(snapshot_key_stats(raw.snapshot_projection(rows)))
    r = _by_date(C.control_pii_domain(_keys(spark, DAY), stats))[DAY]
    assert (r["total_count"], r["fail_count"]) == (8, 3)


def test_duplicate_keys_trim_and_case_but_ignore_blanks(spark):
    ids = ["CLM1", " clm1 ", "CLM1", "CLM2", "", "NULL", None, "   ", "clm3", "CLM3"]
    rows = snapshot_frame(spark, [snapshot_row(claim_id=v, src_file_row_number=i) for i, v in enumerate(ids)])
    stats, dups = fused_snapshot_stats(snapshot_key_stats(raw.snapshot_projection(rows)))
    r = _by_date(C.control_duplicate_key(_keys(spark, DAY), stats, dups))[DAY]
    assert (r["total_count"], r["fail_count"], r["variance"], r["status"]) == (10, 3, 2.0, "FAIL")
    assert r["duplicate_keys"] == "CLM1, CLM3"


def test_duplicate_key_list_is_capped_but_counts_exact(spark):
    ids = [f"K{i:03d}" for i in range(150) for _ in range(2)]
    rows = snapshot_frame(spark, [snapshot_row(claim_id=v, src_file_row_number=i) for i, v in enumerate(ids)])
    proj = raw.snapshot_projection(rows)
    stats, dups = fused_snapshot_stats(snapshot_key_stats(proj))
    r = _by_date(C.control_duplicate_key(_keys(spark, DAY), stats, dups))[DAY]
    assert r["fail_count"] == 150 and r["variance"] == 150.0
    listed = r["duplicate_keys"].split(", ")
    assert listed == sorted(listed) and len(listed) == 100 and listed[0] == "K000"
    assert C.duplicate_stats(proj).collect()[0]["duplicate_surplus"] == 150


def test_event_domain_counts_adjustment_and_lower_case(spark):
    types = ["CREATED", "ADJUSTMENT", "payment", "REOPENED", "", None, "NOTE"]
    ev = event_frame(spark, [event_row(COL_4=t, src_file_row_number=i) for i, t in enumerate(types)])
    stats = C.event_batch_stats(raw.events_projection(ev))
    r = _by_date(C.control_event_domain(_keys(spark, DAY), stats))[DAY]
    assert (r["total_count"], r["fail_count"], r["status"], r["blocking"]) == (7, 3, "FAIL", False)


def test_only_latest_load_of_a_file_counts(spark):
    later = LOAD + dt.timedelta(hours=4)
    rows = snapshot_frame(spark, [
        snapshot_row(claim_id="OLD", claim_amount_incurred="-1.00"),
        snapshot_row(claim_id="NEW", loaded_at=later),
        snapshot_row(claim_id="NEW", loaded_at=later),
    ])
    proj = raw.snapshot_projection(rows)
    assert sorted(r["claim_id"] for r in proj.collect()) == ["NEW", "NEW"]
    counts = raw.loaded_counts(rows, event_frame(spark, [event_row()])).collect()
    snap = [r for r in counts if r["dataset"] == "snapshot"][0]
    assert (snap["loaded_rows"], snap["loads"]) == (2, 2)


def test_header_check_is_case_sensitive(spark):
    snap_header = list(D.SNAPSHOT_FIELDS)
    landed = landed_frame(spark, [
        ("a", "f1", "snapshot", "20260302", snap_header + ["extra"], 1),
        ("b", "f1", "events", "20260302", [h.upper() for h in D.EVENT_FIELDS], 1),
        ("c", "f1", "events", "20260302", D.EVENT_FIELDS[:-1], 1),
        ("d", "f1", "snapshot", "20260302", None, 1),
    ])
    got = {r["file_name"]: (r["missing"], r["passed"]) for r in landing.header_check(landed).collect()}
    assert got["a"] == ([], True)
    assert got["b"][1] is False and len(got["b"][0]) == 10
    assert got["c"] == (["note"], False)
    assert got["d"] == (D.SNAPSHOT_REQUIRED, False)


def test_row_recon_missing_and_null_trailer(spark):
    landed = landed_frame(spark, [
        ("landing/f1/claims_snapshot_20260302.csv", "f1", "snapshot", "20260302", [], None),
    ])
    counts = spark.createDataFrame([("landing/f1/claims_snapshot_20260302.csv", "snapshot", 5, 1)],
                                   "src_filename string, dataset string, loaded_rows bigint, loads bigint")
    r = C.control_row_recon(_keys(spark, DAY), landed, counts).collect()[0]
    assert (r["status"], r["total_count"], r["fail_count"], r["variance"]) == ("FAIL", 2, 2, 0.0)


# ---------------------------------------------------------------- gates over stored results

RESULT_SCHEMA = "run_id string, control_id string, status string, blocking_flag boolean, severity string"


def _lookup(spark):
    entries = R.entries_from_rows([
        {"control_id": "C1_SCHEMA", "type": "precheck"},
        {"control_id": "C5_EVENT_DOMAIN", "severity": "WARN", "blocking": False},
        {"control_id": "C2_DQ_NON_NEGATIVE"},
        {"control_id": "C7_PROMOTION_GATE", "type": "gate"},
    ])
    return R.register_lookup(spark, entries)


# ---------------------------------------------------------------- register defaults


def test_register_defaults_and_dropped_entries():
    entries = R.entries_from_rows([
        {"control_id": None, "id": " C9 ", "type": None, "severity": None, "threshold": None},
        {"control_id": None, "id": None, "description": "no id"},
        {"control_id": "C11", "severity": " warn ", "enabled": None, "blocking": None, "params": [{"name": "status", "value": "OPEN"}]},
    ])
    assert [e.control_id for e in entries] == ["C9", "C11"]
    c9, c11 = entries
    assert (c9.type, c9.severity, c9.enabled, c9.blocking, c9.threshold, c9.description) == ("sql", "BLOCK", True, True, 0.0, "C9")
    assert (c11.severity, c11.blocking, c11.position, c11.params) == ("WARN", False, 2, {"status": "OPEN"})


def test_register_rejects_unknown_type():
    with pytest.raises(R.RegisterError):
        R.entries_from_rows([{"control_id": "X", "type": "shell"}])


def test_suite_order_puts_gates_last():
    entries = R.entries_from_rows([
        {"control_id": "G", "type": "gate"}, {"control_id": "A"}, {"control_id": "B", "enabled": False},
    ])
    assert [(p, e.control_id) for p, e in R.suite_order(entries)] == [(1, "A"), (2, "B"), (3, "G")]


# ---------------------------------------------------------------- promotion


def test_latest_per_key_tie_breaks_and_keeps_case(spark):
    rows = snapshot_frame(spark, [
        snapshot_row(claim_id="CLM1", policy_id="P-old", src_file_row_number=2),
        snapshot_row(claim_id="CLM1", policy_id="P-new", src_file_row_number=3),
        snapshot_row(claim_id="clm1", policy_id="P-lower", src_file_row_number=4),
        snapshot_row(claim_id="", policy_id="P-null-a", src_file_row_number=5),
        snapshot_row(claim_id="NULL", policy_id="P-null-b", src_file_row_number=6),
    ])
    out = P.latest_per_key(raw.snapshot_projection(rows), _keys(spark, DAY))
    got = {r["claim_id"]: r["policy_id"] for r in out.collect()}
    assert got == {"CLM1": "P-new", "clm1": "P-lower", None: "P-null-b"}


def _state(spark, rows):
    schema = ("claim_id string, batch_date date, policy_id string, customer_id string, claim_amount_incurred decimal(18,2), "
              "paid_amount_to_date decimal(18,2), reserve_amount decimal(18,2), loss_date date, report_date date, "
              "claim_status string, pii_class string, loaded_at timestamp_ntz")
    full = [(cid, d, "P", "C", None, None, None, d, d, st, "LOW", LOAD) for cid, d, st in rows]
    return spark.createDataFrame(full, schema)


def test_upsert_overwrites_inserts_and_reinserts_null_keys(spark):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    state = _state(spark, [("A", d1, "OPEN"), ("B", d1, "OPEN"), (None, d1, "OPEN")])
    src = _state(spark, [("A", d2, "PAID"), ("C", d2, "OPEN"), (None, d2, "DENIED")])
    once = P.snapshot_upsert(state, src)
    twice = P.snapshot_upsert(once, src)
    got = sorted((r["claim_id"] or "~", r["claim_status"]) for r in once.collect())
    assert got == [("A", "PAID"), ("B", "OPEN"), ("C", "OPEN"), ("~", "DENIED"), ("~", "OPEN")]
    def keyed(df):
        return sorted((r["claim_id"], r["claim_status"]) for r in df.collect() if r["claim_id"] is not None)

    assert keyed(once) == keyed(twice)
    assert twice.filter(F.col("claim_id").isNull()).count() == 3


def test_mart_keeps_dates_the_rebuild_lacks(spark):
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    T = dt.datetime(2026, 4, 1)
    mart = P.daily_mart(_state(spark, [("A", d1, "PAID"), ("B", d1, "DENIED")]), dt.datetime(2026, 3, 1))
    state = _state(spark, [("A", d2, "PAID"), ("B", d2, "OPEN")])
    merged = {r["batch_date"]: r.asDict() for r in P.mart_upsert(mart, P.daily_mart(state, T)).collect()}
    assert merged[d1]["claim_count"] == 2 and merged[d1]["refresh_ts"] == dt.datetime(2026, 3, 1)
    assert (merged[d2]["claim_count"], merged[d2]["paid_claim_count"], merged[d2]["refresh_ts"]) == (2, 1, T)
    stale = {r["batch_date"]: r["state"] for r in P.stale_mart_dates(mart, state).collect()}
    assert stale == {d1: "ONLY_IN_MART", d2: "MISSING_IN_MART"}
    rates = {r["batch_date"]: r["denial_rate"] for r in P.kpi_denial_rate(mart).collect()}
    assert rates[d1] == 0.5
