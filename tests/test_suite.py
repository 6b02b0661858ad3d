"""The control suite agrees with the separate controls; user SQL matches a per-batch run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimgate import jobs
from claimgate.functions import domains as D
from claimgate.operators import register as R
from claimgate.operators.controls import duplicate_key
from claimgate.plans import custom_sql, suite as S
from claimgate.sources import raw
from claimgate.sources.tables import ClaimTables

BUILTIN = {
    D.C1_SCHEMA: jobs.control_schema, D.C2_NON_NEGATIVE: jobs.control_non_negative,
    D.C3_ROW_RECON: jobs.control_row_recon, D.C4_PII_DOMAIN: jobs.control_pii_domain,
    D.C5_EVENT_DOMAIN: jobs.control_event_domain, D.C6_RUN_AUDIT: jobs.control_run_audit,
    D.C8_DUPLICATE_KEY: jobs.control_duplicate_key,
}


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_suite_rows_equal_separate_controls(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = ClaimTables(spark, folder)
    entries = R.load_register(t.register)
    suite = S.evaluate_suite(S.BatchInputs.build(t), entries)
    assert suite.count() == suite.select("feed", "batch_date").distinct().count() * len(entries)
    for cid, fn in BUILTIN.items():
        alone = fn(spark, folder)
        cols = ["feed", "batch_date", "status", "total_count", "fail_count"]
        assert _rows(suite.filter(F.col("control_id") == cid), cols) == _rows(alone, cols), cid
    # The gate counts the batch's blocking rows, skipped ones included.
    prior = suite.filter(F.col("control_id") != D.C7_GATE)
    expect = prior.groupBy("feed", "batch_date").agg(
        F.count_if("blocking").alias("total_count"),
        F.count_if(F.col("blocking") & F.col("status").isin("FAIL", "ERROR")).alias("fail_count"),
    )
    gate = suite.filter(F.col("control_id") == D.C7_GATE)
    assert _rows(gate, ["feed", "batch_date", "total_count", "fail_count"]) == _rows(expect, ["feed", "batch_date", "total_count", "fail_count"])
    skipped = suite.filter(F.col("status") == "SKIP").select("fail_count", "total_count").distinct().collect()
    assert [tuple(r) for r in skipped] == [(0, None)]
    # Positions: register order, gates after all others.
    order = [r["control_id"] for r in suite.select("control_id", "position").distinct().orderBy("position").collect()]
    assert order[-1] == D.C7_GATE


def test_batch_controls_all_dates_equal_separate_controls(spark, data_dir):
    folder = f"{data_dir}/odd"
    fused = {(r["feed"], r["batch_date"]): r for r in jobs.batch_controls_all_dates(spark, folder).collect()}
    c2 = jobs.control_non_negative(spark, folder).collect()
    c8 = jobs.control_duplicate_key(spark, folder).collect()
    c5 = jobs.control_event_domain(spark, folder).collect()
    for r in c2:
        f = fused[(r["feed"], r["batch_date"])]
        assert (f["snapshot_rows"], f["negative_rows"]) == (r["total_count"], r["fail_count"])
    for r in c8:
        f = fused[(r["feed"], r["batch_date"])]
        assert (f["duplicate_surplus"], f["duplicate_groups"]) == (r["fail_count"], int(r["variance"]))
    for r in c5:
        f = fused[(r["feed"], r["batch_date"])]
        assert (f["event_rows"], f["bad_event_type_rows"]) == (r["total_count"], r["fail_count"])


def test_custom_sql_matches_running_each_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t = ClaimTables(spark, folder)
    entries = [e for e in R.load_register(t.register) if e.enabled and e.query]
    assert entries
    got = {(r["feed"], r["batch_date"], r["control_id"]): r for r in jobs.control_custom_sql(spark, folder).collect()}
    raw.snapshot_projection(t.snapshot_rows).createOrReplaceTempView("snapshot")
    raw.events_projection(t.event_rows).createOrReplaceTempView("events")
    keys = sorted({(k[0], k[1]) for k in got})[:4]
    for e in entries:
        for feed, day in keys:
            args = {"batch_date": day, "prev_batch_date": day - dt.timedelta(days=1), "feed": feed, "threshold": int(e.threshold)}
            args.update(e.params)
            first = spark.sql(e.query, args=args).limit(1).collect()[0]
            fail = first["fail_count"] if first["fail_count"] else 0
            r = got[(feed, day, e.control_id)]
            assert (r["total_count"], r["fail_count"]) == (first["total_count"], fail)
            assert r["status"] == ("PASS" if fail <= e.threshold else "FAIL")


def _entry(cid, query, params=None, threshold=0):
    return R.entries_from_rows([{"control_id": cid, "query": query, "params": params or [], "threshold": threshold}])[0]


def test_custom_sql_errors_status_and_binds(spark, data_dir):
    t = ClaimTables(spark, f"{data_dir}/sf0.001")
    inputs = S.BatchInputs.build(t)
    custom_sql.register_views(spark, inputs.batch_keys, inputs.snapshot, inputs.events)
    n_batches = inputs.batch_keys.count()
    base = "FROM snapshot WHERE batch_date = :batch_date AND feed = :feed"

    def results(entry):
        rows = custom_sql.evaluate(spark, inputs.batch_keys, entry).collect()
        assert len(rows) == n_batches
        return rows

    unknown = results(_entry("U", f"SELECT COUNT(*) AS total_count {base} AND claim_id = :nope"))
    assert {(r["status"], r["fail_count"], r["total_count"]) for r in unknown} == {("ERROR", 1, None)}
    empty = results(_entry("E", f"SELECT claim_id AS fail_count {base} AND 1 = 0"))
    assert {(r["status"], r["fail_count"]) for r in empty} == {("ERROR", 1)}
    forced = results(_entry("S", f"SELECT ' pass ' AS status, 99 AS fail_count, COUNT(*) AS total_count {base}"))
    assert {(r["status"], r["fail_count"]) for r in forced} == {("PASS", 99)}
    fallback = results(_entry("V", f"SELECT 0 AS fail_count, 5 AS control_value, COUNT(*) AS total_count {base}", threshold=4))
    assert {(r["status"], r["fail_count"]) for r in fallback} == {("FAIL", 5)}
    override = results(_entry("O", f"SELECT COUNT(*) AS total_count, 0 AS fail_count {base}", params=[{"name": "feed", "value": "nowhere"}]))
    assert {r["total_count"] for r in override} == {0}
    # Quoted text that looks like a bind is left alone.
    quoted = results(_entry("Q", f"SELECT COUNT(*) AS total_count, COUNT_IF(claim_id = ':feed') AS fail_count {base}"))
    assert {r["fail_count"] for r in quoted} == {0}


def test_runtime_failure_of_one_user_query_errors_only_that_entry(spark, data_dir):
    t = ClaimTables(spark, f"{data_dir}/sf0.001")
    entries = R.entries_from_rows([
        {"control_id": "C2_DQ_NON_NEGATIVE"},
        {"control_id": "BAD", "query": "SELECT CAST(claim_id AS INT) AS fail_count FROM snapshot WHERE batch_date = :batch_date AND feed = :feed"},
        {"control_id": "C7_PROMOTION_GATE", "type": "gate"},
    ])
    suite = S.evaluate_suite(S.BatchInputs.build(t), entries)
    statuses = {r["control_id"]: r["statuses"] for r in suite.groupBy("control_id").agg(F.collect_set("status").alias("statuses")).collect()}
    assert statuses["BAD"] == ["ERROR"]
    assert "ERROR" not in statuses["C2_DQ_NON_NEGATIVE"]
    assert statuses[D.C7_GATE] == ["FAIL"]


def test_correlate_binds_skips_quotes_comments_and_casts():
    sql = "SELECT ':feed', x::date FROM t -- :batch_date\nWHERE d = :batch_date AND f = :feed AND p = :prev_batch_date AND s = :status"
    out = custom_sql.correlate_binds(sql, overridden={"feed"})
    assert "':feed'" in out and "-- :batch_date" in out and "x::date" in out
    assert f"d = {custom_sql.OUTER}.batch_date" in out and "f = :feed" in out
    assert f"p = {custom_sql.OUTER}.prev_batch_date" in out and "s = :status" in out


def test_strict_gate_counts_warnings(spark, data_dir):
    t = ClaimTables(spark, f"{data_dir}/sf0.001")
    entries = R.entries_from_rows([
        {"control_id": "C5_EVENT_DOMAIN", "severity": "WARN"},
        {"control_id": "C7_PROMOTION_GATE", "type": "gate"},
    ])
    inputs = S.BatchInputs.build(t)
    plain = S.control_suite(inputs, entries).filter(F.col("control_id") == D.C7_GATE)
    strict = S.control_suite(inputs, entries, strict_gate=True).filter(F.col("control_id") == D.C7_GATE)
    assert {r["status"] for r in plain.collect()} == {"PASS"}
    warned = S.control_suite(inputs, entries).filter((F.col("control_id") == D.C5_EVENT_DOMAIN) & (F.col("status") == "FAIL")).count()
    assert strict.filter(F.col("status") == "FAIL").count() == warned > 0


def test_distinct_claims_within_five_percent_and_exact_when_small(spark, data_dir):
    for table_set in ("sf0.1", "odd"):
        folder = f"{data_dir}/{table_set}"
        approx = {(r["feed"], r["batch_date"]): r["approx_claims"] for r in jobs.distinct_claims_approx(spark, folder).collect()}
        proj = raw.snapshot_projection(ClaimTables(spark, folder).snapshot_rows)
        exact = {
            (r["feed"], r["batch_date"]): r["n"]
            for r in proj.groupBy("feed", "batch_date").agg(F.count_distinct(duplicate_key()).alias("n")).collect()
        }
        for key, value in approx.items():
            truth = exact.get(key, 0)
            if truth < 100:
                assert value == truth, (key, value, truth)
            else:
                assert abs(value - truth) <= 0.05 * truth, (key, value, truth)
