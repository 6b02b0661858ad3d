"""Ready-to-run jobs over a folder of claims tables.

Each function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Jobs that must store
something (loads, merges, evidence, exports) write below the session's shared
checkpoint folder in a new folder per run, and return what they stored.

Parameters that a job needs beyond the tables have defaults here: the 30-day
window starting 2026-03-02, the newest 7 dates for dashboard views, and a
fixed refresh time for mart rebuilds.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators import analytics as A
from claimgate.operators import contracts as K
from claimgate.operators import controls as C
from claimgate.operators import evidence as E
from claimgate.operators import gates as G
from claimgate.operators import history as H
from claimgate.operators import profile, recheck, sharing
from claimgate.operators import promote as P
from claimgate.operators import register as R
from claimgate.operators.classification import column_classes, with_classification
from claimgate.plans import custom_sql
from claimgate.plans import nightly as N
from claimgate.plans import suite as S
from claimgate.plans.reset import reset_layers
from claimgate.plans.store import Store
from claimgate.plans.withdraw import withdraw_batch as withdraw
from claimgate.sources import landing as L
from claimgate.sources import raw as W
from claimgate.sources.received import load_received
from claimgate.sources.tables import ClaimTables, ensure_checkpoint_dir, read_table, scratch_dir
from claimgate.streaming import ingest as I
from claimgate.streaming.nightly import FILES_SCHEMA, run_nightly_on_files
from claimgate.streaming.sink import CommittedSink

DEFAULT_REFRESH_TS = dt.datetime(2026, 4, 1, 7, 0, 0)
DEFAULT_RECENT_DATES = 7


def _t(spark: SparkSession, folder: str) -> ClaimTables:
    return ClaimTables(spark, folder)


def _entries(t: ClaimTables) -> list[R.ControlEntry]:
    return R.load_register(t.register)


def _lookup(t: ClaimTables) -> DataFrame:
    return R.register_lookup(t.spark, _entries(t))


def _keys(t: ClaimTables) -> DataFrame:
    return L.batches(t.landed_files)


def _first_date(t: ClaimTables) -> dt.date:
    """The earliest landed batch date (the next date to promote after the curated state)."""
    row = L.batches(t.landed_files).agg(F.min("batch_date").alias("d")).collect()[0]
    return row["d"]


def _newest_run(t: ClaimTables) -> DataFrame:
    """The newest run of the audit (greatest start_ts, then run_id), as a one-row frame."""
    return t.run_audit.agg(F.max_by("run_id", F.struct("start_ts", "run_id")).alias("run_id"))


def _store(spark: SparkSession, purpose: str) -> Store:
    ensure_checkpoint_dir(spark)
    return Store(spark, scratch_dir(spark, purpose))


# ------------------------------------------------------------------ landing and RAW


def batch_files(spark: SparkSession, folder: str) -> DataFrame:
    return L.batch_files(_t(spark, folder).landed_files)


def drop_listing(spark: SparkSession, folder: str) -> DataFrame:
    return L.drop_listing(_t(spark, folder).landed_files)


def header_check(spark: SparkSession, folder: str) -> DataFrame:
    return L.header_check(_t(spark, folder).landed_files)


def loaded_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return W.loaded_counts(t.snapshot_rows, t.event_rows)


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return L.file_row_counts(t.landed_files, W.loaded_counts(t.snapshot_rows, t.event_rows))


def snapshot_projection(spark: SparkSession, folder: str) -> DataFrame:
    return W.snapshot_projection(_t(spark, folder).snapshot_rows)


def events_projection(spark: SparkSession, folder: str) -> DataFrame:
    return W.events_projection(_t(spark, folder).event_rows)


def raw_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Type the current snapshot loads, store accepted rows by batch_date and record rejected files."""
    t = _t(spark, folder)
    store = _store(spark, "raw-snapshot")
    def keep(rejected: DataFrame) -> DataFrame:
        store.append("rejected_files", rejected)
        return store.read("rejected_files")

    accepted, _ = W.raw_snapshot_load(t.snapshot_rows, keep)
    store.append("raw_snapshot", with_classification(accepted), ["batch_date"])
    return store.read("raw_snapshot").select(*D.SNAPSHOT_FIELDS, *D.SNAPSHOT_LINEAGE)


def raw_events_load(spark: SparkSession, folder: str) -> DataFrame:
    """Name the positional event fields and store the current loads by batch_day."""
    t = _t(spark, folder)
    store = _store(spark, "raw-events")
    store.append("raw_events", W.raw_events(t.event_rows), ["batch_day"])
    cols = D.EVENT_FIELDS + D.EVENT_LINEAGE + ["batch_day"]
    return store.read("raw_events").select(*cols)


# ------------------------------------------------------------------ contracts


def numeric_normalize(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return K.numeric_normalize(t.snapshot_rows, t.event_rows)


def snapshot_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    return K.snapshot_contract_violations(_t(spark, folder).snapshot_rows)


def events_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    return K.events_contract_violations(_t(spark, folder).event_rows)


def required_values(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return K.required_values(t.snapshot_rows, t.event_rows)


# ------------------------------------------------------------------ controls per batch


def _inputs(spark: SparkSession, folder: str) -> tuple[ClaimTables, S.BatchInputs]:
    t = _t(spark, folder)
    return t, S.BatchInputs.build(t)


def control_schema(spark: SparkSession, folder: str) -> DataFrame:
    """C1 alone: the per-file contract flags come from their own per-file aggregate."""
    t = _t(spark, folder)
    flags = K.file_violation_flags(t.snapshot_rows, t.event_rows)
    return C.control_schema(_keys(t), t.landed_files, flags)


def control_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    t, i = _inputs(spark, folder)
    return C.control_non_negative(i.batch_keys, i.snapshot_stats, R.threshold_of(_entries(t), D.C2_NON_NEGATIVE))


def control_row_recon(spark: SparkSession, folder: str) -> DataFrame:
    t, i = _inputs(spark, folder)
    return C.control_row_recon(i.batch_keys, i.landed, i.counts)


def control_pii_domain(spark: SparkSession, folder: str) -> DataFrame:
    t, i = _inputs(spark, folder)
    return C.control_pii_domain(i.batch_keys, i.snapshot_stats, R.threshold_of(_entries(t), D.C4_PII_DOMAIN))


def control_event_domain(spark: SparkSession, folder: str) -> DataFrame:
    t, i = _inputs(spark, folder)
    return C.control_event_domain(i.batch_keys, i.event_stats, R.threshold_of(_entries(t), D.C5_EVENT_DOMAIN))


def control_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    min_rows = int(float(R.param_of(_entries(t), D.C6_RUN_AUDIT, "min_rows", 1)))
    return C.control_run_audit(_keys(t), t.run_audit, min_rows)


def control_duplicate_key(spark: SparkSession, folder: str) -> DataFrame:
    t, i = _inputs(spark, folder)
    return C.control_duplicate_key(
        i.batch_keys, i.snapshot_stats, i.duplicate_stats, R.threshold_of(_entries(t), D.C8_DUPLICATE_KEY)
    )


def control_custom_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Every enabled register entry with its own query, against every batch."""
    t, i = _inputs(spark, folder)
    ensure_checkpoint_dir(spark)
    custom_sql.register_views(spark, i.batch_keys, i.snapshot, i.events)
    # Each entry runs as its own small job, so a query failing at run time gives ERROR rows for that entry only.
    frames = [
        custom_sql.materialize_or_error(spark, i.batch_keys, e, custom_sql.evaluate(spark, i.batch_keys, e))
        for e in _entries(t) if e.enabled and e.query
    ]
    if not frames:
        return spark.createDataFrame([], custom_sql.RESULT_SCHEMA)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def control_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The whole register against every batch; the results are appended to the evidence."""
    return _decide_and_record(spark, folder)[0]


def _decide_and_record(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The suite's results and what exactly failed, both appended to the evidence."""
    t, i = _inputs(spark, folder)
    entries = _entries(t)
    store = _store(spark, "suite-evidence")
    suite = S.evaluate_suite(i, entries)
    failures = S.evidence_details(i, suite, entries).checkpoint(eager=True)
    started = N.utc_now()
    run_ids = N.run_ids_for(i.batch_keys, started, store.root.rsplit("-", 1)[-1][:8])
    hashes = custom_sql.definition_hashes(spark, entries)
    store.append("control_results", E.suite_evidence(suite, run_ids, started, hashes, failures))
    return suite, failures


def evidence_details(spark: SparkSession, folder: str) -> DataFrame:
    """What exactly failed in each batch: the first contract errors, differing counts, failed controls and duplicate keys."""
    return _decide_and_record(spark, folder)[1]


def batch_controls_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    t, i = _inputs(spark, folder)
    return S.batch_controls_all_dates(i)


def blocked_batch_reasons(spark: SparkSession, folder: str) -> DataFrame:
    t, i = _inputs(spark, folder)
    entries = _entries(t)
    ensure_checkpoint_dir(spark)
    return S.blocked_batch_reasons(S.evaluate_suite(i, entries), entries)


def control_gate(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return G.control_gate(t.control_results, _lookup(t))


def control_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return G.control_summary(t.control_results, _lookup(t))


def promotion_decision(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return G.promotion_decision(t.run_audit, t.control_results, _lookup(t))


def severity_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Stored-procedure verdict per audited run, after evaluating and storing C2 and its exceptions.

    C2 is evaluated for each run's feed and batch date and stored beside the
    run's earlier results, with an exception row per negative snapshot row. The
    verdict then reads severity and status of all of them, not the blocking flag.
    """
    t = _t(spark, folder)
    store = _store(spark, "severity-procedure")
    started = N.utc_now()
    run_ids = t.run_audit.select("run_id", "batch_date", C.run_feed().alias("feed"))
    keys = run_ids.select("feed", "batch_date").distinct()
    proj = W.snapshot_projection(t.snapshot_rows)
    found = keys.join(C.snapshot_batch_stats(proj), ["feed", "batch_date"], "left")
    negative = F.coalesce("negative_rows", F.lit(0)).cast("bigint")
    suite_rows = found.select(
        "feed", "batch_date", F.lit(D.C2_NON_NEGATIVE).alias("control_id"),
        F.when(negative > 0, F.lit(D.FAIL)).otherwise(F.lit(D.PASS)).alias("status"), F.lit(True).alias("blocking"),
        F.lit("BLOCK").alias("severity"), F.coalesce("snapshot_rows", F.lit(0)).cast("bigint").alias("total_count"),
        negative.alias("fail_count"), F.lit(None).cast("double").alias("variance"),
    )
    store.append("control_results", E.suite_evidence(suite_rows, run_ids, started))
    store.append("claim_exceptions", E.exception_rows(P.batch_rows(proj, keys), run_ids, started).select(*E.EXCEPTION_COLUMNS))
    stored = t.control_results.select("run_id", "severity", "status").unionByName(
        store.read("control_results").select("run_id", "severity", "status")
    )
    return G.severity_verdict(t.run_audit, stored)


def strict_gate(spark: SparkSession, folder: str) -> DataFrame:
    return G.strict_gate(_t(spark, folder).control_results)


def register_table(spark: SparkSession, folder: str) -> DataFrame:
    return R.register_table(spark, _entries(_t(spark, folder)))


# ------------------------------------------------------------------ DQ rules


def _rules(t: ClaimTables) -> DataFrame:
    return C.rule_counts(W.snapshot_projection(t.snapshot_rows), W.current_snapshot_rows(t.snapshot_rows))


def rule_balance(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(_t(spark, folder)).filter(F.col("rule_id") == "DQ001")


def rule_close_date(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(_t(spark, folder)).filter(F.col("rule_id") == "DQ002")


def rule_rtw_date(spark: SparkSession, folder: str) -> DataFrame:
    return _rules(_t(spark, folder)).filter(F.col("rule_id") == "DQ003")


def metric_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return C.metric_evidence(_rules(_t(spark, folder)))


def batch_recon(spark: SparkSession, folder: str) -> DataFrame:
    """Per date with a landed snapshot file: declared rows against rows carrying that date."""
    t = _t(spark, folder)
    snap_files = t.landed_files.filter(F.col("dataset") == "snapshot").select(
        L.file_day(F.col("file_date")).alias("batch_date"), "trailer_rows"
    ).filter(F.col("batch_date").isNotNull())
    expected = snap_files.groupBy("batch_date").agg(F.sum("trailer_rows").alias("expected_rows"))
    actual = W.snapshot_projection(t.snapshot_rows).groupBy("batch_date").agg(F.count("*").alias("actual_rows"))
    j = expected.join(actual, "batch_date", "left")
    act = F.coalesce("actual_rows", F.lit(0).cast("bigint"))
    return j.select(
        "batch_date", F.col("expected_rows").cast("bigint").alias("expected_rows"), act.alias("actual_rows"),
        F.coalesce(F.col("expected_rows") == act, F.lit(False)).alias("ok"),
    )


# ------------------------------------------------------------------ promotion, mart and KPIs


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return P.latest_per_key(W.snapshot_projection(t.snapshot_rows), _keys(t))


def snapshot_upsert(spark: SparkSession, folder: str, batch_date: dt.date | None = None) -> DataFrame:
    """Merge date D's deduplicated rows into the curated state and store the new state."""
    t = _t(spark, folder)
    day = batch_date or _first_date(t)
    keys = _keys(t).filter(F.col("batch_date") == F.lit(day))
    latest = P.latest_per_key_ordered(W.snapshot_projection(t.snapshot_rows), keys)
    new_state = P.snapshot_upsert(t.claim_state, P.merge_source(latest))
    store = _store(spark, "claim-state")
    return spark.read.parquet(store.write_version("claim_state", new_state))


def promoted_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.promoted_counts(spark, _t(spark, folder).claim_state)


def daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    return P.daily_mart(_t(spark, folder).claim_state, DEFAULT_REFRESH_TS)


def mart_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the mart rebuilt from the curated state into the stored mart, and store it."""
    t = _t(spark, folder)
    merged = P.mart_upsert(t.claims_mart, P.daily_mart(t.claim_state, DEFAULT_REFRESH_TS))
    store = _store(spark, "claims-mart")
    return spark.read.parquet(store.write_version("claims_mart", merged))


def kpi_rtw_rate(spark: SparkSession, folder: str) -> DataFrame:
    return P.kpi_rtw_rate(_t(spark, folder).claims_mart)


def kpi_denial_rate(spark: SparkSession, folder: str) -> DataFrame:
    return P.kpi_denial_rate(_t(spark, folder).claims_mart)


def stale_mart_dates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return P.stale_mart_dates(t.claims_mart, t.claim_state)


def first_seen_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Policy and customer first-seen times, merged into a stored dimension."""
    t = _t(spark, folder)
    fresh = P.first_seen(t.claim_state, W.snapshot_projection(t.snapshot_rows))
    store = _store(spark, "dimensions")
    stored = store.current("first_seen", spark.createDataFrame([], "dimension string, key_value string, first_seen_at timestamp_ntz"))
    return spark.read.parquet(store.write_version("first_seen", P.merge_first_seen(stored, fresh)))


def events_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The typed event fact from all current event loads, merged into a stored fact."""
    t = _t(spark, folder)
    named = W.named_event_rows(W.current_event_rows(t.event_rows))
    fresh = P.typed_events(named)
    store = _store(spark, "event-fact")
    path = store.write_version("event_fact", P.merge_event_fact(store.current("event_fact", fresh.limit(0)), fresh))
    return spark.read.parquet(path).select(*P.EVENT_FACT_COLUMNS)


def column_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Declared sensitivity per snapshot field, read back from the written column metadata.

    The RAW snapshot layout is written with each declared class attached to
    its column's metadata; the report is built from the metadata of the
    written table, so it shows what readers of the table see.
    """
    t = _t(spark, folder)
    store = _store(spark, "classified")
    store.append("raw_snapshot_layout", with_classification(t.snapshot_rows.select(*D.SNAPSHOT_FIELDS).limit(0)))
    classes = column_classes(store.read("raw_snapshot_layout"))
    rows = [(name, i + 1, classes.get(name)) for i, name in enumerate(D.SNAPSHOT_FIELDS) if name in t.snapshot_rows.columns]
    return spark.createDataFrame(rows, "column_name string, position int, sensitivity string")


# ------------------------------------------------------------------ the nightly job and replays


def nightly_gated_batch(spark: SparkSession, folder: str, batch_date: dt.date | None = None) -> DataFrame:
    t = _t(spark, folder)
    day = batch_date or _first_date(t)
    return N.run_nightly(t, _store(spark, "nightly"), day, refresh_ts=DEFAULT_REFRESH_TS).batches


def _received(spark: SparkSession, folder: str, store: Store) -> ClaimTables:
    return load_received(spark, folder, read_table(spark, folder, "drop_files"), store.path("received"))


def nightly_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the received CSV drop files and run the nightly job for all of their dates; one row per batch."""
    store = _store(spark, "nightly-files")
    return N.run_nightly(_received(spark, folder, store), store).batches


def claim_state_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The curated claim state after the nightly job has worked through all received CSV drop files."""
    store = _store(spark, "state-files")
    state = N.replay_state(_received(spark, folder, store))
    return spark.read.parquet(store.write_version("claim_state", state))


def run_audit_write(spark: SparkSession, folder: str, batch_date: dt.date | None = None) -> DataFrame:
    t = _t(spark, folder)
    day = batch_date or _first_date(t)
    run = N.run_nightly(t, _store(spark, "nightly"), day, refresh_ts=DEFAULT_REFRESH_TS)
    return run.audit.select(
        "run_id", "dataset_name", "batch_date", "file_name", "start_ts", "end_ts", "status", "record_count"
    )


def promotion_history(spark: SparkSession, folder: str, batch_date: dt.date | None = None) -> DataFrame:
    t = _t(spark, folder)
    day = batch_date or _first_date(t)
    run = N.run_nightly(t, _store(spark, "nightly"), day, refresh_ts=DEFAULT_REFRESH_TS)
    audit = run.audit.select("run_id", "batch_date", C.run_feed().alias("feed"))
    return run.promotions.join(audit, "run_id", "inner").select(
        "feed", "batch_date", "run_id", "dataset_name", "promoted_ts", "status"
    )


def evidence_append(spark: SparkSession, folder: str, batch_date: dt.date | None = None) -> DataFrame:
    t = _t(spark, folder)
    day = batch_date or _first_date(t)
    run = N.run_nightly(t, _store(spark, "nightly"), day, refresh_ts=DEFAULT_REFRESH_TS)
    return E.evidence_upgrade(run.results)


def exception_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Negative-amount exceptions for every batch, stored once per run."""
    t = _t(spark, folder)
    keys = _keys(t)
    started = N.utc_now()
    store = _store(spark, "exceptions")
    run_ids = N.run_ids_for(keys, started, store.root.rsplit("-", 1)[-1][:8])
    rows = E.exception_rows(P.batch_rows(W.snapshot_projection(t.snapshot_rows), keys), run_ids, started)
    store.append("claim_exceptions", rows)
    return store.read("claim_exceptions")


def exception_batch(spark: SparkSession, folder: str) -> DataFrame:
    t, i = _inputs(spark, folder)
    ensure_checkpoint_dir(spark)
    suite = S.evaluate_suite(i, _entries(t))
    run_ids = N.run_ids_for(i.batch_keys, N.utc_now(), "x")
    return E.exception_batch(suite, run_ids)


def replay_claim_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state after promoting every passed batch in order, stored with the promotion history."""
    t = _t(spark, folder)
    store = _store(spark, "replay")
    decisions = N.suite_decisions(t)
    store.append("promotion_log", N.promotions(decisions, N.utc_now(), store.root.rsplit("-", 1)[-1][:8]))
    return spark.read.parquet(store.write_version("claim_state", N.replay_state(t, decisions)))


def replay_mart(spark: SparkSession, folder: str) -> DataFrame:
    return N.replay_mart(_t(spark, folder), DEFAULT_REFRESH_TS)


def resume_unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.resume_unfinished_runs(t.run_audit, t.landed_files)


# ------------------------------------------------------------------ evidence upkeep


def evidence_normalize(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return E.evidence_normalize(t.control_results, t.run_audit)


def evidence_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrade the stored results to the full layout and store them as the new table version."""
    t = _t(spark, folder)
    store = _store(spark, "evidence-upgrade")
    return spark.read.parquet(store.write_version("control_results", E.evidence_upgrade(t.control_results)))


def export_evidence(tables: ClaimTables, path: str) -> None:
    """Write each run's evidence below ``path``, as one file of JSON in the folder run_id=<run>."""
    lines = E.evidence_documents(tables.run_audit, tables.control_results, tables.claim_exceptions)
    lines.write.partitionBy("run_id").mode("errorifexists").text(path)


def evidence_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each run's evidence as one JSON document in a folder per run_id; return counts per run."""
    t = _t(spark, folder)
    store = _store(spark, "evidence-export")
    export_evidence(t, store.path("runs"))
    return E.evidence_summary(t.run_audit, t.control_results, t.claim_exceptions)


def layer_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Empty RAW, curated and mart tables (as new empty versions); evidence stays untouched."""
    t = _t(spark, folder)
    return reset_layers(t, _store(spark, "reset"))


# ------------------------------------------------------------------ dashboard analytics


def run_list(spark: SparkSession, folder: str) -> DataFrame:
    return A.run_list(_t(spark, folder).run_audit)


def _normalized(t: ClaimTables) -> DataFrame:
    return E.evidence_normalize(t.control_results, t.run_audit)


def _enriched(t: ClaimTables) -> DataFrame:
    return A.results_enriched(_normalized(t), _lookup(t))


def run_results(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    norm = _normalized(t)
    if run_id is not None:
        return A.run_results(norm, run_id)
    return norm.join(_newest_run(t), "run_id", "left_semi").orderBy("control_id")


def latest_runs(spark: SparkSession, folder: str) -> DataFrame:
    return A.latest_runs(_t(spark, folder).run_audit, DEFAULT_RECENT_DATES)


def recent_results(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.recent_results(t.control_results, t.run_audit, DEFAULT_RECENT_DATES)


def results_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(_t(spark, folder))


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.record_counts(_enriched(_t(spark, folder)))


def result_facets(spark: SparkSession, folder: str) -> DataFrame:
    return A.result_facets(_enriched(_t(spark, folder)))


def results_filtered(spark: SparkSession, folder: str) -> DataFrame:
    return A.results_filtered(_enriched(_t(spark, folder)))


def run_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.run_scorecard(_enriched(t), t.run_audit)


def results_ranked(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    enriched = _enriched(t)
    if run_id is None:
        enriched = enriched.join(_newest_run(t), "run_id", "left_semi")
        return A.results_ranked(enriched, F.col("run_id"))
    return A.results_ranked(enriched, run_id)


def _recent_enriched(t: ClaimTables) -> DataFrame:
    recent = A.recent_results(t.control_results, t.run_audit, DEFAULT_RECENT_DATES)
    return A.results_enriched(recent, _lookup(t))


def failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.trends(_recent_enriched(_t(spark, folder))).select("batch_date", "failed_controls")


def blocking_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.trends(_recent_enriched(_t(spark, folder))).select("batch_date", "blocking_failures")


def variance_trend(spark: SparkSession, folder: str) -> DataFrame:
    return A.trends(_recent_enriched(_t(spark, folder))).select("batch_date", "total_variance")


def failure_drilldown(spark: SparkSession, folder: str, run_id: str | None = None, control_id: str | None = None) -> DataFrame:
    t = _t(spark, folder)
    enriched = _enriched(t)
    if run_id is None:
        enriched = enriched.join(_newest_run(t), "run_id", "left_semi")
        return A.failure_drilldown(enriched, F.col("run_id"), control_id)
    return A.failure_drilldown(enriched, run_id, control_id)


def outcome_log(spark: SparkSession, folder: str) -> DataFrame:
    return A.outcome_log(_normalized(_t(spark, folder)))


def feed_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.feed_failure_rates(t.control_results, t.run_audit)


def distinct_claims_approx(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return A.distinct_claims_approx(W.snapshot_projection(t.snapshot_rows), _keys(t))


def window_distinct_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct claims of each week of batches, from stored per-batch summaries."""
    t = _t(spark, folder)
    store = _store(spark, "claim-sketches")
    store.append("claim_sketches", H.claim_sketches(W.snapshot_projection(t.snapshot_rows), _keys(t)))
    return H.window_distinct_claims(store.read("claim_sketches"))


# ------------------------------------------------------------------ history and reconciliation


def _promoted(t: ClaimTables) -> DataFrame:
    """The landed batches that were promoted."""
    return H.promoted_batches(t.promotion_log, t.run_audit).join(_keys(t), ["feed", "batch_date"], "left_semi")


def claim_history(spark: SparkSession, folder: str) -> DataFrame:
    """The dated versions of every claim in the promoted batches, stored as a table."""
    t = _t(spark, folder)
    latest = P.latest_per_key_ordered(W.snapshot_projection(t.snapshot_rows), _promoted(t))
    store = _store(spark, "claim-history")
    return spark.read.parquet(store.write_version("claim_history", H.claim_history(latest)))


def loss_development(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and amounts per loss month after each promoted batch date."""
    t = _t(spark, folder)
    promoted = _promoted(t)
    latest = P.latest_per_key_ordered(W.snapshot_projection(t.snapshot_rows), promoted)
    written = P.latest_keyed(latest, ["batch_date", "claim_id"])
    return H.loss_development(written, t.claim_state, promoted.select("batch_date").distinct())


def withdraw_batch(spark: SparkSession, folder: str, batch_date: dt.date | None = None) -> DataFrame:
    """The claim state without the batches of one date (by default the newest promoted one), stored with its mart."""
    t = _t(spark, folder)
    day = batch_date or _promoted(t).agg(F.max("batch_date")).first()[0]
    return spark.read.parquet(withdraw(t, _store(spark, "withdrawal"), day, DEFAULT_REFRESH_TS))


def evidence_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded control results that a rerun over the loaded data does not confirm."""
    t, i = _inputs(spark, folder)
    rerun = S.evaluate_suite(i, _entries(t))
    return recheck.evidence_recheck(recheck.last_finished_runs(t.run_audit), t.control_results, t.promotion_log, rerun)


def event_snapshot_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose events and snapshot row of one batch disagree."""
    t = _t(spark, folder)
    latest = P.latest_per_key(W.snapshot_projection(t.snapshot_rows), _keys(t))
    return H.event_snapshot_mismatches(W.raw_events(t.event_rows), latest)


# ------------------------------------------------------------------ profile and release


def snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fill rate, value counts and lengths of every snapshot field of each feed."""
    return profile.snapshot_profile(W.current_snapshot_rows(_t(spark, folder).snapshot_rows))


def shareable_claims(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """The curated claims with pseudonyms for identifiers, stored beside the events for release.

    The secret is the parameter, or the session's ``spark.claimgate.pseudonymSecret``.
    Without either, a random one is used, and the pseudonyms match no other release.
    """
    t = _t(spark, folder)
    secret = secret or spark.conf.get("spark.claimgate.pseudonymSecret", None) or secrets.token_hex(32)
    store = _store(spark, "release")
    named = W.named_event_rows(W.current_event_rows(t.event_rows))
    store.write_version("events", sharing.shareable_events(P.events_upsert(named), secret))
    return spark.read.parquet(store.write_version("claims", sharing.with_pseudonyms(t.claim_state.select(*D.STATE_COLUMNS), secret)))


# ------------------------------------------------------------------ streams


def _stream_root(spark: SparkSession, purpose: str) -> str:
    ensure_checkpoint_dir(spark)
    return scratch_dir(spark, purpose)


def stream_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest snapshot loads as a stream, then store the RAW table by batch_date."""
    root = _stream_root(spark, "stream-snapshot")
    sink = CommittedSink(spark, f"{root}/sink")
    stream = I.file_stream(spark, folder, "claim_snapshot_rows.parquet", I.SNAPSHOT_SCHEMA)
    I.ingest_snapshot_stream(stream, sink, f"{root}/checkpoint")
    rows, rejected = I.ingested_snapshot(sink)
    store = Store(spark, root)
    store.append("rejected_files", rejected)
    path = store.write_version("raw_snapshot", rows, ["batch_date"])
    return spark.read.parquet(path).select(*D.SNAPSHOT_FIELDS, *D.SNAPSHOT_LINEAGE)


def stream_events_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the event fact from the event loads read as a stream."""
    root = _stream_root(spark, "stream-events")
    sink = CommittedSink(spark, f"{root}/sink")
    stream = I.file_stream(spark, folder, "claim_event_rows.parquet", I.EVENT_SCHEMA)
    I.upsert_event_stream(stream, sink, f"{root}/checkpoint")
    return I.event_fact(sink)


def stream_event_domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Event and unapproved-type counts per (feed, batch_day) from the event loads read as a stream."""
    root = _stream_root(spark, "stream-counts")
    sink = CommittedSink(spark, f"{root}/sink")
    stream = I.file_stream(spark, folder, "claim_event_rows.parquet", I.EVENT_SCHEMA)
    I.count_event_stream(stream, sink, f"{root}/checkpoint")
    return I.event_domain_counts(sink)


def stream_nightly_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the nightly job on the received CSV drop files read as a stream; one row per batch."""
    store = _store(spark, "stream-nightly")
    stream = I.file_stream(spark, folder, "drop_files.parquet", FILES_SCHEMA)
    return run_nightly_on_files(stream, _t(spark, folder), store, store.path("checkpoint"), DEFAULT_REFRESH_TS)


# ------------------------------------------------------------------ further evidence views


def rejected_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot files the typed RAW load rejects: number of untypable values and the fields involved."""
    t = _t(spark, folder)
    return W.rejected_snapshot_files(W.typed_snapshot(t.snapshot_rows))


def duplicate_key_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """One C8 exception per duplicated claim key of every batch, with the rows the key holds."""
    t = _t(spark, folder)
    keys = _keys(t)
    proj = P.batch_rows(W.snapshot_projection(t.snapshot_rows), keys)
    groups = (
        proj.select("feed", "batch_date", C.duplicate_key().alias("claim_key"))
        .filter(F.col("claim_key").isNotNull())
        .groupBy("feed", "batch_date", "claim_key")
        .agg(F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    run_ids = N.run_ids_for(keys, N.utc_now(), "dup")
    return groups.join(run_ids, ["feed", "batch_date"], "inner").select(
        "run_id", "feed", "batch_date", F.lit(D.C8_DUPLICATE_KEY).alias("control_id"),
        F.col("claim_key").alias("claim_id"), F.lit(D.DUPLICATE_KEY_MESSAGE).alias("error_message"),
        F.lit("BLOCK").alias("severity"), "rows",
    )
