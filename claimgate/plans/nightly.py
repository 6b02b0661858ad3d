"""The nightly gated batch and its replay over many dates.

``run_nightly`` checks and loads the drops of one date for every feed, runs
the register, records the evidence and promotes only the batches without a
blocking failure. ``replay_state`` and ``replay_mart`` give the result of
running the nightly job for every date in order, computed in one pass: the
pass or fail of a batch does not depend on the curated state, so the whole
replay reduces to "latest promoted row per claim" plus each row's lifetime.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators import evidence as E
from claimgate.operators import promote as P
from claimgate.operators import register as R
from claimgate.plans import custom_sql
from claimgate.plans.store import Store
from claimgate.plans.suite import BatchInputs, evaluate_suite, evidence_details
from claimgate.sources import landing, raw
from claimgate.sources.tables import ClaimTables, ensure_checkpoint_dir, scratch_dir

BATCH_KEY = ["feed", "batch_date"]
AUDIT_SCHEMA = (
    "run_id string, dataset_name string, batch_date date, file_name string, start_ts timestamp_ntz, "
    "end_ts timestamp_ntz, status string, record_count bigint, created_at timestamp_ntz"
)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def run_ids_for(batch_keys: DataFrame, started: dt.datetime, token: str) -> DataFrame:
    """A new run id per batch: <yyyyMMdd>_<HHMMSS>_<feed>_<token>, unique per job run."""
    return batch_keys.select(
        *BATCH_KEY,
        F.concat_ws(
            "_", F.date_format("batch_date", "yyyyMMdd"), F.lit(started.strftime("%H%M%S")), F.col("feed"), F.lit(token)
        ).alias("run_id"),
    )


def file_pair(feed, batch_date) -> F.Column:
    """Both drop file names of a batch, comma-separated (snapshot first)."""
    return F.concat(
        landing.expected_file_name(feed, F.lit("snapshot"), batch_date), F.lit(","),
        landing.expected_file_name(feed, F.lit("events"), batch_date),
    )


def passed_batches(suite: DataFrame, batch_keys: DataFrame, files: DataFrame) -> DataFrame:
    """Per batch: status PASSED or FAILED and the blocking failures (gate row included)."""
    blocking_failed = F.col("blocking") & F.col("status").isin(*D.FAILED_STATUSES)
    per_batch = suite.groupBy(*BATCH_KEY).agg(F.count_if(blocking_failed).alias("blocking_failures"))
    missing = files.filter(~F.col("found")).select(*BATCH_KEY).distinct().withColumn("missing_file", F.lit(True))
    j = batch_keys.join(per_batch, BATCH_KEY, "left").join(missing, BATCH_KEY, "left")
    failures = F.coalesce("blocking_failures", F.lit(0).cast("bigint"))
    ok = (failures == 0) & ~F.coalesce("missing_file", F.lit(False))
    return j.select(*BATCH_KEY, F.when(ok, F.lit("PASSED")).otherwise(F.lit("FAILED")).alias("status"),
                    failures.alias("blocking_failures"))


def files_found(batch_keys: DataFrame, landed: DataFrame) -> DataFrame:
    """Both expected files of each batch, and whether they landed."""
    listed = landed.select("file_name", F.lit(True).alias("found"))
    return landing.expected_files(batch_keys).join(listed, "file_name", "left").withColumn(
        "found", F.coalesce("found", F.lit(False))
    )


def batch_outcomes(counts: DataFrame, decided: DataFrame, promoted: DataFrame) -> DataFrame:
    """One row per decided batch: its status, the rows loaded, its blocking failures and the claims promoted."""
    loaded = counts.select("src_filename", "loaded_rows")

    def rows_of(dataset: str, column: str) -> DataFrame:
        name = landing.expected_file_name(F.col("feed"), F.lit(dataset), F.col("batch_date"))
        named = decided.select(*BATCH_KEY, name.alias("src_filename"))
        return named.join(loaded, "src_filename").select(*BATCH_KEY, F.col("loaded_rows").alias(column))

    def count(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    found = decided.join(rows_of("snapshot", "snapshot_rows"), BATCH_KEY, "left").join(rows_of("events", "event_rows"), BATCH_KEY, "left")
    return found.join(promoted, BATCH_KEY, "left").select(
        *BATCH_KEY, "status", count("snapshot_rows").alias("snapshot_rows"), count("event_rows").alias("event_rows"),
        "blocking_failures",
        F.when(F.col("status") == "PASSED", count("record_count")).otherwise(F.lit(0)).cast("bigint").alias("promoted_claims"),
    )


def precheck_failures(checked: DataFrame) -> DataFrame:
    """Batches failing before any load: a missing drop file or a header without the required names.

    One row per failing batch, with a message naming every missing file and
    every file whose header lacks required names.
    """
    missing = F.when(~F.col("found"), F.concat(F.lit("missing file "), F.col("file_name")))
    bad_header = F.when(
        F.col("found") & ~F.coalesce(F.col("passed"), F.lit(False)),
        F.concat(F.lit("header of "), F.col("file_name"), F.lit(" lacks "), F.array_join(F.col("missing"), ", ")),
    )
    reasons = checked.select(*BATCH_KEY, F.coalesce(missing, bad_header).alias("reason")).filter(F.col("reason").isNotNull())
    return reasons.groupBy(*BATCH_KEY).agg(F.array_join(F.array_sort(F.collect_list("reason")), "; ").alias("message"))


@dataclass
class NightlyRun:
    """What one nightly run wrote and decided."""

    batches: DataFrame  # one row per batch: status and counts
    audit: DataFrame  # current audit rows of the run's batches
    results: DataFrame  # the control results appended
    exceptions: DataFrame  # the exceptions appended
    promotions: DataFrame  # the promotion history appended
    state_path: str | None
    mart_path: str | None

    @property
    def blocked(self) -> bool:
        return self.batches.filter(F.col("status") != "PASSED").limit(1).count() > 0


def audit_rows(run_ids: DataFrame, started: dt.datetime, status: str, end: dt.datetime | None,
                counts: DataFrame | None = None) -> DataFrame:
    rc = F.lit(0).cast("bigint") if counts is None else F.coalesce(F.col("record_count"), F.lit(0)).cast("bigint")
    frame = run_ids if counts is None else run_ids.join(counts, BATCH_KEY, "left")
    return frame.select(
        "run_id", F.lit(D.NIGHTLY_DATASET).alias("dataset_name"), "batch_date",
        file_pair(F.col("feed"), F.col("batch_date")).alias("file_name"),
        F.lit(started).cast("timestamp_ntz").alias("start_ts"),
        F.lit(end).cast("timestamp_ntz").alias("end_ts"),
        (F.col("status") if status == "FINAL" else F.lit(status)).alias("status"),
        rc.alias("record_count"),
        F.lit(end or started).cast("timestamp_ntz").alias("created_at"),
    )


def with_started_runs(tables: ClaimTables, run_ids: DataFrame, started: dt.datetime) -> ClaimTables:
    """The tables with a STARTED audit row for each new run, which the run audit control counts."""
    audit = tables.run_audit
    fresh = audit_rows(run_ids, started, "STARTED", None).select(*audit.columns)
    return ClaimTables(tables.spark, tables.folder, tables._cache | {"run_audit": audit.unionByName(fresh)})


def current_audit(transitions: DataFrame) -> DataFrame:
    """Latest transition per run (a closed row wins over STARTED)."""
    best = transitions.groupBy("run_id").agg(
        F.max_by(F.struct(*transitions.columns), F.struct(F.col("end_ts").isNotNull(), F.col("created_at"))).alias("r")
    )
    return best.select("r.*")


def run_nightly(tables: ClaimTables, store: Store, batch_date: dt.date | None = None, *, refresh_ts: dt.datetime | None = None,
                started: dt.datetime | None = None) -> NightlyRun:
    """Check, load, control, record and promote the batches of one date, for every feed.

    Without a date, all landed dates are run in one pass. It leaves the state and
    mart that one run per date, in ascending order, leaves.

    Steps, in order: find both drop files of each feed and check their
    headers; record each run as STARTED; type and store the RAW snapshot and
    events (rejecting untypable files); evaluate the register; append the
    control results and the exceptions; promote the passing batches into the
    curated claim state and refresh the mart; append the promotion history;
    close each audit row as PASSED (with the promoted count) or FAILED. A
    run that stops with an error is closed as FAILED and the error re-raised.
    """
    spark = tables.spark
    ensure_checkpoint_dir(spark)
    started = started or utc_now()
    refresh_ts = refresh_ts or started
    token = uuid.uuid4().hex[:8]
    landed = tables.landed_files
    one_date = batch_date is not None
    keys = landing.batches(landed)
    if one_date:
        keys = keys.filter(F.col("batch_date") == F.lit(batch_date).cast("date"))
    # One row per batch, stored so that the many small writes below do not recompute them.
    run_ids = run_ids_for(keys, started, token).checkpoint(eager=True)
    keys = run_ids.select(*BATCH_KEY)

    # 1. Both files present, headers checked, before anything is loaded.
    dates = [batch_date] if one_date else replay_dates(tables)
    files = landing.batch_files(landed, dates).join(keys, BATCH_KEY, "left_semi")
    headers = landing.header_check(landed).select("file_name", "passed", "missing")
    checked = files.join(headers, "file_name", "left")
    problems = precheck_failures(checked)
    store.append("batch_failures", problems.withColumn("run_token", F.lit(token)))
    # 2. Audit: STARTED.
    store.append("run_audit", audit_rows(run_ids, started, "STARTED", None))
    try:
        # 3. Load RAW for the files of batches that passed the prechecks.
        loadable = checked.join(problems.select(*BATCH_KEY), BATCH_KEY, "left_anti")
        names = loadable.select(F.col("file_name").alias("src_filename"))
        snap_rows, evt_rows = tables.snapshot_rows, tables.event_rows
        if one_date:
            # At most two names per feed: read once, then pushed into the RAW scans as an IN filter.
            wanted = F.col("src_filename").isin([r["src_filename"] for r in names.collect()])
            snap_rows, evt_rows = snap_rows.filter(wanted), evt_rows.filter(wanted)
        else:
            snap_rows, evt_rows = [rows.join(names, "src_filename", "left_semi") for rows in (snap_rows, evt_rows)]
        def keep(rejected: DataFrame) -> DataFrame:
            store.append("rejected_files", rejected.withColumn("run_token", F.lit(token)))
            return store.read("rejected_files").filter(F.col("run_token") == token)

        accepted, _ = raw.raw_snapshot_load(snap_rows, keep)
        store.append_load("raw_snapshot", accepted, f"{started:%Y%m%d%H%M%S}-{token}", ["batch_date"])
        store.append_load("raw_events", raw.raw_events(evt_rows), f"{started:%Y%m%d%H%M%S}-{token}", ["batch_day"])

        # 4. Controls for the date's batches, decided once on stored values.
        entries = R.load_register(tables.register)
        date_files = [r["file_name"] for r in files.select("file_name").collect()] if one_date else None
        inputs = BatchInputs.build(with_started_runs(tables, run_ids, started), keys, batch_date, date_files)
        suite = evaluate_suite(inputs, entries)
        decided = passed_batches(suite, keys, files).checkpoint(eager=True)

        # 5. Evidence: results (only the columns the target has) and exceptions.
        failures = evidence_details(inputs, suite, entries)
        results = E.suite_evidence(suite, run_ids, started, custom_sql.definition_hashes(spark, entries), failures)
        if store.has("control_results"):
            results = E.to_target_layout(results, store.read("control_results").columns)
        store.append("control_results", results)
        c2_failed = suite.filter((F.col("control_id") == D.C2_NON_NEGATIVE) & (F.col("status") == D.FAIL)).select(*BATCH_KEY)
        exc = E.exception_rows(P.batch_rows(inputs.snapshot, c2_failed), run_ids, started)
        store.append("claim_exceptions", exc.select(*E.EXCEPTION_COLUMNS))

        # 6. Promote passing batches: upsert the state, then refresh the mart.
        ok = decided.filter(F.col("status") == "PASSED").select(*BATCH_KEY)
        latest = P.latest_per_key_ordered(inputs.snapshot, ok).checkpoint(eager=True)
        promoted = latest.groupBy(*BATCH_KEY).agg(F.count("*").alias("record_count"))
        state_path = mart_path = None
        if latest.limit(1).count() > 0:
            state = store.current("claim_state", tables.claim_state)
            mart = store.current("claims_mart", tables.claims_mart)
            if one_date:
                state_path = store.write_version("claim_state", P.snapshot_upsert(state, P.merge_source(latest)))
                new_mart = P.mart_upsert(mart, P.daily_mart(store.current("claim_state"), refresh_ts))
            else:
                before = ClaimTables(spark, tables.folder, tables._cache | {"claim_state": state, "claims_mart": mart})
                state_path = store.write_version("claim_state", replay_state(before, decided))
                new_mart = replay_mart(before, refresh_ts, decided)
            mart_path = store.write_version("claims_mart", new_mart)
        # 7. Promotion history for passed batches only.
        promo = run_ids.join(ok, BATCH_KEY, "left_semi").select(
            "run_id", F.lit(D.PROMOTED_DATASET).alias("dataset_name"),
            F.lit(utc_now()).cast("timestamp_ntz").alias("promoted_ts"), F.lit(D.PROMOTED_STATUS).alias("status"),
        )
        store.append("promotion_log", promo)
        # 8. Close the audit rows.
        closing = run_ids.join(decided.select(*BATCH_KEY, "status"), BATCH_KEY, "left")
        store.append("run_audit", audit_rows(closing, started, "FINAL", utc_now(), promoted))
    except Exception:
        failed = run_ids.withColumn("status", F.lit("FAILED"))
        store.append("run_audit", audit_rows(failed, started, "FINAL", utc_now()))
        raise

    out = batch_outcomes(inputs.counts, decided, promoted)
    audit = current_audit(store.read("run_audit")).join(run_ids.select("run_id"), "run_id", "left_semi")
    return NightlyRun(
        batches=out,
        audit=audit,
        results=store.read("control_results").join(run_ids.select("run_id"), "run_id", "left_semi"),
        exceptions=store.read("claim_exceptions").join(run_ids.select("run_id"), "run_id", "left_semi"),
        promotions=store.read("promotion_log").join(run_ids.select("run_id"), "run_id", "left_semi"),
        state_path=state_path,
        mart_path=mart_path,
    )


# ------------------------------------------------------------------ replay in one pass


def suite_decisions(tables: ClaimTables, entries: list[R.ControlEntry] | None = None) -> DataFrame:
    """PASSED or FAILED for every batch of the window, from one suite over all batches.

    Stored (checkpointed): one small row per batch, read by every later step.
    """
    ensure_checkpoint_dir(tables.spark)
    entries = entries if entries is not None else R.load_register(tables.register)
    runs = run_ids_for(landing.batches(tables.landed_files), utc_now(), "replay")
    inputs = BatchInputs.build(with_started_runs(tables, runs, utc_now()))
    suite = evaluate_suite(inputs, entries)
    files = files_found(inputs.batch_keys, tables.landed_files)
    return passed_batches(suite, inputs.batch_keys, files).checkpoint(eager=True)


# Upper bound on replay steps read to the driver (about 270 years of daily batches).
MAX_REPLAY_DATES = 100_000


def replay_dates(tables: ClaimTables) -> list[dt.date]:
    """Replay steps: every landed batch date, ascending (bounded by the days of the window)."""
    keys = landing.batches(tables.landed_files).select("batch_date").distinct().orderBy("batch_date")
    dates = [r["batch_date"] for r in keys.limit(MAX_REPLAY_DATES + 1).collect()]
    if len(dates) > MAX_REPLAY_DATES:
        raise ValueError(f"more than {MAX_REPLAY_DATES} batch dates to replay")
    return dates


#: What the mart needs of a promoted row, and of its place in the load order.
_MART_INPUT = ["claim_id", "batch_date", "claim_amount_incurred", "claim_status", "loaded_at"]


def promoted_rows(tables: ClaimTables, decisions: DataFrame, versions: DataFrame | None = None,
                  columns: list[str] = D.STATE_COLUMNS) -> DataFrame:
    """Per promoted date and claim id, the row that date's upsert writes; one per batch without an id.

    ``versions`` holds the promoted batches' latest rows per claim, where they are stored already.
    The rows are stored, as replays read them several times.
    """
    if versions is None:
        ok = decisions.filter(F.col("status") == "PASSED").select(*BATCH_KEY)
        versions = P.latest_per_key_ordered(raw.snapshot_projection(tables.snapshot_rows), ok, columns)
    path = scratch_dir(tables.spark, "promoted-rows")
    P.latest_keyed(versions, ["batch_date", "claim_id"], columns).select(*columns).write.parquet(path)
    return tables.spark.read.parquet(path)


def promotions(decisions: DataFrame, promoted: dt.datetime, token: str) -> DataFrame:
    """One promotion record per passed batch, under a new run id."""
    passed = decisions.filter(F.col("status") == "PASSED")
    return run_ids_for(passed, promoted, token).select(
        "run_id", F.lit(D.PROMOTED_DATASET).alias("dataset_name"),
        F.lit(promoted).cast("timestamp_ntz").alias("promoted_ts"), F.lit(D.PROMOTED_STATUS).alias("status"),
    )


def replay_state(tables: ClaimTables, decisions: DataFrame | None = None, versions: DataFrame | None = None) -> DataFrame:
    """Final curated state after promoting every passed batch, date by date, in one pass.

    Every state row of a non-NULL claim ends with the values of the latest date
    that promoted it, or keeps its own if never promoted; every promoted NULL-key row
    is inserted again, as each merge does.
    """
    decisions = decisions if decisions is not None else suite_decisions(tables)
    rows = promoted_rows(tables, decisions, versions)
    keyed = rows.filter(F.col("claim_id").isNotNull())
    final = P.latest_by(keyed, ["claim_id"], D.STATE_COLUMNS, ["batch_date"])
    nulls = rows.filter(F.col("claim_id").isNull()).select(*D.STATE_COLUMNS)
    return P.snapshot_upsert(tables.claim_state, final.select(*D.STATE_COLUMNS).unionByName(nulls))


def replay_mart(tables: ClaimTables, refresh_ts: dt.datetime, decisions: DataFrame | None = None,
                versions: DataFrame | None = None) -> DataFrame:
    """Final mart after refreshing it following every replayed date, in one pass.

    Each state row lives from the step that wrote it until the step that
    replaced it. A mart date's final row is the aggregate of the rows with
    that date alive at the last step where any of them was alive; dates
    never alive during the replay keep their stored mart row.
    """
    spark = tables.spark
    decisions = decisions if decisions is not None else suite_decisions(tables)
    # Replay steps: every batch date, ascending. Bounded by calendar days in the window.
    step_dates = replay_dates(tables)
    if not step_dates:
        return tables.claims_mart.select(*D.MART_COLUMNS)
    last = len(step_dates)
    steps = spark.createDataFrame([(d, i + 1) for i, d in enumerate(step_dates)], "step_date date, step int")
    inf = F.lit(last + 1)

    rows = promoted_rows(tables, decisions, versions, _MART_INPUT).join(F.broadcast(steps), F.col("batch_date") == F.col("step_date"), "inner")
    keyed = rows.filter(F.col("claim_id").isNotNull())
    w = Window.partitionBy("claim_id").orderBy("step")
    # A promoted row overwrites every state row with its id, so it lives once for each of them.
    copies = tables.claim_state.filter(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(F.count("*").alias("copies"))
    lives = keyed.select(
        "claim_id", "batch_date", "claim_status", "claim_amount_incurred", F.col("step").alias("start"),
        F.coalesce(F.lead("step").over(w), inf).alias("end"),
    ).join(copies, "claim_id", "left")
    promoted = lives.withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))).drop(
        "claim_id", "copies", "copy"
    ).unionByName(
        rows.filter(F.col("claim_id").isNull()).select(
            "batch_date", "claim_status", "claim_amount_incurred", F.col("step").alias("start"), inf.alias("end")
        )
    )
    first_promo = keyed.groupBy("claim_id").agg(F.min("step").alias("end"))
    state = tables.claim_state
    # NULL-key state rows are never replaced; they skip the join.
    original = state.filter(F.col("claim_id").isNotNull()).join(first_promo, "claim_id", "left").select(
        "batch_date", "claim_status", "claim_amount_incurred", F.lit(1).alias("start"), F.coalesce("end", inf).alias("end")
    ).unionByName(
        state.filter(F.col("claim_id").isNull()).select(
            "batch_date", "claim_status", "claim_amount_incurred", F.lit(1).alias("start"), inf.alias("end")
        )
    )
    hist = promoted.unionByName(original).withColumn("last_alive", F.least(F.col("end") - 1, F.lit(last)))
    hist = hist.filter(F.col("start") <= F.col("last_alive"))
    final_step = hist.groupBy("batch_date").agg(F.max("last_alive").alias("t"))
    alive = hist.join(final_step, "batch_date", "inner").filter((F.col("start") <= F.col("t")) & (F.col("t") <= F.col("last_alive")))
    recomputed = P.daily_mart(alive, refresh_ts)
    return P.mart_upsert(tables.claims_mart, recomputed)


def replay_stepwise(tables: ClaimTables, store: Store, refresh_ts: dt.datetime,
                    decisions: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The replay as the nightly job performs it: upsert, persist and refresh the mart per date.

    Each date's state and mart are written as new versions, so a stop can
    resume from the last persisted date. Returns the final (state, mart).
    """
    decisions = decisions if decisions is not None else suite_decisions(tables)
    step_dates = replay_dates(tables)
    rows = promoted_rows(tables, decisions).checkpoint(eager=True)
    state = tables.claim_state.select(*D.STATE_COLUMNS)
    mart = tables.claims_mart.select(*D.MART_COLUMNS)
    for day in step_dates:
        source = rows.filter(F.col("batch_date") == F.lit(day)).select(*D.STATE_COLUMNS)
        state_path = store.write_version("claim_state", P.snapshot_upsert(state, source))
        state = tables.spark.read.parquet(state_path)
        mart_path = store.write_version("claims_mart", P.mart_upsert(mart, P.daily_mart(state, refresh_ts)))
        mart = tables.spark.read.parquet(mart_path)
    return state, mart
