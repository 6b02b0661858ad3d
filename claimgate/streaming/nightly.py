"""The nightly job run continuously on CSV drop files as they arrive.

Files come in any order: the two files of a batch may arrive far apart, and an
earlier date after a later one. Nothing is therefore merged by order of arrival.
Each micro-batch stores its parsed files, decides every batch from the earliest
date that they touch, and stores the claim versions of those that pass, under
their batch dates. State and mart follow from all stored versions: the latest
promoted date wins, whenever its file came.

A micro-batch is committed as a whole, once. What follows from the commits is
brought up to date after each of them, and again after a restart, so a stop at
any point loses and repeats nothing. A batch whose verdict a late file turns from
PASSED to FAILED is withdrawn: its versions no longer count.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators import evidence as E
from claimgate.operators import promote as P
from claimgate.operators import register as R
from claimgate.plans import custom_sql
from claimgate.plans import nightly as N
from claimgate.plans.store import Store
from claimgate.plans.suite import BatchInputs, evaluate_suite, evidence_details
from claimgate.sources import landing, raw
from claimgate.sources.received import load_received
from claimgate.sources.tables import ClaimTables, ensure_checkpoint_dir
from claimgate.streaming.ingest import EVENT_SCHEMA, SNAPSHOT_SCHEMA, run_available
from claimgate.streaming.sink import CommittedSink

FILES_SCHEMA = "file_name string, content string, received_at timestamp_ntz"
LANDED_SCHEMA = (
    "file_name string, feed string, dataset string, file_date string, header array<string>, "
    "trailer_rows bigint, byte_size bigint, landed_at timestamp_ntz"
)
OUTCOME_SCHEMA = (
    "feed string, batch_date date, status string, snapshot_rows bigint, event_rows bigint, "
    "blocking_failures bigint, promoted_claims bigint, decision bigint"
)
VERSION_SCHEMA = (
    "feed string, batch_date date, claim_id string, policy_id string, customer_id string, "
    "claim_amount_incurred decimal(18,2), paid_amount_to_date decimal(18,2), reserve_amount decimal(18,2), "
    "loss_date date, report_date date, claim_status string, pii_class string, loaded_at timestamp_ntz, "
    "src_filename string, src_file_row_number bigint, decision bigint"
)
PROMOTION_SCHEMA = "run_id string, dataset_name string, promoted_ts timestamp_ntz, status string, feed string, batch_date date"
WITHDRAWN = D.WITHDRAWN_STATUS
BATCH_KEY = N.BATCH_KEY


def received_files(store: Store) -> CommittedSink:
    """Everything that the stream has committed to a store."""
    return CommittedSink(store.spark, f"{store.root}/_nightly_files")


def _tables_so_far(tables: ClaimTables, sink: CommittedSink, fresh: ClaimTables | None = None) -> ClaimTables:
    """All received files as claims tables; a file that came again counts as it came last."""
    schemas = {"landed_files": LANDED_SCHEMA, "claim_snapshot_rows": SNAPSHOT_SCHEMA, "claim_event_rows": EVENT_SCHEMA}
    found = {name: sink.read(name, schema) for name, schema in schemas.items()}
    if fresh is not None:
        found = {name: rows.unionByName(fresh.table(name)) for name, rows in found.items()}
    last = F.max_by(F.struct(*found["landed_files"].columns), "landed_at").alias("last")
    found["landed_files"] = found["landed_files"].groupBy("file_name").agg(last).select("last.*")
    return ClaimTables(tables.spark, tables.folder, tables._cache | found)


def _earliest_date(fresh: ClaimTables) -> dt.date | None:
    """The first batch date that new files belong to or hold rows of."""
    dates = (
        landing.batches(fresh.landed_files).select("batch_date")
        .union(raw.snapshot_projection(fresh.snapshot_rows).select("batch_date"))
        .union(raw.events_projection(fresh.event_rows).select("batch_date"))
    )
    return dates.agg(F.min("batch_date")).first()[0]


def _decide(tables: ClaimTables, since: dt.date, started: dt.datetime, decision: int) -> dict[str, DataFrame]:
    """Outcomes, claim versions and evidence of all batches from a date on."""
    keys = landing.batches(tables.landed_files).filter(F.col("batch_date") >= F.lit(since))
    run_ids = N.run_ids_for(keys, started, uuid.uuid4().hex[:8]).checkpoint(eager=True)
    keys = run_ids.select(*BATCH_KEY)
    entries = R.load_register(tables.register)
    inputs = BatchInputs.build(N.with_started_runs(tables, run_ids, started), keys)
    suite = evaluate_suite(inputs, entries)
    decided = N.passed_batches(suite, keys, N.files_found(keys, tables.landed_files)).checkpoint(eager=True)
    passed = decided.filter(F.col("status") == "PASSED").select(*BATCH_KEY)
    versions = P.latest_per_key_ordered(inputs.snapshot, passed).checkpoint(eager=True)
    promoted = versions.groupBy(*BATCH_KEY).agg(F.count("*").alias("record_count"))
    hashes = custom_sql.definition_hashes(tables.spark, entries)
    results = E.suite_evidence(suite, run_ids, started, hashes, evidence_details(inputs, suite, entries))
    closing = run_ids.join(decided.select(*BATCH_KEY, "status"), BATCH_KEY)
    number = F.lit(decision).cast("bigint").alias("decision")
    return {
        "outcomes": N.batch_outcomes(inputs.counts, decided, promoted).select("*", number),
        "versions": versions.select("*", number),
        "control_results": results,
        "run_audit": N.audit_rows(closing, started, "FINAL", N.utc_now(), promoted),
    }


def batch_outcomes(store: Store) -> DataFrame:
    """The current outcome of every batch that has a file: the one decided last."""
    return _current_outcomes(received_files(store)).drop("decision")


def _current_outcomes(sink: CommittedSink) -> DataFrame:
    outcomes = sink.read("outcomes", OUTCOME_SCHEMA)
    last = F.max_by(F.struct(*outcomes.columns), "decision").alias("last")
    return outcomes.groupBy(*BATCH_KEY).agg(last).select("last.*")


def _record_promotions(store: Store, outcomes: DataFrame) -> None:
    """Append a record for each batch that is newly promoted, or no longer."""
    log = store.read("promotion_log", PROMOTION_SCHEMA)
    last = F.max_by("status", "promoted_ts").alias("last_status")
    known = log.groupBy(*BATCH_KEY).agg(last).select(*BATCH_KEY, (F.col("last_status") == D.PROMOTED_STATUS).alias("was_promoted"))
    now = N.utc_now()
    changed = (
        outcomes.join(known, BATCH_KEY, "left")
        .withColumn("is_promoted", F.col("status") == "PASSED")
        .filter(F.col("is_promoted") != F.coalesce("was_promoted", F.lit(False)))
    )
    runs = N.run_ids_for(changed, now, uuid.uuid4().hex[:8])
    store.append("promotion_log", changed.join(runs, BATCH_KEY).select(
        "run_id", F.lit(D.PROMOTED_DATASET).alias("dataset_name"), F.current_timestamp().cast("timestamp_ntz").alias("promoted_ts"),
        F.when(F.col("is_promoted"), D.PROMOTED_STATUS).otherwise(WITHDRAWN).alias("status"), *BATCH_KEY,
    ))


def _bring_up_to_date(tables: ClaimTables, store: Store, refresh_ts: dt.datetime) -> None:
    """Write the state and mart that follow from all committed versions, and the promotion records."""
    sink = received_files(store)
    outcomes = _current_outcomes(sink).checkpoint(eager=True)
    passed = outcomes.filter(F.col("status") == "PASSED").select(*BATCH_KEY, "decision")
    versions = sink.read("versions", VERSION_SCHEMA).join(passed, [*BATCH_KEY, "decision"], "left_semi")
    so_far = _tables_so_far(tables, sink)
    store.write_version("claim_state", N.replay_state(so_far, outcomes, versions))
    store.write_version("claims_mart", N.replay_mart(so_far, refresh_ts, outcomes, versions))
    _record_promotions(store, outcomes)


def run_nightly_on_files(stream: DataFrame, tables: ClaimTables, store: Store, checkpoint: str,
                         refresh_ts: dt.datetime | None = None) -> DataFrame:
    """Run the nightly job for all files of a stream of (file_name, content, received_at).

    ``tables`` gives the register, the run audit, and the state and mart from
    before the first file. The store keeps the current state and mart as versions,
    one promotion record per promoted batch, and the evidence. Returns the current
    outcome of every batch.
    """
    ensure_checkpoint_dir(tables.spark)
    sink = received_files(store)

    def handle(files: DataFrame, batch_id: int) -> None:
        started = N.utc_now()
        if not sink.is_committed(batch_id):
            fresh = load_received(tables.spark, tables.folder, files, store.path(f"parsed/{uuid.uuid4().hex}"))
            parsed = {name: fresh.table(name) for name in ("landed_files", "claim_snapshot_rows", "claim_event_rows")}
            since = _earliest_date(fresh)
            decided = {} if since is None else _decide(_tables_so_far(tables, sink, fresh), since, started, batch_id)
            sink.write_batch(batch_id, parsed | decided)
        _bring_up_to_date(tables, store, refresh_ts or started)

    run_available(stream, handle, checkpoint, "nightly_on_files")
    return batch_outcomes(store)
