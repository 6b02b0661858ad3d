"""The control suite: every register entry evaluated against every batch.

Inputs are derived once per job. The row-level controls share scans: one
aggregate over the snapshot projection keyed by (feed, batch_date, claim key)
yields C2, C4 and C8 together, and one aggregate over the events projection
yields C5. File-level checks (C1, C3) work on one row per file, and C6 on the
run audit. Each declared entry becomes one small per-batch frame; the frames
are unioned, and the gate is an aggregate over that union.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators import contracts, controls, failure_details
from claimgate.operators import register as R
from claimgate.operators.gates import ordered_id_list
from claimgate.plans import custom_sql
from claimgate.sources import landing, raw
from claimgate.sources.tables import ClaimTables

BATCH_KEY = ["feed", "batch_date"]


def snapshot_key_stats(projection: DataFrame) -> DataFrame:
    """Counts per (feed, batch_date, claim key, file): rows, negative rows, out-of-domain pii rows.

    The one shuffle shared by C2, C4 and C8 (and by C1's snapshot file flags
    when the projection carries a ``violates`` column). Rows without a key
    keep a NULL key so that batch totals still include them.
    """
    flagged = "violates" in projection.columns
    aggs = [
        F.count("*").alias("n"),
        F.count_if(controls.any_negative()).alias("neg"),
        F.count_if(controls.outside_domain("pii_class", D.PII_CLASSES)).alias("bad_pii"),
    ]
    if flagged:
        aggs.append(F.max("violates").alias("violates"))
    keys = [*BATCH_KEY, controls.duplicate_key().alias("claim_key")] + (["src_filename"] if flagged else [])
    return projection.groupBy(*keys).agg(*aggs)


def fused_snapshot_stats(key_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-batch row statistics, per-batch duplicate statistics) from ``snapshot_key_stats``."""
    stats = key_stats.groupBy(*BATCH_KEY).agg(
        F.sum("n").alias("snapshot_rows"),
        F.sum("neg").alias("negative_rows"),
        F.sum("bad_pii").alias("bad_pii_rows"),
    )
    per_key = key_stats.filter(F.col("claim_key").isNotNull())
    if "src_filename" in key_stats.columns:
        per_key = per_key.groupBy(*BATCH_KEY, "claim_key").agg(F.sum("n").alias("n"))
    groups = per_key.filter(F.col("n") > 1).select(*BATCH_KEY, "claim_key", "n")
    return stats, controls.duplicate_summary(groups)


def snapshot_file_flags(key_stats: DataFrame) -> DataFrame:
    """Per snapshot file: whether any current row breaks the row contract (from the shared aggregate)."""
    return key_stats.groupBy("src_filename").agg(F.lit("snapshot").alias("dataset"), F.max("violates").alias("has_violation"))


@dataclass
class BatchInputs:
    """Per-job derived inputs shared by all controls."""

    spark: SparkSession
    tables: ClaimTables
    batch_keys: DataFrame
    snapshot: DataFrame
    events: DataFrame
    snapshot_stats: DataFrame
    duplicate_stats: DataFrame
    event_stats: DataFrame
    landed: DataFrame
    counts: DataFrame
    file_flags: DataFrame
    snapshot_rows: DataFrame
    event_rows: DataFrame

    @classmethod
    def build(cls, tables: ClaimTables, batch_keys: DataFrame | None = None, batch_date: dt.date | None = None,
              files: list[str] | None = None) -> "BatchInputs":
        """Inputs for all batches, or for those of ``batch_date`` whose drop files are ``files``.

        For one date, rows of other dates and files are filtered out before
        anything is grouped.
        """
        event_rows, snapshot_rows = tables.event_rows, raw.named_snapshot_rows(tables.snapshot_rows)
        cur = raw.current_snapshot_rows(snapshot_rows)
        if files is not None:
            event_rows = event_rows.filter(F.col("src_filename").isin(files))
            snapshot_rows = snapshot_rows.filter(F.col("src_filename").isin(files))
        violates = F.size(F.array_compact(F.array(*contracts.snapshot_violation_checks()))) > 0
        # One projection of the current rows also carries the row-contract flag, so C1's
        # snapshot file flags come from the same aggregate as C2, C4 and C8.
        flagged = raw.project_snapshot(cur, violates.alias("violates"))
        events = raw.events_projection(tables.event_rows)
        if files is not None:
            wanted = (F.col("batch_date") == F.lit(batch_date)) | F.col("src_filename").isin(files)
            flagged, events = flagged.filter(wanted), events.filter(wanted)
        snapshot = flagged.drop("violates")
        keys = batch_keys if batch_keys is not None else landing.batches(tables.landed_files)
        key_stats = snapshot_key_stats(flagged)
        stats, dups = fused_snapshot_stats(key_stats)
        event_flags = contracts.file_violation_flags_events(event_rows)
        return cls(
            spark=tables.spark,
            tables=tables,
            batch_keys=keys,
            snapshot=snapshot,
            events=events,
            snapshot_stats=stats,
            duplicate_stats=dups,
            event_stats=controls.event_batch_stats(events),
            landed=tables.landed_files,
            counts=raw.loaded_counts(snapshot_rows, event_rows),
            file_flags=snapshot_file_flags(key_stats).unionByName(event_flags),
            snapshot_rows=snapshot_rows,
            event_rows=event_rows,
        )


def batch_scorecard(inputs: BatchInputs) -> DataFrame:
    """One wide row per batch holding the statistics every built-in control needs.

    Each input is already one row per batch (or per file), so these are small
    joins that AQE broadcasts after measuring them.
    """
    files = controls.file_checks_per_batch(inputs.batch_keys, inputs.landed, inputs.file_flags, inputs.counts)
    runs = controls.runs_per_batch(inputs.tables.run_audit)
    return (
        inputs.batch_keys.join(inputs.snapshot_stats, BATCH_KEY, "left")
        .join(inputs.duplicate_stats, BATCH_KEY, "left")
        .join(inputs.event_stats, BATCH_KEY, "left")
        .join(files, BATCH_KEY, "left")
        .join(runs, BATCH_KEY, "left")
    )


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _verdict(passed: Column) -> Column:
    return F.when(passed, F.lit(D.PASS)).otherwise(F.lit(D.FAIL))


def _builtin(entry: R.ControlEntry) -> tuple[Column, Column, Column, Column] | None:
    """(status, total_count, fail_count, variance) of a built-in control over a scorecard row."""
    t = F.lit(entry.threshold)
    none = F.lit(None).cast("double")
    cid = entry.control_id
    if cid == D.C1_SCHEMA:
        fail = _z("schema_failures")
        return _verdict(fail == 0), F.lit(2).cast("bigint"), fail, none
    if cid == D.C2_NON_NEGATIVE:
        total, fail = _z("snapshot_rows"), _z("negative_rows")
        return _verdict((total > 0) & (fail <= t)), total, fail, none
    if cid == D.C3_ROW_RECON:
        fail = _z("recon_failures")
        return _verdict(fail == 0), F.lit(2).cast("bigint"), fail, F.coalesce(F.col("recon_variance"), F.lit(0.0))
    if cid == D.C4_PII_DOMAIN:
        total, fail = _z("snapshot_rows"), _z("bad_pii_rows")
        return _verdict((total > 0) & (fail <= t)), total, fail, none
    if cid == D.C5_EVENT_DOMAIN:
        total, fail = _z("event_rows"), _z("bad_event_type_rows")
        return _verdict((total > 0) & (fail <= t)), total, fail, none
    if cid == D.C6_RUN_AUDIT:
        try:
            min_rows = int(float(entry.params.get("min_rows") or 1))
        except ValueError:
            return None
        total = _z("audit_runs")
        fail = F.when(total < min_rows, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
        return _verdict(fail == 0), total, fail, none
    if cid == D.C8_DUPLICATE_KEY:
        fail = _z("duplicate_surplus")
        return _verdict(fail <= t), _z("snapshot_rows"), fail, _z("duplicate_groups").cast("double")
    return None


RESULT_FIELDS = ["control_id", "position", "status", "blocking", "severity", "total_count", "fail_count", "variance"]


def _result_struct(entry: R.ControlEntry, position: int, status: Column, total: Column, fail: Column, variance: Column) -> Column:
    return F.struct(
        F.lit(entry.control_id).alias("control_id"),
        F.lit(position).cast("int").alias("position"),
        status.cast("string").alias("status"),
        F.lit(entry.blocking).alias("blocking"),
        F.lit(entry.severity).alias("severity"),
        total.cast("bigint").alias("total_count"),
        fail.cast("bigint").alias("fail_count"),
        variance.cast("double").alias("variance"),
    )


def _gate_struct(entry: R.ControlEntry, position: int, prior: Column, strict: bool) -> Column:
    def failed(x: Column) -> Column:
        return x["status"].isin(*D.FAILED_STATUSES)

    def counted(x: Column) -> Column:
        return F.lit(True) if strict else x["blocking"]

    total = F.size(F.filter(prior, counted))
    fail = F.size(F.filter(prior, lambda x: counted(x) & failed(x)))
    return _result_struct(entry, position, _verdict(fail == 0), total, fail, F.lit(None))


def control_suite(inputs: BatchInputs, entries: list[R.ControlEntry], isolate_custom: bool = False,
                  strict_gate: bool = False) -> DataFrame:
    """One result per batch and register entry, gates after all others (a lazy plan).

    Every entry becomes a struct computed from one wide row per batch, and
    the gates are evaluated inside that row over the structs before them,
    so the suite has no union of branches and no second aggregation. With
    ``isolate_custom`` each user SQL entry runs as its own job first, so that
    a query failing at run time gives ERROR rows for that entry only. With
    ``strict_gate`` the gates treat warnings as blocking.
    """
    spark = inputs.spark
    custom_sql.register_views(spark, inputs.batch_keys, inputs.snapshot, inputs.events)
    wide = batch_scorecard(inputs)
    prior, gates = [], []
    for position, entry in R.suite_order(entries):
        if entry.enabled and (entry.is_gate or entry.control_id == D.C7_GATE):
            gates.append((position, entry))
            continue
        if not entry.enabled:
            prior.append(_result_struct(entry, position, F.lit(D.SKIP), F.lit(None), F.lit(0), F.lit(None)))
            continue
        built = _builtin(entry)
        if built is None and entry.query:
            res = custom_sql.evaluate(spark, inputs.batch_keys, entry)
            if isolate_custom:
                res = custom_sql.materialize_or_error(spark, inputs.batch_keys, entry, res)
            tag = f"q{position}"
            wide = wide.join(
                res.select(*BATCH_KEY, *[F.col(c).alias(f"{tag}_{c}") for c in ("status", "total_count", "fail_count")]),
                BATCH_KEY, "left",
            )
            built = (F.col(f"{tag}_status"), F.col(f"{tag}_total_count"), F.col(f"{tag}_fail_count"), F.lit(None))
        if built is None:
            built = (F.lit(D.ERROR), F.lit(None), F.lit(1), F.lit(None))
        prior.append(_result_struct(entry, position, *built))
    prior_arr = F.array(*prior) if prior else F.array().cast(f"array<struct<{RESULT_STRUCT_TYPE}>>")
    gate_cols = [_gate_struct(entry, position, F.col("prior"), strict_gate) for position, entry in gates]
    staged = wide.select(*BATCH_KEY, prior_arr.alias("prior"))
    results = F.concat(F.col("prior"), F.array(*gate_cols)) if gate_cols else F.col("prior")
    return staged.select(*BATCH_KEY, F.inline(results)).select(*BATCH_KEY, *RESULT_FIELDS)


RESULT_STRUCT_TYPE = (
    "control_id:string,position:int,status:string,blocking:boolean,severity:string,"
    "total_count:bigint,fail_count:bigint,variance:double"
)


def evaluate_suite(inputs: BatchInputs, entries: list[R.ControlEntry], strict_gate: bool = False) -> DataFrame:
    """The suite decided once: all controls fused into one job and stored.

    If a user query fails on the data at run time, the suite is evaluated again
    with each user query isolated, so that only the culprit reports ERROR. Any
    other failure, such as a lost executor, is raised. The result is small (batches x entries) and checkpointed,
    so the evidence written and the gate decided read the same values.
    """
    try:
        return control_suite(inputs, entries, strict_gate=strict_gate).checkpoint(eager=True)
    except PySparkException as error:
        if error.getCondition() is None or not any(entry.query for entry in entries):
            raise
        logging.getLogger(__name__).warning("a user query failed, evaluating each alone: %s", error.getCondition())
        return control_suite(inputs, entries, isolate_custom=True, strict_gate=strict_gate).checkpoint(eager=True)


def batch_controls_all_dates(inputs: BatchInputs) -> DataFrame:
    """C2, C4, C5 and C8 counts for every batch from the shared aggregates."""
    j = (
        inputs.batch_keys.join(inputs.snapshot_stats, BATCH_KEY, "left")
        .join(inputs.duplicate_stats, BATCH_KEY, "left")
        .join(inputs.event_stats, BATCH_KEY, "left")
    )
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        *BATCH_KEY,
        z("snapshot_rows").alias("snapshot_rows"),
        z("negative_rows").alias("negative_rows"),
        z("bad_pii_rows").alias("bad_pii_rows"),
        z("duplicate_surplus").alias("duplicate_surplus"),
        z("duplicate_groups").alias("duplicate_groups"),
        z("event_rows").alias("event_rows"),
        z("bad_event_type_rows").alias("bad_event_type_rows"),
    )


def blocked_batch_reasons(suite: DataFrame, entries: list[R.ControlEntry]) -> DataFrame:
    """Batches whose non-gate blocking results failed or errored, with those ids in position order."""
    gate_ids = {e.control_id for e in entries if e.is_gate} | {D.C7_GATE}
    failed = suite.filter(
        F.col("blocking") & F.col("status").isin(*D.FAILED_STATUSES) & ~F.col("control_id").isin(*gate_ids)
    )
    return failed.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("failures"),
        ordered_id_list(F.col("position"), F.col("control_id"), F.lit(True)).alias("failed_ids"),
    )


def evidence_details(inputs: BatchInputs, suite: DataFrame, entries: list[R.ControlEntry]) -> DataFrame:
    """What exactly failed, for each failed schema, row count, gate and duplicate key result of a decided suite."""
    failed = suite.filter(F.col("status") == D.FAIL).select(*BATCH_KEY, "control_id")

    def batches_failing(control_id: str) -> DataFrame:
        return failed.filter(F.col("control_id") == control_id).select(*BATCH_KEY)

    schema = failure_details.schema_details(
        batches_failing(D.C1_SCHEMA), inputs.landed, inputs.snapshot_rows, inputs.event_rows
    )
    found = {
        D.C1_SCHEMA: schema,
        D.C3_ROW_RECON: failure_details.row_count_details(batches_failing(D.C3_ROW_RECON), inputs.landed, inputs.counts),
        D.C7_GATE: failure_details.gate_details(blocked_batch_reasons(suite, entries)),
        D.C8_DUPLICATE_KEY: failure_details.duplicate_details(inputs.duplicate_stats),
    }
    named = [rows.withColumn("control_id", F.lit(control_id)) for control_id, rows in found.items()]
    return failed.join(reduce(DataFrame.unionByName, named), [*BATCH_KEY, "control_id"]).select(
        *BATCH_KEY, "control_id", "details"
    )
