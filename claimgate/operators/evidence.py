"""Evidence tables: layouts, normalisation, exceptions and exports.

Evidence is append-only. Older layouts of the control result table lack some
columns; readers adapt by inspecting ``df.columns`` and writers keep only the
columns the target has.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators.controls import any_negative

RESULT_LAYOUT = [
    ("run_id", "string"), ("batch_date", "date"), ("control_id", "string"), ("control_name", "string"),
    ("status", "string"), ("total_count", "bigint"), ("fail_count", "bigint"), ("variance", "double"),
    ("severity", "string"), ("blocking_flag", "boolean"), ("details", "string"),
    ("executed_sql_hash", "string"), ("executed_at", "timestamp_ntz"), ("executed_ts", "timestamp_ntz"),
]
RESULT_COLUMNS = [c for c, _ in RESULT_LAYOUT]
NORMALIZED_COLUMNS = [
    "run_id", "batch_date", "control_id", "status", "total_count", "fail_count", "severity", "control_name",
    "variance", "blocking_flag", "details", "executed_sql_hash", "executed_at",
]
_TYPES = dict(RESULT_LAYOUT)
AUDIT_COLUMNS = [
    "run_id", "dataset_name", "batch_date", "file_name", "start_ts", "end_ts", "status", "record_count", "created_at",
]
EXCEPTION_COLUMNS = ["run_id", "control_id", "claim_id", "error_message", "severity", "recorded_ts"]
PROMOTION_COLUMNS = ["run_id", "dataset_name", "promoted_ts", "status"]


def _opt(df: DataFrame, name: str, typ: str | None = None) -> Column:
    typ = typ or _TYPES[name]
    return F.col(name).cast(typ) if name in df.columns else F.lit(None).cast(typ)


def evidence_normalize(results: DataFrame, run_audit: DataFrame) -> DataFrame:
    """Control results of any stored layout in one fixed set of columns.

    The batch date falls back to the run audit's; ``total_count`` to an older
    ``control_value``; ``executed_at`` is used whenever that column exists,
    otherwise ``executed_ts``.
    """
    audit = run_audit.select("run_id", F.col("batch_date").alias("audit_batch_date")).dropDuplicates(["run_id"])
    j = results.join(audit, "run_id", "left")
    total = _opt(results, "total_count") if "total_count" in results.columns else _opt(results, "control_value", "bigint")
    executed = _opt(results, "executed_at") if "executed_at" in results.columns else _opt(results, "executed_ts")
    batch = F.coalesce(_opt(results, "batch_date"), F.col("audit_batch_date")) if "batch_date" in results.columns else F.col("audit_batch_date")
    return j.select(
        "run_id",
        batch.alias("batch_date"),
        "control_id",
        "status",
        total.alias("total_count"),
        _opt(results, "fail_count").alias("fail_count"),
        _opt(results, "severity").alias("severity"),
        _opt(results, "control_name").alias("control_name"),
        _opt(results, "variance").alias("variance"),
        _opt(results, "blocking_flag").alias("blocking_flag"),
        _opt(results, "details").alias("details"),
        _opt(results, "executed_sql_hash").alias("executed_sql_hash"),
        executed.alias("executed_at"),
    )


def evidence_upgrade(results: DataFrame) -> DataFrame:
    """Any older layout brought to the full 14-column layout; idempotent."""
    cols = []
    for name, typ in RESULT_LAYOUT:
        if name == "executed_at":
            cols.append(F.coalesce(_opt(results, "executed_at"), _opt(results, "executed_ts")).alias(name))
        else:
            cols.append(_opt(results, name, typ).alias(name))
    return results.select(*cols)


def to_target_layout(rows: DataFrame, target_columns: list[str]) -> DataFrame:
    """Keep only the columns the target table has, in the target's order."""
    return rows.select(*[c for c in target_columns if c in rows.columns])


def suite_evidence(suite: DataFrame, run_ids: DataFrame, executed_at: dt.datetime, hashes: DataFrame | None = None,
                   failures: DataFrame | None = None) -> DataFrame:
    """Suite rows in the control result layout, with the batch's run id.

    ``run_ids`` maps (feed, batch_date) to the run id. ``control_name`` is the
    id, ``blocking_flag`` the entry's blocking; the control type is not stored.
    ``failures`` (``suite.evidence_details``) says what failed; other results
    only say how much.
    """
    if failures is None:
        suite = suite.withColumn("failure", F.lit(None).cast("string"))
    else:
        failures = failures.withColumnRenamed("details", "failure")
        suite = suite.join(failures, ["feed", "batch_date", "control_id"], "left")
    j = suite.join(run_ids, ["feed", "batch_date"], "inner")
    if hashes is not None:
        j = j.join(hashes, "control_id", "left")
    else:
        j = j.withColumn("executed_sql_hash", F.sha2(F.col("control_id"), 256))
    details = F.concat_ws(" ", F.col("fail_count").cast("string"), F.lit("of"),
                          F.coalesce(F.col("total_count").cast("string"), F.lit("?")), F.lit("failed"))
    ts = F.lit(executed_at).cast("timestamp_ntz")
    return j.select(
        "run_id", "batch_date", "control_id", F.col("control_id").alias("control_name"), "status", "total_count",
        "fail_count", "variance", "severity", F.col("blocking").alias("blocking_flag"),
        F.when(F.col("status") == D.PASS, F.lit("ok")).otherwise(F.coalesce("failure", details)).alias("details"),
        "executed_sql_hash", ts.alias("executed_at"), ts.alias("executed_ts"),
    )


def exception_rows(batch_rows: DataFrame, run_ids: DataFrame, recorded_ts: dt.datetime) -> DataFrame:
    """One exception per batch row with a negative amount (C2's offending rows)."""
    bad = batch_rows.filter(any_negative()).join(run_ids, ["feed", "batch_date"], "inner")
    return bad.select(
        "run_id", "feed", "batch_date", F.lit(D.C2_NON_NEGATIVE).alias("control_id"), "claim_id",
        F.lit(D.NEGATIVE_AMOUNT_MESSAGE).alias("error_message"), F.lit("BLOCK").alias("severity"),
        F.lit(recorded_ts).cast("timestamp_ntz").alias("recorded_ts"),
    )


def exception_batch(suite: DataFrame, run_ids: DataFrame) -> DataFrame:
    """One summary exception per failed blocking result, with a sorted-key compact JSON payload."""
    failed = suite.filter(F.col("blocking") & (F.col("status") == D.FAIL)).join(run_ids, ["feed", "batch_date"], "inner")
    payload = F.to_json(
        F.struct(
            F.date_format("batch_date", "yyyy-MM-dd").alias("batch_date"),
            F.col("control_id").alias("control_id"),
            F.col("fail_count").alias("fail_count"),
            F.col("feed").alias("feed"),
            F.col("total_count").alias("total_count"),
        ),
        {"ignoreNullFields": "false"},
    )
    return failed.select(
        "run_id", "feed", "batch_date", "control_id",
        F.concat(F.lit("batch_exception_"), F.col("fail_count").cast("string")).alias("claim_id"),
        payload.alias("error_message"), F.lit("BLOCK").alias("severity"),
    )


def evidence_documents(run_audit: DataFrame, results: DataFrame, exceptions: DataFrame) -> DataFrame:
    """The lines of one JSON document per run: its audit row, its results (repeats once) and its exceptions.

    Lines come sorted within their run, all of a run in one partition. A document
    is only ever handled line by line, so a run may have any number of exceptions.
    """
    every_field = {"ignoreNullFields": "false"}

    def lines(rows: DataFrame, part: int, text: Column) -> DataFrame:
        return rows.select("run_id", F.lit(part).alias("part"), text.alias("line"))

    def records(rows: DataFrame, part: int) -> DataFrame:
        return lines(rows.join(runs, "run_id", "left_semi"), part, F.to_json(F.struct(*rows.columns), every_field))

    runs = run_audit.select("run_id")
    audit = F.concat(F.lit('{"run_audit": '), F.to_json(F.struct(*run_audit.columns), every_field), F.lit(","))
    all_lines = [
        lines(run_audit, 0, audit),
        lines(runs, 1, F.lit('"control_results": [')),
        records(results.distinct(), 2),
        lines(runs, 3, F.lit('], "claim_exceptions": [')),
        records(exceptions, 4),
        lines(runs, 5, F.lit("]}")),
    ]
    in_order = Window.partitionBy("run_id").orderBy("part", "line")
    follows_another = F.col("part").isin(2, 4) & (F.lag("part").over(in_order) == F.col("part"))
    return reduce(DataFrame.unionByName, all_lines).select(
        "run_id", F.concat(F.when(follows_another, ", ").otherwise(""), "line").alias("line")
    )


def evidence_summary(run_audit: DataFrame, results: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Per run: distinct result rows and exception rows (runs without either give 0)."""
    rc = results.distinct().groupBy("run_id").agg(F.count("*").alias("result_count"))
    ec = exceptions.groupBy("run_id").agg(F.count("*").alias("exception_count"))
    return run_audit.select("run_id").join(rc, "run_id", "left").join(ec, "run_id", "left").select(
        "run_id",
        F.coalesce("result_count", F.lit(0).cast("bigint")).alias("result_count"),
        F.coalesce("exception_count", F.lit(0).cast("bigint")).alias("exception_count"),
    )
