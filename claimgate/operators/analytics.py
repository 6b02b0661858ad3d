"""Evidence analytics: the run list, result views, scorecards and trends.

All views are lazy DataFrames over the evidence tables. Result rows are
joined to the small register lookup (broadcast) and to the run audit (one row
per run); the newest-N selections use a per-batch latest-run aggregate and a
top-N over distinct dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators.controls import duplicate_key, run_feed
from claimgate.operators.evidence import evidence_normalize
from claimgate.sources.landing import batches

ENRICHED_COLUMNS = [
    "run_id", "batch_date", "control_id", "status", "severity", "blocking_flag", "control_type", "description",
    "total_count", "fail_count", "variance", "details", "executed_sql_hash", "executed_at",
]


def _failed() -> Column:
    return F.col("status").isin(*D.FAILED_STATUSES)


def run_list(run_audit: DataFrame, by_date: bool = False) -> DataFrame:
    """All runs, newest first (or by batch date, then newest)."""
    cols = ["run_id", "batch_date", "status", "record_count", "start_ts", "end_ts"]
    order = [F.desc("start_ts"), F.desc("run_id")]
    if by_date:
        order = [F.desc("batch_date")] + order
    return run_audit.select(*cols).orderBy(*order)


def run_results(normalized: DataFrame, run_id: str | Column) -> DataFrame:
    """One run's normalised results, by control id."""
    rid = run_id if isinstance(run_id, Column) else F.lit(run_id)
    return normalized.filter(F.col("run_id") == rid).orderBy("control_id")


def latest_runs(run_audit: DataFrame, n: int = 7) -> DataFrame:
    """The latest run (greatest start_ts, then run_id) of each batch, for the newest ``n`` dates."""
    runs = run_audit.select(run_feed().alias("feed"), "batch_date", "run_id", "status", "start_ts")
    best = runs.groupBy("feed", "batch_date").agg(
        F.max_by(F.struct("run_id", "status", "start_ts"), F.struct("start_ts", "run_id")).alias("r")
    ).select("feed", "batch_date", "r.run_id", "r.status", "r.start_ts")
    dates = run_audit.select("batch_date").distinct().orderBy(F.desc_nulls_last("batch_date")).limit(n)
    return best.join(F.broadcast(dates), "batch_date", "left_semi").select("feed", "batch_date", "run_id", "status", "start_ts")


def recent_results(results: DataFrame, run_audit: DataFrame, n: int = 7) -> DataFrame:
    """Normalised results of the runs ``latest_runs`` picks, by the run's date then control id."""
    picked = latest_runs(run_audit, n).select("run_id", F.col("batch_date").alias("run_date"))
    norm = evidence_normalize(results, run_audit)
    return norm.join(picked, "run_id", "inner").orderBy("run_date", "control_id").drop("run_date")


def results_enriched(normalized: DataFrame, lookup: DataFrame) -> DataFrame:
    """Stored results with register fields; severity and blocking filled from the register."""
    reg = lookup.select(
        "control_id", F.col("type").alias("reg_type"), F.col("severity").alias("reg_severity"),
        F.col("blocking").alias("reg_blocking"), F.col("description").alias("reg_description"),
    )
    j = normalized.join(reg, "control_id", "left")
    return j.select(
        "run_id", "batch_date", "control_id",
        F.upper("status").alias("status"),
        F.upper(F.coalesce("severity", "reg_severity")).alias("severity"),
        F.coalesce("blocking_flag", "reg_blocking").alias("blocking_flag"),
        F.upper("reg_type").alias("control_type"),
        F.col("reg_description").alias("description"),
        "total_count", "fail_count", "variance", "details", "executed_sql_hash", "executed_at",
    )


def record_counts(enriched: DataFrame) -> DataFrame:
    """Total, failed and passed record counts in the control's own units."""
    return enriched.select(
        "run_id", "control_id",
        F.col("total_count").alias("total_record_count"),
        F.col("fail_count").alias("failed_record_count"),
        (F.col("total_count") - F.col("fail_count")).alias("passed_record_count"),
    )


def result_facets(enriched: DataFrame) -> DataFrame:
    """Distinct non-empty severities, statuses and control ids, ranked within each facet."""
    pairs = F.array(
        F.struct(F.lit("severity").alias("facet"), F.col("severity").alias("value")),
        F.struct(F.lit("status").alias("facet"), F.col("status").alias("value")),
        F.struct(F.lit("control_id").alias("facet"), F.col("control_id").alias("value")),
    )
    values = enriched.select(F.inline(pairs)).filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    w = Window.partitionBy("facet").orderBy("value")
    return values.withColumn("rank", F.row_number().over(w).cast("int"))


def results_filtered(enriched: DataFrame, severities=None, statuses=None, control_ids=None) -> DataFrame:
    """Rows whose severity, status and control id lie in the chosen sets (NULL is in none).

    A set left as None means every value the facets list, i.e. any non-empty value.
    """

    def member(col: str, chosen) -> Column:
        c = F.col(col)
        if chosen is None:
            return c.isNotNull() & (c != "")
        return c.isin(*list(chosen)) if chosen else F.lit(False)

    return enriched.filter(member("severity", severities) & member("status", statuses) & member("control_id", control_ids))


def run_scorecard(enriched: DataFrame, run_audit: DataFrame) -> DataFrame:
    """Per run: controls, failed, blocking failed and the resulting gate status."""
    per_run = enriched.groupBy("run_id").agg(
        F.count("*").alias("controls"),
        F.count_if(_failed()).alias("failed"),
        F.count_if(_failed() & F.coalesce("blocking_flag", F.lit(False))).alias("blocking_failed"),
    )
    audit = run_audit.select("run_id", "batch_date").dropDuplicates(["run_id"])
    return per_run.join(audit, "run_id", "left").select(
        "run_id", "batch_date", "controls", "failed", "blocking_failed",
        F.when(F.col("blocking_failed") > 0, F.lit(D.FAIL)).otherwise(F.lit(D.PASS)).alias("gate_status"),
    )


def results_ranked(enriched: DataFrame, run_id: str | Column) -> DataFrame:
    """One run's results in display columns: blocking first, then status, then control id."""
    rid = run_id if isinstance(run_id, Column) else F.lit(run_id)
    rows = enriched.filter(F.col("run_id") == rid)
    return rows.select(
        "run_id", "control_id", "description", "control_type", "severity", "status",
        F.col("total_count").alias("total_record_count"),
        F.col("fail_count").alias("failed_record_count"),
        (F.col("total_count") - F.col("fail_count")).alias("passed_record_count"),
        "fail_count", "variance", "details", "blocking_flag", "executed_at", "executed_sql_hash",
    ).orderBy(F.desc_nulls_last("blocking_flag"), F.asc_nulls_last("status"), F.asc_nulls_last("control_id"))


def trends(enriched_recent: DataFrame) -> DataFrame:
    """Per batch date: failed results, blocking failed results and total variance."""
    return enriched_recent.filter(F.col("batch_date").isNotNull()).groupBy("batch_date").agg(
        F.count_if(_failed()).alias("failed_controls"),
        F.count_if(_failed() & F.coalesce("blocking_flag", F.lit(False))).alias("blocking_failures"),
        F.sum("variance").alias("total_variance"),
    )


def failure_drilldown(enriched: DataFrame, run_id: str | Column, control_id: str | None = None) -> DataFrame:
    """A run's failed and errored results, largest failure count first (NULL as 0), then id."""
    rid = run_id if isinstance(run_id, Column) else F.lit(run_id)
    rows = enriched.filter((F.col("run_id") == rid) & _failed())
    if control_id is not None:
        rows = rows.filter(F.col("control_id") == control_id)
    return rows.select(
        "run_id", "control_id", "status", "severity", "fail_count", "total_count", "variance", "details"
    ).orderBy(F.desc(F.coalesce("fail_count", F.lit(0))), F.asc("control_id"))


def outcome_log(normalized: DataFrame) -> DataFrame:
    """Every stored outcome, newest execution first; legacy rows without a time come last."""
    return normalized.select(
        "run_id", "batch_date", "control_id", "status", "total_count", "fail_count", "severity", "executed_at"
    ).orderBy(F.desc_nulls_last("executed_at"), F.asc("control_id"))


def feed_failure_rates(results: DataFrame, run_audit: DataFrame) -> DataFrame:
    """Per feed and control: runs with a result, runs where it failed or errored, and the share."""
    feeds = run_audit.select("run_id", run_feed().alias("feed")).dropDuplicates(["run_id"])
    per_run = results.join(feeds, "run_id", "inner").groupBy("feed", "control_id", "run_id").agg(
        F.max(_failed()).alias("any_failed")
    )
    return per_run.groupBy("feed", "control_id").agg(
        F.count("*").alias("runs"), F.count_if("any_failed").alias("failed_runs")
    ).withColumn("failure_rate", F.col("failed_runs").cast("double") / F.col("runs"))


def resume_unfinished_runs(run_audit: DataFrame, landed: DataFrame) -> DataFrame:
    """Batches to run again: latest run still STARTED (STOPPED), or landed but never run (NEVER_RUN)."""
    runs = run_audit.select(run_feed().alias("feed"), "batch_date", "run_id", "status", "start_ts")
    latest = runs.groupBy("feed", "batch_date").agg(
        F.max_by(F.struct("run_id", "status"), F.struct("start_ts", "run_id")).alias("r")
    ).select("feed", "batch_date", F.col("r.run_id").alias("last_run_id"), F.col("r.status").alias("last_status"))
    stopped = latest.filter(F.col("last_status") == "STARTED").select(
        "feed", "batch_date", F.lit("STOPPED").alias("reason"), "last_run_id"
    )
    never = batches(landed).join(latest.select("feed", "batch_date"), ["feed", "batch_date"], "left_anti").select(
        "feed", "batch_date", F.lit("NEVER_RUN").alias("reason"), F.lit(None).cast("string").alias("last_run_id")
    )
    return stopped.unionByName(never)


def claim_key_sketches(projection: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """One mergeable HLL sketch of distinct claim keys per batch.

    Sketches are small and can be stored per batch and merged with
    ``hll_union_agg`` to count distinct claims over any window of batches.
    Small sets are kept as exact coupon lists inside the sketch.
    """
    keyed = projection.select("feed", "batch_date", duplicate_key().alias("k")).filter(F.col("k").isNotNull())
    return keyed.groupBy("feed", "batch_date").agg(F.hll_sketch_agg("k", lg_config_k).alias("sketch"))


def distinct_claims_approx(projection: DataFrame, batch_keys: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct claim keys per batch from the per-batch sketches.

    With 2^16 buckets the relative standard error is about 0.4%, so every
    batch stays well inside 5%; small batches are counted exactly.
    """
    est = claim_key_sketches(projection, lg_config_k).select(
        "feed", "batch_date", F.hll_sketch_estimate("sketch").alias("approx_claims")
    )
    return batch_keys.join(est, ["feed", "batch_date"], "left").select(
        "feed", "batch_date", F.coalesce("approx_claims", F.lit(0)).cast("bigint").alias("approx_claims")
    )
