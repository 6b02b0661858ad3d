"""Per-batch data-quality controls and reconciliation, evaluated for every batch at once.

A batch is a (feed, batch_date) pair from the landing listing. Each control
is one grouped aggregate over the projected RAW rows, keyed by
(feed, batch_date); partial aggregation collapses rows map-side, so only one
row per batch (or per duplicate-key group for C8) crosses the shuffle. The
small per-batch result is then right-joined to the batch list so that batches
without rows still get a result.

All result frames share the columns
``feed, batch_date, status, total_count, fail_count, variance``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimgate.functions import columns as C
from claimgate.functions import domains as D
from claimgate.sources import landing

BATCH_KEY = ["feed", "batch_date"]


def _status(passed: Column) -> Column:
    return F.when(passed, F.lit(D.PASS)).otherwise(F.lit(D.FAIL))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint"))


def _result(frame: DataFrame, status: Column, total: Column, fail: Column, variance: Column, *extra) -> DataFrame:
    return frame.select(
        *BATCH_KEY,
        status.alias("status"),
        total.cast("bigint").alias("total_count"),
        fail.cast("bigint").alias("fail_count"),
        variance.cast("double").alias("variance"),
        *extra,
    )


# ---------------------------------------------------------------- row statistics


def any_negative() -> Column:
    """True when incurred, paid or reserve is below zero (NULLs do not count)."""
    parts = [F.coalesce(F.col(c) < 0, F.lit(False)) for c in D.MONEY_FIELDS]
    return parts[0] | parts[1] | parts[2]


def outside_domain(c: str, allowed: list[str]) -> Column:
    """Present values that are not exactly one of the allowed values (case and spaces matter)."""
    return F.col(c).isNotNull() & ~F.col(c).isin(*allowed)


def snapshot_batch_stats(projection: DataFrame) -> DataFrame:
    """Rows, negative-amount rows and out-of-domain pii rows per (feed, batch_date)."""
    return projection.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("snapshot_rows"),
        F.count_if(any_negative()).alias("negative_rows"),
        F.count_if(outside_domain("pii_class", D.PII_CLASSES)).alias("bad_pii_rows"),
    )


def event_batch_stats(events_proj: DataFrame) -> DataFrame:
    """Event rows and rows with an unapproved type per (feed, batch_date)."""
    return events_proj.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("event_rows"),
        F.count_if(outside_domain("event_type", D.APPROVED_EVENT_TYPES)).alias("bad_event_type_rows"),
    )


def duplicate_key(c: str = "claim_id") -> Column:
    """Claim id trimmed and upper-cased; NULL when it is missing or blank."""
    k = F.upper(F.trim(F.col(c)))
    return F.when(k != "", k)


def duplicate_summary(groups: DataFrame, list_limit: int = D.DUPLICATE_KEY_LIST_LIMIT) -> DataFrame:
    """Surplus rows, group count and the first ``list_limit`` keys per batch.

    ``groups`` holds one row per (feed, batch_date, claim_key) with its row
    count ``n`` > 1. The key list takes the smallest keys with a per-batch
    row-number limit, which Spark applies before and after the shuffle, so at
    most ``list_limit`` keys per batch are gathered; the counts stay exact.
    """
    counts = groups.groupBy(*BATCH_KEY).agg(
        F.sum(F.col("n") - 1).alias("duplicate_surplus"),
        F.count("*").alias("duplicate_groups"),
    )
    w = Window.partitionBy(*BATCH_KEY).orderBy("claim_key")
    listed = (
        groups.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= list_limit)
        .groupBy(*BATCH_KEY)
        .agg(F.array_join(F.array_sort(F.collect_list("claim_key")), ", ").alias("duplicate_keys"))
    )
    return counts.join(listed, BATCH_KEY, "left")


def duplicate_stats(projection: DataFrame, list_limit: int = D.DUPLICATE_KEY_LIST_LIMIT) -> DataFrame:
    """Duplicate-key statistics per batch from projected snapshot rows.

    Counting per (batch, key) combines map-side, so a key that holds a third
    of all rows is still one partial count per task.
    """
    keyed = projection.select(*BATCH_KEY, duplicate_key().alias("claim_key")).filter(F.col("claim_key").isNotNull())
    groups = keyed.groupBy(*BATCH_KEY, "claim_key").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    return duplicate_summary(groups, list_limit)


# ---------------------------------------------------------------- controls


def control_non_negative(batch_keys: DataFrame, stats: DataFrame, threshold: float = 0) -> DataFrame:
    """C2: rows with a negative amount; an empty batch fails with fail_count 0."""
    j = batch_keys.join(stats, BATCH_KEY, "left")
    total, fail = _zero("snapshot_rows"), _zero("negative_rows")
    return _result(j, _status((total > 0) & (fail <= threshold)), total, fail, F.lit(None))


def control_pii_domain(batch_keys: DataFrame, stats: DataFrame, threshold: float = 0) -> DataFrame:
    """C4: rows whose pii_class is present and outside NONE, LOW, MEDIUM, HIGH."""
    j = batch_keys.join(stats, BATCH_KEY, "left")
    total, fail = _zero("snapshot_rows"), _zero("bad_pii_rows")
    return _result(j, _status((total > 0) & (fail <= threshold)), total, fail, F.lit(None))


def control_event_domain(batch_keys: DataFrame, stats: DataFrame, threshold: float = 0) -> DataFrame:
    """C5 (warning): events whose type is present and not an approved type."""
    j = batch_keys.join(stats, BATCH_KEY, "left")
    total, fail = _zero("event_rows"), _zero("bad_event_type_rows")
    out = _result(j, _status((total > 0) & (fail <= threshold)), total, fail, F.lit(None))
    return out.select(
        *BATCH_KEY, "status", F.lit(False).alias("blocking"), F.lit("WARN").alias("severity"),
        "total_count", "fail_count", "variance",
    )


def control_duplicate_key(batch_keys: DataFrame, stats: DataFrame, dups: DataFrame, threshold: float = 0) -> DataFrame:
    """C8: claim ids held by more than one row once spaces and case are ignored."""
    j = batch_keys.join(stats, BATCH_KEY, "left").join(dups, BATCH_KEY, "left")
    total, fail = _zero("snapshot_rows"), _zero("duplicate_surplus")
    return _result(j, _status(fail <= threshold), total, fail, _zero("duplicate_groups"), "duplicate_keys")


def expected_file_checks(batch_keys: DataFrame, landed: DataFrame) -> DataFrame:
    """Both expected files per batch with their landing row (NULLs when not landed)."""
    wanted = landing.expected_files(batch_keys)
    listed = landed.select("file_name", F.lit(True).alias("landed"), "trailer_rows", "header")
    return wanted.join(listed, "file_name", "left").withColumn("landed", F.coalesce("landed", F.lit(False)))


def control_schema(batch_keys: DataFrame, landed: DataFrame, file_flags: DataFrame) -> DataFrame:
    """C1: files that are missing, lack required headers or break their row contract.

    ``file_flags`` is ``contracts.file_violation_flags``: one row per loaded file.
    """
    files = expected_file_checks(batch_keys, landed)
    headers = landing.header_check(landed).select("file_name", "passed")
    flags = file_flags.select(F.col("src_filename").alias("file_name"), "has_violation")
    j = files.join(headers, "file_name", "left").join(flags, "file_name", "left")
    fails = (~F.col("landed")) | ~F.coalesce(F.col("passed"), F.lit(False)) | F.coalesce(F.col("has_violation"), F.lit(False))
    per_batch = j.groupBy(*BATCH_KEY).agg(F.count_if(fails).alias("fail_count"))
    fail = F.col("fail_count")
    return _result(per_batch, _status(fail == 0), F.lit(2), fail, F.lit(None)).drop("variance")


def control_row_recon(batch_keys: DataFrame, landed: DataFrame, counts: DataFrame) -> DataFrame:
    """C3: sender's record counts of both files against the rows loaded.

    ``counts`` is ``raw.loaded_counts``. A file absent from the listing or
    without a declared count is a mismatch that adds no variance.
    """
    files = expected_file_checks(batch_keys, landed)
    loaded = counts.select(F.col("src_filename").alias("file_name"), "dataset", "loaded_rows")
    j = files.join(loaded, ["file_name", "dataset"], "left")
    loaded_rows = _zero("loaded_rows")
    comparable = F.col("landed") & F.col("trailer_rows").isNotNull()
    mismatch = ~comparable | (F.col("trailer_rows") != loaded_rows)
    diff = F.when(comparable, F.abs(loaded_rows - F.col("trailer_rows"))).otherwise(F.lit(0))
    per_batch = j.groupBy(*BATCH_KEY).agg(
        F.count_if(mismatch).alias("fail_count"), F.sum(diff).alias("variance")
    )
    fail = F.col("fail_count")
    return _result(per_batch, _status(fail == 0), F.lit(2), fail, F.coalesce("variance", F.lit(0)))


def file_checks_per_batch(batch_keys: DataFrame, landed: DataFrame, file_flags: DataFrame, counts: DataFrame) -> DataFrame:
    """C1 and C3 counts per batch from one pass over the expected files.

    ``schema_failures``: files missing, failing the header check or breaking
    their row contract. ``recon_failures`` and ``recon_variance``: files whose
    declared count is absent or differs from the loaded rows, and the sum of
    the absolute differences.
    """
    files = expected_file_checks(batch_keys, landed)
    headers = landing.header_check(landed).select("file_name", "passed")
    flags = file_flags.select(F.col("src_filename").alias("file_name"), "has_violation")
    loaded = counts.select(F.col("src_filename").alias("file_name"), "dataset", "loaded_rows")
    j = (
        files.join(headers, "file_name", "left")
        .join(flags, "file_name", "left")
        .join(loaded, ["file_name", "dataset"], "left")
    )
    schema_fail = (~F.col("landed")) | ~F.coalesce(F.col("passed"), F.lit(False)) | F.coalesce(F.col("has_violation"), F.lit(False))
    loaded_rows = _zero("loaded_rows")
    comparable = F.col("landed") & F.col("trailer_rows").isNotNull()
    mismatch = ~comparable | (F.col("trailer_rows") != loaded_rows)
    diff = F.when(comparable, F.abs(loaded_rows - F.col("trailer_rows"))).otherwise(F.lit(0))
    return j.groupBy(*BATCH_KEY).agg(
        F.count_if(schema_fail).alias("schema_failures"),
        F.count_if(mismatch).alias("recon_failures"),
        F.sum(diff).cast("double").alias("recon_variance"),
    )


def runs_per_batch(run_audit: DataFrame) -> DataFrame:
    """Audit rows per (feed, batch_date), whatever their status."""
    return run_audit.groupBy(run_feed().alias("feed"), "batch_date").agg(F.count("*").alias("audit_runs"))


def run_feed(file_name: str = "file_name") -> Column:
    """The feed of a run: the landing folder of the first file name it lists."""
    return C.feed_of(C.first_listed(file_name))


def control_run_audit(batch_keys: DataFrame, run_audit: DataFrame, min_rows: int = 1) -> DataFrame:
    """C6: the run audit holds at least ``min_rows`` rows for the batch."""
    runs = run_audit.groupBy(run_feed().alias("feed"), "batch_date").agg(F.count("*").alias("runs"))
    j = batch_keys.join(runs, BATCH_KEY, "left")
    total = _zero("runs")
    fail = F.when(total < min_rows, 1).otherwise(0)
    return _result(j, _status(fail == 0), total, fail, F.lit(None))


# ---------------------------------------------------------------- DQ rules over the whole RAW table


def rule_counts(projection: DataFrame, current_rows: DataFrame) -> DataFrame:
    """DQ001 to DQ003 over the whole RAW snapshot in one scan each.

    ``projection`` is ``raw.snapshot_projection`` (for the balance rule) and
    ``current_rows`` the current RAW rows as text (for the two date rules).
    """
    balance = projection.agg(
        F.count_if(
            F.col("claim_amount_incurred").isNotNull()
            & F.col("paid_amount_to_date").isNotNull()
            & F.col("reserve_amount").isNotNull()
            & (
                F.abs(F.col("claim_amount_incurred") - (F.col("paid_amount_to_date") + F.col("reserve_amount")))
                > F.lit(0.01).cast("decimal(18,2)")
            )
        ).alias("fail_count")
    ).select(F.lit("DQ001").alias("rule_id"), F.lit("WARN").alias("severity"), "fail_count")
    dates = current_rows.agg(
        F.count_if((F.col("claim_status") == "CLOSED") & C.is_missing("close_date")).alias("dq002"),
        F.count_if((F.upper(F.trim("r_tw_flag")) == "TRUE") & C.is_missing("r_tw_date")).alias("dq003"),
    )
    close = dates.select(F.lit("DQ002").alias("rule_id"), F.lit("BLOCK").alias("severity"), F.col("dq002").alias("fail_count"))
    rtw = dates.select(F.lit("DQ003").alias("rule_id"), F.lit("WARN").alias("severity"), F.col("dq003").alias("fail_count"))
    return balance.unionByName(close).unionByName(rtw)


def metric_evidence(rules: DataFrame, threshold: float = 0) -> DataFrame:
    """Rule measurements as control results: a passed rule records no failures."""
    passed = F.col("fail_count") <= threshold
    return rules.select(
        F.col("rule_id").alias("control_id"),
        _status(passed).alias("status"),
        F.when(passed, F.lit(0)).otherwise(F.col("fail_count")).cast("bigint").alias("fail_count"),
        F.lit(None).cast("bigint").alias("total_count"),
        "severity",
        (F.col("severity") == "BLOCK").alias("blocking_flag"),
    )
