"""Dated claim history, loss development, reconciliation of events with snapshots, and claims per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgate.functions import columns as C
from claimgate.functions import domains as D
from claimgate.operators.controls import duplicate_key, run_feed
from claimgate.operators.promote import latest_by

BATCH_KEY = ["feed", "batch_date"]
HISTORY_FIELDS = [c for c in D.STATE_COLUMNS if c not in ("claim_id", "batch_date", "loaded_at")]
SKETCH_LOG_SIZE = 16
LOSS_AMOUNTS = {"incurred": "claim_amount_incurred", "paid": "paid_amount_to_date", "reserve": "reserve_amount"}


def promoted_batches(promotion_log: DataFrame, run_audit: DataFrame) -> DataFrame:
    """The batches with a promoted run that was not withdrawn."""
    withdrawn = promotion_log.filter(F.col("status") == D.WITHDRAWN_STATUS).select("run_id")
    promoted = promotion_log.filter(F.col("status") == D.PROMOTED_STATUS).select("run_id").join(withdrawn, "run_id", "left_anti")
    runs = run_audit.select("run_id", run_feed().alias("feed"), "batch_date")
    return runs.join(promoted, "run_id", "left_semi").select(*BATCH_KEY).distinct()


def claim_history(latest: DataFrame) -> DataFrame:
    """One row per claim and version, with the dates between which it held.

    ``latest`` is ``latest_per_key_ordered`` of the promoted batches. A version
    starts at a claim's first row and wherever any field differs from the row
    before; the latest load wins where several feeds hold a claim on one date.
    """
    dated = latest_by(
        latest.filter(F.col("claim_id").isNotNull()), ["claim_id", "batch_date"], HISTORY_FIELDS, ["loaded_at", "src_filename"]
    )
    in_order = Window.partitionBy("claim_id").orderBy("batch_date")
    values = F.struct(*HISTORY_FIELDS)
    changed = dated.withColumn("starts", ~values.eqNullSafe(F.lag(values).over(in_order))).filter("starts")
    return changed.select(
        "claim_id",
        F.row_number().over(in_order).alias("version"),
        F.col("batch_date").alias("valid_from"),
        F.lead("batch_date").over(in_order).alias("valid_to"),
        *HISTORY_FIELDS,
    )


def loss_development(promoted: DataFrame, state: DataFrame, dates: DataFrame) -> DataFrame:
    """Claims and amounts per loss month, as the curated state stood after each promoted date.

    ``promoted`` holds the row that each date's merge writes per claim, ``state``
    the rows from before the first date, and ``dates`` the promoted dates. Rather
    than building every date's state, each row adds to its loss month on the date
    that writes it and takes away on the date that replaces it; running totals
    over these few changes give all dates. A written row replaces every state row
    with its claim id, so it counts once for each of them.
    """
    measures = ["claim_count", *LOSS_AMOUNTS]
    month = F.trunc("loss_date", "month").alias("loss_month")
    amounts = {name: F.coalesce(column, F.lit(0)) for name, column in LOSS_AMOUNTS.items()}
    written = promoted.select(
        "claim_id", F.col("batch_date").alias("since"), month, F.lit(1).cast("bigint").alias("claim_count"),
        *[amount.alias(name) for name, amount in amounts.items()],
    )
    stored = state.groupBy("claim_id", month).agg(
        F.count("*").alias("claim_count"), *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    rows = written.unionByName(stored.withColumn("since", F.lit(None).cast("date")))
    claim, was_stored = Window.partitionBy("claim_id"), F.col("since").isNull()
    next_date = F.lead("since").over(claim.orderBy("since"))
    copies = F.coalesce(F.sum(F.when(was_stored, F.col("claim_count"))).over(claim), F.lit(1))
    lives = (
        rows.filter(F.col("claim_id").isNotNull())
        .withColumn("until", F.when(was_stored, F.min("since").over(claim)).otherwise(next_date))
        .withColumn("times", F.when(was_stored, F.lit(1)).otherwise(copies))
    )
    # Rows without a claim id are never replaced, and need no window.
    unnamed = rows.filter(F.col("claim_id").isNull()).withColumns({"until": F.lit(None).cast("date"), "times": F.lit(1).cast("bigint")})
    first, last = dates.agg(F.min("batch_date"), F.count("*")).first()
    enters = F.struct(F.coalesce("since", F.lit(first).cast("date")).alias("date"), F.lit(1).alias("sign"))
    leaves = F.struct(F.col("until").alias("date"), F.lit(-1).alias("sign"))
    changes = (
        lives.unionByName(unnamed)
        .select("loss_month", "times", *measures, F.inline(F.array(enters, leaves)))
        .groupBy("date", "loss_month")
        .agg(*[F.sum(F.col(name) * F.col("times") * F.col("sign")).alias(name) for name in measures])
    )
    steps = dates.select(F.col("batch_date").alias("date"), F.row_number().over(Window.orderBy("batch_date")).alias("step"))
    in_order = Window.partitionBy("loss_month").orderBy("step")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("step").over(in_order), F.lit(last + 1)) - 1
    totals = changes.join(steps, "date").select(
        "loss_month", F.sequence("step", until.cast("int")).alias("steps"), *[F.sum(name).over(so_far).alias(name) for name in measures]
    )
    return (
        totals.filter(F.col("claim_count") > 0)
        .withColumn("step", F.explode("steps"))
        .join(steps, "step")
        .select(
            F.col("date").alias("valuation_date"), "loss_month", F.col("claim_count").cast("bigint").alias("claim_count"),
            *[F.col(name).cast("decimal(28,2)").alias(name) for name in LOSS_AMOUNTS],
        )
    )


def event_snapshot_mismatches(events: DataFrame, latest: DataFrame) -> DataFrame:
    """Claims of a batch whose events have no snapshot row, or report another status than it.

    ``events`` is ``raw_events`` and ``latest`` is ``latest_per_key``. The status
    that events report is that of the claim's last status change.
    """
    reports = (F.col("event_type") == "STATUS_CHANGE") & F.col("new_status").isNotNull()
    order = F.struct(C.strict_timestamp("event_ts"), F.col("load_ts"), F.col("src_filename"), F.col("src_file_row_number"))
    per_claim = (
        events.filter(F.col("claim_id").isNotNull() & F.col("batch_day").isNotNull())
        .groupBy(C.feed_of("src_filename").alias("feed"), F.col("batch_day").alias("batch_date"), "claim_id")
        .agg(F.max_by("new_status", F.when(reports, order)).alias("event_status"), F.count("*").alias("event_count"))
    )
    snapshot = latest.select(*BATCH_KEY, "claim_id", F.col("claim_status").alias("snapshot_status"), F.lit(True).alias("found"))
    differs = F.col("event_status").isNotNull() & ~F.col("event_status").eqNullSafe(F.col("snapshot_status"))
    reason = F.when(F.col("found").isNull(), "NO_SNAPSHOT").when(differs, "STATUS_DIFFERS")
    return (
        per_claim.join(snapshot, [*BATCH_KEY, "claim_id"], "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*BATCH_KEY, "claim_id", "reason", "event_status", "snapshot_status", "event_count")
    )


def claim_sketches(projection: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """One small summary of its distinct claims per batch; a batch without claims has a null summary."""
    keyed = projection.select(*BATCH_KEY, duplicate_key().alias("claim_key")).filter(F.col("claim_key").isNotNull())
    sketches = keyed.groupBy(*BATCH_KEY).agg(F.hll_sketch_agg("claim_key", F.lit(SKETCH_LOG_SIZE)).alias("sketch"))
    return batch_keys.join(sketches, BATCH_KEY, "left")


def window_distinct_claims(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Approximate distinct claims in the ``days`` days up to each batch date, from stored summaries alone."""
    window = F.explode(F.sequence(F.col("batch_date"), F.date_add("batch_date", days - 1)))
    spread = sketches.select(window.alias("date"), "sketch")
    dates = sketches.select(F.col("batch_date").alias("date")).distinct()
    return (
        spread.join(dates, "date", "left_semi")
        .groupBy(F.col("date").alias("batch_date"))
        .agg(F.count("*").alias("batches"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_claims"))
        .withColumn("approx_claims", F.coalesce("approx_claims", F.lit(0)).cast("bigint"))
    )
