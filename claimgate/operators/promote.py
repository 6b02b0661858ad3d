"""Deduplication, keyed upserts, the daily mart and its KPIs.

Latest-row-per-key is a grouped ``max_by`` over an ordering struct rather
than a window: the aggregate combines map-side, so a claim id (or the NULL
id) holding a third of all rows is reduced inside each task before the
shuffle instead of being sorted in one task.

Parquet has no MERGE, so an upsert rewrites the target from joins on the key.
Keys compare with ``=``: a NULL key never matches and is inserted again on
every merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions import columns as C
from claimgate.functions import domains as D

LOAD_ORDER = ["loaded_at", "src_filename", "src_file_row_number"]


def latest_by(rows: DataFrame, keys: list[str], payload: list[str], order: list[str]) -> DataFrame:
    """Per key, the payload of the row with the greatest ``order`` struct (NULLs rank lowest)."""
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload if c not in keys])


def batch_rows(projection: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Projected snapshot rows that belong to a landed batch (feed, batch_date)."""
    return projection.join(batch_keys, ["feed", "batch_date"], "left_semi")


def latest_per_key_ordered(projection: DataFrame, batch_keys: DataFrame, columns: list[str] = D.STATE_COLUMNS) -> DataFrame:
    """``latest_per_key`` keeping the kept row's file name and line number, and of its columns only those asked for."""
    rows = batch_rows(projection, batch_keys)
    keys = ["feed", "batch_date", "claim_id"]
    payload = columns + ["src_filename", "src_file_row_number"]
    return latest_by(rows, keys, payload, LOAD_ORDER)


def latest_per_key(projection: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """One row per (feed, batch_date, claim_id): the newest load, NULLs last.

    Ties break on the greatest file name, then the greatest line number.
    Case and spaces make different ids, and all NULL ids form one group.
    """
    out_cols = ["feed", "batch_date", "claim_id"] + [c for c in D.STATE_COLUMNS if c not in ("batch_date", "claim_id")]
    return latest_per_key_ordered(projection, batch_keys).select(*out_cols)


def merge_source(ordered_latest: DataFrame) -> DataFrame:
    """One row per claim id across the feeds of a date, picked with the same load order.

    ``ordered_latest`` is ``latest_per_key_ordered`` restricted to the batches
    being promoted. NULL ids match nothing, so each batch keeps its own.
    """
    return latest_keyed(ordered_latest, ["claim_id"])


def latest_keyed(ordered_latest: DataFrame, keys: list[str], columns: list[str] = D.STATE_COLUMNS) -> DataFrame:
    """The latest row per key (which holds claim_id), and every row without a claim id."""
    payload = columns + ["src_filename", "src_file_row_number"]
    best = latest_by(ordered_latest.filter(F.col("claim_id").isNotNull()), keys, payload, LOAD_ORDER)
    return best.unionByName(ordered_latest.filter(F.col("claim_id").isNull()).select(*best.columns))


def without_keys(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key does not occur in ``keys_df``; rows with a NULL key part always stay.

    Rows with a NULL key part can never match, so they bypass the join: they
    are not shuffled, and many of them cannot pile up in one partition.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    nulls = target.filter(any_null)
    rest = target.filter(~any_null).join(keys_df.select(*keys), keys, "left_anti")
    return rest.unionByName(nulls)


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Type-1 upsert: matching target rows are replaced, new keys inserted, nothing deleted."""
    kept = without_keys(target, source, keys)
    return kept.unionByName(source.select(*target.columns))


def snapshot_upsert(state: DataFrame, source: DataFrame) -> DataFrame:
    """Merge deduplicated batch rows into the curated claim state by claim id.

    Every state row with a source row's id takes its other columns, so an id
    that several state rows share keeps them all. Source rows that match
    nothing, and those without an id, are inserted.
    """
    has_id = F.col("claim_id").isNotNull()
    others = [c for c in D.STATE_COLUMNS if c != "claim_id"]
    state, source = state.select(*D.STATE_COLUMNS), source.select(*D.STATE_COLUMNS)
    fresh = source.filter(has_id).select(F.col("claim_id").alias("source_id"), F.struct(*others).alias("fresh"))
    matched = F.col("source_id").isNotNull()
    kept = state.filter(has_id).join(fresh, F.col("claim_id") == F.col("source_id"), "left").select(
        "claim_id", *[F.when(matched, F.col(f"fresh.{c}")).otherwise(F.col(c)).alias(c) for c in others]
    )
    inserted = without_keys(source, state.filter(has_id).select("claim_id").distinct(), ["claim_id"])
    return kept.unionByName(state.filter(~has_id)).unionByName(inserted)


def promoted_counts(spark: SparkSession, state: DataFrame, batch_date: dt.date | None = None) -> DataFrame:
    """State rows per batch date (NULL keys and duplicates included); a requested empty date gives 0."""
    counts = state.groupBy("batch_date").agg(F.count("*").alias("rows"))
    if batch_date is None:
        return counts
    wanted = spark.createDataFrame([(batch_date,)], "batch_date date")
    return wanted.join(counts, "batch_date", "left").select(
        "batch_date", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")
    )


def daily_mart(state: DataFrame, refresh_ts: dt.datetime) -> DataFrame:
    """Per batch date: claims, total incurred (0 when all NULL), paid and denied counts."""
    return state.groupBy("batch_date").agg(
        F.count("*").alias("claim_count"),
        F.coalesce(F.sum("claim_amount_incurred"), F.lit(0)).cast("decimal(18,2)").alias("total_amount"),
        F.count_if(F.col("claim_status") == "PAID").alias("paid_claim_count"),
        F.count_if(F.col("claim_status") == "DENIED").alias("denied_claim_count"),
        F.lit(refresh_ts).cast("timestamp_ntz").alias("refresh_ts"),
    )


def mart_upsert(mart: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Merge a rebuilt mart into the stored one by date; dates the rebuild lacks stay as they are."""
    return upsert(mart.select(*D.MART_COLUMNS), rebuilt.select(*D.MART_COLUMNS), ["batch_date"])


def _rate(num: str, den: str = "claim_count") -> Column:
    return F.when(F.col(den) == 0, F.lit(0.0)).otherwise(F.col(num).cast("double") / F.col(den))


def kpi_rtw_rate(mart: DataFrame) -> DataFrame:
    """Return-to-work proxy: share of paid claims per date (the flag itself is not used)."""
    return mart.select("batch_date", _rate("paid_claim_count").alias("rtw_rate"))


def kpi_denial_rate(mart: DataFrame) -> DataFrame:
    """Share of denied claims per date."""
    return mart.select("batch_date", _rate("denied_claim_count").alias("denial_rate"))


def stale_mart_dates(mart: DataFrame, state: DataFrame) -> DataFrame:
    """Stored mart against a clean rebuild from the state: MATCH, STALE, ONLY_IN_MART, MISSING_IN_MART."""
    rebuilt = daily_mart(state, dt.datetime(1970, 1, 1)).drop("refresh_ts")
    s = mart.select(*[F.col(c).alias(f"s_{c}") if c != "batch_date" else F.col(c) for c in D.MART_COLUMNS[:-1]])
    r = rebuilt.select(*[F.col(c).alias(f"r_{c}") if c != "batch_date" else F.col(c) for c in D.MART_COLUMNS[:-1]])
    j = s.withColumn("in_s", F.lit(True)).join(r.withColumn("in_r", F.lit(True)), "batch_date", "full")
    same = F.lit(True)
    for c in D.MART_COLUMNS[1:-1]:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))
    state_col = (
        F.when(F.col("in_s") & F.col("in_r"), F.when(same, F.lit("MATCH")).otherwise(F.lit("STALE")))
        .when(F.col("in_s"), F.lit("ONLY_IN_MART"))
        .otherwise(F.lit("MISSING_IN_MART"))
    )
    return j.select(
        "batch_date", state_col.alias("state"), F.col("s_claim_count").alias("stored_count"),
        F.col("r_claim_count").alias("rebuilt_count"),
    )


def first_seen(state: DataFrame, projection: DataFrame) -> DataFrame:
    """Earliest loaded_at per policy and customer key over curated state and projected RAW rows."""
    src = state.select("policy_id", "customer_id", "loaded_at").unionByName(
        projection.select("policy_id", "customer_id", "loaded_at")
    )
    pairs = F.array(
        F.struct(F.lit("policy").alias("dimension"), F.col("policy_id").alias("key_value")),
        F.struct(F.lit("customer").alias("dimension"), F.col("customer_id").alias("key_value")),
    )
    long = src.select(F.inline(pairs), "loaded_at").filter(F.col("key_value").isNotNull())
    return long.groupBy("dimension", "key_value").agg(F.min("loaded_at").alias("first_seen_at"))


def merge_first_seen(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge with a stored dimension keeping the earliest time per key."""
    return (
        stored.select("dimension", "key_value", "first_seen_at")
        .unionByName(fresh.select("dimension", "key_value", "first_seen_at"))
        .groupBy("dimension", "key_value")
        .agg(F.min("first_seen_at").alias("first_seen_at"))
    )


EVENT_FACT_COLUMNS = [
    "claim_id", "event_ts", "event_type", "batch_date", "old_status", "new_status", "amount_delta",
    "currency", "source_system", "note", "loaded_at",
]
EVENT_KEY = ["claim_id", "event_ts", "event_type"]
EVENT_ORDER = ["loaded_at", "src_filename", "src_file_row_number"]


def typed_events(named_rows: DataFrame) -> DataFrame:
    """Named event rows typed for the event fact, keeping the load order columns."""
    n = C.nullify
    return named_rows.select(
        n("claim_id").alias("claim_id"),
        C.strict_timestamp(n("event_ts")).alias("event_ts"),
        n("event_type").alias("event_type"),
        C.strict_date(n("batch_date")).alias("batch_date"),
        n("old_status").alias("old_status"),
        n("new_status").alias("new_status"),
        F.trim(n("amount_delta")).try_cast("decimal(18,2)").alias("amount_delta"),
        n("currency").alias("currency"),
        n("source_system").alias("source_system"),
        n("note").alias("note"),
        F.col("load_ts").alias("loaded_at"),
        "src_filename",
        "src_file_row_number",
    ).filter(F.col("claim_id").isNotNull() & F.col("event_ts").isNotNull() & F.col("event_type").isNotNull())


def event_fact_with_order(typed: DataFrame) -> DataFrame:
    """One row per event key (the latest load wins), keeping the ordering columns."""
    payload = EVENT_FACT_COLUMNS + ["src_filename", "src_file_row_number"]
    return latest_by(typed, EVENT_KEY, payload, EVENT_ORDER)


def merge_event_fact(stored: DataFrame, typed: DataFrame) -> DataFrame:
    """A stored fact with new typed events merged in by key; the latest load wins."""
    return event_fact_with_order(stored.select(*typed.columns).unionByName(typed))


def events_upsert(named_rows: DataFrame) -> DataFrame:
    """The typed claim event fact: one row per (claim_id, event_ts, event_type)."""
    return event_fact_with_order(typed_events(named_rows)).select(*EVENT_FACT_COLUMNS)
