"""The landing listing: which drop files arrived, their headers and declared counts.

``landed_files`` has one row per file found in a landing folder. It is small
(one row per file, not per record) and drives the batch list: a batch is a
(feed, date) pair with at least one landed file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.functions import domains as D

DATASETS = ["snapshot", "events"]
DROP_NAME_PATTERN = r"claims_([A-Za-z_]+)_([0-9]{8})\.csv$"


def file_day(c) -> F.Column:
    """yyyyMMdd text as a date (NULL when it is not a real date)."""
    return F.try_to_date(c, "yyyyMMdd")


def batches(landed: DataFrame) -> DataFrame:
    """Distinct (feed, batch_date) pairs that have at least one landed file."""
    return (
        landed.select("feed", file_day(F.col("file_date")).alias("batch_date"))
        .filter(F.col("batch_date").isNotNull())
        .distinct()
    )


def expected_file_name(feed, dataset, batch_date) -> F.Column:
    """landing/<feed>/claims_<dataset>_<yyyyMMdd>.csv"""
    return F.concat(
        F.lit("landing/"), feed, F.lit("/claims_"), dataset, F.lit("_"),
        F.date_format(batch_date, "yyyyMMdd"), F.lit(".csv"),
    )


def expected_files(batch_keys: DataFrame) -> DataFrame:
    """Both expected drop files (snapshot, events) of each (feed, batch_date)."""
    ds = F.explode(F.array(*[F.lit(d) for d in DATASETS])).alias("dataset")
    return batch_keys.select("feed", "batch_date", ds).withColumn(
        "file_name", expected_file_name(F.col("feed"), F.col("dataset"), F.col("batch_date"))
    )


def default_window(start: str = "2026-03-02", days: int = 30) -> list[dt.date]:
    first = dt.date.fromisoformat(start)
    return [first + dt.timedelta(days=i) for i in range(days)]


def batch_files(landed: DataFrame, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """For every feed and requested date, whether both drop files landed.

    Feeds are the distinct feeds of the listing; the requested dates are a
    short parameter list. The expected names are matched exactly against the
    listing with a left join, so a missing file shows as ``found = false``.
    """
    day_list = list(dates) if dates is not None else default_window()
    requested = F.array(*[F.lit(d) for d in day_list]) if day_list else F.array().cast("array<date>")
    # Each feed is expanded over the short list of requested dates with a generator.
    keys = landed.select("feed").distinct().select("feed", F.explode(requested).alias("batch_date"))
    wanted = expected_files(keys)
    found = landed.select("file_name", F.lit(True).alias("found")).distinct()
    return (
        wanted.join(found, "file_name", "left")
        .select("feed", "batch_date", "dataset", "file_name", F.coalesce("found", F.lit(False)).alias("found"))
    )


def drop_listing(landed: DataFrame, batch_date: dt.date | None = None) -> DataFrame:
    """Landed drop files whose name ends in claims_<kind>_<yyyyMMdd>.csv, sorted by name.

    kind and date come from the name itself, not from the listing's columns.
    """
    kind = F.regexp_extract("file_name", DROP_NAME_PATTERN, 1)
    stamp = F.regexp_extract("file_name", DROP_NAME_PATTERN, 2)
    out = landed.filter(F.col("file_name").rlike(DROP_NAME_PATTERN)).select(
        "file_name", "feed", kind.alias("kind"), file_day(stamp).alias("file_date")
    )
    out = out.filter(F.col("file_date").isNotNull())
    if batch_date is not None:
        out = out.filter(F.col("file_date") == F.lit(batch_date))
    return out.orderBy("file_name")


def header_check(landed: DataFrame) -> DataFrame:
    """Required column names missing from each landed file's header (case-sensitive).

    The listing holds each file's first line already split, so the check is
    an ``array_except``-style filter per row, keeping the required order.
    """
    snap_req = F.array(*[F.lit(n) for n in D.SNAPSHOT_REQUIRED])
    evt_req = F.array(*[F.lit(n) for n in D.EVENTS_REQUIRED_HEADER])
    required = F.when(F.col("dataset") == "snapshot", snap_req).when(F.col("dataset") == "events", evt_req)
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.filter(required, lambda name: ~F.coalesce(F.array_contains(header, name), F.lit(False)))
    has_header = F.col("header").isNotNull() & (F.size(header) > 0)
    return landed.select(
        "file_name",
        "dataset",
        missing.alias("missing"),
        (has_header & required.isNotNull() & (F.size(missing) == 0)).alias("passed"),
    )


def file_row_counts(landed: DataFrame, counts: DataFrame) -> DataFrame:
    """Sender's declared record count beside the rows loaded, per landed file.

    ``counts`` is ``raw.loaded_counts``; a landed file with no loaded rows
    counts as 0. Matching is on the exact file name within its dataset.
    """
    loaded = counts.select(F.col("src_filename").alias("file_name"), "dataset", "loaded_rows")
    joined = landed.select("file_name", "dataset", "trailer_rows").join(loaded, ["file_name", "dataset"], "left")
    loaded_rows = F.coalesce(F.col("loaded_rows"), F.lit(0).cast("bigint"))
    difference = loaded_rows - F.col("trailer_rows")
    return joined.select(
        "file_name",
        "dataset",
        "trailer_rows",
        loaded_rows.alias("loaded_rows"),
        difference.alias("difference"),
        F.coalesce(difference == 0, F.lit(False)).alias("matches"),
    )
