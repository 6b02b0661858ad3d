"""RAW snapshot and event rows: current loads, projections and typed loads.

A file can be loaded more than once; the rows of its latest load (greatest load
time) are its *current* rows and replace the earlier ones. The latest load time
is found with a per-file aggregate, which collapses map-side to one row per file,
and applied with a broadcast semi-join. Without the hint, Spark judges the per-file
table by the size of the RAW table, and shuffles all RAW rows of a large one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.functions import columns as C
from claimgate.functions import domains as D


def current_rows(rows: DataFrame, load_col: str, file_col: str = "src_filename") -> DataFrame:
    """Rows of each file's latest load; exact repeats inside that load are kept."""
    latest = rows.groupBy(file_col).agg(F.max(load_col).alias(load_col))
    return rows.join(F.broadcast(latest), [file_col, load_col], "left_semi")


def current_snapshot_rows(snapshot_rows: DataFrame) -> DataFrame:
    return current_rows(snapshot_rows, "loaded_at")


def current_event_rows(event_rows: DataFrame) -> DataFrame:
    return current_rows(event_rows, "load_ts")


def named_event_rows(event_rows: DataFrame) -> DataFrame:
    """Positional COL_1..COL_10 renamed to the events file fields (text kept as is)."""
    cols = [F.col(f"COL_{i + 1}").alias(name) for i, name in enumerate(D.EVENT_FIELDS)]
    return event_rows.select(*cols, *D.EVENT_LINEAGE)


def _has(df: DataFrame, name: str) -> bool:
    return name.lower() in {c.lower() for c in df.columns}


def snapshot_field(df: DataFrame, name: str) -> Column:
    """A snapshot field from the named layout, or from the positional COL_<n> layout."""
    if _has(df, name):
        return F.col(name)
    pos = D.SNAPSHOT_FIELDS.index(name) + 1
    if _has(df, f"COL_{pos}"):
        return F.col(f"COL_{pos}")
    return F.lit(None).cast("string")


def named_snapshot_rows(df: DataFrame) -> DataFrame:
    """Snapshot rows with their fields by name, whichever layout they come in."""
    if _has(df, "batch_date"):
        return df
    fields = [snapshot_field(df, name).alias(name) for name in D.SNAPSHOT_FIELDS]
    return with_load_time(df).select(*fields, *D.SNAPSHOT_LINEAGE)


def snapshot_load_time(df: DataFrame, fallback: dt.datetime | None = None) -> Column:
    """The load time: LOADED_AT, else LOAD_TS, else the given time (the run time)."""
    for name in ("loaded_at", "load_ts"):
        if _has(df, name):
            return F.col(name)
    return F.lit(fallback or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")


def with_load_time(df: DataFrame, fallback: dt.datetime | None = None) -> DataFrame:
    """Rows with a ``loaded_at`` column, taken from whichever load-time column the layout has."""
    if _has(df, "loaded_at"):
        return df
    return df.withColumn("loaded_at", snapshot_load_time(df, fallback))


def snapshot_projection(snapshot_rows: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """The twelve curated claim fields of every current snapshot row, safely typed.

    Dates that are not real yyyy-MM-dd dates and amounts that are not plain
    numbers become NULL; identifiers and labels are kept exactly as written,
    with NULL, '' and 'NULL' read as missing. ``feed`` is the landing folder.
    Both the named layout and the positional COL_<n> layout are read; the
    load time is LOADED_AT, else LOAD_TS, else ``load_time``.
    """
    cur = current_snapshot_rows(with_load_time(snapshot_rows, load_time))
    return project_snapshot(cur)


def project_snapshot(cur: DataFrame, *extra: Column) -> DataFrame:
    """The snapshot projection of rows already reduced to current loads, plus ``extra`` columns."""

    def f(name: str) -> Column:
        return snapshot_field(cur, name)

    return cur.select(
        C.feed_of("src_filename").alias("feed"),
        C.strict_date(f("batch_date")).alias("batch_date"),
        C.nullify(f("claim_id")).alias("claim_id"),
        C.nullify(f("policy_id")).alias("policy_id"),
        C.nullify(f("customer_id")).alias("customer_id"),
        C.money(f("claim_amount_incurred")).alias("claim_amount_incurred"),
        C.money(f("paid_amount_to_date")).alias("paid_amount_to_date"),
        C.money(f("reserve_amount")).alias("reserve_amount"),
        C.strict_date(f("loss_date")).alias("loss_date"),
        C.strict_date(f("report_date")).alias("report_date"),
        C.nullify(f("claim_status")).alias("claim_status"),
        C.nullify(f("pii_class")).alias("pii_class"),
        "loaded_at",
        "src_filename",
        "src_file_row_number",
        *extra,
    )


def event_field(df: DataFrame, name: str) -> Column:
    """An events field from the positional COL_<n> layout, or from the named layout."""
    pos = D.EVENT_FIELDS.index(name) + 1
    if _has(df, f"COL_{pos}"):
        return F.col(f"COL_{pos}")
    if _has(df, name):
        return F.col(name)
    return F.lit(None).cast("string")


def events_projection(event_rows: DataFrame) -> DataFrame:
    """Batch date and event type of every current event row, from their positional or named fields."""
    cur = current_event_rows(event_rows)
    return cur.select(
        C.feed_of("src_filename").alias("feed"),
        C.strict_date(event_field(cur, "batch_date")).alias("batch_date"),
        C.nullify(event_field(cur, "event_type")).alias("event_type"),
        "src_filename",
        "src_file_row_number",
    )


def raw_events(event_rows: DataFrame) -> DataFrame:
    """Current event rows with named text fields (missing values as NULL) and ``batch_day``.

    This is the RAW events layout: nothing is rejected, and rows are stored by
    the parsed ``batch_day``.
    """
    cur = current_event_rows(event_rows)
    fields = [C.nullify(f"COL_{i + 1}").alias(name) for i, name in enumerate(D.EVENT_FIELDS)]
    return cur.select(*fields, *D.EVENT_LINEAGE).withColumn("batch_day", C.strict_date("batch_date"))


def _typed_snapshot_field(name: str):
    """The typed value of one snapshot field, NULL when missing or untypable; None for text fields."""
    raw = F.col(name)
    if name in D.SNAPSHOT_DATE_FIELDS:
        typed = C.strict_date(raw)
    elif name in D.SNAPSHOT_TIMESTAMP_FIELDS:
        typed = C.strict_timestamp(raw)
    elif name in D.MONEY_FIELDS:
        typed = C.money(raw)
    elif name == "claim_version":
        typed = F.when(F.trim(raw).rlike(r"^[+-]?[0-9]+$"), F.trim(raw).try_cast("bigint"))
    else:
        return None
    return F.when(~C.is_missing(raw), typed)


def typed_snapshot_all_loads(snapshot_rows: DataFrame) -> DataFrame:
    """Snapshot rows typed by the contract types, plus a per-row list of bad fields.

    Missing values become NULL and other values are trimmed and typed. The
    column ``bad_fields`` lists the fields whose present value could not be
    typed. Every load present in ``snapshot_rows`` is typed.

    Typing happens once per value in a first projection; the bad-field test
    then compares the typed column with the raw one, so no typing expression
    is evaluated twice.
    """
    typed_cols, checked = [], []
    for name in D.SNAPSHOT_FIELDS:
        expr = _typed_snapshot_field(name)
        if expr is None:
            typed_cols.append(F.when(~C.is_missing(name), F.trim(name)).alias(name))
        else:
            typed_cols.append(expr.alias(name))
            typed_cols.append(F.col(name).alias(f"_raw_{name}"))
            checked.append(name)
    stage = snapshot_rows.select(*typed_cols, *D.SNAPSHOT_LINEAGE)
    bad = [F.when(~C.is_missing(f"_raw_{n}") & F.col(n).isNull(), F.lit(n)) for n in checked]
    return stage.select(*D.SNAPSHOT_FIELDS, *D.SNAPSHOT_LINEAGE, F.array_compact(F.array(*bad)).alias("bad_fields"))


def typed_snapshot(snapshot_rows: DataFrame) -> DataFrame:
    """Current snapshot rows typed; a file with any bad field is rejected by ``raw_snapshot_load``."""
    return typed_snapshot_all_loads(current_snapshot_rows(snapshot_rows))


def rejected_snapshot_files(typed: DataFrame) -> DataFrame:
    """One row per file holding an untypable value, with the fields that failed."""
    return (
        typed.filter(F.size("bad_fields") > 0)
        .select("src_filename", F.explode("bad_fields").alias("field"))
        .groupBy("src_filename")
        .agg(F.count("*").alias("bad_values"), F.array_sort(F.collect_set("field")).alias("fields"))
        .select(
            "src_filename",
            "bad_values",
            F.concat(F.lit("untypable values in: "), F.array_join("fields", ", ")).alias("reason"),
        )
    )


def raw_snapshot_load(snapshot_rows: DataFrame, store_rejected=None) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected files) of the current snapshot loads.

    A file in which any value fails its type is rejected whole. The rejected
    listing has one row per file and is small; the anti-join against it is
    broadcast by AQE after measuring it. ``store_rejected`` (for example
    ``lambda df: df.checkpoint()``) stores the listing first, so the typing is
    evaluated once for the listing and once for the accepted rows.
    """
    typed = typed_snapshot(snapshot_rows)
    rejected = rejected_snapshot_files(typed)
    if store_rejected is not None:
        rejected = store_rejected(rejected)
    accepted = typed.join(rejected.select("src_filename"), "src_filename", "left_anti")
    out_cols = D.SNAPSHOT_FIELDS + D.SNAPSHOT_LINEAGE
    return accepted.select(*out_cols), rejected


def loaded_counts(snapshot_rows: DataFrame, event_rows: DataFrame) -> DataFrame:
    """Rows of each file's latest load, and the number of loads, per file name.

    One aggregate per table: per (file, load time) counts, then per file the
    count at the greatest load time. Both steps combine map-side.
    """

    def per_file(rows: DataFrame, load_col: str, dataset: str) -> DataFrame:
        per_load = rows.groupBy("src_filename", load_col).agg(F.count("*").alias("n"))
        return per_load.groupBy("src_filename").agg(
            F.lit(dataset).alias("dataset"),
            F.max_by("n", load_col).alias("loaded_rows"),
            F.count("*").alias("loads"),
        )

    return per_file(snapshot_rows, "loaded_at", "snapshot").unionByName(
        per_file(event_rows, "load_ts", "events")
    )
