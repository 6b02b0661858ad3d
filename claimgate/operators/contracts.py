"""Row contracts of the snapshot and events files, checked as Spark jobs.

Each rule is a column predicate. A row's violations are collected into an
array of (field, rule, value) structs and exploded with ``inline``, so every
violation is one output row and nothing is gathered per file or per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.functions import columns as C
from claimgate.functions import domains as D
from claimgate.sources import raw

VIOLATION_TYPE = "struct<field:string,rule:string,value:string>"


def _violation(cond: Column, field: str, rule: str, value: Column) -> Column:
    return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule"), value.alias("value")))


def _explode_violations(rows: DataFrame, checks: list[Column]) -> DataFrame:
    arr = F.array_compact(F.array(*checks)).alias("v")
    return rows.select("src_filename", "src_file_row_number", arr).select(
        "src_filename", "src_file_row_number", F.inline("v")
    )


def _date_pattern(c: Column) -> Column:
    return ~c.rlike(C.DATE_PATTERN)


def snapshot_violation_checks() -> list[Column]:
    """One nullable violation struct per checked snapshot field; values are raw, untrimmed."""
    checks = []
    for name in D.SNAPSHOT_REQUIRED:
        v = F.col(name)
        null = _violation(v.isNull(), name, "type", v)
        if name in ("batch_date", "loss_date", "report_date"):
            rule = _violation(v.isNotNull() & _date_pattern(v), name, "pattern", v)
        elif name in ("claim_id", "policy_id", "customer_id"):
            rule = _violation(v.isNotNull() & (F.length(v) < 1), name, "minLength", v)
        elif name == "claim_status":
            rule = _violation(v.isNotNull() & ~v.isin(*D.CLAIM_STATUSES), name, "enum", v)
        elif name == "pii_class":
            rule = _violation(v.isNotNull() & ~v.isin(*D.PII_CLASSES), name, "enum", v)
        else:  # money
            rule = _violation(v.isNotNull() & (C.numeric_kind(v) != "NUMBER"), name, "type", v)
        checks.append(F.coalesce(null, rule))
    return checks


def snapshot_contract_violations(snapshot_rows: DataFrame) -> DataFrame:
    """Every violation of the snapshot row contract, one row per offending field."""
    cur = raw.current_snapshot_rows(snapshot_rows)
    return _explode_violations(cur, snapshot_violation_checks())


def events_violation_checks() -> list[Column]:
    checks = []
    for name in D.EVENTS_REQUIRED_VALUES:
        v = F.col(name)
        null = _violation(v.isNull(), name, "type", v)
        if name == "batch_date":
            rule = _violation(v.isNotNull() & _date_pattern(v), name, "pattern", v)
        elif name in ("claim_id", "source_system"):
            rule = _violation(v.isNotNull() & (F.length(v) < 1), name, "minLength", v)
        elif name == "event_type":
            rule = _violation(v.isNotNull() & ~v.isin(*D.CONTRACT_EVENT_TYPES), name, "enum", v)
        elif name == "currency":
            rule = F.coalesce(
                _violation(v.isNotNull() & (F.length(v) < 3), name, "minLength", v),
                _violation(v.isNotNull() & (F.length(v) > 3), name, "maxLength", v),
            )
        else:  # event_ts and note: any text
            rule = F.lit(None).cast(VIOLATION_TYPE)
        checks.append(F.coalesce(null, rule))
    return checks


def events_contract_violations(event_rows: DataFrame) -> DataFrame:
    """Every violation of the events row contract, one row per offending field."""
    cur = raw.named_event_rows(raw.current_event_rows(event_rows))
    return _explode_violations(cur, events_violation_checks())


def numeric_normalize(snapshot_rows: DataFrame, event_rows: DataFrame) -> DataFrame:
    """Money fields (and the event amount) as BLANK, NUMBER with its value, or TEXT."""
    snap = raw.current_snapshot_rows(snapshot_rows)
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("raw")) for n in D.MONEY_FIELDS])
    snap_long = snap.select("src_filename", "src_file_row_number", F.inline(pairs))
    evt = raw.current_event_rows(event_rows).select(
        "src_filename", "src_file_row_number", F.lit("amount_delta").alias("field"), F.col("COL_7").alias("raw")
    )
    both = snap_long.unionByName(evt)
    kind = C.numeric_kind("raw")
    return both.select(
        "src_filename",
        "src_file_row_number",
        "field",
        "raw",
        kind.alias("kind"),
        F.when(kind == "NUMBER", C.numeric_value("raw")).alias("number"),
    )


def required_values(snapshot_rows: DataFrame, event_rows: DataFrame) -> DataFrame:
    """Fallback validation: one 'required' error per empty required field."""

    def empty(name: str, money: bool) -> Column:
        v = F.col(name)
        e = v.isNull() | (v == "")
        return e | (F.trim(v) == "") if money else e

    def checks(fields: list[str], money_fields: list[str]) -> list[Column]:
        return [
            F.when(empty(n, n in money_fields), F.struct(F.lit(n).alias("field"), F.lit("required").alias("rule")))
            for n in fields
        ]

    snap = raw.current_snapshot_rows(snapshot_rows)
    evt = raw.named_event_rows(raw.current_event_rows(event_rows))

    def explode(rows: DataFrame, cs: list[Column]) -> DataFrame:
        return rows.select("src_filename", "src_file_row_number", F.array_compact(F.array(*cs)).alias("v")).select(
            "src_filename", "src_file_row_number", F.inline("v")
        )

    return explode(snap, checks(D.SNAPSHOT_REQUIRED, D.MONEY_FIELDS)).unionByName(
        explode(evt, checks(D.EVENTS_REQUIRED_VALUES, []))
    )


def _flags_per_file(rows: DataFrame, checks: list[Column], dataset: str) -> DataFrame:
    bad = F.size(F.array_compact(F.array(*checks))) > 0
    return rows.groupBy("src_filename").agg(F.lit(dataset).alias("dataset"), F.max(bad).alias("has_violation"))


def file_violation_flags_events(event_rows: DataFrame) -> DataFrame:
    """Per loaded events file: (src_filename, dataset, has_violation) over its current rows."""
    evt = raw.named_event_rows(raw.current_event_rows(event_rows))
    return _flags_per_file(evt, events_violation_checks(), "events")


def file_violation_flags(snapshot_rows: DataFrame, event_rows: DataFrame) -> DataFrame:
    """Per loaded file: (src_filename, dataset, has_violation), from the current rows.

    Aggregated map-side per file, so only one row per file is shuffled.
    """
    snap = raw.current_snapshot_rows(snapshot_rows)
    return _flags_per_file(snap, snapshot_violation_checks(), "snapshot").unionByName(
        file_violation_flags_events(event_rows)
    )
