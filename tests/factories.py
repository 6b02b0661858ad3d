"""Small hand-built claims tables for tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimgate.functions import domains as D
from claimgate.streaming.ingest import EVENT_SCHEMA, SNAPSHOT_SCHEMA

LOAD = dt.datetime(2026, 3, 2, 2, 15)


def snapshot_row(**kw) -> dict:
    row = {
        "batch_date": "2026-03-02", "source_system": "TESTSYS", "claim_id": "CLM1", "claim_version": "1",
        "policy_id": "POL1", "customer_id": "CUS1", "employer_id": "EMP1", "provider_id": "PRV1",
        "claim_type": "MEDICAL_ONLY", "lodgement_channel": "PORTAL", "jurisdiction": "NSW",
        "loss_date": "2026-01-01", "report_date": "2026-01-03", "open_date": "2026-01-04",
        "liability_decision": "ACCEPTED", "liability_decision_date": "2026-01-10", "close_date": "",
        "claim_status": "OPEN", "status_effective_date": "2026-03-01", "injury_code": "I101",
        "injury_severity": "MINOR", "r_tw_flag": "FALSE", "r_tw_date": "", "claim_amount_incurred": "100.00",
        "paid_amount_to_date": "40.00", "reserve_amount": "60.00", "currency": "AUD", "sensitive_flag": "FALSE",
        "pii_class": "LOW", "record_hash": "h", "ingest_ts": "2026-03-02 01:00:00",
        "last_updated_ts": "2026-03-01 12:00:00", "src_filename": "landing/f1/claims_snapshot_20260302.csv",
        "src_file_row_number": 2, "loaded_at": LOAD,
    }
    row.update(kw)
    return row


def snapshot_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = D.SNAPSHOT_FIELDS + D.SNAPSHOT_LINEAGE
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SNAPSHOT_SCHEMA)


def event_row(**kw) -> dict:
    row = {
        "COL_1": "2026-03-02", "COL_2": "CLM1", "COL_3": "2026-03-01 10:00:00", "COL_4": "UPDATED", "COL_5": "",
        "COL_6": "", "COL_7": "", "COL_8": "AUD", "COL_9": "TESTSYS", "COL_10": "made-up note",
        "src_filename": "landing/f1/claims_events_20260302.csv", "src_file_row_number": 2,
        "load_ts": LOAD + dt.timedelta(minutes=1),
    }
    row.update(kw)
    return row


def event_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [f"COL_{i}" for i in range(1, 11)] + D.EVENT_LINEAGE
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], EVENT_SCHEMA)


def landed_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (file_name, feed, dataset, file_date, header, trailer_rows)."""
    full = [(n, f, d, fd, h, t, 100, LOAD) for (n, f, d, fd, h, t) in rows]
    return spark.createDataFrame(
        full,
        "file_name string, feed string, dataset string, file_date string, header array<string>, "
        "trailer_rows bigint, byte_size bigint, landed_at timestamp_ntz",
    )
