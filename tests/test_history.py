"""Claim history and window counts, with expected values written by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from claimgate import jobs
from claimgate.operators import history as H
from claimgate.operators.controls import duplicate_key
from claimgate.sources import landing, raw
from claimgate.sources.tables import ClaimTables

D1, D2, D3, D4 = (dt.date(2026, 3, day) for day in (2, 3, 5, 6))
ROWS = (
    "feed string, batch_date date, claim_id string, policy_id string, customer_id string, claim_amount_incurred decimal(18,2), "
    "paid_amount_to_date decimal(18,2), reserve_amount decimal(18,2), loss_date date, report_date date, claim_status string, "
    "pii_class string, loaded_at timestamp_ntz, src_filename string, src_file_row_number bigint"
)


def test_versions_start_where_a_field_changes(spark):
    def row(feed, day, claim, status, hour=1):
        return (feed, day, claim, "P", None, None, None, None, None, None, status, None, dt.datetime(2026, 3, 9, hour), feed, 2)

    rows = [
        row("f1", D1, "A", "OPEN"), row("f1", D2, "A", "OPEN"), row("f1", D3, "A", None), row("f1", D4, "A", "OPEN"),
        row("f2", D3, "A", "PAID", hour=2), row("f1", D1, "a", None), row("f1", D2, "a", None), row("f1", D1, None, "OPEN"),
    ]
    found = H.claim_history(spark.createDataFrame(rows, ROWS)).select("claim_id", "version", "valid_from", "valid_to", "claim_status")
    assert sorted(map(tuple, found.collect())) == [
        ("A", 1, D1, D3, "OPEN"), ("A", 2, D3, D4, "PAID"), ("A", 3, D4, None, "OPEN"), ("a", 1, D1, None, None)
    ]


def test_window_counts_are_close_to_exact(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    tables = ClaimTables(spark, folder)
    keys = {tuple(row) for row in landing.batches(tables.landed_files).collect()}
    rows = raw.snapshot_projection(tables.snapshot_rows).select("feed", "batch_date", duplicate_key().alias("key")).distinct().collect()
    for found in jobs.window_distinct_claims(spark, folder).collect():
        dates = {found["batch_date"] - dt.timedelta(days=back) for back in range(7)}
        exact = len({row["key"] for row in rows if row["batch_date"] in dates and (row["feed"], row["batch_date"]) in keys and row["key"]})
        assert found["batches"] == sum(day in dates for _, day in keys)
        assert abs(found["approx_claims"] - exact) <= (0.05 * exact if exact >= 100 else 0)
