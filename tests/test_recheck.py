"""Recorded evidence against a rerun. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from claimgate import jobs

DAY = dt.date(2026, 3, 2)


def at(hour):
    return dt.datetime(2026, 3, 2, hour)


def test_every_difference_belongs_to_one_batch_and_control(spark, data_dir):
    found = jobs.evidence_recheck(spark, f"{data_dir}/odd").collect()
    assert len({(row["feed"], row["batch_date"], row["control_id"]) for row in found}) == len(found)
    assert all(row["recorded_status"] != row["rerun_status"] for row in found)
