"""Typing helpers on hand-picked values, including malformed ones."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import functions as F

from claimgate.functions import columns as C


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_date_accepts_only_real_yyyy_mm_dd(spark):
    got = _one(spark, ["2026-03-05", " 2026-03-05 ", "2026-3-5", "2026-13-45", "2026/03/05", "05-03-2026", "", None, "2026-02-30"], C.strict_date)
    assert got == [dt.date(2026, 3, 5), dt.date(2026, 3, 5), None, None, None, None, None, None, None]


def test_money_takes_plain_numbers_with_two_decimals(spark):
    got = _one(spark, ["12.34", "-500.00", "  15.00 ", "1,204.00", "N/A", "nan", "1.2e3", "12.345.00", "", "7"], C.money)
    d = decimal.Decimal
    assert got == [d("12.34"), d("-500.00"), d("15.00"), None, None, None, None, None, None, d("7.00")]


def test_numeric_kind_and_value(spark):
    values = ["12.50", " 1.2e3 ", "nan", "-INF", "1,204.00", "", "  ", None, "TBC", ".5"]
    kinds = _one(spark, values, C.numeric_kind)
    assert kinds == ["NUMBER", "NUMBER", "NUMBER", "NUMBER", "TEXT", "BLANK", "BLANK", "BLANK", "TEXT", "NUMBER"]
    nums = _one(spark, values, lambda c: F.when(C.numeric_kind(c) == "NUMBER", C.numeric_value(c)))
    assert nums[0] == 12.5 and nums[1] == 1200.0 and math.isnan(nums[2]) and nums[3] == float("-inf")
    assert nums[4] is None and nums[9] == 0.5


def test_strict_timestamp_space_or_t(spark):
    got = _one(spark, ["2026-03-01 05:14:06", "2026-03-01T05:14:06", "not a time", "2026-03-01 5:14:06"], C.strict_timestamp)
    assert got[:2] == [dt.datetime(2026, 3, 1, 5, 14, 6)] * 2 and got[2:] == [None, None]


def test_missing_tokens_and_feed(spark):
    assert _one(spark, ["", "NULL", "null", None, " "], C.is_missing) == [True, True, False, True, False]
    assert _one(spark, ["landing/lz9/claims_snapshot_20260302.csv", "x.csv"], C.feed_of) == ["lz9", None]


def test_projection_reads_named_and_positional_layouts(spark):
    import datetime as dt

    from claimgate.functions import domains as D
    from claimgate.sources import raw
    from tests.factories import snapshot_frame, snapshot_row

    named = snapshot_frame(spark, [snapshot_row(claim_id="CLM7", reserve_amount="-1.00")])
    positional = named.select(
        *[named[c].alias(f"COL_{i + 1}") for i, c in enumerate(D.SNAPSHOT_FIELDS)],
        "src_filename", "src_file_row_number", named["loaded_at"].alias("LOAD_TS"),
    )
    a = raw.snapshot_projection(named).collect()[0]
    b = raw.snapshot_projection(positional).collect()[0]
    assert a == b and b["claim_id"] == "CLM7"
    no_time = positional.drop("LOAD_TS")
    c = raw.snapshot_projection(no_time, load_time=dt.datetime(2026, 3, 9, 1, 0)).collect()[0]
    assert c["loaded_at"] == dt.datetime(2026, 3, 9, 1, 0) and c["claim_id"] == "CLM7"
