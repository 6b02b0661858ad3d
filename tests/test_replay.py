"""The one-pass replay equals promoting and refreshing the mart date by date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimgate.plans import nightly as N
from claimgate.plans.store import Store
from claimgate.sources import landing
from claimgate.sources.tables import ClaimTables

T = dt.datetime(2026, 4, 1, 7, 0)


def _decisions(t: ClaimTables):
    """Made-up gate outcomes: batches on even days pass, others fail."""
    keys = landing.batches(t.landed_files)
    ok = (F.dayofmonth("batch_date") % 2) == 0
    return keys.select("feed", "batch_date", F.when(ok, "PASSED").otherwise("FAILED").alias("status"),
                       F.lit(0).cast("bigint").alias("blocking_failures"))


def _multiset(df, cols):
    return sorted((tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect()))


def test_one_pass_replay_equals_stepwise(spark, data_dir, tmp_folder):
    for table_set in ("odd",):
        t = ClaimTables(spark, f"{data_dir}/{table_set}")
        decisions = _decisions(t).checkpoint(eager=True)
        state_1, mart_1 = N.replay_state(t, decisions), N.replay_mart(t, T, decisions)
        state_n, mart_n = N.replay_stepwise(t, Store(spark, f"{tmp_folder}/{table_set}"), T, decisions)
        assert state_1.count() > t.claim_state.count()
        assert _multiset(state_1, state_1.columns) == _multiset(state_n, state_1.columns), table_set
        assert _multiset(mart_1, mart_1.columns) == _multiset(mart_n, mart_1.columns), table_set


def test_replay_with_everything_blocked_keeps_the_state(spark, data_dir):
    t = ClaimTables(spark, f"{data_dir}/sf0.001")
    blocked = _decisions(t).withColumn("status", F.lit("FAILED"))
    state = N.replay_state(t, blocked)
    assert _multiset(state, state.columns) == _multiset(t.claim_state, state.columns)
