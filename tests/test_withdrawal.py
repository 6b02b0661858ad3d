"""Taking a promoted date back, over the odd tables: the state, the mart and the promotion history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators import promote as P
from claimgate.plans.store import Store
from claimgate.plans.withdraw import withdraw_batch
from claimgate.sources.tables import ClaimTables, ensure_checkpoint_dir
from tests.compare import spark_rows

REFRESH = dt.datetime(2026, 4, 1, 7)


def rows_of(frame):
    return sorted(spark_rows(frame, D.STATE_COLUMNS if "claim_id" in frame.columns else D.MART_COLUMNS), key=str)


def test_withdrawals_last_and_repeat_without_effect(spark, data_dir, tmp_folder):
    ensure_checkpoint_dir(spark)
    tables = ClaimTables(spark, f"{data_dir}/odd")
    promoted = tables.promotion_log.join(tables.run_audit.select("run_id", "batch_date"), "run_id")
    days = [row[0] for row in promoted.select("batch_date").distinct().orderBy("batch_date").collect()]
    store = Store(spark, tmp_folder)

    def withdraw(day):
        withdraw_batch(tables, store, day, REFRESH)
        return rows_of(store.current("claim_state")), rows_of(store.current("claims_mart"))

    first = withdraw(days[3])
    assert withdraw(days[3]) == first
    assert store.read("promotion_log").count() == promoted.filter(F.col("batch_date") == F.lit(days[3])).count()

    both, _ = withdraw(days[-1])
    in_one_go = Store(spark, f"{tmp_folder}/other-order")
    withdraw_batch(tables, in_one_go, days[-1], REFRESH)
    withdraw_batch(tables, in_one_go, days[3], REFRESH)
    assert rows_of(in_one_go.current("claim_state")) == both != first[0]

    state, mart = store.current("claim_state"), store.current("claims_mart")
    rebuilt = {row["batch_date"]: row for row in P.daily_mart(state, REFRESH).collect()}
    kept = {row["batch_date"]: row for row in mart.collect()}
    assert all(kept[day]["claim_count"] == row["claim_count"] for day, row in rebuilt.items() if day)
    assert all(day in rebuilt or day not in kept for day in (days[3], days[-1]))


def test_a_date_that_was_never_promoted_changes_nothing(spark, data_dir, tmp_folder):
    tables = ClaimTables(spark, f"{data_dir}/odd")
    store = Store(spark, tmp_folder)
    withdraw_batch(tables, store, dt.date(1999, 1, 1), REFRESH)
    everything = rows_of(store.current("claim_state"))
    withdraw_batch(tables, store, dt.date(1999, 1, 2), REFRESH)
    assert rows_of(store.current("claim_state")) == everything
    assert store.read("promotion_log").count() == 0
