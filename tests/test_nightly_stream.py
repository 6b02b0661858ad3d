"""The nightly job over files that arrive in any order, against one run over all of them."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimgate.plans.nightly import run_nightly
from claimgate.plans.store import Store
from claimgate.sources.received import load_received
from claimgate.sources.tables import ClaimTables
from claimgate.streaming import nightly as SN
from claimgate.streaming.sink import CommittedSink

REFRESHED = dt.datetime(2026, 4, 10, 7, 0)


def rows(df) -> Counter:
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def at_once(spark, folder, tmp_path_factory):
    """Outcomes, state and mart of one run over all files."""
    root = str(tmp_path_factory.mktemp("at-once"))
    store = Store(spark, root)
    files = spark.read.parquet(f"{folder}/drop_files.parquet")
    run = run_nightly(load_received(spark, folder, files, f"{root}/received"), store, refresh_ts=REFRESHED)
    return rows(run.batches), rows(store.current("claim_state")), rows(store.current("claims_mart"))


class Stop(Exception):
    """A made-up stop of the job."""


# Each group arrives after the one before: later dates first and the files of a batch apart, or all but one date at once.
ORDERS = [
    ["snapshot_2026040[456]", "2026040[123]", "events_2026040[456]"],
    ["2026040[^1]", "20260401"],
]


@pytest.mark.parametrize("groups", ORDERS)
def test_order_groups_and_stops_change_nothing(spark, folder, at_once, tmp_folder, monkeypatch, groups):
    tables, store = ClaimTables(spark, folder), Store(spark, f"{tmp_folder}/store")
    files = spark.read.parquet(f"{folder}/drop_files.parquet")

    def run():
        stream = spark.readStream.schema(SN.FILES_SCHEMA).option("recursiveFileLookup", True).parquet(f"{tmp_folder}/drops")
        return SN.run_nightly_on_files(stream, tables, store, f"{tmp_folder}/checkpoint", REFRESHED)

    def stop(*_):
        raise Stop

    for number, group in enumerate(groups):
        files.filter(F.col("file_name").rlike(group)).coalesce(1).write.parquet(f"{tmp_folder}/drops/{number}")
        if number < 2:
            # The first group stops before its commit, the second after it.
            with monkeypatch.context() as patched:
                patched.setattr(*((CommittedSink, "write_batch") if number == 0 else (SN, "_bring_up_to_date")), stop)
                with pytest.raises(Exception, match="Stop"):
                    run()
        outcomes = run()
    found = rows(outcomes), rows(store.current("claim_state")), rows(store.current("claims_mart"))
    assert found == at_once
    standing = store.read("promotion_log").groupBy("feed", "batch_date").agg(
        F.sum(F.when(F.col("status") == SN.WITHDRAWN, -1).otherwise(1)).alias("times")
    )
    passed = outcomes.filter("status = 'PASSED'").select("feed", "batch_date", F.lit(1).alias("times"))
    assert rows(standing.filter("times <> 0")) == rows(passed)
