"""State merges, reloads, user SQL and CSV drops in cases that lose or mix up rows easily.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators import promote as P
from claimgate.operators.register import ControlEntry
from claimgate.plans import custom_sql
from claimgate.plans import nightly as N
from claimgate.plans.reset import reset_layers
from claimgate.plans.store import Store
from claimgate.sources import drops, landing
from claimgate.sources.drops import drop_rows, landing_listing
from claimgate.sources.tables import ClaimTables

DAY, LATER = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 2, 15)
STATE = (
    "claim_id string, batch_date date, policy_id string, customer_id string, claim_amount_incurred decimal(18,2), "
    "paid_amount_to_date decimal(18,2), reserve_amount decimal(18,2), loss_date date, report_date date, "
    "claim_status string, pii_class string, loaded_at timestamp_ntz"
)


def state(spark, rows):
    full = [(claim, DAY, policy, None, None, None, None, None, None, None, None, LATER) for claim, policy in rows]
    return spark.createDataFrame(full, STATE)


def test_upsert_overwrites_every_row_of_an_id_and_inserts_the_rest(spark):
    old = state(spark, [("A", "old1"), ("A", "old2"), ("a", "other"), ("B", "kept"), (None, "null1")])
    new = state(spark, [("A", None), ("C", "new"), (None, "null2"), (None, "null3")])
    found = P.snapshot_upsert(old, new).select("claim_id", "policy_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("A", None), ("A", None), ("a", "other"), ("B", "kept"), ("C", "new"), (None, "null1"), (None, "null2"), (None, "null3")],
        key=str,
    )


def test_each_feed_keeps_its_row_without_an_id(spark):
    rows = state(spark, [("A", "x"), (None, "f1"), (None, "f2"), ("A", "y")])
    rows = rows.withColumn("src_filename", F.concat(F.lit("landing/"), "policy_id")).withColumn("src_file_row_number", F.lit(2))
    found = P.merge_source(rows).select("claim_id", "policy_id").collect()
    assert sorted(map(tuple, found), key=str) == [("A", "y"), (None, "f1"), (None, "f2")]


def test_a_second_run_replaces_the_loads_and_a_reset_empties_them(spark, data_dir, tmp_folder):
    tables = ClaimTables(spark, f"{data_dir}/sf0.001")
    day = landing.batches(tables.landed_files).agg(F.min("batch_date")).first()[0]
    store = Store(spark, tmp_folder)
    N.run_nightly(tables, store, day)
    before = [store.loads(name).count() for name in ("raw_snapshot", "raw_events")]
    N.run_nightly(tables, store, day)
    assert [store.loads(name).count() for name in ("raw_snapshot", "raw_events")] == before and sum(before) > 0
    reset_layers(tables, store)
    assert store.loads("raw_snapshot") is None and store.loads("raw_events") is None


def entry(query):
    return ControlEntry("CUSTOM", 1, "sql", True, True, "BLOCK", "", None, 0, query)


def test_user_queries_fail_only_for_the_batch_that_breaks_them(spark):
    keys = spark.createDataFrame([("f1", DAY), ("f2", DAY)], "feed string, batch_date date")
    rows = spark.createDataFrame([("f1", DAY, 0), ("f2", DAY, 1)], "feed string, batch_date date, amount int")
    custom_sql.register_views(spark, keys, rows, rows)

    def statuses(query):
        result = custom_sql.evaluate(spark, keys, entry(query))
        result = custom_sql.materialize_or_error(spark, keys, entry(query), result)
        return {row["feed"]: row["status"] for row in result.collect()}

    broken = "SELECT CAST(1 / amount AS INT) - 1 AS fail_count FROM snapshot WHERE feed = :feed AND batch_date = :batch_date"
    assert statuses(broken) == {"f1": D.ERROR, "f2": D.PASS}
    nested = "SELECT (SELECT COUNT(*) FROM events e WHERE e.feed = :feed AND e.amount > (SELECT MIN(amount) FROM events WHERE feed <> :feed)) AS fail_count"
    assert statuses(nested) == {"f1": D.PASS, "f2": D.FAIL}
    assert statuses("SELECT nothing FROM snapshot") == {"f1": D.ERROR, "f2": D.ERROR}


def test_wide_drop_files_with_blank_names_load_by_name(spark, tmp_path):
    folder = tmp_path / "landing" / "f1"
    folder.mkdir(parents=True)
    extra = [f"extra{n}" for n in range(100)]
    header = ["source_system", "", *extra, "claim_id", "batch_date", ""]
    values = ["SYS", "no name", *map(str, range(100)), "CLM1", "2026-03-02", "end"]
    path = folder / "claims_snapshot_20260302.csv"
    path.write_text(",".join(header) + "\n" + ",".join(values) + "\n")
    row = drop_rows(spark, [str(path)], "snapshot", LATER).first()
    assert (row["source_system"], row["claim_id"], row["batch_date"], row["pii_class"]) == ("SYS", "CLM1", "2026-03-02", None)


def test_a_header_with_a_blank_name_still_lacks_the_others(spark):
    files = spark.createDataFrame([("f", "snapshot", ["batch_date", None])], "file_name string, dataset string, header array<string>")
    row = landing.header_check(files).first()
    assert not row["passed"] and row["missing"] == [name for name in D.SNAPSHOT_REQUIRED if name != "batch_date"]


def test_a_blank_line_before_the_header_loses_no_column(spark, tmp_folder):
    path = Path(tmp_folder, "landing", "f1", "claims_snapshot_20260302.csv")
    path.parent.mkdir(parents=True)
    path.write_text("\nclaim_id,batch_date,claim_status\nCLM1,2026-03-02,OPEN\n")
    row = drop_rows(spark, [f"{tmp_folder}/landing/*/claims_snapshot_*.csv"], "snapshot", LATER).first()
    assert (row["claim_id"], row["batch_date"], row["claim_status"], row["policy_id"]) == ("CLM1", "2026-03-02", "OPEN", None)
    assert landing_listing(spark, tmp_folder).first()["header"] == ["claim_id", "batch_date", "claim_status"]


@pytest.mark.parametrize("whole_file_bytes", [drops.WHOLE_FILE_BYTES, 0])
def test_listing_gives_every_header_whether_files_are_read_whole_or_by_line(spark, tmp_folder, monkeypatch, whole_file_bytes):
    # Made-up drops: a byte order mark before blank lines, a name with a space, and blank lines alone.
    monkeypatch.setattr(drops, "WHOLE_FILE_BYTES", whole_file_bytes)
    folder = Path(tmp_folder, "landing", "f1")
    folder.mkdir(parents=True)
    (folder / "marked.csv").write_bytes(b"\xef\xbb\xbf\r\n  \r\nclaim_id,\"a,b\"\r\nCLM1,x\r\n")
    (folder / "with space.csv").write_text("claim_id\nCLM1\n")
    (folder / "blank.csv").write_text(" \n\n")
    headers = {r["file_name"]: r["header"] for r in landing_listing(spark, tmp_folder).collect()}
    assert headers == {
        "landing/f1/marked.csv": ["claim_id", "a,b"], "landing/f1/with space.csv": ["claim_id"], "landing/f1/blank.csv": None,
    }
