"""CSV drops received as text: parsed whole, and run through the nightly job from the command line."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from claimgate.__main__ import main
from claimgate.functions import domains as D
from claimgate.plans.store import Store
from claimgate.sources.received import _rows, load_received

RECEIVED = dt.datetime(2026, 4, 1, 1, 30)


def _load(spark, folder, contents: dict[str, str]):
    rows = [(f"landing/a/claims_{name}_20260401.csv", text, RECEIVED) for name, text in contents.items()]
    return load_received(spark, "unused", spark.createDataFrame(rows, "file_name string, content string, received_at timestamp"), folder)


def test_fields_keep_their_text_and_follow_their_header(spark, tmp_folder):
    # Made-up files: quoted commas, quotes and line breaks, blank lines, an unnamed column, short lines.
    events = 'note,,claim_id,CLAIM_ID\r\n"a, ""b""\nc",x,C1,no\r\n\r\n"",y\n' + "n" * 200_000 + ",z,C3,no\nTRAILER,7\n"
    tables = _load(spark, tmp_folder, {"events": events, "snapshot": "claim_id,batch_date\nTRAILER,x\nC1,2026-04-01"})
    rows = tables.event_rows.orderBy("src_file_row_number").select("COL_2", "COL_10", "COL_1", "src_file_row_number").collect()
    assert [tuple(r) for r in rows] == [("C1", 'a, "b"\nc', None, 2), (None, "", None, 3), ("C3", "n" * 200_000, None, 4)]
    listed = {r["dataset"]: r for r in tables.landed_files.collect()}
    assert listed["events"]["header"] == ["note", "", "claim_id", "CLAIM_ID"]
    assert (listed["events"]["trailer_rows"], listed["snapshot"]["trailer_rows"]) == (7, 2)
    assert [r["claim_id"] for r in tables.snapshot_rows.orderBy("src_file_row_number").collect()] == ["TRAILER", "C1"]


def test_an_empty_file_is_listed_without_rows(spark, tmp_folder):
    tables = _load(spark, tmp_folder, {"events": "", "snapshot": "claim_id\n"})
    assert {(r["dataset"], r["trailer_rows"]) for r in tables.landed_files.collect()} == {("events", 0), ("snapshot", 0)}
    assert tables.event_rows.count() == tables.snapshot_rows.count() == 0


def test_records_are_not_shuffled_to_meet_their_header(spark, tmp_folder):
    # Made-up file. The threshold makes Spark plan as it does for large tables.
    _load(spark, tmp_folder, {"snapshot": "claim_id\nC1\n"})
    records, listing = [spark.read.parquet(f"{tmp_folder}/{name}.parquet") for name in ("records", "landed_files")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = _rows(records, listing, "snapshot", {name: name for name in D.SNAPSHOT_FIELDS}, "loaded_at")
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert [r["claim_id"] for r in rows.collect()] == ["C1"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_command_line_promotes_a_clean_batch_and_blocks_a_bad_one(spark, data_dir, tmp_folder):
    folder = f"{data_dir}/sf0.01"
    files = spark.read.parquet(f"{folder}/drop_files.parquet").filter(F.col("file_name").rlike("2026040[13].csv")).collect()
    for row in files:
        path = Path(tmp_folder, "drops", row["file_name"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"].encode())
    store = f"{tmp_folder}/store"
    assert main(["nightly", "--tables", folder, "--store", store, "--files", f"{tmp_folder}/drops"]) == 1
    audit = Store(spark, store).read("run_audit").filter("end_ts is not null").collect()
    assert {(str(r["batch_date"]), r["status"]) for r in audit} == {("2026-04-01", "PASSED"), ("2026-04-03", "FAILED")}
    assert Store(spark, store).read("promotion_log").count() == 1
    promoted = Store(spark, store).current("claim_state").filter("batch_date >= '2026-04-01'")
    assert [str(r[0]) for r in promoted.select("batch_date").distinct().collect()] == ["2026-04-01"]
