"""SQL controls kept in files: binds, returned columns, and errors that stay with their entry or run."""

from __future__ import annotations

import datetime as dt
import hashlib
from pathlib import Path

import pytest

from claimgate.operators.register import entries_from_rows
from claimgate.plans import sql_files
from claimgate.plans.sql_files import SqlFileError, evaluate_sql_files, read_sql_file
from claimgate.sources.tables import ClaimTables, ensure_checkpoint_dir
from tests.factories import event_frame, event_row, snapshot_frame, snapshot_row

# Made-up controls; the file of the last but one does not exist, and the last lies outside the folder.
QUERIES = {
    "errors.sql": "SELECT COUNT(*) AS total_count, COUNT_IF(status = 'ERROR') AS fail_count, SUM(variance) AS variance,\n"
    "CONCAT('run ', :run_id) AS details FROM control_results WHERE run_id = :run_id;",
    "controls/rows.sql": "SELECT COUNT(*) AS total_count, 0 AS fail_count FROM snapshot WHERE batch_date = :batch_date AND feed = :feed",
    "cast.sql": "SELECT SUM(CAST(details AS INT)) AS fail_count, :run_id AS details FROM control_results WHERE run_id = :run_id",
    "none.sql": "SELECT 1 AS fail_count WHERE :run_id = 'nobody'",
    "unbound.sql": "SELECT :unheard_of AS fail_count",
}


@pytest.fixture
def tables(spark):
    ensure_checkpoint_dir(spark)
    runs = [("r1", dt.date(2026, 3, 2), "landing/f1/claims_snapshot_20260302.csv,x"), ("r2", dt.date(2026, 3, 3), "landing/f1/x,y")]
    results = [("r1", "PASS", 1.5, "7"), ("r1", "ERROR", 2.0, "0"), ("r2", "FAIL", None, "many")]
    return ClaimTables(spark, "unused", {
        "run_audit": spark.createDataFrame(runs, "run_id string, batch_date date, file_name string"),
        "control_results": spark.createDataFrame(results, "run_id string, status string, variance double, details string"),
        "claim_snapshot_rows": snapshot_frame(spark, [snapshot_row(), snapshot_row(claim_id="CLM2", src_file_row_number=3)]),
        "claim_event_rows": event_frame(spark, [event_row()]),
    })


def test_results_follow_the_files(tables, tmp_folder):
    for path, text in QUERIES.items():
        Path(tmp_folder, path).parent.mkdir(exist_ok=True)
        Path(tmp_folder, path).write_text(text)
    paths = [*QUERIES, "missing.sql", "../outside.sql"]
    entries = entries_from_rows([{"control_id": path, "sql_path": path} for path in paths] + [{"control_id": "no file"}])
    found = {(r["control_id"], r["run_id"]): r for r in evaluate_sql_files(tables, entries, tmp_folder).collect()}
    assert len(found) == 2 * len(paths)
    verdicts = {key: (r["status"], r["total_count"], r["fail_count"], r["variance"], r["details"]) for key, r in found.items()}
    assert verdicts["errors.sql", "r1"] == ("FAIL", 2, 1, 3.5, "run r1")
    assert verdicts["errors.sql", "r2"] == ("PASS", 1, 0, None, "run r2")
    assert verdicts["controls/rows.sql", "r1"] == ("PASS", 2, 0, None, None)
    assert verdicts["controls/rows.sql", "r2"] == ("PASS", 0, 0, None, None)
    assert verdicts["cast.sql", "r1"] == ("FAIL", None, 7, None, "r1")
    for path in ("none.sql", "unbound.sql", "missing.sql", "../outside.sql"):
        assert {verdicts[path, run] for run in ("r1", "r2")} == {("ERROR", None, 1, None, None)}
    assert verdicts["cast.sql", "r2"] == ("ERROR", None, 1, None, None)
    for (path, _), r in found.items():
        assert (r["error"] is None) == (r["status"] != "ERROR")
        assert r["executed_sql_hash"] == (hashlib.sha256(QUERIES[path].encode()).hexdigest() if path in QUERIES else None)
        assert r["position"] == paths.index(path) + 1


def test_a_bind_beside_aggregates_needs_one_query_for_all_runs(tables, tmp_folder, monkeypatch):
    Path(tmp_folder, "errors.sql").write_text(QUERIES["errors.sql"])
    monkeypatch.setattr(sql_files, "_in_groups", lambda *_: pytest.fail("evaluated group by group"))
    found = evaluate_sql_files(tables, entries_from_rows([{"control_id": "errors", "sql_path": "errors.sql"}]), tmp_folder)
    rows = {(r["run_id"], r["status"], r["total_count"], r["fail_count"], r["variance"], r["details"]) for r in found.collect()}
    assert rows == {("r1", "FAIL", 2, 1, 3.5, "run r1"), ("r2", "PASS", 1, 0, None, "run r2")}


@pytest.mark.parametrize("path", ["../x.sql", "a/../../x.sql", "/etc/hostname", "file:///etc/hostname", "*.sql", ""])
def test_files_outside_the_folder_are_refused(spark, tmp_folder, path):
    Path(tmp_folder, "x.sql").write_text("SELECT 1")
    with pytest.raises(SqlFileError):
        read_sql_file(spark, tmp_folder, path)
    assert read_sql_file(spark, f"file://{tmp_folder}/", "./x.sql") == "SELECT 1"
