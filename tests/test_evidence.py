"""Evidence upkeep: per-run export, layout upgrade, batch exception payloads and layer reset."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimgate import jobs
from claimgate.operators import evidence as E
from claimgate.plans.reset import reset_layers
from claimgate.plans.store import Store
from claimgate.sources.tables import ClaimTables


def test_upgrade_is_idempotent_and_fills_execution_time(spark, data_dir):
    results = ClaimTables(spark, f"{data_dir}/odd").control_results
    once = E.evidence_upgrade(results)
    twice = E.evidence_upgrade(once)
    def rows(df):
        return sorted(str(tuple(r)) for r in df.collect())

    assert rows(once) == rows(twice)
    assert once.filter(F.col("executed_at").isNull() & F.col("executed_ts").isNotNull()).count() == 0
    legacy = results.select("run_id", "control_id", "status", "executed_ts")
    upgraded = E.evidence_upgrade(legacy)
    assert upgraded.columns == E.RESULT_COLUMNS and upgraded.filter(F.col("batch_date").isNotNull()).count() == 0


def test_batch_exception_payload_is_compact_with_sorted_keys(spark):
    suite = spark.createDataFrame(
        [("f1", dt.date(2026, 3, 2), "C2_DQ_NON_NEGATIVE", "FAIL", True, 3, None),
         ("f1", dt.date(2026, 3, 2), "C5_EVENT_DOMAIN", "FAIL", False, 9, 10)],
        "feed string, batch_date date, control_id string, status string, blocking boolean, fail_count bigint, total_count bigint",
    )
    run_ids = spark.createDataFrame([("f1", dt.date(2026, 3, 2), "r1")], "feed string, batch_date date, run_id string")
    rows = E.exception_batch(suite, run_ids).collect()
    assert len(rows) == 1 and rows[0]["claim_id"] == "batch_exception_3"
    assert rows[0]["error_message"] == (
        '{"batch_date":"2026-03-02","control_id":"C2_DQ_NON_NEGATIVE","fail_count":3,"feed":"f1","total_count":null}'
    )


def test_layer_reset_empties_data_layers_and_keeps_evidence(spark, data_dir, tmp_folder):
    t = ClaimTables(spark, f"{data_dir}/sf0.001")
    store = Store(spark, tmp_folder)
    after = {r["table_name"]: r["rows_after"] for r in reset_layers(t, store).collect()}
    assert all(after[n] == 0 for n in ("claim_snapshot_rows", "claim_event_rows", "claim_state", "claims_mart"))
    assert after["control_results"] == t.control_results.count() > 0
    emptied = store.current("claim_state")
    assert emptied.count() == 0 and emptied.schema == t.claim_state.schema


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_each_run_is_exported_as_one_document(spark, data_dir, tmp_folder, tables):
    t = ClaimTables(spark, f"{data_dir}/{tables}")
    jobs.export_evidence(t, f"{tmp_folder}/runs")
    documents = {}
    for path in Path(tmp_folder, "runs").glob("run_id=*"):
        (file,) = path.glob("part-*")
        documents[path.name.removeprefix("run_id=")] = json.loads(file.read_text())

    def by_run(rows):
        found = defaultdict(Counter)
        for row in rows.select("run_id", F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})).collect():
            found[row[0]][json.dumps(json.loads(row[1]))] += 1
        return found

    audit, results, exceptions = by_run(t.run_audit), by_run(t.control_results.distinct()), by_run(t.claim_exceptions)
    assert documents.keys() == audit.keys()
    for run, document in documents.items():
        assert Counter([json.dumps(document["run_audit"])]) == audit[run]
        assert Counter(map(json.dumps, document["control_results"])) == results[run]
        assert Counter(map(json.dumps, document["claim_exceptions"])) == exceptions[run]
    summary = {r["run_id"]: (r["result_count"], r["exception_count"]) for r in jobs.evidence_export(spark, t.folder).collect()}
    assert summary == {run: (len(x["control_results"]), len(x["claim_exceptions"])) for run, x in documents.items()}
