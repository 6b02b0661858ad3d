"""Plan checks: no Python in the plans, pruned scans, and a shared aggregate for the row controls."""

from __future__ import annotations

import pathlib
import re

import claimgate
from claimgate import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_library_defines_no_python_udfs():
    root = pathlib.Path(claimgate.__file__).parent
    text = "\n".join(p.read_text() for p in root.rglob("*.py"))
    for word in ("udf(", "pandas_udf", "mapInPandas", "applyInPandas", ".rdd"):
        assert word not in text, word


def test_job_plans_have_no_python_evaluation(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for name in ("snapshot_projection", "snapshot_contract_violations", "numeric_normalize", "latest_per_key",
                 "batch_controls_all_dates", "control_custom_sql", "events_upsert", "replay_claim_state",
                 "results_enriched", "distinct_claims_approx"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_projection_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.snapshot_projection(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for unused in ("record_hash", "ingest_ts", "injury_code", "employer_id"):
        assert all(unused not in s for s in schemas), unused


def test_row_controls_share_one_aggregate(spark, data_dir):
    df = jobs.batch_controls_all_dates(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "Reused" in final
