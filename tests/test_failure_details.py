"""What the evidence says about failures, compared with lists made from the other jobs' rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from claimgate import jobs


def expected(spark, folder: str) -> set[tuple]:
    suite = jobs.control_suite(spark, folder).collect()
    failed = {(r["feed"], r["batch_date"], r["control_id"]) for r in suite if r["status"] == "FAIL"}
    landed = {r["file_name"]: r for r in jobs.file_row_counts(spark, folder).collect()}
    missing = {r["file_name"]: r["missing"] for r in jobs.header_check(spark, folder).collect()}
    lines = defaultdict(list)
    for job in (jobs.snapshot_contract_violations, jobs.events_contract_violations):
        for r in job(spark, folder).collect():
            lines[r["src_filename"]].append((r["src_file_row_number"], r["field"], r["rule"]))
    duplicates = {(r["feed"], r["batch_date"]): r["duplicate_keys"] for r in jobs.control_duplicate_key(spark, folder).collect()}
    reasons = {(r["feed"], r["batch_date"]): r["failed_ids"] for r in jobs.blocked_batch_reasons(spark, folder).collect()}
    rows = set()
    for feed, day, control_id in failed:
        files = {x: f"landing/{feed}/claims_{x}_{day:%Y%m%d}.csv" for x in ("snapshot", "events")}
        if control_id == "C1_SCHEMA":
            items = []
            for dataset, name in files.items():
                items += [] if name in landed else [f"Missing {dataset} file reference"]
                if missing.get(name):
                    items.append(f"{name.split('/')[-1]} missing required columns: {', '.join(missing[name])}")
                items += [f"line {line}: {field} {rule}" for line, field, rule in sorted(lines[name])]
            rows.add((feed, day, control_id, "; ".join(items[:5])))
        elif control_id == "C3_RECON_ROWCOUNT":
            items = []
            for dataset, name in files.items():
                if name not in landed:
                    items.append(f"{dataset}: missing file reference")
                elif landed[name]["trailer_rows"] != landed[name]["loaded_rows"]:
                    told = landed[name]["trailer_rows"]
                    items.append(f"{dataset}: expected {'unknown' if told is None else told}, loaded {landed[name]['loaded_rows']}")
            rows.add((feed, day, control_id, "; ".join(items)))
        elif control_id == "C7_PROMOTION_GATE":
            rows.add((feed, day, control_id, f"Blocking failures: {reasons[feed, day]}"))
        elif control_id == "C8_DUPLICATE_CLAIM_ID":
            rows.add((feed, day, control_id, f"Duplicate claim_id groups detected: {duplicates[feed, day]}"))
    return rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_details_name_what_failed(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    found = [tuple(r) for r in jobs.evidence_details(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(spark, folder)
