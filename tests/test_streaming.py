"""Streams read load by load, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from claimgate.operators import promote as P
from claimgate.operators.controls import event_batch_stats
from claimgate.sources import raw
from claimgate.streaming import ingest as I
from claimgate.streaming.sink import CommittedSink


def _split_loads(src: str, out_dir: str, stem: str, load_col: str) -> list[str]:
    """Write each (file, load time) of a RAW table as its own parquet file, in load order."""
    table = pq.read_table(src)
    keys = sorted({(r["src_filename"], r[load_col]) for r in table.select(["src_filename", load_col]).to_pylist()},
                  key=lambda k: (k[1], k[0]))
    paths = []
    for i, (name, ts) in enumerate(keys):
        mask = pc.and_(pc.equal(table["src_filename"], name), pc.equal(table[load_col], ts))
        path = os.path.join(out_dir, f"{stem}_{i:04d}.parquet")
        pq.write_table(table.filter(mask), path, coerce_timestamps="us")
        paths.append(path)
    return paths


def _ms(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.select(*cols).collect())


def _two_phase(spark, tmp_folder, data_dir, table, stem, load_col, schema, runner):
    """Land the first half of the loads, run, stop; land the rest, restart from the checkpoint."""
    staging, landing_dir = os.path.join(tmp_folder, "staging"), os.path.join(tmp_folder, "landing")
    os.makedirs(staging)
    os.makedirs(landing_dir)
    files = _split_loads(f"{data_dir}/sf0.001/{table}.parquet", staging, stem, load_col)
    sink = CommittedSink(spark, os.path.join(tmp_folder, "sink"))
    checkpoint = os.path.join(tmp_folder, "checkpoint")
    half = len(files) // 2
    for batch in (files[:half], files[half:]):
        for f in batch:
            os.link(f, os.path.join(landing_dir, os.path.basename(f)))
        stream = I.file_stream(spark, landing_dir, f"{stem}_*.parquet", schema, files_per_trigger=7)
        runner(stream, sink, checkpoint)
    return sink


def test_snapshot_stream_equals_batch_load_after_restart(spark, data_dir, tmp_folder):
    sink = _two_phase(spark, tmp_folder, data_dir, "claim_snapshot_rows", "snap", "loaded_at",
                      I.SNAPSHOT_SCHEMA, I.ingest_snapshot_stream)
    rows, rejected = I.ingested_snapshot(sink)
    accepted, batch_rejected = raw.raw_snapshot_load(spark.read.parquet(f"{data_dir}/sf0.001/claim_snapshot_rows.parquet"))
    assert _ms(rows, rows.columns) == _ms(accepted, rows.columns)
    assert sorted(r[0] for r in rejected.select("src_filename").collect()) == sorted(
        r[0] for r in batch_rejected.select("src_filename").collect()
    )
    # A micro-batch written again after a restart adds nothing.
    n = rows.count()
    sink.write_batch(0, {"rows": spark.createDataFrame([], I.TYPED_SCHEMA + ", bad_fields array<string>")})
    assert I.ingested_snapshot(sink)[0].count() == n


def test_event_streams_equal_batch_jobs(spark, data_dir, tmp_folder):
    events = spark.read.parquet(f"{data_dir}/sf0.001/claim_event_rows.parquet")
    sink = _two_phase(spark, tmp_folder, data_dir, "claim_event_rows", "evt", "load_ts", I.EVENT_SCHEMA,
                      I.upsert_event_stream)
    fact = I.event_fact(sink)
    expect = P.events_upsert(raw.named_event_rows(raw.current_event_rows(events)))
    assert _ms(fact, fact.columns) == _ms(expect, fact.columns)


def test_event_count_stream_equals_warning_control_counts(spark, data_dir, tmp_folder):
    events = spark.read.parquet(f"{data_dir}/sf0.001/claim_event_rows.parquet")
    sink = _two_phase(spark, tmp_folder, data_dir, "claim_event_rows", "evt", "load_ts", I.EVENT_SCHEMA,
                      I.count_event_stream)
    got = I.event_domain_counts(sink)
    proj = raw.events_projection(events).filter(F.col("batch_date").isNotNull())
    expect = event_batch_stats(proj).select(
        "feed", F.col("batch_date").alias("batch_day"), "event_rows", F.col("bad_event_type_rows").alias("unknown_type_rows")
    )
    assert _ms(got, got.columns) == _ms(expect, got.columns)


def test_tables_of_one_or_many_files_stream_whole(spark, tmp_folder):
    rows = spark.range(20).selectExpr("CAST(id AS STRING) AS event")
    rows.repartition(3).write.parquet(f"{tmp_folder}/events.parquet")
    pq.write_table(rows.toArrow(), f"{tmp_folder}/event.parquet")
    for name in ("events.parquet", "event.parquet"):
        seen = []
        stream = I.file_stream(spark, tmp_folder, name, "event string")
        I.run_available(stream, lambda batch, _: seen.extend(r["event"] for r in batch.collect()), f"{tmp_folder}/{name}-progress", "whole")
        assert sorted(seen, key=int) == [str(i) for i in range(20)]
