"""Continuous ingest of RAW loads with Structured Streaming.

RAW rows arrive as files, and each load of a drop file arrives whole. Every
micro-batch is processed with ``foreachBatch``: per load it types the rows,
counts, or keeps the best event per key, and writes the result through a
``CommittedSink`` (exactly once across restarts). The stream's checkpoint
records which input files were taken, so a restart resumes where it stopped.

Reload semantics are applied when reading the sink: a later load of a file
replaces its earlier load, so only each file's latest load is read back. This
keeps the micro-batches free of cross-batch state while matching the batch
jobs over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions import columns as C
from claimgate.functions import domains as D
from claimgate.operators import promote as P
from claimgate.sources import raw
from claimgate.streaming.sink import CommittedSink

SNAPSHOT_SCHEMA = ", ".join(f"{c} string" for c in D.SNAPSHOT_FIELDS) + (
    ", src_filename string, src_file_row_number bigint, loaded_at timestamp_ntz"
)
EVENT_SCHEMA = ", ".join(f"COL_{i} string" for i in range(1, 11)) + (
    ", src_filename string, src_file_row_number bigint, load_ts timestamp_ntz"
)
LOADS_SCHEMA = "src_filename string, load_time timestamp_ntz, rows bigint, bad_values bigint, reason string"
TYPED_SCHEMA = (
    "batch_date date, source_system string, claim_id string, claim_version bigint, policy_id string, "
    "customer_id string, employer_id string, provider_id string, claim_type string, lodgement_channel string, "
    "jurisdiction string, loss_date date, report_date date, open_date date, liability_decision string, "
    "liability_decision_date date, close_date date, claim_status string, status_effective_date date, "
    "injury_code string, injury_severity string, r_tw_flag string, r_tw_date date, "
    "claim_amount_incurred decimal(18,2), paid_amount_to_date decimal(18,2), reserve_amount decimal(18,2), "
    "currency string, sensitive_flag string, pii_class string, record_hash string, ingest_ts timestamp_ntz, "
    "last_updated_ts timestamp_ntz, src_filename string, src_file_row_number bigint, loaded_at timestamp_ntz"
)
COUNTS_SCHEMA = "src_filename string, load_time timestamp_ntz, feed string, batch_day date, event_rows bigint, unknown_type_rows bigint"
CANDIDATE_SCHEMA = (
    "claim_id string, event_ts timestamp_ntz, event_type string, batch_date date, old_status string, "
    "new_status string, amount_delta decimal(18,2), currency string, source_system string, note string, "
    "loaded_at timestamp_ntz, src_filename string, src_file_row_number bigint"
)


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet tables matching ``file_glob`` in ``folder`` as a stream; each is one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # In braces, a plain name is a pattern too: Spark streams a single file only when a pattern finds it.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}")


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process every file available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_loads(loads: DataFrame) -> DataFrame:
    """The latest load of each file: (src_filename, load_time, bad_values)."""
    best = loads.groupBy("src_filename").agg(F.max_by(F.struct("load_time", "bad_values"), "load_time").alias("l"))
    return best.select("src_filename", F.col("l.load_time").alias("load_time"), F.col("l.bad_values").alias("bad_values"))


# ------------------------------------------------------------------ snapshot ingest


def snapshot_batch_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    """Typed rows of one micro-batch of snapshot lines, each with the fields it could not type.

    The micro-batch is typed once and written once; the per-load log
    (rows, untypable values, reason) is derived from the written rows when
    reading, since every line of every load is among them.
    """
    return {"rows": raw.typed_snapshot_all_loads(batch)}


def ingest_snapshot_stream(stream: DataFrame, sink: CommittedSink, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch_id, snapshot_batch_outputs(batch))

    run_available(stream, handle, checkpoint, "snapshot_ingest")


def snapshot_loads(rows: DataFrame) -> DataFrame:
    """Per (file, load time): rows, untypable values and the fields involved."""
    keys = ["src_filename", "load_time"]
    loads = rows.groupBy("src_filename", F.col("loaded_at").alias("load_time")).agg(
        F.count("*").alias("rows"),
        F.sum(F.size("bad_fields")).cast("bigint").alias("bad_values"),
    )
    # The distinct bad field names of a load: at most one per snapshot field, never one per row.
    reasons = (
        rows.select("src_filename", F.col("loaded_at").alias("load_time"), F.explode("bad_fields").alias("field"))
        .groupBy(*keys)
        .agg(F.array_join(F.array_sort(F.collect_set("field")), ", ").alias("reason"))
    )
    return loads.join(reasons, keys, "left").withColumn("reason", F.coalesce("reason", F.lit("")))


def ingested_snapshot(sink: CommittedSink) -> tuple[DataFrame, DataFrame]:
    """(RAW snapshot rows of accepted current loads, rejected files with the reason)."""
    rows = sink.read("rows", TYPED_SCHEMA + ", bad_fields array<string>")
    loads = snapshot_loads(rows)
    cur = current_loads(loads)
    accepted = cur.filter(F.col("bad_values") == 0).select("src_filename", F.col("load_time").alias("loaded_at"))
    kept = rows.join(accepted, ["src_filename", "loaded_at"], "left_semi")
    rejected = loads.join(cur.filter(F.col("bad_values") > 0).select("src_filename", "load_time"), ["src_filename", "load_time"], "left_semi")
    return kept.select(*D.SNAPSHOT_FIELDS, *D.SNAPSHOT_LINEAGE), rejected


# ------------------------------------------------------------------ event domain counts


def event_count_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    """Per load, per (feed, batch_day): event rows and rows of an unapproved type."""
    typ = F.col("COL_4")
    unknown = ~(typ.isNull() | typ.isin("", "NULL")) & ~typ.isin(*D.APPROVED_EVENT_TYPES)
    counts = (
        batch.select(
            "src_filename", F.col("load_ts").alias("load_time"), C.feed_of("src_filename").alias("feed"),
            C.strict_date("COL_1").alias("batch_day"), unknown.alias("unknown"),
        )
        .filter(F.col("batch_day").isNotNull())
        .groupBy("src_filename", "load_time", "feed", "batch_day")
        .agg(F.count("*").alias("event_rows"), F.count_if("unknown").alias("unknown_type_rows"))
    )
    loads = batch.groupBy("src_filename", F.col("load_ts").alias("load_time")).agg(
        F.count("*").alias("rows"), F.lit(0).cast("bigint").alias("bad_values"), F.lit(None).cast("string").alias("reason")
    )
    return {"counts": counts, "loads": loads}


def count_event_stream(stream: DataFrame, sink: CommittedSink, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch_id, event_count_outputs(batch))

    run_available(stream, handle, checkpoint, "event_domain_counts")


def event_domain_counts(sink: CommittedSink) -> DataFrame:
    """Counts per (feed, batch_day) over the current load of every file."""
    cur = current_loads(sink.read("loads", LOADS_SCHEMA)).select("src_filename", "load_time")
    counts = sink.read("counts", COUNTS_SCHEMA).join(cur, ["src_filename", "load_time"], "left_semi")
    return counts.groupBy("feed", "batch_day").agg(
        F.sum("event_rows").cast("bigint").alias("event_rows"),
        F.sum("unknown_type_rows").cast("bigint").alias("unknown_type_rows"),
    )


# ------------------------------------------------------------------ event fact upsert


def event_fact_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    """Per load, the best row per event key (with its ordering columns)."""
    typed = P.typed_events(raw.named_event_rows(batch))
    payload = P.EVENT_FACT_COLUMNS + ["src_filename", "src_file_row_number"]
    per_load = P.latest_by(typed, ["src_filename", "loaded_at"] + P.EVENT_KEY, payload, P.EVENT_ORDER)
    loads = batch.groupBy("src_filename", F.col("load_ts").alias("load_time")).agg(
        F.count("*").alias("rows"), F.lit(0).cast("bigint").alias("bad_values"), F.lit(None).cast("string").alias("reason")
    )
    return {"candidates": per_load.select(*CANDIDATE_SCHEMA_COLUMNS), "loads": loads}


CANDIDATE_SCHEMA_COLUMNS = [c.split(" ")[0] for c in CANDIDATE_SCHEMA.split(", ")]


def upsert_event_stream(stream: DataFrame, sink: CommittedSink, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write_batch(batch_id, event_fact_outputs(batch))

    run_available(stream, handle, checkpoint, "event_fact_upsert")


def event_fact(sink: CommittedSink) -> DataFrame:
    """The event fact: per key, the best candidate among the current loads of all files."""
    cur = current_loads(sink.read("loads", LOADS_SCHEMA)).select("src_filename", F.col("load_time").alias("loaded_at"))
    cands = sink.read("candidates", CANDIDATE_SCHEMA).join(cur, ["src_filename", "loaded_at"], "left_semi")
    return P.latest_by(cands, P.EVENT_KEY, P.EVENT_FACT_COLUMNS + ["src_filename", "src_file_row_number"], P.EVENT_ORDER).select(
        *P.EVENT_FACT_COLUMNS
    )
