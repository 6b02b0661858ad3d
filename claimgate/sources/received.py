"""Drop files received as text: CSV content parsed into the RAW tables and the landing listing.

Each row holds one CSV file: file_name, content and received_at. Quoted fields
may hold commas, line breaks and doubled quotes, and blank lines are no records.
The first record is the header. A last record that starts with TRAILER declares
how many records the sender wrote; without it, the file's own records count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.sources.drops import DROP_PATTERN, places_of, relative_name, values_at
from claimgate.sources.tables import ClaimTables, read_table, table_path

TRAILER = "TRAILER"
# Possessive, so that text of any length is read in a loop without backtracking.
_RECORD = r'(?:[^"\n]++|"[^"]*+"|")++'
_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'


def read_drop_folder(spark: SparkSession, root: str) -> DataFrame:
    """The CSV files below ``root`` as (file_name, content, received_at)."""
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(root, wholetext=True)
    return files.select(
        relative_name(F.col("_metadata.file_path"), 3).alias("file_name"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def _unquoted(field: Column) -> Column:
    quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_records(files: DataFrame) -> DataFrame:
    """Every record: file_name, received_at, record (the header is 1), its fields, and whether it is the trailer."""
    texts = F.filter(F.regexp_extract_all("content", F.lit(_RECORD), F.lit(0)), lambda r: ~r.rlike(r"^\s*\z"))
    # A file is one value; spreading the files lets every task parse its own.
    records = files.repartition("file_name").select("file_name", "received_at", texts.alias("records"))
    records = records.select("file_name", "received_at", F.size("records").alias("last"), F.posexplode("records"))
    line = F.concat(F.lit(","), F.regexp_replace("col", r"\r\z", ""))
    fields = F.transform(F.regexp_extract_all(line, F.lit(_FIELD), F.lit(1)), _unquoted)
    records = records.select("file_name", "received_at", "last", (F.col("pos") + 1).alias("record"), fields.alias("fields"))
    is_trailer = (F.col("record") == F.col("last")) & (F.col("record") > 1) & (F.col("fields")[0] == TRAILER)
    return records.withColumn("is_trailer", is_trailer).drop("last")


def _listing(files: DataFrame, records: DataFrame) -> DataFrame:
    """The landing listing: one row per file, also for a file without any record."""
    found = records.groupBy("file_name").agg(
        F.max(F.when(F.col("record") == 1, F.col("fields"))).alias("header"),
        F.max("is_trailer").alias("declared"),
        F.max(F.when(F.col("is_trailer"), F.get("fields", F.lit(1)).try_cast("bigint"))).alias("trailer"),
        F.count_if((F.col("record") > 1) & ~F.col("is_trailer")).alias("rows"),
    )
    declared = F.when(F.col("declared"), F.col("trailer")).otherwise(F.coalesce("rows", F.lit(0)))
    # Only the size of a file's content goes into the join, not the content.
    sizes = files.select("file_name", "received_at", F.octet_length("content").cast("bigint").alias("byte_size"))
    return sizes.join(found, "file_name", "left").select(
        "file_name",
        F.element_at(F.split("file_name", "/"), -2).alias("feed"),
        F.regexp_extract("file_name", DROP_PATTERN, 1).alias("dataset"),
        F.regexp_extract("file_name", DROP_PATTERN, 2).alias("file_date"),
        "header",
        declared.cast("bigint").alias("trailer_rows"),
        "byte_size",
        F.col("received_at").cast("timestamp_ntz").alias("landed_at"),
    )


def _rows(records: DataFrame, listing: DataFrame, dataset: str, names: dict[str, str], loaded: str) -> DataFrame:
    """Data records of a dataset as RAW rows; ``names`` maps each header name to its RAW column."""
    headers = listing.filter(F.col("dataset") == dataset).select("file_name", places_of(list(names)).alias("places"))
    data = records.filter((F.col("record") > 1) & ~F.col("is_trailer")).join(F.broadcast(headers), "file_name")
    data = data.withColumn("fields", values_at("places", "fields"))
    return data.select(
        *[F.get("fields", F.lit(i)).alias(column) for i, column in enumerate(names.values())],
        F.col("file_name").alias("src_filename"),
        F.col("record").cast("bigint").alias("src_file_row_number"),
        F.col("received_at").cast("timestamp_ntz").alias(loaded),
    )


def load_received(spark: SparkSession, folder: str, files: DataFrame, target: str) -> ClaimTables:
    """Parse the files once into RAW tables and a listing below ``target``; the other tables stay those of ``folder``."""
    csv_records(files).write.parquet(table_path(target, "records"))
    records = read_table(spark, target, "records")
    _listing(files, records).write.parquet(table_path(target, "landed_files"))
    listing = read_table(spark, target, "landed_files")
    snapshot = {name: name for name in D.SNAPSHOT_FIELDS}
    events = {name: f"COL_{i}" for i, name in enumerate(D.EVENT_FIELDS, 1)}
    _rows(records, listing, "snapshot", snapshot, "loaded_at").write.parquet(table_path(target, "claim_snapshot_rows"))
    _rows(records, listing, "events", events, "load_ts").write.parquet(table_path(target, "claim_event_rows"))
    parsed = ["landed_files", "claim_snapshot_rows", "claim_event_rows"]
    return ClaimTables(spark, folder, {name: read_table(spark, target, name) for name in parsed})
