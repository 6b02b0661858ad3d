"""Reading landed CSV drop files into RAW rows with lineage, and listing the landing folder.

Drop files are ``<root>/landing/<feed>/claims_<dataset>_<yyyyMMdd>.csv`` with a
header line. All files of a dataset are read in one positional scan (no
header handling by the reader), and each file's own header, its first
record, maps fields by name, so a file with its columns in another order, with
any number of extra columns or with columns without a name loads correctly. Values stay text exactly as written; a
quoted empty field is ``''`` and an unquoted empty field or a short line is
NULL.

Line numbers come from per-split offsets: rows are counted per (file, split),
the counts are summed over the earlier splits of the same file, and each
row adds its position inside its split. No file is sorted in one task. Headers and
offsets, a row per file or split, are broadcast, so that no record is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.sources.tables import ensure_checkpoint_dir

# Null marker that never occurs in a drop, so that a quoted "" stays ''.
NULL_MARKER = "\u0000"
DROP_PATTERN = r"claims_([A-Za-z_]+)_([0-9]{8})\.csv$"
# The first line with more than spaces, after a byte order mark and blank lines.
FIRST_LINE = r"\A\uFEFF?+(?:[ \r\n]*[\r\n])?( *[^ \r\n][^\r\n]*+)"
HEAD_BYTES = 1 << 16
WHOLE_FILE_BYTES = 16 << 20


def relative_name(path: Column, depth: int = 3) -> Column:
    """The last ``depth`` path components, e.g. landing/<feed>/<file>."""
    parts = F.split(path, "/")
    return F.array_join(F.slice(parts, -depth, depth), "/")


def _files(reader: DataFrameReader, paths: list[str]) -> tuple[DataFrameReader, list[str]]:
    """Read files that a pattern names by their folders.

    Spark lists every path on its own, which takes far longer for many files than listing a few folders.
    """
    folders, names = zip(*(path.rsplit("/", 1) for path in paths))
    if len(set(names)) > 1 or "*" not in names[0]:
        return reader, paths
    return reader.option("pathGlobFilter", names[0]), list(folders)


def _first_line(content: str) -> Column:
    """The first line of a file's content that is not blank, or NULL; the head is enough if the line ends there."""
    head = F.regexp_extract(F.substring(content, 1, HEAD_BYTES).cast("string"), FIRST_LINE + r"[\r\n]", 1)
    whole = F.regexp_extract(F.col(content).cast("string"), FIRST_LINE, 1)
    return F.coalesce(F.nullif(head, F.lit("")), F.nullif(whole, F.lit("")))


def _first_lines(reader: DataFrameReader, paths: list[str]) -> DataFrame:
    """Each file with its first line that is not blank: path, file, length, modificationTime and value.

    Splitting a file into lines takes far longer than reading it, so files that fit well
    in memory are read as one value each. Only larger files are read line by line.
    """
    path, size = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size")
    files = reader.format("binaryFile").load(paths)
    facts = [path, F.col("path").alias("file"), "length", "modificationTime"]
    small = files.filter(size <= WHOLE_FILE_BYTES).select(*facts, _first_line("content").alias("value"))
    lines = reader.format("text").load(paths).filter(size > WHOLE_FILE_BYTES).select(
        path,
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        "value",
    ).filter("block = 0 AND trim(value) <> ''")
    first = lines.groupBy("path").agg(F.min("seq").alias("seq"))
    first = lines.join(F.broadcast(first), ["path", "seq"]).select("path", "value")
    large = files.filter(size > WHOLE_FILE_BYTES).select(*facts).join(F.broadcast(first), "path", "left")
    return small.unionByName(large)


def _widest_header(lines: DataFrame) -> int:
    """An upper bound on the columns of any file: the most commas in a first line, plus one."""
    width = F.length("value") - F.length(F.replace("value", F.lit(","), F.lit(""))) + 1
    return lines.agg(F.max(width)).first()[0] or 1


def header_names(values: str) -> Column:
    """A header's names, each in its own place: a blank name stays as NULL, only the fill after the last name goes."""
    named = F.array_max(F.transform(values, lambda name, i: F.when(name.isNotNull(), i + 1)))
    return F.slice(values, 1, F.coalesce(named, F.lit(0)))


def places_of(names: list[str], header: str = "header") -> Column:
    """Where a header has each of the names, counted from 0; below 0 where it lacks one."""
    return F.transform(F.array(*map(F.lit, names)), lambda name: (F.array_position(header, name) - 1).cast("int"))


def values_at(places: str, values: str) -> Column:
    """A record's values at the places of a file's names.

    One array for all fields keeps the generated code small. An expression for each
    field makes a method that is too large for Java to compile, and so runs slowly.
    """
    return F.transform(places, lambda at: F.get(values, at))


_CSV_OPTIONS = {"escape": '"', "nullValue": NULL_MARKER, "mode": "PERMISSIVE"}


def _records(spark: SparkSession, paths: list[str], multiline: bool, width: int) -> DataFrame:
    reader = spark.read.schema(", ".join(f"_c{i} string" for i in range(width))).options(**_CSV_OPTIONS)
    reader, paths = _files(reader.option("header", False).option("multiLine", multiline), paths)
    df = reader.csv(paths)
    return df.select(
        F.array(*[F.col(f"_c{i}") for i in range(width)]).alias("values"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
    )


def numbered_records(spark: SparkSession, paths: list[str], multiline: bool = False, width: int | None = None) -> DataFrame:
    """Every record of the files with ``record`` = 0 for the header line, 1 for the next, and so on.

    ``width`` is the widest header's number of columns, where it is known already.
    """
    recs = _records(spark, paths, multiline, width or _widest_header(_first_lines(*_files(spark.read, paths))))
    splits = recs.groupBy("path", "block").agg(F.count("*").alias("n"), F.min("seq").alias("first_seq"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "block", "first_seq", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    return recs.join(F.broadcast(offsets), ["path", "block"], "inner").select(
        "path", "values", (F.col("offset") + F.col("seq") - F.col("first_seq")).alias("record")
    )


def _with_headers(lines: DataFrame, width: int) -> DataFrame:
    """The files with the names in their first lines as ``header``: NULL where all lines are blank."""
    fields = F.from_csv("value", ", ".join(f"_c{i} string" for i in range(width)), _CSV_OPTIONS)
    values = F.array(*[F.col(f"fields._c{i}") for i in range(width)])
    parsed = lines.withColumn("fields", fields).withColumn("values", values)
    return parsed.withColumn("header", F.when(F.col("value").isNotNull(), header_names("values")))


def line_headers(spark: SparkSession, paths: list[str], width: int | None = None) -> DataFrame:
    """The header of each file whose records are lines: path and header. Only first lines are parsed."""
    lines = _first_lines(*_files(spark.read, paths))
    return _with_headers(lines, width or _widest_header(lines)).filter("value IS NOT NULL").select("path", "header")


def drop_rows(spark: SparkSession, paths: list[str], dataset: str, loaded_at: dt.datetime,
              multiline: bool | None = None, name_depth: int = 3) -> DataFrame:
    """RAW rows of the drop files: text fields by name, plus src_filename, src_file_row_number and load time.

    Snapshot files give the 32 snapshot fields and ``loaded_at``; events files
    give ``COL_1``..``COL_10`` in the events field order and ``load_ts``.
    """
    multiline = dataset == "events" if multiline is None else multiline
    width = _widest_header(_first_lines(*_files(spark.read, paths)))
    recs = numbered_records(spark, paths, multiline, width)
    if multiline:
        headers = recs.filter(F.col("record") == 0).select("path", header_names("values").alias("header"))
    else:
        headers = line_headers(spark, paths, width)
    fields = D.SNAPSHOT_FIELDS if dataset == "snapshot" else D.EVENT_FIELDS
    headers = headers.select("path", places_of(fields).alias("places"))
    data = recs.filter(F.col("record") > 0).join(F.broadcast(headers), "path", "inner")
    data = data.select("path", "record", values_at("places", "values").alias("fields"))
    if dataset == "snapshot":
        cols = [F.get("fields", F.lit(i)).alias(n) for i, n in enumerate(fields)]
        load = "loaded_at"
    else:
        cols = [F.get("fields", F.lit(i)).alias(f"COL_{i + 1}") for i in range(len(fields))]
        load = "load_ts"
    return data.select(
        *cols,
        relative_name(F.col("path"), name_depth).alias("src_filename"),
        (F.col("record") + 1).cast("bigint").alias("src_file_row_number"),
        F.lit(loaded_at).cast("timestamp_ntz").alias(load),
    )


def landing_listing(spark: SparkSession, root: str, name_depth: int = 3) -> DataFrame:
    """One row per drop file under ``root``: name, feed, dataset, date, header, size and landing time.

    Sizes, times and headers come from the same scan. Only files in
    ``landing/<feed>/`` have a header. The sender's trailer count is not part of
    these files and stays NULL. The scan is stored below ``spark.checkpoint.dir``.
    """
    reader = spark.read.option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True)
    ensure_checkpoint_dir(spark)
    # The files are read once, though the width of the widest header must be known before any is parsed. A task
    # reads few files, so without a rebalance the listing would come in very many small partitions.
    lines = _first_lines(reader, [root]).hint("rebalance").checkpoint()
    j = _with_headers(lines, _widest_header(lines)).select(
        relative_name(F.col("file"), name_depth).alias("file_name"),
        F.when(F.col("file").rlike("/landing/[^/]+/[^/]+$"), F.col("header")).alias("header"),
        F.col("length").alias("byte_size"), F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
    )
    parts = F.split("file_name", "/")
    return j.select(
        "file_name",
        F.element_at(parts, -2).alias("feed"),
        F.regexp_extract("file_name", DROP_PATTERN, 1).alias("dataset"),
        F.regexp_extract("file_name", DROP_PATTERN, 2).alias("file_date"),
        "header",
        F.lit(None).cast("bigint").alias("trailer_rows"),
        "byte_size",
        "landed_at",
    )


def file_manifest(spark: SparkSession, root: str, row_counts: DataFrame, name_depth: int = 3) -> DataFrame:
    """(file_name, row_count, sha256) per drop file; files without rows count 0.

    The hash is computed on the executors from the file bytes (``binaryFile``
    reads each file as one value, up to its 2 GiB limit).
    """
    content = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").option("recursiveFileLookup", True)
        .load(root).select(relative_name(F.col("path"), name_depth).alias("file_name"), F.sha2("content", 256).alias("sha256"))
    )
    counts = row_counts.select(F.col("src_filename").alias("file_name"), F.col("rows").alias("row_count"))
    return content.join(counts, "file_name", "left").select(
        "file_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "sha256"
    )
