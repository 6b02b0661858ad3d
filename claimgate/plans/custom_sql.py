"""User SQL controls, evaluated for every batch in one decorrelated pass.

A register entry may carry its own query over the views ``snapshot`` (the
snapshot projection) and ``events`` (the events projection), with ``:name``
bind markers. Rather than running the query once per batch, the batch-varying
binds (``:batch_date``, ``:prev_batch_date``, ``:feed``) are turned into
references to an outer batch row and the query becomes a ``LEFT JOIN
LATERAL`` subquery. Catalyst decorrelates that into one grouped aggregate
over the data, keyed by the batch, joined back to the batch list. Constant
binds (``:threshold`` and the entry's params) stay Spark named parameters.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators.register import ControlEntry

BATCH_VIEW = "claimgate_batch_keys"
OUTER = "claimgate_b"
_BIND = re.compile(r"(?<![:\w]):([A-Za-z_][A-Za-z0-9_]*)")
# Quoted strings, quoted identifiers and comments, where bind markers are not replaced.
_PROTECTED = re.compile(r"'(?:[^'\\]|\\.|'')*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`|--[^\n]*|/\*.*?\*/", re.S)
BATCH_BINDS = {
    "batch_date": f"{OUTER}.batch_date",
    "prev_batch_date": f"{OUTER}.prev_batch_date",
    "feed": f"{OUTER}.feed",
}
RESULT_SCHEMA = "feed string, batch_date date, control_id string, status string, total_count bigint, fail_count bigint"


def correlate_binds(sql: str, overridden: set[str], binds: dict[str, str] = BATCH_BINDS) -> str:
    """Replace batch-varying bind markers with outer batch references.

    Markers inside quotes or comments are left alone, and a marker named by
    one of the entry's params keeps its constant binding.
    """

    def swap(segment: str) -> str:
        return _BIND.sub(
            lambda m: binds[m.group(1)] if m.group(1) in binds and m.group(1) not in overridden else m.group(0),
            segment,
        )

    out, last = [], 0
    for m in _PROTECTED.finditer(sql):
        out.append(swap(sql[last:m.start()]))
        out.append(m.group(0))
        last = m.end()
    out.append(swap(sql[last:]))
    return "".join(out)


def sql_hash(sql: str) -> str:
    return hashlib.sha256(sql.encode("utf-8")).hexdigest()


def definition_hashes(spark: SparkSession, entries: list[ControlEntry]) -> DataFrame:
    """(control_id, executed_sql_hash): SHA-256 of a user entry's query text, or of a built-in control's id."""
    rows = {}
    for e in entries:
        rows.setdefault(e.control_id, sql_hash(e.query if e.query else e.control_id))
    return spark.createDataFrame(sorted(rows.items()), "control_id string, executed_sql_hash string")


def _threshold_value(t: float):
    return int(t) if float(t).is_integer() else float(t)


def register_views(spark: SparkSession, batch_keys: DataFrame, snapshot: DataFrame, events: DataFrame) -> None:
    """Expose the inputs of user queries as temporary views."""
    snapshot.createOrReplaceTempView("snapshot")
    events.createOrReplaceTempView("events")
    batch_keys.select("feed", "batch_date", F.date_sub("batch_date", 1).alias("prev_batch_date")).createOrReplaceTempView(
        BATCH_VIEW
    )


def first_rows(spark: SparkSession, entry: ControlEntry) -> DataFrame:
    """Per batch, the first row the entry's query returns (``_present`` is NULL when none).

    Raises when the query does not analyse (for example an unknown bind).
    """
    overridden = set(entry.params)
    body = correlate_binds(entry.query.strip().rstrip(";"), overridden)
    text = (
        f"SELECT {OUTER}.feed, {OUTER}.batch_date, q.* FROM {BATCH_VIEW} {OUTER} "
        f"LEFT JOIN LATERAL (SELECT 1 AS _present, u.* FROM ({body}) u LIMIT 1) q"
    )
    args = {"threshold": _threshold_value(entry.threshold)}
    args.update({k: ("" if v is None else str(v)) for k, v in entry.params.items()})
    return spark.sql(text, args=args)


def returned(rows: DataFrame, name: str, typ: str) -> Column:
    """A column of the query's result, or NULL where the query does not return it."""
    return (F.col(name) if name in rows.columns else F.lit(None)).cast(typ)


def to_results(rows: DataFrame, entry: ControlEntry, keys: tuple[str, ...] = ("feed", "batch_date"),
               *more: Column) -> DataFrame:
    """Turn the first row returned for each key into a control result."""
    def opt(name: str, typ: str):
        return returned(rows, name, typ)

    fc, cv = opt("fail_count", "bigint"), opt("control_value", "bigint")
    fail = F.when(fc.isNotNull() & (fc != 0), fc).when(cv.isNotNull() & (cv != 0), cv).otherwise(F.lit(0).cast("bigint"))
    stated = F.upper(F.trim(opt("status", "string")))
    status = F.when(stated.isin(D.PASS, D.FAIL, D.ERROR, D.SKIP), stated).when(
        fail <= F.lit(entry.threshold), F.lit(D.PASS)
    ).otherwise(F.lit(D.FAIL))
    present = F.col("_present").isNotNull()
    return rows.select(
        *keys,
        F.lit(entry.control_id).alias("control_id"),
        F.when(present, status).otherwise(F.lit(D.ERROR)).alias("status"),
        F.when(present, opt("total_count", "bigint")).alias("total_count"),
        F.when(present, fail).otherwise(F.lit(1).cast("bigint")).alias("fail_count"),
        *more,
    )


def results_by_batch(spark: SparkSession, batch_keys: DataFrame, entry: ControlEntry) -> DataFrame:
    """Results of a query that cannot run for all batches at once: one small job per batch.

    This is the way for queries that Spark cannot decorrelate (binds inside a
    nested subquery) or that fail on the data of some batch. Only that batch
    reports ERROR. A query that does not analyse fails for all batches at once.
    """
    results = []
    for batch in batch_keys.select("feed", "batch_date", F.date_sub("batch_date", 1).alias("prev_batch_date")).collect():
        args = {"threshold": _threshold_value(entry.threshold), **batch.asDict()}
        args.update({name: "" if value is None else str(value) for name, value in entry.params.items()})
        try:
            rows = spark.sql(entry.query.strip().rstrip(";"), args=args)
        except AnalysisException:
            return error_results(batch_keys, entry)
        one = spark.createDataFrame([(batch["feed"], batch["batch_date"])], "feed string, batch_date date")
        found = one.join(rows.limit(1).withColumn("_present", F.lit(1)), F.lit(True), "left")
        try:
            results.append(tuple(to_results(found, entry).first()))
        except PySparkException as error:
            if error.getCondition() is None:
                raise
            results.append((batch["feed"], batch["batch_date"], entry.control_id, D.ERROR, None, 1))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def error_results(batch_keys: DataFrame, entry: ControlEntry) -> DataFrame:
    """ERROR for every batch: the entry could not be evaluated."""
    return batch_keys.select(
        "feed",
        "batch_date",
        F.lit(entry.control_id).alias("control_id"),
        F.lit(D.ERROR).alias("status"),
        F.lit(None).cast("bigint").alias("total_count"),
        F.lit(1).cast("bigint").alias("fail_count"),
    )


def evaluate(spark: SparkSession, batch_keys: DataFrame, entry: ControlEntry) -> DataFrame:
    """Results of one user SQL entry for every batch, in one pass where Spark can decorrelate the query."""
    try:
        return to_results(first_rows(spark, entry), entry)
    except AnalysisException:
        return results_by_batch(spark, batch_keys, entry)


def materialize_or_error(spark: SparkSession, batch_keys: DataFrame, entry: ControlEntry, results: DataFrame) -> DataFrame:
    """Run the entry's job now; after a failure on the data (bad cast, overflow), run it batch by batch.

    The result is one row per batch and is cut from its lineage with a
    reliable checkpoint, so the suite decides on stored values.
    """
    try:
        return results.checkpoint(eager=True)
    except PySparkException as error:
        if error.getCondition() is None:
            raise
        return results_by_batch(spark, batch_keys, entry)
