"""SQL controls kept in files, evaluated for every recorded run.

A control of the register names its file below one folder of SQL. The query may
bind ``:run_id``, ``:feed``, ``:batch_date``, ``:prev_batch_date``, ``:threshold``
and the entry's params, and reads the claims as ``snapshot`` and ``events`` and
the evidence as ``run_audit`` and ``control_results``.

A query runs once for all runs, joined laterally to the list of runs. Spark can't
do this for every query, for example not for one that uses a bind inside an
aggregate. Such a query runs for a group of runs at a time, each with its own
values bound. Where a group fails on its data, its runs are evaluated one by one,
so that only the runs at fault report an error.
"""

from __future__ import annotations

import posixpath
import re
from functools import reduce

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from claimgate.functions import domains as D
from claimgate.operators.controls import run_feed
from claimgate.operators.register import ControlEntry
from claimgate.plans import custom_sql
from claimgate.sources import raw
from claimgate.sources.tables import ClaimTables

RUN_VIEW = "claimgate_runs"
RUN_BINDS = {name: f"{RUN_VIEW}.{name}" for name in ("run_id", "feed", "batch_date", "prev_batch_date")}
RESULT_SCHEMA = (
    "run_id string, position int, control_id string, status string, total_count bigint, fail_count bigint, "
    "variance double, details string, executed_sql_hash string, error string"
)
_FOUND_SCHEMA = (
    "run_id string, control_id string, status string, total_count bigint, fail_count bigint, variance double, "
    "details string, error string"
)
_RUNS_AT_ONCE = 32
_SELECT = re.compile(r"\s*SELECT\b", re.I)
_CLAUSE_BY = re.compile(r"\bBY\b", re.I)
_NOTHING_RETURNED = "the query returned no row"
_ERROR_RETURNED = "the query returned the status ERROR"


class SqlFileError(ValueError):
    """A control's SQL file can't be used."""


def read_sql_file(spark: SparkSession, folder: str, path: str) -> str:
    """The text of a SQL file; ``path`` is relative to ``folder`` and may not lead out of it."""
    root = folder.rstrip("/")
    full = path if path.startswith(f"{root}/") else posixpath.join(root, path)
    scheme, _, rest = full.rpartition("://")
    inside = posixpath.normpath(rest)
    if not inside.startswith(posixpath.normpath(root.rpartition("://")[2]) + "/") or "://" in path.removeprefix(root):
        raise SqlFileError(f"{path} is outside the SQL folder")
    if set(inside) & set("*?[]{}\\"):
        raise SqlFileError(f"{path} holds a character that file patterns use")
    try:
        return spark.read.text(f"{scheme}://{inside}" if scheme else inside, wholetext=True).first()[0]
    except AnalysisException:
        raise SqlFileError(f"{path} is missing") from None
    except TypeError:
        raise SqlFileError(f"{path} is empty") from None


def _failed(runs: DataFrame, entry: ControlEntry, error: str) -> DataFrame:
    return runs.select(
        "run_id", F.lit(entry.control_id).alias("control_id"), F.lit(D.ERROR).alias("status"),
        F.lit(None).cast("bigint").alias("total_count"), F.lit(1).cast("bigint").alias("fail_count"),
        F.lit(None).cast("double").alias("variance"), F.lit(None).cast("string").alias("details"),
        F.lit(error).alias("error"),
    )


def _results(rows: DataFrame, entry: ControlEntry) -> DataFrame:
    variance = custom_sql.returned(rows, "variance", "double").alias("variance")
    details = custom_sql.returned(rows, "details", "string").alias("details")
    cause = F.when(F.col("_present").isNull(), F.lit(_NOTHING_RETURNED)).otherwise(F.lit(_ERROR_RETURNED))
    found = custom_sql.to_results(rows, entry, ("run_id",), variance, details, cause.alias("cause"))
    return found.withColumn("error", F.when(F.col("status") == D.ERROR, F.col("cause"))).drop("cause")


def _constants(entry: ControlEntry) -> dict:
    params = {name: "" if value is None else str(value) for name, value in entry.params.items()}
    return {"threshold": custom_sql._threshold_value(entry.threshold)} | params


def _all_at_once(spark: SparkSession, entry: ControlEntry, query: str) -> DataFrame:
    body = custom_sql.correlate_binds(query, set(entry.params), RUN_BINDS)
    text = (
        f"SELECT {RUN_VIEW}.run_id, q.* FROM {RUN_VIEW} "
        f"LEFT JOIN LATERAL (SELECT 1 AS _present, u.* FROM ({body}) u LIMIT 1) q"
    )
    return _results(spark.sql(text, args=_constants(entry)), entry)


def _for_run(spark: SparkSession, entry: ControlEntry, query: str, run: Row) -> DataFrame:
    text = f"SELECT one.*, q.* FROM (SELECT :claimgate_run AS run_id) one LEFT JOIN (SELECT 1 AS _present, u.* FROM ({query}) u LIMIT 1) q ON true"
    return _results(spark.sql(text, args=run.asDict() | _constants(entry) | {"claimgate_run": run["run_id"]}), entry)


def _in_groups(spark: SparkSession, runs: DataFrame, entry: ControlEntry, query: str) -> DataFrame:
    """Evaluate a query with each run's values bound, for a group of runs in each job."""
    found: list[Row] = []

    def evaluate(group: list[Row]) -> list[Row]:
        try:
            return reduce(DataFrame.unionByName, [_for_run(spark, entry, query, run) for run in group]).collect()
        except PySparkException as error:
            if error.getCondition() is None:
                raise
            if len(group) > 1 and not isinstance(error, AnalysisException):
                return [row for run in group for row in evaluate([run])]
            return _failed(spark.createDataFrame(group, runs.schema), entry, str(error).splitlines()[0]).collect()

    group: list[Row] = []
    for run in runs.toLocalIterator():
        group.append(run)
        if len(group) == _RUNS_AT_ONCE:
            found += evaluate(group)
            group = []
    return spark.createDataFrame(found + (evaluate(group) if group else []), _FOUND_SCHEMA)


def _forms(query: str) -> list[str]:
    """The query, and a form of it that may also return binds beside its aggregates.

    Where a column refers to an earlier one of the same list, Spark computes the
    aggregates first and the list from them, and there the run's values are at hand.
    Columns put in front would shift the places that GROUP BY 1 or ORDER BY 1 name.
    """
    if not _SELECT.match(query) or _CLAUSE_BY.search(query):
        return [query]
    return [query, _SELECT.sub("SELECT 1 AS _claimgate_first, _claimgate_first AS _claimgate_second,", query, count=1)]


def _evaluate(spark: SparkSession, runs: DataFrame, entry: ControlEntry, query: str) -> DataFrame:
    body = query.strip().rstrip(";")
    for form in _forms(body):
        try:
            return _all_at_once(spark, entry, form).checkpoint(eager=True)
        except PySparkException as error:
            if error.getCondition() is None:
                raise
            if not isinstance(error, AnalysisException):
                break
    return _in_groups(spark, runs, entry, body)


def evaluate_sql_files(tables: ClaimTables, entries: list[ControlEntry], folder: str) -> DataFrame:
    """One result per recorded run and enabled register entry with a SQL file.

    The first returned row gives the result, by the rules of queries written in
    the register, and its variance and details. A missing or unusable file, a
    query that can't run and a query without a row give ERROR with its cause,
    for that entry, and for the runs concerned alone.
    """
    spark = tables.spark
    runs = tables.run_audit.select(
        "run_id", run_feed().alias("feed"), "batch_date", F.date_sub("batch_date", 1).alias("prev_batch_date")
    ).checkpoint(eager=True)
    runs.createOrReplaceTempView(RUN_VIEW)
    raw.snapshot_projection(tables.snapshot_rows).createOrReplaceTempView("snapshot")
    raw.events_projection(tables.event_rows).createOrReplaceTempView("events")
    tables.run_audit.createOrReplaceTempView("run_audit")
    tables.control_results.createOrReplaceTempView("control_results")
    results = [spark.createDataFrame([], RESULT_SCHEMA)]
    for entry in entries:
        if not entry.enabled or entry.sql_path is None:
            continue
        query = None
        try:
            query = read_sql_file(spark, folder, entry.sql_path)
            found = _evaluate(spark, runs, entry, query)
        except SqlFileError as error:
            found = _failed(runs, entry, str(error))
        digest = F.lit(None if query is None else custom_sql.sql_hash(query)).cast("string")
        found = found.withColumn("position", F.lit(entry.position)).withColumn("executed_sql_hash", digest)
        results.append(found.select(*results[0].columns))
    return reduce(DataFrame.unionByName, results)
