"""Boilerplate lines, found by how many of a site's pages contain them.

A line is boilerplate on a site when the share of the site's pages that contain
it exceeds a ratio. Menus, notices and slogans repeat across a site; prose does
not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.llm.tables import free_name

MAX_RATIO = 0.01
MIN_PAGES = 5


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of the lines that more than max_ratio of its pages contain.

    Lines are compared without surrounding spaces, and count once a page. A line
    must occur on min_pages pages, so that sites of a few pages lose nothing. A
    site has at most (distinct lines per page / max_ratio) such lines, however
    many pages it has.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    keys = F.array_distinct(F.transform(lines, _line_key))
    found = pages.filter(F.col("site").isNotNull()).select("site", F.explode(keys).alias("line"))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    return (
        found.groupBy("site", "line")
        .agg(F.count("*").alias("found_on"))
        .filter(F.col("found_on") >= min_pages)
        .join(totals, "site")
        .filter(F.col("found_on") > max_ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_set("line").alias("boilerplate"))
    )


def drop_boilerplate_lines(
    docs: DataFrame, site: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """docs with boilerplate lines taken out of text, and the number taken out as lines_dropped.

    site names the column that tells which site a row belongs to. Rows without a
    site keep their text, and so do null texts and blank lines. Repeated rows
    count as pages of their own. All columns but text stay as they are; an
    existing lines_dropped is replaced.
    """
    frequent = boilerplate_lines(docs.select(F.col(site).alias("site"), "text"), max_ratio, min_pages)
    of_site, keys, left = [free_name(docs, f"boilerplate_{part}") for part in ("site", "keys", "kept")]
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains(keys, _line_key(line)))
    touched = F.col(keys).isNotNull()
    joined = docs.drop("lines_dropped").join(frequent.toDF(of_site, keys), F.col(site) == F.col(of_site), "left")
    return (
        joined.withColumn(left, F.when(touched, kept))
        .withColumn("lines_dropped", F.coalesce(F.size(lines) - F.size(left), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("lines_dropped") > 0, F.array_join(left, "\n")).otherwise(F.col("text")))
        .drop(of_site, keys, left)
    )
