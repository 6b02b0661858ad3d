"""Licence scan by canonical digests.

Texts are brought to a canonical form that ignores case, punctuation, copyright
lines and equivalent spellings. A text then is a known licence exactly when the
digest of the whole of it equals the digest of the licence. Each line of a text
is looked up in the same way, which finds the one-line notices that documents
carry.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.llm.tables import text_key

#: Spellings that mean the same in a licence, after lower-casing and without punctuation.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "favour": "favor",
    "acknowledgement": "acknowledgment",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "https": "http",
}

#: One-line notices and the licence each of them grants.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
]

_TEXTS = Path(__file__).parent / "license_texts"


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences that come with the library, as rows of license and text."""
    texts = [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(_TEXTS.glob("*.txt"))]
    return spark.createDataFrame(texts + NOTICES, "license string, text string")


def _canonical_line(line: Column) -> Column:
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, standard in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {standard} "))
    return F.trim(words)


def _digests(rows: DataFrame) -> DataFrame:
    """Adds `whole`, the digest of the canonical text, and `lines`, those of its lines."""
    lines = F.transform(F.split("text", "\n"), _canonical_line)
    notice = r"^(copyright c\b|(copyright|c) (c )?\d{4}\b|all rights reserved$)"
    body = F.array_join(F.filter("canonical", lambda line: (line != "") & ~line.rlike(notice)), " ")
    return (
        rows.withColumn("canonical", lines)
        .withColumn("whole", F.when(body != "", F.sha2(body, 256)))
        .withColumn("lines", F.transform(F.filter("canonical", lambda line: line != ""), lambda line: F.sha2(line, 256)))
        .drop("canonical")
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Which known licence each document is, and which licence notices it carries.

    docs needs doc_id and text; licenses holds license and text and is a short
    reference list. Returns one row per document: doc_id, license (null unless the
    whole text is a known licence) and notices (sorted, empty for none). Rows
    equal in doc_id and text are one document, and rows that share only a doc_id,
    or have none, are documents of their own. The least licence id wins a tie.
    Null and empty texts match nothing.
    """
    known = _digests(licenses.select("license", "text"))
    known = known.select("license", F.col("whole").alias("digest"), F.lit(True).alias("is_whole")).unionByName(
        known.filter(F.size("lines") == 1).select("license", F.col("lines")[0].alias("digest"), F.lit(False).alias("is_whole"))
    )
    units = _digests(docs.select("doc_id", text_key(), F.coalesce("text", F.lit("")).alias("text"))).select(
        "doc_id",
        "text_key",
        F.explode(
            F.concat(
                F.array(F.struct(F.col("whole").alias("digest"), F.lit(True).alias("is_whole"))),
                F.transform(F.array_distinct("lines"), lambda x: F.struct(x.alias("digest"), F.lit(False).alias("is_whole"))),
            )
        ).alias("unit"),
    )
    return (
        units.select("doc_id", "text_key", "unit.*")
        .join(known.filter(F.col("digest").isNotNull()).distinct(), ["digest", "is_whole"], "left")
        .filter(F.col("is_whole") | F.col("license").isNotNull())
        .groupBy("doc_id", "text_key")
        .agg(
            F.min(F.when(F.col("is_whole"), F.col("license"))).alias("license"),
            F.array_sort(F.collect_set(F.when(~F.col("is_whole"), F.col("license")))).alias("notices"),
        )
        .drop("text_key")
    )
