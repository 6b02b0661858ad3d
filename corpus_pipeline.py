"""From raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps. run() writes
every stage's result as Parquet and rereads it, so that a lost executor costs at
most one stage. All stages but the last return the columns of documents; the
last returns the blocks of the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.llm.contamination import drop_contaminated
from claimgate.llm.line_frequency import drop_boilerplate_lines
from claimgate.llm.mixing import Mixture
from claimgate.llm.near_duplicates import drop_near_duplicates
from claimgate.llm.quality import drop_poor_documents
from claimgate.sources.tables import read_table, scratch_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are short, repetitive or far from their language's prose."""
    return drop_poor_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat across a source."""
    cleaned = drop_boilerplate_lines(docs, "source")
    n_chars = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights, as blocks of equal length."""
    return Mixture(docs).blocks()


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to documents and return the mixture."""
    target = scratch_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{target}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
