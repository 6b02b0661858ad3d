"""Ready-to-run jobs over a folder of tables, one for each training-data operator.

Every job takes (spark, folder), reads whole tables and returns one row for each
document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.llm.contamination import find_contamination, is_contaminated
from claimgate.llm.language import identify_language
from claimgate.llm.licenses import known_licenses, scan_licenses
from claimgate.llm.line_frequency import drop_boilerplate_lines
from claimgate.llm.main_text import extract_pages
from claimgate.llm.mixing import Mixture
from claimgate.llm.near_duplicates import find_near_duplicates
from claimgate.llm.ngram_model import score_texts
from claimgate.llm.quality import judge_quality
from claimgate.llm.ranked_search import search_documents
from claimgate.llm.repeated_bytes import drop_repeated_bytes
from claimgate.llm.sentence_spans import drop_repeated_passages
from claimgate.sources.tables import read_table


def _is_in_fold(fold: int, folds: int) -> Column:
    """A fixed share of the documents, set apart from training by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    return Mixture(read_table(spark, folder, "documents")).taken()


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to: its least doc_id, and the key that is its alone."""
    return find_near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "class_id", "class_key")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of each document, by a model of six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(2, 7)
    scores = score_texts(docs, docs.filter(~held_out)).withColumn("held_out", held_out)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures, and whether it is kept."""
    return judge_quality(read_table(spark, folder, "documents")).drop("text_key")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, and its length."""
    pages = extract_pages(read_table(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and the licence notices in it."""
    return scan_licenses(read_table(spark, folder, "documents"), known_licenses(spark))


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that repeat across their source."""
    docs = read_table(spark, folder, "documents")
    return drop_boilerplate_lines(docs, "source").select("doc_id", "source", "text", "lines_dropped")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(0, 5)
    return identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.filter(~held_out))


def repeated_passage_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages that an earlier document, or an earlier part, already has."""
    return drop_repeated_passages(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def repeated_string_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that the corpus holds more than once."""
    found = drop_repeated_bytes(read_table(spark, folder, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
