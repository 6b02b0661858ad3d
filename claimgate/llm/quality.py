"""Document quality by distribution divergence.

A document's histogram of character classes, and that of its language's most
common words, are compared with the language's own, which are the mean over the
whole corpus. The measure is the Jensen-Shannon distance, 0 for equal and 1 for
disjoint histograms. Text in capitals, tables, symbol noise and word lists lie
far from prose. Histograms of short texts are uneven by chance, so each
comparison has a minimum length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.llm.tables import saved, text_key

MIN_WORDS = 50
MIN_WORDS_FOR_COMMON_WORDS = 150
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.24

#: The most common words of each language, in the order of a frequency list.
COMMON_WORDS = {
    "en": "the of and to a in is that for it with was on as be by at are this from".split(),
    "fr": "de la le et les des en un une du que qui dans est pour par au sur pas plus".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "es": "de la que el en y a los se del las un por con una su para es al lo".split(),
}

#: Character classes, as the characters inside a regular expression's brackets.
CHARACTER_CLASSES = {
    "upper": "A-ZÀ-ÖØ-ÞΑ-ΩА-Я",
    "digit": "0-9",
    "punctuation": ".,;:!?'\"()-",
    "symbol": "#*$%&|<>",
}

_LIST_LENGTH = max(map(len, COMMON_WORDS.values()))
_SPACE = r"[ \t-\r]+"
#: Characters of none of the classes that make up most of any text; they are taken out before counting.
_PLAIN = r"[a-zà-öø-ÿ \t-\r]+"


def _count_of(text: str, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _common_word_numbers() -> Column:
    """The place in its language's list of each common word in `words`, in order; null without a list."""

    def places(common: list[str]) -> Column:
        found = F.filter("words", lambda word: word.isin(common))
        return F.transform(found, lambda word: F.array_position(F.array(*map(F.lit, common)), word))

    return F.coalesce(*[F.when(F.col("lang") == lang, places(common)) for lang, common in COMMON_WORDS.items()])


def measure_text(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated word windows of each text.

    docs needs doc_id, text and lang. Words are separated by ASCII white space;
    a null text has none. Every text is measured whole. Returns one row per
    document row with doc_id, text_key, lang, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words and the two histograms.
    """
    text = F.coalesce("text", F.lit(""))
    n = F.size("words")
    split = docs.select(
        "doc_id",
        text_key(),
        "lang",
        text.alias("text"),
        F.array_remove(F.split(text, _SPACE), "").alias("words"),
        F.regexp_replace(text, _PLAIN, "").alias("marks"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    window = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(3)]))
    counted = split.select(
        "doc_id",
        "text_key",
        "lang",
        n.cast("long").alias("n_words"),
        F.length("text").alias("n_chars"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        *[_count_of("marks", characters).alias(name) for name, characters in CHARACTER_CLASSES.items()],
        F.when(n >= 3, window).alias("windows"),
        _common_word_numbers().alias("common"),
    )
    has_repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = counted.withColumn(
        "sorted", F.when(has_repeats, F.sort_array(F.transform("windows", lambda key, at: F.struct(key.alias("key"), at.alias("at")))))
    )
    repeated = F.transform(
        "sorted",
        lambda x, i: F.when(
            (x["key"] == F.get("sorted", i + 1)["key"]) | (x["key"] == F.get("sorted", i - 1)["key"]), x["at"]
        ),
    )
    covered = F.aggregate(
        F.sort_array(F.filter(repeated, lambda at: at.isNotNull())),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("until")),
        lambda done, at: F.struct(
            (done["words"] + at + 3 - F.greatest(at, done["until"])).alias("words"), (at + 3).alias("until")
        ),
        lambda done: done["words"],
    )
    classes = [F.col(name) for name in CHARACTER_CLASSES] + [F.col("n_chars") - F.col("word_chars")]
    found = [F.size("common") - F.size(F.array_remove("common", i + 1)) for i in range(_LIST_LENGTH)]
    return placed.select(
        "doc_id",
        "text_key",
        "lang",
        "n_words",
        "word_chars",
        F.col("symbol").alias("n_symbols"),
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(*classes, F.col("n_chars") - reduce(Column.__add__, classes)).cast("array<double>").alias("characters"),
        F.when(F.col("common").isNotNull(), F.array(*found, F.col("n_words") - F.size("common")))
        .cast("array<double>")
        .alias("common_words"),
    )


def _distance(counts: str, reference: str) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms; null if either is empty."""

    def total(name: str) -> Column:
        return F.aggregate(name, F.lit(0.0), lambda a, x: a + x)

    def divergence(part: Column, middle: Column) -> Column:
        return F.when(part > 0, part * F.log2(part / middle)).otherwise(0.0)

    def term(x: Column, y: Column) -> Column:
        p, q = x / total(counts), y / total(reference)
        return (divergence(p, (p + q) / 2) + divergence(q, (p + q) / 2)) / 2

    terms = F.zip_with(counts, reference, term)
    summed = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
    return F.when((total(counts) > 0) & (total(reference) > 0), F.sqrt(F.greatest(F.lit(0.0), summed)))


def _references(measured: DataFrame) -> DataFrame:
    """Each language's histograms: the mean of its documents' own, so that a long document counts like any other.

    Documents that fail the base rules are left out.
    """

    def mean(name: str, bins: int) -> Column:
        total = F.aggregate(name, F.lit(0.0), lambda a, x: a + x)
        shares = [F.avg(F.when(total > 0, F.get(name, F.lit(i)) / total)) for i in range(bins)]
        return F.array(*[F.coalesce(share, F.lit(0.0)) for share in shares])

    return measured.filter(~_fails_base_rules()).groupBy(F.col("lang").alias("reference_lang")).agg(
        mean("characters", len(CHARACTER_CLASSES) + 2).alias("reference_characters"),
        mean("common_words", _LIST_LENGTH + 1).alias("reference_words"),
    )


def _fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per document row with its measures and a verdict.

    base_failed is true below 50 words, or when more than half of the words lie
    in repeated three-word windows. kept is false if base_failed, or if the
    document is further from its language's histograms than the limits; a
    comparison is left out below its minimum length. Documents without a
    language are compared with each other's characters; languages without a list
    of common words are judged by characters alone.
    """
    measured = saved(measure_text(docs))
    compared = measured.join(
        _references(measured), F.col("lang").eqNullSafe(F.col("reference_lang")), "left"
    )
    by_words = F.when(F.col("n_words") >= MIN_WORDS_FOR_COMMON_WORDS, _distance("common_words", "reference_words"))
    return (
        compared.withColumn("character_distance", _distance("characters", "reference_characters"))
        .withColumn("word_distance", by_words)
        .withColumn("base_failed", _fails_base_rules())
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
            & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE),
        )
        .select(
            "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "character_distance", "word_distance", "base_failed", "kept",
        )
    )


def drop_poor_documents(docs: DataFrame) -> DataFrame:
    """The documents that judge_quality keeps, with all their columns."""
    poor = judge_quality(docs).filter(~F.col("kept")).select("doc_id", "text_key").distinct().toDF("poor_id", "poor_key")
    same = docs["doc_id"].eqNullSafe(poor["poor_id"]) & (F.xxhash64(docs["text"]) == poor["poor_key"])
    return docs.join(poor, same, "left_anti")
