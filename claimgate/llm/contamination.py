"""Benchmark decontamination by winnowing.

Every window of 13 words is represented by the smallest hash among its 8-word
runs. Two texts that share a window share that fingerprint, so comparing
fingerprints finds every shared span of 13 words or more. Windows whose
fingerprint occurs in the benchmark are then joined to the benchmark's windows
by the hash of all their words, and the hits are extended to the words covered.

A bitmap of fixed size tells the tasks which fingerprints the benchmark cannot
hold, so that few windows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.llm.tables import KeyFilter, saved, slices, text_key
from claimgate.llm.words import ALPHANUMERIC, Words, hash_runs_of, hash_words, join_hashes, runs_inside

WINDOW_WORDS = 13
RUN_WORDS = 8

_CANDIDATE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("window", pa.int64())])


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, fingerprint and hash of each full window of one text."""
    runs = join_hashes(words.hashes, RUN_WORDS)
    at = runs_inside(words, WINDOW_WORDS)
    picked = runs[at]
    for j in range(1, WINDOW_WORDS - RUN_WORDS + 1):
        np.minimum(picked, runs[at + j], out=picked)
    return at, picked, join_hashes(words.hashes, WINDOW_WORDS)[at]


def _benchmark_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = hash_words(part.column("text"), ALPHANUMERIC, lower=True)
        found = [(WINDOW_WORDS, *_windows(words))]
        for size in range(1, WINDOW_WORDS):
            at, hashes = hash_runs_of(words, size)
            whole = words.counts[words.owners()[at]] == size
            found.append((size, at[whole], hashes[whole], hashes[whole]))
        for size, at, prints, hashes in found:
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("item_id").take(pa.array(words.owners()[at])),
                    pa.array(np.full(len(at), size)),
                    pa.array(prints.view(np.int64)),
                    pa.array(hashes.view(np.int64)),
                ],
                names=["item_id", "length", "fingerprint", "window"],
            )


def _find_candidates(benchmark: KeyFilter, short: list[int]) -> Callable:
    """Count each text's words and list its windows whose fingerprint the benchmark may hold."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = hash_words(part.column("text"), ALPHANUMERIC, lower=True)
            at, prints, hashes = _windows(words)
            hit = benchmark.may_hold(prints)
            found = [(at[hit], np.full(hit.sum(), WINDOW_WORDS), hashes[hit])]
            for size in short:
                at, hashes = hash_runs_of(words, size)
                hit = benchmark.may_hold(hashes)
                found.append((at[hit], np.full(hit.sum(), size), hashes[hit]))
            start, length, window = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(start, kind="stable")
            start, length, window = start[order], length[order], window[order]
            bounds = np.searchsorted(start, words.bounds)
            start = start - np.repeat(words.bounds[:-1], np.diff(bounds))
            values = pa.StructArray.from_arrays(
                [pa.array(start), pa.array(length), pa.array(window.view(np.int64))], fields=list(_CANDIDATE)
            )
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array(words.counts.astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values),
                ],
                names=["doc_id", "text_key", "n_words", "candidates"],
            )

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document occurs in benchmark items.

    docs needs doc_id and text, benchmark needs item_id and text; other columns
    are ignored. Words are runs of ASCII letters and digits and non-ASCII
    characters, with A-Z in lower case. An item shorter than a window counts as
    one window; items and documents without words match nothing, like null
    texts. Items with a null id count as hits but are not listed.

    Returns one row per document row: doc_id, text_key, n_words, n_hit (words
    inside a shared window) and items (the sorted ids of the items found).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    windows = saved(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(
            _benchmark_windows, "item_id string, length long, fingerprint long, window long"
        )
    )
    short = [row["length"] for row in windows.filter(F.col("length") < WINDOW_WORDS).select("length").distinct().collect()]
    scanned = saved(
        docs.select("doc_id", text_key(), "text").mapInArrow(
            _find_candidates(KeyFilter(windows, "fingerprint"), sorted(short)),
            f"doc_id {kind}, text_key long, n_words long, candidates array<struct<start:long,length:long,window:long>>",
        )
    )
    hits = (
        scanned.select("doc_id", "text_key", F.inline("candidates"))
        .join(windows.select("length", "window", "item_id").distinct(), ["length", "window"])
        .groupBy("doc_id", "text_key")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
        .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), _covered("spans").alias("n_hit"), "items")
    )
    return scanned.join(
        hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left"
    ).select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _covered(spans: str):
    """Words covered by sorted, possibly overlapping spans."""
    zero = F.lit(0).cast("long")

    def extend(done, span):
        end = span["start"] + span["length"]
        fresh = F.greatest(zero, end - F.greatest(span["start"], done["until"]))
        return F.struct((done["words"] + fresh).alias("words"), F.greatest(end, done["until"]).alias("until"))

    return F.aggregate(spans, F.struct(zero.alias("words"), zero.alias("until")), extend, lambda done: done["words"])


def is_contaminated():
    """A document is contaminated when benchmark windows cover at least a twentieth of its words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = find_contamination(docs, benchmark).filter(is_contaminated()).select("doc_id", "text_key").distinct()
    bad = bad.toDF("bad_id", "bad_key")
    same = docs["doc_id"].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs["text"]) == bad["bad_key"])
    return docs.join(bad, same, "left_anti")
