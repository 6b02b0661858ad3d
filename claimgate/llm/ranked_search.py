"""Exact ranked search of all documents for a set of queries, with length-stratified indexes.

Documents are ranked by the terms they share with a query: rare terms count for
more, further occurrences for ever less, and long documents for less. A
document's length enters its score only through a whole number, its normaliser.
Each task indexes its documents by strata of equal normaliser. In a stratum, the
worth of a term depends only on how often a document holds it, so it is computed
once for each such number. The most that a stratum can score is known from its
best posting of each term: strata are visited from the highest bound down, and
queries that a stratum can't improve skip it.

Queries are handled in blocks of bounded size, which are sent to all tasks. The
tasks return their best documents, which are ranked together at the end.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from claimgate.llm.tables import slices
from claimgate.llm.words import ALPHANUMERIC, hash_words

_BLOCK_ITEMS = 256
_BLOCK_BYTES = 4 << 20
_INDEX_DOCS = 1 << 16
_INDEX_POSTINGS = 1 << 22
_EXACT_DOUBLE = 1 << 53


class _Postings(NamedTuple):
    """How often each document of a batch holds each query term, and each document's number of terms."""

    doc: np.ndarray
    term: np.ndarray
    times: np.ndarray
    n_terms: np.ndarray


class _Corpus(NamedTuple):
    """Documents with terms, and their terms with repeats."""

    documents: int
    terms: int


def _query_blocks(queries: DataFrame) -> Iterator[list[Row]]:
    """The different queries, a bounded number and size at a time; a longer query stands alone."""
    block, size = [], 0
    for row in queries.select("item_id", "text").filter("text IS NOT NULL").distinct().toLocalIterator():
        if block and (len(block) == _BLOCK_ITEMS or size + len(row["text"]) > _BLOCK_BYTES):
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row["text"])
    if block:
        yield block


def _find_terms(texts: pa.Array, terms: np.ndarray) -> _Postings:
    words = hash_words(texts, ALPHANUMERIC, lower=True)
    place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    known = terms[place] == words.hashes
    pairs, times = np.unique(words.owners()[known] * len(terms) + place[known], return_counts=True)
    return _Postings(pairs // len(terms), pairs % len(terms), times, words.counts)


def _count(terms: np.ndarray) -> Callable:
    """For each query term, the documents of a task that hold it; the last row has all documents and terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(terms) + 1, dtype=np.int64)
        uses = np.zeros(len(terms) + 1, dtype=np.int64)
        for part in slices(batches):
            found = _find_terms(part.column("text"), terms)
            holders[:-1] += np.bincount(found.term, minlength=len(terms))
            holders[-1] += np.count_nonzero(found.n_terms)
            uses[-1] += found.n_terms.sum()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(holders))), pa.array(holders), pa.array(uses)], names=["term", "holders", "uses"]
        )

    return count


class _Best:
    """The best documents of each query so far."""

    def __init__(self, n_queries: int, most: int):
        self.most = most
        self.query, self.doc, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.least = np.ones(n_queries, dtype=np.int64)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = (np.concatenate(x) for x in ((self.query, query), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.most
        self.query, self.doc, self.score = query[kept], doc[kept], score[kept]
        last = place == self.most - 1
        self.least[query[last]] = score[last]


def _search_strata(found: list[_Postings], ids: np.ndarray, corpus: _Corpus, weights: np.ndarray, best: _Best) -> None:
    """Index the documents by normaliser and look up all queries, from the most promising stratum down."""
    firsts = np.cumsum([0, *(len(x.n_terms) for x in found)])
    doc = np.concatenate([x.doc + first for x, first in zip(found, firsts)])
    term, times = np.concatenate([x.term for x in found]), np.concatenate([x.times for x in found])
    if not len(doc):
        return
    normaliser = 25 + 75 * np.concatenate([x.n_terms for x in found]) * corpus.documents // corpus.terms
    order = np.lexsort((times, term, normaliser[doc]))
    doc, term, times = doc[order], term[order], times[order]
    stratum = normaliser[doc]
    # Postings with the same normaliser, term and number of occurrences stand together and share their worth.
    fresh = np.append(True, (stratum[1:] != stratum[:-1]) | (term[1:] != term[:-1]) | (times[1:] != times[:-1]))
    group = np.cumsum(fresh) - 1
    worth = (1_000_000_000 * times[fresh] // (1000 * times[fresh] + 8 * stratum[fresh]))[group].astype(weights.dtype)

    starts = np.flatnonzero(np.append(True, stratum[1:] != stratum[:-1]))
    ends = np.append(starts[1:], len(stratum))
    highest = np.flatnonzero(np.append((stratum[1:] != stratum[:-1]) | (term[1:] != term[:-1]), True))
    bounds = np.empty((len(starts), len(weights)), dtype=weights.dtype)
    for i, (low, high) in enumerate(zip(*np.searchsorted(highest, [starts, ends]))):
        top = highest[low:high]
        bounds[i] = weights[:, term[top]] @ worth[top]
    for i in np.argsort(-bounds.max(axis=1), kind="stable").tolist():
        hopeful = np.flatnonzero(bounds[i] >= best.least)
        if not len(hopeful):
            continue
        here = slice(starts[i], ends[i])
        terms, column = np.unique(term[here], return_inverse=True)
        docs, row = np.unique(doc[here], return_inverse=True)
        wanted = weights[np.ix_(hopeful, terms)]
        for at in range(0, len(docs), 1024):
            inside = (row >= at) & (row < at + 1024)
            table = np.zeros((len(terms), min(1024, len(docs) - at)), dtype=weights.dtype)
            table[column[inside], row[inside] - at] = worth[here][inside]
            scores = (wanted @ table).astype(np.int64)
            query, hit = np.nonzero(scores >= best.least[hopeful][:, None])
            best.add(hopeful[query], ids[docs[at + hit]], scores[query, hit])


def _search(terms: np.ndarray, weights: np.ndarray, corpus: _Corpus, most: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(weights), most)
        found, ids, held = [], [], 0

        for part in slices(batches):
            found.append(_find_terms(part.column("text"), terms))
            ids.append(part.column("doc_id").to_numpy(zero_copy_only=False))
            held += len(found[-1].doc)
            if held >= _INDEX_POSTINGS or sum(map(len, ids)) >= _INDEX_DOCS:
                _search_strata(found, np.concatenate(ids), corpus, weights, best)
                found, ids, held = [], [], 0
        if found:
            _search_strata(found, np.concatenate(ids), corpus, weights, best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.query), pa.array(best.doc), pa.array(best.score)], names=["query", "doc_id", "score"]
        )

    return search


def _search_block(docs: DataFrame, block: list[Row], item_kind: str, most: int) -> DataFrame:
    """The best documents of each task for each query of a block."""
    spark = docs.sparkSession
    words = hash_words(pa.array([row["text"] for row in block]), ALPHANUMERIC, lower=True)
    terms, place = np.unique(words.hashes, return_inverse=True)
    items = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"query long, item_id {item_kind}")
    if not len(terms):
        return items.limit(0).select("query", "item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    counts = (
        docs.select("text").mapInArrow(_count(terms), "term long, holders long, uses long")
        .groupBy("term").agg(F.sum("holders").alias("holders"), F.sum("uses").alias("uses"))
        .collect()
    )
    holders = {row["term"]: row["holders"] for row in counts}
    corpus = _Corpus(holders.get(len(terms), 0), max(1, sum(row["uses"] for row in counts)))
    rarity = [math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(terms))]
    weights = np.zeros((len(block), len(terms)), dtype=np.int64)
    np.add.at(weights, (words.owners(), place), 1)
    weights *= np.array(rarity)
    if weights.sum(axis=1).max() * 1_000_000 < _EXACT_DOUBLE:
        weights = weights.astype(np.float64)
    named = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(_search(terms, weights, corpus, most), "query long, doc_id long, score long").join(
        F.broadcast(items), "query"
    )


def search_documents(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The highest-scoring documents for each query.

    docs needs doc_id (a whole number) and text, queries needs item_id and text;
    other columns are ignored. Terms are runs of ASCII letters and digits and
    non-ASCII characters, with A-Z in lower case. With N documents that hold any
    term, L terms in all, and n terms in a document, its normaliser is
    m = 25 + 75 * n * N div L. A term in df documents weighs
    w = floor(1000 * ln((2N + 2) / (2df + 1))), and a document that holds it tf
    times scores w * (10**9 * tf div (1000 * tf + 8 * m)) for each time that the
    query holds it.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0 alone;
    equal scores are ranked by doc_id. Null and empty texts hold no terms.
    Repeated rows of docs are documents of their own, repeated queries are one.
    Documents without a doc_id count in N, L and df, but can't be found.
    """
    kind = queries.schema["item_id"].dataType.simpleString()
    found = None
    for number, block in enumerate(_query_blocks(queries)):
        best = _search_block(docs, block, kind, most).withColumn("block", F.lit(number))
        found = best if found is None else found.unionByName(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    ranked = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= most).select(
        "item_id", "rank", "doc_id", "score"
    )
