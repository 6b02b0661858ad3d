"""Ranked search compared with scoring every document for every query.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from claimgate.llm import ranked_search
from claimgate.llm.ranked_search import search_documents

TERM = re.compile("[0-9a-z\u0080-\U0010ffff]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or "")))


def expected(docs: list[tuple], queries: list[tuple], most: int) -> set[tuple]:
    held = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs = sum(bool(x) for _, x in held)
    n_terms = sum(x.total() for _, x in held)
    holders = Counter(term for _, x in held for term in x)
    rows = set()
    for item_id, text in queries:
        scores = []
        for doc_id, x in held:
            m = 25 + 75 * x.total() * n_docs // n_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1))) * (10**9 * x[term] // (1000 * x[term] + 8 * m))
                for term, times in terms(text).items()
                if x[term]
            )
            scores += [(-score, doc_id)] if score > 0 and doc_id is not None else []
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)}
    return rows


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    vocabulary = [f"{x}{i}" for i in range(60) for x in ("Term", "naïve", "x")]

    def text(n):
        return ", ".join(vocabulary[min(int(rng.expovariate(0.05)), 179)] for _ in range(n))

    docs = [(i, text(rng.choice([1, 5, 5, 30, 200]))) for i in range(400)]
    docs += [(7, text(20)), (500, docs[3][1]), (501, docs[3][1]), (None, text(9)), (502, None), (503, ""), (504, "-- !")]
    queries = [(f"q{i}", text(rng.randrange(1, 12))) for i in range(30)]
    queries += [("same", "Term1 term1 TERM1"), ("none", "unheard of"), ("empty", ""), ("null", None), (None, "x2 x3")]
    return docs, queries


@pytest.mark.parametrize("block, most", [(256, 10), (7, 3)])
def test_ranks_equal_brute_force(spark, monkeypatch, corpus, block, most):
    monkeypatch.setattr(ranked_search, "_BLOCK_ITEMS", block)
    docs, queries = corpus
    found = search_documents(
        spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([*queries, queries[0]], "item_id string, text string"),
        most,
    )
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(docs, queries, most)


def test_empty_tables_give_no_rows(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    queries = spark.createDataFrame(corpus[1], "item_id string, text string")
    assert search_documents(docs.limit(0), queries).count() == 0
    assert search_documents(docs, queries.limit(0)).count() == 0
