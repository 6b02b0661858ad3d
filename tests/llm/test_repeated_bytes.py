"""Suffix sorting and the removal of repeated byte strings, compared with brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimgate.llm import repeated_bytes
from claimgate.llm.repeated_bytes import WINDOW, drop_repeated_bytes
from claimgate.llm.suffix_array import common_prefixes, sort_suffixes

SCHEMA = "doc_id long, text string, kept string"


def expected(texts: list[str | None]) -> list[tuple]:
    """Bytes, removed bytes, removed runs and the bytes left of each text, by counting every window."""
    data = [(text or "").encode() for text in texts]
    windows = Counter(text[i : i + WINDOW] for text in data for i in range(len(text) - WINDOW + 1))
    rows = []
    for text in data:
        removed = bytearray(len(text))
        for i in range(len(text) - WINDOW + 1):
            if windows[text[i : i + WINDOW]] > 1:
                removed[i : i + WINDOW] = b"\1" * WINDOW
        runs = sum(removed[i] and not (i and removed[i - 1]) for i in range(len(text)))
        rows.append((len(text), sum(removed), runs, bytes(b for b, gone in zip(text, removed) if not gone)))
    return rows


@pytest.mark.parametrize("letters", [1, 2, 3, 26])
def test_suffixes_and_common_prefixes_equal_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(60):
        text = bytes(rng.choice([*range(97, 97 + letters), 255]) for _ in range(rng.randrange(1, 90)))
        data = np.frombuffer(text, dtype=np.uint8)
        order = sort_suffixes(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, shared = common_prefixes(data, order, np.arange(len(text), 0, -1))
        for one, other in zip(order[1:].tolist(), order[:-1].tolist()):
            length = next((k for k in range(len(text) - max(one, other)) if text[one + k] != text[other + k]), len(text) - max(one, other))
            assert before[one] == other and min(shared[one], len(text) - other) == length


def odd_texts() -> list[str | None]:
    rng = random.Random(5)

    def words(n):
        return " ".join(rng.choice(["claim", "river", "naïve", "stone", "of", "a", "7"]) + str(rng.randrange(900)) for _ in range(n))

    shared, other = words(60), words(45)
    return [
        words(90) + shared + words(70),
        shared,
        words(50) + shared[10:] + words(2),
        other + words(3) + other + other[:150],
        shared[:199],
        "x" * 200,
        "=" * 3000 + words(20),
        "ab" * 101,
        None,
        "",
        "é" * 99 + "z",
        "é" * 100,
        words(400),
        *[words(40)] * 2,
    ]


@pytest.mark.parametrize("crowded_bytes", [repeated_bytes._CROWDED_BYTES, 600])
def test_remaining_bytes_equal_brute_force(spark, monkeypatch, crowded_bytes):
    monkeypatch.setattr(repeated_bytes, "_CROWDED_BYTES", crowded_bytes)
    texts = odd_texts()
    ids = [None if i in (0, 3) else i // 2 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, text, "a column of the same name") for i, text in zip(ids, texts)], SCHEMA)
    found = drop_repeated_bytes(docs.repartition(3)).collect()
    rows = Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found)
    assert rows == Counter((i, *row) for i, row in zip(ids, expected(texts)))


def test_pieces_are_whole_and_cut_in_little_memory():
    class Everything:
        def may_hold(self, keys):
            return np.ones(len(keys), dtype=bool)

    text = random.Random(3).randbytes(500_000).hex()
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text_key": [2], "text": [text]})
    tracemalloc.start()
    parts = list(repeated_bytes._cut(Everything())(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    rows = [row for part in parts for row in part.to_pylist()]
    assert len(rows) > repeated_bytes._COPIED_PIECES
    assert all(row["piece"] == text[row["start"] :][: len(row["piece"])].encode() for row in rows)
    assert peak < 40 * len(text)


def test_an_empty_table_gives_no_rows(spark):
    assert drop_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
