"""Quality measures, boilerplate lines, licences and components on small rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from pathlib import Path

from pyspark.sql import functions as F

from claimgate.llm import licenses
from claimgate.llm.components import connected_components
from claimgate.llm.line_frequency import drop_boilerplate_lines
from claimgate.llm.quality import COMMON_WORDS, drop_poor_documents, judge_quality

DOCS = "doc_id long, text string, lang string, source string"


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
    seen, doubled = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            doubled += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), doubled, len(repeated)


def sentence_text(rng, words=120):
    common = COMMON_WORDS["en"]
    return " ".join(rng.choice(common) if rng.random() < 0.5 else f"{rng.choice('abcdef')}word{rng.choice('ghijk')}" * 2 for _ in range(words))


def test_measures_equal_brute_force(spark):
    texts = [
        None, "", " \t\n", "a b", "a b c", "a b c a b c a", "x\nx\n x\n\n\nx", "é# *$ <b>|\x0b\x0c ü", "a " * 300,
        "a b c d a b c e\r\nf a b c", "one word   two", sentence_text(random.Random(1), 2000),
    ]
    rows = judge_quality(spark.createDataFrame([(n, text, "en", None) for n, text in enumerate(texts)], DOCS)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = tuple(row[name] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found == measures(texts[row["doc_id"]]), texts[row["doc_id"]]
        assert row["base_failed"] == (found[0] < 50 or 100 * found[4] > 50 * found[0])
        assert not (row["base_failed"] and row["kept"])


def test_prose_is_kept_and_noise_is_dropped(spark):
    rng = random.Random(2)
    prose = [(n, sentence_text(rng, 400), "en", None) for n in range(40)]
    noise = [
        (100, sentence_text(rng, 400).upper(), "en", None),
        (101, " ".join(f"{word}###" for word in sentence_text(rng, 400).split()), "en", None),
        (102, " ".join(f"item{n} |" for n in range(300)), "en", None),
        (103, "too short", "en", None),
        (104, None, None, None),
    ]
    kept = drop_poor_documents(spark.createDataFrame(prose + noise, DOCS).withColumn("kept", F.lit("as it was")))
    assert {row["doc_id"] for row in kept.collect()} == set(range(40))
    assert kept.columns == ["doc_id", "text", "lang", "source", "kept"]


def test_one_very_long_junk_text_does_not_become_the_reference(spark):
    rng = random.Random(4)
    prose = [(n, sentence_text(rng, 400), "en", None) for n in range(40)]
    junk = (100, " ".join(f"{n}|{n * 7}#ITEM" for n in range(60_000)), "en", None)
    kept = drop_poor_documents(spark.createDataFrame([*prose, junk], DOCS))
    assert {row["doc_id"] for row in kept.collect()} == set(range(40))


def test_lines_are_dropped_by_their_share_of_a_source(spark):
    rows = [(n, f"Menu  \nown line {n}\n\nown end {n}", None, "big") for n in range(50)]
    rows += [(100 + n, f"Menu\nrare {n}", None, "mixed") for n in range(4)] + [(200 + n, f"text {n}", None, "mixed") for n in range(10)]
    rows += [(300, "Menu\nMenu", None, None), (301, None, None, "big"), (302, "", None, "big")]
    found = drop_boilerplate_lines(spark.createDataFrame(rows, DOCS).withColumn("site", F.lit(1)), "source")
    assert found.columns == ["doc_id", "text", "lang", "source", "site", "lines_dropped"]
    found = {row["doc_id"]: (row["text"], row["lines_dropped"]) for row in found.collect()}
    assert len(found) == len(rows)
    assert found[7] == ("own line 7\n\nown end 7", 1)
    assert found[100] == ("Menu\nrare 0", 0)
    assert (found[300], found[301], found[302]) == (("Menu\nMenu", 0), (None, 0), ("", 0))


def test_lines_on_a_few_percent_of_a_large_source_are_dropped(spark):
    rows = [(n, f"own line {n}" + ("\nShare this page" if n % 40 == 0 else "") + ("\nYes." if n < 4 else ""), None, "big") for n in range(2000)]
    found = {row["doc_id"]: row["text"] for row in drop_boilerplate_lines(spark.createDataFrame(rows, DOCS), "source").collect()}
    assert found[40] == "own line 40" and found[1] == "own line 1\nYes."


def test_dropped_lines_equal_brute_force(spark):
    rng = random.Random(11)
    lines = [f"line {n}" for n in range(30)]
    pages = [
        (i, "\n".join(rng.choice(["", " "]) + rng.choice(lines[: rng.randrange(1, 31)]) for _ in range(rng.randrange(6))), "en", rng.choice("ab"))
        for i in range(120)
    ]
    pages += [(200, None, "en", "a"), (201, "line 0", "en", None)]
    expected = {}
    for doc_id, text, _, site in pages:
        others = [page[1] or "" for page in pages if page[3] == site]
        kept = []
        for line in (text or "").split("\n"):
            found = sum(line.strip(" ") in [other.strip(" ") for other in page.split("\n")] for page in others)
            if not line.strip(" ") or site is None or found < 5 or found <= 0.2 * len(others):
                kept.append(line)
        expected[doc_id] = text and "\n".join(kept)
    found = drop_boilerplate_lines(spark.createDataFrame(pages, DOCS), "source", max_ratio=0.2).collect()
    assert {row["doc_id"]: row["text"] for row in found} == expected


def test_long_licenses_are_known(spark):
    names = {row["license"] for row in licenses.known_licenses(spark).collect() if len(row["text"]) > 5000}
    assert names >= {"Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"}


def test_licenses_are_found_by_their_whole_text(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    mit = (folder / "MIT.txt").read_text()
    rewrapped = "Copyright (c) 2001 Some Body\nAll rights reserved.\n\n" + " ".join(mit.upper().replace("SUBLICENSE", "SUB-LICENSE").split())
    rows = [
        (1, rewrapped), (2, mit + "\nand more"), (3, "text\nreleased under the MIT Licence\nAll rights reserved!"),
        (4, None), (5, ""), (6, "Copyright (c) 2001 Some Body"), (7, "text of the mit license"),
    ]
    rows += [(10 + n, path.read_text()) for n, path in enumerate(sorted(folder.glob("*.txt")))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row["doc_id"]: (row["license"], row["notices"]) for row in licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert len(found) == len(rows)
    assert found[1] == ("MIT", ["all-rights-reserved"])
    assert found[3] == (None, ["MIT", "all-rights-reserved"])
    assert all(found[n] == (None, []) for n in (2, 4, 5, 6, 7))
    assert [found[10 + n][0] for n in range(len(rows) - 7)] == [path.stem for path in sorted(folder.glob("*.txt"))]


def test_documents_without_an_id_keep_their_own_licences(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    mit, isc = [(folder / f"{name}.txt").read_text() for name in ("MIT", "ISC")]
    rows = [(None, mit), (None, isc), (None, "no licence"), (7, mit), (7, isc), (7, isc)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()
    expected = [(None, "MIT"), (None, "ISC"), (None, None), (7, "MIT"), (7, "ISC")]
    assert sorted(((row["doc_id"], row["license"]) for row in found), key=str) == sorted(expected, key=str)


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(n, n + 1) for n in range(1000, 1040)]
    parent = {node: node for edge in edges for node in edge}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    linked = {node for a, b in edges if a != b for node in (a, b)}
    assert sorted((row["node"], row["component"]) for row in found) == sorted((node, root(node)) for node in linked)
