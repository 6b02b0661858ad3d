"""Operators without exact SQL, compared with brute-force versions on small rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimgate.llm import language, mixing, near_duplicates, ngram_model, words
from claimgate.llm.contamination import drop_contaminated, find_contamination, is_contaminated
from claimgate.llm.language import identify_language
from claimgate.llm.line_frequency import drop_boilerplate_lines
from claimgate.llm.main_text import extract_main_text, extract_pages
from claimgate.llm.ngram_model import score_texts
from claimgate.llm.quality import drop_poor_documents
from claimgate.llm.sentence_spans import drop_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed: int, n: int, names: str = "w") -> list[str]:
    rng = random.Random(seed)
    return [f"{names}{rng.randrange(3000)}" + ("." if rng.random() < 0.1 else "") for _ in range(n)]


def frame(spark, rows):
    rows = [(*row, *(None,) * (4 - len(row))) for row in rows]
    return spark.createDataFrame(rows, SCHEMA)


# ------------------------------------------------------------------ word hashes


@pytest.mark.parametrize("alphabet, pattern", [(words.SPACED, r"[^\x20\x09-\x0D]+"), (words.ALPHANUMERIC, r"[0-9a-z\x80-\U0010FFFF]+")])
def test_words_equal_a_regular_expression(alphabet, pattern):
    lower = alphabet is words.ALPHANUMERIC
    texts = ["Ab cd, ab\n\té É 9x", None, "", "   ", "ab", "x" * (3 << 20) + " ab", "ends here", "here ends"]
    found = words.hash_words(pa.array(texts), alphabet, lower=lower)
    expected = [re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or "") for text in texts]
    assert found.counts.tolist() == [len(x) for x in expected]
    flat = [word for text in expected for word in text]
    by_word = {}
    for word, value in zip(flat, found.hashes.tolist()):
        assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)


def test_range_hashes_depend_on_content_not_on_place():
    found = words.hash_words(pa.array(["a b c d", "x a b c", "c b a"]))
    first, until = np.array([0, 5, 8]), np.array([3, 8, 11])
    one, same, reverse = found.hash_between(first, until)
    assert one == same != reverse


# ---------------------------------------------------------------- near-duplicates


def test_signature_agreement_estimates_weighted_similarity():
    base = prose(1, 400)
    agreement, exact = [], []
    for seed in range(40):
        copy = list(base)
        for place in random.Random(seed).sample(range(400), 12):
            copy[place] = f"new{seed}x{place}"
        _, owner, shingles = near_duplicates._shingles(pa.array([" ".join(base), " ".join(copy)]))
        owner, units = near_duplicates._weigh(owner, shingles)
        left, right = set(units[owner == 0]), set(units[owner == 1])
        exact.append(len(left & right) / len(left | right))
        signature = near_duplicates.sign(owner, units, 2)
        agreement.append((signature[0] == signature[1]).mean())
    assert abs(np.mean(agreement) - np.mean(exact)) < 0.03


def test_parity_sketches_differ_in_no_more_bits_than_texts_in_hashes():
    random = np.random.default_rng(5)
    for changed in (0, 1, 30, 400):
        shared = random.integers(0, 1 << 32, 500).astype(np.uint32)
        edits = random.integers(0, 1 << 32, changed).astype(np.uint32)
        owner = np.repeat([0, 1], [len(shared), len(shared) + changed])
        sketch = near_duplicates.parity_sketch(owner, np.concatenate([shared, shared, edits]), 2)
        differing = int(np.bitwise_count(sketch[0] ^ sketch[1]).sum())
        assert differing <= changed
        assert changed > 1 or differing == changed


def test_near_duplicates_are_grouped_and_others_left_alone(spark):
    base, half = prose(2, 300), prose(3, 300)
    edited = [*base[:100], "changed", *base[101:]]
    mixed = [*base[:150], *half[150:]]
    rows = [
        (5, " ".join(base)), (3, " ".join(edited)), (4, " ".join(base)), (6, " ".join(half)), (7, " ".join(mixed)),
        (8, ""), (9, ""), (10, None), (11, None), (12, "two words"), (13, "Two words!"), (14, "other words"), (5, " ".join(base)),
    ]
    found = near_duplicates.find_near_duplicates(frame(spark, rows)).select("doc_id", "class_id").distinct().collect()
    assert dict(map(tuple, found)) == {
        3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, 12: 12, 13: 12, 14: 14
    }
    kept = near_duplicates.drop_near_duplicates(frame(spark, rows))
    assert sorted(row["doc_id"] for row in kept.collect()) == [3, 6, 7, 8, 10, 11, 12, 14]


def test_classes_stay_apart_under_missing_and_repeated_ids(spark):
    one, two, three, four, five = (" ".join(prose(seed, 100)) for seed in range(70, 75))
    rows = [(None, one), (None, two), (None, two), (None, three), (9, three), (1, four), (1, five), (2, four), (3, five), (None, None), (1, None)]
    found = near_duplicates.find_near_duplicates(frame(spark, rows)).filter("class_key is not null")
    assert found.select("class_key").distinct().count() == 5
    kept = near_duplicates.drop_near_duplicates(frame(spark, rows)).select("doc_id", "text").collect()
    expected = [(None, one), (None, two), (9, three), (1, four), (1, five), (None, None), (1, None)]
    assert sorted(map(tuple, kept), key=str) == sorted(expected, key=str)


def test_links_beside_the_hubs_of_a_crowded_bucket_are_found(spark, monkeypatch):
    """Texts from one template share buckets without being copies; some of them have a copy of their own."""
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    template, rows = prose(5, 160), []
    for i in range(40):
        text = template[:130] + prose(100 + i, 30, f"t{i}x")
        rows.append((2 * i, " ".join(text)))
        if i % 4 == 0:
            rows.append((2 * i + 1, " ".join([*text[:-6], *prose(200 + i, 6, "edit")])))

    def shingles(text):
        found = re.findall(r"[0-9a-z]+", text)
        return {tuple(found[j : j + 5]) for j in range(len(found) - 4)}

    sets = {doc_id: shingles(text) for doc_id, text in rows}
    expected = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(expected[a], expected[b]), min(expected[a], expected[b])
                expected = {doc_id: new if label == old else label for doc_id, label in expected.items()}
    assert 1 < len(set(expected.values())) < len(rows)
    found = near_duplicates.find_near_duplicates(frame(spark, rows)).collect()
    assert {row["doc_id"]: row["class_id"] for row in found} == expected


def test_chained_copies_form_one_class(spark):
    text, rows = prose(4, 300), []
    for number in range(12):
        rows.append((number, " ".join(text)))
        text = [*text]
        text[number * 20 + 5] = f"edit{number}"
    found = near_duplicates.find_near_duplicates(frame(spark, rows))
    assert {row["class_id"] for row in found.collect()} == {0}


# ------------------------------------------------------------------ contamination


def brute_force_contamination(text, items):
    def split(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))

    tokens, hit, found = split(text), set(), set()
    for item, content in items:
        content = split(content)
        size = min(13, len(content))
        windows = {tuple(content[i : i + size]) for i in range(len(content) - size + 1)} if content else set()
        for at in range(len(tokens) - size + 1):
            if tuple(tokens[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(str(item))
    return len(tokens), len(hit), sorted(found)


def test_contamination_equals_brute_force(spark):
    item = prose(5, 40)
    items = [(1, " ".join(item)), (2, "Short item, here"), (3, ""), (4, None), (5, " ".join(item[10:30])), (6, "Éa ÉA")]
    near = [*item[:12], "gap", *item[12:24]]
    texts = [
        " ".join(item), " ".join([*prose(6, 30), *item[3:17], *prose(7, 30)]), " ".join(near), "a short ITEM here b",
        "éa Éa x", "", None, " ".join(item[:12]), " ".join(prose(8, 500)), " ".join([*item, *prose(9, 2000)]), "Éa éa",
    ]
    docs = frame(spark, [*enumerate(texts), (0, texts[0])])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(docs, benchmark).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert (row["n_words"], row["n_hit"], row["items"]) == brute_force_contamination(texts[row["doc_id"]], items)
    clean = {row["doc_id"] for row in drop_contaminated(docs, benchmark).collect()}
    bad = {row["doc_id"] for row in find_contamination(docs, benchmark).filter(is_contaminated()).collect()}
    assert clean == set(range(len(texts))) - bad and 0 in bad and 9 in clean


# ------------------------------------------------------------------ passages


def test_a_repeated_passage_stays_only_where_it_comes_first(spark):
    passage = " ".join(prose(10, 60, "p"))
    rows = [(n, " ".join(prose(20 + n, 80)) + " " + passage + " " + " ".join(prose(40 + n, 80))) for n in range(6)]
    rows += [(10, " ".join(prose(60, 200))), (11, None), (12, ""), (13, "The same line. Here."), (14, "The same line. Here.")]
    found = {row["doc_id"]: row for row in drop_repeated_passages(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    assert found[0]["text"] == rows[0][1] and found[0]["chars_dropped"] == 0
    for n in range(1, 6):
        assert found[n]["chars_dropped"] > 0.4 * len(passage)
        assert " ".join(prose(20 + n, 60)) in found[n]["text"] and found[n]["text"].endswith(" ".join(prose(40 + n, 80)[30:]))
    assert [found[n]["text"] for n in range(10, 15)] == [text for _, text in rows[6:]]


def test_documents_without_an_id_are_told_apart(spark):
    shared, ends = prose(60, 60), [prose(seed, 40) for seed in (61, 62, 63)]
    texts = [" ".join(shared) + ". " + " ".join(end) + "." for end in ends]
    found = drop_repeated_passages(frame(spark, [(None, text) for text in texts])).collect()
    assert sum(" ".join(shared) in row["text"] for row in found) == 1
    assert all(sum(" ".join(end) in row["text"] for row in found) == 1 for end in ends)


def test_copies_become_empty_whatever_their_last_sentence(spark):
    rows = []
    for last in range(1, 21):
        lengths = [10, 10, 10, last]
        text = " ".join(" ".join(f"s{last}x{part}x{n}" for n in range(length)) + "." for part, length in enumerate(lengths))
        rows += [(last, text), (100 + last, text), (200 + last, f"{' '.join(prose(300 + last, 40))}. {text} Own end {last}.")]
    found = {row["doc_id"]: row["text"] for row in drop_repeated_passages(frame(spark, rows)).collect()}
    texts = dict(rows)
    for last in range(1, 21):
        assert (found[last], found[100 + last]) == (texts[last], "")
        assert f"s{last}x" not in found[200 + last] and found[200 + last].endswith(f"Own end {last}.")


# ------------------------------------------------------------------ language model


def test_baseline_and_counts_equal_brute_force(spark):
    texts = ["The cat. the dog", "the the  CAT", "", None, "unknown words only", " ".join(prose(11, 500))]
    training = texts[:4] + texts[5:]
    rows = score_texts(frame(spark, list(enumerate(texts))), frame(spark, list(enumerate(training)))).collect()
    tokens = {n: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None] for n, text in enumerate(texts)}
    counts = Counter(token for n in (0, 1, 2, 3, 5) for token in tokens[n])
    total = sum(counts.values())
    for row in rows:
        own = tokens[row["doc_id"]]
        base = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(token in counts for token in own), total)
        assert row["score"] < 0


def test_known_word_order_scores_higher(spark):
    phrase = "one two three four five six seven"
    training = frame(spark, [(n, f"{phrase} {' '.join(prose(n, 20))}") for n in range(50)])
    docs = frame(spark, [(0, phrase), (1, " ".join(reversed(phrase.split())))])
    scores = {row["doc_id"]: row["score"] for row in score_texts(docs, training).collect()}
    assert scores[0] > scores[1] + 2


@pytest.mark.parametrize("most_bits", [1 << 31, 12 * 600])
def test_every_word_and_pair_counts_in_a_filter_of_any_size(spark, monkeypatch, most_bits):
    monkeypatch.setattr(ngram_model, "MAX_FILTER_BITS", most_bits)
    texts = [" ".join(prose(400 + n, 200)) for n in range(10)] + ["once only here", "here once unseen", None]
    training = texts[:11]
    tokens = {n: [None, *(text or "").split(), None] for n, text in enumerate(texts)}
    words = Counter(token for n in range(11) for token in tokens[n][1:])
    pairs = Counter(pair for n in range(11) for pair in zip(tokens[n], tokens[n][1:]))

    def count(n):
        return 1.44 * 2.0 ** (n.bit_length() - 1) if n > 1 else n

    total = sum(count(n) + 1 for n in words.values()) + 1
    rows = score_texts(frame(spark, list(enumerate(texts))), frame(spark, list(enumerate(training)))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens[row["doc_id"]]
        after = [min(1, count(pairs[pair]) / max(1, count(words[pair[0]]))) for pair in zip(own, own[1:])]
        expected = sum(math.log10(0.3 * x + 0.7 * (count(words[word]) + 1) / total) for x, word in zip(after, own[1:]))
        assert row["score"] == pytest.approx(expected, rel=0.01)


# ------------------------------------------------------------------ language


def test_languages_are_told_apart_on_held_out_texts(spark):
    syllables = {"xx": "the and ing ion ent her tha".split(), "yy": "sch ung der ein ich ver zu".split()}

    def text(lang, seed):
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(40))

    training = frame(spark, [(n, text(lang, n), lang) for n in range(60) for lang in syllables] + [(0, None, "xx"), (1, "a", None)])
    docs = frame(spark, [(n, text(lang, n), lang) for n in range(100, 130) for lang in syllables])
    rows = identify_language(docs, training).collect()
    assert all(row["lang_pred"] == row["lang"] and 0 <= row["score"] <= 1 for row in rows)
    odd = identify_language(frame(spark, [(1, None), (2, ""), (3, "123 !"), (4, "the")]), training).collect()
    assert [row["lang_pred"] for row in sorted(odd, key=lambda row: row["doc_id"])][:3] == ["und"] * 3
    nothing = identify_language(docs, training.limit(0)).select("lang_pred", "score").distinct().collect()
    assert [tuple(row) for row in nothing] == [("und", 0.0)]


def test_copies_of_one_text_do_not_fill_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_TEXTS", 3)
    seen = []
    monkeypatch.setattr(language, "fit", lambda texts, names: seen.extend(zip(names, texts.to_pylist())) or ([], None))
    texts = ["one", "two", "three"]
    identify_language(frame(spark, []), frame(spark, [(n, text, "xx") for n in range(5) for text in texts]))
    assert sorted(seen) == sorted(("xx", text) for text in texts)


# ------------------------------------------------------------------ web pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div id="cookie-notice">We use cookies.</div>
{open}<h1>Caf&eacute; &amp; bar</h1><p>A long   paragraph, with commas, and <a href="/x">a link</a>. It goes on for
a while.<p>Short one.</p><ul><li>First</li><li>Second<br>line</li></ul>{close}
<div class="sidebar"><p>Side.</p></div><section class="comments"><p>Thanks, nice article, really!</p></section>
<form>Name <input></form><footer>&copy; 2020</footer></body></html>"""
ARTICLE = "Café & bar\nA long paragraph, with commas, and a link. It goes on for a while.\nShort one.\nFirst\nSecond\nline"


@pytest.mark.parametrize("opening, closing", [("<article>", "</article>"), ('<div class="story">', "</div>")])
def test_main_text_leaves_out_page_furniture(opening, closing):
    assert extract_main_text(PAGE.format(open=opening, close=closing)) == ARTICLE


def test_a_story_beside_teasers_in_article_tags_is_found():
    story = [f"On day {n} the council met, and after a long debate, it agreed to repair the old bridge." for n in range(6)]
    teaser = '<article class="card"><h3><a href="/x">Headline</a></h3><p>A short teaser, to read.</p></article>'
    paragraphs = "".join(f"<p>{text}</p>" for text in story)
    for opening, closing in (("<body>", "</body>"), ("<body><main>", "</main></body>")):
        page = f'{opening}<div class="story"><h1>The bridge</h1>{paragraphs}</div><div class="more">{teaser * 4}</div>{closing}'
        assert extract_main_text(page) == "\n".join(["The bridge", *story])


def test_all_posts_of_a_page_are_kept():
    posts = [f"<article class='post tag-{tag}'><h2>Post {tag}</h2><p>{'Some words, and more. ' * size}</p><p>Short.</p></article>" for tag, size in zip("abc", (30, 10, 3))]
    assert extract_main_text(f"<body>{''.join(posts)}</body>").count("Short.") == 3


def test_sections_named_for_their_topic_stay_and_lists_of_links_go():
    page = (
        '<main><h1>A trial</h1><section id="discussion"><p>We discuss, at length, what it means.</p></section>'
        '<h2 id="side-effects">Side effects</h2><p>There are none, as far as we know.</p>'
        '<div class="related-links"><p>Read this, too.</p></div><section id="comments"><p>First, I say.</p></section><ul>'
        + "".join(f'<li><a href="/{n}">Another story, number {n}</a></li>' for n in range(4))
        + "</ul></main>"
    )
    expected = "A trial\nWe discuss, at length, what it means.\nSide effects\nThere are none, as far as we know."
    assert extract_main_text(page) == expected


@pytest.mark.parametrize("piece", ["<a ", '<a href="x ', "<!", "<div>", "<center><li>a", "<div></x>", '<p "', "<"])
def test_a_megabyte_of_broken_tags_takes_seconds(piece):
    started = time.process_time()
    extract_main_text(piece * (1_000_000 // len(piece)) + "The end, at last.")
    assert time.process_time() - started < 20


def test_odd_pages_have_defined_texts(spark):
    pages = [(1, None, None), (2, "u", ""), (3, "u", "<p>Only this"), (4, "u", "no tags at all &lt;"), (5, "u", "<nav>menu</nav>")]
    rows = extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row["page_id"]: row["text"] for row in rows} == {1: "", 2: "", 3: "Only this", 4: "no tags at all <", 5: ""}


# ------------------------------------------------------------------ mixing


def test_permutations_are_one_to_one():
    for size in (1, 2, 3, 7, 64, 65, 1000):
        assert sorted(mixing.permute(np.arange(size), size, seed=3)) == list(range(size))


def test_mixture_meets_its_targets(spark):
    rows = [(n, " ".join(prose(n, 100 + n)), None, source) for n in range(300) for source in (["a", "b", "b", None][n % 4],)]
    rows += [(1000, None, None, "a"), (1001, "", None, "c"), rows[0]]
    mixture = mixing.Mixture(frame(spark, rows))
    taken = mixture.taken()
    assert taken.count() == len(rows)
    assert taken.filter("taken > 2 * size").isEmpty()
    total = taken.agg(F.sum("size")).first()[0]
    by_source = taken.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert sum(row["target"] for row in by_source) == pytest.approx(1.5 * total)
    assert all(abs(row["taken"] - row["target"]) <= mixing.BLOCK_WORDS for row in by_source)
    blocks = mixture.blocks()
    assert blocks.agg(F.sum("words")).first()[0] == taken.agg(F.sum("taken")).first()[0]
    assert all(len(row["text"].split()) == row["words"] for row in blocks.collect())
    assert sorted(map(tuple, taken.collect()), key=str) == sorted(map(tuple, mixing.Mixture(frame(spark, rows)).taken().collect()), key=str)


def test_extra_columns_keep_their_values_whatever_their_names(spark):
    """The names are those that operators use for columns of their own."""
    names = ["kept_id", "kept_key", "boilerplate_site", "Boilerplate_Keys", "boilerplate_kept", "has_letter", "text_key", "class_id"]
    names += ["class_key", "node", "site", "line", "pages", "n_words", "n_hit", "items", "item_id", "kept", "reference", "distance"]
    rows = [(i, " ".join(prose(300 + i // 2, 80)), "en", "web") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in names])
    benchmark = spark.createDataFrame([("q1", "text of no document")], "item_id string, text string")
    for n_rows, found in [
        (3, near_duplicates.drop_near_duplicates(docs)),
        (6, drop_boilerplate_lines(docs, "source")),
        (6, identify_language(docs, docs)),
        (6, drop_contaminated(docs, benchmark)),
        (None, drop_poor_documents(docs)),
    ]:
        kept = found.collect()
        assert n_rows in (None, len(kept))
        assert all(row[name] == f"{name}{row['doc_id']}" for row in kept for name in names)


def test_operators_accept_empty_tables(spark):
    docs = frame(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        near_duplicates.find_near_duplicates(docs),
        find_contamination(docs, benchmark),
        drop_repeated_passages(docs),
        score_texts(docs, docs),
        identify_language(docs, docs),
        mixing.Mixture(docs).taken(),
        mixing.Mixture(docs).blocks(),
    ):
        assert result.isEmpty()
