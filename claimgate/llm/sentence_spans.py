"""Removal of repeated passages by sliding sentence spans.

From every sentence start, the span of consecutive sentences that reaches 20
words is hashed, and so is the shortest such span before every sentence end, so
that the last sentences of a passage are covered like its first. Spans are
grouped over the whole corpus; the first occurrence of a span stays, and the
sentences that any later occurrence covers are removed.

A sentence ends at a full stop, question or exclamation mark, or at a line end.
Where none comes for 12 words (lists, tables, poorly punctuated prose), a word
chosen by the words around it ends the piece. The cuts depend on nearby words
alone, so a passage is cut alike wherever it stands, and a copied passage of
over 50 words holds at least one whole span as a rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.llm.tables import KeyFilter, saved, slices, text_key
from claimgate.llm.words import ALPHANUMERIC, SPACED, Words, hash_words, utf8, word_bytes

SPAN_WORDS = 20
LONG_SENTENCE_WORDS = 12
_CUT_EVERY = 4


def _last_before(marked: np.ndarray) -> np.ndarray:
    """For each place, the latest marked place up to it, or -1."""
    at = np.where(marked, np.arange(len(marked), dtype=np.int32), np.int32(-1))
    return np.maximum.accumulate(at)


def _sentence_ends(data: np.ndarray, words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each word ends a sentence, or a piece of a long one."""
    stop = _last_before(np.isin(data, np.frombuffer(b".!?", np.uint8)))
    letter = _last_before(ALPHANUMERIC[data])
    line = _last_before(data == 10)
    last = ends - 1
    following = np.append(starts[1:], len(data)) - 1
    closed = (stop[last] >= starts) & (stop[last] > letter[last]) | (line[np.maximum(following, 0)] >= ends)
    closed[words.bounds[1:][words.counts > 0] - 1] = True
    since = np.arange(len(starts)) - np.append(-1, _last_before(closed)[:-1])
    lowest = words.hashes.copy()
    for back in range(1, _CUT_EVERY):
        np.minimum(lowest[back:], words.hashes[:-back], out=lowest[back:])
    return closed | (since > LONG_SENTENCE_WORDS) & (lowest == words.hashes)


def _spans(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text number, first byte, end byte and hash of each span of the texts."""
    data, offsets = utf8(texts)
    words = hash_words(texts)
    starts, ends = word_bytes(data, offsets, SPACED)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    closing = np.flatnonzero(_sentence_ends(data, words, starts, ends))
    opening = np.append(0, closing[:-1] + 1)
    sentence = np.arange(len(closing))
    # The span from each sentence ends with the first one that reaches SPAN_WORDS.
    last = np.searchsorted(closing, opening + SPAN_WORDS - 1)
    # The span up to each sentence starts with the latest one that leaves SPAN_WORDS.
    first = np.searchsorted(opening, closing - SPAN_WORDS + 1, side="right") - 1
    first[(first >= 0) & (last[first] == sentence)] = -1
    opening = np.concatenate([opening[last < len(closing)], opening[first[first >= 0]]])
    until = np.concatenate([closing[last[last < len(closing)]], closing[first >= 0]])
    owner = words.owners()
    inside = owner[opening] == owner[until]
    opening, until = opening[inside], until[inside]
    return owner[opening], starts[opening], ends[until], words.hash_between(opening, until + 1)


def _list_spans(wanted: KeyFilter | None) -> Callable:
    """List the spans of each text, or those that a table of spans may hold."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            owner, start, end, hashes = _spans(part.column("text"))
            if wanted is not None:
                listed = wanted.may_hold(hashes)
                owner, start, end, hashes = owner[listed], start[listed], end[listed], hashes[listed]
            _, offsets = utf8(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(owner)),
                    part.column("text_key").take(pa.array(owner)),
                    pa.array(start - offsets[owner]),
                    pa.array(end - offsets[owner]),
                    pa.array(hashes.view(np.int64)),
                ],
                names=["doc_id", "text_key", "start", "end", "span"],
            )

    return scan


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the listed byte ranges out of each text."""
    for batch in batches:
        texts, repeats = batch.column("text").to_pylist(), batch.column("repeats").to_pylist()
        kept, dropped = [], []
        for text, ranges in zip(texts, repeats):
            if not ranges:
                kept.append(text)
                dropped.append(0)
                continue
            raw, pieces, at = text.encode(), [], 0
            for span in sorted(ranges, key=lambda x: (x["start"], x["end"])):
                pieces.append(raw[at : max(at, span["start"])])
                at = max(at, span["end"])
            rest = b"".join([*pieces, raw[at:]]).decode()
            kept.append(rest.strip())
            dropped.append(len(text) - len(rest))
        columns = [batch.column(name) for name in batch.schema.names if name not in ("text", "repeats")]
        names = [name for name in batch.schema.names if name not in ("text", "repeats")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(kept, pa.string()), pa.array(dropped, pa.int64())], names=[*names, "text", "chars_dropped"]
        )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Every occurrence but the first of each repeated span, as doc_id, text_key and a byte range.

    Occurrences are ordered by doc_id, with null first, then by place in the
    text. Documents without a doc_id are told apart, and ordered, by their text. The first pass finds the repeated spans, and the second lists where
    they occur.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows, columns = docs.select("doc_id", text_key(), "text"), f"doc_id {kind}, text_key long, start long, end long, span long"
    place = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_key")).alias("unnamed"), "start")
    first = saved(
        rows.mapInArrow(_list_spans(None), columns)
        .groupBy("span")
        .agg(F.count("*").alias("found"), F.min(place).alias("first"))
        .filter(F.col("found") > 1)
        .select("span", "first")
    )
    again = rows.mapInArrow(_list_spans(KeyFilter(first, "span")), columns)
    return again.join(first, "span").filter(~place.eqNullSafe(F.col("first"))).select("doc_id", "text_key", "start", "end")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, text without repeated passages, and chars_dropped, for every document row.

    Of equal documents of 20 words or more, the one with the least doc_id keeps
    its text and the others become empty. Rows that share a doc_id count as one document: a span
    that starts at the same place in several of them stays in all. So do rows
    without a doc_id that are equal in text. Null and short
    texts stay as they are.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    repeats = (
        repeated_spans(docs)
        .groupBy(F.col("doc_id").alias("repeat_id"), F.col("text_key").alias("repeat_key"))
        .agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    )
    rows = docs.select("doc_id", text_key(), "text")
    same = F.col("doc_id").eqNullSafe(F.col("repeat_id")) & (F.col("text_key") == F.col("repeat_key"))
    return (
        rows.join(repeats, same, "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(_cut, f"doc_id {kind}, text string, chars_dropped long")
    )
