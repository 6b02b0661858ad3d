"""Removal of every byte string of 200 bytes that occurs more than once in the corpus.

Texts are cut into pieces so that equal windows of 200 bytes meet in one shard:
a window belongs to the least hash of the 32-byte strings in it, and a piece is a
run of windows with the same least hash. Each shard builds a suffix array of its
different pieces by induced sorting; two windows are equal where neighbours in
the array share 200 bytes. Pieces are counted before they are shuffled, so a
passage in a third of all texts reaches its shard once for each task.

A bitmap tells the tasks which hashes occur once in the corpus; their pieces hold
no repeated window and are not shuffled. A bitmap that is too small for the
corpus lets more pieces through, and never loses one.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgate.llm.suffix_array import SEPARATOR, common_prefixes, sort_suffixes
from claimgate.llm.tables import KeyFilter, saved, slices, text_key
from claimgate.llm.words import mix, utf8

WINDOW = 200
_GRAM = 32
_MOST_WINDOWS = 256
_SHARD_BYTES = 1 << 19
_CROWDED_BYTES = 2 << 20
_CHUNK = 1 << 15
_SLICE_BYTES = 1 << 20
_COPIED_PIECES = 1 << 11
#: The bitmap grows with the corpus up to 64 MB.
_MOST_FILTER_LOG2 = 29
_RUN = ["shard", "piece_key", "first", "last"]
_FOUND = ["shard", "piece_key", "copies", "first", "last", "piece"]
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _least_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the bytes, the least hash of the strings of 32 bytes in it, and whether the window begins with it."""
    out = np.empty(len(data) - WINDOW + 1, dtype=np.uint64)
    begins = np.empty(len(out), dtype=bool)
    for at in range(0, len(out), _CHUNK):
        part = np.ascontiguousarray(data[at : at + _CHUNK + WINDOW - 1])
        value = np.ndarray(len(part) - 7, dtype="<u8", buffer=part, strides=(1,)) * _FACTOR
        for size in (8, 16):
            value ^= value >> np.uint64(29)
            value = value[:-size] * _FACTOR + value[size:]
        value = strings = mix(value)
        size, wide = 1, WINDOW - _GRAM + 1
        while 2 * size <= wide:
            value = np.minimum(value[:-size], value[size:])
            size *= 2
        least = np.minimum(value[: len(value) - (wide - size)], value[wide - size :], out=out[at : at + _CHUNK])
        np.equal(strings[: len(least)], least, out=begins[at : at + _CHUNK])
    return out, begins


class _Pieces(NamedTuple):
    """First window, number of windows and least hash of each piece of a batch, and whether its hash occurs in it again."""

    start: np.ndarray
    windows: np.ndarray
    least: np.ndarray
    again: np.ndarray


def _pieces(data: np.ndarray, offsets: np.ndarray) -> _Pieces:
    """Cut the windows of a batch of texts into pieces."""
    if len(data) < WINDOW:
        return _Pieces(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))
    least, begins = _least_hashes(data)
    inside = np.arange(len(least)) + WINDOW <= np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    same = inside[1:] & inside[:-1] & (least[1:] == least[:-1])
    starts = np.flatnonzero(inside & ~np.append(False, same))
    ends = np.flatnonzero(inside & ~np.append(same, False)) + 1
    cuts = (ends - starts + _MOST_WINDOWS - 1) // _MOST_WINDOWS
    part = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    starts = np.repeat(starts, cuts) + part * _MOST_WINDOWS
    windows = np.minimum(np.repeat(ends, cuts) - starts, _MOST_WINDOWS)
    # A window that begins with its least hash and shares it with the next window holds it twice.
    twice = np.append(0, np.cumsum(np.append(begins[:-1] & same, False)))
    # Least hashes crowd near zero; mixed again, they spread over all bits of the filter.
    return _Pieces(starts, windows, mix(least[starts]), twice[starts + windows] > twice[starts])


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hash of every piece, and how often it is sure to occur there."""
    for part in slices(batches, _SLICE_BYTES):
        found = _pieces(*utf8(part.column("text")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.least.view(np.int64)), pa.array(1 + found.again.astype(np.int64))], names=["shard", "times"]
        )


def _cut(repeated: KeyFilter) -> Callable:
    """List the pieces whose hash may occur more than once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _SLICE_BYTES):
            data, offsets = utf8(part.column("text"))
            starts, windows, least, _ = _pieces(data, offsets)
            kept = repeated.may_hold(least)
            starts, ends, least = starts[kept], (starts + windows)[kept] + WINDOW - 1, least[kept]
            owner = np.searchsorted(offsets, starts, side="right") - 1
            sizes = ends - starts
            bounds = np.append(0, np.cumsum(sizes))
            copied = np.empty(bounds[-1], dtype=np.uint8)
            # Pieces overlap; the places of all their bytes at once would take many times the room of the texts.
            for one in range(0, len(starts), _COPIED_PIECES):
                some = slice(one, one + _COPIED_PIECES)
                begin, end = bounds[one], bounds[min(one + _COPIED_PIECES, len(starts))]
                copied[begin:end] = data[np.repeat(starts[some] - bounds[:-1][some], sizes[some]) + np.arange(begin, end)]
            pieces = pa.Array.from_buffers(
                pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(copied)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(owner)),
                    part.column("text_key").take(pa.array(owner)),
                    pa.array(starts - offsets[owner]),
                    pa.array(least.view(np.int64)),
                    pieces.cast(pa.binary()),
                ],
                names=["doc_id", "text_key", "start", "shard", "piece"],
            )

    return cut


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deal rows sorted by shard into tables of about half a megabyte, each of whole shards."""
    held: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        held += [] if batch is None else [batch]
        if not held or (batch is not None and sum(x.nbytes for x in held) < _SHARD_BYTES):
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        shard = rows.column("shard").to_numpy()
        starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        before = np.append(0, np.cumsum(pc.binary_length(rows.column("piece")).to_numpy(), dtype=np.int64))[starts]
        done = 0
        crowded = rows.column("is_crowded").to_numpy()[starts]
        for until in range(1, len(starts)):
            if before[until] - before[done] >= _SHARD_BYTES or crowded[until] or crowded[done]:
                yield rows.slice(starts[done], starts[until] - starts[done])
                done = until
        held = rows.slice(starts[done]).to_batches()
        if crowded[done]:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of repeated windows in each piece, from a suffix array of its shard; pieces of crowded shards pass as they are."""
    for rows in _shards(batches):
        if rows.column("is_crowded")[0].as_py():
            nothing = pa.nulls(len(rows), pa.int64())
            passed = rows.drop_columns(["is_crowded"]).append_column("first", nothing).append_column("last", nothing)
            yield from passed.select(_FOUND).to_batches()
            continue
        pieces = rows.column("piece").combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(pieces.buffers()[1], dtype=np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
        sizes = np.diff(offsets)
        ends = np.cumsum(sizes + 1) - 1
        data = np.full(ends[-1] + 1, SEPARATOR, dtype=np.uint8)
        is_text = np.ones(len(data), dtype=bool)
        is_text[ends] = False
        data[is_text] = np.frombuffer(pieces.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]

        rest = (np.repeat(ends, sizes + 1) - np.arange(len(data))).astype(np.int32)
        before, shared = common_prefixes(data, sort_suffixes(data), rest)
        repeated = shared >= WINDOW
        repeated[before[repeated]] = True
        repeated |= np.repeat(rows.column("copies").to_numpy() > 1, sizes + 1) & (rest >= WINDOW)

        first = np.flatnonzero(repeated & ~np.append(False, repeated[:-1]))
        last = np.flatnonzero(repeated & ~np.append(repeated[1:], False))
        owner = np.searchsorted(ends, first)
        begin = (ends - sizes)[owner]
        found = rows.select(["shard", "piece_key", "copies"]).take(pa.array(owner))
        found = found.append_column("first", pa.array(first - begin)).append_column("last", pa.array(last - begin))
        yield from found.append_column("piece", pa.nulls(len(found), pa.binary())).select(_FOUND).to_batches()


def _select(filled: KeyFilter, inside: bool) -> Callable:
    """The texts that the filter may hold, or the others."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, _SLICE_BYTES):
            keys = part.column("text_key").to_numpy().view(np.uint64)
            yield part.filter(pa.array(filled.may_hold(keys) == inside))

    return select


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the listed spans out of each text."""
    for part in slices(batches, _SLICE_BYTES):
        data, offsets = utf8(part.column("text"))
        spans = part.column("spans")
        owner = pc.list_parent_indices(spans).to_numpy()
        values = spans.flatten()
        change = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(change, offsets[owner] + values.field("start").to_numpy(), 1)
        np.add.at(change, offsets[owner] + values.field("end").to_numpy(), -1)
        removed = np.cumsum(change[:-1]) > 0
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        inside = offsets[(offsets > 0) & (offsets < len(data))]
        opens[inside] = removed[inside]
        removed_before = np.append(0, np.cumsum(removed))[offsets]
        kept_offsets = offsets - removed_before
        kept = pa.Array.from_buffers(
            pa.large_binary(), len(part), [None, pa.py_buffer(kept_offsets.astype(np.int64)), pa.py_buffer(data[~removed])]
        )
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array(np.diff(offsets)),
                pa.array(np.diff(removed_before)),
                pa.array(np.diff(np.append(0, np.cumsum(opens))[offsets])),
                kept.cast(pa.binary()),
            ],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _repeats_in_crowded(pieces: DataFrame) -> DataFrame:
    """The repeated windows of shards that are too large for one task, by hashes of 128 bits of each window."""
    window = F.substring("piece", F.col("first").cast("int") + 1, F.lit(WINDOW))
    windows = pieces.select(
        "shard", "piece_key", "copies", "piece", F.explode(F.sequence(F.lit(0), F.length("piece") - WINDOW)).alias("first")
    ).select(
        "shard", "piece_key", "copies", F.col("first").cast("long").alias("first"),
        F.xxhash64(window).alias("high"), F.xxhash64(F.lit(1), window).alias("low"),
    )
    repeated = windows.groupBy("high", "low").agg(F.sum("copies").alias("all")).filter("all > 1").drop("all")
    return windows.join(repeated, ["high", "low"]).withColumn("last", F.col("first")).select(*_RUN)


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of 200 bytes that also starts elsewhere, in any text or the same one.

    docs needs doc_id and text; other columns are ignored. Texts count as UTF-8
    bytes, and a null text is empty. All copies of a string go, the first too, and
    repeated rows are copies of each other. Strings never reach over the end of a
    text, and texts under 200 bytes stay as they are.

    Returns one row for each row of docs: doc_id, n_bytes, n_removed, n_spans (the
    runs of bytes removed) and kept (the remaining bytes, which may end inside a
    character).
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", text_key(), "text")
    hashes = docs.select("text").mapInArrow(_hashes, "shard long, times long")
    repeated = saved(hashes.groupBy("shard").agg(F.sum("times").alias("times")).filter("times > 1").select("shard"))
    log2_bits = min(_MOST_FILTER_LOG2, max(16, (16 * repeated.count()).bit_length()))
    pieces = (
        docs.mapInArrow(
            _cut(KeyFilter(repeated, "shard", log2_bits)), f"doc_id {kind}, text_key long, start long, shard long, piece binary"
        )
        .withColumn("piece_key", F.xxhash64("piece"))
    )
    distinct = pieces.groupBy("shard", "piece_key", "piece").agg(F.count("*").alias("copies"))
    shard_bytes = F.sum(F.length("piece")).over(Window.partitionBy("shard"))
    found = saved(
        distinct.withColumn("is_crowded", shard_bytes > _CROWDED_BYTES).mapInArrow(
            _repeats, "shard long, piece_key long, copies long, first long, last long, piece binary"
        )
    )
    runs = found.filter("piece IS NULL").select(*_RUN).union(_repeats_in_crowded(found.filter("piece IS NOT NULL")))
    start, end = F.col("start") + F.col("first"), F.col("start") + F.col("last") + WINDOW
    spans = saved(
        pieces.drop("piece")
        .join(runs, ["shard", "piece_key"])
        .groupBy(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key"))
        .agg(F.collect_list(F.struct(start.alias("start"), end.alias("end"))).alias("spans"))
    )
    has_spans = KeyFilter(spans, "span_key")
    same = F.col("doc_id").eqNullSafe(F.col("span_id")) & (F.col("text_key") == F.col("span_key"))
    touched = docs.mapInArrow(_select(has_spans, True), docs.schema).join(spans, same, "left").drop("span_id", "span_key")
    untouched = docs.mapInArrow(_select(has_spans, False), docs.schema)
    return (
        touched.unionByName(untouched, allowMissingColumns=True)
        .withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")))
        .mapInArrow(_without, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )
