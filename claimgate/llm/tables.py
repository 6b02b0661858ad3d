"""Small helpers shared by the operators: saved intermediate tables and bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgate.sources.tables import ensure_checkpoint_dir, scratch_dir

_SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 16


def saved(rows: DataFrame) -> DataFrame:
    """Compute rows once and keep them in the shared checkpoint folder, where any executor can reread them."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Like ``saved``, as a Parquet table, which takes less room where values are small or repeat."""
    path = scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def text_key() -> Column:
    """Tells rows apart that share a doc_id but not their text; equal rows stay equal."""
    return F.xxhash64("text").alias("text_key")


def free_name(rows: DataFrame, name: str) -> str:
    """name, lengthened until rows has no column of that name, for a column that an operator adds for its own use."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], size: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that their `text` columns hold about `size` bytes and at most SLICE_ROWS rows; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            until = max(at + 1, min(at + SLICE_ROWS, int(np.searchsorted(ends, before + size, side="right"))))
            yield batch.slice(at, until - at)
            at = until


_BITMAP_LOG2 = 25
_BUCKET_BITS = 32768


class KeyFilter:
    """A bitmap of fixed size (4 MB, or 2 ** log2_bits bits) that tells which 64-bit hashes a table cannot hold.

    It is small enough to send to every task whatever the table's size, and only
    saves shuffling rows that a following join would drop: a larger table lets
    more rows through, and never loses one.
    """

    def __init__(self, rows: DataFrame, key: str, log2_bits: int = _BITMAP_LOG2):
        self.shift = np.uint64(64 - log2_bits)
        slot = F.shiftrightunsigned(key, 64 - log2_bits) + 1
        found = (
            rows.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("bit"))
            .groupBy("bucket")
            .agg(F.bitmap_construct_agg("bit").alias("bits"))
            .collect()
        )
        self.bits = np.zeros((1 << log2_bits) // 8, dtype=np.uint8)
        for row in found:
            at = (row["bucket"] - 1) * _BUCKET_BITS // 8
            self.bits[at : at + _BUCKET_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot = keys >> self.shift
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
