"""Mixing sources to target weights.

The words of each source are packed into blocks of fixed length. Every source
gets a number of slots in the mixture that matches its target. Multinomial draws
deal a source's slots over the output shards, so that every shard holds the
sources in about the target proportions. A slot's number is mapped to a block by
a pseudorandom permutation of the source's block numbers, and slots and blocks
meet in a join by number. No source is shuffled or sampled as a whole, and a
rerun gives the same mixture.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimgate.llm.tables import saved, slices, text_key
from claimgate.llm.words import SPACED, hash_words, mix, utf8, word_bytes

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
#: Parts in which a source's documents are numbered, so that no task orders a whole source.
_PARTS = 1024


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        counts = pa.array(hash_words(part.column("text")).counts.astype(np.int64))
        columns = [part.column(name) for name in ("doc_id", "text_key", "source")]
        yield pa.RecordBatch.from_arrays([*columns, counts], names=["doc_id", "text_key", "source", "size"])


def _targets(sizes: DataFrame) -> DataFrame:
    """One row per source: its number, size, target and slots.

    Sources are numbered by name, null last, and take the weights in turn. They
    share SHARE times all words by weight. A source whose share exceeds
    MAX_REPEATS times its size stops there, and the others share the excess:
    with the sources in order of the share at which they stop, a source stops if
    it would do so when all before it have stopped.
    """
    everything = Window.partitionBy(F.lit(0))
    named = everything.orderBy(F.asc_nulls_last("source"))
    stopping = everything.orderBy(F.col("limit") / F.col("weight"), "number")
    before = stopping.rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*map(F.lit, WEIGHTS))
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(named).cast("long") - 1)
        .withColumn("weight", F.get(weights, F.col("number") % len(WEIGHTS)))
        .withColumn("limit", F.col("source_size") * MAX_REPEATS)
        .withColumn("left_words", SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("left_weight", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("share", F.col("left_words") / F.col("left_weight"))
        .withColumn("stops", F.col("limit") <= F.col("share") * F.col("weight"))
        .withColumn("final_share", F.min_by(F.when(~F.col("stops"), F.col("share")), F.when(~F.col("stops"), F.col("limit") / F.col("weight"))).over(everything))
        .withColumn("target", F.when(F.col("stops"), F.col("limit")).otherwise(F.col("final_share") * F.col("weight")).cast("double"))
        .withColumn("blocks", blocks)
        .withColumn("slots", F.when(blocks > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0).cast("long"))
        .select("source", "number", "source_size", "target", "blocks", "slots")
    )


def _place(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Each document's first word position within its source: documents lie end to end."""
    numbered = sizes.join(
        targets.select(F.col("source").alias("named"), "number", "source_size", "target"),
        F.col("source").eqNullSafe(F.col("named")),
    ).drop("named")
    numbered = numbered.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(_PARTS)))
    inside = Window.partitionBy("number", "part").orderBy("doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = numbered.groupBy("number", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(across), F.lit(0))).drop("part_size")
    return (
        numbered.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(parts, ["number", "part"])
        .withColumn("start", F.col("start") + F.col("part_start"))
        .drop("part", "part_start")
    )


def _deal(shards: int) -> Callable:
    """Draw how many of each source's slots every shard gets."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.to_pylist():
                counts = np.random.default_rng(source["number"]).multinomial(source["slots"], np.full(shards, 1 / shards))
                taken = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict(
                    {
                        "number": np.full(len(taken), source["number"]),
                        "blocks": np.full(len(taken), source["blocks"]),
                        "shard": taken,
                        "first": (np.cumsum(counts) - counts)[taken],
                        "count": counts[taken],
                    }
                )

    return draw


def permute(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Map numbers below size to each other, one to one and in no visible order.

    Four Feistel rounds permute the numbers below the next power of four;
    results outside the range go through again until they fall inside.
    """
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    value = index.astype(np.uint64)
    outside = np.ones(len(value), dtype=bool)
    while outside.any():
        left, right = value[outside] >> half, value[outside] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((seed * 4 + turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask)
        value[outside] = (left << half) | right
        outside = value >= size
    return value.astype(np.int64)


def _fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the block in each of a shard's slots; a source used up starts again."""
    for batch in batches:
        for dealt in batch.to_pylist():
            slot = np.arange(dealt["first"], dealt["first"] + dealt["count"])
            block = permute(slot % dealt["blocks"], dealt["blocks"], dealt["number"])
            place = mix(slot.astype(np.uint64) + np.uint64((dealt["number"] + 1) << 40)).view(np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "number": np.full(len(slot), dealt["number"]),
                    "block": block,
                    "shard": np.full(len(slot), dealt["shard"]),
                    "place": place,
                }
            )


class Mixture:
    """A mixture of the sources of docs, which need doc_id, text and source.

    Words are runs of characters other than ASCII white space; a null text has
    none. A null source is a source like any other. Repeated rows count as
    documents of their own.
    """

    def __init__(self, docs: DataFrame):
        kinds = {field.name: field.dataType.simpleString() for field in docs.schema}
        self.rows = docs.select("doc_id", text_key(), "source", "text")
        self.sizes = saved(
            self.rows.mapInArrow(
                _count_words, f"doc_id {kinds['doc_id']}, text_key long, source {kinds['source']}, size long"
            )
        )
        self.targets = saved(_targets(self.sizes))
        self.placed = saved(_place(self.sizes, self.targets))

    def slots(self) -> DataFrame:
        """number (of the source), block, shard and place (order within the shard) of every slot."""
        total = self.targets.agg(F.sum("slots")).first()[0] or 0
        shards = max(1, -(-total // SHARD_BLOCKS))
        dealt = self.targets.filter("slots > 0").select("number", "blocks", "slots").mapInArrow(
            _deal(shards), "number long, blocks long, shard long, first long, count long"
        )
        return dealt.repartition("number", "shard").mapInArrow(_fill, "number long, block long, shard long, place long")

    def pieces(self) -> DataFrame:
        """The documents' rows, one for each block that a document has words in."""
        last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
        blocks = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), last)
        found = self.placed.filter("size > 0").withColumn("block", F.explode(blocks))
        begin = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
        end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
        return found.withColumn("words", end - begin)

    def taken(self) -> DataFrame:
        """Per document row: doc_id, size, source_size, target and the words the mixture takes, repeats counted."""
        uses = self.slots().groupBy("number", "block").agg(F.count("*").alias("uses"))
        identity = ["number", "doc_id", "text_key", "start"]
        used = (
            self.pieces()
            .join(uses, ["number", "block"])
            .groupBy(*identity)
            .agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
            .toDF("used_number", "used_id", "used_key", "used_start", "taken")
        )
        same = (
            (F.col("number") == F.col("used_number"))
            & (F.col("start") == F.col("used_start"))
            & (F.col("text_key") == F.col("used_key"))
            & F.col("doc_id").eqNullSafe(F.col("used_id"))
            & (F.col("size") > 0)
        )
        return self.placed.join(used, same, "left").select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
        )

    def blocks(self) -> DataFrame:
        """The mixture itself: a row per slot with shard, place, source, words and text.

        The text of a block is cut from its documents with their own white space;
        documents that meet in a block are parted by a blank line.
        """
        starts = self.placed.select(
            F.col("doc_id").alias("placed_id"),
            F.col("text_key").alias("placed_key"),
            F.col("source").alias("placed_source"),
            "number",
            "start",
        )
        same = (
            F.col("doc_id").eqNullSafe(F.col("placed_id"))
            & (F.col("text_key") == F.col("placed_key"))
            & F.col("source").eqNullSafe(F.col("placed_source"))
        )
        identity = ["doc_id", "text_key", "source"]
        repeated = not self.sizes.groupBy(*identity).count().filter("count > 1").isEmpty()
        cut = (self.rows.dropDuplicates(identity) if repeated else self.rows).join(starts, same)
        pieces = cut.select("number", "start", "text").mapInArrow(_cut, "number long, block long, start long, words long, text string")
        shards = self.slots().groupBy("number", "block").agg(F.collect_list(F.struct("shard", "place")).alias("slots"))
        whole = (
            pieces.join(shards, ["number", "block"])
            .groupBy("number", "block")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "text"))).alias("parts"),
                F.sum("words").alias("words"),
                F.first("slots").alias("slots"),
            )
        )
        names = self.targets.select("number", "source")
        text = F.array_join(F.col("parts.text"), "\n\n")
        return (
            whole.select("number", "words", text.alias("text"), F.inline("slots"))
            .join(names, "number")
            .select("shard", "place", "source", "words", "text")
        )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts at the borders of their source's blocks."""
    for part in slices(batches):
        data, offsets = utf8(part.column("text"))
        begin, end = word_bytes(data, offsets, SPACED)
        bounds = np.searchsorted(begin, offsets)
        owner = np.repeat(np.arange(len(part)), np.diff(bounds))
        start = part.column("start").to_numpy()
        position = start[owner] + np.arange(len(begin)) - bounds[owner]
        fresh = np.ones(len(begin), dtype=bool)
        fresh[1:] = (owner[1:] != owner[:-1]) | (position[1:] % BLOCK_WORDS == 0)
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(begin)) - 1
        raw = data.tobytes()
        yield pa.RecordBatch.from_pydict(
            {
                "number": part.column("number").take(pa.array(owner[first])),
                "block": position[first] // BLOCK_WORDS,
                "start": position[first],
                "words": last - first + 1,
                "text": pa.array([raw[begin[a] : end[b]].decode() for a, b in zip(first, last)], pa.string()),
            }
        )
