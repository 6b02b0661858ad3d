"""Near-duplicate documents by weighted MinHash signatures thrown as darts.

A text is the weighted set of its five-word shingles; a shingle's weight is the
number of times it occurs. Every unit of weight is a region that receives darts
at random times, drawn from the hash of the shingle. A text throws only the
darts that land in its own regions, until each of its signature's coordinates
has one, and the earliest dart of a coordinate is its value. Two texts agree in
a coordinate with the probability of their weighted Jaccard similarity. The work
grows with the number of shingles plus the length of the signature, not with
their product.

Signatures are cut into bands. Texts that agree in a band are candidates, and the
exact similarity decides. Within a bucket of candidates, texts are first compared
with the bucket's hubs (the texts that meet most others), which joins most copies
into one component. Pairs that are still in different components are compared if
the shingles that they can share allow the similarity, so no link between
components is lost and no group is compared all with all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgate.llm.components import connected_components
from claimgate.llm.tables import KeyFilter, free_name, saved, slices, text_key
from claimgate.llm.words import ALPHANUMERIC, Words, hash_runs_of, hash_words, join_hashes, mix

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 5
HUBS = 4
#: 64-bit words of a text's parity sketch.
PARITY_WORDS = 16

_COORDINATES = BANDS * BAND_ROWS
#: Darts that fill all coordinates in one throw as a rule.
_DARTS = _COORDINATES * (np.log(_COORDINATES) + 2)


def _shingles(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, and the text number and hash of each shingle; a shorter text is one shingle."""
    words = hash_words(texts, ALPHANUMERIC, lower=True)
    at, hashes = hash_runs_of(words, SHINGLE_WORDS)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    whole = words.hash_between(words.bounds[short], words.bounds[short + 1])
    owner = np.concatenate([words.owners()[at], short])
    return words, owner, np.concatenate([hashes, whole])


def _weigh(owner: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One unit of weight for every occurrence of a shingle: the repeats within a text differ, copies of a text agree."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16)))
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = keys[1:] != keys[:-1]
    at = np.arange(len(keys))
    repeat = (at - np.maximum.accumulate(np.where(fresh, at, 0))).astype(np.uint64)
    units = mix((keys & np.uint64((1 << 48) - 1)) + (repeat << np.uint64(48)))
    return (keys >> np.uint64(48)).astype(np.int64), units


def sign(owner: np.ndarray, units: np.ndarray, texts: int) -> np.ndarray:
    """Throw darts for the units of weight of each text; returns a signature row per text.

    A text without shingles gets a row of zeros.
    """
    signature = np.zeros(texts * _COORDINATES, dtype=np.uint64)
    weight = np.bincount(owner, minlength=texts)
    waiting = weight > 0
    limit = _DARTS / np.maximum(weight, 1)
    while waiting.any():
        active = waiting[owner]
        who, unit = owner[active], units[active]
        time = np.zeros(len(who))
        cells, times, darts = [], [], []
        thrown = 0
        while len(who):
            numbers = np.arange(thrown + 1, thrown + 1 + max(1, min(64, 100_000 // len(who))), dtype=np.uint64)
            thrown += len(numbers)
            dart = mix(unit[:, None] + numbers * np.uint64(0xA0761D6478BD642F))
            gaps = -np.log((dart >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
            at = time[:, None] + np.cumsum(gaps, axis=1)
            landed = at <= limit[who][:, None]
            row, dart = np.nonzero(landed)[0], mix(dart[landed])
            cells.append(who[row] * _COORDINATES + (dart % np.uint64(_COORDINATES)).astype(np.int64))
            times.append(at[landed])
            darts.append(dart)
            more = landed[:, -1]
            who, unit, time = who[more], unit[more], at[more, -1]
        cell, time, dart = np.concatenate(cells), np.concatenate(times), np.concatenate(darts)
        earliest = np.full(texts * _COORDINATES, np.inf)
        np.minimum.at(earliest, cell, time)
        filled = waiting & np.isfinite(earliest).reshape(texts, _COORDINATES).all(axis=1)
        kept = (time == earliest[cell]) & filled[cell // _COORDINATES]
        signature[cell[kept]] = dart[kept]
        waiting &= ~filled
        limit = limit * 2
    return signature.reshape(texts, _COORDINATES)


def _sign_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, 1 << 20):
        words, owner, shingles = _shingles(part.column("text"))
        signature = sign(*_weigh(owner, shingles), len(part))
        bands = np.stack(
            [
                join_hashes(np.ascontiguousarray(signature[:, i : i + BAND_ROWS]).reshape(-1), BAND_ROWS)[::BAND_ROWS]
                + np.uint64(i)
                for i in range(0, _COORDINATES, BAND_ROWS)
            ],
            axis=1,
        )
        ends = np.arange(0, (len(part) + 1) * BANDS, BANDS, dtype=np.int32)
        bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(mix(bands).view(np.int64).reshape(-1)))
        with_words = pa.array(words.counts > 0)
        yield pa.RecordBatch.from_arrays([part.column("node"), bands], names=["node", "bands"]).filter(with_words)


def parity_sketch(owner: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """A row of 64-bit words per text: bit i is set if an odd number of its hashes fall on i.

    What two texts have in common cancels out, so their sketches differ in no
    more bits than the texts differ in hashes.
    """
    sketch = np.zeros(texts * PARITY_WORDS, dtype=np.uint64)
    word = owner * PARITY_WORDS + ((hashes >> 6) % PARITY_WORDS).astype(np.int64)
    np.bitwise_xor.at(sketch, word, np.uint64(1) << (hashes & 63).astype(np.uint64))
    return sketch.reshape(texts, PARITY_WORDS)


def _list_shingles(wanted: KeyFilter) -> Callable:
    """The weight units of the texts that may take part in a comparison, as 32-bit hashes, and their parity sketch."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            part = part.filter(pa.array(wanted.may_hold(part.column("node").to_numpy().view(np.uint64))))
            _, owner, shingles = _shingles(part.column("text"))
            owner, units = _weigh(owner, shingles)
            ends = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
            units = (units >> np.uint64(32)).astype(np.uint32)
            parity = pa.array(parity_sketch(owner, units, len(part)).view(np.int64).reshape(-1))
            rows = np.arange(0, (len(part) + 1) * PARITY_WORDS, PARITY_WORDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("node"),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(units.view(np.int32))),
                    pa.ListArray.from_arrays(pa.array(rows), parity),
                ],
                names=["node", "shingles", "parity"],
            )

    return scan


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Node and bucket of every band value that several texts share, with the node's reach.

    Reach sums the sizes of a node's buckets. The source of many edited copies
    meets more texts than any of the copies does.
    """
    signed = texts.mapInArrow(_sign_texts, "node long, bands array<long>")
    buckets = saved(signed.groupBy("node").agg(F.first("bands").alias("bands")).select("node", F.explode("bands").alias("bucket")))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    members = saved(buckets.join(sizes, "bucket"))
    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    return saved(members.drop("size").join(reach, "node"))


def _hub_pairs(members: DataFrame, hubs: int) -> DataFrame:
    """Each bucket's furthest reaching nodes, paired with its members in other components."""
    order = Window.partitionBy("bucket").orderBy(F.desc("reach"), "node")
    leading = members.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= hubs)
    leading = leading.select("bucket", F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    met = members.join(leading, "bucket").filter(F.col("component") != F.col("hub_component"))
    return met.select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """The members of buckets that hold several components; `outside` tells those outside the bucket's largest one."""
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("components")
    )
    mixed = members.join(largest.filter("components > 1"), "bucket")
    return mixed.select("bucket", "node", "component", (F.col("component") != F.col("largest")).alias("outside"))


def _possible_pairs(mixed: DataFrame, shingles: DataFrame) -> DataFrame:
    """All pairs of a bucket's members in different components that can be similar.

    Shingles that no other of these texts has cannot be shared. The rest of a
    text bounds what it has in common with any other. The parity sketches bound
    from below in how many shingles two texts differ. Together they rule out
    nearly all pairs that are not similar before they leave the join. Of two
    components at least one is not the bucket's largest, so the largest never
    meets itself.
    """
    single = shingles.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    single = single.agg(F.first("node").alias("node"), F.count("*").alias("found")).filter("found = 1")
    own = single.groupBy("node").agg(F.count("*").alias("own"))
    parity = [f"parity_{i}" for i in range(PARITY_WORDS)]
    lengths = shingles.select(
        "node", F.size("shingles").alias("length"), *[F.col("parity")[i].alias(name) for i, name in enumerate(parity)]
    ).join(own, "node", "left")
    lengths = lengths.select("node", "length", (F.col("length") - F.coalesce("own", F.lit(0))).alias("shared"), *parity)
    measured = saved(mixed.join(lengths, "node"))
    left, right = measured.filter("outside").alias("x"), measured.alias("y")
    both = F.col("x.length") + F.col("y.length")
    common = F.least("x.shared", "y.shared")
    differing = reduce(add, [F.bit_count(F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}"))) for name in parity])
    possible = (
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.component") != F.col("y.component"))
        & (common >= SIMILARITY * (both - common))
        & (both - differing >= SIMILARITY * (both + differing))
    )
    pairs = left.join(right, possible)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _shingles_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The shingles of all nodes, and of a few others that the filter lets through."""
    shingles = texts.mapInArrow(_list_shingles(KeyFilter(nodes, "node")), "node long, shingles array<int>, parity array<long>")
    return saved(shingles.groupBy("node").agg(F.first("shingles").alias("shingles"), F.first("parity").alias("parity")))


def _similar(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs whose shingles have a Jaccard similarity of at least SIMILARITY."""
    shingles = shingles.select("node", "shingles")
    both = pairs.join(shingles.toDF("a", "left"), "a").join(shingles.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.filter(common >= SIMILARITY * (F.size("left") + F.size("right") - common)).select("a", "b")


def _label(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))


def find_near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal or near-duplicates, directly or through others.

    docs needs doc_id and text. Words are runs of ASCII letters and digits and
    non-ASCII characters, with A-Z in lower case; a text of fewer than five words
    is one shingle. Equal texts always share a class, also without any words. A
    null text is alone. Returns one row per document row: doc_id, text_key,
    class_id (the least doc_id of the class) and class_key. Classes share a
    class_id if they share that doc_id or have none; class_key always tells them
    apart, and is null for a null text.
    """
    rows = docs.select("doc_id", text_key(), "text")
    texts = rows.filter(F.col("text").isNotNull()).select(F.col("text_key").alias("node"), "text")
    members = _shared_buckets(texts)
    labelled = members.withColumn("component", F.col("node"))
    compared = links = None
    for hubs in (1, HUBS):
        pairs = _hub_pairs(labelled, hubs)
        pairs = saved(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"))
        found = saved(_similar(pairs, _shingles_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), texts)))
        compared = pairs if compared is None else compared.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        labelled = _label(members, connected_components(links))
    mixed = saved(_mixed_buckets(labelled))
    shingles = _shingles_of(mixed, texts)
    pairs = _possible_pairs(mixed, shingles).join(compared, ["a", "b"], "left_anti")
    components = connected_components(links.unionByName(_similar(pairs, shingles)))
    keys = docs.select("doc_id", text_key(), F.col("text").isNull().alias("alone"))
    classes = keys.join(components, F.col("text_key") == F.col("node"), "left").select(
        "doc_id", "text_key", "alone", F.coalesce("component", "text_key").alias("class")
    )
    least = classes.filter(~F.col("alone")).groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return classes.join(least, "class", "left").select(
        "doc_id",
        "text_key",
        F.when(F.col("alone"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(~F.col("alone"), F.col("class")).alias("class_key"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the least doc_id, with all its columns.

    Rows that share that doc_id are told apart by their text. Rows equal in both
    are one document, and stay together. A class without any doc_id keeps one
    row. Null texts all stay.
    """
    classes = find_near_duplicates(docs).filter(F.col("class_key").isNotNull())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    kept = classes.groupBy("class_key").agg(first)
    kept_id, kept_key = free_name(docs, "kept_id"), free_name(docs, "kept_key")
    kept = saved(kept.select(F.col("first.doc_id").alias(kept_id), F.col("first.text_key").alias(kept_key)))
    same = (F.col("doc_id") == F.col(kept_id)) & (F.xxhash64("text") == F.col(kept_key))
    named = docs.filter(F.col("text").isNotNull()).join(kept, same, "left_semi")
    unnamed = docs.filter(F.col("doc_id").isNull() & F.col("text").isNotNull()).dropDuplicates(["text"])
    unnamed = unnamed.join(kept.filter(F.col(kept_id).isNull()), F.xxhash64("text") == F.col(kept_key), "left_semi")
    return named.unionByName(unnamed).unionByName(docs.filter(F.col("text").isNull()))
