"""An n-gram language model in a log-frequency Bloom filter.

The counts of words and word pairs are quantised to powers of two. An n-gram of
level q enters the filter q times, as (n-gram, 1) to (n-gram, q); its level is
read back by probing 1, 2, ... until a probe fails. The filter is sized by the
corpus's histogram to hold every n-gram, and goes to every task. Where it would
outgrow a broadcast, it holds all words and the frequent pairs. The other pairs
fill a second filter that stays in parts: the texts' tokens that need it are sent
to its parts in a few bytes each, and their scores are summed for each text.

A word's probability mixes its share after the word before it with its share
among all words. Beside the model's score, the exact unigram baseline is
computed: frequent words from a bounded table in the tasks, all others by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.llm.tables import saved, slices, stored, text_key
from claimgate.llm.words import SPACED, hash_words, join_hashes, mix

#: Most bits of the filter that goes to the tasks (256 MB).
MAX_FILTER_BITS = 1 << 31
PROBES = 4
#: Filter bits for each entry; one probe sequence in about 200 then finds an n-gram that was never added.
BITS_PER_ENTRY = 12
PAIR_SHARE = 0.3
#: Most words whose exact count is sent to the tasks.
FREQUENT_WORDS = 1 << 20

_END = np.uint64(0x5851F42D4C957F2D)
#: Parts of the filter, by the first bits of the n-gram's hash.
_SEGMENTS_LOG2 = 12
#: Parts of the second filter; each is some segments, and is looked up in one go.
_PARTS_LOG2 = 10
#: The bits of a pair's hash that the second filter uses; the others are not worth sending.
_SENT_BITS = np.uint64(0xFFFFFFFFFFFF0000)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, of each token with the one before it, and the first place of each text.

    Every text has its words, A-Z in lower case, and one end. A text starts after an end.
    """
    words = hash_words(texts, SPACED, lower=True)
    tokens = np.insert(words.hashes, words.bounds[1:], _END)
    pairs = join_hashes(np.append(_END, tokens), 2)
    return tokens, pairs, words.bounds + np.arange(len(words.bounds))


def _count(take_pairs: bool) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 8 << 20):
            grams, counts = np.unique(_tokens(part.column("text"))[int(take_pairs)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], names=["gram", "n"])

    return scan


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in texts: gram (a hash) and n."""
    return texts.select("text").mapInArrow(_count(False), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _level():
    """The quantised count: 1 for 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return (F.floor(F.log2("n") + 1e-9) + 1).cast("int")


def _count_of_level(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for; 0 for an n-gram that is not in the filter."""
    return np.where(level > 1, 1.44 * 2.0 ** (level - 1.0), level)


def _zip(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers, compressed byte by byte: first all lowest bytes of a column, then the next ones."""
    planes = [column.view(np.uint8).reshape(len(column), -1).T.tobytes() for column in columns]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def _unzip(zipped: bytes, count: int, *kinds: type) -> list[np.ndarray]:
    sizes = [np.dtype(kind).itemsize for kind in kinds]
    planes = np.frombuffer(pa.decompress(zipped, count * sum(sizes), codec="zstd"), dtype=np.uint8).reshape(-1, count)
    ends = np.cumsum(sizes)
    return [np.ascontiguousarray(planes[end - size : end].T).view(kind)[:, 0] for end, size, kind in zip(ends, sizes, kinds)]


def _shrink(grams: np.ndarray) -> bytes:
    """Hashes as the steps between them in order, which have fewer bits."""
    return _zip(np.diff(np.sort(grams), prepend=np.uint64(0)))


def _expand(shrunk: bytes, count: int) -> np.ndarray:
    return np.cumsum(_unzip(shrunk, count, np.uint64)[0], dtype=np.uint64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a level and all n-grams of a batch that have it, in few bytes each."""
    for batch in batches:
        grams, levels = batch.column("gram").to_numpy().view(np.uint64), batch.column("level").to_numpy()
        found, counts = np.unique(levels, return_counts=True)
        packed = [_shrink(grams[levels == level]) for level in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(counts), pa.array(packed, pa.binary())], names=["level", "count", "grams"]
        )


def _packed(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Each level of a batch of packed rows, with its n-grams."""
    for level, count, grams in zip(*(batch.column(name).to_pylist() for name in ("level", "count", "grams"))):
        yield level, _expand(grams, count)


def _by_segment(grams: DataFrame) -> DataFrame:
    return grams.withColumn("segment", F.shiftrightunsigned("gram", 64 - _SEGMENTS_LOG2)).repartition("segment")


def _level_grams(training: DataFrame, words: DataFrame) -> DataFrame:
    """The level of every word and pair, packed; a segment's n-grams lie in one partition."""
    counted = training.select("text").mapInArrow(_count(True), "gram long, n long").unionByName(words)
    counted = _by_segment(counted)
    grams = counted.groupBy("segment", "gram").agg(F.sum("n").alias("n")).select("gram", _level().alias("level"))
    return saved(grams.mapInArrow(_pack, "level int, count long, grams binary"))


def _places(grams: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The filter bits of an n-gram at a level; all lie in the n-gram's segment of `size` bits."""
    start = (grams >> np.uint64(64 - _SEGMENTS_LOG2)) * np.uint64(size)
    value = mix(grams + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    low, step = value & np.uint64(0xFFFFFFFF), value >> np.uint64(32) | np.uint64(1)
    for probe in range(PROBES):
        yield start + ((low + np.uint64(probe) * step & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32))


def _probe(bits: np.ndarray, size: int, grams: np.ndarray, start: int = 0) -> np.ndarray:
    """The levels of n-grams, by probing level after level until one is missing; `bits` starts at the filter's bit `start`."""
    level = np.zeros(len(grams), dtype=np.int64)
    active = np.arange(len(grams))
    while len(active):
        found = np.ones(len(active), dtype=bool)
        for place in _places(grams[active], int(level[active[0]]) + 1, size):
            place -= np.uint64(start)
            found &= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        active = active[found]
        level[active] += 1
    return level


def _fill(size: int, used: np.uint64 = ~np.uint64(0)) -> Callable:
    """Set the bits of all n-grams of a partition, and return its segments; a task holds no other part of the filter."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.full(1 << _SEGMENTS_LOG2, -1, dtype=np.int64)
        bits = np.zeros(0, dtype=np.uint8)
        for batch in batches:
            for most, grams in _packed(batch):
                segment = (grams >> np.uint64(64 - _SEGMENTS_LOG2)).astype(np.int64)
                fresh = np.unique(segment[slots[segment] < 0])
                if len(fresh):
                    slots[fresh] = slots.max() + 1 + np.arange(len(fresh))
                    bits = np.append(bits, np.zeros(len(fresh) * size // 8, dtype=np.uint8))
                moved = (slots[segment] - segment) * size
                for level in range(1, most + 1):
                    for place in _places(grams & used, level, size):
                        place = place.astype(np.int64) + moved
                        np.bitwise_or.at(bits, place >> 3, np.uint8(1) << (place & 7).astype(np.uint8))
        for number in np.flatnonzero(slots >= 0).tolist():
            at = int(slots[number]) * size // 8
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([bits[at : at + size // 8].tobytes()], pa.binary())], names=["segment", "bits"]
            )

    return scan


def _log_probability(pair: np.ndarray, word: np.ndarray, before: np.ndarray, total: float) -> np.ndarray:
    """log10 of a token's smoothed probability after the token before it, from the levels of the pair and of both tokens."""
    after = np.minimum(1.0, _count_of_level(pair) / np.maximum(_count_of_level(before), 1))
    return np.log10(PAIR_SHARE * after + (1 - PAIR_SHARE) * (_count_of_level(word) + 1) / total)


class FrequencyFilter:
    """The filter's bits, and what is needed to turn levels into probabilities."""

    def __init__(self, words: DataFrame, grams: DataFrame):
        levels = grams.groupBy("level").agg(F.sum("count").alias("count")).collect()
        levels = {row["level"]: row["count"] for row in levels}
        by_level = {row["level"]: row["count"] for row in words.groupBy(_level().alias("level")).count().collect()}

        def bits() -> int:
            kept = sum(level * count for level, count in levels.items() if level >= self.least)
            return BITS_PER_ENTRY * (kept + sum(level * count for level, count in by_level.items() if level < self.least))

        #: The least level of the pairs that the filter holds; 1 if it holds all of them.
        self.least = 1
        while bits() > MAX_FILTER_BITS and self.least <= max(levels):
            self.least += 1
        #: Bits of a segment, in whole bytes; the last summand is for small corpora, whose segments fill unevenly.
        self.size = (bits() >> _SEGMENTS_LOG2) // 8 * 8 + 1024
        others = sum(level * count for level, count in levels.items() if level < self.least)
        #: Bits of a segment of the second filter.
        self.others_size = (BITS_PER_ENTRY * others >> _SEGMENTS_LOG2) // 8 * 8 + 1024
        kept = grams.filter(F.col("level") >= self.least)
        if self.least > 1:
            rare_words = _by_segment(words.select("gram", _level().alias("level")).filter(F.col("level") < self.least))
            kept = kept.unionByName(rare_words.mapInArrow(_pack, "level int, count long, grams binary"))
        filled = saved(kept.mapInArrow(_fill(self.size), "segment long, bits binary"))
        self.bits = np.zeros((self.size << _SEGMENTS_LOG2) // 8, dtype=np.uint8)
        for row in filled.toLocalIterator():
            at = row["segment"] * self.size // 8
            self.bits[at : at + self.size // 8] |= np.frombuffer(row["bits"], dtype=np.uint8)
        self.total = sum(count * (float(_count_of_level(np.array(level))) + 1) for level, count in by_level.items()) + 1

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Quantised counts, or 0 for n-grams that the filter does not hold."""
        distinct, at = np.unique(grams, return_inverse=True)
        return _probe(self.bits, self.size, distinct)[at]

    def log_probabilities(self, tokens: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """log10 of each token's smoothed probability after the token before it.

        Tokens whose pair may be in the second filter get 0; their places are
        returned, with the levels of the token and of the one before it.
        """
        word = self.levels(tokens)
        before = np.append(self.levels(np.array([_END])), word[:-1])
        pair = self.levels(pairs)
        score = _log_probability(pair, word, before, self.total)
        others = np.flatnonzero(pair < self.least) if self.least > 1 else np.zeros(0, dtype=np.int64)
        score[others] = 0
        return score, others, word[others].astype(np.uint8), before[others].astype(np.uint8)


_ASKED = pa.list_(pa.struct({"part": pa.int32(), "count": pa.int32(), "pairs": pa.binary(), "tokens": pa.binary()}))


def _ask(pairs: np.ndarray, texts: np.ndarray, word: np.ndarray, before: np.ndarray) -> list[dict]:
    """Tokens for the second filter, one item for each of its parts: their pairs, texts and levels."""
    part = (pairs >> np.uint64(64 - _PARTS_LOG2)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    asked = []
    for number, tokens in zip(found.tolist(), np.split(order, starts[1:])):
        steps = np.diff(texts[tokens], prepend=0).astype(np.uint32)
        # The lowest bytes of a hash are not sent.
        sent = np.ascontiguousarray((pairs[tokens] & _SENT_BITS).view(np.uint8).reshape(-1, 8)[:, 2:])
        columns = _zip(steps, word[tokens], before[tokens])
        asked.append({"part": number, "count": len(tokens), "pairs": _zip(sent), "tokens": columns})
    return asked


def _look_up(size: int) -> Callable:
    """Replace the pairs asked for by their levels; rows come part by part, and a part's own bits come first."""
    segments = 1 << _SEGMENTS_LOG2 - _PARTS_LOG2

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bits = -1, np.zeros(0, dtype=np.uint8)
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["part"] != current:
                    current, bits = row["part"], np.zeros(segments * size // 8, dtype=np.uint8)
                if row["bits"] is not None:
                    at = row["segment"] % segments * size // 8
                    bits[at : at + size // 8] |= np.frombuffer(row["bits"], dtype=np.uint8)
                    continue
                pairs = np.zeros((row["count"], 8), dtype=np.uint8)
                pairs[:, 2:] = np.frombuffer(pa.decompress(row["pairs"], 6 * row["count"], codec="zstd"), np.uint8).reshape(6, -1).T
                levels = _probe(bits, size, pairs.view(np.uint64)[:, 0], current * segments * size)
                found.append((row["slice"], row["count"], _zip(levels.astype(np.uint8)), row["tokens"]))
            if found:
                columns = [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["slice", "count", "levels", "tokens"])

    return scan


def _sum_up(total: float) -> Callable:
    """Sum the scores of each text's tokens; rows come slice by slice."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            columns = [pa.array(np.full(len(sums), current)), pa.array(np.arange(len(sums))), pa.array(sums)]
            return pa.RecordBatch.from_arrays(columns, names=["slice", "place", "others_score"])

        current, sums = -1, np.zeros(0)
        for batch in batches:
            for row in batch.to_pylist():
                if row["slice"] != current:
                    if len(sums):
                        yield result()
                    current, sums = row["slice"], np.zeros(0)
                steps, word, before = _unzip(row["tokens"], row["count"], np.uint32, np.uint8, np.uint8)
                pair = _unzip(row["levels"], row["count"], np.uint8)[0]
                scores = _log_probability(*(x.astype(np.int64) for x in (pair, word, before)), total)
                found = np.bincount(np.cumsum(steps), scores, minlength=len(sums))
                found[: len(sums)] += sums
                sums = found
        if len(sums):
            yield result()

    return scan


def _other_scores(scored: DataFrame, grams: DataFrame, model: FrequencyFilter) -> DataFrame:
    """Sum, for each text, the scores of the tokens whose pair is not in the filter that goes to every task."""
    size = model.others_size
    filled = grams.filter(F.col("level") < model.least).mapInArrow(_fill(size, _SENT_BITS), "segment long, bits binary")
    part = F.shiftright("segment", _SEGMENTS_LOG2 - _PARTS_LOG2).cast("int").alias("part")
    rows = filled.select(part, "*").unionByName(scored.select("slice", F.inline("asked")), allowMissingColumns=True)
    rows = rows.repartition("part").sortWithinPartitions("part", F.asc_nulls_first("slice"))
    found = rows.mapInArrow(_look_up(size), "slice long, count int, levels binary, tokens binary")
    found = found.repartition("slice").sortWithinPartitions("slice")
    return found.mapInArrow(_sum_up(model.total), "slice long, place long, others_score double")


def _score(model: FrequencyFilter, grams: np.ndarray, counts: np.ndarray, total: float) -> Callable:
    """Sum each text's model score and the exact baseline of its frequent words; list the others.

    The first text of a slice has the tokens of all its texts that need the second filter.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(slices(batches), first):
            tokens, pairs, bounds = _tokens(part.column("text"))
            scores, asked, *levels = model.log_probabilities(tokens, pairs)
            asked = _ask(pairs[asked], np.searchsorted(bounds, asked, side="right") - 1, *levels)
            sums = np.add.reduceat(scores, bounds[:-1]) if len(part) else np.zeros(0)
            place = np.minimum(np.searchsorted(grams, tokens), max(0, len(grams) - 1))
            known = grams[place] == tokens if len(grams) else np.zeros(len(tokens), dtype=bool)
            base = np.where(known, np.log10((counts[place] + 1) / total) if len(grams) else 0.0, 0.0)
            others = np.flatnonzero(~known)
            ends = pa.array(np.searchsorted(others, bounds).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_key"),
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(known.astype(np.int64), bounds[:-1]) if len(part) else np.zeros(0, np.int64)),
                    pa.array(np.add.reduceat(base, bounds[:-1]) if len(part) else np.zeros(0)),
                    pa.array(sums),
                    pa.ListArray.from_arrays(ends, pa.array(tokens[others].view(np.int64))),
                    pa.array(np.full(len(part), number)),
                    pa.array(np.arange(len(part))),
                    pa.array([asked] + [None] * (len(part) - 1), _ASKED),
                ],
                names=["doc_id", "text_key", "n_tokens", "n_frequent", "frequent_base", "score", "rare", "slice", "place", "asked"],
            )

    return scan


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score each text with a model of the training texts.

    docs needs doc_id and text, training needs text. Texts are read whole; a
    null text counts as empty, and is scored for its end alone. Returns one row
    per document row: doc_id, text_key, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (log10 probability by add-one unigrams)
    and score (log10 probability by the model). Without training texts, every
    token is unknown.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    words = stored(count_words(training), "word-counts")
    levelled = _level_grams(training, words)
    model = FrequencyFilter(words, levelled)
    levels = sorted(words.groupBy(_level().alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect(), reverse=True)
    train_tokens, distinct = sum(row["n"] for row in levels), sum(row["words"] for row in levels)
    total = float(train_tokens + distinct + 1)
    lowest, listed = 64, 0
    for row in levels:
        listed += row["words"]
        if listed > FREQUENT_WORDS:
            break
        lowest = row["level"]
    frequent = words.filter(_level() >= lowest).toArrow()
    grams, counts = frequent["gram"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(grams)
    scored = stored(
        docs.select("doc_id", text_key(), "text").mapInArrow(
            _score(model, grams[order], counts[order], total),
            f"doc_id {kind}, text_key long, n_tokens long, n_frequent long, frequent_base double, score double, "
            "rare array<long>, slice long, place long, asked array<struct<part: int, count: int, pairs: binary, tokens: binary>>",
        ),
        "text-scores",
    )
    rest = (
        scored.dropDuplicates(["doc_id", "text_key"])
        .select("doc_id", "text_key", F.explode("rare").alias("gram"))
        .join(words, "gram", "left")
        .groupBy(F.col("doc_id").alias("rare_id"), F.col("text_key").alias("rare_key"))
        .agg(
            F.count("n").alias("n_rare"),
            F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / total)).alias("rare_base"),
        )
    )
    same = F.col("doc_id").eqNullSafe(F.col("rare_id")) & (F.col("text_key") == F.col("rare_key"))
    scores = scored.join(rest, same, "left")
    if model.least > 1:
        others = _other_scores(scored, levelled, model)
        scores = scores.join(others, ["slice", "place"], "left").withColumn("score", F.col("score") + F.coalesce("others_score", F.lit(0.0)))
    return scores.select(
        "doc_id",
        "text_key",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )
