"""The tree of shared conversation prefixes, and what storing each prefix once would save.

Every prefix of every conversation gets a name of 128 bits, made from its turns.
Equal names are one node of the tree, which is known from then on by its depth
and its smallest conversation.

Totals over subtrees come from a recursion that cuts the tree at half its depth:
the part above the cut is one tree, and below every cut prefix hangs a forest.
All parts are cut again until they are one turn deep. On the way back, the totals
of each forest are grafted onto the prefix that it hangs from and onto that
prefix's ancestors in the part above. All parts of one size are handled together,
so a tree of depth d takes log2(d) steps, and a node is touched once in each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgate.llm.tables import saved

_NAME = ["depth", "high", "low"]
_CHUNK_IDS = 1 << 16


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth: the prefix's name, the length of its last text, and whether it is the whole."""
    own = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("is_turn")
    )
    roots = conversations.select("conv_id").unionByName(turns.select("conv_id")).distinct().withColumn("is_turn", F.lit(0))
    in_order = Window.partitionBy("conv_id").orderBy("is_turn", F.col("turn").asc_nulls_first(), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        own.unionByName(roots, allowMissingColumns=True)
        .filter(F.col("conv_id").isNotNull())
        .withColumn("depth", F.row_number().over(in_order).cast("long") - 1)
        .withColumn("is_whole", F.lead("is_turn").over(in_order).isNull())
        .withColumn("one", F.xxhash64("depth", "role", "text"))
        .withColumn("other", F.xxhash64(F.lit(1), "depth", "role", "text"))
        .select(
            "conv_id",
            "depth",
            F.bit_xor("one").over(so_far).alias("high"),
            F.bit_xor("other").over(so_far).alias("low"),
            F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
            "is_whole",
        )
    )


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each prefix over its sorted chunks of text, joined by commas; holds no more than a batch."""
    name, digest, done = None, None, []
    for batch in batches:
        names = zip(*(batch.column(x).to_pylist() for x in _NAME))
        for at, chunk in zip(names, batch.column("chunk")):
            if at == name:
                digest.update(b",")
            else:
                done += [] if name is None else [(*name, digest.hexdigest())]
                name, digest = at, hashlib.sha256()
            digest.update(chunk.as_buffer())
        yield _digests(done)
        done = []
    if name is not None:
        yield _digests([(*name, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=[*_NAME, "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """For each prefix that is a whole conversation, the SHA-256 of the ids of all conversations equal to it."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string"))
    return (
        prefixes.filter("is_whole")
        .groupBy(*_NAME, F.floor(F.col("conv_id") / _CHUNK_IDS).alias("part"))
        .agg(F.array_join(ids, ",").alias("chunk"))
        .repartition(*_NAME)
        .sortWithinPartitions(*_NAME, "part")
        .mapInArrow(_hash_in_order, "depth long, high long, low long, ends_sha256 string")
    )


def _add_subtrees(nodes: DataFrame, paths: DataFrame, deepest: int) -> DataFrame:
    """Sum n_leaves and saved_tokens of each node over all nodes below it, by grafting ever taller forests."""
    sums = [F.sum(x).alias(x) for x in ("n_leaves", "saved_tokens")]
    totals = nodes.select("conv_id", "depth", "parent_conv_id", "n_leaves", "saved_tokens")
    height = 1
    while height <= deepest:
        grafts = (
            totals.filter((F.col("depth") % height == 0) & (F.floor(F.col("depth") / height) % 2 == 1))
            .groupBy(F.col("parent_conv_id").alias("path_id"), (F.floor(F.col("depth") / height) - 1).alias("part"))
            .agg(*sums)
        )
        above = paths.select(F.col("conv_id").alias("path_id"), F.floor(F.col("depth") / height).alias("part"), "depth", "node_id")
        gains = grafts.join(above, ["path_id", "part"]).groupBy(F.col("node_id").alias("conv_id"), "depth").agg(*sums)
        both = totals.unionByName(gains, allowMissingColumns=True)
        totals = saved(both.groupBy("conv_id", "depth").agg(F.max("parent_conv_id").alias("parent_conv_id"), *sums))
        height *= 2
    return totals


def build_prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns, with the conversations that share it.

    turns needs conv_id (a whole number), turn, role and text; conversations needs
    conv_id and adds those without turns. Other columns are ignored, and so are
    rows without a conv_id. Turns are ordered by turn, nulls first, then by role
    and text; a missing role or text is empty, and repeated rows are turns of
    their own.

    Returns one row for each node, the root included: conv_id (its smallest
    member), depth, parent_conv_id (null for the root), n_convs (members),
    n_children, n_leaves (childless nodes in its subtree, itself included),
    saved_tokens (characters that its subtree's members repeat) and ends_sha256
    (of the sorted, comma-joined ids of the conversations that end here).
    Without conversations there is no node.
    """
    prefixes = saved(_prefixes(turns, conversations))
    named = saved(
        prefixes.groupBy(*_NAME)
        .agg(F.min("conv_id").alias("node_id"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars"))
        .join(_ends(prefixes), _NAME, "left")
    )
    first_of_a_node = named.select(F.col("node_id").alias("conv_id")).distinct()
    along = Window.partitionBy("conv_id").orderBy("depth")
    paths = saved(
        prefixes.select("conv_id", *_NAME)
        .join(first_of_a_node, "conv_id", "left_semi")
        .join(named, _NAME)
        .withColumn("parent_conv_id", F.lag("node_id").over(along))
        .drop("high", "low")
    )
    nodes = paths.filter("node_id = conv_id")
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    at = ["conv_id", "depth"]
    nodes = saved(
        nodes.join(children, at, "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("n_chars"))
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _add_subtrees(nodes, paths, deepest).select(*at, "n_leaves", "saved_tokens")
    return nodes.drop("n_leaves", "saved_tokens").join(totals, at).select(
        *at,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
