"""What senders really deliver: fill rate, value counts and lengths of every snapshot file field."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgate.functions import columns as C
from claimgate.functions import domains as D


def snapshot_profile(current_rows: DataFrame) -> DataFrame:
    """One row per feed and snapshot file field, over RAW rows reduced to current loads.

    Values are compared as written. Rows are first counted per value, so a value
    that most rows share is reduced before the shuffle. Among the most frequent
    values, the first in code point order is the top value.
    """
    rows = current_rows.select(C.feed_of("src_filename").alias("feed"), *[C.nullify(name).alias(name) for name in D.SNAPSHOT_FIELDS])
    values = rows.unpivot("feed", D.SNAPSHOT_FIELDS, "field", "value").groupBy("feed", "field", "value").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    profile = values.groupBy("feed", "field").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).alias("missing_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("rank"), "value"))).alias("top"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )
    return profile.select(
        "feed", "field", "row_count", "missing_count", "distinct_count", F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.rank"), F.lit(0)).alias("top_count"), "min_length", "max_length",
    )
