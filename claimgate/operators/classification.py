"""Column sensitivity classes of the snapshot file, as a report and as column metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimgate.functions import domains as D

SENSITIVITY_KEY = "sensitivity"


def classified_columns(spark: SparkSession, columns: list[str] | None = None) -> DataFrame:
    """One row per snapshot file field, in file order, with its declared class (or NULL).

    Lineage columns are not file fields and are not listed.
    """
    present = set(columns) if columns is not None else set(D.SNAPSHOT_FIELDS)
    rows = [
        (name, i + 1, D.COLUMN_CLASSIFICATION.get(name))
        for i, name in enumerate(D.SNAPSHOT_FIELDS)
        if name in present
    ]
    return spark.createDataFrame(rows, "column_name string, position int, sensitivity string")


def with_classification(df: DataFrame) -> DataFrame:
    """Attach each declared class to the column's metadata, so writers carry it along."""
    out = df
    for name, cls in D.COLUMN_CLASSIFICATION.items():
        if cls not in D.PII_CLASSES:
            raise ValueError(f"unknown sensitivity class {cls!r} for {name}")
        if name in df.columns:
            out = out.withMetadata(name, {SENSITIVITY_KEY: cls})
    return out


def column_classes(df: DataFrame) -> dict[str, str]:
    """The classes stored in a frame's column metadata."""
    return {f.name: f.metadata[SENSITIVITY_KEY] for f in df.schema.fields if SENSITIVITY_KEY in f.metadata}
