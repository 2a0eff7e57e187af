"""Writers for snapshot files and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write a result table and return it read back, so later steps start from the
    written files instead of recomputing the plan (this also cuts lineage)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.schema(df.schema).options(header="true", escape='"', multiLine="true")
    return reader.load(path)


def write_snapshots(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write snapshot lines; the frame must already carry its ``row_label`` column first."""
    if df.columns[0] != "row_label":
        raise ValueError("snapshot lines are written with row_label as the first column")
    return write_table(df, path, fmt)
