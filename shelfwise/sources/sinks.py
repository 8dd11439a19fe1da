"""Writers: folders of Parquet files and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_folder(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a folder this library owns, replacing a
    previous run's output of the same job, and return the path."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
