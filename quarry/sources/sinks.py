"""Writing results: tables, CSV exports and one-row reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_predictions_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """CSV with a header row.  ``single_file`` funnels the result through one
    task, so it is for small outputs only."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
    return path
