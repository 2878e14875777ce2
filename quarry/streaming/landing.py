"""Landing newly arriving retail record files, unchanged, in a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.session import work_dir
from quarry.sources.schemas import RETAIL_COLUMNS
from quarry.sources.tables import stream_table
from quarry.streaming.runner import read_or_empty, run_available


def run_retail_landing(spark: SparkSession, root: str, out_dir: str, max_files: int | None = None) -> str:
    """Watch the retail records folder with the declared all-text schema and
    append each new file's rows to the landing table.  The checkpoint records
    which files were landed, so a restart lands each file exactly once."""
    rows = stream_table(spark, root, "retail_records", max_files)
    out = os.path.join(out_dir, "landed")
    writer = rows.writeStream.format("parquet").outputMode("append")
    run_available(writer, os.path.join(out_dir, "checkpoint_landing"), out)
    return out


def retail_stream_landing(spark: SparkSession, root: str) -> DataFrame:
    out = run_retail_landing(spark, root, work_dir(spark, "retail-landing"))
    return read_or_empty(spark, out, ", ".join(f"{c} string" for c in RETAIL_COLUMNS)).select(*RETAIL_COLUMNS)


# SQL stating the same result (DuckDB dialect), used by the tests: every row, unchanged.
LANDED_ROWS_SQL = "SELECT " + ", ".join(RETAIL_COLUMNS) + " FROM retail_records"
