"""A running count of every word in text files as they arrive."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.streaming.io import stream_lines
from quarry.streaming.runner import BatchLog, latest_rows, run_available


def run_word_counts(spark: SparkSession, folder: str, out_dir: str, max_files: int | None = None) -> str:
    """Count the words of files in ``folder`` not read before; each batch writes the words it changed.

    Words are lower-cased and separated by Unicode white space.  Running again with
    the same ``out_dir`` goes on where the last run stopped."""
    lines = stream_lines(spark, folder, **({"maxFilesPerTrigger": max_files} if max_files else {}))
    words = lines.select(F.explode(F.split(F.lower("value"), r"\p{IsWhite_Space}+")).alias("word")).where("word <> ''")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    out = posixpath.join(out_dir, "word_counts")
    run_available(counts.writeStream.outputMode("update").foreachBatch(BatchLog(out)), posixpath.join(out_dir, "checkpoint_word_counts"))
    return out


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, out, ["word"], "word string, occurrences long")
