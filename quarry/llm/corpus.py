"""What the corpus operators share: reading tables, tokenizer files, word patterns, stored steps."""

from __future__ import annotations

import gc
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, materialize

#: A word is a run of anything but space, tab, line breaks, vertical tab and form feed.
WORD_BREAK = "[\\x20\\x09-\\x0D]+"


def read_corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(sf_dir, f"{name}.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def whole_text(column: str = "text") -> Column:
    """The text, with null as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def held_out(divisor: int, remainder: int, key: str = "doc_id") -> Column:
    """Whether crc32 of the key as text leaves this remainder; a null key is never held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back."""
    return materialize(df, name)


@contextmanager
def stored_for_now(df: DataFrame, name: str, **options: str) -> Iterator[DataFrame]:
    """Like ``stored``, but the table is deleted at the end of the block that uses it; ``options`` are the Parquet writer's."""
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.options(**options).parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    They go when the driver collects its garbage, which may be long after a
    large step whose result is already stored."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
