"""Looking at stored folders and files through Spark's file systems, so that any path Spark can read works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    files, found = _located(spark, path)
    return files.exists(found)


def is_single_file(spark: SparkSession, path: str) -> bool:
    files, found = _located(spark, path)
    return files.exists(found) and files.getFileStatus(found).isFile()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if there is no such folder."""
    files, found = _located(spark, folder)
    return [entry.getPath().getName() for entry in files.listStatus(found)] if files.exists(found) else []


def order_files(spark: SparkSession, folder: str, rank) -> None:
    """Give the files in the subfolders of ``folder`` times, a second apart, in the order of ``rank`` of the subfolder's name."""
    files, found = _located(spark, folder)
    parts = [part.getPath() for part in files.listStatus(found) if part.isDirectory() and "=" in part.getPath().getName()]
    for second, part in enumerate(sorted(parts, key=lambda p: rank(p.getName())), 1):
        for entry in files.listStatus(part):
            files.setTimes(entry.getPath(), second * 1000, -1)
