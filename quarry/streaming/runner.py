"""Running streams over stored tables and reading back their outputs.

Aggregating streams run in update mode and hand each micro-batch's changed
rows to :class:`BatchLog`, which writes them under ``batch_id=<n>``.  A
replayed micro-batch (after a failure or restart) overwrites its own folder,
so output is written exactly once per batch id; readers keep the row of the
highest batch id per key, which is the final value of that key."""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quarry.sources.schemas import SCHEMAS
from quarry.sources.tables import stream_table


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Process everything available now, then stop.  Progress is kept in ``checkpoint``; running again with
    the same checkpoint resumes after the last committed micro-batch, so
    nothing is lost or repeated."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


class BatchLog:
    """foreachBatch sink that writes each micro-batch under ``<path>/batch_id=<n>``.

    A micro-batch with no rows writes nothing."""

    def __init__(self, path: str, transform=None):
        self.path = path
        self.transform = transform

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        out = (self.transform(df) if self.transform else df).persist()
        if not out.isEmpty():
            out.write.mode("overwrite").parquet(os.path.join(self.path, f"batch_id={batch_id}"))
        out.unpersist()


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty frame with ``schema`` when nothing
    has been written there yet (a stream that produced no rows)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The latest logged row per key (highest batch id)."""
    logged = read_or_empty(spark, path, schema + ", batch_id int")
    values = [c for c in logged.columns if c not in keys and c != "batch_id"]
    latest = logged.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


class FirstDeliveries:
    """foreachBatch sink that stores each row once, however often and however late it is delivered.

    New rows go to ``<path>/rows/<batch>``, and their ids to an index that is
    split by day and by a hash of the id.  A batch reads only those parts of the
    index that its own rows fall in, so neither memory nor the time of a batch
    grows with all ids ever seen.  Copies of a row share its id and time.

    A batch that is replayed overwrites what it wrote and ignores its own ids."""

    ID_PARTS = 8

    def __init__(self, path: str, key: str, time_col: str):
        self.path, self.key, self.time_col = path, key, time_col

    def _placed(self, rows: DataFrame) -> DataFrame:
        day = F.floor(F.unix_micros(self.time_col) / 86_400_000_000).cast("int")
        return rows.withColumns({"day": F.coalesce(day, F.lit(-1)), "part": F.pmod(F.xxhash64(self.key), F.lit(self.ID_PARTS)).cast("int")})

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark, columns = df.sparkSession, df.columns
        rows = self._placed(df.dropDuplicates([self.key])).persist()
        touched = rows.groupBy("day").agg(F.collect_set("part")).collect()  # one row per day
        if touched:
            ids = f"{self.path}/ids"
            known = read_or_empty(spark, ids, f"{self.key} long, batch_id int, day int, part int").where(F.col("batch_id") < batch_id)
            known = known.where(reduce(or_, ((F.col("day") == day) & F.col("part").isin(parts) for day, parts in touched)))
            stored = f"{self.path}/rows/{batch_id:09d}"
            rows.join(known.select(self.key), self.key, "left_anti").select(*columns).write.mode("overwrite").parquet(stored)
            new = self._placed(spark.read.parquet(stored)).select(self.key, "day", "part")
            new.repartition("day", "part").write.mode("overwrite").partitionBy("day", "part").parquet(f"{ids}/batch_id={batch_id}")
        rows.unpersist()


def stream_once(spark: SparkSession, root: str, table: str, key: str, time_col: str, out_dir: str, max_files: int | None = None) -> DataFrame:
    """A stream of the table's rows without repeated deliveries of ``key``.

    What has arrived is first stored under ``out_dir``; jobs that share the
    folder share the stored rows.  All of it is committed before the returned
    stream can read it, so a failure in between repeats nothing."""
    arrived = stream_table(spark, root, table, max_files)
    once = f"{out_dir}/{table}_once"
    run_available(arrived.writeStream.foreachBatch(FirstDeliveries(once, key, time_col)), f"{out_dir}/checkpoint_{table}_once")
    reader = spark.readStream.schema(SCHEMAS[table])
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(f"{once}/rows/*")
