"""Running a stream until its landed input is processed, each micro-batch stored exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_to_parquet(stream: DataFrame, out: str, name: str) -> None:
    """Append ``stream`` to ``<out>/<name>`` with its checkpoint in ``<out>/_checkpoint``.

    The file sink commits each micro-batch exactly once; ``availableNow`` processes what has
    landed, in bounded batches, and stops. Running again with the same ``out`` resumes.
    """
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", f"{out}/{name}").option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store the result of one micro-batch below ``path``.

    Every attempt writes a folder of its own and is listed once all its files are there. So an attempt that stopped halfway
    never counts, nothing has to be deleted before a replay, and readers see one whole attempt of each batch.
    """
    attempt = uuid.uuid4().hex
    rows.write.parquet(f"{path}/rows/batch_id={batch_id}/attempt={attempt}")
    listed = rows.sparkSession.createDataFrame([(batch_id, attempt)], "batch_id int, attempt string")
    listed.coalesce(1).write.mode("append").parquet(f"{path}/written")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored rows of all micro-batches, followed by their ``batch_id``."""
    written = spark.read.schema("batch_id int, attempt string").parquet(f"{path}/written")
    chosen = written.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    rows = spark.read.schema(f"{schema}, batch_id int, attempt string").parquet(f"{path}/rows")
    return rows.join(chosen, ["batch_id", "attempt"], "left_semi").select(rows.columns).drop("attempt")


def run_batches(stream: DataFrame, out: str, name: str, result: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Store ``result`` of each micro-batch in ``<out>/<name>`` and return all of them; a second call resumes."""
    path = f"{out}/{name}"
    query = (stream.writeStream.foreachBatch(lambda rows, batch_id: write_batch(result(rows), batch_id, path))
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_batches(stream.sparkSession, path, schema)
