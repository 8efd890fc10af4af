"""Outputs that are replaced, as a whole or in parts, while others read them.

Files are never changed or deleted. Each write takes a new folder; once all its files are there, one more small file lists
which parts (buckets) of the output the folder holds from now on. Readers look up the newest folder of every bucket, so they
see a write either whole or not at all, and a write that stopped halfway is never listed. Older folders stay readable until
an administrator removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTED = "version long, bucket long, folder string"


def listed(spark: SparkSession, path: str) -> DataFrame:
    """What has been written below ``path``: one row per version and bucket."""
    spark.createDataFrame([], LISTED).write.mode("ignore").parquet(f"{path}/listed")
    return spark.read.schema(LISTED).parquet(f"{path}/listed")


def _list(spark: SparkSession, path: str, version: int, buckets: Iterable[int], folder: str) -> None:
    rows = spark.createDataFrame([(version, bucket, folder) for bucket in buckets], LISTED)
    rows.coalesce(1).write.mode("append").parquet(f"{path}/listed")


def replace_output(rows: DataFrame, path: str, file_format: str = "parquet") -> str:
    """Write ``rows`` as the new content of ``path`` and return the folder that holds it."""
    spark, folder = rows.sparkSession, f"{path}/rows/{uuid.uuid4().hex}"
    rows.write.format(file_format).save(folder)
    newest = listed(spark, path).agg(F.max("version")).first()[0]
    _list(spark, path, 0 if newest is None else newest + 1, [0], folder)
    return folder


def replace_buckets(rows: DataFrame, path: str, version: int) -> None:
    """Replace the buckets that ``rows`` (with a column ``bucket``) belong to; all others stay as they are.

    Writing a version again replaces its first attempt.
    """
    spark, folder = rows.sparkSession, f"{path}/rows/{version}-{uuid.uuid4().hex}"
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder).select("bucket").distinct().collect()
    _list(spark, path, version, [r["bucket"] for r in written], folder)


def newest_folders(spark: SparkSession, path: str, before: int | None = None) -> dict[int, str]:
    """The folder that holds each bucket, or held it before version ``before``."""
    rows = listed(spark, path) if before is None else listed(spark, path).where(F.col("version") < before)
    newest = rows.groupBy("bucket").agg(F.max(F.struct("version", "folder")).alias("at"))
    return {r["bucket"]: r["at"]["folder"] for r in newest.collect()}


def read_output(spark: SparkSession, path: str, schema: str, file_format: str = "parquet") -> DataFrame:
    """The rows written last by ``replace_output``; none if nothing was."""
    folders = list(newest_folders(spark, path).values())
    return spark.read.schema(schema).format(file_format).load(folders) if folders else spark.createDataFrame([], schema)


def read_buckets(spark: SparkSession, path: str, schema: str, buckets: Iterable[int] | None = None,
                 before: int | None = None) -> DataFrame:
    """The current rows of all ``buckets`` or of those named, or what they were before version ``before``."""
    folders = newest_folders(spark, path, before)
    wanted = folders.keys() if buckets is None else folders.keys() & set(buckets)
    paths = [f"{folders[b]}/bucket={b}" for b in sorted(wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
