"""Reading the input tables: one Parquet file (or folder) per table below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root``. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))
