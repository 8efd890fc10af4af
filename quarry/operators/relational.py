"""Small relational building blocks: named views queried in SQL, schema binding, labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name ``df`` as a session view, replacing an earlier view of that name, and run ``sql``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def query_global_view(df: DataFrame, name: str, sql: str, session: SparkSession | None = None) -> DataFrame:
    """Register ``df`` as a global view and run ``sql`` from another session.

    Global views live in the ``global_temp`` database, which ``sql`` must name.
    """
    df.createOrReplaceGlobalTempView(name)
    other = session or df.sparkSession.newSession()
    return other.sql(sql)


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Bind the columns of ``df`` by name to ``schema``, reordering and casting them."""
    if isinstance(schema, str):
        schema = T.DataType.fromDDL(schema)
    return df.to(schema)


def label(template: str, *columns: str | Column) -> Column:
    """Text built from a ``%s`` template; a null value prints as ``null``."""
    return F.format_string(template, *columns)


def with_default(left: DataFrame, right: DataFrame, on: str, defaults: dict[str, object]) -> DataFrame:
    """Left equi-join with a fallback value for the right-side columns of unmatched rows."""
    joined = left.join(right, on, "left")
    for name, value in defaults.items():
        joined = joined.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
    return joined
