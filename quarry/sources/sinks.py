"""Writing results: text pairs, JSON lines, Parquet and wide-column cells.

Every sink takes the target folder from its caller and writes with Spark's own writers,
one file per task, so nothing passes through the driver. The named jobs write below a
fresh folder of the session's shared checkpoint folder (:func:`quarry.session.new_output_path`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]


def write_text_pairs(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """One text line per row: the key, a tab, the value."""
    df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")) \
        .write.mode(mode).text(path)


def write_parquet(df: DataFrame, path: str, columns: Sequence[str] | None = None, mode: str = "errorifexists") -> None:
    """Parquet, optionally of a projection of the columns."""
    (df.select(*columns) if columns else df).write.mode(mode).parquet(path)


def to_cells(df: DataFrame, key: str, family: str, columns: dict[str, str]) -> DataFrame:
    """Result columns as wide-column cells: ``(row_key, family, qualifier, value)``.

    ``columns`` maps each qualifier to the column holding its value; values are stored as text.
    """
    return (df.select(F.col(key).cast("string").alias("row_key"),
                      *[F.col(c).cast("string").alias(q) for q, c in columns.items()])
            .unpivot("row_key", list(columns), "qualifier", "value")
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def write_cells(df: DataFrame, key: str, family: str, columns: dict[str, str], path: str,
                mode: str = "errorifexists") -> None:
    """Store result columns as cells under a row key in a Parquet cell table."""
    to_cells(df, key, family, columns).write.mode(mode).parquet(path)


def to_topic_messages(df: DataFrame, key: str, value: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows as broker messages: no message key and a ``key,value`` text payload, after the columns to ``keep``."""
    return df.select(*keep, F.lit(None).cast("string").alias("key"),
                     F.concat_ws(",", F.col(key).cast("string"), F.col(value).cast("string")).alias("value"))


def publish_messages(df: DataFrame, key: str, value: str, path: str | None = None,
                     kafka_options: dict[str, str] | None = None, keep: Sequence[str] = ()) -> None:
    """Publish rows as ``key,value`` messages: to Kafka when options are given, else to files.

    Files also hold the columns to ``keep``, for which a broker's messages have no place.
    """
    messages = to_topic_messages(df, key, value, keep)
    if kafka_options:
        messages.drop(*keep).write.format("kafka").options(**kafka_options).save()
    elif path:
        messages.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError("give a path or Kafka options")


def document_json(created_at: str = "created_at") -> Column:
    """A stored document as JSON text, with its time as epoch-millisecond text."""
    return F.to_json(F.struct(
        F.unix_millis(F.col(created_at)).cast("string").alias("created_at"), F.col("text"), F.col("sentiment"),
        F.col("sentiment_int"), F.col("price")))
