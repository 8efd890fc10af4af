"""Readers for raw files: text lines, JSON, delimited text, item catalogs and positional sets.

All readers are lazy Spark scans; nothing is read on the driver. Line numbering in file
order (:func:`number_file_lines`) works per file split, so it scales with the number of
tasks instead of running one window over every line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numbers import trimmed_int32
from quarry.sources.records import infer_json_schema, parse_json_records


def read_text_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every line of the text files at ``path`` (a file, a folder or a list) as ``value``."""
    return spark.read.text(path)


def read_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines with the schema inferred by Spark's JSON reader (one scan over a sample)."""
    return spark.read.option("samplingRatio", str(sampling_ratio)).json(path)


def parse_json_strings(df: DataFrame, id_col: str, column: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Parse a column of JSON objects; with no schema, infer it from all the strings first."""
    if schema is None:
        schema = infer_json_schema(df, column)
    if isinstance(schema, str):
        schema = T.DataType.fromDDL(schema)
    return parse_json_records(df, id_col, column, schema)


def read_runtime_schema(spark: SparkSession, path: str, names: str, sep: str = ",", quoted: bool = False) -> DataFrame:
    """Delimited records whose columns are named at run time by a space-separated list.

    Every column is a nullable string. By default a record is a line and quotes are ordinary characters. With ``quoted``
    a field in double quotes may hold separators, line breaks and doubled quotes; an empty field is then null and a pair
    of quotes the empty text. Such files cannot be split, so large inputs should come in many of them.
    """
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names.split(" ") if n])
    reader = spark.read.schema(schema).option("sep", sep)
    if not quoted:
        return reader.option("quote", "").csv(path)
    # Fields without any character read as the null value, which no written field may equal.
    return reader.options(quote='"', escape='"', multiLine=True, lineSep="\n", emptyValue="", nullValue="\x00",
                          maxCharsPerColumn=-1).csv(path)


def read_delimited_typed(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``name, age`` lines: the second field trimmed and read as an integer, null if not one."""
    raw = read_runtime_schema(spark, path, "name age", sep)
    return raw.select("name", trimmed_int32(F.col("age")).alias("age"))


def read_item_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``id, title, artist`` items, each with an empty tag set."""
    schema = "id string, title string, artist string"
    raw = spark.read.schema(schema).option("sep", "\t").option("quote", "").csv(path)
    return raw.select(F.col("id").try_cast("bigint").alias("id"), "title", "artist",
                      F.array().cast("array<string>").alias("tags")).where(F.col("id").isNotNull())


def number_file_lines(spark: SparkSession, path: str | Sequence[str], base: int = 1,
                      line_sep: str | None = None) -> DataFrame:
    """``(line_no, value)``: every line numbered consecutively from ``base`` in file order.

    Files are taken in path order, then by position. Spark packs file splits into tasks by
    size, so a task-level row id alone is not file order; but a split is read by one task
    from start to end, so its lines carry consecutive row ids. A line's rank in its split
    is its row id minus the split's first row id, and the line counts of all earlier
    splits give the split's first number. Only a table with one row per split (first id,
    line count, offset) is aggregated and joined back; the lines themselves are never
    shuffled. ``line_sep`` fixes the line separator (by default LF, CR and CRLF end a line).
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    lines = reader.text(path).select(
        "value", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_block_start").alias("_s"),
        F.monotonically_increasing_id().alias("_m"))
    splits = lines.groupBy("_f", "_s").agg(F.min("_m").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # One row per file split, ordered on one task: bounded by the number of splits.
    offsets = splits.select("_f", "_s", "_first", F.coalesce(F.sum("_n").over(
        Window.orderBy("_f", "_s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_o"))
    return (lines.join(offsets, ["_f", "_s"])
            .select((F.col("_o") + F.col("_m") - F.col("_first") + base).cast("bigint").alias("line_no"), "value"))


def read_positional_sets(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """``(id, tag_ids)``: line n (from 0) holds the space-separated ids of item n, ``#`` for none."""
    numbered = number_file_lines(spark, path, base=0, line_sep=line_sep)
    ids = F.when(F.col("value") == "#", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.filter(F.split("value", " ", -1), lambda t: t != "")))
    return numbered.select(F.col("line_no").alias("id"), ids.alias("tag_ids"))


def read_dictionary_lines(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """``(line_no, line)`` of an ``id, name`` dictionary file, numbered from 0 in file order."""
    return number_file_lines(spark, path, base=0, line_sep=line_sep).select(F.col("line_no").cast("int").alias("line_no"),
                                                        F.col("value").alias("line"))
