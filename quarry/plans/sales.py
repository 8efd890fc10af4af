"""Sales held in a wide-column export: one row per cell version.

A read sees the newest version of every cell (row_key, family, qualifier). Resolving that
is one aggregation keyed by the cell, whose groups hold only a cell's few versions;
``max_by(value, version)`` picks the newest. Sales are read strictly as 32-bit integers
(no spaces), and row keys with unreadable sales are skipped before any total is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import strict_int
from quarry.session import new_output_path
from quarry.sources.sinks import write_cells
from quarry.sources.tables import read_table


def cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sales_cells").select("row_key", "family", "qualifier", "value", "version")


def scan_family(df: DataFrame, family: str, qualifiers: dict[str, str]) -> DataFrame:
    """One row per row key of ``family`` with the newest value of each named qualifier.

    ``qualifiers`` maps a qualifier to its output column. One grouped aggregation by row key
    resolves versions and pivots the cells at the same time.
    """
    scoped = df.where(F.col("family") == family)
    newest = [F.max_by(F.when(F.col("qualifier") == q, F.col("value")),
                       F.when(F.col("qualifier") == q, F.col("version"))).alias(name)
              for q, name in qualifiers.items()]
    return scoped.groupBy("row_key").agg(*newest)


def decoded_rows(df: DataFrame) -> DataFrame:
    """Family ``cf`` as (row_key, sales, units); rows whose sales is not an integer are skipped."""
    wide = scan_family(df, "cf", {"sales": "sales_text", "units": "units_text"})
    return (wide.select("row_key", strict_int(F.col("sales_text")).alias("sales"),
                        strict_int(F.col("units_text")).alias("units"))
            .where(F.col("sales").isNotNull()))


def daily_totals(df: DataFrame) -> DataFrame:
    """Sales per day, where the day is the row key before the first ``#``."""
    newest = (df.where((F.col("family") == "cf") & (F.col("qualifier") == "sales"))
              .groupBy("row_key").agg(F.max_by("value", "version").alias("value")))
    sales = newest.select("row_key", strict_int(F.col("value")).alias("sales")).where(F.col("sales").isNotNull())
    return sales.groupBy(F.substring_index("row_key", "#", 1).alias("day")) \
        .agg(F.sum("sales").cast("bigint").alias("total"))


def wide_column_rows(spark, root):
    return decoded_rows(cells(spark, root))


def daily_sales_cells(spark, root):
    """Daily totals, stored as cells ``cf:sum`` under the day as row key."""
    totals = daily_totals(cells(spark, root))
    out = new_output_path(spark, "daily_sales_cells")
    write_cells(totals, "day", "cf", {"sum": "total"}, out)
    stored = spark.read.parquet(out)
    return stored.select(F.col("row_key").alias("day"), F.col("value").cast("bigint").alias("total"))


_NEWEST = """
WITH c AS (SELECT DISTINCT row_key, family, qualifier, value, version FROM sales_cells),
n AS (SELECT row_key, family, qualifier, arg_max(value, version) AS value FROM c GROUP BY ALL),
v AS (SELECT *, CASE WHEN regexp_matches(value, '^[+-]?[0-9]+$') THEN try_cast(value AS INTEGER) END AS num FROM n)
"""

WIDE_COLUMN_ROWS_SQL = _NEWEST + """
SELECT row_key, max(num) FILTER (WHERE qualifier = 'sales') AS sales, max(num) FILTER (WHERE qualifier = 'units') AS units
FROM v WHERE family = 'cf' GROUP BY row_key HAVING max(num) FILTER (WHERE qualifier = 'sales') IS NOT NULL"""
DAILY_SALES_CELLS_SQL = _NEWEST + """
SELECT split_part(row_key, '#', 1) AS day, sum(num)::BIGINT AS total FROM v
WHERE family = 'cf' AND qualifier = 'sales' AND num IS NOT NULL GROUP BY 1"""
