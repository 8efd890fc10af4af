"""Hourly page-count lines: ``yyyyMMdd-HH0000 project page views bytes``.

Lines are split at every single space, so a doubled space makes an empty field and moves
the later ones. Numeric fields are read strictly; a dirty field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import space_pieces
from quarry.operators.topk import top_k_per_group
from quarry.session import new_output_path
from quarry.sources.sinks import publish_messages
from quarry.sources.records import digits_int, field
from quarry.sources.tables import read_table


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_views").select("line_id", "line")


def records(df: DataFrame) -> DataFrame:
    """Typed records by field position: stamp, project, page, views, bytes."""
    parts = space_pieces("line")
    return df.select(
        "line_id", field(parts, 1).alias("stamp"), field(parts, 2).alias("project"),
        field(parts, 3).alias("page"), digits_int(field(parts, 4)).alias("views"),
        digits_int(field(parts, 5), "bigint").alias("bytes"))


def line_counts(df: DataFrame, project: str = "en") -> DataFrame:
    """All lines and those whose second field is exactly ``project``."""
    return df.agg(F.count(F.lit(1)).alias("n_lines"),
                  F.count_if(F.coalesce(field(space_pieces("line"), 2) == project, F.lit(False))).alias("n_en"))


def views_by_day(df: DataFrame, project: str = "en") -> DataFrame:
    """Views of one project per ``yyyyMMdd``; lines with unreadable views are skipped."""
    parts = space_pieces("line")
    kept = df.select(field(parts, 1).alias("stamp"), field(parts, 2).alias("project"),
                     digits_int(field(parts, 4)).alias("views")) \
        .where((F.col("project") == project) & F.col("views").isNotNull())
    return kept.groupBy(F.substring("stamp", 1, 8).alias("day")).agg(F.sum("views").cast("bigint").alias("views"))


def trending(df: DataFrame, project: str = "en", k: int = 10) -> DataFrame:
    """The ``k`` pages of each day whose views grew most since the calendar day before.

    Each day's views count for the day itself and against the next one, so growth is one grouped sum, without a join of
    the pages with themselves.
    """
    stamp = F.substring("stamp", 1, 8)
    day = F.when(stamp.rlike("^[0-9]{8}$"), F.try_to_timestamp(stamp, F.lit("yyyyMMdd")).cast("date"))
    views = (records(df).where((F.col("project") == project) & F.col("views").isNotNull())
             .select(day.alias("day"), "page", "views").where("day IS NOT NULL")
             .groupBy("day", "page").agg(F.sum("views").alias("views")))
    sides = F.array(F.struct("day", F.col("views"), F.col("views").alias("growth")),
                    F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("bigint").alias("views"),
                             (-F.col("views")).alias("growth")))
    grown = (views.select("page", F.explode(sides).alias("side")).groupBy("side.day", "page")
             .agg(F.sum("side.views").alias("views"), F.sum("side.growth").alias("growth")).where("growth > 0"))
    comparable = views.select(F.date_add("day", 1).alias("day")).distinct()
    top = top_k_per_group(grown.join(comparable, "day", "left_semi"), ["day"], [F.desc("growth"), F.asc("page")], k, "position")
    return top.select(F.date_format("day", "yyyyMMdd").alias("day"), "position", "page", "views", "growth")


def project_messages(df: DataFrame) -> DataFrame:
    """Views per stamp and project; projects that a ``key,value`` payload cannot hold are left out."""
    kept = records(df).where("views IS NOT NULL AND project <> '' AND NOT contains(project, ',')")
    return kept.groupBy("stamp", "project").agg(F.sum("views").cast("bigint").alias("views"))


def trending_pages(spark, root):
    return trending(lines(spark, root))


def pageview_messages(spark, root):
    """Publish the hourly views of each project as messages and return them as read back."""
    topic = new_output_path(spark, "pageview_messages")
    publish_messages(project_messages(lines(spark, root)), "project", "views", topic, keep=["stamp"])
    stored = spark.read.schema("stamp string, key string, value string").parquet(topic)
    return stored.select("stamp", F.col("key").alias("msg_key"), F.col("value").alias("payload"))


def pagecount_records(spark, root):
    return records(lines(spark, root))


def pageview_line_counts(spark, root):
    return line_counts(lines(spark, root))


def english_pageviews_by_day(spark, root):
    return views_by_day(lines(spark, root))


_SPLIT = """
WITH p AS (SELECT line_id, string_split(line, ' ') AS f FROM page_views)
"""

PAGECOUNT_RECORDS_SQL = _SPLIT + """
SELECT line_id, f[1] AS stamp, f[2] AS project, f[3] AS page,
  CASE WHEN regexp_matches(f[4], '^[0-9]+$') THEN try_cast(f[4] AS INTEGER) END AS views,
  CASE WHEN regexp_matches(f[5], '^[0-9]+$') THEN try_cast(f[5] AS BIGINT) END AS bytes
FROM p"""
PAGEVIEW_LINE_COUNTS_SQL = _SPLIT + """
SELECT count(*) AS n_lines, count(*) FILTER (WHERE f[2] = 'en') AS n_en FROM p"""
ENGLISH_PAGEVIEWS_BY_DAY_SQL = _SPLIT + """
SELECT substr(f[1], 1, 8) AS day, sum(try_cast(f[4] AS INTEGER))::BIGINT AS views FROM p
WHERE f[2] = 'en' AND regexp_matches(f[4], '^[0-9]+$') AND try_cast(f[4] AS INTEGER) IS NOT NULL
GROUP BY 1"""

PAGEVIEW_MESSAGES_SQL = _SPLIT + """
SELECT f[1] AS stamp, NULL::VARCHAR AS msg_key, f[2] || ',' || sum(try_cast(f[4] AS INTEGER))::BIGINT AS payload FROM p
WHERE f[2] <> '' AND NOT contains(f[2], ',') AND regexp_matches(f[4], '^[0-9]+$') AND try_cast(f[4] AS INTEGER) IS NOT NULL
GROUP BY f[1], f[2]"""
TRENDING_PAGES_SQL = _SPLIT + """, v AS (
  SELECT try_strptime(substr(f[1], 1, 8), '%Y%m%d')::DATE AS day, f[3] AS page, sum(try_cast(f[4] AS INTEGER))::BIGINT AS views
  FROM p WHERE f[2] = 'en' AND regexp_matches(f[4], '^[0-9]+$') AND try_cast(f[4] AS INTEGER) IS NOT NULL
    AND regexp_matches(f[1], '^[0-9]{8}') AND try_strptime(substr(f[1], 1, 8), '%Y%m%d') IS NOT NULL GROUP BY 1, 2),
g AS (SELECT t.day, t.page, t.views, t.views - coalesce(y.views, 0) AS growth
  FROM v t LEFT JOIN v y ON y.day = t.day - 1 AND y.page = t.page WHERE t.day - 1 IN (SELECT day FROM v))
SELECT strftime(day, '%Y%m%d') AS day, row_number() OVER (PARTITION BY day ORDER BY growth DESC, page COLLATE "C")::INT AS position,
  page, views, growth FROM g WHERE growth > 0 QUALIFY position <= 10"""
