"""The XML user dump: one ``<row .../>`` element per line, ranked by reputation.

Attributes are cut out of each line by regular expression inside the JVM; values keep
their entity encoding. The top-ten jobs never sort the table: the distinct reputations
are pre-aggregated in every task and ``orderBy().limit(10)`` keeps ten rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import strict_int
from quarry.operators.rows import project_once
from quarry.operators.topk import ranked
from quarry.session import new_output_path
from quarry.sources.records import xml_row_attributes
from quarry.sources.sinks import write_cells
from quarry.sources.tables import read_table


def user_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_rows").select("line_id", "line")


def user_attributes(lines: DataFrame) -> DataFrame:
    """(line_id, id, reputation, attrs) for elements with a non-empty Id and an integer Reputation."""
    parsed = project_once(lines, ["line_id"], [xml_row_attributes("line").alias("attrs")])
    typed = project_once(parsed, ["line_id", "attrs"], [
        F.col("attrs")["Id"].alias("id"), strict_int(F.col("attrs")["Reputation"]).alias("reputation")])
    return (typed.where(F.col("id").isNotNull() & (F.col("id") != "") & F.col("reputation").isNotNull())
            .select("line_id", "id", "reputation", "attrs"))


def top_distinct_reputations(users: DataFrame, k: int = 10, base: int = 1) -> DataFrame:
    """One user for each of the ``k`` highest distinct reputations, ranked from ``base``.

    Users sharing a reputation collapse to the one on the latest line.
    """
    best = users.groupBy("reputation").agg(F.max_by("id", "line_id").alias("id"))
    return ranked(best, [F.desc("reputation")], k, base=base).select("rank", "id", "reputation")


def top_users_with_ties(users: DataFrame, k: int = 10, base: int = 1) -> DataFrame:
    """The ``k`` first distinct (id, reputation) pairs by reputation descending, then id."""
    pairs = users.select("id", "reputation").distinct()
    return ranked(pairs, [F.desc("reputation"), F.asc("id")], k, base=base).select("rank", "id", "reputation")


def xml_user_attributes(spark, root):
    return user_attributes(user_lines(spark, root))


def top_ten_users_with_ties(spark, root):
    return top_users_with_ties(user_attributes(user_lines(spark, root)))


def top_ten_reputation_cells(spark, root):
    """The ten highest distinct reputations, stored as cells info:id and info:rep by rank."""
    top = top_distinct_reputations(user_attributes(user_lines(spark, root)))
    out = new_output_path(spark, "top_ten_cells")
    write_cells(top, "rank", "info", {"id": "id", "rep": "reputation"}, out)
    stored = spark.read.parquet(out)
    wide = stored.groupBy("row_key").agg(
        F.max(F.when(F.col("qualifier") == "id", F.col("value"))).alias("id"),
        F.max(F.when(F.col("qualifier") == "rep", F.col("value"))).alias("rep"))
    return wide.select(F.col("row_key").cast("int").alias("rank"), "id",
                       F.col("rep").cast("int").alias("reputation")).orderBy("rank")


# ---------------------------------------------------------------- DuckDB statements of the same results

_USERS = r"""
WITH e AS (
  SELECT line_id, line FROM user_rows
  WHERE starts_with(trim(line, E' \t\n\r\x0B\f'), '<row ') AND ends_with(trim(line, E' \t\n\r\x0B\f'), '/>')),
a AS (
  SELECT line_id, regexp_extract_all(line, '[ \t\n\r\x0B\f]([^ \t\n\r\x0B\f="/<>]+)="([^"]*)"', 1) AS names,
         regexp_extract_all(line, '[ \t\n\r\x0B\f]([^ \t\n\r\x0B\f="/<>]+)="([^"]*)"', 2) AS vals FROM e),
u AS (
  SELECT line_id, vals[len(names) + 1 - list_position(list_reverse(names), 'Id')] AS id,
         vals[len(names) + 1 - list_position(list_reverse(names), 'Reputation')] AS rep_text FROM a
  WHERE list_contains(names, 'Id')),
users AS (
  SELECT line_id, id, try_cast(rep_text AS INTEGER) AS reputation FROM u
  WHERE id <> '' AND regexp_matches(rep_text, '^[+-]?[0-9]+$') AND try_cast(rep_text AS INTEGER) IS NOT NULL)
"""

TOP_TEN_REPUTATION_CELLS_SQL = _USERS + """
SELECT (row_number() OVER (ORDER BY reputation DESC))::INTEGER AS rank, id, reputation FROM (
  SELECT reputation, arg_max(id, line_id) AS id FROM users GROUP BY reputation ORDER BY reputation DESC LIMIT 10)"""
TOP_TEN_USERS_WITH_TIES_SQL = _USERS + """
SELECT (row_number() OVER (ORDER BY reputation DESC, id COLLATE "C"))::INTEGER AS rank, id, reputation FROM (
  SELECT DISTINCT id, reputation FROM users) ORDER BY reputation DESC, id COLLATE "C" LIMIT 10"""
XML_USER_ATTRIBUTE_IDS_SQL = _USERS + "SELECT line_id, id, reputation FROM users"
XML_USER_ATTRIBUTES_SQL = _USERS + """
SELECT u.line_id, u.id, u.reputation,
  map_from_entries(list_filter(list_zip(a.names, a.vals),
    lambda x, i: NOT list_contains(a.names[i + 1:], x[1]))) AS attrs
FROM users u JOIN a USING (line_id)"""
