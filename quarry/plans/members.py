"""Queries over the member table: projections, range filters and grouped counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import strict_int, strict_long
from quarry.sources.files import read_runtime_schema
from quarry.sources.tables import read_table


def members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "members").select("member_id", "name", "age")


def teenagers(df: DataFrame) -> DataFrame:
    """Members aged 13 to 19 inclusive; the range filter reaches the Parquet scan."""
    return df.where(F.col("age").between(13, 19))


def age_plus_one(df: DataFrame) -> DataFrame:
    return df.withColumn("age_next", (F.col("age") + 1).cast("int"))


def count_by_age(df: DataFrame) -> DataFrame:
    """Members per age; unknown ages form one group."""
    return df.groupBy("age").agg(F.count(F.lit(1)).alias("n"))


def import_people(spark: SparkSession, path: str, names: str) -> DataFrame:
    """People from comma-separated files with the columns ``names``, of which ``member_id`` and ``age`` become numbers."""
    people = read_runtime_schema(spark, path, names, quoted=True)
    return people.withColumns({"member_id": strict_long("member_id", trim=True), "age": strict_int("age", trim=True)})


def members_teenagers(spark, root):
    return teenagers(members(spark, root))


def members_age_plus_one(spark, root):
    return age_plus_one(members(spark, root))


def members_by_age(spark, root):
    return count_by_age(members(spark, root))


MEMBERS_TEENAGERS_SQL = "SELECT member_id, name, age FROM members WHERE age BETWEEN 13 AND 19"
MEMBERS_AGE_PLUS_ONE_SQL = "SELECT member_id, name, age, age + 1 AS age_next FROM members"
MEMBERS_BY_AGE_SQL = "SELECT age, count(*) AS n FROM members GROUP BY age"
