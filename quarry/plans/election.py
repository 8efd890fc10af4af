"""Election results held as one JSON object per record.

Fields are read with ``get_json_object`` inside the JVM, so escapes are decoded and a
missing field is null. Vote counts are text: ``votes`` is the count when, trimmed, it is an
optional sign and digits within 32 bits, else null (so ``''``, ``n/a`` and ``12.0`` are
null). Sums are 64-bit and use partial aggregation, so a heavy candidate or precinct is
pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import trimmed_int32
from quarry.operators.topk import top_k, top_k_per_group
from quarry.operators.relational import conform, query_global_view
from quarry.session import checkpoint_dir, new_output_path
from quarry.sources.files import read_json_inferred
from quarry.sources.records import infer_json_schema, json_field, parse_json_records
from quarry.sources.sinks import write_parquet
from quarry.sources.tables import read_table
from quarry.sources.versions import replace_output

# Ballot-order codes and their descriptive labels.
BALLOT_ORDER_LABELS = [
    ("1", "Top of Ballot"),
    ("2", "Second on Ballot"),
    ("3", "Third on Ballot"),
    ("4", "Fourth on Ballot"),
]


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ballot_records").select("record_id", "record")


def with_fields(df: DataFrame, *names: str) -> DataFrame:
    return df.select("record_id", *[json_field("record", n).alias(n) for n in names])


def with_votes(df: DataFrame) -> DataFrame:
    return df.withColumn("votes", trimmed_int32(F.col("total_votes")))


def candidates(df: DataFrame) -> DataFrame:
    return with_fields(df, "candidate_name").select("candidate_name").distinct()


def ballot_orders(df: DataFrame) -> DataFrame:
    pairs = with_fields(df, "candidate_name", "candidate_ballot_order") \
        .select("candidate_name", "candidate_ballot_order").distinct()
    return pairs.orderBy("candidate_ballot_order", "candidate_name")


def order_labels(df: DataFrame) -> DataFrame:
    """Distinct (candidate, ballot-order) pairs with the code replaced by its label.

    The lookup has four fixed rows, so broadcasting it is safe at any input size.
    """
    spark = df.sparkSession
    lookup = spark.createDataFrame(BALLOT_ORDER_LABELS, "candidate_ballot_order string, friendly_name string")
    pairs = with_fields(df, "candidate_name", "candidate_ballot_order") \
        .select("candidate_name", "candidate_ballot_order").distinct()
    return (pairs.join(F.broadcast(lookup), "candidate_ballot_order", "inner")
            .select("candidate_name", "friendly_name").distinct())


def votes_total(df: DataFrame) -> DataFrame:
    return with_votes(with_fields(df, "total_votes")).agg(F.sum("votes").cast("bigint").alias("total"))


def votes_cast(df: DataFrame) -> DataFrame:
    return with_votes(with_fields(df, "total_votes")).select(
        "record_id", "total_votes", F.col("votes").alias("total_votes_int"))


def top_precinct(df: DataFrame) -> DataFrame:
    """The precinct with the largest total among those with a numeric code."""
    rows = with_votes(with_fields(df, "precinct_code", "precinct_name", "total_votes"))
    physical = rows.where(trimmed_int32(F.col("precinct_code")).isNotNull())
    totals = physical.groupBy("precinct_name").agg(F.sum("votes").cast("bigint").alias("total"))
    return top_k(totals, [F.desc_nulls_last("total"), F.asc_nulls_first("precinct_name")], 1)


WINNER_FIELDS = "locality_name string, precinct_name string, precinct_code string, candidate_name string, total_votes string"


def precinct_winners(spark: SparkSession, path: str) -> DataFrame:
    """The winner of every physical precinct, from JSON-lines files whose schema is inferred.

    ``share`` is the winner's part of all votes of the precinct and ``margin`` the lead over the second; equal totals go to
    the first name. Candidates without a readable count are left out.
    """
    found = conform(read_json_inferred(spark, path), WINNER_FIELDS)
    physical = with_votes(found.where(trimmed_int32(F.col("precinct_code")).isNotNull()))
    place = ["locality_name", "precinct_name"]
    totals = (physical.groupBy(*place, "candidate_name").agg(F.sum("votes").cast("bigint").alias("total"))
              .where("total IS NOT NULL"))
    sums = totals.groupBy(*place).agg(F.sum("total").alias("all"))
    first = F.max(F.when(F.col("position") == 1, F.col("total")))
    best = (top_k_per_group(totals, place, [F.desc("total"), F.asc("candidate_name")], 2, "position").groupBy(*place)
            .agg(F.max(F.when(F.col("position") == 1, F.col("candidate_name"))).alias("winner"), first.alias("winner_votes"),
                 (first - F.coalesce(F.max(F.when(F.col("position") == 2, F.col("total"))), F.lit(0))).alias("margin")))
    same = [F.col(f"best.{c}").eqNullSafe(F.col(f"sums.{c}")) for c in place]
    return best.alias("best").join(sums.alias("sums"), same).select(
        "best.*", F.try_divide(F.col("winner_votes").cast("double"), F.col("all").cast("double")).alias("share"))


LOCALITY_SHARES = """
SELECT locality_name, candidate_name, total / sum(total) OVER (PARTITION BY locality_name) AS share
FROM global_temp.locality_votes WHERE total > 0"""


def precinct_outliers(df: DataFrame) -> DataFrame:
    """How far the vote in each physical precinct departs from that of its locality.

    With n votes in the precinct and a share q of the locality's votes, a candidate is expected to get n q. The sum of
    (total - n q)^2 / (n q) over all the locality's candidates equals that of total^2 / (n q), less n; candidates without a
    vote in the precinct add nothing to the latter, so no rows have to be made up for them. The totals per locality are
    published as the global view ``locality_votes``, and the shares are read from it in another session.
    """
    fields = with_fields(df, "locality_name", "precinct_name", "precinct_code", "candidate_name", "total_votes")
    physical = with_votes(fields).where(trimmed_int32(F.col("precinct_code")).isNotNull())
    names = ["locality_name", "candidate_name"]
    total = F.sum("votes").cast("bigint").alias("total")
    precincts = physical.groupBy(*names, "precinct_name").agg(total)
    shares = query_global_view(physical.groupBy(*names).agg(total), "locality_votes", LOCALITY_SHARES)
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in names]
    rows = precincts.alias("p").join(shares.alias("s"), same).select("p.*", "share")
    sums = rows.groupBy("locality_name", "precinct_name").agg(
        F.sum("total").alias("n_votes"), F.sum(F.col("total").cast("double") * F.col("total") / F.col("share")).alias("_squares"))
    deviation = F.greatest(F.col("_squares") / F.col("n_votes") - F.col("n_votes"), F.lit(0.0))
    return sums.where("n_votes > 0").select("locality_name", "precinct_name", "n_votes", F.round(deviation, 6).alias("deviation"))


SUMMARY = "candidate_name string, total bigint"


def summary_path(spark: SparkSession) -> str:
    """Where the newest election summary is found (``quarry.sources.versions.read_output``)."""
    return f"{checkpoint_dir(spark)}/quarry/election_summary"


def votes_by_candidate(fields: DataFrame) -> DataFrame:
    """Votes per candidate, largest first, from rows with ``candidate_name`` and ``total_votes``."""
    totals = with_votes(fields.select("candidate_name", "total_votes")).groupBy("candidate_name").agg(F.sum("votes").cast("bigint").alias("total"))
    return totals.orderBy(F.desc_nulls_last("total"), F.asc_nulls_first("candidate_name"))


# ---------------------------------------------------------------- jobs over a table folder


def ballot_candidates(spark, root):
    return candidates(records(spark, root))


def ballot_orders_sorted(spark, root):
    return ballot_orders(records(spark, root))


def ballot_order_labels(spark, root):
    return order_labels(records(spark, root))


def ballot_votes_total(spark, root):
    return votes_total(records(spark, root))


def ballot_votes_cast(spark, root):
    return votes_cast(records(spark, root))


def ballot_top_precinct(spark, root):
    return top_precinct(records(spark, root))


def ballot_precinct_outliers(spark, root):
    return precinct_outliers(records(spark, root))


def election_summary_json(spark, root):
    """Votes per candidate, largest first, saved as JSON lines in place of an earlier summary, and read back.

    The types of the two fields that count are inferred from the JSON text before the sum is taken.
    """
    raw = records(spark, root)
    typed = parse_json_records(raw, "record_id", "record", infer_json_schema(raw, "record", ["candidate_name", "total_votes"]))
    written = replace_output(votes_by_candidate(typed), summary_path(spark), "json")
    return (spark.read.schema(SUMMARY).json(written)
            .orderBy(F.desc_nulls_last("total"), F.asc_nulls_first("candidate_name")))


def ballot_json_to_parquet(spark, root):
    """The records as a typed table whose schema is inferred from the JSON, saved as Parquet."""
    raw = records(spark, root)
    typed = parse_json_records(raw, "record_id", "record", infer_json_schema(raw, "record"))
    out = new_output_path(spark, "ballot_records_typed")
    write_parquet(typed, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- DuckDB statements of the same results

_FIELDS = """
WITH r AS (
  SELECT record_id, record->>'$.candidate_name' AS candidate_name,
    record->>'$.candidate_ballot_order' AS candidate_ballot_order,
    record->>'$.precinct_code' AS precinct_code, record->>'$.precinct_name' AS precinct_name,
    record->>'$.total_votes' AS total_votes,
    CASE WHEN regexp_matches(trim(record->>'$.total_votes', E' \\t\\n\\r\\x0B\\f'), '^[+-]?[0-9]+$')
         THEN try_cast(trim(record->>'$.total_votes', E' \\t\\n\\r\\x0B\\f') AS INTEGER) END AS votes,
    regexp_matches(trim(record->>'$.precinct_code', E' \\t\\n\\r\\x0B\\f'), '^[+-]?[0-9]+$')
      AND try_cast(trim(record->>'$.precinct_code', E' \\t\\n\\r\\x0B\\f') AS INTEGER) IS NOT NULL AS numeric_code
  FROM ballot_records)
"""

BALLOT_CANDIDATES_SQL = _FIELDS + "SELECT DISTINCT candidate_name FROM r"
BALLOT_ORDERS_SQL = _FIELDS + "SELECT DISTINCT candidate_name, candidate_ballot_order FROM r"
BALLOT_ORDER_LABELS_SQL = _FIELDS + """
SELECT DISTINCT candidate_name, l.friendly_name FROM r JOIN (VALUES ('1', 'Top of Ballot'), ('2', 'Second on Ballot'),
  ('3', 'Third on Ballot'), ('4', 'Fourth on Ballot')) l(code, friendly_name) ON r.candidate_ballot_order = l.code"""
BALLOT_VOTES_TOTAL_SQL = _FIELDS + "SELECT sum(votes)::BIGINT AS total FROM r"
BALLOT_VOTES_CAST_SQL = _FIELDS + "SELECT record_id, total_votes, votes AS total_votes_int FROM r"
BALLOT_TOP_PRECINCT_SQL = _FIELDS + """
SELECT precinct_name, sum(votes)::BIGINT AS total FROM r WHERE numeric_code GROUP BY precinct_name
ORDER BY total DESC NULLS LAST, precinct_name COLLATE "C" NULLS FIRST LIMIT 1"""
BALLOT_PRECINCT_OUTLIERS_SQL = _FIELDS + """, k AS (
  SELECT record->>'$.locality_name' AS l, r.precinct_name AS p, r.candidate_name AS c, r.votes
  FROM r JOIN ballot_records USING (record_id) WHERE numeric_code),
loc AS (SELECT l, c, sum(votes) AS total FROM k GROUP BY l, c HAVING sum(votes) > 0),
sh AS (SELECT l, c, total::DOUBLE / sum(total) OVER (PARTITION BY l) AS q FROM loc),
pc AS (SELECT l, p, c, coalesce(sum(votes), 0) AS total FROM k GROUP BY l, p, c),
n AS (SELECT pc.l, pc.p, sum(pc.total) AS n FROM pc JOIN sh ON pc.l IS NOT DISTINCT FROM sh.l
      AND pc.c IS NOT DISTINCT FROM sh.c GROUP BY pc.l, pc.p HAVING sum(pc.total) > 0)
SELECT n.l AS locality_name, n.p AS precinct_name, n.n::BIGINT AS n_votes,
  round(sum(power(coalesce(pc.total, 0) - n.n * sh.q, 2) / (n.n * sh.q)), 6) AS deviation
FROM n JOIN sh ON n.l IS NOT DISTINCT FROM sh.l
LEFT JOIN pc ON pc.l IS NOT DISTINCT FROM n.l AND pc.p IS NOT DISTINCT FROM n.p AND pc.c IS NOT DISTINCT FROM sh.c
GROUP BY ALL"""
PRECINCT_WINNERS_SQL = """
WITH f AS (SELECT record->>'$.locality_name' AS locality_name, record->>'$.precinct_name' AS precinct_name,
    record->>'$.candidate_name' AS candidate_name,
    trim(record->>'$.precinct_code', E' \\t\\n\\r\\x0B\\f') AS code, trim(record->>'$.total_votes', E' \\t\\n\\r\\x0B\\f') AS votes
  FROM ballot_records),
t AS (SELECT locality_name, precinct_name, candidate_name,
    sum(CASE WHEN regexp_matches(votes, '^[+-]?[0-9]+$') THEN try_cast(votes AS INTEGER) END)::BIGINT AS total
  FROM f WHERE regexp_matches(code, '^[+-]?[0-9]+$') AND try_cast(code AS INTEGER) IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER w AS n, lead(total) OVER w AS second, sum(total) OVER (PARTITION BY locality_name, precinct_name) AS s
  FROM t WHERE total IS NOT NULL WINDOW w AS (PARTITION BY locality_name, precinct_name ORDER BY total DESC, candidate_name COLLATE "C"))
SELECT locality_name, precinct_name, candidate_name AS winner, total AS winner_votes, total - coalesce(second, 0) AS margin,
  CASE WHEN s <> 0 THEN total::DOUBLE / s::DOUBLE END AS share FROM r WHERE n = 1"""
ELECTION_SUMMARY_JSON_SQL = _FIELDS + """
SELECT candidate_name, sum(votes)::BIGINT AS total FROM r GROUP BY candidate_name"""

# The text fields of an election record, in document order; the array field "null" follows.
RECORD_TEXT_FIELDS = [
    "district_type", "last_name", "candidate_ballot_order", "precinct_code", "referendumId", "total_votes",
    "candidate_name", "locality_name", "office_ballot_order", "party", "election_name", "election_date",
    "precinct_name", "locality_code", "negative_votes", "office_name", "candidateId", "DESCRIPTION", "districtId",
    "referendum_title", "officeId", "in_precinct", "election_type",
]
BALLOT_JSON_TO_PARQUET_SQL = (
    "SELECT record_id, "
    + ", ".join(f"record->>'$.{name}' AS \"{name}\"" for name in RECORD_TEXT_FIELDS)
    + ", CAST(record->'$.\"null\"' AS VARCHAR[]) AS \"null\" FROM ballot_records")
