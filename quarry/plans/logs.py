"""Web-server access log: parsing, quarantine of rejects, and the traffic reports.

Every report reads the raw ``access_log`` table (``line_id``, ``line``), parses it with
:mod:`quarry.sources.access_log` and works on the valid rows. Repeated lines count each
time and text compares exactly. "Day" is the day of month of the wall-clock time, so
months merge; daily lists keep the 30 smallest days present. Top-k reports break ties by
key ascending.

Each ``*_SQL`` constant states the same result in DuckDB SQL over a view named
``access_log``; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.reach import add_daily_keys, distinct_keys_within
from quarry.operators.sessions import session_steps, sessions
from quarry.operators.topk import count_top_k, top_k
from quarry.session import new_output_path
from quarry.sources.access_log import PARSED_COLUMNS, parse_access_log
from quarry.sources.tables import read_table

DAY_LIMIT = 30


def raw_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_log").select("line_id", "line")


def parsed_log(spark: SparkSession, root: str) -> DataFrame:
    """All lines, flagged and parsed."""
    return parse_access_log(raw_log(spark, root))


def valid_log(spark: SparkSession, root: str) -> DataFrame:
    """The parsed rows of the lines that fit the grammar."""
    return parsed_log(spark, root).where("is_valid")


# ---------------------------------------------------------------- reports over a parsed log


def parse_summary(flagged: DataFrame) -> DataFrame:
    return flagged.agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(F.col("is_valid")).alias("n_parsed"),
        F.count_if(~F.col("is_valid")).alias("n_failed"),
    )


def size_stats(log: DataFrame) -> DataFrame:
    """Mean size rounded down, minimum and maximum; ``-`` counts as 0.

    The sum is exact (a 38-digit decimal cannot overflow on any log) and the mean is
    their integer quotient, so the result does not depend on double rounding.
    """
    return log.agg(
        F.sum(F.col("size").cast("decimal(38,0)")).alias("_sum"), F.count(F.lit(1)).alias("_n"),
        F.min("size").alias("min_size"), F.max("size").alias("max_size"),
    ).select(
        F.when(F.col("_n") > 0, F.expr("_sum div _n")).cast("bigint").alias("avg_size"),
        "min_size", "max_size",
    )


def status_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def frequent_hosts(log: DataFrame, above: int = 10, k: int = 20) -> DataFrame:
    """The first ``k`` hosts in code point order among those with more than ``above`` rows."""
    busy = log.groupBy("host").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > above)
    return top_k(busy.select("host"), [F.asc("host")], k)


def top_endpoints(log: DataFrame, k: int = 10) -> DataFrame:
    return count_top_k(log.select("endpoint"), "endpoint", k)


def top_non200_endpoints(log: DataFrame, k: int = 10) -> DataFrame:
    return count_top_k(log.where(F.col("status") != 200).select("endpoint"), "endpoint", k)


def top_hosts(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most requests, ties by host ascending."""
    return count_top_k(log.select("host"), "host", k)


def hourly_requests(log: DataFrame) -> DataFrame:
    """Requests per hour of day (wall-clock); hours without any are absent."""
    return log.groupBy(F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def unique_hosts(log: DataFrame) -> DataFrame:
    return log.agg(F.count_distinct("host").alias("n_hosts"))


def unique_hosts_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate; a fixed-size sketch per task instead of a set of all hosts."""
    return log.agg(F.approx_count_distinct("host", rsd).alias("n_hosts"))


def _day(log: DataFrame) -> DataFrame:
    return log.withColumn("day", F.dayofmonth("ts"))


def daily_unique_hosts(log: DataFrame, days: int = DAY_LIMIT) -> DataFrame:
    """Distinct hosts per day of month.

    Deduplicating (day, host) first keeps the distinct count a plain two-step
    aggregation, so no task ever holds the set of one day's hosts.
    """
    pairs = _day(log).select("day", "host").distinct()
    per_day = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("n_hosts"))
    return top_k(per_day, [F.asc("day")], days)


def daily_unique_hosts_approx(log: DataFrame, days: int = DAY_LIMIT, rsd: float = 0.01) -> DataFrame:
    per_day = _day(log).groupBy("day").agg(F.approx_count_distinct("host", rsd).alias("n_hosts"))
    return top_k(per_day, [F.asc("day")], days)


def daily_requests_per_host(log: DataFrame, days: int = DAY_LIMIT) -> DataFrame:
    """Rows per day divided by distinct hosts that day, rounded down."""
    per_host = _day(log).groupBy("day", "host").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_host.groupBy("day").agg(F.sum("n").alias("_rows"), F.count(F.lit(1)).alias("_hosts"))
    result = per_day.select("day", F.floor(F.col("_rows") / F.col("_hosts")).cast("bigint").alias("avg_requests"))
    return top_k(result, [F.asc("day")], days)


def page_transitions(log: DataFrame) -> DataFrame:
    """How often each endpoint is followed by each other one within a session, and its share of all steps from there."""
    steps = session_steps(log, "host", "ts", "line_id", "endpoint")
    pairs = steps.groupBy(F.col("from_value").alias("from_endpoint"), F.col("to_value").alias("to_endpoint")).agg(
        F.count(F.lit(1)).alias("n_steps"))
    totals = pairs.groupBy("from_endpoint").agg(F.sum("n_steps").alias("_all"))
    return pairs.join(totals, "from_endpoint").select(
        "from_endpoint", "to_endpoint", "n_steps", (F.col("n_steps") / F.col("_all")).alias("share"))


def _not_found(log: DataFrame) -> DataFrame:
    return log.where(F.col("status") == 404)


def count_404(log: DataFrame) -> DataFrame:
    return _not_found(log).agg(F.count(F.lit(1)).alias("n"))


def endpoints_404(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` smallest distinct endpoints answered with 404."""
    return top_k(_not_found(log).select("endpoint").distinct(), [F.asc("endpoint")], k)


def top_endpoints_404(log: DataFrame, k: int = 10) -> DataFrame:
    return count_top_k(_not_found(log).select("endpoint"), "endpoint", k)


def top_hosts_404(log: DataFrame, k: int = 10) -> DataFrame:
    return count_top_k(_not_found(log).select("host"), "host", k)


def by_day_404(log: DataFrame, days: int = DAY_LIMIT) -> DataFrame:
    per_day = _day(_not_found(log)).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    return top_k(per_day, [F.asc("day")], days)


def top_days_404(log: DataFrame, k: int = 5) -> DataFrame:
    per_day = _day(_not_found(log)).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    return top_k(per_day, [F.desc("n"), F.asc("day")], k)


def by_hour_404(log: DataFrame) -> DataFrame:
    return _not_found(log).groupBy(F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def reject_sample(lines: DataFrame, k: int = 20) -> DataFrame:
    """``k`` rejected raw lines (the lowest line ids), for inspection."""
    rejected = parse_access_log(lines, keep_line=True).where(~F.col("is_valid")).select("line_id", "line")
    return top_k(rejected, [F.asc("line_id")], k)


# ---------------------------------------------------------------- jobs over a table folder


def parse_and_quarantine(lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse once and write three tables below ``out``: parsed rows, rejected raw lines, counts.

    The flagged rows are written once, partitioned by ``is_valid`` and keeping the raw text
    of rejected lines only; the rejects table is copied from the (small) ``is_valid=false``
    partition and the counts come from the written table, so the raw log is read and parsed
    a single time. Returns the three tables as read back.
    """
    spark = lines.sparkSession
    flagged = parse_access_log(lines, keep_line=True)
    (flagged.withColumn("line", F.when(~F.col("is_valid"), F.col("line")))
     .write.mode("errorifexists").partitionBy("is_valid").parquet(f"{out}/parsed"))
    parsed = spark.read.schema(flagged.schema).parquet(f"{out}/parsed")  # an empty log leaves no file to infer from
    (parsed.where(~F.col("is_valid")).select("line_id", "line")
     .write.mode("errorifexists").parquet(f"{out}/rejects"))
    parse_summary(parsed).write.mode("errorifexists").parquet(f"{out}/summary")
    return (parsed.select(*PARSED_COLUMNS), spark.read.schema("line_id bigint, line string").parquet(f"{out}/rejects"),
            spark.read.parquet(f"{out}/summary"))


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parse the log, quarantine the rejects and record the counts; returns the parsed rows."""
    parsed, _, _ = parse_and_quarantine(raw_log(spark, root), new_output_path(spark, "access_log_parse"))
    return parsed


def log_parse_summary(spark, root):
    return parse_summary(parsed_log(spark, root))


def log_size_stats(spark, root):
    return size_stats(valid_log(spark, root))


def log_status_counts(spark, root):
    return status_counts(valid_log(spark, root))


def log_frequent_hosts(spark, root):
    return frequent_hosts(valid_log(spark, root))


def log_top_endpoints(spark, root):
    return top_endpoints(valid_log(spark, root))


def log_top_non200_endpoints(spark, root):
    return top_non200_endpoints(valid_log(spark, root))


def log_top_hosts(spark, root):
    return top_hosts(valid_log(spark, root))


def log_hourly_requests(spark, root):
    return hourly_requests(valid_log(spark, root))


def log_sessions(spark, root):
    """Requests of each host, grouped into sessions that end after 30 minutes without one."""
    found = sessions(valid_log(spark, root).select("host", "ts"), "host", "ts", "30 MINUTES")
    return found.withColumnRenamed("n", "n_requests")


def log_page_transitions(spark, root):
    return page_transitions(valid_log(spark, root))


def log_weekly_hosts(spark, root):
    """For each date, about how many hosts came within the seven days up to it, from stored daily sketches."""
    store = new_output_path(spark, "daily_hosts")
    add_daily_keys(valid_log(spark, root), "host", "ts", store)
    return distinct_keys_within(spark, store).withColumnRenamed("n", "n_hosts")


def log_unique_hosts(spark, root):
    return unique_hosts(valid_log(spark, root))


def log_unique_hosts_approx(spark, root):
    return unique_hosts_approx(valid_log(spark, root))


def log_daily_unique_hosts(spark, root):
    return daily_unique_hosts(valid_log(spark, root))


def log_daily_unique_hosts_approx(spark, root):
    return daily_unique_hosts_approx(valid_log(spark, root))


def log_daily_requests_per_host(spark, root):
    return daily_requests_per_host(valid_log(spark, root))


def log_404_count(spark, root):
    return count_404(valid_log(spark, root))


def log_404_endpoints(spark, root):
    return endpoints_404(valid_log(spark, root))


def log_404_top_endpoints(spark, root):
    return top_endpoints_404(valid_log(spark, root))


def log_404_top_hosts(spark, root):
    return top_hosts_404(valid_log(spark, root))


def log_404_by_day(spark, root):
    return by_day_404(valid_log(spark, root))


def log_404_top_days(spark, root):
    return top_days_404(valid_log(spark, root))


def log_404_by_hour(spark, root):
    return by_hour_404(valid_log(spark, root))


def log_reject_sample(spark, root):
    return reject_sample(raw_log(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the same results

# The grammar in RE2 syntax; whitespace is spelled out because RE2's \s lacks VT.
_WS = r"[\t\n\v\f\r ]"
_NWS = r"[^\t\n\v\f\r ]"
_RE2_LOG = (
    rf'^({_NWS}+) ({_NWS}+) ({_NWS}+) \[([0-9]{{2}})/({_NWS}{{3}})/([0-9]{{4}}):([0-9]{{2}}):([0-9]{{2}}):([0-9]{{2}})'
    rf'{_WS}[+\-][0-9]{{4}}\] "({_NWS}+) ({_NWS}+){_WS}*({_NWS}*){_WS}*" ([0-9]{{3}}) ({_NWS}+)'
)

PARSED_LOG_SQL = f"""
WITH m AS (
  SELECT line_id, regexp_matches(line, '{_RE2_LOG}') AS matched,
         regexp_extract(line, '{_RE2_LOG}', ['host', 'client_id', 'user_id', 'dd', 'mon', 'yyyy', 'hh', 'mi',
           'ss', 'method', 'endpoint', 'protocol', 'status', 'size']) AS g
  FROM access_log),
t AS (
  SELECT line_id, matched, g,
    try_strptime(g.yyyy || '-' || list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], g.mon)
      || '-' || g.dd || ' ' || g.hh || ':' || g.mi || ':' || g.ss, '%Y-%m-%d %H:%M:%S') AS ts,
    CASE WHEN g.size = '-' THEN 0::BIGINT
         WHEN regexp_matches(g.size, '^[+-]?[0-9]+$') THEN try_cast(g.size AS BIGINT) END AS size
  FROM m),
v AS (SELECT *, matched AND ts IS NOT NULL AND size IS NOT NULL AS ok FROM t)
SELECT line_id, ok AS is_valid,
  CASE WHEN ok THEN g.host END AS host, CASE WHEN ok THEN g.client_id END AS client_id,
  CASE WHEN ok THEN g.user_id END AS user_id, CASE WHEN ok THEN ts END AS ts,
  CASE WHEN ok THEN g.method END AS method, CASE WHEN ok THEN g.endpoint END AS endpoint,
  CASE WHEN ok THEN g.protocol END AS protocol, CASE WHEN ok THEN try_cast(g.status AS INT) END AS status,
  CASE WHEN ok THEN size END AS size
FROM v
"""

_LOG = f"WITH log AS (SELECT * FROM ({PARSED_LOG_SQL}) WHERE is_valid)\n"

ACCESS_LOG_PARSE_SQL = PARSED_LOG_SQL
LOG_PARSE_SUMMARY_SQL = f"""
SELECT count(*) AS n_read, count(*) FILTER (WHERE is_valid) AS n_parsed, count(*) FILTER (WHERE NOT is_valid) AS n_failed
FROM ({PARSED_LOG_SQL})"""
LOG_SIZE_STATS_SQL = _LOG + """
SELECT (sum(size) // count(*))::BIGINT AS avg_size, min(size) AS min_size, max(size) AS max_size FROM log"""
LOG_STATUS_COUNTS_SQL = _LOG + "SELECT status, count(*) AS n FROM log GROUP BY status"
LOG_FREQUENT_HOSTS_SQL = _LOG + """
SELECT host FROM log GROUP BY host HAVING count(*) > 10 ORDER BY host COLLATE "C" LIMIT 20"""
LOG_TOP_ENDPOINTS_SQL = _LOG + """
SELECT endpoint, count(*) AS n FROM log GROUP BY endpoint ORDER BY n DESC, endpoint COLLATE "C" LIMIT 10"""
LOG_TOP_NON200_ENDPOINTS_SQL = _LOG + """
SELECT endpoint, count(*) AS n FROM log WHERE status <> 200 GROUP BY endpoint
ORDER BY n DESC, endpoint COLLATE "C" LIMIT 10"""
LOG_TOP_HOSTS_SQL = _LOG + """
SELECT host, count(*) AS n FROM log GROUP BY host ORDER BY n DESC, host COLLATE "C" LIMIT 10"""
LOG_HOURLY_REQUESTS_SQL = _LOG + "SELECT hour(ts)::INT AS hour, count(*) AS n FROM log GROUP BY 1"
LOG_SESSIONS_SQL = _LOG + """, g AS (
  SELECT host, ts, coalesce(ts >= lag(ts) OVER (PARTITION BY host ORDER BY ts) + INTERVAL 30 MINUTE, true)::INT AS opens FROM log),
s AS (SELECT host, ts, sum(opens) OVER (PARTITION BY host ORDER BY ts) AS no FROM g)
SELECT host, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_requests FROM s GROUP BY host, no"""
LOG_PAGE_TRANSITIONS_SQL = _LOG + """, s AS (
  SELECT endpoint AS f, lead(endpoint) OVER w AS t, lead(ts) OVER w < ts + INTERVAL 30 MINUTE AS same
  FROM log WINDOW w AS (PARTITION BY host ORDER BY ts, line_id)),
p AS (SELECT f, t, count(*) AS n FROM s WHERE same GROUP BY f, t)
SELECT f AS from_endpoint, t AS to_endpoint, n AS n_steps, n / sum(n) OVER (PARTITION BY f) AS share FROM p"""
LOG_WEEKLY_HOSTS_EXACT_SQL = _LOG + """, d AS (SELECT DISTINCT ts::DATE AS day, host FROM log)
SELECT a.day, count(DISTINCT b.host) AS n_hosts FROM (SELECT DISTINCT day FROM d) a
JOIN d b ON b.day BETWEEN a.day - 6 AND a.day GROUP BY a.day"""
LOG_ERROR_RATE_SQL = _LOG + """
SELECT w - INTERVAL 5 MINUTE * b AS window_start, count(*) AS n_requests, count(*) FILTER (WHERE status >= 400) AS n_errors
FROM (SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS w, status FROM log) CROSS JOIN (VALUES (0), (1)) v(b) GROUP BY 1"""
LOG_UNIQUE_HOSTS_SQL = _LOG + "SELECT count(DISTINCT host) AS n_hosts FROM log"
LOG_DAILY_UNIQUE_HOSTS_SQL = _LOG + """
SELECT day(ts)::INT AS day, count(DISTINCT host) AS n_hosts FROM log GROUP BY 1 ORDER BY 1 LIMIT 30"""
LOG_DAILY_REQUESTS_PER_HOST_SQL = _LOG + """
SELECT day(ts)::INT AS day, (count(*) // count(DISTINCT host))::BIGINT AS avg_requests FROM log GROUP BY 1 ORDER BY 1 LIMIT 30"""
LOG_404_COUNT_SQL = _LOG + "SELECT count(*) AS n FROM log WHERE status = 404"
LOG_404_ENDPOINTS_SQL = _LOG + """
SELECT DISTINCT endpoint FROM log WHERE status = 404 ORDER BY endpoint COLLATE "C" LIMIT 10"""
LOG_404_TOP_ENDPOINTS_SQL = _LOG + """
SELECT endpoint, count(*) AS n FROM log WHERE status = 404 GROUP BY endpoint ORDER BY n DESC, endpoint COLLATE "C" LIMIT 10"""
LOG_404_TOP_HOSTS_SQL = _LOG + """
SELECT host, count(*) AS n FROM log WHERE status = 404 GROUP BY host ORDER BY n DESC, host COLLATE "C" LIMIT 10"""
LOG_404_BY_DAY_SQL = _LOG + """
SELECT day(ts)::INT AS day, count(*) AS n FROM log WHERE status = 404 GROUP BY 1 ORDER BY 1 LIMIT 30"""
LOG_404_TOP_DAYS_SQL = _LOG + """
SELECT day(ts)::INT AS day, count(*) AS n FROM log WHERE status = 404 GROUP BY 1 ORDER BY n DESC, day LIMIT 5"""
LOG_404_BY_HOUR_SQL = _LOG + """
SELECT hour(ts)::INT AS hour, count(*) AS n FROM log WHERE status = 404 GROUP BY 1"""
LOG_REJECT_SAMPLE_SQL = f"""
SELECT a.line_id, a.line FROM access_log a JOIN ({PARSED_LOG_SQL}) p USING (line_id)
WHERE NOT p.is_valid ORDER BY a.line_id LIMIT 20"""
