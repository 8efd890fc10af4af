"""The access log as a stream: requests and errors in overlapping time windows.

Every micro-batch adds its counts per five minutes to a table, and a window is the sum of its two halves. A late line
corrects the windows of its own time however late it is, since no watermark closes them, and the stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_output_path
from quarry.sources.access_log import parse_access_log
from quarry.sources.streams import read_stream
from quarry.sources.tables import table_path
from quarry.streaming.runner import run_batches

LOG_SCHEMA = "line_id bigint, line string"
ERROR_STATUS = 400


def half_window_counts(lines: DataFrame) -> DataFrame:
    """Requests and errors per full five minutes."""
    log = parse_access_log(lines).where("is_valid")
    return log.groupBy(F.window("ts", "5 minutes")["start"].alias("start")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("status") >= ERROR_STATUS).alias("n_errors"))


def run_error_rate(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = 128) -> DataFrame:
    """``window_start, n_requests, n_errors`` of ten-minute windows that start every five minutes."""
    lines = read_stream(spark, source, LOG_SCHEMA, max_files_per_trigger)
    halves = run_batches(lines, out, "counts", half_window_counts, "start timestamp_ntz, n_requests bigint, n_errors bigint")
    starts = F.array(F.col("start"), F.col("start") - F.expr("INTERVAL 5 MINUTES"))
    return halves.withColumn("window_start", F.explode(starts)).groupBy("window_start").agg(
        F.sum("n_requests").alias("n_requests"), F.sum("n_errors").alias("n_errors"))


def log_error_rate_stream(spark, root):
    return run_error_rate(spark, table_path(root, "access_log"), new_output_path(spark, "error_rate"))
