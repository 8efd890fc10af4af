"""As-of join without a key: each event gets the value of the latest quote at or before it.

One window ordered over all events would run on a single task. Instead time is cut into
buckets of ``bucket_seconds``:

* inside a bucket, events and quotes are merged in time order and the last quote is
  carried forward with ``last(..., ignorenulls=True)`` over a window partitioned by
  bucket. Events of a bucket are further spread over sub-partitions by a hash of their
  id, as many as the bucket needs to keep each under ``rows_per_task`` events (counted
  in a table with one row per bucket); each sub-partition receives a copy of the bucket's
  quotes, so even a bucket holding a third of all events is sorted by many tasks;
* an event with no quote earlier in its own bucket takes the last quote of the nearest
  earlier bucket, read from a table with one row per bucket.

Quotes sharing a time stamp are first reduced to one, the greatest quote id winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: str, seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("bigint")


def asof_join(events: DataFrame, event_id: str, event_ts: str, quotes: DataFrame, quote_id: str, quote_ts: str,
              value: str, out: str = "price", bucket_seconds: int = 3600, rows_per_task: int = 2_000_000) -> DataFrame:
    """``events`` plus column ``out``: ``value`` of the latest quote with time <= event time."""
    one_per_time = quotes.where(F.col(value).isNotNull()).groupBy(F.col(quote_ts).alias("_t")).agg(
        F.max_by(F.col(value), F.col(quote_id)).alias("_v"))
    q = one_per_time.withColumn("_b", _bucket("_t", bucket_seconds))

    # Last quote of every bucket, and for every bucket the last quote of the buckets before it.
    last_per_bucket = q.groupBy("_b").agg(F.max_by("_v", "_t").alias("_last"))
    ev = events.withColumn("_b", _bucket(event_ts, bucket_seconds))
    buckets = ev.select("_b").distinct().join(last_per_bucket, "_b", "full")
    # One row per bucket: a table bounded by the time span, not by the data volume.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("_b", F.last("_last", ignorenulls=True).over(before).alias("_carry"))

    # Sub-partitions per bucket: one row per bucket.
    salts = ev.groupBy("_b").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(rows_per_task))).cast("int").alias("_n"))
    salted_quotes = q.join(salts, "_b").select(
        "_b", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("_s"), F.col("_t"), F.lit(0).alias("_kind"), "_v")
    salted_events = (ev.join(salts, "_b")
                     .withColumn("_s", F.pmod(F.xxhash64(F.col(event_id)), F.col("_n")).cast("int")).drop("_n")
                     .withColumn("_t", F.col(event_ts)).withColumn("_kind", F.lit(1))
                     .withColumn("_v", F.lit(None).cast("double")))
    merged = salted_events.unionByName(salted_quotes, allowMissingColumns=True)
    upto = Window.partitionBy("_b", "_s").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    filled = merged.withColumn("_in", F.last("_v", ignorenulls=True).over(upto)).where(F.col("_kind") == 1)
    return (filled.join(carry, "_b", "left")
            .withColumn(out, F.coalesce("_in", "_carry"))
            .drop("_b", "_s", "_t", "_kind", "_v", "_in", "_carry"))
