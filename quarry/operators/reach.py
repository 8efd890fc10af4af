"""Distinct visitors over sliding periods, from one stored sketch per date.

Daily numbers of distinct keys cannot be added up, but their sketches can be merged. Every batch of events adds one row per
date to the store; older events are never read again. Merging is idempotent, so a batch that is added twice, or whose
writing was repeated after a failure, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DAILY_SKETCHES = "day date, keys binary"
SKETCH_BITS = 14  # 2^14 registers: about 0.8 percent standard error, 16 KB a date at most


def add_daily_keys(events: DataFrame, key: str, ts: str, path: str) -> None:
    """Add the sketches of ``events`` to the store at ``path``; events without a key or time count nowhere."""
    dated = events.select(F.to_date(ts).alias("day"), F.col(key).alias("key")).where("day IS NOT NULL AND key IS NOT NULL")
    sketches = dated.groupBy("day").agg(F.hll_sketch_agg("key", SKETCH_BITS).alias("keys"))
    sketches.write.mode("append").parquet(path)


def distinct_keys_within(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """``day, n``: about how many different keys came on each stored date or one of the ``days - 1`` dates before it."""
    stored = spark.read.schema(DAILY_SKETCHES).parquet(path)
    reached = stored.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "keys")
    return (reached.join(stored.select("day").distinct(), "day", "left_semi").groupBy("day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("n")))
