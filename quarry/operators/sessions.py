"""Sessions: runs of events of one key that no long pause interrupts.

A very busy key would put all its events into one sorted window. Events are therefore grouped by stretches of time as long as
the pause first (in every task, before the shuffle): two events of one stretch always belong to one session. Only the
stretches, at most a few dozen per key and day for a pause of half an hour, are put in order and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, key: str, ts: str, pause: str = "30 MINUTES") -> DataFrame:
    """``key, session_start, session_end, n``: an event ``pause`` or more after its key's previous one opens a session."""
    # Events without a time form a stretch of their own.
    known = F.coalesce(F.col(ts), F.lit("1970-01-01").cast(events.schema[ts].dataType))
    runs = events.groupBy(key, F.col(ts).isNull().alias("_unknown"), F.window(known, pause).alias("_stretch")).agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("n"))
    order, wait = Window.partitionBy(key).orderBy("session_start"), F.expr(f"INTERVAL {pause}")
    start, end = F.col("session_start"), F.col("session_end")
    before, after = F.lag("session_end").over(order), F.lead("session_start").over(order)
    placed = runs.select(key, "session_start", "session_end", "n", F.sum("n").over(order).alias("_sum"),
                         (before.isNull() | (start >= before + wait)).alias("_opens"),
                         (after.isNull() | end.isNull() | (after >= end + wait)).alias("_closes"))
    # The first and last stretch of a session hold all there is to know of it, so nothing has to be grouped again.
    bounds = placed.where("_opens OR _closes").withColumns(
        {"_end": F.lead("session_end").over(order), "_total": F.lead("_sum").over(order)})
    return bounds.where("_opens").select(
        key, "session_start", F.when(F.col("_closes"), end).otherwise(F.col("_end")).alias("session_end"),
        (F.when(F.col("_closes"), F.col("_sum")).otherwise(F.col("_total")) - F.col("_sum") + F.col("n")).alias("n"))


def session_steps(events: DataFrame, key: str, ts: str, tie: str, value: str, pause: str = "30 MINUTES") -> DataFrame:
    """``from_value, to_value``: every event and the next one of the same session, by ``ts``, then ``tie``.

    Events are put in order within each minute of a key. Only the first and last of every such minute are then put in order
    over the whole key, so a key with a large part of all events is still spread over many tasks.
    """
    rows = events.select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), F.col(tie).alias("_tie"),
                         F.col(value).alias("from_value"), F.date_trunc("MINUTE", ts).alias("_minute"))
    order = Window.partitionBy("_key", "_minute").orderBy("_ts", "_tie")
    placed = rows.withColumns({"_next": F.lead(F.struct("_ts", F.col("from_value").alias("value"))).over(order),
                               "_first": F.lag("_ts").over(order).isNull()})
    within = placed.where(F.col("_next").isNotNull()).select("from_value", F.col("_next.value").alias("to_value"))
    ends = placed.where(F.col("_first") | F.col("_next").isNull())
    onward = Window.partitionBy("_key").orderBy("_ts", "_tie")
    across = (ends.withColumns({"_to": F.lead("from_value").over(onward), "_to_ts": F.lead("_ts").over(onward)})
              .where(F.col("_next").isNull() & (F.col("_to_ts") < F.col("_ts") + F.expr(f"INTERVAL {pause}")))
              .select("from_value", F.col("_to").alias("to_value")))
    return within.unionByName(across)
