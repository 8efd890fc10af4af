"""Streaming jobs over the ``key,value`` topic: values smoothed per key, kept right whatever the order of arrival.

Messages land as Parquet files (one per fetch from the broker) and are read with the file stream source; on a cluster with
the Kafka connector the same plan runs on ``readStream.format("kafka")``. Smoothing follows the message ids, but messages
come late, so each micro-batch corrects what it changes in two tables that readers always find whole:

* The keyed table has one row per key: the newest value and the newest messages that it follows from. What came before them
  is halved away below the smallest double, so this state is bounded, two states merge, and no earlier message is read.
* The message table has the value after every message, in segments of consecutive ids. A segment turns the value that
  a key enters with into the one it leaves with, by a factor and a summand. These summaries give every segment's entering
  values; only segments with new messages or another entering value are written anew.

A batch that is repeated after a failure starts from the tables as they were before it, so nothing counts twice.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.smoothing import fold_sequential
from quarry.session import checkpoint_dir
from quarry.sources.records import parse_pairs
from quarry.sources.streams import TOPIC_SCHEMA, read_stream
from quarry.sources.versions import read_buckets, replace_buckets

#: More halvings than a double can tell apart.
NEWEST = 1200
KEYED = "key string, smoothed double, newest array<struct<msg_id: bigint, value: double>>"
VALUES = "msg_id bigint, key string, value double, expected double, smoothed double"
SEGMENTS = "segment bigint, key string, n bigint, last double, entering double"


def upsert_newest(messages: DataFrame, version: int, path: str, buckets: int = 16) -> None:
    """Bring the rows of the keys in ``messages`` up to date in the keyed table at ``path``.

    Only the buckets of these keys are read and written. Tasks pass on no more of a busy key than its newest messages.
    """
    bucket = F.pmod(F.xxhash64("key"), F.lit(buckets))
    touched = [r[0] for r in messages.select(bucket).distinct().collect()]
    known = read_buckets(messages.sparkSession, path, KEYED, touched, before=version)
    every = known.select("key", F.inline("newest")).unionByName(messages.select("key", "msg_id", "value"))
    order = Window.partitionBy("key").orderBy(F.desc("msg_id"))
    newest = every.withColumn("place", F.row_number().over(order)).where(F.col("place") <= NEWEST)
    rows = newest.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("msg_id", "value"))).alias("newest"))
    smoothed = F.aggregate("newest", F.lit(0.0), lambda state, message: (state + message["value"]) / 2)
    replace_buckets(rows.select("key", smoothed.alias("smoothed"), "newest", bucket.alias("bucket")), path, version)


def _summaries(messages: pd.DataFrame) -> pd.DataFrame:
    """What a segment does to the value of one key: fold from zero, and number of halvings."""
    ordered = messages.sort_values("msg_id")
    return pd.DataFrame({"segment": ordered["segment"][:1], "key": ordered["key"][:1], "n": len(ordered),
                         "last": fold_sequential(ordered["value"])[-1]})


def _entering(segments: pd.DataFrame) -> pd.DataFrame:
    """The value with which one key enters each of its segments; null for the first."""
    ordered, state, entering = segments.sort_values("segment"), None, []
    for n, last in zip(ordered["n"].tolist(), ordered["last"].tolist()):
        entering.append(state)
        state = last + math.ldexp(state or 0.0, -n)
    return ordered.assign(now=pd.array(entering, dtype="Float64"))


def _fold_segment(messages: pd.DataFrame) -> pd.DataFrame:
    """Every message of one key in a segment with the value before and after it."""
    ordered = messages.sort_values("msg_id")
    before = ordered["entering"].iloc[0]
    smoothed = fold_sequential(ordered["value"], 0.0 if pd.isna(before) else before)
    expected = pd.array([None if pd.isna(before) else before, *smoothed[:-1]], dtype="Float64")
    return ordered.drop(columns="entering").assign(expected=expected, smoothed=smoothed)


def correct_values(messages: DataFrame, version: int, path: str, segment_ids: int = 1_000_000) -> None:
    """Add ``messages`` to the message table at ``path`` and correct the values after them.

    A task folds one key of one segment at a time, at most ``segment_ids`` messages.
    """
    spark = messages.sparkSession
    segment = F.floor(F.col("msg_id") / segment_ids)
    touched = [r[0] for r in messages.select(segment).distinct().collect()]

    def stored(segments: list[int]) -> DataFrame:
        return read_buckets(spark, f"{path}/values", VALUES, segments, before=version).select("msg_id", "key", "value")

    new = messages.select("msg_id", "key", "value")
    summaries = (stored(touched).union(new).withColumn("segment", segment).groupBy("segment", "key")
                 .applyInPandas(_summaries, "segment long, key string, n long, last double"))
    known = read_buckets(spark, f"{path}/segments", SEGMENTS, before=version)
    every = known.where(~F.col("segment").isin(touched)).unionByName(summaries, allowMissingColumns=True)
    entered = every.groupBy("key").applyInPandas(_entering, f"{SEGMENTS}, now double").checkpoint()
    other = ~F.col("now").eqNullSafe(F.col("entering")) | F.col("segment").isin(touched)
    changed = [r[0] for r in entered.where(other).select("segment").distinct().collect()]

    entering = entered.select("segment", "key", F.col("now").alias("entering"))
    rows = stored(changed).union(new).withColumn("segment", segment).join(entering, ["segment", "key"])
    folded = rows.groupBy("segment", "key").applyInPandas(_fold_segment, f"segment long, {VALUES}")
    replace_buckets(folded.withColumnRenamed("segment", "bucket"), f"{path}/values", version)
    replace_buckets(entered.where(F.col("segment").isin(changed)).withColumn("entering", F.col("now")).drop("now")
                    .withColumn("bucket", F.col("segment")), f"{path}/segments", version)


def run_topic(spark: SparkSession, source: str, out: str, updates: list[Callable[[DataFrame, int], None]],
              max_files_per_trigger: int | None = 128) -> None:
    """Pass the well-formed messages of every micro-batch landed at ``source`` to ``updates``, with the batch's number.

    Calling again with the same ``out`` resumes from the checkpoint and reads only new files.
    """

    def update(messages: DataFrame, batch_id: int) -> None:
        messages.persist()
        for step in updates:
            step(messages, batch_id)
        messages.unpersist()

    checkpoint_dir(spark)
    query = (parse_pairs(read_stream(spark, source, TOPIC_SCHEMA, max_files_per_trigger)).writeStream.foreachBatch(update)
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def keyed_table(spark: SparkSession, out: str) -> DataFrame:
    """``word, count``: the newest smoothed value of every key."""
    rows = read_buckets(spark, f"{out}/keyed", KEYED)
    return rows.select(F.col("key").alias("word"), F.col("smoothed").alias("count"))


def message_values(spark: SparkSession, out: str) -> DataFrame:
    """``msg_id, key, value, expected, smoothed``: every message with its key's value before and after it."""
    return read_buckets(spark, f"{out}/messages/values", VALUES)


def run_keyed_smoothing(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = 128) -> DataFrame:
    """Process every message landed at ``source`` and return the keyed table."""
    run_topic(spark, source, out, [lambda rows, version: upsert_newest(rows, version, f"{out}/keyed")], max_files_per_trigger)
    return keyed_table(spark, out)


def run_smoothed_messages(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = 128,
                          segment_ids: int = 1_000_000) -> DataFrame:
    """Process every message landed at ``source``, keep both tables, and return the message table."""
    run_topic(spark, source, out, [lambda rows, version: upsert_newest(rows, version, f"{out}/keyed"),
                                   lambda rows, version: correct_values(rows, version, f"{out}/messages", segment_ids)],
              max_files_per_trigger)
    return message_values(spark, out)


def jump_alerts(values: DataFrame, jump: float = 15.0) -> DataFrame:
    """``msg_id, key, value, expected``: messages further than ``jump`` from their key's value before; a first one never is."""
    return values.where(F.abs(F.col("value") - F.col("expected")) > jump).select("msg_id", "key", "value", "expected")
