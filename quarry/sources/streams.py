"""Streaming sources: tables and landing folders read as streams of files.

Spark's file stream source wants a folder. A table stored as a single file is read through
a glob that matches exactly its own path, which works for a file and a folder alike; new
files landing in a folder are picked up by later micro-batches, oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = ("msg_id bigint, topic string, partition int, offset bigint, produced_at timestamp, "
                "msg_key string, payload string")
POSTS_SCHEMA = "post_id bigint, created_at timestamp, lang string, user_name string, text string"


def exact_glob(path: str) -> str:
    """A glob pattern matching exactly ``path``: its last character becomes a one-letter class."""
    path = path.rstrip("/")
    last = path[-1]
    return path[:-1] + (f"[{last}]" if last not in "[]\\" else "\\" + last)


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files at ``path`` as a stream, oldest file first.

    A file counts however old its time stamp is: by default Spark skips, without a word, files
    dated over a week before the newest one it has seen.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream with the columns of ``TOPIC_SCHEMA`` (needs the Kafka connector).

    ``msg_id`` is the message offset, which orders messages within one topic partition; the
    broker defines no order across partitions. This path is not exercised by the tests here,
    which land messages as files.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("offset").alias("msg_id"), "topic", "partition", "offset",
                      F.col("timestamp").alias("produced_at"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("payload"))
