"""Topic messages: ``key,value`` payloads parsed and smoothed per key.

The table form folds every key in message-id order with the chunked fold of
:func:`quarry.operators.smoothing.smoothed_values`; the stream jobs of
:mod:`quarry.streaming.topics` give the same numbers batch by batch. The named stream jobs
read the whole ``topic_messages`` table as their source and run until it is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.smoothing import smoothed_values
from quarry.session import new_output_path
from quarry.sources.records import parse_pairs
from quarry.sources.tables import read_table, table_path
from quarry.streaming.topics import jump_alerts, run_keyed_smoothing, run_smoothed_messages


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages").select("msg_id", "payload")


def topic_message_pairs(spark, root):
    return parse_pairs(messages(spark, root))


def smoothed_value_per_message(spark, root):
    return smoothed_values(parse_pairs(messages(spark, root)))


def keyed_smoothing_stream(spark, root):
    return run_keyed_smoothing(spark, table_path(root, "topic_messages"), new_output_path(spark, "keyed_smoothing"))


def smoothed_message_stream(spark, root):
    """The value after every message, kept right by the stream while messages come late."""
    source = table_path(root, "topic_messages")
    return run_smoothed_messages(spark, source, new_output_path(spark, "smoothed_messages")).select("msg_id", "key", "smoothed")


def message_jump_alerts(spark, root):
    """Messages that depart by more than 15 from what their key has shown before, watched as a stream."""
    source = table_path(root, "topic_messages")
    return jump_alerts(run_smoothed_messages(spark, source, new_output_path(spark, "jump_alerts")))


_PAIRS = r"""
WITH m AS (
  SELECT msg_id, regexp_extract(payload, '^([^,]+),(-?[0-9]+(\.[0-9]+)?)$', 1) AS key,
         regexp_extract(payload, '^([^,]+),(-?[0-9]+(\.[0-9]+)?)$', 2) AS v
  FROM topic_messages WHERE regexp_matches(payload, '^([^,]+),(-?[0-9]+(\.[0-9]+)?)$'))
"""
TOPIC_MESSAGE_PAIRS_SQL = _PAIRS + "SELECT msg_id, key, v::DOUBLE AS value FROM m"
_FOLD = _PAIRS + """,
o AS (SELECT msg_id, key, v::DOUBLE AS value, row_number() OVER (PARTITION BY key ORDER BY msg_id) AS rn FROM m),
f AS (
  WITH RECURSIVE walk(key, rn, msg_id, s) AS (
    SELECT key, rn, msg_id, value / 2 FROM o WHERE rn = 1
    UNION ALL
    SELECT o.key, o.rn, o.msg_id, (walk.s + o.value) / 2 FROM walk JOIN o ON o.key = walk.key AND o.rn = walk.rn + 1)
  SELECT * FROM walk)
"""
MESSAGE_JUMP_ALERTS_SQL = _FOLD + """
SELECT o.msg_id, o.key, o.value, f.s AS expected FROM o JOIN f ON f.key = o.key AND f.rn = o.rn - 1 WHERE abs(o.value - f.s) > 15
"""
SMOOTHED_VALUE_PER_MESSAGE_SQL = _FOLD + "SELECT msg_id, key, s AS smoothed FROM f"
KEYED_SMOOTHING_STREAM_SQL = _FOLD + "SELECT key AS word, arg_max(s, rn) AS count FROM f GROUP BY key"
