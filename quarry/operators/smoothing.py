"""Per-key exponential smoothing with weight one half: ``s = (s + value) / 2``, from 0.

The value depends on the order of a key's messages, so each key is folded in message-id order,
whatever order they arrive in. :func:`smoothed_values` gives the value after every message.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

OUTPUT_SCHEMA = "msg_id long, key string, smoothed double"


# Messages folded at once by the closed form; 2**BLOCK stays far below the double range.
BLOCK = 32
# Above this magnitude a block is folded one message at a time, so nothing overflows.
LARGE = 1e280


def fold(values, start: float = 0.0) -> np.ndarray:
    """The smoothed value after each of ``values``, starting from ``start``.

    Within a block of ``m`` messages the value after the j-th is
    ``2**-(j+1) * (start + sum_{i<=j} v_i * 2**i)``, a cumulative sum, so the fold runs in
    vectorised blocks instead of a Python loop per message.
    """
    v = np.asarray(values, dtype="float64")
    out = np.empty(len(v), dtype="float64")
    s = float(start)
    for b in range(0, len(v), BLOCK):
        blk = v[b:b + BLOCK]
        if np.all(np.abs(blk) < LARGE) and abs(s) < LARGE:
            k = np.arange(len(blk))
            res = (s + np.cumsum(np.ldexp(blk, k))) * np.ldexp(1.0, -(k + 1))
        else:
            res = np.empty(len(blk))
            for i, x in enumerate(blk):
                s = (s + x) / 2.0
                res[i] = s
        out[b:b + len(blk)] = res
        s = float(res[-1])
    return out


def fold_sequential(values, start: float = 0.0) -> list[float]:
    """The same fold one message at a time, bit for bit ``s = (s + v) / 2``."""
    return list(itertools.accumulate((float(v) for v in values), lambda s, v: (s + v) / 2.0, initial=float(start)))[1:]


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, str, pd.DataFrame]]:
    """The stretches of equal keys in each batch of a partition sorted by key."""
    for pdf in batches:
        keys = pdf["key"].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1 if len(keys) else []
        for low, high in itertools.pairwise([0, *cuts, len(keys)]):
            if high > low:
                yield int(pdf["part"].iloc[low]), keys[low], pdf.iloc[low:high]


def _partition_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First and last key of a partition, each with its number of messages and their fold from zero."""
    ends: list[list] = []
    for part, key, run in _runs(batches):
        if not ends or ends[-1][1] != key:
            ends = [*ends[:1], [part, key, 0, 0.0]]
        ends[-1][2] += len(run)
        ends[-1][3] = fold_sequential(run["value"].to_numpy(), ends[-1][3])[-1]
    yield pd.DataFrame(ends, columns=["part", "key", "n", "last"])


def starting_values(ends: list[tuple[int, str, int, float]]) -> dict[int, float]:
    """The state with which each partition's first key comes in, from the partitions' ends in order.

    A start counts half as much after each message, so a fold from ``s`` is the fold from zero
    plus ``s`` over a power of two; after some 1,100 messages nothing of it is left in a double.
    """
    starts, open_key, state = {}, None, 0.0
    for part, group in itertools.groupby(sorted(ends, key=lambda e: e[0]), key=lambda e: e[0]):
        for i, (_, key, n, last) in enumerate(group):
            if i == 0 and key == open_key:
                starts[part] = state
                state = math.ldexp(state, -n) + last
            else:
                open_key, state = key, last
    return starts


def smoothed_values(messages: DataFrame, partitions: int | None = None, rows_per_task: int = 1_000_000) -> DataFrame:
    """``(msg_id, key, smoothed)`` for every message of ``(msg_id, key, value)``.

    All keys take the same path. Messages are range-partitioned by key and id, about
    ``rows_per_task`` to a partition, and saved once; a key with more messages runs over several
    partitions. A first pass returns two rows per partition, from which the driver works out the
    state that each partition starts with; the second folds one message at a time from there.
    """
    checkpoint_dir(messages.sparkSession)
    rows = messages.select("msg_id", "key", "value")
    count = partitions or max(1, -(-rows.count() // rows_per_task))
    ranged = (rows.repartitionByRange(count, "key", "msg_id").sortWithinPartitions("key", "msg_id")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    ends = ranged.mapInPandas(_partition_ends, "part int, key string, n long, last double").collect()
    starts = starting_values([tuple(e) for e in ends])

    def fold_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_key, state = None, 0.0
        for part, key, run in _runs(batches):
            if key != open_key:
                state = starts.get(part, 0.0) if open_key is None else 0.0
            values = fold_sequential(run["value"].to_numpy(), state)
            open_key, state = key, values[-1]
            yield pd.DataFrame({"msg_id": run["msg_id"].to_numpy(), "key": key, "smoothed": values})

    return ranged.mapInPandas(fold_runs, OUTPUT_SCHEMA)
