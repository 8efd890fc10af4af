"""Packing documents into as few fixed-length token sequences as possible.

Every document becomes its token ids and an end id. Longer ones are cut into full pieces, the first of which may be
shorter. Pieces are dealt by hash into groups, and each group is packed best-fit decreasing in its own task.
Dual-feasible functions give a lower bound on the sequences that a group's pieces need: a group that meets its bound
is done. The others give up the pieces of every sequence with room left, which are dealt anew and packed again, until a
round saves nothing. No task holds more than a group, whatever the number of documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import TEXTS_AT_ONCE, Batches, rows_at_once, saved, sliced, texts, tokenizer_file
from quarry.llm.tokens import encoder
from quarry.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
END_ID = 2


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    A null or empty text is one piece that holds only the end id. Repeated rows give repeated pieces; other columns
    play no part. ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit numbers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Batches) -> Batches:
        codec = encoder(rank_file)
        for batch in sliced(batches):
            doc, piece, start, length, crc, ids = [], [], [], [], [], []
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), map(codec.whole, texts(batch))):
                data += end
                total = len(data) // 4
                first = total % capacity or capacity
                for k, at in enumerate([0, *range(first, total, capacity)]):
                    stop = first if k == 0 else at + capacity
                    part = data[4 * at:4 * stop]
                    doc.append(doc_id)
                    piece.append(k)
                    start.append(at)
                    length.append(stop - at)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, dtype="<i4"))
            columns = [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece: largest first, each into the fullest bin that still takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some open bin has room for exactly r more tokens
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[i], offsets[i] = chosen, capacity - room
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins, offsets


def bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The most bins that any of two families of dual-feasible functions proves necessary.

    A dual-feasible function maps sizes so that whatever fits one bin still maps to at most one bin, so the mapped
    total never exceeds the number of bins of any packing.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    best = -(-int(sizes @ counts) // capacity)
    for least in range(1, capacity // 2 + 1):  # drop what is smaller, round up what leaves less room than that
        mapped = np.where(sizes > capacity - least, capacity, np.where(sizes < least, 0, sizes))
        best = max(best, -(-int(mapped @ counts) // capacity))
    for k in range(1, 21):  # round to multiples of 1/k of a bin unless (k + 1) copies fill bins exactly
        scaled = (k + 1) * sizes
        mapped = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int(mapped @ counts) // (k * capacity)))
    return best


def pack(pieces: DataFrame, capacity: int = 1024, group_size: int = 4096, rounds: int = 4,
         expected: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``length`` from 1 to ``capacity``.

    ``group_size`` is the number of pieces that one task packs at a time; ``rounds`` bounds how often pieces are
    exchanged. ``expected`` says roughly how many rows there are, if counting them would compute them twice. Every row is packed once, repeated rows included; an empty table gives an empty result.
    """
    keys = [c for c in pieces.columns if c != "ids"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        proven = len(filled) == bin_lower_bound(lengths, capacity)
        return group.assign(bin=bins, offset=offsets, settled=proven | (filled[bins] == capacity))

    def deal(rows: DataFrame, count: int, turn: int) -> DataFrame:
        groups = -(-count // group_size)
        return (rows.withColumn("grp", F.pmod(F.xxhash64(F.lit(turn), *keys), F.lit(max(1, groups))))
                .groupBy("grp").applyInPandas(pack_group, fields + ", grp long, bin long, offset long, settled boolean"))

    def bins_of(rows: DataFrame) -> int:
        return rows.where("offset = 0").count()

    left, done, turn = pieces, [], 0
    count = pieces.count() if expected is None else expected
    with rows_at_once(pieces.sparkSession, TEXTS_AT_ONCE):
        packed = saved(deal(left, count, turn), "packed").withColumn("turn", F.lit(turn))
    while turn < rounds:
        turn += 1
        loose = packed.where("not settled")
        count = loose.count()
        if not count:
            break
        with rows_at_once(pieces.sparkSession, TEXTS_AT_ONCE):
            again = saved(deal(loose.select(pieces.columns), count, turn), "packed").withColumn("turn", F.lit(turn))
        if bins_of(again) >= bins_of(loose):
            break
        done.append(packed.where("settled"))
        packed = again
    for part in done:
        packed = packed.unionByName(part)
    number = F.shiftleft(F.col("turn").cast("long"), 58) + F.shiftleft("grp", 20) + F.col("bin")
    return packed.select(*pieces.columns, number.alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The finished sequences: ``sequence_id, doc_ids, tokens``, from packed pieces that carry their ``ids``.

    A sequence holds at most one capacity of tokens, so no group is large.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.flatten("parts.ids").alias("tokens")))


def packed_documents(spark, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 1024 tokens."""
    with rows_at_once(spark, TEXTS_AT_ONCE):
        pieces = saved(token_pieces(read_table(spark, root, "documents"), tokenizer_file(VOCABULARY)), "pieces")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
