"""Mixing document sources to target weights.

The documents of each source are strung together in a pseudorandom order and cut into blocks of even length. A source's target
is counted in whole turns through its blocks and single blocks for the rest, so small sources meet theirs too. The mix is a
row of equal output shards of block-sized slots. For each shard a multinomial draw says how many of its slots each source gets,
and the slots that all draws together give a source beyond its target go to the sources left below theirs. The n-th slot
of a source takes the n-th block of a pseudorandom permutation of the source's blocks, and starts a new one when all are
used. A last turn that needs only some of the blocks permutes the first ones: neighbouring blocks, and so whole documents,
but for the one at the edge, which ends early. Permutations are computed for each index by itself, so slots are made in parallel
and meet their blocks in one equi-join by block number.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import WORD_PATTERN, Batches, saved, texts, word_count
from quarry.operators.sequence import running_offsets
from quarry.sources.tables import read_table

WORD = re.compile(WORD_PATTERN.encode())
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight; what exceeds ``max_repeats`` times a size is shared anew by weight."""
    targets, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0..size-1 for each ``key``, evaluated at ``index``.

    Four Feistel rounds permute the next larger even power of two; results beyond ``size`` are permuted again.
    """
    half = (np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2))).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        h, m, k = half[outside], mask[outside], key[outside].astype(np.uint64)
        left, right = value[outside] >> h, value[outside] & m
        for turn in range(1, 5):
            mixed = (right + k * np.uint64(4) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        value[outside] = (left << h) | right
        outside = value >= size.astype(np.uint64)
    return value.astype(np.int64)


def even_blocks(sizes: Sequence[int], block: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and length of each source's blocks: the fewest of at most ``block`` words, as even as whole words allow."""
    words = np.array(sizes, np.int64)
    blocks = -(-words // block)
    return blocks, np.maximum(1, -(-words // np.maximum(1, blocks)))


def block_quotas(sizes: Sequence[int], targets: Sequence[float], block: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of blocks of each source, and how many the mix takes of them, repeats counted."""
    blocks, _ = even_blocks(sizes, block)
    turns = np.array(targets) / np.maximum(1, np.array(sizes, np.int64))
    return blocks, np.clip(np.rint(turns * blocks).astype(np.int64), np.minimum(1, blocks), MAX_REPEATS * blocks)


def drawn_slots(spark, quota: np.ndarray, shard_slots: int, seed: int) -> DataFrame:
    """``shard, source_no, n, first``: each shard's draw, and the first of its slots that a source gets."""
    total = int(quota.sum())
    shards = -(-total // shard_slots)

    def draw(frames):
        for frame in frames:
            for shard in frame["id"].tolist():
                slots = min(shard_slots, total - shard * shard_slots)
                n = np.random.default_rng([seed, shard]).multinomial(slots, quota / total)
                rows = pd.DataFrame({"shard": shard, "source_no": np.arange(len(n)), "n": n, "first": np.cumsum(n) - n})
                yield rows[rows["n"] > 0]

    return spark.range(0, shards, 1, max(1, -(-shards // 64))).mapInPandas(draw, "shard long, source_no int, n long, first long")


def slot_blocks(draws: DataFrame, blocks: np.ndarray, quota: np.ndarray, shard_slots: int, seed: int) -> DataFrame:
    """``shard, slot, source_no, block, epoch``: the block of every slot, from draws that each know those ``before`` them."""
    drawn = np.zeros(len(quota), np.int64)
    for row in draws.groupBy("source_no").agg(F.sum("n").alias("n")).collect():  # one row per source
        drawn[row["source_no"]] = row["n"]
    earlier = np.cumsum(drawn) - drawn
    # Slots beyond a source's quota are numbered over all sources, and so are the slots that others lack.
    over, lack = np.maximum(drawn - quota, 0), np.maximum(quota - drawn, 0)
    over_before, lack_upto = np.cumsum(over) - over, np.cumsum(lack)

    def fill(frames):
        for frame in frames:
            for shard, drawer, n, first, before in frame.itertuples(index=False):
                turn = before - earlier[drawer] + np.arange(n)
                source = np.full(n, drawer)
                extra = turn >= quota[drawer]
                number = over_before[drawer] + turn[extra] - quota[drawer]
                taker = np.searchsorted(lack_upto, number, side="right")
                source[extra], turn[extra] = taker, drawn[taker] + number - lack_upto[taker] + lack[taker]
                epoch = turn // blocks[source]
                size = np.minimum(blocks[source], quota[source] - epoch * blocks[source])
                block = permuted(turn % blocks[source], size, (source * 1009 + epoch) * 8191 + seed)
                slot = permuted(first + np.arange(n), np.full(n, shard_slots), np.full(n, shard + seed))
                yield pd.DataFrame({"shard": shard, "slot": slot, "source_no": source, "block": block, "epoch": epoch})

    numbered = running_offsets(draws, ["source_no", "shard"], "n", start_col="before")
    return numbered.select("shard", "source_no", "n", "first", "before").mapInPandas(
        fill, "shard long, slot long, source_no int, block long, epoch long")


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, block: int = 64, shard_slots: int = 16_384,
          seed: int = 42, row_no: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Mix all ``docs``: the sized documents, and the mix as stretches of their words.

    Returns ``(doc_id, row_no, source, size, source_size, target)`` with one row per input row, and
    ``(shard, slot, epoch, row_no, first_word, n_words)``. Sources are ranked by code point, null last, and take the
    weights in turn; together their targets equal the size of all documents. Texts without words are never drawn.
    Repeated rows are mixed as rows of their own; ``row_no`` names a column that numbers the rows, if there is one.
    The same rows and seed give the same mix. The driver holds one entry per source.
    """
    spark = docs.sparkSession
    row = F.col(row_no) if row_no else F.monotonically_increasing_id()
    size = word_count(F.col("text"))
    sized = saved(docs.select(F.col("doc_id").cast("long"), "source", size.alias("size"), row.alias("row_no")), "sized")
    totals = sorted(((r["source"], r["size"]) for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [n for _, n in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    starts = [0, *itertools.accumulate(sizes)]
    lengths = even_blocks(sizes, block)[1].tolist()
    sources = spark.createDataFrame(
        [(i, s, n, t, a, b) for i, ((s, n), t, a, b) in enumerate(zip(totals, targets, starts, lengths))],
        "source_no int, source string, source_size long, target double, source_start long, length long")
    known = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    shuffled = known.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "size"))
    numbered = running_offsets(shuffled, ["source_no", "order", "doc_id", "row_no"], "size")
    laid = saved(numbered.withColumn("start", F.col("start") - F.col("source_start")).drop("source_start", "order"), "laid-out")

    length = F.col("length")
    last = F.floor((F.col("start") + F.col("size") - 1) / length)
    cut = (laid.where("size > 0")
           .select("source_no", "row_no", "start", "size", "length",
                   F.explode(F.sequence(F.floor(F.col("start") / length), last)).alias("block")))
    low = F.greatest(F.col("block") * length, F.col("start"))
    high = F.least((F.col("block") + 1) * length, F.col("start") + F.col("size"))
    stretches = cut.select("source_no", "block", "row_no", (low - F.col("start")).alias("first_word"),
                           (high - low).alias("n_words"))

    if not sum(sizes):
        empty = "shard long, slot long, epoch long, row_no long, first_word long, n_words long"
        return laid.select("doc_id", "row_no", "source", "size", "source_size", "target"), spark.createDataFrame([], empty)
    blocks, quota = block_quotas(sizes, targets, block)
    draws = saved(drawn_slots(spark, quota, shard_slots, seed), "shard-draws")
    slots = slot_blocks(draws, blocks, quota, shard_slots, seed)
    # Slots grow with the corpus, but Spark takes them for as few as the draws they are made from and would broadcast them.
    mix = slots.hint("merge").join(stretches, ["source_no", "block"]).select(
        "shard", "slot", "epoch", "row_no", "first_word", "n_words")
    return laid.select("doc_id", "row_no", "source", "size", "source_size", "target"), mix


def drawn_words(text: str, first: int, stop: int) -> str:
    """The words of a text from ``first`` up to ``stop`` and what stands between them; the whole text if these are all."""
    data = text.encode()
    spans = [m.span() for m in WORD.finditer(data)]
    return text if (first, stop) == (0, len(spans)) else data[spans[first][0]:spans[stop - 1][1]].decode()


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a row for each turn through its source that draws a document.

    A row is whole or, at most once for each source, one unbroken stretch of a document. ``n_chars``, if there is such a
    column, follows the text. A row keeps its ``doc_id`` each time it comes up. Rows equal in id, source and text are drawn
    as one row whose size counts as often. Null and empty texts are never drawn.
    """
    keyed = docs.withColumn("_row_no", F.xxhash64("doc_id", "source", "text"))
    _, mix = mixed(keyed, row_no="_row_no", **options)
    turns = (mix.groupBy(F.col("row_no").alias("_row_no"), "epoch")
             .agg(F.min("first_word").alias("_first"), F.max(F.col("first_word") + F.col("n_words")).alias("_stop")).drop("epoch"))

    names = docs.columns
    kinds = {**{f.name: f.dataType.simpleString() for f in docs.schema.fields}, "n_chars": "bigint"}

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            drawn = [drawn_words(*d) for d in zip(texts(batch), *(batch.column(c).to_pylist() for c in ("_first", "_stop")))]
            changed = {"text": pa.array(drawn, pa.string()), "n_chars": pa.array([len(t) for t in drawn], pa.int64())}
            yield pa.RecordBatch.from_arrays([changed[c] if c in changed else batch.column(c) for c in names], names)

    return keyed.join(turns, "_row_no").mapInArrow(cut, ", ".join(f"`{c}` {kinds[c]}" for c in names))


def document_mix(spark, root: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    laid, mix = mixed(read_table(spark, root, "documents"))
    taken = mix.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    return (laid.join(taken, "row_no", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))
