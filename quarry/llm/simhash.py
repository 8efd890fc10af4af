"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint holds one bit per position that is set in more than half of the hashes of a document's word shingles.
Two documents are linked when their fingerprints differ in few bits, and linked documents form classes.

Fingerprints that are equal count once. For each distinct one the distances to a fixed set of reference fingerprints
(pivots) are tabulated. By the triangle inequality two fingerprints within distance d differ by at most d in every
table entry, so most pairs are discarded by their largest entry difference and only the survivors are compared bit by
bit. Pairs meet in buckets: 64 bits are cut into blocks, and whoever differs in at most d bits agrees on all but d of
the blocks, so each choice of blocks to agree on gives one bucket key and no link is missed. More blocks give longer
keys; their number follows the number of fingerprints. Within a bucket the links are searched outwards from one
fingerprint at a time, and only those that join something new are returned: as many as needed to connect each class,
never all pairs. Buckets above a size are split into pairs of parts, which tasks search separately.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Batches, raw_texts, saved
from quarry.operators.graph import connected_components
from quarry.sources.tables import read_table

HASH_SEED = 42
BITS = 64
#: Reference fingerprints, drawn once from a seeded generator.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of an UTF-8 text, with A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([digest(join(words[i:i + shingle]), HASH_SEED) for i in range(max(1, len(words) - shingle + 1))],
                      dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):  # bounds the unpacked bits of very long texts
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, fp``: every row's fingerprint as a signed 64-bit number. A null text has no words."""

    def compute(batches: Batches) -> Batches:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in raw_texts(batch)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fp long")


def block_masks(count: int, max_bits: int) -> list[int]:
    """Bit masks of the bucket keys: each choice of blocks that two linked fingerprints may agree on.

    The fewest blocks are taken whose keys are long enough to tell ``count`` random fingerprints apart.
    """
    for blocks in range(max_bits + 1, 2 * max_bits + 1):
        agree = blocks - max_bits
        if count <= 2 ** (BITS * agree // blocks):
            break
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(block, agree)]


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs within ``max_bits`` of each other that connect every class of ``values``."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int16)
    waiting, links = np.arange(len(values)), []
    while len(waiting) > 1:
        frontier, waiting = [int(waiting[0])], waiting[1:]
        while frontier and len(waiting):
            at = frontier.pop()
            near = waiting[np.abs(table[waiting] - table[at]).max(axis=1) <= max_bits]
            near = near[np.bitwise_count(values[near] ^ values[at]) <= max_bits]
            if len(near):
                links += [(at, int(k)) for k in near]
                frontier += near.tolist()
                waiting = np.setdiff1d(waiting, near, assume_unique=True)
    return links


def fingerprint_links(distinct: DataFrame, count: int, max_bits: int = 4, bucket_size: int = 20_000) -> DataFrame:
    """``src, dst``: links that connect all fingerprints (column ``fp``, each once) reachable from each other."""
    masks = F.array(*[F.lit(m - 2**64 if m >= 2**63 else m) for m in block_masks(count, max_bits)])
    keyed = (distinct.select("fp", F.posexplode(masks).alias("choice", "mask"))
             .select("fp", F.xxhash64("choice", F.col("fp").bitwiseAND(F.col("mask"))).alias("key")))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    shared = sizes.where("n > 1").select("key", F.ceil(F.col("n") / bucket_size).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    buckets = (keyed.join(shared, "key")
               .select("fp", "key", part.alias("a"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("b"))
               .select("fp", F.xxhash64("key", F.least("a", "b"), F.greatest("a", "b")).alias("bucket")))

    def search(frames):
        # A bucket may run over several batches, so the last one of each batch waits for the next.
        kept = pd.DataFrame({"fp": [], "bucket": []}, dtype=np.int64)
        for frame in itertools.chain(frames, [None]):
            rows = kept if frame is None else pd.concat([kept, frame], ignore_index=True)
            if rows.empty:
                continue
            keys, values = rows["bucket"].to_numpy(), rows["fp"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            if frame is not None:
                kept, starts, ends = rows.iloc[starts[-1]:], starts[:-1], ends[:-1]
            found = [(values[a + i], values[a + j]) for a, b in zip(starts.tolist(), ends.tolist()) if b - a > 1
                     for i, j in spanning_links(values[a:b], max_bits)]
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"src": pairs[:, 0], "dst": pairs[:, 1]})

    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(search, "src long, dst long").distinct()


def near_duplicate_classes(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fp, component_id``: each row's fingerprint and the smallest ``doc_id`` reachable over links.

    Documents without words share fingerprint 0 and are linked like any others. Repeated rows and null ids are kept;
    a class of null ids only has a null ``component_id``. An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    distinct = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = saved(fingerprint_links(distinct.select("fp"), distinct.count(), max_bits), "fingerprint-links")
    linked = connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")).distinct(), links)
    members = distinct.join(linked.withColumnRenamed("id", "fp"), "fp", "left")
    members = members.select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    first = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = saved(members.join(first, "component").select("fp", "component_id"), "fingerprint-classes")
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def document_classes(spark, root: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate class of every document."""
    found = near_duplicate_classes(read_table(spark, root, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
