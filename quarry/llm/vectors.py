"""Near-duplicate vectors by NN-descent: links between all vectors whose cosine reaches a threshold.

Equal vectors count once until the end. Each vector keeps a short list of its nearest neighbours, and whoever is near one's
neighbour is probably near oneself: in every round the neighbours of each vector, in both directions, meet and are compared
with each other, and lists take up what is nearer than their last entry. Only groups with an entry that is new since the last
round meet again. The first lists come from a few tables of random hyperplanes, each of which groups vectors that
lie on the same sides.

A list full of links is saturated: there may be more. It is not refined further but enlarged to the vector's whole class,
which holds all its links by definition. Classes are the components of the links seen in any comparison; their members are
compared exactly, in blocks, and only counts leave a block. An audit then compares a bounded sample of vectors with all
others. While too many links are missing, the descent goes on from further hyperplanes.
"""

from __future__ import annotations

import itertools
import math
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import Batches, saved
from quarry.operators.graph import connected_components
from quarry.sources.tables import read_table

NEIGHBOURS = 8
TABLES = 8
#: Vectors that one table groups together, on average.
TABLE_GROUP = 64
#: Larger groups are dealt out at random.
LARGEST_GROUP = 256


def group_runs(batches: Batches) -> Iterator[tuple[dict[str, np.ndarray], list[tuple[int, int, np.ndarray]]]]:
    """Rows sorted by ``grp``, in runs of whole groups: the other columns, and each group's bounds and unit vectors.

    Vectors of one group are equally long.
    """
    waiting = None
    for batch in itertools.chain(batches, [None]):
        tables = ([] if waiting is None else [waiting]) + ([] if batch is None else [pa.Table.from_batches([batch])])
        rows = pa.concat_tables(tables).combine_chunks() if tables else None
        if not rows:
            continue
        keys = rows.column("grp").to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if batch is not None:  # the last group may go on in the next batch
            waiting = rows.slice(edges[-2])
            edges.pop()
        vectors = rows.column("vector").combine_chunks()
        vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
        values, at = vectors.values.to_numpy(), vectors.offsets.to_numpy()
        groups = []
        for a, b in itertools.pairwise(edges):
            matrix = values[at[a]:at[b]].reshape(b - a, -1).astype(np.float64)
            groups.append((a, b, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)))
        yield {c: rows.column(c).to_numpy() for c in rows.column_names if c not in ("grp", "vector")}, groups


def spanning_pairs(close: np.ndarray) -> list[tuple[int, int]]:
    """As many of the pairs in a symmetric matrix as connect all that any of them connect."""
    waiting, pairs = np.flatnonzero(close.any(axis=1)), []
    while len(waiting):
        frontier, waiting = [int(waiting[0])], waiting[1:]
        while frontier and len(waiting):
            at = frontier.pop()
            near = close[at, waiting]
            found, waiting = waiting[near].tolist(), waiting[~near]
            pairs += [(at, k) for k in found]
            frontier += found
    return pairs


def unit_sides(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """``grp, node, fresh``: each vector once per table, with those that lie on the same sides of its hyperplanes."""
    bits = max(0, math.ceil(math.log2(max(1, count) / TABLE_GROUP)))

    def place(batches: Batches) -> Batches:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                of = np.flatnonzero(sizes == size)
                matrix = vectors.take(pa.array(of)).flatten().to_numpy().reshape(len(of), size)
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).normal(size=(size, TABLES * bits))
                sides = (matrix.astype(np.float64) @ planes[size] > 0).reshape(len(of), TABLES, bits)
                for table in range(TABLES):
                    side = sides[:, table] @ (1 << np.arange(bits, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(of), table)), pa.array(np.full(len(of), size)), pa.array(side.astype(np.int64)),
                         pa.array(nodes[of])], ["number", "size", "side", "node"])

    placed = vectors.select("node", "vector").mapInArrow(place, "number long, size long, side long, node long")
    return placed.select(F.xxhash64(F.lit(seed), "number", "size", "side").alias("grp"), "node", F.lit(True).alias("fresh"))


def met(members: DataFrame, vectors: DataFrame, lists: DataFrame | None, threshold: float, neighbours: int) -> DataFrame:
    """``node, other, cosine, listed``: what the members of each group find in it, nearer than their lists' last entries.

    Pairs that have met before are passed over. Beside what is to be listed, enough links are returned to connect each class.
    """
    sizes = (members.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.max("fresh").alias("any")).where("any AND n > 1")
             .select("grp", F.ceil(F.col("n") / LARGEST_GROUP).alias("parts")))
    dealt = members.join(sizes, "grp").select(
        F.when(F.col("parts") == 1, F.col("grp")).otherwise(F.xxhash64("grp", F.pmod(F.xxhash64("node", "grp"), "parts")))
        .alias("grp"), "node", "fresh")
    last = F.lit(-2.0)
    if lists is not None:
        # Saturated lists take up nothing more: above all cosines.
        ends = lists.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("cosine").alias("least"))
        vectors = vectors.join(ends, "node", "left")
        last = F.when(F.col("n") < neighbours, -2.0).when(F.col("least") >= threshold, 2.0).otherwise(F.coalesce("least", last))
    rows = dealt.join(vectors.select("node", "vector", last.alias("last")), "node").select("grp", "node", "fresh", "last", "vector")

    def compare(batches: Batches) -> Batches:
        for columns, groups in group_runs(batches):
            found = []
            for a, b, unit in groups:
                fresh, last, cosine = columns["fresh"][a:b], columns["last"][a:b], unit @ unit.T
                np.fill_diagonal(cosine, -2)
                new = np.where(fresh[:, None] | fresh, cosine, -2)
                nearest = np.argpartition(-new, min(neighbours, b - a) - 1, axis=1)[:, :neighbours]
                i, k = np.nonzero(np.take_along_axis(new, nearest, 1) > np.maximum(last, -1.5)[:, None])
                links = np.array(spanning_pairs(cosine >= threshold), np.int64).reshape(-1, 2)
                i, j = np.r_[i, links[:, 0]], np.r_[nearest[i, k], links[:, 1]]
                found.append((columns["node"][a + i], columns["node"][a + j], cosine[i, j], np.arange(len(i)) < len(k)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 ["node", "other", "cosine", "listed"])

    return rows.repartition("grp").sortWithinPartitions("grp").mapInArrow(
        compare, "node long, other long, cosine double, listed boolean")


def merged(lists: DataFrame | None, found: DataFrame, neighbours: int) -> DataFrame:
    """``node, other, cosine, fresh``: the nearest of both; an entry is fresh if the lists did not have it before."""
    every = found.withColumn("fresh", F.lit(True))
    if lists is not None:
        every = every.union(lists.withColumn("fresh", F.lit(False)))
    once = every.repartition("node").groupBy("node", "other").agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
    nearest = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return once.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours).drop("place")


def class_links(members: DataFrame, threshold: float, block_rows: int = 4096) -> DataFrame:
    """``node, n_links``: how many vectors of its class each one is linked with, its own copies left out.

    ``members`` has ``component, node, vector, copies``. Classes above ``block_rows`` are compared part by part.
    """
    parts = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    blocks = (members.join(parts, "component").withColumn("own", own)
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select(F.xxhash64("component", F.least("own", "with"), F.greatest("own", "with")).alias("grp"), "node",
                      (F.col("own") <= F.col("with")).alias("low"), (F.col("own") >= F.col("with")).alias("high"), "copies", "vector"))

    def count(batches: Batches) -> Batches:
        for columns, groups in group_runs(batches):
            for a, b, unit in groups:
                low, high, copies = (columns[c][a:b] for c in ("low", "high", "copies"))
                links = np.zeros(b - a, np.int64)
                for at in range(0, b - a, 512):
                    rows = slice(at, at + 512)
                    close = unit[rows] @ unit.T >= threshold
                    # Both sides of a block that compares two parts, or every pair of a part with itself.
                    close &= (low[rows, None] & high) | (high[rows, None] & low)
                    close[np.arange(len(close)), np.arange(at, at + len(close))] = False
                    links[rows] = close @ copies
                yield pa.RecordBatch.from_arrays([pa.array(columns["node"][a:b]), pa.array(links)], ["node", "n_links"])

    counted = blocks.repartition("grp").sortWithinPartitions("grp").mapInArrow(count, "node long, n_links long")
    return counted.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def audited_recall(vectors: DataFrame, linked: DataFrame, threshold: float, sample: int) -> float:
    """Share of their links that ``sample`` vectors have in ``linked``, measured against all vectors.

    Every sampled vector with a link counts alike. The sample is taken by a hash of the vectors' numbers.
    """
    asked = vectors.orderBy(F.xxhash64("node")).limit(sample).collect()
    by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size in {len(r["vector"]) for r in asked}:
        rows = [r for r in asked if len(r["vector"]) == size]
        unit = np.array([r["vector"] for r in rows], np.float64)
        by_size[size] = np.array([r["node"] for r in rows]), unit / np.linalg.norm(unit, axis=1, keepdims=True)

    def compare(batches: Batches) -> Batches:
        totals = {size: np.zeros(len(nodes), np.int64) for size, (nodes, _) in by_size.items()}
        for batch in batches:
            all_nodes, vectors, copies = batch.column("node").to_numpy(), batch.column("vector"), batch.column("copies").to_numpy()
            sizes = np.diff(vectors.offsets.to_numpy())
            for size, (nodes, unit) in by_size.items():
                of = np.flatnonzero(sizes == size)
                matrix = vectors.take(pa.array(of)).flatten().to_numpy().reshape(len(of), size).astype(np.float64)
                close = unit @ (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).T >= threshold
                totals[size] += (close & (nodes[:, None] != all_nodes[of])) @ copies[of]
        for size, (nodes, _) in by_size.items():
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(totals[size])], ["node", "n"])

    true = vectors.select("node", "vector", "copies").mapInArrow(compare, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    share = true.where("n > 0").join(linked, "node", "left").agg(F.avg(F.coalesce("n_links", F.lit(0)) / F.col("n"))).first()[0]
    return 1.0 if share is None else share


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and every component finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, neighbours: int = NEIGHBOURS, recall: float = 0.99,
                           sample: int = 2000, rounds: int = 12) -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors`` (``vec_id, embedding``).

    ``n_links`` counts the other rows whose cosine is at least ``threshold``, equal vectors included; ``component_id`` is the
    smallest ``vec_id`` reachable over links. Vectors without a direction (null, zero, with null or non-finite components)
    and vectors of different lengths have no links. Repeated rows are vectors of their own; a null ``vec_id`` stays null.
    If the audit still misses ``recall`` after ``rounds`` rounds, a warning says so.
    """
    keyed = vectors.select(F.col("vec_id").cast("long"), "embedding", usable(F.col("embedding")).alias("usable"),
                           F.xxhash64("embedding").alias("h"), F.hash("embedding").alias("h2"))
    distinct = (keyed.where("usable").groupBy("h", "h2")
                .agg(F.first("embedding").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id")))
    nodes = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    count, lists, links, reached = nodes.count(), None, None, None
    members = unit_sides(nodes, count, 0)
    for number in range(1, rounds + 1):
        found = saved(met(members, nodes, lists, threshold, neighbours), "vector-neighbours")
        seen = found.where(F.col("cosine") >= threshold).select(F.col("node").alias("src"), F.col("other").alias("dst"))
        links = seen if links is None else links.union(seen)
        new = saved(merged(lists, found.where("listed").drop("listed"), neighbours), "vector-lists")
        lists = new.drop("fresh")
        if number == rounds or number > 1 and 1000 * new.where(F.col("fresh") & (F.col("cosine") >= threshold)).count() <= count:
            ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
            classes = saved(nodes.join(connected_components(ends, links).withColumnRenamed("id", "node"), "node"), "vector-classes")
            linked = saved(class_links(classes, threshold), "vector-links")
            reached = audited_recall(nodes, linked, threshold, sample)
            if reached >= recall:
                break
            if number == rounds:
                warnings.warn(f"near-duplicate vectors: {reached:.3f} of the links of sampled vectors were found")
        around = new.select(F.col("node").alias("grp"), F.col("other").alias("node"), "fresh").union(
            new.select(F.col("other").alias("grp"), "node", "fresh"))
        members = around.groupBy("grp", "node").agg(F.max("fresh").alias("fresh"))
        if reached is not None:
            members = members.union(unit_sides(nodes, count, number))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = (nodes.select("node", "h", "h2", "copies", "first_id").join(linked, "node", "left")
             .join(classes.select("node", "component"), "node", "left").join(first, "component", "left")
             .select("h", "h2", F.lit(True).alias("usable"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "first_id").alias("component_id")))
    return keyed.join(known, ["h", "h2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_classes(spark, root: str) -> DataFrame:
    """Links and class of every vector among all embeddings; the one with the class's smallest id is kept."""
    found = near_duplicate_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
