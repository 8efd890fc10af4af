"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import vectors


def brute_force(rows, threshold=0.95):
    """``vec_id: (n_links, component_id)`` for vectors with a direction."""
    ids = [i for i, _ in rows]
    unit = np.array([v for _, v in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= threshold
    first = np.array(ids)
    while True:
        least = np.where(close, first, max(ids)).min(axis=1)
        if (least == first).all():
            return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, close.sum(axis=1), first)}
        first = least


def found(df):
    return {r.vec_id: (r.n_links, r.component_id) for r in df.collect()}


@pytest.fixture(scope="module")
def made():
    """Made-up vectors: a third near one direction, pairs, a chain whose ends are no links, copies, and noise."""
    rng = np.random.default_rng(3)
    centre, noise = rng.normal(size=16), rng.normal(size=(900, 16))
    group = centre + 0.2 * rng.normal(size=(500, 16))
    pairs = noise[:100] + 0.05 * rng.normal(size=(100, 16))
    plane = np.linalg.qr(rng.normal(size=(16, 2)))[0]
    chain = [np.cos(a) * plane[:, 0] + np.sin(a) * plane[:, 1] for a in np.arange(0, 1.5, 0.25)]
    every = [*group, *noise, *pairs, *chain, *[centre] * 5]
    return [(int(i), [float(x) for x in every[k]]) for i, k in enumerate(rng.permutation(len(every)))]


def test_links_and_classes_equal_brute_force(spark, made):
    df = spark.createDataFrame(made, "vec_id long, embedding array<float>")
    want = brute_force(made)
    assert found(vectors.near_duplicate_vectors(df)) == want
    assert max(n for n, _ in want.values()) > vectors.NEIGHBOURS  # lists had to be enlarged


def test_descent_finds_neighbours_that_no_table_grouped(spark, made):
    # Groups of random members, three for each vector; only neighbours' neighbours can lead on from there.
    rows = [(i, v, 1) for i, v in made]
    nodes = spark.createDataFrame(rows, "node long, vector array<float>, copies long").checkpoint()
    members, lists = nodes.select(F.explode(F.array(*[F.xxhash64("node", F.lit(k)) % 20 + 100 * k for k in range(3)])).alias("grp"),
                                  "node", F.lit(True).alias("fresh")), None
    recalls = []
    unit = np.array([v for _, v in made])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosine = unit @ unit.T - 2 * np.eye(len(unit))
    nearest = {made[i][0]: made[int(k)][0] for i, k in enumerate(cosine.argmax(axis=1))}
    for _ in range(6):
        new = vectors.merged(lists, vectors.met(members, nodes, lists, 2.0, 8).drop("listed"), 8).checkpoint()
        lists = new.drop("fresh")
        got = {(r.node, r.other) for r in lists.collect()}
        recalls.append(sum(pair in got for pair in nearest.items()) / len(nearest))
        members = new.selectExpr("node AS grp", "other AS node", "fresh").union(new.selectExpr("other", "node", "fresh"))
        members = members.groupBy("grp", "node").agg(F.max("fresh").alias("fresh"))
    assert recalls[0] < 0.3 and recalls[-1] > 0.9, recalls


def test_large_classes_are_counted_in_parts(spark, made):
    members = spark.createDataFrame([(7, i, v, 1 + i % 2) for i, v in made[:60]],
                                    "component long, node long, vector array<float>, copies long")
    whole = {tuple(r) for r in vectors.class_links(members, 0.5).collect()}
    assert whole == {tuple(r) for r in vectors.class_links(members, 0.5, block_rows=7).collect()} and len(whole) == 60


def test_vectors_without_a_direction_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, []),
            (8, [2.0, 0.0]), (9, [1.0, 0.0, 0.0]), (9, [1.0, 0.0, 0.0]), (None, [0.0, 1.0]), (10, [-1.0, 0.0])]
    df = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id long, embedding array<float>, n_links string")
    got = sorted((tuple(r) for r in vectors.near_duplicate_vectors(df).collect()), key=lambda r: (r[0] is None, r))
    assert got == [(1, 1, 1), *[(i, 0, i) for i in range(2, 8)], (8, 1, 1), (9, 1, 9), (9, 1, 9), (10, 0, 10), (None, 0, None)]
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0
