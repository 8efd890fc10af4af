import os

import pytest

from quarry.operators.graph import connected_components
from quarry.plans import social
from tests.helpers import assert_same

CASES = [
    (social.follow_graph_vertices, social.FOLLOW_GRAPH_VERTICES_SQL, ["id", "name", "age"]),
    (social.member_in_degrees, social.MEMBER_IN_DEGREES_SQL, ["id", "in_degree"]),
    (social.member_out_degrees, social.MEMBER_OUT_DEGREES_SQL, ["id", "out_degree"]),
    (social.member_degree_profile, social.MEMBER_DEGREE_PROFILE_SQL, ["id", "name", "age", "in_degree", "out_degree"]),
    (social.balanced_members, social.BALANCED_MEMBERS_SQL, ["id", "name"]),
    (social.follow_lines, social.FOLLOW_LINES_SQL, ["src", "dst", "likes", "src_name", "dst_name", "line"]),
    (social.strong_follow_lines, social.STRONG_FOLLOW_LINES_SQL, ["src", "dst", "likes", "src_name", "dst_name", "line"]),
    (social.oldest_follower, social.OLDEST_FOLLOWER_SQL, ["id", "name", "follower", "follower_age"]),
    (social.avg_follower_age, social.AVG_FOLLOWER_AGE_SQL, ["id", "name", "avg_age"]),
    (social.senior_components, social.SENIOR_COMPONENTS_SQL, ["id", "name", "component"]),
    (social.member_mutual_follows, social.MEMBER_MUTUAL_FOLLOWS_SQL, ["id", "n_mutual"]),
    (social.member_clustering, social.MEMBER_CLUSTERING_SQL, ["id", "name", "n_contacts", "n_triangles", "clustering"]),
    (social.senior_members, social.SENIOR_MEMBERS_SQL, ["id", "name", "age"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, folder, job, sql, columns):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), root, sql, columns)


def _union_find(ids, pairs):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def test_components_equal_union_find_on_a_long_chain(spark):
    # A path 0-1-...-199 given in shuffled directions, two triangles, a self-loop and isolated vertices.
    ids = list(range(260))
    pairs = [(i + 1, i) if i % 3 else (i, i + 1) for i in range(199)]
    pairs += [(210, 211), (211, 212), (212, 210), (230, 231), (231, 232), (232, 230), (240, 240), (241, 205)]
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(pairs + pairs[:5], "src long, dst long")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == _union_find(ids, pairs)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_union_find_on_random_graphs(spark, seed):
    import random

    rnd = random.Random(seed)
    ids = list(range(150))
    pairs = [(rnd.randrange(150), rnd.randrange(150)) for _ in range(rnd.choice([20, 80, 160]))]
    pairs += [(149 - i, 140) for i in range(3)]  # a ready-made star
    v = spark.createDataFrame([(i,) for i in ids], "id long")
    e = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.id: r.component for r in connected_components(v, e).collect()}
    assert got == _union_find(ids, pairs)
