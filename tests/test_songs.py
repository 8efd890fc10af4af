import itertools
import os

import pytest

from quarry.operators.clusters import clusters
from quarry.operators.similarity import set_similarity_pairs
from quarry.plans import songs
from tests.helpers import assert_same

CASES = [
    (songs.tag_dictionary_job, songs.TAG_DICTIONARY_SQL, ["tag_id", "name"]),
    (songs.song_tag_sets_job, songs.SONG_TAG_SETS_SQL, ["song_id", "title", "artist", "tags"]),
    (songs.song_pairs_jaccard, songs.SONG_PAIRS_JACCARD_SQL, ["src", "dst", "jaccard"]),
    (songs.song_tag_popularity, songs.SONG_TAG_POPULARITY_SQL, ["tag", "n_songs"]),
    (songs.similar_songs_graph, songs.SIMILAR_SONGS_GRAPH_SQL,
     ["src", "src_title", "src_artist", "dst", "dst_title", "dst_artist", "jaccard"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, folder, job, sql, columns):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), root, sql, columns)


def test_threshold_is_strict_and_in_doubles(spark):
    # 7 of 10 fails; 63 of 90 passes through double rounding; identical sets pass.
    base = [f"t{i}" for i in range(63)]
    rows = [
        (1, [f"a{i}" for i in range(7)] + ["x1", "x2", "x3"]),
        (2, [f"a{i}" for i in range(7)]),
        (3, base + [f"p{i}" for i in range(14)]),
        (4, base + [f"q{i}" for i in range(13)]),
        (5, ["solo"]), (6, ["solo"]), (7, []), (8, []),
    ]
    df = spark.createDataFrame(rows, "id long, s array<string>")
    got = {(r.src, r.dst): (r.common, r.total) for r in set_similarity_pairs(df, "id", "s", 0.7).collect()}
    assert got == {(3, 4): (63, 90), (5, 6): (1, 1)}


def test_join_equals_brute_force(spark):
    import random

    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(40)]
    weights = [1.0 / (i + 1) for i in range(40)]
    rows = []
    for i in range(300):
        n = rnd.choice([0, 1, 2, 3, 5, 8, 12, 20])
        s = sorted(set(rnd.choices(vocab, weights, k=n)))
        if i % 7 == 0 and rows:
            s = sorted(set(rows[-1][1]) | {rnd.choice(vocab)})
        rows.append((i, s))
    want = set()
    for (a, sa), (b, sb) in itertools.combinations(rows, 2):
        common, total = len(set(sa) & set(sb)), len(set(sa) | set(sb))
        if total and float(common) > float(total) * 0.7:
            want.add((a, b))
    df = spark.createDataFrame(rows, "id long, s array<string>")
    got = {(r.src, r.dst) for r in set_similarity_pairs(df, "id", "s", 0.7).collect()}
    assert got == want


def test_join_plan_has_no_nested_loop(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b"])], "id long, s array<string>")
    plan = set_similarity_pairs(df, "id", "s", 0.7)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_join_equals_brute_force_on_large_near_copies(spark):
    import random

    rnd = random.Random(11)
    vocab = [f"t{i}" for i in range(120)]
    weights = [1.0 / (i + 1) ** 0.5 for i in range(120)]
    rows = []
    for i in range(160):
        if i % 3 and rows:
            base = set(rows[-1][1])
            for _ in range(rnd.randrange(0, 6)):
                base.discard(rnd.choice(sorted(base))) if base and rnd.random() < 0.5 else base.add(rnd.choice(vocab))
            s = sorted(base)
        else:
            s = sorted(set(rnd.choices(vocab, weights, k=rnd.choice([5, 20, 40, 60]))))
        rows.append((i, s))
    want = set()
    for (a, sa), (b, sb) in itertools.combinations(rows, 2):
        common, total = len(set(sa) & set(sb)), len(set(sa) | set(sb))
        if total and float(common) > float(total) * 0.7:
            want.add((a, b))
    df = spark.createDataFrame(rows, "id long, s array<string>")
    got = {(r.src, r.dst) for r in set_similarity_pairs(df, "id", "s", 0.7).collect()}
    assert got == want and len(want) > 20


def test_no_table_of_songs_is_broadcast(spark, small_root):
    # Arrays of tags are far larger than Spark's estimate, so a broadcast of them would not stay small.
    plan = songs.similar_songs_graph(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_copies_link_to_other_songs_but_not_to_each_other(spark):
    # Made-up songs: copies under other ids, and a song of the same tags with another artist.
    tags = ["a", "b", "c", "d"]
    rows = [(i, "Song", "Ann", tags) for i in range(5)] + [(9, "Song", "Bob", tags), (10, "Tune", "Cid", tags + ["e"])]
    sets = spark.createDataFrame(rows, "song_id long, title string, artist string, tags array<string>")
    got = sorted((r.src, r.dst, r.jaccard) for r in songs.similar_pairs(sets).collect())
    links = [(i, 9, 1.0) for i in range(5)] + [(i, 10, 0.8) for i in (*range(5), 9)]
    assert got == sorted(links + [(b, a, j) for a, b, j in links])


def test_clusters_are_found_without_broadcasts(spark):
    # A chain of dense groups: labels and components grow with the graph, so no round may send them through the driver.
    edges = [(10 * g + a, 10 * g + b, 1.0) for g in range(4) for a in range(5) for b in range(a)] + [(10 * g, 10 * g + 10, 0.1) for g in range(3)]
    runs = spark._jsparkSession.sharedState().statusStore()
    before = runs.executionsCount()
    found = clusters(spark.createDataFrame(edges, "src long, dst long, weight double"))
    assert len({r.cluster for r in found.collect()}) == 4
    plans = [runs.executionsList().apply(i).physicalPlanDescription() for i in range(before, runs.executionsCount())]
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)
