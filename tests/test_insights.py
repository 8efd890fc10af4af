"""Sessions, ranks, suggestions, clusters, trends and streamed error rates."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from quarry.operators.clusters import clusters
from quarry.operators.graph import connected_components
from quarry.operators.ranking import pagerank
from quarry.operators.recurrent import RecurrentModel
from quarry.operators.sessions import sessions
from quarry.plans import logs, members, posts
from quarry.streaming import logs as log_streams
from quarry.streaming.runner import read_batches, write_batch
from tests.helpers import duck_rows, spark_rows


def test_sessions_split_at_the_pause_and_cross_midnight(spark):
    at = lambda *hm: dt.datetime(2026, 7, 1, *hm)
    rows = [("a", at(10, 0)), ("a", at(10, 29, 59)), ("a", at(10, 59, 59)), ("b", at(23, 50)), ("b", at(23, 50)),
            ("b", dt.datetime(2026, 7, 2, 0, 10))]
    found = sessions(spark.createDataFrame(rows, "host string, ts timestamp_ntz"), "host", "ts")
    assert spark_rows(found) == [("a", at(10, 0), at(10, 29, 59), 2), ("a", at(10, 59, 59), at(10, 59, 59), 1),
                                 ("b", at(23, 50), dt.datetime(2026, 7, 2, 0, 10), 3)]
    assert sessions(spark.createDataFrame([], "host string, ts timestamp_ntz"), "host", "ts").count() == 0


def test_sessions_shuffle_stretches_once(spark):
    # Made-up requests: one a second for two hours, then one after a pause.
    start = dt.datetime(2024, 5, 1, 23, 0)
    times = [start + dt.timedelta(seconds=i) for i in (*range(7200), 9000)]
    found = sessions(spark.createDataFrame([("a", t) for t in times] + [("a", None)], "host string, ts timestamp_ntz"), "host", "ts")
    assert sorted(r.n for r in found.collect()) == [1, 1, 7200]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("HashAggregate") == 2 and plan.count("Exchange hashpartitioning") <= 2


def test_pagerank_solves_its_equation(spark):
    rng = np.random.default_rng(3)
    n, edges = 60, [(int(a), int(b)) for a, b in rng.integers(0, 50, (200, 2))] + [(i, 0) for i in range(1, 50)]
    follows = np.zeros((n, n))
    for a, b in edges:
        follows[b, a] += 1
    out = follows.sum(axis=0)
    want = np.linalg.solve(np.eye(n) - 0.85 * follows / np.maximum(out, 1), np.full(n, 0.15))
    got = pagerank(spark.range(n), spark.createDataFrame(edges, "src long, dst long"))
    ranks = {r["id"]: r["rank"] for r in got.collect()}
    assert len(ranks) == n and all(ranks[i] == pytest.approx(want[i], rel=1e-3) for i in range(n))


def test_clusters_part_what_one_link_joins(spark):
    group = [(a, b, 1.0) for base in (0, 10) for a in range(base, base + 6) for b in range(a + 1, base + 6)]
    edges = spark.createDataFrame([*group, (5, 10, 0.8)], "src long, dst long, weight double")
    found = {r["id"]: r["cluster"] for r in clusters(edges).collect()}
    assert len(found) == 12 and len(set(found.values())) == 2 and found[0] == found[5] != found[10] == found[15]
    assert connected_components(edges.select("src").union(edges.select("dst")).distinct().toDF("id"), edges).where(
        "component <> 0").count() == 0
    assert clusters(edges.limit(0)).count() == 0


def test_half_written_and_replayed_batches_count_once(spark):
    path = tempfile.mkdtemp(prefix="quarry-batches-")
    rows = spark.range(5)
    write_batch(rows, 0, path)
    write_batch(rows, 0, path)  # stored, but the stream stopped before it noted so
    rows.limit(2).write.parquet(f"{path}/rows/batch_id=1/attempt=stopped")
    write_batch(rows.limit(0), 2, path)
    assert sorted(r["id"] for r in read_batches(spark, path, "id long").collect()) == list(range(5))
    write_batch(rows, 1, path)
    assert read_batches(spark, path, "id long").groupBy("batch_id").count().count() == 2


def test_error_rates_do_not_depend_on_batches_or_restarts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="quarry-errors-")
    lines = logs.raw_log(spark, root)
    for part in (2, 0):  # later lines first
        lines.where(f"line_id % 4 >= {part} AND line_id % 4 < {part + 2}").repartition(3).write.mode("append").parquet(f"{work}/in")
        found = log_streams.run_error_rate(spark, f"{work}/in", f"{work}/out", max_files_per_trigger=2)
    assert spark_rows(found) == duck_rows(root, logs.LOG_ERROR_RATE_SQL)


def test_people_with_awkward_names(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-people-"), "people.txt")
    with open(path, "w", encoding="utf-8", newline="") as file:  # made up for the test
        file.write('1,"a, ""b"" \\",  7\n2,,\n3,""," 8"\n4," é\r\nx\ny ", x\n')
    found = members.import_people(spark, path, "member_id name age").orderBy("member_id").collect()
    assert [tuple(r) for r in found] == [(1, 'a, "b" \\', 7), (2, None, None), (3, "", 8), (4, " é\r\nx\ny ", None)]


def test_recurrent_model_agrees_with_one_sentence_at_a_time(spark, data_dir):
    model = RecurrentModel.load(spark.read.parquet(os.path.join(data_dir, "sf0.001", "sentiment_model.parquet")))
    sentences = ["Bitcoin looks great today!", "", "an unknownword, terrible", "Good. good"]
    for sentence, chances in zip(sentences, model.classes(sentences)):
        state = np.zeros(8)
        for word in sentence.lower().replace("!", "").replace(",", "").replace(".", "").split():
            vector = model.vectors[model.words.get(word, -1)]
            state = np.tanh(model.hidden @ np.r_[vector, state] + model.hidden_bias)
        score = np.exp(model.output @ state + model.output_bias)
        assert chances == pytest.approx(score / score.sum())
