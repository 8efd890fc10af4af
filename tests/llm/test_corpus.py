"""Quality rules, source mix, search, and the whole pipeline."""

import collections
import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import mixing, quality
from quarry.llm.common import rows_at_once, tokenizer_file


def test_repeated_windows_equal_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(300):
        words = [b"%d" % i for i in rng.integers(0, 2, rng.integers(0, 60))]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality.repeated_window_words(words) == len(covered)


def test_good_documents_stay(spark, mid_root):
    found = quality.document_quality(spark, mid_root)
    labels = spark.read.parquet(os.path.join(mid_root, "labels.parquet"))
    good = found.join(labels, "doc_id").where("quality = 1 AND NOT base_failed")
    assert good.where("NOT kept").count() <= 0.01 * good.count()
    assert found.where("base_failed AND kept").count() == 0


def test_texts_without_words_are_not_kept(spark):
    # Made-up texts: none, empty, white space, and one that passes.
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, " ".join(f"word{i}" for i in range(40)))]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, lang string")
    found = quality.judged(docs, tokenizer_file(quality.VOCABULARY)).collect()
    assert {r.doc_id: (r.n_words, r.base_failed, r.kept) for r in found} == {
        1: (0, True, False), 2: (0, True, False), 3: (0, True, False), 4: (40, False, True)}


def test_targets():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert mixing.target_sizes([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    assert mixing.target_sizes([], []) == [] and mixing.target_sizes([0, 9], [5, 2]) == [0.0, 9.0]


def test_permutations():
    for size in (1, 2, 5, 64, 1000):
        got = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 7))
        assert sorted(got) == list(range(size))


def test_mix_meets_targets_and_repeats(spark, mid_root):
    rows = mixing.document_mix(spark, mid_root).collect()
    assert all(r.taken <= 3 * r["size"] for r in rows)
    taken = collections.Counter()
    for r in rows:
        taken[r.source, r.target] += r.taken
    assert all(abs(n - target) <= 0.02 * target for (_, target), n in taken.items())
    assert sorted(rows) == sorted(mixing.document_mix(spark, mid_root).collect())


def test_small_sources_meet_their_targets(spark):
    # Made-up sources; all but the first are so small that they come up three times.
    sizes = {"a": 20_000, "b": 5, "c": 85, "d": 200}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = collections.Counter()
    for r in corpus_pipeline.mix_sources(spark, docs, "").collect():
        taken[r.source] += len(r.text.split())
    assert abs(taken.pop("a") - 19_420) <= 64 and taken == {"b": 15, "c": 255, "d": 600}


def test_mixed_texts_have_no_holes(spark, mid_root):
    docs = spark.read.parquet(os.path.join(mid_root, "documents.parquet"))
    whole = {r.doc_id: (r.source, r.text) for r in docs.collect()}
    cut, taken = collections.Counter(), collections.Counter()
    for r in mixing.mixed_documents(docs, shard_slots=500).collect():
        assert r.text in whole[r.doc_id][1] and r.n_chars == len(r.text)
        cut[r.source] += r.text != whole[r.doc_id][1]
        taken[r.source] += len(r.text.encode().split())
    assert max(cut.values()) <= 1
    targets = {r.source: r.target for r in mixing.mixed(docs)[0].select("source", "target").distinct().collect()}
    # A target is met up to half a block, and each of the three turns at most may end in a shorter one.
    assert all(abs(taken[s] - t) <= 3.5 * 64 for s, t in targets.items())


def test_one_document_of_each_class_stays(spark):
    # Made-up texts: missing and repeated ids, and a copy under another id.
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcde")
    rows = [(None, a), (None, b), (7, c), (7, d), (2, e), (1, e), (None, e), (1, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 5 and set(kept) == {(None, a), (None, b), (7, c), (7, d), (1, e)}


def test_pipeline(spark, small_root, nothing):
    packed = corpus_pipeline.run(spark, small_root)
    filled = packed.groupBy("sequence_id").agg(F.sum(F.size("ids")).alias("n"), F.max(F.expr("offset + length")).alias("end"))
    assert filled.where("n > 1024 OR n <> end").count() == 0 and filled.count() > 0
    docs = nothing
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_root)
    assert docs.count() == 0


def test_rows_at_once_bounds_batches_and_restores_the_setting(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    with rows_at_once(spark, 1):
        assert {r.n for r in spark.range(6).mapInArrow(sizes, "n long").collect()} == {1}
    assert spark.conf.get(setting) == before
