"""Importance resampling against plain counts."""

import collections
import hashlib
import math
import os
import re
import zlib

from pyspark.sql import functions as F

from quarry.llm import resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_ngrams(text, max_words):
    words = WORD.findall((text or "").encode().lower())
    return [b" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def test_scan_yields_all_ngrams():
    for text in ("", " -- ", "One", "a-b  c\tDÄ é\x00f 12", "x" * 100_000):
        for most in (1, 2, 3):
            _, got = resampling.ngram_buckets(text.encode(), resampling.ngram_patterns(most), 10_000)
            assert got == [zlib.crc32(g) % 10_000 for g in plain_ngrams(text, most)]


def test_weights_and_ranks_equal_plain_counts(spark, small_root):
    rows = spark.read.parquet(os.path.join(small_root, "documents.parquet")).collect()
    target = spark.read.parquet(os.path.join(small_root, "benchmark.parquet")).collect()
    grams = {r.doc_id: [zlib.crc32(g) % 10_000 for g in plain_ngrams(r.text, 1)] for r in rows}
    ours = collections.Counter(b for g in grams.values() for b in g)
    theirs = collections.Counter(zlib.crc32(g) % 10_000 for r in target for g in plain_ngrams(r.text, 1))
    total = (sum(ours.values()) + 10_000, sum(theirs.values()) + 10_000)
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * total[0] / ((ours[b] + 1) * total[1]))) for b in range(10_000)]
    want = {}
    for doc_id, found in grams.items():
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        noise = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        want[doc_id] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32))), None]
    long = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    for rank, doc_id in enumerate(long[:len(long) // 10], 1):
        want[doc_id][3] = rank
    got = resampling.document_importance(spark, small_root).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == want


def test_documents_like_the_target_are_drawn(spark):
    # Made-up texts: one in ten is about boats, like the target.
    rows = [(i, " ".join([("boat sail harbour wind" if i % 10 == 0 else "tax form office stamp")] * 10)) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("the boat left the harbour under sail " * 20,)], "text string")
    drawn = [r.doc_id for r in resampling.resampled(docs, target, max_words=2).collect()]
    # The noise lets others in too; by chance alone, about five of the drawn ones would be about boats.
    assert len(drawn) == 50 and sum(i % 10 == 0 for i in drawn) >= 25


def test_odd_rows(odd, nothing):
    found = resampling.importance(odd.withColumn("rank", F.lit("mine")), odd, min_words=0, share=(1, 1)).collect()
    assert sorted(r.rank for r in found) == list(range(1, odd.count() + 1)) and {r.kept for r in found} == {"mine"}
    assert all(r.weight == r.n_features == 0 for r in found if r.doc_id in (0, 1, 2))
    assert resampling.importance(nothing, odd).count() == 0
    assert resampling.importance(odd, nothing).count() == odd.count()
