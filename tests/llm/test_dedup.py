"""Lines, near duplicates and recurring passages against brute force."""

import itertools
import os

import numpy as np
import pytest

from quarry.llm import lines, passages, simhash


@pytest.fixture(scope="module")
def docs(spark, small_root):
    return spark.read.parquet(os.path.join(small_root, "documents.parquet"))


def words_of(docs):
    return {r.doc_id: (r.text or "").encode().split() for r in docs.collect()}


def test_repeated_lines_equal_brute_force(spark, docs):
    # Made-up neighbours: a replaced, an inserted and a deleted word, and two edits.
    base = "one two three four five six seven eight nine ten".split()
    edits = [base, base[:3] + ["x"] + base[4:], base[:5] + ["y"] + base[5:], base[1:], ["p", *base[1:-1], "q"]]
    # Made-up short lines: exact repeats go, lines one word apart stay.
    edits += [["Fine", "print."], ["Fine", "print."], ["Fine", "prints."], base[:7], base[:8]]
    made = spark.createDataFrame([(10_000 + i, " ".join(w)) for i, w in enumerate(edits)], "doc_id long, text string")
    all_docs = docs.select("doc_id", "text").union(made)
    placed = [((r.doc_id, n), line.split()) for r in sorted(all_docs.collect()) for n, line in
              enumerate((r.text or "").encode().split(b"\n")) if line.split()]
    want = {place for i, (place, words) in enumerate(placed)
            if any(words == other or min(len(words), len(other)) >= lines.MIN_WORDS and lines.within_one_edit(words, other)
                   for _, other in placed[:i])}
    assert {(r.doc_id, r.line) for r in lines.repeated_lines(all_docs).collect()} == want
    assert {i for i, _ in want if i >= 10_000} == {10_001, 10_002, 10_003, 10_006}


def test_documents_that_share_an_id_keep_their_own_lines(spark):
    # Made-up texts: two under id 7, two without an id, and a copy.
    rows = [(1, "seen before"), (7, "first of two\nseen before"), (7, "other text\nr s"), (None, "no id\nat all"),
            (None, "none here\nseen before\nat all"), (7, "other text\nr s")]
    left = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = [line for text in {r.text for r in left} for line in text.split("\n")]
    assert sorted(kept) == sorted({line for _, text in rows for line in text.split("\n")})  # each line once


def test_classes_equal_brute_force(docs):
    got = {r.doc_id: (r.fp, r.component_id) for r in simhash.near_duplicate_classes(docs).collect()}
    ids, prints = sorted(got), {i: np.uint64(got[i][0] % 2**64) for i in got}
    first = {i: i for i in ids}
    for _ in ids:
        before = dict(first)
        for a, b in itertools.combinations(ids, 2):
            if np.bitwise_count(prints[a] ^ prints[b]) <= 4:
                first[a] = first[b] = min(first[a], first[b])
        if first == before:
            break
    assert {i: c for i, (_, c) in got.items()} == first


def test_split_buckets_keep_all_links(spark):
    rng = np.random.default_rng(5)
    near = [int(v) for v in np.unique(np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)))]
    prints = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in near], "fp long")
    for size in (3, 20_000):
        links = simhash.fingerprint_links(prints, len(near), 4, bucket_size=size).collect()
        reached, grown = {links[0].src}, True
        while grown:
            more = {x for e in links if {e.src, e.dst} & reached for x in (e.src, e.dst)} - reached
            reached, grown = reached | more, bool(more)
        assert len(reached) == len(near)


@pytest.mark.parametrize("shard_rows", [10_000, 3])
def test_recurring_windows_equal_brute_force(docs, shard_rows):
    window, seen = 35, {}
    texts = words_of(docs)
    for words in texts.values():
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            seen[key] = seen.get(key, 0) + 1
    want = {}
    for doc_id, words in texts.items():
        covered = {i + k for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for k in range(window)}
        if covered:
            want[doc_id] = covered
    keyed = docs.selectExpr("doc_id AS row_key", "text")
    got = {r.row_key: {i for run in r.runs for i in range(run["first"], run["last"] + 1)}
           for r in passages.recurring_words(keyed, window, shard_rows).collect()}
    assert got == want and want


def test_bitmap_misses_no_row(spark, docs, monkeypatch):
    keyed = docs.selectExpr("xxhash64(doc_id) AS row_key", "text")
    keys = keyed.where("row_key % 3 = 0").select("row_key")
    some, rest = passages.marked(keyed, keys)
    assert some.count() + rest.count() == keyed.count() and some.count() < 0.6 * keyed.count()
    assert rest.join(keys, "row_key", "left_semi").count() == 0
    monkeypatch.setattr(passages, "MOST_BITS", 8)
    assert passages.marked(keyed, keys) == (keyed, None)


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_word_hashes_tell_words_apart(piece):
    text = " one two\ttwo\n\x0bone  on e \u00a0one \u00fcber ".encode()
    words, hashes = text.split(), passages.word_hashes(text, piece).tolist()
    assert len(words) == len(hashes)
    assert all((a == b) == (x == y) for a, x in zip(words, hashes) for b, y in zip(words, hashes))
    assert not len(passages.word_hashes(b"", piece)) and not len(passages.word_hashes(b" \n ", piece))


def test_odd_rows(odd, nothing):
    for table in (odd, nothing):
        n = table.count()
        assert simhash.near_duplicate_classes(table).count() == n
        assert passages.without_recurring_passages(table).count() == n
        assert lines.without_repeated_lines(table).columns == table.columns
    left = {r.doc_id: r.text for r in lines.without_repeated_lines(odd).collect()}
    assert left[0] is None and left[1] == "" and 6 not in left
