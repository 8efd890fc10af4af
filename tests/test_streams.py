"""Streams and smoothing: batch forms against brute force, streams against batch forms.

Stream inputs are landed as several Parquet files with rising modification times, processed
in more than one micro-batch, then more files are landed and the query is restarted on the
same checkpoint.
"""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from quarry.operators.smoothing import fold, fold_sequential, smoothed_values
from quarry.plans import posts as batch_posts
from quarry.plans import topics
from quarry.sources.records import parse_pairs
from quarry.sources.streams import TOPIC_SCHEMA
from quarry.streaming import posts as stream_posts
from quarry.sources import versions
from quarry.streaming.topics import correct_values, keyed_table, run_keyed_smoothing, run_smoothed_messages, upsert_newest
from tests.helpers import assert_same


def _land(folder, frames, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, frame in enumerate(frames, start):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        frame.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        stamp = 1_700_000_000 + 10 * i
        os.utime(path, (stamp, stamp))


def _topic_frame(rows):
    # Made-up topic messages for the test, including malformed payloads.
    base = dt.datetime(2026, 2, 10, 9, 0, tzinfo=dt.timezone.utc)
    return pd.DataFrame({
        "msg_id": pd.Series([r[0] for r in rows], dtype="int64"),
        "topic": "avg", "partition": pd.Series([0] * len(rows), dtype="int32"),
        "offset": pd.Series([r[0] for r in rows], dtype="int64"),
        "produced_at": [base + dt.timedelta(seconds=i) for i in range(len(rows))],
        "msg_key": pd.Series([None] * len(rows), dtype="object"),
        "payload": [r[1] for r in rows],
    })


def _brute_force(rows):
    state, out = {}, {}
    for msg_id, payload in sorted(rows):
        key, sep, value = payload.partition(",")
        try:
            ok = sep and key and "," not in value and value.replace("-", "", 1).replace(".", "", 1).isdigit() \
                and not value.startswith(".") and not value.endswith(".") and value.lstrip("-")[:1].isdigit()
        except ValueError:
            ok = False
        if not ok:
            continue
        state[key] = (state.get(key, 0.0) + float(value)) / 2.0
        out[msg_id] = (key, state[key])
    return out, state


ROWS = [(i, f"{'abcq'[i % 4]},{(i * 7) % 26}") for i in range(1, 400)]
ROWS += [(400, "a,10"), (401, "a,20"), (402, "a,4"), (403, "Q,2.5"), (404, "nocomma"), (405, ",3"),
         (406, "b,"), (407, "b,x"), (408, "b,1.5.2"), (409, "b,-3"), (410, "a,b,1"), (411, "c,.5")]


def test_fold_example():
    assert list(fold([10, 20, 4])) == [5.0, 12.5, 8.25]
    assert fold_sequential([10, 20, 4]) == [5.0, 12.5, 8.25]


def test_pairs_match_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        assert_same(topics.topic_message_pairs(spark, root), root, topics.TOPIC_MESSAGE_PAIRS_SQL,
                    ["msg_id", "key", "value"])


def test_sparse_ids_fold_equals_sequential_fold(spark):
    sparse = [(i * 1_000_003_019 + (i % 7), payload) for i, payload in ROWS]
    df = spark.createDataFrame(_topic_frame(sparse), TOPIC_SCHEMA)
    want, _ = _brute_force(sparse)
    got = {r.msg_id: r.smoothed for r in smoothed_values(parse_pairs(df), partitions=5, rows_per_task=10).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v[1], rel=1e-12, abs=1e-12) for k, v in want.items())


def test_partitioned_fold_equals_sequential_fold(spark):
    df = spark.createDataFrame(_topic_frame(ROWS), TOPIC_SCHEMA)
    want, _ = _brute_force(ROWS)
    for parts in (1, 3, 16):
        got = {r.msg_id: (r.key, r.smoothed)
               for r in smoothed_values(parse_pairs(df), partitions=parts, rows_per_task=10).collect()}
        assert got.keys() == want.keys()
        for k, (key, value) in want.items():
            assert got[k][0] == key and got[k][1] == pytest.approx(value, rel=1e-12, abs=1e-12)


def test_ordinary_keys_are_folded_exactly(spark):
    df = spark.createDataFrame(_topic_frame(ROWS), TOPIC_SCHEMA)
    want, _ = _brute_force(ROWS)
    mixed = ROWS + [(1000 + i, f"hot,{i % 26}") for i in range(300)]
    got = {r.msg_id: r.smoothed for r in smoothed_values(parse_pairs(df)).collect()}
    assert got == {k: v[1] for k, v in want.items()}
    # One key above the bound takes the split path; the others stay exact.
    df2 = spark.createDataFrame(_topic_frame(mixed), TOPIC_SCHEMA)
    want2, _ = _brute_force(mixed)
    got2 = {r.msg_id: (r.key, r.smoothed) for r in smoothed_values(parse_pairs(df2), rows_per_task=200).collect()}
    assert got2.keys() == want2.keys()
    for k, (key, value) in want2.items():
        if key == "hot":
            assert got2[k][1] == pytest.approx(value, rel=1e-12, abs=1e-12)
        else:
            assert got2[k][1] == value


def test_table_smoothing_on_odd_rows(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    rows = [(r.msg_id, r.payload) for r in spark.read.parquet(f"{root}/topic_messages.parquet").collect()]
    want, _ = _brute_force(rows)
    got = {r.msg_id: r.smoothed for r in topics.smoothed_value_per_message(spark, root).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v[1], rel=1e-12, abs=1e-12) for k, v in want.items())


def test_keyed_stream_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="quarry-keyed-")
    source, out = os.path.join(work, "landing"), os.path.join(work, "out")
    first, second = ROWS[:150], ROWS[150:]
    _land(source, [_topic_frame(first[:70]), _topic_frame(first[70:])])
    run_keyed_smoothing(spark, source, out, max_files_per_trigger=1)
    _land(source, [_topic_frame(second[:100]), _topic_frame(second[100:])], start=2)
    got = {r.word: r["count"] for r in run_keyed_smoothing(spark, source, out, max_files_per_trigger=1).collect()}
    _, want = _brute_force(ROWS)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, rel=1e-12) for k, v in want.items())


def test_message_stream_corrects_values_after_late_messages(spark):
    work = tempfile.mkdtemp(prefix="quarry-smooth-")
    source, out = os.path.join(work, "landing"), os.path.join(work, "out")
    frames = [_topic_frame(ROWS[i:i + 100]) for i in range(0, len(ROWS), 100)]
    done = []
    for number, k in enumerate([2, 0, 4, 1, 3]):  # late files; segments hold half a file each
        _land(source, [frames[k]], start=number)
        done += ROWS[100 * k:100 * k + 100]
        stream = run_smoothed_messages(spark, source, out, segment_ids=50).collect()
        want, newest = _brute_force(done)
        got = {r.msg_id: (r.key, r.smoothed) for r in stream}
        assert len(stream) == len(want) and got.keys() == want.keys()
        assert all(got[i] == (key, pytest.approx(v, rel=1e-12)) for i, (key, v) in want.items())
        assert {r.word: r["count"] for r in keyed_table(spark, out).collect()} == pytest.approx(newest, rel=1e-12)
    last: dict[str, float] = {}
    for r in sorted(stream, key=lambda r: r.msg_id):
        assert r.expected == (pytest.approx(last[r.key], rel=1e-12) if r.key in last else None)
        last[r.key] = r.smoothed


def test_repeated_batches_count_once_and_touch_their_own_keys(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-versions-"), "table")
    schema = "msg_id long, key string, value double"
    upsert_newest(spark.createDataFrame([(i, f"k{i % 40}", 1.0) for i in range(80)], schema), 0, path)
    before = versions.newest_folders(spark, path)
    late = spark.createDataFrame([(200, "k7", 3.0)], schema)
    for _ in range(2):  # the second time after a failure
        upsert_newest(late, 1, path)
        correct_values(late, 1, path + "-values")
    after = versions.newest_folders(spark, path)
    assert sum(before[b] != after[b] for b in after) == 1
    rows = {r.key: r for r in versions.read_buckets(spark, path, "key string, smoothed double").collect()}
    assert len(rows) == 40 and rows["k7"].smoothed == (0.75 + 3) / 2 and rows["k8"].smoothed == 0.75
    assert versions.read_buckets(spark, path + "-values/values", "msg_id long").count() == 1


def test_only_the_newest_messages_are_kept(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-versions-"), "table")
    rows = [(i, "busy", float(i % 7)) for i in range(3000)]
    for version, part in enumerate((rows[::2], rows[1::2])):
        upsert_newest(spark.createDataFrame(part, "msg_id long, key string, value double"), version, path)
    row = versions.read_buckets(spark, path, "smoothed double, newest array<struct<msg_id: long>>").first()
    assert row.smoothed == fold_sequential([v for _, _, v in rows])[-1] and len(row.newest) == 1200


def test_a_second_output_replaces_the_first(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-versions-"), "report")
    assert versions.read_output(spark, path, "id long", "json").count() == 0
    first = versions.replace_output(spark.range(5), path, "json")
    reader = versions.read_output(spark, path, "id long", "json")
    versions.replace_output(spark.range(10, 12), path, "json")
    assert sorted(r["id"] for r in versions.read_output(spark, path, "id long", "json").collect()) == [10, 11]
    assert reader.count() == 5 and os.path.isdir(first)  # whoever reads the first keeps its rows


def test_jump_alerts_match_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        assert_same(topics.message_jump_alerts(spark, root), root, topics.MESSAGE_JUMP_ALERTS_SQL,
                    ["msg_id", "key", "value", "expected"])


def _posts_frames(spark, root, parts):
    frame = spark.read.parquet(f"{root}/posts.parquet").toPandas()
    frame["created_at"] = pd.to_datetime(frame["created_at"], utc=True)
    size = -(-len(frame) // parts)
    return [frame.iloc[i:i + size] for i in range(0, len(frame), size)]


def test_document_stream_equals_batch_after_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    work = tempfile.mkdtemp(prefix="quarry-docs-")
    source, out = os.path.join(work, "landing"), os.path.join(work, "out")
    frames = _posts_frames(spark, root, 4)
    prices = batch_posts.usd_prices(batch_posts.quotes(spark, root))
    _land(source, frames[:2])
    stream_posts.run_sentiment_documents(spark, source, prices, out, max_files_per_trigger=1)
    _land(source, frames[2:], start=2)
    docs = stream_posts.run_sentiment_documents(spark, source, prices, out, max_files_per_trigger=1)
    cols = batch_posts.DOCUMENT_COLUMNS
    got = sorted(tuple(r) for r in docs.select(*cols).collect())
    want = sorted(tuple(r) for r in batch_posts.stored_documents(spark, root).collect())
    assert got == want
    millis = docs.select("created_at", "created_at_ms").collect()
    assert all(int(r.created_at_ms) == int(r.created_at.timestamp() * 1000) for r in millis)


def test_keyword_stream_equals_batch_filter(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    work = tempfile.mkdtemp(prefix="quarry-kw-")
    source, out = os.path.join(work, "landing"), os.path.join(work, "out")
    _land(source, _posts_frames(spark, root, 3))
    got = sorted(tuple(r) for r in stream_posts.run_keyword_posts(spark, source, out, 1).collect())
    batch = batch_posts.keyword_posts(batch_posts.posts(spark, root)).select("post_id", "created_at", "text")
    assert got == sorted(tuple(r) for r in batch.collect())


def test_keyword_tokens(spark):
    # Made-up posts for the test.
    rows = [(1, "en", "I like bitcoin"), (2, "en", "$btc up"), (3, "en", "#Bitcoin"), (4, "en", "Bitcoins"),
            (5, "en", "BTC"), (6, "en", "Bitcoin, again"), (7, "de", "Bitcoin"), (8, "en", None),
            (9, "en", "so\nBITCOIN\t!")]
    df = spark.createDataFrame(rows, "post_id long, lang string, text string")
    assert sorted(r.post_id for r in batch_posts.keyword_posts(df).collect()) == [1, 2, 9]


def test_price_stamp_and_preview(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="quarry-stamp-")
    source = os.path.join(work, "landing")
    _land(source, _posts_frames(spark, root, 3))
    prices = batch_posts.usd_prices(batch_posts.quotes(spark, root))
    stamped = stream_posts.run_price_stamp(spark, source, prices, os.path.join(work, "stamp"), 1)
    newest = prices.where("usd IS NOT NULL").orderBy("quoted_at", "quote_id", ascending=False).first().usd
    kept = batch_posts.keyword_posts(batch_posts.posts(spark, root)).count()
    assert stamped.count() == kept
    assert {r.price for r in stamped.select("price").distinct().collect()} == {newest}
    preview = stream_posts.run_batch_preview(spark, source, os.path.join(work, "preview"), max_files_per_trigger=1)
    per_batch = {r.batch_id: r["count"] for r in preview.groupBy("batch_id").count().collect()}
    assert per_batch and all(n <= 15 for n in per_batch.values())
    assert preview.columns[:3] == ["text", "sentiment", "sentiment_int"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_smoothing_jobs_match_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(topics.smoothed_value_per_message(spark, root), root, topics.SMOOTHED_VALUE_PER_MESSAGE_SQL,
                ["msg_id", "key", "smoothed"])
    assert_same(topics.keyed_smoothing_stream(spark, root), root, topics.KEYED_SMOOTHING_STREAM_SQL,
                ["word", "count"])


def test_keyword_stream_job_matches_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        assert_same(stream_posts.keyword_posts_stream(spark, root), root, stream_posts.KEYWORD_POSTS_STREAM_SQL,
                    ["post_id", "created_at", "text"])
        assert_same(stream_posts.sentiment_stream_documents(spark, root), root, batch_posts.STORED_DOCUMENTS_SQL,
                    batch_posts.DOCUMENT_COLUMNS)


def test_keyed_table_does_not_depend_on_file_order_batches_or_restarts(spark):
    rows = [(i, f"a,{i % 26}") for i in range(1, 131)]
    _, want = _brute_force(rows)
    late = [r for r in rows if r[0] not in (127, 128)] + rows[126:128]  # two ids land last
    for size, per_batch in ((13, 1), (13, 128), (65, 1)):
        work = tempfile.mkdtemp(prefix="quarry-order-")
        source, out = os.path.join(work, "landing"), os.path.join(work, "out")
        frames = [_topic_frame(late[i:i + size]) for i in range(0, len(late), size)]
        _land(source, frames[1:], start=1)
        run_keyed_smoothing(spark, source, out, max_files_per_trigger=per_batch)
        _land(source, frames[:1], start=-259_200)  # dated thirty days earlier, landed before a resume
        assert {r.word: r["count"] for r in run_keyed_smoothing(spark, source, out).collect()} == want
