import os

import pytest

from quarry.operators.asof import asof_join
from quarry.operators.sentiment import main_sentiment, sentences
from quarry.plans import posts
from tests.helpers import assert_same

CASES = [
    (posts.price_quote_usd, posts.PRICE_QUOTE_USD_SQL, ["quote_id", "quoted_at", "usd"]),
    (posts.post_sentences, posts.POST_SENTENCES_SQL, ["post_id", "pos", "sentence"]),
    (posts.sentence_scores, posts.SENTENCE_SCORES_SQL, ["post_id", "pos", "sentence", "score"]),
    (posts.post_sentiment, posts.POST_SENTIMENT_SQL, ["post_id", "sentiment_int", "sentiment"]),
    (posts.post_price_asof, posts.POST_PRICE_ASOF_SQL, ["post_id", "created_at", "price"]),
    (posts.stored_documents, posts.STORED_DOCUMENTS_SQL, posts.DOCUMENT_COLUMNS),
    (posts.dash_total_job, posts.DASH_TOTAL_SQL, ["n"]),
    (posts.dash_sentiment_counts_job, posts.DASH_SENTIMENT_COUNTS_SQL, ["sentiment", "n"]),
    (posts.dash_sentiment_histogram_job, posts.DASH_SENTIMENT_HISTOGRAM_SQL, ["bucket", "sentiment", "n"]),
    (posts.dash_avg_price_job, posts.DASH_AVG_PRICE_SQL, ["bucket", "avg_price"]),
    (posts.dash_avg_sentiment_job, posts.DASH_AVG_SENTIMENT_SQL, ["bucket", "avg_sentiment"]),
]


@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, folder, job, sql, columns):
    root = os.path.join(data_dir, folder)
    assert_same(job(spark, root), root, sql, columns)


def test_sentence_rules(spark):
    # Made-up post texts for the test.
    rows = [(1, "I am worried... really worried."), (2, "  Great!!!  Fine?ok"), (3, None), (4, "   "),
            (5, "a. bb. a")]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r.id: (r.s, r.m) for r in df.select("id", sentences("text").alias("s"),
                                                main_sentiment("text").alias("m")).collect()}
    assert got[1] == (["I am worried...", "really worried."], 1)
    assert got[2] == (["Great!!!", "Fine?", "ok"], 4)
    assert got[3] == ([], None) and got[4] == ([], None)
    assert got[5][0] == ["a.", "bb.", "a"]


def test_asof_matches_brute_force_across_buckets(spark):
    import datetime as dt
    import random

    # Made-up quotes and posts for the test.
    rnd = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    quotes = [(i, base + dt.timedelta(seconds=rnd.randrange(0, 20000)), float(i)) for i in range(40)]
    quotes += [(100, quotes[0][1], 100.0)]  # same time as quote 0: the greater id wins
    events = [(i, base + dt.timedelta(seconds=rnd.randrange(-500, 25000))) for i in range(500)]
    q = spark.createDataFrame(quotes, "quote_id long, quoted_at timestamp, usd double")
    e = spark.createDataFrame(events, "post_id long, created_at timestamp")
    got = {r.post_id: r.price for r in asof_join(e, "post_id", "created_at", q, "quote_id", "quoted_at", "usd",
                                                 bucket_seconds=600, rows_per_task=7).collect()}
    for pid, ts in events:
        cands = [(t, qid, v) for qid, t, v in quotes if t <= ts]
        assert got[pid] == (max(cands)[2] if cands else None)
