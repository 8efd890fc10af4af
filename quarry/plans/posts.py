"""Social posts about Bitcoin: sentences, sentiment, prices and the dashboard panels.

Posts re-delivered by the feed repeat a ``post_id`` with an identical row. Per-post
results keep one row per ``post_id``; the stored documents keep every delivered row, as
the feed produced them. Sentiment is scored inside each row (see
:mod:`quarry.operators.sentiment`) and prices come from the bucketed as-of join of
:mod:`quarry.operators.asof`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.asof import asof_join
from quarry.operators.recurrent import RecurrentModel, model_scores
from quarry.operators.topk import top_k_per_group
from quarry.operators.sentiment import (main_sentiment, mentions_any, raw_sentences, sentence_score, sentences,
                                       sentiment_label, trim_sentence)
from quarry.sources.tables import read_table

KEYWORDS = ["Bitcoin", "$BTC"]
LANGUAGE = "en"
BUCKET_SECONDS = 30
DOCUMENT_COLUMNS = ["created_at", "text", "sentiment", "sentiment_int", "price"]


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts").select("post_id", "created_at", "lang", "user_name", "text")


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_quotes").select("quote_id", "quoted_at", "body")


def usd_prices(quotes_df: DataFrame) -> DataFrame:
    """``(quote_id, quoted_at, usd)``: the top-level numeric USD field of each quote body.

    The body is parsed once into a VARIANT; USD counts only when it is a JSON number, so
    ``"n/a"`` and quoted numbers give null, as do bodies that are null or not JSON.
    """
    v = F.try_parse_json("body")
    usd = F.try_variant_get(v, "$.USD", "variant")
    numeric = F.schema_of_variant(usd).rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$")
    deduped = quotes_df.dropDuplicates(["quote_id"])
    return deduped.select("quote_id", "quoted_at",
                          F.when(numeric, F.try_variant_get(v, "$.USD", "double")).alias("usd"))


def keyword_posts(df: DataFrame, keywords: list[str] = KEYWORDS, lang: str = LANGUAGE) -> DataFrame:
    """Posts in ``lang`` with a whitespace token equal to a keyword, ignoring case."""
    return df.where((F.col("lang") == lang) & mentions_any("text", keywords))


def scored(df: DataFrame) -> DataFrame:
    score = main_sentiment("text")
    return df.withColumn("sentiment_int", score).withColumn("sentiment", sentiment_label(F.col("sentiment_int")))


def with_price(df: DataFrame, prices: DataFrame, id_col: str = "post_id") -> DataFrame:
    return asof_join(df, id_col, "created_at", prices, "quote_id", "quoted_at", "usd", "price")


def documents(posts_df: DataFrame, prices: DataFrame) -> DataFrame:
    """The stored sentiment documents: every delivered keyword post, scored and priced.

    Re-delivered rows share a ``post_id``, so the as-of join is keyed by a row id of its own.
    """
    kept = keyword_posts(posts_df).withColumn("_row", F.monotonically_increasing_id())
    return with_price(scored(kept), prices, "_row").select(*DOCUMENT_COLUMNS)


def bucket(ts: str = "created_at", seconds: int = BUCKET_SECONDS):
    """``ts`` rounded down to a multiple of ``seconds`` since the Unix epoch."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / F.lit(step)).cast("bigint") * F.lit(step))


# ---------------------------------------------------------------- dashboard panels over stored documents


def dash_total(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count(F.lit(1)).alias("n"))


def dash_sentiment_counts(docs: DataFrame, k: int = 5) -> DataFrame:
    counts = docs.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("sentiment")).limit(k)


def dash_sentiment_histogram(docs: DataFrame, k: int = 5, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The ``k`` most frequent labels of every time bucket (a per-bucket limit, not a global sort)."""
    counts = docs.groupBy(bucket(seconds=seconds).alias("bucket"), "sentiment").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, ["bucket"], [F.desc("n"), F.asc("sentiment")], k).select("bucket", "sentiment", "n")


def dash_avg_price(docs: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    return docs.groupBy(bucket(seconds=seconds).alias("bucket")).agg(F.avg("price").alias("avg_price"))


def dash_avg_sentiment(docs: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    return docs.groupBy(bucket(seconds=seconds).alias("bucket")).agg(
        F.avg("sentiment_int").alias("avg_sentiment"))


def sentiment_price_lead(docs: DataFrame, prices: DataFrame, max_lag: int = 24) -> DataFrame:
    """How the hourly mood of the posts goes with price changes ``lag_hours`` later.

    Posts and quotes are first reduced to one row per hour, so all that follows is bounded by the time span. An hour
    without a quote closes at the last price before it.
    """
    hour = lambda ts: F.floor(F.unix_seconds(ts) / 3600)
    mood = (docs.where("sentiment_int IS NOT NULL").groupBy(hour("created_at").alias("hour"))
            .agg(F.avg("sentiment_int").alias("mood")))
    last = (prices.where("usd IS NOT NULL").groupBy(hour("quoted_at").alias("hour"))
            .agg(F.max_by("usd", F.struct("quoted_at", "quote_id")).alias("usd")))
    hours = last.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("hour"))
    order = Window.orderBy("hour")  # one row per hour
    close = hours.join(last, "hour", "left").withColumn("close", F.last("usd", ignorenulls=True).over(order))
    change = (close.select("hour", (F.try_divide("close", F.lag("close").over(order)) - 1).alias("change"))
              .where("change IS NOT NULL"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag)))
    pairs = mood.withColumn("lag_hours", lags).withColumn("hour", F.col("hour") + F.col("lag_hours")).join(change, "hour")
    varies = (F.min("mood") < F.max("mood")) & (F.min("change") < F.max("change"))
    found = pairs.groupBy("lag_hours").agg(F.count(F.lit(1)).alias("n_hours"),
                                           F.when(varies, F.corr("mood", "change")).alias("correlation"))
    every = docs.sparkSession.range(max_lag + 1).select(F.col("id").cast("int").alias("lag_hours"))
    return every.join(found, "lag_hours", "left").select(
        "lag_hours", F.coalesce("n_hours", F.lit(0)).alias("n_hours"), "correlation")


# ---------------------------------------------------------------- jobs over a table folder


def price_quote_usd(spark, root):
    return usd_prices(quotes(spark, root))


def post_sentences(spark, root):
    unique = posts(spark, root).dropDuplicates(["post_id"])
    exploded = unique.select("post_id", F.posexplode(raw_sentences("text")).alias("pos", "sentence"))
    return exploded.select("post_id", "pos", trim_sentence(F.col("sentence")).alias("sentence"))


def sentence_scores(spark, root):
    return post_sentences(spark, root).withColumn("score", sentence_score(F.col("sentence")))


def post_sentiment(spark, root):
    unique = posts(spark, root).dropDuplicates(["post_id"])
    return scored(unique).select("post_id", "sentiment_int", "sentiment")


def post_price_asof(spark, root):
    unique = posts(spark, root).select("post_id", "created_at").dropDuplicates(["post_id"])
    return with_price(unique, usd_prices(quotes(spark, root))).select("post_id", "created_at", "price")


def sentiment_price_lead_job(spark, root):
    return sentiment_price_lead(scored_documents(spark, root), usd_prices(quotes(spark, root)))


def sentiment_model_scores(spark, root):
    """The class (0 very negative to 4 very positive) that a recurrent model gives every sentence of every post."""
    unique = posts(spark, root).dropDuplicates(["post_id"])
    pieces = unique.select("post_id", F.posexplode(sentences("text")).alias("position", "sentence"))
    return model_scores(pieces, RecurrentModel.load(read_table(spark, root, "sentiment_model")))


def stored_documents(spark, root):
    return documents(posts(spark, root), usd_prices(quotes(spark, root)))


def scored_documents(spark, root):
    """The stored documents less their price, for panels that do not show it."""
    return scored(keyword_posts(posts(spark, root)))


def dash_total_job(spark, root):
    return dash_total(keyword_posts(posts(spark, root)))


def dash_sentiment_counts_job(spark, root):
    return dash_sentiment_counts(scored_documents(spark, root))


def dash_sentiment_histogram_job(spark, root):
    return dash_sentiment_histogram(scored_documents(spark, root))


def dash_avg_price_job(spark, root):
    return dash_avg_price(stored_documents(spark, root))


def dash_avg_sentiment_job(spark, root):
    return dash_avg_sentiment(scored_documents(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the same results

_USD = """
SELECT quote_id, quoted_at,
  CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
        AND json_type(body::JSON, '$.USD') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'INTEGER')
       THEN (body::JSON->>'$.USD')::DOUBLE END AS usd
FROM (SELECT DISTINCT quote_id, quoted_at, body FROM price_quotes)"""
PRICE_QUOTE_USD_SQL = _USD

_SENT = r"""
WITH p AS (SELECT DISTINCT ON (post_id) post_id, text FROM posts),
s0 AS (SELECT post_id, regexp_extract_all(coalesce(text, ''), '[^.!?]*[.!?]+|[^.!?]+$') AS pieces FROM p),
s1 AS (SELECT post_id, list_filter(list_transform(pieces,
          lambda x: regexp_replace(x, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g')), lambda x: x <> '') AS sents FROM s0),
s AS (SELECT post_id, (generate_subscripts(sents, 1) - 1)::INTEGER AS pos, unnest(sents) AS sentence FROM s1),
w AS (SELECT post_id, pos, sentence, unnest(regexp_extract_all(sentence, '\p{L}+')) AS word FROM s),
lex(word, weight) AS (VALUES ('awful', -2), ('terrible', -2), ('bad', -1), ('weak', -1), ('sad', -1), ('worried', -1),
  ('good', 1), ('fine', 1), ('strong', 1), ('great', 2), ('amazing', 2)),
sc AS (SELECT s.post_id, s.pos, s.sentence, least(greatest(2 + coalesce((SELECT sum(l.weight) FROM w JOIN lex l ON l.word = lower(w.word)
          WHERE w.post_id = s.post_id AND w.pos = s.pos), 0), 0), 4)::INTEGER AS score FROM s)
"""
POST_SENTENCES_SQL = _SENT + "SELECT post_id, pos, sentence FROM s"
SENTENCE_SCORES_SQL = _SENT + "SELECT post_id, pos, sentence, score FROM sc"
_MAIN = """, best AS (
  SELECT post_id, arg_min(score, (-length(sentence), pos)) AS sentiment_int FROM sc GROUP BY post_id)
"""
POST_SENTIMENT_SQL = _SENT + _MAIN + """
SELECT p.post_id, b.sentiment_int,
  CASE WHEN b.sentiment_int <= 1 THEN 'NEGATIVE' WHEN b.sentiment_int = 2 THEN 'NEUTRAL' WHEN b.sentiment_int >= 3 THEN 'POSITIVE' END AS sentiment
FROM p LEFT JOIN best b USING (post_id)"""
_ASOF_PRICE = """(SELECT arg_max(v.usd, (v.quoted_at, v.quote_id)) FROM v
   WHERE v.usd IS NOT NULL AND v.quoted_at <= {t})"""
POST_PRICE_ASOF_SQL = f"""
WITH v AS ({_USD}),
p AS (SELECT DISTINCT post_id, created_at FROM posts)
SELECT p.post_id, p.created_at, {_ASOF_PRICE.format(t="p.created_at")} AS price FROM p"""

_DOCS = _SENT + _MAIN + f""", v AS ({_USD}),
docs AS (
  SELECT po.created_at, po.text,
    CASE WHEN b.sentiment_int <= 1 THEN 'NEGATIVE' WHEN b.sentiment_int = 2 THEN 'NEUTRAL' WHEN b.sentiment_int >= 3 THEN 'POSITIVE' END AS sentiment,
    b.sentiment_int, {_ASOF_PRICE.format(t="po.created_at")} AS price,
    make_timestamp((floor(epoch_us(po.created_at) / 30000000) * 30000000)::BIGINT) AS bucket
  FROM posts po LEFT JOIN best b USING (post_id)
  WHERE po.lang = 'en' AND list_has_any(string_split_regex(lower(coalesce(po.text, '')), '[ \t\n\r\x0B\f]+'), ['bitcoin', '$btc']))
"""
STORED_DOCUMENTS_SQL = _DOCS + "SELECT created_at, text, sentiment, sentiment_int, price FROM docs"
DASH_TOTAL_SQL = _DOCS + "SELECT count(*) AS n FROM docs"
DASH_SENTIMENT_COUNTS_SQL = _DOCS + """
SELECT sentiment, count(*) AS n FROM docs GROUP BY sentiment ORDER BY n DESC, sentiment NULLS FIRST LIMIT 5"""
DASH_SENTIMENT_HISTOGRAM_SQL = _DOCS + """
SELECT bucket, sentiment, n FROM (
  SELECT bucket, sentiment, count(*) AS n,
    row_number() OVER (PARTITION BY bucket ORDER BY count(*) DESC, sentiment NULLS FIRST) AS rn
  FROM docs GROUP BY bucket, sentiment) WHERE rn <= 5"""
DASH_AVG_PRICE_SQL = _DOCS + "SELECT bucket, avg(price) AS avg_price FROM docs GROUP BY bucket"
DASH_AVG_SENTIMENT_SQL = _DOCS + "SELECT bucket, avg(sentiment_int) AS avg_sentiment FROM docs GROUP BY bucket"

SENTIMENT_PRICE_LEAD_SQL = f"""
WITH d AS (SELECT * FROM ({STORED_DOCUMENTS_SQL}) WHERE sentiment_int IS NOT NULL),
mood AS (SELECT date_trunc('hour', created_at) AS h, avg(sentiment_int) AS mood FROM d GROUP BY 1),
q AS (SELECT * FROM ({PRICE_QUOTE_USD_SQL}) WHERE usd IS NOT NULL),
l AS (SELECT date_trunc('hour', quoted_at) AS h, arg_max(usd, (quoted_at, quote_id)) AS usd FROM q GROUP BY 1),
hours AS (SELECT unnest(generate_series((SELECT min(h) FROM l), (SELECT max(h) FROM l), INTERVAL 1 HOUR)) AS h),
c AS (SELECT h, last_value(usd IGNORE NULLS) OVER (ORDER BY h) AS usd FROM hours LEFT JOIN l USING (h)),
g AS (SELECT h, usd / nullif(lag(usd) OVER (ORDER BY h), 0) - 1 AS change FROM c),
p AS (SELECT lag, mood, change FROM mood CROSS JOIN range(25) r(lag) JOIN g ON g.h = mood.h + lag * INTERVAL 1 HOUR
      WHERE change IS NOT NULL)
SELECT r.lag::INT AS lag_hours, count(p.lag) AS n_hours,
  CASE WHEN min(mood) < max(mood) AND min(change) < max(change) THEN corr(mood, change) END AS correlation
FROM range(25) r(lag) LEFT JOIN p ON p.lag = r.lag GROUP BY 1"""
