"""Streaming jobs over the post feed: keyword filter, scoring, pricing and per-batch previews.

Posts land as Parquet files and are read with the file stream source. Filtering and scoring are per-row expressions. In
every micro-batch the posts get the price in force at their own creation time, by the same as-of join as in a table, so the
result does not depend on the batch a post arrives in. A restart with the same output folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import query_view
from quarry.plans.posts import DOCUMENT_COLUMNS, keyword_posts, quotes, scored, usd_prices, with_price
from quarry.session import new_output_path
from quarry.sources.streams import POSTS_SCHEMA, read_stream
from quarry.sources.tables import table_path
from quarry.streaming.runner import run_batches, run_to_parquet

DOCUMENT_SCHEMA = ("created_at timestamp, text string, sentiment string, sentiment_int int, price double, "
                   "created_at_ms string")
PREVIEW_SQL = "SELECT * FROM sentiments LIMIT 15"


def run_keyword_posts(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = 128) -> DataFrame:
    """English posts naming a keyword as a whole token, every delivered row kept."""
    posts = read_stream(spark, source, POSTS_SCHEMA, max_files_per_trigger)
    run_to_parquet(keyword_posts(posts).select("post_id", "created_at", "text"), out, "posts")
    return spark.read.parquet(f"{out}/posts").select("post_id", "created_at", "text")


def run_sentiment_documents(spark: SparkSession, source: str, prices: DataFrame, out: str,
                            max_files_per_trigger: int | None = 128) -> DataFrame:
    """Score and price every English keyword post and store it as a typed document.

    ``prices`` holds ``(quote_id, quoted_at, usd)``. Documents also carry ``created_at_ms``,
    the creation time as epoch-millisecond text, as the search index stores it.
    """
    def priced(batch: DataFrame) -> DataFrame:
        rows = scored(batch).withColumn("_row", F.monotonically_increasing_id())
        return with_price(rows, prices, "_row").select(
            *DOCUMENT_COLUMNS, F.unix_millis("created_at").cast("string").alias("created_at_ms"))

    posts = read_stream(spark, source, POSTS_SCHEMA, max_files_per_trigger)
    return run_batches(keyword_posts(posts), out, "documents", priced, DOCUMENT_SCHEMA).drop("batch_id")


def run_price_stamp(spark: SparkSession, source: str, prices: DataFrame, out: str,
                    max_files_per_trigger: int | None = 128) -> DataFrame:
    """Stamp every post of a micro-batch with the one price current when the batch runs.

    The newest valid quote is looked up once per batch (a single row), as a live feed
    would sample the market once per batch; rows of a batch all share it.
    """
    def stamp(batch: DataFrame) -> DataFrame:
        newest = (prices.where(F.col("usd").isNotNull())
                  .orderBy(F.desc("quoted_at"), F.desc("quote_id")).select("usd").first())
        price = F.lit(newest["usd"] if newest else None).cast("double")
        return batch.select("post_id", "created_at", "text", price.alias("price"))

    posts = read_stream(spark, source, POSTS_SCHEMA, max_files_per_trigger)
    return run_batches(keyword_posts(posts), out, "stamped", stamp,
                       "post_id bigint, created_at timestamp, text string, price double")


def run_batch_preview(spark: SparkSession, source: str, out: str, sql: str = PREVIEW_SQL,
                      max_files_per_trigger: int | None = 128) -> DataFrame:
    """Run ``sql`` over each scored micro-batch, exposed as the view ``sentiments``.

    The default previews fifteen rows of (text, sentiment, sentiment_int) per batch; the
    preview rows are kept with their batch id. ``sql`` returns these three columns.
    """
    def preview(batch: DataFrame) -> DataFrame:
        return query_view(batch.select("text", "sentiment", "sentiment_int"), "sentiments", sql)

    posts = read_stream(spark, source, POSTS_SCHEMA, max_files_per_trigger)
    return run_batches(scored(keyword_posts(posts)), out, "preview", preview,
                       "text string, sentiment string, sentiment_int int")


# ---------------------------------------------------------------- jobs over a table folder
# Each reads the whole ``posts`` table as its stream source and runs until it is processed.


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return usd_prices(quotes(spark, root))


def keyword_posts_stream(spark, root):
    return run_keyword_posts(spark, table_path(root, "posts"), new_output_path(spark, "keyword_posts"))


def sentiment_stream_documents(spark, root):
    docs = run_sentiment_documents(spark, table_path(root, "posts"), _prices(spark, root),
                                   new_output_path(spark, "sentiment_documents"))
    return docs.select(*DOCUMENT_COLUMNS)


def batch_price_stamp(spark, root):
    return run_price_stamp(spark, table_path(root, "posts"), _prices(spark, root), new_output_path(spark, "price_stamp"))


def batch_preview_sql(spark, root):
    return run_batch_preview(spark, table_path(root, "posts"), new_output_path(spark, "batch_preview"))


KEYWORD_POSTS_STREAM_SQL = r"""
SELECT post_id, created_at, text FROM posts
WHERE lang = 'en' AND list_has_any(string_split_regex(lower(coalesce(text, '')), '[ \t\n\r\x0B\f]+'), ['bitcoin', '$btc'])
  AND text IS NOT NULL"""
