"""Drawing the documents that look most like a target collection, by importance weights on hashed n-grams.

Words are made of letters, digits and anything beyond ASCII. Every other character separates them and is collapsed to a
single space, so that one overlapped regular-expression scan yields each run of words as a span of the text. A span's CRC
names one of a fixed number of buckets. How much likelier a bucket is in the target than in the documents, with one
occurrence added to each bucket, is its gain; a document's weight is the mean gain of its n-grams. Adding Gumbel noise to
the weights and taking the highest sums draws documents without replacement in proportion to their importance.

The noise is a hash of the document's id, so reruns draw the same documents. The driver holds one count per bucket.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Batches, raw_texts, saved, sliced
from quarry.operators.sequence import running_offsets
from quarry.sources.tables import read_table

BUCKETS = 10_000
#: Gains, weights and scores are integers, in thousandths.
UNIT = 1000
WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
SPACED = bytes(b if b in WORD_BYTES else ord(" ") for b in bytes(range(256)).lower())


def ngram_patterns(max_words: int) -> list[regex.Pattern]:
    """For each length one pattern whose overlapped matches are all runs of so many words of a collapsed text."""
    return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}(?![^ ])" % (n - 1)) for n in range(1, max_words + 1)]


def ngram_buckets(text: bytes, patterns: list[regex.Pattern], buckets: int) -> tuple[int, list[int]]:
    """The number of words of an UTF-8 text, and the bucket of each of its n-grams, repeats included."""
    words = text.translate(SPACED).split()
    collapsed = b" ".join(words)
    return len(words), [zlib.crc32(m[0]) % buckets for p in patterns for m in p.finditer(collapsed, overlapped=True)]


def ngrams(docs: DataFrame, keep: list[str], max_words: int, buckets: int) -> DataFrame:
    """``row``, the columns ``keep`` of ``docs``, with ``n_words`` and ``grams``, the buckets of the text's n-grams."""
    patterns = ngram_patterns(max_words)
    packed = docs.select(F.struct(*keep).alias("row"), "text")

    def scan(batches: Batches) -> Batches:
        for batch in sliced(batches, 200):
            words, grams = zip(*[ngram_buckets(t, patterns, buckets) for t in raw_texts(batch)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(words, pa.int64()), pa.array(grams, pa.list_(pa.int32()))],
                ["row", "n_words", "grams"])

    return packed.mapInArrow(scan, f"row {packed.schema['row'].dataType.simpleString()}, n_words long, grams array<int>")


def bucket_counts(found: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all rows fall into each bucket; tasks add up theirs first."""

    def count(batches: Batches) -> Batches:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            totals += np.bincount(batch.column("grams").flatten().to_numpy(), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int32()), pa.array(totals)], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    rows = found.select("grams").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # one row per bucket
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target: the logarithm of the ratio of its two shares."""
    all_documents, all_target = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([math.floor(UNIT * math.log((t + 1) * all_documents / ((d + 1) * all_target)))
                     for d, t in zip(documents.tolist(), target.tolist())], np.int64)


def importance(docs: DataFrame, target: DataFrame, share: tuple[int, int] = (10, 100), min_words: int = 20,
               max_words: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """``docs`` without ``text`` and with ``n_features``, ``weight``, ``score`` and ``rank``; columns so named are replaced.

    Of the documents with ``min_words`` words or more, ``share`` (a fraction) are drawn and ranked from 1 on, ties by id;
    ``rank`` is null for the others. ``target`` needs a ``text`` only. Null and empty texts have no n-grams and weigh
    nothing. Repeated rows have the same score and may take ranks of their own. Null ids share their noise and come first
    among ties. With an empty target, all that counts is how rare a document's words are.
    """
    keep = [c for c in docs.columns if c not in ("text", "n_features", "weight", "score", "rank")]
    found = saved(ngrams(docs, keep, max_words, buckets), "document-ngrams")
    wanted = ngrams(target.select("text", F.lit(0).alias("part")), ["part"], max_words, buckets)
    gains = bucket_gains(bucket_counts(found, buckets), bucket_counts(wanted, buckets))

    def weigh(batches: Batches) -> Batches:
        for batch in batches:
            grams = batch.column("grams")
            sizes = np.diff(grams.offsets.to_numpy())
            sums = np.r_[0, np.cumsum(gains[grams.flatten().to_numpy()])]
            ends = np.cumsum(sizes)
            weights = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("n_words"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                ["row", "n_words", "n_features", "weight"])

    weighed = found.mapInArrow(
        weigh, f"row {found.schema['row'].dataType.simpleString()}, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / float(2**32)
    noise = F.floor(-UNIT * F.log(-F.log(drawn)))
    fits = F.col("n_words") >= min_words
    scored = saved(weighed.select("row", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                  fits.cast("int").alias("fits"), F.col("row.doc_id").alias("id")), "document-weights")
    places = scored.agg(F.sum("fits")).first()[0] or 0
    ordered = running_offsets(scored.withColumn("down", -F.col("score")), ["down", "id"], "fits", start_col="before")
    rank = F.when((F.col("fits") == 1) & (F.col("before") < places * share[0] // share[1]), F.col("before") + 1)
    return ordered.select("row.*", "n_features", "weight", "score", rank.alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn rows of ``docs``, whole. Rows that are equal in id and text are drawn together."""
    key = F.xxhash64("doc_id", "text")
    drawn = importance(docs.select("doc_id", "text", key.alias("key")), target, **options).where("rank IS NOT NULL")
    return docs.join(drawn.select("key").withColumnRenamed("key", "_drawn"), key == F.col("_drawn"), "left_semi")


def document_importance(spark, root: str) -> DataFrame:
    """How much every document looks like the benchmark's texts, and the tenth of the documents drawn for it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return importance(docs, read_table(spark, root, "benchmark"))
