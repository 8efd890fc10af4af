"""A training corpus from raw documents: quality rules, line and document dedup, source mix, packed sequences.

Each stage is a function of ``(spark, docs, root)``. Its result is written as Parquet to the session's shared folder and
read again as the next stage's documents, so a run that loses executors repeats a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import lines, mixing, packing, quality, simhash
from quarry.llm.common import saved, tokenizer_file, word_count
from quarry.sources.tables import read_table


#: The quality rules' least number of words.
MIN_WORDS = 20


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts do not; repeated rows are judged alike."""
    return quality.judged(docs, tokenizer_file(quality.VOCABULARY)).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier document or line has already.

    What is left of a copy may be a few words; below the quality rules' least number of words it goes too. Documents that lose
    no line stay as they are, whatever their length; rows that share an id are told apart.
    """
    left = lines.without_repeated_lines(docs.withColumn("_length", F.length("text")))
    whole = F.length("text").eqNullSafe(F.col("_length"))
    return left.where(whole | (word_count(F.col("text")) >= MIN_WORDS)).drop("_length")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id, or one without an id if none has any.

    Rows are told apart by all their columns, so ids may be missing or repeated.
    """
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    classes = simhash.near_duplicate_classes(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle=4, max_bits=4)
    members = keyed.select("doc_id", "_row").join(classes.withColumnRenamed("doc_id", "_row").distinct(), "_row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    return keyed.join(first.select("first._row"), "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the proportions that the sources' weights ask for; some come up more than once.

    At most one document of each source is cut, where its target ends. Null and empty texts are left out.
    """
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents as token ids, each with its place in a sequence of at most 1024 ids.

    A null or empty text is packed as an end mark; repeated rows are packed as often as they come up.
    """
    pieces = packing.token_pieces(docs, tokenizer_file(packing.VOCABULARY), with_ids=True)
    return packing.pack(pieces, expected=docs.count())


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
