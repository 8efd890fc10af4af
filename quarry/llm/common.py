"""What several corpus operators share: word rules, saved intermediate tables and Arrow helpers."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_output_path

#: A word is a run of characters other than the six ASCII white-space characters. ``bytes.split()`` cuts UTF-8
#: text in exactly this way, which ``str.split()`` does not: it also cuts at other Unicode spaces.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file below ``folder``, or below the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the folder of the tokenizer files or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def saved(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once below the session's shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps before them. Writers and readers hold
    many rows of a file at once; ``rows_per_file`` bounds them where single rows are large.
    """
    path = new_output_path(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Whole texts, or their token ids, that Python gets in a batch; several batches are in memory at a time.
TEXTS_AT_ONCE = 1000


@contextmanager
def rows_at_once(spark: SparkSession, most: int) -> Iterator[None]:
    """Queries that run inside hand Python at most ``most`` rows in a batch, for rows that are large."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def word_count(text: Column) -> Column:
    """Number of words of a text; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of a batch as UTF-8; null counts as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a worker holds beside its input."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def with_columns(batch: pa.RecordBatch, added: dict[str, pa.Array], keep: list[str]) -> pa.RecordBatch:
    """The named columns of a batch followed by new ones."""
    return pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + list(added.values()), [*keep, *added])


Batches = Iterator[pa.RecordBatch]
