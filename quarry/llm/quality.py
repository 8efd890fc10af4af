"""Quality rules for documents, led by how a public tokenizer copes with them.

Text that a vocabulary was not made for falls apart: fewer characters per token, more bytes that no piece covers, and a
token distribution that is too flat (noise) or too narrow (repetition). What is normal depends on the language, so each
measure has a band per language, taken from all documents of that language: the quartiles, widened by a multiple of
their distance and wider still for short texts. A document outside a band is rejected. Counts of words, symbols and repetitions stand beside it.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import TEXTS_AT_ONCE, Batches, raw_texts, rows_at_once, saved, sliced, tokenizer_file, with_columns
from quarry.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
#: How far beyond the quartiles each measure may lie, in quartile distances, and the least quartile distance assumed.
BANDS: Mapping[str, tuple[float, float]] = {
    "chars_per_token": (2.5, 0.05),
    "byte_share": (8.0, 0.01),
    "token_entropy": (3.5, 0.25),
}
#: Measures of short texts scatter more: bands widen by the square root of 1 + SCATTER_WORDS / words.
SCATTER_WORDS = 400
MOST_BROADCAST = 100_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Fertility:
    """Token measures of texts, each distinct word encoded once by a worker."""

    def __init__(self, model_file: str, cached_words: int = 200_000):
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._is_byte = np.array([self._model.is_byte(i) for i in range(self._model.vocab_size())])
        self._limit = cached_words
        self._ids: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        if len(self._ids) > self._limit:
            self._ids.clear()
        new = list(words - self._ids.keys())
        for word, ids in zip(new, self._model.encode([w.decode(errors="replace") for w in new], num_threads=1)):
            self._ids[word] = np.array(ids, dtype="<u4").tobytes()

    def forget(self) -> None:
        """Free the stored ids; workers live on after a task."""
        self._ids.clear()

    def measure(self, words: list[bytes], word_chars: int) -> tuple[float | None, float | None, float | None]:
        """Characters per token, share of bytes without a piece, and entropy of the tokens in bits."""
        ids = np.frombuffer(b"".join(map(self._ids.__getitem__, words)), dtype="<u4")
        if not len(ids):
            return None, None, None
        counts = np.bincount(ids)
        share = counts[counts > 0] / len(ids)
        return word_chars / len(ids), float(self._is_byte[ids].mean()), float(-(share * np.log2(share)).sum())


@functools.cache
def fertility(model_file: str) -> Fertility:
    """One instance for each worker process and file."""
    return Fertility(model_file)


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of consecutive words that occur twice or more in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    # Number the sequences exactly, doubling their length each time: a pair of numbers gets a number of its own.
    length = 1
    while length < window:
        step = min(length, window - length)
        ids = np.unique(ids[:-step] * (int(ids.max()) + 1) + ids[step:], return_inverse=True)[1]
        length += step
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.split()]
    return len(lines) - len(set(lines))


def measured(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with its counts and token measures; the latter are null for a text without words.

    A null text has no words. Columns of ``docs`` that bear the name of a measure are replaced.
    """
    keep = [c for c in docs.columns if c not in {*COUNTS, *BANDS, "base_failed", "kept"}]

    def measure(batches: Batches) -> Batches:
        tokens = fertility(model_file)
        for batch in sliced(batches):
            rows = []
            split = [(t, t.split()) for t in raw_texts(batch)]
            tokens.learn(set().union(*(w for _, w in split)))
            for text, words in split:
                joined = b"".join(words)
                chars = len(joined.decode(errors="replace"))
                symbols = len(joined) - len(joined.translate(None, SYMBOLS))
                rows.append((len(words), chars, symbols, repeated_lines(text), repeated_window_words(words),
                             *tokens.measure(words, chars)))
            columns = list(zip(*rows)) or [()] * (len(COUNTS) + len(BANDS))
            kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(BANDS)
            yield with_columns(batch, {n: pa.array(c, k) for n, c, k in zip((*COUNTS, *BANDS), columns, kinds)}, keep)
        tokens.forget()

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    fields += [f"{c} long" for c in COUNTS] + [f"{c} double" for c in BANDS]
    return docs.select(keep).mapInArrow(measure, ", ".join(fields))


def judged(docs: DataFrame, model_file: str, bands: Mapping[str, tuple[float, float]] = BANDS) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 20 words or with over 30 % of their words in repeated windows; they are
    not kept. The others are kept if every token measure lies in its language's band. Rows with a null or unknown
    language form a language of their own; repeated rows are judged alike. Bands come from the texts that pass the
    base rules, so that junk does not widen them.
    """
    with rows_at_once(docs.sparkSession, TEXTS_AT_ONCE):
        rows = saved(measured(docs, model_file), "quality-measures")
    rows = rows.withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
    language = F.coalesce(F.col("lang"), F.lit("")).alias("band_lang")
    # Exact over values of three decimals: few enough to count, and the same on every run.
    quartiles = [F.percentile(F.round(m, 3), F.array(F.lit(0.25), F.lit(0.75))).alias(m) for m in bands]
    limits = saved(rows.where("NOT base_failed").groupBy(language).agg(*quartiles), "quality-bands")
    if limits.count() <= MOST_BROADCAST:  # one row per language
        limits = F.broadcast(limits)
    # Spark may evaluate this for texts without words as well, although they have failed already.
    inside, scatter = F.lit(True), F.sqrt(1 + SCATTER_WORDS / F.greatest("n_words", F.lit(1)))
    for name, (width, least) in bands.items():
        low, high = F.col(f"limits.{name}")[0], F.col(f"limits.{name}")[1]
        reach = width * F.greatest(high - low, F.lit(least)) * scatter
        inside &= F.col(f"rows.{name}").between(low - reach, high + reach)
    joined = rows.alias("rows").join(limits.alias("limits"), language == F.col("limits.band_lang"), "left")
    return joined.select("rows.*", F.coalesce(~F.col("base_failed") & inside, F.lit(False)).alias("kept"))


def document_quality(spark, root: str) -> DataFrame:
    """Counts, token measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    found = judged(docs, tokenizer_file(VOCABULARY))
    return found.select("doc_id", *COUNTS, "base_failed", "kept", *BANDS)
