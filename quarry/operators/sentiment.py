"""Sentence splitting and lexicon sentiment, as column expressions over one post per row.

A post's sentences, their scores and the choice of the deciding sentence are all computed
inside the row with higher-order array functions, so scoring needs no shuffle and no
Python worker. The lexicon scorer is a transparent stand-in for a trained five-class
model: ``score = 2 + sum of word weights``, clamped to 0..4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word weights of the lexicon scorer.
LEXICON = {
    "awful": -2, "terrible": -2, "bad": -1, "weak": -1, "sad": -1, "worried": -1,
    "good": 1, "fine": 1, "strong": 1, "great": 2, "amazing": 2,
}

# A sentence runs up to and including a run of terminal marks, or to the end of the text;
# a blank remainder after the last run is no sentence.
SENTENCE = r"(?s)[^.!?]*[.!?]+|[^.!?]*[^.!?\s][^.!?]*\z"
# ASCII whitespace at either end.
OUTER_SPACE = r"^\s+|\s+\z"

def _as(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def raw_sentences(text: Column | str) -> Column:
    """The sentences of ``text`` in order, untrimmed; none is blank. Empty for null text."""
    return F.regexp_extract_all(F.coalesce(_as(text), F.lit("")), F.lit(SENTENCE), 0)


def trim_sentence(sentence: Column) -> Column:
    return F.regexp_replace(sentence, OUTER_SPACE, "")


def sentences(text: Column | str) -> Column:
    """The trimmed sentences of ``text`` in order; empty for null text."""
    return F.transform(raw_sentences(text), trim_sentence)


def sentence_score(sentence: Column, lexicon: dict[str, int] | None = None) -> Column:
    """2 plus the weights of the sentence's lower-cased words, clamped to 0..4.

    Words of equal weight are counted together with one whole-word pattern on the
    lower-cased sentence (a match may not touch another letter), so scoring is a few
    regular-expression scans in generated code, with no per-word lambda.
    """
    by_weight: dict[int, list[str]] = {}
    for word, weight in (lexicon or LEXICON).items():
        by_weight.setdefault(weight, []).append(word)
    lowered = F.lower(sentence)
    total = F.lit(0)
    for weight, words in sorted(by_weight.items()):
        pattern = r"(?<!\p{L})(?:" + "|".join(words) + r")(?!\p{L})"
        total = total + F.lit(weight) * F.size(F.regexp_extract_all(lowered, F.lit(pattern), 0))
    return F.least(F.greatest(total + 2, F.lit(0)), F.lit(4)).cast("int")


def main_sentiment(text: Column | str, lexicon: dict[str, int] | None = None) -> Column:
    """Score of the longest sentence (in code points), the first one winning a tie; null if none."""
    def rank(raw: Column, i: Column) -> Column:
        s = trim_sentence(raw)
        return F.struct((-F.length(s)).alias("neg_len"), i.alias("pos"), s.alias("s"))

    ranked = F.transform(raw_sentences(text), rank)
    best = F.get(F.array_sort(ranked), 0)
    return F.when(best.isNotNull(), sentence_score(best["s"], lexicon))


def sentiment_label(score: Column | str) -> Column:
    score = _as(score)
    return (F.when(score <= 1, "NEGATIVE").when(score == 2, "NEUTRAL").when(score >= 3, "POSITIVE"))


def mentions_any(text: Column | str, keywords: list[str]) -> Column:
    """True when a whitespace-separated token equals a keyword, ignoring case; false for null text."""
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    tokens = F.split(F.lower(F.coalesce(_as(text), F.lit(""))), r"\s+", -1)
    return F.arrays_overlap(tokens, wanted) & _as(text).isNotNull()
