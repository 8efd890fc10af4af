"""Secrets in whole texts: known forms, and values that would be hard to guess where credentials are named.

Assignments to credential names, cloud access keys and long hexadecimal strings are taken by their form. Other values
that follow a credential cue are judged by what guessing them would cost. The value is cut into dictionary words, dates,
repeated characters and groups, keyboard walks and single characters so that the guesses multiply to the least possible number; an example
password such as "yourpassword" is cheap, a generated one is not. Where only a space stands between cue and value, as in
running text ("token distribution"), the value also needs a digit.
"""

from __future__ import annotations

import functools
import itertools
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quarry.llm.common import Batches, texts, tokenizer_file, with_columns
from quarry.llm.pii import Span, span_summary
from quarry.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "value")
#: Decimal logarithm of the guesses from which a value counts as a secret.
HARD_TO_GUESS = 10.0

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(r"(?<![a-z])(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_ -]?key|private[_ -]?key|credentials?|bearer)"
                     r"[\"']?(?:([\x20\t]*[:=][\x20\t]*|\x20is\x20)|\x20)[\"']?([^\s\"'<>,;]+)", re.ASCII | re.IGNORECASE)
#: What stands for a value: a web address without a user name, or a place that a program fills in.
NO_VALUE = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*://[^@]*|\{\{.*|[$%#@]?[{(\[].*[})\]]|%[A-Za-z_]+%")
DATE = re.compile(r"(?:19|20)[0-9]{2}(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12][0-9]|3[01]))?)?"
                  r"|(?:0[1-9]|[12][0-9]|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)[0-9]{2}")
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
DATE_COST = math.log10(365 * 130)
LONGEST_WORD = 24


@functools.cache
def word_ranks(vocabulary: str) -> dict[str, int]:
    """Words of a public vocabulary, the most frequent first."""
    tokens = sorted(Tokenizer.from_file(vocabulary).get_vocab().items(), key=lambda t: t[1])
    words = [t.removesuffix("</w>") for t, _ in tokens if t.endswith("</w>") and len(t) > 6]
    return {w: rank for rank, w in enumerate(words, 1)}


@functools.cache
def neighbours() -> frozenset[str]:
    """Pairs of keys beside each other on a row or on the row below, in both directions."""
    pairs = [a + b for row in KEY_ROWS for a, b in zip(row, row[1:])]
    for upper, lower in zip(KEY_ROWS, KEY_ROWS[1:]):
        pairs += [a + b for k, b in enumerate(lower) for a in upper[k + (upper is KEY_ROWS[0]):][:2]]
    return frozenset(pairs + [p[::-1] for p in pairs])


def alphabet(char: str) -> int:
    """Size of the class of characters that a guesser would try."""
    return 10 if char.isdigit() else 26 if char.isalpha() and char.isascii() else 33 if char.isascii() else 100


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Least decimal logarithm of guesses over all ways to cut ``value`` into guessable parts.

    Each part after the first doubles the guesses, for a guesser does not know where parts end. Time is in proportion
    to the length.
    """
    lower, n = value.lower() if value.isascii() else value, len(value)
    best = [0.0] + [math.inf] * n

    def runs(goes_on) -> list[int]:
        ends = [n] * n
        for i in range(n - 2, -1, -1):
            ends[i] = ends[i + 1] if goes_on(i) else i + 1
        return ends

    near = neighbours()
    repeats, walks = runs(lambda i: value[i] == value[i + 1]), runs(lambda i: lower[i:i + 2] in near)
    typed = [0.0, *itertools.accumulate(math.log10(alphabet(c)) for c in value)]
    # For each length of a group, up to where the value goes on as it does a group later.
    groups = {size: runs(lambda i, size=size: value[i] == value[i + size:i + size + 1])
              for size in range(2, min(LONGEST_WORD, n // 2) + 1)}
    for i in range(n):
        here = best[i] + (math.log10(2) if i else 0.0)
        options = [(i + 1, math.log10(alphabet(value[i])) - (math.log10(2) if i else 0.0))]
        for length in range(3, min(LONGEST_WORD, n - i) + 1):
            if rank := ranks.get(lower[i:i + length]):
                cased = 0.0 if value[i:i + length].islower() else math.log10(2)
                options.append((i + length, math.log10(rank + 1) + cased))
        if date := DATE.match(value, i):
            options.append((date.end(), DATE_COST))
        if repeats[i] - i >= 3:
            options.append((repeats[i], math.log10(alphabet(value[i]) * (repeats[i] - i))))
        for size, same in groups.items():
            if same[i] - i > size:
                end = same[i] - 1 + size
                options.append((end, typed[i + size] - typed[i] + math.log10((end - i) / size)))
        if walks[i] - i >= 3:
            options.append((walks[i], math.log10(47 * 4 * (walks[i] - i))))
        for end, cost in options:
            best[end] = min(best[end], here + cost)
    return best[n]


def find_secrets(text: str, ranks: dict[str, int]) -> list[Span]:
    """All spans ``(kind, start, end)`` of a text by start, then kind; ends are exclusive, in code points."""
    spans: list[Span] = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(spans)
    for found in CONTEXT.finditer(text):
        start, end = found.span(2)
        value = found[2].rstrip(".:!?)")
        named = (found[1] or any(c.isdigit() for c in value)) and not NO_VALUE.fullmatch(found[2].rstrip(".:!?"))
        if named and not any(a < end and start < b for _, a, b in known) and guess_cost(value, ranks) >= HARD_TO_GUESS:
            spans.append(("value", start, start + len(value)))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def with_secrets(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with a column ``spans``: all secrets of the text, as an array of kind, start and end.

    A null or empty text has none. Repeated rows are read one by one; a column named ``spans`` is replaced.
    """
    keep = [c for c in docs.columns if c != "spans"]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Batches) -> Batches:
        ranks = word_ranks(vocabulary)
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, ranks)] for t in texts(batch)]
            yield with_columns(batch, {"spans": pa.array(found, kind)}, keep)

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return docs.select(keep).mapInArrow(find, ", ".join([*fields, "spans array<struct<kind:string,start:int,end:int>>"]))


def document_secrets(spark, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return span_summary(with_secrets(docs, tokenizer_file(VOCABULARY)), BASE_KINDS)
