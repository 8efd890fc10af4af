"""Passages that recur in a corpus, word for word, found in every document that has them.

A window is a fixed number of consecutive words. A word is removed if it lies in a window whose words also stand
elsewhere, in the same document or another; the first occurrence goes like the others.

1. Each window has a key phrase: the one of its shorter phrases with the least hash. Equal windows have equal key
   phrases, and neighbouring windows mostly share theirs, so a document needs few of them. Only windows around key
   phrases that recur can recur themselves.
2. The stretches of text around recurring key phrases meet, dealt by phrase. There recurring windows are confirmed by
   their words, joined to passages and compiled into Aho-Corasick automata, one for each shard of phrases, and all
   stretches stream through to locate every occurrence. Words become single characters first, which keeps the automata small.
   Texts without recurring phrases, or without recurring windows in the end, are not shuffled as long as a bitmap can tell them.
3. Phrases with very many stretches are dealt to several shards. What is unique within a shard is then counted across
   shards, by hash, so that nothing is missed.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Batches, raw_texts, saved, with_columns
from quarry.sources.tables import read_table

PHRASE = 8
#: Bits of the largest bitmap of row keys that tasks get: 16 MB, for 16 million rows.
MOST_BITS = 2**27
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: An odd base and its inverse, modulo 2**64, and a number for each byte.
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))
BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)
#: Odd multipliers that make the hash of a phrase depend on the order of its words.
ORDER = np.random.default_rng(11).integers(0, 2**63, PHRASE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: bytes, piece: int = 1 << 20) -> np.ndarray:
    """A number for each word, equal for equal words.

    Words are polynomials in their bytes, read off running sums over a piece of text at a time. Different words may share
    a number, which costs a needless comparison later but no result.
    """
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        stop = text.find(b" ", at + piece)
        stop = len(text) if stop < 0 else stop
        data = np.frombuffer(text, np.uint8, stop - at, at)
        edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        powers = np.full(len(data), BASE)
        sums = np.r_[np.uint64(0), np.cumsum(np.multiply.accumulate(powers) * BYTES[data])]
        powers[:] = UNBASE
        found.append((sums[ends] - sums[starts]) * np.multiply.accumulate(powers)[starts])
        at = stop
    return np.concatenate(found)


def key_phrases(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each key phrase, and the first and last window start that it stands for."""
    hashes = word_hashes(text)
    starts = len(hashes) - window + 1
    if starts < 1:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    phrases = np.zeros(len(hashes) - PHRASE + 1, np.uint64)
    for k in range(PHRASE):
        phrases += ORDER[k] * hashes[k:k + len(phrases)]
    phrases ^= phrases >> np.uint64(31)
    phrases *= np.uint64(0x9E3779B97F4A7C15)
    # Place of the least hash under every window, from those of spans that double in length; the first of equal ones.
    least, at, reach, span = phrases, np.arange(len(phrases)), window - PHRASE + 1, 1
    while span < reach:
        step = min(span, reach - span)
        at = np.where(least[step:] < least[:-step], at[step:], at[:-step])
        least = phrases[at]
        span += step
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    last = np.r_[first[1:], starts] - 1
    return phrases[at[first]].view(np.int64), first.astype(np.int32), last.astype(np.int32)


def phrase_table(docs: DataFrame, window: int) -> DataFrame:
    """``row_key, phrase, first, last`` for every key phrase of every text."""

    def find(batches: Batches) -> Batches:
        for batch in batches:
            found = [key_phrases(t, window) for t in raw_texts(batch)]
            keys = np.repeat(batch.column("row_key").to_numpy(), [len(f[0]) for f in found])
            columns = [np.concatenate([f[k] for f in found]) for k in range(3)] if found else [np.empty(0)] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32())))],
                ["row_key", "phrase", "first", "last"])

    return docs.select("row_key", "text").mapInArrow(find, "row_key long, phrase long, first int, last int")


def key_bitmap(keys: DataFrame) -> np.ndarray | None:
    """A bit for every remainder that one of the ``row_key`` leaves, eight bits a key; none if there are too many keys."""
    size = 1 << max(6, (8 * keys.count()).bit_length())
    if size > MOST_BITS:
        return None
    words = keys.groupBy(F.expr(f"pmod(row_key, {size}L) div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(row_key, 64L) AS int))")).alias("bits")).toPandas()
    bitmap = np.zeros(size // 64, np.int64)
    bitmap[words["word"]] = words["bits"]
    return bitmap.view(np.uint8)


def marked(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``docs`` in two: all rows whose ``row_key`` is among ``keys`` with a few others, and the rest.

    The rest need no join with anything that belongs to ``keys``, so their texts stay where they are. Every task gets a bitmap
    of the keys. For more keys than ``MOST_BITS`` allows, there is no rest.
    """
    bitmap = key_bitmap(keys)
    if bitmap is None:
        return docs, None
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def part(wanted: bool):
        def pick(batches: Batches) -> Batches:
            for batch in batches:
                bit = batch.column("row_key").to_numpy() % (8 * len(bitmap))
                yield batch.filter(pa.array((bitmap[bit // 8] >> (bit % 8) & 1) == wanted))

        return docs.mapInArrow(pick, fields)

    return part(True), part(False)


def stretches(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """``phrase, part, parts, row_key, first, words``: the text under the windows of each wanted key phrase."""
    fields = ("phrase", "part", "parts", "first", "last")
    schema = pa.schema({"phrase": pa.int64(), "part": pa.int32(), "parts": pa.int32(), "row_key": pa.int64(),
                        "first": pa.int32(), "words": pa.binary()})
    by_row = saved(wanted.groupBy("row_key").agg(F.collect_list(F.struct(*fields)).alias("found")), "wanted-stretches")

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for key, text, found in zip(batch.column("row_key").to_pylist(), raw_texts(batch),
                                        batch.column("found").to_pylist()):
                words = text.split()
                rows = [(f["phrase"], f["part"], f["parts"], key, f["first"], b" ".join(words[f["first"]:f["last"] + window]))
                        for f in found]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    texts, _ = marked(docs.select("row_key", "text"), by_row.select("row_key"))
    return texts.join(by_row, "row_key").select("row_key", "text", "found").mapInArrow(
        cut, "phrase long, part int, parts int, row_key long, first int, words binary")


def locate(shard: pd.DataFrame, window: int) -> pd.DataFrame:
    """Every occurrence of a recurring window in the stretches of one shard, which holds whole phrases or parts of them.

    ``row_key, first, last`` name runs of words. For phrases dealt to several shards, rows with a ``hash`` stand for
    windows to be counted across shards: unique ones with their place, recurring ones once and without.
    """
    # Copies have equal stretches: each distinct one is searched once.
    codes, distinct = pd.factorize(shard["words"])
    times = np.bincount(codes).tolist()
    letters: dict[bytes, str] = {}
    # Code points from 0x10000 on are free of surrogates.
    coded = ["".join([letters.setdefault(w, chr(0x10000 + len(letters))) for w in words.split()]) for words in distinct]
    counts: dict[str, int] = {}
    for text, n in zip(coded, times):
        for i in range(len(text) - window + 1):
            counts[text[i:i + window]] = counts.get(text[i:i + window], 0) + n
    # Windows that recur side by side are one passage. Every occurrence of a recurring window lies in a passage of its
    # own stretch, so the passages find them all, in far smaller automata than the windows would need.
    passages = set()
    for text in coded:
        low = high = 0
        for i in range(len(text) - window + 1):
            if counts[text[i:i + window]] > 1:
                if i > high or high == 0:
                    passages.add(text[low:high])
                    low = i
                high = i + window
        passages.add(text[low:high])
    passages.discard("")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage in passages:
        automaton.add_word(passage, len(passage))
    automaton.make_automaton()
    runs = []
    for text in coded:
        found: list[list[int]] = []
        for end, length in automaton.iter(text) if passages else ():
            low = end - length + 1
            while found and low <= found[-1][1] + 1:
                low = min(low, found.pop()[0])
            found.append([low, end])
        runs.append(found)
    rows: list[tuple] = []
    for code, key, first, parts in zip(codes.tolist(), shard["row_key"], shard["first"], shard["parts"]):
        rows += [(key, first + low, first + high, None) for low, high in runs[code]]
        if parts > 1:
            text, words = coded[code], distinct[code].split()
            for i in range(len(text) - window + 1):
                if n := counts[text[i:i + window]]:
                    value = xxhash.xxh3_128_hexdigest(b" ".join(words[i:i + window]))
                    rows.append((key, first + i, first + i + window - 1, value) if n == 1 else (None, None, None, value))
                    counts[text[i:i + window]] = 0
    # Typed one by one: a column of numbers and nulls would turn into floats and lose digits.
    kinds = {"row_key": "Int64", "first": "Int32", "last": "Int32", "hash": "object"}
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pd.DataFrame({name: pd.array(c, dtype=kind) for c, (name, kind) in zip(columns, kinds.items())})


def recurring_words(docs: DataFrame, window: int, shard_rows: int = 10_000) -> DataFrame:
    """``row_key, runs``: for each text with recurring windows the runs of words (first and last) that they cover."""
    phrases = saved(phrase_table(docs, window), "key-phrases")
    # Saved, so that the join below can split the rows of a very common phrase over tasks.
    recurring = saved(phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                      .select("phrase", F.ceil(F.col("n") / shard_rows).cast("int").alias("parts")), "recurring-phrases")
    part = F.pmod(F.xxhash64("row_key", "first"), F.col("parts")).cast("int")
    wanted = phrases.join(recurring, "phrase").withColumn("part", part)

    def search(frames):
        # A shard is a run of whole phrase parts; the last part of what was read may go on in the next batch.
        waiting: list[pd.DataFrame] = []
        for frame in frames:
            waiting.append(frame)
            if sum(map(len, waiting)) < shard_rows:
                continue
            rows = pd.concat(waiting, ignore_index=True)
            phrase, part = rows["phrase"].to_numpy(), rows["part"].to_numpy()
            new = np.flatnonzero((phrase[1:] != phrase[:-1]) | (part[1:] != part[:-1])) + 1
            cut = int(new[-1]) if len(new) else 0
            waiting = [rows.iloc[cut:]]
            if cut:
                yield locate(rows.iloc[:cut], window)
        if waiting:
            yield locate(pd.concat(waiting, ignore_index=True), window)

    dealt = stretches(docs, wanted, window).repartition("phrase", "part").sortWithinPartitions("phrase", "part")
    found = saved(dealt.mapInPandas(search, "row_key long, first int, last int, hash string"), "recurring-windows")
    # Unique in their shard, but not over all shards of their phrase.
    open_ = found.where("hash IS NOT NULL")
    again = open_.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    late = open_.where("row_key IS NOT NULL").join(again, "hash", "left_semi")
    runs = found.where("hash IS NULL").unionByName(late.select(found.columns))
    return runs.groupBy("row_key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def without_recurring_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``: the words left, one space apart.

    A text shorter than a window, empty or null loses nothing. Repeated rows recur and lose all that a window covers.
    """
    keep = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    # Rows with the same id and text are alike in all that matters here.
    keyed = docs.select(*keep, F.xxhash64("doc_id", "text").alias("row_key"))
    runs = saved(recurring_words(keyed, window), "recurring-words")
    some, rest = marked(keyed, runs.select("row_key"))
    found = some.join(runs, "row_key", "left").select(*keep, "runs")
    if rest is not None:
        found = found.union(rest.select(*keep, F.lit(None).cast(runs.schema["runs"].dataType)))

    def remove(batches: Batches) -> Batches:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, found in zip(raw_texts(batch), batch.column("runs").to_pylist()):
                words = text.split()
                stays = np.ones(len(words), bool)
                for run in found or []:
                    stays[run["first"]:run["last"] + 1] = False
                totals.append(len(words))
                removed.append(len(words) - int(stays.sum()))
                kept.append(b" ".join(words if not found else [w for w, s in zip(words, stays.tolist()) if s]).decode())
            added = {"n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                     "kept": pa.array(kept, pa.string())}
            yield with_columns(batch, added, keep)

    fields = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
    return found.mapInArrow(
        remove, ", ".join([*fields, "n_words long, n_removed long, kept string"]))


def document_passages(spark, root: str) -> DataFrame:
    """What is left of every document without the passages of 35 words and more that recur."""
    found = without_recurring_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
