"""Removing lines that repeat an earlier line of the corpus, exactly or up to one edited word.

Lines are compared as sequences of words. A line goes when an earlier line (by document id, then line number) has the
same words, however few, or, among longer lines, differs from it by one inserted, deleted or replaced word; the earliest
stays. Lines that are equal are found first, by hash, and count once from then on.

Near repeats come from a deletion-neighbourhood join. Two lines one edit apart become equal when the edited word is
deleted from one of them or from both, so every line emits each of its variants with one word deleted, and itself, as
hashed keys. Lines that meet by a replaced word lack the same position, and any two of them are one edit apart. Lines
that meet the undeleted form of another are one edit from that line. Either way a group needs no pairs: each member is
compared with the earliest suitable one, and that pair's words are checked.

To emit variants only where they can matter, lines are first screened: whatever the edit, one half of two lines one
edit apart is equal. Lines that share no half with another line emit nothing.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import WORD_PATTERN, Batches, raw_texts, saved
from quarry.sources.tables import read_table

#: Both lines of a near repeat have as many words. In shorter ones a single word makes another statement: any two lines of
#: one word are one edit apart. Exact repeats go at every length.
MIN_WORDS = 8


def digest(words: list[bytes], seed: int) -> int:
    """64-bit hash of a word sequence, as a signed number."""
    value = xxhash.xxh3_64_intdigest(b" ".join(words), seed)
    return value - 2**64 if value >= 2**63 else value


def half_keys(words: list[bytes]) -> list[int]:
    """Keys of which any two lines one word edit apart share at least one.

    Let L be the longer line's length. An edit behind the first L // 2 words leaves those equal, any other edit leaves
    the last L - L // 2 words equal. A line of n words is the longer one (L = n) or the shorter one (L = n + 1).
    """
    keys = []
    for longer in (len(words), len(words) + 1):
        first = longer // 2
        keys += [digest(words[:first], 2 * longer), digest(words[len(words) - longer + first:], 2 * longer + 1)]
    return keys


def within_one_edit(a: list[bytes], b: list[bytes]) -> bool:
    """Whether one inserted, deleted or replaced word at most turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def line_rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def row_key() -> Column:
    """Tells rows apart that share a ``doc_id``, or have none."""
    return F.xxhash64("doc_id", "text")


def line_keys(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, row, line, h, halves``: the hash of every line with a word, and half keys from ``min_words`` words on."""
    schema = pa.schema({"doc_id": pa.int64(), "row": pa.int64(), "line": pa.int32(), "h": pa.int64(), "halves": pa.list_(pa.int64())})

    def find(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for doc_id, row, text in zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(), raw_texts(batch)):
                for number, line in enumerate(text.split(b"\n")):
                    words = line.split()
                    if words:
                        halves = half_keys(words) if len(words) >= min_words else []
                        rows.append((doc_id, row, number, digest(words, 0), halves))
            yield line_rows(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text").mapInArrow(
        find, "doc_id long, row long, line int, h long, halves array<long>")


def line_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``h, doc_id, row, line``, each ``h`` once) with the ``words`` of these lines, one space apart."""
    schema = pa.schema({"h": pa.int64(), "doc_id": pa.int64(), "row": pa.int64(), "line": pa.int32(), "words": pa.binary()})

    def pick(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for doc_id, row, text, found in zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist(),
                                                raw_texts(batch), batch.column("found").to_pylist()):
                split = text.split(b"\n")
                rows += [(f["h"], doc_id, row, f["line"], b" ".join(split[f["line"]].split())) for f in found]
            yield line_rows(rows, schema)

    by_row = wanted.groupBy("row").agg(F.collect_list(F.struct("line", "h")).alias("found"))
    texts = docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), "text").join(by_row, "row")
    return texts.select("doc_id", "row", "text", "found").mapInArrow(
        pick, "h long, doc_id long, row long, line int, words binary")


def deletion_variants(lines: DataFrame) -> DataFrame:
    """``key, deleted, place, h``: each line without one of its words, and whole (``deleted`` is -1)."""
    places = ("h", "doc_id", "row", "line")
    schema = pa.schema({"key": pa.int64(), "deleted": pa.int32(), "h": pa.int64(), "doc_id": pa.int64(), "row": pa.int64(),
                        "line": pa.int32()})

    def emit(batches: Batches) -> Batches:
        for batch in batches:
            for *place, text in zip(*(batch.column(c).to_pylist() for c in (*places, "words"))):
                words = text.split()
                rows = [(digest(words[:i] + words[i + 1:], 1), i, *place) for i in range(len(words))]
                yield line_rows([(digest(words, 1), -1, *place), *rows], schema)

    found = lines.mapInArrow(emit, "key long, deleted int, h long, doc_id long, row long, line int")
    return found.select("key", "deleted", F.struct("doc_id", "row", "line", "h").alias("place"))


def near_repeats(lines: DataFrame) -> DataFrame:
    """``h`` of the lines that follow another one within one word edit. ``lines`` has each ``h`` once."""
    variants = saved(deletion_variants(lines), "line-variants")
    # Lines that lack the same position and agree in the rest: each against the earliest.
    earliest = (variants.where("deleted >= 0").groupBy("key", "deleted")
                .agg(F.min("place").alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    replaced = variants.join(earliest, ["key", "deleted"]).where("place > other").select("place", "other")
    # Lines that, less a word, are another line: each against that line.
    whole = variants.where("deleted < 0").select("key", F.col("place").alias("other"))
    inserted = variants.where("deleted >= 0").join(whole, "key").select(
        F.greatest("place", "other").alias("place"), F.least("place", "other").alias("other"))
    pairs = replaced.union(inserted).select(F.col("place.h").alias("h"), F.col("other.h").alias("other")).distinct()

    def verify(batches: Batches) -> Batches:
        for batch in batches:
            a, b = batch.column("words").to_pylist(), batch.column("other_words").to_pylist()
            near = pa.array([within_one_edit(x.split(), y.split()) for x, y in zip(a, b)], pa.bool_())
            yield batch.select(["h"]).filter(near)

    words = lines.select("h", "words")
    both = pairs.join(words, "h").join(words.select(F.col("h").alias("other"), F.col("words").alias("other_words")), "other")
    return both.select("h", "words", "other_words").mapInArrow(verify, "h long").distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, row, line``: the lines to remove, numbered from 0 as ``\\n`` splits the text; ``row`` is the ``row_key``.

    Lines of fewer than ``min_words`` words are listed for exact repeats only, lines without words never. Rows with the
    same ``doc_id`` and text are taken for one document: only lines that also stand elsewhere are listed for them. A null
    id comes first in order. Null and empty texts have no lines.
    """
    lines = saved(line_keys(docs, min_words), "lines")
    distinct = saved(lines.groupBy("h").agg(F.min(F.struct("doc_id", "row", "line", "halves")).alias("first"),
                                            F.count(F.lit(1)).alias("n")), "distinct-lines")

    # Screen: lines that share a half with another line.
    halves = distinct.select("h", F.explode(F.array_distinct("first.halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    screened = halves.join(shared, "half", "left_semi").select("h").distinct()
    places = distinct.join(screened, "h").select("h", "first.doc_id", "first.row", "first.line")
    near = near_repeats(saved(line_words(docs, places), "screened-lines").dropDuplicates(["h"]))

    repeated = (distinct.join(near.withColumn("near", F.lit(True)), "h", "left").where("n > 1 OR near")
                .select("h", "near", F.struct("first.row", "first.line").alias("first")))
    return (lines.join(repeated, "h")
            .where(F.col("near").isNotNull() | (F.struct("row", "line") != F.col("first")))
            .select("doc_id", "row", "line").distinct())


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` less its repeated lines; documents that lose all their words go as a whole.

    Documents that lose nothing stay as they are, null and empty ones included. ``n_chars``, if there is such a column,
    follows the text. Documents that share an id, or have none, each keep the lines that stand nowhere else.
    """
    removed = repeated_lines(docs, min_words).groupBy(F.col("row").alias("_row")).agg(F.collect_list("line").alias("_removed"))
    lines = F.split("text", "\n", -1)
    rest = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_removed", i)), "\n")
    joined = docs.join(removed, row_key() == F.col("_row"), "left")
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(rest)
    kept = joined.withColumn("text", text).where(F.col("_removed").isNull() | F.col("text").rlike(WORD_PATTERN))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("_removed").isNull(), F.col("n_chars"))
                               .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def document_lines(spark, root: str) -> DataFrame:
    """For every document its number of lines and which of them repeat an earlier line of the corpus."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    removed = repeated_lines(docs).groupBy("row").agg(F.sort_array(F.collect_list("line")).alias("removed_lines"))
    counts = docs.select("doc_id", row_key().alias("row"), F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).cast("long").alias("n_lines"))
    none = F.array().cast("array<int>")
    return (counts.join(removed, "row", "left")
            .select("doc_id", "n_lines", F.coalesce("removed_lines", none).alias("removed_lines"))
            .withColumn("n_removed", F.size("removed_lines").cast("long")))
