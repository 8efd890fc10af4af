"""Exact set-similarity self-join: all pairs of sets whose Jaccard similarity exceeds a threshold.

Comparing every pair is quadratic. This join is exact but only compares pairs that can
pass, using prefix filtering (Bayardo, Ma and Srikant, WWW 2007; Vernica, Carey and Li,
SIGMOD 2010):

1. Tokens are ordered by rising frequency, so every set lists its rarest tokens first.
2. Two sets with Jaccard above ``t`` share more than ``t * n`` tokens of a set of size ``n``. The first ``k`` tokens that they
   share therefore stand among the first ``n - floor(t * n) - 1 + k`` of each set. The smaller set of a pair must share more
   than ``2t / (1 + t)`` of its tokens, so it is probed with the correspondingly shorter prefix.
3. Sets meet under the first two tokens that they share, so the join key is a pair of prefix tokens: with a small vocabulary
   single tokens would bring most sets together. Sets of one token have no pairs, and large ones too many; these meet under
   single tokens.
4. Their sizes are close: the smaller is more than ``t`` times the larger. Sizes fall into geometric bands of ratio ``1 / t``,
   and the band of the smaller set is part of the join key; the larger set's rows are repeated for the bands in which its
   partners can lie, three at most.
5. Each set has a bitmap signature, one bit per token (several may share one). A bit set in one signature only is a token
   that the other set lacks, so the number of differing bits bounds the overlap from above, before any tokens are compared.
   The places of the shared tokens bound it as well. Every remaining pair is verified exactly on its sets:
   ``common > total * t`` in doubles.

Joins whose sides both grow with the number of sets are asked for as sort-merge joins. Spark takes arrays for smaller than they
are and would otherwise send whole tables through the driver to every executor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

SIGNATURE_WORDS = 4
#: Sets of more tokens meet under single tokens: the number of pairs in a prefix grows with the square of its length.
MOST_PAIRED = 64


def signature_word(word: int, words: int = SIGNATURE_WORDS) -> Column:
    """One of the 64-bit words of a set's signature; each token belongs to one of them and sets a bit there."""
    bit = "shiftleft(1L, cast(pmod(shiftrightunsigned(xxhash64(x), 8), 64) AS int))"
    return F.expr(f"aggregate(s, 0L, (bits, x) -> IF(pmod(xxhash64(x), {words}) = {word}, bits | {bit}, bits))")


def _sets(items: DataFrame, id_col: str, set_col: str) -> DataFrame:
    return items.select(F.col(id_col).alias("id"), F.col(set_col).alias("s")).where(F.size("s") > 0)


def _keys(least_share: float) -> Column:
    """``key, pos``: the prefix tokens, or pairs of them, of a set that shares more than ``least_share`` of its tokens.

    ``pos`` is the place of the (second) token in the set.
    """
    prefix = f"slice(toks, 1, n - cast(floor(n * {least_share!r}D - 1e-9D) AS int) - 1 + IF(paired, 2, 1))"
    return F.expr(f"""inline(IF(paired,
        flatten(transform({prefix}, (y, j) -> transform(slice(toks, 1, j), x -> struct(xxhash64(x, y) AS key, j AS pos)))),
        transform({prefix}, (x, i) -> struct(x AS key, i AS pos))))""")


def candidate_pairs(items: DataFrame, id_col: str, set_col: str, threshold: float) -> DataFrame:
    """``(a, b)``: the distinct pairs that share prefix tokens and pass the bounds on size, place and signature.

    Every pair of different sets whose Jaccard similarity exceeds ``threshold`` is among them.
    """
    t = float(threshold)
    if not 0.0 < t < 1.0:
        raise ValueError("threshold must lie strictly between 0 and 1")
    sets = _sets(items, id_col, set_col)

    # Global token order: rarest first, ties by token. Any total order shared by all sets
    # works, so (frequency, token) is used as it is, without ranking the vocabulary.
    freq = sets.select(F.explode("s").alias("tok")).groupBy("tok").agg(F.count(F.lit(1)).alias("f"))
    order = F.array_sort(F.collect_list(F.struct("f", "tok")))
    listed = (sets.select("id", F.explode("s").alias("tok")).join(freq.hint("merge"), "tok").groupBy("id")
              .agg(F.transform(order, lambda x: F.xxhash64(x["tok"])).alias("toks")))
    words = [f"w{k}" for k in range(SIGNATURE_WORDS)]
    signed = sets.select("id", F.size("s").alias("n"), *[signature_word(k).alias(w) for k, w in enumerate(words)])
    ready = signed.join(listed.hint("merge"), "id").checkpoint()

    def band(size: Column) -> Column:
        return F.floor(F.log(size.cast("double")) / F.lit(math.log(1.0 / t))).cast("int")

    # The smaller set of a pair shares more than this part of its tokens.
    share = 2.0 * t / (1.0 + t)
    lowest = F.pow(F.lit(1.0 / t), F.col("band"))
    paired = ((lowest * share > 1 + 1e-6) & (lowest <= MOST_PAIRED)).alias("paired")
    small = ready.withColumn("band", band(F.col("n"))).select("*", paired).select(
        F.col("id").alias("a"), F.col("n").alias("na"), *[F.col(w).alias(f"{w}_a") for w in words], "band", _keys(share)
    ).withColumnRenamed("pos", "pa")
    bands = F.sequence(band(F.greatest(F.col("n") * t - 1e-6, F.lit(1.0))), band(F.col("n")))
    large = ready.withColumn("band", F.explode(bands)).select("*", paired).select(
        F.col("id").alias("b"), F.col("n").alias("nb"), *[F.col(w).alias(f"{w}_b") for w in words], "band", _keys(t)
    ).withColumnRenamed("pos", "pb")
    ordered_pair = (F.col("na") < F.col("nb")) | ((F.col("na") == F.col("nb")) & (F.col("a") < F.col("b")))
    close_sizes = F.col("na").cast("double") >= F.col("nb").cast("double") * F.lit(t) - F.lit(1e-9)

    # Overlap needed: common > t * (na + nb - common), i.e. common > t * (na + nb) / (1 + t).
    needed = (F.col("na") + F.col("nb")) * F.lit(t / (1.0 + t)) - F.lit(1e-9)
    # At most min(pa, pb) common tokens before the shared one, the token itself, and the shorter remainder after it.
    loose = F.least("pa", "pb") + 1 + F.least(F.col("na") - F.col("pa") - 1, F.col("nb") - F.col("pb") - 1)
    differing = sum(F.bit_count(F.col(f"{w}_a").bitwiseXOR(F.col(f"{w}_b"))) for w in words)
    likely = (loose + 1e-9 >= needed) & ((F.col("na") + F.col("nb") - differing) / 2 + 1e-9 >= needed)
    return small.join(large.hint("merge"), ["key", "band"]).where(ordered_pair & close_sizes & likely).select("a", "b").distinct()


def set_similarity_pairs(items: DataFrame, id_col: str, set_col: str, threshold: float) -> DataFrame:
    """``(src, dst, common, total, jaccard)`` for every unordered pair with ``src < dst``.

    ``set_col`` holds arrays of distinct, non-null tokens. Pairs of two empty sets never pass. Items with equal sets are
    compared as one, under their lowest id, and their pairs are filled in at the end.
    """
    t = float(threshold)
    checkpoint_dir(items.sparkSession)
    # Rows with equal sets stay rows of their own: a popular set may belong to very many items.
    every = _sets(items, id_col, set_col).withColumn("s", F.array_sort("s")).checkpoint()
    sets = every.groupBy("s").agg(F.min("id").alias("id")).select("id", "s").checkpoint()
    members = every.withColumnRenamed("id", "item").join(sets.hint("merge"), "s").select("id", "item", F.size("s").alias("n")).checkpoint()
    left = sets.select(F.col("id").alias("a"), F.col("s").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("s").alias("sb"))
    verified = (candidate_pairs(sets, "id", "s", t).join(left.hint("merge"), "a").join(right.hint("merge"), "b")
                .select("a", "b", F.size(F.array_intersect("sa", "sb")).alias("common"),
                        F.size(F.array_union("sa", "sb")).alias("total"))
                .where(F.col("common").cast("double") > F.col("total").cast("double") * F.lit(t)))
    x = members.select(F.col("id").alias("a"), F.col("item").alias("x"), "n")
    y = members.select(F.col("id").alias("b"), F.col("item").alias("y"))
    between = verified.join(x.drop("n").hint("merge"), "a").join(y.hint("merge"), "b").select("x", "y", "common", "total")
    # A set also passes with itself, which pairs its own items.
    within = x.join(y.hint("merge"), F.col("a") == F.col("b")).where("x < y").select("x", "y", F.col("n").alias("common"), F.col("n").alias("total"))
    return between.union(within).select(
        F.least("x", "y").alias("src"), F.greatest("x", "y").alias("dst"), "common", "total",
        (F.col("common").cast("double") / F.col("total").cast("double")).alias("jaccard"))
