"""A Merkle manifest of a corpus: one digest for all documents, and a proof for each that it is among them.

Every document is a leaf. The leaves of a source, by document id, form a tree: each run of three neighbours is hashed to
a node of the level above until one node is left, the source's subroot. The subroots form a tree in the same way, and its
root stands for the whole corpus. A proof lists the siblings that a leaf meets on its way up. Whoever holds the root can
check a document with its proof alone.

Proofs come from pointer jumping. Each inner node starts with a pointer to its parent and the siblings met there.
A self-join of the nodes appends to each what the node it points to has gathered, which doubles the distance of the pointer,
so all reach the root after as many rounds as the height has binary digits. Leaves are most of the nodes and nobody's
ancestors, so they wait and take over their parents' finished way in one last join. Far ancestors are shared by very many
nodes; they enter the join once for each run of nodes below them, so no key grows with the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved
from quarry.operators.sequence import running_offsets

FANOUT = 3
CHILDREN = [f"child{k}" for k in range(FANOUT)]
#: Nodes that share an ancestor this many levels up (3 ** 6 at most) meet one copy of it.
SHARED_LEVELS = 6
STEPS = "array<struct<left: binary, right: binary>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a record, 32 bytes. A field counts as its length in UTF-8 bytes, a colon and its value; null as a dash."""
    texts = [f.cast("string") for f in fields]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                                     for t in texts]), 256))


def document_leaf(text: Column | None = None) -> Column:
    """The leaf of a document, or the one it would have with another ``text``."""
    return leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), F.col("text") if text is None else text)


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def node_digest(*digests: Column) -> Column:
    """SHA-256 of the digests' hexadecimal text, 32 bytes; nulls are left out."""
    return F.unhex(F.sha2(F.concat_ws("", *map(hex_text, digests)), 256))


def siblings(k: int) -> Column:
    """What stands left and right of the k-th child of a node."""
    nothing = F.expr("X''")
    sides = [F.concat(nothing, *[F.coalesce(c, nothing) for c in side]) for side in (CHILDREN[:k], CHILDREN[k + 1:])]
    return F.struct(sides[0].alias("left"), sides[1].alias("right"))


def tree_levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash trees of ``leaves`` (``tree, size, index, digest``) level by level.

    Returns the nodes of each level above the leaves with their children, and ``tree, level, digest`` of every root.
    """
    levels, nodes = [], leaves
    roots = [leaves.where("size = 1").select("tree", F.lit(0).alias("level"), "digest")]
    largest = leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        child = [F.max(F.when(F.col("index") % FANOUT == k, F.col("digest"))).alias(c) for k, c in enumerate(CHILDREN)]
        runs = nodes.where("size > 1").groupBy("tree", "size", F.expr(f"index div {FANOUT}").alias("index")).agg(*child)
        nodes = saved(runs.withColumn("size", F.ceil(F.col("size") / FANOUT)).withColumn("digest", node_digest(*CHILDREN)),
                      "manifest-level")
        levels.append(nodes)
        roots.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("level"), "digest"))
        largest = -(-largest // FANOUT)
    return levels, reduce(DataFrame.union, roots)


def ways_up(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``tree, level, index, way, end`` of all inner nodes and of roots that are leaves.

    ``roots`` has ``tree, level, way, end``: what continues the way of every node that gets there.
    """
    nodes = roots.select("tree", "level", F.lit(0).cast("long").alias("index"), "way", "end")
    for level, above in enumerate(levels[1:], 1):
        child = [F.when(F.col(c).isNotNull(), F.struct((F.col("index") * FANOUT + k).alias("index"),
                                                       F.array(siblings(k)).cast(STEPS).alias("way")))
                 for k, c in enumerate(CHILDREN)]
        nodes = nodes.union(above.select("tree", F.explode(F.array_compact(F.array(*child))).alias("node")).select(
            "tree", F.lit(level), "node.index", "node.way", F.lit(None)))
    nodes, reach = saved(nodes, "manifest-ways"), 1
    while reach < len(levels):
        near = min(reach, SHARED_LEVELS)
        copies = FANOUT ** (reach - near)
        ahead = nodes.where(F.col("level") > reach).select(
            "tree", (F.col("level") - reach).alias("level"), F.col("way").alias("rest"), F.col("end").alias("reached"),
            F.explode(F.sequence(F.col("index") * copies, F.col("index") * copies + copies - 1)).alias("run"))
        waiting = nodes.where("end IS NULL").withColumn("run", F.expr(f"index div {FANOUT ** near}"))
        moved = waiting.join(ahead, ["tree", "level", "run"]).select(
            "tree", "level", "index", F.concat("way", "rest"), "reached")
        nodes, reach = saved(nodes.where("end IS NOT NULL").union(moved), "manifest-ways"), 2 * reach
    return nodes


def climb(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``leaves`` with ``way``, the siblings up to the root and beyond, and ``end``, what ``roots`` holds there."""
    parents = ways_up(levels, roots).where("level <= 1").select("tree", F.col("index").alias("run"), "way", "end")
    known = leaves.withColumn("run", F.expr(f"index div {FANOUT}"))
    if not levels:
        return known.join(parents, ["tree", "run"]).drop("run")
    first = F.coalesce(*[F.when(F.col("index") % FANOUT == k, siblings(k)) for k in range(FANOUT)])
    own = F.when(F.col("child0").isNull(), F.array().cast(STEPS)).otherwise(F.array(first).cast(STEPS))
    runs = levels[0].select("tree", F.col("index").alias("run"), *CHILDREN)
    return (known.join(runs, ["tree", "run"], "left").join(parents, ["tree", "run"])
            .withColumn("way", F.concat(own, "way")).drop("run", *CHILDREN))


def with_proofs(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id, source, leaf`` and any others) with ``subroot``, ``root`` and ``proof``.

    ``proof`` lists, from the leaf up to the root, the digests left and right of the way. Null sources form a tree of their
    own, before the others; null ids come first in their tree. Rows that share an id are ordered by leaf and each have a
    proof, repeated rows too. An empty table has no root and gives no rows. Columns named like the results are replaced.
    """
    keep = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    packed = rows.select("source", "doc_id", "leaf", F.struct(*keep).alias("row"), F.lit(1).alias("one"))
    placed = saved(running_offsets(packed, ["source", "doc_id", "leaf"], "one", start_col="place"), "manifest-leaves")
    trees = saved(placed.groupBy("source").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size")), "manifest-trees")
    leaves = (placed.join(trees.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select("tree", "size", (F.col("place") - F.col("tree")).alias("index"), F.col("leaf").alias("digest"), "row"))
    levels, subroots = tree_levels(leaves.drop("row"))

    ordered = running_offsets(subroots.withColumn("one", F.lit(1)), ["tree"], "one", start_col="index")
    tops = saved(ordered.select(F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).cast("long").alias("size"), "index",
                                "digest", F.struct("tree", "level").alias("of")), "manifest-subroots")
    top_levels, root = tree_levels(tops.drop("of"))
    end = root.select("tree", "level", F.array().cast(STEPS).alias("way"), F.col("digest").alias("end"))
    roots = climb(tops, top_levels, end).select(
        "of.tree", "of.level", "way", F.struct(F.col("digest").alias("subroot"), F.col("end").alias("root")).alias("end"))
    return climb(leaves, levels, roots).select("row.*", "end.subroot", "end.root", F.col("way").alias("proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with a proof: the manifest's root only if the leaf is the one proved."""
    return F.aggregate(proof, leaf, lambda node, step: node_digest(step["left"], node, step["right"]))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hexadecimal) of all siblings of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: hex_text(F.concat(step["left"], step["right"]))), ""), 256)
