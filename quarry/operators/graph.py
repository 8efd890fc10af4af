"""Property graphs as two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Every operator is a join or a grouped aggregation keyed by vertex id. Degrees and neighbour
aggregates are computed with partial aggregation, so a vertex with millions of incoming
edges costs one row per task in the shuffle. Joins of edges to vertex attributes are
equi-joins on the id; adaptive execution broadcasts the vertex side when its measured size
is small and splits skewed edge partitions (popular vertices) otherwise.

Connected components use the alternating large-star / small-star rounds of Kiveris et al.
("Connected Components in MapReduce and Beyond", SoCC 2014): each round is two grouped
minimums and two joins over the edge list, the number of rounds grows with the logarithm
of the graph size rather than its diameter, and every round's edge list is checkpointed to
the session's checkpoint folder so lineage stays short and a lost executor costs one round.
The rounds stop as soon as the edge list is a forest of stars, checked with one
aggregation, rather than one round later when an edge list repeats. Their joins are sort-merge
joins: a broadcast in every round would pile up on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def build_vertices(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """The vertex table plus one row with null attributes for every edge endpoint it lacks."""
    endpoints = (edges.select(F.col("src").alias(id_col))
                 .union(edges.select(F.col("dst").alias(id_col))).distinct())
    missing = endpoints.join(vertices.select(id_col), id_col, "left_anti")
    attrs = [c for c in vertices.columns if c != id_col]
    filler = missing.select(id_col, *[F.lit(None).cast(vertices.schema[c].dataType).alias(c) for c in attrs])
    return vertices.unionByName(filler)


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degree_profile(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every vertex with both degrees, zero where it has no edges.

    Both degrees come from one aggregation over the edge ends, then one join to the vertices.
    """
    ends = edges.select(F.col("dst").alias("id"), F.lit(1).alias("_in"), F.lit(0).alias("_out")).union(
        edges.select(F.col("src").alias("id"), F.lit(0).alias("_in"), F.lit(1).alias("_out")))
    degrees = ends.groupBy("id").agg(F.sum("_in").alias("in_degree"), F.sum("_out").alias("out_degree"))
    return (vertices.join(degrees, "id", "left")
            .withColumn("in_degree", F.coalesce("in_degree", F.lit(0)).cast("bigint"))
            .withColumn("out_degree", F.coalesce("out_degree", F.lit(0)).cast("bigint")))


def triplets(vertices: DataFrame, edges: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Every edge with the named attributes of both ends as ``src_<a>`` and ``dst_<a>``."""
    src = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(src, "src").join(dst, "dst")


def aggregate_messages(vertices: DataFrame, edges: DataFrame, message: Column, aggregate,
                       name: str, src_attrs: Sequence[str]) -> DataFrame:
    """Send ``message`` (over ``src``, ``dst`` and source attributes) along every edge and merge
    the messages at each destination with ``aggregate`` (a function of a column).

    Returns ``(id, name)`` for vertices that received a message.
    """
    src = vertices.select(F.col("id").alias("src"), *src_attrs)
    sent = edges.join(src, "src").select(F.col("dst").alias("id"), message.alias("_m"))
    return sent.groupBy("id").agg(aggregate(F.col("_m")).alias(name))


def subgraph(vertices: DataFrame, edges: DataFrame, keep: Column) -> tuple[DataFrame, DataFrame]:
    """Vertices passing ``keep`` and the edges whose two ends both pass."""
    kept = vertices.where(keep)
    ids = kept.select("id")
    kept_edges = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                  .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return kept, kept_edges


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected simple edges as (hi, lo) with hi > lo, each once."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest of u and its neighbours."""
    d = _both_ways(e)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(d.where(F.col("v") > F.col("u")).join(m.hint("merge"), "u")
                      .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    d = _both_ways(e).where(F.col("v") < F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(m.hint("merge"), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(linked.union(centre))


def _is_star_forest(e: DataFrame) -> bool:
    """True when every larger endpoint has one partner and no vertex is in both roles.

    Then the edges form disjoint stars, each centred on its smaller endpoints' single id;
    since the star operations keep the components of the graph, each star is a component
    and its centre is the component's lowest id. One aggregation over the edge ends.
    """
    ends = e.select(F.col("hi").alias("x"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")).union(
        e.select(F.col("lo").alias("x"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo")))
    roles = ends.groupBy("x").agg(F.sum("as_hi").alias("nh"), F.sum("as_lo").alias("nl"))
    return roles.where((F.col("nh") > 1) | ((F.col("nh") > 0) & (F.col("nl") > 0))).limit(1).count() == 0


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(id, component)``: each vertex with the lowest id of its weakly connected component.

    Edge direction, self-loops and parallel edges play no part; an isolated vertex is its
    own component. Raises if the rounds have not converged after ``max_rounds``.
    """
    checkpoint_dir(vertices.sparkSession)
    e = _canonical(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged: every component is a star whose centre is its lowest id.
    labels = e.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return (vertices.select("id").join(labels.hint("merge"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def contact_counts(edges: DataFrame) -> DataFrame:
    """``(id, n_contacts, n_triangles)`` of every vertex with a contact, edges taken as undirected and each pair once.

    Every pair points from the end with fewer contacts to the one with more, ties by id. A vertex then points to at most
    sqrt(2 m) others in a graph of m pairs, however many contacts it has, so its list of them stays small. Each triangle
    shows up once, as an element that the lists of a pair's two ends have in common.
    """
    pairs = _canonical(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    degrees = _both_ways(pairs).groupBy("u").agg(F.count(F.lit(1)).alias("n_contacts"))
    hi = degrees.select(F.col("u").alias("hi"), F.col("n_contacts").alias("n_hi"))
    lo = degrees.select(F.col("u").alias("lo"), F.col("n_contacts").alias("n_lo"))
    up = F.col("n_hi") < F.col("n_lo")
    directed = pairs.join(hi, "hi").join(lo, "lo").select(
        F.when(up, F.col("hi")).otherwise(F.col("lo")).alias("u"), F.when(up, F.col("lo")).otherwise(F.col("hi")).alias("v"))
    lists = directed.groupBy("u").agg(F.collect_list("v").alias("to"))
    shared = (directed.join(lists, "u").join(lists.select(F.col("u").alias("v"), F.col("to").alias("to_v")), "v")
              .select("u", "v", F.array_intersect("to", "to_v").alias("common")).where(F.size("common") > 0))
    corners = shared.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.size("common").alias("n")),
                                              F.struct(F.col("v").alias("id"), F.size("common").alias("n")))).alias("c")
                            ).select("c.*").union(shared.select(F.explode("common"), F.lit(1)))
    triangles = corners.groupBy("id").agg(F.sum("n").alias("n_triangles"))
    return (degrees.withColumnRenamed("u", "id").join(triangles, "id", "left")
            .select("id", "n_contacts", F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles")))


def map_vertices(vertices: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Rewrite vertex attributes; edges are unchanged."""
    return vertices.withColumns(columns)


def join_vertices(vertices: DataFrame, table: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Update the vertices that have a row in ``table`` (keyed by ``id``); the others stay as they are.

    ``columns`` maps an attribute to its new value, an expression over the vertex and table columns.
    """
    marked = table.withColumn("_matched", F.lit(True))
    joined = vertices.join(marked, "id", "left")
    updated = {name: F.when(F.col("_matched").isNotNull(), expr).otherwise(vertices[name])
               for name, expr in columns.items()}
    return joined.withColumns(updated).select(*vertices.columns)
