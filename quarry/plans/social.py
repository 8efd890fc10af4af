"""The social graph: members as vertices and follows (likes) as directed edges.

Edge endpoints without a member row become vertices with null attributes. Parallel edges,
repeated rows and self-loops all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import (aggregate_messages, build_vertices, connected_components, contact_counts,
                                    degree_profile, in_degrees, out_degrees, subgraph)
from quarry.operators.ranking import follow_suggestions as suggest, pagerank
from quarry.sources.tables import read_table


def tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    members = read_table(spark, root, "members").select(F.col("member_id").alias("id"), "name", "age")
    return members, read_table(spark, root, "follows").select("src", "dst", "likes")


def graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    members, edges = tables(spark, root)
    return build_vertices(members, edges), edges


def lines(members: DataFrame, edges: DataFrame, verb: str) -> DataFrame:
    """Each edge as ``<src name> <verb> <dst name>``; a null name or an end without a member row prints as ``null``."""
    t = (edges.join(members.select(F.col("id").alias("src"), F.col("name").alias("src_name")), "src", "left")
         .join(members.select(F.col("id").alias("dst"), F.col("name").alias("dst_name")), "dst", "left"))
    return t.select("src", "dst", "likes", "src_name", "dst_name",
                    F.format_string(f"%s {verb} %s", "src_name", "dst_name").alias("line"))


def oldest_followers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """The oldest in-neighbour of every vertex, the lowest id among equals; null if none."""
    best = aggregate_messages(
        vertices, edges.select("src", "dst"),
        F.when(F.col("age").isNotNull(), F.struct(F.col("age"), (-F.col("src")).alias("neg"), F.col("src"))),
        F.max, "best", ["age"])
    return (vertices.join(best, "id", "left")
            .select("id", "name", F.col("best.src").alias("follower"), F.col("best.age").alias("follower_age")))


def average_follower_age(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Mean source age over incoming edges; edges from sources of unknown age are ignored."""
    avg = aggregate_messages(vertices, edges.select("src", "dst"), F.col("age"), F.avg, "avg_age", ["age"])
    return vertices.join(avg, "id", "left").select("id", "name", "avg_age")


def senior_component_labels(vertices: DataFrame, edges: DataFrame, min_age: int = 30) -> DataFrame:
    kept, kept_edges = subgraph(vertices, edges, F.col("age") >= min_age)
    comps = connected_components(kept, kept_edges)
    return kept.join(comps, "id").select("id", "name", "component")


def mutual_follow_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """For every vertex, how many other vertices it follows that follow it back.

    Edges are reduced to distinct directed pairs first, so parallel edges count once and
    the reverse-edge join matches at most one row per pair.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = pairs.join(back, ["src", "dst"], "left_semi")
    counts = mutual.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n_mutual"))
    return (vertices.select("id").join(counts, "id", "left")
            .select("id", F.coalesce("n_mutual", F.lit(0)).cast("bigint").alias("n_mutual")))


def clustering(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """How close-knit every person's circle is: the part of all pairs of their contacts that are in contact themselves."""
    n = F.coalesce("n_contacts", F.lit(0)).cast("bigint")
    found = vertices.select("id", "name").join(contact_counts(edges), "id", "left").select(
        "id", "name", n.alias("n_contacts"), F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles"))
    pairs = F.col("n_contacts").cast("double") * (F.col("n_contacts") - 1) / 2
    return found.withColumn("clustering", F.when(F.col("n_contacts") > 1, F.col("n_triangles") / pairs))


# ---------------------------------------------------------------- jobs over a table folder


def follow_graph_vertices(spark, root):
    return graph(spark, root)[0]


def member_in_degrees(spark, root):
    return in_degrees(graph(spark, root)[1])


def member_out_degrees(spark, root):
    return out_degrees(graph(spark, root)[1])


def member_degree_profile(spark, root):
    v, e = graph(spark, root)
    return degree_profile(v, e).select("id", "name", "age", "in_degree", "out_degree")


def balanced_members(spark, root):
    v, e = graph(spark, root)
    return degree_profile(v, e).where(F.col("in_degree") == F.col("out_degree")).select("id", "name")


def follow_lines(spark, root):
    return lines(*tables(spark, root), "likes")


def strong_follow_lines(spark, root, min_likes: int = 5):
    members, edges = tables(spark, root)
    return lines(members, edges.where(F.col("likes") >= min_likes), "loves")


def oldest_follower(spark, root):
    return oldest_followers(*graph(spark, root))


def avg_follower_age(spark, root):
    return average_follower_age(*graph(spark, root))


def senior_members(spark, root, min_age: int = 30):
    """Vertices of the social graph aged ``min_age`` or more (unknown ages excluded)."""
    return graph(spark, root)[0].where(F.col("age") >= min_age)


def member_mutual_follows(spark, root):
    return mutual_follow_counts(*graph(spark, root))


def member_clustering(spark, root):
    return clustering(*graph(spark, root))


def follow_pagerank(spark, root):
    """How much attention flows to every person of the graph."""
    vertices, edges = graph(spark, root)
    return vertices.select("id", "name").join(pagerank(vertices, edges), "id")


def follow_suggestions(spark, root):
    """Up to five people each member may want to follow."""
    return suggest(read_table(spark, root, "follows").select("src", "dst")).select(
        "member_id", "suggested_id", "n_common", "position")


def senior_components(spark, root):
    return senior_component_labels(*graph(spark, root))


# ---------------------------------------------------------------- DuckDB statements of the same results

_V = """
WITH v AS (
  SELECT member_id AS id, name, age FROM members
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
  WHERE id NOT IN (SELECT member_id FROM members))
"""

FOLLOW_GRAPH_VERTICES_SQL = _V + "SELECT id, name, age FROM v"
MEMBER_IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS in_degree FROM follows GROUP BY dst"
MEMBER_OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS out_degree FROM follows GROUP BY src"
_PROFILE = _V + """, p AS (
  SELECT v.id, v.name, v.age,
    coalesce((SELECT count(*) FROM follows f WHERE f.dst = v.id), 0)::BIGINT AS in_degree,
    coalesce((SELECT count(*) FROM follows f WHERE f.src = v.id), 0)::BIGINT AS out_degree FROM v)
"""
MEMBER_DEGREE_PROFILE_SQL = _PROFILE + "SELECT * FROM p"
BALANCED_MEMBERS_SQL = _PROFILE + "SELECT id, name FROM p WHERE in_degree = out_degree"
FOLLOW_LINES_SQL = _V + """
SELECT f.src, f.dst, f.likes, s.name AS src_name, d.name AS dst_name,
  coalesce(s.name, 'null') || ' likes ' || coalesce(d.name, 'null') AS line
FROM follows f JOIN v s ON s.id = f.src JOIN v d ON d.id = f.dst"""
STRONG_FOLLOW_LINES_SQL = _V + """
SELECT f.src, f.dst, f.likes, s.name AS src_name, d.name AS dst_name,
  coalesce(s.name, 'null') || ' loves ' || coalesce(d.name, 'null') AS line
FROM follows f JOIN v s ON s.id = f.src JOIN v d ON d.id = f.dst WHERE f.likes >= 5"""
OLDEST_FOLLOWER_SQL = _V + """, c AS (
  SELECT f.dst, f.src, s.age, row_number() OVER (PARTITION BY f.dst ORDER BY s.age DESC, f.src) AS rn
  FROM follows f JOIN v s ON s.id = f.src WHERE s.age IS NOT NULL)
SELECT v.id, v.name, c.src AS follower, c.age AS follower_age FROM v LEFT JOIN c ON c.dst = v.id AND c.rn = 1"""
AVG_FOLLOWER_AGE_SQL = _V + """
SELECT v.id, v.name, (SELECT avg(s.age) FROM follows f JOIN v s ON s.id = f.src WHERE f.dst = v.id) AS avg_age FROM v"""
SENIOR_MEMBERS_SQL = _V + "SELECT id, name, age FROM v WHERE age >= 30"
MEMBER_MUTUAL_FOLLOWS_SQL = _V + """, p AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
m AS (SELECT p.src AS id, count(*) AS n FROM p JOIN p q ON q.src = p.dst AND q.dst = p.src GROUP BY p.src)
SELECT v.id, coalesce(m.n, 0)::BIGINT AS n_mutual FROM v LEFT JOIN m USING (id)"""
MEMBER_CLUSTERING_SQL = _V + """, p AS (
  SELECT DISTINCT a, b FROM (SELECT src AS a, dst AS b FROM follows UNION ALL SELECT dst, src FROM follows) WHERE a <> b),
n AS (SELECT a AS id, count(*) AS n FROM p GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS n FROM p x JOIN p y ON y.a = x.b JOIN p z ON z.a = x.a AND z.b = y.b
      WHERE x.b < y.b GROUP BY x.a)
SELECT v.id, v.name, coalesce(n.n, 0)::BIGINT AS n_contacts, coalesce(t.n, 0)::BIGINT AS n_triangles,
  CASE WHEN n.n > 1 THEN coalesce(t.n, 0) / (n.n * (n.n - 1) / 2) END AS clustering
FROM v LEFT JOIN n USING (id) LEFT JOIN t USING (id)"""
FOLLOW_SUGGESTIONS_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
c AS (SELECT a.src AS member_id, b.dst AS suggested_id, count(*) AS n_common FROM p a JOIN p b ON b.src = a.dst
      WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM p k WHERE k.src = a.src AND k.dst = b.dst) GROUP BY ALL)
SELECT member_id, suggested_id, n_common,
  row_number() OVER (PARTITION BY member_id ORDER BY n_common DESC, suggested_id)::INT AS position
FROM c QUALIFY position <= 5"""
SENIOR_COMPONENTS_SQL = _V + """, k AS (SELECT id, name FROM v WHERE age >= 30),
e AS (SELECT src AS a, dst AS b FROM follows WHERE src IN (SELECT id FROM k) AND dst IN (SELECT id FROM k)
      UNION SELECT dst, src FROM follows WHERE src IN (SELECT id FROM k) AND dst IN (SELECT id FROM k)),
r AS (SELECT id, min(reach) AS component FROM (
  WITH RECURSIVE walk(id, reach) AS (
    SELECT id, id FROM k
    UNION SELECT e.b, w.reach FROM walk w JOIN e ON e.a = w.id)
  SELECT * FROM walk) GROUP BY id)
SELECT k.id, k.name, r.component FROM k JOIN r USING (id)"""
