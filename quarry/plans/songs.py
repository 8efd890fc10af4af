"""Songs, their tag sets and the graph of similar songs.

Tag lines hold space-separated tag ids (``#`` for none); names come from the tag
dictionary, the later line winning for a repeated id. Similar songs are found with the exact
prefix-filtered join of :mod:`quarry.operators.similarity`; pairs with equal title and
artist are never linked, and every link appears in both directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import strict_int
from quarry.operators.clusters import clusters
from quarry.operators.similarity import set_similarity_pairs
from quarry.session import checkpoint_dir
from quarry.sources.files import number_file_lines, read_dictionary_lines, read_positional_sets
from quarry.sources.tables import read_table

THRESHOLD = 0.7
MIN_TAGS_ABOVE = 5


def tag_dictionary(lines: DataFrame) -> DataFrame:
    """``(tag_id, name)`` from ``id, name`` lines; for a repeated id the greatest line_no wins."""
    parts = F.split(F.col("line"), ", ", -1)
    pairs = lines.select("line_no", strict_int(F.get(parts, 0), signed=False).alias("tag_id"),
                         F.get(parts, 1).alias("name"))
    return (pairs.where(F.col("tag_id").isNotNull() & F.col("name").isNotNull())
            .groupBy("tag_id").agg(F.max_by("name", "line_no").alias("name")))


def decode_tag_ids(items: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``(song_id, title, artist, tags)`` from items with an array ``ids`` of tag-id texts.

    Pieces that are decimal digits are looked up in the dictionary; unknown ids and other
    pieces vanish. Each song's names are collected (a group per song, a few rows each),
    sorted, and attached back; songs with no known tag get an empty set.
    """
    ids = items.select("song_id", F.explode("ids").alias("piece")).select(
        "song_id", strict_int(F.col("piece"), signed=False).alias("tag_id")).where(F.col("tag_id").isNotNull())
    names = ids.join(dictionary, "tag_id").groupBy("song_id").agg(F.collect_set("name").alias("names"))
    return (items.join(names.hint("merge"), "song_id", "left")  # names grow with the songs: too many to broadcast
            .select("song_id", "title", "artist",
                    F.coalesce(F.array_sort("names"), F.array().cast("array<string>")).alias("tags")))


def song_tag_sets(songs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every song with the sorted distinct names of its known tag ids (empty if none)."""
    pieces = F.when(F.col("tags") == "#", F.array().cast("array<string>")).otherwise(F.split("tags", " ", -1))
    return decode_tag_ids(songs.select("song_id", "title", "artist", pieces.alias("ids")), dictionary)


def song_tag_sets_from_files(spark: SparkSession, catalogue: str, tag_lines: str, dictionary_lines: str) -> DataFrame:
    """Song tag sets from landed text files.

    ``catalogue`` holds ``song_id<TAB>title<TAB>artist`` lines; line n of ``tag_lines`` holds
    the space-separated tag ids of the song on line n of the catalogue (``#`` for none);
    ``dictionary_lines`` holds ``id, name`` lines, the later line winning. Lines are
    numbered in file order on both sides and matched by number.
    """
    numbered = number_file_lines(spark, catalogue, base=0, line_sep="\n")
    fields = F.split("value", "\t", 3)
    items = numbered.select(F.col("line_no").alias("pos"), F.get(fields, 0).try_cast("bigint").alias("song_id"),
                            F.get(fields, 1).alias("title"), F.get(fields, 2).alias("artist"))
    sets = read_positional_sets(spark, tag_lines).withColumnRenamed("id", "pos")
    joined = items.join(sets, "pos").select("song_id", "title", "artist", F.col("tag_ids").alias("ids"))
    return decode_tag_ids(joined, tag_dictionary(read_dictionary_lines(spark, dictionary_lines)))


def similar_pairs(sets: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Ordered pairs (both directions) of songs with Jaccard above ``threshold``.

    Songs with the same title and the same artist are never paired. Those that have equal tags as well are alike to every
    other song, so they are compared as one, under their lowest id, and filled in at the end: copies are never paired with
    each other first. The tag sets are read by several branches of the join, so they are saved once to the checkpoint folder.
    """
    checkpoint_dir(sets.sparkSession)
    sets = sets.where(F.size("tags") > 0).checkpoint()
    works = sets.groupBy("title", "artist", "tags").agg(F.min("song_id").alias("work")).checkpoint()
    w, c = works.alias("w"), sets.alias("c")
    same = (F.col("w.tags") == F.col("c.tags")) & F.col("w.title").eqNullSafe(F.col("c.title")) & F.col("w.artist").eqNullSafe(F.col("c.artist"))
    copies = c.join(w.hint("merge"), same).select("work", "song_id").checkpoint()

    def side(name: str) -> DataFrame:
        return works.select(F.col("work").alias(name), F.struct("title", "artist").alias(f"{name}_song")).hint("merge")

    pairs = set_similarity_pairs(works, "work", "tags", threshold).join(side("src"), "src").join(side("dst"), "dst").where(
        "src_song.title <> dst_song.title OR src_song.artist <> dst_song.artist")
    for name in ("src", "dst"):
        ids = copies.select(F.col("work").alias(name), F.col("song_id").alias(f"{name}_id")).hint("merge")
        pairs = pairs.join(ids, name)

    def link(src: str, dst: str) -> Column:
        return F.struct(F.col(f"{src}_id").alias("src"), F.col(f"{src}_song.title").alias("src_title"),
                        F.col(f"{src}_song.artist").alias("src_artist"), F.col(f"{dst}_id").alias("dst"),
                        F.col(f"{dst}_song.title").alias("dst_title"), F.col(f"{dst}_song.artist").alias("dst_artist"), "jaccard")

    return pairs.select(F.inline(F.array(link("src", "dst"), link("dst", "src"))))


def tag_popularity(sets: DataFrame) -> DataFrame:
    """Number of songs carrying each decoded tag name (partial counts per task, then merged)."""
    return sets.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_songs"))


def load_sets(spark: SparkSession, root: str) -> DataFrame:
    dictionary = tag_dictionary(read_table(spark, root, "tag_names").select("line_no", "line"))
    songs = read_table(spark, root, "songs").select("song_id", "title", "artist", "tags")
    return song_tag_sets(songs, dictionary)


# ---------------------------------------------------------------- jobs over a table folder


def tag_dictionary_job(spark, root):
    return tag_dictionary(read_table(spark, root, "tag_names").select("line_no", "line"))


def song_tag_sets_job(spark, root):
    return load_sets(spark, root)


def song_tag_popularity(spark, root):
    return tag_popularity(load_sets(spark, root))


def song_pairs_jaccard(spark, root):
    return similar_pairs(load_sets(spark, root)).select("src", "dst", "jaccard")


def similar_songs_graph(spark, root):
    """Similarity edges among songs with more than five tag names, with both ends' titles and artists."""
    sets = load_sets(spark, root).where(F.size("tags") > MIN_TAGS_ABOVE)
    return similar_pairs(sets)


def song_clusters(spark, root):
    """Songs that share many tags, as clusters of the similar-song graph."""
    pairs = similar_songs_graph(spark, root).where("src < dst")
    found = clusters(pairs.select("src", "dst", F.col("jaccard").alias("weight")).checkpoint())
    return found.select(F.col("id").alias("song_id"), "cluster")


# ---------------------------------------------------------------- DuckDB statements of the same results

_DICT = """
WITH d0 AS (
  SELECT line_no, string_split(line, ', ') AS p FROM tag_names),
dict AS (
  SELECT try_cast(p[1] AS INTEGER) AS tag_id, arg_max(p[2], line_no) AS name FROM d0
  WHERE regexp_matches(p[1], '^[0-9]+$') AND try_cast(p[1] AS INTEGER) IS NOT NULL AND len(p) >= 2
  GROUP BY 1)
"""
TAG_DICTIONARY_SQL = _DICT + "SELECT tag_id, name FROM dict"
_SETS = _DICT + """,
ids AS (
  SELECT song_id, try_cast(piece AS INTEGER) AS tag_id FROM (
    SELECT song_id, unnest(string_split(tags, ' ')) AS piece FROM songs WHERE tags <> '#')
  WHERE regexp_matches(piece, '^[0-9]+$')),
named AS (SELECT song_id, list_sort(list_distinct(list(name))) AS names FROM ids JOIN dict USING (tag_id) GROUP BY song_id),
sets AS (SELECT s.song_id, s.title, s.artist, coalesce(n.names, []::VARCHAR[]) AS tags FROM songs s LEFT JOIN named n USING (song_id))
"""
SONG_TAG_SETS_SQL = _SETS + "SELECT song_id, title, artist, tags FROM sets"
SONG_TAG_POPULARITY_SQL = _SETS + "SELECT tag, count(*) AS n_songs FROM (SELECT unnest(tags) AS tag FROM sets) GROUP BY tag"
_PAIRS = """,
pairs AS (
  SELECT a.song_id AS src, b.song_id AS dst, a.title AS src_title, a.artist AS src_artist,
    b.title AS dst_title, b.artist AS dst_artist,
    len(list_intersect(a.tags, b.tags)) AS common, len(list_distinct(list_concat(a.tags, b.tags))) AS total
  FROM {sets} a JOIN {sets} b ON a.song_id <> b.song_id AND (a.title <> b.title OR a.artist <> b.artist))
SELECT {cols}, common / total AS jaccard FROM pairs WHERE common::DOUBLE > total::DOUBLE * 0.7::DOUBLE
"""
SONG_PAIRS_JACCARD_SQL = _SETS + _PAIRS.format(sets="sets", cols="src, dst")
SIMILAR_SONGS_GRAPH_SQL = _SETS + ", big AS (SELECT * FROM sets WHERE len(tags) > 5)" + _PAIRS.format(
    sets="big", cols="src, src_title, src_artist, dst, dst_title, dst_artist")
