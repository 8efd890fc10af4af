"""File readers and writers on small files the tests write themselves."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from quarry.operators.graph import join_vertices, map_vertices
from quarry.operators.relational import conform, label, query_global_view, query_view, with_default
from quarry.sources import files
from quarry.sources.sinks import document_json, publish_messages, to_cells, write_text_pairs


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_file_lines_numbered_in_file_order_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="quarry-lines-")
    expected = []
    for f in range(3):
        lines = [f"file {f} line {i} " + "x" * (i % 37) for i in range(400)]
        _write(folder, f"part-{f}.txt", "\n".join(lines) + "\n")
        expected += lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = [(r.line_no, r.value) for r in files.number_file_lines(spark, folder).collect()]
        assert files.read_text_lines(spark, folder).rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(got) == [(i + 1, line) for i, line in enumerate(expected)]


def test_positional_sets_and_dictionary(spark):
    folder = tempfile.mkdtemp(prefix="quarry-sets-")
    # Made-up tag lines and dictionary lines for the test.
    tags = _write(folder, "tags.txt", "3 1 3\n#\n2\n")
    got = {r.id: sorted(r.tag_ids) for r in files.read_positional_sets(spark, tags).collect()}
    assert got == {0: ["1", "3"], 1: [], 2: ["2"]}
    names = _write(folder, "names.txt", "1, rock\n2, pop \n1, jazz")
    assert [tuple(r) for r in files.read_dictionary_lines(spark, names).orderBy("line_no").collect()] == [
        (0, "1, rock"), (1, "2, pop "), (2, "1, jazz")]


def test_catalog_delimited_and_runtime_schema(spark):
    folder = tempfile.mkdtemp(prefix="quarry-delim-")
    # Made-up catalogue and people lines for the test.
    cat = _write(folder, "songs.txt", '1\tA "song"\tX\nbad\tB\tY\n2\tC\tZ\n')
    rows = sorted(tuple(r) for r in files.read_item_catalog(spark, cat).collect())
    assert rows == [(1, 'A "song"', "X", []), (2, "C", "Z", [])]
    people = _write(folder, "people.txt", "Ann, 30\nBo,x\nCy, 19 \n")
    assert sorted(tuple(r) for r in files.read_delimited_typed(spark, people).collect()) == [
        ("Ann", 30), ("Bo", None), ("Cy", 19)]
    raw = files.read_runtime_schema(spark, people, "name age")
    assert raw.schema.simpleString() == "struct<name:string,age:string>"


def test_json_readers(spark):
    folder = tempfile.mkdtemp(prefix="quarry-json-")
    path = _write(folder, "p.json", "\n".join(json.dumps(r) for r in [
        {"name": "Ann", "address": {"city": "Oslo", "state": "N"}}, {"name": "Bo", "age": 3}]))
    df = files.read_json_inferred(spark, path)
    assert set(df.columns) == {"name", "address", "age"}
    # Made-up JSON records for the test, one of them broken.
    strings = spark.createDataFrame([(1, '{"name": "Ann", "address": {"city": "Oslo", "state": "N"}}'),
                                     (2, '{"name": "B\\u00f6"}'), (3, "not json")], "id long, value string")
    parsed = files.parse_json_strings(strings, "id", "value")
    got = {r.id: (r.name, r.address.city if r.address else None) for r in parsed.collect()}
    assert got == {1: ("Ann", "Oslo"), 2: ("Bö", None), 3: (None, None)}


def test_text_pairs_cells_and_messages(spark):
    folder = tempfile.mkdtemp(prefix="quarry-sink-")
    df = spark.createDataFrame([("a", 2), ("b", 1)], "word string, n long")
    write_text_pairs(df, "word", "n", os.path.join(folder, "pairs"))
    assert sorted(r.value for r in spark.read.text(os.path.join(folder, "pairs")).collect()) == ["a\t2", "b\t1"]
    cells = sorted(tuple(r) for r in to_cells(df, "word", "cf", {"sum": "n"}).collect())
    assert cells == [("a", "cf", "sum", "2"), ("b", "cf", "sum", "1")]
    publish_messages(df, "word", "n", os.path.join(folder, "topic"))
    assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(folder, "topic")).collect()) == [
        (None, "a,2"), (None, "b,1")]


def test_views_schema_labels_and_defaults(spark):
    # Made-up people for the test.
    people = spark.createDataFrame([("Ann", 30), ("Bo", None), ("Cy", 15)], "name string, age int")
    teens = query_view(people, "people", "SELECT name FROM people WHERE age BETWEEN 13 AND 19")
    assert [r.name for r in teens.collect()] == ["Cy"]
    other = query_global_view(people, "people", "SELECT count(*) AS n FROM global_temp.people")
    assert other.first().n == 3
    bound = conform(people.select("age", "name"), "name string, age bigint")
    assert bound.schema.simpleString() == "struct<name:string,age:bigint>"
    text = people.select(label("%s is %s", "name", "age").alias("t")).collect()
    assert sorted(r.t for r in text) == ["Ann is 30", "Bo is null", "Cy is 15"]
    scores = spark.createDataFrame([("Ann", 3)], "name string, score int")
    filled = {r.name: r.score for r in with_default(people, scores, "name", {"score": 0}).collect()}
    assert filled == {"Ann": 3, "Bo": 0, "Cy": 0}


def test_vertex_updates(spark):
    v = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id long, name string, age int")
    older = map_vertices(v, {"age": F.col("age") + 1})
    assert sorted(tuple(r) for r in older.collect()) == [(1, "a", 11), (2, "b", 21)]
    tags = spark.createDataFrame([(2, "x")], "id long, tag string")
    got = join_vertices(v, tags, {"name": F.concat("name", "tag")})
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a", 10), (2, "bx", 20)]


def test_document_json(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 0, 0, 1), "t", "NEUTRAL", 2, None)],
                               "created_at timestamp, text string, sentiment string, sentiment_int int, price double")
    doc = json.loads(df.select(document_json().alias("j")).first().j)
    assert doc == {"created_at": "1772409601000", "text": "t", "sentiment": "NEUTRAL", "sentiment_int": 2}
