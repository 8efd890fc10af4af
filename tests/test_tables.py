import os

import pytest

from quarry.plans import election, users
from quarry.sources.versions import read_output
from tests.helpers import assert_same


def test_typed_json_table_matches_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        df = election.ballot_json_to_parquet(spark, root)
        assert df.columns == ["record_id"] + election.RECORD_TEXT_FIELDS + ["null"]
        assert_same(df, root, election.BALLOT_JSON_TO_PARQUET_SQL)


def test_xml_users_match_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        df = users.xml_user_attributes(spark, root)
        assert [f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields] == [
            "line_id bigint", "id string", "reputation int", "attrs map<string,string>"]
        assert_same(df.select("line_id", "id", "reputation"), root, users.XML_USER_ATTRIBUTE_IDS_SQL)


def test_xml_attribute_rules(spark):
    # Made-up user rows for the test: a repeated attribute, empty id, entities, a wrapper line.
    lines = [
        (1, '  <row Id="7" Reputation="5" AboutMe="a &amp; b" Reputation="9" />'),
        (2, '  <row Id="" Reputation="5" />'),
        (3, '  <row Reputation="5" />'),
        (4, '<users>'),
        (5, '  <row Id="8" Reputation="x" />'),
        (6, '  <row Id="9" Reputation="-3" DisplayName="Zoë" />'),
        (7, '\t<row Id="10" Reputation="4" />\r'),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    got = {r.line_id: (r.id, r.reputation, r.attrs) for r in users.user_attributes(df).collect()}
    assert got == {
        1: ("7", 9, {"Id": "7", "Reputation": "9", "AboutMe": "a &amp; b"}),
        6: ("9", -3, {"Id": "9", "Reputation": "-3", "DisplayName": "Zoë"}),
        7: ("10", 4, {"Id": "10", "Reputation": "4"}),
    }


def test_xml_attribute_maps_match_sql(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        assert_same(users.xml_user_attributes(spark, root), root, users.XML_USER_ATTRIBUTES_SQL,
                    ["line_id", "id", "reputation", "attrs"])


def test_a_new_election_summary_replaces_the_last(spark, data_dir):
    for folder in ("sf0.01", "sf0.001"):
        summary = election.election_summary_json(spark, os.path.join(data_dir, folder)).collect()
    stored = read_output(spark, election.summary_path(spark), election.SUMMARY, "json").collect()
    assert sorted(map(str, stored)) == sorted(map(str, summary))
