import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


@pytest.fixture(scope="session")
def odd(spark):
    """Documents made up for the tests: nulls, empty and very long texts, repeated rows, and a column named like results."""
    line = "a line of more than eight plain words that comes again and again"
    texts = [None, "", " \n\t ", "one", line, line + "\n" + line, line.replace("plain", "simple"), "word " * 30_000,
             "x" * 200_000, "Zeile mit \u00a0 Umlauten \u00e4\u00f6\u00fc \U0001F600 und mehr als acht W\u00f6rtern darin"]
    rows = [(i, t, [None, "en"][i % 2], [None, "web", "b\u00fccher"][i % 3], len(t or ""), "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4], rows[7]], SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
