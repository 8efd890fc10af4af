import pytest

from quarry.operators.reach import add_daily_keys, distinct_keys_within
from quarry.operators.sessions import session_steps
from quarry.plans import logs
from quarry.sources.access_log import parse_access_log
from tests.helpers import assert_same, duck_rows

REPORTS = [
    ("log_parse_summary", ["n_read", "n_parsed", "n_failed"]),
    ("log_size_stats", ["avg_size", "min_size", "max_size"]),
    ("log_status_counts", ["status", "n"]),
    ("log_frequent_hosts", ["host"]),
    ("log_top_endpoints", ["endpoint", "n"]),
    ("log_top_non200_endpoints", ["endpoint", "n"]),
    ("log_unique_hosts", ["n_hosts"]),
    ("log_daily_unique_hosts", ["day", "n_hosts"]),
    ("log_daily_requests_per_host", ["day", "avg_requests"]),
    ("log_404_count", ["n"]),
    ("log_404_endpoints", ["endpoint"]),
    ("log_404_top_endpoints", ["endpoint", "n"]),
    ("log_404_top_hosts", ["host", "n"]),
    ("log_404_by_day", ["day", "n"]),
    ("log_404_top_days", ["day", "n"]),
    ("log_404_by_hour", ["hour", "n"]),
    ("log_reject_sample", ["line_id", "line"]),
    ("log_top_hosts", ["host", "n"]),
    ("log_hourly_requests", ["hour", "n"]),
    ("log_page_transitions", ["from_endpoint", "to_endpoint", "n_steps", "share"]),
]


@pytest.mark.parametrize("name,columns", REPORTS)
def test_report_matches_sql(spark, mid_root, name, columns):
    df = getattr(logs, name)(spark, mid_root)
    assert_same(df, mid_root, getattr(logs, name.upper() + "_SQL"), columns)


def test_parse_matches_sql_on_odd_rows(spark, data_dir):
    import os
    root = os.path.join(data_dir, "odd")
    assert_same(logs.parsed_log(spark, root), root, logs.PARSED_LOG_SQL)


def test_parse_job_writes_tables(spark, small_root):
    df = logs.access_log_parse(spark, small_root)
    assert df.columns == ["line_id", "is_valid", "host", "client_id", "user_id", "ts", "method", "endpoint",
                          "protocol", "status", "size"]
    assert_same(df, small_root, logs.ACCESS_LOG_PARSE_SQL)


def test_approx_hosts_within_bound(spark, mid_root):
    exact = logs.log_unique_hosts(spark, mid_root).first()[0]
    approx = logs.log_unique_hosts_approx(spark, mid_root).first()[0]
    assert abs(approx - exact) <= 0.05 * exact
    daily = {r.day: r.n_hosts for r in logs.log_daily_unique_hosts(spark, mid_root).collect()}
    for r in logs.log_daily_unique_hosts_approx(spark, mid_root).collect():
        assert abs(r.n_hosts - daily[r.day]) <= 0.05 * daily[r.day]


def test_weekly_hosts_within_bound(spark, mid_root):
    exact = dict(duck_rows(mid_root, logs.LOG_WEEKLY_HOSTS_EXACT_SQL))
    found = {r.day: r.n_hosts for r in logs.log_weekly_hosts(spark, mid_root).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(n - exact[day]) <= max(1, 0.05 * exact[day]) for day, n in found.items())


def test_daily_keys_are_added_without_the_earlier_events(spark, tmp_path):
    store = str(tmp_path / "daily")
    first = spark.sql("""SELECT * FROM VALUES ('a', TIMESTAMP '2026-07-01 23:59:59'), ('b', TIMESTAMP '2026-07-01 10:00:00'),
      (NULL, TIMESTAMP '2026-07-03 10:00:00') AS t(host, ts)""")
    later = spark.sql("""SELECT * FROM VALUES ('a', TIMESTAMP '2026-07-07 00:00:00'), ('c', TIMESTAMP '2026-07-08 10:00:00'),
      ('d', TIMESTAMP '2026-07-01 09:00:00') AS t(host, ts)""")
    for batch in (first, later, later):  # a batch that is added twice changes nothing
        add_daily_keys(batch, "host", "ts", store)
    found = {r.day.day: r.n for r in distinct_keys_within(spark, store).collect()}
    assert found == {1: 3, 7: 3, 8: 2}


def test_steps_cross_minutes_and_end_with_the_session(spark):
    events = spark.sql("""SELECT * FROM VALUES
      ('h', TIMESTAMP '2026-07-01 23:59:10', 2, 'b'), ('h', TIMESTAMP '2026-07-01 23:59:10', 1, 'a'),
      ('h', TIMESTAMP '2026-07-02 00:20:00', 3, 'c'), ('h', TIMESTAMP '2026-07-02 00:50:00', 4, 'd'),
      ('i', TIMESTAMP '2026-07-02 00:50:01', 5, 'e'), ('h', TIMESTAMP '2026-07-02 01:19:59', 6, 'd') AS t(host, ts, id, page)""")
    steps = session_steps(events, "host", "ts", "id", "page").collect()
    assert sorted(map(tuple, steps)) == [("a", "b"), ("b", "c"), ("d", "d")]


def test_grammar_cases(spark):
    # Made-up log lines for the test, each probing one grammar rule.
    lines = [
        (1, 'h - - [01/Aug/1995:23:00:01 -0400] "GET /x" 404 -'),
        (2, 'h - - [01/Aug/1995:23:00:01 -0400] "GET /a b HTTP/1.0" 404 -'),
        (3, 'h - - [31/Feb/1995:23:00:01 -0400] "GET /x HTTP/1.0" 200 5'),
        (4, 'h - - [01/Aug/1995:23:00:60 -0400] "GET /x HTTP/1.0" 200 5'),
        (5, 'h - - [01/aug/1995:23:00:01 -0400] "GET /x HTTP/1.0" 200 5'),
        (6, 'h - - [01/Aug/1995:23:00:01 +0530] "GET /x HTTP/1.0" 200 12 "ref" "agent"'),
        (7, 'h - - [01/Aug/1995:23:00:01 -0400] "GET /x HTTP/1.0" 200 99999999999999999999'),
        (8, ''),
        (9, 'H - - [01/Aug/1995:23:00:01\t-0400] "GET /x HTTP/1.0" 200 7'),
    ]
    df = spark.createDataFrame(lines, "line_id long, line string")
    rows = {r.line_id: r for r in parse_access_log(df).collect()}
    assert rows[1].is_valid and rows[1].protocol == "" and rows[1].size == 0
    assert rows[1].ts.day == 1 and rows[1].ts.hour == 23
    assert [rows[i].is_valid for i in (2, 3, 4, 5, 7, 8)] == [False] * 6
    assert rows[2].host is None and rows[2].ts is None
    assert rows[6].is_valid and rows[6].size == 12 and rows[6].ts.hour == 23
    assert rows[9].is_valid and rows[9].host == "H"


def test_size_mean_rounds_down(spark):
    df = spark.createDataFrame([(0,), (1,), (4,)], "size bigint")
    assert tuple(logs.size_stats(df).first()) == (1, 0, 4)


def test_reports_survive_repartitioning(spark, small_root):
    log = logs.valid_log(spark, small_root)
    a = sorted(tuple(r) for r in logs.status_counts(log).collect())
    b = sorted(tuple(r) for r in logs.status_counts(log.repartition(7)).collect())
    assert a == b


def test_sql_oracle_sees_rejects(small_root):
    rows = duck_rows(small_root, logs.LOG_PARSE_SUMMARY_SQL)
    n_read, n_parsed, n_failed = rows[0]
    assert n_read == n_parsed + n_failed and n_failed > 0


def test_valid_and_rejects_partition_the_input(spark, data_dir):
    import os

    from quarry.sources.access_log import split_valid_rejects

    root = os.path.join(data_dir, "odd")
    lines = logs.raw_log(spark, root)
    valid, rejects = split_valid_rejects(lines)
    ids = sorted(r.line_id for r in lines.collect())
    got = sorted([r.line_id for r in valid.select("line_id").collect()] + [r.line_id for r in rejects.collect()])
    assert got == ids
    raw = {r.line_id: r.line for r in lines.collect()}
    assert all(raw[r.line_id] == r.line for r in rejects.collect())


def test_parse_job_quarantines_rejects_and_counts(spark, data_dir):
    import os
    import tempfile

    root = os.path.join(data_dir, "odd")
    out = os.path.join(tempfile.mkdtemp(prefix="quarry-parse-"), "run")
    parsed, rejects, summary = logs.parse_and_quarantine(logs.raw_log(spark, root), out)
    assert_same(rejects, root, logs.LOG_REJECT_SAMPLE_SQL.replace("LIMIT 20", ""), ["line_id", "line"])
    assert_same(summary, root, logs.LOG_PARSE_SUMMARY_SQL, ["n_read", "n_parsed", "n_failed"])
    assert_same(parsed, root, logs.ACCESS_LOG_PARSE_SQL)
