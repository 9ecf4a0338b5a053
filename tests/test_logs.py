import pytest
from pyspark.sql import functions as F

from gristmill.operators import weblogs
from gristmill.operators.ranking import sort_counts

# Log lines made up for the test.
LINES = [
    '192.0.2.1 - - [18/Sep/2013:06:49:18 +0000] "GET /a HTTP/1.1" 200 100 "-" "Browser/5.0 (X11; Linux)"',
    '192.0.2.1 - - [18/Sep/2013:06:59:59 +0000] "GET /a HTTP/1.1" 304 0 "http://example.com/" "Browser/5.0 (X11; Linux)"',
    '192.0.2.2 - user1 [18/Sep/2013:15:00:00 +0800] "POST /a HTTP/1.0" 500 7 "-" "Monitor/1.0"',
    '192.0.2.3 - - [18/Sep/2013:07:10:00 +0000] "GET /a?x=1 HTTP/1.1" 200 5 "-" "Monitor/1.0"',
    '192.0.2.4 - - [18/Sep/2013:07:20:00 +0000] "-" 400 0 "-" "-"',
]


def frame(spark, lines, file="f1"):
    rows = [(file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, line string")


def as_dict(df, key, value="count"):
    return {r[key]: r[value] for r in df.collect()}


def test_traffic_reports_on_worked_example(spark):
    logs = weblogs.parse_access_log(frame(spark, LINES), "fail")
    assert as_dict(weblogs.resource_hits(logs), "request") == {"/a": 3, "/a?x=1": 1}
    assert as_dict(weblogs.unique_clients(logs), "request") == {"/a": 2, "/a?x=1": 1}
    assert as_dict(weblogs.hourly_hits(logs), "hour") == {"2013091806": 2, "2013091807": 3}
    assert as_dict(weblogs.hourly_hits(logs, "Asia/Shanghai"), "hour") == {
        "2013091814": 2, "2013091815": 3}
    ranked = [tuple(r) for r in sort_counts(weblogs.agent_hits(logs), "agent").collect()]
    assert ranked == [(2, "Browser/5.0 (X11; Linux)"), (2, "Monitor/1.0"), (1, "-")]


def test_odd_lines(spark):
    long_agent = "A" * 50_000
    odd = [
        "",
        "   ",
        '10.0.0.1 - - [02/Mar/2026:08:00:00 +0800] "GET /trunc HTTP/1.1" 200 1 "-" "Brow',
        '10.0.0.2 - - [02/Mar/2026:08:00:00 +0800] "GET /dash HTTP/1.1" 304 - "-" "x"',
        '10.0.0.3 - - [02/Mar/2026:08:00:00 +0800] "GET /big HTTP/1.1" 200 3000000000 "-" "x"',
        '10.0.0.4 - - [30/Feb/2026:08:00:00 +0800] "GET /feb HTTP/1.1" 200 1 "-" "x"',
        '10.0.0.5 - - [5/Mar/2026:08:00:00 +0800] "GET /day HTTP/1.1" 200 1 "-" "x"',
        '10.0.0.6 - - [07/March/2026:08:00:00 +0800] "GET /month HTTP/1.1" 200 1 "-" "x"',
        '2001:db8::6 - - [02/Mar/2026:10:12:42 +0800] "HEAD / HTTP/1.1" 200 0 "-" "v6"\r',
        '10.0.0.7 - - [02/Mar/2026:11:59:08 +0800] "GET /articles/1" 200 580 "-" "curl/8.1.2"',
        '10.0.0.8 - - [02/Mar/2026:12:30:11 +0800] "GET /?p=1 HTTP/1.1" 304 0 "-" "Tool \\"quoted\\" edition/1.0"',
        '10.0.0.9 - - [02/Mar/2026:12:30:11 +0800] "\\x16\\x03\\x01" 400 0 "-" "x"',
        f'10.0.0.10 - - [02/Mar/2026:12:30:11 +0800] "GET /long HTTP/1.1" 200 1 "-" "{long_agent}"',
    ]
    lines = frame(spark, odd)
    logs = {r["line_no"]: r for r in weblogs.parse_access_log(lines, "drop").collect()}
    assert sorted(logs) == [4, 5, 9, 10, 11, 12, 13]
    assert logs[4]["bytes"] is None
    assert logs[5]["bytes"] == 3_000_000_000
    assert logs[9]["client_ip"] == "2001:db8::6" and logs[9]["agent"] == "v6"
    assert (logs[10]["verb"], logs[10]["request"], logs[10]["http_version"]) == ("GET", "/articles/1", None)
    assert logs[11]["agent"] == 'Tool \\"quoted\\" edition/1.0'
    assert logs[12]["raw_request"] == "\\x16\\x03\\x01" and logs[12]["request"] is None
    assert logs[13]["agent"] == long_agent
    reasons = {r["line_no"]: r["reason"] for r in weblogs.invalid_lines(lines).collect()}
    assert reasons == {1: "blank", 2: "blank", 3: "no_match", 6: "bad_timestamp",
                       7: "bad_timestamp", 8: "bad_timestamp"}


def test_fail_mode_stops_at_an_invalid_line(spark):
    lines = frame(spark, LINES + ["not a log line"])
    with pytest.raises(Exception, match="malformed access log line"):
        weblogs.parse_access_log(lines, "fail").collect()


def test_copies_count_once(spark):
    rows = [("f", 1, LINES[0]), ("f", 1, LINES[0]), ("f", 2, LINES[1]), ("g", 1, LINES[1])]
    lines = spark.createDataFrame(rows, "log_file string, line_no bigint, line string")
    logs = weblogs.parse_access_log(lines, "drop")
    assert as_dict(weblogs.resource_hits(logs), "request") == {"/a": 3}


def test_laws_on_generated_table(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/access_log.parquet")
    logs = weblogs.parse_access_log(lines, "drop").cache()
    n = logs.count()
    hits = as_dict(weblogs.resource_hits(logs), "request")
    clients = as_dict(weblogs.unique_clients(logs), "request")
    assert all(clients[k] <= hits[k] for k in hits) and set(hits) == set(clients)
    assert sum(as_dict(weblogs.hourly_hits(logs), "hour").values()) == n
    assert sum(as_dict(weblogs.agent_hits(logs), "agent").values()) == n
    pairs = weblogs.resource_client_pairs(logs).groupBy("request").count()
    assert as_dict(pairs, "request") == clients
    assert weblogs.parse_access_log(lines.repartition(7), "drop").count() == n


def test_parse_plan_has_no_python(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/access_log.parquet")
    plan = weblogs.resource_hits(weblogs.parse_access_log(lines, "drop"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_line_holding_a_nul_character(spark):
    # A made-up line whose agent carries a NUL byte.
    line = '10.0.0.1 - - [02/Mar/2026:08:00:00 +0800] "GET /n HTTP/1.1" 200 1 "-" "bad\x00agent"'
    row = weblogs.parse_access_log(frame(spark, [line]), "fail").first()
    assert (row["request"], row["agent"], row["bytes"]) == ("/n", "bad\x00agent", 1)
