"""Long numbers, unusual line separators, carriage returns and tables that are folders."""

from gristmill.functions import delimited
from gristmill.operators import counting, text, weblogs
from gristmill.plans import access_logs
from gristmill.streaming import log_streams, point_streams, upserts
from pyspark.sql import functions as F

# A log line made up for the test.
LINE = '10.0.0.1 - - [05/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 {} "-" "agent"'


def test_sizes_of_any_length_are_read(spark):
    rows = [("f", 1, LINE.format("1000000000000000000")), ("f", 2, LINE.format("9" * 30))]
    logs = weblogs.parse_access_log(spark.createDataFrame(rows, "log_file string, line_no long, line string"), "drop")
    assert {r.line_no: r.bytes for r in logs.select("line_no", "bytes").collect()} == {1: 10**18, 2: None}


def test_numbers_do_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("0\r",), ("4",), ("4.5\n",), ("4.5",)], "t string")
    got = df.select(delimited.as_int32(F.col("t")).alias("i"), delimited.is_decimal(F.col("t")).alias("d")).collect()
    assert [(r.i, r.d) for r in got] == [(None, False), (4, True), (None, False), (None, True)]


def test_sums_keep_all_places_and_numbers_of_any_size(spark):
    df = spark.createDataFrame([("a", 10.005), ("a", 10.005), ("b", 1e40), ("b", 1e30), ("b", 5.25), ("b", None),
                                ("c", None)], "k string, v double")
    got = df.groupBy("k").agg(counting.decimal_sum("v", scale=10).alias("v")).collect()
    assert {r.k: r.v for r in got} == {"a": 20.01, "b": 1e40 + 1e30, "c": None}


def test_log_reports_keep_carriage_returns(spark, scratch):
    # Log lines made up for the test.
    agents = ["a\rb", "c\r", "d"]
    line = '10.0.0.1 - - [05/Mar/2026:10:00:00 +0000] "GET /a\rb HTTP/1.1" {} 1 "-" "{}"'
    rows = [("f", i, line.format("99999999999" if i else 200, a)) for i, a in enumerate(agents)]
    spark.createDataFrame(rows, "log_file string, line_no long, line string").write.parquet(f"{scratch}/access_log.parquet")
    ranked = access_logs.ranked_agent_report(spark, scratch).collect()
    assert [(r["count"], r.agent) for r in ranked] == [(1, a) for a in agents]
    assert [r.request for r in access_logs.ranked_resource_report(spark, scratch).collect()] == ["/a\rb"]
    assert [r.request for r in access_logs.ranked_unique_clients_report(spark, scratch).collect()] == ["/a\rb"]
    bundle = {(r.report, r.key, r["count"]) for r in access_logs.log_report_bundle(spark, scratch).collect()}
    assert bundle == {("agent_hits", a, 1) for a in agents} | {
        ("resource_hits", "/a\rb", 3), ("unique_clients", "/a\rb", 1), ("hourly_hits", "2026030510", 3)}
    assert {r.status: r["count"] for r in access_logs.status_counts(spark, scratch).collect()} == {200: 1, None: 2}


def test_fields_of_a_line_that_holds_the_separator_character(spark):
    lines = [("f", 1, LINE.format(5).replace("GET /a", "GET /a\0b")), ("f", 2, "x\0y"), ("f", 3, "x")]
    logs = weblogs.parse_access_log(spark.createDataFrame(lines, "log_file string, line_no long, line string"), "drop")
    assert [(r.request, r.verb, r.bytes, r.agent) for r in logs.collect()] == [("/a\0b", "GET", 5, "agent")]


def test_files_of_one_name_are_one_document(spark):
    docs = spark.createDataFrame([("d", "a b a"), ("d", "b c"), ("e", "")], "doc string, body string")
    assert sorted(map(tuple, text.document_lengths(docs).collect())) == [("d", 5, 3), ("e", 0, 0)]


def test_streams_read_tables_of_several_files(spark, scratch, data_root):
    for name in ("access_log", "train_points", "query_points", "customer_rows"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(400).repartition(3) \
            .write.parquet(f"{scratch}/{name}.parquet")
    assert log_streams.streaming_resource_hits(spark, scratch).count() > 0
    assert point_streams.streaming_knn_scoring(spark, scratch).count() > 0
    assert upserts.customer_upsert(spark, scratch).count() > 0
