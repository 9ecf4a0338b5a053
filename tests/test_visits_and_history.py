"""Visits, customer versions, search, merged summaries and text inputs, on rows made up for the tests."""

import datetime
import os

import pytest

from gristmill.operators import sketches, text, weblogs
from gristmill.plans import access_logs

START = datetime.datetime(2026, 3, 2, 23, 50)


def log_line(client, second, target="/a", agent="Browser"):
    at = (START + datetime.timedelta(seconds=second)).strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'{client} - - [{at}] "GET {target} HTTP/1.1" 200 5 "-" "{agent}"'


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    seconds = [0, 1800, 1801, 3602, 3602]
    rows = [("f", i, log_line("10.0.0.1", s, f"/{i}")) for i, s in enumerate(seconds)]
    rows.append(("f", 9, log_line("10.0.0.2", 5).replace("GET /a HTTP/1.1", "-")))
    logs = weblogs.parse_access_log(spark.createDataFrame(rows, "log_file string, line_no long, line string"))
    got = {tuple(r)[4:] for r in weblogs.visitor_sessions(logs).collect()}
    assert got == {(3, "/0", "/2"), (2, "/3", "/4"), (1, None, None)}


def test_search_ranks_by_score_then_name(spark):
    docs = spark.createDataFrame([("a", "x y"), ("b", "x x"), ("c", "z"), ("d", "x y"), ("e", "")],
                                 "doc string, body string")
    got = [tuple(r)[:3] for r in text.ranked_search(docs, ["x\ty", "x\ty", "none", ""]).orderBy("rank").collect()]
    assert got == [("x\ty", 1, "a"), ("x\ty", 2, "d"), ("x\ty", 3, "b")]
    assert text.ranked_search(docs, []).count() == 0


def test_merged_summaries_count_a_client_once(spark):
    df = spark.range(40_000).selectExpr("concat('d', id % 2, 'h', id % 8) as hour", "cast(id % 5000 as string) as c")
    hourly = sketches.distinct_sketches(df, "hour", "c")
    from pyspark.sql import functions as F
    exact = {r[0]: r[1] for r in df.groupBy(F.substring("hour", 1, 2)).agg(F.count_distinct("c")).collect()}
    got = {r[0]: r[1] for r in sketches.merged_estimates(hourly, F.substring("hour", 1, 2), "day").collect()}
    assert got.keys() == exact.keys() and all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def write_text(folder, files):
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(content)


def test_reports_from_text_files(spark, scratch):
    one = log_line("10.0.0.1", 0)
    write_text(scratch, {"in/s1/a.log": f"{one}\r\n{one}\rbroken\n", "in/s2/b.log": log_line("10.0.0.2", 900, "/b") + "\n"})
    with pytest.raises(Exception, match="malformed access log line"):
        access_logs.text_reports_job(spark, f"{scratch}/in", f"{scratch}/strict")
    got = {tuple(r) for r in access_logs.text_reports_job(spark, f"{scratch}/in", f"{scratch}/out", "drop").collect()}
    assert got == {("resource_hits", "/a", 2), ("resource_hits", "/b", 1), ("unique_clients", "/a", 1),
                   ("unique_clients", "/b", 1), ("hourly_hits", "2026030223", 2), ("hourly_hits", "2026030300", 1),
                   ("agent_hits", "Browser", 3)}
    with pytest.raises(Exception):
        access_logs.text_reports_job(spark, f"{scratch}/in", f"{scratch}/out", "drop")


def test_every_report_runs_from_the_typed_table(spark, scratch):
    rows = [("f", i, log_line(f"10.0.0.{i % 3}", 60 * i, f"/{i % 2}", "A bot").replace('"-"', '"/from"')) for i in range(9)] + [("f", 99, "bad")]
    spark.createDataFrame(rows, "log_file string, line_no long, line string").write.parquet(f"{scratch}/access_log.parquet")
    together = access_logs.ingest_then_reports(spark, scratch).collect()
    got = {(r["report"], r["key"], r["measure"]): r["value"] for r in together}
    assert len(got) == len(together) and {k[0] for k in got} == set(access_logs.TYPED_REPORTS)
    assert got["verb_counts", "GET 1.1", "count"] == 9 and got["status_counts", "200", "count"] == 9
    for name, (keys, _) in access_logs.TYPED_REPORTS.items():
        for r in getattr(access_logs, name)(spark, scratch).collect():
            key = " ".join(str(r[k]) for k in keys if r[k] is not None)
            assert all(got[name, key, c] == v for c, v in r.asDict().items() if (name, key, c) in got)
