import os

import pytest

from gristmill.plans import access_logs
from test_logs import LINES


def write_log_table(spark, path, lines):
    rows = [("f1", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "log_file string, line_no bigint, line string").write.parquet(path)


def read_lines(folder):
    return sorted(line.rstrip("\n") for name in os.listdir(folder) if name.startswith("part")
                  for line in open(os.path.join(folder, name), encoding="utf-8"))


def test_report_job_modes_and_existing_output(spark, scratch):
    table = os.path.join(scratch, "access_log.parquet")
    write_log_table(spark, table, LINES + ["not a log line"])
    with pytest.raises(Exception, match="malformed access log line"):
        access_logs.report_job(spark, "resource_hits", table, os.path.join(scratch, "fail"))
    out = os.path.join(scratch, "drop")
    access_logs.report_job(spark, "resource_hits", table, out, on_error="drop")
    assert read_lines(out) == ["/a\t3", "/a?x=1\t1"]
    with pytest.raises(Exception):
        access_logs.report_job(spark, "resource_hits", table, out, on_error="drop")


def test_ranked_report_job_writes_in_rank_order(spark, scratch):
    table = os.path.join(scratch, "access_log.parquet")
    write_log_table(spark, table, LINES)
    access_logs.report_job(spark, "agent_hits", table, os.path.join(scratch, "agents"))
    ranked = access_logs.ranked_report_job(spark, os.path.join(scratch, "agents"),
                                           os.path.join(scratch, "ranked"), key="agent")
    assert [tuple(r) for r in ranked.collect()] == [
        (1, 2, "Browser/5.0 (X11; Linux)"), (2, 2, "Monitor/1.0"), (3, 1, "-")]
    folder = os.path.join(scratch, "ranked")
    text = [line.rstrip("\n") for name in sorted(os.listdir(folder)) if name.startswith("part")
            for line in open(os.path.join(folder, name), encoding="utf-8")]
    assert text == ["2\tBrowser/5.0 (X11; Linux)", "2\tMonitor/1.0", "1\t-"]
