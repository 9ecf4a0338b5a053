"""Access-log jobs: ingest, the four traffic reports, ranked reports and analyses.

Two kinds of entry points live here:

* file-to-file jobs (``*_job``) that take an input path and output paths, parse the raw
  (log_file, line_no, line) table, and write Parquet or text reports; and
* table queries of ``(spark, root)``, where ``root`` is a folder holding ``access_log.parquet``,
  that return a DataFrame and stage their own intermediate files under the session's shared
  checkpoint folder.

All report queries read the valid lines in ``drop`` mode; the jobs default to ``fail``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.logformat import hour_key
from gristmill.operators import journeys, sketches, weblogs
from gristmill.operators.ranking import rank_rows
from gristmill.session import work_path
from gristmill.sinks.reports import stage, tab_line, write_key_count, write_lines, write_parquet
from gristmill.sources.tables import read_named, read_table, table_path
from gristmill.sources.text import read_lines, read_report

REPORTS = {
    "resource_hits": ("request", weblogs.resource_hits),
    "unique_clients": ("request", weblogs.unique_clients),
    "hourly_hits": ("hour", weblogs.hourly_hits),
    "agent_hits": ("agent", weblogs.agent_hits),
}

#: The parsed columns each report reads.
REPORT_COLUMNS = {"resource_hits": ["request"], "unique_clients": ["request", "client_ip"],
                  "hourly_hits": ["ts"], "agent_hits": ["agent"]}


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "access_log")


def valid_logs(spark: SparkSession, root: str, columns: list[str] | None = None,
               on_error: str = "drop") -> DataFrame:
    """The typed rows of the valid lines, each (log_file, line_no) once, with ``columns``."""
    return weblogs.parse_access_log(raw_lines(spark, root), on_error, columns)


# ---------------------------------------------------------------- file-to-file jobs

def ingest_job(spark: SparkSession, input_path: str, output_path: str,
               quarantine_path: str | None = None, on_error: str = "fail") -> None:
    """Parse a raw log table into a typed Parquet table keyed by (log_file, line_no).

    In ``drop`` mode the invalid lines go to ``quarantine_path`` as (log_file, line_no,
    line, reason). The quarantine pass evaluates only the validity pattern, not the full
    parse, so it costs one regular-expression match per line.
    """
    lines = read_table(spark, input_path, "access_log")
    typed = weblogs.parse_access_log(lines, on_error)
    write_parquet(typed.select(*weblogs.KEYS, *weblogs.LOG_COLUMNS), output_path)
    if on_error == "drop" and quarantine_path:
        write_parquet(weblogs.invalid_lines(lines), quarantine_path)


def ingest_files_job(spark: SparkSession, log_dir: str, output_path: str,
                     quarantine_path: str | None = None, on_error: str = "fail") -> None:
    """As :func:`ingest_job`, from a folder of raw log files instead of a table of lines:
    ``log_file`` is each file's path below ``log_dir`` and ``line_no`` its line number."""
    from gristmill.sources.text import read_log_files
    lines = read_log_files(spark, log_dir)
    typed = weblogs.parse_access_log(lines, on_error)
    write_parquet(typed.select(*weblogs.KEYS, *weblogs.LOG_COLUMNS), output_path)
    if on_error == "drop" and quarantine_path:
        write_parquet(weblogs.invalid_lines(lines), quarantine_path)


def report_job(spark: SparkSession, report: str, input_path: str, output_path: str,
               on_error: str = "fail", tz: str = "UTC") -> None:
    """Write one of the four traffic reports as ``key<TAB>count`` lines."""
    key, build = REPORTS[report]
    logs = weblogs.parse_access_log(read_table(spark, input_path, "access_log"), on_error,
                                    REPORT_COLUMNS[report])
    result = build(logs, tz) if report == "hourly_hits" else build(logs)
    write_key_count(result, output_path, key)


def ranked_report_job(spark: SparkSession, report_path: str, output_path: str,
                      key: str = "key") -> DataFrame:
    """Read a ``key<TAB>count`` report back, rank it by count descending then key, and write
    ``count<TAB>key`` lines in rank order. Returns the ranked rows (rank, count, key)."""
    counts = read_report(spark, report_path, key=key)
    ranked = rank_rows(counts, [F.desc("count"), F.asc(key)]).select("rank", "count", key)
    write_lines(ranked, output_path, tab_line("count", key))
    return ranked


def report_bundle_job(spark: SparkSession, input_path: str, output_root: str,
                      tz: str = "UTC") -> DataFrame:
    """Parse the log once, write the typed table, the quarantine and all four reports.

    The reports read the written typed table, so the raw lines are parsed a single time.
    Returns the four reports as one (report, key, count) table.
    """
    root = output_root.rstrip("/")
    ingest_job(spark, input_path, f"{root}/parsed", f"{root}/quarantine", on_error="drop")
    return _write_reports(spark, spark.read.parquet(f"{root}/parsed"), root, tz)


def text_reports_job(spark: SparkSession, input_path: str, output_root: str, on_error: str = "fail",
                     tz: str = "UTC") -> DataFrame:
    """All four reports straight from a raw log file or a folder of them, parsed once. Every valid
    text line counts, equal ones as often as they occur."""
    root = output_root.rstrip("/")
    columns = sorted({c for wanted in REPORT_COLUMNS.values() for c in wanted})
    logs = stage(weblogs.parse_log_text(read_lines(spark, input_path), on_error, columns), f"{root}/parsed")
    return _write_reports(spark, logs, root, tz)


def _write_reports(spark: SparkSession, logs: DataFrame, root: str, tz: str) -> DataFrame:
    """Write the four reports as text under ``root`` and return them as (report, key, count)."""
    parts = []
    for report, (key, build) in REPORTS.items():
        result = build(logs, tz) if report == "hourly_hits" else build(logs)
        write_key_count(result, f"{root}/{report}", key)
        parts.append(read_report(spark, f"{root}/{report}", key="key")
                     .select(F.lit(report).alias("report"), "key", "count"))
    bundle = parts[0]
    for part in parts[1:]:
        bundle = bundle.unionByName(part)
    return bundle


# ---------------------------------------------------------------- table queries

def access_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the valid lines, written to Parquet and read back."""
    out = work_path(spark, "access_log_ingest")
    ingest_job(spark, f"{root.rstrip('/')}/access_log.parquet", f"{out}/parsed",
               f"{out}/quarantine", on_error="drop")
    return spark.read.parquet(f"{out}/parsed")


def _written(spark: SparkSession, root: str, report: str, tz: str = "UTC") -> DataFrame:
    """A traffic report, written as text lines and returned as a table; computed once."""
    out = work_path(spark, report)
    key, build = REPORTS[report]
    logs = valid_logs(spark, root, REPORT_COLUMNS[report])
    result = stage(build(logs, tz) if report == "hourly_hits" else build(logs), f"{out}/table")
    write_key_count(result, f"{out}/text", key)
    return result


def resource_hits_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests per resource target (request, count)."""
    return _written(spark, root, "resource_hits")


def unique_clients_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clients per resource target (request, count)."""
    return _written(spark, root, "unique_clients")


def hourly_hits_report(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Requests per hour in ``tz`` (hour, count)."""
    return _written(spark, root, "hourly_hits", tz)


def agent_hits_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests per user agent (agent, count)."""
    return _written(spark, root, "agent_hits")


def _ranked(spark: SparkSession, root: str, report: str, key: str) -> DataFrame:
    out = work_path(spark, f"ranked_{report}")
    report_job(spark, report, f"{root.rstrip('/')}/access_log.parquet", f"{out}/report",
               on_error="drop")
    return ranked_report_job(spark, f"{out}/report", f"{out}/ranked", key=key)


def ranked_resource_report(spark: SparkSession, root: str) -> DataFrame:
    """The resource report read back from its text and ranked by count."""
    return _ranked(spark, root, "resource_hits", "request")


def ranked_unique_clients_report(spark: SparkSession, root: str) -> DataFrame:
    return _ranked(spark, root, "unique_clients", "request")


def ranked_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    return _ranked(spark, root, "hourly_hits", "hour")


def ranked_agent_report(spark: SparkSession, root: str) -> DataFrame:
    return _ranked(spark, root, "agent_hits", "agent")


def log_report_bundle(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "log_report_bundle")
    return report_bundle_job(spark, f"{root.rstrip('/')}/access_log.parquet", out)


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.status_counts(valid_logs(spark, root, ["status"]))


def verb_counts(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.verb_counts(valid_logs(spark, root, ["verb", "http_version"]))


def client_hits(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.client_hits(valid_logs(spark, root, ["client_ip", "bytes", "request", "ts"]))


def referrer_counts(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.referrer_counts(valid_logs(spark, root, ["referrer"]))


def bytes_per_resource(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.bytes_per_resource(valid_logs(spark, root, ["request", "bytes"]))


def bytes_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.bytes_per_hour(valid_logs(spark, root, ["ts", "bytes"]))


def daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.daily_traffic(valid_logs(spark, root, ["ts", "client_ip", "bytes"]))


def unique_clients_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.unique_clients_per_hour(valid_logs(spark, root, ["ts", "client_ip"]))


def peak_hour_per_day(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.peak_hour_per_day(valid_logs(spark, root, ["ts"]))


def top_resource_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.top_resource_per_hour(valid_logs(spark, root, ["ts", "request"]))


def error_hits_per_resource(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.error_hits_per_resource(valid_logs(spark, root, ["request", "status"]))


def crawler_traffic(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.crawler_traffic(valid_logs(spark, root, ["agent", "client_ip"]))


def agent_os_counts(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.agent_os_counts(valid_logs(spark, root, ["agent", "client_ip"]))


def page_hits(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.page_hits(valid_logs(spark, root, ["request", "client_ip"]))


def malformed_line_summary(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.malformed_line_summary(raw_lines(spark, root))


def resource_client_pairs(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.resource_client_pairs(valid_logs(spark, root, ["request", "client_ip"]))


def hourly_hits_local(spark: SparkSession, root: str) -> DataFrame:
    """Requests per hour in the site's zone, Asia/Shanghai."""
    return weblogs.hourly_hits(valid_logs(spark, root, ["ts"]), "Asia/Shanghai")


def top_resources_with_clients(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return weblogs.top_resources_with_clients(valid_logs(spark, root, ["request", "client_ip"]), n)


def approx_unique_clients_per_resource(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_distinct_by(valid_logs(spark, root, ["request", "client_ip"]), "request", "client_ip")


def approx_hourly_unique_clients(spark: SparkSession, root: str) -> DataFrame:
    logs = valid_logs(spark, root, ["ts", "client_ip"])
    hour = hour_key(F.col("ts"), "UTC", spark.conf.get("spark.sql.session.timeZone"))
    return sketches.approx_distinct_by(logs.withColumn("hour", hour), "hour", "client_ip")


def approx_bytes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_quantiles_by(valid_logs(spark, root, ["request", "bytes"]), "request", "bytes")


def approx_top_resources(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    logs = valid_logs(spark, root, ["request"]).where(F.col("request").isNotNull())
    return sketches.heavy_hitters(logs, "request", n)


def traffic_surge_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours with at least one and a half times the traffic usual for their time of day."""
    return weblogs.traffic_surge_hours(valid_logs(spark, root, ["ts"]))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's requests grouped into visits."""
    return weblogs.visitor_sessions(valid_logs(spark, root, ["client_ip", "agent", "ts", "request"]))


def page_before_error(spark: SparkSession, root: str) -> DataFrame:
    """For each failed request, the page its visitor last saw."""
    return journeys.page_before_error(valid_logs(spark, root, ["client_ip", "agent", "ts", "status", "request"]))


def page_conversion(spark: SparkSession, root: str, goal: str = "/user/register") -> DataFrame:
    """For each page, how many of its clients went on to a goal page, and how many never saw it."""
    return journeys.page_conversion(valid_logs(spark, root, ["client_ip", "ts", "request"]), goal)


def page_importance(spark: SparkSession, root: str, site: str = "https://www.example.org") -> DataFrame:
    """The site's pages, ranked by how clicks lead to them."""
    return journeys.page_importance(valid_logs(spark, root, ["request", "referrer"]), site)


def returning_clients(spark: SparkSession, root: str) -> DataFrame:
    """Of the clients first seen on each day, how many come back on each later day."""
    return journeys.returning_clients(valid_logs(spark, root, ["client_ip", "ts"]))


def frequent_click_paths(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """The sequences of pages that many visitors follow within a visit."""
    return journeys.frequent_click_paths(valid_logs(spark, root, ["client_ip", "agent", "ts", "request"]), min_share)


def hourly_unique_clients_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients per UTC day, merged from one stored summary per hour."""
    hour = hour_key(F.col("ts"), "UTC", spark.conf.get("spark.sql.session.timeZone"))
    logs = valid_logs(spark, root, ["ts", "client_ip"]).withColumn("hour", hour)
    hourly = stage(sketches.distinct_sketches(logs, "hour", "client_ip"),
                   work_path(spark, "hourly_client_summaries"))
    return sketches.merged_estimates(hourly, F.substring("hour", 1, 8), "day")


#: Reports that run from the typed table: key columns, then the report.
TYPED_REPORTS = {
    "resource_hits_report": (["request"], weblogs.resource_hits),
    "unique_clients_report": (["request"], weblogs.unique_clients),
    "hourly_hits_report": (["hour"], weblogs.hourly_hits),
    "hourly_hits_local": (["hour"], lambda logs: weblogs.hourly_hits(logs, "Asia/Shanghai")),
    "agent_hits_report": (["agent"], weblogs.agent_hits),
    "status_counts": (["status"], weblogs.status_counts),
    "verb_counts": (["verb", "http_version"], weblogs.verb_counts),
    "client_hits": (["client_ip"], weblogs.client_hits),
    "referrer_counts": (["referrer"], weblogs.referrer_counts),
    "bytes_per_resource": (["request"], weblogs.bytes_per_resource),
    "bytes_per_hour": (["hour"], weblogs.bytes_per_hour),
    "daily_traffic": (["day"], weblogs.daily_traffic),
    "unique_clients_per_hour": (["hour"], weblogs.unique_clients_per_hour),
    "error_hits_per_resource": (["request"], weblogs.error_hits_per_resource),
    "page_hits": (["path"], weblogs.page_hits),
    "crawler_traffic": (["agent"], weblogs.crawler_traffic),
    "agent_os_counts": (["os"], weblogs.agent_os_counts),
}


def ingest_then_reports_job(spark: SparkSession, input_path: str, output_root: str) -> DataFrame:
    """Parse the log once into a typed table, then write every report from that table.

    Returns all whole-number columns of the reports as (report, key, measure, value)."""
    root = output_root.rstrip("/")
    ingest_job(spark, input_path, f"{root}/parsed", f"{root}/quarantine", on_error="drop")
    logs = spark.read.parquet(f"{root}/parsed")
    parts = []
    for name, (keys, build) in TYPED_REPORTS.items():
        report = stage(build(logs), f"{root}/{name}")
        measures = [c for c, kind in report.dtypes if kind == "bigint" and c not in keys]
        values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"))
                                     for m in measures]))
        parts.append(report.select(F.lit(name).alias("report"), F.concat_ws(" ", *keys).alias("key"),
                                   values.alias("_v")).select("report", "key", "_v.*"))
    return reduce(DataFrame.unionByName, parts)


def ingest_then_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every report of a log that is parsed once."""
    return ingest_then_reports_job(spark, table_path(root, "access_log"), work_path(spark, "ingest_then_reports"))
