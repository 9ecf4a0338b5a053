"""Access-log parsing and traffic analyses.

:func:`parse_access_log` turns (log_file, line_no, line) rows into one typed row per line.
Every other function takes that typed table, so a job can parse once, write Parquet, and run
any number of reports from it (see :func:`gristmill.plans.access_logs.report_bundle`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gristmill.functions import logformat
from gristmill.operators.counting import count_by, count_distinct_by, distinct_pairs
from gristmill.operators.ranking import max_rows_per_group, top_n
from gristmill.operators.validation import enforce
from gristmill.sinks.reports import stage_shared

KEYS = ["log_file", "line_no"]

LOG_COLUMNS = ["client_ip", "ident", "auth", "ts", "verb", "request", "http_version",
               "raw_request", "status", "bytes", "referrer", "agent"]

# Case-sensitive user-agent substrings per operating-system family, tested in this order.
OS_FAMILIES = [
    ("Android", ["Android"]),
    ("iOS", ["iPhone", "iPad"]),
    ("Windows", ["Windows"]),
    ("macOS", ["Macintosh", "Mac OS X"]),
    ("Linux", ["Linux"]),
]

# Substrings that mark a crawler's user agent after ASCII lower-casing.
CRAWLER_MARKS = ["bot", "crawl", "spider"]

# Path endings of static assets: scripts, style sheets, images, fonts and source maps.
STATIC_SUFFIXES = ["css", "js", "png", "jpg", "jpeg", "gif", "ico", "svg", "woff", "woff2", "map"]

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c):
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(c, _UPPER, _LOWER)


def _session_tz(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def with_log_fields(lines: DataFrame, columns: list[str], keep: list[str],
                    line_col: str = "line") -> DataFrame:
    """``keep`` columns plus the parsed ``columns`` (and ``ts``) of each line.

    The line's groups, and then its instant and request, are each held in an array of one element
    that is exploded. Filters on the fields can't move below that, so each pattern is matched
    once per line, whatever a query filters on.
    """
    groups = sorted({logformat.COLUMN_GROUPS[c] for c in columns} | {"timestamp"}, key=logformat.GROUPS.get)
    g = F.col("_g")
    at = lambda name: F.get(g, groups.index(name) + 1)
    parsed = [logformat.instant(at("timestamp")).alias("ts")]
    if set(columns) & set(logformat.REQUEST_COLUMNS):
        parsed.append(logformat.request_groups(at("request_text")).alias("request"))
    else:
        parsed.append(F.lit(None).cast("array<string>").alias("request"))
    once = lambda c: F.explode(F.array(c))
    staged = (lines.select(*keep, once(logformat.log_groups(F.col(line_col), groups)).alias("_g"))
              .select(*keep, "_g", once(F.struct(*parsed)).alias("_p")))
    found = logformat.fields(groups, g, F.col("_p.ts"), F.col("_p.request"))
    return staged.select(*keep, *[found[n].alias(n) for n in dict.fromkeys([*columns, "ts"])])


def parse_access_log(lines: DataFrame, on_error: str = "fail", columns: list[str] | None = None,
                     line_col: str = "line") -> DataFrame:
    """Typed log rows, one per distinct (log_file, line_no).

    Rows with equal (log_file, line_no) are copies of one line, equal in every column, so
    deduplicating on the key and the parsed ``columns`` keeps one of them. Few lines have copies,
    so rows are dealt by their key first: looking for copies before the shuffle would cost the
    tasks that parse a hash table of all their rows and save next to nothing.
    ``columns`` defaults to the whole log schema; naming fewer skips the other extractions.
    Invalid lines stop the job in ``fail`` mode and are skipped in ``drop`` mode.
    """
    columns = list(columns or LOG_COLUMNS)
    parsed = with_log_fields(lines, columns, KEYS, line_col)
    message = F.concat(F.lit("malformed access log line at "), F.col("log_file"), F.lit(":"),
                       F.col("line_no").cast("string"))
    checked = enforce(parsed, F.col("ts").isNotNull(), on_error, message)
    return checked.select(*KEYS, *columns).repartition(*KEYS).dropDuplicates()


def parse_log_text(lines: DataFrame, on_error: str = "fail", columns: list[str] | None = None) -> DataFrame:
    """Typed rows of text lines (line) without a place of their own: every valid line counts,
    equal ones as often as they occur."""
    columns = list(columns or LOG_COLUMNS)
    parsed = with_log_fields(lines, columns, ["line"])
    checked = enforce(parsed, F.col("ts").isNotNull(), on_error,
                      F.concat(F.lit("malformed access log line: "), F.col("line")))
    return checked.select(*columns)


def invalid_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that fail validation, each (log_file, line_no) once, with the reason."""
    reason = logformat.malformed_reason(F.col(line_col))
    # Copies are equal in every column, so one per (log_file, line_no) remains.
    return (lines.select(*KEYS, F.col(line_col).alias("line"), reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates())


def malformed_line_summary(lines: DataFrame) -> DataFrame:
    """Invalid lines per reason and the number of files they occur in."""
    bad = invalid_lines(lines).select("reason", "log_file")
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"),
                                     F.count_distinct("log_file").alias("files"))


def resource_hits(logs: DataFrame) -> DataFrame:
    """Requests per resource target, across all methods and statuses."""
    return count_by(logs, "request")


def unique_clients(logs: DataFrame) -> DataFrame:
    """Distinct client addresses per resource target."""
    return count_distinct_by(logs, "request", "client_ip")


def hourly_hits(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Requests per calendar hour, ``yyyyMMddHH`` in ``tz``; hours without lines are absent."""
    hour = logformat.hour_key(F.col("ts"), tz, _session_tz(logs))
    return count_by(logs, hour, key_name="hour")


def agent_hits(logs: DataFrame) -> DataFrame:
    """Requests per whole user-agent string."""
    return count_by(logs, "agent")


def resource_client_pairs(logs: DataFrame) -> DataFrame:
    """Distinct (request, client_ip) pairs."""
    return distinct_pairs(logs, "request", "client_ip")


def status_counts(logs: DataFrame) -> DataFrame:
    """Requests per status; those whose status is no 32-bit number are counted under null."""
    return logs.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def verb_counts(logs: DataFrame) -> DataFrame:
    """Requests per (verb, http_version); a missing version is its own group."""
    return (logs.where(F.col("verb").isNotNull())
            .groupBy("verb", "http_version").agg(F.count(F.lit(1)).alias("count")))


def referrer_counts(logs: DataFrame) -> DataFrame:
    """Requests per referring page, leaving out the referrer ``-``."""
    return count_by(logs.where(F.col("referrer") != "-"), "referrer")


def client_hits(logs: DataFrame) -> DataFrame:
    """Per client: requests, bytes, distinct targets, first and last request time."""
    return logs.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct("request").alias("targets"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"))


def bytes_per_resource(logs: DataFrame) -> DataFrame:
    return (logs.where(F.col("request").isNotNull()).groupBy("request").agg(
        F.count(F.lit(1)).alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes")))


def bytes_per_hour(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    hour = logformat.hour_key(F.col("ts"), tz, _session_tz(logs))
    return logs.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))


def daily_traffic(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per day of the line's own instant: requests, distinct clients and bytes."""
    day = logformat.day_key(F.col("ts"), tz, _session_tz(logs))
    return logs.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("client_ip").alias("clients"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))


def unique_clients_per_hour(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    hour = logformat.hour_key(F.col("ts"), tz, _session_tz(logs))
    return count_distinct_by(logs, hour, "client_ip", name="clients", key_name="hour")


def peak_hour_per_day(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """The busiest hour or hours of each day, ties kept."""
    hourly = hourly_hits(logs, tz).withColumn("day", F.substring("hour", 1, 8))
    return max_rows_per_group(hourly, "day", "count").select("day", "hour", "count")


def top_resource_per_hour(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """The most requested target or targets of each hour, ties kept."""
    hour = logformat.hour_key(F.col("ts"), tz, _session_tz(logs))
    per_pair = (logs.where(F.col("request").isNotNull())
                .groupBy(hour.alias("hour"), "request").agg(F.count(F.lit(1)).alias("count")))
    return max_rows_per_group(per_pair, "hour", "count").select("hour", "request", "count")


def error_hits_per_resource(logs: DataFrame) -> DataFrame:
    """Per target: requests, client errors (4xx), server errors (5xx) and their share."""
    status = F.col("status")
    agg = (logs.where(F.col("request").isNotNull()).groupBy("request").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count(F.when(status.between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(status.between(500, 599), 1)).alias("server_errors")))
    return agg.withColumn(
        "error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("hits"))


def is_crawler(agent):
    lowered = ascii_lower(agent)
    test = None
    for mark in CRAWLER_MARKS:
        hit = lowered.contains(mark)
        test = hit if test is None else test | hit
    return test


def crawler_traffic(logs: DataFrame) -> DataFrame:
    """Requests, distinct clients and share of all requests for each crawler agent."""
    keyed = logs.select(F.when(is_crawler(F.col("agent")), F.col("agent")).alias("agent"),
                        "client_ip")
    per_agent = keyed.groupBy("agent").agg(F.count(F.lit(1)).alias("hits"),
                                           F.count_distinct("client_ip").alias("clients"))
    # Staged, so that the total, non-crawlers included, does not parse the lines again.
    per_agent = stage_shared(per_agent, "agent-hits")
    total = per_agent.agg(F.sum("hits").alias("_all"))
    return (per_agent.where(F.col("agent").isNotNull())
            .crossJoin(F.broadcast(total))
            .select("agent", "hits", "clients", (F.col("hits") / F.col("_all")).alias("share")))


def os_family(agent):
    expr = None
    for family, marks in OS_FAMILIES:
        test = None
        for mark in marks:
            hit = agent.contains(mark)
            test = hit if test is None else test | hit
        expr = F.when(test, F.lit(family)) if expr is None else expr.when(test, F.lit(family))
    return expr.otherwise(F.lit("other"))


def agent_os_counts(logs: DataFrame) -> DataFrame:
    return logs.groupBy(os_family(F.col("agent")).alias("os")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("client_ip").alias("clients"))


def page_path(request):
    """The path of a requested page; null for a static asset or without a request."""
    path = F.substring_index(request, "?", 1)
    return F.when(~ascii_lower(path).rlike(r"\.(" + "|".join(STATIC_SUFFIXES) + r")\z"), path)


def page_views(logs: DataFrame) -> DataFrame:
    """The lines that ask for a page, with its ``path``."""
    return logs.withColumn("path", page_path(F.col("request"))).where(F.col("path").isNotNull())


def page_hits(logs: DataFrame) -> DataFrame:
    """Requests and distinct clients per page path, static assets left out."""
    return page_views(logs).groupBy("path").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("client_ip").alias("clients"))


def top_resources_with_clients(logs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most requested targets with their distinct clients."""
    per_request = logs.where(F.col("request").isNotNull()).groupBy("request").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("client_ip").alias("clients"))
    ranked = top_n(per_request, n, [F.desc("hits"), F.asc("request")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "request", "hits", "clients")


def traffic_surge_hours(logs: DataFrame) -> DataFrame:
    """(hour, count, usual, ratio) of the UTC hours with at least 1.5 times the mean count of the
    same hour on all other days. Whole numbers are compared, so the limit itself is included."""
    hourly = stage_shared(hourly_hits(logs), "hourly-hits").withColumn("_of_day", F.substring("hour", 9, 2))
    days = hourly.agg(F.count_distinct(F.substring("hour", 1, 8)).alias("_days"))
    sums = hourly.groupBy("_of_day").agg(F.sum("count").alias("_sum"))
    others, usual = F.col("_sum") - F.col("count"), F.col("_others") / (F.col("_days") - 1)
    return (hourly.join(sums, "_of_day").crossJoin(days).withColumn("_others", others)
            .where((F.col("_others") > 0) & (2 * F.col("count") * (F.col("_days") - 1) >= 3 * F.col("_others")))
            .select("hour", "count", usual.alias("usual"), (F.col("count") / usual).alias("ratio")))


#: Seconds between two requests of a visitor beyond which a new visit starts.
VISIT_GAP = 1800


def visit_slots(logs: DataFrame, gap: int = VISIT_GAP, *summaries) -> DataFrame:
    """Each visitor's requests summed per slot of ``gap`` seconds, with the number of their visit.

    Two requests in one slot are less than ``gap`` apart and so in one visit, which leaves the window over
    a visitor one row per slot, however many requests a monitor or crawler sends. The columns are
    client_ip, agent, _slot, _visit, started, ended, hits and ``summaries``.
    """
    visitor = ["client_ip", "agent"]
    slots = logs.groupBy(*visitor, F.floor(F.unix_seconds("ts") / gap).alias("_slot")).agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("hits"), *summaries)
    in_order = Window.partitionBy(*visitor).orderBy("_slot")
    pause = F.unix_seconds("started") - F.unix_seconds(F.lag("ended").over(in_order))
    return slots.withColumn("_new", (pause > gap).cast("int")).withColumn(
        "_visit", F.coalesce(F.sum("_new").over(in_order), F.lit(0))).drop("_new")


def visitor_sessions(logs: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """The visits of each (client_ip, agent): start, end, requests, entry and exit target."""
    asked = F.when(F.col("request").isNotNull(), F.struct("ts", "log_file", "line_no", "request"))
    visits = visit_slots(logs, gap, F.min(asked).alias("_entry"), F.max(asked).alias("_exit"))
    return visits.groupBy("client_ip", "agent", "_visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("hits").alias("hits"),
        F.min("_entry")["request"].alias("entry_request"),
        F.max("_exit")["request"].alias("exit_request")).drop("_visit")
