"""How visitors move through a site: which pages lead to others, to a goal, or to an error.

All functions take the typed log table of :func:`gristmill.operators.weblogs.parse_access_log`. A visitor is a
pair of client address and user agent. A monitor or crawler may send a large share of all lines, so no
function puts all lines of one visitor into one task: they are cut into slots of time, and what one slot needs to
know of those before it is one row.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.functions import logformat
from gristmill.operators import weblogs
from gristmill.sinks.reports import stage_shared

VISITOR = ["client_ip", "agent"]
#: A visitor's lines in order of time.
IN_ORDER = ["ts", "log_file", "line_no"]


def _slot() -> Column:
    return F.floor(F.unix_seconds("ts") / weblogs.VISIT_GAP)


def page_before_error(logs: DataFrame) -> DataFrame:
    """Each line with a status from 400 to 599, and the page that its visitor had last seen: columns of the line,
    ``page`` and ``page_ts``, null if there is none. A page counts as seen with a status below 400."""
    path = weblogs.page_path(F.col("request"))
    seen = F.when(path.isNotNull() & (F.col("status") < 400), F.struct(path.alias("page"), F.col("ts").alias("page_ts")))
    lines = stage_shared(logs.select(*weblogs.KEYS, *VISITOR, "ts", "status", "request", seen.alias("_seen"),
                                     _slot().alias("_slot")), "pages-seen")
    slot = [*VISITOR, "_slot"]
    before = Window.unboundedPreceding, -1
    last_seen = F.last("_seen", ignorenulls=True)
    here = last_seen.over(Window.partitionBy(*slot).orderBy(*IN_ORDER).rowsBetween(*before))
    # The last page of each slot; a slot with an error looks back over them.
    ends = lines.groupBy(*slot).agg(F.max_by("_seen", F.when(F.col("_seen").isNotNull(), F.struct(*IN_ORDER)))
                                    .alias("_seen"), F.max(F.col("status").between(400, 599)).alias("_failed"))
    earlier = (ends.withColumn("_earlier", last_seen.over(Window.partitionBy(*VISITOR).orderBy("_slot")
                                                          .rowsBetween(*before)))
               .where("_failed").select(*slot, "_earlier"))
    failed = lines.withColumn("_here", here).where(F.col("status").between(400, 599))
    return (failed.join(earlier, slot).withColumn("_page", F.coalesce("_here", "_earlier"))
            .select(*weblogs.KEYS, *VISITOR, "ts", "status", "request", "_page.page", "_page.page_ts"))


def page_conversion(logs: DataFrame, goal: str = "/user/register") -> DataFrame:
    """Per page: its clients, those that later asked for ``goal``, and those that never did.

    (path, clients, converted, never_goal, conversion). A client has converted if it asked for the goal at a later
    time than first for the page.
    """
    views = weblogs.page_views(logs).groupBy("client_ip", "path").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    views = stage_shared(views, "pages-of-clients")
    reached = views.where(F.col("path") == goal).select("client_ip", F.col("last").alias("_goal"))
    clients = F.count(F.lit(1))
    converted = F.count(F.when(F.col("_goal") > F.col("first"), 1))
    return (views.join(reached, "client_ip", "left").groupBy("path")
            .agg(clients.alias("clients"), converted.alias("converted"),
                 F.count(F.when(F.col("_goal").isNull(), 1)).alias("never_goal"),
                 (converted / clients).alias("conversion")))


def returning_clients(logs: DataFrame) -> DataFrame:
    """(first_day, days_later, clients, share): of the clients first seen on a UTC day, those seen again later."""
    zone = logs.sparkSession.conf.get("spark.sql.session.timeZone")
    day = F.to_date(logformat.day_key(F.col("ts"), "UTC", zone), "yyyyMMdd")
    days = logs.select("client_ip", day.alias("day")).distinct()
    # A client has one row for each day, however many lines it sends.
    first = F.min("day").over(Window.partitionBy("client_ip"))
    counts = (days.withColumn("first", first)
              .groupBy("first", F.date_diff("day", "first").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("clients")))
    all_ = F.first("clients").over(Window.partitionBy("first").orderBy("days_later"))
    return counts.select(F.date_format("first", "yyyyMMdd").alias("first_day"), "days_later", "clients",
                         (F.col("clients") / all_).alias("share"))


#: Share of a page's importance that goes on to the pages it leads to.
DAMPING = 0.85
#: Steps of the ranking in one job, and the change over them, as a share of the whole, at which it has settled.
STEPS = 8
SETTLED = 1e-10


def page_importance(logs: DataFrame, site: str = "https://www.example.org") -> DataFrame:
    """Rank pages by the clicks that lead to them, those from important pages counting for more.

    (path, clicks_in, importance), where importance sums to 1. A request is a click if its referrer is another page of
    ``site``. A visitor who has reached a page follows one of its clicks, or starts anew on any page; importance
    is how often each page is reached. A page without clicks leads to every page alike, which only scales
    the result, so it is found without them and then divided by its sum.
    """
    views = stage_shared(weblogs.page_views(logs).groupBy("path", "referrer").agg(F.count(F.lit(1)).alias("n")),
                         "page-referrers")
    pages = stage_shared(views.select("path").distinct(), "pages")
    source = F.substring_index(F.expr(f"substring(referrer, {len(site) + 1})"), "?", 1)
    clicks = (views.where(F.col("referrer").startswith(site + "/")).groupBy(source.alias("source"), "path")
              .agg(F.sum("n").alias("n"))
              .join(pages.select(F.col("path").alias("source")), "source", "left_semi"))
    clicks = stage_shared(clicks, "clicks")
    leaving = clicks.groupBy("source").agg(F.sum("n").alias("_all"))
    weights = stage_shared(clicks.join(leaving, "source").select("source", "path", (F.col("n") / F.col("_all")).alias("w")),
                           "click-shares")
    reached, total = pages.withColumn("y", F.lit(1.0)), 0.0
    while True:
        for _ in range(STEPS):
            passed_on = (weights.join(reached.withColumnRenamed("path", "source"), "source")
                         .groupBy("path").agg(F.sum(F.col("w") * F.col("y")).alias("_in")))
            reached = pages.join(passed_on, "path", "left").select(
                "path", (1 + DAMPING * F.coalesce("_in", F.lit(0.0))).alias("y"))
        reached = stage_shared(reached, "importance")
        before, total = total, reached.agg(F.sum("y")).first()[0] or 0.0
        # The sums only grow, so they tell how much is still to come.
        if total - before <= SETTLED * total:
            break
    into = clicks.groupBy("path").agg(F.sum("n").alias("clicks_in"))
    return reached.join(into, "path", "left").select(
        "path", F.coalesce("clicks_in", F.lit(0)).alias("clicks_in"), (F.col("y") / F.lit(total)).alias("importance"))


def _steps(logs: DataFrame) -> DataFrame:
    """The page views of each visit, numbered in order: (visitor, visit, place, path)."""
    slots = weblogs.visit_slots(logs).select(*VISITOR, "_slot", "_visit")
    views = weblogs.page_views(logs).withColumn("_slot", _slot())
    slot = [*VISITOR, "_slot"]
    in_visit = Window.partitionBy(*VISITOR, "_visit").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = views.groupBy(*slot).agg(F.count(F.lit(1)).alias("_n")).join(slots, slot)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(in_visit), F.lit(0))).drop("_n")
    nth = F.row_number().over(Window.partitionBy(*slot).orderBy(*IN_ORDER))
    # Agents can be very long, so 16 bytes of a digest stand for the visitor.
    visitor = F.substring(F.unhex(F.sha2(F.concat(F.length("client_ip").cast("string"), F.lit(":"), *VISITOR), 256)), 1, 16)
    return views.withColumn("_nth", nth).join(offsets, slot).select(
        visitor.alias("visitor"), F.col("_visit").alias("visit"), (F.col("_before") + F.col("_nth")).alias("place"), "path")


def frequent_click_paths(logs: DataFrame, min_share: float = 0.001) -> DataFrame:
    """(path, visitors, sessions) of every sequence of pages that many visitors follow within a visit.

    A sequence of two or more pages counts if at least two visitors, and at least ``min_share`` of all, view its pages
    one directly after the other. Longer sequences are put together only where two frequent ones overlap, as no
    sequence is more frequent than its parts.
    """
    logs = stage_shared(logs.select(*weblogs.KEYS, *VISITOR, "ts", "request"), "visited")
    share = Fraction(str(min_share))
    everyone = logs.select(*VISITOR).distinct().count()
    enough = (F.col("visitors") >= 2) & (F.col("visitors") * share.denominator >= everyone * share.numerator)
    visit = ["visitor", "visit"]
    found = stage_shared(_steps(logs).select(*visit, "place", F.array("path").alias("path")), "page-steps")
    results = []
    while True:
        frequent = stage_shared(
            # A visitor has few visits, so their set is small, and the rows are shuffled once.
            found.groupBy("path", "visitor").agg(F.size(F.collect_set("visit")).alias("_visits"))
            .groupBy("path").agg(F.count(F.lit(1)).alias("visitors"), F.sum("_visits").alias("sessions")).where(enough),
            "frequent-paths")
        results.append(frequent)
        if frequent.isEmpty():
            break
        found = stage_shared(found.join(frequent.select("path"), "path", "left_semi"), "frequent-steps")
        after = found.select(*visit, (F.col("place") - 1).alias("place"), F.slice("path", -1, 1).alias("_next"))
        # Read twice: for the frequent ones, and to go on from those.
        found = stage_shared(found.join(after, [*visit, "place"])
                             .select(*visit, "place", F.concat("path", "_next").alias("path")), "longer-steps")
    # Single pages only serve to build the rest.
    longer = results[1:] or results
    out = longer[0]
    for more in longer[1:]:
        out = out.union(more)
    return out
