"""Visits told apart while the log is still arriving.

The feed delivers log lines in the order of ``delivered_at``, some of them late and some more than once. A
delivery counts if it comes no more than a stated time after its line was written. So a visit can't change any more
once that time, and the pause that ends a visit, have passed since its last request. It is then written and
forgotten. The clock is the newest delivery, not the newest request, so a line with a wrong date in the future makes no
other line late.

What has to be remembered is small: one row for each open visit, however many requests it has, and the keys of
lines that may still be delivered again in time. Each batch stores both, with the visits it closed, under a number of
its own that counts once its clock is written. A batch that dies half way is ignored, and one that is
replayed after it was stored changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.operators import weblogs
from gristmill.sinks.reports import stage_shared
from gristmill.streaming.common import read_stream, table_folder_and_glob
from gristmill.streaming.merges import VersionedFolders

FEED_SCHEMA = "log_file string, line_no bigint, line string, delivered_at timestamp"
VISITOR = ["client_ip", "agent"]
LINE = ["log_file", "line_no", "text"]

_ASKED = "struct<ts:timestamp,log_file:string,line_no:bigint,line:string,request:string>"
OPEN_SCHEMA = ("client_ip string, agent string, started timestamp, ended timestamp, hits bigint, "
               f"entry {_ASKED}, exit {_ASKED}")
KEY_SCHEMA = "log_file string, line_no bigint, text string, ts timestamp"

#: Seconds after which a line is too late: four hours.
LATENESS = 4 * 3600


def _later(moment: str, seconds: int) -> Column:
    return F.col(moment) + F.expr(f"INTERVAL {seconds} SECONDS")


class VisitLog:
    """The visits under a folder: closed ones, open ones, and what tells repeated deliveries."""

    def __init__(self, spark: SparkSession, path: str, lateness: int = LATENESS, gap: int = weblogs.VISIT_GAP):
        self.spark, self.lateness, self.gap = spark, lateness, gap
        self.versions = VersionedFolders(spark, path, "clock")

    def _stored(self, versions: list[int], name: str, schema: str) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.versions.folder(v)}/{name}" for v in versions])

    def closed(self) -> DataFrame:
        """Visits that no line can change any more."""
        return _named(self._stored(self.versions.committed(), "closed", OPEN_SCHEMA))

    def open(self) -> DataFrame:
        """Visits as they stand now."""
        return _named(self._stored(self.versions.committed()[-1:], "open", OPEN_SCHEMA))

    def merge(self, feed: DataFrame, batch_id: int) -> None:
        """Add the deliveries of a batch."""
        done = self.versions.committed()[-1:]
        last = self._stored(done, "clock", "batch bigint, now timestamp").first()
        if last is not None and last["batch"] >= batch_id:
            return
        newest = feed.agg(F.max("delivered_at")).first()[0]
        now = max(filter(None, [newest, last and last["now"]]), default=None)
        if now is None:
            return
        version = self.versions.claim()
        folder = self.versions.folder(version)
        fresh = self._fresh(feed, self._stored(done, "keys", KEY_SCHEMA))
        visits = stage_shared(self._join(self._pieces(fresh).unionByName(self._stored(done, "open", OPEN_SCHEMA))), "visits")
        ended = _later("ended", self.gap + self.lateness) < F.lit(now)
        visits.where(ended).write.parquet(f"{folder}/closed")
        visits.where(~ended).write.parquet(f"{folder}/open")
        keys = fresh.select(*LINE, "ts").unionByName(self._stored(done, "keys", KEY_SCHEMA))
        keys.where(_later("ts", self.lateness) >= F.lit(now)).write.parquet(f"{folder}/keys")
        self.spark.createDataFrame([(batch_id, now)], "batch bigint, now timestamp").write.parquet(f"{folder}/clock")

    def _fresh(self, feed: DataFrame, known: DataFrame) -> DataFrame:
        """The valid lines that came in time, each once, and not in an earlier batch."""
        lines = weblogs.with_log_fields(feed, [*VISITOR, "request"], [*weblogs.KEYS, "line", "delivered_at"])
        in_time = lines.where(F.col("ts").isNotNull() & (F.col("delivered_at") <= _later("ts", self.lateness)))
        return stage_shared(in_time.withColumn("text", F.sha2("line", 256)).drop("delivered_at").dropDuplicates(LINE)
                            .join(known.select(*LINE), LINE, "left_anti"), "fresh-lines")

    def _pieces(self, lines: DataFrame) -> DataFrame:
        """Parts of visits: a visitor's lines summed for each slot of time, all in one visit."""
        asked = F.when(F.col("request").isNotNull(), F.struct("ts", "log_file", "line_no", "line", "request"))
        return lines.groupBy(*VISITOR, F.floor(F.unix_seconds("ts") / self.gap)).agg(
            F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("hits"),
            F.min(asked).alias("entry"), F.max(asked).alias("exit")).select(
            *VISITOR, "started", "ended", "hits", "entry", "exit")

    def _join(self, pieces: DataFrame) -> DataFrame:
        """Put parts together that no more than ``gap`` lies between."""
        in_order = Window.partitionBy(*VISITOR).orderBy("started", "ended")
        until = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.unix_seconds("started") - F.unix_seconds(until) > self.gap
        numbered = pieces.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
            "_visit", F.sum("_new").over(in_order))
        return numbered.groupBy(*VISITOR, "_visit").agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("hits").alias("hits"),
            F.min("entry").alias("entry"), F.max("exit").alias("exit")).drop("_visit")


def _named(visits: DataFrame) -> DataFrame:
    return visits.select(*VISITOR, "started", "ended", "hits", F.col("entry.request").alias("entry_request"),
                         F.col("exit.request").alias("exit_request"))


def visit_stream(spark: SparkSession, source: str, root: str, checkpoint: str, lateness: int = LATENESS,
                 max_files: int | None = None, available_now: bool = True):
    """Keep the :class:`VisitLog` under ``root`` up to date with a feed of deliveries."""
    folder, glob = table_folder_and_glob(spark, source)
    visits = VisitLog(spark, root, lateness)
    writer = (read_stream(spark, folder, FEED_SCHEMA, glob, max_files).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(visits.merge))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
