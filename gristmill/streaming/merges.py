"""Idempotent merges into stored tables without a table format: versioned folders.

Every merge takes a version number, records the lines it merged under it, and writes the whole new
table to ``v=<n>``. A version counts once its table is committed (Spark's ``_SUCCESS`` marker), so a
merge that dies half way leaves a version that is ignored, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions import logformat
from gristmill.operators import weblogs


class VersionedFolders:
    """The committed versions under a folder, read through the Hadoop file system API."""

    def __init__(self, spark: SparkSession, path: str, marker: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.marker = marker
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(root)]
        return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())

    def committed(self) -> list[int]:
        return [n for n in self._numbers()
                if self._fs.exists(self._Path(f"{self.folder(n)}/{self.marker}/_SUCCESS"))]

    def next_number(self) -> int:
        numbers = self._numbers()
        return (numbers[-1] + 1) if numbers else 1

    def claim(self) -> int:
        """Take the next number by creating its folder, so that no later merge uses it again."""
        n = self.next_number()
        self._fs.mkdirs(self._Path(self.folder(n)))
        return n

    def folder(self, n: int) -> str:
        return f"{self.path}/v={n:06d}"


#: Parts that the record of merged lines is cut into, by a hash of the log file's name.
LINE_PARTS = 64
#: Lines of one file that are recorded by one task at most.
LINES_PER_TASK = 1_000_000


def _part() -> Column:
    return F.pmod(F.xxhash64("log_file"), F.lit(LINE_PARTS)).cast("int")


class HourlyTable:
    """An hourly request-count table (hour, count) that log files are merged into.

    Each merged (log_file, line_no) is recorded, so merging a set of files again, or a line
    that was already merged, changes nothing. A merge reads only the parts of that record that the
    arriving files fall into.
    """

    def __init__(self, spark: SparkSession, path: str, tz: str = "UTC"):
        self.spark = spark
        self.tz = tz
        self.versions = VersionedFolders(spark, path, "hours")

    def current(self) -> DataFrame:
        done = self.versions.committed()
        if not done:
            return self.spark.createDataFrame([], "hour string, count bigint")
        return self.spark.read.parquet(f"{self.versions.folder(done[-1])}/hours")

    def merged_lines(self, parts: list[int]) -> DataFrame:
        """(log_file, line_no) merged so far, from some parts of the record."""
        done = self.versions.committed()
        if not done:
            return self.spark.createDataFrame([], "log_file string, line_no bigint")
        record = self.spark.read.parquet(f"{self.versions.path}/lines")
        return record.where(F.col("version").isin(done) & F.col("part").isin(parts)).select(*weblogs.KEYS)

    def record(self, lines: DataFrame, version: int) -> DataFrame:
        """Record (log_file, line_no, hour) rows as merged by ``version`` and read them back."""
        path = f"{self.versions.path}/lines/version={version}"
        tagged = lines.withColumn("part", _part())
        (tagged.repartition("part", F.floor(F.col("line_no") / LINES_PER_TASK))
         .write.partitionBy("part").mode("errorifexists").parquet(path))
        return self.spark.read.schema(tagged.schema).parquet(path)

    def merge(self, lines: DataFrame) -> None:
        """Merge the valid lines of ``lines`` (log_file, line_no, line) not merged before."""
        parts = [r[0] for r in lines.select(_part()).distinct().collect()]
        logs = weblogs.parse_access_log(lines.select(*weblogs.KEYS, "line"), "drop", ["ts"])
        hour = logformat.hour_key(F.col("ts"), self.tz,
                                  self.spark.conf.get("spark.sql.session.timeZone"))
        fresh = logs.select(*weblogs.KEYS, hour.alias("hour")).join(
            self.merged_lines(parts), weblogs.KEYS, "left_anti")
        current = self.current()
        version = self.versions.claim()
        delta = self.record(fresh, version).groupBy("hour").agg(F.count(F.lit(1)).alias("_delta"))
        merged = (current.join(delta, "hour", "full_outer")
                  .select("hour", (F.coalesce("count", F.lit(0))
                                   + F.coalesce("_delta", F.lit(0))).cast("bigint").alias("count")))
        merged.write.mode("errorifexists").parquet(f"{self.versions.folder(version)}/hours")
