"""Streaming access-log jobs: exactly-once ingest and running traffic counts.

Lines may arrive in any order and batch split, and a re-delivered copy of a
(log_file, line_no) may come in a later batch; the stream's state keeps every line once across
batches and restarts. Counts carry no watermark: a line hours
late still lands in its own event hour, whose count is revised.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions import logformat
from gristmill.operators import weblogs
from gristmill.session import work_path
from gristmill.streaming.common import (changelog_writer, latest_rows, read_stream, run_to_end,
                                        start_stateful, summed_rows, table_folder_and_glob, use_rocksdb_state)

LOG_SCHEMA = "log_file string, line_no bigint, line string"

#: Successive lines of a log file that are remembered together, with one bit for each.
BLOCK_LINES = 8192


def _source(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    folder, glob = table_folder_and_glob(spark, source)
    return read_stream(spark, folder, LOG_SCHEMA, glob, max_files)


def _valid(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Valid lines, parsed, projected to ``columns``."""
    parsed = weblogs.with_log_fields(lines, columns, weblogs.KEYS)
    return parsed.where(F.col("ts").isNotNull()).select(*weblogs.KEYS, *columns)


def _typed(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Valid lines, parsed, projected to ``columns``, each (log_file, line_no) once."""
    return _valid(lines, columns).dropDuplicates(weblogs.KEYS)


def ingest_stream(spark: SparkSession, source: str, table_path: str, quarantine_path: str,
                  checkpoint: str, max_files: int | None = None, available_now: bool = True):
    """Append each valid line once to a typed Parquet table and each invalid line once to a
    quarantine table, with two queries that share the source. Returns the two queries."""
    use_rocksdb_state(spark)
    lines = _source(spark, source, max_files)
    typed = _typed(lines, weblogs.LOG_COLUMNS)
    bad = weblogs.invalid_lines(lines)
    started = []
    for frame, path, name in ((typed, table_path, "typed"), (bad, quarantine_path, "quarantine")):
        writer = frame.writeStream.format("parquet").option(
            "checkpointLocation", f"{checkpoint}/{name}").outputMode("append")
        writer = writer.trigger(availableNow=True) if available_now else writer
        started.append(start_stateful(spark, writer, path))
    return started


def _gather(batches):
    """Put the lines of a batch that share block and key in one row."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).group_by(["log_file", "block", "key"], use_threads=False)
        places = rows.aggregate([("place", "list")]).select(["log_file", "block", "key", "place_list"])
        yield from places.rename_columns(["log_file", "block", "key", "places"]).combine_chunks().to_batches()


def gathered_lines(rows: DataFrame, key: str) -> DataFrame:
    """(log_file, block, key, places): the places of lines in their block of :data:`BLOCK_LINES`.

    Lines of one key share rows, so a key, which may be a long text, is not shuffled for every line.
    """
    line = F.col("line_no")
    placed = rows.select("log_file", F.floor(line / BLOCK_LINES).alias("block"),
                         F.coalesce(F.pmod(line, F.lit(BLOCK_LINES)), F.lit(0)).cast("int").alias("place"),
                         F.col(key).alias("key"))
    return placed.mapInArrow(_gather, "log_file string, block bigint, key string, places array<int>")


def _count_new_lines(_, chunks, state):
    """Count the lines of one block that no earlier batch held, by their key, and remember them."""
    seen = np.zeros(BLOCK_LINES, bool)
    if state.exists:
        packed = np.frombuffer(zlib.decompress(state.get[0]), np.uint8)
        seen = np.unpackbits(packed).astype(bool)
    for rows in chunks:
        places, first = np.unique(np.concatenate([np.empty(0, int), *rows["places"]]), return_index=True)
        row = np.repeat(np.arange(len(rows)), rows["places"].map(len))[first]
        new = ~seen[places]
        seen[places] = True
        added = pd.DataFrame({"key": rows["key"], "added": np.bincount(row[new], minlength=len(rows))})
        yield added[added["added"] > 0].groupby("key", as_index=False).sum()
    state.update((zlib.compress(np.packbits(seen).tobytes(), 1),))


def _new_line_counts(rows: DataFrame, key: str) -> DataFrame:
    """How many lines each batch adds to a key, in parts (key, added). Each (log_file, line_no) counts once.

    The state is a bit for each line, in blocks of :data:`BLOCK_LINES`, so it is read and saved once
    for a block and not for every line.
    """
    return gathered_lines(rows, key).groupBy("log_file", "block").applyInPandasWithState(
        _count_new_lines, "key string, added bigint", "seen binary", "append", "NoTimeout").withColumnRenamed("key", key)


def count_stream(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                 key: str, max_files: int | None = None, distinct_clients: bool = False,
                 tz: str = "UTC", available_now: bool = True):
    """Keep a running count per ``key`` (request, agent or hour) across batches and restarts, in a
    changelog at ``result_path`` that :func:`current_counts` reads.

    Each batch appends what it adds to the counts; the lines counted so far are the state.
    With ``distinct_clients`` the count is of distinct client addresses per key; the seen
    (key, client) pairs are the state. A copy of a line adds no client, so lines are not remembered.
    """
    use_rocksdb_state(spark)
    lines = _source(spark, source, max_files)
    columns = ["ts" if key == "hour" else key, *(["client_ip"] if distinct_clients else [])]
    rows = _valid(lines, columns)
    if key == "hour":
        rows = rows.withColumn(
            "hour", logformat.hour_key(F.col("ts"), tz, spark.conf.get("spark.sql.session.timeZone")))
    if distinct_clients:
        rows = rows.where(F.col(key).isNotNull()).select(key, "client_ip").dropDuplicates([key, "client_ip"])
        return _start_counts(spark, rows, key, result_path, checkpoint, available_now)
    return _start_additions(spark, _new_line_counts(rows, key), key, result_path, checkpoint, available_now)


def delivery_count_stream(spark: SparkSession, source: str, result_path: str, checkpoint: str,
                          horizon: str = "24 hours", max_files: int | None = None, available_now: bool = True):
    """Keep running request counts over an endless feed that delivers some lines again.

    A line delivered again within ``horizon`` of its first delivery counts once. Later it is
    forgotten, so the state holds the lines of a bounded time only. The feed arrives in the order
    of ``delivered_at``; the time of the request itself plays no part.

    The state is the lines alone: each batch appends what it adds to the counts. Checkpoints of
    earlier versions, whose state held the counts too, can't be resumed.
    """
    use_rocksdb_state(spark, changelog=False)
    folder, glob = table_folder_and_glob(spark, source)
    feed = read_stream(spark, folder, f"{LOG_SCHEMA}, delivered_at timestamp", glob, max_files)
    feed = feed.withColumn("_text", F.sha2("line", 256))
    rows = weblogs.with_log_fields(feed, ["request"], [*weblogs.KEYS, "_text", "delivered_at"])
    rows = (rows.where(F.col("ts").isNotNull() & F.col("request").isNotNull()).drop("ts")
            .withWatermark("delivered_at", horizon)
            .dropDuplicatesWithinWatermark([*weblogs.KEYS, "_text"]))
    added = rows.select("request", F.lit(1).alias("added"))
    return _start_additions(spark, added, "request", result_path, checkpoint, available_now)


def _start_additions(spark: SparkSession, added: DataFrame, key: str, result_path: str, checkpoint: str,
                     available_now: bool):
    """Append the sum of ``added`` per key of each batch to the changelog."""
    log = changelog_writer(result_path)
    writer = (added.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, n: log(batch.groupBy(key).agg(F.sum("added").alias("added")), n)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_stateful(spark, writer)


def _start_counts(spark: SparkSession, rows: DataFrame, key: str, result_path: str, checkpoint: str,
                  available_now: bool):
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(changelog_writer(result_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_stateful(spark, writer)


def current_counts(spark: SparkSession, result_path: str, key: str) -> DataFrame:
    """The latest count per key from a count stream's changelog."""
    if "added" in spark.read.parquet(result_path).columns:
        return summed_rows(spark, result_path, key, "added", "count")
    return latest_rows(spark, result_path, [key], ["count"])


# ---------------------------------------------------------------- table queries

def _table(root: str) -> str:
    return f"{root.rstrip('/')}/access_log.parquet"


def streaming_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "streaming_log_ingest")
    for q in ingest_stream(spark, _table(root), f"{out}/typed", f"{out}/quarantine",
                           f"{out}/checkpoint"):
        run_to_end(q)
    return spark.read.parquet(f"{out}/typed")


def _counts(spark: SparkSession, root: str, name: str, key: str,
            distinct_clients: bool = False) -> DataFrame:
    out = work_path(spark, name)
    run_to_end(count_stream(spark, _table(root), f"{out}/result", f"{out}/checkpoint", key,
                            distinct_clients=distinct_clients))
    return current_counts(spark, f"{out}/result", key)


def streaming_resource_hits(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root, "streaming_resource_hits", "request")


def streaming_hourly_hits(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root, "streaming_hourly_hits", "hour")


def streaming_unique_clients(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root, "streaming_unique_clients", "request", distinct_clients=True)


def streaming_agent_hits(spark: SparkSession, root: str) -> DataFrame:
    return _counts(spark, root, "streaming_agent_hits", "agent")


def hourly_report_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the log into a stored hourly table one day of files at a time.

    The files are grouped by the date in their name; each group is merged as one set,
    and the last set is merged a second time to show that a rerun changes nothing.
    """
    from gristmill.streaming.merges import HourlyTable
    table = HourlyTable(spark, work_path(spark, "hourly_report_merge"))
    arrivals = work_path(spark, "arrivals")
    # The letter keeps the folder names text, also for a file without a date.
    day = F.concat(F.lit("d"), F.regexp_extract("log_file", r"(\d{8})$", 1))
    spark.read.parquet(_table(root)).withColumn("day", day).write.partitionBy("day").parquet(arrivals)
    lines = spark.read.parquet(arrivals)
    days = sorted(r[0] for r in lines.select("day").distinct().collect())
    for d in [*days, *days[-1:]]:
        table.merge(lines.where(F.col("day") == d))
    return table.current()
