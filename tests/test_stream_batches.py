"""How a stream of many small files is cut into batches, and its state into parts."""

import pytest
from pyspark.sql import functions as F

from gristmill.streaming import common, corpus_index, log_streams, point_streams

FILES = 5
AGENTS = ["Browser/5.0", "Monitor/1.0"]


@pytest.fixture()
def started(monkeypatch):
    """The streaming queries that a job has run to their end."""
    seen = []

    def run(query):
        common.run_to_end(query)
        seen.append(query)
    for jobs in (log_streams, point_streams, corpus_index):
        monkeypatch.setattr(jobs, "run_to_end", run)
    return seen


def batches(query):
    return sum(p.numInputRows > 0 for p in query.recentProgress)


@pytest.fixture()
def log_root(spark, scratch):
    """A log in several files, made up for the test; its last line is delivered twice."""
    line = F.format_string('192.0.2.%d - - [18/Sep/2013:0%d:00:00 +0000] "GET /p%d HTTP/1.1" 200 1 "-" "%s"',
                           F.col("id") % 3, F.col("id") % 4, F.col("id") % 2,
                           F.element_at(F.array(*map(F.lit, AGENTS)), (F.col("id") % 2 + 1).cast("int")))
    rows = spark.range(40).union(spark.range(39, 40)).select(
        F.lit("f").alias("log_file"), F.col("id").alias("line_no"), line.alias("line"))
    rows.repartition(FILES).write.parquet(f"{scratch}/access_log.parquet")
    return scratch


def counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_hourly_hits_take_small_files_together(spark, log_root, started):
    assert counts(log_streams.streaming_hourly_hits(spark, log_root)) == {f"201309180{h}": 10 for h in range(4)}
    assert batches(started[0]) == 1


def test_resource_hits_take_small_files_together(spark, log_root, started):
    assert counts(log_streams.streaming_resource_hits(spark, log_root)) == {"/p0": 20, "/p1": 20}
    assert batches(started[0]) == 1


def test_agent_hits_take_small_files_together(spark, log_root, started):
    assert counts(log_streams.streaming_agent_hits(spark, log_root)) == dict.fromkeys(AGENTS, 20)
    assert batches(started[0]) == 1


def test_log_ingest_takes_small_files_together(spark, log_root, started):
    assert log_streams.streaming_log_ingest(spark, log_root).count() == 40
    assert [batches(q) for q in started] == [1, 1]


def test_unique_clients_remember_clients_only(spark, log_root, started):
    assert counts(log_streams.streaming_unique_clients(spark, log_root)) == {"/p0": 3, "/p1": 3}
    # Pairs of page and client, and counts of pages.
    kept = [s.numRowsTotal for s in started[0].recentProgress[0].stateOperators]
    assert sorted(kept) == [2, 6]


def test_state_has_few_parts_for_each_core(spark, log_root):
    """Each delivery is a batch of its own, however small, and opens every part."""
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, "40")
    try:
        feed = f"{log_root}/feed"
        (spark.read.parquet(f"{log_root}/access_log.parquet")
         .withColumn("delivered_at", F.timestamp_seconds(F.lit(1_700_000_000))).write.parquet(feed))
        query = log_streams.delivery_count_stream(spark, feed, f"{log_root}/counts", f"{log_root}/checkpoint")
        common.run_to_end(query)
        assert spark.conf.get(key) == "40"
    finally:
        spark.conf.set(key, usual)
    assert counts(log_streams.current_counts(spark, f"{log_root}/counts", "request")) == {"/p0": 20, "/p1": 20}
    parts = {s.numShufflePartitions for s in query.recentProgress[0].stateOperators}
    assert parts == {2 * spark.sparkContext.defaultParallelism}


def test_knn_scoring_takes_small_files_together(spark, scratch, started):
    points = lambda n: spark.range(n).select(F.col("id").alias("point_id"), F.format_string(
        "%d,0,0,0,%s", F.col("id"), F.when(F.col("id") < 10, "low").otherwise("high")).alias("line"))
    points(20).write.parquet(f"{scratch}/train_points.parquet")
    points(20).repartition(FILES).write.parquet(f"{scratch}/query_points.parquet")
    got = counts(point_streams.streaming_knn_scoring(spark, scratch))
    assert got == {i: "low" if i < 10 else "high" for i in range(20)}
    assert [batches(q) for q in started] == [1, 1]


def test_corpus_index_takes_small_files_together(spark, scratch, started):
    docs = spark.range(10).select(F.format_string("in/%d.txt", "id").alias("path"), F.lit("word").alias("body"),
                                  F.timestamp_seconds("id").alias("modified"))
    docs.repartition(FILES).write.parquet(f"{scratch}/corpus_files.parquet")
    assert corpus_index.incremental_corpus_index(spark, scratch).select("term", "total", "doc_freq").collect() == [
        ("word", 10, 10)]
    assert batches(started[0]) == 1


def test_counted_lines_are_remembered_in_blocks(spark, log_root, started):
    assert counts(log_streams.streaming_resource_hits(spark, log_root)) == {"/p0": 20, "/p1": 20}
    # The 40 lines of one log file.
    assert [s.numRowsTotal for s in started[0].recentProgress[0].stateOperators] == [1]


def test_lines_counted_by_agent_are_remembered_in_blocks(spark, log_root, started):
    assert counts(log_streams.streaming_agent_hits(spark, log_root)) == dict.fromkeys(AGENTS, 20)
    assert [s.numRowsTotal for s in started[0].recentProgress[0].stateOperators] == [1]


def test_each_delivery_opens_one_state(spark, scratch):
    """Log lines made up for the test, delivered on three days; the first comes again within a day."""
    line = '192.0.2.1 - - [18/Sep/2013:01:00:00 +0000] "GET /p HTTP/1.1" 200 1 "-" "-"'
    feed, day = f"{scratch}/feed", 86_400
    for n, rows in enumerate([[1, 2], [1, 3], [4]]):
        (spark.createDataFrame([("f", r, line) for r in rows], log_streams.LOG_SCHEMA)
         .withColumn("delivered_at", F.timestamp_seconds(F.lit(1_700_000_000 + n * day)))
         .write.mode("append").parquet(feed))
        query = log_streams.delivery_count_stream(spark, feed, f"{scratch}/counts", f"{scratch}/checkpoint")
        common.run_to_end(query)
        kept = [[s.operatorName for s in p.stateOperators] for p in query.recentProgress if p.stateOperators]
        assert kept and all(names == ["dedupeWithinWatermark"] for names in kept)
    assert counts(log_streams.current_counts(spark, f"{scratch}/counts", "request")) == {"/p": 4}


def test_lines_of_one_agent_are_shuffled_together(spark):
    """Rows made up for the test: two blocks of lines, two agents and a line without one, a line that comes twice."""
    block = log_streams.BLOCK_LINES
    rows = [("f", n, AGENTS[n % 2]) for n in [*range(40), 39, block, block + 2]] + [("f", 50, None)]
    lines = spark.createDataFrame(rows, "log_file string, line_no bigint, agent string").coalesce(1)
    got = {(r.block, r.key): sorted(r.places) for r in log_streams.gathered_lines(lines, "agent").collect()}
    assert got == {(0, AGENTS[0]): list(range(0, 40, 2)), (0, AGENTS[1]): [*range(1, 40, 2), 39],
                   (0, None): [50], (1, AGENTS[0]): [0, 2]}
