"""Streaming k-nearest-neighbour scoring of arriving query points.

The training set is parsed once, when a stream starts; query points stream in, copies of a
point_id are dropped by a streaming ``dropDuplicates`` whose state survives restarts, and
each valid point is labelled once into a Parquet file sink. Invalid lines go to a
quarantine sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.operators import neighbours as nbr
from gristmill.session import work_path
from gristmill.sources.tables import read_table
from gristmill.streaming.common import (changelog_writer, latest_rows, read_stream, run_to_end,
                                        start_stateful, table_folder_and_glob, use_rocksdb_state)

POINT_SCHEMA = "point_id bigint, line string"


def scoring_stream(spark: SparkSession, train_path: str, query_source: str, result_path: str,
                   quarantine_path: str, checkpoint: str, k: int = 3,
                   max_files: int | None = None, available_now: bool = True):
    """Start the labelling and quarantine queries; returns both."""
    use_rocksdb_state(spark)
    train = nbr.training_points(read_table(spark, train_path, "train_points"), "drop")
    folder, glob = table_folder_and_glob(spark, query_source)
    lines = read_stream(spark, folder, POINT_SCHEMA, glob, max_files)
    queries = nbr.parse_points(lines, "query", "drop")
    log = changelog_writer(result_path)

    def label_batch(batch: DataFrame, batch_id: int) -> None:
        nn = nbr.neighbour_arrays(batch.select("point_id", "features").dropDuplicates(["point_id"]), train, k)
        vote = nbr.majority_vote(F.col("_nn"))
        log(nn.select("point_id", vote["label"].alias("label"), vote["votes"].alias("votes")), batch_id)

    bad = nbr.invalid_points(lines, "query")
    labels = queries.writeStream.foreachBatch(label_batch)
    quarantine = bad.writeStream.format("parquet").outputMode("append").option("path", quarantine_path)
    started = []
    for writer, name in ((labels, "labels"), (quarantine, "quarantine")):
        writer = writer.option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer
        started.append(start_stateful(spark, writer))
    return started


def streaming_knn_scoring(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "streaming_knn_scoring")
    base = root.rstrip("/")
    for q in scoring_stream(spark, f"{base}/train_points.parquet", f"{base}/query_points.parquet",
                            f"{out}/labels", f"{out}/quarantine", f"{out}/checkpoint"):
        run_to_end(q)
    return latest_rows(spark, f"{out}/labels", ["point_id"], ["label", "votes"])


def label_share_stream(spark: SparkSession, train_path: str, query_source: str, output_root: str,
                       checkpoint: str, k: int = 3, max_files: int | None = None, available_now: bool = True):
    """Keep the share of each predicted label among arriving points, to watch for drift.

    Each batch appends its own label counts to ``batches`` under ``output_root`` and the shares of
    all points so far to ``shares``. Both carry the batch id, so a replayed batch counts once.
    """
    use_rocksdb_state(spark)
    train = nbr.training_points(read_table(spark, train_path, "train_points"), "drop")
    folder, glob = table_folder_and_glob(spark, query_source)
    queries = nbr.parse_points(read_stream(spark, folder, POINT_SCHEMA, glob, max_files), "query", "drop")
    root = output_root.rstrip("/")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        nn = nbr.neighbour_arrays(batch.select("point_id", "features").dropDuplicates(["point_id"]), train, k)
        labels = nn.select(nbr.majority_vote(F.col("_nn"))["label"].alias("label"))
        changelog_writer(f"{root}/batches")(labels.groupBy("label").agg(F.count(F.lit(1)).alias("points")), batch_id)
        changelog_writer(f"{root}/shares")(label_shares(spark, f"{root}/batches", train), batch_id)

    writer = queries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_stateful(spark, writer)


def label_shares(spark: SparkSession, batches_path: str, train: DataFrame) -> DataFrame:
    """(label, points, share) over all batches, for every label of the training points."""
    counts = (spark.read.parquet(batches_path).dropDuplicates(["_batch", "label"])
              .groupBy("label").agg(F.sum("points").alias("points")))
    total = counts.agg(F.sum("points").alias("_all"))
    points = F.coalesce("points", F.lit(0))
    # One row, so the cross join is bounded.
    return (train.select("label").distinct().join(counts, "label", "left").crossJoin(F.broadcast(total))
            .select("label", points.cast("bigint").alias("points"), (points / F.col("_all")).alias("share")))


def knn_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The share of each predicted label among the query points."""
    out, base = work_path(spark, "knn_label_distribution"), root.rstrip("/")
    run_to_end(label_share_stream(spark, f"{base}/train_points.parquet", f"{base}/query_points.parquet",
                                  out, f"{out}/checkpoint"))
    return latest_rows(spark, f"{out}/shares", ["label"], ["points", "share"])
