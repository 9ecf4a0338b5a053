"""One current row per customer key, maintained from arriving customer lines.

Valid lines are appended per batch to a changelog with the batch id. The current row of a
key comes from the newest batch that carried it; within one batch, where lines have no
order of their own, the line that sorts last wins, so the choice never depends on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.operators import ledgers
from gristmill.session import work_path
from gristmill.streaming.common import read_stream, run_to_end, table_folder_and_glob

LINE_SCHEMA = "line string"


def _writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        typed = ledgers.parse_customers(batch, "drop")
        typed.withColumn("_batch", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(path)
    return write


def upsert_stream(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                  max_files: int | None = None, available_now: bool = True):
    folder, glob = table_folder_and_glob(spark, source)
    lines = read_stream(spark, folder, LINE_SCHEMA, glob, max_files)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _writer(changelog))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_customers(spark: SparkSession, changelog: str) -> DataFrame:
    """The current row per c_custkey: newest batch first, then the greatest line."""
    log = spark.read.parquet(changelog)
    row = F.struct(*ledgers.CUSTOMER_COLUMNS)
    order = F.struct(F.col("_batch"), row)
    newest = log.groupBy("c_custkey").agg(F.max_by(row, order).alias("_row"))
    return newest.select("_row.*")


def customer_upsert(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "customer_upsert")
    run_to_end(upsert_stream(spark, f"{root.rstrip('/')}/customer_rows.parquet",
                             f"{out}/changelog", f"{out}/checkpoint", max_files=1))
    return current_customers(spark, f"{out}/changelog")
