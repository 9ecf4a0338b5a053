"""Shared pieces of the streaming jobs.

Sources are folders that Parquet files arrive in. Progress and operator state live in the
query's checkpoint folder, so a stopped query resumes after its last committed batch.

Outputs are written so that a batch replayed after a failure cannot change the result:

* row tables use the Parquet file sink, which commits each batch exactly once;
* running aggregates append each batch's changed rows to a changelog with the batch id,
  and :func:`latest_rows` reads the newest value per key. A replayed batch appends the same
  rows with the same id, which leaves the newest value unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


#: Bytes of files in a batch, unless a job sets a number of files. A batch has fixed costs, such as
#: saving the state, so their number should follow the size of what arrives, not its number of files.
BATCH_BYTES = 512 * 1024 * 1024


def use_rocksdb_state(spark: SparkSession, changelog: bool = True) -> None:
    """Keep large streaming state (seen keys, running counts) in RocksDB, off the JVM heap,
    unless the session already names a state store provider. A batch then saves what it changed,
    not the whole state. Without ``changelog`` it saves whole files of the store, which takes a little
    longer, but a restart opens them as they are and need not repeat the changes."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", str(changelog).lower())


def start_stateful(spark: SparkSession, writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start a query that keeps state, cut into at most two parts for each core.

    Every batch opens and saves each part, whether it holds much or little, so more parts only cost
    time. A query that resumes keeps the number of parts it began with.
    """
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(min(int(usual), 2 * spark.sparkContext.defaultParallelism)))
    try:
        return writer.start(path)
    finally:
        spark.conf.set(key, usual)


def read_stream(spark: SparkSession, folder: str, schema: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files arriving in ``folder``, in batches of a number of files
    or, without one, of :data:`BATCH_BYTES`."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def table_folder_and_glob(spark: SparkSession, path: str) -> tuple[str, str]:
    """The folder and file pattern to stream a table from: a folder streams all its Parquet
    files, whatever the folder's name; a single file streams that name within its folder."""
    path = path.rstrip("/")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) and files.getFileStatus(target).isFile():
        folder, name = path.rsplit("/", 1)
        return folder, name
    return path, "*.parquet"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def changelog_writer(path: str):
    """A ``foreachBatch`` function that appends each batch's rows with its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(path)
    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str],
                values: Sequence[str]) -> DataFrame:
    """The newest value of each key in a changelog written by :func:`changelog_writer`."""
    log = spark.read.parquet(path)
    newest = F.max_by(F.struct(*values), F.col("_batch"))
    return log.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[f"_v.{v}" for v in values])


def summed_rows(spark: SparkSession, path: str, key: str, value: str, name: str) -> DataFrame:
    """The sum of each key's values, one a batch, in a changelog written by :func:`changelog_writer`.
    Rows that a replayed batch appended again count once."""
    return spark.read.parquet(path).dropDuplicates([key, "_batch"]).groupBy(key).agg(F.sum(value).alias(name))
