"""An inverted index kept current as corpus files arrive.

The finished index is stored in parts, by a hash of the term. A batch rewrites only the parts that
hold a term of its files, or a term of the version that a re-delivered file replaces; the other
parts stay as earlier batches wrote them. The record of known files lists the parts that each one's
terms fall into, so replaced postings are found without a search.

Files of one name in different folders are one document, as in an index built at once. Each is still
replaced by itself, so the counts of every file are stored beside the finished postings.

A batch takes a version number of its own and counts once its map of parts is committed. A batch that
dies half way is ignored, and one that is merged again replaces its files by themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.operators import text
from gristmill.session import work_path
from gristmill.streaming.common import read_stream, run_to_end, table_folder_and_glob
from gristmill.streaming.merges import VersionedFolders

CORPUS_SCHEMA = "path string, body string, modified timestamp"
INDEX_COLUMNS = ["term", "total", "doc_freq", "avg_freq", "postings"]
INDEX_SCHEMA = ("term string, total bigint, doc_freq bigint, avg_freq double, "
                "postings array<struct<doc:string,tf:bigint>>, files array<struct<path:string,tf:bigint>>, "
                "version int, part int")


class StoredIndex:
    """An inverted index under a folder, merged by (term, file).

    One task writes a part, so a larger corpus needs more ``parts``. Their number is fixed once the
    first documents are merged.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.parts = parts
        self.versions = VersionedFolders(spark, f"{self.path}/versions", "state")

    def _state(self) -> tuple[int, dict[int, int]]:
        """The number of documents, and the version that holds each part."""
        done = self.versions.committed()
        if not done:
            return 0, {}
        row = self.spark.read.parquet(f"{self.versions.folder(done[-1])}/state").first()
        return row["n_docs"], row["held"]

    def _rows(self, held: dict[int, int]) -> DataFrame:
        if not held:
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        versions = sorted(set(held.values()))
        current = reduce(Column.__or__, [
            (F.col("version") == v) & F.col("part").isin([p for p in held if held[p] == v])
            for v in versions])
        return (self.spark.read.schema(INDEX_SCHEMA).option("basePath", f"{self.path}/index")
                .parquet(*[f"{self.path}/index/version={v}" for v in versions]).where(current))

    def _documents(self, versions: list[int]) -> DataFrame:
        """(path, doc, parts) of every delivery in some versions."""
        schema = "path string, doc string, parts array<int>, version int"
        if not versions:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).parquet(f"{self.path}/documents")
                .where(F.col("version").isin(versions)))

    def current(self) -> DataFrame:
        """The index as of the last merge, as stored."""
        return self._rows(self._state()[1]).select(*INDEX_COLUMNS)

    def document_count(self) -> int:
        return self._state()[0]

    def idf(self) -> DataFrame:
        """(term, doc_freq, idf); a new document changes the idf of every term."""
        idf = F.log10(F.lit(float(self.document_count())) / (F.col("doc_freq") + 1))
        return self.current().select("term", "doc_freq", idf.alias("idf"))

    def merge(self, docs: DataFrame) -> None:
        """Merge files (path, body), one row each, in place of earlier ones of the same path."""
        n_docs, held = self._state()
        known = self._documents(self.versions.committed())
        version = self.versions.claim()
        # The hash that Spark shuffles by, so that the task that builds a part also writes it.
        part = F.pmod(F.hash("term"), F.lit(self.parts))
        tf = text.stage_shared(text.term_frequencies(text.tokenize(docs, "path"))
                               .withColumnRenamed("doc", "path"), "arrived-terms")
        parts = tf.groupBy("path").agg(F.collect_set(part).alias("parts"))
        (docs.select("path", text.base_name(F.col("path")).alias("doc")).join(parts, "path", "left")
         .write.parquet(f"{self.path}/documents/version={version}"))
        arrived = self._documents([version])
        replaced = known.join(arrived.select("path"), "path", "left_semi")
        touched = [r[0] for r in arrived.union(replaced).select(F.explode("parts")).distinct().collect()]
        n_docs += arrived.select("doc").distinct().join(known, "doc", "left_anti").count()
        if touched:
            old = (self._rows({p: v for p, v in held.items() if p in touched})
                   .select("term", F.explode("files").alias("f")).select("term", "f.path", "f.tf")
                   .join(arrived.select("path"), "path", "left_anti"))
            files = (old.select("term", "path", "tf").union(tf.select("term", "path", "tf"))
                     .repartition(self.parts, "term"))
            postings = files.groupBy("term", text.base_name(F.col("path")).alias("doc")).agg(F.sum("tf").alias("tf"))
            counts = files.groupBy("term").agg(F.collect_list(F.struct("path", "tf")).alias("files"))
            (text.inverted_index(postings).join(counts, "term").withColumn("part", part)
             .write.partitionBy("part").parquet(f"{self.path}/index/version={version}"))
            held = held | dict.fromkeys(touched, version)
        state = self.spark.createDataFrame([(n_docs, held)], "n_docs bigint, held map<int,int>")
        state.write.parquet(f"{self.versions.folder(version)}/state")


def newest_files(batch: DataFrame) -> DataFrame:
    """(path, body) of the files of a batch; of a file delivered twice the newest one."""
    name = text.base_name(F.col("path"))
    files = batch.where(~name.startswith("_") & ~name.startswith("."))
    return files.groupBy("path").agg(F.max_by("body", F.struct("modified", "body")).alias("body"))


def index_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                 max_files: int | None = None, available_now: bool = True):
    folder, glob = table_folder_and_glob(spark, source)
    files = read_stream(spark, folder, CORPUS_SCHEMA, glob, max_files)
    index = StoredIndex(spark, root)
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: index.merge(newest_files(batch)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incremental_corpus_index(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "incremental_corpus_index")
    run_to_end(index_stream(spark, f"{root.rstrip('/')}/corpus_files.parquet", f"{out}/index",
                            f"{out}/checkpoint"))
    return StoredIndex(spark, f"{out}/index").current()
