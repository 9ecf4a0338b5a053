"""Near-duplicate documents: an n-gram Jaccard join by MinHash bands.

Texts count as equal if their words are, whatever the case and punctuation; equal texts are
joined first and stand for one. Each distinct text gets a MinHash signature cut into bands. Texts
that agree in a band are candidates, and candidates that hang together form a cluster. Within a
cluster all pairs are compared on their full n-gram sets, by counting shared n-grams as matrix
products. Clusters of many texts are cut into blocks, one task for each pair of blocks. Only
counts and one link for each text leave a task, never the pairs.

The result has one row per document: its class (the smallest id among all documents linked to
it, directly or through others), and its number of links (other documents that are similar
enough, copies included).

Rows: texts without words have no n-grams, no links and a class of their own; texts of fewer than
``NGRAM`` words have one n-gram, made of all of them; rows that repeat an id are documents of
their own; a null id is smaller than none; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.staging import staged
from gristmill.llm.textarrays import Words, blocks, mix, ngrams, span_hashes, utf8_bytes
from gristmill.sources.tables import table_path

NGRAM = 5
SIMILARITY = 0.8
#: Chance that a pair at exactly the similarity shares a band.
RECALL = 0.9999
#: Texts compared with each other in one task, at most twice as many between two blocks.
BLOCK = 512
#: Bytes of such texts, on average; clusters of long texts are cut into smaller blocks.
BLOCK_BYTES = 32 << 20


def bands_and_rows(similarity: float, recall: float, rows: int = 5) -> tuple[int, int]:
    """How many bands of ``rows`` hashes reach the recall: 1 - (1 - s^rows)^bands."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)), rows


def _keys(words: Words) -> list[bytes | None]:
    """A 128-bit key of each row's sequence of words; None without words."""
    starts, ends = words.offsets[:-1], words.offsets[1:]
    halves = np.stack([span_hashes(words.hashes, starts, ends),
                       span_hashes(mix(words.hashes ^ np.uint64(0x2545F4914F6CDD1D)), starts, ends)], axis=1)
    return [h.tobytes() if n else None for h, n in zip(halves, words.counts)]


def signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Each document's text key, length in bytes and band hashes: (id, node, n_bytes, bands)."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, edges = utf8_bytes(block.column("text"))
            words = Words(data, edges, folded=True)
            grams, offsets = ngrams(words, NGRAM)
            held = np.flatnonzero(words.counts)
            found = np.zeros((block.num_rows, bands), dtype=np.uint64)
            for i, factor in enumerate(factors if len(held) else []):
                least = np.minimum.reduceat(grams * factor, offsets[held])
                found[held, i // rows] = mix(found[held, i // rows] + least)
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, bands, dtype=np.int32),
                                             pa.array(found.ravel().view(np.int64)))
            yield pa.record_batch([block.column("id"), pa.array(_keys(words), pa.binary()),
                                   pa.array(np.diff(edges)), lists],
                                  names=["id", "node", "n_bytes", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, node binary, n_bytes long, bands array<long>")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph hangs together with.

    ``edges`` has the columns a and b; the result has (node, root). Every turn takes the smallest
    root among the neighbours, and then that root's own root, so long chains halve in length.
    """
    both = staged(edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).distinct(), "edges")
    roots = staged(both.groupBy(F.col("a").alias("node"))
                   .agg(F.min("b").alias("least"))
                   .select("node", F.least("node", "least").alias("root")), "roots")
    while True:
        near = (both.join(roots.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("jump"))
        moved = staged(roots.join(near, "node").join(jump, "root").select(
            "node", F.least("root", "near", "jump").alias("root"),
            (F.least("near", "jump") < F.col("root")).alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def shared_counts(rows: np.ndarray, grams: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams each two of ``n`` rows share; (rows, grams) lists each row's set."""
    codes = np.unique(grams, return_inverse=True)[1]
    often = np.bincount(codes) > 1
    column = np.cumsum(often) - 1
    kept = often[codes]
    rows, column = rows[kept], column[codes[kept]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    width, total = 4096, np.zeros((n, n), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((n, min(width, int(column[-1]) + 1 - low)), dtype=np.float32)
        part[rows[a:b], column[a:b] - low] = 1
        total += part @ part.T
    return total


def _linked(texts: pa.Array, similarity: float) -> np.ndarray:
    """Which texts are similar enough, as a square of booleans."""
    grams, offsets = ngrams(Words(*utf8_bytes(texts), folded=True), NGRAM)
    n = len(texts)
    rows = np.repeat(np.arange(n), np.diff(offsets))
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])])
    rows, grams = rows[new], grams[new]
    sizes = np.bincount(rows, minlength=n)
    shared = shared_counts(rows, grams, n)
    linked = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def first_connected(linked: np.ndarray) -> np.ndarray:
    """The first row that each row hangs together with."""
    roots = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while len(a):
        new = roots.copy()
        np.minimum.at(new, a, roots[b])
        new = new[new]
        if (new == roots).all():
            break
        roots = new
    return roots


def verify(members: DataFrame, similarity: float, tasks: int) -> DataFrame:
    """Compare all texts of each cluster: (node, root, links), a row for each task a text is in.

    ``members`` has (root, node, copies, cuts, text): the cluster and its number of blocks.
    """
    own = F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))
    # Small clusters share a task; a large one has a task for each pair of its blocks.
    pairs = (members.withColumn("block", own).withColumn("other", other)
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .withColumn("task", F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks)))
                         .otherwise(F.xxhash64("root", "low", "high"))))

    def compare(table: pa.Table) -> pa.Table:
        # Rows that repeat an id bring each other's texts; each node keeps its own, once.
        keys = [k for batch in table.to_batches()
                for k in _keys(Words(*utf8_bytes(batch.column("text")), folded=True))]
        table = table.filter(pa.array([k == n for k, n in zip(keys, table["node"].to_pylist())], pa.bool_()))
        table = table.sort_by([("root", "ascending"), ("low", "ascending"), ("high", "ascending"),
                               ("node", "ascending")]).combine_chunks()
        places = list(zip(*(table[c].to_pylist() for c in ("root", "low", "high", "node"))))
        table = table.filter(pa.array([not i or places[i] != places[i - 1] for i in range(len(places))],
                                      pa.bool_())).combine_chunks()
        nodes, copies = table["node"].to_pylist(), table["copies"].to_numpy()
        blocks_, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
        groups = list(zip(table["root"].to_pylist(), low.tolist(), high.tolist()))
        heads = [i for i in range(len(groups)) if not i or groups[i] != groups[i - 1]] + [len(groups)]
        out: list[tuple] = []
        for a, b in zip(heads, heads[1:]):
            linked = _linked(table["text"].slice(a, b - a).combine_chunks(), similarity)
            roots = first_connected(linked)
            if low[a] != high[a]:
                # Pairs within one block are counted in that block's own task.
                linked &= blocks_[a:b, None] != blocks_[None, a:b]
            out += [(nodes[a + i], nodes[a + int(r)], int(n))
                    for i, (r, n) in enumerate(zip(roots, linked @ copies[a:b]))]
        kinds = (pa.binary(), pa.binary(), pa.int64())
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["node", "root", "links"])

    columns = ["task", "root", "node", "copies", "block", "low", "high", "text"]
    return pairs.select(*columns).groupBy("task").applyInArrow(compare, "node binary, root binary, links long")


def classify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The class and the number of links of each document: (id, class_id, n_links)."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = staged(signatures(source, *bands_and_rows(similarity, recall)), "signatures")
    nodes = (signed.where("node is not null").groupBy("node")
             .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"),
                  F.max("n_bytes").alias("n_bytes"), F.first("bands").alias("bands")))
    banded = nodes.select("node", F.posexplode("bands").alias("band", "hash")) \
        .select("node", F.xxhash64("band", "hash").alias("bucket"))
    hubs = (banded.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    clusters = components(banded.join(hubs, "bucket").where("node != hub")
                          .select(F.col("node").alias("a"), F.col("hub").alias("b")))
    members = staged(clusters.join(nodes.drop("bands"), "node"), "members")
    blocks_needed = F.greatest(F.count("*") / BLOCK, F.sum("n_bytes") / BLOCK_BYTES)
    tasks = math.ceil(members.agg(blocks_needed).first()[0] or 1)
    cuts = members.groupBy("root").agg(F.ceil(blocks_needed).cast("int").alias("cuts"))
    members = members.drop("n_bytes").join(cuts, "root")
    # A node's text is read once, from the document with its smallest id.
    texts = (members.join(signed.select("id", "node"), "node").where(F.col("id").eqNullSafe(F.col("first_id")))
             .dropDuplicates(["node"]))
    read = source.withColumn("key", F.coalesce(F.col("id").cast("string"), F.lit("")))
    named = texts.drop("id").withColumn("key", F.coalesce(F.col("first_id").cast("string"), F.lit("")))
    with_text = read.drop("id").join(named, "key").drop("key", "first_id")
    compared = staged(verify(with_text, similarity, tasks), "links")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    graded = (nodes.drop("bands", "n_bytes").join(links, "node", "left").join(classes, "node", "left")
              .withColumn("root", F.coalesce("root", "node"))
              .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1))
    smallest = graded.groupBy("root").agg(F.min("first_id").alias("class_id"))
    result = graded.join(smallest, "root").select("node", "class_id", "n_links")
    return (signed.select("id", "node").join(result, "node", "left")
            .select(F.col("id").alias(id_col),
                    F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each class, the document whose id names it.

    Rows are told apart by id and text, so that an id which stands for several texts keeps
    only those that head a class; rows equal in both count as one.
    """
    # A null id comes last, so that it heads a class only where no other id can.
    row = F.struct(docs[id_col].isNull().alias("unnamed"), docs[id_col].alias("id"),
                   F.xxhash64(docs[text_col]).alias("text"))
    kept = (classify(docs.select(row.alias("_row"), text_col), "_row", text_col)
            .where("_row = class_id").select(F.col("_row").alias("_kept")).distinct())
    return (docs.join(kept, row.eqNullSafe(kept["_kept"]), "left_semi")
            .dropDuplicates([id_col, text_col]))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, and how many others are like it."""
    return classify(spark.read.parquet(table_path(root, "documents")))
