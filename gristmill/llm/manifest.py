"""A Merkle tree over a table of documents, with a proof for each row.

Each document is a leaf, the hash of its fields. The leaves of a part, here a language, are ordered by
id, and every eight consecutive nodes are hashed into one until one is left. The parts' own roots
make a last tree in the same way. Its root vouches for the whole table, and a document's
siblings on the way up prove that it belongs there.

The trees are cut into superblocks of ``BLOCK`` consecutive nodes. Each is first reduced to its top
node by itself; those tops are nodes of a tree that is ``BLOCK`` times smaller. Once the root is known, the
leaves of a superblock are cogrouped with the siblings that its top node needs further up. One task then
reduces the superblock again, joins each leaf's siblings inside and outside of it, and folds them up to
the root. No task holds more than a superblock, whatever the size of a part.

Rows: a null field is written as ``-``; a null part comes first; rows that repeat an id are leaves of their
own, ordered by their hash, and a null id comes first; a table without rows has no tree; columns other
than those named are ignored.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gristmill.llm.staging import staged
from gristmill.sources.tables import table_path

FAN_OUT = 8
#: Levels of the tree within a superblock, and nodes in one.
LEVELS = 4
BLOCK = FAN_OUT ** LEVELS

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _hash(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(fields: list[Column]) -> Column:
    """The hash of a row: each field's size in bytes and its value, or ``-`` if it is null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def positions(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's place in its tree (``pos``, from 0) and the tree's size (``size``).

    Nodes are sorted in ranges; a node's place is its place in its range and the sizes of the ranges before.
    """
    ranged = staged(nodes.orderBy("tree", *order).withColumn("_range", F.spark_partition_id())
                    .withColumn("_id", F.monotonically_increasing_id()), "ordered-nodes")
    parts = ranged.groupBy("tree", "_range").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    in_tree = Window.partitionBy("tree").orderBy("_range")
    offsets = parts.select("tree", "_range", "_first", (F.sum("_n").over(in_tree) - F.col("_n")).alias("_before"),
                           F.sum("_n").over(Window.partitionBy("tree")).alias("size"))
    return (ranged.join(offsets, ["tree", "_range"])
            .withColumn("pos", F.col("_before") + F.col("_id") - F.col("_first"))
            .drop("_range", "_id", "_first", "_before"))


def levels(nodes: list[str], size: int) -> list[list[str]]:
    """The nodes of a superblock and of each level above them, in a tree of ``size`` nodes."""
    found = [nodes]
    # In a larger tree, the levels go on above the superblock, also over a single node.
    while len(found[-1]) > 1 or (size > BLOCK and len(found) <= LEVELS):
        below = found[-1]
        found.append([_hash(*below[i:i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)])
    return found


def siblings(found: list[list[str]], i: int) -> list[tuple[str, str]]:
    """The siblings of node ``i`` on each level, joined: those to its left and those to its right."""
    out = []
    for nodes in found[:-1]:
        first = i - i % FAN_OUT
        out.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + FAN_OUT])))
        i //= FAN_OUT
    return out


def tops(nodes: DataFrame) -> DataFrame:
    """The top node of each superblock, as a node (tree, pos, size, node) of the tree above."""
    def reduce(table: pd.DataFrame) -> pd.DataFrame:
        table, size = table.sort_values("pos"), int(table["size"].iloc[0])
        top = levels(table["node"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": table["tree"].iloc[:1], "pos": table["pos"].iloc[:1] // BLOCK,
                             "size": -(-size // BLOCK), "node": top})

    return (nodes.select("tree", "pos", "size", "node").groupBy("tree", F.floor(F.col("pos") / BLOCK))
            .applyInPandas(reduce, "tree string, pos long, size long, node string"))


PATH = "array<struct<left:string,right:string>>"


def outer_paths(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What lies above each superblock of some trees.

    Returns (tree, pos, path), the siblings that the top node of superblock ``pos`` needs up to the root
    of its tree, and the roots (tree, node).
    """
    above = staged(tops(nodes), "superblocks")
    if (above.agg(F.max("size")).first()[0] or 1) == 1:
        return above.select("tree", "pos", F.array().cast(PATH).alias("path")), above.select("tree", "node")
    further, roots = outer_paths(above)

    def join(table: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("pos")
        found = levels(table["node"].tolist(), int(table["size"].iloc[0]))
        rest = [(s["left"], s["right"]) for s in outer["path"].iloc[0]]
        return pd.DataFrame({"tree": table["tree"], "pos": table["pos"],
                             "path": [siblings(found, i) + rest for i in range(len(table))]})

    paths = (above.groupBy("tree", F.floor(F.col("pos") / BLOCK)).cogroup(further.groupBy("tree", "pos"))
             .applyInPandas(join, f"tree string, pos long, path {PATH}"))
    return staged(paths, "outer-siblings"), roots


def prove(leaves: DataFrame) -> DataFrame:
    """Prove each leaf and fold a possibly changed one up to the root.

    ``leaves`` has (tree, id, leaf, changed). The result has (id, leaf, subroot, root, proof_sha256,
    folded_root), all from the original leaves but for ``folded_root``, which starts from ``changed``.
    """
    nodes = staged(positions(leaves.withColumnRenamed("leaf", "node"), ["id", "node"]), "leaves")
    paths, subroots = outer_paths(nodes)
    parts = staged(positions(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("part"), "node"), ["part"]),
                   "subroots")
    top_paths, roots = outer_paths(parts)

    def join_parts(table: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("pos")
        found = levels(table["node"].tolist(), int(table["size"].iloc[0]))
        rest = [(s["left"], s["right"]) for s in outer["path"].iloc[0]]
        return pd.DataFrame({"tree": table["part"], "subroot": table["node"],
                             "rest": [siblings(found, i) + rest for i in range(len(table))]})

    rest = (parts.groupBy("tree", F.floor(F.col("pos") / BLOCK)).cogroup(top_paths.groupBy("tree", "pos"))
            .applyInPandas(join_parts, f"tree string, subroot string, rest {PATH}"))
    # One root, so the cross join adds a column.
    outer = staged(paths.join(rest, "tree").crossJoin(roots.select(F.col("node").alias("root")))
                   .select("tree", "pos", "subroot", "root", F.concat("path", "rest").alias("path")), "outer-nodes")

    def fold(table: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("pos")
        found = levels(table["node"].tolist(), int(table["size"].iloc[0]))
        rest = [(s["left"], s["right"]) for s in outer["path"].iloc[0]]
        proofs, folded = [], []
        for i, node in enumerate(table["changed"]):
            path = siblings(found, i) + rest
            proofs.append(_hash(*[part for pair in path for part in pair]))
            for left, right in path:
                node = _hash(left, node, right)
            folded.append(node)
        return pd.DataFrame({"id": table["id"], "leaf": table["node"], "subroot": outer["subroot"].iloc[0],
                             "root": outer["root"].iloc[0], "proof_sha256": proofs, "folded_root": folded})

    kind = leaves.schema["id"].dataType.simpleString()
    return (nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK)).cogroup(outer.groupBy("tree", "pos"))
            .applyInPandas(fold, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, "
                                 "folded_root string"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's leaf and proof, and whether it still leads to the root after a test of tampering:
    about a third of the texts, chosen by id, are put in lower case."""
    docs = spark.read.parquet(table_path(root, "documents"))
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = [F.col(c) for c in FIELDS]
    original = leaf(fields)
    # A null part comes before the empty one.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").alias("id"), original.alias("leaf"),
                         F.when(chosen, leaf([*fields[:-1], lower])).alias("changed"))
    leaves = staged(leaves.withColumn("changed", F.coalesce("changed", "leaf")), "document-hashes")
    return prove(leaves).withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
