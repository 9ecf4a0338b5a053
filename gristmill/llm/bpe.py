"""Byte-level BPE: encode texts through distinct-word tables, decode through a piece table.

A text is cut into words, each with the white space before it. No token of a byte-level
vocabulary crosses such a cut, so the pieces can be encoded apart. Each task keeps a table of
the distinct pieces it has met, encodes a piece once, and looks the ids up again by position.
The table is local to a task: joining every word of a corpus to one corpus-wide table would
shuffle many times the size of the texts.

Token ids are packed as little-endian unsigned 32-bit integers, the usual form of a training
shard, so ``octet_length(ids) / 4`` is the number of tokens.

Rows: nulls and empty texts have no tokens; repeated rows are encoded each; columns other than
the id and the text are ignored, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.textarrays import blocks
from gristmill.sources.tables import table_path

#: Distinct pieces a task remembers, and their characters; a fuller table is emptied and starts again.
TABLE_SIZE = 600_000
TABLE_CHARACTERS = 32 << 20

#: White space, as characters of a pattern. A vocabulary may join a run of it into one token.
_WHITE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Where a text is cut: between a visible character and white space.
CUT = f"([^{_WHITE}])([{_WHITE}])"


class PieceTable:
    """The ids of every distinct piece met so far, laid end to end."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.ids = np.zeros(0, dtype="<u4")
        self.ends = np.zeros(1, dtype=np.int64)

    def rows(self, pieces: list[str]) -> np.ndarray:
        """The table row of each distinct piece, adding the pieces that are new."""
        if len(self.known) > TABLE_SIZE or self.characters > TABLE_CHARACTERS:
            self.clear()
        new = [p for p in pieces if p not in self.known]
        if new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            flat = np.fromiter((i for ids in found for i in ids), dtype="<u4", count=sizes.sum())
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.characters += sum(map(len, new))
            self.ids = np.concatenate([self.ids, flat])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self.known.__getitem__, pieces), dtype=np.int64, count=len(pieces))


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The spans ``values[start:start + size]``, laid end to end."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def encode_block(texts: pa.Array, table: PieceTable) -> list[bytes]:
    """Packed token ids of each text."""
    texts = pc.fill_null(texts, "")
    # Cuts are marked by NUL, so a text that holds one stays one piece.
    whole = pc.match_substring(texts, "\0")
    lists = pc.split_pattern(pc.replace_substring_regex(pc.if_else(whole, "", texts), CUT, "\\1\0\\2"), "\0")
    counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(counts)])
    pieces = lists.flatten()
    if pc.any(whole).as_py():
        at = np.zeros(len(pieces), dtype=bool)
        at[ends[:-1][whole.to_numpy(zero_copy_only=False)]] = True
        pieces = pc.replace_with_mask(pieces, pa.array(at), texts.filter(whole))
    encoded = pc.dictionary_encode(pieces)
    place = table.rows(encoded.dictionary.to_pylist())[encoded.indices.to_numpy()]
    starts, sizes = table.ends[place], np.diff(table.ends)[place]
    ids = gather(table.ids, starts, sizes)
    cuts = np.concatenate([[0], np.cumsum(sizes)])[ends]
    return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


def open_table(tokenizer_json: str) -> PieceTable:
    """An empty piece table for a vocabulary that neither cuts nor pads texts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceTable(tokenizer)


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Each text as packed token ids: columns (id, ids). ``tokenizer_json`` is the vocabulary's
    content, which travels to the executors, so they need no file of their own."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = open_table(shared.value)
        for block in blocks(batches):
            yield pa.record_batch([block.column("id"),
                                   pa.array(encode_block(block.column("text"), table), pa.binary())],
                                  names=["id", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids binary").withColumnRenamed("id", id_col)


def pieces_of(tokenizer_json: str) -> tuple[bytes, np.ndarray]:
    """The bytes of every id's piece laid end to end, and where each piece ends.

    A byte-level vocabulary writes a printable Latin-1 byte as itself and the other bytes, in
    order, as the characters from U+0100 on.
    """
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    names = {i: name for name, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    pieces = [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name)
              else name.encode() for name in (names.get(i, "") for i in range(max(names) + 1))]
    return b"".join(pieces), np.concatenate([[0], np.cumsum([len(p) for p in pieces])])


def decode_block(packed: list[bytes | None], data: np.ndarray, ends: np.ndarray) -> list[str]:
    """The text of each row of packed ids, from the pieces' bytes and ends."""
    texts = []
    for row in packed:
        ids = np.frombuffer(row or b"", dtype="<u4")
        spans = gather(data, ends[ids], ends[ids + 1] - ends[ids])
        texts.append(spans.tobytes().decode("utf-8", "replace"))
    return texts


def decode(encoded: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
           ids_col: str = "ids") -> DataFrame:
    """The text of packed token ids: columns (id, text). Ids look up the vocabulary's piece
    table. Bytes that are not UTF-8 become U+FFFD; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces_of(tokenizer_json))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, ends = shared.value
        data = np.frombuffer(data, dtype=np.uint8)
        for block in blocks(batches, "ids"):
            texts = decode_block(block.column("ids").to_pylist(), data, ends)
            yield pa.record_batch([block.column("id"), pa.array(texts, pa.string())],
                                  names=["id", "text"])

    source = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col)


def round_trip(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode and decode each text in one pass: columns (id, ids, text), text being the
    decoded one."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, pieces_of(tokenizer_json)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, (data, ends) = shared.value
        table, data = open_table(content), np.frombuffer(data, dtype=np.uint8)
        for block in blocks(batches):
            ids = encode_block(block.column("text"), table)
            yield pa.record_batch([block.column("id"), pa.array(ids, pa.binary()),
                                   pa.array(decode_block(ids, data, ends), pa.string())],
                                  names=["id", "ids", "text"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, ids binary, text string").withColumnRenamed("id", id_col)


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a vocabulary file; ``folder`` defaults to the TOKENIZER_DIR variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of tokens, and digests of its ids and of its decoded text."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return round_trip(docs, vocabulary()).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
