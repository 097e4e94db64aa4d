"""Token ids stored as directly addressable codes, for random access to any token.

Ids are cut into chunks of 8 bits, lowest first. Level 0 holds the first chunk of
every id, and one bit that says whether more follows; level 1 holds the second
chunks of those ids, and so on. The place of an id's next chunk is the number of
set bits before its own, which a rank directory of running counts gives at once,
so token i is read without decoding any other token.

A block packs the codes of many whole documents:

    header   magic b"DACT", number of levels, ids          (3 unsigned 32-bit)
    level    ids, bytes of the bitmap                      (2 unsigned 32-bit)
             chunks; bitmap (lowest bit first); set bits before every 64th byte of it

All numbers are little-endian. Blocks are rows of a Parquet table, so any store
that Spark writes to can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphbridge.llm.wordwise import tokenizer

MAGIC = b"DACT"
STRIDE = 64  # bytes of bitmap between two counts of the rank directory
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def encode_block(ids: np.ndarray) -> bytes:
    """The block of `ids` (unsigned 32-bit)."""
    levels, left = [], ids.astype("<u4")
    while len(left) or not levels:
        more = left > 255
        bitmap = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(_ONES[bitmap], np.arange(0, len(bitmap), STRIDE), dtype=np.int64) if len(bitmap) else np.zeros(0, np.int64)
        ranks = (np.cumsum(counts) - counts).astype("<u4")
        sizes = np.array([len(left), len(bitmap)], "<u4")
        levels.append(sizes.tobytes() + left.astype(np.uint8).tobytes() + bitmap.tobytes() + ranks.tobytes())
        left = left[more] >> 8
    return MAGIC + np.array([len(levels), len(ids)], "<u4").tobytes() + b"".join(levels)


class TokenBlock:
    """Random access to the ids of one block; the levels are views of its bytes."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a block of token codes")
        levels, self.size = (int(x) for x in np.frombuffer(data, "<u4", 2, 4))
        self.levels, at = [], 12
        for _ in range(levels):
            n, bits = (int(x) for x in np.frombuffer(data, "<u4", 2, at))
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bitmap = np.frombuffer(data, np.uint8, bits, at + 8 + n)
            ranks = np.frombuffer(data, "<u4", -(-bits // STRIDE), at + 8 + n + bits)
            self.levels.append((chunks, bitmap, ranks))
            at += 8 + n + bits + ranks.nbytes

    def at(self, i: int) -> int:
        """Token id `i`."""
        value = shift = 0
        for chunks, bitmap, ranks in self.levels:
            value |= int(chunks[i]) << shift
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            first = byte // STRIDE * STRIDE
            below = int(bitmap[byte]) & ((1 << bit) - 1)
            i = int(ranks[byte // STRIDE]) + int(_ONES[bitmap[first:byte]].sum()) + int(_ONES[below])
            shift += 8
        return value

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Token ids `start` to `stop`, without touching those outside."""
        value, shift = np.zeros(stop - start, "<u4"), 0
        where: slice | np.ndarray = slice(None)
        for chunks, bitmap, ranks in self.levels:
            value[where] |= chunks[start:stop].astype("<u4") << shift
            if start == stop:
                break
            byte = start // 8
            more = np.unpackbits(bitmap[byte : -(-stop // 8)], bitorder="little")[start - byte * 8 :][: stop - start].astype(bool)
            first = byte // STRIDE * STRIDE
            below = int(bitmap[byte]) & ((1 << start % 8) - 1)
            start = int(ranks[byte // STRIDE]) + int(_ONES[bitmap[first:byte]].sum()) + int(_ONES[below])
            stop = start + int(more.sum())
            where = np.flatnonzero(more) if isinstance(where, slice) else where[more]
            shift += 8
        return value


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = 1 << 20,
) -> None:
    """Encode every text, append `end_id`, and write all ids to `path` in ascending id order.

    Documents with equal ids are ordered by a hash of their text; null ids come
    first. Null and empty texts are `end_id` alone. Each row of the table is a block
    with the ids (`doc_ids`) and token counts (`doc_tokens`) of its documents, and
    `part` and `block` number it in order; `before` counts the ids of earlier blocks
    of its part. A block closes after the document that
    takes it to `block_tokens`. An empty table gives a table without blocks.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("doc_ids", T.ArrayType(id_type)),
        T.StructField("doc_tokens", T.ArrayType(T.LongType())), T.StructField("before", T.LongType()),
        T.StructField("tokens", T.LongType()), T.StructField("codes", T.BinaryType()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = tokenizer(tokenizer_path), np.array([end_id], "<u4")
        names: list = []
        parts: list[np.ndarray] = []
        counts: list[int] = []
        number = before = size = 0
        arrow = None

        def block() -> pa.RecordBatch:
            row = [[number], [names], [counts], [before], [size], [encode_block(np.concatenate(parts))]]
            types = [pa.int64(), pa.list_(arrow), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.binary()]
            return pa.record_batch([pa.array(v, t) for v, t in zip(row, types)], names=schema.names)

        for batch in batches:
            arrow = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.ids(text.as_py() or "")
                names.append(doc_id.as_py())
                counts.append(len(ids) + 1)
                parts += [ids, end]
                size += len(ids) + 1
                if size >= block_tokens:
                    yield block()
                    names, parts, counts, size, before, number = [], [], [], 0, before + size, number + 1
        if names:
            yield block()

    ordered = docs.select(id_col, text_col).orderBy(id_col, F.xxhash64(text_col))
    ordered.mapInArrow(encode, schema).select(F.spark_partition_id().alias("part"), "*").write.parquet(path)


def read_token_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document from the blocks at `path`: `id_col`, `start`, `n_tokens` and `ids`.

    `start` counts the ids of all documents before it; `ids` are little-endian
    unsigned 32-bit. Each block is decoded once; `TokenBlock` reads single tokens.
    """
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("tokens").alias("in_part"))
    parts = totals.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before_part"))  # a row per writing task
    id_type = blocks.schema["doc_ids"].dataType.elementType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField(id_col, id_type), T.StructField("inside", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, names, counts, codes = (batch.column(i)[row] for i in range(5))
                reader, counts = TokenBlock(codes.as_py()), counts.values.to_numpy()
                ids, at = reader.slice(0, reader.size).tobytes(), np.cumsum(counts) - counts
                yield pa.record_batch([
                    pa.array([part.as_py()] * len(at), pa.int32()), names.values, pa.array(at + before.as_py()), pa.array(counts),
                    pa.array([ids[4 * a : 4 * (a + c)] for a, c in zip(at.tolist(), counts.tolist())], pa.binary()),
                ], names=schema.names)

    read = blocks.select("part", "before", "doc_ids", "doc_tokens", "codes").mapInArrow(decode, schema)
    return read.join(F.broadcast(parts), "part").select(
        id_col, (F.col("before_part") + F.col("inside")).alias("start"), "n_tokens", "ids"
    )
