"""Harmonic packing of tokenised documents into training sequences.

A sequence of `capacity` tokens holds exactly k pieces of floor(capacity / k)
tokens. A document is cut into full sequences, and its tail into pieces of these
reciprocal sizes, largest first; every size class fills its own sequences with a
fixed number of pieces. Each task packs its own documents, so nothing is shuffled
and a lost task is simply packed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from graphbridge.llm.wordwise import tokenizer

FIELDS = ["start", "length", "doc_tokens", "sequence_id", "offset"]


def class_sizes(capacity: int, waste: float = 1 / 128) -> dict[int, int]:
    """Piece size and pieces a sequence, largest first, where full sequences leave at most `waste` empty."""
    sizes: dict[int, int] = {}
    for k in range(1, capacity + 1):
        size = capacity // k
        if capacity - k * size <= waste * capacity:
            sizes.setdefault(size, capacity // size)
    return sizes


class HarmonicPacker:
    """Places pieces of documents; `rows` holds those of finished sequences."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.sizes = class_sizes(capacity)
        self.waiting: dict[int, list[tuple]] = {size: [] for size in self.sizes}
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Cut one document and place its pieces."""
        start, total = 0, len(ids)
        for size, count in self.sizes.items():
            while total - start >= size:
                pieces = self.waiting[size]
                pieces.append((doc_id, start, ids[start : start + size].copy(), total))
                start += size
                if len(pieces) == count:
                    self._close(pieces)
                    self.waiting[size] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.next_sequence, offset, ids.tobytes()))
            offset += len(ids)
        self.next_sequence += 1

    def finish(self) -> None:
        """Join the pieces of all unfinished sequences and cut them at full length, then at powers of two."""
        rest = [p for pieces in self.waiting.values() for p in pieces]
        left = sum(len(p[2]) for p in rest)
        rest.reverse()
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= room
            pieces = []
            while room:
                doc_id, start, ids, total = rest.pop()
                if len(ids) > room:
                    rest.append((doc_id, start + room, ids[room:], total))
                    ids = ids[:room]
                pieces.append((doc_id, start, ids, total))
                room -= len(ids)
            self._close(pieces)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Sequences of at most `capacity` tokens from all documents, one row per piece.

    Columns: `id_col`, `start` (tokens of the document before the piece), `length`,
    `doc_tokens`, `sequence_id`, `offset` (place in the sequence, without gaps) and
    `ids` (little-endian unsigned 32-bit). Every document ends with `end_id`. A null
    or empty text is that id alone; repeated rows and null ids are documents of
    their own; an empty table gives no rows; other columns are not read. The last,
    unfilled sequences of a task have power-of-two lengths and need no padding.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [T.StructField(id_col, id_type), *[T.StructField(f, T.LongType()) for f in FIELDS], T.StructField("ids", T.BinaryType())]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 40)
        end, arrow = np.array([end_id], "<u4"), None

        def table() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * 7
            packer.rows = []
            types = [arrow, *[pa.int64()] * 5, pa.binary()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        for batch in batches:
            arrow = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc_id.as_py(), np.concatenate([encoder.ids(text.as_py() or ""), end]))
                if len(packer.rows) >= 20_000:
                    yield table()
        if arrow is not None:
            packer.finish()
            yield table()

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
