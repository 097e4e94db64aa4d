"""Tokens per section of a document, from one encoding of the whole text.

Encoding sections one by one would change the tokens at their edges. Here the
whole text is encoded once, each token keeps its span of characters, and an
interval join of spans and sections gives every token to exactly one section: the
one that holds most of its characters, the earlier one where two hold as many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from graphbridge.llm.wordwise import tokenizer


def owners(spans: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each token span the index of its section; sections are given by their ascending ends."""
    starts = np.concatenate([[0], ends[:-1]])
    first = np.minimum(np.searchsorted(ends, spans[:, 0], side="right"), len(ends) - 1)
    last = np.minimum(np.searchsorted(ends, np.maximum(spans[:, 1] - 1, spans[:, 0]), side="right"), len(ends) - 1)
    best = first.copy()
    for i in np.flatnonzero(last > first):
        held = np.minimum(ends[first[i] : last[i] + 1], spans[i, 1]) - np.maximum(starts[first[i] : last[i] + 1], spans[i, 0])
        best[i] = first[i] + int(np.argmax(held))
    return best


def count_section_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", breaks: str = "\n") -> DataFrame:
    """One row per section: `id_col`, `section` (from 0), `char_start`, `char_end`, `n_tokens`, `doc_tokens`.

    A section is a line: the text up to and with the next `breaks`. `doc_tokens` is
    the number of tokens of the whole text, which its sections add up to. A null or
    empty text is one empty section without tokens. Repeated rows and null ids are
    documents of their own; an empty table gives no rows; other columns are not read.
    """
    id_type = docs.schema[id_col].dataType
    names = ["section", "char_start", "char_end", "n_tokens", "doc_tokens"]
    schema = T.StructType([T.StructField(id_col, id_type), *[T.StructField(n, T.LongType()) for n in names]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path, spans=True)
        for batch in batches:
            ids, columns = [], [[] for _ in names]
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                sizes = np.fromiter((len(line) + len(breaks) for line in text.split(breaks)), np.int64)
                sizes[-1] -= len(breaks)
                ends = np.cumsum(sizes if sizes[-1] or len(sizes) == 1 else sizes[:-1])
                spans = encoder.token_spans(text)
                tokens = np.bincount(owners(spans, ends), minlength=len(ends)) if len(spans) else np.zeros(len(ends), np.int64)
                ids += [row] * len(ends)
                for column, values in zip(columns, (np.arange(len(ends)), np.concatenate([[0], ends[:-1]]), ends, tokens, np.full(len(ends), len(spans)))):
                    column.append(values)
            if ids:
                yield pa.record_batch([batch.column(0).take(pa.array(ids)), *[pa.array(np.concatenate(c).astype(np.int64)) for c in columns]], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(count, schema)
