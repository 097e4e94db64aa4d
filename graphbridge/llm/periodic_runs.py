"""Runs: stretches of text in which the same words come round again and again.

A run of smallest period p holds at least three periods. Periods below 16 are found by
comparing a text with itself moved by each of them. Longer ones are taken in scales, each
half as wide again as the one before. A gram as long as a scale's greatest period recurs
inside a run only whole periods apart, and the least gram of a window comes back with it, so
two neighbouring equal minimizers show the period. Each such pair is a seed that is extended
as far as the words agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHORT = 16
_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of grams whose two parts have the hashes `left` and `right`."""
    both = left * _FACTOR + right
    both ^= both >> np.uint64(29)
    both *= np.uint64(0xBF58476D1CE4E5B9)
    return both ^ (both >> np.uint64(32))


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The places that hold the first least hash of any window."""
    least, at, width = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while width < window:
        step = min(width, window - width)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    return at[np.flatnonzero(np.diff(at, prepend=-1))]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first items of `a` and `b` are the same."""
    at, step, size = 0, 64, min(len(a), len(b))
    while at < size:
        end = min(at + step, size)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, step * 2
    return size


def find_runs(texts: list[np.ndarray], least: int = 24, times: int = 3) -> list[list[tuple[int, int, int]]]:
    """For each text (word numbers from 0 on) all runs as (start, length, period), in order.

    A run has `times` periods (3 or more) and `least` words or more, and no neighbouring word continues it.
    """
    by_size = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    # One array for all texts, longest first, with a number of its own after each text, so that nothing continues across.
    words = np.concatenate([part for k, i in enumerate(by_size) for part in (texts[i], [-1 - k])] or [[]]).astype(np.int32)
    sizes = np.array([len(texts[i]) for i in by_size], np.int64)
    ends = np.cumsum(sizes + 1)

    def long_enough(period: int) -> np.ndarray:
        """The texts that can hold a run of this period."""
        return words[: int(ends[np.count_nonzero(sizes >= max(least, times * period)) - 1])]

    longest = int(sizes.max(initial=0)) // times if sizes.max(initial=0) >= least else 0
    periods: dict[tuple[int, int], int] = {}  # a stretch found with several periods keeps the smallest

    def add(start: int, length: int, period: int) -> None:
        if length >= max(least, times * period):
            periods[start, length] = min(period, periods.get((start, length), period))

    for period in range(1, min(SHORT - 1, longest) + 1):
        part = long_enough(period)
        edges = np.flatnonzero(np.diff(part[period:] == part[:-period], prepend=False, append=False))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        for k in np.flatnonzero(lengths >= max(least, times * period)).tolist():
            add(int(starts[k]), int(lengths[k]), period)

    low, width = SHORT, 1
    block = _join(words.astype(np.uint64), np.uint64(1)) if longest >= SHORT else words
    while low <= longest:
        high = low * 3 // 2  # periods from `low` to below `high`
        part, gram = long_enough(low), high - 1
        block = block[: len(part) - width + 1]
        while width * 2 <= gram:
            block = _join(block[:-width], block[width:])
            width *= 2
        hashes = _join(block[: len(block) - (gram - width)], block[gram - width :])
        at = _minimizers(hashes, low // 2)
        at = at[np.argsort(hashes[at], kind="stable")]
        apart = np.diff(at)
        seeds = np.flatnonzero((hashes[at[1:]] == hashes[at[:-1]]) & (apart >= low) & (apart < high))
        covered: dict[int, int] = {}
        for first, period in sorted(zip(at[seeds].tolist(), apart[seeds].tolist())):
            if first < covered.get(period, 0):
                continue
            end = first + _agreeing(part[first:], part[first + period :])
            start = first - _agreeing(part[:first][::-1], part[: first + period][::-1])
            covered[period] = end
            add(start, end - start + period, period)
        low = high

    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, length), period in sorted(periods.items(), key=lambda run: (run[0][0], run[1])):
        k = int(np.searchsorted(ends, start, "right"))
        found[by_size[k]].append((start - int(ends[k] - sizes[k] - 1), length, period))
    return found


def collapse_runs(docs: DataFrame, least: int = 24, times: int = 3, id_col: str = "doc_id", text_col: str = "text", batch_words: int = 1_000_000) -> DataFrame:
    """One row per document: `id_col`, `n_words`, `runs` and `collapsed`.

    Words are what stands between ASCII white space. `runs` lists every stretch of `least`
    words or more that repeats its first words `times` times or more, as start (word number from
    0), length and smallest period, by start and period. `collapsed` has the words that are
    left, one space apart, when each run keeps its first period only. Null and empty texts
    have no words and no runs and collapse to empty text; repeated rows each return a row. An empty
    table gives an empty result; other columns are not read. A task holds about
    `batch_words` words, or one longer text.
    """
    names = [id_col, "n_words", "runs", "collapsed"]
    types = [docs.schema[id_col].dataType, T.LongType(), T.ArrayType(_RUN), T.StringType()]
    schema = T.StructType([T.StructField(name, kind) for name, kind in zip(names, types)])
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def rows(ids: list[pa.Scalar], texts: list[list[bytes]], numbers: list[np.ndarray]) -> pa.RecordBatch:
        runs, left = find_runs(numbers, least, times), []
        for words, own in zip(texts, runs):
            if own:
                again = np.zeros(len(words) + 1, np.int64)
                for start, length, period in own:
                    again[start + period] += 1
                    again[start + length] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(again[:-1]) == 0).tolist()]
            left.append(b" ".join(words))
        listed = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs]
        columns = [pa.array(ids, ids[0].type), pa.array([len(t) for t in texts], pa.int64()), pa.array(listed, run_type), pa.array(left, pa.binary()).cast(pa.string())]
        return pa.record_batch(columns, names=names)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, numbers, size = [], [], [], 0
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__  # a new word gets the next number
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                ids.append(doc_id)
                texts.append(words)
                numbers.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size >= batch_words or len(ids) >= 10_000:
                    yield rows(ids, texts, numbers)
                    ids, texts, numbers, size = [], [], [], 0
                    known.clear()
        if ids:
            yield rows(ids, texts, numbers)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(collapse, schema)
