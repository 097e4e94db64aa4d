"""Removal of long repeated byte strings across a corpus, decided by suffix arrays.

Every string of `length` bytes is a window. A window belongs to the smallest hash
among its 50-byte grams, its anchor, so equal windows have equal anchors at equal
places. Neighbouring windows with one anchor form a stretch of text, and stretches
are dealt out by anchor: only texts that can hold equal windows meet.

A task sorts what follows each anchor, and what precedes it read backwards, with two
suffix arrays. In that order, texts that agree for some number of bytes are
neighbours, so two windows are equal exactly when both parts of them fall into the
same runs of neighbours. An anchor with very many stretches is dealt into blocks; each
block gives its distinct windows as digests with counts, which are added up over all
blocks. The suffix arrays are built in linear time by grouping
suffixes with equal Lyndon prefixes from the greatest group down, along pointers to
the previous smaller suffix; the groups then give the order directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphbridge.session import fresh_path

GRAM = 50
_MIX = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def suffix_array(text: list[int]) -> list[int]:
    """The order of all suffixes of `text`, whose last symbol is smaller than all others and unique."""
    size = len(text)
    members: list[list[int]] = [[] for _ in range(max(text, default=-1) + 1)]
    for i, symbol in enumerate(text):
        members[symbol].append(i)
    group = list(text)
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    previous = [-1] * size
    done = bytearray(size)
    ordered: list[list[int]] = []
    current = len(members) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        if own:
            ordered.append(own)
            for i in own:
                done[i] = 1
            pointed: dict[int, int] = {}
            for i in own:
                j = i - 1
                while j >= 0 and done[j]:
                    j = previous[j]
                previous[i] = j
                if j >= 0:
                    pointed[j] = pointed.get(j, 0) + 1
            # Suffixes that are followed by more members of this group come later in their own group.
            moves: dict[tuple[int, int], list[int]] = {}
            for j, times in pointed.items():
                moves.setdefault((-times, group[j]), []).append(j)
            for key in sorted(moves):
                moved, old, new = sorted(moves[key]), key[1], len(members)
                members.append(moved)
                below.append(old)
                above.append(above[old])
                if above[old] >= 0:
                    below[above[old]] = new
                above[old] = new
                for j in moved:
                    group[j] = new
        current = below[current]
    free, place_of = 0, [0] * size
    starts = []
    for number, own in enumerate(reversed(ordered)):
        starts.append(free)
        free += len(own)
        for i in own:
            place_of[i] = number
    order = [0] * size
    placed = bytearray(size + 1)
    if size:
        order[0] = size - 1
        placed[size - 1] = 1
        starts[0] = 1
    for rank in range(size):
        j = order[rank] - 1
        while j >= 0 and not placed[j]:
            number = place_of[j]
            order[starts[number]] = j
            starts[number] += 1
            placed[j] = 1
            j = previous[j]
    return order


def _hash_grams(data: np.ndarray) -> np.ndarray:
    """A hash of the 50 bytes that start at each place."""
    part, width, done, parts = _MIX[data], 1, 0, None
    while width <= GRAM:
        if GRAM & width:
            size = len(data) - done - width + 1
            piece = part[done : done + size]
            parts = piece if parts is None else parts[:size] * _FACTOR + piece
            parts = parts ^ (parts >> np.uint64(29))
            done += width
        part = part[:-width] * _FACTOR + part[width:]
        part ^= part >> np.uint64(32)
        width *= 2
    return parts


def stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """First window, last window, anchor, and the anchor's hash of each stretch of `data`."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    least = _hash_grams(np.frombuffer(data, np.uint8))
    hashes, at, width, span = least, np.arange(len(least), dtype=np.int32), 1, length - GRAM + 1
    while width < span:
        step = min(width, span - width)
        right = least[step:]
        later = right < least[:-step]
        least = np.where(later, right, least[:-step])
        at = np.where(later, at[step:], at[:-step])
        width += step
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.concatenate([first[1:], [len(at)]]) - 1
    anchor = at[first].astype(np.int64)
    return first, last, anchor, hashes[anchor].view(np.int64)


def _digests(data: bytes, found: tuple[np.ndarray, ...], length: int) -> np.ndarray:
    """A hash of the bytes of each stretch and of where its anchor stands in it."""
    first, last, anchor, _ = found
    spans = zip(first.tolist(), last.tolist(), (anchor - first).tolist())
    values = [xxhash.xxh3_64_intdigest(data[a : b + length], place) for a, b, place in spans]
    return np.array(values, np.uint64).view(np.int64)


def _neighbours(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows of `parts` (bytes), and how many bytes each has in common with the one before."""
    ranks = np.unique(parts.view(">u8").astype(np.uint64), return_inverse=True)[1].reshape(len(parts), -1)
    for _ in range(2):  # symbols of 32 bytes: pairs of neighbouring ranks keep the order of their bytes
        pairs = ranks[:, ::2] * (int(ranks.max(initial=0)) + 1) + ranks[:, 1::2]
        ranks = np.unique(pairs, return_inverse=True)[1].reshape(pairs.shape)
    text = np.ones((len(parts), ranks.shape[1] + 1), np.int64)
    text[:, :-1] = ranks + 2
    order = np.array(suffix_array([*text.ravel().tolist(), 0]))
    rows = order[(order % text.shape[1] == 0) & (order < text.size)] // text.shape[1]
    same = parts[rows[1:]] == parts[rows[:-1]]
    common = np.where(same.all(axis=1), parts.shape[1], np.argmin(same, axis=1))
    return rows, np.concatenate([[0], common])


def count_windows(texts: list[bytes], anchors: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """How often each window of each stretch occurs in all of them, 0 where a stretch has ended."""
    span = length - GRAM + 1
    after, before = -(-length // 32) * 32, -(-span // 32) * 32
    right, left = np.zeros((len(texts), after), np.uint8), np.zeros((len(texts), before), np.uint8)
    for i, (text, place) in enumerate(zip(texts, anchors.tolist())):
        data = np.frombuffer(text, np.uint8)
        right[i, : min(after, len(data) - place)] = data[place : place + after]
        left[i, :place] = data[:place][::-1]
    (right_rows, right_common), (left_rows, left_common) = _neighbours(right), _neighbours(left)
    windows = np.array([len(t) for t in texts]) - length + 1
    found = np.zeros((len(texts), span), np.int64)
    right_class, left_class = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for back in range(span):  # windows that start so many bytes before the anchor
        start = anchors - back
        rows = np.flatnonzero((start >= 0) & (start < windows))
        if not len(rows):
            continue
        right_class[right_rows] = np.cumsum(right_common < length - back)
        left_class[left_rows] = np.cumsum(left_common < back)
        _, same = np.unique(right_class[rows] * (len(texts) + 1) + left_class[rows], return_inverse=True)
        found[rows, start[rows]] = np.bincount(same, copies[rows])[same]
    return found


def deal_out(merged: DataFrame, most: int) -> DataFrame:
    """Stretches with a `block` of about `most` of one anchor, or -1 where one block holds them all."""
    crowded = merged.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / most).alias("_blocks")).where("_blocks > 1")
    block = F.coalesce(F.pmod("digest", "_blocks"), F.lit(-1)).cast("long")
    return merged.join(crowded, "anchor", "left").withColumn("block", block).drop("_blocks")


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", batch_bytes: int = 4_000_000) -> DataFrame:
    """One row per document with the bytes that are left: `id_col`, `n_bytes`, `n_removed`, `n_spans`, `kept`.

    A byte goes when a string of `length` bytes around it also starts anywhere else,
    in this or another document; strings never cross documents and are judged on the
    input. `n_spans` counts the removed runs and `kept` is binary, since a cut may fall
    inside a character. Null texts count as empty; texts shorter than `length` stay
    whole; rows that repeat an id or a text each return a row and repeat each other. An
    empty table gives an empty result; other columns are not read.

    Equal stretches are merged before their bytes move, so a passage shared by many
    documents is compared once. Stretches of one anchor that differ meet in blocks of about
    `batch_bytes`.
    """
    if length <= GRAM + 8:
        raise ValueError(f"length must be over {GRAM + 8}")
    spark, folder = docs.sparkSession, fresh_path(docs.sparkSession, "repeats")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("source"), text.cast("binary").alias("data"))

    def list_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple[np.ndarray, ...]] = []
            for source, data in zip(batch.column(0), batch.column(1)):
                data = data.as_py()
                found = stretches(data, length)
                if len(found[0]):
                    digests, at, n = np.unique(_digests(data, found, length), return_index=True, return_counts=True)
                    parts.append((np.full(len(n), source.as_py()), found[3][at], digests, n))
            if parts:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*parts)], names=["source", "anchor", "digest", "n"])

    listed = rows.select("source", "data").mapInArrow(list_stretches, "source long, anchor long, digest long, n long")
    listed.write.parquet(f"{folder}/listed")
    listed = spark.read.parquet(f"{folder}/listed")
    # An anchor that occurs once has no equal window anywhere. Most do, and go no further.
    again = listed.groupBy("anchor").agg(F.sum("n").alias("_all")).where("_all > 1").select("anchor")
    merged = listed.join(again, "anchor", "left_semi").groupBy("anchor", "digest").agg(F.sum("n").alias("copies"), F.min("source").alias("source"))
    merged.write.parquet(f"{folder}/merged")
    shared = deal_out(spark.read.parquet(f"{folder}/merged"), max(2, batch_bytes // (2 * length)))  # a stretch has less than two windows' bytes
    wanted = shared.groupBy("source").agg(F.collect_list(F.struct("digest", "copies", "block")).alias("wanted"))
    # One row stands for all that have the same text.
    wanted = wanted.join(rows.groupBy("source").agg(F.min("id").alias("_id")), "source")

    def read_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()  # rows that repeat an id as well
        for batch in batches:
            for data, wished, source in zip(*batch.columns):
                if source.as_py() in done:
                    continue
                done.add(source.as_py())
                data, copies = data.as_py(), {w["digest"]: (w["block"], w["copies"]) for w in wished.as_py()}
                found = stretches(data, length)
                out = {}
                for a, b, c, h, d in zip(*(x.tolist() for x in (*found, _digests(data, found, length)))):
                    if d in copies:
                        out[h, d] = (*copies[d], c - a, data[a : b + length])
                columns = zip(*((h, d, *rest) for (h, d), rest in out.items())) if out else [[]] * 6
                kinds = (*[pa.int64()] * 5, pa.binary())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "digest", "block", "copies", "place", "bytes"])

    one_each = rows.join(wanted, ["source"]).where(F.col("id").eqNullSafe(F.col("_id"))).select("data", "wanted", "source")
    texts = one_each.mapInArrow(read_stretches, "anchor long, digest long, block long, copies long, place long, bytes binary")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], tuple] = {}
        size, newest = 0, None

        def decided() -> Iterator[pa.RecordBatch]:
            keys, values = np.array(list(held), np.int64).reshape(-1, 2), list(held.values())
            times = count_windows([v[3] for v in values], np.array([v[2] for v in values]), np.array([v[1] for v in values]), length)
            edges = np.diff(np.pad(times > 1, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, low), (_, high) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            none = np.zeros(len(row), np.int64)
            yield pa.record_batch([*map(pa.array, (*keys[row].T, low, high, none, none))], names=names)
            # Other blocks can hold the same windows. One stretch stands for all that have a window here.
            parts = np.array([v[0] >= 0 for v in values])
            if parts.any():
                row, low = np.nonzero((times > 0) & parts[:, None])
                digests = [xxhash.xxh3_64_intdigest(values[i][3][a : a + length]) for i, a in zip(row.tolist(), low.tolist())]
                windows, at = np.unique(np.array(digests, np.uint64).view(np.int64), return_index=True)
                row, low = row[at], low[at]
                yield pa.record_batch([*map(pa.array, (*keys[row].T, low, low + 1, windows, times[row, low]))], names=names)
            held.clear()

        for batch in batches:
            for anchor, digest, block, copies, place, data in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= batch_bytes and (anchor, block) != newest:
                    yield from decided()
                    size = 0
                newest = anchor, block
                if (anchor, digest) not in held:
                    held[anchor, digest] = (block, copies, place, data)
                    size += len(data)
        if held:
            yield from decided()

    names = ["anchor", "digest", "low", "high", "window", "times"]
    judged = texts.repartition("anchor", "block").sortWithinPartitions("anchor", "block").mapInArrow(judge, ", ".join(f"{n} long" for n in names))
    judged.write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    across = judged.where("times > 0").groupBy("anchor", "window").agg(F.sum("times").alias("times"), F.collect_list(F.struct("digest", "low", "high")).alias("held"))
    across = across.where("times > 1").select("anchor", F.inline("held"))
    repeated = judged.where("times = 0").select("anchor", "digest", "low", "high").unionByName(across)
    ranges = listed.select("source", "anchor", "digest").join(repeated, ["anchor", "digest"]).distinct()
    by_text = ranges.groupBy("source").agg(F.collect_list(F.struct("digest", "low", "high")).alias("ranges"))

    id_type = docs.schema[id_col].dataType
    counts = ["n_bytes", "n_removed", "n_spans"]
    schema = T.StructType([T.StructField(id_col, id_type), *[T.StructField(c, T.LongType()) for c in counts], T.StructField("kept", T.BinaryType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                results = [_cut(d.as_py(), r.as_py(), length) for d, r in zip(part.column(1), part.column(2))]
                columns = [pa.array([r[k] for r in results], pa.binary() if k == 3 else pa.int64()) for k in range(4)]
                yield pa.record_batch([part.column(0), *columns], names=schema.names)

    return rows.join(by_text, "source", "left").select("id", "data", "ranges").mapInArrow(cut, schema)


def _cut(data: bytes, ranges: list[dict] | None, length: int) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs, and what is left of a text."""
    if not ranges:
        return len(data), 0, 0, data
    by_digest: dict[int, list[tuple[int, int]]] = {}
    for r in ranges:
        by_digest.setdefault(r["digest"], []).append((r["low"], r["high"]))
    found = stretches(data, length)
    change = np.zeros(len(data) + 1, np.int64)
    for first, digest in zip(found[0].tolist(), _digests(data, found, length).tolist()):
        for low, high in by_digest.get(digest, ()):
            change[first + low] += 1
            change[first + high - 1 + length] -= 1
    gone = np.cumsum(change[:-1]) > 0
    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[0])
    return len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()
