"""N-gram language model kept as a trie of Elias-Fano levels.

Words are numbered by their hash. In a level every n-gram is a pair of `context`, the
place of the n-gram without its last word in the level above, and `word`. A level is
divided into files by ranges of these pairs. The ranges follow the counts of the level
above, and one that falls inside a frequent context divides the words after it, so no
file grows with the most frequent word. More text makes more files, not larger ones.

In its file a pair is the number of pairs since the file's first. Files lie in blocks
of as many contexts as can be numbered in 62 bits, so there is no largest corpus. These
numbers ascend, so Elias-Fano coding stores them in a
few bits each, and a successor search relative to the context finds a word after it.
Beside them lie the n-gram's count, mostly in one byte, and for each context how many
different words follow it. Both give the discounted probability of a word and the
weight that is left for the shorter context.

Levels are counted one after the other over the whole corpus. Tasks count what they
read, and only sums move. Level files lie in the shared folder and are mapped into
memory where that is a local path.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphbridge.session import fresh_path

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SLICES = 64  # equal parts of the tokens of a file, between which the next level can be divided


def _store(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri) if ":" in uri else (pafs.LocalFileSystem(), uri)


def write_arrays(uri: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays as one file; it appears under its name only when it is whole."""
    store, path = _store(uri)
    store.create_dir(path.rpartition("/")[0])
    head = json.dumps({k: [a.dtype.str, len(a)] for k, a in arrays.items()}).encode()
    head += b" " * (-(len(head) + 8) % 64)
    part = f"{path}.{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(part) as out:
        out.write(np.array([len(head)], "<i8").tobytes() + head)
        for a in arrays.values():
            out.write(a.tobytes() + bytes(-a.nbytes % 64))
    store.move(part, path)


@lru_cache(maxsize=4096)
def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory where the store is a local folder."""
    store, path = _store(uri)
    source = pa.memory_map(path) if isinstance(store, pafs.LocalFileSystem) else store.open_input_file(path)
    data = source.read_buffer()
    size = int(np.frombuffer(data, "<i8", 1)[0])
    arrays, at = {}, 8 + size
    for name, (kind, n) in json.loads(bytes(data[8:at])).items():
        arrays[name] = np.frombuffer(data, kind, n, at)
        at += -(-arrays[name].nbytes // 64) * 64
    return arrays


def elias_fano(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Ascending numbers below `universe`: low bits in whole bytes, high bits in unary, and the zeros before each of their words."""
    low_bytes = next(b for b in (0, 1, 2, 4, 8) if b == 8 or universe >> (8 * b) <= 2 * len(values) + 64)
    high = values >> (8 * low_bytes) if low_bytes < 8 else np.zeros_like(values)
    marks = high + np.arange(len(values))
    bits = np.zeros((int(marks[-1]) if len(marks) else 0) // 64 * 64 + 128, np.uint8)
    bits[marks] = 1
    words = np.packbits(bits, bitorder="little").view("<u8")
    blank = 64 - np.bitwise_count(words).astype(np.int64)
    low = (values & ((1 << 8 * low_bytes) - 1)).astype(f"<u{low_bytes}") if 0 < low_bytes < 8 else values[: 0 if low_bytes == 0 else None].astype("<u8")
    return {"low": low, "high": words, "zeros": (np.cumsum(blank) - blank).astype("<i8"), "form": np.array([low_bytes, len(values)], "<i8")}


def _place_of_zero(level: dict[str, np.ndarray], number: np.ndarray) -> np.ndarray:
    """Where in the unary bits the given zeros (counted from 0) stand."""
    word = np.searchsorted(level["zeros"], number, side="right") - 1
    left = number - level["zeros"][word]
    bits, place = ~level["high"][word], np.zeros(len(number), np.uint64)
    for half in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count((bits >> place) & np.uint64((1 << half) - 1))
        skip = left >= below
        left = left - np.where(skip, below, 0)
        place += np.where(skip, half, 0).astype(np.uint64)
    return word * 64 + place.astype(np.int64)


def find(level: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """The place of each value in an Elias-Fano level, -1 where it isn't there."""
    low_bytes, size = (int(x) for x in level["form"])
    if not size or not len(values):
        return np.full(len(values), -1, np.int64)
    high = values >> (8 * low_bytes) if low_bytes < 8 else np.zeros_like(values)
    most = len(level["high"]) * 64 - size - 1
    inside = high <= most
    high = np.where(inside, high, 0)
    first = np.where(high > 0, _place_of_zero(level, np.maximum(high - 1, 0)) - (high - 1), 0)
    stop = _place_of_zero(level, high) - high
    if low_bytes == 0:
        return np.where(inside & (stop > first), first, -1)
    low = level["low"]
    wanted = (values & ((1 << 8 * low_bytes) - 1) if low_bytes < 8 else values).astype(low.dtype)
    place = first.copy()
    for bit in reversed(range(int((stop - first).max()).bit_length())):  # as many steps as keep to lesser values
        ahead = place + (1 << bit)
        less = (low.take(ahead - 1, mode="clip") < wanted) & (ahead <= stop)
        place += less.astype(np.int64) << bit
    hit = inside & (place < stop) & (low.take(place, mode="clip") == wanted)
    return np.where(hit, place, -1)


@lru_cache(maxsize=None)
def _weights(size: int) -> np.ndarray:
    """Fixed odd 64-bit numbers without a pattern, one for each of `size` places."""
    x = (np.arange(1, size + 1, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) | np.uint64(1)


def token_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 62-bit hash of every word of the texts and of the end of each, and tokens per text.

    The hash is a sum over the word's bytes, each byte's number times that of its place.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]).translate(_LOWER), np.uint8)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = ~space
    begins[1:] &= space[:-1]
    begins[ends] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(starts, append=len(data))
    numbers = _weights(512)[256:].copy()
    numbers[[9, 10, 11, 12, 13, 32]] = 0  # white space after a word adds nothing
    values = numbers[data]
    values[ends] = 1
    place = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], sizes)
    values = values[starts[0] :] * _weights(1 << int(sizes.max()).bit_length())[place]
    hashes = (np.add.reduceat(values, starts - starts[0]) >> np.uint64(2)).astype(np.int64)
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=-1)


def hashes_of(text: str | None) -> np.ndarray:
    """`token_hashes` of one text."""
    return token_hashes([text])[0]


@dataclass
class Level:
    """What all files of a level share.

    A file begins with an n-gram of its block: `begins` is
    `context in the block * width + word`, and `width` is above every word.
    """

    blocks: np.ndarray
    begins: np.ndarray
    width: int
    offsets: np.ndarray | None = None  # n-grams in all files before each, then in all
    discount: float = 0.5
    edges: np.ndarray | None = None  # contexts at the ends of files, which can go on in the next file
    edge_kinds: np.ndarray | None = None  # different words after each of them, over all files

    def __post_init__(self) -> None:
        self.block_size = (1 << 62) // self.width  # contexts in a block
        self.contexts = self.blocks * self.block_size + self.begins // self.width  # the first of each file

    def divide(self, context: np.ndarray, word: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The files that n-grams fall into: file number, where its n-grams stand, and their numbers there, ascending."""
        block = context // self.block_size if self.blocks[-1] else np.zeros(1, np.int64)
        for b in np.unique(block).tolist():
            own = np.flatnonzero(block == b) if self.blocks[-1] else slice(None)
            numbers = (context[own] - b * self.block_size) * self.width + word[own]
            by = np.argsort(numbers)
            numbers = numbers[by]
            at = own[by] if self.blocks[-1] else by
            first, stop = np.searchsorted(self.blocks, [b, b + 1]).tolist()
            cuts = [*np.searchsorted(numbers, self.begins[first:stop]).tolist(), len(numbers)]
            for file, (i, j) in enumerate(zip(cuts, cuts[1:]), first):
                if i < j:
                    yield file, at[i:j], numbers[i:j] - self.begins[file]

    def rooms(self, contexts: int) -> list[int]:
        """How many numbers each file has room for, if the level above holds `contexts` n-grams."""
        begins = [*zip(self.blocks.tolist(), self.begins.tolist())]
        ends = [min(self.block_size, contexts - b * self.block_size) * self.width for b, _ in begins]
        return [(nxt[1] if nxt[0] == b else end) - begin for (b, begin), nxt, end in zip(begins, [*begins[1:], (-1, 0)], ends)]


@dataclass
class Trie:
    """Where the levels lie and how they are divided; small, and sent to every task."""

    folder: str
    levels: list[Level]
    tokens: int = 0

    @property
    def order(self) -> int:
        return len(self.levels)

    @property
    def vocabulary(self) -> int:
        return int(self.levels[0].offsets[-1])

    def _files(self, order: int, context: np.ndarray, word: np.ndarray) -> Iterator[tuple[dict[str, np.ndarray], int, np.ndarray, np.ndarray]]:
        """`Level.divide` with the arrays of each file before it."""
        for number, at, wanted in self.levels[order - 1].divide(context, word):
            yield read_arrays(f"{self.folder}/{order}/{number}"), number, at, wanted

    def walk(self, hashes: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
        """What the trie holds for the n-grams that start at each token.

        `last` is the place of the last token of the same text. Gives the word's
        count, `share<n>` (discounted probability of the n-gram's last word after the
        others), `rest<n>` (weight left for shorter contexts after these n words), and
        `context`, the place of the longest n-gram in its level or -1.
        """
        size = len(hashes)
        word, count = np.full(size, -1, np.int64), np.zeros(size, np.int64)
        for file, number, at, wanted in self._files(1, np.zeros(size, np.int64), hashes):
            if len(known := file["hashes"]):
                place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                hit = known[place] == wanted
                at, place = at[hit], place[hit]
                word[at], count[at] = place + self.levels[0].offsets[number], file["counts"][place]
        out = {"word": word, "count": count}
        context, seen = word, count
        for n in range(2, self.order + 1):
            level = self.levels[n - 1]
            at = np.flatnonzero(context >= 0)
            at = at[at + n - 1 <= last[at]]
            above, follower = context[at], word[at + n - 1]
            places, counts, kinds = np.full(len(at), -1, np.int64), np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
            for file, number, own, wanted in self._files(n, above, np.maximum(follower, 0)):
                kinds[own] = file["kinds"][above[own] - level.contexts[number]]
                known = follower[own] >= 0
                own, place = own[known], find(file, wanted[known])
                own, place = own[place >= 0], place[place >= 0]
                places[own], counts[own] = place + level.offsets[number], file["values"][file["codes"][place]]
            edge = np.minimum(np.searchsorted(level.edges, above), len(level.edges) - 1)
            kinds = np.where(level.edges[edge] == above, level.edge_kinds[edge], kinds)
            share, rest = np.zeros(size), np.ones(size)
            share[at] = np.maximum(counts - level.discount, 0) / seen[at]
            rest[at] = level.discount * kinds / seen[at]
            out[f"share{n}"], out[f"rest{n - 1}"] = share, rest
            context, seen = np.full(size, -1, np.int64), np.zeros(size, np.int64)
            context[at], seen[at] = places, counts
        return out | {"context": context}


def _texts(batches: Iterator[pa.RecordBatch], column: int, tokens: int = 800_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Groups of whole texts: their rows, the hashes of their tokens, and tokens per text."""
    for batch in batches:
        start, parts, size, texts, letters = 0, [], 0, [], 0
        for row, text in enumerate(batch.column(column), 1):
            texts.append(text.as_py())
            letters += len(texts[-1] or "")
            if letters >= 500_000 or row == batch.num_rows:
                parts.append(token_hashes(texts))
                size, texts, letters = size + len(parts[-1][0]), [], 0
                if size >= tokens or row == batch.num_rows:
                    yield batch.slice(start, row - start), *map(np.concatenate, zip(*parts))
                    start, parts, size = row, [], 0


def _ends(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.cumsum(lengths) - 1, lengths)


def _sum_by(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(numbers, kind="stable")
    numbers, counts = numbers[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]])[: len(numbers)])
    return numbers[first], (np.add.reduceat(counts, first) if len(first) else counts)


def _pack(values: np.ndarray) -> bytes:
    """Numbers by their first bytes, then their second and so on, which compresses well for small ones."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _count_level(docs: DataFrame, text_col: str, trie: Trie, level: Level) -> DataFrame:
    """Counts of all n-grams one word longer than the trie's, packed per file and task as steps between ascending numbers and counts."""
    order = trie.order + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def packed() -> Iterator[pa.RecordBatch]:
            for file in sorted(held):
                numbers, counts = _sum_by(*(np.concatenate(x) for x in zip(*held.pop(file))))
                columns = [[file], [_pack(np.diff(numbers, prepend=0))], [_pack(counts)]]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], names=["file", "numbers", "counts"])

        size = 0
        for _, hashes, lengths in _texts(batches, 0):
            context, word = np.zeros(len(hashes), np.int64), hashes
            if order > 1:
                last = _ends(lengths)
                found = trie.walk(hashes, last)
                at = np.flatnonzero(found["context"] >= 0)
                at = at[at + order - 1 <= last[at]]
                context, word = found["context"][at], found["word"][at + order - 1]
            for file, _, numbers in level.divide(context, word):
                first = np.flatnonzero(np.diff(numbers, prepend=-1))
                held.setdefault(file, []).append((numbers[first], np.diff(first, append=len(numbers))))
                size += len(first)
            if size >= 8_000_000:
                yield from packed()
                size = 0
        yield from packed()

    return docs.select(text_col).mapInArrow(count, "file int, numbers binary, counts binary")


def _write_level(counted: DataFrame, trie: Trie, level: Level) -> tuple[list[tuple[int, float, float]], int]:
    """Add up the counts of each file, write it and complete `level`.

    Gives where to divide the next level, and the number of tokens. The places to
    divide at are rows of a place in the level, the part of its followers that comes
    before, and the tokens up to the next row.
    """
    order = trie.order + 1
    rooms = level.rooms(int(trie.levels[-1].offsets[-1]) if trie.levels else 1)

    def build(key: tuple, table: pa.Table) -> pa.Table:
        number = key[0].as_py()
        keys = np.concatenate([np.cumsum(_unpack(k.as_py())) for k in table["numbers"]])
        keys, counts = _sum_by(keys, np.concatenate([_unpack(c.as_py()) for c in table["counts"]]))
        kinds = np.zeros(1, np.int64)
        if order == 1:
            arrays = {"hashes": keys, "counts": counts}
        else:
            skipped = int(level.begins[number]) % level.width  # words of the first context that lie in earlier files
            kinds = np.bincount((keys + skipped) // level.width, minlength=max(rooms[number] - 1 + skipped, 0) // level.width + 1)
            values, codes = np.unique(counts, return_inverse=True)
            small = {"codes": (codes, len(values)), "kinds": (kinds, int(kinds.max()))}
            arrays = elias_fano(keys, rooms[number]) | {"values": values}
            arrays |= {name: a.astype(np.min_scalar_type(most)) for name, (a, most) in small.items()}
        write_arrays(f"{trie.folder}/{order}/{number}", arrays)
        upto = np.cumsum(counts)
        total = int(upto[-1]) if len(upto) else 0
        marks = np.arange(SLICES if total else 0) * (total / SLICES)
        place = np.searchsorted(upto, marks, side="right")
        part = (marks - (upto[place] - counts[place])) / counts[place]
        sums = [number, len(keys), total, int((counts == 1).sum()), int((counts == 2).sum()), len(kinds), int(kinds[0]), int(kinds[-1])]
        return pa.table([*(pa.array([x], pa.int64()) for x in sums), pa.array([place.tolist()], pa.list_(pa.int64())), pa.array([part.tolist()], pa.list_(pa.float64()))], names=names)

    names = ["file", "ngrams", "tokens", "once", "twice", "contexts", "first", "last", "place", "part"]
    schema = ", ".join(f"{n} long" for n in names[:8]) + ", place array<long>, part array<double>"
    # An empty count for each file, so that every file is written.
    every = counted.sparkSession.range(len(rooms)).select(F.col("id").cast("int").alias("file"), F.lit(b"").alias("numbers"), F.lit(b"").alias("counts"))
    rows = sorted(counted.unionByName(every).groupBy("file").applyInArrow(build, schema).collect())
    level.offsets = np.cumsum([0, *(r["ngrams"] for r in rows)])
    once, twice = sum(r["once"] for r in rows), sum(r["twice"] for r in rows)
    level.discount = once / (once + 2 * twice) if once and twice else 0.5
    if order > 1:
        kinds: dict[int, int] = {}
        for r, context in zip(rows, level.contexts.tolist()):
            for edge, n in {context: r["first"], context + r["contexts"] - 1: r["last"]}.items():
                kinds[edge] = kinds.get(edge, 0) + n
        level.edges = np.array(sorted(kinds))
        level.edge_kinds = np.array([kinds[c] for c in level.edges.tolist()])
    slices = [(int(at) + p, part, r["tokens"] / SLICES) for r, at in zip(rows, level.offsets) for p, part in zip(r["place"], r["part"])]
    return slices, sum(r["tokens"] for r in rows)


def _divide(slices: list[tuple[int, float, float]], files: int, contexts: int, vocabulary: int) -> Level:
    """The next level in `files` ranges with about equally many tokens each; blocks also begin a file."""
    block_size = (1 << 62) // vocabulary
    upto = np.cumsum([0.0, *(tokens for _, _, tokens in slices)])
    chosen = np.searchsorted(upto[:-1], upto[-1] / files * np.arange(1, files))
    begins = {(b, 0) for b in range(max(-(-contexts // block_size), 1))}
    for context, part, _ in (slices[i] for i in chosen.tolist() if i < len(slices)):
        begins.add((context // block_size, context % block_size * vocabulary + min(int(part * vocabulary), vocabulary - 1)))
    return Level(*np.array(sorted(begins), np.int64).T, vocabulary)


def train(docs: DataFrame, order: int = 3, shards: int | None = None, text_col: str = "text", file_bytes: int = 32 << 20) -> Trie:
    """Count all n-grams up to `order` in every text of `docs` and write the trie to the shared folder.

    Words are runs without ASCII white space, with A-Z lower-cased; every text ends
    with an end mark. Every n-gram is kept, also one seen once. A null text counts as
    empty. Without any text the model knows nothing and scores every token alike.
    A level has about `shards` files, by default one for every `file_bytes` of text.
    """
    if not shards:
        size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
        shards = -(-size // file_bytes) or 1
    trie = Trie(fresh_path(docs.sparkSession, "ngram-trie"), [])
    level = Level(np.zeros(shards, np.int64), np.arange(shards) * ((1 << 62) // shards), 1 << 62)
    while True:
        slices, tokens = _write_level(_count_level(docs, text_col, trie, level), trie, level)
        trie.levels.append(level)
        trie.tokens = trie.tokens or tokens
        if trie.order == order or not trie.vocabulary:
            return trie
        level = _divide(slices, shards, int(level.offsets[-1]), trie.vocabulary)


def score_texts(docs: DataFrame, trie: Trie, text_col: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """The columns `keep` of each row with `n_tokens`, `n_known`, `base_score` and `score` of its whole text.

    `score` is the log10 probability of the text with its end mark: discounted
    n-grams, interpolated down to single words and to an even share for each word of
    the vocabulary and one unknown word. `base_score` is that of single words with one
    added to each count. Null texts score as empty ones.
    """
    kept = docs.select(*(keep or [F.col(c) for c in docs.columns if c != text_col]))
    whole = "_text"
    while whole in map(str.lower, kept.columns):  # a column of that name stays
        whole += "_"
    kept = docs.select(*(keep or [F.col(c) for c in docs.columns if c != text_col]), F.col(text_col).alias(whole))
    added = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType())]
    fields = kept.schema.fields[:-1]
    names = [f.name for f in fields] + [n for n, _ in added]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, hashes, lengths in _texts(batches, len(fields)):
            starts, last = np.cumsum(lengths) - lengths, _ends(lengths)
            found = trie.walk(hashes, last)
            count, events = found["count"], trie.vocabulary + 1
            discount = 0.5
            if trie.tokens:
                chance = np.maximum(count - discount, 0) / trie.tokens + discount * trie.vocabulary / trie.tokens / events
            else:
                chance = np.ones(len(count))
            first = np.repeat(starts, lengths)
            place = np.arange(len(count))
            for n in range(2, trie.order + 1):
                at = np.flatnonzero(place - (n - 1) >= first)
                chance[at] = found[f"share{n}"][at - n + 1] + found[f"rest{n - 1}"][at - n + 1] * chance[at]
            base = np.log10((count + 1) / (trie.tokens + events))
            sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), base, np.log10(chance))]
            columns = [*batch.columns[: len(fields)], pa.array(lengths.astype(np.int64)), *map(pa.array, sums)]
            yield pa.record_batch(columns, names=names)

    return kept.mapInArrow(score, T.StructType([*fields, *[T.StructField(n, t) for n, t in added]]))
