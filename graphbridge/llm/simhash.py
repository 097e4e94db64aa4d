"""SimHash near-duplicates, found by decoding fingerprints with the binary Golay code.

A 64-bit fingerprint is cut into three segments of at most 23 bits. When two
fingerprints differ in at most four bits, two of their segments differ in at most
two bits together. The Golay code has a codeword within 3 bits of every 23-bit
word, so two words at most 2 bits apart share a codeword within 4 bits of both:
the one nearest to a word between them. A word has one to six codewords that near,
and every choice for two segments is a key. All links therefore share a key, and
each shared key is verified on the fingerprints themselves.

Only components are asked for, so a dense group never has all its pairs formed.
Neighbours in the sorted order of a key are linked first; afterwards only keys that
still hold two components are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphbridge.model import DST, ID, SRC
from graphbridge.operators.algorithms import connected_components
from graphbridge.session import fresh_path

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
MAX_DISTANCE = 4
CROWD = 1000  # from so many fingerprints in a key on, some 85 further keys for each cost less than comparing all
TURN = 11  # bits by which the second cut of a fingerprint is moved
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: str, shingle: int = 4) -> int:
    """The unsigned SimHash of `text`: A-Z lower-cased, word shingles hashed with XXH64 (seed 42)."""
    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(size) - 1
    width = min(shingle, len(words))
    last = ends[width - 1 :]
    first = (ends - size + 1)[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def _remainders(words: np.ndarray) -> np.ndarray:
    """What is left of 23-bit words after division by the generator polynomial; 0 for codewords."""
    left = words.astype(np.int64)
    for bit in range(22, 10, -1):
        left = np.where(left >> bit & 1, left ^ (_GENERATOR << (bit - 11)), left)
    return left


@lru_cache(maxsize=1)
def _near_errors() -> np.ndarray:
    """For each remainder all error patterns of up to 4 bits that leave it, -1 where there are fewer than six."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    remainders = _remainders(patterns)
    order = np.argsort(remainders, kind="stable")
    patterns, remainders = patterns[order], remainders[order]
    starts = np.searchsorted(remainders, np.arange(2048))
    table = np.full((2048, 6), -1, np.int64)
    table[remainders, np.arange(len(remainders)) - starts[remainders]] = patterns
    return table


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices of all codewords within 4 bits of each 23-bit word: six columns, -1 where there are fewer."""
    errors = _near_errors()[_remainders(words)]
    return np.where(errors < 0, -1, (words.astype(np.int64)[:, None] ^ errors) >> 11)


def keys(fingerprints: np.ndarray, turn: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """All keys of unsigned fingerprints turned by `turn` bits, and the place of the fingerprint that each belongs to."""
    if turn:
        fingerprints = fingerprints << np.uint64(turn) | fingerprints >> np.uint64(64 - turn)
    found = [near_codewords((fingerprints >> np.uint64(at)) & np.uint64((1 << n) - 1)) for at, n in SEGMENTS]
    all_keys, owners = [], []
    for number, (a, b) in enumerate(combinations(found, 2)):
        both = (a[:, :, None] << 12 | b[:, None, :]).reshape(len(a), -1)
        owner, column = np.nonzero(np.repeat(a >= 0, 6, axis=1) & np.tile(b >= 0, 6))
        all_keys.append(number << 24 | both[owner, column])
        owners.append(owner)
    return np.concatenate(all_keys), np.concatenate(owners)


def _with_keys(nodes: DataFrame, name: str = "key", turn: int = 0) -> DataFrame:
    """A row per key of each row of `nodes`, whose first column is the fingerprint; all columns are numbers."""
    names = [name, *nodes.columns]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5_000):
                part = batch.slice(at, 5_000)
                key, owner = keys(part.column(0).to_numpy().view(np.uint64), turn)
                yield pa.record_batch([pa.array(key), *part.take(pa.array(owner)).columns], names=names)

    return nodes.mapInArrow(emit, ", ".join(f"{n} long" for n in names))


def _near(a: Column, b: Column, distance: int) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= distance


def _merge(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """`nodes` with the components that `links` (pairs of components) join, each named by its smallest one."""
    ends = links.select(F.col(SRC).alias(ID)).union(links.select(DST)).distinct()
    merged = connected_components(ends, links).select(F.col(ID).alias("component"), F.col("component").alias("_root"))
    return nodes.join(merged, "component", "left").select("fp", F.coalesce("_root", "component").alias("component"))


def link_fingerprints(fingerprints: DataFrame, distance: int = MAX_DISTANCE, crowd: int = CROWD) -> DataFrame:
    """The distinct `fp` (signed 64-bit) of `fingerprints` with `component`, one number for all that links join.

    Keys that more than `crowd` fingerprints share are divided by the keys of the same
    fingerprints turned by some bits. A link has a key in common there too, so none is lost.
    """
    spark, folder = fingerprints.sparkSession, fresh_path(fingerprints.sparkSession, "simhash-links")
    fingerprints.select("fp").distinct().withColumn("component", F.col("fp")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    order = Window.partitionBy("key").orderBy("fp")
    chained = _with_keys(nodes.select("fp")).select("fp", F.lag("fp").over(order).alias("_fp"))
    chained.where(_near(F.col("fp"), F.col("_fp"), distance)).select(F.col("fp").alias(SRC), F.col("_fp").alias(DST)).distinct().write.parquet(f"{folder}/chain")
    _merge(nodes, spark.read.parquet(f"{folder}/chain")).write.parquet(f"{folder}/chained")
    nodes = spark.read.parquet(f"{folder}/chained")

    same = Window.partitionBy("key")
    spread = [F.min("component").over(same).alias("_low"), F.max("component").over(same).alias("_high"), F.count(F.lit(1)).over(same).alias("_members")]
    mixed = _with_keys(nodes.select("fp", "component")).select("fp", "component", "key", *spread).where("_low < _high")

    def apart(members: DataFrame, *by: str) -> DataFrame:
        """Pairs of components that a link joins, among members with the same values of `by`."""
        other = members.select(*[F.col(c).alias(f"_{c}") for c in (*by, "fp", "component")])
        met = (F.col("component") < F.col("_component")) & _near(F.col("fp"), F.col("_fp"), distance)
        for c in by:
            met = met & (F.col(c) == F.col(f"_{c}"))
        return members.join(other, met).select(F.col("component").alias(SRC), F.col("_component").alias(DST))

    few, many = (mixed.where(c).select("fp", "component", "key") for c in (F.col("_members") <= crowd, F.col("_members") > crowd))
    apart(few, "key").unionByName(apart(_with_keys(many, "turned", TURN), "key", "turned")).distinct().write.parquet(f"{folder}/rest")
    return _merge(nodes, spark.read.parquet(f"{folder}/rest"))


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD
) -> DataFrame:
    """One row per document: `id_col`, `text_hash`, `fingerprint` (signed 64-bit), `component_id` and `component`.

    Fingerprints that differ in at most `distance` (up to 4) bits are linked. `component` is the
    same number for all documents that links join, and `component_id` the smallest id among them. Null and
    empty texts have fingerprint zero and are linked like any other. `id_col` holds integers; rows that
    repeat an id each return a row. A row without an id is linked as well; where no row of a
    component has one, `component_id` is null. An empty table gives an empty result; other columns of `docs` are not read.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must lie between 0 and {MAX_DISTANCE}")
    spark, folder = docs.sparkSession, fresh_path(docs.sparkSession, "simhash")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle) for t in batch.column(2)], np.uint64)
            yield pa.record_batch([*batch.columns[:2], pa.array(found.view(np.int64))], names=["id", "text_hash", "fp"])

    read = docs.select(F.col(id_col).cast("long"), F.xxhash64(text_col), text_col)
    read.mapInArrow(sketch, "id long, text_hash long, fp long").write.parquet(folder)
    sketched = spark.read.parquet(folder)
    linked = link_fingerprints(sketched, distance, crowd)
    first = sketched.groupBy("fp").agg(F.min("id").alias("id")).join(linked, "fp").groupBy("component").agg(F.min("id").alias("component_id"))
    return sketched.join(linked.join(first, "component"), "fp").select(F.col("id").alias(id_col), "text_hash", F.col("fp").alias("fingerprint"), "component_id", "component")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = MAX_DISTANCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of `docs` of each component of near-duplicates, with all its columns.

    The row with the smallest id stays; one without an id only where none has any. Of rows that share the id
    the one with the smallest text hash stays, of rows that share the text too, any one.
    """
    rows = near_duplicates(docs, shingle, distance, id_col, text_col).groupBy("component", id_col, "text_hash").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), "text_hash", "n")).alias("b")
    path = fresh_path(docs.sparkSession, "simhash-kept")
    rows.groupBy("component").agg(best).select("b.*").write.parquet(path)
    best = docs.sparkSession.read.parquet(path)
    chosen = docs[id_col].eqNullSafe(best["id"]) & (F.xxhash64(docs[text_col]) == best["text_hash"])
    kept = docs.join(best, chosen, "left_semi")
    return kept if best.where("n > 1").isEmpty() else kept.dropDuplicates([id_col, text_col])
