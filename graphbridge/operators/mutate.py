"""Creating, deleting and upserting nodes and edges.

Deletes are `left_anti` joins, upserts are a per-key reduction followed by joins.
Nothing is collected; the only driver-side value is the largest existing id when
a label or type with numeric ids gains new rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphbridge.functions.rows import greatest_per_key
from graphbridge.model import DST, ID, SRC, EdgeKind, Graph, parse_key_spec
from graphbridge.session import fresh_path

EXISTED = "existed"


# -- bulk loads ---------------------------------------------------------
def create_nodes(g: Graph, label: str, df: DataFrame, id_col: str) -> Graph:
    """Add nodes with a caller-given id column and no key check."""
    new = df.withColumnRenamed(id_col, ID)
    old = g.nodes.get(label)
    return g.with_nodes(label, new if old is None else old.unionByName(new, allowMissingColumns=True))


def create_edges(
    g: Graph, kind: EdgeKind, df: DataFrame, source: str, target: str, id_col: str | None = None
) -> Graph:
    """Add directed edges between node ids; parallel edges stay."""
    new = df.withColumnRenamed(source, SRC).withColumnRenamed(target, DST)
    if id_col:
        new = new.withColumnRenamed(id_col, ID)
    old = g.edges.get(kind)
    return g.with_edges(kind, new if old is None else old.unionByName(new, allowMissingColumns=True))


def dangling_edges(g: Graph, kind: EdgeKind) -> DataFrame:
    """Edges whose source or target id names no node of the expected label."""
    edges = g.edges[kind]
    src = g.node(kind.source).select(F.col(ID).alias(SRC))
    dst = g.node(kind.target).select(F.col(ID).alias(DST))
    return edges.join(src, SRC, "left_anti").unionByName(edges.join(dst, DST, "left_anti"))


# -- deletes ------------------------------------------------------------
def detach_delete(g: Graph, label: str | None = None, where: Column | None = None) -> Graph:
    """Remove nodes (all, one label, or one label's rows matching `where`) with their edges."""
    if label is None:
        return Graph(
            {lb: df.limit(0) for lb, df in g.nodes.items()}, {k: df.limit(0) for k, df in g.edges.items()}
        )
    nodes = g.node(label)
    hit = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    out = g.with_nodes(label, nodes.where(~hit))
    ids = nodes.where(hit).select(ID)
    for kind, edges in g.edges.items():
        if kind.source == label:
            edges = edges.join(ids.withColumnRenamed(ID, SRC), SRC, "left_anti")
        if kind.target == label:
            edges = edges.join(ids.withColumnRenamed(ID, DST), DST, "left_anti")
        out = out.with_edges(kind, edges)
    return out


# -- endpoint resolution -------------------------------------------------
def map_edge_columns(df: DataFrame, source_keys, target_keys) -> DataFrame:
    """Split edge rows into `source` and `target` key structs and the remaining properties.

    Key specs are `column:property` or a bare column; key columns are not kept as
    properties.
    """
    src, dst = parse_key_spec(source_keys), parse_key_spec(target_keys)
    used = {c for c, _ in src + dst}
    rest = [c for c in df.columns if c not in used]
    return df.select(
        F.struct(*[F.col(c).alias(p) for c, p in src]).alias("source"),
        F.struct(*[F.col(c).alias(p) for c, p in dst]).alias("target"),
        *rest,
    )


def _key_match(nodes: DataFrame, pairs: list[tuple[str, str]], id_name: str) -> DataFrame:
    """Node ids under the edge-table column names of their key properties."""
    return nodes.select(F.col(ID).alias(id_name), *[F.col(p).alias(f"_k_{c}") for c, p in pairs])


def ids_are_keys(nodes: DataFrame, pairs: list[tuple[str, str]]) -> bool:
    """Whether every node's id is its key, as in a label that was imported by key."""
    if len(pairs) != 1 or nodes.schema[ID].dataType != nodes.schema[pairs[0][1]].dataType:
        return False
    return nodes.where(~F.col(ID).eqNullSafe(F.col(pairs[0][1]))).isEmpty()


def resolve_endpoints(
    g: Graph, df: DataFrame, source: str, source_keys, target: str, target_keys, by_target: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Find each edge row's existing endpoint nodes by key; create none.

    Returns (resolved, rejected). `resolved` adds `_src` and `_dst` to each row,
    one output row per matching node pair (a key shared by k nodes gives k rows).
    `rejected` holds each row that matches no pair, once, with `reason`
    `source`, `target` or `both`. A null key part never matches.
    Where ids are keys, the rows hold them already, so only the keys that no node has are looked up.
    With `by_target`, the resolved rows of a target meet in one task there too, as they do after a join. Merging them
    then sorts even parts of the rows; else it would first sort all that a task reads, and well-compressed files hold very many.
    """
    src_pairs, dst_pairs = parse_key_spec(source_keys), parse_key_spec(target_keys)
    if ids_are_keys(g.node(source), src_pairs) and ids_are_keys(g.node(target), dst_pairs):
        flagged, s_bad, d_bad = _flag_unknown(g, df, source, source_keys, target, target_keys)
        found = flagged.where(~(s_bad | d_bad))
        found = found.repartition(dst_pairs[0][0]) if by_target else found
        found = found.select(*df.columns, F.col(src_pairs[0][0]).alias(SRC), F.col(dst_pairs[0][0]).alias(DST))
        return found, _with_reason(df, flagged, s_bad, d_bad)
    src = _key_match(g.node(source), src_pairs, SRC)
    dst = _key_match(g.node(target), dst_pairs, DST)

    def on(pairs):
        cond = F.lit(True)
        for c, _ in pairs:
            cond = cond & (F.col(c) == F.col(f"_k_{c}"))
        return cond

    resolved = df.join(src, on(src_pairs), "inner").join(dst, on(dst_pairs), "inner").select(*df.columns, SRC, DST)
    # Existence flags come from distinct keys, so a namesake never repeats a rejected row.
    src_keys = src.drop(SRC).distinct().withColumn("_s_ok", F.lit(True))
    dst_keys = dst.drop(DST).distinct().withColumn("_d_ok", F.lit(True))
    flagged = df.join(src_keys, on(src_pairs), "left").join(dst_keys, on(dst_pairs), "left")
    return resolved, _with_reason(df, flagged, F.col("_s_ok").isNull(), F.col("_d_ok").isNull())


def _with_reason(df: DataFrame, flagged: DataFrame, s_bad: Column, d_bad: Column) -> DataFrame:
    """The rows of `df` that lack a source or target node, with the reason."""
    reason = F.when(s_bad & d_bad, "both").when(s_bad, "source").otherwise("target")
    return flagged.where(s_bad | d_bad).select(*df.columns, reason.alias("reason"))


def unknown_keys(rows: DataFrame, pairs: list[tuple[str, str]], nodes: DataFrame) -> DataFrame:
    """The keys without null parts that `rows` hold and no node has, stored so that Spark knows how few they are."""
    keys = [c for c, _ in pairs]
    path = fresh_path(rows.sparkSession, "unknown")
    known = nodes.select(*[F.col(p).alias(c) for c, p in pairs])
    split_null_keys(rows.select(*keys), keys)[0].distinct().join(known, keys, "left_anti").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _flag_unknown(g: Graph, df: DataFrame, source: str, source_keys, target: str, target_keys) -> tuple[DataFrame, Column, Column]:
    """`df` with marks from the keys that no node has, and whether a row lacks its source or its target."""
    flagged, bad = df, {}
    for flag, label, spec in (("_s_bad", source, source_keys), ("_d_bad", target, target_keys)):
        pairs = parse_key_spec(spec)
        unknown = unknown_keys(df, pairs, g.node(label)).withColumn(flag, F.lit(True))
        flagged = flagged.join(unknown, [c for c, _ in pairs], "left")
        bad[flag] = reduce(Column.__or__, [F.col(c).isNull() for c, _ in pairs], F.col(flag).isNotNull())
    return flagged, bad["_s_bad"], bad["_d_bad"]


def unmatched_rows(g: Graph, df: DataFrame, source: str, source_keys, target: str, target_keys) -> DataFrame:
    """The `rejected` rows of `resolve_endpoints`, found by the keys that no node has.

    These are looked up first. Where they are few, as is usual, Spark sends them to the rows and shuffles no row.
    """
    return _with_reason(df, *_flag_unknown(g, df, source, source_keys, target, target_keys))


# -- upserts ------------------------------------------------------------
def fresh_numbers(tables: Iterable[DataFrame], id_type: T.DataType) -> Column:
    """New ids above the largest number that any of the tables uses as an id."""
    numbered = [df for df in tables if ID in df.columns and isinstance(df.schema[ID].dataType, T.IntegralType)]
    tops = reduce(DataFrame.unionByName, [df.agg(F.max(ID).cast("long").alias("top")) for df in numbered])
    top = tops.agg(F.max("top")).first()[0] or 0  # one number
    # Unique within the run; the caller stores the result, which fixes the ids.
    return (F.lit(top + 1) + F.monotonically_increasing_id()).cast(id_type)


def _new_id(g: Graph, old: DataFrame | None, best: DataFrame, keys: Sequence[str]) -> Column:
    """The id of a node the batch adds: its key when ids are keys, else a number that no label uses."""
    key_type = best.schema[keys[0]].dataType if len(keys) == 1 else None
    id_type = old.schema[ID].dataType if old is not None else None
    key = F.col(f"_bk_{keys[0]}") if len(keys) == 1 else F.struct(*[F.col(f"_bk_{k}").alias(k) for k in keys])
    if id_type is None or id_type == key_type:
        return key
    if not isinstance(id_type, T.IntegralType):
        raise TypeError(f"cannot number new nodes with id type {id_type.simpleString()}")
    return fresh_numbers(g.nodes.values(), id_type)


def _merge_by_key(
    old: DataFrame | None,
    best: DataFrame,
    keys: Sequence[str],
    props: Sequence[str],
    new_id: Column | None,
    update_existing: bool,
    existed_flag: bool,
) -> DataFrame:
    """Merge a batch holding one row per key into `old` with a single full outer join.

    Rows of `old` whose key matches take the batch properties (when
    `update_existing`), batch-only keys become new rows (with `new_id` as `_id`),
    and the other rows pass unchanged; a null key never matches. One join does
    all three, so the batch is computed once.
    """
    incoming = best.select(
        *[F.col(k).alias(f"_bk_{k}") for k in keys], *[F.col(c).alias(f"_b_{c}") for c in props]
    ).withColumn("_hit", F.lit(True))
    if old is None:
        # Known to be empty when the plan is made, so the join below costs nothing.
        old = best.sparkSession.createDataFrame([], best.select(*keys, *props).schema).where(F.lit(False))
        if new_id is not None:
            old = old.select(F.lit(None).cast(best.schema[keys[0]].dataType if len(keys) == 1 else
                                              best.select(F.struct(*keys)).schema[0].dataType).alias(ID), *old.columns)
    if existed_flag:
        old = old.drop(EXISTED)
    on = F.lit(True)
    for k in keys:
        on = on & (F.col(k) == F.col(f"_bk_{k}"))
    joined = old.withColumn("_was", F.lit(True)).join(incoming, on, "full_outer")
    was, hit = F.col("_was").isNotNull(), F.col("_hit").isNotNull()
    cols = []
    for c in dict.fromkeys(list(old.columns) + list(props)):
        if c in keys:
            cols.append(F.when(was, F.col(c)).otherwise(F.col(f"_bk_{c}")).alias(c))
        elif c == ID:
            fresh = new_id if new_id is not None else F.lit(None).cast(old.schema[ID].dataType)
            cols.append(F.when(was, F.col(ID)).otherwise(fresh).alias(ID))
        elif c in props:
            keep = F.col(c) if c in old.columns else F.lit(None).cast(best.schema[c].dataType)
            take = hit if update_existing else ~was
            cols.append(F.when(take, F.col(f"_b_{c}")).otherwise(keep).alias(c))
        else:
            cols.append(F.col(c))
    if existed_flag:
        cols.append(was.alias(EXISTED))
    return joined.select(*cols)


def upsert_nodes(
    g: Graph,
    label: str,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    existed_flag: bool = False,
) -> Graph:
    """Merge a batch into a label by key: update matches, insert new keys, keep the rest.

    A repeated key in the batch collapses to its greatest row by `order_by`, then
    by the other columns, nulls lowest. A matched node takes every batch column,
    nulls included; columns the batch lacks keep their values; new columns widen
    the label, null for nodes the batch does not touch. All nodes sharing a key
    are updated. Rows with a null key part must be removed by the caller
    (`split_null_keys`). With `existed_flag`, a boolean `existed` column marks
    nodes that were there before. Merging the same batch again changes nothing.
    """
    best = greatest_per_key(batch, keys, order_by).drop(*order_by)
    props = [c for c in best.columns if c not in keys]
    old = g.nodes.get(label)
    merged = _merge_by_key(old, best, keys, props, _new_id(g, old, best, keys), True, existed_flag)
    return g.with_nodes(label, merged)


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose key parts are all present, rows with a null key part)."""
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    return df.where(ok), df.where(~ok)


def upsert_edges(
    g: Graph,
    kind: EdgeKind,
    resolved: DataFrame,
    order_by: Sequence[str] = (),
    properties: Sequence[str] | None = None,
    update_existing: bool = True,
    existed_flag: bool = False,
    target_keys: Sequence[str] = (),
) -> Graph:
    """Merge resolved edge rows (with `_src`, `_dst`) into a type: one merge per node pair.

    The batch collapses to one row per (`_src`, `_dst`), greatest by `order_by`
    then by the properties. With `update_existing`, every existing edge of a batch
    pair, parallel ones included, takes the batch properties, nulls included;
    otherwise existing edges stay unchanged. A batch pair without an edge gets
    exactly one new edge, numbered above all edges where the type has numeric ids.
    Repeating the same batch changes nothing. `target_keys` names the columns by which the rows found their
    target node; rows just joined by them are collapsed where they are, without another shuffle.
    """
    props = list(properties if properties is not None else [c for c in resolved.columns if c not in (SRC, DST)])
    found_by = [c for c in target_keys if c not in props and c not in order_by]  # the same for all rows of a pair
    # Stored in this order, the edges of a target are neighbours, which compress well.
    best = greatest_per_key(resolved.select(SRC, DST, *found_by, *order_by, *props), [*found_by, DST, SRC], order_by).drop(*order_by, *found_by)
    old = g.edges.get(kind)
    numbered = old is not None and ID in old.columns and isinstance(old.schema[ID].dataType, T.IntegralType)
    new_id = fresh_numbers(g.edges.values(), old.schema[ID].dataType) if numbered else None
    merged = _merge_by_key(old, best, [SRC, DST], props, new_id, update_existing, existed_flag)
    return g.with_edges(kind, merged)


def merge_edge_rows(
    g: Graph,
    kind: EdgeKind,
    rows: DataFrame,
    source_keys,
    target_keys,
    order_by: Sequence[str] = (),
    properties: Sequence[str] = (),
    update_existing: bool = True,
    existed_flag: bool = False,
) -> Graph:
    """Merge edge rows that name their ends by key into an existing type: one merge per node pair.

    The result is that of `resolve_endpoints` followed by `upsert_edges`, but the work before the
    result grows with the tables. Keys that k and m nodes share name k times m pairs, all by the same
    rows. So the rows of a key pair are reduced to the greatest first, existing edges
    look it up by the keys of their ends, and the new pairs are formed last and never shuffled.
    """
    src_pairs, dst_pairs = parse_key_spec(source_keys), parse_key_spec(target_keys)
    keys, dst_keys = [c for c, _ in src_pairs + dst_pairs], [c for c, _ in dst_pairs]
    ok, _ = split_null_keys(rows, keys)
    best = greatest_per_key(ok.select(*keys, *order_by, *properties), keys, order_by).drop(*order_by)
    best = best.withColumnsRenamed({c: f"_b_{c}" for c in properties}).withColumnsRenamed({c: f"_k_{c}" for c in keys})
    src, dst = _key_match(g.node(kind.source), src_pairs, SRC), _key_match(g.node(kind.target), dst_pairs, DST)
    old = g.edges[kind].drop(EXISTED) if existed_flag else g.edges[kind]
    named = [f"_k_{c}" for c in keys]

    kept = old
    if update_existing:
        kept = old.join(src, SRC, "left").join(dst, DST, "left").join(best.withColumn("_hit", F.lit(True)), named, "left")
    columns = list(dict.fromkeys([*old.columns, *properties]))
    kind_of = {**dict(zip(old.columns, (f.dataType for f in old.schema))), **{c: rows.schema[c].dataType for c in properties if c not in old.columns}}

    def unchanged(c: str) -> Column:
        return F.col(c) if c in old.columns else F.lit(None).cast(kind_of[c])

    kept = kept.select(*[
        (F.when(F.col("_hit"), F.col(f"_b_{c}")).otherwise(unchanged(c)) if update_existing and c in properties else unchanged(c)).alias(c)
        for c in columns
    ])

    # The targets that a source already reaches under a key; the new pairs leave them out as they are formed.
    by_key = [f"_k_{c}" for c in dst_keys]
    reached = old.select(SRC, DST).join(dst, DST).groupBy(SRC, *by_key).agg(F.collect_set(DST).alias("_reached"))
    new = best.join(src, [f"_k_{c}" for c, _ in src_pairs]).join(reached, [SRC, *by_key], "left")
    fresh = ~F.coalesce(F.array_contains("_reached", F.col(DST)), F.lit(False))
    new = new.join(dst, by_key).where(fresh)
    given = {SRC: F.col(SRC), DST: F.col(DST), **{c: F.col(f"_b_{c}") for c in properties}}
    if ID in old.columns and isinstance(kind_of[ID], T.IntegralType):
        given[ID] = fresh_numbers(g.edges.values(), kind_of[ID])
    new = new.select(*[given.get(c, F.lit(None).cast(kind_of[c])).alias(c) for c in columns])
    if existed_flag:
        kept, new = kept.withColumn(EXISTED, F.lit(True)), new.withColumn(EXISTED, F.lit(False))
    return g.with_edges(kind, kept.unionByName(new))


def as_of(g: Graph, cutoff: datetime, column: str = "created_at") -> Graph:
    """The graph as it stood before the instant `cutoff`: nodes and edges created earlier, edges between kept nodes."""
    before = F.col(column) < F.lit(cutoff)
    out = Graph({lb: df.where(before) for lb, df in g.nodes.items()}, {})
    for kind, edges in g.edges.items():
        src = out.node(kind.source).select(F.col(ID).alias(SRC))
        dst = out.node(kind.target).select(F.col(ID).alias(DST))
        out = out.with_edges(kind, edges.where(before).join(src, SRC, "left_semi").join(dst, DST, "left_semi"))
    return out
