"""The graph value and the mapping between a graph and flat tables.

A `Graph` holds one DataFrame per node label, with an `_id` column plus one column
per property, and one DataFrame per relationship type and endpoint labels, with
`_src`, `_dst`, an optional `_id` and one column per property. A `Graph` is
immutable: every operator returns a new one, so plans stay lazy and Catalyst
sees whole pipelines.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

ID, SRC, DST = "_id", "_src", "_dst"


@dataclass(frozen=True)
class EdgeKind:
    """A relationship type between two node labels."""

    type: str
    source: str
    target: str


@dataclass(frozen=True)
class Graph:
    """Node DataFrames by label and edge DataFrames by `EdgeKind`."""

    nodes: dict[str, DataFrame] = field(default_factory=dict)
    edges: dict[EdgeKind, DataFrame] = field(default_factory=dict)

    def node(self, label: str) -> DataFrame:
        if label not in self.nodes:
            raise KeyError(f"graph has no node label {label!r}")
        return self.nodes[label]

    def edge_kind(self, type_: str, source: str | None = None, target: str | None = None) -> EdgeKind:
        found = [
            k
            for k in self.edges
            if k.type == type_ and source in (None, k.source) and target in (None, k.target)
        ]
        if len(found) != 1:
            raise KeyError(f"expected one relationship {type_!r} from {source} to {target}, found {found}")
        return found[0]

    def edge(self, type_: str, source: str | None = None, target: str | None = None) -> DataFrame:
        return self.edges[self.edge_kind(type_, source, target)]

    def with_nodes(self, label: str, df: DataFrame) -> Graph:
        return replace(self, nodes={**self.nodes, label: df})

    def with_edges(self, kind: EdgeKind, df: DataFrame) -> Graph:
        return replace(self, edges={**self.edges, kind: df})


def parse_key_spec(spec: str | list[str] | tuple[str, ...]) -> list[tuple[str, str]]:
    """Read key specs into (column, property) pairs.

    `"person:name"` maps column `person` to the node property `name`; a bare
    `"name"` maps a column to the property of the same name. A list gives a
    composite key.
    """
    specs = [spec] if isinstance(spec, str) else list(spec)
    pairs = []
    for s in specs:
        column, _, prop = s.partition(":")
        pairs.append((column, prop or column))
    return pairs


@dataclass(frozen=True)
class NodeTable:
    """A node label stored as a table: one row per node."""

    table: str
    label: str
    keys: tuple[str, ...]
    columns: dict[str, str]  # table column -> node property


@dataclass(frozen=True)
class EdgeTable:
    """A relationship type stored as a table: one row per edge, endpoints by natural key."""

    table: str
    type: str
    source: str
    source_keys: tuple[str, ...]  # "column:property" specs
    target: str
    target_keys: tuple[str, ...]
    properties: tuple[str, ...] = ()

    @property
    def kind(self) -> EdgeKind:
        return EdgeKind(self.type, self.source, self.target)


@dataclass(frozen=True)
class Mapping:
    """How a graph maps to tables, used by both export and import."""

    nodes: tuple[NodeTable, ...]
    edges: tuple[EdgeTable, ...]

    def tables(self) -> list[str]:
        return [n.table for n in self.nodes] + [e.table for e in self.edges]

    def relabel(self, label_suffix: str, type_suffix: str | None = None) -> Mapping:
        """The same tables imported under suffixed labels and types, beside the originals.

        `relabel("RT", "_RT")` sends `Person` to `PersonRT` and `ACTED_IN` to `ACTED_IN_RT`.
        """
        type_suffix = label_suffix if type_suffix is None else type_suffix
        return Mapping(
            tuple(replace(n, label=n.label + label_suffix) for n in self.nodes),
            tuple(
                replace(
                    e, type=e.type + type_suffix, source=e.source + label_suffix, target=e.target + label_suffix
                )
                for e in self.edges
            ),
        )
