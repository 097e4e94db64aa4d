"""The movie graph: declared schemas of its stored tables and the export mapping.

Persons and movies are node tables keyed by `node_id`; ACTED_IN and DIRECTED
are relationship tables keyed by `rel_id` with `person_id` and `movie_id`
endpoints. Import tables name endpoints by natural key (person name, movie
title) and carry a load time. The change feed lists committed changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphbridge.model import DST, ID, SRC, EdgeKind, EdgeTable, Graph, Mapping, NodeTable
from graphbridge.sources.readers import read_table

_STR, _LONG, _TS = T.StringType(), T.LongType(), T.TimestampType()
_ROLES = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "person_nodes": _schema(("node_id", _LONG), ("name", _STR), ("born", _LONG), ("created_at", _TS)),
    "movie_nodes": _schema(
        ("node_id", _LONG), ("title", _STR), ("released", _LONG), ("tagline", _STR), ("created_at", _TS)
    ),
    "acted_in_rels": _schema(
        ("rel_id", _LONG), ("person_id", _LONG), ("movie_id", _LONG), ("roles", _ROLES), ("created_at", _TS)
    ),
    "directed_rels": _schema(("rel_id", _LONG), ("person_id", _LONG), ("movie_id", _LONG), ("created_at", _TS)),
    "person_rows": _schema(("name", _STR), ("born", _LONG), ("country", _STR), ("loaded_at", _TS)),
    "movie_rows": _schema(("title", _STR), ("released", _LONG), ("tagline", _STR), ("loaded_at", _TS)),
    "acted_in_rows": _schema(("person", _STR), ("movie", _STR), ("roles", _ROLES), ("loaded_at", _TS)),
    "directed_rows": _schema(("person", _STR), ("movie", _STR), ("loaded_at", _TS)),
    "graph_changes": _schema(
        ("change_id", _LONG),
        ("tx_id", _LONG),
        ("committed_at", _TS),
        ("received_at", _TS),
        ("op", _STR),
        ("kind", _STR),
        ("label", _STR),
        ("node_id", _LONG),
        ("rel_id", _LONG),
        ("start_id", _LONG),
        ("end_id", _LONG),
        (
            "props",
            _schema(
                ("name", _STR), ("born", _LONG), ("title", _STR), ("released", _LONG), ("tagline", _STR), ("roles", _ROLES)
            ),
        ),
    ),
}

PERSON, MOVIE, ACTED_IN, DIRECTED = "Person", "Movie", "ACTED_IN", "DIRECTED"
ACTED = EdgeKind(ACTED_IN, PERSON, MOVIE)
DIRECTS = EdgeKind(DIRECTED, PERSON, MOVIE)

# The export layout: table names, their columns and the natural keys that import uses.
MOVIE_MAPPING = Mapping(
    nodes=(
        NodeTable("person", PERSON, ("name",), {"name": "name", "born": "born"}),
        NodeTable("movie", MOVIE, ("title",), {"title": "title", "released": "released", "tagline": "tagline"}),
    ),
    edges=(
        EdgeTable("acted_in", ACTED_IN, PERSON, ("person:name",), MOVIE, ("movie:title",), ("roles",)),
        EdgeTable("directed", DIRECTED, PERSON, ("person:name",), MOVIE, ("movie:title",), ()),
    ),
)


def movie_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of the movie graph, checked against its declared schema."""
    return read_table(spark, folder, name, SCHEMAS[name])


def movie_graph(spark: SparkSession, folder: str) -> Graph:
    """The movie graph over its four stored tables; ids and parallel relationships kept."""
    persons = movie_table(spark, folder, "person_nodes").withColumnRenamed("node_id", ID)
    movies = movie_table(spark, folder, "movie_nodes").withColumnRenamed("node_id", ID)
    acted = movie_table(spark, folder, "acted_in_rels").select(
        F.col("rel_id").alias(ID), F.col("person_id").alias(SRC), F.col("movie_id").alias(DST), "roles", "created_at"
    )
    directed = movie_table(spark, folder, "directed_rels").select(
        F.col("rel_id").alias(ID), F.col("person_id").alias(SRC), F.col("movie_id").alias(DST), "created_at"
    )
    return Graph({PERSON: persons, MOVIE: movies}, {ACTED: acted, DIRECTS: directed})
