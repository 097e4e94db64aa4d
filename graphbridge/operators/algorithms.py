"""Iterative graph algorithms: breadth-first distances, connected components, PageRank.

Each round is a join of the edges with the current per-node values followed by
a grouped aggregate, which Spark pre-aggregates map-side, so a node with a third
of all edges is combined inside each task. Per-node state is saved with
`checkpoint()` into the cluster's checkpoint folder every round or every few
rounds, so the plan does not grow with the number of rounds and a lost executor
recomputes at most a few rounds. The driver only sees a few numbers per round.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from graphbridge.model import DST, ID, SRC
from graphbridge.session import fresh_path, shared_root


def _save(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bipartite_distances(edges: DataFrame, start, max_rounds: int | None = None) -> DataFrame:
    """Fewest hops from `start` to every reachable source node, hopping through shared targets.

    Breadth-first search over the bipartite graph: each target is expanded once
    and each source is reached once. Every depth's new sources and targets are
    written as a `depth=` partition of a folder in the shared folder, so "seen so
    far" is a read of that folder and nothing already found is rewritten. Columns
    `_src`, `distance`. `start` is present (at 0) only if it has an edge. With
    `max_rounds` None the search runs until nothing new is reached.
    """
    spark = edges.sparkSession
    folder = fresh_path(spark, "bfs")
    pairs = _save(edges.select(SRC, DST).distinct())
    first = Observation()
    pairs.where(F.col(SRC) == F.lit(start)).select(SRC).distinct().observe(first, F.count(F.lit(1)).alias("n")) \
        .write.parquet(f"{folder}/sources/depth=0")
    found, depth = first.get["n"], 0
    while found and (max_rounds is None or depth < max_rounds):
        frontier = spark.read.parquet(f"{folder}/sources/depth={depth}")
        targets = pairs.join(frontier, SRC, "left_semi").select(DST).distinct()
        if depth > 0:
            targets = targets.join(spark.read.parquet(f"{folder}/targets").select(DST), DST, "left_anti")
        targets.write.parquet(f"{folder}/targets/depth={depth}")
        depth += 1
        fresh = (
            pairs.join(spark.read.parquet(f"{folder}/targets/depth={depth - 1}"), DST, "left_semi")
            .select(SRC)
            .distinct()
            .join(spark.read.parquet(f"{folder}/sources").select(SRC), SRC, "left_anti")
        )
        seen = Observation()
        fresh.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/sources/depth={depth}")
        found = seen.get["n"]
    reached = spark.read.parquet(f"{folder}/sources")
    return reached.select(SRC, F.col("depth").cast("bigint").alias("distance"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Label every node with the smallest node id of its component, ignoring direction.

    Min-label propagation with pointer jumping: each round every node takes the
    smallest label among itself and its neighbours, then the label of its label.
    Labels only decrease and always name a node of the same component, so the
    fixed point gives each component its smallest id. Pointer jumping shortens
    long chains, so rounds grow far slower than the diameter. Each round is one
    job: the labels are written to the shared folder while an observation counts
    the nodes whose label moved. Columns `_id`, `component`.
    """
    spark = nodes.sparkSession
    folder = fresh_path(spark, "components")
    links = edges.select(F.col(SRC).alias("u"), F.col(DST).alias("v"))
    links = _save(links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).where("u <> v").distinct())
    nodes.select(ID, F.col(ID).alias("component")).write.parquet(f"{folder}/0")
    labels = spark.read.parquet(f"{folder}/0")
    for round_no in range(1, max_rounds + 1):
        sent = links.join(labels, links["u"] == labels[ID]).select(F.col("v").alias(ID), "component")
        best = labels.unionByName(sent).groupBy(ID).agg(F.min("component").alias("component"))
        hop = best.select(F.col(ID).alias("_via"), F.col("component").alias("_hop"))
        jumped = best.join(hop, best["component"] == hop["_via"], "left").select(
            ID, F.least("component", F.coalesce("_hop", "component")).alias("component")
        )
        jumped = jumped.join(labels.withColumnRenamed("component", "_old"), ID)
        moved = Observation()
        jumped.observe(moved, F.count(F.when(F.col("component") != F.col("_old"), 1)).alias("n")).drop("_old") \
            .write.parquet(f"{folder}/{round_no}")
        labels = spark.read.parquet(f"{folder}/{round_no}")
        if moved.get["n"] == 0:
            return labels
    raise RuntimeError(f"components were not complete after {max_rounds} rounds")


def pagerank(
    nodes: DataFrame,
    links: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-5,
    max_rounds: int = 300,
    between: str | None = None,
) -> DataFrame:
    """PageRank over directed links (`_src` to `_dst`; parallel links each count).

    score(v) = (1-d)/N + d * (sum over links u->v of score(u)/out(u) + dangling mass / N),
    where nodes without outgoing links spread their score evenly. Iterates until
    the largest relative change of any score is below `tolerance`. Columns `_id`, `score`.

    `between` names a boolean column of `nodes`: the nodes for which it is true link only to others, as one
    side of a bipartite graph does. Their scores follow from those of the others, so a round passes
    through them and does the work of two.

    The links are stored once, in buckets by source, and stay where they are: a round only
    shuffles scores and what flows into each node. It is one Spark job, which also observes the sums that
    `_mixing` needs to start the next round from the best blend of the last three. The first guess gives each
    node its share of all links. Dangling mass only scales all scores, so it is added at the end.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return nodes.select(ID, F.lit(0.0).alias("score"))
    folder, base = fresh_path(spark, "pagerank"), (1 - damping) / n
    out = links.groupBy(F.col(SRC).alias(ID)).agg(F.count(F.lit(1)).alias("out"))
    flag = F.coalesce(F.col(between), F.lit(False)) if between else F.lit(False)
    known = nodes.select(ID, flag.alias("between")).groupBy(ID).agg(F.count(F.lit(1)).alias("copies"), F.min("between").alias("between"))
    known.join(out, ID, "left").write.parquet(f"{folder}/nodes")
    known = spark.read.parquet(f"{folder}/nodes")
    total = known.agg(F.sum("out")).first()[0] or 1
    table = f"pagerank_links_{folder.rsplit('-', 1)[1]}"
    kinds = _store_links(known, links, table, f"{folder}/links")
    part = {kind: spark.table(table).where(F.col("kind") == kind) for kind in kinds}

    def passed_on(kind: str, scores: DataFrame) -> DataFrame:
        """What the scores send along the links of a kind."""
        sent = part[kind].join(scores.select(F.col(ID).alias(SRC), "score").hint("shuffle_hash"), SRC)
        return sent.select(F.col(DST).alias(ID), (F.col("share") * F.col("score")).alias("flow"))

    def into_between(scores: DataFrame) -> DataFrame:
        return passed_on("into", scores).groupBy(ID).agg((F.lit(base) + damping * F.sum("flow")).alias("score"))

    def flows(scores: DataFrame) -> DataFrame | None:
        """What flows into the nodes that are not between others, directly and through those that are."""
        found = [passed_on("direct", scores)] if "direct" in part else []
        if "from" in part:
            middle = (into_between(scores) if "into" in part else scores.limit(0)).withColumnRenamed(ID, SRC).hint("shuffle_hash")
            sent = part["from"].join(middle, SRC, "left")
            found.append(sent.select(F.col(DST).alias(ID), (F.col("share") * F.coalesce("score", F.lit(base))).alias("flow")))
        return reduce(DataFrame.unionByName, found).groupBy(ID).agg(F.sum("flow").alias("flow")) if found else None

    # Each round's result and how far it is from its start, for the last three rounds.
    guess = F.lit(base) + F.lit(damping / total) * F.coalesce("out", F.lit(0))
    state = known.where(~F.col("between")).select(ID, *[guess.alias(f"r{i}") for i in range(3)], *[F.lit(0.0).alias(f"d{i}") for i in range(3)])
    blend = [0.0, 0.0]
    for round_no in range(1, max_rounds + 1):
        start = F.col("r0") - blend[0] * (F.col("r0") - F.col("r1")) - blend[1] * (F.col("r0") - F.col("r2"))
        state = state.withColumn("start", start)
        flow = flows(state.select(ID, F.col("start").alias("score")))
        fresh = state.withColumn("flow", F.lit(0.0)) if flow is None else state.join(flow, ID, "left")
        fresh = fresh.withColumn("new", F.lit(base) + damping * F.coalesce("flow", F.lit(0.0)))
        fresh = fresh.select(ID, F.col("new").alias("r0"), F.col("r0").alias("r1"), F.col("r1").alias("r2"),
                             (F.col("new") - F.col("start")).alias("d0"), F.col("d0").alias("d1"), F.col("d1").alias("d2"))
        off, *steps = (F.col("d0") / F.col("r0"), *((F.col("d0") - F.col(f"d{i}")) / F.col("r0") for i in (1, 2)))
        sums = {f"{i}{j}": F.sum(steps[i] * right) for i in range(2) for j, right in enumerate([*steps, off])}
        stats = Observation()
        fresh.observe(stats, F.max(F.abs(off)).alias("change"), *[c.alias(name) for name, c in sums.items()]).write.parquet(f"{folder}/{round_no}")
        state = spark.read.parquet(f"{folder}/{round_no}")
        if (stats.get["change"] or 0.0) < tolerance:
            break
        blend = _mixing(stats.get, min(round_no - 1, 2) if round_no < 100 else 0)  # the plain iteration always converges
    else:
        raise RuntimeError(f"PageRank had not converged after {max_rounds} rounds")
    scores = state.select(ID, F.col("r0").alias("score"))
    if "into" in part:
        scores = scores.unionByName(into_between(scores))
    known.join(scores, known[ID].eqNullSafe(scores[ID]), "left").select(
        known[ID], "copies", "out", F.coalesce("score", F.lit(base)).alias("score")).write.parquet(f"{folder}/scores")
    spark.sql(f"DROP TABLE {table}")
    scores = spark.read.parquet(f"{folder}/scores")
    dangling = scores.where(F.col("out").isNull()).agg(F.sum(F.col("score") * F.col("copies"))).first()[0] or 0.0
    score = F.col("score") * F.lit((1 - damping) / (1 - damping - damping * dangling))
    return scores.select(ID, F.explode(F.array_repeat(score, F.col("copies").cast("int"))).alias("score"))


def _store_links(known: DataFrame, links: DataFrame, table: str, path: str) -> set[str]:
    """Store the links between known nodes in buckets by source, with the share of its score that each carries.

    Their `kind` tells whether they lead `into` a node between others, `from` one, or neither (`direct`). Returns the kinds there are.
    """
    spark = known.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = known.select(F.col(ID).alias(DST), F.col("between").alias("_to"))
    source = known.select(F.col(ID).alias(SRC), F.col("between").alias("_from"), (F.col("copies") / F.col("out")).alias("share"))
    kind = F.when(F.col("_from"), "from").when(F.col("_to"), "into").otherwise("direct")
    placed = links.select(SRC, DST).join(target, DST).repartition(buckets, SRC).join(source.hint("shuffle_hash"), SRC)
    seen = Observation()
    placed.withColumn("kind", kind).observe(
        seen, F.count_if(F.col("_from") & F.col("_to")).alias("inside"), *[F.count_if(F.col("kind") == k).alias(k) for k in ("from", "into", "direct")]
    ).drop("_from", "_to").write.partitionBy("kind").bucketBy(buckets, SRC).option("path", path).saveAsTable(table)
    if seen.get["inside"]:
        raise ValueError(f"{seen.get['inside']} links join two nodes that are said to lie between others")
    return {k for k in ("from", "into", "direct") if seen.get[k]}


def _mixing(sums: dict, depth: int) -> list[float]:
    """How far to go back towards the results of the last `depth` rounds before the newest.

    The blend whose distance to its own next round is least, were the iteration to go on as it did (Anderson
    acceleration). Weighted by score, as is the tolerance. Depth 0 starts from the newest result.
    """
    left = np.array([[sums[f"{i}{j}"] for j in range(depth)] for i in range(depth)], dtype=float).reshape(depth, depth)
    right = np.array([sums[f"{i}2"] for i in range(depth)], dtype=float)
    found = np.linalg.lstsq(left, right, rcond=1e-12)[0] if depth else []
    return [*map(float, found), 0.0, 0.0][:2]
