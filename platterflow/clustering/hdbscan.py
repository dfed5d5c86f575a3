"""HDBSCAN over keyed vectors (Campello, Moulavi and Sander 2013; McInnes and Healy 2017).

Spark steps:

1. Core distance of each point: distance to its ``min_samples``-th nearest
   other point (the farthest one when there are fewer), from the block-pair
   nearest-neighbour job.
2. Per block pair, a pandas task builds the minimum spanning tree of the
   edges between the two blocks (or inside the one) under mutual
   reachability ``max(core(a), core(b), d(a, b))`` (Prim's algorithm on the
   dense pair matrix).  Every edge of the full graph missing from this union
   is bridged inside its own pair by edges no heavier, so the union holds a
   minimum spanning tree of the whole graph.
3. ``spanning_forest`` cuts the union down to that tree by Borůvka's rounds:
   joins and grouped minima, until one task can hold the remaining edges.
4. The tree's edges are merged from the lightest to the heaviest, in batches
   of at most ``BATCH_EDGES``.  The edges of a batch fall into pieces that do
   not touch, and each piece is one task.  A piece needs only a few numbers of
   every part merged before, so no task holds more than one batch.
5. A cluster is chosen by excess of mass as soon as it is complete; a point
   belongs to the topmost chosen cluster above it.  The root may be chosen.
6. Clusters are numbered by their smallest key; -1 is noise.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterflow.clustering.neighbours import (
    DEFAULT_BLOCK_SIZE,
    assign_blocks,
    block_count,
    k_nearest,
    pair_distances,
    per_block_pair,
)
from platterflow.operators.numbering import number_in_order
from platterflow.session import shared_dir, ship_package
from platterflow.sources.stages import saved

NOISE = -1
DEFAULT_MIN_CLUSTER_SIZE = 5
# Tree edges merged in one batch, and so the most that one task holds.
BATCH_EDGES = 500_000

# What later merges need to know of a part: its size, its open cluster with the summed densities
# at which points joined it (``endless`` counts those at distance 0), and the best result below it.
STATE = "size long, cluster long, mass double, endless long, below double"
# One row per part merged in a batch (where it went) or per finished cluster.
MERGED = f"old long, part long, entered long, {STATE}, closed long, parent long, chosen boolean"


def core_distances(points: DataFrame, min_samples: int, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(key, core): distance to the ``min_samples``-th nearest other point, or the farthest."""
    knn = k_nearest(points, min_samples, key_type="long", block_size=block_size)
    cores = knn.groupBy("key").agg(F.max("distance").alias("core"))
    return points.join(cores, "key", "left").select("key", "vec", F.coalesce("core", F.lit(0.0)).alias("core"))


def prim_tree(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree of a dense symmetric weight matrix: (from, to, weight)."""
    m = weights.shape[0]
    if m < 2:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    in_tree = np.zeros(m, bool)
    best = np.full(m, np.inf)
    link = np.zeros(m, int)
    frm, to, w = [], [], []
    current = 0
    in_tree[0] = True
    for _ in range(m - 1):
        row = weights[current]
        closer = (~in_tree) & (row < best)
        best[closer] = row[closer]
        link[closer] = current
        cand = np.where(in_tree, np.inf, best)
        nxt = int(np.argmin(cand))
        frm.append(link[nxt])
        to.append(nxt)
        w.append(best[nxt])
        in_tree[nxt] = True
        current = nxt
    return np.array(frm), np.array(to), np.array(w)


def _pair_tree_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    keys, dist = pair_distances(pdf)
    core = pdf["core"].to_numpy(dtype=float)
    frm, to, w = prim_tree(np.maximum(dist, np.maximum(core[:, None], core[None, :])))
    u, v = keys[frm], keys[to]
    edges = pd.DataFrame({"u": np.minimum(u, v), "v": np.maximum(u, v), "w": w})
    return edges[np.isfinite(w)]  # a pair with an empty block has no edges


# One row per edge of the forest (u, v, w) or per part and the one that it went into (part, up).
FOREST = "u long, v long, w double, part long, up long"


def _forest_kernel(edges: pd.DataFrame) -> pd.DataFrame:
    """Spanning forest of the edges between parts ``a`` and ``b``, lightest first."""
    edges = edges.sort_values(["w", "u", "v"])
    leads = {part: part for part in pd.unique(edges[["a", "b"]].to_numpy().ravel()).tolist()}

    def lead(part):
        while leads[part] != part:
            leads[part] = part = leads[leads[part]]
        return part

    kept = np.zeros(len(edges), bool)
    for i, (a, b) in enumerate(zip(edges["a"].tolist(), edges["b"].tolist())):
        a, b = lead(a), lead(b)
        if a != b:
            leads[max(a, b)] = min(a, b)
            kept[i] = True
    moves = pd.DataFrame({"part": list(leads), "up": [lead(part) for part in leads]})
    table = pd.concat([edges.loc[kept, ["u", "v", "w"]], moves])
    return table.astype({name: "Int64" for name in ("u", "v", "part", "up")})


def spanning_forest(edges: DataFrame, batch_edges: int = BATCH_EDGES) -> tuple[DataFrame, DataFrame]:
    """Minimum spanning forest (u, v, w) of ``edges`` and the tree (node, part) of every node.

    In each round every part takes its lightest edge to another part, and parts that are linked
    this way become one.  At least half of the parts vanish per round.  One task finishes the
    last ``batch_edges`` edges.
    """
    live = saved(edges.select("u", "v", "w", F.col("u").alias("a"), F.col("v").alias("b")), "live-edges")
    members = live.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("part", F.col("node"))
    forest = live.select("u", "v", "w").limit(0)

    def moved(parts: DataFrame, up: DataFrame) -> DataFrame:
        return parts.join(up, "part", "left").select("node", F.coalesce("up", "part").alias("part"))

    while live.count() > batch_edges:
        ways = F.explode(F.array(F.struct(F.col("a").alias("part"), F.col("b").alias("other")),
                                 F.struct(F.col("b").alias("part"), F.col("a").alias("other"))))
        picks = saved(
            live.select("w", "u", "v", ways.alias("way"))
            .groupBy("way.part").agg(F.min(F.struct("w", "u", "v", "way.other")).alias("edge"))
            .select("part", "edge.*"),
            "lightest-edges",
        )
        forest = forest.unionByName(picks.select("u", "v", "w").distinct())
        back = picks.select(F.col("part").alias("other"), F.col("other").alias("back"))
        # Two parts that picked each other would form a circle; the smaller one is the root.
        is_root = (F.col("back") == F.col("part")) & (F.col("part") < F.col("other"))
        up = saved(picks.join(back, "other").select("part", F.when(is_root, F.col("part")).otherwise(F.col("other")).alias("up")), "parts")
        while True:
            above = up.select(F.col("part").alias("up"), F.col("up").alias("top"))
            further = saved(
                up.join(above, "up").select("part", F.col("top").alias("up"), (F.col("top") != F.col("up")).alias("moved")), "parts"
            )
            up = further.select("part", "up")
            if further.where("moved").isEmpty():
                break
        members = saved(moved(members, up), "members")
        live = saved(
            live.join(up.select(F.col("part").alias("a"), F.col("up").alias("new_a")), "a")
            .join(up.select(F.col("part").alias("b"), F.col("up").alias("new_b")), "b")
            .where("new_a != new_b")
            .select("u", "v", "w", F.col("new_a").alias("a"), F.col("new_b").alias("b")),
            "live-edges",
        )
    rest = saved(live.withColumn("piece", F.lit(0)).groupBy("piece").applyInPandas(_forest_kernel, FOREST), "last-edges")
    forest = forest.unionByName(rest.where("part IS NULL").select("u", "v", "w"))
    return forest, moved(members, rest.where("part IS NOT NULL").select("part", "up"))


def spanning_tree(points: DataFrame, blocks: int, batch_edges: int = BATCH_EDGES) -> DataFrame:
    """Minimum spanning tree (u, v, w) of the mutual reachability graph of ``points``
    (columns key, vec, core)."""
    edges = per_block_pair(assign_blocks(points, blocks), blocks, _pair_tree_kernel, "u long, v long, w double")
    # A single block's tree is already the whole one.
    return edges if blocks == 1 else spanning_forest(edges, batch_edges)[0]


class _Part:
    """A set of joined points while edges are merged, lightest first."""

    def __init__(self, size, cluster, mass, endless, below):
        self.size, self.cluster, self.mass, self.endless, self.below = size, cluster, mass, endless, below
        self.waiting = []  # parts of this batch whose points are in no cluster yet

    def take_in(self, points: int, density: float) -> None:
        if math.isinf(density):
            self.endless += points
        else:
            self.mass += points * density

    def close(self, density: float) -> tuple[float, bool]:
        """Best result of the cluster that ends here, and whether it is the cluster itself."""
        if math.isinf(density):
            own = 0.0
        elif self.endless:
            own = math.inf
        else:
            own = self.mass - self.size * density
        chosen = self.below is None or own >= self.below
        return (max(own, 0.0) if chosen else self.below), chosen


def _merge_kernel(min_cluster_size: int, last: bool):
    def kernel(edges: pd.DataFrame) -> pd.DataFrame:
        return merge_piece(edges, min_cluster_size, last)

    return kernel


def merge_piece(edges: pd.DataFrame, min_cluster_size: int, last: bool) -> pd.DataFrame:
    """Merge connected edges (rank, w, a, b and the states of both ends) in the order of their rank."""
    fields = [name.split()[0] for name in STATE.split(", ")]
    edges = edges.sort_values("rank")
    parts, leads, out = {}, {}, []
    for end in "ab":
        for key, *state in edges.drop_duplicates(end)[[end, *(f"{end}_{f}" for f in fields)]].itertuples(index=False):
            if key not in parts:
                size, cluster, mass, endless, below = (None if pd.isna(x) else x for x in state)
                parts[key] = _Part(int(size or 1), cluster, mass or 0.0, int(endless or 0), below)
                leads[key] = key
                if cluster is None:
                    parts[key].waiting.append(key)
    started, entered = list(parts), {}

    def lead(key):
        while leads[key] != key:
            leads[key] = key = leads[leads[key]]
        return key

    for rank, w, a, b in edges[["rank", "w", "a", "b"]].itertuples(index=False):
        density = 1 / w if w > 0 else math.inf
        a, b = lead(a), lead(b)
        big, small = (parts[a], parts[b]) if parts[a].size >= parts[b].size else (parts[b], parts[a])
        if small.size >= min_cluster_size:
            ends = [part.close(density) for part in (big, small)]
            out += [{"closed": part.cluster, "parent": rank, "chosen": chosen} for part, (_, chosen) in zip((big, small), ends)]
            joined = _Part(big.size + small.size, rank, 0.0, 0, ends[0][0] + ends[1][0])
            joined.take_in(joined.size, density)
        else:
            joined = _Part(big.size + small.size, big.cluster, big.mass, big.endless, big.below)
            joined.waiting = big.waiting + small.waiting
            if big.cluster is not None:
                joined.take_in(small.size, density)
            elif joined.size >= min_cluster_size:
                joined.cluster = rank
                joined.take_in(joined.size, density)
            if joined.cluster is not None:
                entered.update(dict.fromkeys(joined.waiting, joined.cluster))
                joined.waiting = []
        leads[b] = a
        parts[a] = joined
        del parts[b]
    if last:
        out += [{"closed": part.cluster, "chosen": part.close(0.0)[1]} for part in parts.values() if part.cluster is not None]
    for key in started:
        part = parts[lead(key)]
        out.append({"old": key, "part": lead(key), "entered": entered.get(key), **{f: getattr(part, f) for f in fields}})
    columns = [name.split()[0] for name in MERGED.split(", ")]
    table = pd.DataFrame(out, columns=columns)
    whole = [name for name in columns if name not in ("mass", "below", "chosen")]
    return table.astype(dict.fromkeys(whole, "Int64") | {"mass": float, "below": float, "chosen": "boolean"})


def merge_tree(points: DataFrame, tree: DataFrame, min_cluster_size: int, batch_edges: int) -> tuple[DataFrame, DataFrame]:
    """Condense a spanning tree: the cluster that each point (key) entered, and all clusters.

    Clusters come as (closed, parent, chosen), where ``chosen`` says that a cluster is worth more
    than everything chosen below it.
    """
    ranked, total = number_in_order(tree, ["w", "u", "v"], "rank")
    members = points.select("key", F.col("key").alias("part"), F.lit(None).cast("long").alias("entered"))
    fields = [name.split()[0] for name in STATE.split(", ")]
    states = points.sparkSession.createDataFrame([], f"part long, {STATE}")
    clusters = points.sparkSession.createDataFrame([], "closed long, parent long, chosen boolean")
    batches = math.ceil(total / batch_edges)
    for number in range(batches):
        last = number == batches - 1
        batch = ranked.where((F.col("rank") >= number * batch_edges) & (F.col("rank") < (number + 1) * batch_edges))
        for end, node in (("a", "u"), ("b", "v")):
            at = members.select(F.col("key").alias(node), F.col("part").alias(end))
            known = states.select(F.col("part").alias(end), *[F.col(f).alias(f"{end}_{f}") for f in fields])
            batch = batch.join(at, node).join(known, end, "left")
        if last:
            # The tree is connected, so its last edges are one piece.
            batch = batch.withColumn("piece", F.lit(0))
        else:
            batch = saved(batch, "batch-edges")
            pieces = spanning_forest(batch.select(F.col("a").alias("u"), F.col("b").alias("v"), "w"), batch_edges)[1]
            batch = batch.join(pieces.select(F.col("node").alias("a"), F.col("part").alias("piece")), "a")
        merged = saved(batch.groupBy("piece").applyInPandas(_merge_kernel(min_cluster_size, last), MERGED), "merged-parts")
        moves = merged.where("old IS NOT NULL")
        went = moves.select(F.col("old").alias("part"), F.col("part").alias("to"), F.col("entered").alias("now"))
        members = saved(
            members.join(went, "part", "left").select(
                "key", F.coalesce("to", "part").alias("part"), F.coalesce("entered", "now").alias("entered")
            ),
            "members",
        )
        untouched = states.join(went, "part", "left_anti")
        states = saved(untouched.unionByName(moves.select("part", *fields).dropDuplicates(["part"])), "part-states")
        clusters = clusters.unionByName(merged.where("closed IS NOT NULL").select("closed", "parent", "chosen"))
    return members.select("key", "entered"), clusters


def _topmost_kernel(clusters: pd.DataFrame) -> pd.DataFrame:
    """The highest chosen cluster of each; a parent has a larger number than the clusters in it."""
    tops: dict = {}
    for closed, parent, chosen in clusters.sort_values("closed", ascending=False).itertuples(index=False):
        higher = None if pd.isna(parent) else tops[parent]
        tops[closed] = higher if higher is not None else closed if chosen else None
    return pd.DataFrame({"entered": list(tops), "top": list(tops.values())}).astype("Int64")


def topmost_chosen(clusters: DataFrame, batch_clusters: int = BATCH_EDGES) -> DataFrame:
    """(entered, top): the highest chosen cluster at or above each cluster.

    One task looks up to ``batch_clusters`` clusters through.  For more, rounds of joins double the
    distance looked up.
    """
    if clusters.count() <= batch_clusters:
        whole = clusters.select("closed", "parent", "chosen", F.lit(0).alias("piece")).groupBy("piece")
        return whole.applyInPandas(lambda rows: _topmost_kernel(rows[["closed", "parent", "chosen"]]), "entered long, top long")
    paths = clusters.select(F.col("closed").alias("entered"), F.col("parent").alias("up"), F.when(F.col("chosen"), F.col("closed")).alias("top"))
    while not paths.where("up IS NOT NULL").isEmpty():
        above = paths.select(F.col("entered").alias("up"), F.col("up").alias("next"), F.col("top").alias("higher"))
        paths = saved(
            paths.join(above, "up", "left").select("entered", F.col("next").alias("up"), F.coalesce("higher", "top").alias("top")), "cluster-paths"
        )
    return paths.select("entered", "top")


def hdbscan(
    vectors: DataFrame,
    key: str = "label_name",
    min_cluster_size: int = DEFAULT_MIN_CLUSTER_SIZE,
    min_samples: int | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
    batch_edges: int = BATCH_EDGES,
) -> DataFrame:
    """(key, cluster) for every row of ``vectors`` (columns key, vec); -1 marks noise.

    Points are numbered in the order of their keys, so cluster numbers follow each
    cluster's smallest key.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    ship_package(spark)
    numbered, n = number_in_order(saved(vectors.select(F.col(key).alias("_name"), "vec"), "vectors"), ["_name"], "key")
    if n < max(min_cluster_size, 2):
        return numbered.select(F.col("_name").alias(key), F.lit(NOISE).alias("cluster"))
    points = saved(core_distances(numbered.select("key", "vec"), min_samples or min_cluster_size, block_size), "core-distances")
    tree = spanning_tree(points, block_count(n, block_size), batch_edges)
    members, clusters = merge_tree(points, tree, min_cluster_size, batch_edges)
    found = saved(members.join(topmost_chosen(clusters, batch_edges), "entered", "left").select("key", "top"), "chosen-clusters")
    firsts = found.where("top IS NOT NULL").groupBy("top").agg(F.min("key").alias("first"))
    order = number_in_order(firsts, ["first"], "cluster")[0].select("top", F.col("cluster").cast("int"))
    return (
        numbered.join(found, "key").join(order, "top", "left")
        .select(F.col("_name").alias(key), F.coalesce("cluster", F.lit(NOISE)).alias("cluster"))
    )
