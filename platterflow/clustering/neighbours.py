"""Exact nearest neighbours of keyed vectors by block pairs.

Points are hashed into B blocks of about ``block_size`` points.  Every point
is sent to the B block pairs that contain its block, and one pandas task per
pair computes the distances between the two blocks with NumPy.  A task emits
only each point's k nearest candidates, never all pairs, and a window keeps
the overall k nearest per point.  The O(n²) distance work is spread over
B(B+1)/2 tasks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterflow.session import ship_package

DEFAULT_BLOCK_SIZE = 1024
# Rows of one block compared at a time, so that their differences stay in the processor's cache.
DISTANCE_CHUNK = 16
# Most tasks that block pairs are dealt to.
PAIR_TASKS = 2000


def block_count(n: int, block_size: int = DEFAULT_BLOCK_SIZE) -> int:
    return max(1, math.ceil(n / block_size))


def assign_blocks(points: DataFrame, blocks: int, key: str = "key") -> DataFrame:
    """Add ``block``, a stable hash bucket of the key."""
    return points.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))


def to_block_pairs(points: DataFrame, blocks: int) -> DataFrame:
    """Replicate each point to every (low, high) block pair that contains its block."""
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    rep = points.select("*", other)
    return rep.withColumn("pair_lo", F.least("block", "_other")).withColumn(
        "pair_hi", F.greatest("block", "_other")
    ).drop("_other")


def per_block_pair(points: DataFrame, blocks: int, kernel: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``kernel`` over the points of each block pair.

    The pairs are dealt to a set number of tasks: they are small in bytes but long in work, and
    Spark would otherwise put them together by their bytes.
    """
    pairs = blocks * (blocks + 1) // 2
    paired = to_block_pairs(points, blocks).repartition(min(pairs, PAIR_TASKS), "pair_lo", "pair_hi")
    return paired.groupBy("pair_lo", "pair_hi").applyInPandas(kernel, schema)


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between rows of ``a`` and ``b`` from exact differences."""
    out = np.zeros((len(a), len(b)))
    columns = np.ascontiguousarray(b.T)
    for start in range(0, len(a), DISTANCE_CHUNK):
        rows, total = a[start:start + DISTANCE_CHUNK], out[start:start + DISTANCE_CHUNK]
        diff = np.empty_like(total)
        for k, column in enumerate(columns):
            np.subtract(rows[:, k, None], column, out=diff)
            np.multiply(diff, diff, out=diff)
            total += diff
    return np.sqrt(out, out=out)


def pair_distances(pdf: pd.DataFrame):
    """Keys and the distance matrix of one block pair; only entries across the two blocks
    (or within the one block, self excluded) are finite."""
    keys = pdf["key"].to_numpy()
    x = np.stack(pdf["vec"].to_numpy()).astype(float) if len(pdf) else np.zeros((0, 0))
    lo, hi = int(pdf["pair_lo"].iloc[0]), int(pdf["pair_hi"].iloc[0])
    if lo == hi:
        dist = pairwise_distances(x, x)
        np.fill_diagonal(dist, np.inf)
        return keys, dist
    low = pdf["block"].to_numpy() == lo
    across = pairwise_distances(x[low], x[~low])
    dist = np.full((len(x), len(x)), np.inf)
    dist[np.ix_(low, ~low)] = across
    dist[np.ix_(~low, low)] = across.T
    return keys, dist


def _knn_kernel(k: int):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        keys, dist = pair_distances(pdf)
        take = min(k, max(len(keys) - 1, 0))
        if take == 0:
            return pd.DataFrame({"key": [], "neighbour": [], "distance": []})
        nearest = np.argpartition(dist, take - 1, axis=1)[:, :take]
        rows = np.repeat(np.arange(len(keys)), take)
        cols = nearest.ravel()
        d = dist[rows, cols]
        ok = np.isfinite(d)
        return pd.DataFrame({"key": keys[rows[ok]], "neighbour": keys[cols[ok]], "distance": d[ok]})

    return kernel


def k_nearest(points: DataFrame, k: int, key_type: str = "string", block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(key, neighbour, distance, rank): each point's k nearest other points.

    ``points`` has columns ``key`` and ``vec`` (array<double>).  Among equal
    distances the smaller neighbour key ranks first.
    """
    ship_package(points.sparkSession)
    n = points.count()
    blocks = block_count(n, block_size)
    schema = f"key {key_type}, neighbour {key_type}, distance double"
    candidates = per_block_pair(assign_blocks(points.select("key", "vec"), blocks), blocks, _knn_kernel(k), schema)
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("distance", "neighbour"))
    )
    return ranked.where(F.col("rank") <= k)
