"""Truncated SVD of a sparse keyed matrix, without centring.

For an n x d matrix X held as (key, feature_idx, value) rows, the top right
singular vectors are the top eigenvectors of XᵀX.  They are found by block
Krylov iteration with restarts:

1. Spark multiplies a d x b block of directions by X and then by Xᵀ, in one
   pass over the rows.  Each task adds up its own rows and Spark sums the
   results as a tree, so no d x d matrix exists anywhere.
2. The driver makes the products orthogonal, solves the small problem inside
   their span and stops once every wanted vector is an eigenvector up to
   ``TOLERANCE``.  It holds at most ``MAX_BLOCKS`` blocks of d x b numbers.
3. Spark projects the rows: a join of the entries with the loadings of their
   features and sums per key, one for each component.

Singular values are the square roots of the eigenvalues.  Each component's
sign is fixed so its largest-magnitude loading is positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterflow.clustering.vectors import feature_index
from platterflow.session import shared_dir, ship_package

DEFAULT_RANK = 50
# Eigenvalues below this fraction of the largest are numerical zeros.
ZERO_EIGEN_RATIO = 1e-12
# Largest accepted residual of an eigenvector, as a fraction of the largest eigenvalue.
TOLERANCE = 1e-11
# Directions multiplied at a time beyond the wanted rank; they speed up convergence.
EXTRA_DIRECTIONS = 10
# Blocks kept before the search restarts from its best directions.
MAX_BLOCKS = 12
MAX_PASSES = 500


def _fix_signs(vectors: np.ndarray) -> np.ndarray:
    signs = np.sign(vectors[np.argmax(np.abs(vectors), axis=0), np.arange(vectors.shape[1])])
    signs[signs == 0] = 1.0
    return vectors * signs


def _partial_product(block: np.ndarray):
    def product(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(block)
        for rows in batches:
            if rows.empty:
                continue
            cols, values = np.concatenate(rows["cols"].to_numpy()), np.concatenate(rows["values"].to_numpy())
            row = np.repeat(np.arange(len(rows)), rows["cols"].map(len))
            for k in range(block.shape[1]):
                projected = np.bincount(row, values * block[cols, k])
                total[:, k] += np.bincount(cols, values * projected[row], minlength=len(block))
        yield pd.DataFrame({"total": [total.tobytes()]})

    return product


def gram_product(rows: DataFrame, block: np.ndarray) -> np.ndarray:
    """XᵀX times ``block``; ``rows`` has one row of X each, as arrays ``cols`` and ``values``."""
    partial = rows.mapInPandas(_partial_product(np.ascontiguousarray(block)), "total binary")
    total = partial.rdd.map(lambda part: np.frombuffer(part["total"])).treeReduce(np.add)
    return total.reshape(block.shape)


def _new_directions(block: np.ndarray, basis: np.ndarray, scale: float) -> np.ndarray:
    """Orthonormal directions of ``block`` that ``basis`` does not span yet."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
    directions, sizes, _ = np.linalg.svd(block, full_matrices=False)
    directions = directions[:, sizes > scale * ZERO_EIGEN_RATIO]
    directions = directions - basis @ (basis.T @ directions)
    return np.linalg.qr(directions)[0]


def top_singular(rows: DataFrame, d: int, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Top singular values (descending) and right singular vectors (d x rank)."""
    width = min(d, rank + EXTRA_DIRECTIONS)
    new = np.linalg.qr(np.random.default_rng(0).normal(size=(d, width)))[0]
    basis, images = np.zeros((d, 0)), np.zeros((d, 0))
    for _ in range(MAX_PASSES):
        image = gram_product(rows, new)
        basis, images = np.hstack([basis, new]), np.hstack([images, image])
        inner = basis.T @ images
        eigval, mix = np.linalg.eigh((inner + inner.T) / 2)
        eigval, mix = eigval[::-1], mix[:, ::-1]
        scale = max(eigval[0], np.finfo(float).tiny)
        vectors = basis @ mix[:, :rank]
        residual = np.linalg.norm(images @ mix[:, :rank] - vectors * eigval[:rank], axis=0).max()
        new = _new_directions(image, basis, scale)
        if residual <= TOLERANCE * scale or new.shape[1] == 0:
            kept = np.where(eigval[:rank] > scale * ZERO_EIGEN_RATIO, eigval[:rank], 0.0)
            return np.sqrt(kept), _fix_signs(vectors)
        if basis.shape[1] > (MAX_BLOCKS - 1) * width:
            basis, images = basis @ mix[:, : 2 * width], images @ mix[:, : 2 * width]
    raise RuntimeError(f"singular vectors did not settle in {MAX_PASSES} passes")


class TruncatedSVD:
    """Fit on a long (key, feature, value) table; exposes singular values and the embedding."""

    def __init__(self, vectors: DataFrame, key: str = "label_name", rank: int = DEFAULT_RANK):
        spark: SparkSession = vectors.sparkSession
        ship_package(spark)
        self.key = key
        features = feature_index(vectors)
        joined = vectors.join(features, vectors["feature"].eqNullSafe(features["feature"]), "left")
        self.entries = joined.select(key, F.col(key).alias("row_key"), "feature_idx", "value")
        counts = vectors.agg(F.count_distinct(key).alias("n"), F.count_distinct("feature").alias("d"),
                             F.max(F.col("feature").isNull().cast("int")).alias("null_feature")).first()
        self.n = int(counts["n"])
        self.d = int(counts["d"]) + int(counts["null_feature"] or 0)
        self.rank = max(0, min(rank, self.n, self.d))
        if self.rank == 0:
            self.singular_values = np.zeros(0)
            self.components = np.zeros((self.d, 0))
        else:
            shared_dir(spark)
            entry = F.collect_list(F.struct("feature_idx", F.col("value").cast("double").alias("value")))
            rows = self.entries.groupBy("row_key").agg(entry.alias("entries"))
            rows = rows.select(F.col("entries.feature_idx").alias("cols"), F.col("entries.value").alias("values")).checkpoint()
            self.singular_values, self.components = top_singular(rows, self.d, self.rank)
        loadings = pd.DataFrame({"feature_idx": np.arange(self.d, dtype="int32"), "loadings": list(self.components)})
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
        self.loadings = spark.createDataFrame(loadings, "feature_idx int, loadings array<double>")

    def singular_value_table(self) -> DataFrame:
        spark = self.entries.sparkSession
        data = [(k + 1, float(s)) for k, s in enumerate(self.singular_values)]
        return spark.createDataFrame(data, "component int, singular_value double")

    def points(self) -> DataFrame:
        """(key, vec): the key's coordinates on all right singular vectors, in order."""
        sums = [F.sum(F.col("value") * F.col("loadings")[k]) for k in range(self.rank)]
        return (
            self.entries.join(self.loadings, "feature_idx")
            .groupBy(self.key)
            .agg(F.array(*sums).cast("array<double>").alias("vec"))
        )

    def embedding(self) -> DataFrame:
        """One row per (key, component): the key's coordinate on that right singular vector."""
        rows = self.points().select(self.key, F.posexplode("vec").alias("component", "value"))
        return rows.withColumn("component", F.col("component") + 1)
