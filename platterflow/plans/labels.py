"""Label similarity: from label profiles to vectors, an SVD embedding, neighbours and clusters.

Labels are described by how many of their profiled releases fall in each
``style|genre`` feature.  The vectors are scaled to unit length, reduced to
their top 50 uncentred singular directions, and clustered with HDBSCAN
(Euclidean, minimum cluster size 5, a single cluster allowed, -1 for noise).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platterflow.clustering.hdbscan import NOISE, hdbscan
from platterflow.clustering.neighbours import k_nearest
from platterflow.clustering.svd import DEFAULT_RANK, TruncatedSVD
from platterflow.clustering.vectors import l2_normalize, label_feature_vectors
from platterflow.session import shared_dir

MIN_CLUSTER_SIZE = 5
NEIGHBOURS = 5


@dataclass
class LabelSpace:
    """Everything derived from one set of label profiles, computed once per run."""

    vectors: DataFrame  # label_name, feature, value (bigint)
    normalized: DataFrame  # label_name, feature, value (double)
    svd: TruncatedSVD

    @classmethod
    def from_profiles(cls, label_profiles: DataFrame, rank: int = DEFAULT_RANK) -> LabelSpace:
        shared_dir(label_profiles.sparkSession)
        vectors = label_feature_vectors(label_profiles).checkpoint()
        normalized = l2_normalize(vectors)
        return cls(vectors, normalized, TruncatedSVD(normalized, rank=rank))

    def embedding(self) -> DataFrame:
        return self.svd.embedding()

    def points(self) -> DataFrame:
        return self.svd.points()

    def nearest(self, k: int = NEIGHBOURS) -> DataFrame:
        pts = self.points().select(F.col("label_name").alias("key"), "vec")
        return k_nearest(pts, k).select(
            F.col("key").alias("label_name"), "neighbour", F.col("rank").cast("int"), "distance"
        )

    def clusters(self, min_cluster_size: int = MIN_CLUSTER_SIZE) -> DataFrame:
        return hdbscan(self.points(), key="label_name", min_cluster_size=min_cluster_size)


def cluster_summary(clusters: DataFrame) -> DataFrame:
    """Number of clusters (noise excluded) and number of noise labels."""
    c = F.col("cluster")
    return clusters.agg(
        F.count_distinct(F.when(c >= 0, c)).alias("clusters"),
        F.count_if(c == NOISE).alias("noise"),
    )


def drop_noise(clusters: DataFrame) -> DataFrame:
    """Clustered labels only, ordered by cluster."""
    return clusters.where(F.col("cluster") > NOISE).orderBy("cluster", "label_name")


def cluster_style_profile(clusters: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per (cluster, feature): labels with it, their summed releases, share of the cluster's
    releases and a dense rank by releases (1 = largest).  Noise is cluster -1."""
    per_feature = (
        clusters.join(vectors, "label_name")
        .groupBy("cluster", "feature")
        .agg(F.count("*").alias("labels"), F.sum("value").alias("releases"))
    )
    in_cluster = Window.partitionBy("cluster")
    return per_feature.select(
        "cluster",
        "feature",
        "labels",
        "releases",
        (F.col("releases") / F.sum("releases").over(in_cluster)).alias("share"),
        F.dense_rank().over(in_cluster.orderBy(F.desc("releases"))).alias("rank"),
    )
