"""Label vectors, SVD, nearest neighbours and HDBSCAN against brute-force NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from platterflow import jobs
from platterflow.clustering import vectors as vectors_module
from platterflow.clustering.hdbscan import core_distances, hdbscan, merge_piece, merge_tree, prim_tree, spanning_tree, topmost_chosen
from platterflow.clustering.neighbours import k_nearest, pairwise_distances
from platterflow.clustering.svd import TruncatedSVD
from platterflow.clustering.vectors import l2_normalize, label_feature_pivot
from platterflow.plans.labels import LabelSpace


def dense(df, key="label_name"):
    pdf = df.toPandas()
    keys = sorted(pdf[key].unique())
    feats = sorted(pdf["feature"].unique(), key=lambda f: (f is not None, f or ""))
    ki = {k: i for i, k in enumerate(keys)}
    fi = {f: i for i, f in enumerate(feats)}
    x = np.zeros((len(keys), len(feats)))
    for k, f, v in zip(pdf[key], pdf["feature"], pdf["value"], strict=True):
        x[ki[k], fi[f]] += v
    return keys, x


def test_l2_normalize_hand_case(spark):
    df = spark.createDataFrame(
        [("a", "f1", 3.0), ("a", "f2", 4.0), ("z", "f1", 0.0)], "label_name string, feature string, value double"
    )
    got = {(r.label_name, r.feature): r.value for r in l2_normalize(df).collect()}
    assert got == {("a", "f1"): 0.6, ("a", "f2"): 0.8, ("z", "f1"): 0.0}


def test_coordinates_come_in_the_order_of_the_components(spark):
    rows = [("a", "f1", 3.0), ("a", "f2", 1.0), ("b", "f2", 2.0)]
    svd = TruncatedSVD(spark.createDataFrame(rows, "label_name string, feature string, value double"))
    points = {r.label_name: r.vec for r in svd.points().collect()}
    np.testing.assert_allclose([points["a"], points["b"]], np.array([[3.0, 1.0], [0.0, 2.0]]) @ svd.components)
    assert {(r.label_name, r.component): r.value for r in svd.embedding().collect()} == {
        (name, k + 1): value for name, vec in points.items() for k, value in enumerate(vec)
    }


def test_svd_matches_numpy(spark, sf01):
    normalized = jobs.label_vectors_normalized(spark, sf01)
    keys, x = dense(normalized)
    svd = TruncatedSVD(normalized)
    want = np.linalg.svd(x, compute_uv=False)[: svd.rank]
    assert svd.rank == min(50, *x.shape)
    np.testing.assert_allclose(svd.singular_values, want, rtol=1e-6, atol=1e-9)
    emb = svd.embedding().toPandas().pivot(index="label_name", columns="component", values="value").loc[keys]
    got_d = pairwise_distances(emb.to_numpy(), emb.to_numpy())
    _, _, vt = np.linalg.svd(x, full_matrices=False)
    proj = x @ vt[: svd.rank].T
    np.testing.assert_allclose(got_d, pairwise_distances(proj, proj), rtol=1e-6, atol=1e-7)


def test_svd_rank_is_clamped_to_features(spark):
    rows = [(f"l{i}", f"f{j}", float((i * 7 + j * 3) % 5 + 1)) for i in range(9) for j in range(3)]
    df = spark.createDataFrame(rows, "label_name string, feature string, value double")
    svd = TruncatedSVD(df)
    assert svd.rank == 3
    keys, x = dense(df)
    np.testing.assert_allclose(svd.singular_values, np.linalg.svd(x, compute_uv=False), rtol=1e-9)


def test_pivot_is_dense_form_of_vectors(spark, sf01):
    vectors = jobs.label_feature_vectors(spark, sf01)
    keys, x = dense(vectors)
    wide = label_feature_pivot(vectors).toPandas().set_index("label_name").loc[keys]
    assert wide.to_numpy().sum() == x.sum()
    assert (wide.to_numpy() != 0).sum() == (x != 0).sum()


def _random_points(spark, n, dims, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dims)).round(3)
    rows = [(int(i), [float(v) for v in x[i]]) for i in range(n)]
    return x, spark.createDataFrame(rows, "key long, vec array<double>")


@pytest.mark.parametrize("block_size", [7, 1000])
def test_k_nearest_matches_brute_force(spark, block_size):
    x, points = _random_points(spark, 60, 4, 1)
    got = k_nearest(points, 5, key_type="long", block_size=block_size).toPandas()
    d = pairwise_distances(x, x)
    np.fill_diagonal(d, np.inf)
    for key, grp in got.groupby("key"):
        want = np.sort(d[key])[:5]
        np.testing.assert_allclose(np.sort(grp["distance"].to_numpy()), want, rtol=1e-12)
        assert key not in set(grp["neighbour"])
    assert len(got) == 60 * 5


def test_pivot_makes_few_labels_at_a_time(monkeypatch):
    monkeypatch.setattr(vectors_module, "CELLS_AT_ONCE", 8)
    rows = pd.DataFrame({"label_name": list("aabbccdde"), "feature": list("xyxyxyxyx"), "value": range(1, 10)})
    # The rows of label b are in two batches.
    wide = list(vectors_module._pivot_partition(["w", "x", "y", "z"])(iter([rows[:3], rows[3:]])))
    assert max(len(part) for part in wide) <= 2
    whole = pd.concat(wide)
    assert whole["label_name"].tolist() == list("abcde")
    assert whole[["w", "x", "y", "z"]].to_numpy().tolist() == [[0, 1, 2, 0], [0, 3, 4, 0], [0, 5, 6, 0], [0, 7, 8, 0], [0, 9, 0, 0]]


def test_rounds_of_a_spanning_tree_do_not_inflate_its_estimated_size(spark):
    rng = np.random.default_rng(5)
    points = [(i, x.tolist(), 0.0) for i, x in enumerate(rng.normal(size=(120, 3)))]
    with_core = spark.createDataFrame(points, "key long, vec array<double>, core double")
    tree = spanning_tree(with_core, 4, 30)
    assert tree.count() == 119
    # Planning time grows with the digits of this number.
    assert tree._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**9


def test_spanning_tree_weight_matches_full_prim(spark):
    x, points = _random_points(spark, 45, 3, 2)
    with_core = core_distances(points, 5, block_size=6)
    tree = spanning_tree(with_core, blocks=8).toPandas()
    core = with_core.toPandas().set_index("key").loc[range(45), "core"].to_numpy()
    mreach = np.maximum(pairwise_distances(x, x), np.maximum(core[:, None], core[None, :]))
    _, _, w = prim_tree(mreach)
    assert len(tree) == 44
    np.testing.assert_allclose(tree["w"].sum(), w.sum(), rtol=1e-12)


def test_hdbscan_planted_groups_and_far_point(spark):
    rng = np.random.default_rng(3)
    pts = [rng.uniform(0, 0.1, 2) for _ in range(8)] + [rng.uniform(0, 0.1, 2) + 10 for _ in range(8)]
    pts.append(np.array([1000.0, 1000.0]))
    rows = [(f"p{i:02d}", [float(v) for v in p]) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "label_name string, vec array<double>")
    got = {r.label_name: r.cluster for r in hdbscan(df, block_size=5).collect()}
    assert got["p16"] == -1
    assert {got[f"p{i:02d}"] for i in range(8)} == {0}
    assert {got[f"p{i:02d}"] for i in range(8, 16)} == {1}


def test_hdbscan_too_few_points_are_noise(spark):
    df = spark.createDataFrame([(f"p{i}", [float(i)]) for i in range(4)], "label_name string, vec array<double>")
    assert {r.cluster for r in hdbscan(df).collect()} == {-1}


def test_hdbscan_single_cluster_allowed(spark):
    rng = np.random.default_rng(4)
    rows = [(f"p{i:02d}", [float(v) for v in rng.normal(size=2)]) for i in range(30)]
    df = spark.createDataFrame(rows, "label_name string, vec array<double>")
    clusters = {r.cluster for r in hdbscan(df).collect()}
    assert clusters <= {-1, 0}
    assert 0 in clusters


def test_hdbscan_does_not_depend_on_blocking(spark):
    rng = np.random.default_rng(5)
    centres = [(0, 0), (5, 5), (0, 8)]
    pts = [np.array(c) + rng.normal(scale=0.4, size=2) for c in centres for _ in range(12)]
    rows = [(f"p{i:02d}", [float(v) for v in p]) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "label_name string, vec array<double>")
    one = {r.label_name: r.cluster for r in hdbscan(df, block_size=1000).collect()}
    many = {r.label_name: r.cluster for r in hdbscan(df, block_size=5).collect()}
    assert one == many
    assert len(set(one.values()) - {-1}) == 3


def test_label_clusters_summary_is_consistent(spark, sf01):
    clusters = jobs.label_clusters(spark, sf01).toPandas()
    vectors = jobs.label_feature_vectors(spark, sf01)
    assert set(clusters["label_name"]) == {r[0] for r in vectors.select("label_name").distinct().collect()}
    found = clusters.loc[clusters.cluster >= 0, "cluster"]
    assert sorted(found.unique()) == list(range(found.nunique()))


def test_nearest_neighbours_are_symmetric_distances(spark, sf01):
    nn = jobs.label_nearest_neighbours(spark, sf01).toPandas()
    assert (nn["label_name"] != nn["neighbour"]).all()
    d = {(a, b): x for a, b, x in zip(nn.label_name, nn.neighbour, nn.distance, strict=True)}
    for (a, b), x in d.items():
        if (b, a) in d:
            assert abs(d[(b, a)] - x) <= 1e-9
    assert nn.groupby("label_name")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1))).all()


def test_feature_vectors_sum_to_profiled_releases(spark, sf01):
    vectors = jobs.label_feature_vectors(spark, sf01)
    profiles = jobs.release_profiles(spark, sf01)
    sums = {r[0]: r[1] for r in vectors.groupBy("label_name").agg(F.sum("value")).collect()}
    counts = {r[0]: r[1] for r in profiles.groupBy("label_name").count().collect()}
    assert sums == counts


def test_solver_restarts_on_wide_matrices(spark, monkeypatch):
    monkeypatch.setattr("platterflow.clustering.svd.MAX_BLOCKS", 3)
    rng = np.random.default_rng(8)
    x = rng.normal(size=(90, 70)) * 0.8 ** np.arange(70)
    rows = [(f"l{i}", f"f{j:02d}", float(x[i, j])) for i in range(90) for j in range(70)]
    svd = TruncatedSVD(spark.createDataFrame(rows, "label_name string, feature string, value double"), rank=4)
    _, want, vt = np.linalg.svd(x)
    np.testing.assert_allclose(svd.singular_values, want[:4], rtol=1e-9)
    np.testing.assert_allclose(np.abs(np.sum(svd.components * vt[:4].T, axis=0)), 1, rtol=1e-9)


def split_from_the_top(nodes, edges, smallest, birth=0.0):
    """Excess of mass and clusters of a tree, by cutting its heaviest edge again and again."""
    own, rest, below = 0.0, set(nodes), None
    for i in range(len(edges) - 1, -1, -1):
        w, u, v = edges[i]
        if u not in rest:
            continue
        inside = [e for e in edges[:i] if e[1] in rest]
        side = {u}
        while grown := {n for e in inside for n in e[1:] if (e[1] in side) != (e[2] in side)} - side:
            side |= grown
        sides = sorted([side, rest - side], key=len)
        if len(sides[0]) >= smallest:
            own += len(rest) * (1 / w - birth)
            below = [split_from_the_top(s, [e for e in inside if e[1] in s], smallest, 1 / w) for s in sides]
            break
        fallen = sides[0] if len(sides[1]) >= smallest else rest
        own += len(fallen) * (1 / w - birth)
        rest = rest - fallen
        if not rest:
            break
    if below is None or own >= sum(mass for mass, _ in below):
        return own, {frozenset(nodes)}
    return sum(mass for mass, _ in below), set().union(*(found for _, found in below))


def random_tree(seed, n=70):
    rng = np.random.default_rng(seed)
    return sorted((float(rng.integers(1, 1000)) + i / 1000, int(rng.integers(max(0, i - 6), i)), i) for i in range(1, n))


def test_merging_matches_cutting_from_the_top():
    for seed in range(40):
        edges = random_tree(seed)
        table = pd.DataFrame(edges, columns=["w", "a", "b"]).assign(rank=range(len(edges)))
        for end in "ab":
            table = table.assign(**{f"{end}_{field}": None for field in ("size", "cluster", "mass", "endless", "below")})
        merged = merge_piece(table, 5, last=True)
        clusters = merged[merged["closed"].notna()].set_index("closed")
        got = {}
        for point, cluster in merged.loc[merged["old"].notna(), ["old", "entered"]].itertuples(index=False):
            top = None
            while not pd.isna(cluster):
                top = cluster if clusters.chosen[cluster] else top
                cluster = clusters.parent[cluster]
            got.setdefault(top, set()).add(point)
        got.pop(None, None)
        assert set(map(frozenset, got.values())) == {found for found in split_from_the_top(range(70), edges, 5)[1]}


def test_merging_in_batches_changes_nothing(spark):
    tree = spark.createDataFrame(random_tree(1), "w double, u long, v long")
    points = spark.range(70).withColumnRenamed("id", "key")
    found = []
    for batch_edges in (1000, 40):
        entered, clusters = merge_tree(points, tree, 5, batch_edges)
        found.append(sorted(map(tuple, entered.join(topmost_chosen(clusters), "entered", "left").select("key", "top").collect())))
    assert found[0] == found[1]


def test_highest_chosen_cluster_in_one_task_and_in_rounds(spark):
    rows = [(9, None, False), (7, 9, True), (6, 7, False), (5, 6, True), (3, 9, False), (2, 3, True)]
    clusters = spark.createDataFrame(rows, "closed long, parent long, chosen boolean")
    want = [(2, 2), (3, None), (5, 7), (6, 7), (7, 7), (9, None)]
    for batch_clusters in (10, 0):
        assert sorted(tuple(r) for r in topmost_chosen(clusters, batch_clusters).collect()) == want


def test_root_cluster_keeps_all_its_points(spark):
    rows = [(f"p{i:02d}", [float(i)]) for i in range(9)] + [("q", [30.0])]
    df = spark.createDataFrame(rows, "label_name string, vec array<double>")
    assert {r.cluster for r in hdbscan(df).collect()} == {0}


def test_equal_points_form_clusters(spark):
    rows = [(f"p{i:02d}", [float(i // 7), 0.0]) for i in range(14)]
    df = spark.createDataFrame(rows, "label_name string, vec array<double>")
    assert [r.cluster for r in hdbscan(df).orderBy("label_name").collect()] == [0] * 7 + [1] * 7


def test_cluster_style_profile_laws(spark, sf01):
    profile = jobs.label_cluster_style_profile(spark, sf01).toPandas()
    clusters = jobs.label_clusters(spark, sf01).toPandas()
    assert set(profile["cluster"]) == set(clusters["cluster"])
    for cluster, grp in profile.groupby("cluster"):
        assert abs(grp["share"].sum() - 1.0) < 1e-9
        ranks = sorted(grp["rank"].unique())
        assert ranks == list(range(1, len(ranks) + 1))
        top = grp.loc[grp["rank"] == 1, "releases"]
        assert (top == grp["releases"].max()).all()
        assert grp["labels"].max() <= (clusters["cluster"] == cluster).sum()
    summary = jobs.label_cluster_summary(spark, sf01).first()
    assert summary.noise == (clusters["cluster"] == -1).sum()
    assert summary.clusters == clusters.loc[clusters["cluster"] >= 0, "cluster"].nunique()


def test_wide_label_table_can_be_saved(spark, sf01, tmp_path):
    wide = jobs.label_feature_pivot(spark, sf01)
    wide.write.parquet(str(tmp_path / "wide"))
    saved = spark.read.parquet(str(tmp_path / "wide"))
    assert saved.count() == wide.count()
    names = [name.lower() for name in saved.columns]
    assert len(set(names)) == len(names)


def test_no_labels_give_no_clusters(spark):
    profiles = spark.createDataFrame([], "label_name string, style string, genre string, count long")
    space = LabelSpace.from_profiles(profiles)
    assert space.clusters().count() == 0
    assert space.svd.singular_value_table().count() == 0
