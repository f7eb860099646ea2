"""Test E8 lattice hashing against its definition and vector links against brute-force cosine similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopwise.llm import similar_vectors
from loopwise.llm.documents import read_table
from loopwise.llm.lattice import E8_ROOTS, tune_lattice_hash, nearest_points
from loopwise.llm.queries import near_duplicate_vectors
from loopwise.llm.similar_vectors import MAX_VECTORS_PER_PART, find_vector_components
from loopwise.llm.tiles import compare_within_groups
from loopwise.plans.workspace import create_local_df
from loopwise.session import using_settings
from tests.llm.corpus import find_connected_components, with_conflicting_columns

VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_pairs_with_cosine(
    rng: np.random.Generator, count: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    base = normalise_vectors(rng.standard_normal((count, 64)))
    noise = rng.standard_normal((count, 64))
    orthogonal = normalise_vectors(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


def cluster_by_brute_force(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.9
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(row.sum()) - 1, component_ids[n], component_ids[n] == n)
        for n, row in enumerate(adjacency)
    ]


def test_points_are_decoded_to_the_nearest_lattice_point():
    points = np.random.default_rng(1).uniform(-9, 9, (2_000, 8))
    nearest = nearest_points(points)
    assert len(E8_ROOTS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    # A point lies in a Voronoi cell if and only if no neighbouring lattice point is closer.
    assert ((points - nearest) @ E8_ROOTS.T <= 1).all()


@pytest.mark.parametrize("vectors", [10, 10**5, 10**8])
def test_lattice_hash_meets_recall_and_cell_size_bounds_at_any_scale(vectors):
    lattice = tune_lattice_hash(vectors, 0.9, 0.99, cell_size=256, probes=2)
    left_cells, right_cells = map(
        lattice.cells, generate_pairs_with_cosine(np.random.default_rng(2), 400, 0.9)
    )
    assert (
        (left_cells == right_cells[..., :1]) | (right_cells == left_cells[..., :1])
    ).any(axis=(1, 2)).mean() >= 0.96
    assert (
        left_cells[:200, None, :, 0] == left_cells[None, 200:, :, 0]
    ).mean() * vectors < 4 * 256


def test_near_duplicate_vectors_matches_brute_force(spark, sample_dir):
    vectors = np.array(
        [
            row.embedding
            for row in read_table(spark, sample_dir, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )
    assert sorted(
        map(tuple, near_duplicate_vectors(spark, sample_dir).collect())
    ) == cluster_by_brute_force(vectors)


def test_links_pairs_just_above_threshold_but_never_below(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate(
        [
            *generate_pairs_with_cosine(rng, 500, 0.900001),
            *generate_pairs_with_cosine(rng, 500, 0.899999),
        ]
    )
    result_df = find_vector_components(
        create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), cell_size=8
    ).sort("vec_id")
    link_counts = np.array([row.n_links for row in result_df.collect()])
    assert (
        link_counts.max() == 1
        and link_counts[:1_000].mean() >= 0.96
        and not link_counts[1_000:].any()
    )


def test_counts_each_link_once_when_cluster_spans_many_tiles(spark, as_if_huge):
    rng = np.random.default_rng(4)
    start, orthogonal = generate_pairs_with_cosine(rng, 1, 0)
    angles = np.linspace(0, 0.3, 6)[:, None]
    cluster = rng.standard_normal(64) + 0.05 * rng.standard_normal((250, 64))
    arc = np.cos(angles) * start + np.sin(angles) * orthogonal
    vectors = np.concatenate(
        [
            cluster,
            cluster[[0] * 150],
            3 * cluster[:5],
            arc,
            *generate_pairs_with_cosine(rng, 50, 0.5),
        ]
    )
    rng.shuffle(vectors)
    with using_settings(spark, {MAX_VECTORS_PER_PART.key: 32}):
        result_df = find_vector_components(
            create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
        )
    assert sorted(map(tuple, result_df.collect())) == cluster_by_brute_force(vectors)


def test_counts_each_link_once_in_clusters_of_varying_density(spark):
    rng = np.random.default_rng(5)
    # Two overlapping clusters, each with a dense core and sparse outer points well below the similarity threshold.
    noise_scales = np.concatenate([np.full(300, 0.01), np.linspace(0.01, 0.08, 100)])[
        :, None
    ]
    clusters = [
        centre + noise_scales * rng.standard_normal((400, 64))
        for centre in generate_pairs_with_cosine(rng, 1, 0.88)
    ]
    vectors = np.concatenate(
        [
            *clusters,
            clusters[0][[0] * 20],
            3 * clusters[1][:5],
            *generate_pairs_with_cosine(rng, 50, 0.5),
        ]
    )
    rng.shuffle(vectors)
    result_df = find_vector_components(
        create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA),
        recall=1 - 1e-9,
        cell_size=64,
    )
    assert sorted(map(tuple, result_df.collect())) == cluster_by_brute_force(vectors)


def test_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    comparison_counts = []

    def compare_spy(members_df, *args):
        pair_counts_df = members_df.groupBy("group").agg(
            (F.count_if("active") * F.count("*")).alias("pairs")
        )
        comparison_counts.append(pair_counts_df.agg(F.sum("pairs")).first()[0])
        return compare_within_groups(members_df, *args)

    monkeypatch.setattr(similar_vectors, "compare_within_groups", compare_spy)
    rng = np.random.default_rng(6)
    cluster = rng.standard_normal(64) + 0.1 * rng.standard_normal((6_000, 64))
    vectors = np.concatenate([cluster, rng.standard_normal((200, 64))])
    result_df = find_vector_components(
        create_local_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    expected = [
        (n, 5_999, 0, n == 0) if n < 6_000 else (n, 0, n, True)
        for n in range(len(vectors))
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
    assert sum(comparison_counts) < len(cluster) ** 2 / 10


def test_invalid_and_mismatched_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    unlinked_rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (20, [1.0]),
        (21, [1.0, 1.0, 0.0]),
        (22, [-1.0, -1.0]),
    ]
    linked_rows = [
        (30, [1.0, 1.0]),
        (30, [1.0, 1.0]),
        (31, [1e300, 1e300]),
        (32, [1e-300, 1e-300]),
    ]
    result_df = find_vector_components(
        with_conflicting_columns(
            create_local_df(spark, unlinked_rows + linked_rows, VECTOR_SCHEMA)
        )
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        [
            *[(vec_id, 0, vec_id, True) for vec_id, _ in unlinked_rows],
            *[(vec_id, 3, 30, vec_id == 30) for vec_id, _ in linked_rows],
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_vector_components(create_local_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )
