import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from starsift.functions.vectors import find_top_k_matches, with_centroid_similarity
from starsift.models.segments import cluster_products
from starsift.operators.co_reviews import co_reviewed_products
from starsift.operators.graph import connected_components
from starsift.operators.similarity import build_product_vectors
from starsift.operators.skew import tile_join_inputs
from starsift.operators.vocabulary import Thresholds
from starsift.plans import related_products
from tests import brute_force
from tests.builders import make_review, make_reviews_df
from tests.comparison import assert_rows


@pytest.mark.parametrize("prolific_above", [3, 25])
def test_co_review_counts_are_exact_with_high_volume_customers(spark, prolific_above):
    rng = random.Random(5)
    sizes = [120, 110, 60, 30, *rng.choices(range(1, 7), k=450)]
    assert sum(size > 3 for size in sizes) > 200
    baskets = [
        [str(parent) for parent in rng.sample(range(130), size)] for size in sizes
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    neighbors = defaultdict(list)
    for (parent, other), n in pair_counts.items():
        if n >= 2:
            neighbors[parent].append((-n, other))
    expected = [
        (parent, position, other, -n)
        for parent, candidates in neighbors.items()
        for position, (n, other) in enumerate(sorted(candidates)[:5], start=1)
    ]

    rows = [
        make_review(customer_id=str(customer), product_parent=parent)
        for customer, basket in enumerate(baskets)
        for parent in [*basket, basket[0], None]
    ]
    assert_rows(
        co_reviewed_products(make_reviews_df(spark, rows), 5, prolific_above), expected
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(2).sample(range(100, 400), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        *[(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)],
    ]
    components = [range(100, 400), [*range(500, 800), 999], [1, 2, 3]]
    labels = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_rows(
        labels,
        [(node, component[0]) for component in components for node in component[1:]],
    )


def compute_recall(
    matches: list[tuple], vectors: np.ndarray, groups: np.ndarray, k: int = 5
) -> float:
    """Validate ``(row, neighbor row, similarity)`` triples and return recall against the exact top k."""
    cosines = vectors @ vectors.T * (groups[:, None] == groups)
    np.fill_diagonal(cosines, 0)
    top_k = -np.sort(-cosines, axis=1)[:, :k]
    assert len({triple[:2] for triple in matches}) == len(matches)
    assert max(Counter(row for row, _, _ in matches).values()) <= k
    assert all(
        0 < score == pytest.approx(cosines[row, other]) for row, other, score in matches
    )
    return (
        sum(score >= top_k[row, -1] - 1e-9 for row, _, score in matches)
        / (top_k > 0).sum()
    )


def make_vector_table(vectors: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "id": range(len(vectors)),
            "group": ["all"] * len(vectors),
            "token_ids": [
                np.flatnonzero(vector).astype(np.int32) for vector in vectors
            ],
            "weights": [vector[vector > 0] for vector in vectors],
        }
    )


def test_top_k_matches_are_exact_with_common_words_rare_words_and_ties(monkeypatch):
    monkeypatch.setattr("starsift.functions.vectors._SPARSE_PRODUCTS", 5000)
    rates = np.r_[np.full(6, 0.7), np.full(400, 0.01)]
    vectors = np.random.default_rng(8).poisson(rates, (2051, len(rates))).astype(float)
    table = make_vector_table(vectors)
    dot_products = vectors[:300] @ vectors.T
    expected = np.argsort(-dot_products, axis=1, kind="stable")[:, :5]

    matches = find_top_k_matches(table[:300], table[::-1], 5, ["id"])

    assert matches["match"].to_pylist() == expected.ravel().tolist()
    assert (
        matches["similarity"].to_pylist()
        == dot_products[matches["id"], matches["match"]].tolist()
    )
    assert find_top_k_matches(table, table[:0], 5, ["id"]).num_rows == 0
    assert find_top_k_matches(table[:0], table, 5, ["id"]).num_rows == 0


def test_vectors_orthogonal_to_all_centroids_are_distributed_with_max_closeness():
    vectors = make_vector_table(np.eye(4))
    assignments = with_centroid_similarity(vectors, vectors[:2])
    assert assignments["leaf"].to_pylist() == [0, 1, 0, 1]
    assert assignments["closeness"].to_pylist() == [[1, 0], [0, 1], [1, 1], [1, 1]]


def compute_exact_vectors(data_dir: str) -> tuple[dict, np.ndarray]:
    """Return a product-to-row-index mapping and the matrix of L2-normalised TF-IDF vectors."""
    reviews = brute_force.read_reviews_with_terms(data_dir)
    idf = brute_force.compute_idf([row["terms"] for row in reviews], 500, 50)
    term_counts = defaultdict(Counter)
    for row in reviews:
        term_counts[row["product_category"], row["product_parent"]].update(row["terms"])
    vectors = {
        key: [tf[word] * idf[word] for word in idf] for key, tf in term_counts.items()
    }
    vectors = {
        key: vector
        for key, vector in vectors.items()
        if None not in key and any(vector)
    }
    matrix = np.array(list(vectors.values()))
    row_index = {key: i for i, key in enumerate(vectors)}
    return row_index, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_similarity_search_is_exact_for_small_categories(spark, tables):
    row_index, vectors = compute_exact_vectors(tables)
    result = related_products.similar_products(spark, tables).collect()
    matches = [
        (row_index[group, a], row_index[group, b], score)
        for group, a, b, score in result
    ]
    assert (
        compute_recall(
            matches, vectors, np.array([category for category, _ in row_index])
        )
        == 1
    )


def test_clusters_are_compact_and_near_convergence(spark, data_dir):
    row_index, vectors = compute_exact_vectors(data_dir)
    result = related_products.product_clusters(spark, data_dir).collect()
    cluster_by_product = {
        (row.product_category, row.product_parent): row.cluster_id for row in result
    }
    assert len(result) == len(row_index)

    cluster_ids, labels = np.unique(
        [cluster_by_product[key] for key in row_index], return_inverse=True
    )
    centroids = np.array(
        [vectors[labels == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert len(cluster_ids) >= 15 and set(cluster_ids) <= set(range(20))
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.9
    assert (
        assigned_distances.sum() <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_products_cluster_by_text_regardless_of_category(spark, lexicon):
    bodies = [
        "plot story plot",
        "cable plug",
        "story plot",
        "plug plug cable",
        "",
        None,
    ]
    rows = [
        make_review(
            product_parent=str(i), product_category="AB"[i // 2 % 2], review_body=body
        )
        for i, body in enumerate(bodies)
    ]
    reviews = make_reviews_df(
        spark, [*rows, make_review(product_parent=None, review_body="plot")]
    )

    clusters = cluster_products(
        build_product_vectors(reviews, lexicon, Thresholds(1, 1)), k=2
    ).toPandas()

    members = clusters.groupby("cluster_id").product_parent.agg(sorted)
    assert sorted(members) == [["0", "2"], ["1", "3"]]
