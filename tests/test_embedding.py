"""Tests for smoothing node embeddings over graph edges."""

from __future__ import annotations

import numpy as np

from cartwake.operators.adjacency import Adjacency
from cartwake.operators.embedding import embed_nodes
from cartwake.operators.frames import create_literal_df
from tests.support import rows


def test_computes_weighted_means_without_replicating_vectors_per_edge(
    spark, monkeypatch
):
    weights = np.random.default_rng(1).integers(1, 50, size=(30, 30))
    edge_rows = [
        (*endpoints, int(weight)) for endpoints, weight in np.ndenumerate(weights)
    ]
    edges = create_literal_df(spark, edge_rows, "src BIGINT, dst BIGINT, weight BIGINT")
    original_with_values = Adjacency.with_values
    join_row_counts = []

    def spy_with_values(self, values):
        joined = original_with_values(self, values)
        join_row_counts.append(joined.count())
        return joined

    def compute_embeddings(iterations: int) -> np.ndarray:
        return np.array(
            [vector for _, vector in sorted(rows(embed_nodes(edges, 8, iterations)))]
        )

    monkeypatch.setattr(Adjacency, "with_values", spy_with_values)
    expected = compute_embeddings(0)
    for _ in range(2):
        expected = weights @ expected / weights.sum(axis=1, keepdims=True)
        expected -= np.average(expected, axis=0, weights=weights.sum(axis=1))
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    np.testing.assert_allclose(compute_embeddings(2), expected, atol=1e-9)
    assert max(join_row_counts) <= 4 * len(weights)
