"""Exact Jaccard computations on a bounded number of sets, each a sorted array of distinct shingle hashes."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from gatelag.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)

_SHINGLES_PER_MATMUL = 4096


def jaccard_distance(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard distance (1 - similarity), which is a metric. At least one set must be non-empty."""
    merged = np.sort(np.concatenate([left, right]))
    n_common = np.count_nonzero(merged[1:] == merged[:-1])
    return 1 - n_common / (len(merged) - n_common)


def choose_pivots(sample: Sequence[np.ndarray], radius: float) -> list[np.ndarray]:
    """Cluster a sample around leaders more than ``radius`` apart and return one pivot per cluster.

    A pivot consists of the shingles found in a majority of the cluster's sets. It lies at the centre of a cluster of
    near-duplicates, about half as far from each as they are from one another.
    """
    clusters: list[list[np.ndarray]] = []
    for candidate in sample:
        matching_cluster = next(
            (
                cluster
                for cluster in clusters
                if jaccard_distance(cluster[0], candidate) <= radius
            ),
            None,
        )
        if matching_cluster is None:
            clusters.append([candidate])
        else:
            matching_cluster.append(candidate)
    shingle_counts = (
        np.unique(np.concatenate(cluster), return_counts=True) for cluster in clusters
    )
    return [
        shingles[2 * counts > len(cluster)]
        for cluster, (shingles, counts) in zip(clusters, shingle_counts)
    ]


def build_adjacency_matrix(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the pairs with similarity of at least ``threshold``, compared exactly as integers."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    run_starts, frequencies = find_runs(shingles[order])
    # Shingles in one set add to no intersection and shingles in all sets add to every one; only the rest need a matmul.
    n_common = np.full(
        (len(sets), len(sets)), np.count_nonzero(frequencies == len(sets))
    )
    partially_shared = np.flatnonzero((frequencies > 1) & (frequencies < len(sets)))
    for start in range(0, len(partially_shared), _SHINGLES_PER_MATMUL):
        chunk = partially_shared[start : start + _SHINGLES_PER_MATMUL]
        set_indices = (
            np.searchsorted(
                lengths_to_offsets(sizes),
                order[concat_ranges(run_starts[chunk], frequencies[chunk])],
                side="right",
            )
            - 1
        )
        incidence = np.zeros((len(sets), len(chunk)), dtype=np.float32)
        incidence[set_indices, lengths_to_parent_indices(frequencies[chunk])] = 1
        n_common += (incidence @ incidence.T).astype(np.int64)
    return (
        n_common * threshold.denominator
        >= (sizes[:, None] + sizes - n_common) * threshold.numerator
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of a symmetric adjacency matrix, the smallest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
