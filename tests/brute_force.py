"""Simple, unoptimized reference implementations of the distributed algorithms."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping

import numpy as np

type WeightedEdges = Mapping[tuple[Hashable, Hashable], int]


def connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def modularity(edges: WeightedEdges, community: Mapping) -> float:
    """Compute the standard modularity of a community assignment."""
    total_weight = sum(edges.values())
    volumes = Counter()
    for (a, b), weight in edges.items():
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    internal_weight = sum(
        weight for (a, b), weight in edges.items() if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def greedy_modularity(edges: WeightedEdges) -> float:
    """Return the modularity after greedily merging the highest-gain pair of communities until no merge improves it."""
    total_weight = sum(edges.values())
    adjacency = defaultdict(Counter)
    for (a, b), weight in edges.items():
        adjacency[a][b] = adjacency[b][a] = weight
    volumes = {node: weights.total() for node, weights in adjacency.items()}

    def score_merge(a, b):
        return (
            (volumes[a] * volumes[b] / (2 * total_weight) - adjacency[a][b])
            / total_weight,
            a,
            b,
        )

    current_modularity = -sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )
    heap = sorted(score_merge(a, b) for a, b in edges)
    while heap and heap[0][0] < 0:
        loss, a, b = entry = heapq.heappop(heap)
        if b in adjacency[a] and score_merge(a, b) != entry:
            heapq.heappush(heap, score_merge(a, b))
        elif b in adjacency[a]:
            current_modularity -= loss
            source, target = sorted((a, b), key=lambda node: len(adjacency[node]))
            volumes[target] += volumes[source]
            for neighbour, weight in adjacency.pop(source).items():
                del adjacency[neighbour][source]
                if neighbour != target:
                    adjacency[neighbour][target] = adjacency[target][neighbour] = (
                        adjacency[target][neighbour] + weight
                    )
                    heapq.heappush(heap, score_merge(target, neighbour))
    return current_modularity


def dbscan(
    points: Mapping[int, tuple[int, int]], radius: int, min_points: int
) -> list[tuple]:
    """Run DBSCAN using all pairwise distances and return each point's id, type and cluster."""
    ids = np.array(list(points))
    coordinates = np.array(list(points.values()))
    neighbours = {
        i: ids[((coordinates - point) ** 2).sum(axis=1) <= radius**2].tolist()
        for i, point in points.items()
    }
    core_ids = {i for i in points if len(neighbours[i]) >= min_points}
    core_labels = connected_components(
        (i, j) for i in core_ids for j in neighbours[i] if j in core_ids
    )
    labels = {
        i: min((core_labels[j] for j in neighbours[i] if j in core_ids), default=None)
        for i in points
    }
    return [
        (
            i,
            "core" if i in core_ids else "noise" if labels[i] is None else "border",
            labels[i],
        )
        for i in points
    ]


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities, using tanh to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit class-balanced ridge logistic regression by Newton's method. Column 0 is the unpenalized intercept."""
    weights = len(labels) / (2 * np.bincount(labels))[labels]
    penalty = np.diag([0.0] + [1.0] * (features.shape[1] - 1))
    coefficients = np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probabilities - labels)) + penalty @ coefficients
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients
