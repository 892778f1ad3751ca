"""Brute-force reference implementations for logic that SQL cannot express."""

from collections import Counter
from collections.abc import Hashable, Iterable, Mapping

import pyarrow.parquet as pq

Link = tuple[Hashable, Hashable]


def read_edits(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/edits.parquet").to_pylist()


def is_timed(edit: dict) -> bool:
    return 1 <= (edit["timestamp"] or 0) <= 4_000_000_000


def window_starts(timestamp: int) -> list[int]:
    return [(timestamp // 60 - offset) * 60 for offset in range(5)]


def components(edges: Iterable[Link]) -> list[set]:
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if not group.isdisjoint(edge)]
        groups = [group for group in groups if group.isdisjoint(edge)]
        groups.append(set(edge).union(*overlapping))
    return groups


def page_rank(weights: Mapping[Link, int], iterations: int) -> dict:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def area_under_roc(labelled_scores: Iterable[tuple[bool, float]]) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    scores = {True: [], False: []}
    for label, score in labelled_scores:
        scores[label].append(score)
    u_statistic = sum(
        (p > n) + (p == n) / 2 for p in scores[True] for n in scores[False]
    )
    return u_statistic / (len(scores[True]) * len(scores[False]))
