"""Brute-force Python reference implementations of algorithms that are hard to express in SQL."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from math import prod


def fit_naive_bayes(
    rows: Sequence[tuple[tuple, int]],
) -> Callable[[tuple], float | None]:
    """Fit on (features, label) rows and return a function that predicts p0, or None for an unseen feature value."""
    value_counts = [Counter(int(features[i]) for features, _ in rows) for i in range(5)]
    slots = [
        (i, value)
        for i, counts in enumerate(value_counts)
        for value in sorted(counts, key=lambda value: (-counts[value], str(value)))[:-1]
    ]
    priors, thetas = [], []
    for label in (0, 1):
        class_rows = [features for features, row_label in rows if row_label == label]
        priors.append((len(class_rows) + 1) / (len(rows) + 2))
        thetas.append(
            [
                (sum(features[i] == value for features in class_rows) + 1)
                / (len(class_rows) + 2)
                for i, value in slots
            ]
        )

    def predict_p0(features: tuple) -> float | None:
        if any(value not in counts for value, counts in zip(features, value_counts)):
            return None
        joint_probs = [
            prior
            * prod(
                theta if features[i] == value else 1 - theta
                for (i, value), theta in zip(slots, class_thetas)
            )
            for prior, class_thetas in zip(priors, thetas)
        ]
        return joint_probs[0] / sum(joint_probs)

    return predict_p0


def auc(scored: Iterable[tuple[float, int]]) -> float:
    """Return the fraction of (positive, negative) pairs in which the positive scores higher; ties count as 0.5."""
    counts = Counter(scored)
    positives = [
        (score, count) for (score, label), count in counts.items() if label == 1
    ]
    negatives = [
        (score, count) for (score, label), count in counts.items() if label == 0
    ]
    outcomes = [
        (m * n, (pos_score > neg_score) + (pos_score == neg_score) / 2)
        for pos_score, m in positives
        for neg_score, n in negatives
    ]
    return sum(weight * outcome for weight, outcome in outcomes) / sum(
        weight for weight, _ in outcomes
    )


def build_adjacency_maps(
    edges: Iterable[tuple[str, str]],
) -> tuple[dict[str, set], dict[str, set]]:
    forward = defaultdict(set)
    backward = defaultdict(set)
    for left, right in edges:
        forward[left].add(right)
        backward[right].add(left)
    return dict(forward), dict(backward)


def find_nearest_sources(
    graph: tuple[dict, dict], sources: Iterable[str]
) -> dict[str, tuple[int, str]]:
    """Map each reachable user to (hops, nearest source) by breadth-first search; ties go to the smallest source ID."""
    cookies_by_user, users_by_cookie = graph
    frontier = {source: (0, source) for source in sources if source in cookies_by_user}
    visited = {}
    while frontier:
        visited |= frontier
        candidates = [
            (neighbor, (hops + 1, source))
            for user, (hops, source) in frontier.items()
            for cookie in cookies_by_user[user]
            for neighbor in users_by_cookie[cookie]
            if neighbor not in visited
        ]
        frontier = dict(sorted(candidates, reverse=True))
    return visited


def connected_components(
    edges: Iterable[tuple[str, str]],
) -> list[tuple[str, str, int, int]]:
    graph = build_adjacency_maps(edges)
    rows = {}
    for user in sorted(graph[0]):
        if user not in rows:
            members = find_nearest_sources(graph, [user])
            cookies = set().union(*(graph[0][member] for member in members))
            rows |= {
                member: (member, user, len(members), len(cookies)) for member in members
            }
    return list(rows.values())


def random_walk_scores(
    edges: Iterable[tuple[str, str]], converters: set[str], steps: int = 10
) -> dict[str, float]:
    sites_by_user, users_by_site = build_adjacency_maps(edges)
    seeds = converters & sites_by_user.keys()
    if not seeds:
        return {}
    scores = restart_probs = {
        user: (user in seeds) / len(seeds) for user in sites_by_user
    }
    for _ in range(steps):
        contributions = {
            site: sum(scores[u] / len(sites_by_user[u]) for u in users) / len(users)
            for site, users in users_by_site.items()
        }
        scores = {
            user: 0.15 * restart_probs[user]
            + 0.85 * sum(contributions[site] for site in sites_by_user[user])
            for user in sites_by_user
        }
    return scores
