"""Test the graph analyses against brute-force reference implementations."""

import itertools
import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from editpulse.analytics.attention import attention_scores, daily_page_clusters
from tests import brute_force
from tests.awkward_data import make_edge_case_tables
from tests.support import collect_dicts, history, history_row, collect_tuples


def make_session_boundary_edits() -> list[dict]:
    """Generate small edit clusters around midnight, with gaps at and just over both time limits."""
    rng, rows = random.Random(5), []
    for user in range(25):
        second = -3_000
        for _ in range(150 if user == 0 else 8):
            second += rng.choice([0, 10, 300, 301, 301, 1_800, 1_801])
            page = {"wiki": rng.choice(["en", "de"]), "title": f"T{rng.randrange(80)}"}
            rows.append(history_row(second, user=f"user-{user}", **page))
    return rows + rng.sample(rows, 40) + [rows[70]] * 200


@pytest.fixture(params=["wandering", "awkward"])
def rows(as_if_large, request):
    return (
        make_session_boundary_edits()
        if request.param == "wandering"
        else make_edge_case_tables()["edits"]
    )


def visits_by_user(rows):
    """Return the sorted, distinct (timestamp, record_id, page) visits of each non-bot user."""
    visits = {}
    for row in rows:
        has_required_fields = row["wiki"] and row["title"] and row["user"]
        if has_required_fields and row["bot"] is False and brute_force.is_timed(row):
            visit = (row["timestamp"], row["record_id"], (row["wiki"], row["title"]))
            visits.setdefault(row["user"], set()).add(visit)
    return map(sorted, visits.values())


def test_page_clusters_match_brute_force_connected_components(spark, rows):
    edges = set()
    for visits in visits_by_user(rows):
        for (src_ts, _, src), (dst_ts, _, dst) in itertools.combinations(visits, 2):
            if (
                src != dst
                and dst_ts - src_ts <= 300
                and src_ts // 86_400 == dst_ts // 86_400
            ):
                day = datetime.fromtimestamp(src_ts, UTC).date()
                edges.add(((day, *src), (day, *dst)))
    expected = [
        (*page, *min(component)[1:], len(component))
        for component in brute_force.components(edges)
        for page in component
    ]
    assert collect_tuples(daily_page_clusters(history(spark, rows))) == sorted(expected)


def test_attention_scores_match_twenty_pagerank_iterations(spark, rows):
    edge_weights = Counter(
        (src, dst)
        for visits in visits_by_user(rows)
        for (src_ts, _, src), (dst_ts, _, dst) in itertools.pairwise(visits)
        if src != dst and dst_ts - src_ts <= 1_800
    )
    pages = collect_dicts(attention_scores(history(spark, rows)))

    scores = {(page["wiki"], page["title"]): page["score"] for page in pages}
    assert len(scores) == len(pages)
    assert scores == pytest.approx(brute_force.page_rank(edge_weights, 20), rel=1e-10)
    in_weights = Counter(dst for _, dst in edge_weights.elements())
    assert all(
        page["in_weight"] == in_weights[page["wiki"], page["title"]] for page in pages
    )
