"""Tests that single-wiki titles are prefiltered without dropping any result windows."""

from functools import partial

import pytest

from editpulse.analytics import trends
from editpulse.operators.joins import MAX_BROADCAST_KEYS, prefilter
from tests.support import at, history, history_row, collect_tuples


def test_only_cross_wiki_titles_are_shuffled_by_hour(spark, monkeypatch):
    shuffled_rows = []
    original_by_hour = trends.by_hour

    def by_hour_spy(panes, *args):
        shuffled_rows.extend(collect_tuples(panes, "title", "wiki", "edits"))
        return original_by_hour(panes, *args)

    monkeypatch.setattr(trends, "by_hour", by_hour_spy)
    single_wiki_edits = [
        history_row(second, title=f"Local {second}") for second in range(200)
    ]
    cross_wiki_edits = [history_row(wiki=wiki) for wiki in ["de"] + ["en"] * 50]
    trends.titles_across_wikis(history(spark, single_wiki_edits + cross_wiki_edits))
    assert shuffled_rows == [("Page", "de", 1), ("Page", "en", 50)]


@pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_KEYS, 1, 0], ids=["keys", "bloom", "unfiltered"]
)
def test_edge_case_counts_match_across_prefilter_strategies(spark, monkeypatch, limit):
    monkeypatch.setattr(trends, "prefilter", partial(prefilter, limit=limit))
    across_hours = [history_row(3_599)] * 2 + [history_row(3_790, wiki="de")]
    disjoint_windows = [
        history_row(title="Far"),
        history_row(300, title="Far", wiki="de"),
    ]
    missing_title = [
        history_row(title=title, wiki=wiki)
        for title in (None, "")
        for wiki in ("en", "de")
    ]
    missing_wiki = [history_row(3_600, wiki=wiki) for wiki in (None, "")]
    invalid_timestamp = [
        history_row(wiki=wiki, timestamp=t) for t in (None, 0) for wiki in ("en", "fr")
    ]
    lowercase_title = [history_row(3_600, title="page", wiki="fr")]
    edits_df = history(
        spark,
        across_hours
        + disjoint_windows
        + missing_title
        + missing_wiki
        + invalid_timestamp
        + lowercase_title,
    )
    assert collect_tuples(trends.titles_across_wikis(edits_df)) == [
        (at(3_540), "Page", 2, 3, "en", 191)
    ]
