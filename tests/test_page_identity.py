"""Page identity resolution across title spelling variants and renames."""

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from editpulse.analytics.renames import history_across_renames
from editpulse.quality.spellings import find_title_variants, title_spelling_variants
from editpulse.schemas import FEED_LINE_SCHEMA
from tests import brute_force
from tests.support import (
    make_edit,
    feed_line,
    df_from_dicts,
    history,
    history_row,
    collect_tuples,
)


def test_title_matching_ignores_case_unicode_form_and_spacing_but_not_accents(spark):
    decomposed = unicodedata.normalize("NFD", "Café noir")
    titles = [
        "Café noir",
        "Café noir",
        " CAFÉ__noir",
        decomposed,
        "Cafe noir",
        "",
        None,
    ]
    rows = [history_row(title=title) for title in titles]
    rows.append(history_row(wiki="de", title=decomposed))
    assert collect_tuples(find_title_variants(history(spark, rows))) == [
        ("en", "Café noir", 3, 4, 2)
    ]


@pytest.mark.parametrize("data", ["awkward_data", "sample_data"])
def test_title_variants_match_reference_normalisation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    variants_by_page = defaultdict(Counter)
    for row in brute_force.read_edits(data_dir):
        if row["wiki"] and row["title"]:
            cleaned_title = re.sub("[_ ]+", " ", row["title"]).strip(" ").casefold()
            variants_by_page[row["wiki"], unicodedata.normalize("NFKC", cleaned_title)][
                row["title"]
            ] += 1

    expected = []
    for (wiki, _), counts in variants_by_page.items():
        title = max(sorted(counts), key=counts.get)
        total = counts.total()
        if len(counts) > 1:
            expected.append((wiki, title, len(counts), total, total - counts[title]))
    assert collect_tuples(title_spelling_variants(spark, data_dir)) == sorted(expected)


def test_title_matching_distinguishes_small_kana_and_katakana(spark):
    titles = ["びょういん", "びよういん", "はし", "ハシ", "ﾊｼ"]
    pages = find_title_variants(
        history(spark, [history_row(title=title) for title in titles])
    )
    assert collect_tuples(pages) == [("en", "ハシ", 2, 2, 1)]


def make_move_event(second, title, target):
    extra_fields = {"meta": {"id": str(second)}, "log_params": {"target": target}}
    return feed_line(make_edit(second, title=title, log_type="move", **extra_fields))


@pytest.mark.parametrize(("second", "edits"), [(99, 1), (100, 2)])
def test_renamed_page_excludes_edits_to_earlier_pages_with_same_title(
    spark, second, edits
):
    moves_df = df_from_dicts(
        spark,
        [make_move_event(100, "A", "B"), make_move_event(200, "B", "C")],
        FEED_LINE_SCHEMA,
    )
    rows = [history_row(5, title=title) for title in "ABBBCC"] + [
        history_row(second, title="B")
    ]
    pages = history_across_renames(moves_df, history(spark, rows))
    assert collect_tuples(pages) == [("en", "C", 2, edits, edits)]


def test_edits_are_attributed_by_page_when_old_titles_are_reused(spark):
    moves_df = df_from_dicts(
        spark,
        [
            make_move_event(10, "A", "B"),
            make_move_event(20, "B", "C"),
            make_move_event(30, "X", "Y"),
        ],
        FEED_LINE_SCHEMA,
    )
    renamed_page_edits = [(5, "A"), (10, "A"), (15, "B"), (25, "C")]
    new_page_edits = [(11, "A"), (21, "B")]
    rows = [
        history_row(second, title=title)
        for second, title in renamed_page_edits + new_page_edits
    ]
    pages = history_across_renames(moves_df, history(spark, rows))
    assert collect_tuples(pages) == [("en", "C", 2, 4, 3), ("en", "Y", 1, 0, 0)]
