"""Tests for lossless quotient filter counts and byte-exact deduplication."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from editpulse.llm import exact_dedup
from editpulse.llm.exact_dedup import exact_duplicates
from editpulse.llm.quotient_filter import QuotientFilter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_documents,
    make_prose,
)
from tests.support import physical_plan, collect_tuples


@settings(deadline=None, database=None)
@given(st.integers(0, 60), st.lists(st.lists(st.integers(0, 2**60 - 1)), min_size=1))
def test_merged_filters_equal_filter_built_from_all_fingerprints(bits, partitions):
    arrays = [np.array(values, np.int64) % (1 << bits) for values in partitions]
    merged = QuotientFilter.merged(
        [QuotientFilter.of(array, bits) for array in arrays], bits
    )
    assert merged == QuotientFilter.of(np.concatenate(arrays), bits)
    assert list(zip(*merged.items())) == sorted(Counter(np.concatenate(arrays)).items())


def test_filter_stores_remainders_and_one_counter_per_duplicated_fingerprint():
    fingerprints = np.random.default_rng(0).integers(1 << 24, size=60_000)
    random_filter = QuotientFilter.of(fingerprints, 24)
    assert random_filter.remainder_bits == 8
    assert len(random_filter.remainders) < 66_000
    duplicates_filter = QuotientFilter.of(np.full(100_000, 5), 24)
    assert len(duplicates_filter.counts) == 32
    assert list(zip(*duplicates_filter.items())) == [(5, 100_000)]


@pytest.mark.parametrize("spare_bits", [10, -6])
def test_groups_match_brute_force_despite_fingerprint_collisions(
    spark, as_if_large, monkeypatch, spare_bits
):
    monkeypatch.setattr(exact_dedup, "FINGERPRINTS_PER_FILTER", 50)
    variants = [
        "Ab É",
        "aB É",
        "ab é",
        "ab É ",
        "WORD",
        "\u212a",
        "k",
        "x" * 69_999 + "y",
    ]
    texts = (
        EDGE_CASE_TEXTS * 2
        + variants
        + [make_prose(seed, 8) for seed in range(300)]
        + ["Hot", "hoT"] * 90
    )
    normalised = [(text or "").encode().lower() for text in texts]
    actual = collect_by_id(
        exact_duplicates(make_corpus(spark, texts), spare_bits=spare_bits)
    )
    assert len(actual) == len(texts)
    for doc_id, text in enumerate(normalised):
        group = [
            other_id
            for other_id, other_text in enumerate(normalised)
            if other_text == text
        ]
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "keep_id": group[-1],
            "group_size": len(group),
            "kept": doc_id == group[-1],
            "text_sha256": hashlib.sha256(text).hexdigest(),
        }


def test_supports_custom_normalisation(spark):
    result_df = exact_duplicates(
        make_corpus(spark, ["a", " a ", "A"]), normalise=F.trim
    )
    assert collect_tuples(result_df, "doc_id", "keep_id") == [(0, 1), (1, 1), (2, 2)]


def test_duplicates_without_fingerprint_collisions_are_shuffled_once(
    spark, as_if_large, monkeypatch
):
    plans = {}
    tables = {}
    original_materialize = exact_dedup.materialize

    def materialize_spy(df, purpose):
        plans[purpose], tables[purpose] = physical_plan(df), original_materialize(
            df, purpose
        )
        return tables[purpose]

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    texts = ["one", "Two", "two"] + ["hot"] * 200
    result_df = exact_duplicates(make_documents(spark, enumerate(texts)), spare_bits=40)
    assert "Exchange hashpartitioning" not in plans["copies"]
    assert set(result_df.inputFiles()).isdisjoint(tables["copies"].inputFiles())
    assert len(re.findall(r"Exchange hashpartitioning.*\btext#", plans["groups"])) == 1
    assert tables["mixed-copies"].isEmpty()
    assert (
        collect_tuples(result_df, "keep_id", "group_size")
        == [(0, 1), (2, 2), (2, 2)] + [(202, 200)] * 200
    )


@pytest.mark.parametrize(
    ("name", "value"),
    [("MAX_FILTERED_SUSPECTS", 0), ("prefilter", lambda texts, *_: texts)],
    ids=["joined", "unfiltered"],
)
def test_edge_case_grouping_is_independent_of_prefilter_strategy(
    spark, monkeypatch, name, value
):
    monkeypatch.setattr(exact_dedup, name, value)
    rows = [
        (1, "b"),
        (1, "b"),
        (2, "B"),
        (2, "A"),
        (3, None),
        (4, ""),
        (5, " "),
        (None, "b"),
    ]
    result_df = exact_duplicates(make_documents(spark, rows))
    expected = [(1, 2, 2), (2, 2, 2), (3, 4, 2), (4, 4, 2), (5, 5, 1)]
    assert collect_tuples(result_df, "doc_id", "keep_id", "group_size") == expected
