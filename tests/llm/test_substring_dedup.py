"""Anchor-and-extend deduplication removes the same words as a brute-force window comparison."""

import hashlib
import random

import pytest

from editpulse.llm import queries, substring_dedup
from editpulse.llm.substring_dedup import difference_cover, remove_repeated_passages
from editpulse.session import overridden
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_documents,
    make_prose,
    read_texts,
    split_words,
)
from tests.support import physical_plan, collect_tuples


def expected_kept_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen_ngrams, kept_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_indices = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen_ngrams:
                removed_indices.update(range(start, start + window))
            seen_ngrams.add(ngram)
        kept_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return kept_words


def assert_matches_brute_force(
    spark, texts: list[str | None], window: int, period: int
) -> None:
    actual = collect_by_id(
        remove_repeated_passages(make_corpus(spark, texts), window, period)
    )
    assert len(actual) == len(texts)
    for doc_id, expected_words in expected_kept_words(
        dict(enumerate(texts)), window
    ).items():
        assert split_words(actual[doc_id]["text"]) == expected_words
        assert actual[doc_id]["n_words"] == len(split_words(texts[doc_id]))
        assert actual[doc_id]["n_removed"] == actual[doc_id]["n_words"] - len(
            expected_words
        )


@pytest.mark.parametrize("period", [*range(1, 22), 32, 50, 64])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2


def test_detects_window_length_duplicate_at_every_offset_pair(spark):
    texts = []
    for case in range(13 * 13):
        for side, offset in enumerate(divmod(case, 13)):
            unique_prefix = [f"own{case}.{side}.{n}" for n in range(offset)]
            shared = [f"long{case}.{n}" for n in range(20)]
            too_short = [f"short{case}.{n}" for n in range(19)]
            texts.append(" ".join([*unique_prefix, *shared, f"gap{side}", *too_short]))
    assert_matches_brute_force(spark, texts, 20, 13)


@pytest.mark.parametrize("window, period", [(8, 7), (7, 7), (1, 1)])
def test_deduplicates_random_texts_from_two_word_vocabulary(
    spark, as_if_large, window, period
):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 25))) for _ in range(40)]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS * 2, window, period)


def test_removes_exact_duplicates_repetition_and_shared_passage(spark):
    passage = make_prose(1000, 55)
    texts = [
        f"{make_prose(seed, seed % 30)} {passage}\n{make_prose(seed + 500, 5)}"
        for seed in range(90)
    ]
    assert_matches_brute_force(
        spark, texts * 2 + ["la " * 30_000, make_prose(999, 20_000)], 20, 13
    )


def test_handles_buckets_split_across_batches(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BYTES_PER_COMPARISON", 1)
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_BUCKET", 1_000)
    texts = [
        f"{make_prose(seed, seed % 17)} {make_prose(1000 + seed % 9, 25)}"
        for seed in range(60)
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_matches_brute_force(spark, texts, 20, 13)


def test_keeps_passage_in_lowest_doc_id_and_preserves_whitespace(spark):
    rows = [(2**62, " one\ta b c\n\ntwo  three\n"), (-5, "a b c"), (7, "zero\na b c ")]
    result_df = remove_repeated_passages(
        make_documents(spark, rows), window=3, period=3
    )
    assert collect_tuples(result_df, "doc_id", "text") == [
        (-5, "a b c"),
        (7, "zero\n"),
        (2**62, " one\ttwo  three\n"),
    ]


def test_sample_document_digests_and_shuffle_reuse(spark, as_if_large, sample_data):
    texts = read_texts(sample_data)
    result_df = queries.repeated_passages(spark, sample_data)
    actual = collect_by_id(result_df)
    assert "ReusedExchange" in physical_plan(result_df)
    for doc_id, expected_words in expected_kept_words(texts, 20).items():
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "n_words": len(split_words(texts[doc_id])),
            "n_removed": len(split_words(texts[doc_id])) - len(expected_words),
            "kept_sha256": hashlib.sha256(
                " ".join(expected_words).encode()
            ).hexdigest(),
        }
