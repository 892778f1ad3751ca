"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from editpulse.llm import chosen_path, jaccard_join, queries
from editpulse.llm.chosen_path import ChosenPaths
from editpulse.llm.jaccard_join import similar_documents, similarity_classes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_documents,
    make_prose,
    read_texts,
    split_words,
)
from tests.support import physical_plan, df_from_tuples, collect_tuples

NEAR_CERTAIN_PROBABILITY = 1 - 1e-7


def brute_force(texts: dict[int, str | None], threshold: float = 0.8) -> list[tuple]:
    """Return the expected (doc_id, class_id, n_links) for each document."""
    inverted_index, sizes = defaultdict(list), {}
    for doc_id, words in (
        (doc_id, split_words(text)) for doc_id, text in texts.items()
    ):
        shingles = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} - {
            ()
        }
        sizes[doc_id] = len(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.permutations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (sizes[a] + sizes[b] - n) >= threshold
    ]
    class_ids = {doc_id: doc_id for doc_id in texts}
    while any(class_ids[a] != class_ids[b] for a, b in edges):
        for a, b in edges:
            class_ids[a] = min(class_ids[a], class_ids[b])
    degrees = Counter(a for a, _ in edges)
    return [(doc_id, class_ids[doc_id], degrees[doc_id]) for doc_id in sorted(texts)]


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}.{n}" for n in range(start, end))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture
def tile_rows(monkeypatch) -> list:
    """Capture the tiles DataFrame of each join that the test runs."""
    tile_dfs, original_tiles = [], jaccard_join._tiles

    def tiles_spy(*args):
        tile_dfs.append(original_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    return tile_dfs


def test_boundaries_chains_duplicates_and_multi_tile_cluster_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_BLOCK", 9_000)
    boundary_texts = [
        make_numbered_words(prefix, 0, length)
        for prefix, length in zip("aabb", (84, 104, 83, 104))
    ]
    chain = [make_numbered_words("c", 8 * step, 8 * step + 100) for step in range(12)]
    cluster = [mutate_text(make_prose(1, 150), seed, seed % 4) for seed in range(120)]
    long_texts = [make_prose(2, 20_000), mutate_text(make_prose(2, 20_000), 0, 100)]
    texts = (
        boundary_texts
        + chain
        + cluster
        + cluster[:30]
        + long_texts
        + EDGE_CASE_TEXTS * 2
        + ["word word"]
    )
    result_df = similar_documents(
        make_corpus(spark, texts), recall=NEAR_CERTAIN_PROBABILITY, block_size=24
    )
    expected = brute_force(dict(enumerate(texts)))
    assert expected[:4] == [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)]
    assert collect_tuples(result_df, "doc_id", "class_id", "n_links") == expected
    classes_df = similarity_classes(
        make_corpus(spark, texts), recall=NEAR_CERTAIN_PROBABILITY, block_size=24
    )
    assert collect_tuples(classes_df) == [
        (doc_id, class_id, doc_id == class_id) for doc_id, class_id, _ in expected
    ]


def test_counts_links_in_dense_cluster_without_cross_block_comparisons(
    spark, tile_rows
):
    variants = [mutate_text(make_prose(1, 150), seed, 1) for seed in range(3_000)]
    result_df = similar_documents(make_corpus(spark, variants + variants[:5]))
    assert set(collect_tuples(result_df, "class_id", "n_links")) == {(0, 3_004)}
    assert tile_rows[0].filter("low != high").isEmpty()


def test_finds_loose_cluster_without_cross_block_comparisons(spark, tile_rows):
    # Texts with one edit are similar to all others. Those with two are rarely similar to each other.
    variants = [
        mutate_text(make_prose(1, 150), seed, 1 + seed % 2) for seed in range(4_000)
    ]
    result_df = similarity_classes(make_corpus(spark, [*variants, make_prose(2, 150)]))
    assert Counter(collect_tuples(result_df, "class_id")) == {(0,): 4_000, (4_000,): 1}
    assert tile_rows[0].filter("low != high").isEmpty()


def test_shared_template_triggers_deeper_splits_and_meets_recall_target(
    spark, monkeypatch
):
    depths = []
    original_run_together = ChosenPaths._run_together

    def run_together_spy(*args):
        leaves, run_depths = original_run_together(*args)
        depths.extend(run_depths)
        return leaves, run_depths

    monkeypatch.setattr(ChosenPaths, "_run_together", run_together_spy)
    template = make_numbered_words("template", 0, 64)
    # Jaccard similarity is exactly 0.8 within each pair and about 0.5 across pairs.
    texts = [
        f"{template} {make_numbered_words(f'own{n}', 0, length)}"
        for n in range(400)
        for length in (20, 40)
    ]
    actual = collect_tuples(
        similar_documents(make_corpus(spark, texts), recall=0.9, block_size=16)
    )
    assert max(depths) > chosen_path.SPLITS_PER_COUNT
    assert all(
        num_links <= 1 and class_id // 2 == doc_id // 2
        for doc_id, class_id, num_links, _ in actual
    )
    assert sum(num_links for _, _, num_links, _ in actual) >= 0.9 * len(texts)


def test_counting_reads_only_path_column_and_only_shared_paths_get_stats(
    spark, as_if_large, monkeypatch
):
    plans = []
    original_materialize = chosen_path.materialize

    def materialize_spy(df, purpose):
        plans.append(physical_plan(df))
        return original_materialize(df, purpose)

    monkeypatch.setattr(chosen_path, "materialize", materialize_spy)
    singletons = [(0, 100 + doc_id, doc_id, 5) for doc_id in range(3, 50)]
    shared = [(0, 7, 1, 10), (0, 7, 2, 20), (1, 8, 1, 10), (1, 8, 2, 20)]
    frontier_df = df_from_tuples(
        spark, "run int, path long, doc_id long, shingles long", singletons + shared
    )
    result_df = chosen_path._filter_shared_buckets(
        original_materialize(frontier_df, "frontier")
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plans[0]) == ["path:bigint"]
    expected = [(run, path, doc_id, 2, 30) for run, path, doc_id, _ in shared]
    assert (
        collect_tuples(result_df, "run", "path", "doc_id", "size", "shingles")
        == expected
    )
    assert len(set(collect_tuples(result_df, "bucket"))) == 1


@pytest.mark.parametrize("edits", [1, 150], ids=["shared paths", "no shared path"])
def test_null_and_duplicate_rows_are_excluded_from_paths(spark, edits):
    text = make_prose(1, 150)
    mutated = mutate_text(make_prose(1, 150), 0, edits)
    rows = [
        (1, text),
        (1, text),
        (2, mutated),
        (2, None),
        (3, None),
        (4, ""),
        (None, text),
    ]
    result_df = similar_documents(make_documents(spark, rows))
    expected = brute_force({1: text, 2: mutated, 3: None, 4: ""})
    assert collect_tuples(result_df, "doc_id", "class_id", "n_links") == expected
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"


def test_recall_decreases_with_depth_and_increases_with_run_count():
    paths = ChosenPaths(threshold=0.8, recall=0.99, small_bucket=10)
    assert paths.chance_of_finding([]) == 0
    assert paths.chance_of_finding([1]) == pytest.approx(
        0.75 * 0.8 + 0.25 * 0.96, abs=0.002
    )
    assert paths.chance_of_finding([8]) < paths.chance_of_finding([4])
    assert paths.chance_of_finding([8] * 30) > 0.999
    assert ChosenPaths(1, 0.99, 10).chance_of_finding([8]) == 1


def test_sample_documents_match_brute_force(spark, sample_data):
    result_df = queries.near_copies(spark, sample_data)
    assert collect_tuples(result_df, "doc_id", "class_id", "n_links") == brute_force(
        read_texts(sample_data)
    )
