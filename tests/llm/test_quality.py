"""Test text statistics against plain Python, and quality models and rules on held-out labels."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from editpulse.llm import queries
from editpulse.llm.corpus import DOCUMENTS, LABELS
from editpulse.llm.decision_list import Condition, Rule, first_match, learn_rules
from editpulse.llm.label_model import LabelModel
from editpulse.llm.quality_classifier import score_quality, train_quality_model
from editpulse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from editpulse.llm.text_statistics import with_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_prose,
    read_texts,
    split_words,
)
from tests.support import collect_dicts, physical_plan, df_from_tuples, collect_tuples


def base_statistics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic symbol-heavy, all-caps or repetitive text, depending on the seed."""
    words = make_prose(seed).split()
    return ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:4] * 30)][
        seed % 3
    ]


def keep_rate_by_quality(spark, predictions_df, data_dir: str) -> dict[int, float]:
    labelled_df = predictions_df.join(LABELS.read(spark, data_dir), "doc_id")
    return dict(
        collect_tuples(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )


def test_edge_case_statistics_match_reference(spark):
    texts = EDGE_CASE_TEXTS + [
        "a a a a",
        "a b c",
        "a b c",
        "a\n \n \na\na \n<é>|",
        "b c d x b c d",
    ]
    actual = collect_by_id(
        with_statistics(
            make_corpus(spark, texts + [make_prose(1, 30_000)], partitions=1)
        )
    )
    for doc_id, row in actual.items():
        assert base_statistics(row["text"]).items() <= row.items(), doc_id


def test_counts_character_classes_and_repetition_loops(spark):
    (row,) = collect_dicts(
        with_statistics(make_corpus(spark, ["Éa 4²! x y z x y z x y z 漢。\n\nOk?"]))
    )
    columns = (
        "n_letters n_capitals n_digits n_full_stops n_exclamations n_loop_words n_lines"
    )
    assert [row[name] for name in columns.split()] == [14, 2, 2, 2, 1, 9, 2]
    assert row["n_distinct_words"] == 7


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.65, 0.6, 0.55])
    y_true = rng.choice([-1, 1], size=(50_000, 1))
    votes = y_true * np.where(rng.random((50_000, 5)) < accuracies, 1, -1)
    votes *= rng.random(votes.shape) < 0.7
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    weighted_vote = np.sign(votes @ model.weights)
    majority_vote = np.sign(votes.sum(axis=1) + 0.5)
    assert (weighted_vote == y_true.T).mean() > (
        majority_vote == y_true.T
    ).mean() + 0.03


def test_classifier_matches_held_out_labels(spark, sample_data, large_data):
    model = train_quality_model(DOCUMENTS.read(spark, sample_data))
    keep_rates = keep_rate_by_quality(
        spark, score_quality(DOCUMENTS.read(spark, large_data), model), large_data
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_classifier_detects_and_tolerates_random_labeller(spark):
    docs = make_corpus(
        spark,
        [
            make_prose(n, 60 + n % 37) if n % 4 else make_low_quality_text(n)
            for n in range(600)
        ],
    )
    is_low_quality = (
        F.col("n_symbols") + F.col("n_exclamations") + F.col("n_loop_words")
    ) > 0

    def make_labeller(salt: int, error_percent: int):
        is_flipped = F.pmod(F.xxhash64("text", F.lit(salt)), F.lit(100)) < error_percent
        return F.when(is_low_quality != is_flipped, -1).otherwise(1)

    labellers = {
        "sharp": make_labeller(1, 5),
        "fair": make_labeller(2, 15),
        "weak": make_labeller(3, 25),
    }
    model = train_quality_model(
        docs, labellers | {"guess": make_labeller(4, 50)}, max_examples=300
    )
    assert list(model.accuracies.values()) == pytest.approx(
        [0.95, 0.85, 0.75, 0.5], abs=0.06
    )
    holdout_df = make_corpus(
        spark,
        [
            make_prose(1000),
            make_low_quality_text(1000),
            make_low_quality_text(1001),
            make_low_quality_text(1002),
            None,
            " ",
        ],
    )
    assert collect_tuples(score_quality(holdout_df, model).where("kept"), "doc_id") == [
        (0,)
    ]


def test_classifier_keeps_all_documents_in_clean_corpus(spark):
    docs = make_corpus(spark, [make_prose(seed) for seed in range(20)])
    assert score_quality(docs, train_quality_model(docs)).where("kept").count() == 20


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    y_true = ((examples.a > 0.6) & (examples.b <= 0.5)) | (examples.c > 0.9)
    noisy_examples = examples.assign(bad=y_true ^ (rng.random(6000) < 0.03))
    rules = learn_rules(noisy_examples[:4000], "bad")
    assert [{condition.feature for condition in rule.conditions} for rule in rules] == [
        {"a", "b"},
        {"c"},
    ]
    y_pred = rules[0].holds(examples) | rules[1].holds(examples)
    assert (y_pred == y_true)[4000:].mean() > 0.99


@pytest.mark.parametrize("outcomes", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_constant_feature_yields_no_rules(outcomes):
    examples = pd.DataFrame({"a": 1.0, "bad": np.array(outcomes, bool)})
    assert learn_rules(examples, "bad") == []


def test_rules_compile_to_single_ordered_case_expression(spark):
    narrow_rule = Rule((Condition("n", True, 1), Condition("n", False, 2)))
    broad_rule = Rule((Condition("n", True, 0.5),))
    result_df = spark.range(4).withColumn(
        "rule", first_match([narrow_rule, broad_rule], {"n": F.col("id")})
    )
    assert collect_tuples(result_df) == [
        (0, None),
        (1, "n > 0.5"),
        (2, "n > 1 AND n <= 2"),
        (3, "n > 0.5"),
    ]
    assert physical_plan(result_df).count("CASE WHEN") == 1


def test_learned_rules_generalise_to_unseen_documents(spark, sample_data, large_data):
    docs = DOCUMENTS.read(spark, sample_data)
    labels = LABELS.read(spark, sample_data)
    rules = learn_quality_rules(docs, labels, max_examples=350)
    result_df = apply_quality_rules(DOCUMENTS.read(spark, large_data), rules, 0, 100)
    keep_rates = keep_rate_by_quality(spark, result_df, large_data)
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.08
    long_prose_df = result_df.where(
        "n_words > 3000 AND n_symbols = 0 AND n_loop_words < n_words / 20"
    )
    assert set(collect_tuples(long_prose_df, "kept")) == {(True,)}
    assert physical_plan(result_df.where("kept")).count("ArrowEvalPython") == 1


def test_tolerates_null_duplicate_and_unmatched_labels(spark):
    docs = make_corpus(
        spark,
        [make_low_quality_text(3 * n) if n % 2 else make_prose(n) for n in range(24)],
    )
    label_rows = [(n, 1 - n % 2) for n in range(20)] * 2 + [
        (1, 1),
        (20, None),
        (None, 0),
        (99, 0),
    ]
    rules = learn_quality_rules(
        docs, df_from_tuples(spark, "doc_id bigint, quality int", label_rows)
    )
    filtered_df = apply_quality_rules(docs, rules).where("kept")
    assert collect_tuples(filtered_df, "doc_id") == [(n,) for n in range(0, 24, 2)]


def test_base_rule_boundary_values(spark):
    def make_text(n_unique: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_unique)), *"a" * n_repeated])

    result_df = apply_quality_rules(
        make_corpus(
            spark, [make_text(49, 0), make_text(25, 25), make_text(24, 26), None]
        ),
        [],
    )
    assert collect_tuples(result_df, "doc_id", "base_failed", "kept") == [
        (0, True, False),
        (1, False, True),
        (2, True, False),
        (3, True, False),
    ]


def test_sample_document_statistics_match_reference(spark, sample_data):
    actual = collect_by_id(queries.quality_rule_verdicts(spark, sample_data))
    for doc_id, text in read_texts(sample_data).items():
        assert base_statistics(text).items() <= actual[doc_id].items()
