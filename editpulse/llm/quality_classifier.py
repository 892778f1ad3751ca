"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. A label model estimates their accuracies
from their agreement and converts the votes into soft labels. These train a linear scorer on hashed
word, word shape and repetition features, which also covers documents where all labellers abstain.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.batches import apply_arrow_udf, map_text_batches, run_starts
from editpulse.llm.corpus import sanitize_text
from editpulse.llm.label_model import LabelModel, sigmoid
from editpulse.llm.text_statistics import (
    phrase_frequencies,
    safe_divide,
    with_statistics,
)
from editpulse.llm.words import TokenizedTexts, splitmix64_mix
from editpulse.storage.workspace import materialize

FEATURE_BITS = 14

# Vote pattern counts are collected to the driver: at most 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 12

_EXAMPLE_SCHEMA = (
    "text_hash bigint, posterior double, slots array<smallint>, shares array<float>"
)
_STEPS = 2000
_EXAMPLES_PER_STEP = 32
_LEARNING_RATE = 2.0


def heuristic_labellers() -> dict[str, Column]:
    """Return vote expressions over `with_statistics` columns: 1 good, -1 bad, null to abstain."""
    n_words = F.col("n_words")
    n_distinct = F.col("n_distinct_words")
    symbol_ratio = safe_divide("n_symbols", "word_chars")
    caps_ratio = safe_divide("n_capitals", "n_letters")
    loop_ratio = safe_divide("n_loop_words", "n_words")
    exclamation_ratio = safe_divide("n_exclamations", "n_words")
    punct_ratio = safe_divide(
        F.col("word_chars") - F.col("n_letters") - F.col("n_digits"), "word_chars"
    )
    has_sentences = F.col("n_full_stops") > 0
    has_varied_vocab = n_distinct >= F.least(0.5 * n_words, 5 * F.sqrt(n_words))
    negative_signals = {
        "symbol_heavy": symbol_ratio > 0.04,
        "punctuation_heavy": (n_words >= 20) & (punct_ratio > 0.12),
        "shouting": (n_words >= 5) & (caps_ratio > 0.6),
        "exclaiming": (n_words >= 5) & (exclamation_ratio > 0.5),
        "looping": loop_ratio > 0.5,
        "poor_vocabulary": (n_words >= 20) & (n_distinct < 2 * F.sqrt(n_words)),
        "duplicate_lines": safe_divide("n_dup_lines", "n_lines") > 0.5,
        "no_sentences": (n_words >= 50) & ~has_sentences,
    }
    positive_signals = {
        "plain_prose": (n_words >= 5)
        & (punct_ratio < 0.08)
        & (caps_ratio < 0.2)
        & (loop_ratio < 0.2),
        "varied_sentences": has_sentences
        & has_varied_vocab
        & (symbol_ratio < 0.01)
        & (exclamation_ratio < 0.1),
        "unblemished": has_sentences
        & (symbol_ratio == 0)
        & (loop_ratio == 0)
        & (caps_ratio < 0.5),
    }
    negative_votes = {
        name: F.when(signal, -1) for name, signal in negative_signals.items()
    }
    return negative_votes | {
        name: F.when(signal, 1) for name, signal in positive_signals.items()
    }


def _hash_features(words: TokenizedTexts) -> np.ndarray:
    """Return three hashed features per word: the word, its shape and its phrase frequency."""
    char_classes = np.arange(256, dtype=np.uint64)
    char_classes[0x80:] = ord("a")
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    shapes = np.ones(len(words), np.uint64)
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 8 | char_classes[words.data[positions]]
    frequencies = np.clip(phrase_frequencies(words), 1, 4).astype(np.uint64)
    hashes = np.stack(
        [words.hashes, splitmix64_mix(shapes), splitmix64_mix(frequencies)]
    )
    return (hashes >> (64 - FEATURE_BITS)).view(np.int64)


def _vectorize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace each text with a sparse vector of feature counts, normalized by word count."""
    words = TokenizedTexts(batch["text"])
    flat_indices = np.sort(
        words.owner << FEATURE_BITS | _hash_features(words), axis=None
    )
    group_starts = run_starts(flat_indices)
    row_indices, slots = np.divmod(flat_indices[group_starts], 1 << FEATURE_BITS)
    offsets = pa.array(
        np.searchsorted(row_indices, np.arange(len(batch) + 1)), pa.int32()
    )
    values = np.diff(group_starts, append=len(flat_indices)) / words.counts[row_indices]
    return (
        batch.drop_columns("text")
        .append_column(
            "slots", pa.ListArray.from_arrays(offsets, slots.astype(np.int16))
        )
        .append_column(
            "shares", pa.ListArray.from_arrays(offsets, values.astype(np.float32))
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """Estimated labeller accuracies and the linear scorer trained on the resulting soft labels."""

    accuracies: dict[str, float]
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        words = TokenizedTexts(texts)
        word_scores = self.weights[_hash_features(words)].sum(axis=0)
        means = np.bincount(words.owner, word_scores, len(texts)) / np.maximum(
            words.counts, 1
        )
        return pa.array(
            np.where(words.counts > 0, sigmoid(means + self.intercept), 0.0)
        )


def train_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit the label model on the votes for all rows, and the scorer on a sample of their texts.

    The sample contains up to `max_examples` distinct texts that received a vote, selected by
    smallest hash. If there are no votes, every text with words scores 0.5. Only `text` is read.
    """
    labellers = labellers or heuristic_labellers()
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers are supported.")
    texts_df = docs.select(sanitize_text().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    vote_array = F.array(
        *[F.zeroifnull(vote).cast("tinyint") for vote in labellers.values()]
    )
    votes_df = with_statistics(texts_df).select("text_hash", vote_array.alias("votes"))
    votes_df = materialize(votes_df, "votes")

    pattern_counts = votes_df.groupBy("votes").count().toArrow()
    votes = np.array(pattern_counts["votes"].to_pylist(), float).reshape(
        -1, len(labellers)
    )
    label_model = LabelModel.fit(votes, pattern_counts["count"].to_numpy())
    accuracies = dict(zip(labellers, label_model.accuracies.tolist()))
    if not votes.any():
        return QualityModel(accuracies, np.zeros(1 << FEATURE_BITS), 0.0)

    weights = label_model.weights.tolist()
    log_odds = sum(
        F.get("votes", index) * weight for index, weight in enumerate(weights)
    )
    voted_df = votes_df.filter(F.exists("votes", lambda vote: vote != 0))
    labels_df = voted_df.select(
        "text_hash", (1 / (1 + F.exp(-log_odds))).alias("posterior")
    )
    sampled_labels_df = labels_df.distinct().orderBy("text_hash").limit(max_examples)
    sample_df = texts_df.join(F.broadcast(sampled_labels_df), "text_hash").distinct()
    scorer_params = _fit_scorer(
        map_text_batches(sample_df, _vectorize_batch, _EXAMPLE_SCHEMA)
        .toArrow()
        .sort_by("text_hash")
    )
    # Arrow would otherwise hold the sample's memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return QualityModel(accuracies, *scorer_params)


def _fit_scorer(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on the soft labels with stochastic gradient descent.

    Features are not standardized, so rare words with little evidence get small weights.
    """
    weights = np.zeros(1 << FEATURE_BITS)
    intercept = 0.0
    batches = itertools.cycle(examples.to_batches(_EXAMPLES_PER_STEP))
    for lr, batch in zip(np.linspace(_LEARNING_RATE, 0, _STEPS), batches):
        row_indices = pc.list_parent_indices(batch["slots"]).to_numpy()
        slots, values = (
            batch[name].flatten().to_numpy() for name in ("slots", "shares")
        )
        log_odds = (
            np.bincount(row_indices, weights[slots] * values, len(batch)) + intercept
        )
        updates = (
            lr
            * (batch["posterior"].to_numpy() - sigmoid(log_odds))
            / _EXAMPLES_PER_STEP
        )
        weights += np.bincount(slots, updates[row_indices] * values, len(weights))
        intercept += updates.sum()
    return weights, float(intercept)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `quality_score` and `kept`, which is true when the score is at least `threshold`.

    A null, empty or blank text scores 0. Rows are scored independently, regardless of id. Other
    columns pass through, except that existing columns with these two names are overwritten.
    """
    scored_df = docs.withColumn(
        "quality_score", apply_arrow_udf(model.scores, sanitize_text(), "double")
    )
    return scored_df.withColumn("kept", F.col("quality_score") >= threshold)
