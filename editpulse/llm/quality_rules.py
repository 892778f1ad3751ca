"""An interpretable quality filter: two fixed base rules, followed by rules learned from labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.corpus import texts_by_id
from editpulse.llm.decision_list import Rule, first_match, learn_rules
from editpulse.llm.text_statistics import safe_divide, with_statistics


def features() -> dict[str, Column]:
    """Return the features available to rules, as expressions over `with_statistics` columns."""
    return {
        "symbol_share": safe_divide("n_symbols", "word_chars"),
        "letter_share": safe_divide("n_letters", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        "capital_share": safe_divide("n_capitals", "n_letters"),
        "loop_share": safe_divide("n_loop_words", "n_words"),
        "repeat_share": safe_divide("n_repeat_words", "n_words"),
        # Unlike the plain type-token ratio, this barely decreases as good prose gets longer.
        "word_variety": safe_divide(F.log1p("n_distinct_words"), F.log1p("n_words")),
        "duplicate_line_share": safe_divide("n_dup_lines", "n_lines"),
        "exclamations_per_word": safe_divide("n_exclamations", "n_words"),
        "full_stops_per_word": safe_divide("n_full_stops", "n_words"),
        "word_length": safe_divide("word_chars", "n_words"),
        "words_per_line": safe_divide("n_words", "n_lines"),
        "words": F.col("n_words"),
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> list[Rule]:
    """Learn rules that reject documents similar to those whose `quality` in `labels` is 0.

    Rules are fitted on the statistics of at most `max_examples` labelled documents, sampled by id
    hash. Null labels and labels with no matching document are ignored. If a document has several
    labels, the lowest is used. Returns no rules unless both classes are present.
    """
    targets_df = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")).dropna()
    )
    sample_df = targets_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    stats_df = with_statistics(texts_by_id(docs).join(F.broadcast(sample_df), "doc_id"))
    feature_columns = [column.alias(name) for name, column in features().items()]
    examples = (
        stats_df.select("doc_id", "bad", *feature_columns).toArrow().sort_by("doc_id")
    )
    return learn_rules(examples.drop_columns("doc_id").to_pandas(), "bad")


def apply_quality_rules(
    docs: DataFrame,
    rules: list[Rule],
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the `with_statistics` columns, plus `base_failed`, `failed_rule` and `kept`.

    A text fails the base rules if it has fewer than `min_words` words (null and empty texts have
    none), or more than `max_repeat_percent` of its words in repeated phrases. `failed_rule` is the
    text of the first matching rule in `rules`. Rows are evaluated independently, regardless of id.
    Other columns pass through unless their names collide with the added ones.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    result_columns = {
        "base_failed": (F.col("n_words") < min_words) | is_repetitive,
        "failed_rule": first_match(rules, features()),
    }
    evaluated_df = with_statistics(docs).withColumns(result_columns)
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull()
    )
