"""Tests for how every operator handles null ids, duplicates, column name conflicts and empty tables.

The email address and token in these rows are fake.
"""

import duckdb
import pytest
from pyspark.sql import functions as F

from editpulse.llm import batches, queries, reference_sql
from editpulse.llm.__main__ import main
from editpulse.llm.boilerplate import drop_boilerplate
from editpulse.llm.corpus import with_lookup_column, exclude_documents
from editpulse.llm.credentials import find_secrets, redact_secrets
from editpulse.llm.exact_dedup import exact_duplicates
from editpulse.llm.jaccard_join import similar_documents, similarity_classes
from editpulse.llm.packing import pack
from editpulse.llm.quality_classifier import score_quality, train_quality_model
from editpulse.llm.quality_rules import apply_quality_rules, learn_quality_rules
from editpulse.llm.substring_dedup import remove_repeated_passages
from editpulse.llm.surrogates import replace_personal_data
from editpulse.llm.text_statistics import with_statistics
from editpulse.llm.tokens import encode
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, make_documents, make_prose
from tests.llm.test_tokens import VOCABULARY, reference_token_ids
from tests.support import (
    assert_same_rows,
    collect_dicts,
    sort_nulls_first,
    physical_plan,
    df_from_tuples,
    collect_tuples,
)

TEXT = f"{make_prose(1, 60)} ann@mail.example token=madeupmadeup"
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (2, TEXT),
    (2, "A"),
    (3, None),
    (None, TEXT),
    (None, None),
]

CONFLICTING_COLUMNS = (
    "key value kind place count kept salt bucket start end lines dropped secrets secrets_key "
    "Measured replacements kept_bytes raw_bytes n_words token_ids fingerprint votes bad a.b"
).split()


def rules_applied(docs_df):
    labels_df = docs_df.select("doc_id", F.lit(1).alias("quality"))
    return apply_quality_rules(docs_df, learn_quality_rules(docs_df, labels_df))


# Operators that add columns, each with a predicate that is true only for rows containing `TEXT`.
ANNOTATION_STEPS = {
    "classifier": (
        lambda df: score_quality(df, train_quality_model(df)),
        "kept AND text != 'A'",
    ),
    "rules": (rules_applied, "kept"),
    "encode": (lambda df: encode(df, VOCABULARY), "n_tokens > 60"),
    "surrogates": (lambda df: replace_personal_data(df, b"key"), "n_replaced = 1"),
    "find": (find_secrets, f"size(secrets) = 1 AND get(secrets, 0).end = {len(TEXT)}"),
    "redact": (redact_secrets, "endswith(text, 'example token=[SECRET]')"),
}

# Operators that compare documents, each with a column and its expected values for ids 1, 2 and 3.
COMPARISON_STEPS = {
    "exact": (exact_duplicates, "group_size", [2, 2, 1]),
    "near": (similar_documents, "n_links", [1, 1, 0]),
    "classes": (similarity_classes, "class_id", [1, 1, 3]),
    "passages": (remove_repeated_passages, "n_removed", [0, 62, 0]),
    "lines": (lambda df: drop_boilerplate(df, 0.6, 2), "n_dropped", [2, 2, 0]),
    "pack": (
        lambda df: pack(df, VOCABULARY, 1),
        "length",
        [len(reference_token_ids(TEXT)) + 1] * 2 + [1],
    ),
}


def make_documents_with_extra_columns(spark, rows: list[tuple]):
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "host"], F.lit("extra"))
    return make_documents(spark, rows).withColumns(extra_columns)


@pytest.mark.parametrize("name", ANNOTATION_STEPS)
def test_annotation_operators_preserve_all_rows(spark, name):
    operator, predicate = ANNOTATION_STEPS[name]
    result_df = operator(make_documents_with_extra_columns(spark, ROWS))
    rows = collect_dicts(result_df.withColumn("hit", F.expr(predicate)))
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert {row[column] for row in rows for column in ("key", "Measured", "a.b")} == {
        "extra"
    }
    assert sort_nulls_first(
        (row["doc_id"], bool(row["hit"])) for row in rows
    ) == sort_nulls_first((doc_id, text == TEXT) for doc_id, text in ROWS)
    empty_df = operator(make_documents_with_extra_columns(spark, []))
    assert (empty_df.dtypes, collect_dicts(empty_df)) == (result_df.dtypes, [])


@pytest.mark.parametrize("name", COMPARISON_STEPS)
def test_comparison_operators_deduplicate_by_id(spark, name):
    operator, column, expected_values = COMPARISON_STEPS[name]
    result_df = operator(make_documents_with_extra_columns(spark, ROWS))
    assert collect_tuples(result_df, "doc_id", column) == list(
        enumerate(expected_values, 1)
    )
    empty_df = operator(make_documents_with_extra_columns(spark, []))
    assert (empty_df.dtypes, collect_dicts(empty_df)) == (result_df.dtypes, [])


@pytest.mark.parametrize("limit", [0, 1, 100])
def test_join_results_are_independent_of_broadcast_limit(spark, limit):
    docs_df = make_documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    lookup_df = df_from_tuples(
        spark, "key bigint, value string", [(2, "found"), (7, "stray")]
    )
    assert collect_tuples(
        with_lookup_column(docs_df, F.col("doc_id"), lookup_df, "note", limit)
    ) == [
        (None, "c", None),
        (1, "a", None),
        (2, "b", "found"),
    ]
    assert collect_tuples(
        exclude_documents(docs_df, lookup_df.toDF("doc_id", "note"), limit)
    ) == [(None, "c"), (1, "a")]


def test_bloom_filter_join_is_exact_with_int_ids_and_conflicting_columns(spark):
    extra_columns = dict.fromkeys(["_word", "_bits", "_wanted", "a.b"], F.lit("extra"))
    docs_df = (
        spark.range(3_000)
        .withColumns(extra_columns)
        .withColumn("doc_id", F.col("id").cast("int"))
    )
    keys_df = spark.range(0, 3_000, 10)
    filtered_df = exclude_documents(docs_df, keys_df.toDF("doc_id"), limit=16)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_tuples(filtered_df, "doc_id") == [
        (n,) for n in range(3_000) if n % 10
    ]
    joined_df = with_lookup_column(
        docs_df,
        F.col("id"),
        keys_df.selectExpr("id AS key", "-id AS value"),
        "note",
        16,
    )
    assert collect_tuples(joined_df, "id", "note") == [
        (n, None if n % 10 else -n) for n in range(3_000)
    ]


def test_results_are_independent_of_batch_size(spark, monkeypatch):
    docs_df = make_corpus(
        spark,
        EDGE_CASE_TEXTS + [make_prose(seed % 5) for seed in range(12)],
        partitions=1,
    )
    expected = collect_tuples(with_statistics(docs_df)), collect_tuples(
        remove_repeated_passages(docs_df)
    )
    monkeypatch.setattr(batches, "BATCH_BYTES", 900)
    assert (
        collect_tuples(with_statistics(docs_df)),
        collect_tuples(remove_repeated_passages(docs_df)),
    ) == expected


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.exact_copies, reference_sql.EXACT_COPIES, id="copies"),
        pytest.param(
            queries.repeated_passages, reference_sql.REPEATED_PASSAGES, id="passages"
        ),
    ],
)
def test_exact_queries_match_reference_sql(spark, sample_data, query, statement):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{sample_data}/documents.parquet'")
        expected = conn.sql(statement).to_arrow_table()
    assert_same_rows(query(spark, sample_data).toArrow(), expected)


def test_scoring_and_encoding_use_single_scan_without_shuffle(spark, small_data):
    for query, expected_udf_nodes in (
        (queries.quality_scores, 1),
        (queries.token_round_trip, 2),
    ):
        plan = physical_plan(query(spark, small_data))
        assert "Exchange" not in plan
        assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (
            1,
            expected_udf_nodes,
        )


def test_job_runs_from_cli(spark, small_data, output):
    main(["secret_spans", "--data", small_data, "--output", output])
    input_df = spark.read.parquet(f"{small_data}/documents.parquet")
    assert collect_tuples(spark.read.parquet(output), "doc_id") == collect_tuples(
        input_df, "doc_id"
    )
