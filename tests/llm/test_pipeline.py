"""Each corpus pipeline stage is applied to the output of the previous stage.

The secret token and low-quality texts are synthetic test data.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from editpulse.llm.corpus import DOCUMENTS
from tests.llm.support import make_prose
from tests.llm.test_packing import group_pieces, concat_token_ids
from tests.llm.test_quality import make_low_quality_text
from tests.llm.test_tokens import reference_token_ids
from tests.support import collect_dicts, df_from_dicts, collect_tuples


def table(spark, rows):
    records = (
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    )
    return df_from_dicts(spark, records, DOCUMENTS.schema)


def test_packs_only_filtered_deduplicated_and_masked_text(spark, tmp_path):
    clean_texts = {n: make_prose(n, 200) for n in range(30)} | {
        30: make_prose(30, 9000)
    }
    edge_cases = {
        40: clean_texts[0].lower(),
        41: clean_texts[1] + " One more sentence.",
        42: f"{make_prose(42)} token=madeupmadeup end.",
        43: None,
        44: "",
    }
    rows = [
        *clean_texts.items(),
        *edge_cases.items(),
        (2, clean_texts[2]),
        (None, make_prose(45)),
    ]
    rows += [(n, make_low_quality_text(n)) for n in range(50, 62)]
    table(spark, rows).write.parquet(str(tmp_path / DOCUMENTS.file_name))

    pieces = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    expected = clean_texts | {
        40: edge_cases[40],
        42: f"{make_prose(42)} token=[SECRET] end.",
    }
    del expected[0]
    packed = {
        doc_id: concat_token_ids(group)
        for doc_id, group in group_pieces(pieces, "doc_id", "start").items()
    }
    assert packed == {
        doc_id: reference_token_ids(text) + [1] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_classifier", [None, 1, 1, 2]),
        ("exact_dedup", [2, 4]),
        ("ngram_jaccard_join", [1, 3, 4]),
        ("secret_scan", [None, 1, 1, 2, 3, 4]),
        ("packing", [1, 2, 3, 4]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, name, kept_ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, make_prose(1)),
        (1, make_prose(1)),
        (1, make_prose(1)),
        (2, make_prose(1)),
        (3, None),
        (4, ""),
    ]
    extra_columns = dict.fromkeys(
        ["kept", "n_redacted", "class_id", "start"], F.lit("extra")
    )
    result_df = stage(spark, table(spark, rows).withColumns(extra_columns), "unused")
    assert collect_tuples(result_df, "doc_id") == [(doc_id,) for doc_id in kept_ids]
    assert name == "packing" or result_df.dtypes == table(spark, []).dtypes
    assert collect_dicts(stage(spark, table(spark, []), "unused")) == []


def test_masking_updates_character_count(spark):
    masked_df = corpus_pipeline.mask_secrets(
        spark, table(spark, [(1, "é token=madeupmadeup")]), ""
    )
    assert collect_tuples(masked_df, "text", "n_chars") == [("é token=[SECRET]", 16)]
