"""Encoding and decoding exactly match the tokenizers library."""

import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from editpulse.llm import queries, tokens
from editpulse.llm.bpe import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_prose,
    read_texts,
)
from tests.support import df_from_tuples

VOCABULARY = tokens.load_vocabulary()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
)

EDGE_CASE_FRAGMENTS = [
    *"' s t re ve m ll d S a the 1 23 . ?! é ß 漢 ² Ⅷ 😀 e\u0301 <|endoftext|> <|end | >".split(),
    *" \n\t\r\x0b\x1c\x00\u0085\u00a0\u1680\u2003\u2028\u205f\u3000\u200b\u180e\ufeff",
]


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, "<u4").tolist()


def assert_encoding_matches_reference(texts: list[str]) -> None:
    encoded = VOCABULARY.encode(pa.array(texts, pa.string()))
    assert [unpack_token_ids(ids) for ids in encoded.to_pylist()] == [
        reference_token_ids(text) for text in texts
    ]
    assert VOCABULARY.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_encodes_mixed_contractions_whitespace_and_special_tokens():
    rng = np.random.default_rng(0)
    samples = (
        rng.integers(len(EDGE_CASE_FRAGMENTS), size=rng.integers(12))
        for _ in range(20_000)
    )
    assert_encoding_matches_reference(
        ["".join(EDGE_CASE_FRAGMENTS[i] for i in indices) for indices in samples]
    )


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text(), min_size=1, max_size=8))
def test_encodes_arbitrary_texts(texts):
    assert_encoding_matches_reference(texts)


def test_character_classes_match_reference_across_unicode_planes():
    code_points = [cp for cp in range(0, 0x32400, 7) if not 0xD800 <= cp < 0xE000]
    assert_encoding_matches_reference(
        [f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points]
    )


def test_encodes_long_runs_without_word_boundaries():
    long_word = "".join(filter(str.islower, make_prose(1, 2000)))
    assert_encoding_matches_reference(
        [long_word, "a" * 5001, " " * 3000, "=" * 999, "0123" * 500, "ab" * 32 + "a"]
    )


def test_edge_case_texts_round_trip(spark):
    encoded_df = tokens.encode(make_corpus(spark, EDGE_CASE_TEXTS), VOCABULARY).drop(
        "text"
    )
    actual = collect_by_id(tokens.decode(encoded_df, VOCABULARY))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert unpack_token_ids(actual[doc_id]["token_ids"]) == reference_token_ids(
            text
        )
        assert actual[doc_id]["n_tokens"] == len(reference_token_ids(text))
        assert actual[doc_id]["text"] == (text or "")


def test_decoding_truncated_and_unknown_ids_matches_reference(spark):
    ids = reference_token_ids("漢字 😀<|endoftext|>")
    cases = [ids[:1], ids[1:], ids[:-2], [*ids, 60_000], []]
    rows = [
        (doc_id, np.array(case, "<u4").tobytes()) for doc_id, case in enumerate(cases)
    ] + [(9, None)]
    encoded_df = df_from_tuples(spark, "doc_id bigint, token_ids binary", rows)
    actual = collect_by_id(tokens.decode(encoded_df, VOCABULARY))
    assert actual[9]["text"] == ""
    for doc_id, case in enumerate(cases):
        assert actual[doc_id]["text"] == REFERENCE_TOKENIZER.decode(
            case, skip_special_tokens=False
        )


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert unpack_token_ids(
        tokens.encode(docs, VOCABULARY).first().token_ids
    ) == reference_token_ids("a�b")


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(
            json.loads(REFERENCE_TOKENIZER.to_str()) | {"normalizer": {"type": "NFC"}}
        )


def test_sample_document_digests_match_reference(spark, sample_data):
    texts = read_texts(sample_data)
    actual = collect_by_id(queries.token_round_trip(spark, sample_data))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected_ids = np.array(reference_token_ids(text), "<u4")
        assert actual[doc_id] == {
            "doc_id": doc_id,
            "n_tokens": len(expected_ids),
            "ids_sha256": hashlib.sha256(expected_ids).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
