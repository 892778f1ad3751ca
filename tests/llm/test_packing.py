"""Packed pieces contain each token once, fill their sequences and reconstruct the documents."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from editpulse.llm import packing, queries
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, make_prose, read_texts
from tests.llm.test_tokens import VOCABULARY, unpack_token_ids, reference_token_ids
from tests.support import collect_dicts, df_from_tuples


def group_pieces(
    pieces: list[dict], group_col: str, position_col: str
) -> dict[int, list[dict]]:
    """Group pieces by document or sequence in position order, asserting they are contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert piece["length"] > 0
        assert piece[position_col] == sum(
            previous["length"] for previous in groups[piece[group_col]]
        )
        groups[piece[group_col]].append(piece)
    return groups


def sequence_lengths(pieces: list[dict]) -> list[int]:
    by_sequence = group_pieces(pieces, "sequence_id", "offset").values()
    return sorted(sum(piece["length"] for piece in group) for group in by_sequence)


def concat_token_ids(pieces: list[dict]) -> list[int]:
    return unpack_token_ids(b"".join(piece["token_ids"] for piece in pieces))


@pytest.mark.parametrize("open_windows, max_padding", [(1, 0), (8, 3)])
def test_pieces_reconstruct_documents(spark, open_windows, max_padding):
    texts = (
        EDGE_CASE_TEXTS
        + [make_prose(seed, 1 + seed * 7 % 90) for seed in range(150)]
        + [make_prose(0, 9)] * 20
    )
    packed_df = packing.pack(
        make_corpus(spark, texts), VOCABULARY, 7, 100, open_windows, max_padding
    )
    pieces = collect_dicts(packed_df)
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        expected_ids = reference_token_ids(text) + [7]
        assert concat_token_ids(by_document[doc_id]) == expected_ids
        assert {piece["doc_tokens"] for piece in by_document[doc_id]} == {
            len(expected_ids)
        }
    assert all(
        100 - max_padding <= length <= 100 for length in sequence_lengths(pieces)[1:]
    )


def test_pack_uses_best_fit_and_emits_fullest_window(spark):
    sizes = [5, 7, 2, 6, 4, 1]
    rows = [(doc_id, " a" * (size - 1)) for doc_id, size in enumerate(sizes)]
    docs = df_from_tuples(spark, "doc_id bigint, text string", rows).coalesce(1)
    pieces = collect_dicts(
        packing.pack(docs, VOCABULARY, 1, capacity=10, open_windows=2, max_padding=10)
    )
    groups = group_pieces(pieces, "sequence_id", "offset").values()
    # Best fit packs size 2 with size 7 rather than size 5. Size 6 fits neither window, so the
    # fullest one (7 + 2) is emitted before size 1 is processed.
    assert sorted([piece["doc_id"] for piece in group] for group in groups) == [
        [0, 5],
        [1, 2],
        [3, 4],
    ]


def test_partial_sequences_are_merged_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITIONS_PER_MERGE", 4)
    docs = spark.range(8, numPartitions=8).selectExpr("id AS doc_id", "' a a' AS text")
    assert sequence_lengths(
        collect_dicts(packing.pack(docs, VOCABULARY, 1, 10, max_padding=0))
    ) == [2, 2, 10, 10]


@pytest.mark.parametrize("words, slots", [(2, 12), (3, 4), (11, 12)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, slots):
    pieces_df = packing.pack(
        make_corpus(spark, [" a" * (words - 1), ""]), VOCABULARY, 1, 12, 4, 0
    )
    (sequence,) = collect_dicts(
        packing.assemble_sequences(pieces_df, padding_id=300, capacity=12)
    )
    (sorted_pieces,) = group_pieces(
        collect_dicts(pieces_df), "sequence_id", "offset"
    ).values()
    assert sequence["n_tokens"] == words + 1
    assert sequence["piece_offsets"] == [piece["offset"] for piece in sorted_pieces]
    assert unpack_token_ids(sequence["token_ids"]) == concat_token_ids(
        sorted_pieces
    ) + [300] * (slots - words - 1)


def test_sample_document_checksums_and_padding(spark, sample_data):
    pieces = collect_dicts(queries.packed_pieces(spark, sample_data))
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, text in read_texts(sample_data).items():
        expected_ids = np.array(reference_token_ids(text) + [1], "<u4")
        assert sum(piece["length"] for piece in by_document[doc_id]) == len(
            expected_ids
        )
        for piece in by_document[doc_id]:
            assert piece["ids_crc32"] == zlib.crc32(
                expected_ids[piece["start"] :][: piece["length"]]
            )
    assert all(2040 <= length <= 2048 for length in sequence_lengths(pieces)[1:])
