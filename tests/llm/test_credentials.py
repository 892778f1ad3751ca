"""Tests for credential detection: strong matches always count; weak ones need a complementary match.

Every credential in this file is fake and grants no access.
"""

import hashlib
import random
import re

from editpulse.llm import queries
from editpulse.llm.credentials import STRONG_KINDS, find_secrets, redact_secrets
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, read_texts

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0000000000"
HEX = "0123456789abcdef"
FAKE_SECRET = "MadeUp0/MadeUp1+MadeUp2MadeUp3"

SECRET_KEY_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_KEY_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def strong_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in BASE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reported_secrets(row: dict) -> list[str]:
    return [
        f"{match['kind']} {row['text'][match['start'] : match['end']]}"
        for match in row["secrets"]
    ]


def test_detects_strong_spans_and_redacts_secrets_in_random_texts(spark, as_if_large):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "toKen",
        "=",
        " : ",
        '"',
        " ",
        "\n\n",
        "é😀",
        "x.y",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:17],
        HEX,
        HEX[:15],
        "token=",
        "user=ada ",
        "\ufeff",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(600)]
    texts += EDGE_CASE_TEXTS + [f"é {HEX} user=adam " * 4000]
    docs_df = make_corpus(spark, texts)
    detected = collect_by_id(find_secrets(docs_df))
    redacted = collect_by_id(redact_secrets(docs_df, mask="\x01"))
    for doc_id, text in enumerate(texts):
        spans = [
            (match["kind"], match["start"], match["end"])
            for match in detected[doc_id]["secrets"]
        ]
        assert [span for span in spans if span[0] in STRONG_KINDS] == strong_spans(text)
        masked_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        if masked_offsets:
            expected_text = "".join(
                "\x01" if i in masked_offsets else c for i, c in enumerate(text)
            )
            assert re.split("\x01+", redacted[doc_id]["text"]) == re.split(
                "\x01+", expected_text
            )
        else:
            assert redacted[doc_id]["text"] == text
        assert redacted[doc_id]["n_redacted"] == (redacted[doc_id]["text"] or "").count(
            "\x01"
        )


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        "password=hunter2": [],
        "user=adam host=db.example": [],
        "password=hunter2 pwd=hunter3": [],
        "user=adam\npassword=hunter2": ["account adam", "password hunter2"],
        "user=adam\n \npassword=hunter2": [],
        f"user=adam{' ' * 21}password=hunter2": ["account adam", "password hunter2"],
        f"user=adam{' ' * 22}password=hunter2": [],
        f"pwd='hunter2'{' ' * 22}server=db:5432": [
            "password hunter2",
            "endpoint db:5432",
        ],
        f"Token'{' ' * 40}= madeupmadeup": ["assign madeupmadeup"],
        f"user=adam {'Up' * 12}1": ["account adam", f"opaque {'Up' * 12}1"],
        FAKE_SECRET: [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": [
            f"access {FAKE_ACCESS_KEY}",
            f"opaque {FAKE_SECRET}",
        ],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET.lower()}": [f"access {FAKE_ACCESS_KEY}"],
        f"see https://api.example/{FAKE_SECRET}": [],
        f"endpoint=https://api.example/v1 {HEX}": [
            "endpoint api.example",
            f"hex {HEX}",
        ],
        "sql://adam:hunter2@db.example:1/x": [
            "account adam",
            "password hunter2",
            "endpoint db.example:1",
        ],
    }
    actual = collect_by_id(find_secrets(make_corpus(spark, cases), reach=30))
    assert {row["text"]: reported_secrets(row) for row in actual.values()} == cases


def test_partner_is_nearest_complementary_match(spark):
    text = f"user=adam {HEX} {FAKE_ACCESS_KEY}\n\n{HEX}"
    (row,) = collect_by_id(find_secrets(make_corpus(spark, [text]))).values()
    assert [
        (match["start"], match["role"], match["partner"]) for match in row["secrets"]
    ] == [
        (5, "identifier", 10),
        (10, "secret", 5),
        (27, "identifier", 10),
        (49, "secret", None),
    ]


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        f'é😀 Token = "{HEX}"': "assign:3:28,hex:12:28",
        f"api_key={FAKE_ACCESS_KEY}": "assign:0:28,access:8:28",
        f"{HEX}apikey:madeupmadeup": "hex:0:17,assign:16:35",
        "token=tooshort": "",
    }
    make_corpus(spark, cases).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_id(queries.secret_spans(spark, str(tmp_path)))
    for doc_id, expected_spans in enumerate(cases.values()):
        assert actual[doc_id]["spans"] == expected_spans
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(expected_spans.encode()).hexdigest()
        )


def test_sample_document_digests_match_reference(spark, sample_data):
    actual = collect_by_id(queries.secret_spans(spark, sample_data))
    for doc_id, text in read_texts(sample_data).items():
        spans = strong_spans(text, whole_matches=True)
        expected_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in STRONG_KINDS
        }
        digest = hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            actual[doc_id]
            == {"doc_id": doc_id, "base_sha256": digest, "spans": expected_spans}
            | counts
        )
