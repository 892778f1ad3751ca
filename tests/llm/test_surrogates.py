"""Surrogates preserve PII type, format, gender and script, and map one-to-one to entities.

All names, addresses and numbers in this file are synthetic test data.
"""

import re

import pytest

from editpulse.llm import queries, surrogates
from editpulse.llm.personal_data import GIVEN_NAMES
from editpulse.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, read_texts
from tests.support import df_from_tuples, collect_tuples

KEY = b"made-up key"

TEXTS = {
    "email": "Mail ann.42@mail7.example.com, or ANN.42@MAIL7.EXAMPLE.COM, or яна@почта.example.",
    "phone": "+1 (706) 555-0138 is 706.555.0138, not +49 30 5550138 today",
    "card": "4111 1111 1111 1111 = 4111111111111111 ≠ 5111-1111-1111-1111",
    "numbers": "😀 from 192.0.2.17 and 192.000.002.017, SSN 900-12-3456.",
    "names": "Maria Lindqvist met Dr. John McAllen. Then Lindqvist left, and John too.",
    "elsewhere": "Frau Lindqvist has 706-555-0138",
    "scripts": "Анна Смирнова, Иван Смирнов, Ελένη Παπαδοπούλου",
    "whole names": "Mr. Ethan Quorn, John F. Kesswick, Mary Jane Wexley, Hugo van der Brugg "
    "and Emma O'Dwyer met. Kesswick left.",
    "long": " ".join(f"é user{n % 700}@mail.example" for n in range(6000)),
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "Version 1.2.3.4.5 of 2026-10-25 costs 1,299 @ Maria in New York.",
    "Mr. ",
]


@pytest.fixture(scope="module")
def rewritten(spark) -> dict:
    docs = make_corpus(spark, [*TEXTS.values(), *NON_PII_TEXTS])
    rows = [
        row
        for _, row in sorted(collect_by_id(replace_personal_data(docs, KEY)).items())
    ]
    return dict(zip(TEXTS, rows)) | {"harmless": rows[len(TEXTS) :]}


def parts(rewritten: dict, case: str, pattern: str) -> tuple[str, ...]:
    """Return the capture groups from the rewritten text, asserting none occur in the original."""
    match = re.fullmatch(pattern, rewritten[case]["text"])
    assert match, rewritten[case]["text"]
    assert not any(group in TEXTS[case] for group in match.groups())
    return match.groups()


def passes_luhn(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_email_surrogates_preserve_format_case_and_script(rewritten):
    latin_pattern = r"[a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com"
    pattern = (
        rf"Mail ({latin_pattern}), or (\S+), or ([а-я]{{3}}@[а-я]{{5}})\.example\."
    )
    lower, upper, _ = parts(rewritten, "email", pattern)
    assert upper == lower.upper()
    assert rewritten["email"]["n_replaced"] == 3
    assert rewritten["email"]["replaced_kinds"] == ["email"]


def test_phone_surrogates_are_consistent_across_formats_and_documents(rewritten):
    pattern = r"\+1 (\(\d{3}\) \d{3}-\d{4}) is (\d{3}\.\d{3}\.\d{4}), not \+49 (\d\d \d{7}) today"
    first, second, _ = parts(rewritten, "phone", pattern)
    (third,) = parts(rewritten, "elsewhere", r"Frau \w+ has (\d{3}-\d{3}-\d{4})")
    assert len({re.sub(r"\D", "", number) for number in (first, second, third)}) == 1


def test_card_surrogates_preserve_network_and_luhn_validity(rewritten):
    pattern = r"(4\d{3}(?: \d{4}){3}) = (\d{16}) ≠ (5\d{3}(?:-\d{4}){3})"
    spaced, plain, invalid = parts(rewritten, "card", pattern)
    assert spaced.replace(" ", "") == plain
    assert passes_luhn(plain) and not passes_luhn(invalid)


def test_replaces_family_name_after_unknown_given_name_initial_or_particle(rewritten):
    pattern = r"Mr\. (\w+) (\w+), \w+ F\. (\w+), \w+ (\w+) (\w+), \w+ van der (\w+) "
    names = parts(rewritten, "whole names", pattern + r"and \w+ (\w+) met\. \3 left\.")
    assert len(set(names)) == 7


def test_replaces_ip_addresses_and_ssns(rewritten):
    pattern = r"😀 from (\d+\.\d+\.\d+\.\d+) and \1, SSN (\d{3}-\d\d-\d{4})\."
    ip_address, _ = parts(rewritten, "numbers", pattern)
    assert all(0 < int(octet) < 255 for octet in ip_address.split("."))


def test_name_surrogates_preserve_gender_and_coreference(rewritten):
    pattern = (
        r"(\w+) ([A-Z][a-z]+) met Dr\. (\w+) ([A-Z][a-z]+)\. Then \2 left, and \3 too\."
    )
    female_name, female_surname, male_name, male_surname = parts(
        rewritten, "names", pattern
    )
    assert female_name in GIVEN_NAMES["Latin", "female"].split()
    assert male_name in GIVEN_NAMES["Latin", "male"].split()
    assert (
        parts(rewritten, "elsewhere", r"Frau (\w+) .*")
        == (female_surname,)
        != (male_surname,)
    )


def test_name_surrogates_preserve_script_and_gendered_suffix(rewritten):
    pattern = r"(\w+) ([А-Я][а-я]+ова), (\w+) ([А-Я][а-я]+ов), (\w+) ([Α-Ω][α-ω]+ου)"
    given_names = parts(rewritten, "scripts", pattern)[::2]
    expected_groups = [
        ("Cyrillic", "female"),
        ("Cyrillic", "male"),
        ("Greek", "female"),
    ]
    assert all(
        name in GIVEN_NAMES[group].split()
        for name, group in zip(given_names, expected_groups)
    )


def test_replaces_thousands_of_mentions_in_one_document(rewritten):
    pairs = set(
        zip(TEXTS["long"].split(), rewritten["long"]["text"].split(), strict=True)
    )
    assert len(pairs) == len({new for _, new in pairs}) == 701
    assert [old for old, new in pairs if old == new] == ["é"]


def test_texts_without_pii_are_unchanged(rewritten):
    assert [(row["text"], row["n_replaced"]) for row in rewritten["harmless"]] == [
        (text, 0) for text in NON_PII_TEXTS
    ]


def test_surrogates_are_unique_when_value_space_is_exhausted(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "DRAWS_PER_LENGTH", 2)
    values = {f"{n // 10}@{n % 10}.example" for n in range(80)}
    entities_df = df_from_tuples(
        spark, "kind string, value string", [("email", value) for value in values]
    )
    surrogate_by_value = dict(
        collect_tuples(assign_surrogates(entities_df, KEY), "value", "surrogate")
    )
    assert surrogate_by_value.keys() == values
    assert len(set(surrogate_by_value.values()) - values) == 80


def test_surrogates_are_deterministic_per_key(spark):
    entities_df = df_from_tuples(
        spark, "kind string, value string", [("phone", "7065550138")]
    )
    baseline, with_same_key, with_other_key = (
        collect_tuples(assign_surrogates(entities_df, key))
        for key in (KEY, KEY, b"other")
    )
    assert baseline == with_same_key != with_other_key


def test_replaces_all_addresses_and_numbers_in_sample_documents(spark, sample_data):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d+\) 555-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    actual = collect_by_id(queries.pseudonymised_texts(spark, sample_data))
    for doc_id, text in read_texts(sample_data).items():
        pii_values = pii_pattern.findall(text)
        assert actual[doc_id]["n_replaced"] == len(pii_values)
        assert not any(value in actual[doc_id]["text"] for value in pii_values)
        assert pii_values or actual[doc_id]["text"] == text
