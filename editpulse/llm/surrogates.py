"""Pseudonymise personal data with realistic surrogates, using only built-in Spark functions.

Each entity in the corpus gets one surrogate of the same kind, script and gender, derived from a
secret key. A candidate that collides with a real value or another entity's surrogate is
regenerated, so the mapping is consistent and one-to-one across the corpus. The surrogate is then
formatted to match each mention.
"""

import hmac
import itertools
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm import personal_data
from editpulse.llm.corpus import (
    with_lookup_column,
    row_key,
    unique_column_name,
    sanitize_text,
)
from editpulse.operators.joins import skew_aware_join
from editpulse.storage.workspace import materialize

# Lengthen a surrogate after this many collisions, as its format may be running out of values.
DRAWS_PER_LENGTH = 6

# Consonants and vowels used to generate synthetic words in each script.
_CONSONANTS_AND_VOWELS = {
    "Latin": ("bdfgklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδκλμνπρτφχ", "αεηιο"),
}

# Inclusive ranges of common letters in other scripts.
_LETTER_RANGES = {
    "Arabic": "بغ",
    "Devanagari": "कह",
    "Han": "一丿",
    "Hangul": "가갛",
    "Hebrew": "את",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Thai": "กฮ",
}

# Suffixes that indicate gender in Russian and Greek family names.
_GENDER_ENDING = "((?:ов|ев|ёв|ин)а?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[ηήαά]ς?)$"

_ENTITY_KEYS = ["kind", "value"]


def _seeded_int(index: Column | int, choices: int) -> Column:
    """Return an integer in [0, `choices`) derived from the row's secret `seed` and `index`."""
    return F.pmod(F.xxhash64("seed", F.lit(index)), F.lit(choices)).cast("int")


def _seeded_choice(index: Column, options: Sequence[str]) -> Column:
    """Deterministically pick one of `options`, which must all have the same length."""
    width = len(options[0])
    return F.substring(
        F.lit("".join(options)), _seeded_int(index, len(options)) * width + 1, width
    )


def _build_string(length: Column, generate_part: Callable[[Column], Column]) -> Column:
    placeholders = F.array_repeat(F.lit(0), length.cast("int"))
    return F.array_join(
        F.transform(placeholders, lambda _, index: generate_part(index)), ""
    )


def _choose_by_script(text: Column, choices: dict[str, Column]) -> Column:
    """Select the choice for the script of the first character of `text`, defaulting to Latin."""
    branches = (
        F.when(text.rlike(rf"^\p{{Is{name}}}"), value)
        for name, value in choices.items()
    )
    return F.coalesce(*branches, choices["Latin"])


def _generate_digits(length: Column) -> Column:
    return _build_string(length, lambda index: _seeded_int(index, 10).cast("string"))


def _luhn_remainder(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    terms = F.transform(
        reversed_digits, lambda d, i: F.when(i % 2 == 1, F.get(doubled, d)).otherwise(d)
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _generate_card_number(value: Column, extra_length: int) -> Column:
    """Generate a number on the same network that passes the Luhn check iff the original does."""
    payload = F.concat(
        F.left(value, F.lit(1)), _generate_digits(F.length(value) - 2 + extra_length)
    )
    checksum_diff = _luhn_remainder(value) - _luhn_remainder(
        F.concat(payload, F.lit("0"))
    )
    return F.concat(payload, F.pmod(checksum_diff, F.lit(10)).cast("string"))


def _generate_email(value: Column, extra_length: int) -> Column:
    """Replace letters and digits, preserving the address's scripts, layout and top-level domain."""
    alphabets = {
        script: "".join(groups) for script, groups in _CONSONANTS_AND_VOWELS.items()
    } | {
        script: "".join(map(chr, range(ord(first), ord(last) + 1)))
        for script, (first, last) in _LETTER_RANGES.items()
    }

    def replace_character(character: Column, index: Column) -> Column:
        letters = {
            script: _seeded_choice(index, alphabet)
            for script, alphabet in alphabets.items()
        }
        digit = F.when(character.rlike(r"\p{N}"), _seeded_int(index, 10).cast("string"))
        replacement = digit.when(
            character.rlike(r"\p{L}"), _choose_by_script(character, letters)
        )
        return replacement.otherwise(character)

    prefix = F.concat(
        F.lit("a" * extra_length), F.regexp_replace(value, r"(?<=\.)[^.]+$", "")
    )
    masked_prefix = F.array_join(
        F.transform(F.split(prefix, ""), replace_character), ""
    )
    return F.concat(masked_prefix, F.substring_index(value, ".", -1))


def _generate_family_name(value: Column, extra_length: int) -> Column:
    """Generate a pronounceable name of similar length, with the same script and gender suffix."""
    suffix = F.regexp_extract(value, _GENDER_ENDING, 1)
    n_syllables = (
        F.greatest(F.floor((F.length(value) - F.length(suffix)) / 2), F.lit(2))
        + extra_length
    )

    def generate_stem(consonants: str, vowels: str) -> Column:
        syllables = [vowel + consonant for vowel in vowels for consonant in consonants]
        initial = _seeded_choice(F.lit(-1), consonants.upper())
        return F.concat(
            initial,
            _build_string(n_syllables, lambda index: _seeded_choice(index, syllables)),
        )

    stems = {
        script: generate_stem(*groups)
        for script, groups in _CONSONANTS_AND_VOWELS.items()
    }
    return F.concat(_choose_by_script(value, stems), suffix)


def _substitute_given_name(value: Column, key: bytes) -> Column:
    """Return the next name of the same script and gender in a keyed cycle, avoiding collisions."""
    pairs = []
    for names in personal_data.GIVEN_NAMES.values():
        cycle = sorted(
            names.split(), key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        pairs += map(":".join, zip(cycle, cycle[1:] + cycle[:1]))
    return F.str_to_map(F.lit(",".join(pairs)))[value]


def _generate_candidates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    kind = F.col("kind")
    value = F.col("value")
    extra_length = attempt // DRAWS_PER_LENGTH
    salt = F.lit(hmac.digest(key, f"attempt {attempt}".encode(), "sha256").hex())
    seed = F.sha2(F.concat(salt, F.sha2(F.concat_ws(":", salt, kind, value), 256)), 256)
    octets = [(_seeded_int(index, 254) + 1).cast("string") for index in range(-4, 0)]
    number = F.concat(
        (_seeded_int(-1, 7) + 2).cast("string"),
        _generate_digits(F.length(value) - 1 + extra_length),
    )
    surrogate = (
        F.when(kind == "email", _generate_email(value, extra_length))
        .when(kind == "family_name", _generate_family_name(value, extra_length))
        .when(kind == "card", _generate_card_number(value, extra_length))
        .when(
            kind == "ip",
            F.concat(F.concat_ws(".", *octets), _generate_digits(F.lit(extra_length))),
        )
        .otherwise(number)
    )
    return entities.withColumn("seed", seed).select(
        *_ENTITY_KEYS, surrogate.alias("surrogate")
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a `surrogate` that is unique within its kind.

    Given names are permuted among themselves. No other surrogate equals a real value. When
    candidates collide, the entity with the smallest value keeps the surrogate and the rest retry.
    """
    entities = materialize(entities.select(*_ENTITY_KEYS).distinct(), "entities")
    is_given_name = F.col("kind") == "given_name"
    assignments = [
        entities.filter(is_given_name).withColumn(
            "surrogate", _substitute_given_name(F.col("value"), key)
        )
    ]
    reserved = entities.withColumnRenamed("value", "surrogate")
    pending = entities.filter(~is_given_name)
    for attempt in itertools.count():
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        candidates = _generate_candidates(pending, key, attempt).join(
            reserved, ["kind", "surrogate"], "anti"
        )
        accepted = candidates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        accepted = materialize(accepted, "surrogates")
        accepted = accepted.filter(
            ~F.col("surrogate").isin(personal_data.ALL_GIVEN_NAMES)
        )
        assignments.append(accepted)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
        pending = materialize(pending.join(accepted, _ENTITY_KEYS, "anti"), "waiting")


def _format_surrogate(mention: Column) -> Column:
    """Format the row's `surrogate` with the mention's separators, country code or casing."""
    kind = F.col("kind")
    surrogate = F.col("surrogate")
    digits = personal_data.extract_digits(mention)
    country_code = F.left(digits, F.length(digits) - F.length("value"))
    formatted_number = _interleave_strings(
        F.split(mention, r"\d"), F.split(F.concat(country_code, surrogate), "")
    )
    return (
        F.when(kind.isin("phone", "card", "ssn"), formatted_number)
        .when(
            mention.rlike(r"^\P{Ll}*$") & mention.rlike(r"\p{Lu}"), F.upper(surrogate)
        )
        .otherwise(surrogate)
    )


def _interleave_strings(segments: Column, values: Column) -> Column:
    pairs = F.zip_with(
        segments, values, lambda segment, value: F.concat_ws("", segment, value)
    )
    return F.array_join(pairs, "")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Rewrite `text` with surrogates, and add `n_replaced` and the distinct `replaced_kinds`.

    Names, e-mail and IPv4 addresses, and phone, card and social security numbers are replaced. The
    same key and corpus give the same result. Keys derived from `key` are part of the query plan, so
    keep Spark's event logs as private as the key.

    Texts without a mention, including nulls, are unchanged. Every row is processed regardless of
    its id, and other columns pass through unless they share a name with one of the two new columns.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    texts = docs.select(row_key().alias("key"), sanitize_text().alias("text"))
    matches = F.regexp_extract_all(
        "text", personal_data.mention_pattern(F.col("text")), 0
    )
    mention = F.col("mention")
    mentions = (
        texts.select("key", F.posexplode(matches).alias("place", "mention"))
        .withColumn("kind", personal_data.classify_mention(mention))
        .withColumn("value", personal_data.normalize_mention(mention, F.col("kind")))
    )
    mentions = materialize(mentions, "mentions")

    resolved = skew_aware_join(mentions, assign_surrogates(mentions, key), _ENTITY_KEYS)
    replacement = F.struct("place", "kind", _format_surrogate(mention).alias("text"))
    replacements_by_key = resolved.groupBy("key").agg(
        F.sort_array(F.collect_set(replacement)).alias("value")
    )
    temp_column = unique_column_name(docs, "replacements")
    replacements = F.col(temp_column)
    segments = F.split(sanitize_text(), personal_data.mention_pattern(sanitize_text()))
    rewritten = F.when(
        replacements.isNotNull(), _interleave_strings(segments, replacements["text"])
    )
    kinds = F.coalesce(replacements["kind"], F.array())
    output_columns = {
        "text": rewritten.otherwise(F.col("text")),
        "n_replaced": F.zeroifnull(F.array_size(replacements)).cast("bigint"),
        "replaced_kinds": F.sort_array(F.array_distinct(kinds)),
    }
    joined = with_lookup_column(
        docs, row_key(), materialize(replacements_by_key, "replacements"), temp_column
    )
    return joined.withColumns(output_columns).drop(temp_column)
