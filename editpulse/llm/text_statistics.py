"""Text quality statistics, computed over whole texts in one pass without a shuffle."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.batches import (
    unique_per_segment,
    apply_arrow_udf,
    count_per_segment,
    run_starts,
)
from editpulse.llm.corpus import unique_column_name, sanitize_text
from editpulse.llm.words import TokenizedTexts, splitmix64_mix

COUNTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur at least twice",
    "n_loop_words": "words in three-word windows that occur at least three times",
    "n_distinct_words": "different words",
    "n_lines": "lines with a word",
    "n_letters": "letters and combining marks",
    "n_capitals": "upper-case letters",
    "n_digits": "digits and other numerals",
    "n_full_stops": "full stops and question marks",
    "n_exclamations": "exclamation marks",
}

_BLANK, _CAPITAL, _LETTER, _DIGIT, _SYMBOL, _FULL_STOP, _EXCLAMATION, _OTHER = range(8)

_LISTED_KINDS = (
    dict.fromkeys(" \t\n\v\f\r", _BLANK)
    | dict.fromkeys("#*$%&|<>", _SYMBOL)
    | dict.fromkeys(".?。？।؟", _FULL_STOP)
    | dict.fromkeys("!！", _EXCLAMATION)
)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    return _DIGIT if category[0] == "N" else _LISTED_KINDS.get(character, _OTHER)


def _character_counts(texts: pa.Array, words: TokenizedTexts) -> dict[str, np.ndarray]:
    code_points = np.frombuffer(
        words.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    kind_lookup = np.zeros(code_points.max(initial=0x7F) + 1, np.uint8)
    charset = [
        *range(0x80),
        *np.flatnonzero(np.bincount(code_points[code_points >= 0x80])),
    ]
    kind_lookup[charset] = [
        _classify_character(chr(code_point)) for code_point in charset
    ]
    bin_indices = np.repeat(np.arange(len(texts)) * 8, pc.utf8_length(texts).to_numpy())
    bin_indices += kind_lookup[code_points]
    kind_counts = np.bincount(bin_indices, minlength=len(texts) * 8).reshape(-1, 8).T
    return {
        "word_chars": kind_counts.sum(axis=0) - kind_counts[_BLANK],
        "n_symbols": kind_counts[_SYMBOL],
        "n_letters": kind_counts[_LETTER] + kind_counts[_CAPITAL],
        "n_capitals": kind_counts[_CAPITAL],
        "n_digits": kind_counts[_DIGIT],
        "n_full_stops": kind_counts[_FULL_STOP],
        "n_exclamations": kind_counts[_EXCLAMATION],
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    split_texts = pc.split_pattern(texts, "\n")
    lines = pc.dictionary_encode(split_texts.flatten())
    has_word = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]").take(
        lines.indices
    )
    text_indices = pc.list_parent_indices(split_texts).filter(has_word).to_numpy()
    keys = np.sort(text_indices << 32 | lines.indices.filter(has_word).to_numpy())
    return {
        "n_lines": np.bincount(text_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts)
        ),
    }


def phrase_frequencies(words: TokenizedTexts) -> np.ndarray:
    """For each word, return the highest within-text frequency of any trigram that covers it."""
    starts = np.flatnonzero(words.remaining() >= 3)
    keys = words.window_hashes(starts, 3) + splitmix64_mix(
        words.owner[starts].view(np.uint64)
    )
    order = np.argsort(keys)
    sizes = np.diff(run_starts(keys[order]), append=len(keys))
    trigram_counts = np.zeros(len(words) + 2, np.int64)
    trigram_counts[starts[order] + 2] = np.repeat(sizes, sizes)
    return np.maximum(
        np.maximum(trigram_counts[2:], trigram_counts[1:-1]), trigram_counts[:-2]
    )


def _word_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    frequencies = phrase_frequencies(words)
    return {
        "n_words": words.counts,
        "n_repeat_words": count_per_segment(frequencies >= 2, words.first),
        "n_loop_words": count_per_segment(frequencies >= 3, words.first),
        "n_distinct_words": np.diff(unique_per_segment(words.hashes, words.first)[1]),
    }


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    counts = _word_counts(words) | _line_counts(texts) | _character_counts(texts, words)
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], list(COUNTS))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a column for each of `COUNTS`. All are 0 for a null or empty text."""
    temp_column = unique_column_name(docs, "measured")
    fields = ", ".join(f"{name}: bigint" for name in COUNTS)
    docs = docs.withColumn(
        temp_column,
        apply_arrow_udf(_compute_statistics, sanitize_text(), f"struct<{fields}>"),
    )
    return docs.withColumns({name: F.col(temp_column)[name] for name in COUNTS}).drop(
        temp_column
    )


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide two counts, returning 0 when the denominator is 0."""
    return F.zeroifnull(F.try_divide(numerator, denominator))
