"""Substring prefilters that discard most raw JSON records far more cheaply than parsing them.

They have no false negatives (Palkar et al., "Filter Before You Parse", 2018). False positives are
possible, so the exact predicate must still be applied after parsing.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, map(text.contains, sorted(set(substrings))))


def may_contain_integer(raw_json: Column, numbers: range) -> Column:
    """Check whether raw JSON may contain any of a few hundred consecutive integers."""
    return _contains_any(raw_json, (str(number)[:-2] for number in numbers))


def may_contain_word(raw_json: Column, word: str) -> Column:
    """Check whether raw JSON may contain a word of ASCII letters, literal or Unicode-escaped."""
    escape_prefixes = (f"\\u00{ord(letter) // 16}" for letter in word)
    return _contains_any(raw_json, [f'"{word}"', *escape_prefixes])
