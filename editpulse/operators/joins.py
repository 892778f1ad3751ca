"""Joins that choose a strategy based on input size or skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.operators.skew import hot_key_condition

# At eight bytes per key, a hash table of this size takes tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000

# Above this many keys per 64-bit word, the Bloom filter's false positive rate reaches 50%.
MAX_KEYS_PER_WORD = 32


def _bloom_word_and_mask(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and three-bit mask for a hashed key."""
    one = F.lit(1).cast("bigint")
    offsets = (
        F.shiftright(key, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    flags = [F.call_function("shiftleft", one, offset) for offset in offsets]
    mask = flags[0].bitwiseOR(flags[1]).bitwiseOR(flags[2])
    return F.pmod(F.shiftright(key, 18), F.lit(num_words)), mask


def split_by_membership(
    rows: DataFrame, key: Column, hashes: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into those whose hash `key` may be in `hashes` and the rest.

    Up to `limit` hashes are broadcast directly; larger sets use a Bloom filter of `limit` words.
    If the filter would be saturated, every row is treated as a possible match. `hashes` has a
    single column and is counted, so it should come from a materialized or cached table.
    """
    lookup = hashes.toDF("_wanted")
    num_hashes = hashes.count()
    if num_hashes <= limit:
        key_filter = lookup
        condition = key == lookup["_wanted"]
    elif num_hashes <= limit * MAX_KEYS_PER_WORD:
        word, mask = _bloom_word_and_mask(F.col("_wanted"), limit)
        key_filter = lookup.groupBy(word.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        word, mask = _bloom_word_and_mask(key, limit)
        condition = (word == key_filter["_word"]) & (
            key_filter["_bits"].bitwiseAND(mask) == mask
        )
    else:
        return rows, rows.filter(F.lit(False))
    key_filter = F.broadcast(key_filter)
    return rows.join(key_filter, condition, "semi"), rows.join(
        key_filter, condition, "anti"
    )


def prefilter(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Filter `rows` to reduce the shuffle for a join that keeps only the keys in `lookup`.

    All matching rows are retained, but false positives are possible; see `split_by_membership`.
    """
    key_hash = F.xxhash64(*keys)
    return split_by_membership(rows, key_hash, lookup.select(key_hash), limit)[0]


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a `lookup` table of any size that has one row per join key.

    Rows with hot keys are not shuffled: the matching lookup rows, whose number is bounded, are
    broadcast instead. Detecting hot keys takes an extra scan of `rows`.
    """
    is_hot = hot_key_condition(rows, keys)
    if is_hot is None:
        return rows.join(lookup, list(keys), how)
    regular_df = rows.filter(~is_hot).join(lookup, list(keys), how)
    hot_df = rows.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), list(keys), how
    )
    return regular_df.union(hot_df)


def merge_counts(keys: Sequence[str], left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum every non-key column by key across both inputs, treating missing values as 0.

    This acts as a null-safe full outer join, implemented as one aggregation with a single shuffle
    and map-side partial sums.
    """
    combined = left.unionByName(right, allowMissingColumns=True)
    count_cols = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    )
