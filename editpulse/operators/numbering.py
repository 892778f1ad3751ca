"""Generate numeric surrogate keys without a lookup join."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ten billion keys produce about three collisions. Any over this limit wait for the next pass.
COLLISIONS_PER_PASS = 10_000


def collision_free_hash(distinct_keys: DataFrame, bits: int = 64) -> Column:
    """Return a hash expression over the columns of `distinct_keys` that is unique for each row.

    The hash is checked against all keys, and colliding keys are rehashed with a new seed.
    """

    def hash_with_seed(seed: int) -> Column:
        return F.shiftright(F.xxhash64(F.lit(seed), *distinct_keys.columns), 64 - bits)

    def find_collisions(key_hash: Column) -> list[int]:
        duplicates = distinct_keys.groupBy(key_hash).count().filter(F.col("count") > 1)
        return [row[0] for row in duplicates.take(COLLISIONS_PER_PASS)]

    seeds = itertools.count()
    key_hash = hash_with_seed(next(seeds))
    while collisions := find_collisions(key_hash):
        key_hash = F.when(
            key_hash.isin(collisions), hash_with_seed(next(seeds))
        ).otherwise(key_hash)
    return key_hash
