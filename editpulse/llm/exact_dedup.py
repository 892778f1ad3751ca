"""Exact deduplication: find candidates with counting quotient filters, then compare their bytes.

Each partition counts short fingerprints of its texts in one filter per shard of the fingerprint
range, and the filters are then merged by shard. All copies of a text share one counter per filter.
Only texts whose fingerprint occurs more than once are compared. If a duplicate group's size equals
its fingerprint count, there is no collision and its members can be joined on the fingerprint.
"""

import string
from collections.abc import Callable
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.llm.batches import Batches, chunk_batches, run_starts
from editpulse.llm.corpus import texts_by_id, with_texts
from editpulse.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from editpulse.operators.joins import MAX_BROADCAST_KEYS, skew_aware_join, prefilter
from editpulse.session import shuffle_partitions
from editpulse.storage.workspace import materialize

# Approximate limit on the fingerprints a task counts at once or a merged filter holds.
FINGERPRINTS_PER_FILTER = 1 << 20

# Target number of copies of one text per salt value.
COPIES_PER_SALT = 64

# Up to this many candidates, the false positive rate of `prefilter` is only a few percent.
MAX_FILTERED_SUSPECTS = 8 * MAX_BROADCAST_KEYS

_DIGEST_BITS = 60


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int, shard_bits: int
) -> DataFrame:
    """Return each `fingerprint` of `bits` bits that occurs more than once, with its `count`."""
    local_bits = bits - shard_bits

    def count_partition(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, 8 * FINGERPRINTS_PER_FILTER):
            values = np.sort(chunk["fingerprint"].to_numpy())
            filters = []
            for shard_values in np.split(values, run_starts(values >> local_bits)[1:]):
                shard = int(shard_values[0]) >> local_bits
                shard_filter = QuotientFilter.of(
                    shard_values - (shard << local_bits), local_bits
                )
                filters.append({"shard": shard} | asdict(shard_filter))
            yield pa.RecordBatch.from_pylist(filters)

    def merge_shard(filters: pa.Table) -> pa.Table:
        partial_filters = (
            QuotientFilter(**row) for row in filters.drop_columns("shard").to_pylist()
        )
        values, counts = QuotientFilter.merged(partial_filters, local_bits).items()
        values += filters["shard"][0].as_py() << local_bits
        return pa.table(
            {"fingerprint": values[counts > 1], "count": counts[counts > 1]}
        )

    return (
        fingerprints.select("fingerprint")
        .mapInArrow(count_partition, f"shard bigint, {FILTER_SCHEMA}")
        .groupBy("shard")
        .applyInArrow(merge_shard, "fingerprint bigint, count bigint")
    )


def _join_salted(members: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Join members to their group's single row, salting the join key with `salts` values."""
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    member_salt = F.pmod(F.xxhash64("doc_id"), F.col("salts"))
    return members.withColumn("salt", member_salt).join(
        groups.withColumn("salt", exploded_salt).drop("salts"), [*keys, "salt"]
    )


def _verify_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Return `keep_id` and `group_size` for each candidate, grouping by byte-identical text."""
    groups = candidates.groupBy("fingerprint", "salts", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    verified = _join_salted(candidates, groups, ["fingerprint", "text"])
    return verified.select("doc_id", "keep_id", "group_size")


def _get_candidate_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return all candidate texts, allowing a few false positives if that avoids a shuffle."""
    if candidates.count() <= MAX_FILTERED_SUSPECTS:
        return prefilter(texts, candidates, ["doc_id"])
    return with_texts(candidates.select("doc_id"), texts)


def _find_duplicate_groups(
    candidates: DataFrame, candidate_texts: DataFrame
) -> DataFrame:
    """Return `keep_id` and `group_size` for at least the candidates whose text is duplicated.

    Texts are shuffled once for counting. They are needed again only to resolve group membership
    when different texts collide on a fingerprint.
    """
    groups = candidate_texts.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    candidates_by_keep_id = candidates.withColumnRenamed("doc_id", "keep_id")
    groups = (
        groups.filter(F.col("group_size") > 1)
        .drop("text")
        .join(candidates_by_keep_id, "keep_id")
    )
    groups = materialize(groups, "groups")

    is_collision_free = F.col("group_size") == F.col("count")
    members = candidates.drop("count")
    matched = _join_salted(members, groups.filter(is_collision_free), ["fingerprint"])
    collisions = (
        groups.filter(~is_collision_free).select("fingerprint", "salts").distinct()
    )
    colliding_members = materialize(
        _join_salted(members, collisions, ["fingerprint"]).drop("salt"), "mixed"
    )
    verified = _verify_duplicate_groups(
        materialize(with_texts(colliding_members, candidate_texts), "mixed-copies")
    )
    return matched.select(*verified.columns).union(verified)


def exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    spare_bits: int = 10,
) -> DataFrame:
    """Group documents with equal text after `normalise`, marking each group's largest id as kept.

    Returns one row per document with `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`,
    the digest of the normalised text. Fingerprints have `spare_bits` more bits than the document
    count, so about one unique text in `2 ** spare_bits` is compared unnecessarily. This does not
    affect the result.

    Null and empty texts form one group. Rows with a null id are dropped, duplicate ids count once,
    and other columns are ignored.
    """
    texts = texts_by_id(docs)
    normalised = normalise(F.col("text"))
    digests = texts.select("doc_id", F.sha2(normalised, 256).alias("text_sha256"))
    digests = materialize(digests, "digests")

    num_docs = digests.count()
    num_shards = max(
        shuffle_partitions(docs.sparkSession), num_docs // FINGERPRINTS_PER_FILTER
    )
    bits = min(num_docs.bit_length() + spare_bits, _DIGEST_BITS)
    digest_prefix = F.conv(
        F.substring("text_sha256", 1, _DIGEST_BITS // 4), 16, 10
    ).cast("bigint")
    fingerprint = F.shiftright(digest_prefix, _DIGEST_BITS - bits).alias("fingerprint")
    fingerprints = digests.select("doc_id", fingerprint)
    duplicate_fingerprints = find_duplicate_fingerprints(
        fingerprints, bits, min(num_shards.bit_length(), bits)
    )
    num_salts = F.least(F.ceil(F.col("count") / COPIES_PER_SALT), F.lit(num_shards))
    duplicate_fingerprints = materialize(
        duplicate_fingerprints.withColumn("salts", num_salts), "repeated"
    )

    candidates = materialize(
        skew_aware_join(fingerprints, duplicate_fingerprints, ["fingerprint"]),
        "suspects",
    )
    candidate_texts = materialize(
        _get_candidate_texts(candidates, texts).withColumn("text", normalised), "copies"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(
        _find_duplicate_groups(candidates, candidate_texts), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
