"""Approximate membership tests for detecting new pages, using a few bytes per known page.

Known pages are stored in a blocked Bloom filter (Putze, Sanders and Singler, 2007) laid out as a
table of 64-bit words. Each page sets a few bits within one word, so the filter is built with an
aggregation, probed with a single join, and never has to fit on one machine.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.estimates.live_pages import live_pages
from editpulse.functions.records import has_page_key
from editpulse.schemas import PAGE_KEYS
from editpulse.sources.tables import EDITS, STREAM_RECORDS
from editpulse.storage.versioned import VersionedTable
from editpulse.storage.workspace import new_scratch_path

# This density gives a false positive rate of about 1 in 700.
PAGES_PER_WORD = 3
BITS_PER_PAGE = 7


def known_pages_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the Bloom filter table. Its word count is stored in the commit metadata."""
    return VersionedTable(spark, path, "word bigint, bits bigint", keys=("word",))


def _word(num_words: int) -> Column:
    return F.pmod(F.xxhash64(*PAGE_KEYS), F.lit(num_words))


def _bloom_bit_mask() -> Column:
    secondary_hash = F.xxhash64(F.xxhash64(*PAGE_KEYS))
    positions = (
        F.shiftright(secondary_hash, 6 * i).bitwiseAND(63) for i in range(BITS_PER_PAGE)
    )
    one = F.lit(1).cast("bigint")
    bit_masks = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)


def store_known_pages(edits: DataFrame, bloom_table: VersionedTable) -> None:
    """Rebuild the Bloom filter from all pages in `edits`, sized by their estimated cardinality."""
    page_edits = edits.filter(has_page_key())
    estimated_page_count = page_edits.agg(
        F.approx_count_distinct(F.xxhash64(*PAGE_KEYS))
    ).first()[0]
    num_words = estimated_page_count // PAGES_PER_WORD + 1
    bloom_words = page_edits.groupBy(_word(num_words).alias("word")).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits")
    )
    bloom_table.replace(bloom_words.sortWithinPartitions("word"), words=num_words)


def filter_unseen_pages(pages: DataFrame, bloom_table: VersionedTable) -> DataFrame:
    """Return the rows of `pages` that are definitely not in the Bloom filter.

    A few new pages are missed because of false positives.
    """
    commit = bloom_table.last_commit()
    hashed_pages = pages.withColumns(
        {"word": _word(commit.notes.get("words", 1)), "mask": _bloom_bit_mask()}
    )
    probes = hashed_pages.join(bloom_table.read(commit), "word", "left")
    is_absent = F.zeroifnull("bits").bitwiseAND(F.col("mask")) != F.col("mask")
    return probes.filter(is_absent).select(*pages.columns)


def approx_never_seen_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the history's pages and return the stream's pages absent from it."""
    bloom_table = known_pages_table(spark, new_scratch_path(spark, "known-pages"))
    store_known_pages(EDITS.read(spark, data_dir), bloom_table)
    return filter_unseen_pages(
        live_pages(STREAM_RECORDS.read(spark, data_dir)), bloom_table
    )
