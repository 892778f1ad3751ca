"""Approximate all-time edit counts per page from a fixed-size sketch.

The count-min sketch (Cormode and Muthukrishnan, 2005) is stored as a table, so building it is an
aggregation and querying it is a join. Every edit increments one cell in each sketch row. Hash
collisions can only inflate a count, so a page's estimate is the minimum over its cells.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.estimates.live_pages import live_pages
from editpulse.functions.records import has_page_key
from editpulse.schemas import PAGE_KEYS
from editpulse.sources.tables import EDITS, STREAM_RECORDS
from editpulse.storage.parquet import read_table, replace_table
from editpulse.storage.workspace import new_scratch_path

# One sketch row overestimates by more than 1/100,000 of all edits with probability below
# 100,000 / WIDTH, so fewer than 0.14% of pages exceed that error in every row.
DEPTH = 4
WIDTH = 2**19


def _count_min_indices() -> Column:
    page_hash = F.xxhash64(*PAGE_KEYS)
    offsets = [
        F.pmod(F.xxhash64(page_hash, F.lit(row)), F.lit(WIDTH)) for row in range(DEPTH)
    ]
    return F.array(
        *[(offset + row * WIDTH).cast("int") for row, offset in enumerate(offsets)]
    )


def store_page_counts(edits: DataFrame, path: str) -> None:
    """Build the sketch and overwrite the table at `path` with at most `DEPTH * WIDTH` rows."""
    cells = edits.filter(has_page_key()).select(
        F.explode(_count_min_indices()).alias("cell")
    )
    replace_table(cells.groupBy("cell").agg(F.count("*").alias("edits")), path)


def with_history_estimate(pages: DataFrame, path: str) -> DataFrame:
    """Add `history_estimate`, an upper bound on the edit count. Expects one row per page."""
    sketch = read_table(pages.sparkSession, path, "cell int, edits bigint")
    cells = pages.withColumn("cell", F.explode(_count_min_indices())).join(
        sketch, "cell", "left"
    )
    return cells.groupBy(*pages.columns).agg(
        F.min(F.zeroifnull("edits")).alias("history_estimate")
    )


def approx_title_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of the edit history and query it for every page in the retained stream."""
    path = new_scratch_path(spark, "page-counts")
    store_page_counts(EDITS.read(spark, data_dir), path)
    pages = live_pages(STREAM_RECORDS.read(spark, data_dir)).drop("first_arrived_at")
    return with_history_estimate(pages, path)
