"""Detection of pages whose edits are split across several spellings of their title.

All other modules match titles exactly, so these pages rank lower than they should.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions.records import has_page_key
from editpulse.schemas import PAGE_KEYS
from editpulse.sources.tables import EDITS


def _normalize_title_spacing() -> Column:
    return F.trim(F.regexp_replace("title", "[_ ]+", " "))


def _normalize_title() -> Column:
    """Normalize the title's case, Unicode form, underscores and extra spaces."""

    @F.pandas_udf("string")
    def nfkc_casefold(titles: pd.Series) -> pd.Series:
        return titles.str.normalize("NFKC").str.casefold().str.normalize("NFKC")

    return nfkc_casefold(_normalize_title_spacing())


def find_title_variants(edits: DataFrame) -> DataFrame:
    """Return one row per page with multiple `spellings`, using the most edited one as `title`.

    `stray_edits` is the part of `total_edits` made under the other spellings.
    """
    title_counts = edits.where(has_page_key()).groupBy(*PAGE_KEYS).count()
    # The collation is cheap but too permissive: it also treats distinct kana as equal. Use it only
    # to select the few candidate titles that need full normalization.
    window = Window.partitionBy(
        "wiki", F.collate(_normalize_title_spacing(), "UNICODE_CI")
    )
    candidates = title_counts.withColumn("alike", F.count("*").over(window)).where(
        F.col("alike") > 1
    )
    pages = candidates.groupBy("wiki", _normalize_title().alias("reading")).agg(
        F.min_by("title", F.struct(-F.col("count"), "title")).alias("title"),
        F.count("*").alias("spellings"),
        F.sum("count").alias("total_edits"),
        (F.sum("count") - F.max("count")).alias("stray_edits"),
    )
    return pages.where(F.col("spellings") > 1).drop("reading")


def title_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pages in the edit history that are counted under more than one title."""
    return find_title_variants(EDITS.read(spark, data_dir))
