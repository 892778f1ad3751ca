"""Predicates and key expressions for edit records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings with null so that aggregates ignore them."""
    return F.when(is_non_empty(col_name), F.col(col_name))


def has_page_key() -> Column:
    """Check whether the record has a non-empty `wiki` and `title`."""
    return is_non_empty("wiki") & is_non_empty("title")


def is_human_edit() -> Column:
    """Check whether `user` is non-empty and `bot` is explicitly false."""
    return is_non_empty("user") & ~F.col("bot")


def partition_key() -> Column:
    """Return the partition key for publishing a record: its wiki, or `UNKNOWN` if missing."""
    return F.coalesce(null_if_empty("wiki"), F.lit(UNKNOWN))


def order_by_count_desc(count_col: str) -> list[Column]:
    """Return a descending sort order on the count, with `wiki` as a deterministic tiebreaker."""
    return [F.desc(count_col), F.asc_nulls_last("wiki")]
