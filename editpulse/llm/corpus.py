"""Corpus table definitions and join helpers that minimise shuffling of document text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from editpulse.operators.joins import MAX_BROADCAST_KEYS, prefilter, split_by_membership
from editpulse.sources.tables import Table


def _define_table(name: str, **column_types) -> Table:
    return Table(
        name,
        StructType(
            [
                StructField(column, data_type())
                for column, data_type in column_types.items()
            ]
        ),
    )


DOCUMENTS = _define_table(
    "documents",
    doc_id=LongType,
    text=StringType,
    lang=StringType,
    source=StringType,
    n_chars=LongType,
)
LABELS = _define_table("labels", doc_id=LongType, quality=IntegerType)
PAGES = _define_table("pages", page_id=LongType, url=StringType, html=StringType)


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_key() -> Column:
    """Build a join key that tolerates null or duplicate ids; only exact duplicates share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64(sanitize_text()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, dropping null ids because they cannot be referenced.

    Among duplicates, a row with the greatest text is kept. The duplicate check reads only the ids,
    so no text is shuffled when they are already unique.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return docs
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    ranked = docs.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Return the `doc_id` and `text` of each document, both non-null."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    )


def with_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join `text` onto the materialized `df`, prefiltering to avoid shuffling unneeded texts."""
    return prefilter(texts, df, ["doc_id"]).join(df, "doc_id")


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in the materialized table `excluded`.

    Up to `limit` ids are broadcast. Above that, only the candidate matches from
    `split_by_membership` are shuffled.
    """
    ids = excluded.select("doc_id")

    def anti_join(df: DataFrame, excluded_ids: DataFrame) -> DataFrame:
        return df.join(excluded_ids, "doc_id", "anti").select(
            *[f"`{name}`" for name in docs.columns]
        )

    if ids.count() <= limit:
        return anti_join(docs, F.broadcast(ids))
    key = F.xxhash64(F.col("doc_id").cast("bigint"))
    candidates, unmatched = split_by_membership(docs, key, ids.select(key), limit)
    return anti_join(candidates, ids).union(unmatched)


def with_lookup_column(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    name: str,
    limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add column `name` with the `value` for each row's `key` in the materialized `lookup`, or null.

    Only the candidate matches from `split_by_membership` are shuffled. Both join keys must have
    the same type.
    """
    hashes = lookup.select(F.xxhash64("key"))
    candidates, unmatched = split_by_membership(
        df.drop(name), F.xxhash64(key), hashes, limit
    )
    lookup_key_col = unique_column_name(df, f"{name}_key")
    lookup = lookup.select(
        F.col("key").alias(lookup_key_col), F.col("value").alias(name)
    )
    joined = candidates.join(lookup, key == F.col(lookup_key_col), "left").drop(
        lookup_key_col
    )
    return joined.union(unmatched.withColumn(name, F.lit(None)))
