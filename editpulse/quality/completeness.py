"""Daily completeness metrics for each field in the edit history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions.times import LATEST_EVENT_SECOND, arrival_date
from editpulse.schemas import EDIT_DEFAULTS, EDIT_FIELDS
from editpulse.sources.tables import EDITS


def _is_suspect(field: str) -> Column:
    value = F.col(field)
    match field:
        case "bot":
            return F.lit(False)
        case "namespace":
            return value < EDIT_DEFAULTS[field]
        case "timestamp":
            return ~value.between(EDIT_DEFAULTS[field], LATEST_EVENT_SECOND)
        case _:
            return value.startswith(" ") | value.endswith(" ")


def field_completeness(edits: DataFrame) -> DataFrame:
    """Count nulls, ingestion defaults and suspect values per arrival date and field.

    Suspect values are strings with leading or trailing spaces and out-of-range numbers.
    """

    def build_field_stats(field: str) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(field).isNull()).alias("nulls"),
            F.count_if(F.col(field) == EDIT_DEFAULTS[field]).alias("defaults"),
            F.count_if(_is_suspect(field)).alias("suspect"),
        )

    by_day = edits.groupBy(arrival_date().alias("arrival_date"))
    daily_stats = by_day.agg(
        F.array(*map(build_field_stats, EDIT_FIELDS)).alias("tallies")
    )
    populated_count = F.col("row_count") - F.col("nulls") - F.col("defaults")
    return daily_stats.select("arrival_date", F.inline("tallies")).withColumn(
        "filled_share", populated_count / F.col("row_count")
    )


def history_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily completeness for every field in the typed history."""
    return field_completeness(EDITS.read(spark, data_dir))
