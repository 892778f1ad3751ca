"""Read the raw history: files of JSON edit records in `year=YYYY/month=MM/day=DD` partitions.

A delivery service may omit record delimiters or truncate a record. A JSON Lines reader silently
drops all but the first record of `{...}{...}`, so the text is instead split into fragments
(*pieces*) at newlines and at the start of each record. Every record starts with its title key,
and because quotes inside JSON strings are escaped, that prefix cannot occur within a value.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from editpulse.operators.json_objects import with_json_object
from editpulse.schemas import EDIT_FIELDS, project_edit_schema
from editpulse.storage import files

RECORD_PREFIX = '{"title":'
DATE_PARTITION_COLUMNS = ("year", "month", "day")

_DATE_PATH_PATTERN = r"(?:^|/)year=(\d{4})/month=(\d{1,2})/day=(\d{1,2})/"


def split_nonblank_lines(text: Column | str) -> Column:
    """Split text into non-blank lines, preserving order."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def pieces(text: Column | str) -> Column:
    """Split text into non-blank fragments at newlines and record prefixes, preserving order."""
    return split_nonblank_lines(
        F.replace(text, F.lit(RECORD_PREFIX), F.lit("\n" + RECORD_PREFIX))
    )


def folder_date() -> Column:
    """Extract the partition date from `file_path`, or null if it is missing or invalid."""
    parts = [
        F.regexp_extract("file_path", _DATE_PATH_PATTERN, group) for group in (1, 2, 3)
    ]
    return F.concat_ws("-", *parts).try_cast("date")


def date_partition_values(day: Column) -> list[Column]:
    """Return the zero-padded year, month and day partition columns for a date."""
    specs = zip(DATE_PARTITION_COLUMNS, (F.year, F.month, F.dayofmonth), (4, 2, 2))
    return [
        F.lpad(extract(day).cast("string"), width, "0").alias(name)
        for name, extract, width in specs
    ]


def _read_text(spark: SparkSession, root: str, **options: object) -> DataFrame:
    if not files.list_folder_numbers(spark, root, "year="):
        unpartitioned = spark.read.text(root, recursiveFileLookup=True, **options)
        return unpartitioned.withColumns(
            dict.fromkeys(DATE_PARTITION_COLUMNS, F.lit(None).cast("int"))
        )
    # When reading a streaming sink's output, the text reader only accepts string columns.
    reader = spark.read.schema("value string, year string, month string, day string")
    partition_casts = {
        name: F.col(name).try_cast("int") for name in DATE_PARTITION_COLUMNS
    }
    return reader.text(root, **options).withColumns(partition_casts)


def _partition_date() -> Column:
    return F.concat_ws("-", *DATE_PARTITION_COLUMNS).try_cast("date")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of all files under `root` as `value`, with `year`, `month` and `day`.

    The date columns are null if `root` has no date partitions, e.g. before the first delivery.
    """
    return _read_text(spark, root, lineSep="\n")


def read_raw_history(
    spark: SparkSession,
    root: str,
    fields: tuple[str, ...] = EDIT_FIELDS,
    start_date: date | None = None,
    end_date: date | None = None,
    scanned: Observation | None = None,
) -> DataFrame:
    """Return one row per fragment with `folder_date` and `fields` (null for malformed fragments).

    Partitions before `start_date` or after `end_date` are pruned. The `scanned` observation records
    the number of input lines in its `lines` metric.
    """
    partition_date = _partition_date()
    lines = read_lines(spark, root)
    if start_date:
        lines = lines.filter(partition_date >= start_date)
    if end_date:
        lines = lines.filter(partition_date <= end_date)
    if scanned:
        lines = lines.observe(scanned, F.count("*").alias("lines"))
    fragments = lines.select(
        partition_date.alias("folder_date"), F.explode(pieces("value")).alias("piece")
    )
    parsed = with_json_object(
        fragments, "record", F.col("piece"), project_edit_schema(fields)
    )
    return parsed.select("folder_date", "record.*")


def read_raw_files(
    spark: SparkSession, root: str, day: date | None = None
) -> DataFrame:
    """Read the files under `root`, optionally for a single day, with the `raw_files` schema."""
    text_files = _read_text(spark, root, wholetext=True)
    return (text_files.filter(_partition_date() == day) if day else text_files).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("body"),
    )


def restore_folders(raw_files: DataFrame, root: str) -> None:
    """Write a `raw_files` table back out as text files in their original date partitions."""
    # Prepend a newline so the reader does not treat a BOM in the body as the file's own BOM.
    text = F.concat(F.lit("\n"), "body").alias("value")
    output_rows = raw_files.select(text, *date_partition_values(folder_date()))
    output_rows.write.partitionBy(*DATE_PARTITION_COLUMNS).text(root)
