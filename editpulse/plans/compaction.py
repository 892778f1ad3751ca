"""Compact small raw JSON files into a typed, columnar history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.operators.json_objects import with_json_object
from editpulse.schemas import EDIT_RECORD_SCHEMA
from editpulse.sources.raw_history import folder_date, pieces
from editpulse.sources.tables import RAW_FILES
from editpulse.storage.parquet import read_table, replace_partitions, replace_table
from editpulse.storage.workspace import materialize, new_scratch_path

LINEAGE_COLUMNS = ("file_path", "piece_number", "folder_date")


def compact(
    raw_files: DataFrame,
    output_path: str,
    quarantine_path: str,
    keep_other_dates: bool = False,
) -> DataFrame:
    """Overwrite `output_path` with the parsed records as Parquet and return the written table.

    Fragments that are not JSON objects go to `quarantine_path` unchanged. Both outputs are
    partitioned by folder date and retain the source file and position. Daily runs set
    `keep_other_dates` to overwrite only the affected partitions.
    """
    fragments = (
        raw_files.withColumn("folder_date", folder_date())
        .select(
            "file_path",
            "folder_date",
            F.posexplode(pieces("body")).alias("index", "piece"),
        )
        .withColumn("piece_number", F.col("index") + 1)
    )
    parsed = with_json_object(
        fragments, "record", F.col("piece"), EDIT_RECORD_SCHEMA
    ).select(
        *LINEAGE_COLUMNS,
        "record.*",
        F.when(F.col("record").isNull(), F.col("piece")).alias("piece"),
    )
    # Parsing is the expensive step, and both outputs need its result.
    parsed = materialize(parsed, "parsed-pieces")
    is_malformed = F.col("piece").isNotNull()
    valid_records = parsed.filter(~is_malformed).drop("piece")
    overwrite = replace_partitions if keep_other_dates else replace_table
    overwrite(
        parsed.filter(is_malformed).select(*LINEAGE_COLUMNS, "piece"),
        quarantine_path,
        "folder_date",
    )
    overwrite(valid_records, output_path, "folder_date")
    return read_table(raw_files.sparkSession, output_path, valid_records.schema)


def raw_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw files and return the resulting typed history."""
    scratch_dir = new_scratch_path(spark, "compaction")
    return compact(
        RAW_FILES.read(spark, data_dir),
        f"{scratch_dir}/history",
        f"{scratch_dir}/quarantine",
    )
