"""Data quality checks on the files that the delivery service wrote to the raw history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.operators.joins import prefilter
from editpulse.operators.json_objects import with_json_object
from editpulse.schemas import project_edit_schema
from editpulse.sources.payloads import payload_text
from editpulse.sources.raw_history import (
    RECORD_PREFIX,
    folder_date,
    pieces,
    split_nonblank_lines,
)
from editpulse.sources.tables import RAW_FILES, STREAM_RECORDS
from editpulse.storage.workspace import materialize


def _digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of `text`, used to compare strings without shuffling them."""
    return F.unhex(F.sha2(text, 256))


def _file_stats(raw_files: DataFrame) -> DataFrame:
    files_with_stats = raw_files.select(
        "file_path",
        "delivered_at",
        _digest("body").alias("digest"),
        F.octet_length("body").alias("body_bytes"),
        F.size(split_nonblank_lines("body")).alias("lines"),
        "body",
    )
    file_cols = [name for name in files_with_stats.columns if name != "body"]
    exploded = files_with_stats.select(
        *file_cols, F.explode_outer(pieces("body")).alias("piece")
    )
    parsed = with_json_object(
        exploded, "record", F.col("piece"), project_edit_schema(["wiki"])
    )
    return parsed.groupBy(*file_cols).agg(
        F.count("piece").alias("pieces"), F.count("record").alias("records")
    )


def audit_folders(raw_files: DataFrame) -> DataFrame:
    """Count empty files, duplicate files and malformed JSON fragments per partition date.

    `hidden_pieces` counts the fragments that a line-delimited JSON reader would silently drop
    because they share a line. A file is a duplicate if it contains fragments and has the same body
    as a file delivered earlier to any partition.
    """
    metrics = {
        "files": F.lit(1),
        "body_bytes": F.col("body_bytes"),
        "pieces": F.col("pieces"),
        "broken_pieces": F.col("pieces") - F.col("records"),
        "hidden_pieces": F.col("pieces") - F.col("lines"),
        "empty_files": (F.col("pieces") == 0).cast("int"),
    }
    digest_stats = (
        _file_stats(raw_files)
        .groupBy("digest", folder_date().alias("folder_date"))
        .agg(
            F.min(F.struct("delivered_at", "file_path")).alias("earliest"),
            *[F.sum(value).alias(name) for name, value in metrics.items()],
        )
    )
    # Each digest now has one row per date, so the window stays small even with many duplicates.
    has_original = (
        F.row_number().over(Window.partitionBy("digest").orderBy("earliest")) == 1
    )
    duplicates = F.when(
        F.col("pieces") > 0, F.col("files") - has_original.cast("int")
    ).otherwise(0)
    return (
        digest_stats.withColumn("repeated_files", duplicates)
        .groupBy("folder_date")
        .agg(*[F.sum(name).alias(name) for name in (*metrics, "repeated_files")])
    )


def reconcile(records: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Return payloads whose stream count (`sent`) differs from their raw file count (`landed`).

    Only payloads that start with `RECORD_PREFIX` can be matched to file fragments. Each is reported
    under its lowest sequence number. Fragments with no matching payload are older than the stream's
    retention period and are filtered out before the shuffle.
    """

    def payload_digest(text: Column) -> Column:
        return _digest(F.rtrim(text, F.lit(" \r"))).alias("digest")

    payload = payload_text()
    sent = (
        records.filter(payload.startswith(RECORD_PREFIX) & F.is_valid_utf8(payload))
        .groupBy(payload_digest(payload))
        .agg(
            F.min(F.struct("sequence_number", "partition_key", "arrived_at")).alias(
                "first"
            ),
            F.count("*").alias("sent"),
        )
    )
    sent = materialize(sent, "sent")
    fragments = raw_files.select(F.explode(pieces("body")).alias("piece"))
    recent = prefilter(
        fragments.select(payload_digest(F.col("piece"))), sent, ["digest"]
    )
    landed = recent.groupBy("digest").agg(F.count("*").alias("landed"))
    joined = sent.join(landed, "digest", "left").fillna({"landed": 0})
    status = F.when(F.col("landed") < F.col("sent"), "missing").otherwise("surplus")
    return joined.filter(F.col("landed") != F.col("sent")).select(
        "first.*", "sent", "landed", status.alias("status")
    )


def raw_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for the delivered files of each date."""
    return audit_folders(RAW_FILES.read(spark, data_dir))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retained stream records that are missing from or duplicated in the raw history."""
    return reconcile(
        STREAM_RECORDS.read(spark, data_dir), RAW_FILES.read(spark, data_dir)
    )
