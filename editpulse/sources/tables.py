"""Source table definitions: one Parquet table per pipeline stage, each named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from editpulse import schemas


@dataclass(frozen=True)
class Table:
    """A Parquet table in a data folder, stored as a single file or a folder of files."""

    name: str
    schema: StructType

    @property
    def file_name(self) -> str:
        """The table's file or folder name within the data folder."""
        return f"{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from `data_dir`."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.file_name}")


FEED_LINES = Table("feed_lines", schemas.FEED_LINE_SCHEMA)
STREAM_RECORDS = Table("stream_records", schemas.STREAM_RECORD_SCHEMA)
RAW_FILES = Table("raw_files", schemas.RAW_FILE_SCHEMA)
EDITS = Table("edits", schemas.HISTORY_ROW_SCHEMA)
SPEED_EPOCHS = Table("speed_epochs", schemas.EPOCH_ROW_SCHEMA)

ALL_TABLES = (FEED_LINES, STREAM_RECORDS, RAW_FILES, EDITS, SPEED_EPOCHS)
