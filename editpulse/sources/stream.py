"""Read the keyed stream of edit records from a folder of Parquet files or a message broker."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editpulse.schemas import STREAM_RECORD_SCHEMA
from editpulse.storage import files

STARTING_POSITIONS = ("latest", "earliest")


def from_kafka(messages: DataFrame) -> DataFrame:
    """Map Kafka messages to stream records, deriving sequence numbers from offset and partition."""
    return messages.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("sequence_number"),
        F.col("partition").cast("string").alias("shard"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("data"),
    )


def from_kinesis(messages: DataFrame) -> DataFrame:
    """Map Kinesis records to stream records, hashing sequence numbers as they exceed 64 bits."""
    return messages.select(
        F.xxhash64("partitionKey", "sequenceNumber").alias("sequence_number"),
        F.col("streamName").alias("shard"),
        F.col("partitionKey").alias("partition_key"),
        F.col("approximateArrivalTimestamp").alias("arrived_at"),
        "data",
    )


class Broker(NamedTuple):
    """A connector's option keys for stream name and starting position, and its record converter."""

    name_option: str
    position_option: str
    to_records: Callable[[DataFrame], DataFrame]


# These connectors are not bundled with Spark and must be on its classpath.
BROKERS = {
    "kafka": Broker("subscribe", "startingOffsets", from_kafka),
    "kinesis": Broker("streamName", "startingPosition", from_kinesis),
}


@dataclass(frozen=True)
class StreamSource:
    """A streaming job's input: a folder of files, or a named stream on one of `BROKERS`."""

    spark: SparkSession
    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType = STREAM_RECORD_SCHEMA

    def read(self) -> DataFrame:
        """Read the stream from the earliest retained record."""
        reader = self.spark.readStream.format(self.format)
        if broker := BROKERS.get(self.format):
            defaults = {
                broker.name_option: self.location,
                broker.position_option: "earliest",
            }
            return broker.to_records(
                reader.options(**{**defaults, **self.options}).load()
            )
        return reader.schema(self.schema).options(**self.options).load(self.location)

    def read_from(self, position: str, checkpoint: str) -> DataFrame:
        """Read the stream from `earliest`, or from `latest` to skip the backlog.

        The position only applies to the first run. A job restarted with the same `checkpoint`
        also processes the records that arrived while it was down.
        """
        if position not in STARTING_POSITIONS:
            raise ValueError(
                f"The starting position must be one of {STARTING_POSITIONS}."
            )
        if broker := BROKERS.get(self.format):
            return replace(
                self, options={broker.position_option: position, **self.options}
            ).read()

        backlog_end_micros = files.load_or_compute(
            self.spark,
            f"{checkpoint}/backlog-end.json",
            lambda: self._newest_arrival() if position == "latest" else None,
        )
        if backlog_end_micros is None:
            return self.read()
        return self.read().filter(
            F.col("arrived_at") > F.timestamp_micros(F.lit(backlog_end_micros))
        )

    def _newest_arrival(self) -> int | None:
        backlog = self.spark.read.load(
            self.location, self.format, self.schema, **self.options
        )
        return backlog.agg(F.unix_micros(F.max("arrived_at"))).first()[0]
