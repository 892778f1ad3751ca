"""Keyed Parquet tables with atomic commits, designed for upserts as often as every minute.

Each write goes to a new `version=N` folder and becomes visible only once its commit file exists.
The commit file lists the folders (parts) that make up that version. An interrupted write therefore
leaves the previous version readable, and upsert cost scales with changed rows, not table size.
"""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from editpulse.storage import files
from editpulse.storage.parquet import empty_table


@dataclass(frozen=True)
class Commit:
    """A committed version, with its parts (oldest first) and writer-supplied metadata."""

    version: int = -1
    parts: list[int] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table with one row per value of `keys`, compared with null-safe equality.

    Once the table has `max_parts` parts, the recent ones are compacted to keep reads cheap.
    Each compaction deletes folders written by this instance that an earlier compaction superseded.
    """

    spark: SparkSession
    path: str
    columns: str
    keys: Sequence[str]
    max_parts: int = 30
    _written: set[int] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def claim(self, checkpoint: str) -> None:
        """Bind the table to the stream using `checkpoint`, or raise if another stream owns it.

        A stream that loses its checkpoint restarts at epoch 0. Its epochs would be mistaken for
        replays, or would overwrite complete totals with partial ones.
        """
        stream_id = files.load_or_compute(
            self.spark, f"{checkpoint}/id.json", lambda: uuid.uuid4().hex
        )
        if (
            files.load_or_compute(
                self.spark, f"{self.path}/_stream.json", lambda: stream_id
            )
            != stream_id
        ):
            raise ValueError(
                f"{self.path} was written from another checkpoint than {checkpoint}. "
                "Restore the table's checkpoint or start a new table."
            )

    def last_commit(self) -> Commit:
        """Return the latest commit. Version -1 means nothing has been committed yet."""
        for version in reversed(self._versions()):
            if files.exists(self.spark, self._commit_file(version)):
                return Commit(**files.read_json(self.spark, self._commit_file(version)))
        return Commit()

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of `commit` (default: latest). Filters on keys are pushed down."""
        parts = (commit or self.last_commit()).parts
        schema = StructType.fromDDL(self.columns)
        if not parts:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(f"{self.columns}, version bigint")
        rows = reader.option("basePath", self.path).parquet(*map(self._folder, parts))
        if len(parts) > 1:
            values = F.struct(*[name for name in schema.names if name not in self.keys])
            latest = rows.groupBy(*self.keys).agg(
                F.max_by(values, "version").alias("newest")
            )
            rows = latest.select(*self.keys, "newest.*")
        return rows.select(*schema.names)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with `rows` and record `notes` in the same commit."""
        self._commit(rows, self.last_commit().version + 1, [], notes)

    def upsert(self, updates: DataFrame, epoch: int) -> None:
        """Insert or replace rows by key. Replaying the last epoch is a no-op."""
        current = self.last_commit()
        if epoch < current.version:
            raise ValueError(
                f"{self.path} already holds epoch {current.version}, so epoch {epoch} must come "
                "from another checkpoint. Restore the table's checkpoint or start a new table."
            )
        if epoch == current.version:
            return
        if len(current.parts) < self.max_parts:
            self._commit(updates, epoch, current.parts, current.notes)
            return
        base_parts = self._settled(current.parts)
        recent_rows = self.read(Commit(parts=current.parts[len(base_parts) :]))
        join_condition = [
            F.col(f"stored.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
        ]
        unchanged = recent_rows.alias("stored").join(
            updates.alias("new"), join_condition, "anti"
        )
        self._commit(
            unchanged.unionByName(updates.select(*unchanged.columns)),
            epoch,
            base_parts,
            current.notes,
        )
        for version in self._written - {*current.parts, epoch}:
            files.remove(self.spark, self._folder(version))
            self._written.remove(version)

    def superseded_folders(self) -> list[str]:
        """List the folders that the table no longer references, for a retention job to expire."""
        current = self.last_commit()
        unused_versions = (
            v
            for v in self._versions()
            if v < current.version and v not in current.parts
        )
        return [self._folder(version) for version in unused_versions]

    def _settled(self, parts: list[int]) -> list[int]:
        """Return the oldest parts to skip in compaction: each over twice the total size of newer parts."""
        sizes = [files.size(self.spark, self._folder(part)) for part in parts]
        count = 0
        while count < len(parts) // 2 and sizes[count] > 2 * sum(sizes[count + 1 :]):
            count += 1
        return parts[:count]

    def _commit(
        self, rows: DataFrame, version: int, base_parts: list[int], notes: dict
    ) -> None:
        column_names = StructType.fromDDL(self.columns).names
        rows.select(*column_names).write.parquet(
            self._folder(version), mode="overwrite"
        )
        commit = Commit(version, [*base_parts, version], notes)
        files.create_json(self.spark, self._commit_file(version), asdict(commit))
        self._written.add(version)

    def _versions(self) -> list[int]:
        return files.list_folder_numbers(self.spark, self.path, "version=")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _commit_file(self, version: int) -> str:
        return f"{self._folder(version)}/_commit.json"
