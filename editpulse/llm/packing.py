"""Online packing of tokenized documents into training sequences, with bounded memory.

Each partition keeps a fixed number of context windows open and assigns documents by best fit. If a
document fits in none, the fullest window is emitted to make room for a new one. Only the windows
that are still open at the end of their partition are shuffled and merged with each other.
"""

import itertools
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from operator import attrgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from editpulse.llm.batches import BATCH_BYTES, Batches, map_partitions
from editpulse.llm.bpe import Vocabulary
from editpulse.llm.corpus import texts_by_id
from editpulse.llm.tokens import ID_BYTES
from editpulse.storage.workspace import materialize

# One task merges the leftover windows of this many partitions: 32 MB with the default parameters.
PARTITIONS_PER_MERGE = 64

_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"], pa.int64()
    )
    | {"token_ids": pa.binary(), "leftover": pa.bool_()}
)

_remaining_capacity = attrgetter("room")


@dataclass(frozen=True)
class _Piece:
    doc_id: int
    start: int
    doc_tokens: int
    ids: memoryview

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple["_Piece", "_Piece"]:
        head = self.ids[: length * ID_BYTES]
        tail = self.ids[length * ID_BYTES :]
        return replace(self, ids=head), replace(
            self, start=self.start + length, ids=tail
        )


@dataclass
class _ContextWindow:
    sequence_id: int
    room: int
    pieces: list[_Piece] = field(default_factory=list)
    leftover: bool = False

    def take(self, piece: _Piece) -> _Piece:
        """Append as much of `piece` as fits and return the remainder."""
        head, tail = piece.cut(self.room)
        # Copy the slice so that an open window does not keep a long document in memory.
        self.pieces.append(replace(head, ids=memoryview(bytes(head.ids))))
        self.room -= len(head)
        return tail

    def rows(self) -> Iterator[tuple]:
        offset = 0
        for piece in self.pieces:
            # Pass bytes, because PyArrow never releases a memoryview that it has converted.
            sequence_fields = (
                self.sequence_id,
                offset,
                bytes(piece.ids),
                self.leftover,
            )
            yield piece.doc_id, piece.start, len(
                piece
            ), piece.doc_tokens, *sequence_fields
            offset += len(piece)


@dataclass(frozen=True)
class _Packer:
    vocabulary: Vocabulary
    separator_id: int
    capacity: int
    open_windows: int
    max_padding: int

    def pack_partition(self, batches: Batches) -> Batches:
        first_id = TaskContext.get().partitionId() << 32
        return self._as_batches(self._best_fit(self._documents(batches), first_id))

    def merge_leftovers(self, pieces: pa.Table) -> pa.Table:
        windows: dict[int, _ContextWindow] = {}
        sorted_pieces = pieces.sort_by(
            [("sequence_id", "ascending"), ("offset", "ascending")]
        )
        for row in sorted_pieces.to_pylist():
            sequence_id = row["sequence_id"]
            ids = memoryview(row["token_ids"])
            window = windows.setdefault(
                sequence_id, _ContextWindow(sequence_id, self.capacity)
            )
            window.take(_Piece(row["doc_id"], row["start"], row["doc_tokens"], ids))
        merged = self._poured_together(
            deque(sorted(windows.values(), key=_remaining_capacity))
        )
        return pa.Table.from_batches(self._as_batches(merged), _PIECE_SCHEMA)

    def _documents(self, batches: Batches) -> Iterator[_Piece]:
        separator = self.separator_id.to_bytes(ID_BYTES, "little")
        for batch in batches:
            encoded = self.vocabulary.encode(batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                ids = memoryview(ids.as_py() + separator)
                yield _Piece(doc_id, 0, len(ids) // ID_BYTES, ids)

    def _best_fit(
        self, documents: Iterable[_Piece], first_id: int
    ) -> Iterator[_ContextWindow]:
        sequence_ids = itertools.count(first_id)
        sorted_windows: list[_ContextWindow] = []
        for piece in documents:
            while piece:
                best_index = bisect_left(
                    sorted_windows, len(piece), key=_remaining_capacity
                )
                if best_index < len(sorted_windows):
                    window = sorted_windows.pop(best_index)
                elif (
                    len(sorted_windows) < self.open_windows
                    or len(piece) >= self.capacity
                ):
                    window = _ContextWindow(next(sequence_ids), self.capacity)
                else:
                    window = sorted_windows.pop(0)
                    if window.room <= self.max_padding:
                        yield window
                        continue
                piece = window.take(piece)
                if window.room:
                    insort(sorted_windows, window, key=_remaining_capacity)
                else:
                    yield window
        for window in sorted_windows:
            yield replace(window, leftover=window.room > self.max_padding)

    def _poured_together(
        self, sorted_windows: deque[_ContextWindow]
    ) -> Iterator[_ContextWindow]:
        """Merge windows, sorted fullest first, by moving pieces from emptiest to fullest."""
        while sorted_windows:
            target = sorted_windows.popleft()
            while sorted_windows and target.room > self.max_padding:
                source = sorted_windows[-1]
                piece = source.pieces.pop()
                source.room += len(piece)
                if remainder := target.take(piece):
                    source.take(remainder)
                if not source.pieces:
                    sorted_windows.pop()
            yield target

    def _as_batches(self, windows: Iterator[_ContextWindow]) -> Batches:
        windows_per_batch = max(1, BATCH_BYTES // (self.capacity * ID_BYTES))
        while batch_windows := list(itertools.islice(windows, windows_per_batch)):
            rows = (row for window in batch_windows for row in window.rows())
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_PIECE_SCHEMA
            )


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    separator_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 8,
) -> DataFrame:
    """Pack all documents, each followed by `separator_id`, into sequences of `capacity` tokens.

    Returns one row per piece. `token_ids` holds `length` ids starting at `start` in document
    `doc_id`, which has `doc_tokens` tokens in total. The piece is placed at `offset` in sequence
    `sequence_id`. Sequence ids are not contiguous.

    A document is split if it is longer than a sequence, or to fill a window that would otherwise
    be emitted with more than `max_padding` free slots. At most one sequence per leftover merge
    therefore exceeds that padding. With `max_padding = capacity`, no document that fits is split.

    A null or empty text produces only the separator. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored. Ties between equally full windows go to the
    one that reached that size first. The pieces are materialized, so executor loss cannot change
    the layout.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding at least 0."
        )
    packer = _Packer(vocabulary, separator_id, capacity, open_windows, max_padding)
    schema = from_arrow_schema(_PIECE_SCHEMA)
    pieces = materialize(
        map_partitions(texts_by_id(docs), packer.pack_partition, schema), "pieces"
    )

    merge_key = F.floor(F.shiftright("sequence_id", 32) / PARTITIONS_PER_MERGE)
    leftover_groups = pieces.where("leftover").groupBy(merge_key)
    merged_df = leftover_groups.applyInArrow(
        lambda table: packer.merge_leftovers(table), schema
    )
    return pieces.where(~F.col("leftover")).union(merged_df).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, padding_id: int, capacity: int = 2048
) -> DataFrame:
    """Assemble the pieces from `pack` into one row per sequence.

    Returns `sequence_id`, `n_tokens`, `piece_offsets` and `token_ids`. The ids are padded to
    `capacity`, unless the token count is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("piece_offsets"),
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(padding_id.to_bytes(ID_BYTES, "little"))
    padded_ids = F.rpad("token_ids", (padded_length * ID_BYTES).cast("int"), padding)
    return sequences_df.withColumn("token_ids", padded_ids)
