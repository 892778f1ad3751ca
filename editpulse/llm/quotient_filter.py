"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017), built in bulk.

A fingerprint's leading bits (the quotient) select its home slot, and only the remaining bits are
stored. Remainders with the same quotient form a sorted run, which starts at the home slot or right
after the previous run. Two metadata bits per slot map runs to quotients, so the filter can
enumerate its fingerprints in order. This allows filters of any size to be merged losslessly.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from editpulse.llm.batches import run_starts

_MAX_LOAD = 0.95

FILTER_SCHEMA = "remainder_bits bigint, occupied binary, run_ends binary, remainders binary, counts binary"


def _encode_bitmap(positions: np.ndarray, size: int) -> bytes:
    flags = np.zeros(size, bool)
    flags[positions] = True
    return np.packbits(flags).tobytes()


def _decode_bitmap(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _encode_slots(values: np.ndarray, slots: np.ndarray, size: int) -> bytes:
    table = np.zeros(size, np.min_scalar_type(values.max(initial=0)))
    table[slots] = values
    return table.tobytes()


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints. The fields match `FILTER_SCHEMA`.

    `occupied` marks the quotients that have a run, and `run_ends` marks the last slot of each run.
    `remainders` and `counts` have one entry per slot, in the smallest dtype that fits their values.
    """

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> "QuotientFilter":
        """Build a filter that counts fingerprints of `bits` bits (at most 63)."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merged(cls, filters: Iterable["QuotientFilter"], bits: int) -> "QuotientFilter":
        """Merge `filters`. The result is identical to counting all their fingerprints at once."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        # The stable sort detects the presorted runs and merges them.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = run_starts(fingerprints[order])
        totals = np.add.reduceat(counts[order], group_starts)
        return cls._from_sorted(fingerprints[order[group_starts]], totals, bits)

    @classmethod
    def _from_sorted(
        cls, unique_fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        remainder_bits = max(
            0, bits - int(len(unique_fingerprints) / _MAX_LOAD).bit_length()
        )
        quotients = unique_fingerprints >> remainder_bits
        ranks = np.arange(len(unique_fingerprints))
        slots = np.maximum.accumulate(quotients - ranks) + ranks
        size = (slots.max(initial=0) // 8 + 1) * 8
        return cls(
            remainder_bits,
            _encode_bitmap(quotients, size),
            _encode_bitmap(slots[run_starts(quotients) - 1], size),
            _encode_slots(
                unique_fingerprints - (quotients << remainder_bits), slots, size
            ),
            _encode_slots(counts, slots, size),
        )

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        remainders = self._entries(self.remainders)
        counts = self._entries(self.counts)
        slots = np.flatnonzero(counts)
        run_indices = np.searchsorted(_decode_bitmap(self.run_ends), slots)
        quotients = _decode_bitmap(self.occupied)[run_indices]
        return quotients << self.remainder_bits | remainders[slots], counts[slots]

    def _entries(self, table: bytes) -> np.ndarray:
        itemsize = len(table) // (8 * len(self.run_ends))
        return np.frombuffer(table, f"u{itemsize}").astype(np.int64)
