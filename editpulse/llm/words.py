"""Tokenize a batch of texts into arrays of word positions and hashes.

A word is a maximal run of characters other than space and U+0009 to U+000D.
"""

import numpy as np
import pyarrow as pa
import xxhash

from editpulse.llm.batches import to_bytes_and_offsets

# Words of up to this many bytes use vectorised hashing, eight bytes at a time.
_SHORT_WORD = 32


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_constants(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are reproducible across machines."""
    return splitmix64_mix(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) | np.uint64(1)


class TokenizedTexts:
    """The words of a batch of texts, in order.

    Word `i` is `data[starts[i]:ends[i]]`, has hash `hashes[i]` and belongs to text `owner[i]`.
    Text `t` has `counts[t]` words, starting at word index `first[t]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = to_bytes_and_offsets(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hashed()

    def __len__(self) -> int:
        return len(self.starts)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self)) - self.first[self.owner]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.first[self.owner + 1] - np.arange(len(self))

    def window_hashes(
        self, starts: np.ndarray, width: int, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the window of `width` words at each index in `starts`."""
        total = np.zeros(len(starts), np.uint64)
        for offset, factor in enumerate(odd_constants(width, seed)):
            total += self.hashes[offset:][starts] * factor
        return splitmix64_mix(total)

    def _hashed(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        byte_masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
        sizes = self.ends - self.starts

        prefixes = uint64_view[self.starts] & byte_masks[np.minimum(sizes, 8)]
        hashes = splitmix64_mix(splitmix64_mix(prefixes) + sizes.astype(np.uint64))
        for offset in range(8, _SHORT_WORD, 8):
            indices = np.flatnonzero(sizes > offset)
            masks = byte_masks[np.minimum(sizes[indices] - offset, 8)]
            hashes[indices] = splitmix64_mix(
                hashes[indices] ^ (uint64_view[self.starts[indices] + offset] & masks)
            )
        for i in np.flatnonzero(sizes > _SHORT_WORD):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes
