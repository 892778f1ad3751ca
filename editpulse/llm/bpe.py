"""Vectorised byte-level BPE that splits a batch of texts at boundaries no merge can cross.

If two bytes are never adjacent in any vocabulary token, no merge can join them. A text can
therefore be split between them, and its fragments encoded independently and concatenated. Fragments
are short and repetitive, so they are deduplicated and encoded in batches of equal length.
"""

import heapq
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from editpulse.llm.batches import (
    binary_array,
    to_bytes_and_offsets,
    sizes_to_offsets,
    slices,
)

# Merging uses about 80 bytes of memory per byte of distinct words.
_BYTES_PER_STEP = 1 << 19

# Fragments up to this many bytes use the vectorised merge; longer ones are merged individually.
_SHORT_FRAGMENT = 64

# Contraction suffixes that the byte-level pre-tokeniser keeps with their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# The second-to-last UTF-8 bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def _unicode_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes: printable bytes as is, the rest from U+0100 upwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 0x100))


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation or affixes is supported."
        )


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Map code points to class bytes: 'a' (letter), '0' (number), ' ' (whitespace) or '.' (other).

    Uses the tokenizers library because the classes must match its Unicode version.
    """
    unique_points = np.flatnonzero(np.bincount(code_points))
    patterns = {r"[^\s\p{L}\p{N}]": ".", r"\p{L}": "a", r"\p{N}": "0", r"\s": " "}
    steps = [
        normalizers.Replace(Regex(pattern), label)
        for pattern, label in patterns.items()
    ]
    char_classes = normalizers.Sequence(steps).normalize_str(
        "".join(map(chr, unique_points))
    )
    lookup = np.zeros(unique_points[-1] + 1, np.uint8)
    lookup[unique_points] = np.frombuffer(char_classes.encode(), np.uint8)
    return lookup[code_points]


def _pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each pre-token in the texts delimited by `offsets`.

    A pre-token is a contraction or a run of one character class. The last whitespace character
    before non-whitespace is split from its run, and prefixes the next pre-token if it is a space.
    """
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_classes = _classify_code_points(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True

    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_space = char_classes == ord(" ")
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + i]]
            matches = matches[code_points[matches + i] == ord(letter)]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return char_offsets[is_boundary[:-1]]


class Vocabulary:
    """BPE tokens and merges from a `tokenizer.json`; a few megabytes, sent to every task.

    Token ids are packed into binary values as little-endian unsigned 32-bit integers.
    """

    def __init__(self, spec: dict) -> None:
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        unicode_to_byte = _unicode_to_byte_map()
        self.special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        regular_tokens = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in vocab.items()
            if token.encode() not in self.special
        }
        by_id = {
            token_id: token
            for token, token_id in (regular_tokens | self.special).items()
        }
        self.tokens = pa.array(
            [by_id.get(i, b"") for i in range(max(by_id) + 2)], pa.binary()
        )
        self.byte_ids = np.array(
            [regular_tokens[bytes([byte])] for byte in range(256)], np.int32
        )

        self.joinable = np.zeros((256, 256), bool)
        for pair in {
            pair for token in regular_tokens for pair in zip(token, token[1:])
        }:
            self.joinable[pair] = True

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self.pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], "int64"
        )
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a file local to the driver; executors do not need a copy."""
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Special tokens in the text map to their own ids."""
        data, offsets = to_bytes_and_offsets(texts)
        if not len(data):
            return binary_array(data, offsets)
        bounds = self._word_bounds(data, offsets)
        words = pc.dictionary_encode(binary_array(data, bounds))
        spans = slices(words.dictionary, _BYTES_PER_STEP)
        encoded = pa.concat_arrays(
            [self._encode_words(words.dictionary[span]) for span in spans]
        )
        ids, id_offsets = to_bytes_and_offsets(encoded.take(words.indices))
        return binary_array(ids, id_offsets[np.searchsorted(bounds, offsets)])

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of token ids to bytes, skipping unknown ids."""
        data, offsets = to_bytes_and_offsets(encoded)
        if (offsets % 4).any():
            raise ValueError("Token ids take four bytes each.")
        ids = np.minimum(data.view("<u4"), len(self.tokens) - 1)
        text, token_offsets = to_bytes_and_offsets(self.tokens.take(ids))
        return binary_array(text, token_offsets[offsets // 4])

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets around texts and special tokens, and before unmergeable whitespace.

        The pre-tokeniser also splits there and never looks across, so equal words get equal ids.
        """
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        space_starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        prev_bytes = data[space_starts - 1]
        maybe_space = (prev_bytes >= 0x80) & np.isin(
            data[space_starts - 2], _WIDE_SPACE_BYTES
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_starts] = (
            ~self.joinable[prev_bytes, data[space_starts]] & ~maybe_space
        )
        is_boundary[offsets] = True
        if self.special:
            longest_first = sorted(self.special, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in zip(offsets, offsets[1:]):
                for match in pattern.finditer(data, start, end):
                    is_boundary[match.start() : match.end()] = False
                    is_boundary[list(match.span())] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Split words at all remaining boundaries and apply BPE merges within each fragment."""
        data, offsets = to_bytes_and_offsets(words)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[_pretoken_starts(data, offsets)] = True
        padded_ids = self._merge_fragments(
            self.byte_ids[data], np.flatnonzero(is_boundary)
        )

        special_indices = pc.index_in(
            pa.array(list(self.special), pa.binary()), words
        ).to_pylist()
        for word_index, token_id in zip(special_indices, self.special.values()):
            if word_index is not None:
                padded_ids[offsets[word_index] : offsets[word_index + 1]] = -1
                padded_ids[offsets[word_index]] = token_id
        is_token = padded_ids >= 0
        return binary_array(
            padded_ids[is_token].astype("<u4"), sizes_to_offsets(is_token)[offsets]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair; pairs with no merge rule rank last."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_fragments(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the merged token ids of each fragment, right-padded with -1 to its byte length.

        Fragments of equal width form the rows of a matrix. Each row applies its lowest-ranked merge
        and moves to the next narrower matrix, or is written to the output if no merge applies.
        """
        padded_ids = np.full(len(symbols), -1, np.int32)
        starts, widths = bounds[:-1], np.diff(bounds)
        is_long = widths > _SHORT_FRAGMENT
        for start, width in zip(starts[is_long], widths[is_long]):
            merged = self._merge_long(symbols[start : start + width].tolist())
            padded_ids[start : start + len(merged)] = merged

        max_width = widths[~is_long].max(initial=1)
        offsets = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 1, -1):
            new_offsets = starts[widths == width]
            new_ids = symbols[new_offsets[:, None] + np.arange(width)]
            offsets = np.concatenate([offsets, new_offsets])
            ids = np.concatenate([ids, new_ids])
            ranks = np.concatenate(
                [ranks, self._ranks(new_ids[:, :-1], new_ids[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(merge_pos)), merge_pos] < len(
                self.merged_ids
            )
            padded_ids[offsets[~can_merge, None] + np.arange(width)] = ids[~can_merge]
            offsets = offsets[can_merge]
            ids, ranks = self._merge_at(
                ids[can_merge], ranks[can_merge], merge_pos[can_merge]
            )
        padded_ids[offsets] = ids[:, 0]
        padded_ids[starts[widths == 1]] = symbols[starts[widths == 1]]
        return padded_ids

    def _merge_at(
        self, ids: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple:
        """Merge the pair at `merge_pos` in each row and recompute the ranks of adjacent pairs."""
        rows = np.arange(len(merge_pos))
        last_pos = ranks.shape[1] - 1
        merged = self.merged_ids[ranks[rows, merge_pos]]
        before_merge = np.arange(last_pos + 1) < merge_pos[:, None]
        ids = np.where(before_merge, ids[:, :-1], ids[:, 1:])
        ids[rows, merge_pos] = merged
        ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for has_pair, column in (
            (merge_pos > 0, merge_pos - 1),
            (merge_pos < last_pos, merge_pos),
        ):
            row, column = rows[has_pair], column[has_pair]
            ranks[row, column] = self._ranks(ids[row, column], ids[row, column + 1])
        return ids, ranks

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        """Merge one fragment of any length in O(n log n), lowest rank first, then leftmost."""
        next_index = list(range(1, len(ids) + 1))
        prev_index = list(range(-1, len(ids)))

        def get_merge_candidate(left: int) -> tuple[int, int] | None:
            if left < 0 or ids[left] is None or next_index[left] == len(ids):
                return None
            key = ids[left] << 32 | ids[next_index[left]]
            return (self.pairs.get_loc(key), left) if key in self.pairs else None

        heap = sorted(filter(None, map(get_merge_candidate, range(len(ids)))))
        while heap:
            rank, left = heapq.heappop(heap)
            if get_merge_candidate(left) == (rank, left):
                right = next_index[left]
                ids[left], ids[right] = int(self.merged_ids[rank]), None
                next_index[left] = next_index[right]
                prev_index[next_index[right]] = left
                for candidate in filter(
                    None, map(get_merge_candidate, (prev_index[left], left))
                ):
                    heapq.heappush(heap, candidate)
        return [token_id for token_id in ids if token_id is not None]
