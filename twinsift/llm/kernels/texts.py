"""Utilities for text batches stored as flat arrays. ``offsets`` hold each text's start, then the total length."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a kernel processes at a time. Its working arrays are roughly 20 times this size.
CHUNK_SIZE = 2**19

_SPACE = ord(" ")

# Fixed cost added to each row's length, so that chunks of empty texts are also bounded.
_ROW_OVERHEAD = 64

# Masks that keep the first 0 to 8 bytes of a little-endian 64-bit integer.
_BYTE_MASKS = np.array([256**length - 1 for length in range(9)], np.uint64)


def build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that maps separators to spaces and lowercases ASCII letters."""
    return bytes(
        _SPACE if is_separator(bytes([byte])) else byte for byte in range(256)
    ).lower()


# Splits words on space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_TRANSLATION = build_translation_table(bytes.isspace)

# Splits words on any non-alphanumeric ASCII character.
PUNCTUATION_TRANSLATION = build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_chunk_slices(texts: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes or list elements to bound memory use. Rows are never split."""
    lengths = (
        texts.value_lengths()
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    row_offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy() + _ROW_OVERHEAD)[
        :-1
    ]
    chunk_starts = np.unique(row_offsets // size, return_index=True)[1]
    return (
        slice(start, end)
        for start, end in pairwise([0, *chunk_starts[1:].tolist(), len(texts)])
    )


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TokenizedBatch:
    """A batch of texts, normalised and split into words using a table from ``build_translation_table``."""

    def __init__(self, texts: pa.Array, table: bytes) -> None:
        data, offsets = to_utf8_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
        normalized = data.tobytes().translate(table) + b" " * 8
        in_word = np.frombuffer(normalized, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[0::2].copy()
        self._lengths = boundaries[1::2] - boundaries[0::2]
        self._eights = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=1)
        self.offsets = np.searchsorted(self._starts, offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        sums = splitmix64(
            self._bytes(self._starts, self._lengths)
        ) + self._lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(self._lengths > 8)
        n_extra_blocks = (self._lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_blocks)
        byte_offsets = 8 * (positions_within_segments(n_extra_blocks) + 1)
        block_hashes = splitmix64(
            self._bytes(
                self._starts[word_indices] + byte_offsets,
                self._lengths[word_indices] - byte_offsets,
            )
        )
        np.add.at(
            sums, word_indices, splitmix64(block_hashes + byte_offsets.view(np.uint64))
        )
        return splitmix64(sums)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``length`` bytes (at most 8)."""
        return splitmix64(self._bytes(self._starts, np.minimum(self._lengths, length)))

    def _bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
