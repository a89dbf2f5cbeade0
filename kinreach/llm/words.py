"""Vectorized word splitting and sliding windows over a block of UTF-8 texts, without a Python object per word."""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from kinreach.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    sizes_to_parent_indices,
    ranges,
)


def build_byte_table(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_SPACE = build_byte_table(rb"[^\x20\x09-\x0D]")
NOT_SPACE_OR_PUNCTUATION = build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")

_LANE_BYTES = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)


class TokenizedTexts:
    """The words of several texts, indexed consecutively across texts. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` begins at byte ``text_starts[t]`` and has ``counts[t]`` words, starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: list[bytes], word_byte_table: bytes = NOT_SPACE):
        self.data = b" ".join([b"", *texts, b" " * _LANE_BYTES])
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )

        def hash_lanes(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            masked_lanes = (
                lanes[starts] & _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
            )
            return mix64(masked_lanes + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_lanes(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > _LANE_BYTES)
        extra_lane_counts = (lengths[long_word_idx] - 1) // _LANE_BYTES
        word_idx = np.repeat(long_word_idx, extra_lane_counts)
        byte_offsets = ranges(1, extra_lane_counts) * _LANE_BYTES
        np.add.at(
            hashes,
            word_idx,
            hash_lanes(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes

    def encoded(self) -> pa.DictionaryArray:
        """Dictionary-encode the words, giving each distinct word a collision-free id."""
        boundaries = np.concatenate([[0], self._edges])
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        separators_and_words = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return separators_and_words.take(
            np.arange(1, len(self._edges), 2)
        ).dictionary_encode()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every window of ``width`` words within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return sizes_to_parent_indices(window_counts), ranges(
            self.offsets[:-1], window_counts
        )

    def passages(self, first_word: np.ndarray, width: int | np.ndarray) -> list[bytes]:
        """Return the bytes of the ``width`` words starting at each index in ``first_word``."""
        byte_ranges = zip(
            self.starts[first_word].tolist(), self.ends[first_word + width - 1].tolist()
        )
        return [self.data[start:end] for start, end in byte_ranges]


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every sliding window of ``width`` values by doubling. The two halves being combined may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the window of ``width`` words starting at each position."""
    return sliding_reduce(
        word_hashes, width, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )
