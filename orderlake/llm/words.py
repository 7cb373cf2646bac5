"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser, and the golden ratio as an odd 64-bit integer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15

_PADDING = np.zeros(8, np.uint8)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as spans of one UTF-8 buffer. Text i has the words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, offsets = text_bytes(texts, terminator=b" ")
        return cls._of(
            data, offsets, ~((data == ord(" ")) | in_range(data, "\t", "\r"))
        )

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Extract alphanumeric runs, including all non-ASCII except Latin-1 symbols and general or CJK punctuation."""
        data, offsets = text_bytes(texts, terminator=b" ")
        is_word_byte = is_ascii_alphanumeric(data) | (data >= 0x80)
        symbols = np.flatnonzero(data == 0xC2)
        lead_positions = np.flatnonzero(in_range(data, 0xE2, 0xE3))
        punctuation = lead_positions[data[lead_positions + 1] == 0x80]
        is_word_byte[
            np.concatenate(
                [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
            )
        ] = False
        return cls._of(data, offsets, is_word_byte)

    @classmethod
    def lower_case(cls, texts: pa.Array) -> "Words":
        """Lowercase the texts and extract their :meth:`alphanumeric` words."""
        return cls.alphanumeric(pc.utf8_lower(texts))

    @classmethod
    def whole(cls, texts: pa.Array) -> "Words":
        """Treat each text as a single word."""
        data, offsets = text_bytes(texts)
        return cls(
            np.append(data, _PADDING),
            offsets[:-1],
            offsets[1:],
            np.arange(len(offsets)),
        )

    @classmethod
    def _of(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> "Words":
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            np.append(data, _PADDING), starts, ends, np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.load(self.starts, lengths)) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        if long_words.size:
            n_extra_chunks = (lengths[long_words] - 1) >> 3
            idx = np.repeat(long_words, n_extra_chunks)
            offsets = (positions_within_groups(n_extra_chunks) + 1) << 3
            chunks = mix64(
                self.load(self.starts[idx] + offsets, lengths[idx] - offsets)
            ) + offsets.view(np.uint64)
            hashes[long_words] += np.add.reduceat(
                mix64(chunks), np.cumsum(n_extra_chunks) - n_extra_chunks
            )
        return mix64(hashes)

    def load(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def passage(self, start: int, stop: int) -> bytes:
        """Return the text from word ``start`` (inclusive) to word ``stop`` (exclusive)."""
        return self.data[self.starts[start] : self.ends[stop - 1]].tobytes()


class HashIndex:
    """Maps distinct hashes to consecutive ids, optimised for bulk lookups that mostly miss."""

    _SHIFT = np.uint64(64 - 18)

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = sorted_distinct(np.asarray(hashes, np.uint64))
        self._may_hold = np.zeros(2 ** (64 - int(self._SHIFT)), bool)
        self._may_hold[self.hashes >> self._SHIFT] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and ids of the hashes found in the index."""
        positions = np.flatnonzero(
            self._may_hold[(hashes >> self._SHIFT).view(np.int64)]
        )
        ids = np.minimum(np.searchsorted(self.hashes, hashes[positions]), len(self) - 1)
        is_match = self.hashes[ids] == hashes[positions]
        return positions[is_match], ids[is_match]


def to_string_array(texts: Iterable[str]) -> pa.Array:
    return pa.array(list(texts), pa.string())


def text_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``terminator`` to each text and return the concatenated bytes and offsets. Nulls are treated as empty."""
    separator, terminator = (
        pa.scalar(value, pa.large_binary()) for value in (b"", terminator)
    )
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()), terminator, separator, null_handling="replace"
    )
    offsets = np.append(0, np.cumsum(pc.binary_length(joined).to_numpy()))
    return np.frombuffer(joined.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def in_range(data: np.ndarray, low: int | str, high: int | str) -> np.ndarray:
    """Return a mask of the bytes in an inclusive range, given as byte values or ASCII characters."""
    low, high = (
        ord(bound) if isinstance(bound, str) else bound for bound in (low, high)
    )
    return data - np.uint8(low) <= high - low


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    return in_range(data | 0x20, "a", "z") | in_range(data, "0", "9")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Compute a rolling hash over each window of ``width`` consecutive hashes, in O(log(width)) passes."""
    if len(hashes) < width:
        return hashes[:0]
    base = _HASH_BASE + 8 * seed
    sums = hashes
    current_width = 1
    for bit in f"{width:b}"[1:]:
        sums = (
            sums[:-current_width] * np.uint64(pow(base, current_width, 2**64))
            + sums[current_width:]
        )
        current_width *= 2
        if bit == "1":
            sums = sums[:-1] * np.uint64(base) + hashes[current_width:]
            current_width += 1
    return mix64(sums)


def within_text_mask(text_indices: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the windows of ``width`` consecutive words that do not cross a text boundary."""
    return (
        text_indices[: max(0, len(text_indices) - width + 1)]
        == text_indices[width - 1 :]
    )


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the group sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]
