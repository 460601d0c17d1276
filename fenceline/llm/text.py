"""Vectorized text processing on flat arrays of bytes and words, avoiding per-word Python loops."""

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Half-open code point ranges of the syllabic scripts that are written without spaces between words.
_UNSPACED_SCRIPT_BOUNDS = np.ravel(
    [
        (0x3000, 0x3130),  # iteration marks, kana, Bopomofo
        (0x31A0, 0x3200),  # Bopomofo and kana extensions
        (0x3400, 0xA4D0),  # Han, Yi
        (0xF900, 0xFB00),  # compatibility Han
        (0xFF66, 0xFFA0),  # half-width kana
        (0x1AFF0, 0x1B170),  # rare kana
        (0x20000, 0x40000),  # rare Han
    ]
)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def lookup_indices(values: np.ndarray, unique_keys: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``unique_keys``, or ``len(unique_keys)`` if it is not found."""
    return (
        pc.index_in(pa.array(values), pa.array(unique_keys))
        .fill_null(len(unique_keys))
        .to_numpy()
    )


@dataclass(frozen=True)
class TokenizedBatch:
    """The words in a batch of texts: each word's 64-bit hash and byte span, and the index of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts packed into one byte array. Each text's span includes a trailing space. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Texts":
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if len(texts) == 0:
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", " ", null_handling="replace"
        )
        offsets = lengths_to_offsets(pc.binary_length(space_terminated).to_numpy())
        return cls(
            np.frombuffer(space_terminated.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    @classmethod
    def lower_case(cls, texts: pa.Array) -> "Texts":
        """Lowercase the texts and case-fold sharp s and final sigma, which do not round-trip through uppercase."""
        return cls.of(
            pc.replace_substring(
                pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
            )
        )

    def letters(self, digits: bool = True) -> "Texts":
        """Replace everything except Unicode letters, and optionally digits, with spaces."""
        word_char_mask = _build_word_char_mask(digits)
        ascii_table = bytes(
            code if code > 127 or word_char_mask[code] else SPACE for code in range(256)
        )
        data = np.frombuffer(bytearray(self.data).translate(ascii_table), np.uint8)
        lead_offsets = np.flatnonzero(data >= 0xC0)
        code_points, widths = _decode_utf8(data, lead_offsets)
        is_non_word = ~word_char_mask[code_points]
        data[ranges(lead_offsets[is_non_word], widths[is_non_word])] = SPACE
        return Texts(data, self.offsets)

    def spaced_out(self) -> "Texts":
        """Insert spaces around each Chinese, Japanese and Yi character, since these scripts have no word delimiters."""
        lead_offsets = np.flatnonzero(self.data >= 0xE3)
        code_points, widths = _decode_utf8(self.data, lead_offsets)
        is_unspaced = (
            _UNSPACED_SCRIPT_BOUNDS.searchsorted(code_points, "right") % 2 == 1
        )
        if not is_unspaced.any():
            return self
        insert_positions = np.column_stack([lead_offsets, lead_offsets + widths])[
            is_unspaced
        ].ravel()
        return Texts(
            np.insert(self.data, insert_positions, SPACE),
            self.offsets + insert_positions.searchsorted(self.offsets),
        )

    def words(self) -> TokenizedBatch:
        """Tokenize the texts on ASCII whitespace."""
        in_word = (self.data != SPACE) & (self.data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = np.ascontiguousarray(boundaries[::2])
        lengths = boundaries[1::2] - starts
        return TokenizedBatch(
            self._hashes(starts, lengths),
            starts,
            lengths,
            np.searchsorted(starts, self.offsets),
        )

    def cells(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pack up to the first eight bytes of each span into a uint64."""
        return self._eight_bytes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = mix_hash(
            self.cells(starts, lengths) + lengths.view(np.uint64) * GOLDEN_RATIO
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_block_counts)
        block_offsets = 8 * ranges(1, extra_block_counts)
        blocks = self.cells(
            starts[word_indices] + block_offsets, lengths[word_indices] - block_offsets
        )
        np.add.at(
            hashes,
            word_indices,
            mix_hash(blocks - block_offsets.view(np.uint64) * GOLDEN_RATIO),
        )
        return hashes


def _decode_utf8(
    data: np.ndarray, lead_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and byte widths of the non-ASCII characters whose lead bytes are at ``lead_offsets``."""
    widths = (
        2 + (data[lead_offsets] >= 0xE0).astype(np.int64) + (data[lead_offsets] >= 0xF0)
    )
    code_points = data[lead_offsets] & (0x7F >> widths)
    for byte_index in range(1, 4):
        incomplete = np.flatnonzero(widths > byte_index)
        code_points[incomplete] = (
            code_points[incomplete] << 6
            | data[lead_offsets[incomplete] + byte_index] & 0x3F
        )
    return code_points, widths


@cache
def _build_word_char_mask(digits: bool) -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    return np.strings.isalpha(characters) | (digits & np.strings.isdecimal(characters))
