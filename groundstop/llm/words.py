"""Vectorized word splitting and shingling using 64-bit hashes."""

import string
from dataclasses import dataclass

import numpy as np
import xxhash

from groundstop.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sizes_to_offsets,
    mix64,
    expand_ranges,
)

# Byte translation tables applied before splitting on spaces. Whitespace is U+0020 and U+0009-U+000D.
_SPACES = b"\t\n\v\f\r"
_PUNCTUATION = string.punctuation.encode()
LOWERCASE_TABLE = bytes.maketrans(_SPACES, b" " * len(_SPACES)).lower()
STRIP_PUNCTUATION_TABLE = LOWERCASE_TABLE.translate(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """One row of word ``hashes`` per text, with each word's byte offsets in the concatenated texts."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: Ragged, translation_table: bytes = LOWERCASE_TABLE) -> Words:
    """Split UTF-8 texts into hashed words. By default, the only normalization is lowercasing A-Z."""
    data = texts.values.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    continues_word = np.zeros(len(in_word), bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:])
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word > continues_word)
    ends = np.flatnonzero(in_word[:-1] > continues_word[1:]) + 1
    hashes = _hash_byte_ranges(data, starts, ends - starts)
    return Words(Ragged(hashes, np.searchsorted(starts, texts.bounds)), starts, ends)


def hash_strings(strings: Ragged) -> np.ndarray:
    """Hash each row of bytes."""
    return _hash_byte_ranges(
        strings.values.tobytes() + b" " * 8, strings.bounds[:-1], strings.sizes
    )


def _hash_byte_ranges(
    padded: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in vectorized 8-byte chunks; the rare long ranges are hashed individually."""
    chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    first_chunk = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(sizes.view(np.uint64) * GOLDEN_GAMMA ^ first_chunk)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        next_chunk = (
            chunks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + sizes[i]])
    return hashes


def doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow single-element windows to ``width`` by pairwise merging."""
    return [
        min(2**level, width - 2**level) for level in range((width - 1).bit_length())
    ]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    for step in doubling_steps(width):
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes = combined
    return hashes


def select_windows_within_rows(values: np.ndarray, words: Ragged, width: int) -> Ragged:
    """Filter per-window ``values`` to the windows that do not cross a row boundary in ``words``."""
    counts = np.maximum(words.sizes - width + 1, 0)
    return Ragged.of_sizes(values[expand_ranges(words.bounds[:-1], counts)], counts)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each row's ``width``-word shingles. A shorter row has one; an empty row has none."""
    sizes = words.sizes
    is_short = (sizes > 0) & (sizes < width)
    full_shingles = select_windows_within_rows(
        hash_windows(words.values, width), words, width
    )
    if not is_short.any():
        return full_shingles
    short_shingles = np.zeros(len(words), np.uint64)
    for size in np.unique(sizes[is_short]).tolist():
        rows = np.flatnonzero(sizes == size)
        short_shingles[rows] = hash_windows(words[rows].values, size)[::size]
    values = np.insert(
        full_shingles.values,
        full_shingles.bounds[:-1][is_short],
        short_shingles[is_short],
    )
    return Ragged(values, sizes_to_offsets(full_shingles.sizes + is_short))
