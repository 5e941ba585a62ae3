"""NumPy utilities for vectorized processing within a single Spark task."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each hash to one of ``num_buckets`` equal-width buckets, preserving sort order."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row in each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of unsigned hashes and the sorted hashes.

    NumPy's sort is ten times faster than argsort, so each index is packed into the low bits of
    its hash. The few hashes that differ only in those bits are reordered in a second pass.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = np.left_shift(hashes, 64 - 8 * hashes.itemsize, dtype=np.uint64)
    packed &= ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        fixup_order = np.argsort(sorted_hashes, kind="stable")
        return order[fixup_order], sorted_hashes[fixup_order]
    return order, sorted_hashes


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, in hash order, and every hash's dense rank."""
    order, sorted_hashes = sort_hashes(hashes)
    is_start = is_run_start(sorted_hashes)
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(is_start, dtype=np.int32) - 1
    return order.compress(is_start), ranks.astype(np.int64)


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts."""
    keys = np.sort(keys)
    run_starts = np.flatnonzero(is_run_start(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def look_up(
    keys: np.ndarray, sorted_keys: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Look up ``keys`` in ``sorted_keys`` and return each column's values; 0 for missing keys."""
    if not len(sorted_keys):
        return [np.zeros(len(keys), column.dtype) for column in columns]
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    found = sorted_keys[indices] == keys
    return [
        np.where(found, column[indices], column.dtype.type(0)) for column in columns
    ]


def union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the given edges and return the smallest node in each node's component."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed := labels[labels]) != labels).any():
            labels = compressed
    return labels


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total size at most ``limit``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """Read an Arrow string or binary column as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        column = column.fill_null(b"") if column.null_count else column
        if not len(column):
            return cls(np.zeros(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Read an Arrow column of numeric lists. Nulls become empty rows."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        values = column.flatten().to_numpy(zero_copy_only=False)
        return cls.of_sizes(values, column.value_lengths().fill_null(0).to_numpy())

    @classmethod
    def concatenate(cls, parts: Sequence["Ragged"]) -> "Ragged":
        values = np.concatenate([part.values for part in parts])
        return cls.of_sizes(values, np.concatenate([part.sizes for part in parts]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, rows: slice | np.ndarray) -> "Ragged":
        if isinstance(rows, slice):
            bounds = self.bounds[rows.start : rows.stop + 1]
            return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])
        return Ragged.of_bytes(self.to_bytes().take(rows), self.values.dtype)

    @property
    def sizes(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def distinct_rows(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct rows in order of first appearance and each row's index into them."""
        encoded = self.to_bytes().dictionary_encode()
        return (
            Ragged.of_bytes(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, keeping every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def as_sets(self) -> "Ragged":
        """Return a copy with the values of each row sorted and deduplicated."""
        values = self.values.copy()
        for start, stop in zip(
            self.bounds[:-1].tolist(), self.bounds[1:].tolist(), strict=True
        ):
            values[start:stop].sort()
        mask = is_run_start(values)
        mask[self.bounds[:-1][self.sizes > 0]] = True
        return Ragged(values, self.bounds).where(mask)

    def to_bytes(self) -> pa.LargeBinaryArray:
        """Serialize each row as a single binary value that is opaque to Spark."""
        buffers = (
            self.bounds * self.values.itemsize,
            np.ascontiguousarray(self.values),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)
