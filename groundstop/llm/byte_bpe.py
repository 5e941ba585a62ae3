"""Batched byte-level BPE tokenization."""

import base64
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

from groundstop.llm.arrays import Ragged, sizes_to_offsets

# Pre-tokenization regex used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer for a ``.tiktoken`` rank file. The next unused id is the end-of-text token."""

    ranks: dict[bytes, int]
    end_id: int

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls(ranks, max(ranks.values()) + 1)

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each UTF-8 text as token ids, treating special-token strings as ordinary text.

        No token spans a visible ASCII character and a following space, so the texts are split
        at those boundaries and each distinct word is encoded only once.
        """
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & _is_visible(data[:-1])
        is_boundary[texts.bounds] = True
        words = Ragged(data, np.flatnonzero(is_boundary))
        unique_words, inverse_indices = words.distinct_rows()
        ids = self._encode_words(unique_words)[inverse_indices]
        return Ragged(
            ids.values, ids.bounds[np.searchsorted(words.bounds, texts.bounds)]
        )

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words, batching adjacent ones that pre-tokenization will split apart again."""
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        offsets = words.bounds[1:-1]
        can_batch = (words.values[offsets] == ord(" ")) & _is_visible(
            words.values[offsets - 1]
        )
        chunks = (
            part.tobytes().decode()
            for part in np.split(words.values, offsets[~can_batch])
        )
        ids = [np.array(encoding.encode_ordinary(text), self.dtype) for text in chunks]
        token_lengths = np.zeros(self.end_id, np.int64)
        token_lengths[list(self.ranks.values())] = [*map(len, self.ranks)]
        ids = np.concatenate(ids)
        return Ragged(
            ids, np.searchsorted(sizes_to_offsets(token_lengths[ids]), words.bounds)
        )


def _is_visible(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)
