"""Vectorized word splitting for batches of text, without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierforge.llm.arrays import build_binary_array, flatten_bytes, lengths_to_offsets


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, in order. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    Word ``w`` is ``vocabulary[ids[w]]`` and starts at byte ``starts[w]`` of the concatenated texts.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Split each text into maximal runs of ``word_bytes``. Null text yields no words."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = word_bytes[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    encoded = build_binary_array(
        data[is_word_byte], lengths_to_offsets(lengths)
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        starts,
        np.searchsorted(starts, offsets),
    )
