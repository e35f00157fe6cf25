"""Batch tokenization with a ``tokenizers`` vocabulary, caching the token ids of distinct words.

A byte-level tokenizer never merges across the start of a word, so a text can be split into pieces
whose token ids are concatenated. Pieces repeat so often in natural text that caching their ids is
several times faster than encoding the full text. Other tokenizers fall back to full-text encoding.
"""

import json
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tierforge.llm.arrays import (
    build_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from tierforge.llm.words import byte_class

_REMEMBERED_PIECES = 450_000
_MAX_CACHE_BYTES = 16 << 20
_PIECES_PER_CALL = 256

_SEPARATOR = byte_class(rb"[ \n]")
_PUNCTUATION = byte_class(rb"[.,]")
_LETTER = byte_class(rb"[A-Za-z]")
_VISIBLE = byte_class(rb"[!-~]")

# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAYBE_WHITESPACE = byte_class(rb"[\xC2\x80\x81\x9A\xA0]")


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Truncation and padding are disabled. ``tokenizer_json`` is the content of a tokenizer file.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_pieces = _splits_at_words(json.loads(tokenizer_json))
        self._pieces = pa.array([], pa.large_binary())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths

    @property
    def largest_id(self) -> int:
        return len(self._token_bytes) - 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null text is treated as empty."""
        if not self._by_pieces:
            encoded = [self._call(text or "", False) for text in texts.to_pylist()]
            token_ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            return token_ids, lengths_to_offsets(list(map(len, encoded)))
        data, text_offsets = flatten_bytes(texts)
        piece_offsets = _piece_offsets(data, text_offsets)
        n_cached = len(self._pieces)
        all_pieces = pa.concat_arrays(
            [self._pieces, build_binary_array(data, piece_offsets)]
        )
        all_pieces = all_pieces.dictionary_encode()
        self._learn(all_pieces.dictionary)
        cache_indices = all_pieces.indices.to_numpy()[n_cached:]
        starts = self._offsets[cache_indices]
        counts = self._offsets[cache_indices + 1] - starts
        token_ids = self._ids[concat_ranges(starts, counts)]
        self._forget_newest()
        return (
            token_ids,
            lengths_to_offsets(counts)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _call(
        self, sequence: str | tuple[str, ...], is_pretokenized: bool
    ) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [sequence], is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return encoding.ids

    def _learn(self, pieces: pa.Array) -> None:
        """Encode and cache the uncached tail of ``pieces``, splitting the ids by byte length."""
        uncached = pieces[len(self._pieces) :]
        batches = batched(
            uncached.view(pa.large_string()).to_numpy(False), _PIECES_PER_CALL
        )
        token_ids = np.fromiter(
            chain.from_iterable(self._call(batch, True) for batch in batches), np.uint32
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]),
            flatten_bytes(uncached)[1][1:],
        )
        self._offsets = np.concatenate((self._offsets, len(self._ids) + ends))
        self._pieces, self._ids = pieces, np.concatenate((self._ids, token_ids))

    def _forget_newest(self) -> None:
        """Trim the cache to its limits, evicting newest first because common pieces appear early."""
        n_within_budget = (
            np.searchsorted(flatten_bytes(self._pieces)[1], _MAX_CACHE_BYTES, "right")
            - 1
        )
        n_retained = min(_REMEMBERED_PIECES, n_within_budget)
        self._pieces, self._offsets = (
            self._pieces[:n_retained],
            self._offsets[: n_retained + 1],
        )
        self._ids = self._ids[: self._offsets[-1]]


def _splits_at_words(config: dict) -> bool:
    """Check for a plain byte-level BPE whose added tokens are unaffected by piece boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(
            token["content"].isascii()
            and not set(token["content"]) & set(" \n.,")
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


def _piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into pieces.

    Splits between texts, before a space or newline that follows non-whitespace, and before a
    period or comma that follows a letter.
    """
    is_non_whitespace = _VISIBLE[data]
    non_ascii_offsets = np.flatnonzero(data >= 0x80)
    is_non_whitespace[non_ascii_offsets] = ~_MAYBE_WHITESPACE[
        data[non_ascii_offsets - 1]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _SEPARATOR[data[1:]] & is_non_whitespace[:-1]
    punctuation_offsets = np.flatnonzero(_PUNCTUATION[data])
    is_boundary[punctuation_offsets] = _LETTER[data[punctuation_offsets - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
