"""Tokenization with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level BPE tokenizer never merges across the start of a word, so a text's ids are the
concatenated ids of its pieces. Words repeat often, and a cache lookup is several times faster
than rerunning the BPE merges. Other tokenizer types encode whole texts without caching.
"""

from __future__ import annotations

import json
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.ragged import Ragged

_MAX_CACHE_BYTES = 16 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class TextEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, with no truncation."""

    def __init__(self, definition: str, remembered_bytes: int = _MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_bytes = remembered_bytes
        self._pieces, self._ids = pa.array([], pa.binary()), self._ask([])

        config = json.loads(definition)
        self._by_piece = _splits_at_words(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        ambiguous_bytes = {
            *range(33),
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token[0] for token in added_tokens),
        }
        self._starts_word = ~_byte_table(ambiguous_bytes)
        self._is_letter = _byte_table(set(string.ascii_letters.encode()))
        self._is_mark = _byte_table(
            set(string.punctuation.encode()) - set(b"".join(added_tokens))
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if not self._by_piece:
            return self._ask(texts.to_pylist())
        text_bytes = Ragged.of_bytes(texts)
        boundaries = self._cuts(text_bytes)
        pieces = Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    def _cuts(self, text_bytes: Ragged) -> np.ndarray:
        """Return byte offsets where the tokenizer always splits, regardless of context."""
        data = text_bytes.values
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[text_bytes.offsets] = True
        # Trailing whitespace must not be treated as preceding the first word of the next text.
        before_word = self._starts_word[data[1:]] & ~is_boundary[1:-1]
        last_newline = before_word & (data[:-1] == ord("\n"))
        is_boundary[:-2] |= last_newline | (before_word & (data[:-1] == ord(" ")))
        is_boundary[1:-1] |= last_newline | (
            self._is_letter[data[:-1]] & self._is_mark[data[1:]]
        )
        return np.flatnonzero(is_boundary)

    def _look_up(self, pieces: pa.Array) -> Ragged:
        if self._pieces.nbytes > self._remembered_bytes:
            # Frequent words tend to be cached first, so evict the newer half.
            older_half = np.arange(len(self._pieces) // 2)
            self._pieces, self._ids = self._pieces.take(older_half), self._ids.take(
                older_half
            )
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )

        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        ids = self._ask(cache_misses.cast(pa.string()).to_pylist())
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._ids = Ragged.of_lengths(
            np.append(self._ids.values, ids.values),
            np.append(self._ids.lengths, ids.lengths),
        )
        return self._ids.take(cache_indices)

    def _ask(self, texts: list[str]) -> Ragged:
        # Encode one text at a time: the batch API spawns threads that oversubscribe the task's core.
        rows = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        lengths = np.fromiter(map(len, rows), np.int64)
        return Ragged.of_lengths(np.fromiter(chain.from_iterable(rows), "<u4"), lengths)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return this Python worker's encoder, so that its tasks share one word cache."""
    return TextEncoder(definition)


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_are_simple = all(
        token["content"].split() == [token["content"]]
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and added_tokens_are_simple
    )


def _byte_table(byte_values: set[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
