"""Token ids of whole batches of text, for use inside tasks."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from auditloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
)

_WORDS_PER_CALL = 512
_WORD_CACHE_SIZE = 1 << 20

# In UTF-8, every white-space character beyond ASCII starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class BatchEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer always starts a new token at a space that precedes a word, so texts are
    cut there and each distinct word is encoded once. Any other tokenizer is given whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._by_words = _starts_tokens_at_spaces(settings)
        # A byte-level vocabulary spells each byte as one character; added tokens are plain text.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in settings["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the offsets between the texts."""
        if not self._by_words:
            ids = [self._ids(text) for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
                list(map(len, ids))
            )
        data, offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        starts_word = np.zeros(len(data) + 1, bool)
        starts_word[spaces[_is_non_whitespace(data[spaces + 1])]] = starts_word[
            offsets
        ] = True
        cuts = np.flatnonzero(starts_word)
        words = to_binary_array(data, np.diff(cuts)).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, offsets)],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _recall(self, words: pa.Array) -> pa.Array:
        """The list of ids of each word. The first words that a task meets are kept for later batches."""
        places = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        known = pa.concat_arrays([self._word_ids, self._encode_words(words.take(new))])
        self._words = pa.concat_arrays([self._words, words.take(new)])[
            :_WORD_CACHE_SIZE
        ]
        self._word_ids = known[:_WORD_CACHE_SIZE]
        return known.take(places)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Many words go into one call, and the lengths of the tokens show where each word ends."""
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        follows_on = (np.diff(offsets) > 1) & (data[starts] == 0x20)
        follows_on[follows_on] = _is_non_whitespace(data[starts[follows_on] + 1])
        follows_on[::_WORDS_PER_CALL] = False
        calls = np.append(starts[~follows_on], len(data))
        texts = (
            data[start:end].tobytes().decode() for start, end in zip(calls, calls[1:])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, texts)), np.uint32)
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )


def _is_non_whitespace(first_bytes: np.ndarray) -> np.ndarray:
    """True where the character that starts with this byte is certainly not white space."""
    return (first_bytes > 0x20) & ~np.isin(first_bytes, _UNICODE_SPACE_LEAD_BYTES)


def _starts_tokens_at_spaces(settings: dict) -> bool:
    splitter = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in settings["added_tokens"]
        )
    )
