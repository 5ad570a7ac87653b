"""Encode texts with the tokenizers library, caching the token ids of common words.

A byte-level BPE never merges across word boundaries. A text can therefore be split before
whitespace and sentence punctuation, and concatenating the fragments' ids gives the text's ids.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rarefind.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    find_sorted,
    concat_ranges,
    scramble,
)
from rarefind.llm.text import Spans, TextBatch

_VISIBLE = r"[^\s\p{Z}\p{C}]"
_PLAIN_WORD = r"\A [A-Za-zÀ-ÖØ-öø-ɏα-ωЀ-ҁ]+\z"
_WORDS_PER_STRING = 32
_KEY_BYTES = 15
_SLOT_BITS = 23
_MAX_FRAGMENTS = 2**21
_MAX_IDS = 2**23
_STRINGS_PER_CALL = 64


class TokenEncoder:
    """A tokenizer with a bounded fragment cache, built from the contents of its JSON file."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._by_fragment = _supports_fragment_splitting(json.loads(tokenizer_json))
        self._memory: _FragmentCache | None = None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> Tokenizer:
        """The same BPE model without regex pre-tokenization, which costs as much as the merges."""
        bpe_tokenizer = Tokenizer(self._tokenizer.model)
        bpe_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return bpe_tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._merger.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. No special tokens are added."""
        if not self._by_fragment:
            return _encode_texts(self._tokenizer, texts)
        batch = TextBatch(texts)
        fragments = _split_fragments(batch)
        if self._memory is None or not self._memory.has_room(fragments):
            self._memory = _FragmentCache(len(batch.data))
        cache = self._memory

        keys = _keys(batch, fragments)
        entries = cache.find(keys)
        misses = np.flatnonzero((entries < 0) | (fragments.sizes > _KEY_BYTES))
        sizes = fragments.sizes[misses]
        offsets = pa.py_buffer(sizes_to_offsets(sizes))
        data = pa.py_buffer(batch.data[concat_ranges(fragments.starts[misses], sizes)])
        uncached = pa.LargeStringArray.from_buffers(
            len(misses), offsets, data
        ).dictionary_encode()
        entries[misses] = self._learn(uncached.dictionary)[uncached.indices.to_numpy()]
        cache.file(keys[:, misses], entries[misses])

        starts = cache.bounds[entries]
        lengths = cache.bounds[entries + 1] - starts
        return (
            cache.ids[concat_ranges(starts, lengths)],
            sizes_to_offsets(lengths)[fragments.bounds],
        )

    def _learn(self, fragments: pa.Array) -> np.ndarray:
        """Encode and cache fragments, and return their cache entry indices."""
        is_plain = np.array(pc.match_substring_regex(fragments, _PLAIN_WORD))
        words = fragments.filter(is_plain)
        other_fragments = fragments.filter(~is_plain)
        entries = np.empty(len(fragments), np.intp)
        entries[is_plain] = self._memory.append(*self._encode_words(words))
        entries[~is_plain] = self._memory.append(
            *_encode_texts(self._tokenizer, other_fragments)
        )
        return entries

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words in concatenated groups, or individually if a token spans two words."""
        group_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_STRING), len(words)
        )
        strings = pc.binary_join(
            pa.ListArray.from_arrays(group_offsets, words.cast(pa.string())), ""
        )
        ids, _ = _encode_texts(self._merger, strings)
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        is_token_boundary, offsets = find_sorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return (
            (ids, offsets)
            if is_token_boundary.all()
            else _encode_texts(self._tokenizer, words)
        )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for start in range(0, len(texts), _STRINGS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _STRINGS_PER_CALL].to_pylist(),
            add_special_tokens=False,
        )
    ]
    offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64))
    return np.fromiter(chain.from_iterable(ids), np.int32), offsets


class _FragmentCache:
    """Caches token ids by exact fragment bytes. On a slot collision, the newer key wins."""

    def __init__(self, min_capacity: int):
        n_entries = max(_MAX_FRAGMENTS, min_capacity)
        self.ids = np.zeros(max(_MAX_IDS, min_capacity), np.int32)
        self.bounds = np.zeros(n_entries + 1, np.int32)
        self._keys = np.zeros((2, n_entries), np.uint64)
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._size = 0

    def has_room(self, fragments: Spans) -> bool:
        """Check whether all fragments fit, assuming the worst case of one token per byte."""
        return self._size + len(fragments.starts) < len(self.bounds) and self.bounds[
            self._size
        ] + fragments.sizes.sum() <= len(self.ids)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the entry index for each key, or -1 on a cache miss."""
        entries = self._slots[self._slots_of(keys)].astype(np.intp)
        is_hit = (self._keys[0][entries] == keys[0]) & (
            self._keys[1][entries] == keys[1]
        )
        return np.where(is_hit, entries, -1)

    def append(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Store lists of token ids as new entries and return their indices."""
        first_entry = self._size
        n_stored_ids = self.bounds[self._size]
        self.ids[n_stored_ids : n_stored_ids + len(ids)] = ids
        self.bounds[first_entry : first_entry + len(offsets)] = n_stored_ids + offsets
        self._size += len(offsets) - 1
        return np.arange(first_entry, self._size)

    def file(self, keys: np.ndarray, entries: np.ndarray) -> None:
        """Map the keys to the given entries in the hash table."""
        self._keys[:, entries] = keys
        self._slots[self._slots_of(keys)] = entries

    @staticmethod
    def _slots_of(keys: np.ndarray) -> np.ndarray:
        return (
            scramble(keys[0] + keys[1] * GOLDEN_GAMMA) >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)


def _split_fragments(batch: TextBatch) -> Spans:
    """Split before whitespace after a visible character, and before punctuation after a word."""
    is_boundary = np.zeros(len(batch.data), bool)
    is_boundary[1:] = batch.mask(_VISIBLE)[:-1] & batch.mask("[ \n]")[1:]
    is_boundary[1:] |= batch.mask("[A-Za-z0-9]")[:-1] & batch.mask("[.,;:!?]")[1:]
    text_ends = batch.bounds[1:] - 1
    is_boundary[batch.bounds[:-1]] = is_boundary[text_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.delete(
        np.arange(len(boundaries)), np.searchsorted(boundaries, text_ends)
    )
    return batch.spans(boundaries[start_indices], boundaries[start_indices + 1])


def _keys(batch: TextBatch, fragments: Spans) -> np.ndarray:
    """Pack each fragment's bytes and size into a cache key of two uint64 values.

    Fragments longer than ``_KEY_BYTES`` are truncated, but never share a key with a short fragment.
    """
    sizes = np.minimum(fragments.sizes, _KEY_BYTES + 1)
    head_sizes = np.minimum(sizes, 8)
    tail = batch.limbs(
        fragments.starts + head_sizes, np.minimum(sizes, _KEY_BYTES) - head_sizes
    )
    return np.stack(
        [
            batch.limbs(fragments.starts, head_sizes),
            tail | (sizes << 56).view(np.uint64),
        ]
    )


def _supports_fragment_splitting(config: dict) -> bool:
    """Check for a plain byte-level BPE whose added tokens cannot be split or match within words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["model"].get("type") == "BPE"
        and not any(map(config["model"].get, ("dropout", "ignore_merges")))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(re.fullmatch(r" ?\w*", token["content"]) for token in added_tokens)
        and len(_split_fragments(TextBatch(contents)).starts) == len(added_tokens)
    )
