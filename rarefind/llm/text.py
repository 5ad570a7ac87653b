"""Vectorized word splitting, line splitting and hashing on the UTF-8 bytes of a text batch."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from rarefind.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sizes_to_parent_indices,
    slice_by_size,
    concat_ranges,
    scramble,
)

NON_WHITESPACE = r"[^\x20\x09-\x0D]"
LETTER = r"\p{L}"
LETTER_OR_DIGIT = r"[\p{L}\p{M}\p{N}]"

CHUNK_BYTES = 2**20
_LIMB = 8
_LIMB_MASKS = np.array([2 ** (8 * size) - 1 for size in range(_LIMB + 1)], np.uint64)


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a batch into chunks of whole texts, about ``chunk_bytes`` each, to bound memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    return (texts[chunk_slice] for chunk_slice in slice_by_size(sizes, chunk_bytes))


@cache
def _build_char_class_mask(character_class: str) -> np.ndarray:
    """Build a boolean lookup table of the code points that match a regex character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    class_mask = np.zeros(len(code_points), bool)
    for match in regex.finditer(f"{character_class}+", all_chars):
        class_mask[match.start() : match.end()] = True
    return class_mask


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch. Text ``i`` has the spans from ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each span in bytes."""
        return self.ends - self.starts

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return sizes_to_parent_indices(self.counts)


class TextBatch:
    """Newline-terminated texts in a single byte array. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        texts = texts.cast(pa.string()).fill_null("")
        terminated = pc.binary_join_element_wise(
            pc.utf8_lower(texts) if lower_case else texts, "", "\n"
        )
        self.bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        size = int(self.bounds[-1])
        padded = np.zeros(size + _LIMB, np.uint8)
        padded[:size] = np.frombuffer(terminated.buffers()[2], np.uint8, size)
        self.data = padded[:size]
        self._limbs = np.ndarray(size + 1, "<u8", padded, strides=(1,))

        self._wide_bytes = np.flatnonzero(self.data >= 0x80)
        non_ascii = self.data[self._wide_bytes]
        code_points = np.frombuffer(
            non_ascii.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._wide_code_points = code_points[np.cumsum(non_ascii >= 0xC0) - 1]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def mask(self, character_class: str) -> np.ndarray:
        """Return a boolean mask of the bytes whose character matches the class."""
        class_mask = _build_char_class_mask(character_class)
        mask = np.frombuffer(
            bytearray(self.data).translate(class_mask[:256].tobytes()), bool
        )
        mask[self._wide_bytes] = class_mask[self._wide_code_points]
        return mask

    def count(self, character_class: str) -> np.ndarray:
        """Count the characters in each text that match the class."""
        leading_bytes = self.mask(character_class) & (self.data & 0xC0 != 0x80)
        return np.add.reduceat(leading_bytes, self.bounds[:-1], dtype=np.int64)

    def runs(self, character_class: str) -> Spans:
        """Find the maximal runs of matching characters. The class must not match a newline."""
        transitions = np.flatnonzero(np.diff(self.mask(character_class), prepend=False))
        return self.spans(transitions[0::2].copy(), transitions[1::2].copy())

    def lines(self) -> Spans:
        """Return the span of each line without its newline, including empty lines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return self.spans(np.append(0, ends + 1)[:-1], ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group byte ranges by text. The ranges must be in ascending order."""
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def limbs(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read the first eight bytes of each range as a uint64, zero-padding shorter ranges."""
        return self._limbs[starts] & _LIMB_MASKS[np.minimum(sizes, _LIMB)]

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span."""
        sizes = spans.sizes
        hashes = scramble(
            self.limbs(spans.starts, sizes) + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(sizes > _LIMB)
        n_extra_limbs = (sizes[long_spans] - 1) // _LIMB
        span_indices = np.repeat(long_spans, n_extra_limbs)
        offsets = _LIMB * concat_ranges(np.ones_like(n_extra_limbs), n_extra_limbs)
        limbs = self.limbs(
            spans.starts[span_indices] + offsets, sizes[span_indices] - offsets
        )
        np.add.at(
            hashes,
            span_indices,
            scramble(limbs - offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the word n-grams of each text, given the number of words per text in ``word_counts``.

    Returns the hashes, the index of each n-gram's first word, and the number of n-grams per text.
    """
    n_windows = max(len(word_hashes) - ngram_size + 1, 0)
    window_hashes = word_hashes[:n_windows].copy()
    for shift in range(1, ngram_size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += word_hashes[shift : shift + n_windows]
    ngram_counts = np.maximum(word_counts - ngram_size + 1, 0)
    ngram_starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], ngram_counts)
    return window_hashes[ngram_starts], ngram_starts, ngram_counts
