"""Text statistics and feature extraction for the document quality classifier."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rarefind.llm.arrays import sizes_to_parent_indices, scramble, segment_sums
from rarefind.llm.text import LETTER, NON_WHITESPACE, Spans, TextBatch, hash_ngrams

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

Counts = dict[str, np.ndarray]

# Each classifier feature is a ratio of two counts, given as (numerator, denominator).
FEATURES = {
    "words": ("n_words", "one"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
}


def compute_text_counts(texts: pa.Array) -> Counts:
    """Compute the counts referenced by ``FEATURES`` over each full text.

    Words are delimited by ASCII whitespace, and characters are Unicode code points. Blank lines
    are not counted.
    """
    batch = TextBatch(texts)
    words = batch.runs(NON_WHITESPACE)
    word_hashes = batch.hashes(words)
    lines = _find_non_blank_lines(batch, words)
    return {
        "one": np.ones(len(batch), np.int64),
        "n_words": words.counts,
        "word_chars": batch.count(NON_WHITESPACE),
        "n_symbols": batch.count(SYMBOL_PATTERN),
        "n_exclamations": batch.count("[!?]"),
        "n_punctuation": batch.count("[.,;:]"),
        "n_letters": batch.count(LETTER),
        "n_capitals": batch.count(r"\p{Lu}"),
        "n_digits": batch.count(r"\p{N}"),
        "n_short_words": segment_sums(words.sizes <= SHORT_WORD_BYTES, words.bounds),
        "n_distinct_words": _count_distinct_per_text(word_hashes, words),
        "n_repeat_words": _find_repeated_words(word_hashes, words),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts
        - _count_distinct_per_text(batch.hashes(lines), lines),
    }


def build_feature_matrix(counts: Counts) -> np.ndarray:
    """Build the (texts, features) matrix, treating 0/0 as 0."""
    ratios = [
        counts[numer] / np.maximum(counts[denom], 1)
        for numer, denom in FEATURES.values()
    ]
    return np.column_stack(ratios)


def _find_non_blank_lines(batch: TextBatch, words: Spans) -> Spans:
    lines = batch.lines()
    has_word = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0) > 0
    return batch.spans(lines.starts[has_word], lines.ends[has_word])


def _find_duplicate_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of equal hashes within a text that are adjacent after sorting."""
    keys = hashes + scramble(text_ids.view(np.uint64))
    order = np.argsort(keys)
    pair_starts = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[pair_starts], order[pair_starts + 1]


def _count_distinct_per_text(hashes: np.ndarray, spans: Spans) -> np.ndarray:
    text_ids = spans.owners
    _, duplicates = _find_duplicate_pairs(hashes, text_ids)
    return spans.counts - np.bincount(text_ids[duplicates], minlength=len(spans.counts))


def _find_repeated_words(word_hashes: np.ndarray, words: Spans) -> np.ndarray:
    """Count, per text, the words covered by an n-gram that occurs more than once in that text."""
    hashes, starts, ngram_counts = hash_ngrams(word_hashes, words.counts, REPEAT_WINDOW)
    repeated_starts = starts[
        np.concatenate(
            _find_duplicate_pairs(hashes, sizes_to_parent_indices(ngram_counts))
        )
    ]
    covered = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return segment_sums(covered, words.bounds)
