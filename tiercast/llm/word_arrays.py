"""Batches of texts as flat NumPy arrays of words, for operators that work inside tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """All words of some texts end to end, as ``ids`` into ``vocabulary``, and each text's count."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space; a null text has no words."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pieces.flatten(), "")
    owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
    words = pieces.flatten().filter(is_word).dictionary_encode()
    counts = np.bincount(owners, minlength=len(texts))
    return TokenizedTexts(words.indices.to_numpy(), counts, words.dictionary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to well-mixed 64-bit ones, by the SplitMix64 generator's step."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every member of the given ranges, the number of its range and its value."""
    number = np.repeat(np.arange(len(lengths)), lengths)
    return (
        number,
        np.arange(len(number)) + (starts - (lengths.cumsum() - lengths))[number],
    )


def group_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Whether each row opens a group of rows that are equal in all keys."""
    is_start = np.ones(len(sorted_keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return is_start
