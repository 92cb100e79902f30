"""Split batches of texts into the pre-tokens that BPE encodes independently."""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The split pattern of the GPT-2 family of vocabularies, and the contraction suffixes it splits off.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

OTHER, SPACE, LETTER, NUMBER = range(4)
# Small enough for a chunk's working arrays to fit in the CPU cache.
BYTES_PER_PASS = 2**18


def chunk_texts(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``n_bytes`` each, without splitting any text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    chunk_starts = np.flatnonzero(np.diff(ends // n_bytes, prepend=-1)).tolist()
    return (texts[start:stop] for start, stop in pairwise([*chunk_starts, len(texts)]))


class PreTokenizer:
    """Splits texts into the matches of a regex pattern.

    With few exceptions, ``SPLIT_PATTERN`` splits where the character class changes, so it is
    vectorised over whole batches. This avoids allocating a Python string per word.
    """

    def __init__(self, pattern: str) -> None:
        self.matcher = regex.compile(pattern)
        self.classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
        all_chars = np.arange(len(self.classes), dtype="<u4").tobytes()
        all_chars = all_chars.decode("utf-32-le", "surrogatepass")
        for class_id, class_pattern in {
            SPACE: r"\s+",
            LETTER: r"\p{L}+",
            NUMBER: r"\p{N}+",
        }.items():
            for run in regex.finditer(class_pattern, all_chars):
                self.classes[run.start() : run.end()] = class_id

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of pre-tokens for each text. Texts must not be null."""
        if self.matcher.pattern != SPLIT_PATTERN:
            matches = (
                [m[0] for m in self.matcher.finditer(text.as_py())] for text in texts
            )
            return pa.array(matches, pa.list_(pa.string()))
        chunks = [
            self._split_by_class(x.to_pylist())
            for x in chunk_texts(texts, BYTES_PER_PASS)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.string())).combine_chunks()

    def _split_by_class(self, texts: list[str]) -> pa.ListArray:
        joined = "".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        boundaries = self._cuts(
            np.frombuffer((joined + "\0").encode("utf-32-le"), "<u4"), text_starts
        )

        utf8 = joined.encode() + b"\0"
        byte_offsets = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
        offsets = pa.py_buffer(byte_offsets[boundaries].astype(np.int32))
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, offsets, pa.py_buffer(utf8)
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_starts).astype(np.int32), words
        )

    def _cuts(self, code_points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the pre-token boundaries in ``code_points``, whose last element is a sentinel."""
        classes = self.classes.take(code_points)
        inside_text = np.ones(len(code_points), bool)
        inside_text[text_starts] = False
        is_boundary = ~inside_text
        is_boundary[1:] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word; a plain space attaches to the word.
        before_word = (classes[:-1] == SPACE) & (classes[1:] != SPACE) & inside_text[1:]
        is_boundary[:-1] |= before_word
        is_boundary[1:] &= ~(before_word & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            pos = apostrophes
            for k, letter in enumerate(suffix, 1):
                pos = pos[inside_text[pos + k] & (code_points[pos + k] == ord(letter))]
            is_boundary[pos + 1], is_boundary[pos + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_boundary)
