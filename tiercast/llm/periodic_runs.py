"""Detect and collapse consecutively repeated passages, such as those from looping text generators.

A *run* is a maximal sequence of words that contains its smallest period at least twice. Runs are
found with string synchronising sets (Kempa and Kociumaka, 2019), at the scales t = 2, 4, 8, ...
Scale t covers the periods from 3t - 1 to 6t - 2.

1. A position is *synchronising* if, among the t-grams of its next 2t words, the first or the last
   has the minimum hash. This depends only on those words, so the same positions are selected in
   every period of a run, and the distance between two with equal contexts is a candidate period.
2. Highly periodic t-grams, with a period of t/3 or less, would all tie and are excluded. Their
   regions are known from the finer scales, and periods below 5 are found by direct comparison.
3. A period that lies entirely in such a region has no synchronising position. Its run then spans
   two regions, so the word before each region is used as an anchor for all periods of the scale.
4. Candidates are extended in both directions using exact IDs (``names``) of the 2^k-grams. Hashes
   only select positions and cannot change the result.

A text of n words takes about n log n steps, however repetitive it is. Texts are independent, so no
shuffle is needed: tasks search the texts in chunks, and built-in expressions remove the repeats.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tiercast.functions.arrays import let
from tiercast.llm.columns import (
    restore_columns,
    prefix_scan,
    stash_columns,
    text_or_empty,
)
from tiercast.llm.pretokens import chunk_texts
from tiercast.llm.word_arrays import (
    expand_ranges,
    group_starts,
    splitmix64,
    split_words,
)

FIRST_SCALE = 2
# Approximate amount of text that a task searches at a time.
CHUNK_BYTES = 2**20
# Sentinel ID for an n-gram that occurs only once in its text and therefore matches nothing.
UNIQUE = -1


class Runs(NamedTuple):
    """Periodic ranges from ``start`` to ``end`` (exclusive), each with its ``period``."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, selector: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(values[selector] for values in self))


def find_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Add the ``runs`` of at least ``min_words`` in each full text, sorted by start and period.

    A run has a zero-based ``start``, a ``length`` and a ``period``, all in words. Words are split
    on ASCII whitespace and compared exactly. Runs may overlap and nest. Null and empty texts have
    no runs, and every row is searched independently, including duplicates.
    """
    return restore_columns(
        stash_columns(documents, runs=_runs_column(min_words)),
        documents,
        runs=col("runs"),
    )


def collapse_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Add ``runs`` as in ``find_runs`` and remove each run's words after its first period.

    Each word is removed from ``text`` with its preceding whitespace. Everything else is unchanged,
    including null texts.
    """
    with_runs = stash_columns(documents, text=col("text"), runs=_runs_column(min_words))
    text = when(F.size("runs") == 0, col("text")).otherwise(
        _remove_repeats(col("runs"))
    )
    return restore_columns(with_runs, documents, text=text, runs=col("runs"))


def find_runs_in_batch(texts: pa.Array, min_words: int) -> pa.Array:
    """Return the list of runs for each text."""
    ids, counts, vocabulary = split_words(texts)
    # Pad before and after every text so that matches cannot cross text boundaries.
    text_starts = (counts + 1).cumsum() - counts
    text_ids, positions = expand_ranges(text_starts, counts)
    names = _assign_ngram_ids(
        positions, text_ids * len(vocabulary) + ids, len(ids) + len(texts) + 1
    )

    runs = _deduplicate_runs(
        [_find_short_period_runs(names[0], q) for q in range(1, 3 * FIRST_SCALE - 1)]
    )
    for level in range(FIRST_SCALE.bit_length() - 1, len(names) - 1):
        runs = _deduplicate_runs(
            [runs, _extend_matches(names, *_find_candidate_periods(names, level, runs))]
        )
    runs = runs.take(runs.end - runs.start >= min_words)
    start, end, period = runs.take(np.lexsort((runs.period, runs.start)))

    offsets = np.append(np.searchsorted(start, text_starts), len(start)).astype(
        np.int32
    )
    fields = [start - np.repeat(text_starts, np.diff(offsets)), end - start, period]
    run_structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    return pa.ListArray.from_arrays(offsets, run_structs)


def synchronising_positions(
    names: list[np.ndarray], level: int, periodic: Runs
) -> np.ndarray:
    """Return the synchronising positions at scale 2^level whose context occurs more than once.

    N-grams inside the highly ``periodic`` runs are excluded from the minimum hash.
    """
    scale = 2**level
    sentinel = np.iinfo(np.uint64).max
    hashes = splitmix64(names[level])
    hashes[
        expand_ranges(periodic.start, periodic.end - periodic.start - scale + 1)[1]
    ] = sentinel
    minima = hashes
    for shift in (*(2**k for k in range(level)), 1):
        minima = np.minimum(minima[:-shift], minima[shift:])
    pos = np.flatnonzero(names[level + 1] != UNIQUE)
    return pos[
        (minima[pos] != sentinel)
        & (minima[pos] == np.minimum(hashes[pos], hashes[pos + scale]))
    ]


def _runs_column(min_words: int) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        results = [
            find_runs_in_batch(chunk, min_words)
            for chunk in chunk_texts(texts, CHUNK_BYTES)
        ]
        return pa.concat_arrays(results)

    run_type = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return arrow_udf(search, run_type)(text_or_empty())


def _assign_ngram_ids(
    positions: np.ndarray, keys: np.ndarray, size: int
) -> list[np.ndarray]:
    """For each level k, assign an ID to the 2^k-gram at each position; equal n-grams share one."""
    levels = []
    while not levels or len(positions):
        _, ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[ids] > 1
        positions = positions[is_repeated]
        names = np.full(size, UNIQUE, np.int32)
        names[positions] = ids[is_repeated]
        width = 2 ** len(levels)
        levels.append(names)
        positions = positions[names[positions + width] != UNIQUE]
        keys = (
            names[positions].astype(np.int64) * len(counts) + names[positions + width]
        )
    return levels


def _find_short_period_runs(word_ids: np.ndarray, period: int) -> Runs:
    is_match = (word_ids[:-period] == word_ids[period:]) & (word_ids[period:] != UNIQUE)
    start, stop = (
        np.flatnonzero(np.diff(is_match, prepend=False, append=False)).reshape(-1, 2).T
    )
    return Runs(start, stop + period, np.full(len(start), period))


def _find_candidate_periods(
    names: list[np.ndarray], level: int, finer_runs: Runs
) -> tuple[np.ndarray, np.ndarray]:
    """Return anchor positions and their candidate periods at this scale."""
    scale = 2**level
    lengths = finer_runs.end - finer_runs.start
    min_period = 3 * scale - 1
    max_period = 6 * scale - 2
    periodic = finer_runs.take((3 * finer_runs.period <= scale) & (lengths >= scale))

    sync_positions = synchronising_positions(names, level, periodic)
    stride = len(names[0]) + max_period
    by_context = np.sort(
        names[level + 1][sync_positions].astype(np.int64) * stride + sync_positions
    )
    start = np.searchsorted(by_context, by_context + min_period)
    stop = np.searchsorted(by_context, by_context + max_period, side="right")
    left, right = expand_ranges(start, stop - start)

    boundaries = periodic.start[periodic.end - periodic.start >= min_period] - 1
    all_periods = np.arange(min_period, max_period + 1)
    anchors = np.append(
        by_context[left] % stride, np.repeat(boundaries, len(all_periods))
    )
    periods = np.append(
        by_context[right] - by_context[left], np.tile(all_periods, len(boundaries))
    )
    return anchors, periods


def _extend_matches(
    names: list[np.ndarray], anchors: np.ndarray, periods: np.ndarray
) -> Runs:
    """Extend each anchor in both directions to the maximal range with its candidate period."""

    def matches_next_period(ngram_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        current = ngram_ids.take(positions, mode="clip")
        return (current != UNIQUE) & (
            current == ngram_ids.take(positions + periods, mode="clip")
        )

    start, stop = anchors.copy(), anchors.copy()
    for k in reversed(range(len(names))):
        stop += 2**k * matches_next_period(names[k], stop)
        start -= 2**k * matches_next_period(names[k], start - 2**k)
    return Runs(start, stop + periods, periods)


def _deduplicate_runs(candidates: list[Runs]) -> Runs:
    """Return the distinct ranges that span at least two periods, each with its smallest period."""
    runs = Runs(*map(np.concatenate, zip(*candidates)))
    runs = runs.take(runs.end - runs.start >= 2 * runs.period)
    runs = runs.take(np.lexsort(runs[::-1]))
    return runs.take(group_starts(runs.start, runs.end))


def _remove_repeats(runs: Column) -> Column:
    def to_removal_range(run: Column) -> Column:
        start = run["start"] + run["period"]
        end = run["start"] + run["length"]
        return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    def get_retained_slices(tokens: Column) -> Column:
        removals = sort_array(transform(runs, to_removal_range))
        starts = array_prepend(
            prefix_scan(removals["end"], lambda a, b: greatest(a, b)), 0
        )
        ends = array_append(removals["start"], F.size(tokens))
        return zip_with(
            starts, ends, lambda a, b: F.slice(tokens, a + 1, greatest(a, b) - a)
        )

    tokens = regexp_extract_all("text", lit(r"\s*+\S++|\s++"), 0)
    return array_join(flatten(let(tokens, get_retained_slices)), "")
