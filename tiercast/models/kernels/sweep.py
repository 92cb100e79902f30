"""Evaluate recurrences in small time blocks so that their lanes stay in the CPU cache."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np

STRETCH_CELLS = 16_384
CACHE_LINE = 64


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, on which SIMD instructions run fastest."""
    buffer = np.empty(values.size + CACHE_LINE // 8)
    offset = -buffer.ctypes.data % CACHE_LINE // 8
    copy = buffer[offset : offset + values.size].reshape(values.shape)
    copy[...] = values
    return copy


def positions_by_value(values: np.ndarray) -> dict[int, slice | np.ndarray]:
    """Map each distinct value to its indices, using a slice for speed when they are contiguous."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    indices, positions = order.tolist(), {}
    for value, (start, stop) in zip(
        distinct.tolist(), pairwise([*starts.tolist(), len(values)])
    ):
        span = slice(indices[start], indices[stop - 1] + 1)
        positions[value] = (
            span if span.stop - span.start == stop - start else order[start:stop]
        )
    return positions


class Sweep:
    """A single pass over histories, with ``copies`` lanes per history in copy-major order.

    ``rows`` holds the current (time, lane) block of whole seasons, which ``stages`` convert to
    errors in place. ``factors``, if set, then returns a multiplier per lane. Either iterate to get
    each history's (length, copies) errors, or call ``squares`` for their sums of squares.
    """

    def __init__(
        self, histories: Sequence[np.ndarray], copies: int, season_length: int
    ) -> None:
        self.lengths = np.fromiter(map(len, histories), int)
        self.copies = copies
        n_lanes = copies * len(histories)
        n_seasons = math.ceil(self.lengths.max() / season_length)
        n_blocks = math.ceil(
            n_seasons / max(1, STRETCH_CELLS // (n_lanes * season_length))
        )
        self.rows = aligned_copy(
            np.zeros((math.ceil(n_seasons / n_blocks) * season_length, n_lanes))
        )
        self.stages: list[Callable[[], None]] = []
        self.factors: Callable[[], np.ndarray] | None = None

        # Pad with NaN, because zeros would let the states decay into slow subnormal numbers.
        matrix = np.full((len(histories), n_blocks * len(self.rows)), np.nan)
        for row, history in zip(matrix, histories):
            row[: len(history)] = history
        self._values = matrix.T.reshape(n_blocks, len(self.rows), 1, -1)
        self._current = np.empty(self._values.shape[1:])
        last_block, self._last_row = np.divmod(self.lengths - 1, len(self.rows))
        self._endings = positions_by_value(last_block)
        self._stretch = 0

    def __iter__(self) -> Iterator[np.ndarray]:
        return self.errors(np.empty(0))

    def errors(self, buffer: np.ndarray) -> Iterator[np.ndarray]:
        """Return the errors of each history, stored in ``buffer`` if it is large enough."""
        n_series = len(self.lengths)
        size = len(self._values) * self.rows.size
        out = buffer[:size] if size <= len(buffer) else np.empty(size)
        out = out.reshape(n_series, len(self._values), -1)
        by_series = self.rows.reshape(-1, n_series).T
        for block in self._run():
            out[:, block] = by_series
        if self.factors:
            out *= np.tile(self.factors(), len(self.rows))[:, None]
        by_time = out.reshape(n_series, -1, self.copies)
        return (
            series_errors[:n]
            for series_errors, n in zip(by_time, self.lengths.tolist())
        )

    def squares(self) -> np.ndarray:
        """Return the (series, copies) sums of squared errors without storing the errors."""
        totals, accumulate = self.running_total()
        for _ in self._run():
            accumulate(np.square(self.rows, self.rows))
        return totals * self.factors() ** 2 if self.factors else totals

    def load(self, rows: np.ndarray) -> None:
        """Copy the current block's values into ``rows``."""
        rows.reshape(len(rows), self.copies, -1)[:] = self._current

    def running_total(self) -> tuple[np.ndarray, Callable[[np.ndarray], None]]:
        """Return (series, copies) totals and their per-block accumulator, which mutates its input."""
        totals = np.empty((len(self.lengths), self.copies))
        subtotal = np.zeros(self.rows.shape[1])
        last_terms = np.empty((len(self.rows), self.copies, len(self.lengths)))

        def accumulate(terms: np.ndarray) -> None:
            # Sum strictly in time order so that the totals do not depend on the block size.
            first = terms[0]
            np.add(first, subtotal, first)
            if (finished := self._endings.get(self._stretch)) is not None:
                last_terms[..., finished] = terms.reshape(last_terms.shape)[
                    ..., finished
                ]
            if self._stretch == len(self._values) - 1:
                totals[:] = last_terms.cumsum(axis=0)[
                    self._last_row, :, np.arange(len(totals))
                ]
            elif len(subtotal) > 1:
                np.add.reduce(terms, axis=0, out=subtotal)
            else:
                subtotal[:] = terms.cumsum()[-1]

        return totals, accumulate

    def _run(self) -> Iterator[int]:
        for block in range(len(self._values)):
            self._stretch, self._current[:] = block, self._values[block]
            self.load(self.rows)
            for stage in self.stages:
                stage()
            yield block
