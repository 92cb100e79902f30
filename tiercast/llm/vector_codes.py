"""Product quantisation, trained by k-means with norm-of-sum bounds (Newling and Fleuret, 2016).

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest
centroid in its subspace's codebook. A subvector stores the distances to its assigned and
second-nearest centroids, along with the iteration in which each was computed. All earlier
codebooks are kept, so a bound is only loosened by the centroids' net displacement since that
iteration. This never exceeds the sum of their per-iteration moves, and is far smaller once
centroids only oscillate. A subvector whose bounds do not overlap keeps its assignment, and only
the others rescan the codebook.

Each iteration is a single pass that materializes the rows with their bounds. Only per-centroid
sums are shuffled or collected. Codes are determined by integer arithmetic alone, so results are
exactly reproducible.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    asc_nulls_last,
    col,
    concat,
    conv,
    expr,
    flatten,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    transform,
)

from tiercast.functions.literals import array_literal
from tiercast.llm.columns import restore_columns, stash_columns
from tiercast.runtime import materialize, state_materializer

# Bounds must differ by this factor, so that square root rounding errors cannot break a tie.
BOUND_SAFETY_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class QuantizationSettings:
    """Settings for ``n_parts`` subspaces, each with a codebook of ``n_entries`` centroids.

    A component x becomes the integer ``floor(scale * x)``. K-means runs for ``iterations`` rounds.
    """

    n_parts: int = 8
    n_entries: int = 256
    iterations: int = 25
    scale: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.n_parts, self.scale, self.iterations + 1) < 1
            or not 0 < self.n_entries <= 256
        ):
            raise ValueError(
                "Expected positive sizes, and at most 256 entries, which fill a byte"
            )


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``), indexed by subspace, centroid and component."""

    entries: np.ndarray
    scale: int

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantisation step."""
        lookup = array_literal(
            ((self.entries + 0.5) / self.scale).tolist(), "array<array<double>>"
        )
        indexes = regexp_extract_all(F.hex(code), lit(".."), 0)
        subvectors = transform(
            indexes, lambda index, k: lookup[k][conv(index, 16, 10).cast("int")]
        )
        return flatten(subvectors)

    def sha256(self) -> str:
        """Hash all components in order, so that stored codes can reference their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()


class CompressionResult(NamedTuple):
    """The encoded ``rows``, their ``codebooks``, and the subvector rescan count per iteration."""

    rows: DataFrame
    codebooks: Codebooks
    rescans: list[int]


class DistanceBounds(NamedTuple):
    """The centroid assignment (``entry``) and distance bounds, per vector and subspace.

    ``own`` and ``rival`` are the squared distances to the assigned and second-nearest centroids.
    ``own_stamp`` and ``rival_stamp`` are the iterations in which they were computed.
    """

    entry: np.ndarray
    own: np.ndarray
    own_stamp: np.ndarray
    rival: np.ndarray
    rival_stamp: np.ndarray


def compress_vectors(
    vectors: DataFrame, settings: QuantizationSettings = QuantizationSettings()
) -> CompressionResult:
    """Replace each ``embedding`` with a ``code`` of one byte per subvector, and add its ``error``.

    The error is the squared distance to the code's centroids, in integer units. Codebooks are
    initialised from the vectors with the smallest ``vec_id`` (nulls last), and are smaller if there
    are too few rows. Ties go to the lower index. Each centroid is updated to the floor of its
    cluster's mean, or left unchanged if the cluster is empty. Duplicate rows are each counted, and
    an empty input produces empty codebooks.

    Rows whose vector is null or has a null or non-finite component are dropped. The rest are
    zero-padded to the smallest multiple of ``n_parts`` that fits the longest vector. Raises
    ``ValueError`` if a component is so large that an error could overflow 64 bits.
    """
    passthrough = vectors.drop("embedding")
    state, dimension = _to_integer_vectors(vectors, settings)
    seeds = state.orderBy(asc_nulls_last("id"), "parts").limit(settings.n_entries)
    seeds = np.array([row.parts for row in seeds.select("parts").collect()], np.int64)
    history = seeds.reshape(
        1, -1, settings.n_parts, dimension // settings.n_parts
    ).swapaxes(1, 2)

    # All-zero bounds overlap, which forces a full scan for every subvector on the first pass.
    zeros = array_repeat(lit(0).cast("long"), settings.n_parts)
    state = state.withColumns(
        {**dict.fromkeys(DistanceBounds._fields, zeros), "tally": zeros}
    )
    rescans = []
    with state_materializer(vectors.sparkSession, "vector-bounds") as materializer:
        for _ in range(settings.iterations if len(seeds) else 0):
            state = materializer(_assign_centroids(state, history, exact=False))
            centroids, n_rescans = _update_centroids(state, history[-1])
            history, rescans = np.append(history, [centroids], axis=0), [
                *rescans,
                n_rescans,
            ]
        code = expr(
            "unhex(array_join(transform(entry, k -> lpad(hex(k), 2, '0')), ''))"
        )
        error = expr("aggregate(own, 0L, (total, distance) -> total + distance)")
        encoded = restore_columns(
            _assign_centroids(state, history, exact=True),
            passthrough,
            code=code,
            error=error,
        )
        encoded = materialize(encoded, "vector-codes")
    return CompressionResult(encoded, Codebooks(history[-1], settings.scale), rescans)


def update_assignments(
    subvectors: np.ndarray,
    bounds: DistanceBounds,
    history: np.ndarray,
    exact: bool = False,
) -> int:
    """Update ``bounds`` in place for the latest codebooks in ``history``; return the rescan count.

    If ``exact``, the distance to the assigned centroid is recomputed even where the bounds suffice.
    """
    iteration = len(history) - 1
    centroids = history[-1]
    shifts = np.sqrt(np.square(centroids - history).sum(axis=-1))
    subspaces = np.arange(len(centroids))
    other_shift = _max_other_shift(shifts)[bounds.rival_stamp, subspaces, bounds.entry]

    def bounds_overlap() -> np.ndarray:
        assigned_shift = shifts[bounds.own_stamp, subspaces, bounds.entry]
        return (
            np.sqrt(bounds.own) + assigned_shift + other_shift
        ) * BOUND_SAFETY_FACTOR >= np.sqrt(bounds.rival)

    stale = np.nonzero(bounds_overlap() | exact)
    bounds.own[stale] = _squared_distance(
        subvectors[stale], centroids[stale[1], bounds.entry[stale]]
    )
    bounds.own_stamp[stale] = iteration

    needs_rescan = bounds_overlap()
    for subspace, codebook in enumerate(centroids):
        idx = needs_rescan[:, subspace], subspace
        to_rescan = subvectors[idx]
        distances = np.stack(
            [_squared_distance(to_rescan, centroid) for centroid in codebook], axis=1
        )
        bounds.entry[idx] = distances.argmin(axis=1)
        distances.sort(axis=1)
        bounds.own[idx], bounds.rival[idx] = distances[:, 0], distances[:, :2][:, -1]
        bounds.rival_stamp[idx] = iteration
    return int(needs_rescan.sum())


def _to_integer_vectors(
    vectors: DataFrame, settings: QuantizationSettings
) -> tuple[DataFrame, int]:
    """Return the valid rows with an ``id`` and padded integer ``parts``, and the padded dimension.

    The original columns other than ``embedding`` are stashed.
    """
    valid = vectors.filter(
        "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )
    magnitude = greatest(array_max("embedding"), -array_min("embedding"))
    max_length, max_abs = valid.agg(F.max(size("embedding")), F.max(magnitude)).first()
    dimension = settings.n_parts * math.ceil((max_length or 1) / settings.n_parts)
    if 2 * (settings.scale * (max_abs or 0) + 1) >= math.isqrt(2**63 // dimension):
        raise ValueError(
            f"A component of {max_abs} is too large for the scale {settings.scale}"
        )

    integers = expr(f"transform(embedding, x -> floor({settings.scale} * double(x)))")
    padding = array_repeat(lit(0).cast("long"), dimension - size("embedding"))
    working_columns = {"id": col("vec_id"), "parts": concat(integers, padding)}
    return stash_columns(valid, ["embedding"], **working_columns), dimension


def _assign_centroids(state: DataFrame, history: np.ndarray, exact: bool) -> DataFrame:
    """Update assignments and bounds; each batch's first row stores its totals in ``tally``."""
    _, n_subspaces, n_centroids, _ = history.shape

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            subvectors = _to_matrix(batch["parts"]).reshape(len(batch), n_subspaces, -1)
            bounds = DistanceBounds(
                *(_to_matrix(batch[name]) for name in DistanceBounds._fields)
            )
            n_rescans = update_assignments(subvectors, bounds, history, exact)
            totals = np.append(
                _sums_and_counts(subvectors, bounds.entry, n_centroids), n_rescans
            )
            updated = {
                name: _to_lists(values) for name, values in bounds._asdict().items()
            }
            updated["tally"] = pa.array(
                [totals, *[[]] * (len(batch) - 1)], pa.list_(pa.int64())
            )
            columns = [updated.get(name, batch[name]) for name in batch.schema.names]
            yield pa.record_batch(columns, batch.schema.names)

    return state.mapInArrow(assign, state.schema)


def _sums_and_counts(
    subvectors: np.ndarray, assignments: np.ndarray, n_centroids: int
) -> np.ndarray:
    """Return the component sums followed by the subvector count, per subspace and centroid."""
    augmented = np.pad(subvectors, ((0, 0), (0, 0), (0, 1)), constant_values=1)
    totals = np.zeros((augmented.shape[1], n_centroids, augmented.shape[2]), np.int64)
    np.add.at(totals, (np.arange(len(totals)), assignments), augmented)
    return totals


def _update_centroids(
    state: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, int]:
    """Aggregate the per-batch totals into the next codebooks and the number of rescans."""
    grouped = state.select(posexplode("tally")).groupBy("pos")
    totals = sorted(grouped.agg(F.sum(col("col").cast("decimal(28, 0)"))).collect())
    *totals, n_rescans = (int(total) for _, total in totals)
    sums, counts = np.split(
        np.array(totals, object).reshape(*centroids.shape[:2], -1), [-1], axis=2
    )
    return (
        np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(np.int64),
        n_rescans,
    )


def _max_other_shift(shifts: np.ndarray) -> np.ndarray:
    """For each centroid, return the largest shift among the other centroids in its codebook."""
    ranked = np.sort(np.pad(shifts, ((0, 0), (0, 0), (1, 0))))
    return np.where(shifts == ranked[..., -1:], ranked[..., -2:-1], ranked[..., -1:])


def _squared_distance(subvectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    difference = subvectors - centroids
    return np.einsum("pc,pc->p", difference, difference)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1).copy()


def _to_lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
