"""A compact shuffle format for *clustered* panels, in which each series' rows are contiguous.

A *strand* is a compressed binary encoding of the integer positions and double values of consecutive
rows of one series. Tasks build strands while scanning, without sorting, so each series is shuffled
as only one or two rows. Results never depend on row order, but ``blocks`` is cheaper for
unclustered rows.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    date_from_unix_date,
    expr,
    lit,
    posexplode,
    sort_array,
    unix_date,
)
from pyspark.sql.types import StructType

from tiercast.runtime import get_task_count

Points = tuple[np.ndarray, np.ndarray]
PointsTransform = Callable[[np.ndarray, np.ndarray], Points]
Batches = Iterator[pa.RecordBatch]

# Number of series a task holds uncompressed while unpacking and while summing, respectively.
SERIES_PER_BATCH = 256
MAX_BUFFERED_SUMS = 8_192

_NULL_POSITION = -(2**31)

# Strands with at most this many distinct values are dictionary-encoded with single-byte indices.
_MAX_LISTED = 255


def pack_rows(
    df: DataFrame, keys: Sequence[str], position: Column, value: Column
) -> DataFrame:
    """Pack each run of equal keys into a ``strand`` of ``n_rows``. Values must not be null."""

    def pack(positions: np.ndarray, values: np.ndarray) -> tuple:
        return _pack(positions, values), len(values)

    return _aggregate_runs(
        df, keys, position, value, pack, "strand binary, n_rows long"
    )


def pack_daily_rows(panel: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Apply ``pack_rows`` with the dates in ``ds`` as positions."""
    return pack_rows(panel, keys, unix_date("ds"), value)


def summarize_runs(
    df: DataFrame, keys: Sequence[str], position: Column, value: Column
) -> DataFrame:
    """Return the endpoints and first-difference totals of each run that ``pack_rows`` would pack.

    ``opening`` and ``closing`` are the values at positions ``first`` and ``last``. ``absolute`` and
    ``squared`` sum the absolute values and the squares of the ``n`` non-NaN differences.
    """

    def summarize(positions: np.ndarray, values: np.ndarray) -> tuple:
        positions, values = deduplicate_points(positions, values)
        abs_diffs = np.abs(values[1:] - values[:-1])
        abs_diffs = abs_diffs[~np.isnan(abs_diffs)]
        endpoints = int(positions[0]), int(positions[-1]), values[0], values[-1]
        return (
            *endpoints,
            len(abs_diffs),
            abs_diffs.sum(),
            (abs_diffs * abs_diffs).sum(),
        )

    endpoints_ddl = "first long, last long, opening double, closing double"
    totals_ddl = "n long, absolute double, squared double"
    return _aggregate_runs(
        df, keys, position, value, summarize, f"{endpoints_ddl}, {totals_ddl}"
    )


def gather(
    strands: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    n_partitions: int | None = None,
) -> DataFrame:
    """Collect each key's ``strands`` into one array, repartitioning by key to balance tasks."""
    partitioned = strands.repartition(
        n_partitions or get_task_count(strands.sparkSession), *keys
    )
    # Sort so that sums are deterministic regardless of the order in which strands arrive.
    sorted_strands = sort_array(collect_list("strand")).alias("strands")
    return partitioned.groupBy(*keys).agg(sorted_strands, *aggregates)


def unpack_to_arrays(
    series: DataFrame, transform: PointsTransform | None = None
) -> DataFrame:
    """Replace each row's ``strand`` or ``strands`` with ``positions`` and ``values`` arrays.

    If given, ``transform`` is applied to each row's decoded points.
    """
    passthrough_df = series.drop("strand", "strands")
    if "strands" not in series.columns:
        series = series.withColumn("strands", array("strand")).drop("strand")

    def unpack(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), SERIES_PER_BATCH):
                chunk = batch.slice(start, SERIES_PER_BATCH)
                points = [
                    _unpack(strands, transform)
                    for strands in chunk["strands"].to_pylist()
                ]
                for name, arrays in zip(("positions", "values"), zip(*points)):
                    chunk = chunk.append_column(name, pa.array(arrays))
                yield chunk.drop_columns("strands")

    schema = _extend_schema(
        passthrough_df, "positions array<int>, values array<double>"
    )
    return series.mapInArrow(unpack, schema)


def unpack_to_rows(
    series: DataFrame, value_col: str, transform: PointsTransform | None = None
) -> DataFrame:
    """Explode ``unpack_to_arrays`` to one row per ``position``, indexed from 0 by ``place``."""
    exploded = unpack_to_arrays(series, transform).select(
        "*", posexplode("values").alias("place", value_col)
    )
    position = expr(f"nullif(positions[place], {_NULL_POSITION})")
    return exploded.withColumn("position", position).drop("positions", "values")


def unpack_to_daily_rows(
    series: DataFrame, value_col: str, transform: PointsTransform | None = None
) -> DataFrame:
    """Apply ``unpack_to_rows`` and convert the positions to dates in ``ds``."""
    df = unpack_to_rows(series, value_col, transform)
    return df.withColumn("ds", date_from_unix_date("position")).drop("position")


def compute_partial_sums(
    series: DataFrame, node_ids: Column, members: Column
) -> DataFrame:
    """Compute map-side partial sums ``(unique_id, level, strand)`` for each node in ``node_ids``.

    ``members`` is either an array of strands, deduplicated by position, or an array of doubles.
    The least recently updated sums are flushed first, so a task emits the total node only once.
    """
    df = series.select(node_ids.alias("nodes"), members.alias("members"))
    is_packed = dict(df.dtypes)["members"] == "array<binary>"

    def sum_partition(batches: Batches) -> Batches:
        sums: dict[tuple[int, str], Points] = {}

        def flush_oldest(count: int) -> pa.RecordBatch:
            nodes = list(islice(sums, count))
            levels, ids = zip(*nodes)
            columns = [
                list(ids),
                pa.array(levels, "int32"),
                [_pack(*sums.pop(n)) for n in nodes],
            ]
            return pa.record_batch(columns, ["unique_id", "level", "strand"])

        for batch in batches:
            for ids, row_members in zip(batch["nodes"].to_pylist(), batch["members"]):
                points = (
                    _unpack(row_members.as_py(), deduplicate_points)
                    if is_packed
                    else _get_non_null_points(row_members.values)
                )
                for node in enumerate(ids):
                    sums[node] = (
                        _add_points(sums.pop(node), points) if node in sums else points
                    )
                if len(sums) > MAX_BUFFERED_SUMS:
                    yield flush_oldest(len(sums) // 4)
        if sums:
            yield flush_oldest(len(sums))

    return df.mapInArrow(sum_partition, "unique_id string, level int, strand binary")


def deduplicate_points(positions: np.ndarray, values: np.ndarray) -> Points:
    """Sort and deduplicate points by position, keeping the maximum value."""
    return _reduce_by_position(np.maximum, positions, values)


def sum_by_position(positions: np.ndarray, values: np.ndarray) -> Points:
    """Sort points by position and sum the values at each position."""
    positions, values = _reduce_by_position(np.add, positions, values)
    return positions, values + 0.0


def zero_fill_gaps(positions: np.ndarray, values: np.ndarray) -> Points:
    """Apply ``deduplicate_points`` and fill the gaps between positions with 0."""
    positions, values = deduplicate_points(positions, values)
    filled = np.zeros(positions[-1] - positions[0] + 1)
    filled[positions - positions[0]] = values
    return np.arange(positions[0], positions[-1] + 1, dtype=np.int32), filled


def changes(positions: np.ndarray, values: np.ndarray) -> Points:
    """Apply ``deduplicate_points`` and take first differences; the first value becomes NaN."""
    positions, values = deduplicate_points(positions, values)
    return positions, np.diff(values, prepend=np.nan)


def sort_descending(positions: np.ndarray, values: np.ndarray) -> Points:
    """Sort points by position and then value, both descending, keeping duplicates."""
    order = np.lexsort((values, positions))[::-1]
    return positions[order], values[order]


def _aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    value: Column,
    agg_func: Callable[[np.ndarray, np.ndarray], tuple],
    fields: str,
) -> DataFrame:
    """Return the keys of each run of equal-key rows and the ``fields`` computed by ``agg_func``."""
    position = coalesce(position, lit(_NULL_POSITION)).cast("int").alias("_position")
    points_df = df.select(*keys, position, value.cast("double").alias("_value"))
    schema = _extend_schema(df.select(*keys), fields)

    def aggregate_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            codes = [
                batch[key].dictionary_encode("encode").indices.to_numpy()
                for key in keys
            ]
            starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
            bounds = np.append(starts, len(batch))
            positions, values = (
                batch["_position"].to_numpy(),
                batch["_value"].to_numpy(),
            )
            runs = [agg_func(positions[a:b], values[a:b]) for a, b in pairwise(bounds)]
            columns = [
                *batch.select(keys).take(starts).columns,
                *map(pa.array, zip(*runs)),
            ]
            yield pa.record_batch(columns, schema.names)

    return points_df.mapInArrow(aggregate_batches, schema)


def _reduce_by_position(
    operation: np.ufunc, positions: np.ndarray, values: np.ndarray
) -> Points:
    if (positions[1:] > positions[:-1]).all():
        return positions, values
    order = np.argsort(positions, kind="stable")
    distinct, starts = np.unique(positions[order], return_index=True)
    return distinct, operation.reduceat(values[order], starts)


def _add_points(left: Points, right: Points) -> Points:
    if np.array_equal(left[0], right[0]):
        return left[0], left[1] + right[1]
    return sum_by_position(*map(np.concatenate, zip(left, right)))


def _get_non_null_points(values: pa.Array) -> Points:
    positions = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
    return positions.astype(np.int32), values.to_numpy(zero_copy_only=False)[positions]


def _pack(positions: np.ndarray, values: np.ndarray) -> bytes:
    deltas = positions.astype("<i4")
    deltas[1:] -= positions[:-1]
    bits = values.astype("<f8").view("<i8")
    encoded = pa.array(bits).dictionary_encode()
    dict_size = len(encoded.dictionary) if len(encoded.dictionary) <= _MAX_LISTED else 0
    dict_buffers = [
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().astype("u1"),
    ]
    payload = b"".join([*dict_buffers, deltas] if dict_size else [bits, deltas])
    return (
        len(values).to_bytes(4)
        + dict_size.to_bytes()
        + pa.compress(payload, "zstd", asbytes=True)
    )


def _unpack(strands: Sequence[bytes], transform: PointsTransform | None) -> Points:
    positions, values = [], []
    for strand in strands:
        n = int.from_bytes(strand[:4])
        dict_size = strand[4]
        value_bytes = 8 * dict_size + n if dict_size else 8 * n
        payload = pa.decompress(strand[5:], value_bytes + 4 * n, "zstd", asbytes=True)
        stored = np.frombuffer(payload, "<f8", dict_size or n)
        values.append(
            stored[np.frombuffer(payload, "u1", n, 8 * dict_size)]
            if dict_size
            else stored
        )
        positions.append(
            np.frombuffer(payload, "<i4", n, value_bytes).cumsum(dtype=np.int32)
        )
    points = np.concatenate(positions), np.concatenate(values)
    return transform(*points) if transform else points


def _extend_schema(df: DataFrame, fields: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(fields)])
