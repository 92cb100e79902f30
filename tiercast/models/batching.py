"""Arrow UDFs that run NumPy kernels on batches of histories."""

import json
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, struct, to_json, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

Kernel = Callable[..., Mapping[str, np.ndarray]]


def run_kernel_per_spec(
    kernel: Kernel,
    schema: str,
    values: Column | str,
    specs: Column | str,
    *,
    takes_notes: bool = False,
    **options: object,
) -> Column:
    """Run ``kernel`` for each of a row's ``specs`` and return an array of output structs.

    The kernel receives a list of ``values`` arrays, plus the spec's fields and ``options`` as
    keyword arguments. All rows in a batch that share a spec are fitted in a single call. A struct
    is null if ``values`` is null, the kernel raises a numerical error or an output is not finite.
    With ``takes_notes``, the kernel also receives ``notes``, one state dictionary per row that
    persists across specs.
    """
    fit_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(fit_type)

    def fit(arrays: pa.Array, spec_lists: pa.Array) -> pa.Array:
        return _fit_batch(
            partial(kernel, **options), arrow_type, arrays, spec_lists, takes_notes
        )

    json_specs = transform(specs, lambda spec: to_json(spec))
    return arrow_udf(fit, ArrayType(fit_type))(values, json_specs)


def run_kernel(
    kernel: Kernel, schema: str, values: Column | str, **options: object
) -> Column:
    """Run a kernel that takes no model spec and return its output struct."""
    return run_kernel_per_spec(kernel, schema, values, array(struct()), **options)[0]


def to_numpy_rows(arrays: pa.Array) -> list[np.ndarray]:
    """Return each row of an array column as a view into a shared NumPy array."""
    return np.split(
        arrays.values.to_numpy(zero_copy_only=False), arrays.offsets.to_numpy()
    )[1:-1]


def _fit_batch(
    kernel: Kernel,
    arrow_type: pa.StructType,
    arrays: pa.Array,
    spec_lists: pa.Array,
    takes_notes: bool,
) -> pa.Array:
    values = to_numpy_rows(arrays)
    counts = spec_lists.value_lengths().fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(arrays)), counts)
    specs = spec_lists.flatten().dictionary_encode()

    # A candidate is a (row, spec) pair. Sort by descending array length to minimise padding.
    candidates = np.argsort(-np.diff(arrays.offsets)[rows], kind="stable")
    candidates = candidates[
        arrays.is_valid().to_numpy(zero_copy_only=False)[rows[candidates]]
    ]
    spec_ids = specs.indices.to_numpy()[candidates]

    row_states = [{} for _ in values]

    def fit_spec(spec: dict, group: np.ndarray) -> Mapping[str, np.ndarray]:
        extra_kwargs = (
            {"notes": [row_states[row] for row in rows[group]]} if takes_notes else {}
        )
        return kernel([values[row] for row in rows[group]], **spec, **extra_kwargs)

    fits = [pa.nulls(1, arrow_type)]
    fit_indices = np.zeros(len(rows), dtype=np.int64)
    for spec_id, spec in enumerate(specs.dictionary.to_pylist()):
        group = candidates[spec_ids == spec_id]
        for fitted, outputs in _fit_group(partial(fit_spec, json.loads(spec)), group):
            columns = [outputs[field.name] for field in arrow_type]
            is_finite = np.isfinite(np.column_stack(columns)).all(axis=1)
            fit_indices[fitted] = is_finite * (
                sum(map(len, fits)) + np.arange(len(fitted))
            )
            fits.append(
                pa.StructArray.from_arrays(map(_to_arrow, columns), type=arrow_type)
            )
    ordered_fits = pa.concat_arrays(fits).take(fit_indices)
    return pa.ListArray.from_arrays(np.append(0, counts.cumsum()), ordered_fits)


def _fit_group(
    fit: Kernel, group: np.ndarray
) -> Iterator[tuple[np.ndarray, Mapping[str, np.ndarray]]]:
    """Fit candidates as a batch, retrying individually after a numerical error to isolate it."""
    if not len(group):
        return
    try:
        with np.errstate(all="ignore"):
            outputs = fit(group)
    except (ArithmeticError, np.linalg.LinAlgError):
        for singleton in group[:, None] if len(group) > 1 else ():
            yield from _fit_group(fit, singleton)
    else:
        yield group, outputs


def _to_arrow(column: np.ndarray) -> pa.Array:
    if column.ndim == 1:
        return pa.array(column)
    offsets = np.arange(len(column) + 1, dtype=np.int32) * column.shape[1]
    return pa.ListArray.from_arrays(offsets, column.ravel())
