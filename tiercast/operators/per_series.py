"""Apply a user-defined pandas function to each series."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiercast.functions.frequency import Frequency
from tiercast.models.batching import to_numpy_rows
from tiercast.operators.forecast import ForecastSettings, training_set

SeriesFunction = Callable[[pd.DataFrame], pd.DataFrame]


def apply_per_series(
    panel: DataFrame,
    func: SeriesFunction,
    schema: str,
    *,
    freq: str = "D",
    n_partitions: int | None = None,
    fallback: SeriesFunction | None = None,
) -> DataFrame:
    """Call ``func`` once per series and return its output with the series keys prepended.

    ``func`` receives the full series as a time-sorted pandas DataFrame ``(ds, y)``, with gaps and
    nulls filled with 0, and must return a DataFrame matching ``schema``. If it raises or returns
    invalid output, only that series is retried with ``fallback``; without one, the job fails. Each
    Arrow batch holds many series, which is much cheaper than one batch per group.
    """
    training = training_set(
        panel, ForecastSettings(freq=freq, n_partitions=n_partitions)
    )
    keys = list(training.keys)
    frequency = Frequency.parse(freq)
    times = transform(
        expr("sequence(1 - n, 0)"), lambda k: frequency.after(col("last_ds"), k)
    )
    series = training.histories().select(*keys, times.alias("ds"), "history")

    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def apply_func(
        series_func: SeriesFunction, ds: np.ndarray, y: np.ndarray
    ) -> pa.Table:
        result = series_func(pd.DataFrame({"ds": ds.astype("datetime64[ns]"), "y": y}))
        columns = [pa.array(result[field.name], field.type) for field in arrow_schema]
        return pa.table(columns, schema=arrow_schema)

    def run(ds: np.ndarray, y: np.ndarray) -> pa.Table:
        try:
            return apply_func(func, ds, y)
        except Exception:
            if fallback is None:
                raise
            return apply_func(fallback, ds, y)

    def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(
                map(run, to_numpy_rows(batch["ds"]), to_numpy_rows(batch["history"]))
            )
            table = pa.concat_tables(results).combine_chunks()
            series_indices = np.repeat(np.arange(len(results)), list(map(len, results)))
            for key in reversed(keys):
                table = table.add_column(0, key, batch[key].take(series_indices))
            yield from table.to_batches()

    return series.mapInArrow(
        run_batches, StructType([*series.schema[: len(keys)], *output_schema])
    )
