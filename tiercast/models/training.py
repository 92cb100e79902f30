"""Training input for per-series models, and shared model selection helpers."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, expr, zip_with

from tiercast.operators import blocks
from tiercast.runtime import get_fitting_task_count

# With less than two weeks of daily data, weekly seasonality would be mistaken for a trend.
WEEK = 7
MIN_WEEKS = 2


@dataclass(frozen=True)
class TrainingSet:
    """Observations ``(*keys, ds, period, y)``, where ``period`` indexes the frequency's grid.

    A series spans its first to its last row. Missing periods and null values are treated as 0.
    Pass ``packed`` if each series' ``values`` and last ``ds`` are already available as one row.
    Set ``in_place`` to skip repartitioning observations that are already partitioned by series.
    """

    observations: DataFrame
    keys: tuple[str, ...]
    horizon: int
    season_length: int
    n_partitions: int | None = None
    packed: DataFrame | None = None
    in_place: bool = False

    def min_history(self, n_parameters: int, weeks: int = MIN_WEEKS) -> int:
        """Return the minimum history length needed to fit ``n_parameters`` with a defined AICc."""
        return max(n_parameters + 2, weeks * WEEK if self.season_length == WEEK else 0)

    def histories(self) -> DataFrame:
        """Return one row per series: ``history``, length ``n``, ``last_ds`` and ``last_value``."""
        series = self.packed
        if series is None:
            series = blocks.pack(
                self.observations,
                self.keys,
                col("period"),
                col("y"),
                keep_max=["ds"],
                n_partitions=self.n_partitions,
                in_place=self.in_place,
            )
        return series.select(
            *self.keys,
            expr("ds AS last_ds"),
            expr("coalesce(element_at(values, -1), 0D) AS last_value"),
            expr("size(values) AS n"),
            expr("transform(values, y -> coalesce(y, 0D)) AS history"),
        )

    def batched_histories(self) -> DataFrame:
        """Return ``histories`` in a few large partitions, for model search over series batches."""
        n_tasks = self.n_partitions or get_fitting_task_count(
            self.observations.sparkSession
        )
        return replace(self, n_partitions=n_tasks).histories()

    def repeat_last(self) -> Column:
        """Return the naive forecast path, which repeats ``last_value`` over the horizon."""
        return array_repeat("last_value", self.horizon)

    def result(
        self, df: DataFrame, path: Column, *fitted_columns: Column | str
    ) -> DataFrame:
        """Select a model's output columns."""
        return df.select(
            *self.keys, "last_ds", "last_value", path.alias("path"), *fitted_columns
        )


def is_constant() -> Column:
    """Check whether all values of ``history`` are equal."""
    return expr("array_min(history) = array_max(history)")


def with_best_fit(
    series: DataFrame, score_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Score the arrays ``forms`` and ``fits`` pairwise, and add the best ``form`` and ``fit``.

    The lowest score is selected, with ties broken by array order. If no candidate fits, both
    columns and their index ``best`` are null.
    """
    return (
        series.withColumn("scores", zip_with("forms", "fits", score_fn))
        .withColumn("best", expr("int(array_position(scores, array_min(scores))) - 1"))
        .selectExpr("*", "forms[best] AS form", "fits[best] AS fit")
    )


def aicc(loss: Column, k: Column, n: Column) -> Column:
    """Compute the corrected Akaike information criterion for ``k`` parameters and ``n`` samples."""
    return loss + 2 * k + 2 * k * (k + 1) / (n - k - 1)
