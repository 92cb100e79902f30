"""Forecast every series of a panel with a model selected by name."""

import inspect
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    element_at,
    expr,
    isnull,
    lit,
    map_from_arrays,
    posexplode_outer,
    raise_error,
    when,
)
from pyspark.sql.types import DateType

from tiercast.functions.frequency import Frequency
from tiercast.functions.literals import array_literal, time_literal
from tiercast.models.registry import FALLBACK_MODEL, MODELS
from tiercast.models.training import TrainingSet
from tiercast.operators import strands
from tiercast.runtime import collect_bounded, materialize

MAX_FOLDS = 10_000


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast configuration, validated on construction so that invalid settings fail fast.

    Attributes:
        model: A name in ``tiercast.models.registry.MODELS``.
        horizon: The number of periods to forecast after each series' own last row.
        freq: The panel's frequency, in a format accepted by ``Frequency.parse``.
        season_length: The number of periods in one season.
        n_partitions: The number of fitting tasks. It does not affect the result.
        fallback: Whether a series that is too short or cannot be fitted repeats its last value.
            Otherwise it fails the job.
        model_options: Extra arguments for the model function, such as AutoARIMA's ``max_order``.
    """

    model: str = "Naive"
    horizon: int = 1
    freq: str = "M"
    season_length: int = 1
    n_partitions: int | None = None
    fallback: bool = True
    model_options: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.model not in MODELS:
            raise ValueError(
                f"Unknown model {self.model!r}; use one of {', '.join(MODELS)}"
            )
        for name in ("horizon", "season_length", "n_partitions"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"The {name} must be at least 1, not {value}")
        if self.model == "HoltWinters" and self.season_length == 1:
            raise ValueError(
                "HoltWinters needs a season_length above 1; use Holt without a season"
            )
        _, *options = inspect.signature(MODELS[self.model]).parameters
        if any(
            name not in options or value < 0
            for name, value in self.model_options.items()
        ):
            raise ValueError(
                f"{self.model} takes the options {options}, none of them negative"
            )
        Frequency.parse(self.freq)


def training_set(panel: DataFrame, settings: ForecastSettings) -> TrainingSet:
    """Align a panel's rows to the frequency's grid. An optional ``lag`` column identifies folds.

    The job fails if a series has two distinct ``ds`` values in one period; resample it first.
    """
    keys = ("lag", "unique_id") if "lag" in panel.columns else ("unique_id",)
    period = Frequency.parse(settings.freq).period(col("ds")).alias("period")
    df = panel.select(*keys, "ds", period, expr("double(y) AS y"))
    if settings.freq != "D" or not isinstance(panel.schema["ds"].dataType, DateType):
        error_msg = f"concat('Series ', unique_id, ' is finer than {settings.freq}; resample it')"
        y = expr(f"if(min(ds) = max(ds), max(y), raise_error({error_msg})) AS y")
        df = df.groupBy(*keys, "period").agg(F.max("ds").alias("ds"), y)
    return TrainingSet(
        df, keys, settings.horizon, settings.season_length, settings.n_partitions
    )


def forecast_paths(panel: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return one row per series, with its forecasts in ``path`` and the ``model`` used."""
    return _fit_paths(training_set(panel, settings), settings)


def explode_paths(paths: DataFrame, freq: str) -> DataFrame:
    """Explode ``forecast_paths`` to one row per series and ``step``, with ``ds`` and ``y_hat``."""
    ds = Frequency.parse(freq).after(col("last_ds"), col("step"))
    return (
        paths.select("*", posexplode_outer("path").alias("step", "y_hat"))
        .withColumn("step", col("step") + 1)
        .withColumn("ds", ds.cast(paths.schema["last_ds"].dataType))
        .drop("path", "last_ds", "last_value")
    )


def forecast_with_parameters(panel: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return each series' forecasts by ``step`` and ``ds``, along with its fitted parameters."""
    return explode_paths(forecast_paths(panel, settings), settings.freq)


def forecast(
    panel: DataFrame,
    settings: ForecastSettings,
    *,
    in_place: bool = False,
    clustered: bool = False,
) -> DataFrame:
    """Return forecasts ``(unique_id, ds, y_hat, cutoff, model)``, per ``lag`` if the panel has one.

    ``cutoff`` is a fold's earliest forecast time across all series. The forecasts are materialized
    once, so computing the cutoff or reusing the result does not refit the models. Set ``in_place``
    to skip repartitioning a panel that is already partitioned by series. If a daily panel is
    ``clustered`` by series, its histories are packed with ``strands`` before the shuffle.
    """
    training = replace(training_set(panel, settings), in_place=in_place)
    if (
        clustered
        and settings.freq == "D"
        and isinstance(panel.schema["ds"].dataType, DateType)
    ):
        training = replace(training, packed=_daily_arrays(training))
    return _forecast(training, settings)


def forecast_daily_arrays(series: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Like ``forecast``, but for one row per series with daily ``values`` ending at ``ds``."""
    if settings.freq != "D":
        raise ValueError(
            f"Daily series cannot be forecast at the frequency {settings.freq}"
        )
    exploded = series.selectExpr(
        "*", "size(values) AS n", "posexplode(values) AS (k, y)"
    )
    panel = exploded.selectExpr("unique_id", "date_sub(ds, n - 1 - k) AS ds", "y")
    return _forecast(replace(training_set(panel, settings), packed=series), settings)


def with_fallback(
    paths: DataFrame, training: TrainingSet, settings: ForecastSettings
) -> DataFrame:
    """Add ``model`` and fill null paths with the naive forecast, or fail if fallback is off."""
    error_msg = concat(
        lit(f"{settings.model} cannot be fitted to series "), "unique_id"
    )
    fallback_path = (
        training.repeat_last() if settings.fallback else raise_error(error_msg)
    )
    model = when(isnull("path"), FALLBACK_MODEL).otherwise(settings.model)
    return paths.withColumns({"model": model, "path": coalesce("path", fallback_path)})


def _daily_arrays(training: TrainingSet) -> DataFrame:
    daily_rows = training.observations.filter("ds IS NOT NULL")
    packed = strands.pack_daily_rows(daily_rows, training.keys, coalesce("y", lit(0)))
    series = strands.gather(packed, training.keys, n_partitions=training.n_partitions)
    last_day = date_from_unix_date(element_at("positions", -1)).alias("ds")
    return strands.unpack_to_arrays(series, strands.zero_fill_gaps).select(
        *training.keys, "values", last_day
    )


def _fit_paths(training: TrainingSet, settings: ForecastSettings) -> DataFrame:
    paths = MODELS[settings.model](training, **settings.model_options)
    return with_fallback(paths, training, settings)


def _forecast(training: TrainingSet, settings: ForecastSettings) -> DataFrame:
    fold_keys = ["lag"] if "lag" in training.keys else []
    paths = _fit_paths(training, settings).select(
        *training.keys, "last_ds", "path", "model"
    )
    paths = materialize(paths, "forecasts")

    time_type = paths.schema["last_ds"].dataType
    cutoff_agg = (
        Frequency.parse(settings.freq).after(F.min("last_ds"), 1).cast(time_type)
    )
    if fold_keys:
        cutoffs = dict(
            collect_bounded(paths.groupBy("lag").agg(cutoff_agg), MAX_FOLDS, "folds")
        )
        cutoff_times = array_literal(cutoffs.values(), time_type.simpleString())
        cutoff = map_from_arrays(array_literal(cutoffs, "int"), cutoff_times)[
            col("lag")
        ]
    else:
        cutoff = time_literal(paths.agg(cutoff_agg).first()[0], time_type)
    forecasts = explode_paths(paths, settings.freq)
    return forecasts.select(
        *fold_keys, "unique_id", "ds", "y_hat", cutoff.alias("cutoff"), "model"
    )
