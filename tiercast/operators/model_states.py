"""Fitted smoothing models as table rows, which take in new values without being fitted again.

A *state* is a series' ``unique_id``, the ``last_ds`` and ``last_value`` that it has seen, and the
``FITTED`` columns. With p = level + phi * trend and s the first of ``season``, the next value is
predicted as p + s, or as p * s if ``season_type`` is M. Its error then moves level, trend and s by
the weights alpha, beta and gamma, and s goes to the end of ``season``. What a form lacks is 0, and
phi is 1 without damping. All fitted columns are null for a series that has no model.

Fitting costs thousands of passes over a history. Advancing is one fold over the new values alone,
in built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from tiercast.functions.frequency import Frequency
from tiercast.models import ets
from tiercast.models.registry import FALLBACK_MODEL
from tiercast.operators.forecast import ForecastSettings, training_set, explode_paths

MODEL = "AutoETS"
PARAMETER_COLUMNS = ("season_type", "alpha", "beta", "gamma", "phi")
STATE_COLUMNS = ("level", "trend", "season")
FITTED_COLUMNS = (*PARAMETER_COLUMNS, *STATE_COLUMNS)

# How many times the trend counts in the forecast of a ``step`` ahead.
TREND_MULTIPLIER_SQL = "if(phi = 1, step, phi * (1 - pow(phi, step)) / (1 - phi))"

# The two parts of the prediction that the state ``now`` makes within a fold.
_BASE = "(now.level + phi * now.trend)"
_SEASON = "now.season[0]"


def fit_states(panel: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Each series' best smoothing form, as it stands at the end of its history."""
    if settings.model != MODEL:
        raise ValueError(f"Only {MODEL} has states to store, not {settings.model}")
    return ets.fit_ets_states(training_set(panel.drop("lag"), settings))


def advance_states(
    states: DataFrame, later: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """The states that the panel ``later`` changes, each advanced through its series' last row.

    Absent periods and nulls count as 0. Rows up to a state's ``last_ds`` are ignored, so the same
    rows can safely come again. A series without a state gets one without a model.
    """
    return _apply_observations(with_new_values(states, later, settings), "new_values")


def with_new_values(
    states: DataFrame, later: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """The states that ``advance_states`` moves, before they take in their ``new_values``."""
    grid = Frequency.parse(settings.freq)
    known = states.select("unique_id", col("last_ds").alias("seen"), *FITTED_COLUMNS)
    arrived = (
        training_set(later.drop("lag"), settings)
        .histories()
        .join(known, "unique_id", "left")
    )
    n_new = grid.period(col("last_ds")) - grid.period(col("seen"))
    changed = arrived.withColumn("n_new", coalesce(n_new, "n")).filter("n_new > 0")
    values = "slice(concat(array_repeat(0D, n_new - n), history), -n_new, n_new)"
    return changed.withColumn("new_values", expr(values))


def one_step_errors() -> Column:
    """The ``total`` of a state's errors as it takes in ``new_values``, and of their ``squares``."""
    error = f"(y - {_prediction_sql(_BASE, _SEASON)})"
    # The fold keeps the type of its start, and a field that cannot be null would read null as 0.
    zero = "if(level IS NULL, NULL, 0D)"
    start = f"struct({', '.join(STATE_COLUMNS)}, {zero} AS total, {zero} AS squares)"
    sums = f"'total', now.total + {error}, 'squares', now.squares + pow({error}, 2)"
    return expr(
        f"aggregate(new_values, {start}, (now, y) -> named_struct({_next_state_sql()}, {sums}))"
    )


def forecast_states(states: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Rows ``(unique_id, ds, y_hat, model)``: the predictions continued without any error.

    A series that has no model, or whose forecasts are not all finite, repeats its last value.
    """
    rows = explode_paths(with_paths(states, settings), settings.freq)
    return rows.select("unique_id", "ds", "y_hat", "model")


def with_paths(states: DataFrame, settings: ForecastSettings) -> DataFrame:
    """The states with the forecasts of ``forecast_states`` as an array ``path``, and its model."""
    point = _prediction_sql(
        f"(level + {TREND_MULTIPLIER_SQL} * trend)", "season[(step - 1) % size(season)]"
    )
    path = expr(f"transform(sequence(1, {settings.horizon}), step -> {point})")
    is_finite = "forall(path, y_hat -> abs(y_hat) < double('Infinity'))"
    usable = expr(
        f"if({is_finite}, path, array_repeat(last_value, {settings.horizon}))"
    )
    model = expr(f"if({is_finite}, '{MODEL}', '{FALLBACK_MODEL}')")
    return states.withColumn("path", path).withColumns({"path": usable, "model": model})


def _prediction_sql(base: str, season: str) -> str:
    return f"if(season_type = 'M', {base} * {season}, {base} + {season})"


def _next_state_sql() -> str:
    """The names and values of the state that follows ``now`` once it has seen ``y``."""

    def error(multiplier: str) -> str:
        relative = f"try_divide(y - {_BASE} * {_SEASON}, {multiplier})"
        return f"if(season_type = 'M', {relative}, y - {_BASE} - {_SEASON})"

    others = "slice(now.season, 2, size(now.season))"
    return f"""
        'level', {_BASE} + alpha * {error(_SEASON)},
        'trend', phi * now.trend + beta * {error(_SEASON)},
        'season', concat({others}, array({_SEASON} + gamma * {error(_BASE)}))
    """


def _apply_observations(states: DataFrame, values: str) -> DataFrame:
    """The states after ``values``. One that divides by 0 turns null, and loses its model."""
    step = f"named_struct({_next_state_sql()})"
    end = expr(
        f"aggregate({values}, struct({', '.join(STATE_COLUMNS)}), (now, y) -> {step})"
    )
    advanced = states.withColumn("advanced", end)
    return advanced.select(
        "unique_id", "last_ds", "last_value", *PARAMETER_COLUMNS, "advanced.*"
    )
