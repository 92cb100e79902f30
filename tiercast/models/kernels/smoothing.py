"""Exponential smoothing in error-correction form (Hyndman, Koehler, Snyder and Grose, 2002)."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np

from tiercast.models.kernels.decomposition import (
    fit_line,
    seasonal_factors,
    seasonal_offsets,
)
from tiercast.models.kernels.solver import (
    Histories,
    gaussian_loss,
    lane_groups,
    minimize,
    rescale,
    chunk_slices,
    to_lanes,
)
from tiercast.models.kernels.sweep import Sweep, aligned_copy, positions_by_value

# An optimizer starting point: maps each parameter name to per-series values or a shared scalar.
Start = dict[str, np.ndarray | float]

ALPHA_BOUNDS = (1e-4, 0.9999)
DAMPING_BOUNDS = (0.8, 0.98)
UNBOUNDED = (-np.inf, np.inf)

START_ALPHAS = (0.03, 0.1, 0.3, 0.7)
START_LEVEL_POINTS = 7

GRID_ALPHAS = np.arange(1, 100) / 100


def fit_ets(
    histories: Histories,
    *,
    error: str,
    trend: str,
    season: str,
    season_length: int,
    horizon: int,
    notes: Sequence[dict] | None = None,
) -> dict[str, np.ndarray]:
    """Fit an ETS model's parameters and initial states by maximum likelihood, and forecast.

    ``notes`` is a per-series cache of the optimum of each model fitted so far, updated in place.
    The optimizer can warm-start from cached nested models, so the fit is never worse than theirs.
    The cache also holds shared preprocessing, so each history is rescaled and decomposed only once.
    """
    notes = notes or [{} for _ in histories]
    for history, cache in zip(histories, notes):
        if "scale" not in cache:
            (cache["rescaled"],), (cache["scale"],) = rescale([history])
        if season not in cache:
            cache[season] = _initial_estimates(cache["rescaled"], season, season_length)
    histories = [cache["rescaled"] for cache in notes]
    scales = np.array([cache["scale"] for cache in notes])
    bounds = _search_bounds(trend, season, season_length)
    cold = _cold_starts(np.array([cache[season] for cache in notes]).T, trend, season)
    warm = _warm_starts(cold[0], notes, error, trend, season, season_length)
    # A damped trend often has one local optimum near the simpler models and another far from them.
    start_sets = [cold, warm] if trend == "Ad" else [cold + warm]
    best, sse = minimize(
        partial(_residuals, list(bounds), error, season),
        histories,
        [_stack_starts(starts, list(bounds), len(histories)) for starts in start_sets],
        list(bounds.values()),
    )
    for cache, optimum in zip(notes, best):
        cache[error, trend, season] = optimum

    fitted = _model_parameters(list(bounds), season, best)
    path = np.empty((len(histories), horizon))
    for chunk in chunk_slices(len(histories)):
        path[chunk] = _forecast_paths(
            histories[chunk], {k: v[chunk] for k, v in fitted.items()}, horizon
        )

    param_scales = {"level0": scales, "trend0": scales, "offsets0": scales[:, None]}
    return {
        **{name: value * param_scales.get(name, 1.0) for name, value in fitted.items()},
        "path": path * scales[:, None] + 0.0,
        "sse": sse * scales**2,
        "loss": gaussian_loss(histories, sse, scales),
    }


def final_states(
    histories: Histories, fit: dict[str, np.ndarray], season: str
) -> dict[str, np.ndarray]:
    """Return each series' final ``level``, ``trend`` and ``season`` (next seasonal state first).

    ``fit`` holds the four smoothing parameters and unscaled ``level0``, ``trend0`` and ``season0``.
    """
    states = np.column_stack([fit["level0"], fit["trend0"], fit["season0"]])
    weights = np.array([fit[name] for name in ("alpha", "beta", "gamma", "phi")])
    for batch in lane_groups(histories, len(weights)):
        states[batch] = _advance_states(
            histories[batch], states[batch], weights[:, batch], season == "M"
        )
    return {"level": states[:, 0], "trend": states[:, 1], "season": states[:, 2:]}


def fit_slot_level(
    histories: Histories, *, slot: int, season_length: int
) -> dict[str, np.ndarray]:
    """Smooth one seasonal subseries from its first value, grid-searching ``GRID_ALPHAS``."""
    histories = [history[slot::season_length] for history in histories]
    lengths = np.array([len(history) for history in histories])[:, None]
    first, *remaining = to_lanes(histories)[..., None]
    level = np.repeat(first, len(GRID_ALPHAS), axis=1)
    sse = np.zeros_like(level)
    for t, values in enumerate(remaining, start=1):
        error = (values - level) * (t < lengths)
        sse += error * error
        level += GRID_ALPHAS * error
    best = np.arange(len(histories)), sse.argmin(axis=1)
    return {"alpha": GRID_ALPHAS[best[1]], "sse": sse[best], "level": level[best]}


def smooth(
    lanes: np.ndarray, alpha: np.ndarray, level0: np.ndarray, **kwargs: np.ndarray
) -> None:
    """Overwrite ``lanes`` with one-step forecast errors; see ``make_smoother``."""
    make_smoother(lanes, alpha, level0, **kwargs)()


def make_smoother(
    lanes: np.ndarray,
    alpha: np.ndarray,
    level0: np.ndarray,
    *,
    beta: np.ndarray | None = None,
    trend0: np.ndarray | None = None,
    phi: np.ndarray | None = None,
    gamma: np.ndarray | None = None,
    offsets0: np.ndarray | None = None,
    factors0: np.ndarray | None = None,
    observed: np.ndarray | None = None,
) -> Callable[[], None]:
    """Return a function that overwrites ``lanes`` with one-step forecast errors.

    State carries over between calls, provided each call covers whole seasons. Components left as
    None are omitted. Where ``observed`` is false, states advance without error correction.
    """
    alpha, beta, phi = (
        None if p is None else aligned_copy(p) for p in (alpha, beta, phi)
    )
    # Store level and trend contiguously so that one NumPy call updates both.
    level_trend = aligned_copy(
        level0 if trend0 is None else np.concatenate([level0, trend0])
    )
    updates = aligned_copy(level_trend)
    n_lanes = len(level0)
    level = level_trend[:n_lanes]
    trend = level_trend[n_lanes:]
    level_update = updates[:n_lanes]
    trend_update = updates[n_lanes:]
    steps = list(enumerate(lanes))
    add = np.add
    subtract = np.subtract
    multiply = np.multiply
    divide = np.divide

    def smooth_nonseasonal(steps: list[tuple[int, np.ndarray]]) -> None:
        for t, error in steps:
            if phi is not None:
                multiply(trend, phi, trend)
            if trend0 is not None:
                add(level, trend, level)
            subtract(error, level, error)
            innovation = error if observed is None else error * observed[t]
            if trend0 is not None:
                multiply(beta, innovation, trend_update)
            multiply(alpha, innovation, level_update)
            add(level_trend, updates, level_trend)

    if gamma is None:
        return partial(smooth_nonseasonal, steps)

    season = aligned_copy((factors0 if offsets0 is None else offsets0).T)
    gammas = aligned_copy(np.broadcast_to(gamma, season.shape))
    delta_buffer = aligned_copy(season)
    level_buffer = delta_buffer if factors0 is None else aligned_copy(season)
    seasons = []
    for start in range(0, len(lanes), len(season)):
        span = slice(start, start + len(season))
        n = min(len(season), len(lanes) - start)
        weight = gammas[:n] if observed is None else gamma * observed[span]
        arrays = lanes[span], season[:n], weight, delta_buffer[:n], level_buffer[:n]
        seasons.append((steps[span], *arrays))

    # A seasonal state is not read again until the next season, so update them all at once.
    def smooth_seasonal() -> None:
        for steps, rows, states, weight, deltas, levels in seasons:
            if factors0 is None:
                subtract(rows, states, rows)
                smooth_nonseasonal(steps)
                add(states, multiply(weight, rows, deltas), states)
            else:
                rows[:] = divide(rows, states, levels)
                smooth_nonseasonal(steps)
                subtract(levels, rows, levels)
                multiply(rows, states, rows)
                add(
                    states,
                    divide(multiply(weight, rows, deltas), levels, deltas),
                    states,
                )

    return smooth_seasonal


def _advance_states(
    histories: Histories,
    states: np.ndarray,
    weights: np.ndarray,
    is_multiplicative: bool,
) -> np.ndarray:
    """Advance each (level, trend, season) row over its history, with a stored model's rounding."""
    lengths = np.array([len(history) for history in histories])
    series_by_end = positions_by_value(lengths - 1)
    current = aligned_copy(states.T)
    final = np.empty(states.T.shape)
    (alpha, beta, gamma, phi), (level, trend, *season) = weights, current
    for t, values in enumerate(to_lanes(histories)):
        state = season[t % len(season)]
        trend *= phi
        level += trend
        if is_multiplicative:
            error = values - level * state
            innovation = error / state
            seasonal_innovation = error / level
        else:
            innovation = seasonal_innovation = values - level - state
        level += alpha * innovation
        trend += beta * innovation
        state += gamma * seasonal_innovation
        if t in series_by_end:
            final[:, series_by_end[t]] = current[:, series_by_end[t]]
    season_order = (lengths + np.arange(len(season))[:, None]) % len(season)
    final[2:] = np.take_along_axis(final[2:], season_order, axis=0)
    return final.T


def _forecast_paths(
    histories: Histories, fitted: dict[str, np.ndarray], horizon: int
) -> np.ndarray:
    lengths = np.array([len(history) for history in histories])
    lanes = to_lanes(histories, padding=horizon)
    smooth(lanes, **fitted, observed=np.arange(len(lanes))[:, None] < lengths)
    # The input is zero-padded after each history, so the error there is the negated forecast.
    return -np.take_along_axis(lanes.T, lengths[:, None] + np.arange(horizon), axis=1)


def _search_bounds(
    trend: str, season: str, season_length: int
) -> dict[str, tuple[float, float]]:
    """Return box constraints. Share parameters enforce beta <= alpha and gamma <= 1 - alpha."""
    bounds = {"alpha": ALPHA_BOUNDS, "level0": UNBOUNDED}
    if trend != "N":
        bounds |= {"beta_share": (0.0, 1.0), "trend0": UNBOUNDED}
    if trend == "Ad":
        bounds["phi"] = DAMPING_BOUNDS
    if season != "N":
        bounds["gamma_share"] = (0.0, 1.0)
        bounds |= {f"season_{k}": UNBOUNDED for k in range(season_length - 1)}
    return bounds


def _model_parameters(
    names: list[str], season: str, points: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert optimizer points to keyword arguments for ``smooth``, one lane per point."""
    params = dict(zip(names, points.reshape(-1, len(names)).T.copy()))
    if "beta_share" in params:
        params["beta"] = params.pop("beta_share") * params["alpha"]
    if season != "N":
        params["gamma"] = params.pop("gamma_share") * (1 - params["alpha"])
        free_states = [params.pop(name) for name in names if name.startswith("season_")]
        name, total = (
            ("factors0", len(free_states) + 1) if season == "M" else ("offsets0", 0)
        )
        params[name] = np.column_stack([*free_states, total - sum(free_states)])
    return params


def _residuals(
    names: list[str], error: str, season: str, histories: Histories, points: np.ndarray
) -> Sweep:
    season_length = 1 + sum(name.startswith("season_") for name in names)
    sweep = Sweep(histories, points.shape[1], season_length)
    errors = sweep.rows
    sweep.stages = [
        make_smoother(errors, **_model_parameters(names, season, points.swapaxes(0, 1)))
    ]
    if error == "M":
        predicted, (log_sums, add_logs) = aligned_copy(errors), sweep.running_total()

        def compute_relative_errors() -> None:
            sweep.load(predicted)
            np.divide(errors, np.subtract(predicted, errors, predicted), errors)
            add_logs(np.log(np.abs(predicted, predicted), predicted))

        sweep.stages.append(compute_relative_errors)
        # Scaling by the predictions' geometric mean reduces this likelihood to least squares too.
        sweep.factors = lambda: np.exp(log_sums / sweep.lengths[:, None])
    return sweep


def _initial_estimates(
    history: np.ndarray, season: str, season_length: int
) -> np.ndarray:
    """Return the deseasonalized mean, intercept, slope and initial level, then seasonal effects."""
    effects = ()
    if season == "A":
        effects = seasonal_offsets(history, season_length)
        history = history - effects[np.arange(len(history)) % season_length]
    elif season == "M":
        effects = seasonal_factors(history, season_length)
        history = history / effects[np.arange(len(history)) % season_length]
    initial_level = history[:START_LEVEL_POINTS].mean()
    return np.array([history.mean(), *fit_line(history), initial_level, *effects])


def _cold_starts(estimates: np.ndarray, trend: str, season: str) -> list[Start]:
    """Return one static start, exact for fixed trend and seasonality, and several adaptive ones."""
    mean, intercept, slope, initial_level, *effects = estimates
    if trend == "N":
        intercept, slope = mean, 0.0

    common = {
        "trend0": slope,
        "phi": DAMPING_BOUNDS[1],
        "beta_share": 0.0,
        "gamma_share": 0.0,
    }
    common |= {f"season_{k}": effect for k, effect in enumerate(effects)}
    static = common | {"alpha": ALPHA_BOUNDS[0], "level0": intercept}
    adaptive = [
        common | {"alpha": alpha, "level0": initial_level} for alpha in START_ALPHAS
    ]
    fully_adaptive = [
        start | {"beta_share": 0.05, "gamma_share": 0.03} for start in adaptive[1:3]
    ]
    return [
        static,
        *adaptive,
        *(fully_adaptive if (trend, season) != ("N", "N") else []),
    ]


def _warm_starts(
    cold: Start,
    notes: Sequence[dict],
    error: str,
    trend: str,
    season: str,
    season_length: int,
) -> list[Start]:
    """Build starts from related models' optima; missing components are neutral or estimated."""

    def with_cached_optimum(start: Start, form: tuple[str, str, str]) -> Start:
        names = list(_search_bounds(*form[1:], season_length))
        cached_indices = [k for k, cache in enumerate(notes) if form in cache]
        if not cached_indices:
            return start
        points = _stack_starts([start], names, len(notes))[:, 0]
        points[cached_indices] = [notes[k][form] for k in cached_indices]
        return start | dict(zip(names, points.T))

    neutral = {
        name: float(season == "M") for name in cold if name.startswith("season_")
    }
    no_trend = (error, "N", season)
    no_season = (error, trend, "N")
    return [
        with_cached_optimum(cold | {"trend0": 0.0}, no_trend),
        with_cached_optimum(cold | neutral, no_season),
        with_cached_optimum(with_cached_optimum(cold, no_season), no_trend),
        with_cached_optimum(cold, (error, "A", season)),
        with_cached_optimum(cold, ("A", trend, season)),
    ]


def _stack_starts(starts: list[Start], names: list[str], n_series: int) -> np.ndarray:
    """Stack the parameters in ``names`` into a (series, start, parameter) array."""
    columns = [
        [np.broadcast_to(start[name], n_series) for name in names] for start in starts
    ]
    return np.moveaxis(np.array(columns), -1, 0)
