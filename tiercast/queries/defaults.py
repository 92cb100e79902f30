"""Default forecast settings for queries: four-week horizon, daily frequency, weekly seasonality."""

from tiercast.operators.forecast import ForecastSettings

HORIZON = 28
DAYS_PER_WEEK = 7
LAGS = (28, 35)


def make_daily_settings(model: str) -> ForecastSettings:
    """Return the default daily forecast settings for ``model``."""
    return ForecastSettings(
        model, horizon=HORIZON, freq="D", season_length=DAYS_PER_WEEK
    )
