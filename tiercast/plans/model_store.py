"""A persistent table of fitted models, updated incrementally between infrequent refits."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tiercast.operators.forecast import ForecastSettings
from tiercast.operators.model_drift import (
    STALE_VERDICTS,
    DriftThresholds,
    detect_model_drift,
)
from tiercast.operators.model_ranges import forecast_intervals
from tiercast.operators.model_states import (
    MODEL,
    advance_states,
    fit_states,
    forecast_states,
)
from tiercast.runtime import materialize
from tiercast.sources import filesystem
from tiercast.sources.keyed_table import KeyedTable

GRID_FILE = "_grid.json"


class ModelStore:
    """A store with one model state per series, as defined in ``operators.model_states``.

    Every update commits a new ``KeyedTable`` version containing only the changed series. A job that
    fails midway therefore changes nothing, and readers can keep using the version they loaded.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = KeyedTable(spark, path, ["unique_id"])
        self._grid_path = filesystem.join(path, GRID_FILE)

    def fit(self, panel: DataFrame, settings: ForecastSettings) -> None:
        """Fit and upsert a model for each series in ``panel``, leaving other series unchanged."""
        states = fit_states(panel, settings)
        grid = {"freq": settings.freq, "season_length": settings.season_length}
        if self.table.version() is None:
            filesystem.write_text(self.spark, self._grid_path, json.dumps(grid))
        elif self._settings() != ForecastSettings(**grid):
            raise ValueError(
                f"The models at {self.table.path} have another frequency or season"
            )
        self.table.upsert(states)

    def advance(self, new_data: DataFrame) -> int:
        """Update each model with rows after its last observation; return how many models changed.

        Late-arriving rows for periods a model has already passed are ignored until the next ``fit``.
        """
        updated = materialize(
            advance_states(self.table.read(), new_data, self._settings()), "states"
        )
        if n_updated := updated.count():
            self.table.upsert(updated)
        return n_updated

    def refresh(
        self,
        new_data: DataFrame,
        history: DataFrame,
        thresholds: DriftThresholds = DriftThresholds(),
    ) -> DataFrame:
        """Advance the models that predict ``new_data`` well, and refit stale ones on ``history``.

        ``history`` is the full panel, including ``new_data``, and is only read if a model is stale.
        Both updates are committed as one version. Returns the result of ``detect_model_drift``,
        which is empty when the same rows are replayed.
        """
        states = self.table.read()
        settings = replace(self._settings(), model=MODEL)
        drift_report = materialize(
            detect_model_drift(states, new_data, settings, thresholds), "verdicts"
        )
        if drift_report.isEmpty():
            return drift_report
        updated = advance_states(states, new_data, settings)
        stale = drift_report.filter(drift_report.verdict.isin(*STALE_VERDICTS)).select(
            "unique_id"
        )
        if not stale.isEmpty():
            refitted = fit_states(
                history.join(stale, "unique_id", "left_semi"), settings
            )
            updated = updated.join(stale, "unique_id", "left_anti").unionByName(
                refitted
            )
        self.table.upsert(updated)
        return drift_report

    def forecast(self, horizon: int) -> DataFrame:
        """Forecast the next ``horizon`` values of each series from its current model state."""
        return forecast_states(
            self.table.read(), replace(self._settings(), horizon=horizon)
        )

    def ranges(
        self, new_data: DataFrame, horizon: int, coverage: float = 0.9
    ) -> DataFrame:
        """Forecast from the end of ``new_data``, with intervals from ``forecast_intervals``.

        The store is not modified. Call this before updating it with ``new_data``, because only
        unseen observations are used to calibrate the intervals.
        """
        settings = replace(self._settings(), horizon=horizon)
        return forecast_intervals(self.table.read(), new_data, settings, coverage)

    def _settings(self) -> ForecastSettings:
        return ForecastSettings(
            **json.loads(filesystem.read_text(self.spark, self._grid_path))
        )
