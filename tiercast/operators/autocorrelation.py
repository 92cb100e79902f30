"""Correlograms for detecting seasonality and testing whether a series is white noise."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tiercast.models.batching import run_kernel
from tiercast.models.training import is_constant
from tiercast.operators.forecast import ForecastSettings, training_set


def correlogram(panel: DataFrame, max_lag: int, freq: str = "D") -> DataFrame:
    """Compute each series' ``acf``, ``pacf`` and ``ljung_box`` statistic by ``lag``.

    Lags run from 1 to ``max_lag``, capped at half the series length ``n``. Gaps and nulls are
    treated as 0. Constant series produce no rows.
    """
    if max_lag < 1:
        raise ValueError(f"The greatest lag must be at least 1, not {max_lag}")
    series = training_set(panel.drop("lag"), ForecastSettings(freq=freq)).histories()
    nonconstant_history = when(~is_constant(), col("history"))
    schema = "acf array<double>, pacf array<double>"
    acf_pacf = run_kernel(
        _compute_autocorrelations, schema, nonconstant_history, max_lag=max_lag
    )
    by_lag = "posexplode(slice(arrays_zip(both.acf, both.pacf), 1, int(n DIV 2))) AS (k, pair)"
    lags = series.withColumn("both", acf_pacf).selectExpr(
        "unique_id", "bigint(n) AS n", by_lag
    )
    lags = lags.selectExpr("unique_id", "k + 1 AS lag", "n", "pair.acf", "pair.pacf")
    cumulative_window = Window.partitionBy("unique_id").orderBy("lag")
    cumulative_sum = F.sum(expr("acf * acf / (n - lag)")).over(cumulative_window)
    return lags.withColumn("ljung_box", expr("n * (n + 2)") * cumulative_sum)


def _compute_autocorrelations(
    histories: Sequence[np.ndarray], max_lag: int
) -> dict[str, np.ndarray]:
    """Compute a batch's ACF from lagged products, and its PACF by vectorized Durbin-Levinson."""
    centred = (history - history.mean() for history in histories)
    lagged_sums = np.array([np.correlate(np.pad(x, (0, max_lag)), x) for x in centred])
    acf = lagged_sums[:, 1:] / lagged_sums[:, :1]
    phi = np.zeros_like(acf)
    pacf = np.zeros_like(acf)
    variance = np.ones(len(acf))
    for k in range(max_lag):
        phi_reversed = phi[:, :k][:, ::-1]
        pacf[:, k] = phi[:, k] = (
            acf[:, k] - (phi_reversed * acf[:, :k]).sum(axis=1)
        ) / variance
        phi[:, :k] -= pacf[:, k, None] * phi_reversed
        variance *= 1 - pacf[:, k] ** 2
    return {"acf": acf, "pacf": pacf}
