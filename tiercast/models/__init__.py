"""Forecasting models, each implemented as a DataFrame plan over all series.

A per-series model takes a ``TrainingSet`` and returns one row per series: its keys, ``last_ds``,
``last_value``, the forecast array ``path`` (null if the model could not be fitted), followed by
any fitted parameters the model reports.
"""
