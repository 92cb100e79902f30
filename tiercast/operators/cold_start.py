"""Cold-start forecasts for series with no history, based on their closest peer group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    map_from_entries,
    pmod,
    sequence,
    struct,
    to_json,
    try_element_at,
    unix_date,
    when,
)

from tiercast.functions.literals import time_literal
from tiercast.operators.panel import time_bounds
from tiercast.operators.salting import join_dimensions
from tiercast.runtime import materialize, get_task_count

# Peer groups and their grouping attributes, in fallback order from most to least similar.
RETAIL_PEERS = {
    "item": ("item_id",),
    "dept_store": ("dept_id", "store_id"),
    "dept": ("dept_id",),
    "total": (),
}


def forecast_from_peers(
    panel: DataFrame,
    series: DataFrame,
    horizon: int,
    season_length: int = 7,
    n_seasons: int = 4,
    peers: Mapping[str, Sequence[str]] = RETAIL_PEERS,
) -> DataFrame:
    """Forecast ``horizon`` days past a daily panel's end for each of ``series`` with no values.

    Each day uses the observations of ``series`` at the same seasonal position in the last
    ``n_seasons``. ``y_hat`` is their mean over the first group in ``peers`` that has any, ``basis``
    names that group and ``n_peers`` counts its contributing series. Null attributes never match.
    If no group has observations, ``y_hat`` and ``basis`` are null and ``n_peers`` is 0. An empty
    panel produces no rows.

    To avoid skew, groups are pre-aggregated before the shuffle, and hot join keys shared by many
    new series, such as the total, are salted.
    """
    if min(horizon, season_length, n_seasons, len(peers)) < 1:
        raise ValueError(
            "Expected a horizon, a season, seasons and groups of peers of at least 1"
        )
    last_ds = time_literal(time_bounds(panel).last, "date")
    observed = panel.filter("y IS NOT NULL").select("unique_id", "ds", "y")
    recent = observed.filter(
        col("ds") > date_sub(last_ds, n_seasons * season_length)
    ).distinct()
    season_index = pmod(unix_date("ds"), lit(season_length))
    stats = recent.groupBy("unique_id", season_index.alias("slot"))
    stats = stats.agg(F.sum("y").alias("total"), count("*").alias("n")).join(
        series, "unique_id"
    )
    peer_means = materialize(_group_means(stats, peers), "peers")

    join_keys = {
        f"group_{k}": _group_key(*group) for k, group in enumerate(peers.items())
    }
    new_series = series.join(
        observed.select("unique_id").distinct(), "unique_id", "left_anti"
    )
    new_series = materialize(
        new_series.withColumns(join_keys).select("unique_id", *join_keys), "new-series"
    )
    new_series = new_series.repartition(get_task_count(panel.sparkSession), "unique_id")
    lookups = {
        key: peer_means.filter(col("basis") == basis)
        .drop("basis")
        .toDF(key, f"{key}_means")
        for key, basis in zip(join_keys, peers)
    }
    ds = explode(sequence(date_add(last_ds, 1), date_add(last_ds, horizon)))
    nearest_mean = coalesce(
        *(try_element_at(f"{key}_means", season_index) for key in join_keys)
    )
    forecasts = (
        join_dimensions(new_series, lookups, "left")
        .withColumn("ds", ds)
        .withColumn("mean", nearest_mean)
    )
    return forecasts.selectExpr(
        "unique_id",
        "ds",
        "mean.y_hat",
        "mean.basis",
        "coalesce(mean.n_peers, 0) AS n_peers",
    )


def score_peer_groups(
    panel: DataFrame,
    series: DataFrame,
    horizon: int,
    season_length: int = 7,
    n_seasons: int = 4,
    peers: Mapping[str, Sequence[str]] = RETAIL_PEERS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate each peer group ``basis`` with a leave-one-out backtest on existing series.

    New series have no actuals, so use this to choose the groups and their order. The last
    ``horizon`` days are held out, and each of ``series`` is forecast from earlier observations,
    excluding its own. Per basis and ``by`` attributes, ``n_values`` counts the holdout values and
    ``n_forecast`` those with a forecast; ``mae`` and ``bias`` use actual minus forecast. For a fair
    comparison, ``common_mae`` covers only the ``n_common`` values that every basis forecasts.
    Error metrics are null if there are no values to score.

    Each series' contribution is subtracted from its group's sums, which avoids a self-join.
    """
    if min(horizon, season_length, n_seasons, len(peers)) < 1:
        raise ValueError(
            "Expected a horizon, a season, seasons and groups of peers of at least 1"
        )
    origin = date_sub(time_literal(time_bounds(panel).last, "date"), horizon)
    is_recent = col("ds") > date_sub(origin, n_seasons * season_length)
    recent = (
        panel.filter(is_recent & isnotnull("y"))
        .select("unique_id", "ds", "y")
        .distinct()
    )
    season_index = pmod(unix_date("ds"), lit(season_length))
    is_train = col("ds") <= origin
    stats = recent.groupBy("unique_id", season_index.alias("slot")).agg(
        F.sum(when(is_train, col("y")).otherwise(0.0)).alias("total"),
        count_if(is_train).alias("n"),
        collect_list(when(~is_train, col("y"))).alias("actuals"),
    )
    stats = materialize(stats.join(series, "unique_id"), "peer-evidence")

    group_cols = {basis: (*attributes, "slot") for basis, attributes in peers.items()}
    sums = expr("(sum(total) AS total, sum(n) AS n) AS sums")
    peer_sums = materialize(
        _group_memberships(stats, group_cols).groupBy("basis", "group").agg(sums),
        "peers",
    )
    join_keys = {
        f"group_{k}": _group_key(*group) for k, group in enumerate(group_cols.items())
    }
    lookups = {
        key: peer_sums.filter(col("basis") == basis)
        .drop("basis")
        .toDF(key, f"{key}_sums")
        for key, basis in zip(join_keys, peers)
    }
    means = [
        expr(f"try_divide({key}_sums.total - total, {key}_sums.n - n)")
        for key in join_keys
    ]
    forecasts = join_dimensions(stats.withColumns(join_keys), lookups, "left").select(
        *by,
        "actuals",
        forall(array(*means), isnotnull).alias("is_common"),
        explode(map_from_arrays(lit(list(peers)), array(*means))).alias(
            "basis", "y_hat"
        ),
    )
    errors = forecasts.withColumn("y", explode("actuals")).withColumn(
        "error", expr("y - y_hat")
    )
    return errors.groupBy(*by, "basis").agg(
        expr("count(*) AS n_values"),
        expr("count(error) AS n_forecast"),
        expr("avg(abs(error)) AS mae"),
        expr("avg(error) AS bias"),
        expr("count_if(is_common) AS n_common"),
        expr("avg(abs(error)) FILTER (WHERE is_common) AS common_mae"),
    )


def _group_means(stats: DataFrame, peers: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return one row per ``basis`` and ``group``, mapping each observed ``slot`` to its mean."""
    mean = expr("(sum(total) / sum(n) AS y_hat, basis, count(*) AS n_peers) AS mean")
    by_slot = (
        _group_memberships(stats, peers).groupBy("basis", "group", "slot").agg(mean)
    )
    by_group = by_slot.groupBy("basis", "group")
    return by_group.agg(
        map_from_entries(collect_list(struct("slot", "mean"))).alias("means")
    )


def _group_memberships(
    stats: DataFrame, peers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Explode per-series statistics by ``basis`` and ``group``, skipping null-attribute groups."""
    memberships = [
        struct(
            lit(basis).alias("basis"),
            _group_key(basis, attributes).alias("group"),
            isnotnull(concat(lit(""), *attributes)).alias("is_known"),
        )
        for basis, attributes in peers.items()
    ]
    return stats.select("slot", "total", "n", inline(array(*memberships))).filter(
        "is_known"
    )


def _group_key(basis: str, attributes: Sequence[str]) -> Column:
    return to_json(struct(lit(basis).alias("_basis"), *attributes))
