"""Tests for the recurring CLI jobs, run in sequence on the same four series."""

import datetime as dt

import pandas as pd
import pytest

from tests.builders import create_df, write_tiny_retail_csv
from tiercast.__main__ import main
from tiercast.sources.tables import SCHEMAS

TOTAL_ID = "_".join(["<...>"] * 5)
NAIVE_ARGS = "--freq D --horizon 1"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("commands")
    raw_dir = write_tiny_retail_csv(path / "raw")
    model_args = f"{NAIVE_ARGS} --rivals SeasonalNaive"
    main(
        f"run-best-model --input {raw_dir} --output {path}/run --lags 1 {model_args}".split()
    )
    return path


def total(path, column="y_hat"):
    return pd.read_parquet(path).set_index("unique_id")[column][TOTAL_ID]


def test_first_model_wins_ties_and_fold_can_be_rerun(folder):
    assert total(folder / "run/chosen_models.parquet", "chosen") == "Naive"
    assert total(folder / "run/forecasts/lag=0") == 24.5
    main(
        f"forecast-fold --input {folder}/run/train/lag=1 --output {folder}/one {NAIVE_ARGS}".split()
    )
    assert total(folder / "one/lag=1") == 2.0 + 6.0


def test_roll_forward_and_publish(spark, folder):
    sold_at = dt.datetime(2011, 2, 8, 9)
    tables = {
        "till_scans": (1, "CA_1", "A_1_001", sold_at, 3, sold_at),
        "sell_prices": ("CA_1", "A_1_001", 1, 2.5),
        "retail_calendar": (sold_at.date(), 1),
    }
    for name, row in tables.items():
        df = create_df(spark, [row], SCHEMAS.get(name, "date date, wm_yr_wk long"))
        df.write.parquet(f"{folder}/new/{name}.parquet")
    main(
        f"roll --input {folder}/new --output {folder}/run --cutoff 2011-02-09 {NAIVE_ARGS}".split()
    )

    input_args = f"--input {folder}/run/vintages --series {folder}/run/hts_ids.parquet"
    main(f"publish {input_args} --output {folder}/csv".split())
    published = pd.concat(map(pd.read_csv, folder.glob("csv/cutoff=2011-02-09/*.csv")))
    assert published.set_index("unique_id").f1[TOTAL_ID] == 7.5


def test_model_store_and_bucket_commands_accept_node_panel(folder):
    input_args = f"--input {folder}/run/hts.parquet"
    main(f"fit-models {input_args} --store {folder}/models --freq D".split())
    main(
        f"advance-models {input_args} --store {folder}/models --output {folder}/next".split()
    )
    assert total(folder / "next", "model") == "AutoETS"
    refresh_args = f"--history {folder}/run/hts.parquet --store {folder}/models"
    main(
        f"refresh-models {input_args} {refresh_args} --output {folder}/verdicts".split()
    )
    assert pd.read_parquet(folder / "verdicts").verdict.empty

    main(f"bucket {input_args} --output {folder}/panel --buckets 3".split())
    main(
        f"backtest-buckets --input {folder}/panel --output {folder}/out --lags 1 {NAIVE_ARGS}".split()
    )
    assert total(folder / "out/metrics.parquet", "mae") == 24.5 - 8.0
