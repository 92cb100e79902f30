"""Tests that streaming results match batch results regardless of micro-batching or crashes."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.builders import PANEL_SCHEMA, list_data_files, day, create_df, read_distinct
from tests.compare import assert_matches_sql
from tiercast.operators.forecast import ForecastSettings
from tiercast.operators.hierarchy import RETAIL_HIERARCHY
from tiercast.queries import streams_sql
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.retail import read_retail_inputs
from tiercast.sources.tables import read_feed, read_table
from tiercast.streaming import feeds
from tiercast.streaming.job import StreamJob

WEEKLY_BASELINE = ForecastSettings("SeasonalNaive", 28, "D", 7)


@pytest.fixture
def inputs(spark, odd_dir):
    return read_retail_inputs(spark, odd_dir, "parquet")


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    """Run a job on half of each table, simulate a crash, then restart it with the other half.

    The input rows are in random order, so the streams include late and duplicate records. A second
    feed receives its halves in reverse order.
    """

    def run_with_restart(start_job, *table_names):
        for part in range(2):
            streams = []
            for feed_index, name in enumerate(table_names):
                table = pq.read_table(f"{odd_dir}/{name}.parquet")
                halves = [table.slice(0, len(table) // 2), table.slice(len(table) // 2)]
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    halves[(part + feed_index) % 2], tmp_path / name / f"{part}.parquet"
                )
                schema = read_table(spark, odd_dir, name).schema
                streams.append(read_feed(spark, str(tmp_path / name), schema))
            job = StreamJob(spark, str(tmp_path / "job"))
            result = start_job(job, *streams)
            job.wait()
            if part == 0:
                delete_first_batch_commit(tmp_path / "job")
        return job, result

    return run_with_restart


def delete_first_batch_commit(job_dir: Path):
    commit_files = [
        path for path in job_dir.glob("_checkpoints/*/commits/*") if "0" in path.name
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


def test_priced_sales(spark, odd_dir, inputs, deliver):
    start_job = partial(
        feeds.append_priced_sales, prices=inputs.prices, calendar=inputs.calendar
    )
    _, path = deliver(start_job, "wide_units")
    assert_matches_sql(spark.read.parquet(path), odd_dir, streams_sql.PRICED_SALES_SQL)


def test_daily_units(spark, odd_dir, deliver):
    conf_before = spark.conf.getAll
    job, table = deliver(feeds.maintain_daily_units, "till_scans")
    assert_matches_sql(table.read(), odd_dir, streams_sql.DAILY_UNITS_SQL)
    assert spark.conf.getAll == conf_before

    scans = read_distinct(odd_dir, "till_scans")
    quarantined = job.tables[feeds.QUARANTINE].read().toPandas()
    assert sorted(quarantined.scan_id) == sorted(
        scans.scan_id[scans.isna().any(axis=1)]
    )


def test_node_revenue(odd_dir, inputs, deliver):
    def start_job(job, scans):
        return feeds.maintain_node_revenue(job, scans, inputs, RETAIL_HIERARCHY)

    _, table = deliver(start_job, "till_scans")
    assert_matches_sql(table.read(), odd_dir, streams_sql.SCANNED_NODE_REVENUE_SQL)


def test_latest_corrections(odd_dir, inputs, deliver):
    def start_job(job, feed):
        return feeds.maintain_latest_corrections(
            job, feed, inputs.sales, inputs.calendar
        )

    job, table = deliver(start_job, "unit_corrections")
    assert_matches_sql(table.read(), odd_dir, streams_sql.LATEST_CORRECTIONS_SQL)

    feed = read_distinct(odd_dir, "unit_corrections")
    known_id = feed.id.isin(read_distinct(odd_dir, "wide_units").id)
    known_day = feed.d.isin(read_distinct(odd_dir, "retail_calendar").d)
    quarantined = job.tables[feeds.QUARANTINE].read().toPandas()
    assert sorted(quarantined.correction_id) == sorted(
        feed.correction_id[~(known_id & known_day)]
    )


def test_forecasts(odd_dir, deliver):
    _, table = deliver(
        partial(feeds.maintain_forecasts, settings=WEEKLY_BASELINE), "daily_series"
    )
    assert_matches_sql(table.read(), odd_dir, streams_sql.CURRENT_FORECASTS_SQL)


def test_accuracy(odd_dir, deliver):
    _, table = deliver(feeds.maintain_accuracy, "issued_forecasts", "daily_series")
    assert_matches_sql(
        table.read().drop("spans"), odd_dir, streams_sql.RUNNING_ACCURACY_SQL
    )


def test_forecasts_are_scored_regardless_of_horizon(spark, tmp_path):
    schema = "unique_id string, ds date, y_hat double, cutoff date"
    forecasts_df = create_df(
        spark, [("a", day(k), 10.0, day(0)) for k in (0, 40, 400)], schema
    )
    forecasts_df.write.parquet(f"{tmp_path}/forecasts")
    for batch in ([("a", day(40), 13.0)], [("a", day(0), 11.0), ("a", day(400), 18.0)]):
        create_df(spark, batch, PANEL_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/actuals"
        )
        job = StreamJob(spark, f"{tmp_path}/job")
        forecast_stream = read_feed(spark, f"{tmp_path}/forecasts", schema)
        table = feeds.maintain_accuracy(
            job, forecast_stream, read_feed(spark, f"{tmp_path}/actuals", PANEL_SCHEMA)
        )
        job.wait()
    assert table.read().select("n_pairs", "last_ds", "mae").collect() == [
        (3, day(400), 4.0)
    ]


def test_micro_batch_reads_only_affected_date_partitions(
    spark, odd_dir, inputs, tmp_path
):
    scans_df = read_table(spark, odd_dir, "till_scans")
    late_df = (
        scans_df.dropna()
        .orderBy("scan_id")
        .limit(1)
        .withColumn("scan_id", lit(-1).cast("long"))
    )
    late_day = late_df.first().sold_at.date()
    for batch_df in (scans_df, late_df):
        batch_df.write.mode("append").parquet(f"{tmp_path}/scans")
        job = StreamJob(spark, f"{tmp_path}/job")
        feed = read_feed(spark, f"{tmp_path}/scans", scans_df.schema)
        table = feeds.maintain_node_revenue(job, feed, inputs, RETAIL_HIERARCHY)
        job.wait()
        unaffected_files = [
            file
            for file in list_data_files(table.path)
            if f"ds={late_day}" not in file.parts
        ]
        assert unaffected_files
        for file in unaffected_files:
            # Deliberately corrupt the other partitions so the batch fails if it reads them.
            file.write_bytes(b"not a Parquet file")
    changes = pq.read_table(f"{table.path}/0000000001-changes")
    assert len(changes) == len(RETAIL_HIERARCHY.levels)


def test_job_with_trigger_interval_stays_active_across_micro_batches(
    spark, odd_dir, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    read_table(spark, odd_dir, "daily_series").repartition(4).write.parquet(landing_dir)
    job = StreamJob(spark, str(tmp_path / "job"), interval="100 milliseconds")
    actuals = read_feed(spark, landing_dir, PANEL_SCHEMA, files_per_batch=1)
    table = feeds.maintain_forecasts(job, actuals, WEEKLY_BASELINE)
    try:
        job.queries[0].processAllAvailable()
        assert job.queries[0].isActive and table.version() == 3
    finally:
        job.stop()
    assert_matches_sql(table.read(), odd_dir, streams_sql.CURRENT_FORECASTS_SQL)


def test_rejects_existing_table_without_checkpoint(spark, odd_dir, tmp_path):
    job = StreamJob(spark, str(tmp_path))
    KeyedTable(spark, job.path(feeds.TABLE), ["id"]).upsert(spark.range(1))
    actuals = read_feed(spark, f"{odd_dir}/daily_series.parquet", PANEL_SCHEMA)
    with pytest.raises(RuntimeError, match="checkpoint"):
        feeds.maintain_forecasts(job, actuals, WEEKLY_BASELINE)
