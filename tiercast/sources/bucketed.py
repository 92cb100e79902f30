"""Panel tables bucketed by series ID, so that per-series operations need no shuffle.

Spark reads bucketing metadata only from the catalog. The layout is therefore saved in a sidecar
file and re-registered on each read, so no persistent metastore is required.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tiercast.sources import filesystem

LAYOUT_FILE = "_layout.json"

# Let the planner use the files' sort order and preserve bucketing in joins with additional keys.
LAYOUT_SETTINGS = {
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


class BucketedPanel(NamedTuple):
    """A panel DataFrame (``rows``) backed by a bucketed table with ``n_buckets`` buckets."""

    rows: DataFrame
    n_buckets: int

    def bucket(self) -> Column:
        """Return the bucket ID for each row's ``unique_id``."""
        return pmod(F.hash("unique_id"), lit(self.n_buckets))


def write_bucketed(panel: DataFrame, path: str, n_buckets: int) -> None:
    """Overwrite the table at ``path`` with one file per bucket, sorted by series and time."""
    spark = panel.sparkSession
    filesystem.require_replaceable(spark, path)
    writer = panel.repartition(n_buckets, "unique_id").write.bucketBy(
        n_buckets, "unique_id"
    )
    with _temporary_table_name(spark) as name:
        location = filesystem.qualify_path(spark, path)
        writer.sortBy("unique_id", "ds").saveAsTable(
            name, "parquet", "overwrite", path=location
        )
    schema_ddl = ", ".join(f"`{column}` {dtype}" for column, dtype in panel.dtypes)
    layout = json.dumps({"n_buckets": n_buckets, "columns": schema_ddl})
    filesystem.write_text(spark, filesystem.join(path, LAYOUT_FILE), layout)


def read_bucketed(spark: SparkSession, path: str) -> BucketedPanel:
    """Read a panel written by ``write_bucketed`` in this or another Spark application."""
    layout_path = filesystem.join(path, LAYOUT_FILE)
    if not filesystem.exists(spark, layout_path):
        raise FileNotFoundError(f"No whole bucketed panel is stored at {path}")
    layout = json.loads(filesystem.read_text(spark, layout_path))
    location = (
        filesystem.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({layout['columns']}) USING parquet CLUSTERED BY (unique_id)"
            f" SORTED BY (unique_id, ds) INTO {layout['n_buckets']} BUCKETS LOCATION '{location}'"
        )
        return BucketedPanel(spark.table(name), layout["n_buckets"])


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Dropping an external table leaves its files and existing DataFrames intact.
    """
    name = f"tiercast_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
