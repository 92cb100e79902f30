"""Session-level helpers: parallelism, shared scratch space and bounded collects."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from tiercast.sources import filesystem

# Materialized steps use AQE skew join handling and clean up their shuffle files immediately.
STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

PARTITIONS_PER_FITTING_TASK = 8

Materializer = Callable[[DataFrame], DataFrame]


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages that are expensive relative to their input size.

    AQE sizes tasks by bytes, which under-parallelizes model fitting and array explodes. In local
    mode, extra tasks only add overhead, so use the core count unless shuffle partitions are set.
    """
    cores = spark.sparkContext.defaultParallelism
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_fitting_task_count(spark: SparkSession) -> int:
    """Scale ``get_task_count`` down to a multiple of the core count for batched model fitting.

    A batch iterates until its slowest series finishes, and an iteration over a few series costs
    nearly as much as one over hundreds. Many small tasks would each pay for those tail iterations.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(
        1, round(get_task_count(spark) / (cores * PARTITIONS_PER_FITTING_TASK))
    )


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted on application exit."""
    path = _new_scratch_path(spark, label)
    filesystem.make_transient_dir(spark, path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so the result survives executor loss."""
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession, label), None)


@contextmanager
def step_materializer(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results, which are deleted on block exit.

    Results needed after the block must go through ``materialize`` or an outer block's materializer.
    """
    with filesystem.temporary_dir(
        spark, _new_scratch_path(spark, label)
    ) as scratch_dir:
        with override_session_settings(spark, STEP_SETTINGS):
            yield lambda rows: _write_and_read(rows, scratch_dir, "zstd")


@contextmanager
def state_materializer(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Like ``step_materializer``, but for iterative state: each write deletes the previous one."""
    with ExitStack() as cleanup_stack:

        def materialize_state(rows: DataFrame) -> DataFrame:
            with cleanup_stack.pop_all():
                temp_dir = filesystem.temporary_dir(
                    spark, _new_scratch_path(spark, label)
                )
                return _write_and_read(
                    rows, cleanup_stack.enter_context(temp_dir), "zstd"
                )

        yield materialize_state


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` for use in loops. Plans faster than ``materialize`` but uses more disk."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(create_scratch_dir(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising if it has more than ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but found more")
    return collected


@contextmanager
def run_in_background(
    spark: SparkSession, side_job: Callable[[], object]
) -> Iterator[None]:
    """Run ``side_job`` in a background thread so small jobs do not leave the cluster idle.

    On exit, wait for ``side_job`` to finish and re-raise its exception if it failed.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(side_job))
        yield
        future.result()


@contextmanager
def override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return filesystem.join(root, f"tiercast-{label}-{uuid.uuid4().hex}")


def _write_and_read(
    rows: DataFrame, directory: str, compression: str | None
) -> DataFrame:
    path = filesystem.join(directory, uuid.uuid4().hex)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
