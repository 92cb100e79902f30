"""A merge-on-read Parquet table that supports upserts without rewriting unchanged rows."""

import json
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from tiercast.operators.sieve import bloom_anti_join
from tiercast.sources import filesystem

_PART_NAME = re.compile(r"([0-9]{10})-(changes|merged|snapshot)")
_SCHEMA_FILE = "_schema.json"

# Compaction rewrites the snapshot only once the changes reach this fraction of its size.
REWRITE_SHARE = 0.25


class KeyedTable:
    """A versioned table stored as a snapshot plus one change directory per subsequent version.

    An upsert writes only the incoming rows, which replace all earlier rows with the same key. A
    directory is visible only after Spark commits it, so a failed write leaves the table unchanged
    and can be retried. Concurrent writers and null keys are not supported.

    To keep reads cheap, every ``compact_after`` change directories are compacted into one, or into
    a new snapshot if they are large. Nothing is ever deleted, since readers may still be using older
    directories; see ``superseded_paths``. Every directory is partitioned by the keys in
    ``partition_by``. With ``sole_writer``, the instance caches the list of live directories and
    re-lists the growing table directory only after a compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
        partition_by: Sequence[str] = (),
        sole_writer: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_after = compact_after
        self.partition_by = list(partition_by)
        self.sole_writer = sole_writer
        self._known_live: list[str] = []

    def version(self) -> int | None:
        """Return the latest committed version, or None before the first write."""
        live_parts = self._live_parts()
        return int(_PART_NAME.fullmatch(live_parts[-1])[1]) if live_parts else None

    def upsert(self, changes: DataFrame) -> None:
        """Commit ``changes`` as a new version, replacing matching keys and inserting new ones."""
        current_version = self.version()
        if current_version is None:
            self._write(changes, 0, "snapshot")
            return
        self._write(changes, current_version + 1, "changes")
        if len(self._live_parts()) > self.compact_after:
            self._compact(current_version + 1)

    def read(self) -> DataFrame:
        """Read the latest version. Filters on key columns are pushed down to the file scans."""
        snapshot, *changes = self._read_parts()
        if not changes:
            return snapshot
        changed_keys = reduce(DataFrame.union, changes).select(*self.keys)
        unchanged = bloom_anti_join(snapshot, changed_keys, self.keys)
        return unchanged.unionByName(self._latest(changes)).select(*snapshot.columns)

    def superseded_paths(self) -> list[str]:
        """Return the directories that reads no longer use, which a retention job may delete."""
        live_parts = self._live_parts()
        older_parts = [
            name for name in self._parts() if live_parts and name < live_parts[-1]
        ]
        return [self._path_of(name) for name in older_parts if name not in live_parts]

    def _compact(self, version: int) -> None:
        paths = map(self._path_of, self._live_parts())
        snapshot_size, *change_sizes = (
            filesystem.size_in_bytes(self.spark, p) for p in paths
        )
        if sum(change_sizes) >= REWRITE_SHARE * snapshot_size:
            self._write(self.read(), version, "snapshot")
        else:
            self._write(self._latest(self._read_parts()[1:]), version, "merged")

    def _latest(self, changes: list[DataFrame]) -> DataFrame:
        if len(changes) == 1:
            return changes[0]
        indexed = [df.withColumn("_part", lit(i)) for i, df in enumerate(changes)]
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("_part"))
        ranked = reduce(DataFrame.union, indexed).withColumn(
            "_rank", rank().over(newest_first)
        )
        return ranked.filter("_rank = 1").drop("_part", "_rank")

    def _read_parts(self) -> list[DataFrame]:
        paths = [self._path_of(name) for name in self._live_parts()]
        if not paths:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        schema_path = self._path_of(_SCHEMA_FILE)
        if filesystem.exists(self.spark, schema_path):
            schema = StructType.fromJson(
                json.loads(filesystem.read_text(self.spark, schema_path))
            )
        else:
            schema = self.spark.read.parquet(paths[0]).schema
        return [
            self.spark.read.schema(schema).parquet(p).select(*schema.names)
            for p in paths
        ]

    def _write(self, df: DataFrame, version: int, part_type: str) -> None:
        if version == 0:
            # Save the schema, since an empty partitioned write leaves no files to infer it from.
            filesystem.write_text(
                self.spark, self._path_of(_SCHEMA_FILE), df.schema.json()
            )
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        name = f"{version:010d}-{part_type}"
        writer.parquet(
            self._path_of(name), partitionBy=self.partition_by, compression="zstd"
        )
        self._known_live = [*self._known_live, name] if part_type == "changes" else []

    def _path_of(self, name: str) -> str:
        return filesystem.join(self.path, name)

    def _parts(self) -> list[str]:
        return list(
            filter(_PART_NAME.fullmatch, filesystem.list_names(self.spark, self.path))
        )

    def _live_parts(self) -> list[str]:
        """List the latest committed snapshot, the latest merge after it and any later changes."""
        if not (self.sole_writer and self._known_live):
            self._known_live = self._list_live_parts()
        return self._known_live

    def _list_live_parts(self) -> list[str]:
        live_parts: list[str] = []
        for name in reversed(self._parts()):
            is_superseded = (
                live_parts
                and live_parts[-1].endswith("merged")
                and not name.endswith("snapshot")
            )
            if not is_superseded and filesystem.is_committed(
                self.spark, self._path_of(name)
            ):
                live_parts.append(name)
                if name.endswith("snapshot"):
                    break
        return live_parts[::-1]
