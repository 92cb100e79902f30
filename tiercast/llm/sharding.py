"""Deterministically shuffle documents into shards whose row counts differ by at most one."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tiercast.llm.columns import quoted_col, restore_columns, stash_columns
from tiercast.llm.permutation import permute, unpermute
from tiercast.operators.ordering import with_position


@dataclass(frozen=True)
class ShardLayout:
    """An invertible mapping from row numbers to shard slots, so readers need no index."""

    n_rows: int
    n_shards: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_shards < 1:
            raise ValueError(f"Expected at least one shard, not {self.n_shards}")

    def place(self, row_number: Column) -> Column:
        """Return a row's ``shard`` and ``slot``, assigned round-robin by permuted position."""
        position = permute(row_number, lit(self.n_rows), lit(self.seed))
        return struct(
            (position % self.n_shards).cast("int").alias("shard"),
            call_function("div", position, lit(self.n_shards)).alias("slot"),
        )

    def row_number(self, shard: Column, slot: Column) -> Column:
        """Return the global row number stored at the given ``shard`` and ``slot``."""
        position = slot.cast("long") * self.n_shards + shard
        return unpermute(position, lit(self.n_rows), lit(self.seed))


def assign_shards(documents: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add each row's global ``row_number``, ``shard`` and ``slot``, all contiguous from 0.

    Rows are numbered by id (nulls first) and then by a hash of all columns, so the result depends
    only on the rows and the seed. Every row gets a unique (shard, slot), including duplicates.
    """
    row_json = to_json(struct(*map(quoted_col, documents.columns)))
    # Identical rows are interchangeable, so the source partition id can split a large run of them.
    sort_keys = {
        "id": col("doc_id"),
        "content": xxhash64(row_json),
        "origin": spark_partition_id(),
    }
    numbered = with_position(
        stash_columns(documents, **sort_keys), list(sort_keys), "row_number"
    )

    layout = ShardLayout(numbered.count(), n_shards, seed)
    assigned = numbered.withColumn("place", layout.place(col("row_number")))
    return restore_columns(
        assigned,
        documents,
        row_number=col("row_number"),
        shard=col("place.shard"),
        slot=col("place.slot"),
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
