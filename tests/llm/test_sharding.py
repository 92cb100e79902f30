"""Tests for the Feistel permutation and shard assignment."""

import math
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import (
    create_documents_df,
    random_text,
    uses_python_worker,
    with_edge_case_rows,
)
from tiercast.llm.permutation import permute, unpermute
from tiercast.llm.sharding import ShardLayout, assign_shards, write_shards

ROWS = (
    with_edge_case_rows(
        [*(random_text(k, 3) for k in range(200)), random_text(0, 100_000)]
    )
    + [(5, "copy")] * 100
)


def test_permutation_round_trips_across_sizes(spark):
    sizes_df = spark.range(1, 130).union(spark.range(10_001, 10_002)).toDF("n")
    indexes_df = sizes_df.select("n", expr("explode(sequence(0, n - 1)) AS index"))
    n, key = col("n"), lit(7)
    permuted_df = indexes_df.withColumn("position", permute(col("index"), n, key))
    rows = permuted_df.withColumn("back", unpermute(col("position"), n, key)).collect()
    assert all(0 <= row.position < row.n and row.back == row["index"] for row in rows)
    assert abs(permuted_df.filter("n > 10000").corr("index", "position")) < 0.05


def test_shard_assignment_is_balanced_contiguous_and_invertible(spark, spread_out):
    sharded_df = assign_shards(create_documents_df(spark, ROWS), 7)
    assert not uses_python_worker(sharded_df)
    row_number_col = ShardLayout(len(ROWS), 7).row_number(col("shard"), col("slot"))
    rows = sharded_df.withColumn("located", row_number_col).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert sorted(7 * row.slot + row.shard for row in rows) == list(range(len(ROWS)))
    assert all(
        row.located == row.row_number and row["_range"] == "given" for row in rows
    )


def reference_permute(index, n, key):
    radix = math.ceil(math.sqrt(n))
    while True:
        for round_number in range(1, 9):
            left, right = divmod(index, radix)
            digest = 42
            for fmt, value in (("<i", key), ("<i", round_number), ("<q", right)):
                digest = xxhash.xxh64_intdigest(struct.pack(fmt, value), digest)
            index = right * radix + (left + digest - (digest >> 63 << 64)) % radix
        if index < n:
            return index


def test_shard_assignment_matches_reference_feistel_over_sorted_ids(spark):
    sharded_df = assign_shards(
        create_documents_df(spark, [(-3 * k, "text") for k in range(250)]), 7, seed=5
    )
    expected = [divmod(reference_permute(k, 250, 5), 7) for k in range(250)]
    assert [(row.slot, row.shard) for row in sorted(sharded_df.collect())] == expected


def test_shard_assignment_depends_only_on_rows_and_seed(spark):
    def get_assignments(rows, n_partitions, seed):
        sharded_df = assign_shards(
            create_documents_df(spark, rows).repartition(n_partitions), 7, seed
        )
        return {
            (row.shard, row.slot): (row.doc_id, row.text)
            for row in sharded_df.collect()
        }

    assert (
        get_assignments(ROWS, 1, seed=0)
        == get_assignments(ROWS[::-1], 4, seed=0)
        != get_assignments(ROWS, 1, seed=1)
    )


def test_written_shards_follow_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, ROWS).select("doc_id", "text"), 3),
        f"{tmp_path}/out",
    )
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(len(ROWS[::3])))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_fewer_rows_than_shards(spark, rows):
    sharded_rows = assign_shards(create_documents_df(spark, rows), 24).collect()
    assert [(row.shard, row.slot) for row in sharded_rows] == [(0, 0)] * len(rows)
