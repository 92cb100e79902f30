"""Test target allocation, splitting-tree shard assignment and source mixing."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, random_text, with_edge_case_rows
from tiercast.llm.mixing import (
    MixSettings,
    SplittingTree,
    allocate_capped_targets,
    mix_sources,
    plan_mix,
)

WEIGHTS = {"big": 1, "small": 5, None: 2}
SETTINGS = MixSettings(
    WEIGHTS, scale=1.0, max_epochs=2, words_per_shard=2_000, words_per_block=50
)
SOURCES = ["big"] * 6 + ["small", None, None, "unwanted"]
ROWS = [
    (doc_id, text, SOURCES[k % 10])
    for k, (doc_id, text) in enumerate(
        with_edge_case_rows(random_text(k, 1 + k % 40) for k in range(600))
    )
]


@given(
    st.lists(st.tuples(st.integers(1, 9), st.integers(0, 999)), max_size=8),
    st.integers(0, 5_000),
)
def test_capped_targets_match_iterative_redistribution(sources, total):
    capped = set()
    while True:
        remaining = total - sum(sources[k][1] for k in capped)
        uncapped_weight = sum(w for k, (w, _) in enumerate(sources) if k not in capped)
        expected = [
            cap if k in capped else remaining * w / uncapped_weight
            for k, (w, cap) in enumerate(sources)
        ]
        over_cap = {k for k, (_, cap) in enumerate(sources) if expected[k] > cap}
        if not over_cap:
            break
        capped |= over_cap
    weights = [w for w, _ in sources]
    caps = [cap for _, cap in sources]
    assert allocate_capped_targets(weights, caps, total) == pytest.approx(expected)


def count_blocks_per_shard(tree):
    source_ids = np.repeat(np.arange(len(tree.quotas)), tree.quotas)
    block_indices = np.concatenate([np.arange(quota) for quota in tree.quotas])
    block_counts = np.zeros((tree.n_shards, len(tree.quotas)), int)
    np.add.at(block_counts, (tree.shards(source_ids, block_indices), source_ids), 1)
    return block_counts


def test_splitting_tree_assigns_exact_quotas_to_balanced_shards():
    block_counts = count_blocks_per_shard(
        SplittingTree((700, 0, 250, 53), n_shards=7, seed=3)
    )
    assert block_counts.sum(axis=0).tolist() == [700, 0, 250, 53]
    assert np.ptp(block_counts.sum(axis=1)) <= 1


def test_source_blocks_per_shard_follow_hypergeometric_distribution():
    samples = [
        count_blocks_per_shard(SplittingTree((30, 70), 5, seed))[3, 0]
        for seed in range(1_500)
    ]
    assert np.mean(samples) == pytest.approx(20 * 0.3, rel=0.03)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.12)


def test_each_source_is_within_half_a_document_of_target(spark):
    plan = plan_mix(
        create_documents_df(spark, ROWS, ", source string"), SETTINGS
    ).collect()
    assert Counter((row.doc_id, row.text, row.source) for row in plan) == Counter(ROWS)
    rows_by_source = defaultdict(list)
    for row in plan:
        assert row.size == len((row.text or "").encode().split()) and row.key == "given"
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert (
            abs(sum(row.size * len(row.copies) for row in rows) - rows[0].target) <= 20
        )
        assert np.ptp([len(row.copies) for row in rows if row.size]) <= 1
    targets = {source: rows[0].target for source, rows in rows_by_source.items()}
    capped_targets = {
        source: 2 * rows_by_source[source][0].source_size for source in ("small", None)
    }
    remaining = sum(row.size for row in plan) - sum(capped_targets.values())
    assert targets == {**capped_targets, "big": remaining, "unwanted": 0}


def test_mix_is_shuffled_and_independent_of_input_order_and_partitioning(spark):
    def collect_shards(rows, n_partitions):
        rows_by_shard = defaultdict(list)
        docs_df = create_documents_df(spark, rows, ", source string").repartition(
            n_partitions
        )
        for row in mix_sources(docs_df, SETTINGS).collect():
            rows_by_shard[row.shard].append(
                (row.doc_id, row.text, row.source, row.epoch)
            )
        return rows_by_shard

    shards = collect_shards(ROWS, 1)
    assert shards == collect_shards(ROWS[::-1], 5) and sorted(shards) == list(range(7))
    for rows in shards.values():
        sources = [source for _, _, source, _ in rows]
        assert set(sources) == set(WEIGHTS)
        assert sum(a != b for a, b in zip(sources, sources[1:])) > len(rows) / 3


@pytest.mark.parametrize("rows", [[], [(1, None, "big"), (2, " ", None)]])
def test_empty_or_blank_input_returns_no_rows(spark, rows):
    assert (
        mix_sources(
            create_documents_df(spark, rows, ", source string"), SETTINGS
        ).collect()
        == []
    )


def test_document_larger_than_shard_is_not_split(spark):
    rows = [(1, random_text(1, 100_000), "big")]
    actual = mix_sources(
        create_documents_df(spark, rows, ", source string"), SETTINGS
    ).collect()
    assert [row.text for row in actual] == [rows[0][1]]
