"""Test near-duplicate clustering and connected components against brute-force references."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import (
    find_component_roots,
    find_near_duplicate_roots,
    shingle_set,
)
from tests.llm.corpus import (
    create_documents_df,
    random_text,
    with_edge_case_rows,
    random_words,
)
from tiercast.llm.bottom_k import EncodedShingleSets, Similarity
from tiercast.llm.components import connected_components
from tiercast.llm.near_dedup import drop_near_duplicates, label_near_duplicates
from tiercast.runtime import step_materializer


def apply_random_edits(words, n_edits, seed):
    edited_words = list(words)
    for k in random.Random(seed).sample(range(len(words)), n_edits):
        edited_words[k] = f"edit{seed}-{k}"
    return " ".join(edited_words)


def build_corpus():
    """Build variants on both sides of the threshold, a chain, a large cluster and shared passages."""
    texts = [
        apply_random_edits(random_words(n, n), n * k // 100, k)
        for n in (40, 300, 2_000)
        for k in range(9)
    ]
    texts += [
        " ".join(random_words(1, 900)[start : start + 200])
        for start in range(0, 300, 20)
    ]
    texts += [
        apply_random_edits(random_words(2, 150), 1 + seed % 7, seed)
        for seed in range(60)
    ]
    texts += [f"{random_text(3, 100)} {random_text(100 + k, 5 + k)}" for k in range(30)]
    texts += [
        "a b c d e",
        "A b C d e f",
        "a b c d e f g h",
        "É",
        "é",
        "ONE",
        *[random_text(4, 30)] * 20,
    ]
    return texts + [random_text(5, 50_000), random_text(5, 49_000)]


@pytest.mark.parametrize(("width", "tiny_blocks"), [(2, False), (5, False), (2, True)])
def test_clusters_match_all_pairs_comparison(spark, monkeypatch, width, tiny_blocks):
    if tiny_blocks:
        monkeypatch.setattr("tiercast.llm.near_dedup.BLOCK_WEIGHT", 1_500)
        monkeypatch.setattr("tiercast.llm.near_dedup.HUGE_LIST_BLOCKS", 2)
    rows = with_edge_case_rows(build_corpus())
    docs_df = create_documents_df(spark, rows[::-1]).repartition(3)
    result_df = label_near_duplicates(docs_df, Similarity(shingle_words=width))
    assert result_df.columns == [*docs_df.columns, "n_shingles", "component_id", "kept"]

    component_ids = [
        rows[k][0] for k in find_near_duplicate_roots([text for _, text in rows], width)
    ]
    expected = [
        (i, len(shingle_set(t, width)), c, i == c)
        for (i, t), c in zip(rows, component_ids)
    ]
    actual = result_df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@settings(database=None, deadline=None)
@given(st.lists(st.sets(st.binary(max_size=1), min_size=1), min_size=1, max_size=6))
def test_batch_overlaps_match_intersection_and_union_sizes(shingle_sets):
    encoded_sets = EncodedShingleSets(shingle_sets.__getitem__)
    for index, shingles in enumerate(shingle_sets):
        expected = [
            [len(shingles & other), len(shingles | other)]
            for other in shingle_sets[: index + 1]
        ]
        assert (
            encoded_sets.overlaps(index, list(range(index + 1))).T.tolist() == expected
        )


def test_finds_near_duplicates_among_templated_texts_just_below_threshold(spark):
    template = [f"form{k}" for k in range(440)]
    originals = [[*template, *(f"field{n}-{k}" for k in range(56))] for n in range(150)]
    # Each shares just enough fields to match one original, which sketches alone cannot detect.
    near_duplicates = [
        [*originals[n][:442], *(f"own{n}-{k}" for k in range(54))]
        for n in range(0, 150, 10)
    ]
    rows = list(enumerate(map(" ".join, originals + near_duplicates)))
    result_df = label_near_duplicates(
        create_documents_df(spark, rows), Similarity(shingle_words=2)
    )
    component_ids = [row.component_id for row in result_df.orderBy("doc_id").collect()]
    assert component_ids == [*range(150), *range(0, 150, 10)]


def test_keeps_one_row_per_cluster(spark):
    text = random_text(1, 100)
    rows = [
        (None, text),
        (7, text + " more"),
        (7, text + " more"),
        (9, text),
        (3, ""),
        (4, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 4, 7]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert label_near_duplicates(create_documents_df(spark, rows)).filter(
        "kept"
    ).count() == len(rows)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled_nodes = rng.sample(range(100, 200), 100)
    edges = [(k, k + 1) for k in range(99)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(299, k) for k in range(200, 300)] + [(5, 5), (1, 0)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)]
    with step_materializer(spark, "test") as materialize_step:
        roots = connected_components(
            spark.createDataFrame(edges, "x long, y long"), materialize_step
        ).collect()
    assert sorted(roots) == [
        (k, r) for k, r in enumerate(find_component_roots(500, edges)) if k != r
    ]
