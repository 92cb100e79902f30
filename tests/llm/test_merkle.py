"""Test Merkle tree fingerprints: equality, similarity and edit localization."""

import hashlib
import re
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_text,
    uses_python_worker,
    with_edge_case_rows,
)
from tiercast.llm.merkle import tree_similarity, locate_edits, merkle_tree

LINES = [f"é{random_text(k, 6)}\n" for k in range(200)]


def sha256(*parts):
    return hashlib.sha256(":".join(parts).encode()).hexdigest()


def paragraph_hash(paragraph):
    sentence_ends = {
        match.end() for match in re.finditer(r"[.!?。]+\s*|\Z", paragraph, re.ASCII)
    }
    sentences = [
        paragraph[start:end] for start, end in pairwise([0, *sorted(sentence_ends)])
    ]
    return sha256(
        "paragraph", *(sha256("sentence", sentence) for sentence in sentences)
    )


def create_versions_df(spark, text_pairs):
    df = spark.createDataFrame(
        [(k, *p) for k, p in enumerate(text_pairs)], "doc_id int, a string, b string"
    )
    return df.select(
        "doc_id", merkle_tree("a").alias("old"), merkle_tree("b").alias("new")
    )


def test_leaves_reconstruct_text_and_nodes_hash_their_children(spark):
    rows = with_edge_case_rows(
        ["".join(LINES), "a\n\nb\nc", "a\n\nb\nc\n", "line\n" * 50_000]
    )
    rows += [
        (-1, "One. Two?! 😀 three。four\n... \r\n.\nlast"),
        (-2, "Again. " * 20_000),
    ]
    trees_df = create_documents_df(spark, rows).select(
        "text", merkle_tree("text").alias("tree")
    )
    assert not uses_python_worker(trees_df)
    root_hashes = set()
    for text, tree in trees_df.collect():
        text, all_paragraphs = text or "", []
        for section in tree.sections:
            paragraphs = [text[p.start : p.end] for p in section.paragraphs]
            assert section.hash == sha256("section", *map(paragraph_hash, paragraphs))
            all_paragraphs += paragraphs
        assert "".join(all_paragraphs) == text and not any(
            "\n" in p[:-1] for p in all_paragraphs
        )
        assert tree.root == sha256("root", *(section.hash for section in tree.sections))
        root_hashes.add(tree.root)
    assert len(root_hashes) == len({text or "" for _, text in rows})


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark):
    text_pairs = [(text, text) for text in EDGE_CASE_TEXTS]
    text_pairs += [
        (None, ""),
        ("a", "b"),
        ("", "b"),
        ("aaa\nbb", "aaa\ncc"),
        ("a\nb\n", "b\na\n"),
    ]
    scores = (
        create_versions_df(spark, text_pairs)
        .select(tree_similarity(col("old"), col("new")))
        .collect()
    )
    expected = [1] * len(EDGE_CASE_TEXTS) + [1, 0, 0, 8 / 14, 8 / 10]
    assert [row[0] for row in scores] == pytest.approx(expected)


def test_locates_edits_from_differing_subtrees(spark):
    edited_lines = (
        LINES[:20] + ["inserted\n"] + LINES[20:150] + ["replaced\n"] + LINES[151:]
    )
    texts = {"removed": "".join(LINES), "added": "".join(edited_lines)}
    trees_df = create_versions_df(
        spark, [tuple(texts.values()), ("same", "same"), (None, "")]
    )
    edits = {
        (e.doc_id, e.change, texts[e.change][e.start : e.end])
        for e in locate_edits(trees_df).collect()
    }
    assert edits == {
        (0, "added", "inserted\n"),
        (0, "added", "replaced\n"),
        (0, "removed", LINES[150]),
    }

    old_hashes, new_hashes = trees_df.select(
        "old.sections.hash", "new.sections.hash"
    ).first()
    assert len(old_hashes) > 15 and len(set(old_hashes) - set(new_hashes)) <= 3


def test_edit_within_line_affects_only_its_sentence(spark):
    trees_df = create_versions_df(
        spark, [("Top\nOne. Two. Three.", "Top\nOne. Second. Three.")]
    )
    assert trees_df.select(tree_similarity(col("old"), col("new"))).first()[
        0
    ] == 2 * 15 / (20 + 23 + 2)
    assert locate_edits(trees_df).collect() == [
        (0, "removed", 9, 14),
        (0, "added", 9, 17),
    ]


def test_locates_edits_on_every_line_of_long_text(spark):
    texts = ["".join(f"{word} {k}\n" for k in range(50_000)) for word in ("old", "new")]
    assert locate_edits(create_versions_df(spark, [texts])).count() == 100_000


def test_empty_input_returns_no_rows(spark):
    assert locate_edits(create_versions_df(spark, [])).collect() == []
