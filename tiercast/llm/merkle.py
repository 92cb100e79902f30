"""Document fingerprints: a Merkle tree over paragraphs and sections.

A *paragraph* is a line including its line feed. Its *sentences* are the leaves, and concatenating
them reproduces it exactly. A *section* ends after a blank line or at a boundary determined by the
paragraph's hash (content-defined chunking). Sections therefore stay short in text without blank
lines, and an insertion does not shift boundaries outside its own section.

Equal root hashes imply equal texts. When roots differ, only the differing sections and paragraphs
are traversed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tiercast.functions.arrays import let, sorted_contains
from tiercast.llm.columns import prefix_scan, cumulative_lengths, text_or_empty

MEAN_SECTION_PARAGRAPHS = 8
HASH_DIGITS = 64

# A sentence includes its terminal punctuation and trailing whitespace, or ends with the paragraph.
SENTENCE_PATTERN = r"(?s)[^.!?。]*+[.!?。]++\s*+|.+"


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text as a struct of its ``root`` hash and ``sections``.

    A section has a ``hash`` and ``paragraphs``. A paragraph has a ``hash``, a ``start`` and an
    exclusive ``end`` in code points, and ``sentences``, each with a ``hash`` and a ``length``.
    Empty or null text has a root and no sections.
    """
    paragraphs = regexp_extract_all(text_or_empty(text), lit(r"[^\n]*+\n|[^\n]+"), 0)
    sections = let(let(paragraphs, _paragraph_nodes), _build_sections)
    return let(
        sections,
        lambda s: struct(_parent_hash("root", s).alias("root"), s.alias("sections")),
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the weighted Dice similarity of two texts' sentences; 1 only for equal texts.

    Distinct sentences are weighted by length and each root has weight 1, so sentence order has a
    small effect on the score.
    """

    def sum_weights(leaves: Column) -> Column:
        lengths = transform(leaves, lambda leaf: substr(leaf, lit(HASH_DIGITS + 1)))
        return aggregate(lengths, lit(0.0), lambda total, n: total + n.cast("double"))

    def compute_dice(left: Column, right: Column) -> Column:
        return (
            2
            * sum_weights(array_intersect(left, right))
            / (sum_weights(left) + sum_weights(right) + 2)
        )

    score = let(
        _weighted_leaves(tree),
        lambda a: let(_weighted_leaves(other), lambda b: compute_dice(a, b)),
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(score)


def diff_trees(old: Column, new: Column) -> Column:
    """Return the sentences that differ between two trees, traversing only differing branches.

    Each entry's ``change`` is either ``removed``, with ``start`` and ``end`` offsets in the old
    text, or ``added``, with offsets in the new text. Moved or repeated sentences are not reported.
    """
    changes = concat(
        _one_sided_diff(old, new, "removed"), _one_sided_diff(new, old, "added")
    )
    return when(old["root"] != new["root"], changes).otherwise(array())


def locate_edits(versions: DataFrame) -> DataFrame:
    """Return one row per ``diff_trees`` change between each ``doc_id``'s ``old`` and ``new``."""
    return versions.select("doc_id", inline(diff_trees(col("old"), col("new"))))


def _paragraph_nodes(paragraphs: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        digest = sha2(concat(lit("sentence:"), sentence), 256)
        return struct(digest.alias("hash"), length(sentence).alias("length"))

    def parse_paragraph(paragraph: Column, end: Column) -> Column:
        def build_node(leaves: Column) -> Column:
            return struct(
                _parent_hash("paragraph", leaves).alias("hash"),
                (end - length(paragraph)).alias("start"),
                end.alias("end"),
                leaves.alias("sentences"),
            )

        is_blank = btrim(paragraph, lit(" \t\r\n")) == ""
        is_hash_boundary = pmod(xxhash64(paragraph), lit(MEAN_SECTION_PARAGRAPHS)) == 0
        sentences = regexp_extract_all(paragraph, lit(SENTENCE_PATTERN), 0)
        node = let(transform(sentences, build_leaf), build_node)
        return struct(
            node.alias("node"), (is_blank | is_hash_boundary).alias("ends_section")
        )

    return zip_with(paragraphs, cumulative_lengths(paragraphs), parse_paragraph)


def _build_sections(paragraphs: Column) -> Column:
    def get_section_end(paragraph: Column, i: Column) -> Column:
        return when(paragraph["ends_section"] | (i + 1 == size(paragraphs)), i + 1)

    def build_section(start: Column, end: Column) -> Column:
        return let(
            F.slice(paragraphs, start + 1, end - start)["node"],
            lambda p: struct(
                _parent_hash("section", p).alias("hash"), p.alias("paragraphs")
            ),
        )

    def split_into_sections(ends: Column) -> Column:
        return transform(
            ends, lambda end, i: build_section(coalesce(get(ends, i - 1), lit(0)), end)
        )

    return let(
        F.filter(transform(paragraphs, get_section_end), lambda end: end.isNotNull()),
        split_into_sections,
    )


def _parent_hash(level: str, children: Column) -> Column:
    return sha2(concat_ws(":", lit(level), children["hash"]), 256)


def _paragraphs(sections: Column) -> Column:
    return flatten(sections["paragraphs"])


def _leaves(tree: Column) -> Column:
    return flatten(_paragraphs(tree["sections"])["sentences"])


def _weighted_leaves(tree: Column) -> Column:
    """Encode distinct leaves as hash-plus-length strings so set functions can use hash lookups."""
    return array_distinct(
        transform(
            _leaves(tree), lambda s: concat(s["hash"], s["length"].cast("string"))
        )
    )


def _sentences_with_offsets(paragraph: Column) -> Column:
    def add_offsets(sentence: Column, cumulative_length: Column) -> Column:
        end = paragraph["start"] + cumulative_length
        start = end - sentence["length"]
        return struct(
            sentence["hash"].alias("hash"), start.alias("start"), end.alias("end")
        )

    sentences = paragraph["sentences"]
    return zip_with(
        sentences, prefix_scan(sentences["length"], lambda a, b: a + b), add_offsets
    )


def _one_sided_diff(tree: Column, other: Column, change_type: str) -> Column:
    sections = _unmatched_nodes(tree["sections"], other["sections"])
    paragraphs = _unmatched_nodes(_paragraphs(sections), _paragraphs(other["sections"]))
    sentences = _unmatched_nodes(
        flatten(transform(paragraphs, _sentences_with_offsets)), _leaves(other)
    )
    return transform(
        sentences,
        lambda s: struct(
            lit(change_type).alias("change"),
            s["start"].alias("start"),
            s["end"].alias("end"),
        ),
    )


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the nodes whose hash is absent from ``other_nodes``, using binary search."""

    def filter_unmatched(sorted_hashes: Column) -> Column:
        return F.filter(
            nodes, lambda node: ~sorted_contains(sorted_hashes, node["hash"])
        )

    return let(sort_array(other_nodes["hash"]), filter_unmatched)
