"""Exact Jaccard self-join of shingle sets using vertical partitioning (after Rong et al., 2017).

Identical sets are deduplicated into one *node*, and shingles that occur in the same sets are merged
into one weighted *phrase*. Phrases are ordered globally, rarest first, and range-partitioned into
*fragments*. Each fragment computes partial overlaps from its own *segments* of the sets, and these
are summed per pair and checked against the threshold.

- Fragment 0 holds the rare phrases, whose posting lists are short enough to count every overlap.
- The other fragments hold equal numbers of postings, in lists of any length. They only process
  candidate pairs that can still reach the threshold: those not pruned by fragment 0, and those that
  pass the prefix, positional and segment weight filters (Xiao et al., 2008).
- Long posting lists are split into tiles of bounded load, and a pair of tiles forms a *cell*. A
  segment is shuffled once per batch of cells rather than once per pair.

The filters produce no false negatives, and nothing is sampled or capped.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
)

from tiercast.llm.components import connected_components
from tiercast.llm.shingle_sets import build_shingle_sets
from tiercast.llm.word_arrays import expand_ranges
from tiercast.runtime import (
    Materializer,
    materialize,
    step_materializer,
    get_task_count,
)

# A node's load is its posting count plus this overhead, which also bounds the nodes per tile.
NODE_LOAD = 2**10
# Load of a batch of cells, in tiles, and the number of phrases it looks up at a time.
BATCH_TILES = 8
LOOKUPS = 2**20
# Build-side postings per list in the first wave, and the growth factor for each later wave.
FIRST_WAVE, WAVE_GROWTH = 4, 32


@dataclass(frozen=True)
class JoinSettings:
    """Texts match if the Jaccard index of their shingle sets is at least ``threshold``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A shingle has
    ``shingle_words`` words, and a shorter text is a single shingle. The other settings only affect
    partitioning, never the result: a phrase is rare if it occurs in at most ``rare_holders`` nodes,
    and the rest are split into ``n_fragments`` fragments, with a load of ``tile_load`` per tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    rare_holders: int = 8
    n_fragments: int = 4
    tile_load: int = 2**18

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_fragments, self.tile_load) < 1
            or self.n_fragments > 62
        ):
            raise ValueError("Expected sizes of at least 1, and at most 62 fragments")
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"Expected a threshold above 0 and at most 1, not {self.threshold}"
            )

    def is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check without rounding whether two sets' overlap and summed size meet the threshold."""
        ratio = Fraction(self.threshold).limit_denominator()
        return ratio.denominator * overlap >= ratio.numerator * (total_size - overlap)


class JaccardJoinResult(NamedTuple):
    """All matches, with identical sets deduplicated under their smallest ``doc_id`` (``set_id``).

    ``members`` has each row's ``doc_id``, ``n_shingles``, ``set_id`` and ``n_links``, the number
    of other rows it matches. ``links`` has one row per matching pair of distinct sets, with
    ``left_id``, ``right_id``, ``overlap`` and the ``jaccard`` index.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> JaccardJoinResult:
    """Find all matching pairs of sets. Output grows quadratically with a text's near-duplicates.

    A null, empty or blank text has no shingles and never matches. Duplicate rows are preserved
    and match each other. Null ids sort last. Other columns are dropped.
    """
    with step_materializer(documents.sparkSession, "jaccard") as store:
        index = _InvertedIndex(documents, settings, store)
        links = store(index.links(index.rare_pairs(), index.prefixes(), math.inf))
        for endpoint in "ab":
            node_info = index.nodes.select("node", struct("set_id", "copies"))
            links = links.join(node_info.toDF(endpoint, f"{endpoint}_set"), endpoint)
        links = store(links)

        neighbours = expr("stack(2, a, b_set.copies, b, a_set.copies) AS (node, n)")
        neighbours = links.select(neighbours).union(
            index.nodes.selectExpr("node", "copies - 1")
        )
        degrees = neighbours.groupBy("node").agg(F.sum("n").alias("n_links"))
        members = index.members(degrees, set_id=col("doc_id"), n_links=lit(0))
        pairs = links.selectExpr(
            "least(a_set.set_id, b_set.set_id) AS left_id",
            "if(left_id <=> a_set.set_id, b_set.set_id, a_set.set_id) AS right_id",
            "overlap",
            "overlap / (sizes - overlap) AS jaccard",
        )
        return JaccardJoinResult(
            materialize(members, "sets"), materialize(pairs, "links")
        )


def jaccard_components(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest reachable id).

    Components and edge cases are the same as in ``jaccard_join``, but a node probes a long posting
    list in growing waves and stops once it joins the list's largest component. Near-duplicates
    therefore take roughly linear time. Only a node just below the threshold with all of them is
    compared with all of them.
    """
    with step_materializer(documents.sparkSession, "jaccard") as store:
        index = _InvertedIndex(documents, settings, store)
        rare, postings = index.rare_pairs(), index.prefixes()
        roots = rare.select("a", "b").limit(0)
        for wave in count():
            links = index.links(rare, postings, wave)
            roots = connected_components(roots.union(links.select("a", "b")), store)
            rare, postings = rare.limit(0), _get_unresolved_posting_lists(
                postings, roots, wave, store
            )
            if postings.isEmpty():
                break
        grouped = _with_group_ids(index.nodes.select("node", "set_id"), roots)
        component_ids = store(
            grouped.groupBy("group").agg(F.min("set_id").alias("component_id"))
        )
        labels = grouped.join(component_ids, "group").select("node", "component_id")
        return materialize(
            index.members(labels, component_id=col("doc_id")), "components"
        )


class _InvertedIndex:
    """Inverted index of the distinct sets, by fragment. A *posting* is a (phrase, node) entry."""

    def __init__(
        self, documents: DataFrame, settings: JoinSettings, store: Materializer
    ) -> None:
        self.settings, self.store = settings, store
        self.n_tasks = get_task_count(documents.sparkSession)
        self.sets, partial_weights = build_shingle_sets(
            documents, settings.shingle_words, store
        )
        distinct_sets = self.sets.filter("size > 0").groupBy("digest", "size")
        distinct_sets = distinct_sets.agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("copies"),
            first("circles").alias("circles"),
        )
        self.nodes = store(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )

        phrases = partial_weights.groupBy("circle", "phrase").agg(
            F.sum("weight").alias("weight")
        )
        postings = self.nodes.select("node", "size", explode("circles").alias("circle"))
        postings = store(postings.join(phrases.hint("merge"), "circle").drop("circle"))
        shared = store(postings.groupBy("phrase").count().filter("count > 1"))
        self.postings = store(
            self._in_fragments(store(postings.join(shared.hint("merge"), "phrase")))
        )

    def members(self, labels: DataFrame, **defaults: Column) -> DataFrame:
        """Return one row per document with its node's ``labels``, or ``defaults`` if empty."""
        labelled = self.store(
            self.nodes.join(labels, "node").select("digest", *defaults)
        )
        docs = self.sets.selectExpr("doc_id", "size AS n_shingles", "digest")
        non_empty_docs = docs.filter("n_shingles > 0").join(
            labelled.hint("merge"), "digest"
        )
        empty_docs = docs.filter("n_shingles = 0").withColumns(defaults)
        return non_empty_docs.unionByName(empty_docs).drop("digest")

    def rare_pairs(self) -> DataFrame:
        """Return the candidate pairs from fragment 0, with their ``overlap`` in that fragment."""
        rare = self.postings.filter("fragment = 0").select("phrase", "weight", "set")
        joined = rare.join(
            rare.selectExpr("phrase", "set AS other").hint("merge"), "phrase"
        )
        pairs = joined.filter("set.node < other.node").select(
            "phrase", "weight", *self._pair()
        )
        pairs = pairs.groupBy(*pairs.columns[2:]).agg(
            F.min("phrase").alias("cell"), F.sum("weight").alias("overlap")
        )
        return pairs.filter(
            self.settings.is_enough(expr("overlap + bound"), col("sizes"))
        )

    def prefixes(self) -> DataFrame:
        """Return the postings outside fragment 0 that pass the prefix filter.

        A posting ``is_early`` if its set's suffix is long enough to match a set of the same size.
        In a matching pair, the smaller set is early at the first shared phrase. Early postings are
        ranked first when assigning a ``wave``.
        """
        suffix = col("rest")
        size = col("set.size")
        is_enough = self.settings.is_enough
        prefixes = self.postings.filter(
            (col("fragment") > 0) & is_enough(suffix, size + suffix)
        )
        prefixes = prefixes.withColumn("is_early", is_enough(suffix, 2 * size))
        list_sizes = prefixes.groupBy("phrase").agg(
            count_if("is_early").alias("n_early"),
            expr("count_if(NOT is_early) AS n_late"),
        )
        postings = prefixes.join(self.store(list_sizes.filter("n_early > 0")), "phrase")
        uniform = "(xxhash64(set.node, 'wave') / pow(2, 64) + 0.5)"
        rank = expr(f"if(is_early, n_early * {uniform}, n_early + n_late * {uniform})")
        wave = ceil(log(float(WAVE_GROWTH), greatest(rank / FIRST_WAVE, lit(1))))
        state_cols = ["is_early", wave.alias("wave"), lit(False).alias("is_settled")]
        return self.store(postings.select("phrase", "set", "rest", *state_cols))

    def links(
        self, rare_pairs: DataFrame, postings: DataFrame, wave: float
    ) -> DataFrame:
        """Return the matches among ``rare_pairs`` and pairs from ``postings`` up to ``wave``."""
        pairs = rare_pairs.unionByName(self._meetings(postings, wave))
        pairs = pairs.groupBy("a", "b", "sizes", "fragments", "loads").agg(
            F.min("cell").alias("cell"), F.max("overlap").alias("overlap")
        )
        pairs = self.store(pairs)
        partial_overlaps = self._partial_overlaps(pairs.filter("fragments > 0"))
        totals = pairs.unionByName(partial_overlaps, allowMissingColumns=True).groupBy(
            "a", "b"
        )
        totals = totals.agg(
            F.sum("overlap").alias("overlap"), F.max("sizes").alias("sizes")
        )
        return totals.filter(self.settings.is_enough(col("overlap"), col("sizes")))

    def _in_fragments(self, postings: DataFrame) -> DataFrame:
        """Add each posting's ``fragment`` and ``rest``, the inclusive suffix weight of its set.

        ``set`` holds node metadata. Nodes that share too few shingles to match any are pruned.
        """
        n_fragments = self.settings.n_fragments
        is_common = col("count") > self.settings.rare_holders
        keyed = postings.withColumn("place", col("count") + col("phrase") / 2.0**64)
        probabilities = [k / n_fragments for k in range(n_fragments)]
        pivots = keyed.filter(is_common).approxQuantile("place", probabilities, 0.01)[
            1:
        ]
        fragment = sum(
            ((col("place") > p).cast("int") for p in pivots), is_common.cast("int")
        )

        by_node = Window.partitionBy("node")
        suffix = by_node.orderBy(desc("count"), desc("phrase"))
        segments = [
            expr(f"sum(if(fragment = {k + 1}, weight, 0))") for k in range(n_fragments)
        ]
        node_info = struct(
            "node",
            "size",
            (count_if(is_common).over(by_node) + NODE_LOAD).alias("load"),
            array(*(weight.over(by_node) for weight in segments)).alias("segments"),
        )
        sums = {
            "shared": F.sum("weight").over(by_node),
            "rest": F.sum("weight").over(suffix),
        }
        annotated = keyed.withColumn("fragment", fragment).withColumns(
            {"set": node_info, **sums}
        )
        viable = annotated.filter(
            self.settings.is_enough(col("shared"), expr("size + shared"))
        )
        return viable.select("phrase", "weight", "fragment", "rest", "set")

    def _pair(self) -> list[Column]:
        """Return the columns that describe the candidate pair of ``set`` and ``other``.

        ``bound`` is an upper bound on their overlap outside fragment 0. ``fragments`` is a bitmask
        of the later fragments in which both have a segment.
        """
        indices = range(self.settings.n_fragments)
        bounds = [f"least(set.segments[{k}], other.segments[{k}])" for k in indices]
        bits = [f"if({bound} > 0, {2 << k}L, 0L)" for k, bound in enumerate(bounds)]
        return [
            expr("least(set.node, other.node) AS a"),
            expr("greatest(set.node, other.node) AS b"),
            expr("set.size + other.size AS sizes"),
            expr("set.load + other.load AS loads"),
            expr(f"{' + '.join(bounds)} AS bound"),
            expr(f"{' + '.join(bits)} AS fragments"),
        ]

    def _meetings(self, postings: DataFrame, wave: float) -> DataFrame:
        """Generate candidate pairs by joining unsettled postings to the postings up to ``wave``.

        Two postings that are both not early get different ``side`` values, so they never join.
        """
        sides = "explode(if(is_early, array(false, true), array(true))) AS side"
        probe = postings.filter("NOT is_settled").selectExpr(
            "*", "is_early AS side", "0 AS role"
        )
        build = postings.filter(col("wave") <= wave).selectExpr("*", sides, "1 AS role")
        loads = [expr(f"sum(if(role = {role}, set.load, 0))") for role in (0, 1)]
        n_tiles = array(*(ceil(load / self.settings.tile_load) for load in loads))
        grids = (
            probe.union(build).groupBy("phrase", "side").agg(n_tiles.alias("n_tiles"))
        )
        grids = self.store(grids.filter("array_min(n_tiles) > 0"))

        def assign_cells(df: DataFrame) -> DataFrame:
            tiled = df.join(grids, ["phrase", "side"]).selectExpr(
                "*",
                "pmod(xxhash64(set.node), n_tiles[role]) AS own",
                "explode(sequence(0, n_tiles[1 - role] - 1)) AS facing",
            )
            cell = "xxhash64(phrase, side, if(role = 0, array(own, facing), array(facing, own)))"
            keyed = tiled.selectExpr(f"{cell} AS cell", "set", "rest")
            return keyed.repartition(self.n_tasks, "cell")

        right = assign_cells(build).toDF("cell", "other", "other_rest")
        joined = (
            assign_cells(probe)
            .join(right.hint("merge"), "cell")
            .filter("set.node <> other.node")
        )
        pairs = joined.select(
            *self._pair(), "cell", least("rest", "other_rest").alias("rest")
        )
        candidates = pairs.filter(
            self.settings.is_enough(least("rest", "bound"), col("sizes"))
        )
        return candidates.drop("rest").withColumn("overlap", lit(0))

    def _partial_overlaps(self, pairs: DataFrame) -> DataFrame:
        """Compute the ``overlap`` per pair and fragment, excluding fragment 0."""
        nodes = pairs.select("cell", "loads", explode(array("a", "b")).alias("node"))
        nodes = self.store(
            nodes.groupBy("cell", "node").agg(F.min("loads").alias("loads"))
        )
        total_load = (nodes.agg(F.sum("loads")).first()[0] or 0) / 2
        n_batches = math.ceil(total_load / (BATCH_TILES * self.settings.tile_load))
        batch = pmod("cell", lit(max(n_batches, 1))).alias("batch")

        common = self.postings.filter("fragment > 0").groupBy("set.node", "fragment")
        segments = common.agg(
            expr("sort_array(collect_list((phrase, weight))) AS postings")
        )
        lookup = (
            nodes.select(batch, "node").distinct().join(segments.hint("merge"), "node")
        )
        shared = f"filter(sequence(1, {self.settings.n_fragments}), k -> bit_get(fragments, k) = 1)"
        probe = pairs.select(batch, "a", "b", expr(f"explode({shared}) AS fragment"))
        probe, lookup = (
            df.repartition(self.n_tasks, "batch", "fragment").groupBy(
                "batch", "fragment"
            )
            for df in (probe, lookup)
        )
        return probe.cogroup(lookup).applyInArrow(
            _count_overlaps, "a long, b long, overlap long"
        )


def _count_overlaps(pairs: pa.Table, segments: pa.Table) -> pa.Table:
    """Sum the weights of the phrases that each pair of nodes shares within ``segments``."""
    segments = segments.sort_by("node")
    postings = segments["postings"].combine_chunks()
    node_ids = np.repeat(
        segments["node"].to_numpy(), postings.value_lengths().to_numpy()
    )
    phrases, weights = (field.to_numpy() for field in postings.flatten().flatten())
    unique_phrases, phrase_ids = np.unique(phrases, return_inverse=True)
    keys = np.searchsorted(node_ids, node_ids) * len(unique_phrases) + phrase_ids

    pair_ids = np.array([pairs["a"].to_numpy(), pairs["b"].to_numpy()])
    starts = np.searchsorted(node_ids, pair_ids)
    lengths, other_lengths = np.searchsorted(node_ids, pair_ids, side="right") - starts
    lengths *= other_lengths > 0
    overlaps = np.zeros(len(pairs), np.int64)
    for chunk in np.array_split(np.arange(len(pairs)), lengths.sum() // LOOKUPS + 1):
        pair_idx, posting_idx = expand_ranges(starts[0, chunk], lengths[chunk])
        probe_keys = (
            starts[1, chunk][pair_idx] * len(unique_phrases) + phrase_ids[posting_idx]
        )
        is_shared = (
            keys.take(np.searchsorted(keys, probe_keys), mode="clip") == probe_keys
        )
        overlaps[chunk] = np.bincount(
            pair_idx, weights[posting_idx] * is_shared, len(chunk)
        )
    return pa.table({"a": pair_ids[0], "b": pair_ids[1], "overlap": overlaps}).filter(
        overlaps > 0
    )


def _get_unresolved_posting_lists(
    postings: DataFrame, roots: DataFrame, wave: int, store: Materializer
) -> DataFrame:
    """Keep lists with multiple components and waves left, marking the largest component settled."""
    grouped = _with_group_ids(postings.withColumn("node", col("set.node")), roots)
    group_stats = grouped.groupBy("phrase", "group").agg(
        F.count("*").alias("n"), F.max("wave")
    )
    phrase_stats = group_stats.groupBy("phrase").agg(
        max_by("group", "n").alias("largest"),
        ((F.count("*") > 1) & (F.max("max(wave)") > wave)).alias("is_open"),
    )
    pending = grouped.join(store(phrase_stats.filter("is_open")), "phrase")
    return store(
        pending.withColumn("is_settled", expr("group = largest")).select(
            *postings.columns
        )
    )


def _with_group_ids(df: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = df.join(roots, "node", "left")
    return with_roots.withColumn("group", coalesce("root", "node")).drop("root")
