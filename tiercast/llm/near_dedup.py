"""Near-duplicate detection using bottom-k MinHash sketches.

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is added to the posting lists of its rarest sketch values (prefix filtering). Enough
   values are indexed to find every similar node without the long lists of common shingles.
3. Nodes in a large posting list are grouped into *blocks* of bounded size; every other node is its
   own block. A node *probes* each block it shares a list with, so a group is never expanded into
   one row per pair. In column names, ``visitor`` is the probing node and ``host`` a block member.
4. Each task compares a block with a bounded batch of its probes. Candidate pairs are filtered by
   the sketch of their union, then verified by the exact Jaccard index of their full sets.
5. In a list with very many blocks, only one block is probed at first, which connects a huge group
   of near-duplicates in linear time. Only the nodes outside that group then probe all blocks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    inline,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
    to_json,
)

from tiercast.llm.bottom_k import Similarity
from tiercast.llm.columns import (
    document_key,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from tiercast.llm.components import connected_components
from tiercast.runtime import (
    Materializer,
    materialize,
    step_materializer,
    get_task_count,
)

# Posting lists with more nodes than this are grouped into blocks.
LARGE_POSTING_LIST_SIZE = 8
# Target number of shingles and sketch values per block, or per batch of its probes.
BLOCK_WEIGHT = 300_000
# A posting list is huge if the nodes outside its largest group would fill more blocks than this.
HUGE_LIST_BLOCKS = 16


def label_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and a ``kept`` flag to each row.

    The component id is the smallest id reachable through similar texts, and rows with that id are
    marked as kept. Null ids sort last. A row without words forms its own component.
    """
    return restore_columns(
        _with_representatives(documents, similarity),
        documents,
        n_shingles=col("size"),
        component_id=col("leader.doc_id"),
        kept=expr("key.doc_id <=> leader.doc_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return exactly one unmodified row per component: the one with the smallest id."""
    representatives = _with_representatives(documents, similarity).filter(
        "key = leader"
    )
    dedup_window = Window.partitionBy("key").orderBy(
        to_json(struct(*representatives.columns))
    )
    numbered = representatives.withColumn("copy", row_number().over(dedup_window))
    return restore_columns(numbered.filter("copy = 1"), documents)


def _with_representatives(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return stashed rows with their ``key``, shingle set ``size`` and group's smallest key."""
    texts = documents.select(document_key().alias("key"), text_or_empty().alias("text"))
    with step_materializer(documents.sparkSession, "minhash") as store:
        summaries = texts.select("key", similarity.summary(col("text")).alias("set"))
        summaries = store(summaries.select("key", "set.*"))
        shingle_sets = summaries.filter("size > 0").groupBy("digest", "size", "bitmap")
        shingle_sets = shingle_sets.agg(
            F.min("key").alias("key"), first("sketch").alias("sketch")
        )
        nodes = store(shingle_sets.withColumn("node", monotonically_increasing_id()))

        roots = _ComponentSearch(nodes, texts, similarity, store).roots()
        grouped = _with_group_ids(nodes.select("node", "digest", "key"), roots)
        min_keys = store(grouped.groupBy("group").agg(F.min("key").alias("leader")))
        digest_lookup = grouped.join(min_keys, "group").select("digest", "leader")
        members = (
            summaries.select("key", "size", "digest")
            .distinct()
            .join(digest_lookup, "digest", "left")
        )
        representatives = members.select(
            "key", "size", coalesce("leader", "key").alias("leader")
        )
        representatives = materialize(representatives, "near-duplicates")
    return stash_columns(documents, key=document_key()).join(representatives, "key")


@dataclass(frozen=True)
class _ComponentSearch:
    """Finds connected components of similar nodes.

    A *posting* is a node's entry in the posting list of a sketch ``value``.
    """

    nodes: DataFrame
    texts: DataFrame
    similarity: Similarity
    store: Materializer

    def roots(self) -> DataFrame:
        """Return the component ``root`` of each ``node`` that is connected to a smaller node."""
        postings = self.store(self._with_blocks(self.store(self._postings())))
        roots = self.nodes.selectExpr("node", "node AS root").limit(0)
        previous_weight = math.inf
        while (
            0 < (weight := self._weight_in_huge_lists(postings)) <= previous_weight / 2
        ):
            pivots = _select_block_pivots(postings.filter("is_huge"))
            largest_blocks = pivots.groupBy("value").agg(
                max_by(struct("*"), "n_hosts").alias("one")
            )
            roots = self._grow(
                roots, postings, self.store(largest_blocks.select("one.*"))
            )
            postings = self.store(self._settle(postings, roots))
            previous_weight = weight
        return self._grow(roots, postings, _select_block_pivots(postings))

    def _weight(self) -> Column:
        return col("size") + self.similarity.sketch_size

    def _weight_in_huge_lists(self, postings: DataFrame) -> int:
        pending = postings.filter("is_huge AND NOT is_settled")
        return pending.agg(F.sum(self._weight())).first()[0] or 0

    def _postings(self) -> DataFrame:
        """Return each node's postings, skipping its most frequent sketch values.

        The skipped values are too few to reach the similarity threshold on their own. ``depth``
        is the value's rank within the node, by descending frequency.
        """
        values = self.nodes.select("node", explode("sketch").alias("value"))
        shared_values = self.store(values.groupBy("value").count().filter("count > 1"))
        depth = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), "value")
        )
        ranked = values.join(shared_values, "value").select(
            "node", "value", depth.alias("depth")
        )
        postings = ranked.join(self.nodes.select("node", "size", "bitmap"), "node")
        return postings.filter(
            col("depth") >= self.similarity.least_overlap(col("size"))
        )

    def _with_blocks(self, postings: DataFrame) -> DataFrame:
        """Assign each node a ``block`` in its longest list, which near-duplicates tend to share."""
        list_stats = postings.groupBy("value").agg(
            count("*").alias("length"), _n_parts(self._weight()).alias("n_blocks")
        )
        with_stats = postings.join(self.store(list_stats.filter("length > 1")), "value")
        longest_list = F.max(struct("length", "value", "n_blocks")).over(
            Window.partitionBy("node")
        )
        shared_block = "xxhash64(home.value, pmod(xxhash64(node), home.n_blocks))"
        return with_stats.withColumn("home", longest_list).selectExpr(
            *postings.columns,
            f"if(home.length > {LARGE_POSTING_LIST_SIZE}, {shared_block}, node) AS block",
            f"length > {LARGE_POSTING_LIST_SIZE} AND n_blocks > {HUGE_LIST_BLOCKS} AS is_huge",
            "false AS is_settled",
        )

    def _settle(self, postings: DataFrame, roots: DataFrame) -> DataFrame:
        """Mark each list's largest group as settled, since its nodes need not probe each other."""
        grouped = _with_group_ids(postings, roots)
        group_weights = grouped.groupBy("value", "group").agg(
            F.sum(self._weight()).alias("weight")
        )
        remaining_weight = F.sum("weight") - F.max("weight")
        list_stats = group_weights.groupBy("value").agg(
            max_by("group", "weight").alias("largest"),
            (remaining_weight > HUGE_LIST_BLOCKS * BLOCK_WEIGHT).alias("is_huge"),
        )
        with_stats = grouped.drop("is_huge").join(self.store(list_stats), "value")
        return with_stats.withColumn("is_settled", expr("group = largest")).select(
            *postings.columns
        )

    def _grow(
        self, roots: DataFrame, postings: DataFrame, pivots: DataFrame
    ) -> DataFrame:
        """Return the roots after unsettled nodes probe the blocks of ``pivots`` in their lists."""
        probe_postings = postings.filter("NOT is_settled").select(
            "value", _posting().alias("visitor")
        )
        # Avoid comparing two unsettled nodes in both directions.
        should_probe = expr("any_settled OR visitor.block <= block")
        may_match = (col("n_hosts") > 1) | (
            expr("visitor.node <> host.node")
            & self.similarity.may_be_similar(col("visitor"), col("host"))
        )
        candidates = probe_postings.join(pivots, "value").filter(
            should_probe & may_match
        )
        probes = self.store(
            candidates.select("block", "visitor.node", "visitor.size").distinct()
        )

        batches = self._batches(probes, postings.select("block", "node").distinct())
        similarity = self.similarity
        edges = batches.groupBy("block", "batch").applyInArrow(
            lambda rows: similarity.link(rows), "node long, root long"
        )
        return connected_components(roots.union(edges), self.store)

    def _batches(self, probes: DataFrame, members: DataFrame) -> DataFrame:
        """Build the input to ``link``: each ``batch`` of a block's probes, plus its members."""
        batch_counts = self.store(
            probes.groupBy("block").agg(_n_parts(self._weight()).alias("n"))
        )
        probe_rows = probes.join(batch_counts, "block").selectExpr(
            "node",
            "block",
            "pmod(xxhash64(block, node), n) AS batch",
            "false AS is_host",
        )
        member_rows = members.join(batch_counts, "block").selectExpr(
            "node", "block", "explode(sequence(0, n - 1)) AS batch", "true AS is_host"
        )
        role = struct("block", "batch", "is_host")
        roles = (
            probe_rows.union(member_rows)
            .groupBy("node")
            .agg(collect_list(role).alias("roles"))
        )
        nodes_with_text = (
            roles.join(self.nodes, "node")
            .join(self.texts, "key")
            .dropDuplicates(["node"])
        )
        rows = nodes_with_text.select(
            inline("roles"),
            "node",
            "sketch",
            self.similarity.slack(col("size")).alias("slack"),
            col("text").cast("binary"),
        )
        return rows.repartition(get_task_count(rows.sparkSession), "block", "batch")


def _with_group_ids(rows: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = rows.join(roots, "node", "left")
    return with_roots.withColumn("group", coalesce("root", "node")).drop("root")


def _n_parts(weight: Column) -> Column:
    return ceil(F.sum(weight) / BLOCK_WEIGHT)


def _posting() -> Column:
    return struct("node", "block", "size", "bitmap", "depth")


def _select_block_pivots(postings: DataFrame) -> DataFrame:
    """Return a pivot posting (``host``) and the posting count (``n_hosts``) per list and block."""
    return postings.groupBy("value", "block").agg(
        count("*").alias("n_hosts"),
        first(_posting()).alias("host"),
        F.max("is_settled").alias("any_settled"),
    )
