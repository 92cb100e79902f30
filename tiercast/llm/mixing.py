"""Mix sources by target weight into shards that are each a representative sample of the mix.

Each source becomes a *stream*: its documents in pseudo-random order, repeated until its target is
reached. The stream is split into blocks of equal word count, and the number of blocks is the
source's quota. A splitting tree recursively bisects the shard range and divides the quotas between
the halves with a multivariate hypergeometric draw, equivalent to a global shuffle of the blocks.
Each shard then takes its share of every source's permuted blocks and shuffles its own documents.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    floor,
    inline_outer,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tiercast.llm.columns import restore_columns, stash_columns, word_count
from tiercast.llm.permutation import permute
from tiercast.runtime import collect_bounded, materialize

MAX_SOURCES = 100_000
# NumPy's hypergeometric sampler needs fewer than a billion items; block size grows to stay below.
MAX_BLOCKS = 500_000_000
# Each stream is sorted in this many independent buckets to spread a large source over many tasks.
STREAM_BUCKETS = 16_384

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixSettings:
    """Configuration for source mixing.

    ``weights`` maps sources to weights, with missing sources defaulting to 0. It may also be a
    function that takes the sorted list of sources (nulls last). The mix targets ``scale`` times
    the input word count, but no document appears more than ``max_epochs`` times.
    """

    weights: Weights
    scale: float = 1.0
    max_epochs: int = 1
    words_per_shard: int = 2**20
    words_per_block: int = 2**10
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.max_epochs, self.words_per_shard, self.words_per_block) < 1:
            raise ValueError("Epochs, shard size and block size must be at least 1")
        if self.scale < 0 or self.seed < 0:
            raise ValueError("The scale and the seed must not be negative")

    def weights_of(self, sources: list[Source]) -> list[float]:
        """Return the weight of each source."""
        if callable(self.weights):
            return list(self.weights(sources))
        return [self.weights.get(source, 0.0) for source in sources]


@dataclass(frozen=True)
class SplittingTree:
    """Assigns each source's draws to shards.

    A node's split is determined by the seed and its shard range, so any task can traverse just the
    branches it needs and the tree is never materialized.
    """

    quotas: tuple[int, ...]
    n_shards: int
    seed: int

    def shards(self, sources: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Return the shard of each draw, where a draw is an index in its source's [0, quota)."""
        return self._descend(
            0, self.n_shards, np.array(self.quotas, np.int64), sources, draws
        )

    def _descend(
        self,
        low: int,
        high: int,
        quotas: np.ndarray,
        sources: np.ndarray,
        draws: np.ndarray,
    ) -> np.ndarray:
        shards = np.full(len(draws), low, np.int32)
        if high - low == 1 or not len(draws):
            return shards
        middle = (low + high) // 2
        n_left = int(quotas.sum()) * (middle - low) // (high - low)
        rng = np.random.default_rng([self.seed, low, high])
        left_quotas = rng.multivariate_hypergeometric(quotas, n_left)
        right_draws = draws - left_quotas[sources]
        is_left = right_draws < 0
        shards[is_left] = self._descend(
            low, middle, left_quotas, sources[is_left], draws[is_left]
        )
        shards[~is_left] = self._descend(
            middle, high, quotas - left_quotas, sources[~is_left], right_draws[~is_left]
        )
        return shards


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[float], total: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other entries."""
    if any(not 0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative")
    targets = [0.0] * len(weights)
    positive_indices = [i for i, weight in enumerate(weights) if weight > 0]
    remaining_weight = math.fsum(weights)
    for i in sorted(positive_indices, key=lambda i: caps[i] / weights[i]):
        targets[i] = float(
            min(caps[i], total * weights[i] / max(remaining_weight, weights[i]))
        )
        total -= targets[i]
        remaining_weight -= weights[i]
    return targets


def plan_mix(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Add ``size`` (in words), ``source_size``, ``target`` and ``copies`` columns.

    ``copies`` lists the ``epoch``, ``shard`` and sort ``order`` of each sampled copy of the row.
    Documents are never split, so a source can miss its target by up to half a document. A null
    ``source`` is treated as a separate source, rows without words are never sampled, and duplicate
    rows are counted individually. The result depends only on the rows and the settings.
    """
    shuffle_key = xxhash64(lit(settings.seed), "doc_id", "text")
    rows = stash_columns(
        documents, source=col("source"), size=word_count(), ticket=shuffle_key
    )
    rows = rows.withColumn("bucket", pmod("ticket", lit(STREAM_BUCKETS)))
    buckets = materialize(
        rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix"
    )
    sources, tree, block_words = _plan_sources(buckets, settings)

    streams = _with_stream_offsets(rows, buckets, sources)
    # Spark cannot pass an expression with lambdas to a Python UDF; explode makes it a plain column.
    with_draws = streams.withColumn(
        "draws", explode(array(_sample_copies(settings, block_words)))
    )

    def assign_shards(source_indices: pa.Array, draws: pa.Array) -> pa.Array:
        counts = draws.value_lengths().to_numpy()
        shards = tree.shards(
            np.repeat(source_indices.to_numpy(), counts), draws.flatten().to_numpy()
        )
        return pa.ListArray.from_arrays(
            np.append(0, counts.cumsum()).astype(np.int32), shards
        )

    with_shards = with_draws.withColumn(
        "shards", arrow_udf(assign_shards, "array<int>")("number", "draws")
    )
    copies = expr(
        "transform(shards, (shard, epoch) ->"
        " named_struct('epoch', epoch, 'shard', shard, 'order', xxhash64(ticket, epoch)))"
    )
    size_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return restore_columns(with_shards, documents, **size_columns, copies=copies)


def mix_sources(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per copy sampled by ``plan_mix``, with its ``epoch`` and ``shard``.

    Each shard's rows are contiguous within one partition, in shuffled order, ready to be written.
    """
    rows = stash_columns(
        documents, **{name: col(name) for name in ("doc_id", "text", "source")}
    )
    # With a non-outer generator, Spark would filter on the array first and traverse the tree twice.
    copies = (
        plan_mix(rows, settings)
        .select("*", inline_outer("copies"))
        .dropna(subset="shard")
    )
    shuffled = copies.repartition("shard").sortWithinPartitions("shard", "order")
    return restore_columns(shuffled, documents, epoch=col("epoch"), shard=col("shard"))


def _plan_sources(
    buckets: DataFrame, settings: MixSettings
) -> tuple[DataFrame, SplittingTree, int]:
    """Return per-source targets and quotas, the splitting tree, and the block size in words."""
    totals = buckets.groupBy("source").agg(F.sum("words"))
    sizes = dict(collect_bounded(totals, MAX_SOURCES, "sources"))
    names = sorted(sizes, key=lambda name: (name is None, name))
    caps = [settings.max_epochs * sizes[name] for name in names]
    targets = allocate_capped_targets(
        settings.weights_of(names), caps, settings.scale * sum(sizes.values())
    )

    block_words = max(settings.words_per_block, math.ceil(sum(targets) / MAX_BLOCKS))
    quotas = tuple(math.ceil(target / block_words) for target in targets)
    n_shards = max(1, math.ceil(sum(targets) / settings.words_per_shard))
    table = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "number": pa.array(range(len(names)), pa.int32()),
            "source_size": pa.array([sizes[name] for name in names], pa.int64()),
            "target": pa.array(targets, pa.float64()),
            "quota": pa.array(quotas, pa.int64()),
        }
    )
    sources = broadcast(buckets.sparkSession.createDataFrame(table))
    return sources, SplittingTree(quotas, n_shards, settings.seed), block_words


def _with_stream_offsets(
    rows: DataFrame, buckets: DataFrame, sources: DataFrame
) -> DataFrame:
    """Join the source plan and add each row's ``offset`` in words within the first epoch."""
    join_condition = expr("source <=> name")
    source_window = Window.partitionBy("number").orderBy("bucket")
    start = F.sum("words").over(source_window) - col("words")
    bucket_starts = buckets.join(sources, join_condition).select(
        "number", "bucket", start.alias("start")
    )

    bucket_window = Window.partitionBy("number", "bucket").orderBy("ticket")
    cumulative_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    offset = col("start") + F.sum("size").over(cumulative_window) - col("size")
    joined = rows.join(sources, join_condition).join(
        bucket_starts, ["number", "bucket"]
    )
    return joined.withColumn("offset", offset)


def _sample_copies(settings: MixSettings, block_words: int) -> Column:
    """Return the permuted block index of each copy whose midpoint is below the source's target."""
    epochs = sequence(lit(0), lit(settings.max_epochs - 1))
    first_midpoint = col("offset") + col("size") / 2
    midpoints = transform(
        epochs, lambda epoch: epoch * col("source_size") + first_midpoint
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    key = xxhash64(lit(settings.seed), "number")
    return transform(
        sampled, lambda m: permute(floor(m / block_words), col("quota"), key)
    )
