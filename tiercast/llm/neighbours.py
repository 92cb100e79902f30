"""Maximum inner product search by collision counting (Huang, Feng, Zhang, Fang and Ng, 2015).

An index holds one sorted array per random projection. A vector *collides* with a query in a
projection if it lies in a window centred on the query. Vectors that collide in enough projections
are scored exactly. Widening the windows replaces rehashing at a larger radius (virtual rehashing),
and a search ends once its radius covers the k-th neighbour.

All vectors are indexed in blocks of bounded size, and every query block is searched against every
index block. Cost therefore scales with queries times vectors, but few pairs are scored exactly.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tiercast.runtime import get_task_count

# Windows grow by whole pages of a sorted array, so a vector's position fits in one byte.
PAGES = 255
# Half-width of a window, as a multiple of the search radius.
WINDOW_RADIUS_FACTOR = 1.6
# Query batch size, chosen so that the collision counts fit in the CPU cache.
QUERIES_PER_PASS = 32
MIN_RADIUS = 1 / 16


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for nearest-neighbour search.

    ``miss_rate`` is the approximate probability that a vector within the search radius misses the
    collision threshold. More ``projections`` (up to 255) leave fewer false positives to verify.
    """

    k: int = 20
    projections: int = 128
    miss_rate: float = 0.05
    vectors_per_block: int = 16_384
    queries_per_block: int = 4_096
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.vectors_per_block, self.queries_per_block) < 1:
            raise ValueError("k and the block sizes must be at least 1")
        if not 1 <= self.projections <= 255 or not 0 < self.miss_rate < 1:
            raise ValueError(
                "Expected 1 to 255 projections and a miss rate between 0 and 1"
            )

    def threshold(self, n_dimensions: int) -> int:
        """Return the minimum collision count for a vector to become a candidate."""
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(WINDOW_RADIUS_FACTOR) - 1
        # Projections onto a full orthogonal basis have a fixed norm, reducing the count's variance.
        n_in_full_bases = self.projections - self.projections % n_dimensions
        variance_reduction = (
            n_in_full_bases
            * 2
            * (WINDOW_RADIUS_FACTOR * normal.pdf(WINDOW_RADIUS_FACTOR)) ** 2
        )
        stddev = math.sqrt(
            self.projections * collision_prob * (1 - collision_prob)
            - variance_reduction
        )
        min_collisions = (
            self.projections * collision_prob + normal.inv_cdf(self.miss_rate) * stddev
        )
        return min(max(1, math.floor(min_collisions)), self.projections)


class CollisionIndex:
    """Collision-counting index over one block of vectors.

    Vectors are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate.
    The nearest vectors to a unit query are then those with the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, settings: SearchSettings) -> None:
        self.threshold = settings.threshold(vectors.shape[1] + 1)
        scaled = vectors / np.abs(vectors).max()
        self.scaled = scaled / np.linalg.norm(scaled, axis=1).max()
        extra_coordinate = np.sqrt(
            np.maximum(0, 1 - np.square(self.scaled).sum(axis=1))
        )
        self.directions = _random_projections(vectors.shape[1] + 1, settings)

        projected = self.directions @ np.column_stack([self.scaled, extra_coordinate]).T
        order = np.argsort(projected, axis=1)
        self.sorted_arrays = np.take_along_axis(projected, order, axis=1)
        self.page_size = math.ceil(len(vectors) / PAGES)
        self.pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(
            self.pages, order, np.arange(len(vectors)) // self.page_size, axis=1
        )

    def search(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """Return the indices of each query's ``k`` nearest vectors, including ties."""
        unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
        k = min(k, len(self.scaled))
        # Estimate a typical radius from the first batch so the remaining queries skip smaller ones.
        first_results, radii = self._expand(
            unit_queries[:QUERIES_PER_PASS], k, MIN_RADIUS
        )
        remaining_results, _ = self._expand(
            unit_queries[QUERIES_PER_PASS:], k, np.quantile(radii, 0.75)
        )
        return first_results + remaining_results

    def _expand(
        self, unit_queries: np.ndarray, k: int, radius: float
    ) -> tuple[list, np.ndarray]:
        """Widen each query's windows from ``radius`` and return the neighbours and final radii."""
        centres = self.directions[:, :-1] @ unit_queries.T
        nearest = [np.empty(0, np.intp)] * len(unit_queries)
        radii = np.full(len(unit_queries), radius)
        active = np.arange(len(unit_queries))
        while len(active):
            unfinished = []
            for query_idx, counts in zip(
                active, self._collisions(centres[:, active], radii[active])
            ):
                candidates = np.flatnonzero(counts >= self.threshold)
                if len(candidates) < k:
                    # Counts grow no faster than the radius, so this step cannot overshoot by much.
                    kth_count = max(1, int(np.partition(counts, -k)[-k]))
                    radius = radii[query_idx] * min(4, 1.2 * self.threshold / kth_count)
                else:
                    products = (
                        self.scaled.take(candidates, axis=0) @ unit_queries[query_idx]
                    )
                    kth_product = np.partition(products, -k)[-k]
                    nearest[query_idx] = candidates[products >= kth_product - 1e-12]
                    radius = math.sqrt(max(0, 2 - 2 * kth_product))
                if radius > radii[query_idx] * (1 + 1e-9):
                    radii[query_idx] = radius
                    unfinished.append(query_idx)
            active = np.array(unfinished, np.intp)
        return nearest, radii

    def _collisions(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each query, yield every vector's collision count across all projections."""
        half_widths = WINDOW_RADIUS_FACTOR * radii
        bounds = [
            np.searchsorted(a, [c - half_widths, c + half_widths])
            for a, c in zip(self.sorted_arrays, centres)
        ]
        low, high = np.stack(bounds, axis=1)
        first_pages = (low // self.page_size).astype(np.uint8)
        n_pages = (-(-high // self.page_size) - first_pages).astype(np.uint8)

        for start in range(0, len(radii), QUERIES_PER_PASS):
            batch = slice(start, start + QUERIES_PER_PASS)
            counts = np.zeros((len(radii[batch]), len(self.scaled)), np.uint8)
            for pages, first, n in zip(
                self.pages, first_pages[:, batch], n_pages[:, batch]
            ):
                # Pages before the window wrap around to large uint8 values and are excluded.
                counts += (pages - first[:, None] < n[:, None]).view(np.uint8)
            yield from counts


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return each query's ``k`` neighbours: ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``. Neighbours are ranked by descending
    inner product, then by id, and exclude the query's own id. Rows are ignored if the id is null or
    the vector is null, zero or has non-finite values. Only vectors of the same dimension are
    compared. Rows that share an id are deduplicated to the lexicographically greatest vector.
    """
    n_query_blocks = max(1, math.ceil(queries.count() / settings.queries_per_block))
    n_index_blocks = max(1, math.ceil(vectors.count() / settings.vectors_per_block))
    n_partitions = min(
        n_query_blocks * n_index_blocks, get_task_count(vectors.sparkSession)
    )

    def group_by_block_pair(
        rows: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
    ) -> GroupedData:
        bucketed = _filter_valid_vectors(rows).withColumn(
            block_col, pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
        )
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), lit(n_other - 1)))
        )
        group_keys = ["length", "query_block", "index_block"]
        return replicated.repartition(n_partitions, *group_keys).groupBy(*group_keys)

    def search(query_rows: pa.Table, vector_rows: pa.Table) -> pa.Table:
        return _search_block_pair(query_rows, vector_rows, settings)

    query_groups = group_by_block_pair(
        queries, "query_block", n_query_blocks, "index_block", n_index_blocks
    )
    index_groups = group_by_block_pair(
        vectors, "index_block", n_index_blocks, "query_block", n_query_blocks
    )
    candidates = query_groups.cogroup(index_groups).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= settings.k)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    valid = typed.filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    deduplicated = valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return deduplicated.select(
        col("vec_id").alias("vec_id"), "embedding", size("embedding").alias("length")
    )


def _random_projections(n_dimensions: int, settings: SearchSettings) -> np.ndarray:
    """Generate random directions in orthogonal sets, scaled to preserve distances on average."""
    rng = np.random.default_rng(settings.seed)
    set_size = min(n_dimensions, settings.projections)
    orthogonal_sets = [
        np.linalg.qr(rng.standard_normal((n_dimensions, set_size))).Q.T
        for _ in range(math.ceil(settings.projections / set_size))
    ]
    return np.concatenate(orthogonal_sets)[: settings.projections] * math.sqrt(
        n_dimensions
    )


def _search_block_pair(
    query_rows: pa.Table, vector_rows: pa.Table, settings: SearchSettings
) -> pa.Table:
    """Return the top-k matches in one vector block for each query in one query block."""
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(query_rows) and len(vector_rows):
        (query_ids, queries), (ids, vectors) = _to_numpy(query_rows), _to_numpy(
            vector_rows
        )
        # Request one extra neighbour, since the results may include the query itself.
        nearest = CollisionIndex(vectors, settings).search(queries, settings.k + 1)
        for query_id, query, indices in zip(query_ids.tolist(), queries, nearest):
            indices = indices[ids[indices] != query_id]
            scores = (vectors[indices] * query).sum(axis=1)
            top_k = np.lexsort((ids[indices], -scores))[: settings.k]
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += ids[indices[top_k]].tolist()
            results["score"] += scores[top_k].tolist()
    return pa.table(
        results, pa.schema(zip(results, [pa.int64(), pa.int64(), pa.float64()]))
    )


def _to_numpy(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, so that task retries are deterministic."""
    rows = rows.sort_by("vec_id")
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.reshape(len(rows), -1)
