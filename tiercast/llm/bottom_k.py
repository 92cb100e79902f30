"""Word shingling, bottom-k sketches, and sketch-based filters for Jaccard similarity."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count, ceil, greatest, least, lit, sqrt

# Number of 64-bit words in a sketch's bitmap. Each hash in the sketch toggles one bit.
BITMAP_WORDS = 4
# Growth factor for the number of candidates verified per batch.
VERIFY_GROWTH = 16


class EncodedShingleSets:
    """A task's shingle sets, encoded as integer arrays for vectorized one-to-many comparison.

    Each row's set is built lazily and cached. Shingles are dictionary-encoded rather than hashed,
    so all overlaps are exact.
    """

    def __init__(self, get_shingles: Callable[[int], set[bytes]]) -> None:
        ids = self.numbers = defaultdict(count().__next__)
        self.members = cache(
            lambda row: np.fromiter(map(ids.__getitem__, get_shingles(row)), int)
        )
        self.marks = np.zeros(0, bool)

    def overlaps(self, row: int, other_rows: list[int]) -> np.ndarray:
        """Return the intersection and union sizes with ``other_rows``. Sets must be non-empty."""
        row_set = self.members(row)
        other_sets = [*map(self.members, other_rows)]
        sizes = np.fromiter(map(len, other_sets), int)
        if len(self.marks) < len(self.numbers):
            self.marks = np.zeros(2 * len(self.numbers), bool)
        self.marks[row_set] = True
        is_shared = self.marks.take(np.concatenate(other_sets))
        self.marks[row_set] = False
        intersection = np.add.reduceat(
            is_shared, sizes.cumsum() - sizes, dtype=np.int32
        )
        return np.array([intersection, len(row_set) + sizes - intersection])


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their shingle sets is at least ``threshold``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words never matches.

    A sketch keeps the ``sketch_size`` smallest values of one hash function, making it a random
    sample of its set. Sketch filters tolerate ``sigmas`` standard deviations of sampling error.
    The default gives a few false negatives per million pairs right at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 128
    sigmas: float = 5.0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Expected sizes of at least 1 and a threshold above 0 and at most 1"
            )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct shingles of a UTF-8 text."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[k:] for k in range(width)))))

    def summary(self, text: Column) -> Column:
        """Return a struct of the shingle set's ``size``, ``digest``, ``sketch`` and ``bitmap``."""

        def summarize_batch(texts: pa.Array) -> pa.Array:
            sizes, digests, *arrays = zip(
                *(self._summarize(text.as_py()) for text in texts)
            )
            columns = [
                sizes,
                digests,
                *(pa.array(rows, pa.list_(pa.int64())) for rows in arrays),
            ]
            return pa.StructArray.from_arrays(
                columns, ["size", "digest", "sketch", "bitmap"]
            )

        schema = "size long, digest binary, sketch array<long>, bitmap array<long>"
        return arrow_udf(summarize_batch, schema)(text.cast("binary"))

    def slack(self, size: Column) -> Column:
        """Return the tolerated shortfall of shared hashes in a similar pair's union sketch."""
        return self._slack(lit(self.threshold), size / self.threshold)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of hashes a set's sketch shares with any similar set's."""
        return self.threshold * self._kept(size) - self.slack(size)

    def may_be_similar(self, a: Column, b: Column) -> Column:
        """Check whether two sets can be similar, given their ``size``, ``bitmap`` and ``depth``.

        ``depth`` is the number of hashes remaining in a sketch, starting at the rarest shared one.
        """
        sizes = a["size"], b["size"]
        shared = self.threshold / (1 + self.threshold) * sum(sizes)
        overlap = least(
            *(self._kept(n) * shared / n - self._slack(shared / n, n) for n in sizes)
        )
        hamming_distance = sum(
            bit_count(a["bitmap"][k].bitwiseXOR(b["bitmap"][k]))
            for k in range(BITMAP_WORDS)
        )
        return (
            (least(*sizes) >= shared - 1e-6)
            & (least(a["depth"], b["depth"]) >= overlap)
            & (hamming_distance <= sum(map(self._kept, sizes)) - 2 * overlap)
        )

    def link(self, rows: pa.Table) -> pa.Table:
        """Cluster each probe (non-host) row with the host rows that it is similar to.

        Each row has ``node``, ``is_host``, ``sketch``, ``slack`` and a binary ``text``.
        The result maps each linked ``node`` to the ``root`` of its cluster. Nodes already in the
        same cluster are not compared. A probe verifies its best candidate first, which is enough
        for a cluster of near-duplicates, then the rest in exponentially growing batches.
        """
        nodes, labels = np.unique(rows["node"].to_numpy(), return_inverse=True)
        initial_labels = labels.copy()
        texts = rows["text"].to_pylist()
        sets = EncodedShingleSets(lambda row: self.shingles(texts[row]))
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        for probe, candidates in self._likely_hosts(rows, labels):
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                # Use Python integers so that the products cannot overflow.
                intersection, union = sets.overlaps(probe, batch.tolist()).astype(
                    object
                )
                matches = batch[denominator * intersection >= numerator * union]
                if len(matches):
                    is_merged = np.zeros(len(nodes), bool)
                    is_merged[labels[matches]] = is_merged[labels[probe]] = True
                    labels[is_merged[labels]] = is_merged.argmax()
                    candidates = candidates[labels[candidates] != labels[probe]]
                batch_size *= VERIFY_GROWTH
        changed = labels != initial_labels
        return pa.table(
            {"node": nodes[initial_labels[changed]], "root": nodes[labels[changed]]}
        )

    def _likely_hosts(
        self, rows: pa.Table, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe with other clusters' hosts that pass the sketch filter, best first."""
        sketches = rows["sketch"].combine_chunks()
        lengths = sketches.value_lengths().to_numpy()
        slack = rows["slack"].to_numpy()
        hashes, hash_ids = np.unique(sketches.flatten().to_numpy(), return_inverse=True)
        ranks = np.arange(
            self.sketch_size, dtype=np.min_scalar_type(-2 * self.sketch_size - 1)
        )
        encoded = np.full((len(rows), self.sketch_size), len(hashes))
        encoded[ranks < lengths[:, None]] = hash_ids

        is_host = rows["is_host"].to_numpy()
        for probe in np.flatnonzero(~is_host).tolist():
            hosts = np.flatnonzero(is_host & (labels != labels[probe]))
            rank_by_id = np.full(len(hashes) + 1, -1, ranks.dtype)
            rank_by_id[encoded[probe, : lengths[probe]]] = ranks[: lengths[probe]]
            probe_ranks = rank_by_id.take(encoded.take(hosts, axis=0))
            is_shared = probe_ranks >= 0
            cum_shared = is_shared.cumsum(axis=1, dtype=ranks.dtype)
            # A shared hash's rank in the union is the sum of its ranks minus earlier shared hashes.
            in_union_sketch = ranks + probe_ranks - (cum_shared - 1) < self.sketch_size
            hits = (is_shared & in_union_sketch).sum(axis=1, dtype=ranks.dtype)
            sizes = np.minimum(
                lengths[probe] + lengths[hosts] - cum_shared[:, -1], self.sketch_size
            )
            min_hits = self.threshold * sizes - np.minimum(slack[probe], slack[hosts])
            passed = np.flatnonzero(hits >= min_hits)
            yield probe, hosts[
                passed[np.argsort(-hits[passed] / sizes[passed], kind="stable")]
            ]

    def _summarize(self, text: bytes) -> tuple[int, bytes, np.ndarray, np.ndarray]:
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.shingles(text)), np.uint64
        )
        sorted_hashes = np.sort(hashes.view(np.int64))
        sketch = sorted_hashes[: self.sketch_size].copy()
        n_bits = 64 * BITMAP_WORDS
        bitmap = np.packbits(np.bincount(sketch % n_bits, minlength=n_bits) % 2).view(
            np.int64
        )
        return len(sorted_hashes), xxhash.xxh3_128_digest(sorted_hashes), sketch, bitmap

    def _kept(self, size: Column) -> Column:
        return least(size, lit(self.sketch_size))

    def _slack(self, proportion: Column, population: Column) -> Column:
        """Return the sampling error margin, or just an epsilon if the sketch is the whole set."""
        variance = self.sketch_size * proportion * greatest(1 - proportion, lit(0))
        unsampled = greatest(1 - self.sketch_size / population, lit(0))
        # Allow one extra hash to account for skew when the proportion is close to 1.
        return self.sigmas * sqrt(variance * unsampled) + ceil(unsampled) + 1e-6
