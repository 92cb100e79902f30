"""Brute-force, single-machine reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np

# Naive regexes for the base PII types.
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return ``(type, start, end)`` for each valid match of a base PII pattern."""

    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(c) for c in value if c in "0123456789"]
        if pii_type == "card":
            luhn_terms = [
                sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))
            ]
            return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        return pii_type == "email" or 8 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def remove_repeated_runs(
    texts: list[str | None], min_lines: int, min_chars: int
) -> list:
    """Remove long or boilerplate runs of lines that also start earlier in corpus order."""
    line_counts = Counter(line for text in texts if text for line in text.split("\n"))
    boilerplate = {
        line
        for line, n in line_counts.items()
        if n * (len(line) + 1) >= min_chars and any(map(str.isalnum, line))
    }
    seen_suffixes, results = defaultdict(list), []
    for text in texts:
        lines, removed_indices = text.split("\n") if text else [], set()
        for start, line in enumerate(lines):
            suffix = lines[start:]
            match_len = max(
                (common_prefix_length(suffix, other) for other in seen_suffixes[line]),
                default=0,
            )
            is_long = sum(len(x) + 1 for x in suffix[:match_len]) >= min_chars
            if match_len >= min_lines and (
                is_long or boilerplate.intersection(suffix[:match_len])
            ):
                removed_indices.update(range(start, start + match_len))
            seen_suffixes[line].append(suffix)
        results.append(
            text
            and "\n".join(x for k, x in enumerate(lines) if k not in removed_indices)
        )
    return results


def common_prefix_length(left: list, right: list) -> int:
    """Return the length of the longest common prefix."""
    mismatches = (k for k, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    """Return the distinct ``width``-word shingles. A shorter, non-blank text yields one shingle."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[k : k + width]) for k in starts}


def find_component_roots(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Return the lowest node ID in each node's connected component."""
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def find_near_duplicate_roots(texts: list[str | None], width: int) -> list[int]:
    """Return the lowest index in each text's cluster, linking pairs with Jaccard >= 0.8."""
    shingle_sets = [shingle_set(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    return find_component_roots(len(texts), edges)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_periodic_runs(words: list[str], min_words: int) -> list[tuple[int, int, int]]:
    """Find each run's start, length and minimal period by trying every period at every position."""
    word_ids = np.unique(words, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        match_positions = np.flatnonzero(
            word_ids[:-period] == word_ids[period:]
        ).tolist()
        if len(match_positions) < period:
            continue
        for _, group in groupby(
            enumerate(match_positions), lambda pair: pair[1] - pair[0]
        ):
            positions = [position for _, position in group]
            if len(positions) + period >= max(min_words, 2 * period):
                min_periods.setdefault((positions[0], len(positions) + period), period)
    runs = [(start, length, period) for (start, length), period in min_periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """Drop the words in each run that follow its first period."""
    removed_indices = {
        k
        for start, length, period in runs
        for k in range(start + period, start + length)
    }
    return [word for k, word in enumerate(words) if k not in removed_indices]


def product_quantize(
    vectors: list[list[float]], n_subspaces: int, n_centroids: int, iterations: int
) -> tuple[list[bytes], list[int], np.ndarray]:
    """Return codes, errors and codebooks from Lloyd's algorithm, seeded with the first vectors."""
    fixed_point = np.array(
        [[math.floor(4096 * float(x)) for x in vector] for vector in vectors]
    )
    codes, errors, codebooks = [], 0, []
    for subvectors in np.split(fixed_point, n_subspaces, axis=1):
        centroids = subvectors[:n_centroids].copy()
        for iteration in range(iterations + 1):
            distances = ((subvectors[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for cluster in set(nearest) if iteration < iterations else ():
                centroids[cluster] = (
                    subvectors[nearest == cluster].sum(axis=0)
                    // (nearest == cluster).sum()
                )
        codes.append(nearest.tolist())
        errors += distances.min(axis=1)
        codebooks.append(centroids)
    return list(map(bytes, zip(*codes))), errors.tolist(), np.array(codebooks)
