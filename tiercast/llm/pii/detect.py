"""Train span classifiers on a corpus and use them to detect PII."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    col,
    concat,
    exp,
    flatten,
    get,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tiercast.functions.arrays import let
from tiercast.functions.literals import array_literal
from tiercast.llm.columns import (
    restore_columns,
    prefix_scan,
    stash_columns,
    text_or_empty,
)
from tiercast.llm.pii.gazetteer import get_lookup_keys, with_gazetteer_matches
from tiercast.llm.pii.kinds import BASE_KINDS, LEARNED_KINDS, PiiKind
from tiercast.llm.pii.labelers import (
    LABELERS,
    FEATURE_PATTERNS,
    find_candidates,
    extract_features,
)
from tiercast.llm.pii.model import SpanClassifier, fit_span_classifier

KINDS = BASE_KINDS + LEARNED_KINDS


def train_span_classifiers(
    documents: DataFrame, gazetteer: DataFrame | None = None
) -> dict[str, SpanClassifier]:
    """Train a classifier for each learned kind from the votes on every candidate in the corpus.

    Only counts of distinct feature vectors are collected to the driver, at most 6,144 per kind.
    A ``gazetteer`` table (see the ``gazetteer`` module) extends the built-in word lists.
    """
    texts, gazetteer_matches = _prepare_documents(documents, gazetteer)

    def featurize(kind: PiiKind) -> Column:
        name = lit(kind.name).alias("kind")
        return transform(
            find_candidates(text_or_empty(), kind),
            lambda c: struct(
                name, extract_features(c, kind, gazetteer_matches).alias("pattern")
            ),
        )

    features = texts.select(
        inline(_find_spans_by_kind(text_or_empty(), LEARNED_KINDS, featurize))
    )
    histogram = sorted(features.groupBy("kind", "pattern").count().collect())
    classifiers = {}
    for kind in LEARNED_KINDS:
        rows = [
            [*pattern, count] for name, pattern, count in histogram if name == kind.name
        ]
        table = np.array(rows, float).reshape(
            -1, len(LABELERS) + len(FEATURE_PATTERNS) + 1
        )
        classifiers[kind.name] = fit_span_classifier(
            table[:, :-1], table[:, -1], kind.prior
        )
    return classifiers


def find_personal_data(
    documents: DataFrame,
    classifiers: Mapping[str, SpanClassifier],
    min_confidence: float = 0.5,
    gazetteer: DataFrame | None = None,
) -> DataFrame:
    """Add the PII ``spans`` found in each full text, sorted by kind and then by start.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``confidence``,
    and a ``learned`` flag. Valid matches of the base kinds are always kept. A learned span needs a
    positive labeler vote and at least ``min_confidence``, and must not be nested in another span.
    Null and empty texts have no spans, and every row is processed independently. Pass the same
    ``gazetteer`` that was used for training; the documents then need a ``doc_id``.
    """
    texts, gazetteer_matches = _prepare_documents(documents, gazetteer)

    def detect_spans(kind: PiiKind) -> Column:
        def to_span(candidate: Column) -> Column:
            return struct(
                lit(kind.name).alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                _confidence(candidate, kind, classifiers, gazetteer_matches).alias(
                    "confidence"
                ),
                lit(kind in LEARNED_KINDS).alias("learned"),
            )

        threshold = min_confidence if kind in LEARNED_KINDS else 1
        spans = transform(find_candidates(text_or_empty(), kind), to_span)
        return F.filter(spans, lambda s: s["confidence"] >= threshold)

    kind_names = array_literal([kind.name for kind in KINDS], "string")
    spans = _drop_nested_spans(
        _find_spans_by_kind(text_or_empty(), KINDS, detect_spans)
    )
    spans = _sort_array_by(
        spans, lambda s: [array_position(kind_names, s["kind"]), s["start"]]
    )
    return restore_columns(texts, documents, spans=spans)


def _prepare_documents(
    documents: DataFrame, gazetteer: DataFrame | None
) -> tuple[DataFrame, Column | None]:
    """Return the documents with their columns stashed, and the gazetteer matches column if any."""
    if gazetteer is None:
        return stash_columns(documents, text=col("text")), None

    def extract_lookup_keys(kind: PiiKind) -> Column:
        values = regexp_extract_all(text_or_empty(), lit(kind.pattern), 0)
        return flatten(transform(values, lambda value: get_lookup_keys(value, kind)))

    stashed = stash_columns(documents, doc_id=col("doc_id"), text=col("text"))
    lookup_keys = _find_spans_by_kind(
        text_or_empty(), LEARNED_KINDS, extract_lookup_keys
    )
    return with_gazetteer_matches(stashed, lookup_keys, gazetteer), col("listed")


def _find_spans_by_kind(
    text: Column, kinds: Sequence[PiiKind], find: Callable[[PiiKind], Column]
) -> Column:
    """Concatenate the ``find`` results of all kinds, skipping those whose hint does not match."""
    arrays = []
    for hint in dict.fromkeys(kind.hint for kind in kinds):
        results = concat(*(find(kind) for kind in kinds if kind.hint == hint))
        arrays.append(when(text.rlike(hint), results).otherwise(array()))
    return concat(*arrays)


def _confidence(
    candidate: Column,
    kind: PiiKind,
    classifiers: Mapping[str, SpanClassifier],
    gazetteer_matches: Column | None,
) -> Column:
    if kind in BASE_KINDS:
        return kind.check(candidate["value"]).cast("double") if kind.check else lit(1.0)
    classifier = classifiers[kind.name]
    weights = array_literal(classifier.weights, "double")

    def score(features: Column) -> Column:
        terms = zip_with(features, weights, lambda x, weight: x * weight)
        margin = aggregate(terms, lit(classifier.bias), lambda acc, x: acc + x)
        has_positive_vote = array_contains(F.slice(features, 1, len(LABELERS)), 1)
        return when(has_positive_vote, 1 / (1 + exp(-margin))).otherwise(0.0)

    return let(extract_features(candidate, kind, gazetteer_matches), score)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop learned spans that are fully contained in another span."""

    def prune(sorted_spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, k: Column) -> Column:
            return ~span["learned"] | (k == 0) | (span["end"] > get(max_ends, k - 1))

        return F.filter(sorted_spans, should_keep)

    sorted_spans = _sort_array_by(
        spans, lambda s: [s["start"], -s["end"], s["learned"]]
    )
    return let(
        sorted_spans,
        lambda s: let(prefix_scan(s["end"], greatest), lambda ends: prune(s, ends)),
    )


def _sort_array_by(values: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(
        values, lambda value: struct(*key_fn(value), value.alias("sorted"))
    )
    return sort_array(keyed)["sorted"]
