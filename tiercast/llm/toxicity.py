"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation provides confirmed toxic documents but no reliable negatives. The risk on clean text is
therefore estimated as the risk on unlabelled text minus the portion that the class prior
attributes to toxic text. The estimate is clamped at zero, because a negative value would reward
memorising the examples (Kiryo, Niu, du Plessis and Sugiyama, 2017).

In both training and scoring, a text is split into overlapping windows and takes the maximum window
score. Incidental terms therefore do not accumulate over a long text, and a toxic passage is not
diluted by the text around it.

Spark samples the examples, selects the vocabulary and scores the corpus. Only the sparse matrix of
the bounded sample is collected to the driver, where the model is fitted with NumPy.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    log,
    pmod,
    xxhash64,
)

from tiercast.llm.columns import restore_columns, stash_columns, text_or_empty
from tiercast.llm.word_arrays import group_starts
from tiercast.runtime import Materializer, collect_bounded, step_materializer

TOKEN = re.compile(r"\w+")
# The model is shipped to every task, so training fails if the vocabulary exceeds this size.
MAX_TERMS = 1_000_000
# Training stops after this many steps without improvement.
EARLY_STOPPING_PATIENCE = 100
WORD_CACHE_SIZE = 2**16


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for sampling, feature selection and training.

    About ``max_positives`` toxic and ``max_unlabelled`` unlabelled documents are sampled, without
    truncation. Terms are words and their prefix stems of ``stem_lengths`` characters. A term is
    selected if its G statistic over the distinct texts reaches ``min_evidence`` and its lift in
    toxic text reaches ``min_lift``, or is halfway to the maximum that the prior allows. The
    collected examples average at most about ``max_cells_per_row`` nonzero term counts each.

    Windows are ``window_words`` long and overlap by half. ``sparsity`` is the L1 penalty per unit
    of weight, measured in false negatives. Training stops when the loss no longer improves by
    ``tolerance`` times the risk of missing all toxic text.
    """

    max_positives: int = 10_000
    max_unlabelled: int = 30_000
    max_cells_per_row: int = 200
    min_evidence: float = 8.0
    min_lift: float = 3.0
    stem_lengths: tuple[int, ...] = (4, 5, 6)
    window_words: int = 400
    learning_rate: float = 0.1
    sparsity: float = 0.01
    tolerance: float = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over a window's log-scaled term counts."""

    weights: Mapping[str, float]
    bias: float
    stem_lengths: tuple[int, ...]
    window_words: int

    def score(self, text: str) -> float:
        """Return how likely a text is to be toxic, from 0 to 1."""
        return self.scorer()(text)

    def scorer(self) -> Callable[[str], float]:
        """Return a reusable ``score`` function that caches word-to-term lookups across texts."""
        nonzero_weights = {
            term: weight for term, weight in self.weights.items() if weight
        }
        count_terms = _make_term_counter(
            list(nonzero_weights), self.stem_lengths, self.window_words
        )
        weights = list(nonzero_weights.values())

        def score(text: str) -> float:
            window_scores = Counter()
            for window, term_id, n in count_terms(text):
                window_scores[window] += weights[term_id] * np.log1p(n)
            return float(_sigmoid(self.bias + max(window_scores.values(), default=0.0)))

        return score


def sample_positives(
    documents: DataFrame,
    toxic_ids: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Sample up to ``max_positives`` ``doc_id`` values from ``toxic_ids``; return their documents.

    Sampling the ids first keeps them small enough to broadcast, so no text is shuffled.
    """
    ids = toxic_ids.select("doc_id").distinct()
    sampled_ids = ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
        settings.max_positives
    )
    return documents.join(broadcast(sampled_ids), "doc_id", "left_semi")


def train_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train on confirmed toxic documents and unlabelled ones whose toxic fraction is ``prior``.

    Ids only affect which rows are sampled. If either input is empty or no term discriminates
    between them, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior must lie between 0 and 1, not {prior}")
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    feature_params = settings.stem_lengths, settings.window_words
    with step_materializer(unlabelled.sparkSession, "toxicity") as materializer:
        toxic = _sample_texts(
            materializer(positives.select("doc_id", "text")),
            settings.max_positives,
            True,
        )
        combined = toxic.union(
            _sample_texts(unlabelled, settings.max_unlabelled, False)
        )
        sample = materializer(
            combined.groupBy("positive", "text").agg(F.count("*").alias("copies"))
        )
        terms = _select_enriched_terms(sample, prior, settings)
        if not terms:
            return ToxicityModel({}, _logit(prior), *feature_params)
        examples = _build_sparse_examples(sample, terms, settings, materializer)
    *weights, bias = (
        PositiveUnlabelledRisk(examples, len(terms), prior).minimize(settings).tolist()
    )
    return ToxicityModel(dict(zip(terms, weights)), bias, *feature_params)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` to each row, computed only from that row's full text.

    Null or empty text gets the model's minimum score. Duplicate rows are kept and get equal
    scores, and an empty input produces an empty result.
    """
    return restore_columns(_with_score(documents, model), documents, score=col("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged.

    Null or empty text and duplicate rows are handled as in ``score_toxicity``.
    """
    return restore_columns(
        _with_score(documents, model).filter(col("score") < threshold), documents
    )


def _with_score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = model.scorer()
        for texts in batches:
            yield pa.array([scorer(text.as_py()) for text in texts], pa.float64())

    return stash_columns(
        documents, score=arrow_udf(score_batches, "double")(text_or_empty())
    )


def _extract_terms(words: Iterable[str], stem_lengths: Iterable[int]) -> set[str]:
    distinct = set(words)
    return distinct | {
        word[:n] + "-" for n in stem_lengths for word in distinct if len(word) > n
    }


def _make_term_counter(
    terms: Sequence[str], stem_lengths: Sequence[int], window_words: int
) -> Callable[[str], list[tuple[int, int, int]]]:
    """Build a function that counts ``terms`` in a text as sorted (window, term id, count)."""
    term_to_id = {term: k for k, term in enumerate(terms)}
    stride = max(window_words // 2, 1)

    @lru_cache(WORD_CACHE_SIZE)
    def get_term_ids(word: str) -> list[int]:
        return [
            term_to_id[term]
            for term in _extract_terms([word], stem_lengths)
            if term in term_to_id
        ]

    def count_terms(text: str) -> list[tuple[int, int, int]]:
        term_ids_per_word = list(map(get_term_ids, TOKEN.findall(text.casefold())))
        last_window = max((len(term_ids_per_word) - 1) // stride - 1, 0)
        counts = Counter(
            (window, term_id)
            for position, term_ids in enumerate(term_ids_per_word)
            for term_id in term_ids
            for window in {
                max(position // stride - 1, 0),
                min(position // stride, last_window),
            }
        )
        return sorted((*key, n) for key, n in counts.items())

    return count_terms


def _uniform_hash(*columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(2**52)) / 2**52


def _sample_texts(documents: DataFrame, size: int, is_positive: bool) -> DataFrame:
    """Deterministically sample about ``size`` texts."""
    fraction = size / max(documents.count(), 1)
    sampled = documents.filter(
        _uniform_hash("doc_id", "text", lit(is_positive)) < fraction
    )
    return sampled.select(
        lit(is_positive).alias("positive"), text_or_empty().alias("text")
    )


def _select_enriched_terms(
    sample: DataFrame, prior: float, settings: TrainingSettings
) -> list[str]:
    """Select the terms that are significantly overrepresented in the toxic examples.

    Duplicates (``copies``) are not independent evidence, so each text counts once per class.
    """

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_positive in (True, False):
                doc_freqs = Counter()
                for text in batch["text"].filter(
                    np.asarray(batch["positive"]) == is_positive
                ):
                    words = TOKEN.findall(text.as_py().casefold())
                    doc_freqs.update(_extract_terms(words, settings.stem_lengths))
                n = np.fromiter(doc_freqs.values(), np.int64)
                terms = pa.array(doc_freqs.keys(), pa.string())
                yield pa.record_batch(
                    [terms, n, n * is_positive], ["term", "n", "n_toxic"]
                )

    positive_rate = sample.agg(avg(col("positive").cast("int"))).first()[0]
    if positive_rate in (None, 0, 1):
        return []
    partial_counts = sample.mapInArrow(
        count_doc_freqs, "term string, n long, n_toxic long"
    )
    doc_freqs = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("toxic")
    )
    n, n_toxic = col("n"), col("toxic")
    unlabelled_part = coalesce(
        (n - n_toxic) * log((n - n_toxic) / (n * (1 - positive_rate))), lit(0.0)
    )
    g_statistic = 2 * (n_toxic * log(n_toxic / (n * positive_rate)) + unlabelled_part)
    min_lift = min(settings.min_lift, (1 + 1 / prior) / 2)
    meets_min_lift = n_toxic / positive_rate >= min_lift * (n - n_toxic) / (
        1 - positive_rate
    )
    enriched = doc_freqs.filter(meets_min_lift & (g_statistic >= settings.min_evidence))
    return sorted(
        row.term for row in collect_bounded(enriched.select("term"), MAX_TERMS, "terms")
    )


def _build_sparse_examples(
    sample: DataFrame,
    terms: list[str],
    settings: TrainingSettings,
    materializer: Materializer,
) -> pa.Table:
    """Collect the distinct rows of the sample's term matrix, each with its label and ``count``.

    A row with k times ``max_cells_per_row`` cells is sampled with probability 1/k and weighted by
    k, which bounds the matrix size while keeping the risk estimate unbiased.
    """
    features_type = pa.list_(
        pa.struct([(name, pa.int32()) for name in ("window", "column", "n")])
    )

    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_terms = _make_term_counter(
            terms, settings.stem_lengths, settings.window_words
        )
        for texts in batches:
            yield pa.array((count_terms(text.as_py()) for text in texts), features_type)

    features = arrow_udf(featurize, "array<struct<window: int, column: int, n: int>>")(
        "text"
    )
    featurized = materializer(
        sample.withColumns({"cells": features, "ticket": _uniform_hash("text")}).drop(
            "text"
        )
    )
    sample_weight = greatest(F.size("cells") / settings.max_cells_per_row, lit(1))
    grouped = featurized.filter(col("ticket") * sample_weight < 1).groupBy(
        "positive", "cells"
    )
    examples = grouped.agg((F.sum("copies") * sample_weight).alias("count"))
    return examples.orderBy("positive", "cells").toArrow()


class PositiveUnlabelledRisk:
    """PU risk under sigmoid loss. Parameter vectors hold the term weights followed by the bias."""

    def __init__(self, examples: pa.Table, n_terms: int, prior: float) -> None:
        cells = examples["cells"].combine_chunks()
        rows = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())
        windows, self.columns, counts = (
            field.to_numpy() for field in cells.flatten().flatten()
        )
        is_window_start = group_starts(rows, windows)
        self.windows = is_window_start.cumsum() - 1
        self.rows = rows[is_window_start]
        self.values = np.log1p(counts)
        self.n_terms = n_terms
        self.prior = prior

        is_positive = examples["positive"].to_numpy()
        sample_weights = examples["count"].to_numpy()
        self.missed_example = prior / max(sample_weights[is_positive].sum(), 1)
        self.toxic_mass = self.missed_example * sample_weights * is_positive
        self.clean_mass = (
            sample_weights * ~is_positive / max(sample_weights[~is_positive].sum(), 1)
            - self.toxic_mass
        )

    def estimate(self, scores: np.ndarray) -> float:
        """Return the risk on toxic text plus the risk on clean text, the latter clamped at zero."""
        return self.toxic_mass @ (1 - scores) + max(self.clean_mass @ scores, 0)

    def minimize(self, settings: TrainingSettings) -> np.ndarray:
        """Minimize the non-negative risk with Adam and return the best parameters.

        Stops once ``EARLY_STOPPING_PATIENCE`` steps improve the loss by less than the tolerance.
        """
        l1_penalty = settings.sparsity * self.missed_example
        params = np.append(np.zeros(self.n_terms), _logit(self.prior))
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        best_params = params
        best_loss = np.inf
        best_step = 0
        for step in count(1):
            scores, window_weights = self.scores(params)
            loss = self.estimate(scores) + l1_penalty * params[:-1].sum()
            if loss < best_loss - settings.tolerance * self.prior:
                best_params = params
                best_loss = loss
                best_step = step
            elif step - best_step >= EARLY_STOPPING_PATIENCE:
                return best_params
            # A negative risk on clean text indicates overfitting, so step to increase it instead.
            is_overfitted = self.clean_mass @ scores < 0
            score_grads = (
                -self.clean_mass if is_overfitted else self.clean_mass - self.toxic_mass
            )
            logit_grads = score_grads * scores * (1 - scores)
            cell_grads = (
                self.values * (logit_grads[self.rows] * window_weights)[self.windows]
            )
            term_grads = np.bincount(self.columns, cell_grads, self.n_terms)
            gradient = np.append(term_grads + l1_penalty, logit_grads.sum())
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            params = (
                params
                - settings.learning_rate * first_moment / (1 - 0.9**step) / denominator
            )
            # Keep weights non-negative: every term signals toxicity, so none may offset another.
            np.maximum(params[:-1], 0, out=params[:-1])

    def scores(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's score and each window's max-pooling weight; ties split equally."""
        window_scores = np.bincount(self.windows, self.values * params[self.columns])
        max_scores = np.zeros(len(self.toxic_mass))
        np.maximum.at(max_scores, self.rows, window_scores)
        is_max = window_scores == max_scores[self.rows]
        return (
            _sigmoid(max_scores + params[-1]),
            is_max / np.bincount(self.rows, is_max)[self.rows],
        )


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
