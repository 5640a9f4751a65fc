"""Score documents for categories of harmful content with a classifier chain (Read et al., 2011).

Each category has a linear model whose features are the document's terms and the probabilities of the preceding
categories. During training, those probabilities are out-of-fold predictions, so later classifiers rely on earlier ones
only to the extent that they generalise to unseen text.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.corpus import make_row_udf, sanitised_text
from pulselake.llm.linear import SparseMatrix, fit_logistic, sigmoid
from pulselake.sources.scratch import Scratch

STEM_BYTES = 5
PUNCTUATION = string.punctuation.encode()
WORD_TRANSLATION_TABLE = bytes(
    ord(" ") if byte in PUNCTUATION else byte for byte in range(256)
)
PUNCTUATION_TRANSLATION_TABLE = bytes(
    byte if byte in PUNCTUATION else ord(" ") for byte in range(256)
)
# Minimum G statistic for a term to be used in a category's model (a p-value of about 0.0001).
MIN_EVIDENCE = 15.0
# A large constant feature, so that regularisation has little effect on the intercept.
INTERCEPT = 10.0
# A task flushes its partial term counts to Spark once it has buffered this many.
HELD_COUNTS = 200_000


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category coefficients for the ``terms``, the intercept, the length and the preceding categories."""

    categories: list[str]
    terms: dict[bytes, int]
    coefficients: list[np.ndarray | None]

    def probabilities(self, text: str) -> list[float]:
        length, indices = _extract_features(self.terms, text)
        dense = [INTERCEPT, math.log1p(length)]
        weight = _compute_term_weight(length)
        for coef in self.coefficients:
            skip = coef is None or not length
            dense.append(
                0.0
                if skip
                else float(
                    sigmoid(weight * coef[indices].sum() + coef[-len(dense) :] @ dense)
                )
            )
        return dense[2:]


def extract_terms(text: str) -> set[bytes]:
    """Return the lowercase words, word stems and punctuation runs of the full text."""
    lower = text.lower().encode()
    words = set(lower.translate(WORD_TRANSLATION_TABLE).split())
    return words.union(
        [word[:STEM_BYTES] for word in words],
        lower.translate(PUNCTUATION_TRANSLATION_TABLE).split(),
    )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    num_folds: int = 5,
    max_examples: int = 25_000,
    max_terms: int = 1_000,
) -> ClassifierChain:
    """Train a classifier chain in the order of ``categories``, which are 0/1 columns of ``labels`` keyed by ``doc_id``.

    Training uses at most ``max_examples`` labelled documents, sampled by hash, and ``max_terms`` terms per category.
    Terms are counted in Spark, and only the few informative ones are collected. Identical texts are deduplicated into
    one example, and conflicting labels resolve to 1. A null label excludes the example from that category, and labels
    with no matching document are ignored. A category with no positive examples always gets probability 0.
    """
    label_cols = [f"label_{index}" for index in range(len(categories))]
    label_aggs = [
        F.max(labels[category].cast("int")).alias(name)
        for category, name in zip(categories, label_cols)
    ]
    labelled = (
        labels.groupBy("doc_id").agg(*label_aggs).dropna("all", subset=label_cols)
    )
    sample = labelled.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    texts = docs.select("doc_id", sanitised_text().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )

    with Scratch(docs.sparkSession) as scratch:
        # Materialize with a row id so that identical texts can be deduplicated without shuffling the text column.
        rows = scratch.keep(
            texts.withColumns(
                {"example": F.xxhash64("text"), "row": F.monotonically_increasing_id()}
            )
        )
        deduplicated = rows.groupBy("example").agg(
            *(F.max(name).alias(name) for name in ["row", *label_cols])
        )
        train_labels = scratch.keep(deduplicated.orderBy("example").limit(max_examples))
        examples = rows.select("row", "text").join(F.broadcast(train_labels), "row")
        vocabulary = {
            term: index
            for index, term in enumerate(
                _select_candidate_terms(
                    examples, train_labels, label_cols, max_terms, scratch
                )
            )
        }
        features_udf = make_row_udf(
            partial(_extract_features, vocabulary), "length int, places array<int>"
        )
        features = examples.withColumn("features", features_udf("text")).select(
            "example", "features.*", *label_cols
        )
        table = features.toArrow().sort_by("example")

    term_matrix = SparseMatrix.of_sets(table["places"].to_numpy(), len(vocabulary))
    lengths = table["length"].to_numpy()
    term_matrix = term_matrix._replace(
        values=_compute_term_weight(lengths)[term_matrix.rows]
    )
    dense = np.column_stack([np.full(len(table), INTERCEPT), np.log1p(lengths)])
    fold_ids = table["example"].to_numpy() % num_folds
    coefficients = []
    for name in label_cols:
        targets = table[name].to_numpy().astype(float)
        coefficients.append(_fit_binary_classifier(term_matrix, dense, targets))
        if name != label_cols[-1]:
            dense = np.column_stack(
                [dense, predict_out_of_fold(term_matrix, dense, targets, fold_ids)]
            )
    return ClassifierChain(list(categories), vocabulary, coefficients)


def predict_out_of_fold(
    term_matrix: SparseMatrix,
    dense: np.ndarray,
    targets: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each example's probability with a model fitted without the labels of its fold."""
    probabilities = np.zeros(len(targets))
    for is_held_out in fold_ids == np.unique(fold_ids)[:, None]:
        coef = _fit_binary_classifier(
            term_matrix, dense, np.where(is_held_out, np.nan, targets)
        )
        if coef is not None:
            probabilities[is_held_out] = sigmoid(term_matrix.beside(dense).times(coef))[
                is_held_out
            ]
    return probabilities


def score_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Return each row's ``doc_id`` and ``probability``, a struct with one field per category. Requires no shuffle.

    A text with no terms scores 0 in every category. See ``corpus`` for how other edge-case rows are handled.
    """
    scored = docs.select(
        "doc_id",
        make_row_udf(chain.probabilities, "array<double>")(sanitised_text()).alias(
            "scores"
        ),
    )
    fields = [
        F.col("scores")[index].alias(category)
        for index, category in enumerate(chain.categories)
    ]
    return scored.select("doc_id", F.struct(*fields).alias("probability"))


def _extract_features(vocabulary: dict[bytes, int], text: str) -> tuple[int, list[int]]:
    """Return the text's distinct term count and the sorted indices of its in-vocabulary terms."""
    terms = extract_terms(text)
    return len(terms), sorted(vocabulary[term] for term in vocabulary.keys() & terms)


def _compute_term_weight(distinct_terms: np.ndarray | int) -> np.ndarray:
    """Down-weight terms in long texts, which contain more terms by chance."""
    return 50 / np.sqrt(distinct_terms + 30)


def _select_candidate_terms(
    examples: DataFrame,
    labels: DataFrame,
    names: list[str],
    limit: int,
    scratch: Scratch,
) -> list[bytes]:
    """Select the top terms scoring at least half of ``MIN_EVIDENCE``. Each fit filters them by its own labels only."""
    schema = ", ".join(
        ["term binary", "texts bigint", *(f"{name} int" for name in names)]
    )
    counts = examples.select("text", *names).mapInArrow(
        partial(_count_terms, names, HELD_COUNTS), schema
    )

    def compute_g_statistic(name: str, base_rate: float | None) -> Column:
        if not base_rate or base_rate == 1:
            return F.lit(0.0)
        label, doc_count = F.col(name), F.col("texts")
        total = F.sum(F.when(label.isNotNull(), doc_count))
        positives = F.sum(label * doc_count)
        classes = (positives, base_rate), (total - positives, 1 - base_rate)
        statistic = 2 * sum(
            count * F.log(F.greatest(count, F.lit(1)) / (total * prior))
            for count, prior in classes
        )
        return F.when(positives > total * base_rate, statistic).otherwise(0.0)

    base_rates = labels.agg(*map(F.avg, names)).first()
    scored = counts.groupBy("term").agg(
        F.array(*map(compute_g_statistic, names, base_rates)).alias("evidence")
    )
    candidates = scratch.keep(
        scored.filter(F.array_max("evidence") >= MIN_EVIDENCE / 2)
    )
    terms = set()
    for score in map(F.col("evidence").getItem, range(len(names))):
        terms.update(
            row.term
            for row in candidates.filter(score >= MIN_EVIDENCE / 2)
            .orderBy(-score, "term")
            .take(limit)
        )
    return sorted(terms)


def _count_terms(
    names: list[str], most_held: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies (``texts``) for each ``term`` and label combination."""
    counts_by_labels: dict[tuple, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_labels:
            labels, counts = counts_by_labels.popitem()
            terms = pa.array(counts.keys(), pa.binary())
            doc_counts = pa.array(counts.values(), pa.int64())
            label_arrays = [
                pa.repeat(pa.scalar(label, pa.int32()), len(counts)) for label in labels
            ]
            yield pa.record_batch(
                [terms, doc_counts, *label_arrays], ["term", "texts", *names]
            )

    for batch in batches:
        for text, labels in zip(
            batch["text"], zip(*(batch[name].to_pylist() for name in names))
        ):
            counts_by_labels[labels].update(extract_terms(text.as_py()))
            if sum(map(len, counts_by_labels.values())) >= most_held:
                yield from flush()
    yield from flush()


def _fit_binary_classifier(
    term_matrix: SparseMatrix, dense: np.ndarray, targets: np.ndarray
) -> np.ndarray | None:
    """Fit one category's model on the examples whose target is not NaN.

    Terms are scaled by their log-count ratio (Wang and Manning, 2012), so that regularisation penalises weak terms
    more than strong ones.
    """
    is_positive = targets == 1
    is_negative = targets == 0
    if not is_positive.any():
        return None
    indicators = term_matrix._replace(values=np.ones(len(term_matrix.rows)))
    counts = np.stack(
        [indicators.column_sums(is_positive), indicators.column_sums(is_negative)]
    )
    totals = np.array([[is_positive.sum()], [is_negative.sum()]])
    priors = totals / totals.sum()
    expected = counts.sum(axis=0) * priors
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / np.where(counts > 0, expected, 1))
    ).sum(axis=0)
    rates = (counts + np.maximum(priors, 1e-9)) / (totals + 1)
    scale = np.append(
        np.log(rates[0] / rates[1]).clip(min=0) * (g_statistic >= MIN_EVIDENCE),
        np.ones(dense.shape[1]),
    )

    features = term_matrix.beside(dense)
    scaled = features._replace(values=features.values * scale[features.columns])
    return scale * fit_logistic(
        scaled, is_positive.astype(float), (is_positive | is_negative).astype(float)
    )
