"""Text classifier that scores whether to keep a document based on its text alone.

Smoothed log odds are estimated for each word from the labelled documents containing it. Stems get
log odds too, which covers word forms missing from the training data. A logistic regression then
combines aggregated log odds with surface features of the text. It is trained on out-of-fold log
odds so that its weights generalize to unseen texts.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from string import ascii_uppercase, digits, punctuation
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    pmod,
    xxhash64,
)

from spendgrid.llm.batches import (
    get_string_bytes,
    hash_words,
    build_list_array,
    map_column,
    mix_hashes,
    get_offsets,
    parent_indices,
    run_starts,
    segment_sums,
)

_BUCKET_BITS = 19
_N_FOLDS = 4

# Smoothing pseudo-count: shrinks each word's positive rate toward the overall rate.
_WORD_PRIOR_STRENGTH = 12

# Prefix length for stemming: words that share this prefix have the same stem.
_STEM_LETTERS = 5

# Log-odds thresholds below which a word counts as negative evidence.
_ADVERSE_LEVELS = (-1.0, -2.0, -3.0)

_RIDGE = 1.0
_NEWTON_STEPS = 25

_SENTENCE_MARKS = ".,;:?"
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    _SENTENCE_MARKS,
    set(punctuation) - {*_SENTENCE_MARKS},
)


@dataclass(frozen=True)
class ClassifierHead:
    """Binary classifier for one label. ``prior`` is the positive rate in its training data."""

    prior: float
    word_odds: np.ndarray
    weights: np.ndarray

    def evidence(self, bags: "BagsOfWords") -> np.ndarray:
        """Return the log-likelihood ratio (positive vs. negative) for each text."""
        return bags.features(self.word_odds) @ self.weights - np.log(
            self.prior / (1 - self.prior)
        )


@dataclass(frozen=True)
class TextClassifier:
    """Multi-label classifier with one head per label that had positive and negative examples."""

    heads: Mapping[str, ClassifierHead]

    @classmethod
    def fit(cls, sample_df: DataFrame, labels: list[str]) -> Self:
        """Train on a staged, bounded sample with ``text`` and boolean ``labels`` (true = keep)."""
        sample_df = sample_df.withColumn("fold", pmod(xxhash64("text"), lit(_N_FOLDS)))
        counts = _word_counts(sample_df, labels)
        counts = {label: n for label, n in counts.items() if n[0].any() and n[1].any()}
        out_of_fold_odds = {
            label: _log_odds(n.sum(axis=1, keepdims=True) - n)
            for label, n in counts.items()
        }
        broadcast_odds = sample_df.sparkSession.sparkContext.broadcast(out_of_fold_odds)

        def compute_fold_features(texts: pa.Array) -> list[pa.Array]:
            bags = BagsOfWords(texts)
            per_label = [
                [bags.features(fold) for fold in folds]
                for folds in broadcast_odds.value.values()
            ]
            return [
                pa.array(np.stack(per_fold, axis=1).tolist()) for per_fold in per_label
            ]

        if not counts:
            return cls({})
        feature_schema = ", ".join(
            f"`{label}_features` array<array<double>>" for label in counts
        )
        out_of_fold_features = [
            get(f"{label}_features", col("fold").cast("int")) for label in counts
        ]
        features_df = map_column(
            sample_df, "text", compute_fold_features, feature_schema
        )
        table = (
            features_df.select(*out_of_fold_features, "doc_id", *counts)
            .toArrow()
            .sort_by("doc_id")
        )
        broadcast_odds.destroy()

        heads = {}
        for index, label in enumerate(counts):
            labelled = table.filter(table[label].is_valid())
            targets = labelled[label].to_numpy()
            features = np.stack(labelled[index].to_numpy())
            word_odds = _log_odds(counts[label].sum(axis=1))
            heads[label] = ClassifierHead(
                float(targets.mean()),
                word_odds,
                _fit_logistic_regression(features, targets),
            )
        return cls(heads)

    def with_evidence(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``has_words`` and one ``<label>_evidence`` column per head."""
        broadcast_heads = texts.sparkSession.sparkContext.broadcast(
            list(self.heads.values())
        )

        def score_batch(batch: pa.Array) -> list[pa.Array]:
            bags = BagsOfWords(batch)
            has_words = bags.n_words > 0
            evidence = [
                head.evidence(bags) * has_words for head in broadcast_heads.value
            ]
            return [pa.array(column) for column in (has_words, *evidence)]

        output_fields = [
            "has_words boolean",
            *[f"`{label}_evidence` double" for label in self.heads],
        ]
        return map_column(texts, "text", score_batch, ", ".join(output_fields))


class _BagOfWords:
    """Hashed term frequencies for each text, built from one hash per word."""

    def __init__(self, offsets: np.ndarray, hashes: np.ndarray) -> None:
        buckets = (hashes >> 64 - _BUCKET_BITS).astype(np.uint32)
        keys = np.sort(parent_indices(offsets) << _BUCKET_BITS | buckets)
        starts = run_starts(keys)
        self.n_terms = np.maximum(np.diff(offsets), 1)
        self.offsets = np.searchsorted(starts, offsets)
        self.buckets = (keys[starts] % 2**_BUCKET_BITS).astype(np.int32)
        self.counts = np.diff(starts, append=len(keys))

    def summary(self, word_odds: np.ndarray) -> list[np.ndarray]:
        """Aggregate term log odds into per-text features.

        Returns the mean log odds and, for each threshold, the square root of the fraction of terms
        below it and flags for at least one and at least two such terms.
        """
        odds = word_odds[self.buckets]
        columns = [segment_sums(self.counts * odds, self.offsets) / self.n_terms]
        for threshold in _ADVERSE_LEVELS:
            n_adverse = segment_sums(self.counts * (odds < threshold), self.offsets)
            columns += [np.sqrt(n_adverse / self.n_terms), n_adverse > 0, n_adverse > 1]
        return columns


class BagsOfWords:
    """Hashed words and stems for a batch of texts, with surrounding punctuation stripped.

    ``n_echoes`` counts words that repeat the previous word, as in keyword stuffing.
    """

    def __init__(self, texts: pa.Array) -> None:
        offsets, words, stems = hash_words(texts, punctuation, _STEM_LETTERS)
        self.texts = texts
        self.n_words = np.diff(offsets)
        is_repeat = np.append(words == np.roll(words, 1), False)
        is_repeat[offsets] = False
        self.n_echoes = segment_sums(is_repeat[:-1], offsets)
        # Words and stems share one log-odds table. Rehash the stems so that a short word does not
        # collide with its own stem.
        self.words = _BagOfWords(offsets, words)
        self.stems = _BagOfWords(offsets, mix_hashes(stems))

    def features(self, word_odds: np.ndarray) -> np.ndarray:
        """Build one row per text: intercept, surface features, and word and stem features."""
        term_features = *self.words.summary(word_odds), *self.stems.summary(word_odds)
        return np.column_stack(
            [np.ones(len(self.n_words)), *self._shape, *term_features]
        )

    @cached_property
    def _shape(self) -> list[np.ndarray]:
        n_words = np.maximum(self.n_words, 1)
        offsets = get_offsets(self.texts)
        content = get_string_bytes(self.texts).tobytes()
        tables = [
            bytes(chr(byte) in char_class for byte in range(256))
            for char_class in _CHARACTER_CLASSES
        ]
        char_counts = [
            segment_sums(np.frombuffer(content.translate(t), np.uint8), offsets)
            for t in tables
        ]
        return [
            np.log(n_words),
            np.log1p(np.diff(offsets) / n_words),
            np.log1p(np.diff(self.words.offsets)) / np.log1p(n_words),
            np.sqrt(segment_sums(self.words.counts**2, self.words.offsets)) / n_words,
            self.n_echoes / n_words,
            *[
                np.sqrt(np.minimum(n_characters / n_words, 4))
                for n_characters in char_counts
            ],
        ]


def _word_counts(sample_df: DataFrame, labels: list[str]) -> dict[str, np.ndarray]:
    """Return document frequencies for each label, indexed by (class, fold, hash bucket).

    The last bucket is a sentinel added to every document, so it holds the total document count.
    """

    def hash_to_buckets(texts: pa.Array) -> list[pa.Array]:
        bags = BagsOfWords(texts)
        return [
            build_list_array(terms.offsets, terms.buckets)
            for terms in (bags.words, bags.stems)
        ]

    label_targets = [(label, target) for label in labels for target in (False, True)]
    table = (
        map_column(
            sample_df, "text", hash_to_buckets, "words array<int>, stems array<int>"
        )
        .withColumn("buckets", concat("words", "stems"))
        .withColumn("bucket", explode(array_append("buckets", 2**_BUCKET_BITS)))
        .groupBy("fold", "bucket")
        .agg(
            *[
                count_if(col(label) == target).cast("int")
                for label, target in label_targets
            ]
        )
        .toArrow()
    )
    folds, buckets, *count_columns = (column.to_numpy() for column in table.columns)
    counts = {
        label: np.zeros((2, _N_FOLDS, 2**_BUCKET_BITS + 1), np.float32)
        for label in labels
    }
    for (label, target), n_documents in zip(label_targets, count_columns, strict=True):
        counts[label][int(target), folds, buckets] = n_documents
    return counts


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute each word's smoothed log odds of the positive class, relative to the prior."""
    class_priors = (counts[..., -1:] + 1) / (counts[..., -1:].sum(axis=0) + 2)
    negative, positive = counts / class_priors + _WORD_PRIOR_STRENGTH
    return np.log(positive / negative)


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, penalizing the standardized weights."""
    penalty = np.diag(_RIDGE * features.var(axis=0) + 1e-6)
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * (predicted * (1 - predicted)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (predicted - targets) + penalty @ weights
        )
    return weights
