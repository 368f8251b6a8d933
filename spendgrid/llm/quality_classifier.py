"""Document quality scoring from text and site-level priors, using hierarchical empirical Bayes.

A text classifier produces log-odds evidence for each document. Corpus-wide aggregates give a
positive rate for every host and every path on a host. Path rates are shrunk towards the host rate
and host rates towards the global rate, with stronger shrinkage for small groups and low
between-site variance. The leave-one-out path rate is the prior that a document's evidence updates.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, greatest, least, lit, when

from spendgrid.llm.corpus import (
    sample_labelled_docs,
    text_hash,
    select_texts,
    anti_join_null_safe,
)
from spendgrid.llm.model_files import read_arrays, write_arrays
from spendgrid.llm.text_evidence import ClassifierHead, TextClassifier
from spendgrid.operators.joins import join_lookup
from spendgrid.runtime.files import Folder
from spendgrid.runtime.scratch import stage
from spendgrid.runtime.sizing import repartition_if_small

# Maps each label column to its positive value, which marks a document that should be kept.
POSITIVE_LABELS = MappingProxyType({"quality": 1, "toxic": 0})

# Bounds on prior strength, in pseudo-counts. The maximum applies when sites do not differ.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e12

# Clamp site rates away from 0 and 1 so that strong text evidence can always override the prior.
_MIN_RATE = 0.01


class SiteExpressions(NamedTuple):
    """SQL expressions for a document's host and path."""

    host: str
    path: str

    @classmethod
    def from_url(cls, column: str = "url") -> Self:
        """Build expressions for a URL's host and top-level directory; null if it is unparseable."""
        path = f"regexp_extract(try_parse_url(`{column}`, 'PATH'), '^/([^/]*)/')"
        return cls(f"lower(try_parse_url(`{column}`, 'HOST'))", path)


# For documents without a URL, use the source as the host and the language as the path.
SOURCE_SECTIONS = SiteExpressions("source", "lang")


class Shrinkage(NamedTuple):
    """The global positive rate and the host and path prior strengths, in pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted text classifier and the minimum score required to keep a document."""

    classifier: TextClassifier
    min_score: float = 0.5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        positive_labels: Mapping[str, int] = POSITIVE_LABELS,
        max_training_rows: int = 20_000,
    ) -> Self:
        """Train a head per label in ``positive_labels`` on at most ``max_training_rows`` documents.

        Null labels are ignored. A label without examples of both classes is not scored.
        """
        sample = sample_labelled_docs(
            docs, labels, list(positive_labels), max_training_rows
        )
        sample = sample.withColumns(
            {label: col(label) == value for label, value in positive_labels.items()}
        )
        training_df = stage(sample.filter(col("text").rlike(r"\S")), "labelled")
        return cls(
            TextClassifier.fit(repartition_if_small(training_df), list(positive_labels))
        )

    def save(self, folder: Folder) -> None:
        """Write ``quality_classifier.npz``. Site rates are recomputed per corpus and not saved."""
        heads = self.classifier.heads
        write_arrays(
            folder,
            "quality_classifier",
            labels=list(heads),
            priors=[head.prior for head in heads.values()],
            word_odds=[head.word_odds for head in heads.values()],
            weights=[head.weights for head in heads.values()],
            min_score=self.min_score,
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a classifier written to ``folder`` by ``save``."""
        arrays = read_arrays(folder, "quality_classifier")
        heads = map(
            ClassifierHead,
            arrays["priors"].tolist(),
            arrays["word_odds"],
            arrays["weights"],
        )
        heads_by_label = dict(zip(arrays["labels"].tolist(), heads, strict=True))
        return cls(TextClassifier(heads_by_label), arrays["min_score"].item())

    def judge(
        self, docs: DataFrame, sites: SiteExpressions = SOURCE_SECTIONS
    ) -> DataFrame:
        """Score every row of ``docs``, including duplicate rows and null ids.

        Each label gets ``<label>_evidence`` (text log odds), the posterior ``_host_rate`` and
        ``_path_rate``, and ``_score``, the probability of the positive class.
        ``rejected_for`` is the first label scoring below ``min_score``, or ``empty`` if the text is
        null or has no words. ``kept`` is true when there is no rejection reason. A null host falls
        back to the global rate, and a null path is treated as a regular group.
        """
        return self._verdicts(docs, sites).drop("text_hash")

    def filter(
        self, docs: DataFrame, sites: SiteExpressions = SOURCE_SECTIONS
    ) -> DataFrame:
        """Return the rows of ``docs`` that ``judge`` marks as ``kept``."""
        rejected = self._verdicts(docs, sites).filter("NOT kept")
        return anti_join_null_safe(
            docs, rejected, "doc_id", text_hash(), *_site_columns(sites)
        )

    def _verdicts(self, docs: DataFrame, sites: SiteExpressions) -> DataFrame:
        texts = select_texts(docs, text_hash(), *_site_columns(sites))
        evidence = stage(self.classifier.with_evidence(texts), "evidence")
        priors = {label: head.prior for label, head in self.classifier.heads.items()}
        rejection_reason = when(~col("has_words"), "empty")
        for label in priors:
            rejection_reason = rejection_reason.when(
                col(f"{label}_score") < self.min_score, label
            )
        scored = with_site_posteriors(evidence, priors)
        decision_columns = {
            "rejected_for": rejection_reason,
            "kept": rejection_reason.isNull(),
        }
        return scored.withColumns(decision_columns).drop("has_words")


def with_site_posteriors(evidence: DataFrame, priors: Mapping[str, float]) -> DataFrame:
    """Add site rates and scores to staged rows of ``host``, ``path`` and ``<label>_evidence``.

    ``priors`` maps each label to the positive rate assumed before using any site information.
    """
    text_probs = {
        label: _posterior(lit(prior), label) for label, prior in priors.items()
    }
    path_stats = evidence.groupBy("host", "path").agg(
        count("*").alias("path_rows"),
        *[F.sum(prob).alias(f"{label}_path_sum") for label, prob in text_probs.items()],
        *[
            F.sum(prob**2).alias(f"{label}_squares")
            for label, prob in text_probs.items()
        ],
    )
    path_stats = stage(path_stats, "paths")
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_rows").alias("host_rows"),
        *[F.sum(f"{label}_path_sum").alias(f"{label}_host_sum") for label in priors],
    )
    host_stats = stage(host_stats, "hosts")

    joined = evidence
    for stats, join_keys in ((host_stats, ["host"]), (path_stats, ["host", "path"])):
        key_counts = stats.select(
            *join_keys, col(f"{join_keys[-1]}_rows").alias("n_rows")
        )
        joined = join_lookup(joined, stats, join_keys, key_counts=key_counts)

    def shrink_rate(
        label: str, level: str, prior_rate: Column, strength: float
    ) -> Column:
        leave_one_out_sum = col(f"{label}_{level}_sum") - text_probs[label]
        posterior = (leave_one_out_sum + strength * prior_rate) / (
            col(f"{level}_rows") - 1 + strength
        )
        return when(col("host").isNull(), prior_rate).otherwise(posterior)

    posterior_columns = []
    for label in priors:
        shrinkage = _estimate_shrinkage(path_stats, label)
        host_rate = shrink_rate(
            label, "host", lit(shrinkage.rate), shrinkage.host_strength
        )
        path_rate = shrink_rate(label, "path", host_rate, shrinkage.path_strength)
        posterior_columns += [
            host_rate.alias(f"{label}_host_rate"),
            path_rate.alias(f"{label}_path_rate"),
            _posterior(path_rate, label).alias(f"{label}_score"),
        ]
    return joined.select(*evidence.columns, *posterior_columns)


def _estimate_shrinkage(path_stats: DataFrame, label: str) -> Shrinkage:
    """Estimate shrinkage parameters by the method of moments, using a nested ANOVA."""
    size = col("path_rows").cast("double")
    total = col(f"{label}_path_sum")
    host_stats = path_stats.groupBy("host").agg(
        count("*").alias("n_paths"),
        F.sum(size).alias("n"),
        F.sum(total).alias("total"),
        F.sum(f"{label}_squares").alias("squares"),
        F.sum(total**2 / size).alias("path_squares"),
        (F.sum(total) ** 2 / F.sum(size)).alias("host_squares"),
        (F.sum(size**2) / F.sum(size)).alias("path_sizes"),
        (F.sum(size) ** 2).alias("host_sizes"),
        lit(1).alias("n_hosts"),
    )
    sums = host_stats.agg(
        *[F.sum(column).alias(column) for column in host_stats.columns[1:]]
    ).first()
    if not sums.n:
        return Shrinkage(0.5, MAX_STRENGTH, MAX_STRENGTH)
    host_strength = _estimate_prior_strength(
        within=(sums.squares - sums.host_squares) / max(sums.n - sums.n_hosts, 1),
        between=sums.host_squares - sums.total**2 / sums.n,
        freedom=sums.n_hosts - 1,
        exposure=sums.n - sums.host_sizes / sums.n,
    )
    path_strength = _estimate_prior_strength(
        within=(sums.squares - sums.path_squares) / max(sums.n - sums.n_paths, 1),
        between=sums.path_squares - sums.host_squares,
        freedom=sums.n_paths - sums.n_hosts,
        exposure=sums.n - sums.path_sizes,
    )
    return Shrinkage(sums.total / sums.n, host_strength, path_strength)


def _estimate_prior_strength(
    within: float, between: float, freedom: int, exposure: float
) -> float:
    """Return the clamped ratio of within-group to noise-corrected between-group variance."""
    excess_variation = between - freedom * within
    if not freedom or excess_variation <= 0:
        return MAX_STRENGTH
    return min(max(within * exposure / excess_variation, MIN_STRENGTH), MAX_STRENGTH)


def _posterior(prior: Column, label: str) -> Column:
    """Update ``prior`` with a document's evidence for ``label`` using Bayes' rule."""
    prior = least(greatest(prior, lit(_MIN_RATE)), lit(1 - _MIN_RATE))
    return 1 / (1 + (1 / prior - 1) * exp(-col(f"{label}_evidence")))


def _site_columns(sites: SiteExpressions) -> list[Column]:
    return [
        expr(sql).cast("string").alias(level) for level, sql in sites._asdict().items()
    ]
