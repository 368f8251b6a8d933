"""Identify the language of a text from TF-IDF-weighted character n-grams.

The n-grams are hashed to a fixed number of features, which bounds the model size regardless of
corpus size. Document frequencies are computed over all labeled texts. The logistic regression is
trained on a bounded sample, part of which is held out to calibrate its probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    get,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    when,
    xxhash64,
)

from spendgrid.functions.numbers import look_up
from spendgrid.llm.batches import (
    Batches,
    get_string_bytes,
    decode_code_points,
    build_list_array,
    map_batches,
    map_column,
    parent_indices,
    run_starts,
    slice_batches,
    segment_sums,
)
from spendgrid.llm.corpus import select_texts
from spendgrid.llm.ftrl import Ftrl, fit_temperature, softmax
from spendgrid.llm.model_files import read_arrays, write_arrays
from spendgrid.runtime.files import Folder
from spendgrid.runtime.scratch import scratch_scope, stage
from spendgrid.runtime.sizing import repartition_if_small

UNDETERMINED = "und"

MAX_NGRAM = 3
_FEATURE_BITS = 18
N_FEATURES = 2**_FEATURE_BITS

_EXAMPLES_PER_SHARD = 1_000
_CALIBRATE_EVERY = 5


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: sorted languages, per-feature IDF and feature-by-language weights."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, docs: DataFrame, max_training_rows: int = 8_000, ftrl: Ftrl = Ftrl()
    ) -> Self:
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        The regression uses at most ``max_training_rows`` distinct, untruncated texts, balanced
        across languages where there is enough data. With no usable rows, the model always predicts
        ``und``. Training state takes 2 MB per language, and the model 1 MB per language.
        """
        labeled = docs.filter(col("lang").isNotNull() & _has_letter()).select(
            "text", "lang"
        )
        n_texts = count_distinct(xxhash64("text"))
        lang_counts = dict(sorted(labeled.groupBy("lang").agg(n_texts).collect()))
        n_languages = max(len(lang_counts), 1)
        model = cls(
            tuple(lang_counts),
            _inverse_document_frequencies(
                repartition_if_small(labeled.select("text"), round_robin=True)
            ),
            np.zeros((N_FEATURES, n_languages), np.float32),
        )
        if not lang_counts:
            return model

        with scratch_scope(docs.sparkSession):
            sample = _balanced_sample(
                labeled, lang_counts, max(max_training_rows // n_languages, 1)
            )
            examples = stage(model._with_features(sample), "language-examples")
            train_df = examples.filter("NOT calibrates")
            model = replace(model, weights=ftrl.fit(train_df, N_FEATURES, n_languages))
            return replace(
                model, temperature=model._temperature(examples.filter("calibrates"))
            )

    def save(self, folder: Folder) -> None:
        """Save the model to ``language_model.npz`` in ``folder``."""
        write_arrays(folder, "language_model", **vars(self))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a model written to ``folder`` by ``save``."""
        arrays = read_arrays(folder, "language_model")
        languages = tuple(arrays["languages"].tolist())
        return cls(
            languages, arrays["idf"], arrays["weights"], arrays["temperature"].item()
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and its calibrated probability ``score`` for each row.

        Text that is null or has no letters gets ``und`` with score 0. Ties resolve to the first
        language. Only the text is used, so duplicate rows and rows with null ids are preserved.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> list[pa.Array]:
            model = broadcast_model.value
            probabilities = softmax(
                model._logits(*_tf_idf(texts, model.idf)) / model.temperature
            )
            return [
                pa.array(probabilities.argmax(axis=1)),
                pa.array(probabilities.max(axis=1)),
            ]

        texts = select_texts(docs).withColumn(
            "known", _has_letter() & lit(bool(self.languages))
        )
        language = get(lit([*self.languages, UNDETERMINED]), col("best").cast("int"))
        return map_column(
            texts, "text", predict_batch, "best bigint, probability double"
        ).select(
            "doc_id",
            when(col("known"), language).otherwise(UNDETERMINED).alias("lang_pred"),
            when(col("known"), col("probability")).otherwise(0.0).alias("score"),
        )

    def _logits(
        self, offsets: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        return np.column_stack(
            [
                segment_sums(values * weights[features], offsets)
                for weights in self.weights.T
            ]
        )

    def _with_features(self, sample: DataFrame) -> DataFrame:
        broadcast_idf = sample.sparkSession.sparkContext.broadcast(self.idf)

        def vectorize(texts: pa.Array) -> list[pa.Array]:
            offsets, features, values = _tf_idf(texts, broadcast_idf.value)
            return [
                build_list_array(offsets, features),
                build_list_array(offsets, values),
            ]

        return map_column(
            sample, "text", vectorize, "features array<int>, values array<float>"
        )

    def _temperature(self, holdout_df: DataFrame) -> float:
        broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(self)

        def compute_logits(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                features, values = (
                    batch[n].flatten().to_numpy() for n in ("features", "values")
                )
                logits = broadcast_model.value._logits(
                    batch["features"].offsets.to_numpy(), features, values
                )
                yield pa.record_batch(
                    {"label": batch["label"], "logits": logits.tolist()}
                )

        rows = sorted(
            map_batches(
                holdout_df, compute_logits, "label int, logits array<double>"
            ).collect()
        )
        labels = np.array([row.label for row in rows])
        return fit_temperature(np.array([row.logits for row in rows]), labels)


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _balanced_sample(
    labeled: DataFrame, lang_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample the ``quota`` distinct texts with the smallest hashes per language and assign shards.

    Prefiltering on the hash keeps slightly more rows than the quota, which avoids shuffling all of
    a language's rows.
    """
    normalized_hash = xxhash64("text") / 2.0**64 + 0.5
    fractions = {
        lang: (1.2 * quota + 100) / count for lang, count in lang_counts.items()
    }
    n_shards = (
        1
        + sum(min(count, quota) for count in lang_counts.values())
        // _EXAMPLES_PER_SHARD
    )
    return (
        labeled.filter(normalized_hash <= look_up(fractions, col("lang")))
        .distinct()
        .withColumn(
            "rank",
            row_number().over(Window.partitionBy("lang").orderBy(normalized_hash)),
        )
        .filter(col("rank") <= quota)
        .select(
            look_up({lang: i for i, lang in enumerate(lang_counts)}, col("lang")).alias(
                "label"
            ),
            pmod(xxhash64("rank"), lit(n_shards)).alias("shard"),
            xxhash64("lang", "text").alias("order"),
            (col("rank") % _CALIBRATE_EVERY == 0).alias("calibrates"),
            "text",
        )
    )


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams per text, in CSR format: offsets, sorted feature indices and counts."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    offsets = np.append(0, np.cumsum(pc.utf8_length(padded).to_numpy()))
    code_points = np.maximum(decode_code_points(get_string_bytes(padded)), ord(" "))
    row_keys = parent_indices(offsets) << _FEATURE_BITS
    hashes = np.zeros_like(code_points)
    keys = []
    for n in range(MAX_NGRAM):
        n_starts = len(code_points) - n
        hashes = (hashes[:n_starts] + code_points[n:]) * np.uint32(0x9E3779B1)
        keys.append(
            (row_keys[n:] | hashes >> 32 - _FEATURE_BITS)[
                row_keys[n:] == row_keys[:n_starts]
            ]
        )
    keys = np.concatenate(keys)
    keys.sort()
    starts = run_starts(keys)
    unique_keys = keys[starts]
    counts = np.diff(starts, append=len(keys))
    offsets = np.searchsorted(unique_keys >> _FEATURE_BITS, np.arange(len(texts) + 1))
    return offsets, (unique_keys % N_FEATURES).astype(np.int32), counts


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute L2-normalized TF-IDF vectors with sublinear TF, in the ``_ngram_counts`` format."""
    offsets, features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    values /= np.repeat(np.sqrt(segment_sums(values**2, offsets)), np.diff(offsets))
    return offsets, features, values


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each feature.

    Each task accumulates document frequencies in an array with one entry per feature, plus a final
    entry for the total document count.
    """

    def count_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_FEATURES + 1, np.int64)
        for batch in slice_batches(batches, "text"):
            counts += np.bincount(
                _ngram_counts(batch["text"])[1], minlength=len(counts)
            )
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    sanitized_texts = texts.select(make_valid_utf8("text").alias("text"))
    partial_counts = map_batches(
        sanitized_texts, count_documents, "feature bigint, n bigint"
    )
    features, totals = partial_counts.groupBy("feature").sum("n").toArrow().columns
    counts = np.zeros(N_FEATURES + 1)
    counts[features.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)
