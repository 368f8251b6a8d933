"""Interpretable quality filtering: two fixed rules, then a decision list learned from labels.

Statistics and rules are row-level Spark expressions, so evaluating a corpus takes a single scan
with no shuffle. Only the statistics of a bounded labelled sample are collected to the driver.
"""

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spendgrid.llm.corpus import sample_labelled_docs, select_texts
from spendgrid.llm.decision_list import (
    Condition,
    SequentialCoveringLearner,
    Rule,
    first_matching_rule,
)
from spendgrid.llm.expressions import (
    WHITESPACE_WORD_PATTERN,
    with_columns_evaluated_once,
    ratio,
    split_on_whitespace,
    total,
)
from spendgrid.runtime.files import Folder

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Learned rejection rules, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_training_rows: int = 20_000,
        learner: SequentialCoveringLearner = SequentialCoveringLearner(),
    ) -> Self:
        """Learn rules to reject documents that have ``label`` 0 but pass the fixed rules.

        At most ``max_training_rows`` labelled documents are used. Null labels are ignored, and
        without examples of both classes only the fixed rules apply.
        """
        sample = sample_labelled_docs(docs, labels, [label], max_training_rows)
        sample = sample.select("doc_id", "text", (col(label) == 0).alias("bad"))
        stat_names = list(_statistics())
        training_df = _with_statistics(sample, stat_names).filter(~col("base_failed"))
        rows = sorted(
            training_df.select("doc_id", "bad", "n_words", *stat_names).collect()
        )
        features = {
            name: np.array([row[name] for row in rows])
            for name in [*stat_names, "n_words"]
        }
        return cls(learner.learn(features, np.array([row.bad for row in rows], bool)))

    def save(self, folder: Folder) -> None:
        """Write ``quality_rules.json``, a hand-editable list of conditions per rule."""
        folder.write_json(
            "quality_rules", [asdict(rule)["conditions"] for rule in self.rules]
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load rules written to ``folder`` by ``save``."""
        saved_rules = folder.read_json("quality_rules")
        return cls(
            tuple(
                Rule(tuple(Condition(**fields) for fields in rule))
                for rule in saved_rules
            )
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Evaluate the rules on every row of ``docs``, including duplicate rows and null ids.

        ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
        ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words
        covered by a repeated 8-gram. ``base_failed`` flags documents with fewer than 20 words
        (including null or empty text) or over 30% repeated words. ``rule`` is the first matching
        learned rule, and ``kept`` is true if no fixed or learned rule matches.
        """
        evaluated = self._with_verdict(select_texts(docs))
        return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule")

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that ``judge`` marks as ``kept``."""
        texts = select_texts(docs, struct("*").alias("document"))
        return self._with_verdict(texts).filter("kept").select("document.*")

    def _with_verdict(self, texts: DataFrame) -> DataFrame:
        required_stats = {
            condition.statistic for rule in self.rules for condition in rule.conditions
        }
        return (
            _with_statistics(texts, sorted(required_stats - set(COUNT_COLUMNS)))
            .withColumn("rule", first_matching_rule(self.rules))
            .withColumn("kept", ~col("base_failed") & col("rule").isNull())
        )


def _statistics() -> dict[str, Column]:
    """Return the statistics available to learned rules, in addition to the word count."""
    n_words = col("n_words")
    word_chars = col("word_chars")
    return {
        "symbols_per_word": ratio(col("n_symbols"), n_words),
        "repeated_word_share": ratio(col("n_repeat_words"), n_words),
        "repeated_line_share": ratio(col("n_dup_lines"), size("lines")),
        # Unlike the type-token ratio, this barely decreases with length for good-quality text.
        "vocabulary_exponent": ratio(log(size(array_distinct("words"))), log(n_words)),
        "upper_case_share": ratio(_count_characters(r"\p{Lu}"), word_chars),
        "punctuation_share": ratio(_count_characters(r"\p{Punct}"), word_chars),
        "digit_share": ratio(_count_characters(r"\p{Nd}"), word_chars),
        "sentence_ends_per_word": ratio(_count_characters("[.!?]"), n_words),
        "mean_word_length": ratio(word_chars, n_words),
        "words_per_line": ratio(n_words, size("lines")),
    }


def _with_statistics(texts: DataFrame, stat_names: Iterable[str]) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``base_failed`` and the requested statistics."""
    words, lines = col("words"), col("lines")
    tokenized = with_columns_evaluated_once(
        texts,
        words=split_on_whitespace(col("text")),
        lines=F.filter(
            split("text", "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
        ),
    )
    with_repeats = with_columns_evaluated_once(
        _with_windows(tokenized), repeats=_positions_of_repeats(col("windows"))
    )
    with_counts = with_columns_evaluated_once(
        with_repeats,
        n_words=size(words).cast("long"),
        word_chars=length(concat_ws("", words)).cast("long"),
        n_symbols=_count_characters("[#*$%&|<>]").cast("long"),
        n_dup_lines=(size(lines) - size(array_distinct(lines))).cast("long"),
        n_repeat_words=_count_covered_words(col("repeats")).cast("long"),
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    statistics = _statistics()
    return with_columns_evaluated_once(
        with_counts,
        base_failed=(col("n_words") < MIN_WORDS) | too_repetitive,
        **{name: statistics[name] for name in stat_names},
    )


def _with_windows(df: DataFrame) -> DataFrame:
    """Add a 64-bit hash of each word 8-gram, computed by combining the hashes of its halves."""
    hashes = transform("words", lambda word: xxhash64(word))
    width = 1
    while width < REPEAT_WINDOW:
        df = with_columns_evaluated_once(df, **{f"runs_of_{width}": hashes})
        half_hashes = col(f"runs_of_{width}")
        n_windows = greatest(size(half_hashes) - width, lit(0))
        hashes = zip_with(
            F.slice(half_hashes, 1, n_windows),
            F.slice(half_hashes, width + 1, n_windows),
            lambda left, right: xxhash64(left, right),
        )
        width *= 2
    return with_columns_evaluated_once(df, windows=hashes)


def _count_characters(character_class: str) -> Column:
    return regexp_count("text", lit(character_class))


def _positions_of_repeats(values: Column) -> Column:
    """Return the ascending positions of all duplicated values, detected by sorting."""

    def filter_duplicated(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (get(sorted_entries, i - 1).value == entry.value)
            | (get(sorted_entries, i + 1).value == entry.value),
        )

    entries = transform(
        values, lambda value, i: struct(value.alias("value"), i.alias("at"))
    )
    duplicates = flatten(transform(array(sort_array(entries)), filter_duplicated))
    has_duplicates = size(array_distinct(values)) < size(values)
    return when(has_duplicates, sort_array(duplicates.at)).otherwise(array())


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``. The last one counts in full."""
    return total(
        transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
    )
