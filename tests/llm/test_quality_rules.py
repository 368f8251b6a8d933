"""Test text statistics against a pure Python reference and learned rules on held-out rows."""

from collections import Counter

import numpy as np

from spendgrid.llm import queries
from spendgrid.llm.decision_list import (
    Condition,
    SequentialCoveringLearner,
    Rule,
    first_matching_rule,
)
from spendgrid.llm.quality_rules import COUNT_COLUMNS, QualityRules
from spendgrid.runtime.files import Folder
from tests.llm.support import (
    collect_multiset,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    make_ngrams,
    split_on_whitespace,
)
from tests.support import get_physical_plan


def statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = make_ngrams(words, 8)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_query_matches_python_reference(spark, sample_tables, sample_texts):
    result_df = queries.quality_rules(spark, sample_tables)
    expected = Counter(
        (doc_id, *statistics(text)) for doc_id, text in sample_texts.items()
    )
    assert (
        collect_multiset(result_df, "doc_id", *COUNT_COLUMNS, "base_failed") == expected
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Join")
    )


def test_handles_edge_cases_and_threshold_boundaries(spark):
    passage = generate_text(0, 15)
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 19)),
        (2, generate_text(2, 20)),
        (3, f"{passage} {generate_text(3, 70)} {passage}"),
        (4, f"{passage} {generate_text(4, 69)} {passage}"),
        (5, "a " * 8),
        (6, "a " * 9),
        (7, "x\n \nx\n \nx\r\n<x>\n\n"),
    ]
    docs_df = make_docs_df(spark, rows)
    expected = Counter((doc_id, *statistics(text)) for doc_id, text in rows)
    assert (
        collect_multiset(
            QualityRules().judge(docs_df), "doc_id", *COUNT_COLUMNS, "base_failed"
        )
        == expected
    )

    filtered_df = QualityRules().filter(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df, "doc_id", "text") == Counter(
        row for row in rows if not statistics(row[1])[-1]
    )


def test_learned_rules_separate_held_out_documents_by_quality(documents, labels):
    model = QualityRules.fit(documents, labels.filter("doc_id % 3 != 0"))
    predictions_df = model.judge(documents).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        predictions_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert model.rules
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]


def test_training_sample_is_bounded_and_independent_of_partitioning(documents, labels):
    model = QualityRules.fit(documents, labels, max_training_rows=150)
    assert model == QualityRules.fit(
        documents.repartition(5), labels, max_training_rows=150
    )
    assert QualityRules.fit(documents, labels, max_training_rows=1).rules == ()


def test_handles_empty_inputs(documents, labels):
    assert QualityRules.fit(documents, labels.limit(0)).rules == ()
    assert (
        QualityRules.fit(documents.limit(0), labels).judge(documents.limit(0)).count()
        == 0
    )


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)

    def generate_examples(n):
        features = dict(zip("abcd", rng.random((4, n)), strict=True))
        return features, (features["a"] > 0.7) & (features["b"] < 0.4) | (
            features["c"] > 0.9
        )

    train_features, train_labels = generate_examples(4_000)
    rules = SequentialCoveringLearner().learn(
        train_features, train_labels ^ (rng.random(len(train_labels)) < 0.02)
    )
    test_features, test_labels = generate_examples(4_000)
    predictions = np.any([rule.covers(test_features) for rule in rules], axis=0)
    assert (predictions == test_labels).mean() > 0.99
    assert {"a", "b"} in [{c.statistic for c in rule.conditions[:2]} for rule in rules]


def test_sequential_covering_learns_no_rules_from_constant_feature():
    assert (
        SequentialCoveringLearner().learn({"a": np.ones(10)}, np.arange(10) % 2 == 0)
        == ()
    )


def test_reports_first_matching_rule(spark):
    rules = [Rule((Condition("id", ">", 1.5),)), Rule((Condition("id", ">", 0.5),))]
    rows = spark.range(3).select(first_matching_rule(rules)).collect()
    assert [row[0] for row in rows] == [None, "id > 0.5", "id > 1.5"]


def test_save_and_load_preserves_rule_order(spark, tmp_path):
    too_short = Condition("n_words", "<", 50.5)
    high_uppercase_ratio = Condition("upper_case_share", ">", 1 / 3)
    folder = Folder(spark, str(tmp_path))
    for model in (
        QualityRules(
            (Rule((too_short, high_uppercase_ratio)), Rule((high_uppercase_ratio,)))
        ),
        QualityRules(),
    ):
        model.save(folder)
        assert QualityRules.load(folder) == model
