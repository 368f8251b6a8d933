"""Test that each pipeline stage is applied to the output of the previous stage."""

import pytest

import corpus_pipeline
from spendgrid.llm.corpus import read_corpus_table
from spendgrid.llm.sentence_pieces import PieceTokenizer
from tests.llm.support import collect_multiset, make_docs_df, make_edge_case_rows
from tests.llm.test_decontamination import find_exact_matches
from tests.llm.test_near_duplicates import brute_force_deduplicate
from tests.llm.test_quality_rules import statistics
from tests.support import SimulatedJobFailure, stop_at


def test_end_to_end_on_sample_corpus(
    spark, sample_tables, documents, labels, sample_texts, tmp_path
):
    tokens_df = corpus_pipeline.run(spark, sample_tables, str(tmp_path))
    stage_dfs = [
        read_corpus_table(spark, tmp_path, name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == documents.dtypes for df in stage_dfs[:-1])
    rule_filtered, classifier_filtered, deduplicated, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[:-1]
    )

    assert sample_texts.items() > rule_filtered.items() > classifier_filtered.items()
    labels_by_id = {row.doc_id: row for row in labels.collect()}
    valid_ids = {i for i, row in labels_by_id.items() if row.quality and not row.toxic}
    valid_ids = {i for i in valid_ids if not statistics(sample_texts[i])[-1]}
    assert len(valid_ids & classifier_filtered.keys()) >= 0.98 * len(valid_ids)
    assert (
        not {i for i, row in labels_by_id.items() if not row.quality}
        & classifier_filtered.keys()
    )

    canonical_ids = {
        i
        for i, *_, is_canonical in brute_force_deduplicate(
            classifier_filtered.items(), 5
        )
        if is_canonical
    }
    assert deduplicated.keys() == canonical_ids < classifier_filtered.keys()
    benchmark_items = spark.read.parquet(f"{sample_tables}/benchmark.parquet").collect()
    matches = zip(
        deduplicated,
        find_exact_matches(deduplicated.values(), benchmark_items),
        strict=True,
    )
    assert (
        decontaminated.keys()
        == {i for i, (_, positions, _) in matches if not positions}
        < deduplicated.keys()
    )
    assert dict(PieceTokenizer.load().decode(tokens_df).collect()) == decontaminated


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES[:-1]))
def test_filter_stage_returns_subset_of_input(spark, small_tables, name, rows):
    docs_df = make_docs_df(spark, rows)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_tables)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_multiset(filtered_df) <= collect_multiset(docs_df)


def test_interrupted_run_resumes_and_rejects_different_input(
    spark, small_tables, sample_tables, tmp_path, monkeypatch
):
    applied_divisors, output_dir = [], str(tmp_path)

    def make_filter_stage(divisor):
        def drop_multiples(spark, docs_df, input_dir):
            applied_divisors.append(divisor)
            return docs_df.filter(docs_df.doc_id % divisor != 0)

        return f"without_{divisor}", drop_multiples

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(n) for n in (2, 3, 5)]
    )
    fail_before_commit = stop_at(
        corpus_pipeline, "mark_finished", lambda _, path: "without_3" in path
    )
    with fail_before_commit, pytest.raises(SimulatedJobFailure):
        corpus_pipeline.run(spark, small_tables, output_dir)
    result_df = corpus_pipeline.run(spark, small_tables, output_dir)

    input_ids = collect_multiset(
        read_corpus_table(spark, small_tables, "documents"), "doc_id"
    )
    assert collect_multiset(result_df, "doc_id") == {
        (i,): 1 for (i,) in input_ids if i % 2 and i % 3 and i % 5
    }
    assert applied_divisors == [2, 3, 3, 5]
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run(spark, sample_tables, output_dir)
