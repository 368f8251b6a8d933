"""Test the quality classifier on held-out labels and site posteriors on fixed evidence."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spendgrid.llm import queries
from spendgrid.llm.quality_classifier import (
    QualityClassifier,
    SiteExpressions,
    with_site_posteriors,
)
from spendgrid.llm.text_evidence import BagsOfWords, TextClassifier
from spendgrid.runtime.files import Folder
from spendgrid.runtime.session import create_small_dataframe
from tests.llm.support import (
    collect_multiset,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)

SOUND, JUNK, UNCLEAR = 8.0, -8.0, 0.0


@pytest.fixture(scope="module")
def model(documents, labels):
    return QualityClassifier.fit(documents, labels.filter("doc_id % 4 != 0"))


def compute_site_posteriors(spark, rows):
    """Score ``(host, path, evidence)`` rows and return those with zero evidence, keyed by site."""
    schema = {"host": "string", "path": "string", "quality_evidence": "double"}
    result_df = with_site_posteriors(
        create_small_dataframe(spark, rows, schema), {"quality": 0.5}
    )
    assert result_df.count() == len(rows)
    return {
        (row.host, row.path): row
        for row in result_df.filter("quality_evidence = 0").collect()
    }


def test_classifies_held_out_clean_low_quality_and_toxic_documents(
    model, documents, labels
):
    predictions = (
        model.judge(documents).join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    )
    clean_kept = [row.kept for row in predictions if row.quality and not row.toxic]
    low_quality_kept = [row.kept for row in predictions if not row.quality]
    toxic_flagged = [
        row.toxic_score < 0.5 for row in predictions if row.toxic and row.quality
    ]
    assert sum(clean_kept) >= 0.97 * len(clean_kept)
    assert sum(low_quality_kept) <= 0.1 * len(low_quality_kept)
    assert sum(toxic_flagged) >= 0.4 * len(toxic_flagged)


def test_detects_toxic_words_with_unseen_suffixes_or_punctuation(spark):
    # "grumph" and its suffixed variants are synthetic stand-ins for toxic words.
    def generate_toxic_text(seed):
        return f"{generate_text(seed, 60)} grumph{generate_text(-seed, 1)} grumph"

    rows = [
        (i, generate_toxic_text(i) if i % 5 == 0 else generate_text(i, 62))
        for i in range(300)
    ]
    label_rows = [(i, int(i % 5 == 0)) for i, _ in rows]
    labels_df = create_small_dataframe(
        spark, label_rows, {"doc_id": "bigint", "toxic": "int"}
    )
    model = QualityClassifier.fit(make_docs_df(spark, rows), labels_df, {"toxic": 0})

    endings = {
        1: "grumphish grumphery",
        2: '"Grumph!" (grumph)',
        3: generate_text("more", 2),
    }
    unseen_df = make_docs_df(
        spark,
        [(i, f"{generate_text('new', 60)} {ending}") for i, ending in endings.items()],
    )
    assert collect_multiset(model.filter(unseen_df), "doc_id") == Counter([(3,)])


def test_counts_consecutive_repeated_words_per_text():
    texts = ["buy Buy, buy! now", "", "now", "now buy now", "buy"]
    assert BagsOfWords(pa.array(texts)).n_echoes.tolist() == [2, 0, 0, 0, 0]
    assert BagsOfWords(pa.array([""])).n_echoes.tolist() == [0]


def test_ambiguous_document_score_approaches_site_rate_with_more_evidence(spark):
    evidence_by_site = {
        ("good", "news"): [SOUND] * 200,
        ("good", "spam"): [JUNK] * 50,
        ("good", "new"): [],
        ("bad", "news"): [JUNK] * 150,
        ("small", "news"): [SOUND],
        ("unseen", None): [],
        (None, None): [JUNK] * 5,
    }
    rows = [
        (*site, evidence)
        for site, site_evidence in evidence_by_site.items()
        for evidence in [*site_evidence, UNCLEAR]
    ]
    scores = {
        site: row.quality_score
        for site, row in compute_site_posteriors(spark, rows).items()
    }
    global_rate = (201 + len(evidence_by_site) / 2) / len(rows)
    assert scores["good", "news"] > 0.95 > scores["good", "new"] > 0.7
    assert max(scores["good", "spam"], scores["bad", "news"]) < 0.1
    assert global_rate < scores["small", "news"] < scores["good", "news"] - 0.1
    assert scores["unseen", None] == pytest.approx(global_rate, abs=1e-3)
    assert scores[None, None] == pytest.approx(global_rate, abs=1e-3)


def test_site_rates_are_pooled_when_differences_are_sampling_noise(spark):
    counts_by_host = {"a": (31, 9), "b": (30, 10), "c": (29, 11)}
    rows = [
        (host, "", evidence)
        for host, (n_high_quality, n_low_quality) in counts_by_host.items()
        for evidence in [SOUND] * n_high_quality + [JUNK] * n_low_quality + [UNCLEAR]
    ]
    rates = [
        row.quality_path_rate for row in compute_site_posteriors(spark, rows).values()
    ]
    assert rates == pytest.approx([91.5 / 123] * 3, abs=1e-3)


def test_derives_host_and_path_from_url(spark, model):
    urls = [
        (1, "https://Blog.example.org/en/1.html?x"),
        (2, "not an address"),
        (3, None),
    ]
    docs_df = create_small_dataframe(spark, urls, {"doc_id": "bigint", "url": "string"})
    scored_df = model.judge(
        docs_df.withColumn("text", lit("some words")), SiteExpressions.from_url()
    )
    expected = [(1, "blog.example.org", "en"), (2, None, None), (3, None, None)]
    assert collect_multiset(scored_df, "doc_id", "host", "path") == Counter(expected)


def test_edge_cases_are_scored_and_filtered_per_row(spark, model, sample_texts):
    # A synthetic, deliberately corrupted text shares its ID with a high-quality document.
    rows = [*make_edge_case_rows(), (1, sample_texts[14]), (1, "BUY!! NOW$$$ " * 100)]
    docs_df = make_docs_df(spark, rows)
    predictions = model.judge(docs_df).collect()
    filtered_df = model.filter(docs_df)
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id for row in predictions if row.rejected_for == "empty"} == {
        901,
        902,
        903,
        None,
    }
    assert filtered_df.columns == docs_df.columns
    assert collect_multiset(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in predictions if row.kept
    )
    assert collect_multiset(filtered_df.filter("doc_id = 1"), "text") == Counter(
        [(sample_texts[14],)]
    )


def test_rejects_only_empty_texts_without_examples_of_both_classes(
    spark, model, labels
):
    docs_df = make_docs_df(spark, [(1, "words"), (2, None)])
    untrained = QualityClassifier.fit(docs_df, labels.limit(0))
    assert collect_multiset(untrained.judge(docs_df), "doc_id", "kept") == Counter(
        [(1, True), (2, False)]
    )
    assert model.filter(docs_df.limit(0)).count() == 0


def test_query_scores_every_document(spark, small_tables):
    rows = queries.quality_scores(spark, small_tables).collect()
    assert len(rows) == spark.read.parquet(f"{small_tables}/documents.parquet").count()
    assert 0.6 < sum(row.kept for row in rows) / len(rows) < 0.95


def test_save_and_load_preserves_evidence_scores(spark, model, documents, tmp_path):
    folder = Folder(spark, str(tmp_path))
    texts_df = documents.select("doc_id", "text")
    model.save(folder)
    reloaded = QualityClassifier.load(folder).classifier
    assert collect_multiset(reloaded.with_evidence(texts_df)) == collect_multiset(
        model.classifier.with_evidence(texts_df)
    )

    untrained = QualityClassifier(TextClassifier({}), min_score=0.7)
    untrained.save(folder)
    assert QualityClassifier.load(folder) == untrained
