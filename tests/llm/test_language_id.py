"""Test the language identification model's held-out accuracy and its components."""

import zlib
from collections import Counter

import numpy as np
import pytest

from spendgrid.llm import queries
from spendgrid.llm.ftrl import Ftrl, fit_temperature, softmax
from spendgrid.llm.language_id import LanguageModel
from spendgrid.runtime.files import Folder
from spendgrid.runtime.session import create_small_dataframe
from tests.llm.support import (
    collect_multiset,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ba de ki lo mu na re si to vu",
    "bb": "ст ор ни ка ли",
    "cc": "sch ung ei ä tz",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(i, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(20)
    ]
    edge_case_rows = [
        (None, "dd"),
        ("123", "ee"),
        ("unlabelled", None),
        *[rows[0]] * 30,
    ]
    df = create_small_dataframe(
        spark, rows + edge_case_rows, {"text": "string", "lang": "string"}
    )
    return with_conflicting_columns(df)


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, max_training_rows=45)


def test_predicts_language_of_held_out_documents(spark, sample_tables, documents):
    rows = (
        queries.languages(spark, sample_tables)
        .join(documents.drop("text"), "doc_id")
        .collect()
    )
    assert len(rows) == documents.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == row.lang for row in held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.06)


def test_predict_handles_edge_cases(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 345 !?"),
        (2, generate_text(99, 3, SYLLABLES["bb"])),
    ]
    predictions = model.predict(make_docs_df(spark, rows)).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1,
        901,
        902,
        903,
        None,
    }
    assert {(2, "bb"), (904, "aa")} <= {
        (row.doc_id, row.lang_pred) for row in predictions
    }
    assert model.predict(make_docs_df(spark, [])).count() == 0


def test_predict_uses_full_text(spark, model):
    text = f"{generate_text(1, 2_000, SYLLABLES['aa'][:5])} {generate_text(2, 20_000, SYLLABLES['cc'])}"
    assert model.predict(make_docs_df(spark, [(1, text)])).first().lang_pred == "cc"


def test_fit_is_independent_of_partitioning(labelled, model):
    refitted_model = LanguageModel.fit(labelled.repartition(3), max_training_rows=45)
    assert np.array_equal(refitted_model.weights, model.weights)
    assert refitted_model.temperature == model.temperature


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    folder = Folder(spark, str(tmp_path))
    docs_df = make_docs_df(spark, make_edge_case_rows())
    model.save(folder)
    assert collect_multiset(
        LanguageModel.load(folder).predict(docs_df)
    ) == collect_multiset(model.predict(docs_df))


def test_larger_l1_penalty_increases_sparsity(labelled, model):
    sparse_model = LanguageModel.fit(labelled, max_training_rows=45, ftrl=Ftrl(l1=0.3))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_docs_df(spark, [(1, "some words")])
    assert collect_multiset(LanguageModel.fit(docs_df).predict(docs_df)) == Counter(
        [(1, "und", 0.0)]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 3)) * 2
    labels = (rng.random((5_000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
