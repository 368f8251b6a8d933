"""Fixtures that expose the sample corpus as DataFrames and as a doc_id-to-text mapping."""

import pytest

from spendgrid.llm.corpus import read_corpus_table


@pytest.fixture(scope="session")
def documents(spark, sample_tables):
    return read_corpus_table(spark, sample_tables, "documents")


@pytest.fixture(scope="session")
def labels(spark, sample_tables):
    return read_corpus_table(spark, sample_tables, "labels")


@pytest.fixture(scope="session")
def sample_texts(documents):
    return dict(documents.select("doc_id", "text").collect())
