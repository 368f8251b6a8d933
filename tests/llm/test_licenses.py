"""Test license scanning against a brute-force search and on synthetic notices."""

from collections import Counter

import pytest

from spendgrid.llm import queries
from spendgrid.llm.license_templates import TEMPLATES, Template
from spendgrid.llm.licenses import LicenseIndex
from tests.llm.support import (
    collect_multiset,
    make_docs_df,
    make_edge_case_rows,
    plain,
    generate_text,
    make_ngrams,
)
from tests.support import get_physical_plan

PHRASES = {
    ("under", "the", "mit", "license"): "mit",
    ("apache", "license", "version", "2"): "apache-2",
    ("cc", "by", "nc"): "cc-by-nc",
}


def expected_license_matches(text):
    words = plain(text)
    matches = [
        (i, ngram)
        for n in (3, 4)
        for i, ngram in enumerate(make_ngrams(words, n))
        if ngram in PHRASES
    ]
    starts = [i for i, _ in matches]
    labels = sorted({PHRASES[ngram] for _, ngram in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def notices(spark, texts, templates=TEMPLATES):
    docs_df = make_docs_df(spark, list(enumerate(texts)))
    return [
        row.notices
        for row in sorted(LicenseIndex.fit(docs_df, templates).scan(docs_df).collect())
    ]


def test_query_finds_every_base_phrase(spark, sample_texts, tmp_path):
    rows = [
        *sample_texts.items(),
        *make_edge_case_rows(),
        (1001, "CC BY-NC cc_by_nc; under the under the MIT license"),
        (
            1002,
            "MIT license by nc, under the MIT licensé and the Apache License Version 20",
        ),
        (1003, f"{generate_text(1, 20_000)} Apache License,\nVersion 2"),
    ]
    make_docs_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_scan(spark, str(tmp_path))
    result_rows = result_df.collect()
    assert Counter(row[:6] for row in result_rows) == Counter(
        (i, *expected_license_matches(text)) for i, text in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in result_rows
    )
    assert all(
        0.6 <= row.score <= 1 if row.labels else row.score == 0 for row in result_rows
    )
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in result_rows}
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Join")
    )


def test_every_template_matches_its_own_text(spark):
    notices_per_doc = notices(
        spark, [f"two words {template.wording} more" for template in TEMPLATES]
    )
    for index, template in enumerate(TEMPLATES):
        assert (
            2,
            2 + len(template.words),
            index,
            template.label,
            1.0,
        ) in notices_per_doc[index]


def test_fuzzy_match_requires_key_phrases_near_expected_positions(spark):
    notice_format = "under the {} of the GNU General Public License as {} by the Free Software Foundation, {}"
    texts = [
        notice_format.format(
            "conditions", "first published", "either version 3 of the License"
        ),
        notice_format.format("terms", "published", "either version 2 of the License"),
        notice_format.format("terms", "published", "either version of the License"),
        notice_format.format(
            "terms", "published", f"{generate_text(1, 9)} version 3 of the License"
        ),
        "License Public General GNU, version 3",
    ]
    notices_per_doc = notices(spark, texts)
    labels = [
        [notice.label for notice in doc_notices] for doc_notices in notices_per_doc
    ]
    assert labels == [["gpl-3"], ["gpl-2"], [], [], []]
    assert 0.6 < notices_per_doc[0][0].score < notices_per_doc[1][0].score == 1


def test_missing_rare_word_scores_lower_than_missing_common_word(spark):
    texts = ["rare key phrase", "key phrase common", *["common"] * 20]
    template = Template("own", "rare [key phrase] common")
    missing_common, missing_rare, *_ = notices(spark, texts, [template])
    assert missing_common[0].score > missing_rare[0].score


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    docs_df = make_docs_df(spark, [])
    assert collect_multiset(LicenseIndex.fit(docs_df).scan(docs_df)) == Counter()
    with pytest.raises(ValueError, match="key phrase"):
        Template("own", "nothing is mandatory")
