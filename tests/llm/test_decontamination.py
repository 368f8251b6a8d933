"""Test the prefix-filtered join against a brute-force sliding-window search."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from spendgrid.llm import queries
from spendgrid.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    find_contamination,
)
from spendgrid.runtime.session import create_small_dataframe
from spendgrid.runtime.sizing import BROADCAST_SETTING
from tests.llm.support import (
    collect_multiset,
    make_docs_df,
    make_edge_case_rows,
    plain,
    generate_text,
    make_ngrams,
)
from tests.support import setting

ITEM = generate_text("item", 30).split()
SHARED = generate_text("shared", 10)
BENCHMARK_ITEMS = [
    (2, " ".join(ITEM)),
    (10, f"{SHARED} first"),
    (9, f"second {SHARED}"),
    (3, "Short, ITEM"),
    (3, "École"),
    (4, "a b " * 6),
    (None, "an item without any id"),
    (5, None),
    (6, "?!"),
]
DOCS = [
    *make_edge_case_rows(),
    (1, f"{generate_text(1, 5)} {'; '.join(ITEM).upper()}"),
    (2, " ".join(ITEM[3:13])),
    (3, " ".join([*ITEM[:9], "gap", *ITEM[9:18]])),
    (4, f"{SHARED} gap {SHARED}"),
    (5, "a short-item and a short thing"),
    (5, "the same id with a clean text"),
    (6, "b a " * 5),
    (7, "b a " * 4 + "b"),
    (None, "An item without any id."),
    (8, f"{generate_text(8, 20_000)} {' '.join(ITEM[-10:])}"),
]


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, {"item_id": "bigint", "text": "string"})


def find_exact_matches(texts, items):
    """Yield the word count, matched word positions and matching item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, plain(text)) for item_id, text in items if plain(text)
    ):
        for ngram in make_ngrams(words, min(10, len(words))):
            item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for words in map(plain, texts):
        matches = [
            (i, ngram)
            for n in widths
            for i, ngram in enumerate(make_ngrams(words, n))
            if ngram in item_ids_by_ngram
        ]
        positions = {i + k for i, ngram in matches for k in range(len(ngram))}
        yield len(words), positions, {
            item_id for _, ngram in matches for item_id in item_ids_by_ngram[ngram]
        } - {None}


def expand_span_positions(row):
    return [position for span in row.spans for position in range(span.start, span.end)]


def test_query_matches_brute_force(spark, sample_tables, sample_texts):
    items = spark.read.parquet(f"{sample_tables}/benchmark.parquet").collect()
    expected = Counter()
    matches = find_exact_matches(sample_texts.values(), items)
    for doc_id, (n_words, positions, item_ids) in zip(
        sample_texts, matches, strict=True
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[
            doc_id, n_words, len(positions), len(item_ids), digest, bool(positions)
        ] += 1
    assert (
        collect_multiset(queries.benchmark_contamination(spark, sample_tables))
        == expected
    )
    assert any(contaminated for *_, contaminated in expected)


@pytest.mark.parametrize(("broadcast_bytes", "shingle_words"), [(10**7, 4), (0, 1)])
def test_handles_edge_cases_and_short_items(spark, broadcast_bytes, shingle_words):
    docs_df = make_docs_df(spark, DOCS)
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    with setting(spark, BROADCAST_SETTING, broadcast_bytes):
        rows = find_contamination(
            docs_df, benchmark_df, OverlapConfig(shingle_words=shingle_words)
        ).collect()
    doc_ids, texts = zip(*DOCS, strict=True)
    expected = Counter(
        (doc_id, n_words, len(positions), *sorted(positions), *sorted(item_ids))
        for doc_id, (n_words, positions, item_ids) in zip(
            doc_ids, find_exact_matches(texts, BENCHMARK_ITEMS), strict=True
        )
    )
    assert (
        Counter((*row[:3], *expand_span_positions(row), *row.item_ids) for row in rows)
        == expected
    )


def test_removes_only_contaminated_rows(spark):
    docs_df = make_docs_df(spark, DOCS)
    clean_df = decontaminate(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    matches = zip(
        DOCS,
        find_exact_matches([text for _, text in DOCS], BENCHMARK_ITEMS),
        strict=True,
    )
    assert clean_df.columns == docs_df.columns
    expected = Counter(row for row, (_, positions, _) in matches if not positions)
    assert collect_multiset(clean_df, "doc_id", "text") == expected


def test_partial_containment_of_whole_items_matches_brute_force(spark):
    rng = random.Random(0)
    items = [rng.choices("abcde", k=rng.randint(6, 14)) for _ in range(6)]
    texts = [rng.choices("abcde", k=rng.randint(1, 40)) for _ in range(60)]
    expected = {i: set() for i in range(len(texts))}
    for i, words in enumerate(texts):
        for item in items:
            item_shingles = set(make_ngrams(item, 2))
            for start in range(max(len(words) - len(item), 0) + 1):
                window = words[start : start + len(item)]
                if 100 * len(item_shingles & set(make_ngrams(window, 2))) >= 70 * len(
                    item_shingles
                ):
                    expected[i].update(range(start, start + len(window)))

    result_df = find_contamination(
        make_docs_df(spark, list(enumerate(map(" ".join, texts)))),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
        OverlapConfig(window_words=None, shingle_words=2, containment_percent=70),
    )
    assert {
        row.doc_id: set(expand_span_positions(row)) for row in result_df.collect()
    } == expected
    assert 5 < sum(map(bool, expected.values())) < 55


def test_handles_empty_inputs(spark):
    docs_df = make_docs_df(spark, DOCS[-5:-1])
    benchmark_df = make_benchmark_df(spark, BENCHMARK_ITEMS)
    assert collect_multiset(
        find_contamination(docs_df, benchmark_df.limit(0)), "contaminated"
    ) == Counter({(False,): 4})
    assert decontaminate(docs_df.limit(0), benchmark_df).count() == 0
