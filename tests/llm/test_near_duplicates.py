"""Test the similarity join and connected components against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from spendgrid.llm import queries
from spendgrid.llm.components import connected_components
from spendgrid.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from spendgrid.llm.shingle_sets import N_TOKENS, sketches
from spendgrid.runtime.session import create_small_dataframe
from spendgrid.runtime.sizing import BROADCAST_SETTING
from tests.llm.support import (
    collect_multiset,
    make_docs_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    make_ngrams,
    split_on_whitespace,
)
from tests.support import setting


def shingles(text, width):
    words = split_on_whitespace(lower_ascii(text))
    return set(make_ngrams(words, min(width, len(words)))) if words else set()


def reference_connected_components(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*[components.get(node, ()) for node in edge])
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_deduplicate(rows, width):
    doc_shingles = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if doc_id is not None and shingle_set
    ]
    candidates.sort(key=lambda row: len(row[1]))
    component_ids = reference_connected_components(
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 5 * len(a) >= 4 * len(b) and 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    return Counter(
        (i, len(shingle_set), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, shingle_set in doc_shingles
    )


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_query_matches_brute_force(spark, sample_tables, sample_texts):
    result_df = queries.near_duplicates(spark, sample_tables)
    assert collect_multiset(result_df) == brute_force_deduplicate(
        sample_texts.items(), 2
    )


def test_handles_edge_cases_transitive_matches_and_threshold_pairs(spark):
    rows = [
        *make_edge_case_rows(),
        *[
            (i, text)
            for i, text in enumerate(
                ["Word", "word\n", "word word", "É", "é", None, ""]
            )
        ],
        (10, generate_text("long", 29_000)),
        (11, generate_text("one text", 39)),
        (12, generate_text("another text", 39)),
        (13, generate_text("no id", 40)),
        *[
            (100 - i, make_numbered_words("chain", 5 * i, 5 * i + 60))
            for i in range(30)
        ],
        *[
            (1_000 + i, make_numbered_words(f"at{i // 2}-", 0, 41 + i % 2 * 10))
            for i in range(300)
        ],
        *[
            (2_000 + i, make_numbered_words(f"below{i // 2}-", 0, 40 + i % 2 * 10))
            for i in range(100)
        ],
    ]
    result_df = find_near_duplicates(
        make_docs_df(spark, rows), ChosenPathConfig(shingle_words=2)
    )
    assert collect_multiset(result_df) == brute_force_deduplicate(rows, 2)


def test_handles_clusters_exceeding_leaf_size_without_broadcast(spark):
    rng = random.Random(0)
    base_words = generate_text("base", 120).split()
    passage = generate_text("passage", 100)

    def make_variant(n_edits):
        positions = rng.sample(range(len(base_words)), n_edits)
        return " ".join(
            f"{rng.random()}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    texts = [
        *[generate_text("copy", 50)] * 150,
        *[make_variant(rng.randint(1, 4)) for _ in range(150)],
        *[f"{passage} {generate_text(i, rng.randint(10, 30))}" for i in range(100)],
    ]
    rng.shuffle(texts)
    with setting(spark, BROADCAST_SETTING, 0):
        docs_df = make_docs_df(spark, list(enumerate(texts)))
        result_df = find_near_duplicates(
            docs_df, ChosenPathConfig(leaf_size=16, max_depth=2)
        )
    assert collect_multiset(result_df) == brute_force_deduplicate(enumerate(texts), 5)


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 100)
    expected = [(1, text), (5, "b"), (6, None), (7, ""), (None, text), (None, text)]
    docs_df = make_docs_df(
        spark, [(3, text), (2, f"{text} more"), (1, text), (5, "c"), *expected]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_signature_agreement_matches_recall_assumptions():
    texts = [
        make_numbered_words(f"pair{i // 2}-", 0, 80 + i % 2 * 20) for i in range(4_000)
    ]
    signatures = b"".join(sketches(pa.array(texts), width=1, seed=42)[2].to_pylist())
    tokens = np.frombuffer(signatures, np.uint16).reshape(-1, 2, N_TOKENS)
    agreement = (tokens[:, 0] == tokens[:, 1]).sum(axis=1)
    assert agreement.mean() == pytest.approx(0.8 * N_TOKENS, rel=0.005)
    assert agreement.var() == pytest.approx(0.8 * 0.2 * N_TOKENS, rel=0.15)


def test_higher_recall_or_depth_requires_more_trees():
    n_trees = ChosenPathConfig().n_trees
    assert (
        ChosenPathConfig(recall=0.9).n_trees
        < n_trees
        < ChosenPathConfig(max_depth=8).n_trees
    )
    assert ChosenPathConfig(similarity_percent=100).n_trees == 1


def test_finds_connected_components_across_partitions(spark):
    path = random.Random(0).sample(range(-100, 100), 60)
    edges = [
        *pairwise(path),
        *[(1_000, leaf) for leaf in range(500, 700)],
        (7_000, 7_000),
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        edges_df = create_small_dataframe(
            spark, edges, {"node": "long", "other": "long"}
        )
        components_df = connected_components(edges_df, bytes_per_task=100)
    expected = [
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    ]
    assert collect_multiset(components_df) == Counter(expected)
