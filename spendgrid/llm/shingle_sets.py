"""Executor-side steps of the similarity join: shingling, MinHash sketching and set comparison.

A shingle is represented as a 64-bit hash, and a set as its shingles in ascending order.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from spendgrid.llm.batches import (
    Batches,
    get_string_bytes,
    hash_words,
    build_list_array,
    mix_hashes,
    get_offsets,
    parent_indices,
    run_starts,
    rebatch_by_key,
)
from spendgrid.llm.components import local_connected_components

# Number of MinHash values per signature, and the size of each in bytes.
N_TOKENS = 128
TOKEN_BYTES = 2

# Candidate groups up to this total weight are keyed by their minimum id, so that variants of
# the same small group, which every tree rediscovers, are merged and verified only once.
_MAX_MERGED_WEIGHT = 32

_SHINGLES_PER_PRODUCT = 2_048


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return distinct ``width``-word shingles per text; a shorter text has one, none if blank."""
    offsets, word_hashes = hash_words(texts)
    n_words = np.diff(offsets)
    words_remaining = np.repeat(offsets[1:], n_words) - np.arange(len(word_hashes))
    hashes = mix_hashes(word_hashes)
    for step in range(1, width):
        hashes = np.where(
            words_remaining > step,
            mix_hashes(hashes + np.roll(word_hashes, -step)),
            hashes,
        )
    is_complete = words_remaining >= np.repeat(np.minimum(n_words, width), n_words)

    hashes = hashes[is_complete].view(np.int64)
    offsets = np.searchsorted(np.flatnonzero(is_complete), offsets)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.zeros(len(hashes) + 1, bool)
    is_first_occurrence[run_starts(hashes)] = is_first_occurrence[offsets] = True
    return build_list_array(offsets, hashes, is_first_occurrence[:-1])


def sketches(texts: pa.Array, width: int, seed: int) -> list[pa.Array]:
    """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
    shingle_sets = build_shingle_sets(texts, width)
    offsets = get_offsets(shingle_sets)
    shingles = shingle_sets.flatten().to_numpy()
    sizes = np.diff(offsets).astype(np.int64)
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
    ]

    low_bits = shingles.astype(np.uint32)
    starts = offsets[:-1][sizes > 0]
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=N_TOKENS, dtype=np.uint32) | 1
    )
    signatures = np.zeros((len(texts), N_TOKENS), f"u{TOKEN_BYTES}")
    min_hashes = [
        np.minimum.reduceat(low_bits * multiplier, starts) for multiplier in multipliers
    ]
    signatures[sizes > 0] = np.transpose(min_hashes)
    return [
        pa.array(sizes),
        pa.array(fingerprints),
        pa.array([row.tobytes() for row in signatures]),
    ]


def suspects(
    batches: Batches, percent: int, min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare signatures within each leaf and group candidate duplicates into bundles.

    Pairs already in the same component, or that fail the size filter, are skipped. The output has
    at most one ``(bundle, doc_id)`` per input row, regardless of how many pairs match.
    """
    for batch in rebatch_by_key(batches, "leaf"):
        columns = ("leaf", "doc_id", "component", "n_shingles", "weight")
        leaves, ids, components, sizes, weights = (
            batch[name].to_numpy() for name in columns
        )
        signatures = (
            get_string_bytes(batch["signature"])
            .view(f"u{TOKEN_BYTES}")
            .reshape(-1, N_TOKENS)
        )
        leaf_ends = np.searchsorted(leaves, leaves, "right")

        rows, candidate_pairs = np.arange(len(batch)), []
        for distance in count(1):
            rows = rows[rows + distance < leaf_ends[rows]]
            pairs = np.array([rows, rows + distance])
            passes_size_filter = 100 * sizes[pairs].min(axis=0) >= percent * sizes[
                pairs
            ].max(axis=0)
            pairs = pairs[:, passes_size_filter & np.not_equal(*components[pairs])]
            agreement = np.equal(*signatures[pairs]).sum(axis=1, dtype=np.int16)
            candidate_pairs.append(pairs[:, agreement >= min_agreement])
            if not rows.size:
                break

        groups = local_connected_components(len(batch), *np.hstack(candidate_pairs))
        min_ids = ids.copy()
        member_hashes = np.zeros(len(batch), np.uint64)
        np.minimum.at(min_ids, groups, ids)
        np.add.at(member_hashes, groups, mix_hashes(ids.view(np.uint64)))
        is_small_group = np.bincount(groups, weights, len(batch)) <= _MAX_MERGED_WEIGHT
        bundle_ids = np.where(is_small_group, min_ids, member_hashes.view(np.int64))
        assignments = pa.record_batch({"bundle": bundle_ids[groups], "doc_id": ids})
        yield assignments.filter(np.bincount(groups)[groups] > 1)


def confirmed_links(batches: Batches, percent: int) -> Iterator[pa.RecordBatch]:
    """Verify exact Jaccard similarity within each bundle and emit one edge per linked document."""
    for batch in rebatch_by_key(batches, "bundle"):
        ids = batch["doc_id"].to_numpy()
        shingle_sets = batch["shingles"]
        offsets = get_offsets(shingle_sets).astype(np.int64)
        shingles = shingle_sets.flatten().to_numpy()
        root_ids = ids.copy()
        for start, end in pairwise(
            [*run_starts(batch["bundle"].to_numpy()), len(batch)]
        ):
            bounds = offsets[start : end + 1]
            sizes = np.diff(bounds)
            intersections = _count_intersections(
                bounds, shingles[bounds[0] : bounds[-1]]
            )
            is_match = 100 * intersections >= percent * (
                sizes[:, None] + sizes - intersections
            )
            root_ids[start:end] = ids[start:end][
                local_connected_components(end - start, *is_match.nonzero())
            ]
        yield pa.record_batch({"node": ids, "other": root_ids}).filter(ids != root_ids)


def _count_intersections(offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    n_sets = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(shingles))
    rows = parent_indices(offsets)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersections = np.zeros((n_sets, n_sets), np.int64)
    for block_start in range(0, len(doc_freqs), _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, len(doc_freqs) - block_start)
        block = slice(*np.searchsorted(columns, [block_start, block_start + width]))
        incidence = np.zeros((n_sets, width), np.float32)
        incidence[rows[block], columns[block] - block_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
