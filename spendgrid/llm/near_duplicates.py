"""Cluster near-duplicate documents with a Chosen Path set similarity join.

Following Christiani, Pagh and Sivertsen (2018), documents are recursively partitioned by random
trees. Each node samples MinHash tokens and routes a document to the children keyed by its values
for those tokens. The branching factor is high enough that a similar pair is expected to share a
child. Small nodes are compared exhaustively, first by signature and then on the full shingle sets.
The number of trees is derived from the target recall.

To limit skew, duplicate clusters are never collected into a single task or expanded into all pairs.
Identical sets are deduplicated up front. Oversized nodes are first linked block by block, after
which documents in the same known component are not compared again. Nodes still oversized at the
depth limit, such as those whose documents share a long passage, are split once more by their rarest
shingles (prefix filtering). This leaves only pairs that could match on common shingles alone, and
these are compared in tiles of two blocks.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from spendgrid.functions.draws import DEFAULT_SEED
from spendgrid.llm.batches import map_batches, map_column
from spendgrid.llm.components import EDGE_SCHEMA, connected_components
from spendgrid.llm.corpus import (
    broadcast_if_small,
    text_hash,
    select_texts,
    anti_join_null_safe,
)
from spendgrid.llm.expressions import text_or_empty
from spendgrid.llm.rare_shingles import rare_prefixes
from spendgrid.llm.shingle_sets import (
    N_TOKENS,
    TOKEN_BYTES,
    confirmed_links,
    build_shingle_sets,
    sketches,
    suspects,
)
from spendgrid.operators.joins import join_lookup
from spendgrid.runtime.scratch import stage
from spendgrid.sources.output import job_output

# A document adds one extra unit of weight to its leaf for each multiple of this many shingles.
_SHINGLES_PER_WEIGHT = 4_096

# The roots of this many trees are enough to connect most of a large near-duplicate cluster.
_TREES_FOR_LARGE_NODES = 2

# At the depth limit, a node of up to this many blocks is cheaper to tile than to re-shingle.
_MAX_TILED_BLOCKS = 8

# Sentinel component id. As with a real component, its members need not be compared to each other.
_FOLLOWERS = "followers"


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents match if the
    Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``similarity_percent``. ``recall`` is the probability of finding a pair that is exactly at the
    threshold and traverses all ``max_depth`` levels; any other match is more likely to be found.
    ``leaf_size`` is the number of unit-weight documents per block.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    recall: float = 0.999
    max_depth: int = 4
    leaf_size: int = 128
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (30 <= self.similarity_percent <= 100 and 0 < self.recall <= 1 - 1e-12):
            raise ValueError(
                "similarity_percent must be from 30 to 100, and recall below 1"
            )
        if min(self.shingle_words, self.max_depth, self.leaf_size) < 1:
            raise ValueError("shingle_words, max_depth and leaf_size must be positive")

    @cached_property
    def tokens_per_branch(self) -> int:
        """The most tokens (clamped to 1-8) that all match at least half the time at the threshold."""
        similarity = self.similarity_percent / 100
        return max((n for n in range(1, 9) if similarity**n >= 0.5), default=1)

    @cached_property
    def n_branches(self) -> int:
        """The branching factor at which a pair at the threshold is expected to share a child."""
        return math.ceil((100 / self.similarity_percent) ** self.tokens_per_branch)

    @cached_property
    def min_agreement(self) -> int:
        """Matching tokens needed for exact verification. Uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(self._agreement_odds.cumsum(), (1 - self.recall) / 100)
        )

    @cached_property
    def n_trees(self) -> int:
        """The fewest trees that achieve ``recall``, given that all sample the same signature."""
        agreement = np.arange(N_TOKENS + 1)
        p_collision = (agreement / N_TOKENS) ** self.tokens_per_branch
        p_found = (agreement >= self.min_agreement).astype(float)
        for _ in range(self.max_depth):
            p_found = 1 - (1 - p_collision * p_found) ** self.n_branches
        pmf = self._agreement_odds
        return next(n for n in count(1) if pmf @ (1 - p_found) ** n <= 1 - self.recall)

    @cached_property
    def _agreement_odds(self) -> np.ndarray:
        """The binomial PMF of the number of matching tokens for a pair at the threshold."""
        p, n = self.similarity_percent / 100, N_TOKENS
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Text shorter than a shingle forms a single shingle; null text or text with no words never
    matches. Rows that share a ``doc_id`` are treated as one document with the matches of all its
    texts. Rows with a null id never match and are always kept.
    """
    with job_output(docs.sparkSession, None) as out:
        texts = select_texts(docs).withColumn("doc_id", col("doc_id").cast("long"))
        compute_sketches = partial(
            sketches, width=config.shingle_words, seed=config.seed
        )
        sketch_schema = "n_shingles bigint, fingerprint binary, signature binary"
        doc_sketches = stage(
            map_column(texts, "text", compute_sketches, sketch_schema), "sketches"
        )
        distinct_sets, exact_edges = _deduplicate_sets(doc_sketches)

        blocks = _split_large_nodes(distinct_sets, config)
        initial_components = connected_components(
            _find_duplicate_edges(blocks, distinct_sets, texts, config)
        )
        labeled = _with_components(distinct_sets, initial_components)
        edges = _find_duplicate_edges(
            _assign_leaves(labeled, texts, config), labeled, texts, config
        )
        components = connected_components(
            edges.union(initial_components).union(exact_edges)
        ).toDF("doc_id", "other")
        result = doc_sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            coalesce("other", "doc_id").alias("component_id"),
            col("other").isNull().alias("kept"),
        )
        return out.write_table("near_duplicates", result)


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one row per cluster. If several rows share the kept id, keep the smallest text."""
    id_counts = (
        find_near_duplicates(docs, config)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = stage(id_counts.filter("NOT kept OR count > 1"), "duplicate-ids")
    unique_docs = anti_join_null_safe(docs, duplicate_ids, "doc_id")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    deduplicated = (
        docs.select(
            "doc_id", text_or_empty().alias("text"), struct("*").alias("document")
        )
        .join(repeated_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("document", "text").alias("document"))
    )
    return unique_docs.union(deduplicated.select("document.*"))


def _deduplicate_sets(doc_sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct set, keyed by its smallest id, and duplicate edges to it."""
    eligible = doc_sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sets = stage(
        eligible.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
        ),
        "distinct-sets",
    )
    canonical = distinct_sets.filter("n_rows > 1").selectExpr(
        "fingerprint", "doc_id AS other", "n_rows"
    )
    canonical = stage(canonical, "originals")
    ids = eligible.select(col("doc_id").alias("node"), "fingerprint")
    exact_edges = join_lookup(
        ids, canonical, ["fingerprint"], "inner", key_counts=canonical
    )
    weight = _weight(col("n_shingles"))
    null_component = lit(None).cast("long").alias("component")
    return (
        distinct_sets.select(
            "doc_id", "n_shingles", "signature", weight, null_component
        ),
        exact_edges.select("node", "other"),
    )


def _weight(n_shingles: Column) -> Column:
    return (1 + floor(n_shingles / _SHINGLES_PER_WEIGHT)).alias("weight")


def _with_components(distinct_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Set ``component`` where known. The result is staged because every tree level reads it."""
    if components.isEmpty():
        return distinct_sets
    members = (
        components.union(components.select("other", "other"))
        .toDF("doc_id", "component")
        .distinct()
    )
    labels = broadcast_if_small(stage(members, "crowds"))
    return stage(
        distinct_sets.drop("component").join(labels, "doc_id", "left"), "labelled-sets"
    )


def _assign_root_nodes(
    distinct_sets: DataFrame, n_trees: int, config: ChosenPathConfig
) -> DataFrame:
    root_ids = [xxhash64(lit(config.seed), lit(tree)) for tree in range(n_trees)]
    return distinct_sets.withColumn("node", explode(array(*root_ids)))


def _branch(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Route each member to the child nodes keyed by the signature tokens its node samples."""

    def sample_token(branch: int, slot: int) -> Column:
        token_index = pmod(xxhash64("node", lit(branch), lit(slot)), lit(N_TOKENS))
        return substring(
            "signature", (token_index * TOKEN_BYTES + 1).cast("int"), TOKEN_BYTES
        )

    children = [
        xxhash64(
            "node",
            lit(i),
            *[sample_token(i, slot) for slot in range(config.tokens_per_branch)],
        )
        for i in range(config.n_branches)
    ]
    child = explode(array(*children)).alias("node")
    return members.select(child, "doc_id", "component", "weight")


def _n_blocks(weight_col: str, config: ChosenPathConfig) -> Column:
    return ceil(col(weight_col) / config.leaf_size)


def _random_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node", "doc_id"), n_blocks)


def _split_large_nodes(distinct_sets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Split oversized children of the first roots into random blocks, which overlap across nodes."""
    members = _branch(
        _assign_root_nodes(distinct_sets, _TREES_FOR_LARGE_NODES, config), config
    )
    sizes = members.groupBy("node").agg(F.sum("weight").alias("n_rows"))
    oversized = stage(sizes.filter(col("n_rows") > config.leaf_size), "crowded-nodes")
    block = xxhash64("node", _random_block(_n_blocks("n_rows", config)))
    oversized_members = join_lookup(
        members, oversized, ["node"], "inner", key_counts=oversized
    )
    return oversized_members.select(block.alias("leaf"), "doc_id")


def _assign_leaves(
    distinct_sets: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return ``(leaf, doc_id)`` assignments for all trees, expanding one level per pass."""
    parents = _assign_root_nodes(distinct_sets, config.n_trees, config)
    leaves = []
    for depth in range(1, config.max_depth + 1):
        nodes, members = _join_unresolved_nodes(_branch(parents, config))
        max_blocks = 1 if depth < config.max_depth else _MAX_TILED_BLOCKS
        needs_split = col("other_weight") > max_blocks * config.leaf_size
        leaves.append(_build_block_pairs(members.filter(~needs_split), config))
        if nodes.filter(needs_split).count() == 0:
            break
        parents = (
            members.filter(needs_split)
            .select("node", "doc_id")
            .join(distinct_sets, "doc_id")
        )
    else:
        _, members = _join_unresolved_nodes(
            _branch_by_rarity(members.filter(needs_split), distinct_sets, texts, config)
        )
        leaves.append(_build_block_pairs(members, config))
    return reduce(DataFrame.union, leaves)


def _branch_by_rarity(
    members: DataFrame,
    distinct_sets: DataFrame,
    texts: DataFrame,
    config: ChosenPathConfig,
) -> DataFrame:
    """Route members by rarest shingles; those that may match on common ones also keep their node."""
    sets = _get_shingle_sets(
        members.select("doc_id").distinct(), texts.select("*", text_hash()), config
    )
    weighted = sets.select("*", _weight(size("shingles")))
    prefixes = stage(
        rare_prefixes(weighted, config.similarity_percent, config.leaf_size), "prefixes"
    )
    roles = (
        prefixes.filter("may_follow")
        .groupBy("doc_id")
        .agg(F.max("may_lead").alias("may_lead"))
    )

    known_component = col("component").cast("string")
    component = coalesce(known_component, when(~col("may_lead"), _FOLLOWERS)).alias(
        "component"
    )
    retained = members.join(roles, "doc_id").select(
        "node", "doc_id", component, "weight"
    )
    rerouted = prefixes.join(distinct_sets, "doc_id").select(
        explode("prefix"), "doc_id", known_component, "weight"
    )
    return stage(retained.union(rerouted), "members-by-rarity")


def _join_unresolved_nodes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the unresolved nodes, and their members joined with the per-node statistics."""
    nodes = stage(_find_unresolved_nodes(members), "nodes")
    return nodes, stage(members.join(nodes.hint("shuffle_hash"), "node"), "members")


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes whose members are not all known to be in the same component.

    ``major`` is the node's largest known component by weight, if any, and ``other_weight`` is the
    total weight of the remaining members.
    """
    unlabeled = members.filter(col("component").isNull()).select(
        "node", "component", "weight"
    )
    labeled = (
        members.filter(col("component").isNotNull())
        .groupBy("node", "component")
        .sum("weight")
    )
    component_weight = when(col("component").isNotNull(), col("weight")).otherwise(0)
    return (
        unlabeled.union(labeled)
        .groupBy("node")
        .agg(
            F.count("*").alias("n_parts"),
            max_by("component", component_weight).alias("major"),
            F.max(component_weight).alias("major_weight"),
            (F.sum("weight") - F.max(component_weight)).alias("other_weight"),
        )
        .filter("n_parts > 1")
        .drop("n_parts")
    )


def _build_block_pairs(members: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Build leaves of up to two blocks covering all pairs in a node, except within ``major``."""
    n_other = _n_blocks("other_weight", config)
    n_major = _n_blocks("major_weight", config)
    is_major = col("component") == col("major")
    block = when(is_major, n_other + _random_block(n_major)).otherwise(
        _random_block(n_other)
    )
    n_partners = when(is_major, n_other).otherwise(n_other + n_major)
    tile = xxhash64("node", least("block", "partner"), greatest("block", "partner"))
    return (
        members.withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter((col("partner") != col("block")) | (n_other + n_major == 1))
        .select(tile.alias("leaf"), "doc_id")
    )


def _find_duplicate_edges(
    leaves: DataFrame,
    distinct_sets: DataFrame,
    texts: DataFrame,
    config: ChosenPathConfig,
) -> DataFrame:
    """Return edges connecting all matching pairs in each leaf. Only candidates are re-shingled."""
    percent = config.similarity_percent
    signatures = leaves.join(distinct_sets, "doc_id")
    signatures = signatures.withColumn("component", coalesce("component", "doc_id"))
    find_candidates = partial(
        suspects, percent=percent, min_agreement=config.min_agreement
    )
    candidates = map_batches(
        _repartition_and_sort(signatures, "leaf"),
        find_candidates,
        "bundle bigint, doc_id bigint",
    )
    candidates = broadcast_if_small(stage(candidates.distinct(), "bundles"))

    candidate_sets = _repartition_and_sort(
        _get_shingle_sets(candidates, texts, config).join(candidates, "doc_id"),
        "bundle",
    )
    return map_batches(
        candidate_sets, partial(confirmed_links, percent=percent), EDGE_SCHEMA
    )


def _get_shingle_sets(
    ids: DataFrame, texts: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Return the distinct rows of ``texts`` for ``ids``, replacing ``text`` with ``shingles``."""
    selected_texts = texts.join(ids, "doc_id", "left_semi").distinct()
    return map_column(
        selected_texts,
        "text",
        lambda batch: [build_shingle_sets(batch, config.shingle_words)],
        "shingles array<long>",
    )


def _repartition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key)
