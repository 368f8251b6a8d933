"""Prefix filtering for documents that MinHash cannot separate because they share a long passage.

With shingles sorted by ascending frequency, the first one shared by two similar sets falls in a
short prefix of both (Chaudhuri et al., 2006). If that shingle is rare, the few sets containing it
can be compared. Otherwise the pair shares only common shingles, whose counts bound its similarity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)

from spendgrid.operators.joins import join_lookup
from spendgrid.runtime.scratch import stage


def rare_prefixes(shingle_sets: DataFrame, percent: int, max_weight: int) -> DataFrame:
    """Compute prefix filters for rows of ``doc_id``, ``text_hash``, ``weight`` and ``shingles``.

    A shingle is rare if it occurs in one set, or in sets with total weight at most ``max_weight``.
    Two sets with a Jaccard similarity of at least ``percent`` either share a rare shingle in their
    ``prefix``, or both have ``may_follow`` set and at least one has ``may_lead`` set.
    """
    set_keys = ["doc_id", "text_hash", "n_shingles"]
    sized_sets = stage(
        shingle_sets.withColumn("n_shingles", F.size("shingles").cast("long")),
        "crowded-sets",
    )
    exploded = sized_sets.select(
        *set_keys, "weight", explode("shingles").alias("shingle")
    )
    shingle_counts = exploded.groupBy("shingle").agg(
        count("*").alias("n_rows"), F.sum("weight").alias("frequency")
    )
    shared_shingles = stage(shingle_counts.filter("n_rows > 1"), "shared-shingles")

    rare_shingle = when(col("frequency") <= max_weight, struct("frequency", "shingle"))
    set_stats = (
        join_lookup(exploded, shared_shingles, ["shingle"], key_counts=shared_shingles)
        .groupBy(*set_keys)
        .agg(
            count_if(col("frequency").isNull()).alias("n_private"),
            sort_array(collect_list(rare_shingle)).alias("rare"),
        )
    )
    size = col("n_shingles")
    n_shared = size - col("n_private")
    n_common = n_shared - F.size("rare")
    prefix_length = greatest(n_shared - ceil(size * percent / 100) + 1, lit(0))
    return set_stats.select(
        "doc_id",
        F.slice("rare.shingle", 1, prefix_length.cast("int")).alias("prefix"),
        (100 * n_common >= percent * size).alias("may_follow"),
        ((100 + percent) * n_common >= 2 * percent * size).alias("may_lead"),
    )
