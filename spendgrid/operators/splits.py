"""Stratified splits of labelled training data that preserve exact class proportions.

With few classes, class sizes are inlined as literals to avoid a shuffle. With many classes, they
are joined from a lookup table. Both strategies give the same result.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from spendgrid.functions.draws import KeyedRandom
from spendgrid.functions.numbers import look_up
from spendgrid.operators.joins import join_lookup
from spendgrid.operators.ranking import number_rows
from spendgrid.operators.sampling import SampleQuota, stratified_sample
from spendgrid.runtime.scratch import stage
from spendgrid.schema import LABEL

TEST_SHARE = Fraction(1, 5)
N_FOLDS = 4

MAX_INLINE_CLASSES = 100


def class_sizes(
    df: DataFrame, label_col: str = LABEL, max_classes: int = MAX_INLINE_CLASSES
) -> dict[Hashable, int] | None:
    """Return row counts per non-null class, sorted by class, or ``None`` above ``max_classes``."""
    sizes = _count_rows_per_class(df, label_col).take(max_classes + 1)
    return dict(sorted(sizes)) if len(sizes) <= max_classes else None


def allocate_proportional_quotas(
    sizes: Mapping[Hashable, int], share: Fraction
) -> dict[Hashable, SampleQuota]:
    """Allocate ``ceil(share * n)`` rows by largest remainder, breaking ties by ascending class."""
    n_rows = sum(sizes.values())
    sample_size = math.ceil(share * n_rows)
    base_quotas = {name: sample_size * size // n_rows for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(sample_size * sizes[name] % n_rows), name)
    )
    rounded_up = set(by_remainder[: sample_size - sum(base_quotas.values())])
    return {
        name: SampleQuota(base_quotas[name] + (name in rounded_up), size)
        for name, size in sizes.items()
    }


def with_split(
    df: DataFrame,
    rng: KeyedRandom,
    label_col: str = LABEL,
    test_share: Fraction = TEST_SHARE,
    tag: str = "holdout",
) -> DataFrame:
    """Add ``split`` (train, test or unlabelled), ``class_size`` and ``class_test_size``.

    Test rows are sampled uniformly within each class, and depend only on the keys and the seed.
    Use a different ``tag`` to split an existing train or test set again.
    """
    sizes = class_sizes(df, label_col)
    if sizes is None:
        quotas_df = _compute_class_quotas(
            stage(_count_rows_per_class(df, label_col), "classes"),
            label_col,
            test_share,
        )
        enriched_df = _with_class_rank(
            _join_class_columns(df, quotas_df, label_col), rng, tag, label_col
        )
        is_test = col("_rank") <= col("class_test_size")
    else:
        quotas = allocate_proportional_quotas(sizes, test_share)
        test_sizes = {name: quota.size for name, quota in quotas.items()}
        class_lookups = {"class_size": sizes, "class_test_size": test_sizes}
        enriched_df = df.withColumns(
            {
                name: look_up(mapping, col(label_col)).cast("bigint")
                for name, mapping in class_lookups.items()
            }
        )
        is_test = stratified_sample(df, rng, tag, label_col, quotas)
    split = (
        when(col(label_col).isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    columns = dict.fromkeys([*df.columns, "split", "class_size", "class_test_size"])
    return enriched_df.withColumn("split", split).select(*columns)


def sample_stratified(
    df: DataFrame,
    rng: KeyedRandom,
    share: Fraction,
    label_col: str = LABEL,
    tag: str = "subset",
) -> DataFrame:
    """Sample ``share`` of each class, rounded up. Larger samples are supersets of smaller ones.

    Use a different ``tag`` to subsample an existing sample.
    """
    if share == 1:
        return df
    sizes = class_sizes(df, label_col)
    if sizes is None:
        is_sampled = (
            f"(_rank - 1BD) * {share.denominator} < _size * {share.numerator}BD"
        )
        ranked_df = _with_class_rank(
            df.filter(col(label_col).isNotNull()), rng, tag, label_col
        )
        return ranked_df.filter(is_sampled).select(*df.columns)
    quotas = {
        name: SampleQuota(math.ceil(share * size), size) for name, size in sizes.items()
    }
    return df.filter(stratified_sample(df, rng, tag, label_col, quotas))


def with_folds(
    df: DataFrame,
    order_by: Sequence[str],
    label_col: str = LABEL,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Return the labelled rows with ``class_rank`` and ``fold``.

    Each class is split into contiguous folds of near-equal size.
    """
    labelled_df = df.filter(col(label_col).isNotNull())
    ranked_df = number_rows(
        labelled_df, order_by, "class_rank", by=[label_col], size_as="_class_size"
    )
    fold = expr(f"int({n_folds} * (class_rank - 1) DIV _class_size)")
    return ranked_df.withColumn("fold", fold).drop("_class_size")


def compute_balanced_weights(sizes: Mapping[Hashable, int]) -> dict[Hashable, float]:
    """Return per-class row weights that balance the classes and average 1 over all rows."""
    n_rows = sum(sizes.values())
    return {name: n_rows / (len(sizes) * size) for name, size in sizes.items()}


def with_balanced_weights(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Return the labelled rows with their ``class_size`` and balanced ``weight``."""
    labelled_df = df.filter(col(label_col).isNotNull())
    sizes_df = stage(_count_rows_per_class(df, label_col), "classes")
    n_classes, n_rows = sizes_df.agg(count("*"), F.sum("class_size")).first()
    weight = lit(float(n_rows or 0)) / (n_classes * col("class_size"))
    return _join_class_columns(labelled_df, sizes_df, label_col).withColumn(
        "weight", weight
    )


def _count_rows_per_class(df: DataFrame, label_col: str) -> DataFrame:
    return (
        df.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(count("*").alias("class_size"))
    )


def _compute_class_quotas(
    sizes_df: DataFrame, label_col: str, share: Fraction
) -> DataFrame:
    """Add ``class_test_size`` using the same method as ``allocate_proportional_quotas``."""
    n_rows = sizes_df.agg(F.sum("class_size")).first()[0]
    sample_size = math.ceil(share * n_rows)
    base_quota, remainder = (
        expr(f"class_size * {sample_size}BD {op} {n_rows}") for op in ("DIV", "%")
    )
    n_rounded_up = sample_size - sizes_df.agg(F.sum(base_quota)).first()[0]
    ranked_df = number_rows(
        sizes_df.withColumn("_claim", -remainder), ["_claim", label_col], "_place"
    )
    quota = base_quota + (col("_place") <= n_rounded_up).cast("int")
    return stage(
        ranked_df.select(label_col, "class_size", quota.alias("class_test_size")),
        "quotas",
    )


def _join_class_columns(
    df: DataFrame, lookup_df: DataFrame, label_col: str
) -> DataFrame:
    counts_df = lookup_df.select(label_col, col("class_size").alias("n_rows"))
    return join_lookup(
        df.drop(*lookup_df.drop(label_col).columns),
        lookup_df,
        [label_col],
        key_counts=counts_df,
    )


def _with_class_rank(
    df: DataFrame, rng: KeyedRandom, tag: str, label_col: str
) -> DataFrame:
    """Add ``_rank``, a randomly ordered row number within each class, and the class ``_size``."""
    randomized_df = df.withColumn("_draw", rng.uniform(tag))
    return number_rows(
        randomized_df, ["_draw", rng.key], "_rank", by=[label_col], size_as="_size"
    )
