"""Permutation feature importance (Breiman, 2001)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
)

from spendgrid.functions.draws import KeyedRandom
from spendgrid.functions.scores import accuracy
from spendgrid.learning.model import QuadrantModel
from spendgrid.operators.features import REQUIRED_COLUMNS
from spendgrid.operators.ranking import number_rows
from spendgrid.schema import LABEL

N_REPEATS = 5


def compute_permutation_importance(
    model: QuadrantModel, items: DataFrame, rng: KeyedRandom, n_repeats: int = N_REPEATS
) -> DataFrame:
    """Compute the accuracy drop on labelled ``items`` for each permutation of each input column.

    Each repeat pairs every item with a donor: the item at the same position in a random ordering.
    The item is then scored once per column, with that column's value taken from the donor. The
    permuted data is many times larger than ``items``, so it is generated, scored and aggregated in
    a single pass.
    """
    inputs = items.select(rng.key, LABEL, struct(*REQUIRED_COLUMNS).alias("own"))
    sort_keys = array(
        *[rng.uniform(f"permutation:{repeat}") for repeat in range(n_repeats)]
    )
    exploded = inputs.select(
        rng.key, "own", posexplode(sort_keys).alias("repeat", "draw")
    )
    donors = number_rows(exploded, ["draw", rng.key], "position", by=["repeat"])
    pairs = number_rows(inputs, [rng.key], "position").join(
        donors.selectExpr("position", "repeat", "own AS donor"), "position"
    )
    trials = pairs.withColumn("column_name", explode(lit(list(REQUIRED_COLUMNS))))
    feature_exprs = [
        f"if(column_name = '{c}', donor.{c}, own.{c}) AS {c}" for c in REQUIRED_COLUMNS
    ]
    trial_keys = ["position", "column_name", "repeat"]
    permuted = trials.selectExpr(*trial_keys, LABEL, *feature_exprs)

    n_test, base_accuracy = (
        model.predict(items, [rng.key]).agg(count("*"), accuracy()).first()
    )
    base_accuracy = lit(base_accuracy).cast("double")
    return (
        model.predict(permuted, trial_keys)
        .groupBy("column_name", "repeat")
        .agg((base_accuracy - accuracy()).alias("loss"))
        .groupBy("column_name")
        .agg(
            lit(n_test).cast("long").alias("n_test"),
            base_accuracy.alias("base_accuracy"),
            sort_array(collect_list(struct("repeat", "loss"))).loss.alias("drops"),
            avg("loss").alias("mean_drop"),
            stddev_pop("loss").alias("std_drop"),
        )
    )
