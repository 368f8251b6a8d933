"""The persisted portfolio table, updated from a change feed."""

from pyspark.sql import DataFrame

from spendgrid.operators.cleaning import CleaningStatistics
from spendgrid.operators.merging import (
    STORED_TYPES,
    distinct_updates,
    effective_changes,
    latest_updates,
)
from spendgrid.runtime.files import Folder
from spendgrid.runtime.scratch import stage
from spendgrid.runtime.session import run_concurrently
from spendgrid.schema import TABLES
from spendgrid.sources.incremental import KeyedTable


class StoredPortfolio:
    """A persisted portfolio that tolerates out-of-order and duplicate updates.

    Each row tracks the update that produced it, so a late or duplicate update never overwrites a
    newer one. Updates are always cleaned with statistics fitted on the initial table.
    """

    def __init__(self, folder: Folder, initial_items_df: DataFrame) -> None:
        """Open the portfolio in ``folder``. Only the first run there reads ``initial_items_df``."""
        self._spark = spark = folder.spark
        self._items = KeyedTable(
            spark, folder.claim("portfolio"), "item_id", STORED_TYPES
        )
        self._quarantine = KeyedTable(
            spark,
            folder.claim("updates_without_id"),
            "update_id",
            TABLES["item_updates"],
        )
        snapshot_df = initial_items_df.selectExpr(
            "*",
            "bigint(NULL) AS update_id",
            "'kept' AS action",
            "cast(NULL AS timestamp_ntz) AS changed_at",
        )

        def fit(stats_folder: Folder) -> None:
            CleaningStatistics.fit(initial_items_df).save(stats_folder)

        stats_folder, _ = run_concurrently(
            spark,
            [
                lambda: folder.once("fitted", fit),
                lambda: self._items.initialize(snapshot_df),
            ],
        )
        self._statistics = CleaningStatistics.load(stats_folder)

    def merge(self, updates_df: DataFrame) -> None:
        """Apply raw updates and quarantine those with a null ``item_id``."""
        missing_id_df = distinct_updates(updates_df.filter("item_id IS NULL"))
        run_concurrently(
            self._spark,
            [
                lambda: self._apply(updates_df),
                lambda: self._quarantine.upsert(missing_id_df),
            ],
        )

    def items(self) -> DataFrame:
        """Return each item's current state with its latest ``update_id`` and ``action``."""
        return self._items.read().drop("changed_at")

    def quarantined(self) -> DataFrame:
        """Return the deduplicated updates that have a null ``item_id``."""
        return self._quarantine.read()

    def _apply(self, updates_df: DataFrame) -> None:
        latest_df = stage(
            self._statistics.clean(latest_updates(updates_df)), "latest", self._spark
        )
        self._items.upsert(effective_changes(self._items.look_up(latest_df), latest_df))
