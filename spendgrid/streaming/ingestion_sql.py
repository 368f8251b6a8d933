"""DuckDB SQL for the expected final results of the streaming ingestion jobs."""

from spendgrid.plans.common_sql import RAW, deduplicate_sql
from spendgrid.plans.ingestion_sql import ACCEPTED_RECORDS, PARSED_LINES
from spendgrid.schema import LABELLED_ITEM_COLUMNS

LOADED_LINES = f"""
    SELECT * FROM (SELECT line_id, file_name, status FROM {PARSED_LINES} WHERE status != 'skipped')
    LEFT JOIN ({ACCEPTED_RECORDS}) USING (line_id, file_name)"""

_RAW_WITH_COPY_COUNTS = (
    f"(SELECT *, count(*) OVER (PARTITION BY item_id) AS n_copies FROM {RAW})"
)

FIRST_SEEN_ITEMS = f"""
    SELECT {", ".join(LABELLED_ITEM_COLUMNS)}, row_id, n_copies FROM {deduplicate_sql(_RAW_WITH_COPY_COUNTS)}"""
