"""DuckDB SQL equivalents of the CSV ingestion jobs."""

from spendgrid.plans.common_sql import (
    RAW,
    render_per_column,
    deduplicate_sql,
    impute_and_cap_sql,
    standardize_categoricals_sql,
    strip_whitespace_sql,
)
from spendgrid.schema import LABELLED_ITEM_COLUMNS, MEASURES

_NULL_TOKENS = (
    "('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NaN', 'nan', 'NULL', 'null', 'None')"
)
_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
_COLUMN_NAMES = list(LABELLED_ITEM_COLUMNS)
_TEXT_COLUMNS = [name for name in _COLUMN_NAMES if name not in MEASURES]
_SELECT_LIST = ", ".join(_COLUMN_NAMES)


def _is_number_sql(field: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    is_finite = f"coalesce(isfinite(TRY_CAST({field} AS DOUBLE)), false)"
    return f"(regexp_full_match({field}, '{pattern}') AND {is_finite})"


_BAD_COLUMN = render_per_column(
    f"WHEN @ NOT NULL AND NOT {_is_number_sql('@')} THEN '@'", MEASURES, " "
)

_SPLIT_LINES = f"""(
    SELECT *, starts_with(line_text, 'item_id,') OR {strip_whitespace_sql("line_text")} = '' AS skipped,
        regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{15}}') AS well_formed,
        [if(value IN {_NULL_TOKENS}, NULL, value) FOR value IN
            [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN
                regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)]] AS fields
    FROM extract_lines)"""

PARSED_LINES = f"""(
    SELECT *, if(well_formed, CASE {_BAD_COLUMN} END, NULL) AS bad_column,
        CASE WHEN skipped THEN 'skipped' WHEN NOT well_formed THEN 'bad_shape'
            WHEN bad_column NOT NULL THEN 'bad_number' ELSE 'accepted' END AS status
    FROM (SELECT *, {", ".join(f"fields[{i}] AS {name}" for i, name in enumerate(_COLUMN_NAMES, 1))}
        FROM {_SPLIT_LINES}))"""

ACCEPTED_RECORDS = f"""
    SELECT * REPLACE ({render_per_column("TRY_CAST(@ AS DOUBLE) AS @", MEASURES)})
    FROM (SELECT line_id, file_name, {_SELECT_LIST} FROM {PARSED_LINES} WHERE status = 'accepted')"""

REJECTED_LINES = f"""
    SELECT line_id, file_name, status AS reason, bad_column, line_text
    FROM {PARSED_LINES} WHERE status IN ('bad_shape', 'bad_number')"""

COLUMN_TYPES_PER_FILE = f"""
    SELECT file_name, column_name,
        CASE WHEN n_other > 0 THEN 'string' WHEN all_whole THEN 'bigint' ELSE 'double' END
            AS inferred_type,
        n_missing, n_numbers, n_other
    FROM (
        SELECT file_name, column_name, count(*) - count(field) AS n_missing,
            count(*) FILTER ({_is_number_sql("field")}) AS n_numbers,
            count(field) - n_numbers AS n_other,
            bool_and(TRY_CAST(field AS BIGINT) NOT NULL AND NOT regexp_matches(field, '[.eE]'))
                AS all_whole
        FROM (SELECT file_name, unnest({_COLUMN_NAMES}) AS column_name, unnest(fields) AS field
            FROM {_SPLIT_LINES} WHERE well_formed AND NOT skipped)
        GROUP BY file_name, column_name)"""

FILE_RECONCILIATION = f"""
    WITH lines AS (
        SELECT *, status = 'accepted' AND row_number() OVER (
            PARTITION BY status, item_id ORDER BY file_name, line_id) = 1 AS is_new
        FROM {PARSED_LINES})
    SELECT file_name, count(*) AS n_lines,
        count(*) FILTER (status = 'skipped') AS n_skipped,
        count(*) FILTER (status IN ('bad_shape', 'bad_number')) AS n_rejected,
        count(*) FILTER (status = 'accepted') AS n_accepted,
        count(*) FILTER (is_new) AS n_new_items, n_accepted - n_new_items AS n_repeats,
        nullif(min(file_name) OVER (PARTITION BY list(line_text ORDER BY line_id)), file_name)
            AS duplicate_of
    FROM lines GROUP BY file_name"""

CLEAN_CSV_ITEMS = f"""
    WITH kept AS MATERIALIZED
        {standardize_categoricals_sql(deduplicate_sql(f"({ACCEPTED_RECORDS})", "file_name, line_id"))}
    SELECT {_SELECT_LIST} FROM {impute_and_cap_sql("kept", "kept")}"""

EXPORTED_ROWS = f"SELECT * REPLACE ({render_per_column(f'if(@ IN {_NULL_TOKENS}, NULL, @) AS @', _TEXT_COLUMNS)}) FROM {RAW}"
