"""Strict parsing of CSV lines and numeric fields.

Spark's built-in CSV parser repairs malformed quoting and converts unparseable values to null.
Ingestion must detect both cases to account for every input line.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from spendgrid.functions.text import missing_to_null, strip

HEADER_PREFIX = "item_id,"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_skipped(line: Column) -> Column:
    """Check whether a line is blank or a header, which counts as neither a record nor an error."""
    return line.startswith(HEADER_PREFIX) | (strip(line) == "")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, with missing values as null.

    Returns null if the line's quoting is malformed.
    """
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        transform(raw_fields, _unquote),
    )
    return transform(fields, missing_to_null)


def decimal_number(field: Column) -> Column:
    """Parse a finite decimal number; return null for anything else, such as ``12 days``."""
    value = when(field.rlike(_DECIMAL_PATTERN), field).cast("double")
    return when(F.abs(value) < math.inf, value)


def parse_bigint(field: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent; return null for anything else."""
    return when(field.rlike(r"\A *+[+-]?[0-9]++ *+\z"), field).try_cast("bigint")


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
