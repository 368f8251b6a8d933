"""Column expressions for tokenizing text, shared by the operators that run entirely in the JVM."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    translate,
    try_divide,
    when,
)

# Matches whitespace-delimited tokens. Java regexes recognize only ASCII whitespace by default.
WHITESPACE_WORD_PATTERN = r"\S+"

# Words consist of digits, lowercase ASCII letters and non-ASCII characters. Separators are listed
# individually so that Java uses a bit set, which is ten times faster than a union of ranges.
_SEPARATORS = [code for code in range(128) if chr(code) not in digits + ascii_lowercase]
NORMALIZED_WORD_PATTERN = (
    "[^" + "".join(rf"\x{code:02x}" for code in _SEPARATORS) + "]+"
)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast column ``col_name`` to string, replacing null with an empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace without normalizing the tokens."""
    return regexp_extract_all(text, lit(WHITESPACE_WORD_PATTERN), 0)


def normalized_words(text: Column) -> Column:
    """Tokenize text into words, dropping ASCII punctuation and lowercasing only A-Z."""
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(NORMALIZED_WORD_PATTERN), 0)


def integers(first: Column, last: Column) -> Column:
    """Return the inclusive range ``first`` to ``last``, or an empty array if ``last < first``."""
    return when(first <= last, sequence(first, last)).otherwise(array())


def window_starts(words: Column, width: Column | int) -> Column:
    """Return the zero-based start position of each sliding window of ``width`` words."""
    return integers(lit(0), size(words) - width)


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns to ``df`` that are evaluated once per row, regardless of downstream use.

    Catalyst inlines a projected column's expression into the filters and lambdas that reference it,
    which would re-tokenize a text for each of its words. Using a generator prevents this inlining.
    """
    fields = struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(fields)))
