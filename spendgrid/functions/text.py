"""Normalization of free-text categorical values."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    when,
)

# Characters with the Unicode White_Space property: six control characters and all separators.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character) in ("Zs", "Zl", "Zp")
)

# Tokens that represent a missing value in exports, including the empty string.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)

_CASED_LETTER = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"

# Matches text where any character but an ASCII letter, space or hyphen precedes a space or is last.
_PLAIN_WORDS = r"\A(?:[a-z A-Z-]++|.(?![^ ]))*+\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` leaves tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def title_case(text: Column) -> Column:
    """Capitalize every run of cased letters: ``o'neil 3m`` becomes ``O'Neil 3M``.

    ``initcap`` only treats spaces as word boundaries, so a space is temporarily inserted before
    each word. Most values separate words with only spaces and hyphens; these take a fast path that
    uses literal replacements, which are much cheaper than regular expressions.
    """
    hyphen, spaced_hyphen = lit("-"), lit("- ")
    fast_path = replace(
        initcap(replace(text, hyphen, spaced_hyphen)), spaced_hyphen, hyphen
    )
    space_prefixed = regexp_replace(text, f"{_CASED_LETTER}+", " $0")
    fallback = regexp_replace(initcap(space_prefixed), f" ({_CASED_LETTER})", "$1")
    return when(text.rlike(_PLAIN_WORDS), fast_path).otherwise(fallback)


def normalize_category(text: Column) -> Column:
    """Strip and title-case a category. ``nan`` in any case becomes null; empty strings are kept."""
    return nullif(title_case(strip(text)), lit("Nan"))


def is_missing_text(text: Column) -> Column:
    """Check whether ``text`` would normalize to null, without the cost of normalizing it."""
    return text.isNull() | (lower(strip(text)) == "nan")


def missing_to_null(text: Column) -> Column:
    """Replace exact matches of ``MISSING_TOKENS`` with null, leaving other values unchanged."""
    return when(~text.isin(*MISSING_TOKENS), text)
