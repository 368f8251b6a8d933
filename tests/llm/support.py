"""Helpers for building synthetic text DataFrames and edge cases every operator must handle."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from spendgrid.runtime.session import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "words text_hash document kept shard host path hash slot node payload paths a.b".split()


def generate_text(seed, n_words, syllables="ba de ki lo mu na re si to vu"):
    """Generate deterministic synthetic text with no long repeated passages."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return rows covering null, blank, long and unusual text, duplicates, and null or reused IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, generate_text("long", 30_000)),
        (905, "x" * 3_000),
        (906, "ÉCOLE École İ K 梦 🙂 \x00 \x1f end"),
        (907, generate_text("twice", 40)),
        (907, generate_text("twice", 40)),
        (908, generate_text("one text", 40)),
        (908, generate_text("another text", 40)),
        (None, generate_text("no id", 40)),
        (None, None),
    ]


def make_docs_df(spark, rows):
    """Build documents from ``(doc_id, text)`` rows, with null lang/source and conflicting columns."""
    df = create_small_dataframe(spark, rows, {"doc_id": "bigint", "text": "string"})
    return with_conflicting_columns(
        df.withColumns(dict.fromkeys(("lang", "source"), _null_string()))
    )


def make_pages_df(spark, rows):
    """Build pages from ``(page_id, url, html)`` rows, with conflicting columns."""
    schema = {"page_id": "bigint", "url": "string", "html": "string"}
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema)
    ).withColumn("text", _null_string())


def with_conflicting_columns(df):
    return df.select("*", *[lit(7).alias(name) for name in CONFLICTING_COLUMNS])


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def make_ngrams(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame into a Counter of tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def _null_string():
    return lit(None).cast("string")
