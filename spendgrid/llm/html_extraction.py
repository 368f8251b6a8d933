"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013).

An article's paragraphs share a tag path and contain long, punctuated text, while boilerplate has
different paths and little text or punctuation. Python workers only parse the HTML. Spark
expressions then aggregate text and punctuation per path, fuse the ratios, smooth them over the tree
and apply the threshold, all within the page's row, so no shuffle is needed.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spendgrid.llm.batches import map_column
from spendgrid.llm.expressions import with_columns_evaluated_once, text_or_empty, total
from spendgrid.llm.html_blocks import extract_tag_paths
from spendgrid.runtime.sizing import repartition_if_small

_PATHS_SCHEMA = """array<struct<weight: double, start: int, end: int, is_headline: boolean,
    blocks: array<struct<position: int, text: string, link_chars: int>>>>"""

# Latin and East Asian sentence punctuation.
_PUNCTUATION = "[.,;:!?、。，]"


@dataclass(frozen=True)
class ExtractionThresholds:
    """Thresholds expressed as fractions of the page's maximum fused ratio.

    Paths that reach ``core`` form the article body, and their containers define its bounds.
    A path is kept if its smoothed ratio, discounted by its link density, reaches ``content``.
    """

    core: float = 0.5
    content: float = 0.25


def extract_main_text(
    pages: DataFrame, thresholds: ExtractionThresholds = ExtractionThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``n_chars`` for each row of ``pages``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order; a ``br`` ends a block. Null or empty HTML and boilerplate-only
    pages produce an empty string. Tied paths are all kept. Duplicate rows and rows with null ids
    or URLs are preserved.
    """
    paths_type = to_arrow_type(DataType.fromDDL(_PATHS_SCHEMA))

    def parse_html(html_batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [extract_tag_paths(html) for html in html_batch.to_pylist()], paths_type
            )
        ]

    html_df = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    parsed = map_column(
        repartition_if_small(html_df, round_robin=True),
        "html",
        parse_html,
        f"paths {_PATHS_SCHEMA}",
    )
    scored = with_columns_evaluated_once(parsed, rated=transform("paths", _with_ratios))
    scored = with_columns_evaluated_once(scored, peak=array_max("rated.fused"))

    max_ratio = col("peak")
    core_paths = F.filter(
        "rated", lambda path: path.fused >= thresholds.core * max_ratio
    )
    with_bounds = with_columns_evaluated_once(
        scored, start=array_min(core_paths.start), end=array_max(core_paths.end)
    )
    content_paths = F.filter(
        "rated",
        lambda path: (max_ratio > 0)
        & (_smoothed_ratio(path) >= thresholds.content * max_ratio),
    )
    text = concat_ws("\n", sort_array(flatten(content_paths.blocks)).text)
    return with_columns_evaluated_once(with_bounds, text=text).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _with_ratios(path: Column) -> Column:
    """Add the path's link density (``link_share``) and ``fused`` ratio.

    The fused ratio is the square root of the product of four features: non-link text length and
    punctuation count, each as a total and as a per-block average.
    """
    n_blocks = size(path.blocks)
    n_chars = total(transform(path.blocks, lambda block: length(block.text)))
    n_punctuation = regexp_count(concat_ws("", path.blocks.text), lit(_PUNCTUATION))
    link_chars = total(path.blocks.link_chars)
    fused_ratio = (n_chars - link_chars) * (n_punctuation + 1) / n_blocks
    scored_path = path.withField("fused", path.weight * fused_ratio)
    return scored_path.withField("link_share", link_chars / n_chars)


def _smoothed_ratio(path: Column) -> Column:
    """Average a path's ratio with that of its surrounding region to boost headings and lists."""
    positions = path.blocks.position
    overlaps_article = (array_min(positions) < col("end")) & (
        array_max(positions) >= col("start")
    )
    context_ratio = when(overlaps_article, col("peak")).otherwise(path.fused)
    smoothed = (path.fused + context_ratio) / 2 * (1 - path.link_share)
    return when(path.is_headline & (path.weight > 0), col("peak")).otherwise(smoothed)
