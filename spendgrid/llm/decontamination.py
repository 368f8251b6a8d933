"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Benchmark items are split into sliding windows, each represented as a set of word shingles. A text
span that contains ``needed`` of a window's ``n`` shingles must contain one of its
``n - needed + 1`` rarest, so only that prefix is joined with the corpus (Chaudhuri et al., 2006;
Xiao et al., 2008). Length and position filters then leave a few window-sized candidate spans, which
are verified against the actual words.

The corpus is scanned twice. Its full set of shingles is never shuffled: a fixed-size bitmap first
filters out shingles that are not in the benchmark.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_zip,
    asc_nulls_first,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spendgrid.llm.corpus import (
    broadcast_if_small,
    text_hash,
    select_texts,
    anti_join_null_safe,
)
from spendgrid.llm.expressions import (
    with_columns_evaluated_once,
    integers,
    normalized_words,
    text_or_empty,
    total,
    window_starts,
)
from spendgrid.operators.joins import join_lookup
from spendgrid.runtime.scratch import stage

# Maximum number of 64-bit cells in the broadcast bitmap, regardless of benchmark size.
_BITMAP_CELLS = 2**21

_DOCUMENT_KEYS = ("doc_id", "text_hash")


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching document text against benchmark text.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter or
    ``window_words`` is None. It matches a document span of the same length, or an entire shorter
    document, that contains at least ``containment_percent`` of its distinct shingles. At 100 the
    span must equal the window word for word, and ``shingle_words`` affects only performance.
    """

    window_words: int | None = 10
    shingle_words: int = 4
    containment_percent: int = 100

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or (
            self.window_words is not None and self.window_words < 1
        ):
            raise ValueError("windows and shingles need at least one word")
        if not 0 < self.containment_percent <= 100:
            raise ValueError("containment_percent must be from 1 to 100")

    @property
    def verbatim(self) -> bool:
        """Whether an exact word-for-word match is required."""
        return self.containment_percent == 100


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report the matches against ``benchmark`` (``item_id``, ``text``) for each row of ``docs``.

    ``spans`` are the merged ranges of matched words, from ``start`` (inclusive) to ``end``
    (exclusive); ``n_hit`` is their total length; ``item_ids`` are the sorted, distinct ids of the
    matched items. Text that is null or has no words, in either table, never matches. An item with a
    null id contributes to ``spans`` but not to ``item_ids``. Rows with a null or duplicate
    ``doc_id`` are each evaluated on their own text.
    """
    texts = select_texts(docs, text_hash())
    matches = stage(_find_occurrences(texts, benchmark, config), "contamination")
    word_counts = texts.select(
        *_DOCUMENT_KEYS, size(normalized_words(col("text"))).alias("n_words")
    )
    spans = coalesce("spans", array())
    return join_lookup(word_counts, matches, _DOCUMENT_KEYS).select(
        "doc_id",
        col("n_words").cast("long"),
        total(transform(spans, lambda span: span.end - span.start))
        .cast("long")
        .alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        (size(spans) > 0).alias("contaminated"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag as contaminated."""
    matches = _find_occurrences(select_texts(docs, text_hash()), benchmark, config)
    return anti_join_null_safe(docs, matches, "doc_id", text_hash())


def _find_occurrences(
    texts: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return ``spans`` and ``item_ids`` for each distinct document with at least one match."""
    item_windows = stage(_item_windows(benchmark, config), "item-windows")
    windows = stage(_distinct_windows(item_windows, config), "windows")
    shingle_hits = stage(_find_shingle_hits(texts, windows), "sightings")
    prefixes = stage(_select_prefix_tokens(windows, shingle_hits, config), "prefixes")
    candidates = stage(_generate_candidates(shingle_hits, prefixes), "candidates")
    matches = _verify_candidates(texts, candidates, windows, config)
    items = broadcast_if_small(item_windows.select("window_id", "item_id"))
    matches_by_doc = (
        matches.join(items, "window_id")
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            collect_set(struct("start", "end")).alias("stretches"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    positions = flatten(transform("stretches", lambda s: sequence(s.start, s.end - 1)))
    with_hits = with_columns_evaluated_once(
        matches_by_doc, hits=sort_array(array_distinct(positions))
    )
    return with_hits.select(
        *_DOCUMENT_KEYS, _positions_to_spans(col("hits")).alias("spans"), "item_ids"
    )


def _item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Split each item into distinct sliding windows, keyed by the MD5 hash of their words."""
    words = col("words")
    length = least(size(words), lit(config.window_words))
    windows = transform(
        window_starts(words, length), lambda i: F.slice(words, i + 1, length)
    )
    return (
        with_columns_evaluated_once(
            benchmark.select("item_id", "text"), words=normalized_words(text_or_empty())
        )
        .filter(size(words) > 0)
        .select("item_id", explode(windows).alias("window"))
        .withColumn("window_id", md5(concat_ws(" ", "window")))
        .distinct()
    )


def _distinct_windows(item_windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Deduplicate windows across items and add each window's ordered shingles."""
    n_distinct = size(array_distinct("shingles"))
    return (
        item_windows.select("window_id", "window")
        .distinct()
        .withColumn("width", least(size("window"), lit(config.shingle_words)))
        .withColumn("shingles", _shingles(col("window"), col("width")))
        .withColumn(
            "needed", ceil(n_distinct * config.containment_percent / 100).cast("int")
        )
    )


def _shingles(words: Column, width: Column) -> Column:
    starts = window_starts(words, width)
    return transform(starts, lambda i: concat_ws(" ", F.slice(words, i + 1, width)))


def _window_tokens(windows: DataFrame) -> DataFrame:
    """Explode windows into one row per shingle, with its hashed ``token`` and its ``offset``."""
    with_sizes = with_columns_evaluated_once(
        windows, length=size("window"), n_tokens=size(array_distinct("shingles"))
    )
    shingles = posexplode("shingles").alias("offset", "shingle")
    tokens = with_sizes.select(
        "window_id", "length", "width", "needed", "n_tokens", shingles
    )
    return tokens.withColumn("token", xxhash64(split("shingle", " "))).drop("shingle")


def _find_shingle_hits(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the position of every document shingle that passes the benchmark bitmap filter."""
    widths = sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [1]
    cell = pmod(shiftright("token", 6), lit(_BITMAP_CELLS)).alias("cell")
    bit_mask = expr("shiftleft(1L, int(token & 63))")
    bitmap = _window_tokens(windows).groupBy(cell).agg(bit_or(bit_mask).alias("bits"))

    tokenized = with_columns_evaluated_once(texts, words=normalized_words(col("text")))
    shifted = [
        F.slice("words", i + 1, size("words")).alias(f"w{i}") for i in range(widths[-1])
    ]
    ngrams = tokenized.withColumn("n_words", size("words")).select(
        *_DOCUMENT_KEYS,
        "n_words",
        posexplode(arrays_zip(*shifted)).alias("position", "run"),
    )
    word_cols = [col(f"run.w{i}") for i in range(widths[-1])]
    tokens = [
        when(word_cols[width - 1].isNotNull(), xxhash64(*word_cols[:width]))
        for width in widths
    ]
    return (
        ngrams.select("*", explode(array(*tokens)).alias("token"))
        .select("*", cell)
        .join(broadcast(bitmap), "cell")
        .filter(col("bits").bitwiseAND(bit_mask) != 0)
        .select(*_DOCUMENT_KEYS, "n_words", "position", "token")
    )


def _select_prefix_tokens(
    windows: DataFrame, shingle_hits: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each window's rarest tokens, with the range of offsets they may have in a match."""
    frequencies = shingle_hits.groupBy("token").agg(count("*").alias("frequency"))
    by_frequency = Window.partitionBy("window_id").orderBy(
        asc_nulls_first("frequency"), "token"
    )
    last_offset = col("length") - col("width")
    return (
        _window_tokens(windows)
        .groupBy("window_id", "length", "width", "needed", "n_tokens", "token")
        .agg(F.min("offset").alias("offset"))
        .join(frequencies, "token", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .filter(col("rank") <= col("n_tokens") - col("needed") + 1)
        .filter(col("frequency").isNotNull())
        .select(
            "token",
            "window_id",
            "length",
            (col("needed") + col("width") - 1).alias("min_words"),
            (col("offset") if config.verbatim else lit(0)).alias("min_offset"),
            (col("offset") if config.verbatim else last_offset).alias("max_offset"),
        )
    )


def _generate_candidates(shingle_hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect, per document, spans with a prefix token that pass the length and position filters."""
    last_start = greatest(col("n_words") - col("length"), lit(0))
    starts = integers(
        greatest(col("position") - col("max_offset"), lit(0)),
        least(col("position") - col("min_offset"), last_start),
    )
    return (
        shingle_hits.join(broadcast_if_small(prefixes), "token")
        .filter(col("n_words") >= col("min_words"))
        .select(*_DOCUMENT_KEYS, "window_id", "length", explode(starts).alias("start"))
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_set(struct("window_id", "start", "length")).alias("to_try"))
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Keep the candidates that match their window, comparing actual words rather than hashes."""
    candidate_docs = join_lookup(texts, candidates, _DOCUMENT_KEYS, "inner")
    candidate_spans = transform(
        "to_try",
        lambda candidate: struct(
            candidate.window_id.alias("window_id"),
            candidate.start.alias("start"),
            F.slice("words", candidate.start + 1, candidate.length).alias("stretch"),
        ),
    )
    common_shingles = array_intersect(
        _shingles(col("stretch"), col("width")), "shingles"
    )
    meets_threshold = size(common_shingles) >= col("needed")
    return (
        with_columns_evaluated_once(candidate_docs, words=normalized_words(col("text")))
        .select(*_DOCUMENT_KEYS, inline(candidate_spans))
        .join(broadcast_if_small(windows), "window_id")
        .filter(col("stretch") == col("window") if config.verbatim else meets_threshold)
        .select(
            *_DOCUMENT_KEYS,
            "window_id",
            "start",
            (col("start") + size("stretch")).alias("end"),
        )
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous ``[start, end)`` spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
