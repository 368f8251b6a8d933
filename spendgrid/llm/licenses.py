"""Detect license notices using a positional index of their rarest words.

Template words are weighted by their inverse document frequency (IDF) in the corpus. Each template
is indexed by its anchor: the highest-weighted word in its required phrases. Every match must
contain the anchor, so looking up only anchors loses no recall. Each occurrence aligns the anchor's
templates with the text; their postings are intersected with the text by relative position, and the
required phrases are verified.

The index is only as large as the templates and is embedded in the query plan as a literal, so a
scan is a single pass over the corpus with no shuffle.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spendgrid.llm.corpus import select_texts
from spendgrid.llm.expressions import (
    with_columns_evaluated_once,
    normalized_words,
    total,
    window_starts,
)
from spendgrid.llm.license_templates import TEMPLATES, Template

# Maps each anchor word to its templates. Offsets are in words, relative to the anchor.
_INDEX_TYPE = """map<string, array<struct<
    template: int, label: string, first_offset: int, end_offset: int,
    postings: array<struct<word: string, offset: int, weight: double>>,
    phrases: array<struct<words: array<string>, offset: int, anchored: boolean>>>>>"""

# Sentinel key for the total document count. Words are never empty, so it cannot collide.
_MATCH_ALL_KEY = ""


@dataclass(frozen=True)
class LicenseIndex:
    """License templates and the inverse document frequency of each of their words."""

    templates: tuple[Template, ...]
    idf: Mapping[str, float]

    @classmethod
    def fit(cls, docs: DataFrame, templates: Sequence[Template] = TEMPLATES) -> Self:
        """Build an index by computing the IDF of each template word over all of ``docs``."""
        vocabulary = sorted({word for template in templates for word in template.words})
        matched_words = array_intersect(
            normalized_words(col("text")), _nested_literal(vocabulary, "array<string>")
        )
        words = select_texts(docs).select(
            explode(array_append(matched_words, _MATCH_ALL_KEY))
        )
        counts = defaultdict(int, words.groupBy(*words.columns).count().collect())
        n_documents = counts[_MATCH_ALL_KEY]
        idf = {
            word: 1 + math.log((1 + n_documents) / (1 + counts[word]))
            for word in vocabulary
        }
        return cls(tuple(templates), idf)

    def scan(
        self, docs: DataFrame, min_score: float = 0.6, max_shift: int = 3
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words`` and the detected ``notices`` for every row.

        Each notice has ``start`` and exclusive ``end`` word positions, the position of its
        ``template`` in the index, a ``label``, and a ``score``: the fraction of the template's
        weight matched within ``max_shift`` words of the expected position. A match must reach
        ``min_score`` and contain every required phrase. All matches are returned, sorted by
        ``start``; null or empty text has none. Rows with duplicate or null ids are preserved.
        """
        words = col("words")
        by_anchor = self._entries_by_anchor()
        index = _nested_literal(by_anchor, _INDEX_TYPE)

        def match_at_anchor(anchor: Column) -> Column:
            entries = index[get(words, anchor)]
            return transform(
                entries, lambda entry: _match_template(words, anchor, entry, max_shift)
            )

        anchors = F.filter(
            window_starts(words, 1), lambda pos: get(words, pos).isin(*by_anchor)
        )
        candidates = flatten(transform(anchors, match_at_anchor))
        notices = sort_array(
            F.filter(candidates, lambda notice: notice.score >= min_score)
        )
        tokenized = with_columns_evaluated_once(
            select_texts(docs), words=normalized_words(col("text"))
        )
        scanned = with_columns_evaluated_once(
            tokenized, n_words=size(words).cast("long"), notices=notices
        )
        return scanned.select("doc_id", "n_words", "notices")

    def _entries_by_anchor(self) -> dict[str, list[dict]]:
        entries = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            words, phrases = template.words, template.key_phrases
            required = [
                pos + i for pos, phrase in phrases.items() for i in range(len(phrase))
            ]
            weights = [self.idf[word] for word in words]
            anchor = max(required, key=weights.__getitem__)
            entry = {
                "template": template_id,
                "label": template.label,
                "first_offset": -anchor,
                "end_offset": len(words) - anchor,
                "postings": [
                    {"word": word, "offset": pos - anchor, "weight": weights[pos]}
                    for pos, word in enumerate(words)
                ],
                "phrases": [
                    {
                        "words": phrase,
                        "offset": pos - anchor,
                        "anchored": pos <= anchor < pos + len(phrase),
                    }
                    for pos, phrase in phrases.items()
                ],
            }
            entries[words[anchor]].append(entry)
        return entries


def _match_template(
    words: Column, anchor: Column, entry: Column, max_shift: int
) -> Column:
    """Match the template in ``entry`` at ``anchor``; return null if a required phrase is absent."""
    shifts = sequence(lit(-max_shift), lit(max_shift))

    def posting_matches(posting: Column) -> Column:
        pos = anchor + posting.offset
        return exists(
            shifts, lambda shift: get(words, pos + shift).eqNullSafe(posting.word)
        )

    def phrase_matches_at(phrase: Column, shift: Column) -> Column:
        pos = anchor + phrase.offset + shift
        is_valid_shift = (pos >= 0) & ((shift == 0) | ~phrase.anchored)
        span = when(is_valid_shift, F.slice(words, pos + 1, size(phrase.words)))
        return span.eqNullSafe(phrase.words)

    def phrase_matches(phrase: Column) -> Column:
        return exists(shifts, lambda shift: phrase_matches_at(phrase, shift))

    score = total(F.filter(entry.postings, posting_matches).weight) / total(
        entry.postings.weight
    )
    notice = struct(
        greatest(anchor + entry.first_offset, lit(0)).alias("start"),
        least(anchor + entry.end_offset, size(words)).alias("end"),
        entry.template.alias("template"),
        entry.label.alias("label"),
        score.alias("score"),
    )
    return when(forall(entry.phrases, phrase_matches), notice)


def _nested_literal(value: Any, data_type: str) -> Column:
    """Encode a nested value as an expression that Catalyst constant-folds into one literal."""
    return from_json(lit(json.dumps(value)), data_type)
