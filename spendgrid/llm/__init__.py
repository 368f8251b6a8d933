"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

Document operators read the ``doc_id`` and ``text`` columns; page operators read ``page_id``,
``url`` and ``html``. Each selects its input columns before adding new ones, so other column names
cannot collide. Filters preserve all input columns. Empty input produces an empty result.
"""
