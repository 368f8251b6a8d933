"""SentencePiece encoding and decoding of documents in a single pass with no shuffle.

Token ids match the ``sentencepiece`` library, with one exception: a literal U+2581, which that
library treats as a space, is encoded as byte tokens here so that it round-trips.
"""

import os
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from spendgrid.llm.batches import (
    get_string_bytes,
    decode_code_points,
    build_list_array,
    map_column,
    get_offsets,
)
from spendgrid.llm.corpus import select_texts
from spendgrid.llm.piece_lattice import NO_PIECE, PieceLattice
from spendgrid.llm.piece_model import SPACE_MARKER, PieceType, PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceTokenizer:
    """A vectorized SentencePiece tokenizer whose size depends only on the vocabulary."""

    def __init__(self, model: PieceModel) -> None:
        self._adds_space = model.adds_space
        self._normalizer = model.normalizer
        self._lattice = PieceLattice(model)
        self._surfaces = pa.array(model.surfaces())
        self._byte_ids = np.array(
            [i for _, i in sorted(model.ids_of(PieceType.BYTE).items())], np.int32
        )

        # Split words at character boundaries where the adjacent byte pair occurs in no piece.
        self._ends_word = np.ones((256, 256), bool)
        self._ends_word[:, 0x80:0xC0] = False
        for pair in {
            p
            for text in model.ids_of(PieceType.NORMAL)
            for p in pairwise(text.encode())
        }:
            self._ends_word[pair] = False

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model file, defaulting to the 32,000-piece model in ``$TOKENIZER_DIR``."""
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        return cls(PieceModel.parse(model_path.read_bytes()))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips`` for each input row.

        ``round_trips`` is true if the ids decode to exactly the original text. Null text is treated
        as empty, and empty text has no tokens. Duplicate rows and null ids are preserved.
        """
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(self)

        def encode_and_check(texts: pa.Array) -> list[pa.Array]:
            ids = tokenizer_bc.value.encode_batch(texts)
            n_tokens = pc.list_value_length(ids).cast(pa.int64())
            return [
                ids,
                n_tokens,
                pc.equal(tokenizer_bc.value.decode_batch(ids), texts),
            ]

        schema = "token_ids array<int>, n_tokens bigint, round_trips boolean"
        return map_column(select_texts(docs), "text", encode_and_check, schema)

    def decode(self, tokens: DataFrame) -> DataFrame:
        """Decode each row of ``doc_id`` and ``token_ids`` to ``doc_id`` and ``text``.

        A null list decodes to empty text. Null and out-of-vocabulary ids decode to the unknown
        piece, control pieces are dropped, and invalid UTF-8 is replaced with U+FFFD.
        """
        tokenizer_bc = tokens.sparkSession.sparkContext.broadcast(self)
        ids = tokens.select("doc_id", coalesce("token_ids", array()).alias("ids"))
        return map_column(
            ids,
            "ids",
            lambda batch: [tokenizer_bc.value.decode_batch(batch)],
            "text string",
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, tokenizing each distinct word only once per batch."""
        texts = self._normalized(texts)
        content = get_string_bytes(texts)
        offsets = get_offsets(texts)
        is_boundary = np.ones(len(content) + 1, bool)
        is_boundary[1:-1] = self._ends_word.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = _build_binary_array(boundaries, content).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        offsets = get_offsets(ids_per_word)[np.searchsorted(boundaries, offsets)]
        ids = ids_per_word.flatten().to_numpy()
        if self._byte_ids.size:
            return build_list_array(offsets, ids)
        is_unknown = ids == self._lattice.unknown
        is_repeated_unknown = np.append(is_unknown & np.roll(is_unknown, 1), False)
        is_repeated_unknown[offsets] = False
        return build_list_array(offsets, ids, ~is_repeated_unknown[:-1])

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._lattice.unknown
        )
        surfaces = self._surfaces.take(ids)
        offsets = get_offsets(surfaces)[get_offsets(id_lists)]
        first_indices = get_offsets(surfaces).searchsorted(offsets, "right") - 1
        first_ids = np.append(ids, NO_PIECE)[first_indices]
        has_prefix = (first_ids[:-1] != self._lattice.unknown) & self._adds_space
        raw_texts = _build_binary_array(offsets, get_string_bytes(surfaces)).tolist()
        flagged_texts = zip(raw_texts, has_prefix.tolist(), strict=True)
        texts = [
            text.removeprefix(b" " * is_prefixed) for text, is_prefixed in flagged_texts
        ]
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._normalizer:
            processor = SentencePieceProcessor(model_proto=self._normalizer)
            normalized = processor.normalize(texts.tolist())
            return pc.replace_substring(
                pa.array(normalized, pa.string()), SPACE_MARKER, " "
            )
        prefixed = pc.binary_replace_slice(texts, 0, 0, " " * self._adds_space)
        return pc.if_else(pc.equal(texts, ""), texts, prefixed)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word, using byte fallback for unknown characters if the model supports it."""
        content = get_string_bytes(words)
        offsets = get_offsets(words)
        is_char_start = content & 0xC0 != 0x80
        char_offsets = np.searchsorted(np.flatnonzero(is_char_start), offsets)
        ids_per_char = self._lattice.split(decode_code_points(content), char_offsets)
        ids = ids_per_char[np.cumsum(is_char_start) - 1]
        use_byte_fallback = (ids == self._lattice.unknown) & bool(self._byte_ids.size)
        ids[use_byte_fallback] = self._byte_ids[content[use_byte_fallback]]
        return build_list_array(
            offsets, ids, use_byte_fallback | is_char_start & (ids != NO_PIECE)
        )


def _build_binary_array(offsets: np.ndarray, content: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
