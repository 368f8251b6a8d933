"""Segment batches of words into subword pieces with a NumPy-vectorized Viterbi pass.

Words of equal length are processed together, one character per step. At each position, the hashes
of all substrings ending there are looked up in the sorted piece keys, and the best final piece is
stored as a backpointer. Few long words share an exact length, so they are padded into buckets.

A unigram model scores a path as the sum of its piece scores. A BPE model has no such scores, but
its output is the only path on which every adjacent pair of pieces is unchanged when re-encoded in
isolation (Berglund and van der Merwe, 2023). Allowing only those transitions makes the same pass
exact for BPE.
"""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np

from spendgrid.llm.piece_model import PieceType, PieceModel

NO_PIECE = -1

_HASH_BASE = 0x9E3779B97F4A7C15
_SLOT_BITS = 20

# Longer words are bucketed by length, rounded up to a power of two.
_MAX_UNPADDED_LETTERS = 32

# For a small batch of words longer than this, an array operation per character is not worthwhile.
_LONG_RUN_LETTERS = 2**11
_FEW_WORDS = 16

_Steps = dict[tuple[int, int], float]


class PieceLattice:
    """A model's vocabulary as arrays, each with a trailing sentinel entry for ``NO_PIECE``."""

    def __init__(self, model: PieceModel) -> None:
        ids = model.ids_of(PieceType.NORMAL)
        (self.unknown,) = model.ids_of(PieceType.UNKNOWN).values()
        self.hashes = np.array(
            [*(_hash(piece.text) for piece in model.pieces), 0], np.uint64
        )
        self.scores = np.array(
            [*(piece.score for piece in model.pieces), -np.inf], np.float32
        )
        self.lengths = np.array([*(len(piece.text) for piece in model.pieces), 0])
        normal_ids = np.array(list(ids.values()))
        self.scores[self.unknown], self.lengths[self.unknown] = (
            self.scores[normal_ids].min() - 10,
            1,
        )
        self.max_length = int(self.lengths[normal_ids].max())

        sorted_ids = normal_ids[np.argsort(self.hashes[normal_ids])]
        self._ids = np.append(sorted_ids, NO_PIECE).astype(np.int32)
        self._keys = np.append(self.hashes[sorted_ids], np.uint64(2**64 - 1))
        slots = np.arange(2**_SLOT_BITS, dtype=np.uint64) << 64 - _SLOT_BITS
        self._first_in_slot = np.searchsorted(self._keys, slots).astype(np.int32)
        self._neighbours = _BpeAdjacency(self, ids) if model.merges_pairs else None

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece ids by hash. An index on the leading bits avoids most binary searches."""
        pos = self._first_in_slot.take(_slots(hashes))
        needs_search = self._keys.take(pos) < hashes
        pos[needs_search] = np.searchsorted(self._keys, hashes[needs_search])
        return np.where(self._keys.take(pos) == hashes, self._ids.take(pos), NO_PIECE)

    def split(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment the words between ``offsets``; return the piece ending at each character, if any."""
        pieces = np.empty(len(chars), np.int32)
        lengths = np.diff(offsets)
        padded = np.where(
            lengths > _MAX_UNPADDED_LETTERS, 2 ** np.ceil(np.log2(lengths)), lengths
        )
        for length in np.unique(padded):
            starts = offsets[:-1][padded == length]
            word_lengths = lengths[padded == length]
            steps = np.arange(word_lengths.max())[:, None]
            positions = starts + np.minimum(steps, word_lengths - 1)
            in_word = steps < word_lengths
            use_sequential = (
                length > _LONG_RUN_LETTERS and len(word_lengths) <= _FEW_WORDS
            )
            viterbi = (
                self._backpointers_one_by_one if use_sequential else self._backpointers
            )
            pieces[positions[in_word]] = self._follow(
                viterbi(chars[positions]), word_lengths
            )[in_word]
        return pieces

    def _backpointers(self, chars: np.ndarray) -> np.ndarray:
        """Return the last piece of the best path to each prefix. Each column is one word."""
        length, n_words = chars.shape
        best_scores = np.zeros((length + 1, n_words))
        last_pieces = np.full((length + 1, n_words), NO_PIECE, np.int32)
        hashes = np.zeros((length, n_words), np.uint64)
        word_idx = np.arange(n_words)
        for end in range(1, length + 1):
            starts = slice(max(end - self.max_length, 0), end)
            hashes[starts] = (hashes[starts] + (chars[end - 1] + 1)) * np.uint64(
                _HASH_BASE
            )
            pieces = self.find(hashes[starts])
            pieces[-1, pieces[-1] == NO_PIECE] = self.unknown
            path_scores = best_scores[starts] + self._step_scores(
                last_pieces[starts], pieces
            )
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], last_pieces[end] = (
                path_scores[best_idx, word_idx],
                pieces[best_idx, word_idx],
            )
        return last_pieces[1:]

    def _backpointers_one_by_one(self, chars: np.ndarray) -> np.ndarray:
        """Run Viterbi sequentially on a few long words, such as separator lines or gene sequences.

        Piece lookup and scoring are vectorized per chunk; only the maximum is taken per character.
        """
        lengths = self.lengths.tolist()
        backpointers = np.empty(chars.shape, np.int32)
        for column, word in enumerate(chars.T):
            best_scores, last_pieces = deque([0.0], self.max_length), deque(
                [NO_PIECE], self.max_length
            )
            for end, (candidates, scores) in enumerate(self._steps_by_end(word)):
                path_scores = {
                    piece: best_scores[-n] + scores[last_pieces[-n], piece]
                    for piece in candidates
                    if (n := lengths[piece])
                }
                best_piece = backpointers[end, column] = max(
                    path_scores, key=path_scores.get
                )
                best_scores.append(path_scores[best_piece])
                last_pieces.append(best_piece)
        return backpointers

    def _steps_by_end(self, word: np.ndarray) -> Iterator[tuple[list[int], _Steps]]:
        """Yield the pieces ending at each character, longest first, with the transition scores."""
        for start in range(0, len(word), _LONG_RUN_LETTERS):
            overlap = min(start, 2 * self.max_length)
            chunk = word[start - overlap : start + _LONG_RUN_LETTERS]
            pieces = np.full((len(chunk), self.max_length), NO_PIECE, np.int32)
            hashes = np.zeros(len(chunk) + 1, np.uint64)
            for n in range(1, self.max_length + 1):
                hashes = (hashes[:-1] + (chunk[n - 1 :] + 1)) * np.uint64(_HASH_BASE)
                pieces[n - 1 :, -n] = self.find(hashes)
            pieces[pieces[:, -1] == NO_PIECE, -1] = self.unknown
            scores = self._all_step_scores(pieces)
            yield from (
                (candidates, scores) for candidates in pieces[overlap:].tolist()
            )

    def _all_step_scores(self, pieces: np.ndarray) -> _Steps:
        """Score every possible transition between ``pieces``, which has one row per end position."""
        ends = np.nonzero(pieces != NO_PIECE)[0]
        candidates = pieces[pieces != NO_PIECE]
        predecessors = np.insert(pieces, 0, NO_PIECE, axis=0)[
            ends + 1 - self.lengths[candidates]
        ]
        pair_keys = np.unique(
            predecessors.astype(np.int64) * len(self.lengths) + candidates[:, None]
        )
        previous, current = np.divmod(pair_keys, len(self.lengths))
        transitions = zip(previous.tolist(), current.tolist(), strict=True)
        return dict(
            zip(transitions, self._step_scores(previous, current).tolist(), strict=True)
        )

    def _step_scores(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._neighbours is None:
            return self.scores[pieces]
        allowed = pieces != NO_PIECE
        allowed[allowed] = self._neighbours.stay_apart(
            previous[allowed], pieces[allowed]
        )
        return np.where(allowed, 0.0, -np.inf)

    def _follow(self, backpointers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Backtrack from each word's unpadded end, keeping only the pieces on the best path."""
        best_path = np.full_like(backpointers, NO_PIECE)
        pos = lengths - 1
        word_idx = np.arange(len(lengths))
        while word_idx.size:
            pieces = best_path[pos, word_idx] = backpointers[pos, word_idx]
            pos = pos - self.lengths[pieces]
            pos, word_idx = pos[pos >= 0], word_idx[pos >= 0]
        return best_path


class _BpeAdjacency:
    """Determines which pieces can be adjacent in BPE output, based on each piece's merge order."""

    def __init__(self, lattice: PieceLattice, ids: Mapping[str, int]) -> None:
        self._lattice = lattice
        self._powers = np.array(
            [pow(_HASH_BASE, int(n), 2**64) for n in lattice.lengths], np.uint64
        )
        self._verdicts = np.full(2**_SLOT_BITS, -1, np.int64)

        # Per piece and merge step: the first and last symbols before the merge, and its priority.
        shape = (len(lattice.scores), lattice.max_length)
        self._first, self._last = np.full((2, *shape), NO_PIECE, np.int32)
        self._priority = np.full(shape, -np.inf, np.float32)
        self._is_reachable = np.ones(len(lattice.scores), bool)
        priorities = {text: float(lattice.scores[piece]) for text, piece in ids.items()}
        for text, piece in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                self._first[piece, step] = ids.get(symbols[0], NO_PIECE)
                self._last[piece, step] = ids.get(symbols[-1], NO_PIECE)
                merges = [priorities.get(a + b, -np.inf) for a, b in pairwise(symbols)]
                if (priority := max(merges, default=-np.inf)) == -np.inf:
                    break
                self._priority[piece, step], pos = priority, merges.index(priority)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._is_reachable[piece] = len(symbols) == 1

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether ``right`` may follow ``left``, caching results in a fixed-size table."""
        n_pieces = len(self._is_reachable)
        pair_keys = (left.astype(np.int64) + 1) * n_pieces + right
        slots = _slots(pair_keys.view(np.uint64) * np.uint64(_HASH_BASE))
        entries = self._verdicts.take(slots)
        if (cache_miss := entries >> 1 != pair_keys).any():
            new_keys, inverse = np.unique(pair_keys[cache_miss], return_inverse=True)
            new_entries = new_keys << 1 | self._replay(
                new_keys // n_pieces - 1, new_keys % n_pieces
            )
            entries[cache_miss] = self._verdicts[slots[cache_miss]] = new_entries[
                inverse
            ]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority; reject if a cross-boundary merge comes first."""
        lattice = self._lattice
        allowed = self._is_reachable[right]
        state = np.array([np.arange(len(left)), left, right, 0 * left, 0 * right])
        while state.size:
            pair_idx, left, right, i, j = state
            a, b = self._last[left, i], self._first[right, j]
            merged = lattice.find(
                lattice.hashes[a] * self._powers[b] + lattice.hashes[b]
            )
            cross_priority = np.where(
                np.minimum(a, b) == NO_PIECE, -np.inf, lattice.scores[merged]
            )
            left_priority = self._priority[left, i]
            right_priority = self._priority[right, j]
            merges_across = (cross_priority > left_priority) & (
                cross_priority >= right_priority
            )
            allowed[pair_idx[merges_across]] = False
            i += left_priority >= right_priority
            j += left_priority < right_priority
            state = state[
                :,
                ~merges_across & (np.maximum(left_priority, right_priority) > -np.inf),
            ]
        return allowed


def _hash(text: str) -> int:
    value = 0
    for char in text:
        value = (value + ord(char) + 1) * _HASH_BASE % 2**64
    return value


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)
