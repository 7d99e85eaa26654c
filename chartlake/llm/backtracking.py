"""Left-to-right byte-pair encoding (BPE) that backtracks instead of applying merges to the text.

Based on van Antwerpen and Neubeck, "So many tokens, so little time" (2024). A token sequence matches standard BPE
if and only if every adjacent pair, re-encoded from its characters, yields the same two tokens. The encoder
therefore picks the longest token compatible with the previous one, and backtracks if there is none. Each step
is vectorized across all words in a batch.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, islice
from math import inf

import numpy as np

from chartlake.llm.arrays import hash_uint64

# A token's merge history, with one (first part, last part, next merge score) tuple per step.
Merges = list[tuple[str, str, float]]

# Reserved token IDs for no token and for an out-of-vocabulary character.
_NONE, _FOREIGN = 0, 1

# A lone surrogate, which cannot occur in any vocabulary piece.
_SEPARATOR = "\ud800"

_REMEMBERED_PAIRS, _MATCHES_AT_ONCE = 2**22, 2**20


class BacktrackingEncoder:
    """BPE encoder for the vocabulary in `scores`, equivalent to merging the top-scoring pair first (leftmost on ties).

    A token's ID is its index in `tokens`, which lists the pieces reachable by merging, shortest first.
    """

    def __init__(self, scores: Mapping[str, float]):
        import ahocorasick

        self._scores = scores
        self._merges = {
            piece: merges
            for piece in scores
            if (merges := self._merge(piece))[-1][0] == piece
        }
        self.tokens = ["", _SEPARATOR, *sorted(self._merges, key=len)]
        token_to_id = {token: token_id for token_id, token in enumerate(self.tokens)}
        self._lengths = np.array(list(map(len, self.tokens)))
        self._shorter = np.array(
            [token_to_id[self._longest_prefix(token)] for token in self.tokens],
            np.int32,
        )
        self._of_character = np.full(0x110000, _FOREIGN, np.int32)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece in self._merges:
            if len(piece) == 1:
                self._of_character[ord(piece)] = token_to_id[piece]
            else:
                self._automaton.add_word(piece, token_to_id[piece])
        self._automaton.make_automaton()
        self._verdicts = np.full(_REMEMBERED_PAIRS, -1)

    def split(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and each word's end offset. An out-of-vocabulary character c becomes `~ord(c)`.

        The number of steps is linear in the length of the longest word, since no position is advanced to twice.
        """
        text = _SEPARATOR.join([*words, ""])
        code_points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<i4")
        longest_matches = self._longest_matches(text, code_points)
        word_ends = np.flatnonzero(code_points == ord(_SEPARATOR))
        # Only one token can end at each position, so a single array replaces the per-word stacks.
        token_by_end = np.zeros_like(longest_matches)
        dead_end_bitmap = np.zeros(len(text) // 8 + 1, np.uint8)
        position = np.append(0, word_ends + 1)[:-1]
        word_end = word_ends
        token = longest_matches[position]
        while (is_active := position < word_end).any():
            position = position[is_active]
            word_end = word_end[is_active]
            token = token[is_active]
            prev_token = token_by_end[position]
            end = position + self._lengths[token]
            must_backtrack = token == _NONE
            is_accepted = ~must_backtrack & (
                dead_end_bitmap[end >> 3] >> (end & 7) & 1 == 0
            )
            is_accepted[is_accepted] = self._fit(
                prev_token[is_accepted], token[is_accepted]
            )
            dead_ends = position[must_backtrack]
            np.bitwise_or.at(
                dead_end_bitmap, dead_ends >> 3, (1 << (dead_ends & 7)).astype(np.uint8)
            )
            token_by_end[end[is_accepted]], token_by_end[dead_ends] = (
                token[is_accepted],
                _NONE,
            )
            position = np.where(
                is_accepted, end, position - must_backtrack * self._lengths[prev_token]
            )
            token = np.where(
                is_accepted,
                longest_matches[end],
                self._shorter[np.where(must_backtrack, prev_token, token)],
            )
        token_ends = np.flatnonzero(token_by_end)
        token_ids = np.where(
            token_by_end[token_ends] == _FOREIGN,
            ~code_points[token_ends - 1],
            token_by_end[token_ends],
        )
        return token_ids, np.searchsorted(token_ends, word_ends, "right")

    def compatible(self, left: str, right: str) -> bool:
        """Replay both tokens' merges and check that a merge across their boundary never takes priority."""
        if left not in self._merges or right not in self._merges:
            return True
        left_merges = iter(self._merges[left])
        right_merges = iter(self._merges[right])
        (_, tail, left_score), (head, _, right_score) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_score = self._scores.get(tail + head, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                head, _, right_score = next(right_merges)
            elif left_score > -inf:
                _, tail, left_score = next(left_merges)
            else:
                return True

    def _fit(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Evaluate `compatible` for token ID pairs. Each cache slot holds one pair, with its result in the lowest bit."""
        pair_keys = left_ids.astype(np.int64) * len(self.tokens) + right_ids
        slots = hash_uint64(pair_keys.view(np.uint64)).view(np.int64) & (
            _REMEMBERED_PAIRS - 1
        )
        cache_entries = self._verdicts[slots]
        if (is_miss := cache_entries >> 1 != pair_keys).any():
            missing_keys, inverse_indices = np.unique(
                pair_keys[is_miss], return_inverse=True
            )
            pair_tokens = (
                map(self.tokens.__getitem__, token_ids.tolist())
                for token_ids in np.divmod(missing_keys, len(self.tokens))
            )
            cache_entries[is_miss] = (
                missing_keys << 1
                | np.fromiter(map(self.compatible, *pair_tokens), bool)
            )[inverse_indices]
            self._verdicts[slots[is_miss]] = cache_entries[is_miss]
        return cache_entries & 1

    def _longest_matches(self, text: str, code_points: np.ndarray) -> np.ndarray:
        """Return the ID of the longest token that starts at each position."""
        longest_matches = self._of_character[code_points]
        matches = self._automaton.iter(text) if self._automaton else iter(())
        while len(
            batch := np.fromiter(
                chain.from_iterable(islice(matches, _MATCHES_AT_ONCE)), np.int32
            )
        ):
            end_indices, token_ids = batch.reshape(-1, 2).T
            np.maximum.at(
                longest_matches, end_indices + 1 - self._lengths[token_ids], token_ids
            )
        return longest_matches

    def _merge(self, piece: str) -> Merges:
        parts, merges = list(piece), []
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in zip(parts, parts[1:])
            ]
            best_score = max(scores, default=-inf)
            merges.append((parts[0], parts[-1], best_score))
            if best_score == -inf:
                return merges
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _longest_prefix(self, piece: str) -> str:
        return next(
            (
                piece[:size]
                for size in range(len(piece) - 1, 0, -1)
                if piece[:size] in self._merges
            ),
            "",
        )
