"""Byte-pair encoding (BPE) that finds the last token of every prefix instead of applying merges.

A token sequence is a valid encoding if and only if each adjacent pair is the encoding of its own
text. Of all pieces that end at a given position, exactly one is therefore compatible with the last
token of the preceding prefix, and that piece is the last token of the longer prefix.
"""

import math
import re
from collections.abc import Callable, Hashable
from functools import cached_property
from itertools import pairwise

import ahocorasick

from matinee.llm.piece_model import NORMAL, SPACE_SYMBOL, PieceModel

_NEVER = -math.inf
_MEMO_ENTRIES, _MEMO_KEY_LENGTH = 340_000, 48


class BoundedCache(dict):
    """Size-limited memoization cache for a single-argument function. Long keys are not cached.

    When full, it evicts the newest half of its entries, since frequent keys tend to appear early.
    """

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key: Hashable):
        value = self._function(key)
        if len(key) <= _MEMO_KEY_LENGTH:
            if len(self) >= _MEMO_ENTRIES:
                for _ in range((_MEMO_ENTRIES + 1) // 2):
                    self.popitem()
            self[key] = value
        return value


class PrefixTable:
    """Finds the last token of each prefix for one model. Builds its automaton and caches lazily."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._scores = {
            piece: model.scores[i] for piece, i in model.ids_of(NORMAL).items()
        }
        word_pattern = re.compile(
            f"{SPACE_SYMBOL}*[^{SPACE_SYMBOL}\n]+|{SPACE_SYMBOL}+|\n"
        )
        can_split_words = all(map(word_pattern.fullmatch, self._scores))
        self._segment = word_pattern if can_split_words else re.compile(".+", re.DOTALL)

    def segments(self, text: str) -> list[str]:
        """Split the marked text at boundaries no piece spans, so segments encode independently."""
        return self._segment.findall(self.model.marked(text))

    def last_tokens(self, segment: str) -> list[str]:
        """Return the last token of each prefix's encoding, indexed by prefix length.

        The entry is empty for the empty prefix and after a character that needs byte fallback.
        """
        tokens = [""] * (len(segment) + 1)
        can_follow = self._can_follow
        for last_index, piece in self._automaton.iter(segment):
            end = last_index + 1
            if not tokens[end] and can_follow[tokens[end - len(piece)], piece]:
                tokens[end] = piece
        return tokens

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._scores:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _can_follow(self) -> BoundedCache:
        return BoundedCache(self._are_compatible)

    @cached_property
    def _histories(self) -> BoundedCache:
        return BoundedCache(self._history)

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return a piece's merge history as (first part, last part, next merge score) per step.

        The history is empty if BPE merges never produce the piece.
        """
        parts, steps = list(piece), []
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, _NEVER)
                for left, right in pairwise(parts)
            ]
            best_score = max(scores)
            if best_score == _NEVER:
                return []
            steps.append((parts[0], parts[-1], best_score))
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*steps, (piece, piece, _NEVER)]

    def _are_compatible(self, pair: tuple[str, str]) -> bool:
        """Check that two adjacent pieces are fully built before a merge crosses their boundary."""
        right_history = self._histories[pair[1]]
        if not pair[0] or not right_history:
            return bool(right_history)
        left_history = self._histories[pair[0]]
        i = 0
        j = 0
        while True:
            _, left_edge, left_score = left_history[i]
            right_edge, _, right_score = right_history[j]
            boundary_score = self._scores.get(left_edge + right_edge, _NEVER)
            # On tied scores, the leftmost merge is applied first.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NEVER:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1
