"""Segment words into vocabulary pieces in one pass of an Aho-Corasick automaton (Aho and Corasick, 1975).

At each character, the automaton's output links enumerate the pieces that end there, and each piece relaxes the best
path score for that position. In a unigram model, a path's score is the sum of its piece scores. In a BPE model, the
scores are merge ranks instead, and a path is valid only if BPE would not merge across any pair of adjacent pieces.
Exactly one path is valid, and it equals the BPE segmentation (Berglund and van der Merwe, 2023).
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator

# In a unigram model, an out-of-vocabulary character gets the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_IMPOSSIBLE_SCORE = -math.inf

_MAX_CACHED_PAIRS = 150_000


class Segmenter:
    """Aho-Corasick automaton over scored vocabulary pieces. State 0 is the root."""

    def __init__(self, scores: dict[str, float], by_merges: bool) -> None:
        self._scores = scores
        self._apart = _PairCompatibility(scores) if by_merges else None
        self._next: list[dict[str, int]] = [{}]
        self._piece = [""]
        for piece in scores:
            state = 0
            for char in piece:
                state = self._next[state].setdefault(char, len(self._next))
                if state == len(self._next):
                    self._next.append({})
                    self._piece.append("")
            self._piece[state] = piece

        self._failure, self._output = [0] * len(self._next), [0] * len(self._next)
        queue = deque(self._next[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in self._next[parent].items():
                suffix = self._failure[state] = self._step(self._failure[parent], char)
                self._output[state] = (
                    suffix if self._piece[suffix] else self._output[suffix]
                )
                queue.append(state)

    def segment(self, words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. An out-of-vocabulary character becomes its own piece.

        State is reused for the prefix shared with the previous word, so sorted input is faster.
        """
        piece_at = self._piece
        output = self._output
        step = self._step
        scores = self._scores
        compatible = self._apart
        unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        states = [0]
        path_scores = [0.0]
        last_pieces = [""]
        prev_word = ""
        for word in words:
            end = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                end += 1
            del states[end + 1 :], path_scores[end + 1 :], last_pieces[end + 1 :]
            for char in word[end:]:
                state = step(states[end], char)
                best_score = (
                    _IMPOSSIBLE_SCORE
                    if char in scores
                    else path_scores[end] + unknown_score
                )
                best_piece = char
                end += 1
                match = state if piece_at[state] else output[state]
                while match:
                    piece, match = piece_at[match], output[match]
                    start = end - len(piece)
                    if compatible is None:
                        if path_scores[start] + scores[piece] > best_score:
                            best_score = path_scores[start] + scores[piece]
                            best_piece = piece
                    elif compatible[last_pieces[start], piece]:
                        best_score, best_piece = 0.0, piece
                        break
                states.append(state)
                path_scores.append(best_score)
                last_pieces.append(best_piece)
            pieces, prev_word = [], word
            while end:
                pieces.append(last_pieces[end])
                end -= len(last_pieces[end])
            yield pieces[::-1]

    def _step(self, state: int, char: str) -> int:
        while state and char not in self._next[state]:
            state = self._failure[state]
        return self._next[state].get(char, 0)


class _PairCompatibility(dict):
    """Caches whether BPE on two concatenated pieces yields exactly those pieces. The left piece may be empty."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._histories: dict[str, list[tuple[float, str, str]]] = {}

    def __missing__(self, pair: tuple[str, str]) -> bool:
        left, right = pair
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = self._history(right)[-1][1] == right and not (
            left and self._merges_across(left, right)
        )
        return self[pair]

    def _merges_across(self, left: str, right: str) -> bool:
        """Check for a cross-boundary merge by replaying both pieces' merges, highest score first, leftmost on ties."""
        left_history = self._history(left)
        right_history = self._history(right)
        i = 0
        j = 0
        while True:
            (left_score, _, last_symbol), (right_score, first_symbol, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(
                last_symbol + first_symbol, _IMPOSSIBLE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return True
            if left_score == right_score == _IMPOSSIBLE_SCORE:
                return False
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) before each merge in a piece and after the last."""
        if piece not in self._histories:
            symbols, history = list(piece), []
            while not history or history[-1][0] > _IMPOSSIBLE_SCORE:
                merge_scores = [
                    self._scores.get(a + b, _IMPOSSIBLE_SCORE)
                    for a, b in zip(symbols, symbols[1:])
                ] or [_IMPOSSIBLE_SCORE]
                history.append((max(merge_scores), symbols[0], symbols[-1]))
                merge_index = merge_scores.index(max(merge_scores))
                symbols[merge_index : merge_index + 2] = [
                    "".join(symbols[merge_index : merge_index + 2])
                ]
            self._histories[piece] = history
        return self._histories[piece]
