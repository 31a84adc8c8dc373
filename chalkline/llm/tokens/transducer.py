"""A BPE tokenizer compiled into a deterministic finite-state transducer that emits token counts.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is, so a nondeterministic
automaton only needs to track the last token and the bytes consumed since. Each deterministic state is the
set of such *threads* that are still viable, each with a residual token count. A transition emits the
minimum count across its threads (Mohri's determinization). The pre-tokenization rules that split text
into pieces are composed into the same transducer, so it consumes characters directly.

The full transducer has far more states than any corpus visits, so transitions are compiled lazily.
"""

from __future__ import annotations

import math
from array import array

import numpy as np

from chalkline.llm.hashing import BASE, buckets
from chalkline.llm.tokens.vocabulary import (
    CONTRACTIONS,
    DIGIT,
    SPACE,
    SYMBOL,
    Vocabulary,
)

START_STATE = 0
# Placeholder for any special token. It is a lone surrogate, so it cannot occur in valid text.
SPECIAL = "\ud800"
# A transition is packed into one integer: target state in the high bits, emitted count in the low bits.
COUNT_BITS = 21
COUNT_MASK = (1 << COUNT_BITS) - 1

_TABLE_BITS = 21
_CONTRACTION_PREFIXES = {
    contraction[:size]
    for contraction in CONTRACTIONS
    for size in range(1, len(contraction))
}
_NO_TOKEN, _ROOT = -1, 0

# (trie node for the bytes since the last token, last token id, residual token count)
Thread = tuple[int, int, int]


class MergeMachine:
    """Nondeterministic BPE automaton over the bytes of a single piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = vocabulary.merges
        self._parts = {
            merged: (rank, *pair) for pair, (rank, merged) in vocabulary.merges.items()
        }
        if len(self._parts) < len(self._merges):
            raise ValueError(
                "A tokenizer in which two merges make the same token cannot be compiled."
            )
        self._children: dict[int, int] = {}
        self._inner: dict[int, int] = {}
        self._last: dict[int, int] = {}
        char_to_byte = {
            byte_char: byte for byte, byte_char in enumerate(vocabulary.spellings)
        }
        for token, token_id in vocabulary.ids.items():
            stripped = token.removesuffix(vocabulary.word_end)
            if len(stripped) == 1 or token_id in self._parts:
                node = _ROOT
                for byte_char in stripped:
                    node = self._children.setdefault(
                        node << 8 | char_to_byte[byte_char], len(self._children) + 1
                    )
                (self._inner if stripped == token else self._last)[node] = token_id

    def read(self, threads: list[Thread], text: str) -> list[Thread]:
        """Advance the threads over the bytes of ``text`` within the current piece."""
        get_child = self._children.get
        for byte in text.encode():
            threads = [*threads, *self._closed(threads, self._inner)]
            threads = [
                (node, token, count)
                for parent, token, count in threads
                if (node := get_child(parent << 8 | byte))
            ]
        return threads

    def end_piece(self, threads: list[Thread]) -> list[Thread]:
        """End the current piece and return the single remaining thread."""
        ((_, _, count),) = self._closed(threads, self._last) or threads
        return [(_ROOT, _NO_TOKEN, count)]

    def _closed(
        self, threads: list[Thread], node_to_token: dict[int, int]
    ) -> list[Thread]:
        """Return the thread that just completed a token, if any. Encodings are unique, so there is at most one."""
        for node, prev_token, count in threads:
            token = node_to_token.get(node)
            if token is not None and (
                prev_token == _NO_TOKEN or self._may_follow(prev_token, token)
            ):
                return [(_ROOT, token, count + 1)]
        return []

    def _may_follow(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, by undoing both tokens' merges in reverse."""
        rank_limit = math.inf
        while (
            boundary_merge := self._merges.get((left, right))
        ) is None or boundary_merge[0] >= rank_limit:
            left_merge = self._parts.get(left)
            right_merge = self._parts.get(right)
            if right_merge and not (left_merge and left_merge[0] > right_merge[0]):
                rank_limit = right_merge[0] + 1
                right = right_merge[1]
            elif left_merge:
                rank_limit, left = left_merge[0], left_merge[2]
            else:
                return True
        return False


class CountingTransducer:
    """Deterministic transducer over Unicode-composed text. A space resets any state to ``START_STATE``."""

    def __init__(self, tokenizer_json: str):
        self.vocabulary = Vocabulary(tokenizer_json)
        self._merges = MergeMachine(self.vocabulary)
        self._kinds: dict[int, list[tuple[str, str]]] = {
            ord(SPECIAL): [(SPECIAL, SPACE)]
        }
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states and transitions, invalidating existing state ids."""
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._keys = np.full(1 << _TABLE_BITS, -1, np.int64)
        self._transitions = np.zeros(1 << _TABLE_BITS, np.int64)
        self._number(SPACE, [(_ROOT, _NO_TOKEN, 0)])

    def __len__(self) -> int:
        """Return the number of states compiled so far."""
        return len(self._states)

    def step(
        self, states: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each (state, code point) pair."""
        keys = states << COUNT_BITS | codes
        slots = buckets(keys.view(np.uint64) * BASE, _TABLE_BITS)
        transitions = self._transitions[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            compiled = np.array(
                [
                    self._compile(key >> COUNT_BITS, key & COUNT_MASK)
                    for key in new_keys.tolist()
                ]
            )
            transitions[misses] = compiled[inverse]
            target_slots, key_indices = np.unique(
                slots[misses[first_indices]], return_index=True
            )
            self._keys[target_slots], self._transitions[target_slots] = (
                new_keys[key_indices],
                compiled[key_indices],
            )
        return transitions >> COUNT_BITS, transitions & COUNT_MASK

    def _compile(self, state: int, code: int) -> int:
        if code not in self._kinds:
            normalized = self.vocabulary.normalize(chr(code))
            self._kinds[code] = [
                (character, self.vocabulary.kind(character)) for character in normalized
            ]
        mode_bytes, _, packed_threads = self._states[state].partition(b":")
        fields = iter(array("i", packed_threads))
        mode, threads = mode_bytes.decode(), list(zip(fields, fields, fields))
        for character, kind in self._kinds[code]:
            mode, threads = self._split(mode, threads, character, kind)
        emitted = min([count for _, _, count in threads])
        if emitted:
            threads = [(node, token, count - emitted) for node, token, count in threads]
        return self._number(mode, threads) << COUNT_BITS | emitted

    def _split(
        self, mode: str, threads: list[Thread], character: str, kind: str
    ) -> tuple[str, list[Thread]]:
        """Apply one pre-tokenization step. ``mode`` is the current piece's character class or a contraction prefix."""
        automaton = self._merges
        if mode in _CONTRACTION_PREFIXES:
            buffered = mode + character
            if buffered in _CONTRACTION_PREFIXES:
                return buffered, threads
            if buffered in CONTRACTIONS:
                return SPACE, automaton.end_piece(automaton.read(threads, buffered))
            mode, threads = SYMBOL, automaton.read(threads, buffered[0])
            for letter in buffered[1:-1]:
                mode, threads = self._split(
                    mode, threads, letter, self.vocabulary.kind(letter)
                )
        if kind != mode or kind == DIGIT:
            threads = automaton.end_piece(threads)
            if character in _CONTRACTION_PREFIXES:
                return character, threads
        if character == SPECIAL:
            return SPACE, [(node, token, count + 1) for node, token, count in threads]
        return kind, threads if kind == SPACE else automaton.read(threads, character)

    def _number(self, mode: str, threads: list[Thread]) -> int:
        state = b"%b:%b" % (mode.encode(), array("i", sum(threads, ())))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id
