"""Incremental byte-pair encoding (BPE) of a piece of text, using dynamic programming over its prefixes.

A token sequence matches the output of rank-ordered merging if and only if every adjacent pair is
compatible, meaning that encoding the pair on its own gives the same two tokens (van Antwerpen and
Neubeck, 2024). Of all tokens ending at a given byte, exactly one is therefore compatible with the
last token of the preceding prefix. A table of these last tokens represents the encoding of every
prefix: appending only extends it, and an edit changes only nearby entries.

Bytes are stored as Latin-1 strings, one character per byte, because the Aho-Corasick automaton
operates on strings.
"""

import base64
import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick

_MAX_CACHED_PAIRS = 2**18


class Vocabulary:
    """A BPE vocabulary parsed from a rank file. Each line has a Base64 token and its rank, which is also its id."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ids = {
            base64.b64decode(token_b64).decode("latin-1"): int(rank)
            for token_b64, rank in entries
        }
        if not all(chr(byte) in self.ids for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.spellings = {token: token_text for token_text, token in self.ids.items()}
        self.longest = max(map(len, self.ids))

        # Maps each token reachable by merging to its merge pair; single bytes map to an empty tuple.
        self._halves: dict[int, tuple[int, ...]] = {
            self.ids[chr(byte)]: () for byte in range(256)
        }
        self._merged: dict[tuple[int, ...], int] = {}
        for token, token_text in sorted(self.spellings.items()):
            for split_index in range(1, len(token_text)):
                pair = self.ids.get(token_text[:split_index]), self.ids.get(
                    token_text[split_index:]
                )
                if (
                    pair[0] in self._halves
                    and pair[1] in self._halves
                    and self._stay_apart(*pair)
                ):
                    self._halves[token], self._merged[pair] = pair, token
                    break

        self.stay_apart = lru_cache(_MAX_CACHED_PAIRS)(self._stay_apart)
        self.automaton = ahocorasick.Automaton()
        for token in self._halves:
            self.automaton.add_word(
                self.spellings[token], (token, len(self.spellings[token]))
            )
        self.automaton.make_automaton()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated bytes of two tokens gives the same two tokens.

        Merges are undone in reverse order. At each step, the pair spanning the boundary must not have
        a merge that takes priority over the next merge on either side. Rank ties go to the leftmost pair.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            left_pair = self._halves[left]
            right_pair = self._halves[right]
            if left_pair and (left > right or not right_pair):
                rank_limit, left = left, left_pair[1]
            elif right_pair:
                rank_limit, right = right + 1, right_pair[0]
            else:
                return True
        return False


class PrefixTable:
    """Stores a piece of text and the last token in the encoding of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self._vocabulary, self._piece = vocabulary, ""
        self._last: list[int] = []
        self.append(piece)

    def append(self, suffix: bytes) -> None:
        """Append ``suffix`` to the piece, leaving existing table entries unchanged."""
        self._piece += suffix.decode("latin-1")
        for token in self._next_entries():
            self._last.append(token)

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace bytes ``start:end`` with ``replacement`` and return the number of entries recomputed.

        An entry depends on at most the previous k entries, where k is the maximum token length in
        bytes. Once k consecutive entries after the edit are unchanged, the rest can be reused.
        """
        old_tail = self._last[end:]
        tail_start = start + len(replacement)
        consecutive_matches = 0
        self._piece = (
            self._piece[:start] + replacement.decode("latin-1") + self._piece[end:]
        )
        del self._last[start:]
        for token in self._next_entries():
            tail_offset = len(self._last) - tail_start
            consecutive_matches = (
                consecutive_matches + 1
                if tail_offset >= 0 and token == old_tail[tail_offset]
                else 0
            )
            self._last.append(token)
            if consecutive_matches == self._vocabulary.longest:
                break
        num_recomputed = len(self._last) - start
        self._last += old_tail[len(self._last) - tail_start :]
        return num_recomputed

    def ids(self) -> list[int]:
        """Return the token ids by backtracking through the table. A piece in the vocabulary encodes as one token."""
        vocabulary = self._vocabulary
        end = len(self._last)
        token_ids = []
        if end and self._piece in vocabulary.ids:
            return [vocabulary.ids[self._piece]]
        while end:
            token_ids.append(self._last[end - 1])
            end -= len(vocabulary.spellings[token_ids[-1]])
        return token_ids[::-1]

    def _next_entries(self) -> Iterator[int]:
        """Yield the missing table entries. The caller must append each one before requesting the next."""
        vocabulary = self._vocabulary
        last_tokens = self._last
        is_compatible = vocabulary.stay_apart
        next_index = len(last_tokens)
        for end, (token, length) in vocabulary.automaton.iter(
            self._piece, max(next_index - vocabulary.longest, 0)
        ):
            if end == next_index and (
                length > end or is_compatible(last_tokens[end - length], token)
            ):
                next_index += 1
                yield token
