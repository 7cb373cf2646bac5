"""Word-level suffix automata (Blumer et al., 1985) for matching passages against a reference shard."""

import re
from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

_RUNS = re.compile(b"\x00+|\x01+")


class Match(NamedTuple):
    """A match of ``length`` words, ending before ``stop`` in the query and ``source_stop`` in the indexed words."""

    stop: int
    source_stop: int
    length: int


class SuffixAutomaton:
    """The minimal automaton that accepts every substring of a word sequence. It has at most two states per word."""

    def __init__(self, words: Iterable[Hashable], min_length: int) -> None:
        """Index the words, storing in ``repeats`` the maximal substrings of ``min_length`` or more seen earlier."""
        self._least = min_length
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_stops = [0]
        self.repeats: list[Match] = []
        last = 0
        for stop, word in enumerate(words, start=1):
            last = self._extend(last, word, stop)
            suffix_link = self._links[last]
            if self._lengths[suffix_link] >= min_length:
                match = Match(
                    stop, self._first_stops[suffix_link], self._lengths[suffix_link]
                )
                if (
                    self.repeats
                    and self.repeats[-1].stop - self.repeats[-1].length
                    == stop - match.length
                ):
                    self.repeats.pop()
                self.repeats.append(match)

    def matches(self, words: Sequence[Hashable]) -> Iterator[Match]:
        """Yield the maximal substrings of ``words`` that the automaton accepts and that meet the minimum length.

        Uses matching statistics: at each position, the length of the longest accepted substring that ends there.
        """
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = length = 0
        for position, word in enumerate(words):
            next_state = transitions[state].get(word)
            if next_state is None:
                if length >= self._least:
                    yield Match(position, self._first_stops[state], length)
                while state and next_state is None:
                    state = links[state]
                    next_state = transitions[state].get(word)
                length = lengths[state]
            if next_state is not None:
                state, length = next_state, length + 1
        if length >= self._least:
            yield Match(len(words), self._first_stops[state], length)

    def _extend(self, state: int, word: Hashable, stop: int) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        new_state = self._add_state({}, 0, stop, stop)
        while (
            state >= 0
            and (target := transitions[state].setdefault(word, new_state)) == new_state
        ):
            state = links[state]
        if state < 0:
            return new_state
        if lengths[target] == lengths[state] + 1:
            links[new_state] = target
            return new_state
        clone = self._add_state(
            transitions[target].copy(),
            links[target],
            lengths[state] + 1,
            self._first_stops[target],
        )
        links[target] = links[new_state] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        return new_state

    def _add_state(
        self, transitions: dict, link: int, length: int, first_stop: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        self._first_stops.append(first_stop)
        return len(self._links) - 1


class Passage(NamedTuple):
    """A segment of a document, beginning at word offset ``start``."""

    doc_id: int
    start: int
    text: bytes


class MatchResult(NamedTuple):
    """The result for words ``start:stop`` of a document. ``text`` is None if they are repeated, set if unmatched."""

    doc_id: int
    start: int
    stop: int
    text: bytes | None
    in_reference: bool


class ReferenceShard:
    """Reference passages indexed in a single automaton, against which query passages are matched."""

    def __init__(self, passages: Iterable[Passage], width: int) -> None:
        self._passages = list(passages)
        self._width = width
        words: list[bytes | int] = []
        for separator, passage in enumerate(self._passages):
            words += [*passage.text.split(), separator]
        self._size = len(words)
        self._automaton = SuffixAutomaton(words, width)

    def stream(self, queries: Iterable[Passage]) -> Iterator[MatchResult]:
        """Yield results covering every window of the query passages, then every window of the reference passages."""
        reference_mask = bytearray(self._size)
        for match in self._automaton.repeats:
            self._mark(reference_mask, reference_mask, match)
        for query in queries:
            words = query.text.split()
            query_mask = bytearray(len(words))
            for match in self._automaton.matches(words):
                self._mark(query_mask, reference_mask, match)
            yield from self._findings(query, words, query_mask, in_reference=False)

        offset = 0
        for passage in self._passages:
            words = passage.text.split()
            yield from self._findings(
                passage,
                words,
                reference_mask[offset : offset + len(words)],
                in_reference=True,
            )
            offset += len(words) + 1

    def _mark(
        self, query_mask: bytearray, reference_mask: bytearray, match: Match
    ) -> None:
        """Flag the first word of each window inside the match, in both masks."""
        flags = b"\x01" * (match.length - self._width + 1)
        for mask, stop in (query_mask, match.stop), (reference_mask, match.source_stop):
            mask[stop - match.length : stop - self._width + 1] = flags

    def _findings(
        self, passage: Passage, words: list, mask: bytearray, in_reference: bool
    ) -> Iterator[MatchResult]:
        for run in _RUNS.finditer(mask, 0, len(words) - self._width + 1):
            start = run.start()
            stop = run.end() + self._width - 1
            text = None if mask[start] else b" ".join(words[start:stop])
            yield MatchResult(
                passage.doc_id,
                passage.start + start,
                passage.start + stop,
                text,
                in_reference,
            )
