"""A word-level generalised suffix automaton (Blumer et al., 1985) that maps windows to the items containing them."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

_ROOT, _NOWHERE = 0, -1


class SuffixAutomaton:
    """Recognises every contiguous word sequence in ``items``, using space linear in the total word count.

    A *window* is ``window_size`` consecutive words of an item, or the whole item if it is shorter. The automaton is
    stored in flat arrays, about 80 bytes per word, so it is cheap to send to executors.
    """

    def __init__(self, items: Iterable[Sequence[bytes]], window_size: int):
        self._numbers: dict[bytes, int] = {}
        encoded_items = [
            [self._numbers.setdefault(word, len(self._numbers)) for word in item]
            for item in items
        ]
        # Per state: its longest sequence's length, and its suffix link (the longest suffix that occurs in more places).
        self._length = array("i", [0])
        self._link = array("i", [_NOWHERE])
        transitions: list[dict[int, int]] = [{}]
        for item in encoded_items:
            state = _ROOT
            for word in item:
                state = self._extend(transitions, state, word)
        self._moves = array(
            "q",
            (
                state << 32 | word
                for state, edges in enumerate(transitions)
                for word in sorted(edges)
            ),
        )
        self._targets = array(
            "i", (edges[word] for edges in transitions for word in sorted(edges))
        )
        self._mark_windows(transitions, encoded_items, window_size)

    def matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest sequence ending there that occurs in an item."""
        state, length = _ROOT, 0
        for word in words:
            if (word_id := self._numbers.get(word)) is None:
                state, length = _ROOT, 0
            else:
                while (target := self._target(state, word_id)) == _NOWHERE:
                    state = self._link[state]
                    length = self._length[state]
                state, length = target, length + 1
            yield state, length

    def windows(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the state and length of each window that is a suffix of the given match."""
        while (state := self._nearest_window[state]) != _NOWHERE:
            if self._window_length[state] <= length:
                yield state, self._window_length[state]
            state = self._link[state]

    def holders(self, window_state: int) -> Iterator[int]:
        """Return the indices of the items that contain the window."""
        start, stop = (
            bisect_left(self._holders, state << 32)
            for state in (window_state, window_state + 1)
        )
        return (entry & 0xFFFFFFFF for entry in self._holders[start:stop])

    def _target(self, state: int, word: int) -> int:
        index = bisect_left(self._moves, key := state << 32 | word)
        return (
            self._targets[index]
            if index < len(self._moves) and self._moves[index] == key
            else _NOWHERE
        )

    def _extend(self, transitions: list[dict[int, int]], last: int, word: int) -> int:
        """Return the state for the longest sequence of ``last`` followed by ``word``, creating it if needed."""
        if word in transitions[last]:
            return self._split(transitions, last, word)
        new_state = self._add(transitions, {}, self._length[last] + 1, _ROOT)
        state = last
        while state != _NOWHERE and word not in transitions[state]:
            transitions[state][word] = new_state
            state = self._link[state]
        if state != _NOWHERE:
            self._link[new_state] = self._split(transitions, state, word)
        return new_state

    def _split(self, transitions: list[dict[int, int]], state: int, word: int) -> int:
        """Return the target of ``word`` from ``state``, cloning it if it also represents longer sequences."""
        target = transitions[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add(
            transitions,
            dict(transitions[target]),
            self._length[state] + 1,
            self._link[target],
        )
        self._link[target] = clone
        while state != _NOWHERE and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = self._link[state]
        return clone

    def _add(
        self,
        transitions: list[dict[int, int]],
        edges: dict[int, int],
        length: int,
        link: int,
    ) -> int:
        transitions.append(edges)
        self._length.append(length)
        self._link.append(link)
        return len(transitions) - 1

    def _mark_windows(
        self,
        transitions: list[dict[int, int]],
        items: list[list[int]],
        window_size: int,
    ) -> None:
        """Index windows by state. A state has at most one, as a whole item is always its state's longest sequence."""
        self._window_length, postings = array("i", [0]) * len(transitions), set()
        for item_index, item in enumerate(items):
            state, size = _ROOT, min(window_size, len(item))
            for words_read, word in enumerate(item, 1):
                state = transitions[state][word]
                while self._length[self._link[state]] >= size:
                    state = self._link[state]
                if words_read >= size:
                    self._window_length[state] = size
                    postings.add(state << 32 | item_index)
        self._holders = array("q", sorted(postings))

        self._nearest_window = array("i", [_NOWHERE]) * len(transitions)
        for state in sorted(range(1, len(transitions)), key=self._length.__getitem__):
            self._nearest_window[state] = (
                state
                if self._window_length[state]
                else self._nearest_window[self._link[state]]
            )
