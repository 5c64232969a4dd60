"""Suffix automata: every run of a set of sequences in one small graph."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """All runs of some sequences, and in how many places each of them occurs.

    A state stands for runs that end in the same places; its link leads to the
    longest shorter run that also ends elsewhere.  Size and building time grow
    with the total length of the sequences, whatever they have in common.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]) -> None:
        self.following: list[dict] = [{}]
        self.link, self.length, self.places = [-1], [0], [2]
        for sequence in sequences:
            last = 0
            for unit in sequence:
                last = self._extended(last, unit)
                self.places[last] += 1
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.places[self.link[state]] += self.places[state]

    def _state(self, length: int, following: dict, link: int) -> int:
        self.following.append(following)
        self.length.append(length)
        self.link.append(link)
        self.places.append(0)
        return len(self.link) - 1

    def _extended(self, last: int, unit: Hashable) -> int:
        """The state of the sequence read so far with one more unit."""
        if unit in self.following[last]:
            return self._exact(last, unit)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and unit not in self.following[last]:
            self.following[last][unit] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, unit)
        return new

    def _exact(self, state: int, unit: Hashable) -> int:
        """The state whose longest run is that of `state` and `unit`, split off from longer runs if need be."""
        found = self.following[state][unit]
        if self.length[found] == self.length[state] + 1:
            return found
        split = self._state(self.length[state] + 1, dict(self.following[found]), self.link[found])
        self.link[found] = split
        while state >= 0 and self.following[state].get(unit) == found:
            self.following[state][unit] = split
            state = self.link[state]
        return split

    def matches(self, sequence: Iterable[Hashable]) -> Iterator[int]:
        """Matching statistics: per unit, the length of the longest run up to it that occurs in several places."""
        following, link, length, places = self.following, self.link, self.length, self.places
        state = matched = 0
        for unit in sequence:
            while state and unit not in following[state]:
                state = link[state]
                matched = length[state]
            if unit in following[state]:
                state = following[state][unit]
                matched += 1
            while places[state] < 2:
                state = link[state]
                matched = length[state]
            yield matched
