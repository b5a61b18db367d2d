"""A suffix automaton of many sequences."""

from __future__ import annotations


class SuffixAutomaton:
    """The smallest automaton of all substrings of a set of symbol sequences.

    ``whole`` holds the sequence that a state stands for, if the longest string
    of the state is one of the set; ``up`` leads to the nearest state above
    (by suffix links) that has one.
    """

    def __init__(self, sequences: dict[tuple[int, ...], int]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = {self._add(s): i for s, i in sequences.items()}
        self.whole = [ends.get(i, -1) for i in range(len(self.next))]
        self.up = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            link = self.link[state]
            self.up[state] = link if self.whole[link] >= 0 or link == 0 else self.up[link]

    def _add(self, sequence: tuple[int, ...]) -> int:
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)
        return last

    def _extend(self, last: int, symbol: int) -> int:
        known = self.next[last].get(symbol)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, symbol, known)
        state = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and symbol not in self.next[last]:
            self.next[last][symbol] = state
            last = self.link[last]
        if last >= 0:
            target = self.next[last][symbol]
            fits = self.length[target] == self.length[last] + 1
            self.link[state] = target if fits else self._split(last, symbol, target)
        return state

    def _split(self, last: int, symbol: int, target: int) -> int:
        """Gives the shorter strings of ``target`` a state of their own."""
        state = len(self.next)
        self.next.append(dict(self.next[target]))
        self.length.append(self.length[last] + 1)
        self.link.append(self.link[target])
        self.link[target] = state
        while last >= 0 and self.next[last].get(symbol) == target:
            self.next[last][symbol] = state
            last = self.link[last]
        return state
