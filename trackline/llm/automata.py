"""Probabilistic automata learned from example strings by merging prefix-tree states."""

from __future__ import annotations

import math
from collections import Counter

# Characters act alike within a class; a format is a pattern of classes.
_CLASSES = {c: name for name, chars in {"0": "0123456789", "a": "abcdef", "A": "ABCDEF", "g": "ghijklmnopqrstuvwxyz", "G": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in chars}
_CLASS_SIZES = {"0": 10, "a": 6, "A": 6, "g": 20, "G": 20}
_END = ""


def symbols(text: str) -> list[str]:
    return [_CLASSES.get(c, c) for c in text]


class FormatAutomaton:
    """Merges two states of the prefix tree when their continuations differ no more than chance.

    ``confidence`` bounds the chance of keeping equal states apart (Hoeffding's inequality).
    """

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self.counts: list[Counter] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for example in sorted(examples):
            state = 0
            for symbol in symbols(example):
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.counts.append(Counter())
                state = self.next[state][symbol]
            self.counts[state][_END] += 1
        self._merge_states()

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            frontier = [(s, c, t) for s in settled for c, t in sorted(self.next[s].items()) if t not in settled]
            if not frontier:
                return
            source, symbol, state = max(frontier, key=lambda x: sum(self.counts[x[2]].values()))
            match = next((s for s in settled if self._alike(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[source][symbol] = match
                self._fold(match, state)

    def _alike(self, first: int, second: int) -> bool:
        pairs = [(first, second)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.counts[a].values()), sum(self.counts[b].values())
            if not n or not m:
                continue
            allowed = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.counts[a][c] / n - self.counts[b][c] / m) > allowed for c in self.counts[a] | self.counts[b]):
                return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the counts of the tree below ``state`` to the states its strings now pass."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a] += self.counts[b]
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def likelihood(self, text: str) -> float:
        """Mean natural log-probability per character, with that of ending there; unseen continuations cost about 7."""
        state, total = 0, 0.0
        for character, symbol in zip(text, symbols(text), strict=True):
            seen = self.counts[state]
            total += math.log((seen[symbol] + 1e-3) / (sum(seen.values()) + 1)) - math.log(_CLASS_SIZES.get(symbol, 1))
            state = self.next[state].get(symbol, 0)
        last = self.counts[state]
        total += math.log((last[_END] + 1e-3) / (sum(last.values()) + 1))
        return total / (len(text) + 1)
