"""Byte-pair merges as a rule about neighbours.

Merging works from the cheapest pair up, but its result can be told locally: a row
of tokens is the result exactly if no two neighbours would have merged across
their border. So the tokens of a text can be found from left to right.
"""

from __future__ import annotations

from collections.abc import Callable

NEVER = float("inf")
# Pairs of neighbours remembered.
MAX_PAIRS = 1 << 20


class Merges:
    """Tokens, each a string of symbols, and which of them may stand side by side.

    ``rank`` gives the priority at which two symbols merge, lowest first, or
    ``NEVER``. Single symbols are always tokens.
    """

    def __init__(self, tokens: set[str], rank: Callable[[str, str], float]):
        self.tokens = tokens
        self.rank = rank
        self.longest = max(map(len, tokens), default=1)
        self._parts: dict[str, tuple[str, str, float] | None] = {}
        self._edges: tuple[dict, dict] = ({}, {})
        self._fits: dict[tuple[str, str], bool] = {}

    def parts(self, token: str) -> tuple[str, str, float] | None:
        """The two symbols that merge last into ``token``, and their rank; None if merging ends elsewhere."""
        if token not in self._parts:
            row, last = list(token), None
            while len(row) > 1:
                best, at = min((self.rank(a, b), i) for i, (a, b) in enumerate(zip(row, row[1:])))
                if best == NEVER:
                    break
                last = (row[at], row[at + 1], best)
                row[at : at + 2] = [row[at] + row[at + 1]]
            self._parts[token] = last if len(row) == 1 else None
        return self._parts[token]

    def is_token(self, text: str) -> bool:
        return len(text) == 1 or (text in self.tokens and self.parts(text) is not None)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Symbols that stand at one side of ``token`` while it forms, each with the rank that ends it."""
        found = self._edges[side].get(token)
        if found is not None:
            return found
        whole = token
        edge, ends = [(token, NEVER)], NEVER
        while len(token) > 1:
            split = self.parts(token)
            token, ends = split[side], split[2]
            edge.append((token, ends))
        if whole in self.tokens:
            self._edges[side][whole] = edge
        return edge

    def fits(self, left: str | None, right: str) -> bool:
        """Whether ``right`` may follow ``left``; None stands for the start."""
        if left is None:
            return True
        pair = (left, right)
        if pair not in self._fits:
            if len(self._fits) >= MAX_PAIRS:
                self._fits.clear()
            # Of two merges with one rank, the one further left comes first.
            self._fits[pair] = not any(
                self.rank(a, b) < a_ends and self.rank(a, b) <= b_ends
                for a, a_ends in self._edge(left, 1)
                for b, b_ends in self._edge(right, 0)
            )
        return self._fits[pair]
