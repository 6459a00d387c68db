"""The cheapest edits that turn a conversation's turns into a legal order of roles.

A legal conversation is an optional system turn and then pairs of a user and
an assistant turn, or nothing at all. Each turn is kept (K), given the other
role (R) or deleted (D), and an empty turn may be inserted (I); the letters in
order are the *audit*. Of all cheapest audits the first in ASCII order wins.

Turns are read once, with the best audit for each role that the conversation
may have reached. Audits share their beginnings: each letter is a node that
points to the one before it, so that no audit is ever copied. A node also
keeps one ancestor further away, at distances that halve on the way up, and a
rolling hash of all its letters. Two audits of equal cost are compared by
going up to where their hashes part; equal hashes are confirmed letter by
letter, up to the node that both audits share.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from typing import NamedTuple


class Costs(NamedTuple):
    """What each edit costs; inserting must cost something."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    keep_truncated: int = 5


#: A turn is ``4 * role + fault``.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
_START = 3
#: The roles that may follow the last one, and the one that an edited or inserted turn takes there.
_MAY_FOLLOW = {_START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
_ROLE_AFTER = {_START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Audits:
    """A set of audits that share their beginnings; an audit is the number of its last letter."""

    def __init__(self):
        self.parent, self.jump, self.depth = array("q", [0]), array("q", [0]), array("q", [0])
        self.letter, self.hash = array("b", [0]), array("q", [0])

    def add(self, audit: int, letter: int) -> int:
        """The audit with one more letter."""
        near = self.jump[audit]
        far = self.jump[near]
        even = self.depth[audit] - self.depth[near] == self.depth[near] - self.depth[far]
        self.parent.append(audit)
        self.jump.append(far if even else audit)
        self.depth.append(self.depth[audit] + 1)
        self.letter.append(letter)
        self.hash.append((self.hash[audit] * _BASE + letter) % _PRIME)
        return len(self.parent) - 1

    def _beginning(self, audit: int, length: int) -> int:
        while self.depth[audit] > length:
            audit = self.jump[audit] if self.depth[self.jump[audit]] >= length else self.parent[audit]
        return audit

    def _same(self, a: int, b: int) -> bool:
        """Whether two audits of one length have the same letters."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b and self.letter[a] == self.letter[b]:
            a, b = self.parent[a], self.parent[b]
        return a == b

    def precedes(self, a: int, b: int) -> bool:
        """Whether audit ``a`` comes before ``b`` in ASCII order."""
        shorter = self.depth[a] < self.depth[b]
        length = min(self.depth[a], self.depth[b])
        a, b = self._beginning(a, length), self._beginning(b, length)
        if self._same(a, b):
            return shorter
        while not self._same(self.parent[a], self.parent[b]):
            up = self.parent if self._same(self.jump[a], self.jump[b]) else self.jump
            a, b = up[a], up[b]
        return self.letter[a] < self.letter[b]

    def text(self, audit: int) -> str:
        letters = bytearray()
        while audit:
            letters.append(self.letter[audit])
            audit = self.parent[audit]
        return letters[::-1].decode()


def _offer(best: dict, audits: Audits, last: int, cost: int, audit: int, letter: str) -> None:
    """Take an audit with one more letter as the best that ends in role ``last``, if it is."""
    own = best.get(last)
    if own is None or cost <= own[0]:
        new = audits.add(audit, ord(letter))
        if own is None or cost < own[0] or audits.precedes(new, own[1]):
            best[last] = cost, new


def _insert(best: dict, audits: Audits, costs: Costs) -> None:
    for _ in range(3):  # no role is further away
        for last, (cost, audit) in list(best.items()):
            _offer(best, audits, _ROLE_AFTER[last], cost + costs.insert, audit, "I")


def cheapest_audit(turns: bytes, costs: Costs = Costs()) -> tuple[int, str]:
    """The least cost of a legal conversation and its audit. ``turns``: one byte, ``4 * role + fault``, for each.

    Blank and repeated turns have to be deleted. Memory is about 130 bytes a
    turn.
    """
    audits = Audits()
    best = {_START: (0, 0)}
    for turn in turns:
        role, fault = divmod(turn, 4)
        _insert(best, audits, costs)
        after: dict[int, tuple[int, int]] = {}
        for last, (cost, audit) in best.items():
            _offer(after, audits, last, cost + costs.delete, audit, "D")
            if fault in (FINE, TRUNCATED):
                cost += costs.keep_truncated * (fault == TRUNCATED)
                _offer(after, audits, _ROLE_AFTER[last], cost + costs.rerole, audit, "R")
                if role in _MAY_FOLLOW[last]:
                    _offer(after, audits, role, cost, audit, "K")
        best = after
    _insert(best, audits, costs)
    ends = [best[r] for r in (_START, ASSISTANT) if r in best]
    cost, audit = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or other_cost == cost and audits.precedes(other, audit):
            cost, audit = other_cost, other
    return cost, audits.text(audit)


#: Short conversations often have the same roles and faults.
common_audit = lru_cache(1 << 16)(cheapest_audit)


def role_after(last: str) -> str:
    """The role that an edited or inserted turn takes after a turn of role ``last`` (empty at the start)."""
    return "assistant" if last[:1] == "u" else "user"
