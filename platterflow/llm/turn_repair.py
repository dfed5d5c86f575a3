"""The cheapest edits that give a conversation its proper order of roles.

A depth-first branch and bound over keeping, deleting, rewriting and inserting turns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

#: Which role may follow which, by initials; "" is the start.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = 0, 3, 4, 3
TRUNCATED = 3
MUST_GO = ("blank", "duplicate")
NEVER = 1 << 40

Turn = tuple[str, str | None]  # initial of the role, fault


def _row_edits(role: str, turn: Turn) -> Iterable[tuple[str, str, int]]:
    """What can be done with a turn after ``role``: letter of the edit, role after it, cost."""
    initial, fault = turn
    yield "D", role, DELETE
    if fault not in MUST_GO:
        extra = TRUNCATED if fault == "truncated" else 0
        if initial in NEXT[role] and initial:
            yield "K", initial, KEEP + extra
        for new in NEXT[role]:
            if new in NAMES:
                yield "R", new, REROLE + extra


def _suffix_bounds(turns: Sequence[Turn], ends: Sequence[str]) -> list[dict[str, int]]:
    """For each place and role before it, the least that the rest can cost."""
    bounds = [dict.fromkeys(NEXT, NEVER) for _ in range(len(turns) + 1)]
    for place in range(len(turns), -1, -1):
        here = bounds[place]
        for role in NEXT:
            if place == len(turns):
                here[role] = 0 if role in ends else NEVER
            else:
                here[role] = min(cost + bounds[place + 1][new] for _, new, cost in _row_edits(role, turns[place]))
        for _ in NAMES:  # two insertions reach every role that insertions can reach
            for role in NEXT:
                here[role] = min([here[role]] + [INSERT + here[new] for new in NEXT[role] if new in NAMES])
    return bounds


def cheapest_edits(turns: Sequence[Turn], start: str = "", ends: Sequence[str] = ENDS) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from role ``start`` to one of ``ends``.

    Of equally cheap edits, the letters that come first in ASCII order win.  None if there is
    no way.
    """
    bounds = _suffix_bounds(turns, ends)
    best = (bounds[0][start], "~")  # the bound can be met; "~" comes after all letters
    if best[0] >= NEVER:
        return None
    reached: list[dict[str, tuple[int, str]]] = [{} for _ in range(len(turns) + 1)]
    stack = [(0, "", 0, start)]
    while stack:
        cost, audit, place, role = stack.pop()
        if (cost + bounds[place][role], audit) >= best or reached[place].get(role, (NEVER, "")) <= (cost, audit):
            continue
        reached[place][role] = (cost, audit)
        if place == len(turns) and role in ends:
            best = (cost, audit)
            continue
        edits = [("I", new, INSERT, place) for new in NEXT[role] if new in NAMES]
        if place < len(turns):
            edits += [(letter, new, price, place + 1) for letter, new, price in _row_edits(role, turns[place])]
        for letter, new, price, onward in sorted(edits, reverse=True):
            stack.append((cost + price, audit + letter, onward, new))
    return best


def repair(parts: Iterable[Sequence[Turn]]) -> tuple[int, list[str]]:
    """``cheapest_edits`` of one long conversation that comes in parts.

    Each part is solved for every role before and after it, so no more than a part is searched
    at once.  Returns the cost and the letters of each part.
    """
    coming = iter(parts)
    opening = [next(coming, []), next(coming, None)]
    if opening[1] is None:
        cost, audit = cheapest_edits(opening[0])
        return cost, [audit]
    states: dict[str, tuple[int, list[str]]] = {"": (0, [])}
    for turns in chain(opening, coming):
        after: dict[str, tuple[int, list[str]]] = {}
        for end in NEXT:
            ways = [
                (cost + found[0], [*audits, found[1]])
                for role, (cost, audits) in states.items()
                if (found := cheapest_edits(turns, role, (end,))) is not None
            ]
            if ways:
                after[end] = min(ways, key=lambda way: (way[0], "".join(way[1])))
        states = after
    closing = cheapest_edits([], "u")
    ways = [states[end] for end in ENDS if end in states]
    if "u" in states and closing:
        ways.append((states["u"][0] + closing[0], [*states["u"][1], closing[1]]))
    return min(ways, key=lambda way: (way[0], "".join(way[1])))
