"""Find the minimum-cost edits that make a conversation's role sequence valid, one row at a time.

A conversation is valid if its role initials match ``(s?(ua)+)?``. The search uses dynamic
programming over that pattern's four states. Between rows it keeps only the *frontier*: the states
that can still be optimal, with their costs relative to the minimum, ordered by edit script.
Each row produces four bytes of backpointers, which are traced back at the end to recover the script.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Moves for a row: Delete, Keep or Rerole, the last two optionally preceded by an Insert. Among
# equal-cost scripts, the lexicographically first has no other inserts, except at the very end.
MOVES = ("D", "IK", "IR", "K", "R")
CLOSING_INSERTS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}

Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((START, 0),)


class EditCosts(NamedTuple):
    """The cost of each edit operation, and the extra penalty for keeping a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def next_role_and_state(state: int) -> tuple[str, int]:
    """Return the role assigned to a row inserted or reroled in ``state``, and the next state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


@lru_cache(maxsize=2**16)
def advance(
    front: Frontier, initial: str, fault: str | None, costs: EditCosts
) -> tuple[Frontier, bytes]:
    """Return the frontier after one row, and each state's backpointer (move, previous state)."""
    best = {}
    for rank, (state, cost) in enumerate(front):
        for move, next_state, move_cost in _candidate_moves(
            state, initial, fault, costs
        ):
            candidate = cost + move_cost, rank, move, state
            best[next_state] = min(candidate, best.get(next_state, candidate))
    backpointers = bytearray(len(STATES))
    for next_state, (_, _, move, state) in best.items():
        backpointers[next_state] = MOVES.index(move) * len(STATES) + state
    # With two inserts and a delete, the cheapest state can match any other state's continuation.
    # Pruning states beyond that margin leaves few distinct frontiers, so most calls hit the cache.
    min_cost = min(best.values())[0]
    margin = 2 * costs.insert + costs.delete
    sorted_states = sorted(best, key=lambda next_state: best[next_state][1:])
    relative_costs = (
        (next_state, best[next_state][0] - min_cost) for next_state in sorted_states
    )
    return tuple(entry for entry in relative_costs if entry[1] <= margin), bytes(
        backpointers
    )


def best_final_state(front: Frontier, costs: EditCosts) -> int:
    """Return the lowest-cost state after the last row, including the cost of closing inserts."""
    return min(
        front, key=lambda entry: entry[1] + CLOSING_INSERTS[entry[0]] * costs.insert
    )[0]


def trace_back(backpointers: bytes, state: int) -> Iterator[tuple[str, int]]:
    """Backtrack from ``state``, yielding each row's move and previous state, last row first."""
    for offset in reversed(range(0, len(backpointers), len(STATES))):
        move, state = divmod(backpointers[offset + state], len(STATES))
        yield MOVES[move], state


def _candidate_moves(
    state: int, initial: str, fault: str | None, costs: EditCosts
) -> Iterator[tuple[str, int, int]]:
    yield "D", state, costs.delete
    if fault in ("blank", "duplicate"):
        return
    truncation_cost = costs.truncated * (fault == "truncated")
    if state == START and initial == "s":
        yield "K", AFTER_SYSTEM, truncation_cost
    for inserts in ("", "I"):
        role, state = next_role_and_state(state)
        edit, edit_cost = ("K", 0) if initial == role[0] else ("R", costs.rerole)
        yield inserts + edit, state, truncation_cost + edit_cost + len(
            inserts
        ) * costs.insert
