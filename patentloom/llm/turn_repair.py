"""Minimum-cost repair of a conversation's role sequence, by dynamic programming over a finite-state automaton."""

from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np

START_STATE = 0


def _default_role_transitions() -> dict[str | None, tuple[str, ...]]:
    return {
        None: ("system", "user"),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "system": ("user",),
        "tool": ("assistant",),
    }


@dataclass(frozen=True)
class TurnPolicy:
    """Allowed role transitions (``None`` is the start state), allowed final roles, and edit costs.

    A merge appends a turn to the previous message, an insertion adds an empty message, and a relabel changes a
    turn's role. Relabelling costs the most by default, since it attributes the text to a different speaker.
    """

    follows: Mapping[str | None, Sequence[str]] = field(
        default_factory=_default_role_transitions
    )
    final: Sequence[str] = ("assistant",)
    merge: float = 1.0
    insertion: float = 2.0
    relabel: float = 4.0


class TurnAutomaton:
    """Weighted automaton whose state is the last message's role. Each turn is a state-to-state edit cost matrix."""

    def __init__(self, policy: TurnPolicy):
        self.roles = [None, *(role for role in policy.follows if role is not None)]
        fillers = [_find_filler_roles(role, policy.follows) for role in self.roles]
        self._fillers = [
            [reachable.get(role) for role in self.roles] for reachable in fillers
        ]
        insertion_costs = np.array(
            [
                [np.inf if gap is None else policy.insertion * len(gap) for gap in row]
                for row in self._fillers
            ]
        )
        merge_costs = np.where(
            np.diag([role is not None for role in self.roles]), policy.merge, np.inf
        )
        self._merges = merge_costs < insertion_costs
        self._steps = {
            observed: np.minimum(insertion_costs, merge_costs)
            + [policy.relabel * (role != observed) for role in self.roles]
            for observed in self.roles
        }
        endings = [
            (
                [[]]
                if role in policy.final
                else [
                    [*reachable[end], end] for end in policy.final if end in reachable
                ]
            )
            for role, reachable in zip(self.roles, fillers)
        ]
        if not all(endings):
            raise ValueError("a final role must be reachable from every role")
        self.endings = [min(candidates, key=len) for candidates in endings]
        self.ending_costs = np.array(
            [policy.insertion * len(ending) for ending in self.endings]
        )

    def step(self, role: str | None) -> np.ndarray:
        """Return the transition cost matrix for one turn. A turn with an unknown role is always relabelled."""
        return self._steps.get(role, self._steps[None])

    def across(self, roles: Iterable[str | None]) -> np.ndarray:
        """Return the transition cost matrix for a sequence of turns: the min-plus product of their matrices."""
        return reduce(
            lambda left, right: (left[:, :, None] + right).min(axis=1),
            map(self.step, roles),
        )

    def fillers(self, state: int, next_state: int) -> list[str] | None:
        """Return the roles of the empty messages to insert for this transition, or None if the turn is merged."""
        return (
            None
            if self._merges[state, next_state]
            else self._fillers[state][next_state]
        )

    def only(self, state: int) -> np.ndarray:
        """Return a cost vector that is zero for ``state`` and infinite for every other state."""
        return np.where(np.arange(len(self.roles)) == state, 0.0, np.inf)

    def cheapest_path(
        self, steps: Iterable[np.ndarray], entry_state: int, exit_costs: np.ndarray
    ) -> tuple[float, list[int]]:
        """Return the minimum total cost and the state after each step (Viterbi). Ties go to the earlier role."""
        costs = self.only(entry_state)
        backpointers = bytearray()
        for step in steps:
            path_costs = costs[:, None] + step
            costs = path_costs.min(axis=0)
            backpointers.extend(path_costs.argmin(axis=0).tolist())
        total_costs = costs + exit_costs
        states = [int(total_costs.argmin())]
        for offset in range(len(backpointers) - len(costs), 0, -len(costs)):
            states.append(backpointers[offset + states[-1]])
        return float(total_costs.min()), states[::-1]


def _find_filler_roles(
    start: str | None, transitions: Mapping[str | None, Sequence[str]]
) -> dict[str, list[str]]:
    """Map each role reachable from ``start`` to the intermediate roles on its shortest path, found by BFS."""
    fillers: dict[str, list[str]] = {}
    queue = deque((role, []) for role in transitions[start])
    while queue:
        role, path = queue.popleft()
        if role not in fillers:
            fillers[role] = path
            queue.extend((next_role, [*path, role]) for next_role in transitions[role])
    return fillers
