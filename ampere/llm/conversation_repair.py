"""Repair the structure of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. Each turn
can be kept, given another role or deleted, and empty turns can be inserted. All ways to edit a conversation form a
lattice of (turns used, last role). Two Dijkstra searches, one from each end, meet in it.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
REROLE, DELETE, INSERT, CUT = 2, 3, 2, 1  # costs; CUT is added for a truncated turn that stays
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials that may follow the last one; "" is the start
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
SHORT = 64  # turns of conversations whose repair is remembered
RESULT = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "roles array<string>, texts array<string>")


def faults(roles: list[str], texts: list[str]) -> list[str]:
    """Each turn's first fault: b(lank), d(uplicate of an earlier turn), t(runcated), or none (-)."""
    seen, found = set(), []
    for turn in zip(roles, texts):
        body = turn[1].strip(WHITE)
        found.append("b" if not body else "d" if turn in seen else "t" if body[-1] not in ENDINGS else "-")
        seen.add(turn)
    return found


def _edits(role: str, fault: str, state: str):
    """Edits that use up a turn after ``state``: (letter, next state, cost)."""
    yield "D", state, DELETE
    if fault not in "bd":
        cut = CUT * (fault == "t")
        for after in NEXT[state]:
            if after == role:
                yield "K", after, cut
            elif after != "s":
                yield "R", after, REROLE + cut


def _steps(turns: str, node: tuple[int, str]):
    """Edges leaving a node of the lattice: (letter, next node, cost). ``turns`` has two letters a turn: role, fault."""
    at, state = node
    if 2 * at < len(turns):
        for letter, after, cost in _edits(turns[2 * at], turns[2 * at + 1], state):
            yield letter, (at + 1, after), cost
    for after in NEXT[state].replace("s", ""):
        yield "I", (at, after), INSERT


def _steps_back(turns: str, node: tuple[int, str]):
    """Edges entering a node: (letter, node before, cost)."""
    at, state = node
    for before in NEXT:
        if at:
            for letter, after, cost in _edits(turns[2 * at - 2], turns[2 * at - 1], before):
                if after == state:
                    yield letter, (at - 1, before), cost
        if state and state != "s" and state in NEXT[before]:
            yield "I", (at, before), INSERT


class _Search:
    """One of the two searches: the least cost of each node, and the first or last edge of its best way.

    A letter leads from a node to one other node at most, and no way of least cost is the beginning of another to the
    same node. So two ways that cost the same are ordered by the letters where they part.
    """

    def __init__(self, turns: str, starts: list[tuple[int, str]], forward: bool):
        self.turns, self.forward = turns, forward
        self.best = {n: (0, "", None, 0) for n in starts}  # cost, letter, neighbour on the way, edges
        self.heap = [self._entry(n) for n in starts]
        self.done: set = set()

    def _entry(self, node):
        # Edges without cost use up a turn: among equal costs, nodes nearer to this search's start come first.
        return self.best[node][0], node[0] if self.forward else -node[0], node

    def least(self) -> float:
        while self.heap and self.heap[0][2] in self.done:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def _before(self, letter: str, node, other: str, rival) -> bool:
        """Whether the way over ``node`` spells less than the one over ``rival``, both then taking their letter."""
        if not self.forward:
            return letter < other
        while node != rival:
            if self.best[node][3] >= self.best[rival][3]:
                _, letter, node, _ = self.best[node]
            else:
                _, other, rival, _ = self.best[rival]
        return letter < other

    def settle(self) -> tuple[int, str]:
        node = heappop(self.heap)[2]
        self.done.add(node)
        cost, _, _, edges = self.best[node]
        for letter, after, more in (_steps if self.forward else _steps_back)(self.turns, node):
            if after in self.done:
                continue
            old = self.best.get(after)
            if old and old[0] == cost + more:
                if self._before(letter, node, old[1], old[2]):
                    self.best[after] = (cost + more, letter, node, edges + 1)
            elif not old or cost + more < old[0]:
                self.best[after] = (cost + more, letter, node, edges + 1)
                heappush(self.heap, self._entry(after))
        return node

    def letters(self, node) -> str:
        out = []
        while self.best[node][2] is not None:
            _, letter, node, _ = self.best[node]
            out.append(letter)
        return "".join(reversed(out) if self.forward else out)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and its audit: K(eep), R(erole), D(elete) or I(nsert) per edit; the ASCII-least among equals.

    ``turns`` has two letters for each turn: the initial of its role and its fault.
    """
    end = len(turns) // 2
    there, back = _Search(turns, [(0, "")], True), _Search(turns, [(end, ""), (end, "a")], False)
    best, met = float("inf"), set()
    while (least := there.least() + back.least()) <= best and least < float("inf"):
        side, other = (there, back) if there.least() <= back.least() else (back, there)
        node = side.settle()
        near = [node, *(n for _, n, _ in (_steps if side is there else _steps_back)(turns, node))]
        for n in near:
            if n in there.best and n in back.best:
                met.add(n)
                best = min(best, there.best[n][0] + back.best[n][0])
    crossings = {n for n in met if there.best[n][0] + back.best[n][0] == best}
    # Crossings on one way spell the same audit: its first one will do.
    first = {n for n in crossings if (p := there.best[n][2]) not in crossings or back.best[p][2] != n}
    return best, min(there.letters(n) + back.letters(n) for n in first)


_remembered = lru_cache(50_000)(cheapest_edits)


def apply_edits(audit: str, roles: list[str], texts: list[str]) -> tuple[list[str], list[str]]:
    """Roles and texts of the repaired conversation."""
    turns, state, new_roles, new_texts = iter(zip(roles, texts)), "", [], []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        state = role[0] if letter == "K" else NEXT[state][-1]
        new_roles.append(role if letter == "K" else ROLES[state])
        new_texts.append(text)
    return new_roles, new_texts


def _repaired(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    rows = []
    for role, text in zip(roles, texts):
        role, text = list(role), list(text)
        fault = faults(role, text)
        initials = [r[:1] or " " for r in role]
        turns = "".join(map(str.__add__, initials, fault))
        cost, audit = (_remembered if len(role) <= SHORT else cheapest_edits)(turns)
        illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
        rows.append((*map(fault.count, "bdt"), illegal, cost, audit, *apply_edits(audit, role, text)))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])


def _filled(turns: Column, field: str) -> Column:
    return F.transform(turns, lambda t: F.coalesce(t[field], F.lit(" ")))


def repaired(conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired turns of conversations as ``gathered`` gives them: one row for each.

    ``gaps`` counts the numbers missing between the first and the last turn; null numbers don't count. ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, ``illegal`` the neighbours whose roles can't
    follow each other. ``repaired`` holds the turns after the edits as structs (role, text). A null role or text counts
    as one space. A conversation without turns has zeros, an empty audit and no repaired turns.
    """
    turns = F.col("turns")
    numbers = F.array_distinct(F.array_compact(turns["turn"]))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    found = conversations.select("conv_id", gaps.alias("gaps"),
                                 F.pandas_udf(_repaired, RESULT)(_filled(turns, "role"), _filled(turns, "text")).alias("found"))
    counts = ["blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    pairs = F.zip_with("found.roles", "found.texts", lambda r, t: F.struct(r.alias("role"), t.alias("text")))
    return found.select("conv_id", "gaps", *[f"found.{c}" for c in counts], pairs.alias("repaired"))
