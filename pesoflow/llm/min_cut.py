"""Two-way labelling by a minimum cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence


def min_cut_labels(yes: Sequence[float], no: Sequence[float], edges: Sequence[tuple[int, int, float]]) -> list[bool]:
    """Labels with the least total cost.

    yes[i] and no[i] are the costs, 0 or more, of labelling node i true or false. An edge
    (i, j, weight) costs its weight if i and j differ. Maximum flow by shortest
    augmenting paths over level graphs; of several optimal labellings, the one with
    the fewest true nodes.
    """
    n = len(yes)
    source, sink = n, n + 1
    heads: list[int] = []
    rest: list[float] = []
    arcs: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        arcs[a].append(len(heads))
        arcs[b].append(len(heads) + 1)
        heads.extend((b, a))
        rest.extend((there, back))

    for i in range(n):  # what flows straight from the source over i to the sink is left out
        extra = no[i] - yes[i]
        if extra > 0:
            join(source, i, extra, 0)
        elif extra < 0:
            join(i, sink, -extra, 0)
    for i, j, weight in edges:
        if weight > 0 and i != j:
            join(i, j, weight, weight)

    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in arcs[a]:
                if rest[e] > 1e-9 and heads[e] not in level:
                    level[heads[e]] = level[a] + 1
                    queue.append(heads[e])
        if sink not in level:
            return [i in level for i in range(n)]
        tried = [0] * (n + 2)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(rest[e] for e in path)
                for e in path:
                    rest[e] -= flow
                    rest[e ^ 1] += flow
                cut = next(k for k, e in enumerate(path) if rest[e] <= 1e-9)
                at = heads[path[cut] ^ 1]
                del path[cut:]
                continue
            while tried[at] < len(arcs[at]):
                e = arcs[at][tried[at]]
                if rest[e] > 1e-9 and level.get(heads[e]) == level[at] + 1:
                    path.append(e)
                    at = heads[e]
                    break
                tried[at] += 1
            else:
                if at == source:
                    break
                at = heads[path.pop() ^ 1]
                tried[at] += 1
