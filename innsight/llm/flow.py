"""Minimum-cost flow for small networks."""

from __future__ import annotations

from collections import deque


class Network:
    def __init__(self) -> None:
        self.to: list = []
        self.room: list[int] = []
        self.cost: list[int] = []
        self.edges: dict = {}

    def add(self, a, b, room: int, cost: int = 0) -> int:
        """An edge from ``a`` to ``b``; returns its number."""
        number = len(self.to)
        for node, target, space, price in ((a, b, room, cost), (b, a, 0, -cost)):
            self.edges.setdefault(node, []).append(len(self.to))
            self.to.append(target)
            self.room.append(space)
            self.cost.append(price)
        return number

    def flow(self, edge: int) -> int:
        return self.room[edge ^ 1]

    def send(self, source, sink) -> None:
        """Send as much as fits from ``source`` to ``sink``, at the least total cost."""
        while (path := self._cheapest(source, sink)) is not None:
            amount = min(self.room[e] for e in path)
            for e in path:
                self.room[e] -= amount
                self.room[e ^ 1] += amount

    def _cheapest(self, source, sink) -> list[int] | None:
        price, came, waiting = {source: 0}, {}, deque([source])
        while waiting:
            node = waiting.popleft()
            for e in self.edges.get(node, []):
                total = price[node] + self.cost[e]
                if self.room[e] and total < price.get(self.to[e], float("inf")):
                    price[self.to[e]], came[self.to[e]] = total, e
                    if self.to[e] not in waiting:
                        waiting.append(self.to[e])
        if sink not in came:
            return None
        path, node = [], sink
        while node != source:
            path.append(came[node])
            node = self.to[came[node] ^ 1]
        return path
