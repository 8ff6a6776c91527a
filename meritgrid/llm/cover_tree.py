"""A cover tree over vectors of equal length, for exact searches by inner product.

One added component brings every vector to the length of the longest, so that all
lie on a sphere. A query's inner product with a vector is then its length times
theirs times the cosine of their angle, and the angle from a node's centre to its
farthest member (the covering radius) bounds the products of all members.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

#: Share of the greatest possible product; more than rounding can take from a bound.
SLACK = 1e-6


class CoverTree:
    """Nodes of shrinking covering radius.

    A node's children have centres further apart than ``shrink`` times its radius,
    and lie within that distance of them. A node stays a leaf if it would need a
    child for fewer than ``leaf`` members on average: vectors without any structure
    give large leaves, which cost one matrix product each. A product with 256
    vectors takes about as long as a visit to a node.
    """

    def __init__(self, points: np.ndarray, shrink: float = 0.7, leaf: int = 256):
        squares = np.einsum("ij,ij->i", points, points)
        self.length = float(np.sqrt(squares.max(initial=0.0)))
        lifted = np.column_stack([points, np.sqrt(np.maximum(self.length**2 - squares, 0))]) / max(self.length, 1e-300)
        centres, radii, self.spans, self.children, order = [0], [0.0], [(0, 0)], [(0, 0)], []
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, members = waiting.pop()
            away = self._angles(lifted, members, centres[node])
            radii[node] = float(away.max(initial=0.0))
            parts = self._split(lifted, members, away, centres[node], shrink * radii[node], len(members) // leaf)
            if not parts:
                self.spans[node] = (len(order), len(order) + len(members))
                order.extend(members.tolist())
                continue
            self.children[node] = (len(centres), len(centres) + len(parts))
            for centre, own in parts:
                waiting.append((len(centres), own))
                centres.append(centre)
                radii.append(0.0)
                self.spans.append((0, 0))
                self.children.append((0, 0))
        self.order = np.array(order, np.int64)
        self.points, self.centres = points[self.order], points[centres]
        self.cosines, self.sines = np.cos(radii), np.sin(radii)
        self._query, self._known = None, {}

    @staticmethod
    def _angles(lifted: np.ndarray, members: np.ndarray, centre: int) -> np.ndarray:
        return np.arccos(np.clip(lifted[members] @ lifted[centre], -1, 1))

    def _split(self, lifted, members, away, centre, within, most) -> list[tuple[int, np.ndarray]]:
        """Children as (centre, members), each new centre the farthest member left; none if they would be more than ``most``."""
        parts = []
        while len(members) and len(parts) < most:
            near = away <= within
            parts.append((centre, members[near]))
            members, away = members[~near], away[~near]
            if len(members):
                centre = members[away.argmax()]
                away = self._angles(lifted, members, centre)
        return [] if len(members) or len(parts) < 2 else parts

    def _products(self, node: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Products with a leaf's members, or the bounds (least, greatest) for the members of each child. Kept until another query comes."""
        if query is not self._query:
            self._query, self._most, self._known = query, max(float(np.linalg.norm(query)) * self.length, 1e-300), {}
        if node not in self._known:
            a, b = self.children[node]
            if a == b:
                found = self.points[slice(*self.spans[node])] @ query
                self._known[node] = found, found
            else:
                cosine = np.clip(self.centres[a:b] @ query / self._most, -1, 1)
                across, along = np.sqrt(1 - cosine**2) * self.sines[a:b], cosine * self.cosines[a:b]
                # Where the radius reaches the query, or its opposite, that side has no bound.
                greatest = np.where(cosine >= self.cosines[a:b], 1, along + across) + SLACK
                least = np.where(-cosine >= self.cosines[a:b], -1, along - across) - SLACK
                self._known[node] = self._most * least, self._most * greatest
        return self._known[node]

    def search(self, query: np.ndarray, keys: np.ndarray, allowed: np.ndarray, k: int, low: float = -np.inf, high: float = np.inf) -> list[tuple[float, int]]:
        """The first ``k`` allowed members with a product from ``low`` to ``high``, as (product, key).

        Higher products come first, ties by smaller key. Nodes are visited in order
        of their upper bound until none can hold a better member; nodes wholly
        outside the window are never opened. ``keys`` and ``allowed`` follow the
        vectors as the tree was given them.
        """
        waiting, found = [(-np.inf, 0)], []
        while waiting and not (len(found) == k and -waiting[0][0] < low):
            node = heappop(waiting)[1]
            least, greatest = self._products(node, query)
            fits = np.flatnonzero((greatest >= low) & (least <= high))
            first, last = self.children[node]
            if last > first:
                for child in fits.tolist():
                    heappush(waiting, (-greatest[child], first + child))
                continue
            members = self.order[slice(*self.spans[node])][fits]
            free = allowed[members]
            members, products = members[free], greatest[fits[free]]
            if len(products) > k:
                best = products >= np.partition(products, -k)[-k]
                members, products = members[best], products[best]
            found = sorted([*found, *zip(products.tolist(), keys[members].tolist())], key=lambda x: (-x[0], x[1]))[:k]
            if len(found) == k:
                low = max(low, found[-1][0])
        return found
