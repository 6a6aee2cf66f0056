"""Clusters of about equal size, whose centres are searched along a graph of near centres."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Near centres that each centre is linked to.
LINKS = 24

# Places in the table of centres already met, for the points searched at once.
MET = 1 << 24

# Numbers in the largest matrix of differences made at once.
CELLS = 1 << 22


def _halves(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Split points into two halves of equal size around two centres; true for the second half."""
    a, b = points[rng.choice(len(points), 2, replace=False)]
    for _ in range(4):
        side = points @ (b - a)
        second = np.zeros(len(points), bool)
        second[np.argpartition(side, len(side) // 2)[len(side) // 2 :]] = True
        a, b = points[~second].mean(axis=0), points[second].mean(axis=0)
    return second


def balanced_centres(points: np.ndarray, number: int, seed: int = 7) -> np.ndarray:
    """Centres of at least ``number`` groups of about equal size, made by halving; fewer if points run out.

    Groups that were split late stand next to each other.
    """
    rng = np.random.default_rng(seed)
    groups = [points]
    while len(groups) < number and max(map(len, groups)) > 1:
        halved = []
        for group in groups:
            second = _halves(group, rng) if len(group) > 1 else np.zeros(len(group), bool)
            halved += [group[~second], group[second]] if second.any() else [group]
        groups = halved
    return np.stack([group.mean(axis=0) for group in groups])


def _squares(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


@dataclass(frozen=True)
class CentreGraph:
    """Centres with links to their neighbours, and the centres from which every search starts."""

    centres: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centres: np.ndarray, links: int = LINKS) -> CentreGraph:
        """Link every centre to its nearest ones, to those it is nearest to, and to its successor."""
        number, squares = len(centres), _squares(centres)
        near = min(links // 2, number - 1)
        forward = np.zeros((number, near), np.int64)
        rows = max(1, CELLS // number)
        for row in range(0, number, rows):
            part = slice(row, row + rows)
            distance = squares[None] - 2 * centres[part] @ centres.T
            distance[np.arange(len(distance)), np.arange(row, row + len(distance))] = np.inf
            if near:
                forward[part] = np.argpartition(distance, near - 1, axis=1)[:, :near]
        # Links that lead back, as many as there is room for.
        source, target = np.repeat(np.arange(number), near), forward.ravel()
        order = np.lexsort((((centres[source] - centres[target]) ** 2).sum(axis=1), target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.repeat((np.arange(1, number + 1) % number)[:, None], links - near, axis=1)
        some = place < links - near - 1
        back[target[some], place[some]] = source[some]
        entries = np.unique(np.linspace(0, number - 1, int(np.ceil(np.sqrt(number)))).astype(np.int64))
        return cls(centres, np.concatenate((forward, back), axis=1), entries)

    def near(self, points: np.ndarray, reach: float, least: float = 0.0) -> Iterator[tuple[np.ndarray, ...]]:
        """The centres found within ``reach`` times the distance to the nearest one, for blocks of points.

        That distance counts as ``least`` at least. Yields the point, the
        centre and their squared distance, by point and then distance. The
        search follows links from every centre within reach.
        """
        rows = max(1, MET // len(self.centres))
        for row in range(0, len(points), rows):
            point, centre, distance = self._near(points[row : row + rows], reach, least)
            yield point + row, centre, distance

    def _distances(self, points: np.ndarray, point: np.ndarray, centre: np.ndarray) -> np.ndarray:
        found, rows = np.empty(len(point)), max(1, CELLS // points.shape[1])
        for row in range(0, len(point), rows):
            part = slice(row, row + rows)
            found[part] = _squares(points[point[part]] - self.centres[centre[part]])
        return found

    def _near(self, points: np.ndarray, reach: float, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number = len(self.centres)
        met = np.zeros(len(points) * number, bool)
        best = np.full(len(points), np.inf)
        fresh = (np.arange(len(points))[:, None] * number + self.entries).ravel()
        found = []
        while len(fresh):
            met[fresh] = True
            point, centre = np.divmod(fresh, number)
            distance = self._distances(points, point, centre)
            np.minimum.at(best, point, distance)
            found.append((point, centre, distance))
            # The nearest centre only comes nearer, so others never come back within reach.
            inside = distance <= reach**2 * np.maximum(best[point], least**2)
            ahead = (point[inside, None] * number + self.links[centre[inside]]).ravel()
            fresh = np.unique(ahead[~met[ahead]])
        point, centre, distance = (np.concatenate(x) for x in zip(*found, strict=True))
        inside = distance <= reach**2 * np.maximum(best[point], least**2)
        point, centre, distance = point[inside], centre[inside], distance[inside]
        order = np.lexsort((centre, distance, point))
        return point[order], centre[order], distance[order]

    def places(self, points: np.ndarray, reach: float, copies: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The point and centre of every place where a point is filed.

        That is its nearest centre and, near a boundary, others within
        ``reach`` times that distance, up to ``copies`` places in all.
        """
        for point, centre, _ in self.near(points, reach):
            chosen = np.arange(len(point)) - np.searchsorted(point, point) < copies
            yield point[chosen], centre[chosen]

    def needed_reach(
        self, points: np.ndarray, queries: np.ndarray, wanted: np.ndarray, file_reach: float, copies: int, share: float
    ) -> tuple[float, float]:
        """How far searches must reach to visit a place of this share of the wanted points.

        ``wanted`` has the rows of the points that each query should find. The
        second value is the middle distance from a query to its nearest
        centre, below which no search narrows its reach.
        """
        rows = np.unique(wanted)
        held = np.full((len(rows), copies), -1)
        for point, centre in self.places(points[rows], file_reach, copies):
            held[point, np.arange(len(point)) - np.searchsorted(point, point)] = centre
        distances = np.sqrt(np.stack([_squares(self.centres - query) for query in queries]))
        nearest = distances.min(axis=1)
        least = float(np.median(nearest))
        places = held[np.searchsorted(rows, wanted)]
        across = distances[np.arange(len(queries))[:, None, None], places]
        needed = np.where(places < 0, np.inf, across).min(axis=2) / np.maximum(nearest, max(least, 1e-300))[:, None]
        return max(1.0, float(np.quantile(needed, share))) * (1 + 1e-9), least
