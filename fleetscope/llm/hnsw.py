"""Hierarchical navigable small-world graphs in numpy.

Many points are inserted and many queries answered at a time: each step of the
beam search handles the best open point of every query together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NONE = -np.inf


@dataclass
class Layer:
    """Points of one layer (``members``), their vectors and links by place in the layer; the place after the last is none."""

    members: np.ndarray
    vectors: np.ndarray
    links: np.ndarray

    def beam(self, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest places found for each query from its entry places, and their similarity, best first."""
        n, every = len(self.members), np.arange(len(queries))
        seen = np.zeros((len(queries), n + 1), dtype=bool)
        seen[:, n] = True
        places = np.full((len(queries), width), n)
        near = np.full((len(queries), width), NONE, dtype=np.float32)
        is_open = np.zeros((len(queries), width), dtype=bool)
        active, fresh = every, entries
        while len(active):
            new = ~seen[active[:, None], fresh]
            seen[active[:, None], fresh] = True
            value = np.where(new, np.matmul(self.vectors[fresh], queries[active][:, :, None])[:, :, 0], NONE)
            all_near, all_places = np.hstack([near[active], value]), np.hstack([places[active], fresh])
            all_open = np.hstack([is_open[active], value > NONE])
            best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            near[active], places[active], is_open[active] = (np.take_along_axis(x, best, 1) for x in (all_near, all_places, all_open))
            ranked = np.where(is_open, near, NONE)
            pick = ranked.argmax(1)
            active = np.flatnonzero(ranked[every, pick] > NONE)
            is_open[active, pick[active]] = False
            fresh = self.links[places[active, pick[active]]]
        order = np.argsort(-near, axis=1, kind="stable")
        return np.take_along_axis(places, order, 1), np.take_along_axis(near, order, 1)


def diverse(vectors: np.ndarray, places: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """Of each row's places, best first, those nearer to the row's point than to any place chosen before; then the nearest others."""
    among = np.matmul(vectors[places], vectors[places].transpose(0, 2, 1))
    chosen = np.zeros(places.shape, dtype=bool)
    for i in range(places.shape[1]):
        shadowed = (chosen[:, :i] & (among[:, i, :i] >= near[:, i:i + 1])).any(1)
        chosen[:, i] = ~shadowed & (near[:, i] > NONE) & (chosen.sum(1) < keep)
    rank = np.where(near > NONE, np.where(chosen, 0, 1), 2) * places.shape[1] + np.arange(places.shape[1])
    order = np.argsort(rank, axis=1)[:, :keep]
    best = np.where(np.take_along_axis(near, order, 1) > NONE, np.take_along_axis(places, order, 1), len(vectors) - 1)
    return np.pad(best, ((0, 0), (0, keep - best.shape[1])), constant_values=len(vectors) - 1)


class Graph:
    """Graph over unit vectors; each point keeps up to ``2 * links`` neighbours."""

    def __init__(self, vectors: np.ndarray, links: int = 12, width: int = 48, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.links, self.width = links, width
        height = np.floor(rng.exponential(1 / np.log(links), len(vectors))).astype(int)
        self.layers: list[Layer] = []
        top = max((h for h in range(height.max(initial=0) + 1) if (height >= h).sum() >= 64), default=0)
        for h in range(top, -1, -1):
            members = rng.permutation(np.flatnonzero(height >= h))
            self.layers.append(self._layer(vectors, members))

    def entries(self, queries: np.ndarray, layers: list[Layer], place: np.ndarray) -> np.ndarray:
        """Start places for the next layer: the nearest points of the layers above, found from the top down."""
        if not layers:
            return np.zeros((len(queries), 1), dtype=np.int64)
        start = np.tile(np.arange(min(8, len(layers[0].members))), (len(queries), 1))
        for i, layer in enumerate(layers):
            found, _ = layer.beam(queries, start, min(8, len(layer.members)))
            below = place if i + 1 == len(layers) else self._places(layers[i + 1].members, len(place))
            start = below[layer.members[found]]
        return start

    @staticmethod
    def _places(members: np.ndarray, n: int) -> np.ndarray:
        place = np.zeros(n, dtype=np.int64)
        place[members] = np.arange(len(members))
        return place

    def _layer(self, vectors: np.ndarray, members: np.ndarray) -> Layer:
        n, most = len(members), 2 * self.links
        full = np.vstack([vectors[members], np.zeros((1, vectors.shape[1]), dtype=np.float32)])
        layer = Layer(members, full, np.full((n + 1, most), n))
        place = self._places(members, len(vectors))
        done = 0
        while done < n:
            new = np.arange(done, min(n, done + max(64, min(512, done))))
            among = full[new] @ full[new].T
            among[np.arange(len(new)), np.arange(len(new))] = NONE
            some = np.argsort(-among, axis=1)[:, :self.width // 2]
            places, near = new[some], np.take_along_axis(among, some, 1)
            if done:
                start = np.where((s := self.entries(full[new], self.layers, place)) < done, s, 0)
                older, value = layer.beam(full[new], start, min(self.width, done))
                places, near = np.hstack([places, older]), np.hstack([near, value])
                order = np.argsort(-near, axis=1)[:, :self.width]
                places, near = np.take_along_axis(places, order, 1), np.take_along_axis(near, order, 1)
            layer.links[new, :self.links] = diverse(full, places, near, self.links)
            self._link_back(layer, new)
            done = int(new[-1]) + 1
        return layer

    def _link_back(self, layer: Layer, new: np.ndarray) -> None:
        """Let the neighbours of new points link to them too; who then has too many neighbours keeps a diverse choice."""
        n, most = len(layer.members), layer.links.shape[1]
        source, target = np.repeat(new, self.links), layer.links[new, :self.links].ravel()
        source, target = source[target < n], target[target < n]
        near = np.einsum("ij,ij->i", layer.vectors[source], layer.vectors[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        points, first = np.unique(target, return_index=True)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        fits = rank < most
        extra = np.full((len(points), most), n)
        extra[np.searchsorted(points, target[fits]), rank[fits]] = source[fits]
        for a in range(0, len(points), 512):
            some = points[a:a + 512]
            both = np.sort(np.hstack([layer.links[some], extra[a:a + 512]]), axis=1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = n
            value = np.where(both < n, np.matmul(layer.vectors[both], layer.vectors[some][:, :, None])[:, :, 0], NONE)
            best = np.argsort(-value, axis=1)
            layer.links[some] = diverse(layer.vectors, np.take_along_axis(both, best, 1), np.take_along_axis(value, best, 1), most)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` nearest points of each query and their similarity, best first; missing ones have none (-inf)."""
        base = self.layers[-1]
        n = len(base.members)
        start = self.entries(queries, self.layers[:-1], self._places(base.members, n))
        places, near = base.beam(queries, start, min(width, n))
        return np.append(base.members, n)[places], near
