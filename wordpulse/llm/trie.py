"""A prefix tree over ordered sets that finds similar sets.

Sets are sorted arrays of numbers under one global order. Sets that start alike
share the nodes of their common start. A node holds a stretch of members, longer
the deeper it lies, so that a tree over long sets stays shallow.
"""

from __future__ import annotations

import numpy as np

FIRST_STRETCH = 8


class Trie:
    """Sets in a prefix tree; `near` finds those similar to one of them."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        """`percent`: least size of the intersection in hundredths of the union."""
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        members, flat = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(self.sizes)
        self.sets = [flat[e - n : e] for e, n in zip(ends, self.sizes, strict=True)]
        self.marked = np.zeros(len(members), np.int32)
        self._build()

    def _build(self) -> None:
        """Levels of nodes: each has its stretches, parents and the sets below it.

        A set ends at the node that reaches its last member.
        """
        self.levels = []
        at, stretch = 0, FIRST_STRETCH
        node_of = np.zeros(len(self.sets), np.int64)
        live = np.arange(len(self.sets))
        while len(live):
            found: dict[tuple[int, bytes], int] = {}
            parts, parent = [], []
            here = np.empty(len(live), np.int64)
            for k, i in enumerate(live):
                part = self.sets[i][at : at + stretch]
                key = (int(node_of[i]), part.tobytes())
                node = found.setdefault(key, len(parts))
                if node == len(parts):
                    parts.append(part)
                    parent.append(key[0])
                here[k] = node
            lengths = np.array([len(p) for p in parts])
            least = np.full(len(parts), np.iinfo(np.int64).max)
            np.minimum.at(least, here, self.sizes[live])
            most = np.zeros(len(parts), np.int64)
            np.maximum.at(most, here, self.sizes[live])
            self.levels.append((np.concatenate(parts), np.cumsum(lengths) - lengths, lengths, np.array(parent), least, most, live, here, at))
            node_of[live] = here
            at += stretch
            stretch *= 2
            live = live[self.sizes[live] > at]

    def needed(self, x: int, y: np.ndarray) -> np.ndarray:
        """Least intersection of sets of sizes x and y that counts as similar."""
        return -(-self.percent * (x + y) // (100 + self.percent))

    def near(self, i: int, wanted: np.ndarray) -> np.ndarray:
        """Sets among `wanted` (a mask) that are similar to set i.

        The overlap of a shared start is counted once for all sets below it. A
        subtree is left when even its whole rest could not reach the overlap
        that its smallest set needs, or when it holds no wanted set.
        """
        x = int(self.sizes[i])
        self.marked[self.sets[i]] = 1
        found = []
        overlap = np.zeros(1, np.int64)
        open_nodes = np.ones(1, bool)
        for flat, starts, lengths, parent, least, most, sets, node, at in self.levels:
            here = open_nodes[parent]
            ask = np.zeros(len(starts), bool)
            ask[node[wanted[sets]]] = True
            here &= ask
            if not here.any():
                break
            total = overlap[parent]
            if here.all():
                total = total + np.add.reduceat(self.marked[flat], starts)
            else:
                for k in np.flatnonzero(here) if here.sum() < 8 else ():
                    total[k] += self.marked[flat[starts[k] : starts[k] + lengths[k]]].sum()
                if here.sum() >= 8:
                    picked = np.repeat(here, lengths)
                    n = lengths[here]
                    total[here] += np.add.reduceat(self.marked[flat[picked]], np.cumsum(n) - n)
            done = at + lengths
            ends = (self.sizes[sets] == done[node]) & here[node] & wanted[sets]
            last = sets[ends]
            found.append(last[total[node[ends]] >= self.needed(x, self.sizes[last])])
            here &= total + np.minimum(x - total, most - done) >= self.needed(x, np.maximum(least, done))
            overlap, open_nodes = total, here
        self.marked[self.sets[i]] = 0
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def links(self) -> list[tuple[int, int]]:
        """Similar pairs that connect the same sets as all similar pairs do.

        Sets already reached are not compared again among themselves.
        """
        wanted = np.ones(len(self.sets), bool)
        out = []
        for start in range(len(self.sets)):
            if not wanted[start]:
                continue
            wanted[start] = False
            waiting = [start]
            while waiting:
                i = waiting.pop()
                near = self.near(i, wanted)
                wanted[near] = False
                out += [(i, int(j)) for j in near]
                waiting += near.tolist()
        return out
