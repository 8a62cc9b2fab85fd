"""Sums over the subtrees of a forest by centroid decomposition, in numpy."""

from __future__ import annotations

import numpy as np


def find_tops(up: np.ndarray) -> np.ndarray:
    """The top of each node's tree; ``up`` gives each node's parent, or the node itself for a top."""
    while True:
        further = up[up]
        if np.array_equal(further, up):
            return up
        up = further


def subtree_sums(up: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node, the sum of the rows of ``values`` over its subtree, itself included.

    ``weight`` is larger for a node than for all its children together.  Each
    round takes one centroid from every component: the lowest node whose
    subtree has half of the component's weight.  The totals of the components
    below it, with its own values, are added to every node on the path from
    the centroid to the component's top.  What is left are components of at
    most half the weight, so the rounds grow with the logarithm of the size.
    """
    up, weight, sums = up.copy(), weight.astype(np.int64), np.zeros_like(values)
    left, top = np.arange(len(up)), find_tops(up)
    place = np.full(len(up), -1)
    while len(left):
        half = left[2 * weight[left] >= weight[top[left]]]
        half = half[np.lexsort((weight[half], top[half]))]
        centroid = half[np.flatnonzero(np.diff(top[half], prepend=-1))]
        place[centroid] = np.arange(len(centroid))

        paths = up
        cut = left[(place[up[left]] >= 0) & (up[left] != left)]  # children of centroids
        owner = np.full(len(up), -1)
        owner[cut] = place[up[cut]]
        up = up.copy()
        up[cut], up[centroid] = cut, centroid
        top = find_tops(up)
        owner[centroid] = np.arange(len(centroid))
        part = owner[top[left]]
        totals = np.zeros((len(centroid), values.shape[1]), values.dtype)
        np.add.at(totals, part[part >= 0], values[left[part >= 0]])

        at, amount, lost = centroid, totals, weight[centroid]
        while len(at):
            sums[at] += amount
            weight[at] -= lost
            on = paths[at] != at
            at, amount, lost = paths[at[on]], amount[on], lost[on]
        left = left[place[left] < 0]
        place[centroid] = -1
    return sums
