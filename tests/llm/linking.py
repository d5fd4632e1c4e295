"""Brute-force reference implementation of connected components."""

from collections.abc import Callable
from itertools import combinations


def find_connected_components(values: dict, is_linked: Callable[..., bool]) -> dict:
    """Map each key to the smallest key in its connected component, comparing all pairs of values."""
    parents = {key: key for key in values}

    def find_root(key):
        while parents[key] != key:
            key = parents[key]
        return key

    for left, right in combinations(values, 2):
        if is_linked(values[left], values[right]):
            min_root, max_root = sorted([find_root(left), find_root(right)])
            parents[max_root] = min_root
    return {key: find_root(key) for key in values}
