"""Connected components of the rows that one task holds."""

from __future__ import annotations

import numpy as np

from cinerank._shipping import ship_with_tasks


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of n rows reaches by the edges (a, b)."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if np.array_equal(before, label):
            return label


ship_with_tasks(__name__)
