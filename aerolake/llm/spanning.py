"""Connected components of the few members that one task compares."""

from __future__ import annotations

import numpy as np


def least_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member reachable from each of ``size`` members over links ``a``-``b``."""
    label = np.arange(size)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new
